"""Materialize intermediate tables on the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hailstone.session import is_local
from hailstone.sources import files

_PROCESS_ID = uuid.uuid4().hex
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_folders: set[str] = set()
_staging_folders: dict[str, str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hailstone-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this process's scratch root in the shared folder."""
    scratch_root = f"{get_shared_folder(spark)}/hailstone-{_PROCESS_ID}"
    _scratch_folders.add(scratch_root)
    return f"{scratch_root}/{purpose}-{uuid.uuid4().hex}"


def remove_scratch_folders(spark: SparkSession) -> None:
    """Delete the folders this process allocated with `new_folder`, invalidating DataFrames that read them."""
    while _scratch_folders:
        fs, hadoop_path = files.get_fs_and_path(spark, _scratch_folders.pop())
        fs.delete(hadoop_path, True)


def new_staging_folder(parent: str, prefix: str) -> str:
    """Return a unique path under `parent` for files that must survive a crash. `remove_scratch_folders` skips it."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    return _staging_folders.setdefault(name, f"{parent}/{name}")


def remove_staging_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a staging folder and return True if this process created it. Otherwise return False."""
    if staging_path := _staging_folders.pop(folder.rpartition("/")[2], None):
        fs, hadoop_path = files.get_fs_and_path(spark, staging_path)
        fs.delete(hadoop_path, True)
    return bool(staging_path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each saved step, unless the session already configures it.

    Without it, shuffle files from every step accumulate until the next JVM garbage collection.
    """
    if is_unset := spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def save(
    rows: DataFrame, compression: str | None = None, in_parts: bool = False
) -> DataFrame:
    """Materialize `rows` as Parquet and return a DataFrame with truncated lineage and a known size.

    If `in_parts` is set, the output is partitioned by the integer ``part`` column.
    """
    path = new_folder(rows.sparkSession, "step")
    rows.write.parquet(
        path, partitionBy="part" if in_parts else None, compression=compression
    )
    saved_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _table_folders[saved_df] = path
    return saved_df


def save_and_measure(
    rows: DataFrame, metric: Column, **options: Any
) -> tuple[DataFrame, Any]:
    """Materialize `rows` with `save`, and also return an aggregate metric observed during the write."""
    observation = Observation()
    saved_df = save(rows.observe(observation, metric.alias("measure")), **options)
    return saved_df, observation.get["measure"]


def remove_saved_tables(*tables: DataFrame, part: int | None = None) -> None:
    """Delete tables returned by `save`, or only their `part` partition. Other DataFrames are ignored."""
    for table in tables:
        if table_path := _table_folders.get(table):
            fs, hadoop_path = files.get_fs_and_path(
                table.sparkSession,
                table_path if part is None else f"{table_path}/part={part:d}",
            )
            fs.delete(hadoop_path, True)
