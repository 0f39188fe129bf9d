"""Path and sidecar file utilities for any Hadoop file system the session can access."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-|_)|\.spark-staging-|\w+=")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, defaulting to the session's scheme and authority."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern. Unlike `glob_paths`, this does not transfer them to Python."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if overwriting the path would delete anything other than previous Spark output."""
    if not exists(spark, path):
        return
    names = (entry.rpartition("/")[2] for entry in glob_paths(spark, f"{path}/*"))
    if not is_folder(spark, path) or not all(map(_SPARK_OUTPUT_PATTERN.match, names)):
        raise FileExistsError(
            f"{path} holds files that are not an earlier output; it is left as it is."
        )


def read_sidecar(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_sidecar(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def get_sidecar_path(folder: str, suffix: str) -> str:
    """Return a folder's sidecar path. It is a sibling of the folder, so it survives when the folder is overwritten."""
    parent, _, name = folder.rpartition("/")
    return f"{parent}/_{name}.{suffix}"


def is_write_incomplete(spark: SparkSession, folder: str) -> bool:
    """Return whether a write to the folder, tracked by `filling`, has started but not succeeded."""
    return bool(read_sidecar(spark, get_sidecar_path(folder, "filling")))


@contextmanager
def filling(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark the folder as incomplete until the block exits successfully."""
    write_sidecar(spark, get_sidecar_path(folder, "filling"), "unfinished")
    yield
    write_sidecar(spark, get_sidecar_path(folder, "filling"), "")


def write_once(
    spark: SparkSession, folder: str, write_fn: Callable[[], object]
) -> None:
    """Call `write_fn` if the folder is missing or incomplete. It reruns after an interruption, so it must overwrite."""
    if not exists(spark, folder) or is_write_incomplete(spark, folder):
        with filling(spark, folder):
            write_fn()
