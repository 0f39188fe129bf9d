"""Spark session setup and concurrent execution of independent steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results; the jobs run on any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, listing partitions on the driver is cheaper than launching a partition discovery job.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to ``spark-submit``."""
    spark_settings = {
        **SETTINGS,
        **({"spark.master": master} if master else {}),
        **(settings or {}),
    }
    spark = (
        SparkSession.builder.appName("hailstone")
        .config(map=spark_settings)
        .getOrCreate()
    )
    if is_local(spark):
        sc = spark.sparkContext
        local_defaults = {
            **LOCAL_SETTINGS,
            "spark.sql.shuffle.partitions": str(sc.defaultParallelism),
        }
        for key, value in local_defaults.items():
            if not sc.getConf().contains(key):
                spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all executors share this machine's disk."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps as concurrent Spark jobs, and return their results in order.

    Waits for every step to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
