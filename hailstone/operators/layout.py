"""Control how rows are partitioned across tasks, avoiding unnecessary shuffles."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, countDistinct, spark_partition_id

from hailstone.functions.values import content_hash, quoted

ROWS_PER_TASK = 250_000
_SMALL_INPUT_BYTES = 16 * 2**20


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has too few partitions; otherwise return it unchanged.

    Spark splits files by size, which underestimates the work for expensive rows such as compressed documents.
    """
    return (
        df if _has_enough_partitions(df) else df.repartition(_default_parallelism(df))
    )


def rebalance_for_write(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Shuffle rows for a partitioned write, so that small partitions produce one file and large ones are split.

    Adaptive query execution (AQE) considers only byte size, so it would write all files of a small input in one task.
    """
    if not df.isStreaming and _estimate_input_bytes(df) <= _SMALL_INPUT_BYTES:
        return df.repartition(_default_parallelism(df), *columns)
    return df.hint("rebalance", *columns)


def colocate_partitions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition a large input by `columns` before `rebalance_for_write`. Use only for partitions of bounded size.

    Without AQE, as in stateful streaming, Spark skips the rebalance and every task would write a file for every
    partition. Small inputs are returned unchanged, since `rebalance_for_write` shuffles them anyway.
    """
    return (
        df
        if _estimate_input_bytes(df) <= _SMALL_INPUT_BYTES
        else df.repartition(*columns)
    )


def count_row_occurrences(df: DataFrame, max_rows: int) -> DataFrame:
    """Return each distinct row with its ``count``. `max_rows` is an upper bound on the input row count.

    When most rows are distinct, a plain groupBy holds a whole file split in memory, then a shuffle partition that
    grows with the table. To avoid this, rows are first hash-partitioned with a partition count based on `max_rows`.
    """
    num_partitions = max(_default_parallelism(df), math.ceil(max_rows / ROWS_PER_TASK))
    # Partitioning by the columns themselves would cause a second shuffle after Spark normalises DOUBLE values.
    repartitioned = df.withColumn("_hash", content_hash(df.columns)).repartition(
        num_partitions, "_hash"
    )
    return (
        repartitioned.groupBy(*map(quoted, repartitioned.columns)).count().drop("_hash")
    )


def is_clustered(df: DataFrame, column: str) -> bool:
    """Check whether writing a scan partitioned by `column` would produce a few large files without a shuffle.

    This holds when each task reads only a few distinct values of the column, as in a table loaded one day at a
    time. The check scans only that column.
    """
    if not _has_enough_partitions(df):
        return False
    pairs = df.select(spark_partition_id().alias("task"), column).distinct()
    num_files, num_tasks, num_values = pairs.agg(
        count("*"), countDistinct("task"), countDistinct(column)
    ).first()
    return num_files <= 2 * (num_tasks + num_values)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's sources. Spark reports a very large value for unknown sizes."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )


def _has_enough_partitions(df: DataFrame) -> bool:
    return 2 * df.rdd.getNumPartitions() > _default_parallelism(df)


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
