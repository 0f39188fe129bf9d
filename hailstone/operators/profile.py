"""Single-pass profiling for any DataFrame. NaN is treated as missing; empty strings are not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from hailstone.functions.values import present_value, quoted

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)}L AS column_count")


def column_profile(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the name, position, type, and missing and non-missing counts of each non-grouping column, per group."""
    fields = [field for field in df.schema if field.name not in group_by]
    present_counts = array(*(count(present_value(field)) for field in fields))
    counts = df.groupBy(*group_by).agg(
        count("*").alias("all_rows"), present_counts.alias("present")
    )
    position = col("position")
    return counts.selectExpr(
        "*", "posexplode(present) AS (position, present_rows)"
    ).select(
        *group_by,
        lit([field.name for field in fields])[position].alias("column_name"),
        expr("position + 1 AS column_no"),
        lit([field.dataType.simpleString() for field in fields])[position].alias(
            "data_type"
        ),
        expr("all_rows - present_rows AS missing_rows"),
        "present_rows",
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact non-missing count and approximate distinct count."""
    values = map(present_value, df.schema)
    hashes = df.select(
        *(when(value.isNotNull(), xxhash64(value)) for value in values)
    ).toDF(*df.columns)
    metrics = (
        struct(
            lit(name).alias("column_name"),
            expr(f"count({quoted(name)}) AS present_rows"),
            expr(
                f"hll_sketch_estimate(hll_sketch_agg({quoted(name)}, {SKETCH_BITS})) AS distinct_values"
            ),
        )
        for name in df.columns
    )
    return hashes.agg(array(*metrics).alias("measures")).select(inline("measures"))


def missing_columns(
    df: DataFrame, required_when: Mapping[str, Column] | None = None
) -> Column:
    """Return the comma-separated names of a row's missing columns, or an empty string if there are none.

    A column listed in `required_when` is checked only in rows that meet its condition.
    """
    missing_names = []
    for field in df.schema:
        is_missing = isnull(present_value(field))
        if required_when and field.name in required_when:
            is_missing &= required_when[field.name]
        missing_names.append(when(is_missing, field.name))
    return concat_ws(",", *missing_names)
