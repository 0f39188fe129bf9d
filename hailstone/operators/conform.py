"""Handle schema drift by conforming a DataFrame to a target schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from hailstone.functions.clock import EPOCH
from hailstone.functions.values import quoted

# Casts are allowed between types in the same group. Every group includes strings.
_COMPATIBLE_TYPE_GROUPS = (
    (StringType, NumericType, BooleanType),
    (StringType, DateType, TimestampType, TimestampNTZType),
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of `schema`, without failing on invalid values.

    Columns are matched by name, case-insensitively. Missing columns are filled with null and extra ones are dropped.
    NaN and values that the target type cannot represent become null: for example, 1.5 is not truncated to 1.
    """
    by_name = {field.name.lower(): field for field in df.schema}
    return df.selectExpr(
        *(
            f"{_build_cast_expr(by_name.get(field.name.lower()), field.dataType)} AS {quoted(field.name)}"
            for field in schema
        )
    )


def _build_cast_expr(source_field: StructField | None, target_type: DataType) -> str:
    sql_type = target_type.simpleString()
    if source_field is None or not _is_castable(source_field.dataType, target_type):
        return f"CAST(NULL AS {sql_type})"
    column = quoted(source_field.name)
    if isinstance(source_field.dataType, TimestampType) and isinstance(
        target_type, TimestampNTZType
    ):
        return f"timestampadd(MICROSECOND, unix_micros({column}), {EPOCH})"
    cast_expr = (
        column
        if source_field.dataType == target_type
        else f"try_cast({column} AS {sql_type})"
    )
    if isinstance(target_type, (DoubleType, FloatType)):
        return f"nanvl({cast_expr}, CAST(NULL AS {sql_type}))"
    if isinstance(source_field.dataType, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        # The cast alone would truncate fractions and clamp 2^63 to the maximum BIGINT.
        return f"CASE WHEN {column} % 1 = 0 AND {column} < {2**63} THEN {cast_expr} END"
    return cast_expr


def _is_castable(source: DataType, target: DataType) -> bool:
    is_compatible = any(
        isinstance(source, group) and isinstance(target, group)
        for group in _COMPATIBLE_TYPE_GROUPS
    )
    return is_compatible or source.simpleString() == target.simpleString()
