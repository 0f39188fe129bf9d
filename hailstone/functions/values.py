"""Scalar expression helpers. Unlike the data quality rules, these treat NaN as missing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def content_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Spark's ``xxhash64`` skips nulls, so null flags are hashed too."""
    return F.expr(
        f"xxhash64({seed:d}{''.join(f', {name}, {name} IS NULL' for name in map(quoted, columns))})"
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so it is evaluated once per row, at this point in the plan.

    Spark inlines a plain projection into every filter that references it and pushes those filters below
    aggregations. A generator blocks both optimisations. Only one such expression is allowed per select.
    """
    return explode(array(expr))


def present_value(field: StructField) -> Column:
    """Return the column with NaN replaced by null."""
    name = quoted(field.name)
    return F.expr(
        f"nanvl({name}, NULL)"
        if isinstance(field.dataType, (DoubleType, FloatType))
        else name
    )


def all_positive(*columns: str) -> Column:
    """Check that all columns are greater than 0 and not NaN."""
    return F.expr(
        " AND ".join(f"{column} > 0 AND NOT isnan({column})" for column in columns)
    )


def cents(amount: str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero. Null and NaN become 0.

    Integer sums are exact in any order. ``round`` would give the same result but creates a decimal per row.
    """
    return F.expr(
        f"coalesce(CAST(nanvl({amount} * 100 + signum({amount}) / 2, NULL) AS BIGINT), 0)"
    )


def magnitude_bucket(column: str) -> Column:
    """Return a monotonically non-decreasing log-scale bucket index. Each bucket spans about 1% of its magnitude."""
    return F.expr(f"floor(signum({column}) * log1p(abs({column})) * 100)")
