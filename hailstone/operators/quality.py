"""Row-level data quality rules: tag failures, split valid from rejected rows, and build quarantine records.

All operations are projections or filters, so there is no shuffle and the plan grows linearly with the rule count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType, TimestampType

from hailstone.functions.values import quoted

FAILURES_COLUMN = "dq_failures"
REASON_SEPARATOR = "; "

_RECORD_JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "true"}


@dataclass(frozen=True)
class Rule:
    """A data quality rule: a label and a failure condition, given as a SQL string or a Column.

    A row passes when the condition is null, so a rule that rejects nulls must check for them explicitly.
    """

    label: str
    fails_when: str | Column

    @property
    def condition(self) -> Column:
        """The failure condition as a Column."""
        return (
            expr(self.fails_when)
            if isinstance(self.fails_when, str)
            else self.fails_when
        )


def fails_any(rules: Sequence[Rule]) -> Column:
    """Return whether a row fails at least one rule. The result is never null."""
    conditions = [rule.condition for rule in rules]
    return reduce(or_, conditions).eqNullSafe(True) if conditions else lit(False)


def tag_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``dq_failures`` array with the labels of the rules each row fails, in rule order."""
    if len({rule.label for rule in rules}) < len(rules):
        raise ValueError("Every rule needs a label of its own.")
    empty_array = expr("CAST(array() AS ARRAY<STRING>)")
    labels = [
        when(rule.condition, array(lit(rule.label))).otherwise(empty_array)
        for rule in rules
    ]
    return df.withColumn(FAILURES_COLUMN, concat(*labels) if labels else empty_array)


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, unchanged."""
    return df.filter(~fails_any(rules))


def rejected_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail at least one rule, tagged with ``dq_failures``."""
    return tag_failures(df.filter(fails_any(rules)), rules)


def failure_reason() -> Column:
    """Concatenate a tagged row's failure labels into one string, which is empty for a valid row."""
    return concat_ws(REASON_SEPARATOR, FAILURES_COLUMN).alias("failure_reason")


def quarantine_partition_date(schema: StructType) -> Column:
    """Return a rejected row's quarantine date: ``partition_date``, else ``ingestion_date`` in UTC, else null.

    The fallback depends on which columns exist in the schema, not on whether their values are null.
    """
    column_types = {field.name: field.dataType for field in schema}
    date_expr = next(
        (name for name in ("partition_date", "ingestion_date") if name in column_types),
        "NULL",
    )
    if isinstance(column_types.get(date_expr), TimestampType):
        date_expr = (
            f"date_from_unix_date(int(floor(unix_seconds({date_expr}) / 86400)))"
        )
    return expr(f"CAST({date_expr} AS DATE) AS ingestion_date")


def to_quarantine_records(
    rejected: DataFrame, source_table: str, checked_at: Column
) -> DataFrame:
    """Convert rejected rows of any schema to the five-column quarantine schema, serialising each row as JSON."""
    record = struct(
        *(quoted(name) for name in rejected.columns if name != FAILURES_COLUMN)
    )
    return rejected.select(
        lit(source_table).alias("source_table"),
        failure_reason(),
        to_json(record, _RECORD_JSON_OPTIONS).alias("record_content"),
        quarantine_partition_date(rejected.schema),
        checked_at.alias("ingestion_timestamp"),
    )


def parse_quarantine_record(schema: StructType) -> Column:
    """Parse a quarantine record's JSON content into typed columns. Timestamps are truncated to milliseconds."""
    return inline(
        array(
            from_json(
                "record_content", schema, {**_RECORD_JSON_OPTIONS, "mode": "FAILFAST"}
            )
        )
    )
