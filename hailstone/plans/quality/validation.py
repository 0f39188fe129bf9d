"""Apply data quality rules to a source and quarantine the rejected rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from hailstone import defaults
from hailstone.operators import quality
from hailstone.operators.layout import is_clustered
from hailstone.operators.quality import Rule
from hailstone.periods import ALL_DAYS, Period
from hailstone.rules import PERMIT_RULES
from hailstone.session import run_concurrently
from hailstone.sources import files
from hailstone.sources.landed import LandingZone
from hailstone.sources.ledger import VersionLedger, day_versions
from hailstone.sources.quarantine import Quarantine
from hailstone.sources.warehouse import (
    RAW_TABLES,
    TRIPS,
    WEATHER,
    ZONES,
    RawTable,
    Warehouse,
)

log = logging.getLogger(__name__)

TASKS = {"validate_trips": TRIPS, "validate_weather": WEATHER, "validate_zones": ZONES}
PERMITS_SOURCE = "raw.permits"
PASSED_ON_VALIDATION = "validation"


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating one source. Its DataFrames are lazy and are only computed when used."""

    rows: DataFrame
    rules: Sequence[Rule]
    input_rows: int
    invalid_rows: int
    written_rows: int

    @property
    def valid_rows(self) -> int:
        """The number of rows that pass all rules."""
        return self.input_rows - self.invalid_rows

    @property
    def tagged(self) -> DataFrame:
        """All input rows, with ``dq_failures``."""
        return quality.tag_failures(self.rows, self.rules)

    @property
    def clean(self) -> DataFrame:
        """The valid rows, without ``dq_failures``."""
        return quality.filter_valid_rows(self.rows, self.rules)

    @property
    def rejected(self) -> DataFrame:
        """The invalid rows, with ``dq_failures``."""
        return quality.rejected_rows(self.rows, self.rules)


def validate(
    rows: DataFrame,
    rules: Sequence[Rule],
    source_table: str,
    quarantine: Quarantine,
    *,
    replace: Period | None = ALL_DAYS,
    checked_at: datetime | None = None,
) -> ValidationResult:
    """Validate rows of any schema against `rules` and quarantine the rejected rows under `source_table`.

    `replace` is the period covered by `rows`; its existing quarantine records are overwritten. If None, new
    records are appended instead. The counting pass reads only the columns that the rules need; full rows are
    read once, and only if some are rejected.
    """
    input_count, invalid_count = rows.agg(
        count("*"), count_if(quality.fails_any(rules))
    ).first()
    rejected_df = quality.rejected_rows(rows, rules) if invalid_count else None
    written_count = quarantine.store(
        rejected_df, source_table, checked_at or datetime.now(UTC), replace
    )
    result = ValidationResult(rows, rules, input_count, invalid_count, written_count)
    log.info(
        "%s: %d rows checked, %d valid, %d invalid, %d written to quarantine",
        source_table,
        input_count,
        result.valid_rows,
        invalid_count,
        written_count,
    )
    return result


def validate_table(
    warehouse: Warehouse,
    raw: RawTable,
    period: Period,
    *,
    append: bool = False,
    write_clean: bool = False,
    checked_at: datetime | None = None,
) -> ValidationResult:
    """Validate a raw table against its rules for the given period.

    With `write_clean`, a daily table's valid rows are also written to its clean table. Once that table exists,
    every validation rebuilds its partitions for the period, so that a row is never both clean and quarantined.
    """
    raw_df = warehouse.read(raw, period)
    clean_table = warehouse.clean_table(raw)
    replace_period = None if append else raw.scope(period)
    run_validation = partial(
        validate,
        raw_df,
        raw.rules,
        raw.name,
        warehouse.quarantine,
        replace=replace_period,
        checked_at=checked_at,
    )
    if not (
        raw.is_daily
        and (write_clean or files.exists(warehouse.spark, clean_table.path))
    ):
        return run_validation()
    valid_df = quality.filter_valid_rows(raw_df, raw.rules).withColumn(
        "origin", lit(PASSED_ON_VALIDATION)
    )
    write_valid_rows = partial(
        clean_table.replace,
        valid_df,
        clean_table.days(period),
        clustered=is_clustered(raw_df, "partition_date"),
    )
    VersionLedger(clean_table).begin(period)
    result, _, versions = run_concurrently(
        warehouse.spark,
        [run_validation, write_valid_rows, partial(day_versions, raw_df)],
    )
    if not append:
        VersionLedger(clean_table).finish(period, versions)
    return result


def get_task_table(task: str) -> RawTable:
    """Return the raw table for a validation task."""
    if task not in TASKS:
        raise ValueError(f"Unknown task {task!r}; choose from {', '.join(TASKS)}.")
    return TASKS[task]


def validate_all(
    warehouse: Warehouse, period: Period, append: bool = False
) -> list[ValidationResult]:
    """Validate the three raw tables concurrently with a shared run timestamp."""
    run_validation = partial(
        validate_table,
        warehouse,
        period=period,
        append=append,
        checked_at=datetime.now(UTC),
    )
    return run_concurrently(
        warehouse.spark, [partial(run_validation, raw) for raw in RAW_TABLES]
    )


def validate_task(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    task: str,
    run_date: date,
    last_day: date | None = None,
    append: bool = False,
    write_clean: bool = False,
) -> DataFrame:
    """Run the named validation task from `run_date` onward and return every checked row with ``dq_failures``.

    The tasks are validate_trips, validate_weather and validate_zones. Rejected rows overwrite the quarantine records
    for the same dates unless `append` is set. With `write_clean`, valid trip and weather rows are also written.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    period = Period(run_date, last_day)
    return validate_table(
        warehouse, get_task_table(task), period, append=append, write_clean=write_clean
    ).tagged


def validate_trips(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Validate raw trips from `run_date` onward and quarantine the invalid rows.

    Returns every checked trip with ``dq_failures``, the labels of the rules it fails. Counts are logged.
    """
    return validate_task(
        spark, data_dir, warehouse_dir, task="validate_trips", run_date=run_date
    )


def validate_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Validate raw weather data from `run_date` onward and quarantine the invalid rows.

    A row is rejected if any of its hourly readings is invalid. Returns every checked row with ``dq_failures``.
    Counts are logged.
    """
    return validate_task(
        spark, data_dir, warehouse_dir, task="validate_weather", run_date=run_date
    )


def validate_zones(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the full zone table and quarantine rows without a valid ID or name.

    Returns every zone with ``dq_failures``. Duplicate IDs are allowed. Counts are logged.
    """
    return validate_task(
        spark,
        data_dir,
        warehouse_dir,
        task="validate_zones",
        run_date=defaults.RUN_DATE,
    )


def validate_permits(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: Sequence[Rule] = PERMIT_RULES,
) -> DataFrame:
    """Validate permits against `rules`, write rejected rows to the shared quarantine, and return them with reasons.

    Permits have no ingestion date, so their quarantine records go to the null date partition.
    """
    permits_df = LandingZone(spark, data_dir).permits()
    result = validate(
        permits_df,
        rules,
        PERMITS_SOURCE,
        Warehouse(spark, data_dir, warehouse_dir).quarantine,
    )
    return result.rejected.select(
        *permits_df.columns,
        lit(PERMITS_SOURCE).alias("source_table"),
        quality.failure_reason(),
        quality.quarantine_partition_date(permits_df.schema),
    )


def quarantine_all_sources(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
    append: bool = True,
) -> DataFrame:
    """Validate all three raw tables concurrently and return the updated quarantine table.

    Rejected rows are appended by default, so rerunning the job creates duplicates.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    validate_all(warehouse, Period(run_date), append)
    return warehouse.quarantine.read()
