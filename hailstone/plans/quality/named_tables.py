"""Validate Spark catalog tables by name, regardless of how they were created."""

from __future__ import annotations

import logging
import uuid
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.types import StructType

from hailstone import defaults, schemas, scratch
from hailstone.operators import quality
from hailstone.operators.layout import rebalance_for_write, is_clustered
from hailstone.periods import Period
from hailstone.plans.quality.validation import TASKS, ValidationResult, get_task_table
from hailstone.session import run_concurrently
from hailstone.sources import files
from hailstone.sources.warehouse import RAW_TABLES, RawTable, Warehouse

log = logging.getLogger(__name__)

NAMESPACES = ("raw", "stg", "curated", "mart", "ops", "quarantine")
QUARANTINE = "quarantine.dq_failures"


def validate_catalog_table(
    spark: SparkSession,
    source: str,
    quarantine: str,
    task: str,
    run_date: date,
    checked_at: datetime | None = None,
) -> ValidationResult:
    """Validate the `source` table from `run_date` onward and append rejected rows to the `quarantine` table.

    `task` selects the rules. Columns are matched by name, and the write is skipped if no rows are rejected.
    Raises an error if a table or the task is unknown.
    """
    raw = get_task_table(task)
    spark.catalog.refreshTable(source)
    source_df = spark.table(source)
    target_columns = spark.table(quarantine).columns
    # The catalog lists partition columns last, but quarantine records must follow the declared schema order.
    positions = {name: index for index, name in enumerate(raw.schema.names)}
    ordered_df = source_df.to(
        StructType(
            sorted(
                source_df.schema,
                key=lambda field: positions.get(field.name.lower(), len(positions)),
            )
        )
    )
    input_df = ordered_df.filter(raw.scope(Period(run_date)).covers("partition_date"))
    input_count, invalid_count = input_df.agg(
        count("*"), count_if(quality.fails_any(raw.rules))
    ).first()
    if invalid_count:
        checked_at_col = lit(checked_at or datetime.now(UTC))
        quarantine_df = quality.to_quarantine_records(
            quality.rejected_rows(input_df, raw.rules), raw.name, checked_at_col
        )
        aligned_columns = [
            name if name.lower() in quarantine_df.columns else lit(None)
            for name in target_columns
        ]
        rebalance_for_write(quarantine_df, ["ingestion_date"]).select(
            *aligned_columns
        ).write.insertInto(quarantine)
    log.info(
        "%s: %d rows checked, %d appended to %s",
        source,
        input_count,
        invalid_count,
        quarantine,
    )
    return ValidationResult(
        input_df, raw.rules, input_count, invalid_count, invalid_count
    )


def set_up_catalog(warehouse: Warehouse, prefix: str) -> None:
    """Create missing namespaces and tables, and populate empty raw tables from the warehouse. Never deletes rows."""
    spark = warehouse.spark

    def create_table_if_missing(
        name: str, schema: StructType, partition_col: str | None
    ) -> None:
        if not spark.catalog.tableExists(prefix + name):
            path = warehouse.uri(f"catalog.{prefix}{name}")
            partition_clause = (
                f"PARTITIONED BY ({partition_col})" if partition_col else ""
            )
            statement = f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet {partition_clause} LOCATION :path"
            spark.sql(statement, {"name": prefix + name, "path": path})
            if partition_col and files.exists(spark, path):
                spark.catalog.recoverPartitions(prefix + name)
            files.make_folder(spark, path)

    def initialise_raw_table(raw: RawTable) -> None:
        create_table_if_missing(
            raw.name, raw.schema, "partition_date" if raw.is_daily else None
        )
        if (target_df := spark.table(prefix + raw.name)).isEmpty():
            source_df = warehouse.read(raw)
            if raw.is_daily and not is_clustered(source_df, "partition_date"):
                source_df = rebalance_for_write(source_df, ["partition_date"])
            source_df.select(*target_df.columns).write.insertInto(prefix + raw.name)

    for namespace in NAMESPACES:
        sql_params = {
            "name": prefix + namespace,
            "path": warehouse.uri(f"catalog.{prefix}{namespace}"),
        }
        spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
            sql_params,
        )
    create_table_if_missing(QUARANTINE, schemas.QUARANTINE, "ingestion_date")
    run_concurrently(spark, [partial(initialise_raw_table, raw) for raw in RAW_TABLES])


def catalog_quality_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = defaults.RUN_DATE,
    prefix: str = "",
) -> DataFrame:
    """Create catalog tables from the warehouse, validate the raw tables and quarantine their rejected rows.

    Namespace names start with `prefix`. A trial run (no `warehouse_dir`) uses temporary namespaces and drops them
    afterwards. Every run appends its rejected rows. Returns the resulting row counts of the three raw tables and
    the quarantine table, by source and date.
    """
    prefix += "" if warehouse_dir else f"trial_{uuid.uuid4().hex}_"
    set_up_catalog(Warehouse(spark, data_dir, warehouse_dir), prefix)
    checked_at = datetime.now(UTC)
    # Run sequentially because a plain Parquet table does not support concurrent writers.
    for task, raw in TASKS.items():
        validate_catalog_table(
            spark, prefix + raw.name, prefix + QUARANTINE, task, run_date, checked_at
        )

    def select_report_keys(name: str, source_expr: str, date_expr: str) -> DataFrame:
        keys_df = spark.table(prefix + name).selectExpr(
            f"'{name}'", source_expr, date_expr
        )
        return keys_df.toDF("table_name", "source_table", "partition_day")

    raw_dfs = [
        select_report_keys(
            r.name, f"'{r.name}'", "partition_date" if r.is_daily else "date(NULL)"
        )
        for r in RAW_TABLES
    ]
    combined_df = reduce(
        DataFrame.union,
        raw_dfs,
        select_report_keys(QUARANTINE, "source_table", "ingestion_date"),
    )
    report_df = scratch.save(
        combined_df.groupBy(*combined_df.columns).agg(count("*").alias("row_count"))
    )
    for namespace in () if warehouse_dir else NAMESPACES:
        spark.sql(
            "DROP NAMESPACE IDENTIFIER(:name) CASCADE", {"name": prefix + namespace}
        )
    return report_df
