"""Detect data issues that row count reconciliation misses."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, expr, lead, lit
from pyspark.sql.types import MapType, StructType

from hailstone import schemas
from hailstone.functions.clock import month_label, month_start
from hailstone.functions.values import cents
from hailstone.operators.conform import conform_to_schema
from hailstone.operators.documents import parse_json_documents
from hailstone.operators.json_fields import iter_schema_paths, explode_json_values
from hailstone.periods import days_in_month, is_in_dates
from hailstone.plans.loading.ingest import IN_FILE_MONTH, select_loadable_trips
from hailstone.session import run_concurrently
from hailstone.sources.landed import LandingZone
from hailstone.sources.literal import create_literal_df
from hailstone.sources.warehouse import TRIPS, WEATHER, ZONES, Warehouse


def diff_partitions(
    stored: DataFrame, incoming: DataFrame, days: Collection[date]
) -> DataFrame:
    """Compare two DataFrames with the same columns as multisets, for each ``partition_date`` in `days`.

    Uses a union and aggregation instead of a join, so duplicate rows are counted before the shuffle.
    """
    combined = stored.withColumn("is_stored", lit(True)).unionByName(
        incoming.withColumn("is_stored", lit(False))
    )
    occurrences = (
        combined.filter(is_in_dates("partition_date", days))
        .groupBy(*stored.columns)
        .agg(
            expr("count_if(is_stored) AS stored"),
            expr("count_if(NOT is_stored) AS incoming"),
        )
    )
    totals = occurrences.groupBy("partition_date").agg(
        expr("sum(least(stored, incoming)) AS matched_rows"),
        expr("sum(greatest(stored - incoming, 0)) AS stored_only"),
        expr("sum(greatest(incoming - stored, 0)) AS incoming_only"),
    )
    calendar = create_literal_df(
        stored.sparkSession, [(day,) for day in days], "partition_date DATE"
    )
    return (
        calendar.join(totals, "partition_date", "left")
        .fillna(0)
        .withColumn(
            "missed_by_count", expr("stored_only = incoming_only AND stored_only > 0")
        )
    )


def check_daily_volume(
    df: DataFrame, min_ratio: float = 0.5, max_ratio: float = 1.5
) -> DataFrame:
    """Classify each ``source_table``'s daily row count against the median nonzero count of the previous 7 days."""
    date_window = Window.partitionBy("source_table").orderBy("partition_date")
    counts = df.groupBy("source_table", "partition_date").count()
    gap_end_date = coalesce(
        date_sub(lead("partition_date").over(date_window), 1), "partition_date"
    )
    gap_filled_counts = (
        counts.withColumn("until", gap_end_date)
        .selectExpr(
            "*", "explode(sequence(0, datediff(until, partition_date))) AS later"
        )
        .selectExpr(
            "source_table",
            "date_add(partition_date, later) AS partition_date",
            "IF(later = 0, count, 0) AS row_count",
        )
    )
    baseline = expr("percentile(nullif(row_count, 0), 0.5)").over(
        date_window.rowsBetween(-7, -1)
    )
    status = f"""CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < {min_ratio} * baseline THEN 'low'
        WHEN row_count > {max_ratio} * baseline THEN 'high' ELSE 'ok' END"""
    return gap_filled_counts.withColumn("baseline", baseline).withColumn(
        "status", expr(status)
    )


def diff_zone_lookups(old_zones: DataFrame, new_zones: DataFrame) -> DataFrame:
    """Return the zone IDs whose distinct records differ, with the change type and the old and new zone names."""
    combined = old_zones.selectExpr(*schemas.ZONE.names, "true AS is_old").union(
        new_zones.selectExpr(*schemas.ZONE.names, "false")
    )
    distinct_zones = (
        combined.filter("locationid IS NOT NULL")
        .groupBy(*schemas.ZONE.names)
        .agg(expr("any(is_old) AS in_old"), expr("any(NOT is_old) AS in_new"))
    )
    change_type = """CASE WHEN NOT any(in_old) THEN 'added' WHEN NOT any(in_new) THEN 'removed'
        WHEN any(in_old != in_new) THEN 'changed' END"""
    changes = distinct_zones.groupBy("locationid").agg(
        expr(f"{change_type} AS change_type"),
        expr("min(zone) FILTER (WHERE in_old) AS old_zone"),
        expr("min(zone) FILTER (WHERE in_new) AS new_zone"),
    )
    return changes.filter("change_type IS NOT NULL")


def unloadable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the source trips that ingestion silently drops, by file month and pickup month.

    Only pickups within the file's own month are loaded, so trips outside that month or without a pickup time are
    neither stored nor quarantined.
    """
    dropped_trips = (
        LandingZone(spark, data_dir)
        .trip_files()
        .filter(f"({IN_FILE_MONTH}) IS NOT TRUE")
    )
    totals = dropped_trips.groupBy(
        "file_month", month_start("tpep_pickup_datetime").alias("month")
    ).agg(count("*").alias("trips"), F.sum(cents("total_amount")).alias("total_cents"))
    reason = """CASE WHEN month IS NULL THEN 'no pickup' WHEN month < date(file_month)
        THEN 'before file month' ELSE 'after file month' END"""
    return totals.select(
        "file_month",
        month_label("month").alias("pickup_month"),
        expr(f"{reason} AS reason"),
        "trips",
        "total_cents",
    )


def partition_content_diff(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each daily trip partition with its source file, counting matched and unmatched rows.

    ``missed_by_count`` flags partitions with different content but the same row count, which a regular load skips.
    """
    landed = LandingZone(spark, data_dir)
    incoming = select_loadable_trips(landed.trip_files())
    stored = conform_to_schema(
        Warehouse(spark, data_dir, warehouse_dir).read(TRIPS), incoming.schema
    )
    return diff_partitions(
        stored,
        incoming,
        [day for month in landed.trip_months() for day in days_in_month(month)],
    )


def partition_volume_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify the daily volume of the raw trip and weather tables as ok, missing, low or high.

    The baseline is the median row count of the non-empty partitions in the previous 7 days. Low (under 0.5x) and
    high (over 1.5x) volumes suggest a partial or duplicate load.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    trips, weather = (
        warehouse.read(raw).select(
            lit(raw.name).alias("source_table"), "partition_date"
        )
        for raw in (TRIPS, WEATHER)
    )
    return check_daily_volume(trips.union(weather))


def zone_lookup_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Preview the next zone load: the IDs it would add, remove or change, and how many stored trips reference each."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    changes = diff_zone_lookups(
        warehouse.read(ZONES), LandingZone(spark, data_dir).zones()
    )
    routes = warehouse.read(TRIPS).groupBy("pulocationid", "dolocationid").count()
    endpoints = routes.selectExpr(
        "explode(array_distinct(array(pulocationid, dolocationid))) locationid", "count"
    )
    trips_per_zone = endpoints.groupBy("locationid").agg(expr("sum(count) AS trips"))
    return changes.join(trips_per_zone, "locationid", "left").fillna({"trips": 0})


def field_inventory(
    downloads: DataFrame, document_id: str, schema: StructType
) -> DataFrame:
    """Profile each field path and type in the well-formed JSON bodies.

    Returns occurrence and document counts, first and last fetch times, and whether `schema` declares the field.
    """
    placeholder_schema = schemas.struct(ignored=schemas.STRING)
    valid_documents = parse_json_documents(downloads, placeholder_schema).filter(
        "document IS NOT NULL"
    )
    values = explode_json_values(
        valid_documents.select(document_id, "fetched_at", "body")
    )
    counts_by_document = values.groupBy(
        "field_path", "json_type", document_id, "fetched_at"
    ).count()
    declared_types = dict(iter_schema_paths(schema))
    map_paths = (
        path
        for path, data_type in declared_types.items()
        if isinstance(data_type, MapType)
    )
    map_conditions = [col("field_path").startswith(f"{path}.") for path in map_paths]
    return counts_by_document.groupBy("field_path", "json_type").agg(
        expr("sum(count) AS occurrences"),
        expr("count(*) AS documents"),
        expr("min(fetched_at) AS first_seen"),
        expr("max(fetched_at) AS last_seen"),
        reduce(or_, map_conditions, col("field_path").isin(*declared_types)).alias(
            "declared"
        ),
    )


def audit_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the weather and map downloads with its JSON types, to show which ones ingestion drops."""
    landed = LandingZone(spark, data_dir)
    sources = {
        "weather_responses": (
            landed.weather_responses(),
            "response_id",
            schemas.WEATHER_DOCUMENT,
        ),
        "poi_extracts": (landed.poi_extracts(), "extract_id", schemas.MAP_DOCUMENT),
    }
    profiles = run_concurrently(
        spark, [partial(field_inventory, *source) for source in sources.values()]
    )
    tagged = (
        fields.select(lit(name).alias("source"), "*")
        for name, fields in zip(sources, profiles, strict=True)
    )
    return reduce(DataFrame.union, tagged)
