"""Hourly weather time series per site, deduplicated to the most recently fetched reading for each hour."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lead,
    row_number,
    to_date,
    unix_date,
    when,
)

from hailstone import scratch
from hailstone.functions.clock import EPOCH, HOUR, time_bucket_index
from hailstone.operators.batches import split_by_fetch_time
from hailstone.operators.cumulative import exact_quantiles
from hailstone.operators.lookup import LookupTable
from hailstone.operators.ranking import latest
from hailstone.operators.weather import (
    get_timestamped_readings,
    parse_weather_documents,
)
from hailstone.periods import Period
from hailstone.sources.landed import LandingZone
from hailstone.sources.table import KeyedTable
from hailstone.sources.warehouse import Warehouse

SITE_KEY = ("request_lat", "request_lon")
READING_KEY = (*SITE_KEY, "ts_utc")
VERSION_COLUMNS = ("fetched_at", "response_id", "hour_index")

_PLAUSIBLE_TEMPERATURE = "abs(temp_c) <= 60"
_GAPS_PER_BLOCK = 16


def extract_readings(responses_df: DataFrame) -> DataFrame:
    """Extract all readings from the responses, with the version columns used for deduplication."""
    return get_timestamped_readings(
        parse_weather_documents(responses_df), *SITE_KEY, "fetched_at", "response_id"
    )


def get_latest_readings(responses_df: DataFrame) -> DataFrame:
    """Return the most recently fetched reading per site and timestamp, even if its values are null."""
    return latest(extract_readings(responses_df), READING_KEY, VERSION_COLUMNS)


def merge_readings(warehouse: Warehouse, responses_df: DataFrame) -> KeyedTable:
    """Upsert readings into the hourly table. An older response never overwrites a newer one."""
    readings_df = extract_readings(responses_df)
    table = warehouse.keyed_table(
        "stg.weather_hourly", readings_df.schema, READING_KEY, to_date("ts_utc")
    )
    table.upsert(readings_df, VERSION_COLUMNS)
    return table


def interpolate_gaps(readings_df: DataFrame, max_hours_apart: int) -> DataFrame:
    """Interpolate each site's missing hourly temperatures between valid readings at most `max_hours_apart` apart.

    Each series is partitioned into time blocks so that no task holds all of it. Readings at the start of a block
    are duplicated into the previous block, because a gap is filled by the block in which it starts.
    """
    block_hours = _GAPS_PER_BLOCK * max_hours_apart
    valid_df = readings_df.filter(
        f"minute(ts_utc) = 0 AND {_PLAUSIBLE_TEMPERATURE}"
    ).select(*SITE_KEY, time_bucket_index("ts_utc", HOUR).alias("hour"), "temp_c")
    current_block, lookback_block = (
        f"floor((hour - {offset}) / {block_hours})" for offset in (0, max_hours_apart)
    )
    blocks_df = valid_df.selectExpr(
        "*", f"explode(sequence({lookback_block}, {current_block})) AS block"
    )
    block_window = Window.partitionBy(*SITE_KEY, "block").orderBy("hour")
    deltas_df = blocks_df.select(
        "*",
        (lead("hour").over(block_window) - col("hour")).alias("apart"),
        (lead("temp_c").over(block_window) - col("temp_c")).alias("rise"),
    )
    gaps_df = deltas_df.filter(
        f"block = {current_block} AND apart BETWEEN 2 AND {max_hours_apart}"
    )
    return gaps_df.selectExpr(
        "*", "explode(sequence(1, apart - 1)) AS later"
    ).selectExpr(
        *SITE_KEY,
        f"timestampadd(HOUR, hour + later, {EPOCH}) AS ts_utc",
        "int(apart - 1) AS gap_hours",
        "round(temp_c + rise * later / apart, 6) AS temp_c",
    )


def summarise_days(readings_df: DataFrame) -> DataFrame:
    """Compute temperature range, rainfall and longest wet spell per site and UTC date, ignoring out-of-range values."""
    group_keys = [*SITE_KEY, "weather_date"]
    cleaned_df = readings_df.selectExpr(
        *READING_KEY,
        "CAST(ts_utc AS DATE) AS weather_date",
        f"IF({_PLAUSIBLE_TEMPERATURE}, temp_c, NULL) AS temp_c",
        "IF(precip_mm >= 0, precip_mm, NULL) AS precip_mm",
        "IF(precip_mm > 0, unix_timestamp(ts_utc), NULL) AS wet_at",
    )
    daily_window = Window.partitionBy(*group_keys).orderBy("ts_utc")
    continues_spell = (col("wet_at") - lag("wet_at").over(daily_window)).eqNullSafe(
        HOUR
    )
    spell_starts_df = cleaned_df.withColumn(
        "opens_at", when(~continues_spell, col("wet_at"))
    )
    spells_df = spell_starts_df.withColumn(
        "wet_since", F.max("opens_at").over(daily_window)
    )
    return spells_df.groupBy(*group_keys).agg(
        expr("count(*) AS readings"),
        expr("min(temp_c) AS min_temp_c"),
        expr("max(temp_c) AS max_temp_c"),
        expr("sum(precip_mm) AS precip_total_mm"),
        expr(
            f"coalesce(int(max(wet_at - wet_since) div {HOUR}) + 1, 0) AS longest_wet_hours"
        ),
    )


def compute_site_deviations(readings_df: DataFrame, max_bias_c: float) -> DataFrame:
    """Aggregate temperature deviations from each timestamp's cross-site median by site and UTC date.

    The median is robust to a faulty site. Timestamps with fewer than three sites are excluded because the outlier
    cannot be identified.
    """
    valid_df = scratch.save(
        readings_df.filter(_PLAUSIBLE_TEMPERATURE).select(*READING_KEY, "temp_c")
    )
    medians_df = exact_quantiles(
        valid_df, ["ts_utc"], "temp_c", {"median_c": 0.5}
    ).filter("value_count >= 3")
    joined_df = LookupTable(medians_df.drop("value_count"), "ts_utc").join(
        valid_df, how="inner"
    )
    daily_bias_df = (
        joined_df.withColumn("gap", expr("temp_c - median_c"))
        .groupBy(*SITE_KEY, expr("CAST(ts_utc AS DATE) AS weather_date"))
        .agg(
            expr("count(*) AS readings"),
            expr("avg(gap) AS bias_c"),
            expr("max(abs(gap)) AS largest_gap_c"),
        )
    )
    return daily_bias_df.withColumn(
        "is_suspect", expr(f"round(abs(bias_c), 6) > {max_bias_c}")
    )


def find_incomplete_ranges(
    responses_df: DataFrame, first_day: date | None = None
) -> DataFrame:
    """Find each site's ranges of consecutive UTC dates with a missing or invalid hourly temperature or precipitation.

    Between its first and last requested dates, a site is expected to cover every date requested for any site. A
    date skipped by only this site is therefore a gap, while a period that was not requested for any site is not.
    """
    ranges_df = (
        responses_df.select("start_date", "end_date")
        .filter("start_date <= end_date")
        .distinct()
    )
    requested_dates_df = ranges_df.selectExpr(
        "explode(sequence(start_date, end_date)) AS day"
    ).filter(Period(first_day).covers("day"))
    site_spans_df = responses_df.groupBy(*SITE_KEY).agg(
        expr("sequence(min(start_date), max(end_date)) AS days")
    )
    calendar_df = site_spans_df.selectExpr(*SITE_KEY, "explode(days) AS day").join(
        requested_dates_df, "day", "left_semi"
    )
    recent_df = responses_df.filter(Period(first_day).covers("end_date"))
    valid_df = get_latest_readings(recent_df).filter(
        f"minute(ts_utc) = 0 AND {_PLAUSIBLE_TEMPERATURE} AND precip_mm >= 0"
    )
    daily_counts_df = valid_df.groupBy(
        *SITE_KEY, expr("CAST(ts_utc AS DATE) AS day")
    ).count()
    coverage_df = calendar_df.join(
        daily_counts_df, [*SITE_KEY, "day"], "left"
    ).withColumn("missing", expr("24 - coalesce(count, 0)"))
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    island_id = unix_date("day") - row_number().over(
        Window.partitionBy(*SITE_KEY).orderBy("day")
    )
    return (
        coverage_df.filter("missing > 0")
        .withColumn("run", island_id)
        .groupBy(*SITE_KEY, "run")
        .agg(
            expr("min(day) AS start_date"),
            expr("max(day) AS end_date"),
            expr("sum(missing) AS missing_hours"),
        )
        .drop("run")
    )


def upsert_weather_hourly(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    fetched_from: date | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert the most recently fetched reading per site and timestamp into the hourly table.

    The backlog is merged in batches by fetch time. Merges are idempotent and independent of batch order.
    Returns the updated table.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    for batch_df in split_by_fetch_time(
        LandingZone(spark, data_dir).weather_responses(), batches, fetched_from
    ):
        table = merge_readings(warehouse, batch_df)
    return table.read().select(*READING_KEY, "temp_c", "precip_mm", "response_id")


def fill_weather_gaps(
    spark: SparkSession, data_dir: str, *, max_hours_apart: int = 48
) -> DataFrame:
    """Estimate each site's missing or out-of-range hourly temperatures by linear interpolation.

    Only interpolated rows are returned. Gaps between readings more than `max_hours_apart` apart are not filled.
    """
    return interpolate_gaps(
        get_latest_readings(LandingZone(spark, data_dir).weather_responses()),
        max_hours_apart,
    )


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max temperature, total precipitation and longest wet spell per site and UTC date.

    Uses the most recently fetched reading for each hour and ignores out-of-range values.
    """
    return summarise_days(
        get_latest_readings(LandingZone(spark, data_dir).weather_responses())
    )


def weather_site_bias(
    spark: SparkSession, data_dir: str, *, max_bias_c: float = 3.0
) -> DataFrame:
    """Compute each site's daily bias from the cross-site median to detect bad temperatures that pass range checks."""
    return compute_site_deviations(
        get_latest_readings(LandingZone(spark, data_dir).weather_responses()),
        max_bias_c,
    )


def weather_refetch_list(
    spark: SparkSession, data_dir: str, *, first_day: date | None = None
) -> DataFrame:
    """List the sites and date ranges to refetch because hourly readings are missing, null or out of range.

    Checks dates from `first_day` onward, or all dates if it is not set.
    """
    return find_incomplete_ranges(
        LandingZone(spark, data_dir).weather_responses(), first_day
    )
