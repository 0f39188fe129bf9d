"""Parse and flatten weather documents, whose ``hourly`` struct holds three parallel arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from hailstone import defaults, schemas
from hailstone.functions.clock import local_hour_start, parse_minute
from hailstone.functions.values import evaluate_once
from hailstone.operators.documents import extract_valid_documents
from hailstone.operators.quality import filter_valid_rows
from hailstone.rules import WEATHER_RULES

_ARRAY_LENGTHS_MATCH = """array_size(hourly.time) = array_size(hourly.temperature_2m)
    AND array_size(hourly.time) = array_size(hourly.precipitation)"""
_MEASUREMENT_COLUMNS = ("temp_c", "precip_mm")
_HOURLY_ARRAYS = "hourly.time, hourly.temperature_2m, hourly.precipitation"


def parse_weather_documents(responses: DataFrame) -> DataFrame:
    """Return the responses that contain a complete document, replacing the body with its nine parsed fields."""
    return extract_valid_documents(responses, schemas.WEATHER_DOCUMENT)


def explode_hourly_readings(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per reading: `keep_cols`, ``hour_index``, unparsed ``ts_utc``, ``temp_c`` and ``precip_mm``.

    Documents whose arrays are missing or differ in length produce no rows; arrays are never padded or truncated.
    """
    explode_expr = f"posexplode(arrays_zip({_HOURLY_ARRAYS})) AS (hour_index, hour)"
    exploded = documents.filter(_ARRAY_LENGTHS_MATCH).selectExpr(
        *keep_cols, explode_expr
    )
    return exploded.selectExpr(
        *keep_cols,
        "hour_index",
        "hour.time AS ts_utc",
        "hour.temperature_2m AS temp_c",
        "hour.precipitation AS precip_mm",
    )


def parse_hourly_readings(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Apply `explode_hourly_readings` and parse ``ts_utc`` as a timestamp. Invalid timestamps become null."""
    return explode_hourly_readings(documents, *keep_cols).withColumn(
        "ts_utc", evaluate_once(parse_minute(col("ts_utc")))
    )


def get_timestamped_readings(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the rows from `parse_hourly_readings` that have a valid timestamp."""
    return parse_hourly_readings(documents, *keep_cols).filter("ts_utc IS NOT NULL")


def with_parsed_timestamps(documents: DataFrame) -> DataFrame:
    """Parse ``hourly.time`` in place and add ``well_formed``: true if array lengths match and all timestamps parse."""
    parsed = documents.withColumn(
        "_times", evaluate_once(transform("hourly.time", parse_minute))
    )
    well_formed = F.expr(
        f"{_ARRAY_LENGTHS_MATCH} AND forall(_times, time -> time IS NOT NULL)"
    ).eqNullSafe(True)
    hourly = col("hourly").withField("time", col("_times"))
    return parsed.withColumns({"well_formed": well_formed, "hourly": hourly}).drop(
        "_times"
    )


def split_by_day(documents: DataFrame) -> DataFrame:
    """Split each document into one row per UTC ``weather_date`` between its ``start_date`` and ``end_date``.

    ``hourly`` keeps only that day's entries. The arrays are sliced within the row, which avoids a shuffle and
    preserves their order.
    """
    # Filter only the slice between a day's first and last entries, to keep the cost linear for long documents.
    start_pos = "array_position(_day, weather_date)"
    stop_pos = "size(_day) + 2 - array_position(reverse(_day), weather_date)"
    day_readings = f"filter(slice(_hours, {start_pos}, {stop_pos} - {start_pos}), hour -> hour._day = weather_date)"
    return (
        documents.filter(_ARRAY_LENGTHS_MATCH)
        .withColumn(
            "_day",
            evaluate_once(transform("hourly.time", parse_minute).cast("array<date>")),
        )
        .withColumn("_hours", F.expr(f"arrays_zip({_HOURLY_ARRAYS}, _day)"))
        .withColumn("weather_date", F.expr("explode(array_distinct(_day))"))
        .filter("weather_date BETWEEN start_date AND end_date")
        .withColumn("_hours", F.expr(day_readings))
        .withColumn(
            "hourly",
            F.expr("struct(_hours.time, _hours.temperature_2m, _hours.precipitation)"),
        )
        .drop("_day", "_hours")
    )


def sum_by_local_hour(
    weather: DataFrame, time_zone: str = defaults.TIME_ZONE
) -> DataFrame:
    """Return partial sums and counts of valid rows' readings, keyed by ``local_hour``, as input to `hourly_means`."""
    metrics = {"readings": "1L"}
    for name in _MEASUREMENT_COLUMNS:
        metrics |= {
            f"{name}_sum": f"nanvl({name}, NULL)",
            f"{name}_count": f"IF({name} != double('NaN'), 1L, 0L)",
        }
    readings = explode_hourly_readings(filter_valid_rows(weather, WEATHER_RULES))
    totals = readings.selectExpr(
        "ts_utc", *(f"{expr} AS {name}" for name, expr in metrics.items())
    )
    if not weather.isStreaming:
        # All sites report the same timestamps, so pre-aggregating leaves far fewer strings to parse and convert.
        totals = totals.groupBy("ts_utc").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
    parsed = totals.withColumn(
        "ts_utc", evaluate_once(parse_minute(col("ts_utc")))
    ).filter("ts_utc IS NOT NULL")
    return parsed.select(
        local_hour_start("ts_utc", time_zone).alias("local_hour"), *metrics
    )


def hourly_means() -> list[Column]:
    """Return aggregates for the ``readings`` count and the means, rounded to remove noise from summation order."""
    means = (
        f"round(sum({name}_sum) / nullif(sum({name}_count), 0), 9) AS {name}"
        for name in _MEASUREMENT_COLUMNS
    )
    return [F.expr("coalesce(sum(readings), 0) AS readings"), *map(F.expr, means)]


def aggregate_city_weather(
    weather: DataFrame, time_zone: str = defaults.TIME_ZONE
) -> DataFrame:
    """Return the reading count and mean ``temp_c`` and ``precip_mm`` across all sites for each local hour."""
    return (
        sum_by_local_hour(weather, time_zone).groupBy("local_hour").agg(*hourly_means())
    )
