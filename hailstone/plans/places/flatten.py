"""Flatten map extracts into tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, map_keys, max_by, struct

from hailstone import scratch
from hailstone.operators.json_fields import flatten_objects
from hailstone.operators.places import (
    ELEMENT_COLUMNS,
    VERSION_COLUMNS,
    expand_map_to_columns,
    parse_map_elements,
    parse_full_elements,
)
from hailstone.sources.landed import LandingZone
from hailstone.sources.warehouse import Warehouse


def pivot_map_column(
    df: DataFrame,
    keys: Iterable[str] | None = None,
    column: str = "tags",
    prefix: str = "tags.",
) -> DataFrame:
    """Replace a map column with one column per key, in code-point order. `keys` defaults to all keys in the data."""
    if keys is None:
        keys = (
            key for (key,) in df.select(explode(map_keys(column))).distinct().collect()
        )
    return expand_map_to_columns(df, column, sorted(set(keys)), prefix)


def profile_tags(elements: DataFrame) -> DataFrame:
    """Compute the element count, fill rate, distinct value count and most frequent value for each tag key."""
    # Emit a null-key sentinel row per element to get the total element count in the same pass.
    sentinel = "struct(string(NULL) AS key, '' AS value)"
    tags = elements.selectExpr(
        f"inline(concat(array({sentinel}), coalesce(map_entries(tags), array())))"
    )
    value_counts = tags.filter("value IS NOT NULL").groupBy("key", "value").count()
    key_stats = scratch.save(
        value_counts.groupBy("key").agg(
            expr("sum(count) AS elements"),
            expr("count(*) AS distinct_values"),
            expr("min(struct(-count AS rarity, value)) AS top"),
        )
    )
    total_elements = key_stats.filter("key IS NULL").select("elements").scalar()
    return key_stats.filter("key IS NOT NULL").select(
        expr("key AS tag_key"),
        "elements",
        (col("elements") / total_elements).alias("fill_rate"),
        "distinct_values",
        expr("top.value AS top_value"),
        expr("-top.rarity AS top_value_elements"),
    )


def deduplicate_places(elements: DataFrame) -> DataFrame:
    """Return the latest version of each place, with its occurrence count in ``times_seen``."""
    keyed_elements = elements.filter("element_type IS NOT NULL AND id IS NOT NULL")
    latest = max_by(
        struct("extract_id", "fetched_at", "lat", "lon", "tags"),
        struct(*VERSION_COLUMNS),
    )
    places = keyed_elements.groupBy("element_type", "id").agg(
        latest.alias("newest"), count("*").alias("times_seen")
    )
    return places.select("element_type", "id", "newest.*", "times_seen")


def flatten_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten map elements to long format, with one row per tag. An element without tags still produces one row."""
    elements = parse_map_elements(LandingZone(spark, data_dir).poi_extracts())
    tags = elements.selectExpr(*ELEMENT_COLUMNS, "explode_outer(tags)")
    return tags.selectExpr(
        *ELEMENT_COLUMNS, "concat('tags.', key) AS column_name", "value AS tag_value"
    )


def flatten_pois_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten map elements to wide format, with one column per tag key, such as tags.name.

    Extra fields also become columns. Nested fields use dotted names, such as center.lat.
    """
    elements = scratch.save(
        parse_full_elements(LandingZone(spark, data_dir).poi_extracts())
    )
    return pivot_map_column(
        pivot_map_column(
            flatten_objects(elements, "other_fields"), column="other_fields", prefix=""
        )
    )


def poi_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each map tag's fill rate and values to identify useful tags. Null values are ignored."""
    return profile_tags(parse_map_elements(LandingZone(spark, data_dir).poi_extracts()))


def merge_poi_extracts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate nodes and ways, and publish the latest version of each with all its tags.

    Returns a summary of each stored place, including its occurrence count across the extracts.
    """
    places = deduplicate_places(
        parse_map_elements(LandingZone(spark, data_dir).poi_extracts())
    )
    published = Warehouse(spark, data_dir, warehouse_dir).publish("stg.places", places)
    return published.selectExpr(
        "element_type",
        "id",
        "extract_id",
        "lat",
        "lon",
        "tags['name'] AS name",
        "tags['amenity'] AS amenity",
        "greatest(size(tags), 0) AS tag_count",
        "times_seen",
    )
