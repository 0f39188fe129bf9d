"""Parse map documents, whose ``elements`` array contains tagged nodes and ways."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    map_filter,
    to_json,
)
from pyspark.sql.types import ArrayType, VariantType

from hailstone import schemas
from hailstone.functions.values import quoted
from hailstone.operators.documents import extract_valid_documents
from hailstone.operators.ranking import latest

# Place categories that attract taxi trips. Amenities are matched by substring, as in "cafe;theatre".
IS_THEATRE = "contains(tags['amenity'], 'theatre')"
IS_TRANSIT_STOP = "(tags['amenity'] RLIKE 'bus_station|ferry_terminal')"
IS_AIRFIELD = "(tags['aeroway'] = 'aerodrome')"
IS_TRIP_ATTRACTOR = f"({IS_THEATRE} OR {IS_TRANSIT_STOP} OR {IS_AIRFIELD})"

ELEMENT_COLUMNS = ("extract_id", "element_index", "element_type", "id", "lat", "lon")
VERSION_COLUMNS = ("fetched_at", "extract_id", "element_index")


def parse_map_elements(extracts: DataFrame) -> DataFrame:
    """Return one row per element of each valid document, with `ELEMENT_COLUMNS`, ``fetched_at`` and ``tags``."""
    documents = extract_valid_documents(extracts, schemas.MAP_DOCUMENT)
    exploded = documents.selectExpr(
        "extract_id", "fetched_at", "posexplode(elements) AS (element_index, e)"
    )
    return exploded.selectExpr(*VERSION_COLUMNS, "e.*").withColumnRenamed(
        "type", "element_type"
    )


def parse_full_elements(extracts: DataFrame) -> DataFrame:
    """Return `ELEMENT_COLUMNS` and ``tags`` as in `parse_map_elements`, plus all ``other_fields`` as variants."""
    documents = extract_valid_documents(
        extracts, schemas.struct(elements=ArrayType(VariantType()))
    )
    exploded = documents.selectExpr(
        "extract_id", "posexplode(elements) AS (element_index, e)"
    )
    fields = expr("CAST(e AS map<string, variant>)")
    other_fields = map_filter(
        fields, lambda key, _: ~key.isin(schemas.MAP_ELEMENT.names)
    )
    parsed = exploded.withColumns(
        {"e": col("e").try_cast(schemas.MAP_ELEMENT), "other_fields": other_fields}
    )
    return parsed.select(
        "extract_id", "element_index", "e.*", "other_fields"
    ).withColumnRenamed("type", "element_type")


def get_latest_located_nodes(extracts: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return ``id``, ``lat``, ``lon`` and `extra_exprs` for each node whose latest version has coordinates.

    `extra_exprs` are evaluated before deduplication to avoid shuffling unused tags.
    """
    nodes = parse_map_elements(extracts).filter(
        "element_type = 'node' AND id IS NOT NULL"
    )
    latest_nodes = latest(
        nodes.selectExpr("id", "lat", "lon", *extra_exprs, *VERSION_COLUMNS),
        ["id"],
        VERSION_COLUMNS,
    )
    return latest_nodes.drop(*VERSION_COLUMNS).filter(
        "lat IS NOT NULL AND lon IS NOT NULL"
    )


def expand_map_to_columns(
    df: DataFrame, column: str, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Replace a map of strings with one ``<prefix><key>`` column per key, null where the key is missing.

    Unless the session is case-sensitive, Spark can neither select nor write columns whose names differ only in
    case. Later colliding names therefore get a suffix: ``<prefix><key>#2`` and so on.
    """
    case_sensitive = (
        df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
    )
    normalise = str if case_sensitive else str.casefold
    base_df = df.drop(column)
    output_names = {normalise(name): name for name in base_df.columns}
    for key in keys:
        name, suffix = f"{prefix}{key}", 1
        while normalise(name) in output_names:
            suffix += 1
            name = f"{prefix}{key}#{suffix}"
        output_names[normalise(name)] = name
    if not keys:
        return base_df
    # A JSON round trip processes only the keys present in each row, avoiding a map lookup for every column.
    schema = schemas.struct(**dict.fromkeys(keys, schemas.STRING))
    corrupt_record_col = max(keys, key=len) + "_"
    values = from_json(
        to_json(column), schema, {"columnNameOfCorruptRecord": corrupt_record_col}
    )
    return df.select(*map(quoted, base_df.columns), inline(array(values))).toDF(
        *output_names.values()
    )
