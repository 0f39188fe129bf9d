"""Traverse arbitrarily nested JSON values, one level at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, map_entries
from pyspark.sql.types import ArrayType, DataType, StructType

from hailstone import scratch
from hailstone.operators.layout import ensure_parallelism

_CHILDREN_SQL = """inline(IF(
    json_type = 'array',
    transform(CAST(value AS array<variant>), entry -> struct(field_path || '[]' AS field_path, entry AS value)),
    transform(
        map_entries(CAST(value AS map<string, variant>)),
        member -> struct(concat_ws('.', field_path, member.key) AS field_path, member.value AS value)
    )
))"""
_JSON_TYPE_SQL = """CASE left(schema_of_variant(value), 4)
    WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array' WHEN 'STRI' THEN 'string'
    WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END"""


def explode_json_values(documents: DataFrame, body_col: str = "body") -> DataFrame:
    """Explode each JSON object into one row per nested value, with ``field_path``, ``json_type`` and the other columns.

    Paths are dot-separated keys, with "[]" for array elements. Only objects and arrays are materialised between levels.
    """
    other_cols = [name for name in documents.columns if name != body_col]
    root_exprs = [
        "string(NULL) AS field_path",
        f"parse_json({body_col}) AS value",
        "'object' AS json_type",
    ]
    containers = documents.selectExpr(*other_cols, *root_exprs)
    levels = []
    count = 1
    while count:
        children = containers.selectExpr(*other_cols, _CHILDREN_SQL).withColumn(
            "json_type", expr(_JSON_TYPE_SQL)
        )
        levels.append(children.drop("value"))
        nested, count = scratch.save_and_measure(
            children.filter("json_type IN ('object', 'array')"), F.count("*")
        )
        containers = ensure_parallelism(nested)
    return reduce(DataFrame.union, levels)


def flatten_objects(df: DataFrame, column: str) -> DataFrame:
    """Flatten a map of variants into a map of strings, with dotted keys for nested objects. Arrays stay as JSON.

    The column is scanned once per nesting level, so `df` should be materialised.
    """
    members = "map_entries(try_cast(entry.value AS map<string, variant>))"
    children = f"transform({members}, member -> struct(entry.key || '.' || member.key AS key, member.value AS value))"
    df = df.withColumn(column, map_entries(column))
    while not df.filter(f"exists({column}, entry -> {members} IS NOT NULL)").isEmpty():
        df = df.withColumn(
            column,
            expr(
                f"flatten(transform({column}, entry -> nvl({children}, array(entry))))"
            ),
        )
    # A key containing a dot can collide with a flattened nested key. Keep the first occurrence.
    deduplicated = f"filter({column}, (entry, number) -> array_position({column}.key, entry.key) = number + 1)"
    return df.withColumn(
        column,
        expr(
            f"transform_values(map_from_entries({deduplicated}), (_, v) -> string(v))"
        ),
    )


def iter_schema_paths(
    data_type: DataType, path: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Recursively yield the path and type of every field and array element in a schema."""
    if path:
        yield path, data_type
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_schema_paths(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from iter_schema_paths(data_type.elementType, f"{path}[]")
