"""Load permit downloads into a raw table, using schema evolution to preserve every source field."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    lit,
    sort_array,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from hailstone import schemas
from hailstone.functions.values import quoted
from hailstone.operators.conform import conform_to_schema
from hailstone.sources import files
from hailstone.sources.json_lists import JsonArrayReader, escape_glob_paths
from hailstone.sources.table import Table
from hailstone.sources.warehouse import Warehouse

_LINEAGE_FIELDS = schemas.struct(
    _source_file=schemas.STRING, download_id=schemas.BIGINT
)
# Read all scalars as strings to avoid precision loss and type conflicts between files.
_KNOWN_FIELDS = schemas.struct(**dict.fromkeys(schemas.PERMITS.names, schemas.STRING))


class PermitTable:
    """The ``raw.permits`` table: eight typed columns plus any extra fields, partitioned by download."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._fields_note = files.get_sidecar_path(
            warehouse.path("raw.permits"), "fields"
        )

    def read(self) -> DataFrame:
        """Return all loaded records, with nulls for missing fields."""
        return self._table(self._fields()).read().drop(*_LINEAGE_FIELDS.names)

    def load(self, paths: Sequence[str]) -> None:
        """Load JSON arrays of records from files, directories or glob patterns. Reloading a file replaces its rows.

        Adding fields does not rewrite existing data. A field with conflicting types, such as object and string, is
        stored as a JSON string; only then are previously loaded files reprocessed. Spark rejects field names that
        differ only by case. Files with one record per line are split across tasks.
        """
        reader = JsonArrayReader(self._spark, paths)
        current_schema = self._fields()
        merged_schema = reduce(merged_type, reader.schemas(), current_schema)
        if not _is_additive_change(current_schema, merged_schema):
            loaded_files = (
                self._table(current_schema)
                .read()
                .select("_source_file")
                .distinct()
                .collect()
            )
            reader = JsonArrayReader(
                self._spark,
                escape_glob_paths(reader.files | {path for (path,) in loaded_files}),
            )
        fetched_at = expr("coalesce(try_cast(fetched_at AS TIMESTAMP), _modified_at)")
        metadata_cols = {
            "fetched_at": fetched_at,
            "download_id": xxhash64("_source_file"),
        }
        records = (
            reader.read(merged_schema).withColumns(metadata_cols).drop("_modified_at")
        )
        table = self._table(merged_schema)
        table.replace(conform_to_schema(records, table.schema), clustered=True)
        files.write_sidecar(self._spark, self._fields_note, merged_schema.json())

    def _fields(self) -> StructType:
        schema_json = files.read_sidecar(self._spark, self._fields_note)
        return (
            StructType.fromJson(json.loads(schema_json))
            if schema_json
            else _KNOWN_FIELDS
        )

    def _table(self, source_schema: StructType) -> Table:
        extra_fields = StructType(
            [
                field
                for field in source_schema
                if field.name not in schemas.PERMITS.names
            ]
        )
        return self._warehouse.table(
            "raw.permits",
            StructType([*schemas.PERMITS, *extra_fields, *_LINEAGE_FIELDS]),
            "download_id",
        )


def merged_type(first: DataType, second: DataType) -> DataType:
    """Return a common type for two JSON types, regardless of argument order. Struct fields are sorted by name."""
    if isinstance(first, StructType) and isinstance(second, StructType):
        field_types: dict[str, DataType] = {}
        for field in (*first, *second):
            field_types[field.name] = merged_type(
                field_types.get(field.name, field.dataType), field.dataType
            )
        return schemas.struct(**dict(sorted(field_types.items())))
    if isinstance(first, ArrayType) and isinstance(second, ArrayType):
        return ArrayType(merged_type(first.elementType, second.elementType))
    return schemas.STRING


def with_extra_fields(permits: DataFrame) -> DataFrame:
    """Return the eight permit columns plus a sorted "name=value" array of extra fields, with dotted nested names."""

    def flatten_field(
        name: str, value: Column, data_type: DataType
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from flatten_field(
                    f"{name}.{field.name}", value[field.name], field.dataType
                )
        else:
            yield concat(
                lit(f"{name}="),
                to_json(value) if isinstance(data_type, ArrayType) else value,
            )

    extra_fields = permits.drop(*schemas.PERMITS.names).schema
    entries = [
        entry
        for field in extra_fields
        for entry in flatten_field(field.name, col(quoted(field.name)), field.dataType)
    ]
    non_null_entries = sort_array(array_compact(array(*entries).cast("array<string>")))
    return permits.select(
        *schemas.PERMITS.names, non_null_entries.alias("further_fields")
    )


def ingest_permit_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    pattern: str = "events/*.json",
) -> DataFrame:
    """Load permit downloads from `data_dir`, preserving all fields, and return the raw permit table."""
    table = PermitTable(Warehouse(spark, data_dir, warehouse_dir))
    table.load([f"{data_dir}/{pattern}"])
    return table.read()


def _is_additive_change(old_type: DataType, new_type: DataType) -> bool:
    """Return whether files written with the old type can be read with the new type."""
    if isinstance(old_type, StructType) and isinstance(new_type, StructType):
        return all(
            _is_additive_change(field.dataType, new_type[field.name].dataType)
            for field in old_type
        )
    if isinstance(old_type, ArrayType) and isinstance(new_type, ArrayType):
        return _is_additive_change(old_type.elementType, new_type.elementType)
    return old_type == new_type
