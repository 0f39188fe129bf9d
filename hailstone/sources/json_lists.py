"""Read files that each contain a JSON array of records, splitting a file across tasks when its layout allows."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    expr,
    from_json,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

_OPTIONS = {"primitivesAsString": "true", "mode": "FAILFAST"}
_RECORD_PATTERN = r"(?s)\{.*\}"
_LINE_PATTERN = r"^[\[,]?r?[,\]]?$"


class JsonArrayReader:
    """Reads JSON arrays from files, folders or glob patterns, with all primitive values as strings.

    Files with one record per line are split across tasks. Others are parsed in multiline mode and fail if malformed.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str]) -> None:
        self._spark, self._paths = spark, list(paths)
        layouts = _detect_layouts(self._lines(self._paths)).collect()
        self.files = {path for path, _ in layouts}
        self._by_line = {path for path, is_splittable in layouts if is_splittable}

    def schemas(self) -> list[StructType]:
        """Infer one schema for each layout present: record-per-line and multiline."""
        inferred_schemas = []
        if self._by_line:
            records_df = self._records(self._by_line).select("record")
            json_dataset = getattr(records_df._jdf, "as")(
                self._spark._jvm.org.apache.spark.sql.Encoders.STRING()
            )
            inferred_schemas.append(
                DataFrame(
                    self._spark.read.options(**_OPTIONS)._jreader.json(json_dataset),
                    self._spark,
                ).schema
            )
        if multiline_paths := self.files - self._by_line:
            inferred_schemas.append(
                self._whole(escape_glob_paths(multiline_paths)).schema
            )
        return inferred_schemas

    def read(self, schema: StructType) -> DataFrame:
        """Read all records, adding the ``_source_file`` and ``_modified_at`` file metadata columns."""
        parsed_record = from_json("record", schema, _OPTIONS)
        splittable_paths = self._by_line
        dfs = []
        if splittable_paths:
            # For objects or arrays read as strings, only the file reader preserves formatting and numeric precision.
            raw_count, parsed_count = (
                regexp_count(json_col, lit(r'"[\[{]'))
                for json_col in ("record", to_json(parsed_record))
            )
            fallback_files_df = (
                self._records(splittable_paths)
                .filter(raw_count != parsed_count)
                .select("_source_file")
                .distinct()
            )
            splittable_paths = splittable_paths - {
                path for (path,) in fallback_files_df.collect()
            }
        if splittable_paths:
            records_df = self._records(splittable_paths).withColumn(
                "record", parsed_record
            )
            dfs.append(records_df.select("record.*", "_source_file", "_modified_at"))
        if multiline_paths := (
            escape_glob_paths(self.files - splittable_paths)
            if splittable_paths
            else self._paths
        ):
            dfs.append(
                self._whole(multiline_paths, schema).select(
                    "*", *_file_metadata_columns()
                )
            )
        return reduce(DataFrame.union, dfs)

    def _whole(self, paths: list[str], schema: StructType | None = None) -> DataFrame:
        return self._spark.read.options(multiLine=True, **_OPTIONS).json(paths, schema)

    def _lines(self, paths: list[str]) -> DataFrame:
        record = regexp_extract("value", _RECORD_PATTERN, 0).alias("record")
        return self._spark.read.text(paths).select(
            "value", record, "_metadata.file_block_start", *_file_metadata_columns()
        )

    def _records(self, paths: Iterable[str]) -> DataFrame:
        return self._lines(escape_glob_paths(paths)).filter(col("value").contains("{"))


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that each path matches literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in sorted(paths)]


def _detect_layouts(lines_df: DataFrame) -> DataFrame:
    """Return each file and whether it is a single complete JSON array with every record on its own line."""
    shape = regexp_replace(regexp_replace("value", _RECORD_PATTERN, "r"), r"[ \t]", "")
    line_position = struct("file_block_start", monotonically_increasing_id())
    shapes_df = lines_df.withColumns({"shape": shape, "place": line_position}).filter(
        "shape != ''"
    )
    # The second length check also detects a line that closes the array and starts another.
    length_sql, padded_length_sql = (
        f"json_array_length('[' || record || '{suffix}')" for suffix in ("]", ",0]")
    )
    is_single_record = expr(
        f"IF(contains(shape, 'r'), record != '' AND {length_sql} <=> 1 AND {padded_length_sql} <=> 2, true)"
    )
    open_count, close_count, comma_count, record_count = (
        F.sum(regexp_count("shape", lit(re.escape(token)))) for token in "[],r"
    )
    is_bracketed = min_by("shape", "place").startswith("[") & max_by(
        "shape", "place"
    ).endswith("]")
    is_array = (
        is_bracketed
        & (open_count == 1)
        & (close_count == 1)
        & (comma_count == record_count - 1)
    )
    return shapes_df.groupBy("_source_file").agg(
        is_array & bool_and(col("shape").rlike(_LINE_PATTERN) & is_single_record)
    )


def _file_metadata_columns() -> list[Column]:
    return [
        expr("url_decode(replace(_metadata.file_path, '+', '%2B')) AS _source_file"),
        expr("_metadata.file_modification_time AS _modified_at"),
    ]
