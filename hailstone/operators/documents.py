"""Parse a column of JSON documents and detect malformed or truncated downloads."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, size, when
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from hailstone.functions.values import evaluate_once
from hailstone.schemas import struct

_MARKER = f"end_{uuid.uuid4().hex}"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_json_documents(
    df: DataFrame, schema: StructType, body_col: str = "body"
) -> DataFrame:
    """Parse `body_col` into a ``document`` struct, which is null unless the body is exactly one valid JSON object.

    Missing keys become null and keys outside the schema are dropped.
    """
    # Spark's parser ignores anything after the first value, so wrap the body in an array followed by a sentinel that
    # the input cannot forge. The body is valid only if the parsed array has exactly these two elements.
    wrapper_schema = struct(
        **{_MARKER: ArrayType(struct(schema, **{_MARKER: BooleanType()}))},
        broken=StringType(),
    )
    wrapped_json = concat(
        lit(f'{{"{_MARKER}":['), body_col, lit(f',{{"{_MARKER}":true}}]}}')
    )
    parsed = df.withColumn(
        "_parsed", evaluate_once(from_json(wrapped_json, wrapper_schema, _STRICT_JSON))
    )
    entries = col(f"_parsed.{_MARKER}")
    is_valid = (
        (size(entries) == 2) & get(entries, 1)[_MARKER] & col("_parsed.broken").isNull()
    )
    return parsed.withColumn(
        "document", when(is_valid, get(entries, 0).dropFields(_MARKER))
    ).drop("_parsed")


def extract_valid_documents(
    df: DataFrame, schema: StructType, body_col: str = "body"
) -> DataFrame:
    """Keep rows whose body is a valid JSON object, replacing `body_col` with its top-level fields."""
    parsed = parse_json_documents(df, schema, body_col).filter("document IS NOT NULL")
    return parsed.select(
        *(name for name in df.columns if name != body_col), "document.*"
    )
