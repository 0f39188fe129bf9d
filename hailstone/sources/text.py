"""Read and write CSV and JSON directories with lossless round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hailstone.sources import files

# Spark's default timestamp formats only have millisecond precision.
TIME_FORMATS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_OPTIONS = {
    "csv": {
        **TIME_FORMATS,
        **CSV_DIALECT,
        "header": "true",
        "lineSep": "\n",
        "multiLine": "true",
    },
    "json": TIME_FORMATS,
}
FORMATS = tuple(_OPTIONS)

# Multiline CSV files are not splittable across tasks, so limit the size of each file.
_ROWS_PER_FILE = 1_000_000


def write_text(df: DataFrame, path: str, file_format: str) -> None:
    """Overwrite `path` with UTF-8 text, as either CSV with a header or JSON Lines.

    In CSV, null is written as an empty field and an empty string as a pair of quotes.
    """
    options = {**_get_format_options(file_format), "maxRecordsPerFile": _ROWS_PER_FILE}
    files.check_replaceable(df.sparkSession, path)
    df.write.format(file_format).mode("overwrite").options(**options).save(path)


def read_text(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read the output of `write_text`, failing on any record that doesn't match the schema."""
    # The CSV reader converts any value equal to nullValue to null, even if quoted. Use a random sentinel
    # that appears in no file, so that only unquoted empty fields become null.
    options = {
        **_get_format_options(file_format),
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.format(file_format).schema(schema).options(**options).load(path)


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in _OPTIONS:
        raise ValueError(
            f"Unknown text format {file_format!r}; choose from {', '.join(FORMATS)}."
        )
    return _OPTIONS[file_format]
