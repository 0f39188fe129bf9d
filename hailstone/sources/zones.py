"""Read the zone lookup CSV from a file or from a DataFrame of its lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, from_csv, inline, regexp_replace

from hailstone.schemas import STRING, ZONE, struct
from hailstone.sources.text import CSV_DIALECT

# Missing-value markers written by spreadsheets and dataframe libraries. Treated as null even when quoted.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_FIELDS = struct(**dict.fromkeys(ZONE.names, STRING))


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one zone per data line from a CSV file or directory. Columns are matched by position."""
    return _cast_fields(
        spark.read.schema(_FIELDS).options(header=True, **CSV_DIALECT).csv(path)
    )


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse zones from rows of ``line_no`` and ``line_text``, treating the lowest-numbered line as the header."""
    header_line_no = lines.select(F.min("line_no")).scalar()
    data_lines = lines.filter(col("line_no") > header_line_no).select(
        regexp_replace("line_text", r"\r\z", "").alias("text")
    )
    fields = from_csv("text", _FIELDS.simpleString(), CSV_DIALECT)
    return _cast_fields(
        data_lines.filter("trim(text) != ''").select(inline(array(fields)))
    )


def _cast_fields(df: DataFrame) -> DataFrame:
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    normalized = df.selectExpr(
        *(f"IF({name} IN ({tokens}), NULL, {name}) AS {name}" for name in ZONE.names)
    )
    location_id_sql = "CASE WHEN locationid RLIKE '^[+-]?[0-9]+$' THEN try_cast(locationid AS BIGINT) END"
    return normalized.withColumn("locationid", expr(location_id_sql))
