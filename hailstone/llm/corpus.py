"""Read corpus tables and join narrow per-document annotations back to them.

Where possible, operators shuffle annotations instead of document text. Annotations are keyed by ``doc_id`` and
``doc_hash``, so rows with null or duplicate ids can still be distinguished by content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, crc32, lit, struct, xxhash64

from hailstone.operators.layout import ensure_parallelism
from hailstone.operators.lookup import LookupTable

DOCUMENT_KEY = ("doc_id", "doc_hash")
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def prepare_for_python_udf(df: DataFrame) -> DataFrame:
    """Prepare a text scan for Python UDFs by parallelising it across cores and limiting the Arrow batch size.

    Spark's default batch is 10,000 rows, and the JVM and Python each hold several copies of it. This caps the
    session's Arrow batches at 4 MiB unless a limit is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, str(4 * 2**20)))
    return ensure_parallelism(df)


def encode_utf8(column: str | Column = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(text.cast("binary"), lit(b""))


def doc_hash(*extra_cols: str) -> Column:
    """Hash ``doc_id``, ``text`` and any extra columns that an annotation depends on."""
    return xxhash64("doc_id", "text", *map(group_key, extra_cols)).alias("doc_hash")


def group_key(column: str) -> Column:
    """Build a null-safe join key that encodes null as a distinct value."""
    return coalesce(concat(lit("="), col(column).cast("string")), lit("null"))


def join_annotations(
    docs_df: DataFrame, annotations_df: DataFrame, *extra_cols: str, how: str = "left"
) -> DataFrame:
    """Join `annotations_df`, which must have at most one row per document, to `docs_df`.

    `extra_cols` lists the extra columns in the annotations' ``doc_hash``. Annotation columns replace existing columns
    of the same name. Text is shuffled only if the measured size of the annotations is too large to broadcast.
    """
    annotation_cols = [
        name for name in annotations_df.columns if name not in DOCUMENT_KEY
    ]
    non_null_id = coalesce("doc_id", lit(0)).alias("doc_id")
    lookup = LookupTable(
        annotations_df.select(non_null_id, "doc_hash", *annotation_cols), *DOCUMENT_KEY
    )
    joined_df = lookup.join(
        docs_df.select(struct("*").alias("_row"), non_null_id, doc_hash(*extra_cols)),
        how=how,
    )
    doc_cols = [
        col("_row")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in annotation_cols
    ]
    return joined_df.select(*doc_cols, *annotation_cols)


def is_held_out(num_folds: int = 5) -> Column:
    """Check whether ``doc_id`` hashes to the held-out test fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        0
    )


def get_valid_labels(labels_df: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping nulls, other values and ids with conflicting labels."""
    typed_df = labels_df.select("doc_id", col(column).cast("int").alias("label"))
    valid_df = typed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges_df.filter("label = highest").drop("highest")
