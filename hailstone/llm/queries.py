"""Queries that run each corpus operator with production settings on a full table in the data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailstone import scratch
from hailstone.llm import (
    line_duplicates,
    mixing,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    repeated_passages,
    search,
    toxicity,
    warc,
)
from hailstone.llm.corpus import is_held_out, read_table

CHUNK_BYTES = 2**16
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
TOKENIZER_FILE = "byte_bpe_50k.json"


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC to a new directory or scratch space, then read them back and return record metadata."""
    chunks = warc.pages_to_chunks(
        read_table(spark, data_dir, "pages"),
        min_revisit_bytes=1000,
        chunk_bytes=CHUNK_BYTES,
    )
    archives = warc.write_archives(
        chunks, archive_dir or scratch.new_folder(spark, "archives")
    )
    records = warc.describe_records(warc.read_archives(archives, CHUNK_BYTES))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest document id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicates.find_near_duplicate_groups(
        docs, SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 400+ bytes and return per-document removal counts and a hash of the remainder."""
    deduplicated_df = repeated_passages.drop_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and return each document's text and removed line numbers."""
    deduplicated_df = line_duplicates.drop_repeated_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select("doc_id", "text", "removed_lines")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a clause grammar trained without the labels of the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    grammar = toxicity.fit_grammar(docs, _read_training_labels(spark, data_dir))
    return _scores_to_predictions(toxicity.score_toxicity(docs, grammar), 0.5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on each document, with the false rejection rate limited to 5% per language."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdicts_df = quality_rules.screen_documents(docs, labels).verdicts
    return verdicts_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, excluding itself, for each embedding whose id is divisible by 20.

    Components are first quantised by rounding down to multiples of 1/64, which makes scores and ties exact.
    """
    # Components that are non-finite or would overflow BIGINT become null, which excludes the vector from the search.
    quantize_expr = "transform(embedding, x -> IF(abs(64 * double(x)) < 9e18, floor(64 * double(x)), NULL)) AS vector"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantize_expr
    )
    return search.top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = training_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with boosted trees trained without the labels of the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return _scores_to_predictions(
        quality_model.score_quality(docs, _read_training_labels(spark, data_dir)), 0.3
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each piece's position and token id checksum."""
    return sequence_layout(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, with source weights 5, 2, 1, 5, ... and at most two epochs each."""
    return mixing.plan_mix(docs, (5, 2, 1), budget=1.5, max_repeats=2)


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with every token included in the loss. `tokenizer_dir` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    limits = packing.SequenceLimits(tokens=1024, segments=64, loss_tokens=1024)
    pieces = packing.pack_examples(
        packing.documents_to_examples(docs), tokenizer_path, limits, cut_to_fill=True
    )
    return pieces.selectExpr(
        "example_id AS doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "example_tokens AS doc_tokens",
        "sequence_id",
        "offset",
        "example_number",
        "ids",
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
