"""Test the built-in queries and pipeline against brute-force references on generated tables, and on edge-case rows."""

import hashlib
import math
import os
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from hailstone.llm import queries, sql
from hailstone.sources.literal import create_literal_df
from tests.compare import to_sorted_tuples
from tests.llm import test_line_duplicates, test_repeated_passages
from tests.llm.samples import documents, labels, split_words
from tests.llm.test_near_duplicates import reference_clusters, reference_simhash
from tests.llm.test_quality import compute_reference_counts

QUERIES = """
    passage_removals deduplicated_lines simhash_groups toxicity_scores quality_verdicts source_mix archived_pages
    nearest_embeddings quality_scores packed_documents
""".split()


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    """Run all queries in a thread pool, since a single query leaves most cores idle on tables this small."""
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(
            lambda query_name: to_sorted_tuples(
                getattr(queries, query_name)(spark, sample_dir)
            ),
            name,
        )
        for name in QUERIES
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def table(sample_dir):
    def read_sorted_rows(name, *columns):
        return sorted(
            zip(
                *pq.read_table(f"{sample_dir}/{name}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_sorted_rows


@pytest.fixture(scope="module")
def texts(table):
    return table("documents", "doc_id", "text")


def test_passage_removals(result, texts):
    expected = test_repeated_passages.compute_reference_removals(texts, 400)
    assert result("passage_removals") == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(texts, expected, strict=True)
    ]


def test_deduplicated_lines(result, texts):
    assert result("deduplicated_lines") == list(
        test_line_duplicates.reference_deduplicate_lines(texts)
    )


def test_simhash_groups(result, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    clusters = reference_clusters(fingerprints.values(), 4)
    first_id_by_cluster = {}
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            first_id_by_cluster.setdefault(clusters[fingerprint], doc_id),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert result("simhash_groups") == expected


@pytest.mark.parametrize(
    ("name", "label", "bar"),
    [("toxicity_scores", "toxic", 0.5), ("quality_scores", "quality", 0.3)],
)
def test_scores_are_accurate_on_held_out_labels(result, table, texts, name, label, bar):
    rows = result(name)
    true_labels = dict(table("labels", "doc_id", label))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id, _ in texts
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= bar) for *_, score, predicted in rows
    )
    assert (
        np.mean(
            [
                predicted == true_labels[doc_id]
                for doc_id, held_out, _, predicted in rows
                if held_out and doc_id in true_labels
            ]
        )
        > 0.95
    )


def test_quality_verdicts(result, table, texts):
    rows = result("quality_verdicts")
    true_labels = dict(table("labels", "doc_id", "quality"))
    counts = [(doc_id, *compute_reference_counts(text)) for doc_id, text in texts]
    assert [row[:7] for row in rows] == [
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in counts
    ]
    assert not any(row[6] and row[7] for row in rows)
    confusion_matrix = Counter(
        (true_labels.get(row[0]), row[7]) for row in rows if not row[6]
    )
    assert (
        confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )


def test_source_mix(result, texts):
    rows = result("source_mix")
    assert [row[:2] for row in rows] == [
        (doc_id, len(split_words(text))) for doc_id, text in texts
    ]
    source_groups = [
        [row for row in rows if row[5] == source]
        for source in sorted({row[5] for row in rows})
    ]
    weights = ([5, 2, 1] * len(source_groups))[: len(source_groups)]
    target_per_weight = max(
        source_rows[0][3] / weight
        for source_rows, weight in zip(source_groups, weights, strict=True)
    )
    assert sum(source_rows[0][3] for source_rows in source_groups) == pytest.approx(
        1.5 * sum(row[1] for row in rows)
    )
    for source_rows, weight in zip(source_groups, weights, strict=True):
        _, sizes, source_sizes, targets, sampled_sizes, *_ = map(
            np.array, zip(*source_rows, strict=True)
        )
        assert (source_sizes == sizes.sum()).all() and targets == pytest.approx(
            min(2 * sizes.sum(), target_per_weight * weight)
        )
        assert (sampled_sizes <= 2 * sizes).all() and abs(
            sampled_sizes.sum() - targets[0]
        ) <= sizes.max() / 2


@pytest.mark.parametrize(
    ("name", "source"),
    [("archived_pages", "pages"), ("nearest_embeddings", "embeddings")],
)
def test_query_matches_reference_sql(result, sample_dir, name, source):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/{source}.parquet").create_view(source)
        assert result(name) == sorted(
            connection.sql(getattr(sql, name.upper())).fetchall()
        )


def test_packed_documents(result, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    tokens_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts
    }
    packed_token_counts = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, sequence_id, *_ in result(
        "packed_documents"
    ):
        assert (start, doc_tokens) == (
            packed_token_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(tokens_by_doc[doc_id][start : start + length])
        packed_token_counts[doc_id] += length
        sequence_lengths[sequence_id] += length
    assert packed_token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.98 * 1024 * len(sequence_lengths)


def test_non_finite_and_null_embeddings_are_excluded(spark, tmp_path):
    rows = [
        (0, [-0.01]),
        (1, [1.0]),
        (20, [math.nan]),
        (2, [math.inf]),
        (3, [None]),
        (40, None),
    ]
    create_literal_df(spark, rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert to_sorted_tuples(queries.nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, -64)
    ]
