import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from hailstone.llm.collection_bwt import iter_sorted_suffixes
from hailstone.llm.repeated_passages import drop_repeated_passages
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.samples import documents, random_text, with_clashing_columns


def compute_reference_removals(rows, window):
    """Yield each row's ID, removed spans and kept bytes by counting every sliding window."""
    encoded_texts = [(text or "").encode() for _, text, *_ in rows]
    window_counts = Counter(
        hash(encoded[start : start + window])
        for encoded in encoded_texts
        for start in range(len(encoded) - window + 1)
    )
    for (doc_id, *_), encoded in zip(rows, encoded_texts, strict=True):
        removal_mask = bytearray(len(encoded))
        for start in range(len(encoded) - window + 1):
            if window_counts[hash(encoded[start : start + window])] > 1:
                removal_mask[start : start + window] = b"x" * window
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, spans, bytes(
            byte
            for byte, is_removed in zip(encoded, removal_mask, strict=True)
            if not is_removed
        )


def assert_matches_reference(spark, rows, window, **options):
    docs = with_clashing_columns(documents(spark, rows))
    cleaned_df = drop_repeated_passages(docs, window, **options)
    assert cleaned_df.columns == [*docs.columns, "removed_spans", "kept_bytes"]
    assert_same_rows(
        to_sorted_tuples(cleaned_df.select("doc_id", "removed_spans", "kept_bytes")),
        compute_reference_removals(rows, window),
    )


@settings(max_examples=80, deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=9), min_size=1, max_size=7),
    st.sampled_from([1, 2, 5, 64]),
)
def test_suffix_array_bwt_and_lcp_match_brute_force(
    tmp_path_factory, strings, block_rows
):
    strings = sorted(strings, key=len, reverse=True)
    matrix = np.array(
        [string + [0] * (9 - len(string)) for string in strings], np.uint16
    )
    spill_dir = tmp_path_factory.mktemp("suffixes")
    actual = np.concatenate(
        list(
            iter_sorted_suffixes(matrix, LocalFileSystem(), str(spill_dir), block_rows)
        )
    ).tolist()
    suffixes = sorted(
        (string[start:], n, start)
        for n, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    assert actual == [
        (
            strings[n][start - 1] if start else 0,
            len(os.path.commonprefix([prev_suffix, suffix])),
            n,
            start,
        )
        for (prev_suffix, *_), (suffix, n, start) in zip(
            [([],), *suffixes], suffixes, strict=False
        )
    ]
    assert not list(spill_dir.iterdir())


def test_edge_case_rows_match_reference_at_production_window_size(spark):
    passage = random_text("shared", 90, "abcdef")[:400]
    short_passage = random_text("short", 90, "abcdef")[:399]
    long_text = random_text("long", 9000)
    rows = [
        (1, f"<{passage}>"),
        (2, f"{random_text(2, 100)}[{passage}]{short_passage}", None, None),
        (3, f"({short_passage})"),
        (4, "a" * 401),
        (5, "b" * 400),
        (6, long_text + "|" + long_text[15_000:16_000]),
        (7, random_text(7, 80)),
        (7, random_text(7, 80)),
        (7, random_text(8, 80)),
        (None, "é" + random_text(9, 80) + "é"),
        (None, "©" + random_text(9, 80) + "è"),
        (10, None),
        (11, ""),
        (12, "x" * 100_000),
    ]
    assert_matches_reference(spark, rows, 400)


@pytest.mark.parametrize(("window", "max_variants"), [(3, 50), (13, 1), (24, 1000)])
def test_matches_reference_across_window_sizes_and_when_skewed_anchors_are_split(
    spark, no_broadcasts, window, max_variants
):
    rng = random.Random(window)
    fragments = [
        "".join(rng.choices("abcdefghijk", k=rng.randint(5, 30))) for _ in range(12)
    ]
    texts = [
        "".join(
            rng.choice(fragments)[rng.randint(0, 6) :] for _ in range(rng.randint(0, 6))
        )
        for _ in range(60)
    ]
    assert_matches_reference(
        spark, list(enumerate(texts)), window, max_variants=max_variants
    )


def test_no_documents(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []
