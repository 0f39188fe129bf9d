import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailstone import scratch
from hailstone.llm import line_links, line_similarity
from hailstone.llm.batches import map_groups, run_bounds, splitmix64, argsort_rows
from hailstone.llm.line_duplicates import build_block_masks, drop_repeated_lines
from hailstone.llm.line_similarity import (
    ANCHOR_BITS,
    ANCHORS,
    are_plainly_similar,
    are_similar,
    line_anchors,
    line_fingerprints,
    may_be_similar,
    normalise,
    normalise_lines,
    is_within_edit_distance,
)
from hailstone.sources import files
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.samples import (
    find_connected_components,
    documents,
    random_text,
    with_clashing_columns,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def find_similar_pairs(lines, min_similarity):
    """Yield every similar pair. Candidate pruning is lossless, because an edit changes at most three trigrams."""
    lines, inverted_index = sorted(
        (line.decode() for line in lines), key=len
    ), defaultdict(list)
    lengths = np.array(list(map(len, lines)))
    for n, line in enumerate(lines):
        max_edits = int((1 - min_similarity) * len(line) + 1e-9)
        postings = []
        for trigram, count in Counter(
            line[pos : pos + 3] for pos in range(len(line) - 2)
        ).items():
            for occurrence in range(count):
                postings += inverted_index[trigram, occurrence]
                inverted_index[trigram, occurrence].append(n)
        overlap = np.bincount(np.array(postings, int), minlength=n)
        for candidate in np.flatnonzero(
            (lengths[:n] >= len(line) - max_edits)
            & (overlap >= len(line) - 2 - 3 * max_edits)
        ):
            if are_similar(lines[candidate], line, min_similarity):
                yield lines[candidate].encode(), line.encode()


def reference_deduplicate_lines(rows, min_similarity=0.8):
    """Yield (ID, deduplicated text, removed line numbers) per row using an all-pairs search. IDs must be unique."""
    lines_by_doc = {doc_id: text.split("\n") for doc_id, text in sorted(rows)}
    lines = sorted(
        {
            normalise(line.encode())
            for doc_lines in lines_by_doc.values()
            for line in doc_lines
        }
        - {b""}
    )
    components = find_connected_components(
        lines, find_similar_pairs(lines, min_similarity)
    )
    seen = set()
    for doc_id, doc_lines in lines_by_doc.items():
        removed = []
        for line_no, line in enumerate(doc_lines):
            if component := components.get(normalise(line.encode())):
                removed += [line_no] * (component in seen)
                seen.add(component)
        yield doc_id, "\n".join(
            line for line_no, line in enumerate(doc_lines) if line_no not in removed
        ), removed


@settings(max_examples=500, deadline=None)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14))
def test_edit_distance_check_is_exact_at_every_limit(left, right):
    distance = edit_distance(left, right)
    assert [is_within_edit_distance(left, right, limit) for limit in range(15)] == [
        distance <= limit for limit in range(15)
    ]


@pytest.mark.parametrize("seed", range(10))
def test_edit_distance_check_is_exact_with_long_common_substrings(seed):
    rng = random.Random(seed)
    words = random_text(seed, 30, "ab").split()
    left, right = (
        " ".join(word for word in words if rng.random() < 0.9) for _ in range(2)
    )
    distance = edit_distance(left, right)
    assert [is_within_edit_distance(left, right, limit) for limit in range(150)] == [
        distance <= limit for limit in range(150)
    ]


@pytest.mark.parametrize("similarity", [0.5, 0.8, 1])
def test_prefilter_keeps_every_similar_pair(similarity):
    rng, lines = random.Random(4), []
    for n in range(300):
        line = edited = random_text(n, rng.choice([1, 3, 8, 16, 60, 500]))
        for _ in range(int((1 - similarity) * len(line) + 1e-9)):
            pos = rng.randrange(len(edited) // (1 + n % 4) + 1)
            edited = edited[:pos] + "0" * (n % 3 > 0) + edited[pos + (n % 3 < 2) :]
        lines += [line, edited]
    left_idx = np.arange(0, len(lines), 2)
    assert may_be_similar(lines, left_idx, left_idx + 1, similarity).all()
    assert not may_be_similar(
        [random_text(1, 60), random_text(2, 60)], left_idx[:1], left_idx[:1] + 1, 0.8
    ).any()


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95])
def test_fast_paths_are_consistent_with_exact_check(similarity):
    # Each synthetic line is followed by a copy that is shifted and mutated to near the similarity threshold.
    rng, lines = random.Random(5), []
    for n in range(600):
        line = random_text(n, 150, "abcdé")[
            : rng.choice([9, 62, 63, 64, 126, 127, 400, 700])
        ]
        num_edits = round((1 - similarity) * len(line) * rng.uniform(0.5, 1.5))
        shift = rng.randint(0, num_edits // 2)
        edited = (
            "0" * shift + line[: len(line) - shift]
            if n % 2
            else line[shift:] + "0" * shift
        )
        for i in rng.choices(range(len(line)), k=num_edits - 2 * shift):
            edited = edited[:i] + rng.choice(["", " ", "0", "00"]) + edited[i + 1 :]
        lines += [line, edited]
    left_idx = np.arange(0, len(lines), 2)
    for i, is_candidate in zip(
        left_idx, may_be_similar(lines, left_idx, left_idx + 1, similarity), strict=True
    ):
        args = (lines[i], lines[i + 1], similarity)
        assert are_plainly_similar(*args) <= are_similar(*args) <= is_candidate


def test_prefilter_rejects_long_repetitive_lines_with_common_prefix():
    lines = ["to " * 2000 + f"{word} " * 2000 for word in ("be", "as")]
    assert not may_be_similar(lines, np.array([0]), np.array([1]), 0.8).any()


@pytest.mark.parametrize("letters", ["ab", "abcdefghijé"])
@pytest.mark.parametrize("similarity", [0, 0.6, 0.8, 0.95])
def test_prefilter_keeps_pairs_with_shifts_and_new_characters_at_edit_limit(
    letters, similarity
):
    # Each synthetic line is followed by a copy mutated with the maximum number of edits allowed.
    rng, lines = random.Random(6), []
    for n in range(1500):
        line = edited = random_text(n, 120, letters)[: rng.randint(1, 600)]
        max_edits = int((1 - similarity) * len(line) + 1e-9)
        insertions = rng.randint(0, max_edits // 2)
        deletions = rng.randint(insertions, max_edits - insertions)
        for delete_len, insert_len in [
            (deletions, 0),
            (0, insertions),
            *[(1, 1)] * (max_edits - insertions - deletions),
        ]:
            pos = rng.choice([0, rng.randint(0, len(edited)), len(edited)])
            pos = max(0, min(pos, len(edited) - delete_len))
            edited = edited[:pos] + "0" * insert_len + edited[pos + delete_len :]
        lines += [line, edited or "0"]
    left_idx = np.arange(0, len(lines), 2)
    assert may_be_similar(lines, left_idx, left_idx + 1, similarity).all()


def test_suffix_characters_prune_unrelated_pairs_before_second_sweep(monkeypatch):
    original_sweep = line_similarity._sweep
    sweep_sizes = []

    def spy_sweep(places, rows, band, carries):
        sweep_sizes.append(len(rows))
        original_sweep(places, rows, band, carries)

    monkeypatch.setattr(line_similarity, "_sweep", spy_sweep)
    lines = [random_text(n, 80)[:400] for n in range(1000)]
    left_idx = np.arange(0, 1000, 2)
    assert not may_be_similar(lines, left_idx, left_idx + 1, 0.8).any()
    assert 0 < sum(sweep_sizes) < 1.2 * len(left_idx)


def plain_anchors(line, width=16):
    code_points = [ord(char) for char in f"\n\n\n{line}\n\n\n"]
    factors = [
        pow(0x9E3779B97F4A7C15, power, 2**64) for power in reversed(range(width))
    ]
    shingles = (
        zip(code_points[pos : pos + width], factors, strict=True)
        for pos in range(len(code_points) - width + 1)
    )
    hashes = [
        sum(code * factor for code, factor in shingle) % 2**64 for shingle in shingles
    ]
    return sorted(
        set((splitmix64(np.array(hashes, np.uint64)) >> (64 - ANCHOR_BITS)).tolist())
    )[:ANCHORS]


def test_anchors_are_smallest_distinct_hashes_even_for_repetitive_lines():
    lines = [
        random_text(n, num_words) * repeats
        for n in range(20)
        for num_words, repeats in [(14, 1), (90, 1), (9, 30), (1, 200)]
    ]
    rows, anchors = line_anchors(lines, 0.8, [4])
    assert [sorted(anchors[rows == row].tolist()) for row in range(len(lines))] == list(
        map(plain_anchors, lines)
    )


def test_anchor_selection_sorts_few_shingles_of_long_lines(monkeypatch):
    lines = [random_text(n, 300) for n in range(200)]
    key_counts = []

    def spy_run_bounds(keys):
        key_counts.append(len(keys))
        return run_bounds(keys)

    monkeypatch.setattr(line_similarity, "run_bounds", spy_run_bounds)
    assert len(line_anchors(lines, 0.8, [4])[1]) == ANCHORS * len(lines)
    assert 0 < sum(key_counts) < sum(map(len, lines)) / 10


def reference_normalise(line):
    casefolded = line.decode(errors="replace").casefold()
    return b" ".join(
        "".join(" " if char in string.punctuation else char for char in casefolded)
        .encode()
        .split()
    )


# The last two entries are intentionally invalid UTF-8.
TEXT_PIECES = [
    *map(str.encode, "aZ.- \n\t\r\v\f\x00\x1c\x85\xa0ßΣİ"),
    b"\xc3",
    b"\xe2\x82",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_PIECES), max_size=25).map(b"".join),
        min_size=1,
        max_size=5,
    )
)
def test_batch_normalisation_matches_per_line_normalisation(texts):
    lines = [
        (row, *numbered_line)
        for row, text in enumerate(texts)
        for numbered_line in enumerate(text.split(b"\n"))
    ]
    expected = [
        (row, line_no, normalised)
        for row, line_no, line in lines
        if (normalised := reference_normalise(line))
    ]
    assert list(zip(*normalise_lines(texts), strict=True)) == expected
    assert all(normalise(line) == reference_normalise(line) for *_, line in lines)


@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 2**60, 2**63 - 1, -1]), st.integers(0, 2)),
        max_size=20,
    )
)
def test_argsort_rows_is_stable_for_keys_of_any_magnitude(rows):
    order = argsort_rows(*np.array(rows, np.int64).reshape(-1, 2).T)
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


def test_similarity_threshold_is_inclusive():
    assert are_similar("abcdefghij", "abXdefgYij", 0.8)
    assert not are_similar("abcdefghij", "abXdZfgYij", 0.8)


def test_fingerprints_are_simhash_of_distinct_shingles():
    lines = [b"a", b"ha ha ha ha ha", random_text(1, 400).encode(), "é".encode()]
    for line, fingerprint in zip(lines, line_fingerprints(lines).tolist(), strict=True):
        padded = b"\n\n\n" + line + b"\n\n\n"
        shingles = {
            int.from_bytes(padded[pos : pos + 4], "little")
            for pos in range(len(padded) - 3)
        }
        hashes = splitmix64(np.array(list(shingles), np.uint64)).tolist()
        assert fingerprint == sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )


@pytest.mark.parametrize("key_blocks", [1, 2, 3])
def test_fingerprints_within_hamming_distance_match_under_some_mask(key_blocks):
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)],
        np.uint64,
    )
    assert (differences[:, None] & build_block_masks(3, key_blocks) == 0).any(1).all()


@pytest.mark.parametrize(
    ("key_blocks", "slice_rows", "similarity"), [(None, 8192, 0.985), (2, 6, 0.8)]
)
def test_keeps_one_line_per_connected_component(
    spark, key_blocks, slice_rows, similarity
):
    rng = random.Random(2)
    lines = [random_text(n, 30) for n in range(6)]
    for _ in range(120):
        line, pos = rng.choice(lines), rng.randrange(150)
        lines.append(line[:pos] + "q" * rng.randint(0, 4) + line[pos + 1 :])
    rows = [(n, "\n".join(rng.sample(lines, 4))) for n in range(40)]
    options = {
        "key_blocks": key_blocks,
        "slice_rows": slice_rows,
        "min_similarity": similarity,
    }
    actual = to_sorted_tuples(
        drop_repeated_lines(documents(spark, rows), **options).select(
            "doc_id", "text", "removed_lines"
        )
    )
    assert actual == list(reference_deduplicate_lines(rows, min_similarity=similarity))
    assert actual != list(reference_deduplicate_lines(rows, min_similarity=1))


@pytest.mark.parametrize("similarity", [0.8, 0.7])
def test_removes_near_duplicates_with_distant_fingerprints(spark, similarity):
    # Each synthetic line is followed by a copy with one character and some words replaced.
    rng, rows = random.Random(3), []
    for n, num_words in enumerate([1, 2, 3, 5, 7, 10, 20, 60, 200] * 6):
        words = random_text(n, num_words).split()
        changed = rng.sample(range(num_words), int(num_words * (1.01 - similarity)))
        edited = " ".join(
            random_text((n, pos), 1) if pos in changed else word
            for pos, word in enumerate(words)
        )
        rows += [(2 * n, " ".join(words)), (2 * n + 1, f"{edited[:2]}0{edited[3:]}")]
    cleaned = drop_repeated_lines(documents(spark, rows), min_similarity=similarity)
    actual = to_sorted_tuples(cleaned.select("doc_id", "text", "removed_lines"))
    assert actual == list(reference_deduplicate_lines(rows, similarity))
    assert sum(len(removed) for *_, removed in actual) > 30


def make_near_duplicates(count):
    """Yield rows derived from one synthetic line, each with three words randomly replaced."""
    words = random_text("original", 60).split()
    for n in range(count):
        changed = random.Random(n).sample(range(60), 3)
        yield n, " ".join(
            random_text((n, pos), 1) if pos in changed else word
            for pos, word in enumerate(words)
        )


def test_near_duplicates_are_not_shuffled_once_per_shared_shingle(spark, monkeypatch):
    docs = documents(spark, make_near_duplicates(200))
    shuffled_counts = []
    original_repartition = type(docs).repartition

    def spy_repartition(df, *keys):
        if "content" in df.columns:
            shuffled_counts.append(df.count())
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(docs), "repartition", spy_repartition)
    assert to_sorted_tuples(
        drop_repeated_lines(docs).filter("text != ''").select("doc_id")
    ) == [(0,)]
    assert 200 <= sum(shuffled_counts) < 500


def test_hot_bucket_in_one_batch_is_still_compared_across_batches(spark, monkeypatch):
    monkeypatch.setattr(line_links, "_SHARD_ENTRIES", 8)
    rows = list(make_near_duplicates(81))
    num_partitions = spark.sparkContext.defaultParallelism
    skewed_docs = documents(spark, rows[:80]).repartition(1)
    last_doc = documents(spark, rows[80:]).repartition(num_partitions)
    cleaned = drop_repeated_lines(skewed_docs.union(last_doc), max_distance=0)
    assert to_sorted_tuples(cleaned.select("doc_id", "text", "removed_lines")) == list(
        reference_deduplicate_lines(rows)
    )


def make_near_duplicate_pairs(count):
    """Yield pairs of synthetic rows whose texts differ only in the last three words."""
    for n in range(count):
        yield 2 * n, f"{random_text(n, 27)} {random_text((n, 'own'), 3)}"
        yield 2 * n + 1, f"{random_text(n, 27)} {random_text((n, 'other'), 3)}"


def test_text_is_shuffled_in_multiple_passes_without_losing_matches(spark, monkeypatch):
    rows = list(make_near_duplicate_pairs(150))
    shuffled_counts = []
    docs = documents(spark, rows)
    original_repartition = type(docs).repartition

    def spy_repartition(df, *keys):
        if "content" in df.columns:
            shuffled_counts.append(df.count())
        return original_repartition(df, *keys)

    monkeypatch.setattr(line_links, "_MIN_WAVE_BYTES", 1, raising=False)
    monkeypatch.setattr(type(docs), "repartition", spy_repartition)
    assert to_sorted_tuples(
        drop_repeated_lines(docs).select("doc_id", "text", "removed_lines")
    ) == list(reference_deduplicate_lines(rows))
    assert sum(shuffled_counts) >= len(rows) > 2 * max(shuffled_counts)


def test_scratch_files_containing_text_are_deleted(spark, monkeypatch):
    original_save, written_files = scratch.save, []

    def spy_save(df, *args, **kwargs):
        saved_df = original_save(df, *args, **kwargs)
        if "content" in saved_df.columns:
            written_files.extend(
                files.get_fs_and_path(spark, name) for name in saved_df.inputFiles()
            )
        return saved_df

    monkeypatch.setattr(scratch, "save", spy_save)
    cleaned = drop_repeated_lines(documents(spark, make_near_duplicate_pairs(2)))
    assert written_files and not any(
        file_system.exists(path) for file_system, path in written_files
    )
    assert to_sorted_tuples(cleaned.filter("text != ''").select("doc_id")) == [
        (0,),
        (2,),
    ]


def test_hashes_of_unique_lines_are_saved_once(spark, monkeypatch):
    original_save, saved_counts = scratch.save, []

    def spy_save(df, *args, **kwargs):
        saved_df = original_save(df, *args, **kwargs)
        saved_counts.append(saved_df.count() if "high_hash" in saved_df.columns else 0)
        return saved_df

    (_, line), (_, edited) = make_near_duplicate_pairs(1)
    rows = [
        (2, line),
        (1, edited),
        (0, line),
        *((n, random_text(n, 20)) for n in range(3, 100)),
    ]
    monkeypatch.setattr(scratch, "save", spy_save)
    cleaned = drop_repeated_lines(documents(spark, rows))
    assert to_sorted_tuples(cleaned.select("doc_id", "text", "removed_lines")) == list(
        reference_deduplicate_lines(rows)
    )
    assert len(rows) <= sum(saved_counts) < len(rows) + 10


def test_map_groups_coalesces_small_batches_without_splitting_groups(spark):
    def get_group_sizes(batch, bounds):
        yield pa.record_batch({"sizes": [np.diff(bounds).tolist()]})

    df = spark.range(210_000).selectExpr("id div 7 AS tile")
    baseline, coalesced = (
        map_groups(df, ["tile"], get_group_sizes, "sizes array<long>", min_bytes=n)
        for n in (0, 400_000)
    )
    calls = [row["sizes"] for row in coalesced.collect()]
    assert Counter(size for call in calls for size in call) == {7: 30_000}
    assert 2 * len(calls) < baseline.count()


def test_handles_edge_case_rows(spark, no_broadcasts):
    long_line = random_text("long", 30_000)
    repeated_lines = "\n".join(["again and again"] * 20_000)
    cases = [
        ((1, "Read more!\n\n---\nfirst\n"), "Read more!\n\n---\nfirst\n"),
        ((2, "read   MORE\r\n\n---\nsecond", None, None), "\n---\nsecond"),
        ((3, "First."), ""),
        ((None, "second\nunnamed"), "unnamed"),
        ((4, "twin\ntwin"), "twin"),
        ((4, "twin\ntwin"), "twin"),
        ((4, "namesake\nread more"), "namesake"),
        ((5, None), None),
        ((6, ""), ""),
        ((7, long_line), long_line),
        ((8, f"x{long_line[:100_000]}y{long_line[100_000:]}z"), ""),
        ((9, repeated_lines), "again and again"),
    ]
    docs = with_clashing_columns(documents(spark, [row for row, _ in cases]))
    cleaned = drop_repeated_lines(docs)
    assert cleaned.columns == [*docs.columns, "removed_lines"]
    assert_same_rows(
        to_sorted_tuples(cleaned.select("doc_id", "text", "_row")),
        [(row[0], text, "extra") for row, text in cases],
    )
