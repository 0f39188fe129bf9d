import math
import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from pyspark.sql import Window
from pyspark.sql import functions as F

from hailstone import scratch
from hailstone.llm.linking import connect_buckets, find_components
from hailstone.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from hailstone.llm.pigeonhole import (
    BitPartition,
    allocate_thresholds,
    group_correlated_bits,
    cluster_by_hamming_distance,
    choose_partition_count,
)
from hailstone.sources.literal import create_literal_df
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.samples import (
    find_connected_components,
    documents,
    random_text,
    with_clashing_columns,
    split_words,
)


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, max_distance):
    distinct = set(fingerprints)
    return find_connected_components(
        distinct,
        (
            (a, b)
            for a, b in combinations(distinct, 2)
            if (a ^ b).bit_count() <= max_distance
        ),
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "a B c",
        "a b c d e",
        "É é\x0bx\x0cy z\x1cw",
        "la " * 9,
        random_text(1, 70_000),
    ],
    ids=range(8),
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode(), 4) % 2**64 == reference_simhash(text)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((4, 6, 50)).cumsum(1) ** 3
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(0) == 4 - 4 + 1).all()
    for column in range(50):
        candidates = (
            allocation
            for allocation in product(range(6), repeat=4)
            if sum(allocation) == 5
        )
        min_cost = min(
            costs[range(4), allocation, column].sum() for allocation in candidates
        )
        assert costs[
            range(4), thresholds[:, column] + 1, column
        ].sum() == pytest.approx(min_cost)


def test_skewed_bit_partition_is_not_probed_for_hot_key():
    uniform = np.array([[math.comb(13, radius) / 2**13] * 2**13 for radius in range(5)])
    skewed = uniform.copy()
    skewed[0, 0] = 1 / 3
    plan = [
        BitPartition([np.arange(13) + 13 * n], [frequencies])
        for n, frequencies in enumerate([skewed, uniform, uniform, uniform])
    ]
    hot_and_rare_keys = np.array([0, 1], np.uint64)
    thresholds = allocate_thresholds(
        np.stack([partition.costs(hot_and_rare_keys, 10**6) for partition in plan])
    )
    assert thresholds[0, 0] == -1
    assert np.sort(thresholds.T).tolist() == [[-1, 0, 1, 1], [0, 0, 0, 1]]


def test_correlated_bits_share_a_partition_and_partitions_widen_with_corpus_size():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 65))
    bits[:, [3, 17, 40, 63]] = bits[:, [3]]
    bits[:, 64] = 1
    groups = group_correlated_bits(bits.T @ bits, 5)
    assert sorted(np.concatenate(groups)) == list(range(64))
    assert {3, 17, 40, 63} <= set(groups[0])
    assert [choose_partition_count(10**power, 4) for power in (5, 9, 11)] == [4, 3, 2]


@pytest.mark.parametrize(
    ("partitions", "slice_rows"), [(None, 8192), (2, 8192), (5, 16)]
)
def test_hamming_clusters_match_brute_force(spark, partitions, slice_rows):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(50)] + [
        rng.getrandbits(24) for _ in range(50)
    ]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(3, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_rows = (
        np.array(sorted(set(fingerprints)), np.uint64).view(np.int64)[:, None].tolist()
    )
    fingerprints_df = scratch.save(
        create_literal_df(spark, signed_rows, "fingerprint long")
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in cluster_by_hamming_distance(
            fingerprints_df, 4, partitions, slice_rows
        ).collect()
    ]
    assert find_connected_components(fingerprints, edges) == reference_clusters(
        fingerprints, 4
    )


def test_skewed_bucket_takes_linear_work_and_still_links_rare_pairs(spark):
    entries_df = spark.range(3000).selectExpr(
        "0 AS bucket", "id AS node", "IF(id < 20, id div 2, -1) AS kind"
    )
    tile_sizes = []

    def link_equal_kinds(tiles_df):
        tile_sizes.extend(
            size for _, size in tiles_df.groupBy("tile").count().collect()
        )
        return tiles_df.select(
            "node", F.min("node").over(Window.partitionBy("tile", "kind"))
        ).toDF("src", "dst")

    component_sizes_df = (
        connect_buckets(entries_df, link_equal_kinds, slice_rows=50)
        .groupBy("component")
        .count()
    )
    assert sorted(size for _, size in component_sizes_df.collect()) == [2] * 10 + [2980]
    assert max(tile_sizes) < 3 * 50 and sum(tile_sizes) < 4 * 3000


def test_graph_too_large_for_one_task_is_contracted_first(spark):
    edges_df = create_literal_df(
        spark, [(n, n + 1) for n in range(60) if n != 29], "src long, dst long"
    )
    components = dict(find_components(edges_df, task_links=15).collect())
    assert [
        len({components[n] for n in nodes})
        for nodes in (range(30), range(30, 61), range(61))
    ] == [1, 1, 2]


LONG_TEXT = random_text("long", 3000)
EDGE_CASE_ROWS = [
    (9, LONG_TEXT),
    (4, LONG_TEXT + " tail"),
    (4, LONG_TEXT + " tail"),
    (None, LONG_TEXT.replace(" ", "\n")),
    (5, None),
    (6, ""),
    (7, " \t"),
    (8, random_text(2, 40), None, None),
    (8, random_text(3, 40)),
    (None, random_text(4, 40)),
]


def test_edge_case_rows_are_grouped_by_text(spark, no_broadcasts):
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    expected = [
        (9, 4),
        (4, 4),
        (4, 4),
        (None, 4),
        (5, 5),
        (6, 5),
        (7, 5),
        (8, 8),
        (8, 8),
        (None, None),
    ]
    assert_same_rows(
        to_sorted_tuples(groups_df.select("doc_id", "component_id")), expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    expected_df = with_clashing_columns(
        documents(spark, [EDGE_CASE_ROWS[n] for n in (1, 4, 7, 8, 9)])
    )
    assert (deduplicated_df.columns, to_sorted_tuples(deduplicated_df)) == (
        expected_df.columns,
        to_sorted_tuples(expected_df),
    )
