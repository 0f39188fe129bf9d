import random

import numpy as np
import pytest

from hailstone.llm.mixing import (
    apply_mix,
    duel_longest_first,
    duel_within_nodes,
    plan_mix,
)
from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.llm.samples import documents, with_clashing_columns


def test_duel_within_nodes_preserves_totals_and_is_unbiased():
    word_counts = np.array([5, 80, 20, 20, 1])
    probs = np.array([0.2, 0.5, 0.9, 0.1, 0.6])
    trials = 20_000
    nodes = np.repeat(np.arange(trials), 5)
    seeds = np.arange(5 * trials, dtype=np.uint64)
    updated_probs = duel_within_nodes(
        nodes, np.tile(word_counts, trials), np.tile(probs, trials), seeds
    ).reshape(trials, 5)
    assert updated_probs @ word_counts == pytest.approx(probs @ word_counts)
    assert ((updated_probs % 1 > 0).sum(1) <= 1).all()
    assert updated_probs.mean(0) == pytest.approx(probs, abs=0.015)


def test_duel_longest_first_is_unbiased_and_independent_of_other_nodes():
    word_counts = np.array([5, 300, 20, 24, 1, 90, 70, 2])
    trials = 20_000
    nodes = np.repeat(np.arange(trials), 8)
    seeds = np.arange(8 * trials, dtype=np.uint64)
    updated_probs = duel_longest_first(
        nodes, np.tile(word_counts, trials), np.full(8 * trials, 0.3), seeds
    ).reshape(trials, 8)
    assert updated_probs @ word_counts == pytest.approx(0.3 * word_counts.sum())
    assert ((updated_probs % 1 > 0).sum(1) <= 1).all()
    assert updated_probs.mean(0) == pytest.approx(0.3, abs=0.015)

    two_node_probs = duel_longest_first(
        nodes[:16],
        np.append(word_counts, 3 ** np.arange(8)),
        np.full(16, 0.3),
        seeds[:16],
    )
    assert two_node_probs[:8].tolist() == updated_probs[0].tolist()


@pytest.mark.parametrize("fan_in", [4096, 150])
def test_sources_meet_targets_despite_very_long_documents(spark, fan_in):
    rng = random.Random(1)
    rows = [
        (n, "w " * (2000 if n < 4 else rng.randint(1, 80)), "en", "abcd"[n % 4])
        for n in range(1200)
    ]
    plan = records(plan_mix(documents(spark, rows), [1], budget=1.5, fan_in=fan_in))
    for source in "abcd":
        source_rows = [row for row in plan if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= 40
        )


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randint(1, 40), "en", rng.choice("aaabc")) for n in range(900)
    ]
    plans = [
        plan_mix(documents(spark, ordered_rows), {"a": 1, "b": 1}, budget=0.6, fan_in=9)
        for ordered_rows in (rows, rows[::-1])
    ]
    assert to_sorted_tuples(plans[0]) == to_sorted_tuples(plans[1])
    plan = records(plans[0])
    for source, share in {"a": 0.3, "b": 0.3, "c": 0}.items():
        source_rows = [row for row in plan if row["source"] == source]
        target = share * sum(row["size"] for row in plan)
        assert source_rows[0]["target"] == pytest.approx(target)
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 20
        assert {row["copies"] for row in source_rows} == {
            "a": {0, 1},
            "b": {1, 2},
            "c": {0},
        }[source]


def test_mix_handles_edge_case_rows_and_cascading_target_overflow(spark, no_broadcasts):
    # In code-point order the sources are "", "Z", "a", "é" and null, so their weights are 5, 2, 1, 5 and 2.
    rows = [
        (1, None, None, ""),
        (2, "", None, ""),
        (3, "w " * 5, "en", "Z"),
        (3, "w " * 5, "en", "Z"),
        (3, "w " * 5, "en", "é"),
        (4, " ", "en", "é"),
        (None, "w " * 29_985, "en", None),
        (None, "w " * 30_000, "en", "a"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    plan = plan_mix(docs, (5, 2, 1), budget=1.5)
    expected = (
        [("", 0.0, 0)] * 2 + [("Z", 20.0, 10)] * 2 + [("é", 10.0, 10), ("é", 10.0, 0)]
    )
    expected += [(None, 59_970.0, 59_970), ("a", 30_000.0, 30_000)]
    assert_same_rows(
        to_sorted_tuples(plan.select("source", "target", "taken")), expected
    )
    expected_mix_df = with_clashing_columns(
        documents(spark, 2 * [*rows[2:5], rows[6]] + [rows[7]])
    )
    assert to_sorted_tuples(apply_mix(docs, plan)) == to_sorted_tuples(expected_mix_df)
