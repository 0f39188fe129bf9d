"""Mix sources to target weights by pivotal dependent rounding (Deville and Tille, 1998).

A source sampled at a rate of 1.3 contributes each document once, plus an extra copy with probability 0.3. Sampling
the extra copies independently would add variance to the total word count. Instead, each pivotal step randomly
transfers expected word count between two undecided documents, preserving each one's expectation, until one has an
inclusion probability of 0 or 1. The other moves on to the next step in a reduction tree, so the source's total stays
constant. Only the document remaining at the root needs rounding, so the leaves aim to leave a short one undecided.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from hailstone import scratch
from hailstone.llm.batches import map_groups, splitmix64
from hailstone.llm.corpus import (
    DOCUMENT_KEY,
    join_annotations,
    doc_hash,
    prepare_for_python_udf,
    group_key,
)
from hailstone.llm.text_statistics import word_count
from hailstone.operators.cumulative import running_totals
from hailstone.operators.lookup import LookupTable

Weights = Mapping[str | None, float] | Sequence[float]

_TOLERANCE = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: int = 2,
    source: str = "source",
    seed: int = 0,
    fan_in: int = 4096,
) -> DataFrame:
    """Compute the number of ``copies`` of each row for a mix of `budget` times the total word count.

    `weights` is either a mapping from source name to weight (0 if missing) or a list assigned cyclically to the
    sources in code-point order. Each source's ``target`` is capped at `max_repeats` times its ``source_size``, and
    the excess is redistributed to the others by weight. The words ``taken`` from a source differ from its target by
    at most half of the last undecided document, whose probability is rounded to 0 or 1. That document is short as
    long as the shorter documents have enough words to offset each longer one. Each reduction tree node holds about
    `fan_in` documents. The result is deterministic for given rows and seed, regardless of order or partitioning.

    Returns one row per input row, with ``doc_id``, ``doc_hash``, ``source`` and ``size`` in words. Null is treated as
    its own source and sorts last. Null and empty texts have size 0 and no copies. Long texts are never truncated.
    Rows with the same id, text and source are sampled as one document; null ids are treated like any other id. Other
    columns are ignored, and empty input produces empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget < 0
        or max_repeats < 1
        or fan_in < 2
    ):
        raise ValueError(
            "Weights and budget can't be negative; max_repeats must be 1 or more, and fan_in 2 or more."
        )
    texts = prepare_for_python_udf(
        docs.select("doc_id", "text", col(source).alias("source"))
    )
    doc_sizes = scratch.save(
        texts.select("doc_id", doc_hash("source"), "source", word_count().alias("size"))
    )
    targets = LookupTable(
        _compute_source_targets(doc_sizes, weights, budget, max_repeats), "key"
    )
    rates = targets.join(doc_sizes, group_key("source")).withColumn(
        "rate", expr("try_divide(target, source_size)")
    )

    sampling_units = rates.filter("size > 0 AND rate % 1 > 0").groupBy(
        *DOCUMENT_KEY, "place", "rows", "rate"
    )
    candidates = sampling_units.agg(F.sum("size").alias("words")).select(
        *DOCUMENT_KEY,
        "place",
        "words",
        col("rows").alias("nodes"),
        expr("rate % 1 AS chance"),
    )
    extras = _sample_extra_copies(candidates, seed, fan_in).selectExpr(
        "nvl(doc_id, 0) AS doc_id", "doc_hash", "1 AS extra"
    )
    with_extras = LookupTable(extras, *DOCUMENT_KEY).join(
        rates, expr("nvl(doc_id, 0)"), "doc_hash"
    )
    plan = with_extras.withColumn(
        "copies", expr("int(IF(size > 0, floor(rate) + nvl(extra, 0), 0))")
    )
    return plan.selectExpr(
        *DOCUMENT_KEY,
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def apply_mix(docs: DataFrame, plan: DataFrame, source: str = "source") -> DataFrame:
    """Emit each row of `docs` the number of times computed by `plan_mix`, preserving all columns regardless of name."""
    copy_counts = plan.filter("copies != 1").select(*DOCUMENT_KEY, "copies").distinct()
    packed = docs.select(
        "doc_id", "text", col(source).alias("source"), struct("*").alias("whole")
    )
    annotated = join_annotations(packed, copy_counts, "source")
    return annotated.select(
        "whole", explode(expr("array_repeat(0, nvl(copies, 1))"))
    ).select("whole.*")


def duel_within_nodes(
    nodes: np.ndarray, words: np.ndarray, chances: np.ndarray, luck: np.ndarray
) -> np.ndarray:
    """Run pivotal sampling and return inclusion probabilities with at most one fractional value per node.

    Rows must be sorted by node. Each node's expected word count is preserved exactly, and each row's probability is
    preserved in expectation over the random values in `luck`.
    """
    chances = chances.copy()
    active = np.arange(len(nodes))
    while True:
        is_decided = np.abs(chances[active] - 0.5) > 0.5 - _TOLERANCE
        chances[active[is_decided]] = np.round(chances[active[is_decided]])
        active = active[~is_decided]
        active_nodes = nodes[active]
        is_even_rank = (
            np.arange(len(active)) - np.searchsorted(active_nodes, active_nodes)
        ) % 2 == 0
        pair_starts = np.flatnonzero(
            is_even_rank[:-1] & (active_nodes[:-1] == active_nodes[1:])
        )
        if not len(pair_starts):
            return chances
        first = active[pair_starts]
        second = active[pair_starts + 1]
        gain = np.minimum(
            (1 - chances[first]) * words[first], chances[second] * words[second]
        )
        loss = np.minimum(
            chances[first] * words[first], (1 - chances[second]) * words[second]
        )
        luck = splitmix64(luck)
        transfer = np.where(luck[first] / 2.0**64 * (gain + loss) < loss, gain, -loss)
        chances[first] += transfer / words[first]
        chances[second] -= transfer / words[second]


def duel_longest_first(
    nodes: np.ndarray, words: np.ndarray, chances: np.ndarray, luck: np.ndarray
) -> np.ndarray:
    """Run `duel_within_nodes` so that short rows stay undecided. Rows in a node must start with equal probabilities.

    A pivotal step usually decides the shorter row, which would leave the longest undecided. To avoid this, rows are
    paired within log2 size buckets, longest first. The remaining row is then paired with all shorter rows pooled as
    one unit, which is valid because they still share the same probability.
    """
    chances = chances.copy()
    buckets = np.frexp(words)[1]
    for bucket in np.unique(buckets)[::-1]:
        longer = np.flatnonzero(buckets >= bucket)
        shorter = np.flatnonzero(buckets < bucket)
        _, first_indices, group_ids = np.unique(
            nodes[shorter], return_index=True, return_inverse=True
        )
        representatives = shorter[first_indices]
        pooled_words = words.astype(float)
        pooled_words[representatives] = np.bincount(group_ids, words[shorter])
        for step, rows in enumerate([longer, np.union1d(longer, representatives)]):
            random_bits = luck[rows] ^ splitmix64(
                np.array([2 * bucket + step], np.uint64)
            )
            chances[rows] = duel_within_nodes(
                nodes[rows], pooled_words[rows], chances[rows], random_bits
            )
        chances[shorter] = chances[representatives][group_ids]
    return chances


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_repeats: int
) -> DataFrame:
    """Return each source's ``key``, ``place`` (sort index), ``rows``, ``source_size`` and ``target``.

    Per-source rows are never collected to the driver.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    keyed = scratch.save(
        totals.withColumns({"key": group_key("source"), "one": lit(1)})
    )
    ranked = running_totals(
        keyed.repartitionByRange("key"), [], "key", ["one"], spark_partition_id()
    )
    indexed = ranked.withColumn("place", col("one_so_far") - 1)
    sources, words = scratch.save_and_measure(
        indexed.withColumn("weight", _source_weight(weights)), F.sum("source_size")
    )

    cap = col("source_size") * max_repeats
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap < col("weight") * scale
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        scale = max(scale, (budget * words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped
    target = least(cap.cast("double"), col("weight") * scale)
    return sources.select("key", "place", "rows", "source_size", target.alias("target"))


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return lit(list(map(float, weights)))[(col("place") % len(weights)).cast("int")]
    map_args = [
        lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    by_name = try_element_at(
        create_map(*map_args).cast("map<string, double>"), col("source").cast("string")
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        coalesce(by_name, lit(0.0))
    )


def _sample_extra_copies(candidates: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Sample the documents that get an extra copy. Each level of a source's tree has `fan_in` times fewer nodes."""

    def sample_batch(
        is_leaf: bool, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        nodes = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        words, probs, random_bits = (
            batch[name].to_numpy() for name in ("words", "chance", "luck")
        )
        probs = (duel_longest_first if is_leaf else duel_within_nodes)(
            nodes, words, probs, random_bits.view(np.uint64)
        )
        yield batch.drop_columns(["chance", "luck", "node"]).append_column(
            "chance", probs
        ).filter(probs > 0)

    selected_by_level, max_nodes = [], None
    while not selected_by_level or (max_nodes or 0) > 1:
        assigned = (
            candidates.withColumn("nodes", ceil(col("nodes") / fan_in))
            .withColumn(
                "luck", xxhash64("doc_hash", lit(seed), lit(len(selected_by_level)))
            )
            .withColumn("node", pmod("luck", "nodes"))
        )
        sampler = partial(sample_batch, not selected_by_level)
        sampled = map_groups(
            assigned,
            ["place", "node"],
            sampler,
            candidates.schema.simpleString(),
            ["luck", "doc_id"],
        )
        level, max_nodes = scratch.save_and_measure(sampled, F.max("nodes"))
        selected_by_level.append(
            level.filter("chance = 1 OR nodes = 1 AND chance >= 0.5")
        )
        candidates = level.filter("chance < 1 AND nodes > 1")
    return reduce(DataFrame.union, selected_by_level)
