"""Rule-based quality filters with cutoffs calibrated to bound the false rejection rate.

Follows "learn then test" (Angelopoulos et al., 2021). A quarter of the labelled documents is used to fit a sequence
of increasingly strict candidate cutoffs. The rest form a holdout set, on which candidates are accepted in order, per
stratum, while the exact binomial upper bound on the false rejection rate stays within the limit. Fixed-sequence
testing needs no multiple-testing correction across candidates; a Bonferroni correction is applied across strata.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    log2,
    map_from_arrays,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from hailstone import scratch
from hailstone.llm.corpus import (
    DOCUMENT_KEY,
    join_annotations,
    doc_hash,
    prepare_for_python_udf,
    group_key,
    get_valid_labels,
)
from hailstone.llm.text_statistics import COUNTS, ratio, text_counts
from hailstone.operators.lookup import LookupTable
from hailstone.operators.ranking import top_n_per_group

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# One penalty per candidate: the number of true rejections needed to offset one false rejection.
_FALSE_REJECTION_PENALTIES = (1024, 256, 64, 16, 4, 1)
# Cutoffs lie on a logarithmic grid between 2 ** -16 and 2 ** 16.
_BINS_PER_OCTAVE = 16
_LAST_BIN = 16 * _BINS_PER_OCTAVE


@dataclass(frozen=True)
class TextRule:
    """Reject a text if one of its ``text_statistics.RATIOS`` is above a cutoff, or below it if `too_high` is false."""

    ratio: str
    too_high: bool = True

    @property
    def name(self) -> str:
        return f"{'high' if self.too_high else 'low'}_{self.ratio}"

    def cell(self) -> Column:
        """Return the ratio's bin index on the cutoff grid, oriented so that higher is worse."""
        log_ratio = coalesce(log2(ratio(self.ratio)), lit(-math.inf))
        position = log_ratio * (
            _BINS_PER_OCTAVE if self.too_high else -_BINS_PER_OCTAVE
        )
        return ceil(least(greatest(position, lit(-_LAST_BIN)), lit(_LAST_BIN)))

    def cutoff(self, bin_idx: int) -> float | None:
        """Convert the highest passing bin to an inclusive ratio cutoff, or None if every ratio passes."""
        return (
            None
            if bin_idx >= _LAST_BIN
            else 2 ** ((bin_idx if self.too_high else -bin_idx) / _BINS_PER_OCTAVE)
        )


TEXT_RULES = (
    TextRule("symbols_per_word"),
    TextRule("exclamations_per_word"),
    TextRule("upper_share"),
    TextRule("digit_share"),
    TextRule("dup_line_share"),
    TextRule("top_word_share"),
    TextRule("word_length"),
    TextRule("word_length", too_high=False),
    TextRule("letter_share", too_high=False),
)


@dataclass(frozen=True)
class ScreeningResult:
    """The result of `screen_documents`.

    `verdicts` has one row per input row: ``doc_id``, ``doc_hash``, the text counts, ``base_failed``,
    ``failed_rules`` and ``kept``. `certificates` has one row per certified ``stratum``: ``cutoffs`` by rule, the
    holdout counts of good documents (``good``), false rejections (``lost``) and true rejections (``caught``), and
    the upper bound on the false rejection rate (``risk_bound``).
    """

    verdicts: DataFrame
    certificates: DataFrame
    stratum_column: str


def screen_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[TextRule] = TEXT_RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> ScreeningResult:
    """Evaluate every document against two fixed base rules and against `rules`, with cutoffs certified per stratum.

    The base rules reject texts with fewer than 10 words, or with over 20% of their words in repeated 5-grams.
    `labels` assigns a ``quality`` of 1 (good) or 0 to a subset of ``doc_id`` values and is used without sampling.
    If the labels are an independent sample, the combined rules reject at most `max_false_rejection` of the good
    documents that pass the base rules, in all strata simultaneously, at the given `confidence`. Each stratum uses
    the certified candidate with the fewest holdout errors; ties go to the least strict to avoid needless rejections.

    Strata with too few labels for this guarantee use only the base rules. Null is treated as a separate stratum.
    Null and empty texts have no words and are rejected. A ratio equal to its cutoff passes. Every row is evaluated
    on its full text, even if its id is null or duplicated; rows used for calibration are deduplicated. Other columns
    are ignored, and empty input produces empty output.
    """
    if not rules or not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "Give at least one rule, and a limit and a confidence between 0 and 1."
        )
    texts_df = prepare_for_python_udf(
        docs.select("doc_id", "text", col(stratum).alias("stratum"))
    )
    counts_df = texts_df.select(
        "doc_id", doc_hash("stratum"), "stratum", text_counts().alias("counts")
    )
    stats_df = scratch.save(
        counts_df.select(*DOCUMENT_KEY, "stratum", "counts.*")
    ).withColumns(
        {
            "base_failed": expr(
                f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
            ),
            "cells": array(*(rule.cell() for rule in rules)),
        }
    )
    eligible_df = (
        stats_df.filter("NOT base_failed")
        .select(*DOCUMENT_KEY, "stratum", "cells")
        .distinct()
    )
    labelled_df = scratch.save(
        eligible_df.join(get_valid_labels(labels, "quality"), "doc_id")
    )
    is_training = pmod(xxhash64("doc_id"), lit(4)) == 0
    candidates = _propose_cutoffs(labelled_df.filter(is_training), len(rules))
    certified_df = _certify_cutoffs(
        labelled_df.filter(~is_training),
        candidates,
        max_false_rejection,
        1 - confidence,
    )
    cutoff_lookup = LookupTable(
        certified_df.withColumn("key", group_key("stratum")), "key"
    )

    joined_df = cutoff_lookup.join(stats_df, group_key("stratum"), prefix="chosen_")
    violations = [
        when(col("cells")[i] > col("chosen_limits")[i], rule.name)
        for i, rule in enumerate(rules)
    ]
    verdicts_df = joined_df.select(
        *DOCUMENT_KEY,
        *COUNTS,
        "base_failed",
        array_compact(array(*violations)).alias("failed_rules"),
    )
    cutoffs = lit(
        [
            [rule.cutoff(bin_idx) for rule, bin_idx in zip(rules, bins, strict=True)]
            for bins in candidates
        ]
    )
    cutoffs_by_rule = map_from_arrays(
        lit([rule.name for rule in rules]), cutoffs[col("step")].cast("array<double>")
    )
    return ScreeningResult(
        verdicts_df.withColumn(
            "kept", expr("NOT base_failed AND size(failed_rules) = 0")
        ),
        cutoff_lookup.rows.select(
            "stratum",
            cutoffs_by_rule.alias("cutoffs"),
            "good",
            "lost",
            "caught",
            "risk_bound",
        ),
        stratum,
    )


def drop_rejected(docs: DataFrame, screening: ScreeningResult) -> DataFrame:
    """Return the rows of `docs` that passed screening, preserving all columns regardless of name collisions."""
    rejected_df = (
        screening.verdicts.filter("NOT kept").select(*DOCUMENT_KEY, "kept").distinct()
    )
    stratum = col(screening.stratum_column).alias("stratum")
    nested_df = docs.select("doc_id", "text", stratum, struct("*").alias("whole"))
    return (
        join_annotations(nested_df, rejected_df, "stratum")
        .filter("kept IS NULL")
        .select("whole.*")
    )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound: the failure rate at which ``P(X <= failures) = alpha``."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_binom = np.concatenate(
        [[0.0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    low, high = 0.0, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        log_cdf = np.logaddexp.reduce(
            log_binom + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if log_cdf > math.log(alpha) else (low, rate)
    return high


def _propose_cutoffs(training_df: DataFrame, rule_count: int) -> list[list[int]]:
    """Return the highest passing bin for each candidate and rule. Only a fixed-size histogram is collected."""
    histogram = np.zeros((2, rule_count, 2 * _LAST_BIN + 1))
    bins_df = training_df.select("label", posexplode("cells").alias("rule", "cell"))
    for label, rule_idx, bin_idx, count in (
        bins_df.groupBy("label", "rule", "cell").count().collect()
    ):
        histogram[label, rule_idx, bin_idx + _LAST_BIN] = count
    true_rejections, false_rejections = histogram.sum(
        2, keepdims=True
    ) - histogram.cumsum(2)

    def find_best_bin(gains: np.ndarray) -> int:
        """Return the bin with the highest gain, taking the middle of any ties to leave a margin on both sides."""
        best_bins = np.flatnonzero(gains == gains.max())
        return (
            best_bins[len(best_bins) // 2] - _LAST_BIN if gains.max() > 0 else _LAST_BIN
        )

    return np.minimum.accumulate(
        [
            list(map(find_best_bin, true_rejections - penalty * false_rejections))
            for penalty in _FALSE_REJECTION_PENALTIES
        ]
    ).tolist()


def _certify_cutoffs(
    holdout_df: DataFrame,
    candidates: list[list[int]],
    max_false_rejection: float,
    alpha: float,
) -> DataFrame:
    """Select the best candidate per stratum among those whose risk bound is at most `max_false_rejection`.

    Each candidate rejects a superset of the documents rejected by earlier ones, so the bounds are non-decreasing
    and filtering on the bound is equivalent to fixed-sequence testing.
    """
    exploded_df = holdout_df.select(
        "stratum", "label", "cells", posexplode(lit(candidates)).alias("step", "limits")
    )
    is_rejected = expr(
        "array_contains(zip_with(cells, limits, (cell, last) -> cell > last), true)"
    )
    grouped_outcomes = exploded_df.withColumn("fails", is_rejected).groupBy(
        "stratum", "step", "limits"
    )
    counts_df, num_strata = scratch.save_and_measure(
        grouped_outcomes.agg(
            expr("count_if(label = 1) AS good"),
            expr("count_if(label = 1 AND fails) AS lost"),
            expr("count_if(label = 0 AND fails) AS caught"),
        ),
        expr("count_if(step = 0)"),
    )

    @arrow_udf("double")
    def compute_risk_bound(
        false_rejections: pa.Array, good_counts: pa.Array
    ) -> pa.Array:
        pairs = zip(false_rejections.to_pylist(), good_counts.to_pylist(), strict=True)
        return pa.array(
            [binomial_upper_bound(*pair, alpha / num_strata) for pair in pairs],
            pa.float64(),
        )

    bounds_df = scratch.save(
        counts_df.withColumn("risk_bound", compute_risk_bound("lost", "good"))
    )
    certified_df = bounds_df.filter(col("risk_bound") <= max_false_rejection)
    return top_n_per_group(
        certified_df, ["stratum"], [col("lost") - col("caught"), "step"], 1, "place"
    ).drop("place")
