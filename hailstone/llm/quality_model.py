"""Score document quality with histogram gradient-boosted trees over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col

from hailstone import scratch
from hailstone.llm.corpus import (
    DOCUMENT_KEY,
    doc_hash,
    prepare_for_python_udf,
    get_valid_labels,
)
from hailstone.llm.text_statistics import RATIOS, ratio, text_counts

_BINS = 64
_L2_REGULARISATION = 1.0
_MIN_CHILD_WEIGHT = 0.1


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees of equal depth, stored as arrays with one row per tree.

    Node n has children 2n + 1 (left) and 2n + 2 (right). A sample goes right if its value for the node's split
    feature exceeds the threshold. Nodes without a split have an infinite threshold.
    """

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 with a level-by-level traversal, vectorised over rows and trees."""
        num_trees, num_internal = self.columns.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(features), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            feature_values = np.take_along_axis(
                features, self.columns[tree_ids, nodes], 1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[tree_ids, nodes])
        return _sigmoid(self.base + self.leaves[tree_ids, nodes - num_internal].sum(1))

    def score(self, features: str | Column) -> Column:
        """Return the predicted probability of label 1 for an array column of features."""

        @arrow_udf("double")
        def predict(rows: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_matrix(rows)))

        return predict(features)


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``doc_hash`` and ``features`` for each row. Features are derived from the text only."""
    counts_df = prepare_for_python_udf(docs.select("doc_id", "text")).select(
        "doc_id", doc_hash(), text_counts().alias("counts")
    )
    features = array(
        col("n_words").cast("double"),
        col("n_lines").cast("double"),
        *map(ratio, RATIOS),
    )
    return counts_df.select(*DOCUMENT_KEY, "counts.*").select(
        *DOCUMENT_KEY, features.alias("features")
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 100_000,
    trees: int = 60,
    depth: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``doc_hash`` and ``score``, the predicted probability that quality is 1, for every row.

    The model is trained on up to `max_training_rows` documents that have a ``quality`` in `labels`, sampled by
    lowest hash. Only their features and labels are collected to the driver, and each text is read once.

    Null and empty texts are scored as having no words, and long texts are not truncated. Every row is scored, even
    if its id is null or duplicated; training rows are deduplicated. Null and conflicting labels are ignored, and if
    there are no labels, every score is 0.5. Other columns are ignored, and empty input produces empty output.
    """
    features_df = scratch.save(extract_document_features(docs))
    labelled_df = features_df.distinct().join(
        get_valid_labels(labels, "quality"), "doc_id"
    )
    sample = (
        labelled_df.orderBy("doc_hash", "doc_id")
        .limit(max_training_rows)
        .select("features", "label")
        .toArrow()
    )
    model = fit_boosted_trees(
        _to_matrix(sample["features"].combine_chunks()),
        sample["label"].to_numpy(),
        trees,
        depth,
    )
    return features_df.select(*DOCUMENT_KEY, model.score("features").alias("score"))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit gradient-boosted trees with logistic loss, choosing splits from gradient histograms over quantile bins."""
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    trees = trees if len(labels) else 0
    num_internal = 2**depth - 1
    shape = (trees, num_internal)
    model = BoostedTrees(
        np.zeros(shape, np.int64),
        np.full(shape, np.inf),
        np.zeros((trees, num_internal + 1)),
        base_margin,
    )
    if not trees:
        return model
    bin_edges = np.stack([_compute_bin_edges(column) for column in features.T])
    binned = np.stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, features.T, strict=True)]
    )
    margins = np.full(len(labels), base_margin)
    row_ids = np.arange(len(labels))
    for tree in range(trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.int64)
        for level in range(depth):
            columns, bins = _find_best_splits(
                binned, nodes, 2**level, gradients, hessians
            )
            model.columns[tree, 2**level - 1 : 2 ** (level + 1) - 1] = columns
            model.thresholds[tree, 2**level - 1 : 2 ** (level + 1) - 1] = bin_edges[
                columns, bins
            ]
            nodes = 2 * nodes + (binned[columns[nodes], row_ids] > bins[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, num_internal + 1)
            for weights in (gradients, hessians)
        )
        model.leaves[tree] = -learning_rate * grad_sum / (hess_sum + _L2_REGULARISATION)
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, midway between a quantile and the next distinct value. The last is infinite."""
    unique_values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(column, np.arange(1, _BINS + 1) / _BINS, method="lower")
    return (
        quantiles + unique_values[np.searchsorted(unique_values, quantiles, "right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level.

    If no split has positive gain, the final bin is returned so that all rows go left.
    """
    flat_indices = [nodes * _BINS + column for column in binned]
    left_grad, left_hess = (
        np.stack(
            [
                np.bincount(idx, weights, num_nodes * _BINS).reshape(num_nodes, _BINS)
                for idx in flat_indices
            ],
            1,
        ).cumsum(2)
        for weights in (gradients, hessians)
    )
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    split_scores = left_grad**2 / (left_hess + _L2_REGULARISATION) + (
        total_grad - left_grad
    ) ** 2 / (total_hess - left_hess + _L2_REGULARISATION)
    is_valid = np.minimum(left_hess, total_hess - left_hess) >= _MIN_CHILD_WEIGHT
    gains = np.where(
        is_valid, split_scores - total_grad**2 / (total_hess + _L2_REGULARISATION), 0
    ).reshape(num_nodes, -1)
    columns, bins = np.divmod(gains.argmax(1), _BINS)
    return columns, np.where(gains.max(1) > 1e-9, bins, _BINS - 1)


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1 if len(rows) else 0)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
