"""Cluster 64-bit fingerprints by Hamming distance using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign thresholds of at least -1 that sum to ``distance - m + 1``. Any two
fingerprints within the distance are then within the threshold in at least one partition. Every such allocation finds
all matching pairs, so each fingerprint uses its lowest-cost one: -1 (no probe) in partitions where its bit pattern is
common, and higher thresholds where it is rare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailstone.llm.batches import map_groups, split_by_size, splitmix64, sum_counts
from hailstone.llm.linking import SLICE_ROWS, close_pairs, connect_buckets, merge_roots

BITS = 64
# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 500
_HISTOGRAM_BITS = 13
_PROBE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class BitPartition:
    """A subset of fingerprint bit positions, split into `pieces` small enough for a histogram.

    ``shares[p][d, v]`` is the fraction of fingerprints whose piece p is at Hamming distance d from the value v.
    """

    pieces: list[np.ndarray]
    shares: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return np.concatenate(self.pieces).tolist()

    def costs(self, fingerprints: np.ndarray, total_count: int) -> np.ndarray:
        """Estimate the cost per threshold (rows, from -1) and fingerprint (columns), assuming independent pieces."""
        radii = range(len(self.shares[0]))
        pmf, *other_pmfs = (
            shares[:, _extract_bits(fingerprints, piece)]
            for piece, shares in zip(self.pieces, self.shares, strict=True)
        )
        for other_pmf in other_pmfs:
            pmf = np.stack(
                [(pmf[: radius + 1] * other_pmf[radius::-1]).sum(0) for radius in radii]
            )
        probe_counts = np.array(
            [[math.comb(len(self.bits), radius)] for radius in radii], float
        )
        return np.vstack(
            [
                np.zeros(len(fingerprints)),
                np.cumsum(total_count * pmf + PROBE_COST * probe_counts, 0),
            ]
        )

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip up to `threshold` of this partition's bits, always starting with zero."""
        bit_subsets = (
            bits
            for size in range(1, threshold + 1)
            for bits in combinations(self.bits, size)
        )
        return np.array(
            [0, *(sum(1 << bit for bit in bits) for bits in bit_subsets)], np.uint64
        )


def cluster_by_hamming_distance(
    fingerprints: DataFrame,
    max_distance: int,
    num_bit_partitions: int | None = None,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return the connected ``component`` of each fingerprint (``node``) with a neighbour within `max_distance`.

    `fingerprints` must be a materialised table of distinct BIGINT ``fingerprint`` values. `num_bit_partitions` is
    derived from the row count by default and affects only performance, not the clusters. Each tile emits a spanning
    forest of its verified pairs, so the edge count is linear in the size of a near-duplicate cluster.
    """
    cooccurrence = sum_counts(fingerprints, _count_bit_pairs, (BITS + 1) ** 2).reshape(
        BITS + 1, BITS + 1
    )
    total_count = int(cooccurrence[BITS, BITS])
    groups = group_correlated_bits(
        cooccurrence,
        num_bit_partitions or choose_partition_count(total_count, max_distance),
    )
    partitions = _build_partition_histograms(fingerprints, groups, max_distance)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _fingerprints_to_numpy(batch)
            thresholds = allocate_thresholds(
                np.stack(
                    [partition.costs(hashes, total_count) for partition in partitions]
                )
            )
            for i, partition in enumerate(partitions):
                for threshold in np.unique(thresholds[i]).tolist():
                    yield from _generate_index_and_probe_entries(
                        hashes[thresholds[i] == threshold], partition, i, threshold
                    )

    def verify_candidates(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        hashes = batch["node"].to_numpy().view(np.uint64)
        is_probe, is_indexed = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("probing", "indexed")
        )
        roots = np.arange(len(hashes))
        for start, stop in pairwise(bounds):
            left = np.flatnonzero(is_probe[start:stop])
            right = np.flatnonzero(is_indexed[start:stop])
            tile_roots = np.arange(stop - start)
            for left_idx, right_idx in close_pairs(
                hashes[start + left], hashes[start + right], max_distance
            ):
                merge_roots(tile_roots, left[left_idx], right[right_idx])
            roots[start:stop] = start + tile_roots
        has_edge = hashes != hashes[roots]
        yield pa.record_batch(
            {
                "src": hashes[has_edge].view(np.int64),
                "dst": hashes[roots[has_edge]].view(np.int64),
            }
        )

    entries_df = fingerprints.mapInArrow(
        generate_entries, "bucket long, node long, probing boolean, indexed boolean"
    )
    return connect_buckets(
        entries_df,
        lambda tiles: map_groups(
            tiles, ["tile"], verify_candidates, "src long, dst long"
        ),
        slice_rows,
    )


def choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost number of bit partitions, assuming uniformly distributed fingerprints.

    Larger datasets get fewer, wider partitions. The count is capped at `max_distance` (with a minimum of 1), so
    each fingerprint has some search radius to allocate to its most selective partition.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        budgets = map(len, np.array_split(np.arange(max_distance + 1), num_partitions))
        num_probes = sum(
            math.comb(width, radius) for budget in budgets for radius in range(budget)
        )
        return num_probes * (
            PROBE_COST + num_fingerprints / 2 ** (BITS / num_partitions)
        )

    return min(range(1, max(max_distance, 1) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_groups: int
) -> list[np.ndarray]:
    """Greedily split the bits into `num_groups` evenly sized groups, seeded from the most correlated unassigned bits.

    ``cooccurrence[i, j]`` counts the fingerprints with both bits i and j set; an extra final bit is always set.
    Grouping correlated bits confines skew to a few partitions, which threshold allocation can then avoid.
    """
    joint_probs = cooccurrence / max(cooccurrence[BITS, BITS], 1)
    means = joint_probs[BITS, :BITS]
    std_devs = np.sqrt(means * (1 - means)) + 1e-9
    correlation = np.abs(joint_probs[:BITS, :BITS] - np.outer(means, means)) / np.outer(
        std_devs, std_devs
    )
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(np.arange(BITS), num_groups)):
        group = [
            unassigned.pop(correlation[np.ix_(unassigned, unassigned)].max(1).argmax())
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(correlation[np.ix_(unassigned, group)].sum(1).argmax())
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, indexed by partition and fingerprint.

    The input is indexed as ``costs[partition, threshold + 1, fingerprint]``. A threshold t uses t + 1 units from a
    budget of ``distance + 1``. Dynamic programming finds the minimum cost of allocating each number of units to the
    partitions processed so far.
    """
    num_partitions, num_options, num_fingerprints = costs.shape
    min_costs = costs[0]
    choices = np.zeros(costs.shape, np.int64)
    choices[0] = np.arange(num_options)[:, None]
    for partition in range(1, num_partitions):
        candidate_costs = [
            min_costs[units::-1] + costs[partition, : units + 1]
            for units in range(num_options)
        ]
        choices[partition] = [cost.argmin(0) for cost in candidate_costs]
        min_costs = np.stack([cost.min(0) for cost in candidate_costs])
    allocated = np.zeros((num_partitions, num_fingerprints), np.int64)
    for partition in reversed(range(num_partitions)):
        allocated[partition] = choices[
            partition, num_options - 1 - allocated.sum(0), np.arange(num_fingerprints)
        ]
    return allocated - 1


def _build_partition_histograms(
    fingerprints: DataFrame, groups: list[np.ndarray], max_distance: int
) -> list[BitPartition]:
    """Build a `BitPartition` for each bit group from per-piece histograms of all fingerprints."""
    split_groups = [
        np.array_split(group, math.ceil(len(group) / _HISTOGRAM_BITS))
        for group in groups
    ]
    pieces = [piece for group in split_groups for piece in group]
    end_offsets = np.cumsum([2 ** len(piece) for piece in pieces])

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        hashes = _fingerprints_to_numpy(batch)
        return np.concatenate(
            [
                np.bincount(_extract_bits(hashes, piece), minlength=2 ** len(piece))
                for piece in pieces
            ]
        )

    histograms = iter(
        np.split(
            sum_counts(fingerprints, compute_histograms, end_offsets[-1]),
            end_offsets[:-1],
        )
    )
    return [
        BitPartition(
            group, [_shares_by_distance(next(histograms), max_distance) for _ in group]
        )
        for group in split_groups
    ]


def _shares_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    shares = np.zeros((max_distance + 1, len(histogram)), np.float32)
    shares[0] = histogram / max(histogram.sum(), 1)
    for bit in range(len(histogram).bit_length() - 1):
        shares[1:] += shares[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return shares


def _generate_index_and_probe_entries(
    fingerprints: np.ndarray,
    partition: BitPartition,
    partition_idx: int,
    threshold: int,
) -> Iterator[pa.RecordBatch]:
    """Yield entries that index each fingerprint by its partition bits and probe all buckets within `threshold`."""
    flip_masks = partition.flips(threshold)
    partition_mask = np.uint64(sum(1 << bit for bit in partition.bits))
    for chunk in split_by_size(
        np.full(len(fingerprints), len(flip_masks)), _PROBE_BATCH_SIZE
    ):
        hashes = fingerprints[chunk]
        buckets = splitmix64(
            ((hashes & partition_mask)[:, None] ^ flip_masks).ravel()
        ) + np.uint64(partition_idx)
        yield pa.record_batch(
            {
                "bucket": buckets.view(np.int64),
                "node": np.repeat(hashes, len(flip_masks)).view(np.int64),
                "probing": np.full(len(buckets), threshold >= 0),
                "indexed": np.tile(flip_masks == 0, len(hashes)),
            }
        )


def _count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
    bits = np.ones((len(batch), BITS + 1))
    bits[:, :BITS] = (
        _fingerprints_to_numpy(batch)[:, None] >> np.arange(BITS, dtype=np.uint64)
    ) & np.uint64(1)
    return (bits.T @ bits).astype(np.int64).ravel()


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    signed = fingerprints.view(np.int64)
    return sum(
        ((signed >> bit) & 1) << position for position, bit in enumerate(bits.tolist())
    )


def _fingerprints_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)
