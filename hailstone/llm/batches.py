"""Helpers for processing a task's Arrow batches with NumPy in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def values(column: pa.Array) -> list:
    """The values of a string or binary column; several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by integer `columns`, with the first as the primary sort key.

    NumPy's ``sort`` is several times faster than ``argsort``, so indices are packed into the low bits when they fit.
    """
    order = np.arange(len(columns[0]))
    index_bits = len(columns[0]).bit_length()
    for pass_index, column in enumerate(reversed(columns)):
        keys = column[order] if pass_index else column
        if keys.min(initial=0) < 0 or int(keys.max(initial=0)) >> (64 - index_bits):
            permutation = np.argsort(keys, kind="stable")
        else:
            packed = keys.astype(np.uint64) << index_bits | np.arange(
                len(keys), dtype=np.uint64
            )
            packed.sort()
            permutation = packed.view(np.int64) & (1 << index_bits) - 1
        order = order[permutation] if pass_index else permutation
    return order


def compact_indices(indices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique `indices` and the inverse mapping, without a sort. All indices must be below `size`."""
    is_used = np.zeros(size, bool)
    is_used[indices] = True
    return np.flatnonzero(is_used), (np.cumsum(is_used) - 1)[indices]


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    hashes = numbers + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
    order_by: Sequence[str] = (),
    min_bytes: int = 0,
) -> DataFrame:
    """Repartition by non-null `keys` and call `func` with batches of complete groups and their boundary offsets.

    Unlike ``applyInArrow``, this has almost no per-group overhead. The caller must bound each group's size. If `func`
    has a high per-call cost, set `min_bytes` to coalesce batches until they reach that size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in _coalesce_batches(batches, min_bytes) if min_bytes else batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            bounds = run_bounds(
                *(batch[key].to_numpy(zero_copy_only=False) for key in keys)
            )[:-1]
            if len(bounds) > 1:
                yield from func(batch.slice(0, bounds[-1]), bounds)
            pending_group = batch.slice(bounds[-1])
        if pending_group is not None:
            yield from func(pending_group, np.array([0, len(pending_group)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def sum_counts(
    df: DataFrame, count_batch: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the `size` counters that `count_batch` returns for each batch. Only totals are collected to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = sum(map(count_batch, batches), np.zeros(size, np.int64))
        nonzero_indices = np.flatnonzero(counters)
        yield pa.record_batch({"cell": nonzero_indices, "n": counters[nonzero_indices]})

    summed = (
        df.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    return totals
