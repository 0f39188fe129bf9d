"""Build connected components from buckets of similar fingerprints, handling skewed buckets and large components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    expr,
    greatest,
    least,
    xxhash64,
)

from hailstone import scratch
from hailstone.operators.graph import connected_components
from hailstone.operators.lookup import LookupTable

SLICE_ROWS = 8192
MAX_LINKS_PER_TASK = 1_000_000
_PAIR_BATCH_SIZE = 2**16


def connect_buckets(
    entries: DataFrame,
    link_tiles: Callable[[DataFrame], DataFrame],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Link entries that share a ``bucket`` and return the connected component of each linked ``node``.

    `link_tiles` receives the entries with ``bucket`` replaced by a ``tile`` of bounded size, and returns the edges
    within each tile. Buckets with more than `slice_rows` entries are hash-partitioned into slices, and each tile
    combines two slices.

    A skewed bucket is usually dominated by one large component of near-duplicates, and comparing all pairs of slices
    would be quadratic. The first pass therefore compares only adjacent slices. The second compares entries outside
    the bucket's largest component with all other entries, so no edge between components is missed.
    """
    columns = entries.drop("bucket").columns

    def find_edges(df: DataFrame, slice_expr: str, other_slices_expr: str) -> DataFrame:
        paired = df.withColumn("own", expr(slice_expr)).withColumn(
            "other", explode(expr(other_slices_expr))
        )
        tile = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
        return link_tiles(
            paired.filter("own != other").select(tile.alias("tile"), *columns)
        )

    slice_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / slice_rows).alias("slices")
    )
    skewed = LookupTable(slice_counts.filter("slices > 1"), "bucket")
    neighbours = "sequence(greatest(0, own - 1), least(nvl(slices, 2) - 1, own + 1))"
    components = find_components(
        find_edges(
            skewed.join(entries), "pmod(xxhash64(node), nvl(slices, 1))", neighbours
        )
    )
    if skewed.rows.isEmpty():
        return components

    components = scratch.save(components)
    labelled = skewed.join(entries, how="inner").join(components, "node", "left")
    members = scratch.save(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    component_sizes = members.groupBy("bucket", "component").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        expr("max_by(component, count) AS core"),
        expr(f"ceil(max(count) / {slice_rows}) AS inside"),
        expr(f"ceil((sum(count) - max(count)) / {slice_rows}) AS outside"),
    )
    slice_expr = "IF(component = core, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"
    unresolved = LookupTable(largest_components.filter("outside > 0"), "bucket").join(
        members, how="inner"
    )
    extra_edges = find_edges(
        unresolved,
        slice_expr,
        "sequence(0, outside - 1 + IF(component = core, 0, inside))",
    )
    return find_components(extra_edges.union(components))


def close_pairs(
    probes: np.ndarray, indexed: np.ndarray | None, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs into `probes` and `indexed` whose Hamming distance is at most `max_distance`.

    If `indexed` is None, each probe is compared with the preceding probes.
    """
    candidates = probes if indexed is None else indexed
    batch_size = max(1, _PAIR_BATCH_SIZE // max(1, len(candidates)))
    for start in range(0, len(probes), batch_size):
        columns = candidates[: start + batch_size] if indexed is None else candidates
        is_match = (
            np.bitwise_count(probes[start : start + batch_size, None] ^ columns)
            <= max_distance
        )
        first, second = np.divmod(np.flatnonzero(is_match), max(1, len(columns)))
        first += start
        if indexed is None:
            first, second = first[second < first], second[second < first]
        if len(first):
            yield first, second


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Apply edges in place to a union-find forest, where `roots` maps each index to the smallest index in its set."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_components(
    edges: DataFrame, task_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges with BIGINT ``src`` and ``dst`` columns.

    Joins contract the graph until its edge count is at most `task_links`, then a single task runs union-find.
    """

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
            for batch in batches
        ]
        if endpoints:
            nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
            roots = np.arange(len(nodes))
            merge_roots(roots, *indices.reshape(2, -1))
            yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    return connected_components(
        edges,
        task_links,
        lambda df: df.coalesce(1).mapInArrow(
            run_union_find, "node long, component long"
        ),
    )
