"""A ball tree for exact maximum inner-product search by branch and bound (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass

import numpy as np

# Bounds are widened by this fraction of the maximum possible score, well above any floating-point rounding error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallTree:
    """An array-backed ball tree. Each node covers one of the `ranges` of points, bounded by its centre and radius.

    A node's children are at indices `first_child` and `first_child + 1`. For leaves, `first_child` is 0.
    """

    ids: np.ndarray
    points: np.ndarray
    ranges: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    first_child: np.ndarray

    @staticmethod
    def build(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> BallTree:
        """Build a tree by splitting nodes between two distant pivots. Each child gets at least 1/8 of the points."""
        order = np.argsort(ids, kind="stable")
        ranges = [(0, len(ids))]
        nodes = []
        for start, stop in ranges:
            node_points = points[order[start:stop]].astype(float)
            centre = node_points.mean(0)
            distances = np.linalg.norm(node_points - centre, axis=1)
            nodes.append(
                (
                    centre,
                    distances.max(),
                    len(ranges) if len(node_points) > leaf_size else 0,
                )
            )
            if len(node_points) > leaf_size:
                left_pivot = node_points[distances.argmax()]
                right_pivot = node_points[
                    np.linalg.norm(node_points - left_pivot, axis=1).argmax()
                ]
                projections = (node_points - (left_pivot + right_pivot) / 2) @ (
                    right_pivot - left_pivot
                )
                order[start:stop] = order[start:stop][
                    np.argsort(projections, kind="stable")
                ]
                min_size = max(1, len(node_points) // 8)
                split = start + int(
                    np.clip(
                        np.count_nonzero(projections < 0),
                        min_size,
                        len(node_points) - min_size,
                    )
                )
                ranges += [(start, split), (split, stop)]
        return BallTree(
            ids[order],
            points[order],
            np.array(ranges),
            *map(np.array, zip(*nodes, strict=True)),
        )

    @staticmethod
    def from_bytes(data: bytes) -> BallTree:
        return BallTree(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def improve(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> int:
        """Update each query's top-k `scores` and `ids` in place and return the number of inner products computed.

        A node's scores have the upper bound ``query . centre + |query| * radius``. Nodes are visited in descending
        order of that bound and pruned for queries whose kth score exceeds it. Ties go to the smaller id, and
        self-matches are excluded when `query_ids` is given.
        """
        float_queries = queries.astype(float)
        query_norms = np.linalg.norm(float_queries, axis=1)
        max_norms = np.linalg.norm(self.centres, axis=1) + self.radii
        # Doubles multiply much faster and represent integers exactly below 2 ** 53.
        query_matrix = (
            float_queries if query_norms.max() * max_norms[0] < 2**52 else queries
        )
        frontier = [
            (-np.inf, 0, np.arange(len(queries)), np.full(len(queries), np.inf))
        ]
        num_products = 0
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= scores[active, -1]]
            if not len(active):
                continue
            if first_child := self.first_child[node]:
                children = slice(first_child, first_child + 2)
                margins = np.outer(
                    self.radii[children] + _TOLERANCE * max_norms[children],
                    query_norms[active],
                )
                for child, bounds in enumerate(
                    self.centres[children] @ float_queries[active].T + margins,
                    first_child,
                ):
                    heapq.heappush(frontier, (-bounds.max(), child, active, bounds))
                continue
            leaf = slice(*self.ranges[node])
            leaf_scores = (
                query_matrix[active] @ self.points[leaf].T.astype(query_matrix.dtype)
            ).astype(scores.dtype)
            num_products += leaf_scores.size
            rows, columns = np.divmod(
                np.flatnonzero(leaf_scores >= scores[active, -1:]), leaf_scores.shape[1]
            )
            rows, new_scores, new_ids = (
                active[rows],
                leaf_scores[rows, columns],
                self.ids[leaf][columns],
            )
            is_better = (new_scores > scores[rows, -1]) | (new_ids < ids[rows, -1])
            if query_ids is not None:
                is_better &= new_ids != query_ids[rows]
            if is_better.any():
                _merge_top_k(
                    scores,
                    ids,
                    rows[is_better],
                    new_scores[is_better],
                    new_ids[is_better],
                )
        return num_products


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new candidates into the top-k `scores` and `ids` in place. Candidates must be sorted by `rows`."""
    updated, starts, counts = np.unique(rows, return_index=True, return_counts=True)
    k = scores.shape[1]
    indices = np.repeat(np.arange(len(updated)), counts), k + np.arange(
        len(rows)
    ) - np.repeat(starts, counts)
    all_scores, all_ids = (
        np.pad(top_k[updated], [(0, 0), (0, counts.max())], "edge")
        for top_k in (scores, ids)
    )
    all_scores[indices], all_ids[indices] = new_scores, new_ids
    order = np.lexsort((all_ids, -all_scores))[:, :k]
    scores[updated], ids[updated] = np.take_along_axis(
        all_scores, order, 1
    ), np.take_along_axis(all_ids, order, 1)
