"""Cluster similar lines: bucket them, filter to those with a candidate match, and verify their edit similarity.

When split into blocks, two SimHash fingerprints that differ in k bits differ in at most k blocks (Manku et al., 2007),
so the closest lines share a bucket for some combination of blocks. Most similar lines are too far apart in Hamming
distance for that. They are bucketed by *anchor* instead: one of a line's passages with the lowest hashes.

Each line has dozens of *entries*, one per bucket, and most collide with no other entry, so they are shuffled in
bundles rather than as individual rows. Near-duplicates share many buckets, so buckets are grouped into *tiles*. A
line's text is shuffled to each of its tiles once, and within a tile a pair is not compared again for each anchor.
Candidate pairs are never shuffled.

The number of tiles per line grows with the corpus. Entries and texts are therefore shuffled in *waves*, each sized to
a fixed fraction of the corpus, and each wave's shuffle files are freed before the next wave starts.

Within a task, entries are the columns of a matrix whose rows are bucket, node, length and ``words`` SimHash words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    first,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)

from hailstone import scratch
from hailstone.llm.batches import (
    map_groups,
    split_by_size,
    compact_indices,
    run_bounds,
    splitmix64,
    argsort_rows,
    values,
)
from hailstone.llm.line_similarity import (
    ANCHOR_BITS,
    ANCHORS,
    SKETCH_WORDS,
    are_plainly_similar,
    are_similar,
    line_anchors,
    line_sketches,
    may_be_similar,
    sketch_radius,
)
from hailstone.llm.linking import connect_buckets, find_components, merge_roots
from hailstone.operators.lookup import LookupTable

# Number of SimHash words used to compare entries in each kind of bucket. Unrelated lines often share a narrow anchor.
# Only long lines have wide anchors, and their SimHashes are close whenever they are in the same language.
_WIDE, _BLOCK, _NARROW = 0, 1, SKETCH_WORDS
_ANCHOR_STEPS = {_NARROW: (1, 2), _WIDE: (3, 4)}
_ENTRY = ("bucket", "node", "length", *(f"word_{i}" for i in range(SKETCH_WORDS)))
_SUSPECTS = "bucket long, nodes array<long>, crowded binary, words long"
_NODE_WORD = "shiftright(node, 6)"
_NODE_BIT = "shiftleft(1L, int(node & 63))"
_SHARD_ENTRIES = 2**19
_CROWD_ENTRIES = 2**8
_FEW_NODES = 4
_CHANCE_MEETINGS = 4
_ENTRIES_AT_ONCE = 2**7
_CANDIDATES_AT_ONCE = 2**18
_PAIRS_AT_ONCE = 2**16
_VERIFIED_BYTES_AT_ONCE = 2**24
_WAVE_SHARE = 0.6
_MIN_WAVE_BYTES = 2**26
_MEMBER_BYTES = 48
_CONTENT_PARTS = 5

_Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ContentStore:
    """The saved ``content`` per ``node``, partitioned by `content_partition_id`, with its row count and size in bytes."""

    rows: DataFrame
    count: int
    size: int

    def waves(self, size: float) -> int:
        """Return the number of waves needed to shuffle `size` bytes."""
        return max(1, math.ceil(size / max(_MIN_WAVE_BYTES, _WAVE_SHARE * self.size)))


@dataclass(frozen=True)
class _EntryPass:
    """A pass over one `part` of the buckets for the given entry `kinds`, identified by their SimHash word counts."""

    kinds: Sequence[int]
    part: int = 0
    parts: int = 1


_ALL_ENTRIES = (_EntryPass((_BLOCK, _NARROW, _WIDE)),)
_ENTRY_WAVES = (
    _EntryPass((_NARROW,)),
    _EntryPass((_BLOCK,)),
    *(_EntryPass((_WIDE,), part, 3) for part in range(3)),
)


@dataclass(frozen=True)
class SearchConfig:
    """Criteria for candidate pairs. Each of the `masks` selects one combination of SimHash blocks to match on."""

    masks: np.ndarray
    max_distance: int
    min_similarity: float

    def entries(self, nodes: np.ndarray, lines: list[str], words: int) -> np.ndarray:
        """Build the entry matrix for `lines`. `words` selects either SimHash blocks or one kind of anchor."""
        metadata = np.stack([nodes, np.fromiter(map(len, lines), np.int64)])
        if words != _BLOCK:
            rows, anchors = line_anchors(
                lines, self.min_similarity, _ANCHOR_STEPS[words]
            )
            return np.vstack(
                [
                    anchors,
                    metadata.take(rows, 1),
                    _compute_sketch_columns(lines, rows, words),
                ]
            )
        fingerprints = _compute_sketch_columns(lines, np.arange(len(lines)), _BLOCK)
        block_hashes = splitmix64(
            (fingerprints.view(np.uint64) & self.masks[:, None])
            + splitmix64(self.masks)[:, None]
        )
        buckets = (block_hashes >> np.uint64(64 - ANCHOR_BITS)).view(np.int64).ravel()
        return np.vstack(
            [buckets, np.tile(np.vstack([metadata, fingerprints]), len(self.masks))]
        )

    def ends(self, buckets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exclusive end index of each entry's comparison window.

        The window covers later entries in the same bucket that are not too long to be similar. Entries must be
        sorted by bucket and length.
        """
        sizes = np.diff(run_bounds(buckets))
        ranks = np.repeat(np.arange(len(sizes)) << 32, sizes)
        max_lengths = np.minimum(
            (lengths + 1e-6) / max(self.min_similarity, 1e-12), 2**32 - 1
        ).astype(np.int64)
        return np.searchsorted(ranks | lengths, ranks | max_lengths, "right")

    def close_pairs(self, sketches: np.ndarray, ends: np.ndarray) -> _Pairs:
        """Yield the index pairs in each comparison window whose SimHashes are within the Hamming radius."""
        radius = (
            self.max_distance
            if len(sketches) == _BLOCK
            else sketch_radius(self.min_similarity)
        )
        starts = np.arange(0, len(ends), _ENTRIES_AT_ONCE)
        widths = np.maximum.reduceat(ends - np.arange(len(ends)) - 1, starts)
        padded = np.pad(sketches, ((0, 0), (0, widths.max()))).view(np.uint64)
        windows = sliding_window_view(padded, widths.max() + 1, axis=1)
        for start, width in zip(
            starts[widths > 0].tolist(), widths[widths > 0].tolist(), strict=True
        ):
            chunk = windows[:, start : start + _ENTRIES_AT_ONCE]
            bit_counts = np.bitwise_count(chunk[..., :1] ^ chunk[..., 1 : width + 1])
            distances = (
                bit_counts[0]
                if len(bit_counts) == 1
                else bit_counts.sum(0, dtype=np.uint16)
            )
            left, offset = np.divmod(np.flatnonzero(distances <= radius), width)
            left, right = start + left, start + 1 + left + offset
            in_window = right < ends[left]
            yield left[in_window], right[in_window]


def cluster_similar_lines(
    contents: ContentStore,
    lines: DataFrame,
    count: int,
    config: SearchConfig,
    slice_rows: int,
) -> DataFrame:
    """Return the ``node`` and connected ``component`` of every line that is similar to another.

    `count` is the number of rows in `lines`. `contents` holds a superset of these nodes and is released as it is
    consumed. Buckets too large for one tile are compared in slices of `slice_rows`.
    """

    def prefilter_tiles(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        entries = np.stack([batch[name].to_numpy() for name in ("tile", *_ENTRY[1:])])
        words = batch["words"].to_numpy()
        for kind in np.unique(words).tolist():
            yield from _find_candidate_groups(
                entries[: 3 + kind, words == kind], config
            )

    def link_tiles(tiles: DataFrame) -> DataFrame:
        candidates = map_groups(tiles, ["tile"], prefilter_tiles, _SUSPECTS)
        return _verify_candidate_links(
            *_materialise_members(candidates.withColumn("tile", col("bucket"))),
            contents,
            config,
        )

    def link_oversized_buckets(prefiltered: DataFrame) -> DataFrame:
        entries = scratch.save(
            _explode_oversized_buckets(prefiltered), compression="zstd"
        )
        components = connect_buckets(entries, link_tiles, slice_rows)
        scratch.remove_saved_tables(entries)
        return components

    def prefilter_wave(wave: _EntryPass) -> tuple[DataFrame, int]:
        candidates = _prefilter_buckets(
            _build_entry_bundles(distinct_contents, count, config, wave),
            config,
            2 * slice_rows,
        )
        return scratch.save_and_measure(
            candidates, F.count("crowded"), compression="zstd"
        )

    distinct_contents = _filter_contents(contents.rows, _build_node_bitmap(lines))
    waves = _ENTRY_WAVES if contents.waves(contents.size) > 1 else _ALL_ENTRIES
    wave_dfs, oversized_counts = zip(*map(prefilter_wave, waves), strict=True)
    prefiltered = reduce(DataFrame.union, wave_dfs)
    links = [link_oversized_buckets(prefiltered)] if any(oversized_counts) else []
    members, member_count = _colocate_members(prefiltered.filter("crowded IS NULL"))
    scratch.remove_saved_tables(*wave_dfs)
    links.append(
        _verify_candidate_links(members, member_count, contents, config, use_up=True)
    )
    return find_components(reduce(DataFrame.union, links).toDF("src", "dst"))


def content_partition_id() -> Column:
    """Return a node's content partition (``part``). Large contiguous ranges of node ids are assigned round-robin."""
    return pmod(shiftright("node", 20), lit(_CONTENT_PARTS))


def _build_node_bitmap(nodes: DataFrame) -> LookupTable:
    """Build a bitmap of `nodes`, 64 per row. Node ids come in long contiguous ranges, so the bitmap is small."""
    return LookupTable(
        nodes.groupBy(expr(_NODE_WORD).alias("word")).agg(
            expr(f"bit_or({_NODE_BIT}) AS bits")
        ),
        "word",
    )


def _filter_contents(contents: DataFrame, bitmap: LookupTable) -> DataFrame:
    joined = bitmap.join(
        contents.select("node", "content"), expr(_NODE_WORD), how="inner"
    )
    return joined.filter(f"({_NODE_BIT} & bits) != 0").drop("bits")


def _build_entry_bundles(
    contents: DataFrame, count: int, config: SearchConfig, wave: _EntryPass
) -> DataFrame:
    """Pack a wave's ``entries`` for `count` lines into one bundle per batch, ``words`` value and bucket ``shard``.

    A bucket whose share of a batch would overflow its shard is routed to a negative shard id unique to that batch.
    A sentinel entry of length 0 is left in its place, so that the rest of the bucket is also treated as oversized.
    """
    num_shards = wave.parts * max(
        1, math.ceil(count * ANCHORS / _SHARD_ENTRIES / wave.parts)
    )
    max_fraction = _SHARD_ENTRIES / max(count, 1)

    def bundle_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            lines = values(batch["content"])
            for kind in wave.kinds:
                entries = config.entries(nodes, lines, kind)
                if wave.parts > 1:
                    entries = entries.compress(entries[0] % wave.parts == wave.part, 1)
                if not entries.size:
                    continue
                ranks = entries[0] // num_shards
                shard_ids = entries[0] - ranks * num_shards
                entries = entries.take(
                    argsort_rows(
                        shard_ids * (2**ANCHOR_BITS // num_shards + 1) + ranks
                    ),
                    1,
                )
                bounds, bundles = run_bounds(entries[0]), {}
                if (
                    is_oversized := np.diff(bounds)
                    > max(ANCHORS, max_fraction * len(batch))
                ).any():
                    is_rerouted = np.repeat(is_oversized, np.diff(bounds))
                    sentinel_indices = bounds[:-1][is_oversized]
                    bundles[-1 - nodes[0]] = entries[:, is_rerouted]
                    entries[2, sentinel_indices], is_rerouted[sentinel_indices] = (
                        0,
                        False,
                    )
                    entries = entries[:, ~is_rerouted]
                shard_ids = entries[0] % num_shards
                bundles |= {
                    shard_ids[start]: entries[:, start:stop]
                    for start, stop in pairwise(run_bounds(shard_ids))
                }
                words = [len(entries) - 3] * len(bundles)
                packed = list(map(_pack_entries, bundles.values()))
                yield pa.record_batch(
                    {"words": words, "shard": list(bundles), "entries": packed}
                )

    return contents.mapInArrow(bundle_entries, "words long, shard long, entries binary")


def _pack_entries(entries: np.ndarray) -> bytes:
    """Serialise entries with their bytes grouped by significance, so that Spark compresses away the unused ones."""
    return (
        np.ascontiguousarray(entries).view(np.uint8).reshape(-1, 8).T.copy().tobytes()
    )


def _unpack_entries(packed: bytes, words: int) -> np.ndarray:
    return (
        np.stack(np.frombuffer(packed, np.uint8).reshape(8, -1), 1)
        .view(np.int64)
        .reshape(3 + words, -1)
    )


def _prefilter_buckets(
    bundles: DataFrame, config: SearchConfig, tile_rows: int
) -> DataFrame:
    """Find each bucket's candidate groups. Buckets larger than `tile_rows` pass through unfiltered, packed in ``crowded``."""

    def prefilter_shards(
        batch: pa.RecordBatch, shard_bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, stop in pairwise(shard_bounds):
            words = batch["words"][start].as_py()
            entries = np.hstack(
                [
                    _unpack_entries(packed, words)
                    for packed in values(batch["entries"][start:stop])
                ]
            )
            order = argsort_rows(entries[0])
            bounds = run_bounds(entries[0, order])
            sizes = np.diff(bounds)
            has_sentinel = np.isin(
                entries[0, order[bounds[:-1]]], entries[0, entries[2] == 0]
            )
            is_oversized = (
                (sizes > tile_rows) | has_sentinel | (batch["shard"][start].as_py() < 0)
            )
            yield from _find_candidate_groups(
                entries.take(order[np.repeat(~is_oversized & (sizes > 1), sizes)], 1),
                config,
            )
            oversized_indices = order[np.repeat(is_oversized, sizes)]
            for offset in range(0, len(oversized_indices), _CROWD_ENTRIES):
                yield _pack_oversized_bucket(
                    entries[:, oversized_indices[offset : offset + _CROWD_ENTRIES]]
                )

    return map_groups(bundles, ["shard", "words"], prefilter_shards, _SUSPECTS)


def _find_candidate_groups(
    entries: np.ndarray, config: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Split each bucket into groups of ``nodes`` connected by candidate pairs, dropping nodes with no candidate.

    Each group's ``bucket`` id is derived from its nodes and word count, so identical groups can be deduplicated.
    """
    if not entries.size:
        return
    entries = entries.take(argsort_rows(entries[0], entries[2]), 1)
    ends = config.ends(entries[0], entries[2])
    words = len(entries) - 3
    roots = np.arange(len(ends))
    for pairs in (
        _iter_unconnected_pairs(config.close_pairs(entries[3:], ends), roots)
        if words
        else [_adjacent_pairs(ends)]
    ):
        merge_roots(roots, *pairs)
    candidates = np.flatnonzero(np.bincount(roots)[roots] > 1)
    if len(candidates):
        candidates = candidates[argsort_rows(roots[candidates])]
        nodes = entries[1, candidates]
        bounds = run_bounds(roots[candidates])
        hashes = splitmix64(nodes.view(np.uint64)).view(np.int64)
        yield pa.record_batch(
            {
                "bucket": np.add.reduceat(hashes, bounds[:-1]) << 3 | words,
                "nodes": pa.ListArray.from_arrays(bounds, nodes),
                "crowded": pa.nulls(len(bounds) - 1, pa.binary()),
                "words": pa.nulls(len(bounds) - 1, pa.int64()),
            }
        )


def _pack_oversized_bucket(entries: np.ndarray) -> pa.RecordBatch:
    null_columns = {
        "bucket": pa.nulls(1, pa.int64()),
        "nodes": pa.nulls(1, pa.list_(pa.int64())),
    }
    return pa.record_batch(
        {
            **null_columns,
            "crowded": [_pack_entries(entries)],
            "words": [len(entries) - 3],
        }
    )


def _explode_oversized_buckets(prefiltered: DataFrame) -> DataFrame:
    """Unpack oversized buckets into one row per entry."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, words in zip(
                values(batch["crowded"]), batch["words"].to_pylist(), strict=True
            ):
                entries = np.pad(
                    _unpack_entries(packed, words), ((0, SKETCH_WORDS - words), (0, 0))
                )
                yield pa.record_batch(
                    [*entries, np.full_like(entries[0], words)], [*_ENTRY, "words"]
                )

    oversized = prefiltered.filter("crowded IS NOT NULL").select("crowded", "words")
    return oversized.mapInArrow(
        unpack_batches, ", ".join(f"{name} long" for name in (*_ENTRY, "words"))
    ).filter("length > 0")


def _colocate_members(candidates: DataFrame) -> tuple[DataFrame, int]:
    """Assign overlapping buckets to the same ``tile`` and materialise the members. Tiling affects performance only.

    A small bucket's tile is the minimum hash of its nodes. Among the other buckets, a node's ``home`` is its largest
    bucket, and a bucket moves to the most common ``home`` of its nodes if more than a fifth of them share it.
    Narrow-anchor buckets overlap that much by chance, so they require more than half.
    """
    min_hash_sql = "array_min(transform(nodes, node -> xxhash64(node))) AS tile"
    small_buckets = candidates.filter(F.size("nodes") <= _FEW_NODES).selectExpr(
        min_hash_sql, "bucket", "nodes"
    )
    large_buckets = (
        candidates.filter(F.size("nodes") > _FEW_NODES)
        .select("bucket", "nodes")
        .dropDuplicates(["bucket"])
    )
    entries = large_buckets.selectExpr(
        "bucket", "size(nodes) AS size", "explode(nodes) AS node"
    )
    is_narrow = col("bucket").bitwiseAND(7) == _NARROW
    largest_first = Window.partitionBy("node", is_narrow).orderBy(
        desc("size"), "bucket"
    )
    by_bucket = (
        entries.withColumn("home", first("bucket").over(largest_first))
        .repartition("bucket")
        .groupBy("bucket")
    )
    votes = by_bucket.agg(
        *map(
            expr,
            [
                "collect_list(node) nodes",
                "collect_list(home) homes",
                "mode(home, true) home",
            ],
        )
    )
    vote_count = F.size("homes") - F.size(expr("array_remove(homes, home)"))
    should_move = vote_count * when(is_narrow, 2).otherwise(5) > F.size("homes")
    tile = when(should_move, col("home")).otherwise(col("bucket")).alias("tile")
    assignments = scratch.save(
        votes.select(tile, "bucket", "nodes"), compression="zstd"
    )
    members, count = _materialise_members(small_buckets.union(assignments))
    scratch.remove_saved_tables(assignments)
    return members, count


def _materialise_members(candidates: DataFrame) -> tuple[DataFrame, int]:
    """Save one row per ``tile`` and ``node`` with its ``buckets`` in that tile. Return the table and its row count."""

    def collect_members(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        batch = batch.take(np.unique(batch["bucket"].to_numpy(), return_index=True)[1])
        rows, nodes = _flatten_lists(batch["nodes"])
        members = np.stack(
            [batch["bucket"].to_numpy()[rows], nodes, batch["tile"].to_numpy()[rows]]
        )
        buckets, nodes, tiles = members.take(np.lexsort(members[1:]), 1)
        offsets = run_bounds(tiles, nodes)
        bucket_lists = pa.ListArray.from_arrays(offsets, buckets)
        yield pa.record_batch(
            {
                "tile": tiles[offsets[:-1]],
                "node": nodes[offsets[:-1]],
                "buckets": bucket_lists,
            }
        )

    buckets = candidates.select("tile", "bucket", "nodes")
    members = map_groups(
        buckets, ["tile"], collect_members, "tile long, node long, buckets array<long>"
    )
    return scratch.save_and_measure(members, F.count("*"), compression="zstd")


def _verify_candidate_links(
    members: DataFrame,
    count: int,
    contents: ContentStore,
    config: SearchConfig,
    use_up: bool = False,
) -> DataFrame:
    """Return a spanning forest of each tile's similar lines, skipping comparisons between already connected lines.

    Releases the saved `members` table, which has `count` rows. Also releases `contents` if `use_up` is set.
    """

    def verify_tiles(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        roots = _build_spanning_forest(
            values(batch["content"]), *_flatten_lists(batch["buckets"]), config
        )
        nodes = batch["node"].to_numpy()
        yield pa.record_batch({"src": nodes, "dst": nodes[roots]}).filter(
            nodes != nodes[roots]
        )

    content_dfs, shuffle_sizes = zip(
        *_join_contents_to_tiles(members, count, contents, use_up), strict=True
    )
    scratch.remove_saved_tables(members)

    member_contents = reduce(DataFrame.union, content_dfs)
    num_waves = contents.waves(sum(shuffle_sizes))
    links = []
    for wave in range(num_waves):
        wave_tiles_sql = f"inline(filter(tiles, own -> pmod(xxhash64(own.tile), {num_waves}) = {wave}))"
        tiles = member_contents.selectExpr("node", "content", wave_tiles_sql)
        wave_links = map_groups(
            tiles,
            ["tile"],
            verify_tiles,
            "src long, dst long",
            min_bytes=_VERIFIED_BYTES_AT_ONCE,
        )
        links.append(scratch.save(wave_links))
    scratch.remove_saved_tables(*content_dfs)
    return reduce(DataFrame.union, links)


def _join_contents_to_tiles(
    members: DataFrame, count: int, contents: ContentStore, use_up: bool
) -> Iterator[tuple[DataFrame, int]]:
    """Save each member's ``content`` once, with its ``tiles``. Yield each table and its estimated shuffle size in bytes."""
    bitmap = _build_node_bitmap(members)
    partitions = list(range(_CONTENT_PARTS))
    estimated_bytes = (
        contents.size * min(1, count / max(contents.count, 1)) + count * _MEMBER_BYTES
    )
    shuffle_bytes = expr(
        f"nvl(sum((octet_length(content) + {_MEMBER_BYTES}L) * size(tiles)), 0)"
    )
    for wave in (
        [[part] for part in partitions]
        if estimated_bytes > _MIN_WAVE_BYTES
        else [partitions]
    ):
        by_node = (
            members.filter(content_partition_id().isin(wave))
            .repartition("node")
            .groupBy("node")
        )
        tiles = by_node.agg(collect_list(struct("tile", "buckets")).alias("tiles"))
        member_contents = _filter_contents(
            contents.rows.filter(col("part").isin(wave)), bitmap
        )
        yield scratch.save_and_measure(
            member_contents.join(tiles.hint("merge"), "node"),
            shuffle_bytes,
            compression="zstd",
        )
        for part in wave if use_up else ():
            scratch.remove_saved_tables(contents.rows, part=part)


def _build_spanning_forest(
    lines: list[str], rows: np.ndarray, buckets: np.ndarray, config: SearchConfig
) -> np.ndarray:
    """Return the root of each line's component. `rows` and `buckets` are parallel arrays of line index and bucket id."""
    lengths = np.fromiter(map(len, lines), np.int64)
    roots = np.arange(len(lines))
    entries = np.stack([rows, buckets]).take(np.lexsort((lengths[rows], buckets)), 1)

    def link_pairs(
        pairs: np.ndarray, predicate: Callable[[str, str, float], bool]
    ) -> None:
        _union_linked_pairs(
            roots,
            pairs,
            lambda left, right: predicate(
                lines[left], lines[right], config.min_similarity
            ),
        )

    def get_unresolved_entries(words: int) -> tuple[np.ndarray, np.ndarray]:
        indices, bucket_ids = entries[:, entries[1] & 7 == words]
        unresolved = np.isin(
            bucket_ids,
            bucket_ids[1:][
                (bucket_ids[1:] == bucket_ids[:-1])
                & (roots[indices[1:]] != roots[indices[:-1]])
            ],
        )
        return indices[unresolved], config.ends(
            bucket_ids[unresolved], lengths[indices[unresolved]]
        )

    def iter_remaining_pairs() -> _Pairs:
        for left, right in _iter_all_pairs(*get_unresolved_entries(_WIDE)):
            pairs = _deduplicate_sorted(
                (left * len(lines) + right)[roots[left] != roots[right]]
            )
            yield np.divmod(
                pairs[
                    seen_pairs.take(np.searchsorted(seen_pairs, pairs), mode="clip")
                    != pairs
                ],
                len(lines),
            )
        for words in (_NARROW, _BLOCK):
            indices, ends = get_unresolved_entries(words)
            if len(indices):
                for left, right in config.close_pairs(
                    _compute_sketch_columns(lines, indices, words), ends
                ):
                    yield indices[left], indices[right]

    # Compare lines adjacent by length first. This connects most near-duplicates, leaving few of their pairs to check.
    indices, ends = get_unresolved_entries(_WIDE)
    left, right = _adjacent_pairs(ends)
    seen_pairs, collision_counts = np.unique(
        indices[left] * len(lines) + indices[right], return_counts=True
    )
    link_pairs(
        np.stack(
            np.divmod(seen_pairs[collision_counts > _CHANCE_MEETINGS], len(lines))
        ),
        are_plainly_similar,
    )
    for candidates in (
        iter([np.divmod(seen_pairs, len(lines))]),
        iter_remaining_pairs(),
    ):
        for pairs in _iter_unconnected_pairs(candidates, roots):
            filtered_pairs = pairs[
                :, may_be_similar(lines, *pairs, config.min_similarity)
            ]
            link_pairs(filtered_pairs, are_plainly_similar)
            link_pairs(filtered_pairs, are_similar)
    return roots


def _union_linked_pairs(
    roots: np.ndarray, pairs: np.ndarray, are_linked: Callable[[int, int], bool]
) -> None:
    """Union the pairs that satisfy `are_linked`, updating `roots` in place and skipping already connected pairs."""
    parents: dict[int, int] = {}

    def find(root: int) -> int:
        while root in parents:
            parents[root] = root = parents.get(parents[root], parents[root])
        return root

    for left, right, *pair_roots in np.vstack([pairs, roots[pairs]]).T.tolist():
        left_root, right_root = map(find, pair_roots)
        if left_root != right_root and are_linked(left, right):
            parents[left_root] = right_root
    new_roots = np.arange(len(roots))
    new_roots[list(parents)] = list(map(find, list(parents)))
    roots[:] = new_roots[roots]


def _adjacent_pairs(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    left = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    return left, left + 1


def _iter_all_pairs(rows: np.ndarray, ends: np.ndarray) -> _Pairs:
    """Pair each entry's row with every row in its comparison window. Pairs with the same left row are yielded together."""
    order = argsort_rows(rows)
    counts = ends[order] - order - 1
    bounds = run_bounds(rows[order])
    for chunk in split_by_size(
        np.add.reduceat(counts, bounds[:-1]), _CANDIDATES_AT_ONCE
    ):
        left, n = (
            column[bounds[chunk.start] : bounds[chunk.stop]]
            for column in (order, counts)
        )
        yield np.repeat(rows[left], n), rows[
            np.repeat(ends[left] - np.cumsum(n), n) + np.arange(n.sum())
        ]


def _iter_unconnected_pairs(pairs: _Pairs, roots: np.ndarray) -> Iterator[np.ndarray]:
    """Buffer pairs into larger batches, keeping only those whose `roots` still differ when each batch is yielded."""
    buffer, count = [], 0
    for chunk in chain(pairs, [None]):
        if chunk is not None:
            buffer.append(np.stack(chunk))
            count += len(chunk[0])
        if count >= (1 if chunk is None else _PAIRS_AT_ONCE):
            pending, buffer, count = np.hstack(buffer), [], 0
            while (pending := pending[:, roots[pending[0]] != roots[pending[1]]]).size:
                yield pending[:, : 2 * _PAIRS_AT_ONCE]
                pending = pending[:, 2 * _PAIRS_AT_ONCE :]


def _compute_sketch_columns(
    lines: list[str], rows: np.ndarray, words: int
) -> np.ndarray:
    """Compute a SimHash sketch of `words` words for each line index in `rows`, as one matrix column per index."""
    if not (words and len(rows)):
        return np.zeros((words, len(rows)), np.int64)
    unique_rows, inverse = compact_indices(rows, len(lines))
    return (
        line_sketches([lines[row].encode() for row in unique_rows.tolist()], words)
        .view(np.int64)
        .T.take(inverse, 1)
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


def _deduplicate_sorted(numbers: np.ndarray) -> np.ndarray:
    numbers = np.sort(numbers)
    return numbers[run_bounds(numbers)[:-1]]
