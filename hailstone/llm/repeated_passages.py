"""Remove every passage of a minimum length that occurs more than once in the corpus, using suffix arrays.

A single task cannot sort the suffixes of a whole corpus, so the corpus is partitioned into collections such that
identical windows are always co-located. A window's *anchor* is the substring of three quarters of its length with
the lowest hash (a minimiser; Roberts et al., 2004). Consecutive windows with the same anchor form a *piece*: the
anchor plus its left and right context. Identical windows have identical anchors, so pieces are partitioned by
anchor. In a collection's suffix array, a window is repeated if and only if its suffix shares a prefix of at least
the window length with an adjacent suffix.

Three optimisations keep the collections small without changing the result. Pieces whose anchor occurs only once are
filtered out. Identical pieces are deduplicated, and skipped if there is no other variant to compare them with. The
anchor, which is part of every window of its piece, is encoded as a short id (its *name*).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from hailstone import scratch
from hailstone.llm.batches import map_groups, split_by_size, run_bounds, values
from hailstone.llm.collection_bwt import MAX_LENGTH, MAX_STRINGS, iter_sorted_suffixes
from hailstone.llm.corpus import (
    DOCUMENT_KEY,
    join_annotations,
    doc_hash,
    prepare_for_python_udf,
    encode_utf8,
)
from hailstone.llm.storage import resolve_filesystem
from hailstone.operators.lookup import LookupTable
from hailstone.sources import files

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_PIECE_COLUMNS = (*DOCUMENT_KEY, "anchor", "variant", "start", "windows", "lead")
_COLLECTION_STRINGS = 8192
_BATCH_ROWS = 2**14
_POSITION_BITS = 14
_HASH_BASE = 0x9E3779B97F4A7C15
# In a collection, byte b is encoded as symbol b + 1, and an anchor's name as four hex digits above the byte symbols.
_NAME_SHIFTS = np.array([12, 8, 4, 0])
_FIRST_DIGIT = 257


class _RollingHashChunker:
    """Splits texts into pieces with a rolling hash, processing one bounded-size block at a time."""

    def __init__(self, window_size: int) -> None:
        self.window = window_size
        self.context = window_size // 4
        self.anchor = window_size - self.context
        factors = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        self._powers, self._inverses = (
            np.cumprod(np.full(2**_POSITION_BITS, f, np.uint64)) for f in factors
        )
        self._places = np.arange(2**_POSITION_BITS, dtype=np.uint64)

    def pieces(self, text: bytes) -> np.ndarray:
        """Return one column per piece: anchor hash, anchor position, and start offsets of the first and last window."""
        results = [np.zeros((4, 0), np.int64)]
        step = len(self._places) - self.window + 1
        position_mask = self._places[-1]
        for start in range(0, len(text) - self.window + 1, step):
            data = np.frombuffer(
                text, np.uint8, min(len(self._places), len(text) - start), start
            )
            prefix_sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
            num_hashes = len(prefix_sums) - self.anchor
            hashes = (
                prefix_sums[self.anchor :] - prefix_sums[:num_hashes]
            ) * self._inverses[:num_hashes]
            # Pack the position into the low bits so that ties between hashes resolve to the leftmost one.
            minimisers = hashes & ~position_mask | self._places[:num_hashes]
            covered = 0
            while covered < self.context:
                shift = min(covered + 1, self.context - covered)
                minimisers = np.minimum(minimisers[:-shift], minimisers[shift:])
                covered = covered + shift
            bounds = run_bounds(minimisers)
            positions = (minimisers[bounds[:-1]] & position_mask).view(np.int64)
            results.append(
                [
                    hashes[positions].view(np.int64),
                    start + positions,
                    start + bounds[:-1],
                    start - 1 + bounds[1:],
                ]
            )
        return np.hstack(results)


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, *, max_variants: int = MAX_STRINGS // 2
) -> DataFrame:
    """Return `docs` with ``removed_spans`` (repeated UTF-8 byte ranges) and ``kept_bytes`` (the remaining bytes).

    A byte is removed if it is covered by a substring of `min_bytes` that also occurs at any other position, in the
    same document or another, overlapping or not. All occurrences are removed. Spans are maximal half-open ranges from
    ``start`` to ``stop``. They can split a multi-byte character, so use ``make_valid_utf8`` to convert back to text.

    If an anchor has more than `max_variants` distinct pieces, e.g. at the boundary of a very common passage, they are
    split by longer anchors until they fit in a collection. Suffix files are written to the shared scratch directory.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Long texts are not truncated.
    Every row is a separate document, so duplicate rows count as repeats of each other, and ids may be null or
    duplicated. Other columns are preserved unless they share a name with one of the two output columns. Empty input
    produces empty output.
    """
    if not (
        1 <= min_bytes <= min(2 ** (_POSITION_BITS - 1), MAX_LENGTH)
        and 1 <= max_variants <= MAX_STRINGS
    ):
        raise ValueError(
            "min_bytes must be from 1 to 8,192, and max_variants from 1 to 65,536."
        )
    texts = prepare_for_python_udf(docs.select("doc_id", "text"))
    scratch_dir = files.qualify_path(
        docs.sparkSession, scratch.new_folder(docs.sparkSession, "suffixes")
    )
    pieces = scratch.save(_find_shared_pieces(texts, min_bytes))
    anchor_flags = pieces.groupBy("anchor").agg(
        expr("min(variant) < max(variant) OR count(*) = 1 AS is_open")
    )
    flagged_pieces = LookupTable(anchor_flags.filter("is_open"), "anchor").join(pieces)
    exact_duplicates = flagged_pieces.filter("is_open IS NULL")
    candidates = scratch.save(flagged_pieces.filter("is_open"))

    runs = _find_repeated_windows(
        _deduplicate_pieces(texts, candidates, min_bytes),
        min_bytes // 4,
        max_variants,
        scratch_dir,
    )
    variant_runs = runs.groupBy("anchor", "variant").agg(
        collect_list(array("first", "last")).alias("runs")
    )
    doc_runs = (
        LookupTable(variant_runs, "anchor", "variant")
        .join(candidates, how="inner")
        .withColumn("run", explode("runs"))
    )
    repeated_runs = exact_duplicates.selectExpr(
        *DOCUMENT_KEY, "start", "start + windows - 1 AS last"
    ).union(doc_runs.selectExpr(*DOCUMENT_KEY, "start + run[0]", "start + run[1]"))

    @arrow_udf("binary")
    def remove_spans(bodies: pa.Array, spans: pa.Array) -> pa.Array:
        def iter_kept_segments(body: bytes, doc_spans: list[dict]) -> Iterator[bytes]:
            bounds = [
                0,
                *(offset for span in doc_spans for offset in span.values()),
                len(body),
            ]
            return (
                body[start:stop]
                for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
            )

        return pa.array(
            map(b"".join, map(iter_kept_segments, values(bodies), spans.to_pylist())),
            pa.binary(),
        )

    annotated = join_annotations(docs, _merge_runs_into_spans(repeated_runs, min_bytes))
    annotated = annotated.withColumn(
        "removed_spans", coalesce("removed_spans", array().cast(_SPANS_TYPE))
    )
    return annotated.withColumn(
        "kept_bytes", remove_spans(encode_utf8(), "removed_spans")
    )


def _find_shared_pieces(texts: DataFrame, window_size: int) -> DataFrame:
    """Return metadata for the pieces whose anchor hash occurs more than once.

    Each row has the ``anchor`` hash, a hash of the whole piece (``variant``), the ``start`` offset, the number of
    ``windows``, and the number of bytes before the anchor (``lead``). The bytes themselves are not included.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunker = _RollingHashChunker(window_size)
        for batch in batches:
            hashes = [chunker.pieces(body)[0] for body in values(batch["body"])]
            counts = np.fromiter(map(len, hashes), np.int64)
            for doc_slice in split_by_size(counts, _BATCH_ROWS):
                rows = np.repeat(
                    np.arange(doc_slice.start, doc_slice.stop), counts[doc_slice]
                )
                anchor_batch = (
                    batch.select(DOCUMENT_KEY)
                    .take(rows)
                    .append_column("anchor", np.concatenate(hashes[doc_slice]))
                )
                yield anchor_batch.append_column(
                    "piece", np.arange(len(rows)) - np.searchsorted(rows, rows)
                )

    def iter_shared_pieces(
        batch: pa.RecordBatch, chunker: _RollingHashChunker
    ) -> Iterator[tuple]:
        for row, (body, singleton_bitmap) in enumerate(
            zip(values(batch["body"]), batch["lone"].to_pylist(), strict=True)
        ):
            pieces = chunker.pieces(body)
            bitmap_words = np.zeros(pieces.shape[1] // 64 + 1, np.int64)
            for word_index, bits in singleton_bitmap or ():
                bitmap_words[word_index] = bits
            is_singleton = np.unpackbits(
                bitmap_words.view(np.uint8), count=pieces.shape[1], bitorder="little"
            )
            for anchor_pos, first, last in zip(
                *pieces[1:, is_singleton == 0].tolist(), strict=True
            ):
                anchor = body[anchor_pos : anchor_pos + chunker.anchor]
                piece = body[first : last + window_size]
                yield row, xxh3_64_intdigest(anchor), xxh3_64_intdigest(
                    piece
                ), first, last - first + 1, anchor_pos - first

    def extract_piece_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunker = _RollingHashChunker(window_size)
        for batch in batches:
            for records in batched(iter_shared_pieces(batch, chunker), _BATCH_ROWS):
                rows, *columns = np.array(records, np.uint64).view(np.int64).T
                yield pa.record_batch(
                    [*batch.select(DOCUMENT_KEY).take(rows).columns, *columns],
                    _PIECE_COLUMNS,
                )

    doc_columns = [col("doc_id").cast("long"), doc_hash(), encode_utf8().alias("body")]
    anchors = texts.select(*doc_columns).mapInArrow(
        extract_anchors, "doc_id long, doc_hash long, anchor long, piece long"
    )
    min_exprs = [F.min(name).alias(name) for name in (*DOCUMENT_KEY, "piece")]
    singletons = (
        anchors.groupBy("anchor")
        .agg(count("*").alias("uses"), *min_exprs)
        .filter("uses = 1")
    )
    bitmasks = singletons.groupBy(*DOCUMENT_KEY, expr("piece div 64 AS word")).agg(
        expr("bit_or(1L << int(piece % 64)) AS bits")
    )
    bitmaps = bitmasks.groupBy(*DOCUMENT_KEY).agg(
        expr("map_from_entries(collect_list(struct(word, bits))) AS lone")
    )
    annotated = join_annotations(texts, bitmaps).select(*doc_columns, "lone")
    return annotated.mapInArrow(
        extract_piece_metadata, ", ".join(f"{name} long" for name in _PIECE_COLUMNS)
    )


def _deduplicate_pieces(
    texts: DataFrame, pieces: DataFrame, window_size: int
) -> DataFrame:
    """Return each distinct piece with its count (``uses``), anchor digest (``name``), and ``left``/``right`` context."""
    anchor_bytes = window_size - window_size // 4
    example = F.min(struct(*DOCUMENT_KEY, "start", "windows", "lead"))
    distinct_pieces = pieces.groupBy("anchor", "variant").agg(
        count("*").alias("uses"), example.alias("example")
    )
    by_document = distinct_pieces.select("example.*", "*").groupBy(*DOCUMENT_KEY)
    doc_pieces = by_document.agg(
        expr(
            "collect_list(struct(anchor, variant, uses, start, windows, lead)) AS wanted"
        )
    )
    extract_expr = f"""inline(transform(wanted, piece -> struct(
        piece.anchor AS anchor,
        piece.variant AS variant,
        piece.uses AS uses,
        0 AS skipped,
        unhex(sha2(substring(body, piece.start + piece.lead + 1, {anchor_bytes}), 256)) AS name,
        substring(body, piece.start + 1, piece.lead) AS left,
        substring(body, piece.start + piece.lead + {anchor_bytes + 1}, piece.windows - piece.lead + {window_size // 4 - 1})
            AS right
    )))"""
    return (
        join_annotations(texts, doc_pieces, how="inner")
        .select(encode_utf8().alias("body"), "wanted")
        .selectExpr(extract_expr)
    )


def _find_repeated_windows(
    variants: DataFrame, context_size: int, max_variants: int, scratch_dir: str
) -> DataFrame:
    """Return the runs of repeated windows per ``anchor`` and ``variant``, as ``first`` and ``last`` window indices."""
    results = []
    while True:
        variants = scratch.save(variants)
        skewed_anchors = LookupTable(
            variants.groupBy("name").count().filter(col("count") > max_variants), "name"
        )
        with_counts = skewed_anchors.join(variants)
        results.append(
            _search_suffix_arrays(
                with_counts.filter("count IS NULL").drop("count"),
                context_size,
                scratch_dir,
            )
        )
        if skewed_anchors.rows.isEmpty():
            return reduce(DataFrame.union, results)
        variants = with_counts.filter("count IS NOT NULL")
        if not context_size:
            # The anchor now spans the whole window, so every remaining window is a repeat.
            return reduce(
                DataFrame.union,
                [*results, variants.select("anchor", "variant", "skipped", "skipped")],
            )
        variants = _lengthen_anchors(variants, context_size)
        context_size = context_size // 2


def _search_suffix_arrays(
    variants: DataFrame, context_size: int, scratch_dir: str
) -> DataFrame:
    """Pack whole anchor groups into collections and find the runs of repeated windows in their suffix arrays."""

    def find_runs(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for group_slice in split_by_size(np.diff(bounds), _COLLECTION_STRINGS):
            sizes = np.diff(bounds)[group_slice]
            collection = batch[bounds[group_slice.start] : bounds[group_slice.stop]]
            is_repeated = _search_collection(
                collection,
                np.repeat(np.arange(len(sizes)), sizes),
                context_size,
                scratch_dir,
            )
            rows, edges = np.nonzero(np.diff(is_repeated, prepend=False, append=False))
            runs = collection.select(["anchor", "variant"]).take(rows[::2])
            window_offsets = collection["skipped"].to_numpy()
            edges += window_offsets[rows]
            yield runs.append_column("first", edges[::2]).append_column(
                "last", edges[1::2] - 1
            )

    return map_groups(
        variants,
        ["name"],
        find_runs,
        "anchor long, variant long, first long, last long",
    )


def _search_collection(
    pieces: pa.RecordBatch, anchor_ids: np.ndarray, context_size: int, scratch_dir: str
) -> np.ndarray:
    """Return a boolean mask of repeated windows, with one row per piece and one column per window."""
    contexts = [values(pieces[name]) for name in ("left", "right")]
    left_len, right_len = (
        np.fromiter(map(len, context), np.int64)[:, None] for context in contexts
    )
    name_end = left_len + len(_NAME_SHIFTS)
    columns = np.arange((name_end + right_len).max())
    strings = np.zeros((len(pieces), len(columns)), np.uint16)
    for context, mask in zip(
        contexts,
        [columns < left_len, (columns >= name_end) & (columns < name_end + right_len)],
        strict=True,
    ):
        strings[mask] = np.frombuffer(b"".join(context), np.uint8) + np.uint16(1)
    strings[(columns >= left_len) & (columns < name_end)] = (
        _FIRST_DIGIT + (anchor_ids[:, None] >> _NAME_SHIFTS) % 16
    ).ravel()

    is_repeated = (
        np.arange(context_size + 1) <= left_len + right_len - context_size
    ) & (pieces["uses"].to_numpy() > 1)[:, None]
    order = np.argsort(-(left_len + right_len).ravel())
    last_row = None
    for block in iter_sorted_suffixes(strings[order], *resolve_filesystem(scratch_dir)):
        rows = block if last_row is None else np.concatenate([last_row, block])
        matches = np.flatnonzero(rows["lcp"][1:] >= context_size + len(_NAME_SHIFTS))
        for suffixes in (rows[matches], rows[matches + 1]):
            is_repeated[order[suffixes["string"]], suffixes["offset"]] = True
        last_row = block[-1:]
    return is_repeated


def _lengthen_anchors(pieces: DataFrame, context_size: int) -> DataFrame:
    """Split pieces and halve the context by extending each window's anchor on a side that has enough bytes."""
    extension = context_size - context_size // 2
    remaining_context = context_size // 2
    extend_left_expr = f"""struct(
        skipped,
        unhex(sha2(name || X'00' || substring(left, -{extension}), 256)) AS name,
        substring(left, 1, length(left) - {extension}) AS left,
        substring(right, 1, {remaining_context}) AS right,
        length(left) >= {extension} AS has_windows
    )"""
    num_left_windows = f"greatest(0, length(left) - {extension - 1})"
    extend_right_expr = f"""struct(
        skipped + {num_left_windows} AS skipped,
        unhex(sha2(name || X'01' || substring(right, 1, {extension}), 256)) AS name,
        substring(left, {num_left_windows} + 1) AS left,
        substring(right, {extension + 1}) AS right,
        length(right) > {remaining_context} AS has_windows
    )"""
    split_pieces = pieces.selectExpr(
        "anchor",
        "variant",
        "uses",
        f"inline(array({extend_left_expr}, {extend_right_expr}))",
    )
    return split_pieces.filter("has_windows").drop("has_windows")


def _merge_runs_into_spans(runs: DataFrame, window_size: int) -> DataFrame:
    """Merge each document's runs of windows into non-overlapping, non-adjacent byte spans."""

    @arrow_udf(_SPANS_TYPE)
    def merge_intervals(packed_runs: pa.Array) -> pa.Array:
        first_windows, last_windows = np.divmod(packed_runs.flatten().to_numpy(), 2**32)
        # Offset each document into its own range so that a single sweep merges the whole batch.
        doc_offsets = np.arange(len(packed_runs) + 1) << 32
        run_offsets = np.repeat(
            doc_offsets[:-1], packed_runs.value_lengths().to_numpy()
        )
        starts = run_offsets + first_windows
        stops = np.maximum.accumulate(run_offsets + last_windows + window_size)
        is_gap = starts[1:] > stops[:-1]
        starts = starts[np.append(True, is_gap)]
        stops = stops[np.append(is_gap, True)]
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, doc_offsets).astype(np.int32), spans
        )

    # Runs that start within one window length of each other overlap, so pre-aggregate them before the shuffle.
    buckets = runs.groupBy(*DOCUMENT_KEY, expr(f"start div {window_size}")).agg(
        expr("(min(start) << 32) + max(last) AS run")
    )
    sorted_runs = sort_array(collect_list("run")).alias("runs")
    return (
        buckets.groupBy(*DOCUMENT_KEY)
        .agg(sorted_runs)
        .select(*DOCUMENT_KEY, merge_intervals("runs").alias("removed_spans"))
    )
