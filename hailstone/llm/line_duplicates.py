"""Remove exact and near-duplicate lines across a corpus.

Exact duplicates are deduplicated by hash. The distinct lines are then clustered by SimHash blocks and shared passages,
with every link verified (see ``line_links``), and only the first occurrence in each cluster is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    min_by,
    monotonically_increasing_id,
    struct,
)

from hailstone import scratch
from hailstone.llm.batches import split_by_size, values
from hailstone.llm.corpus import (
    DOCUMENT_KEY,
    join_annotations,
    doc_hash,
    prepare_for_python_udf,
    encode_utf8,
)
from hailstone.llm.line_links import (
    ContentStore,
    SearchConfig,
    content_partition_id,
    cluster_similar_lines,
)
from hailstone.llm.line_similarity import normalise_lines
from hailstone.llm.linking import SLICE_ROWS
from hailstone.llm.pigeonhole import BITS, PROBE_COST
from hailstone.operators.lookup import LookupTable

# The two halves of the 128-bit hash that identifies a normalised line.
_LINE_KEY = ("high_hash", "low_hash")
_TEXT_BATCH_BYTES = 2**21


def drop_repeated_lines(
    docs: DataFrame,
    *,
    max_distance: int = 5,
    min_similarity: float = 0.8,
    key_blocks: int | None = None,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record their zero-based line numbers in ``removed_lines``.

    Lines are split on "\\n" and compared ignoring case, ASCII punctuation and extra spaces. Two lines are linked if
    their edit similarity is at least `min_similarity`. Each connected component keeps its first occurrence, ordered
    by document id and then line number. `key_blocks` is the number of SimHash blocks per join key and is derived
    from the line count by default. Like `slice_rows`, it affects performance only.

    Every link is verified. A similar pair is guaranteed to be found if its fingerprints differ in at most
    `max_distance` bits. Other pairs are found through anchors, which can miss a pair near the threshold that has
    scattered single-character edits.

    Blank and punctuation-only lines are always kept. Null text stays null, and a text with all its lines removed
    becomes an empty string. Long texts and lines are compared without truncation. Null ids sort last, and ties on id
    are broken by text hash. Rows with the same id and text are treated as one document and get the same result.
    Other columns pass through, except that an existing ``removed_lines`` is overwritten. Empty input gives empty output.
    """
    if not (0 <= max_distance < BITS and 0 <= min_similarity <= 1):
        raise ValueError(
            "The distance must be from 0 to 63, and the similarity from 0 to 1."
        )
    with scratch.releasing_shuffles(docs.sparkSession):
        exploded = _explode_lines(prepare_for_python_udf(docs.select("doc_id", "text")))
        with_ids = exploded.withColumn(
            "node", monotonically_increasing_id()
        ).withColumn("part", content_partition_id())
        totals = expr("struct(count(*), nvl(sum(octet_length(content)), 0))")
        occurrences, content_stats = scratch.save_and_measure(
            with_ids, totals, compression="zstd", in_parts=True
        )

        # Exact duplicates are always removed, so the similarity search only needs each line's first occurrence.
        position = struct(
            col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY, "line"
        )
        aggs = (
            F.min(position).alias("first"),
            count("*").alias("uses"),
            min_by("node", position).alias("first_node"),
        )
        duplicates = LookupTable(
            occurrences.groupBy(*_LINE_KEY).agg(*aggs).filter("uses > 1").drop("uses"),
            *_LINE_KEY,
        )
        flags = expr("nvl(node = first_node, true) AS is_first"), (
            position != col("first")
        ).alias("is_copy")
        flagged = duplicates.join(occurrences.drop("content")).select(
            "node", *DOCUMENT_KEY, "line", *flags
        )
        positions, distinct_count = scratch.save_and_measure(
            flagged, count_if("is_first"), compression="zstd"
        )

        masks = build_block_masks(
            max_distance, key_blocks or _choose_key_blocks(distinct_count, max_distance)
        )
        config = SearchConfig(masks, max_distance, min_similarity)
        lines = positions.filter("is_first")
        clusters = cluster_similar_lines(
            ContentStore(occurrences, *content_stats),
            lines,
            distinct_count,
            config,
            slice_rows,
        )
        members = scratch.save(LookupTable(clusters, "node").join(lines, how="inner"))
        first_positions = LookupTable(
            members.groupBy("component").agg(F.min(position).alias("keeper")),
            "component",
        )
        near_duplicates = (
            first_positions.join(members)
            .filter(position != col("keeper"))
            .select(*DOCUMENT_KEY, "line")
        )
        removals = (
            positions.filter("is_copy")
            .select(*DOCUMENT_KEY, "line")
            .union(near_duplicates)
            .groupBy(*DOCUMENT_KEY)
        )
        annotated = join_annotations(
            docs, removals.agg(array_sort(collect_set("line")).alias("removed_lines"))
        )
    return _apply_line_removals(annotated)


def build_block_masks(max_distance: int, key_blocks: int) -> np.ndarray:
    """Build bit masks such that fingerprints within Hamming distance `max_distance` match under at least one mask."""
    blocks = [
        sum(1 << bit for bit in bits.tolist())
        for bits in np.array_split(range(BITS), max_distance + key_blocks)
    ]
    return np.array(list(map(sum, combinations(blocks, key_blocks))), np.uint64)


def _choose_key_blocks(line_count: int, max_distance: int) -> int:
    """Choose the number of blocks per join key that minimises the estimated cost.

    Longer keys give smaller buckets, but every line is shuffled once per combination of blocks.
    """

    def estimate_cost(key_blocks: int) -> float:
        num_blocks = max_distance + key_blocks
        return math.comb(num_blocks, key_blocks) * (
            PROBE_COST + line_count / 2 ** (1 + BITS * key_blocks / num_blocks)
        )

    return min(range(1, BITS - max_distance + 1), key=estimate_cost)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-empty normalised line, with its ``content`` and hash."""

    def normalise_and_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = values(batch["body"])
            for chunk in split_by_size(
                np.fromiter(map(len, bodies), np.int64), _TEXT_BATCH_BYTES
            ):
                rows, line_numbers, lines = normalise_lines(bodies[chunk])
                if not lines:
                    continue
                hashes = np.frombuffer(
                    b"".join(map(xxhash.xxh3_128_digest, lines)), np.int64
                ).reshape(-1, 2)
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name].take(chunk.start + rows)
                            for name in DOCUMENT_KEY
                        },
                        "line": pa.array(line_numbers, pa.int32()),
                        **dict(zip(_LINE_KEY, hashes.T, strict=True)),
                        "content": pa.array(lines, pa.string()),
                    }
                )

    schema = "doc_id long, doc_hash long, line int, high_hash long, low_hash long, content string"
    return docs.select(
        col("doc_id").cast("long"), doc_hash(), encode_utf8().alias("body")
    ).mapInArrow(normalise_and_hash, schema)


def _apply_line_removals(docs: DataFrame) -> DataFrame:
    # The one-element array binds the split lines to a name, so that a text is split once and not once per line.
    retained_lines_sql = """transform(
        array(split(text, '\\n')),
        lines -> transform(array_except(sequence(0, size(lines) - 1), removed_lines), number -> lines[number])
    )[0]"""
    return docs.withColumns(
        {
            "text": expr(
                f"IF(removed_lines IS NULL, text, array_join({retained_lines_sql}, '\\n'))"
            ),
            "removed_lines": coalesce("removed_lines", array()),
        }
    )
