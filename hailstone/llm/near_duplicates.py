"""Find and remove near-duplicate documents by the Hamming distance of their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    expr,
    struct,
    to_json,
    xxhash64,
)

from hailstone import scratch
from hailstone.llm.batches import values
from hailstone.llm.corpus import (
    DOCUMENT_KEY,
    join_annotations,
    doc_hash,
    prepare_for_python_udf,
    encode_utf8,
)
from hailstone.llm.pigeonhole import BITS, cluster_by_hamming_distance
from hailstone.operators.lookup import LookupTable
from hailstone.operators.ranking import top_n_per_group

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. Repeated shingles count once per occurrence. A text
    with fewer than `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    votes = np.zeros(BITS, np.int64)
    while packed := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        votes += (
            np.unpackbits(np.frombuffer(packed, np.uint8))
            .reshape(-1, BITS)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * votes > len(words) - width + 1).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``doc_hash``, ``fingerprint``, ``group`` and ``component_id`` for each row of `docs`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and each ``group`` is a
    connected component. ``component_id`` is the group's smallest id. Fingerprints are deduplicated before the
    search, so exact duplicates add no search cost.

    Null, empty and blank texts have fingerprint 0 and are linked like any other text. Long texts are not truncated.
    Rows with null or duplicate ids are grouped by text alone; ``component_id`` is null only if every id in the group
    is null. Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            "Shingles need at least one word, and the distance must be from 0 to 63."
        )

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in values(texts)], pa.int64()
        )

    texts = prepare_for_python_udf(docs.select("doc_id", "text"))
    fingerprinted = scratch.save(
        texts.select(
            "doc_id", doc_hash(), simhash_udf(encode_utf8()).alias("fingerprint")
        )
    )
    agg_exprs = F.min("doc_id").alias("first_id"), count("*").alias("rows")
    distinct = scratch.save(fingerprinted.groupBy("fingerprint").agg(*agg_exprs))
    components = cluster_by_hamming_distance(
        distinct.select("fingerprint"), max_distance
    )

    # Most rows are singleton groups, so leave them out of the broadcast or salted lookup tables.
    duplicates = distinct.join(components, expr("fingerprint = node"), "left").filter(
        "rows > 1 OR node IS NOT NULL"
    )
    grouped = scratch.save(
        duplicates.selectExpr(
            "fingerprint", "first_id", "nvl(component, fingerprint) AS group"
        )
    )
    component_ids = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = LookupTable(component_ids, "group").join(grouped.drop("first_id"))
    defaults = {
        "group": coalesce("group", "fingerprint"),
        "component_id": coalesce("component_id", "doc_id"),
    }
    return (
        LookupTable(labelled, "fingerprint").join(fingerprinted).withColumns(defaults)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, preserving all columns regardless of name.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by content hash, and fully
    identical rows are deduplicated to one.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    members = scratch.save(
        groups.groupBy("group", "component_id", *DOCUMENT_KEY).agg(
            count("*").alias("rows")
        )
    )
    canonical_hash = expr("min(IF(doc_id <=> component_id, doc_hash, NULL)) AS leader")
    duplicate_groups = (
        members.groupBy("group")
        .agg(canonical_hash, F.sum("rows").alias("size"))
        .filter("size > 1")
    )
    duplicates = LookupTable(duplicate_groups, "group").join(members, how="inner")
    doc_annotations = duplicates.selectExpr(
        *DOCUMENT_KEY, "group", "IF(doc_hash = leader, rows, 0) AS leading_rows"
    )
    annotated = join_annotations(
        docs.select("doc_id", "text", struct("*").alias("whole")), doc_annotations
    )
    deduped = top_n_per_group(
        annotated.filter("leading_rows > 1"),
        ["group"],
        [xxhash64(to_json("whole"))],
        1,
        "place",
    )
    return (
        annotated.filter("nvl(leading_rows, 1) = 1")
        .select("whole.*")
        .union(deduped.select("whole.*"))
    )
