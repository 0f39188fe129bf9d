"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hailstone.sources.literal import create_literal_df

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    doc_hash _row _salt _key_doc_id whole body fingerprint group rows place node count counts size copies kept key
    label score stratum cells features lone wanted anchor number shard block payload content record_id texts flags
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    seed: Hashable, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéü"
) -> str:
    """Generate reproducible random words. In practice, different seeds share no phrases."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of ID and text, with optional language and source."""
    padded = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_literal_df(
        spark,
        padded,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def labels(spark: SparkSession, column: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, rows, f"doc_id long, {column} int")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CLASHING_COLUMNS, "odd.name"]}
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
