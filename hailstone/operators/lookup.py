"""Join potentially skewed fact tables to a lookup table, choosing the join strategy from its measured size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from hailstone import scratch
from hailstone.functions.values import content_hash, quoted

BROADCAST_LIMIT_SETTING = "spark.hailstone.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
SALT_BUCKETS = 8
_BLOOM_FILTER_WORDS = 2**21


class LookupTable:
    """A lookup table that is materialised and measured once, then joined to any number of fact DataFrames.

    Tables within the broadcast limit are broadcast to avoid shuffling the facts. Larger tables use a salted
    sort-merge join, and adaptive query execution splits any partitions that are still skewed.
    """

    def __init__(self, df: DataFrame, *keys: str) -> None:
        broadcast_limit = int(
            df.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        self.keys = keys
        self.rows, size_bytes = scratch.save_and_measure(
            df, _estimate_total_bytes(df.schema)
        )
        self.is_small = size_bytes <= broadcast_limit

    def join(
        self, facts: DataFrame, *on: str | Column, how: str = "left", prefix: str = ""
    ) -> DataFrame:
        """Join the lookup table's non-key columns onto `facts`, prepending `prefix` to their names.

        `on` gives the fact-side column or expression for each join key, defaulting to columns of the same name.
        `how` is ``left`` or ``inner``.
        """
        join_keys = [f"_key_{name}" for name in self.keys]
        key_exprs = [
            col(key) if isinstance(key, str) else key for key in on or self.keys
        ]
        lookup = self.rows.toDF(
            *(f"_key_{c}" if c in self.keys else prefix + c for c in self.rows.columns)
        )
        keyed_facts = facts.withColumns(dict(zip(join_keys, key_exprs, strict=True)))
        if self.is_small:
            return keyed_facts.join(broadcast(lookup), join_keys, how).drop(*join_keys)
        # Salting by input partition also spreads exact duplicates and is deterministic across task retries.
        salted_facts = keyed_facts.withColumn(
            "_salt", expr(f"pmod(spark_partition_id(), {SALT_BUCKETS})")
        )
        salted_lookup = lookup.withColumn(
            "_salt", expr(f"explode(sequence(0, {SALT_BUCKETS - 1}))")
        )
        return salted_facts.join(
            salted_lookup.hint("merge"), [*join_keys, "_salt"], how
        ).drop(*join_keys, "_salt")


def bloom_filter_by_keys(
    facts: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep facts whose keys appear in `keys_df`, using null-safe matching. The result may include false positives.

    The keys are stored in a blocked Bloom filter whose size is bounded regardless of their number, so facts are
    filtered map-side.
    """
    word_index = pmod(content_hash(keys), lit(_BLOOM_FILTER_WORDS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(_hash >> {shift} & 63))" for shift in (40, 46, 52, 58)
        )
    )
    by_word = keys_df.withColumn("_hash", content_hash(keys)).groupBy(
        word_index.alias("_word")
    )
    bloom = by_word.agg(bit_or(bitmask).alias("_bits"))
    probed = (
        LookupTable(bloom, "_word")
        .join(facts, word_index, how="inner")
        .withColumn("_hash", content_hash(keys))
    )
    return probed.filter(col("_bits").bitwiseAND(bitmask) == bitmask).drop(
        "_hash", "_bits"
    )


def _estimate_total_bytes(schema: StructType) -> Column:
    """Build an aggregate that estimates in-memory size: 8 bytes per field and per row, plus variable-length data."""
    sizes = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            sizes.append(f"coalesce(octet_length(to_json({quoted(field.name)})), 0)")
    return expr(f"coalesce(sum({' + '.join(sizes)}), 0)")
