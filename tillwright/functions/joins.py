"""Null-safe and skew-tolerant joins.

Adaptive query execution (AQE) splits a skewed join partition across tasks only if the join has
its own shuffles. A plain join shares its shuffles with any aggregation on the same key directly
before or after it, which sends all rows of a hot key to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
_BITMAP_WORDS = 1 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` that has few rows per key.

    A null-safe join hash-partitions on derived expressions rather than the raw join keys. It
    therefore never shares a shuffle with an aggregation, so AQE can always split skewed partitions.
    """
    return join_null_safe(rows, lookup, keys, how)


def semi_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose join keys occur in ``lookup``. Either side may be skewed."""
    return join_skewed(rows, lookup.select(*keys).distinct(), keys, "left_semi")


def prefilter_by_bitmap(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` whose key may occur in ``lookup``; a later join must drop false positives.

    Rows are filtered during the scan using a broadcast bitmap of hashed keys (a single-hash Bloom
    filter). The false positive rate is about 1.5% per million keys in ``lookup``.
    """
    key_hash = F.xxhash64(F.col(key).cast("string"))
    word_index = F.pmod(F.shiftright(key_hash, 6), _BITMAP_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return rows.join(F.broadcast(bitmap), is_bit_set, "left_semi")
