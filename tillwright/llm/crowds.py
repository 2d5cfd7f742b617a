"""Candidate pair generation for texts in hot sketch buckets, without sampling.

A sketch produced by a common passage says nothing about which texts are similar, so its texts are
prefix-filtered on their full shingle sets (Chaudhuri et al., "A Primitive Operator for Similarity
Joins", 2006). If two texts share ``n`` shingles, the first of these in any fixed order is not among
the last ``n - 1`` of either text, so each text only needs to be indexed by the remaining prefix.
With frequent shingles sorted last, the passage yields no candidates for a text that has enough
content of its own.

Applied to single words, the same filter keeps every pair that an alignment could confirm. Members
of hot buckets are therefore re-bucketed by their rarest words, without enumerating their pairs.

The searches take and return *entries*: a ``node``, its current ``component``, and a ``bucket``.
"""

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.joins import join_skewed
from tillwright.llm.order_minhash import (
    OrderMinHash,
    extract_shingles,
    extract_word_hashes,
)
from tillwright.llm.shared_keys import KeyExtractor, bucket_by_keys, count_shared_keys
from tillwright.llm.support.arrays import lengths_to_offsets, mix64
from tillwright.llm.support.parcels import Batches
from tillwright.llm.support.texts import rebatch_by_size

# Size in bytes of the hashed frequency table that orders shingles and words, for any corpus size.
_FREQUENCY_TABLE_SIZE = 1 << 22

# N-grams of this many words rarely repeat by chance, but near-duplicates must share many of them.
_NGRAM_WORDS = 3


def find_hot_bucket_members(entries: DataFrame, crowd: int) -> DataFrame:
    """Return each node that is in a hot bucket, with the list of its hot ``buckets``.

    A bucket is hot if it has more than ``crowd`` members and spans multiple components.
    """
    is_hot = (F.count("*") > crowd) & (F.min("component") < F.max("component"))
    hot_buckets = (
        entries.groupBy("bucket").agg(is_hot.alias("crowded")).filter("crowded")
    )
    members = join_skewed(entries, hot_buckets, ["bucket"], "left_semi")
    return members.groupBy("node", "component").agg(
        F.collect_list("bucket").alias("buckets")
    )


def assign_bucket_families(members: DataFrame) -> DataFrame:
    """Assign each bucket a ``family``: the ID of its member with the most ``buckets``.

    This groups the many buckets produced by one passage, so they are searched once and separately
    from unrelated hot buckets.
    """
    entries = members.selectExpr(
        "node", "size(buckets) AS reach", "explode(buckets) AS bucket"
    )
    return entries.groupBy("bucket").agg(
        F.max(F.struct("reach", "node")).node.alias("family")
    )


def _extract_shingles(method: OrderMinHash, rows: pa.Table) -> list[np.ndarray]:
    return extract_shingles(rows["text"], method)


def _salt_by_family(keys_by_text: list[np.ndarray], rows: pa.Table) -> list[np.ndarray]:
    salts = mix64(rows["family"].to_numpy()).view(np.int64)
    return [keys ^ salt for keys, salt in zip(keys_by_text, salts)]


def _extract_ngrams(method: OrderMinHash, rows: pa.Table) -> list[np.ndarray]:
    return _salt_by_family(
        _extract_shingles(replace(method, shingle_words=_NGRAM_WORDS), rows), rows
    )


def _extract_words(rows: pa.Table) -> list[np.ndarray]:
    """Return salted word hashes per text. Texts with no words share a placeholder so they match."""
    placeholder = np.zeros(1, np.int64)
    return _salt_by_family(
        [
            words if len(words) else placeholder
            for words in extract_word_hashes(rows["text"])
        ],
        rows,
    )


def _extract_distinct_words(rows: pa.Table) -> list[np.ndarray]:
    return [np.unique(words) for words in _extract_words(rows)]


def _count_repeated_keys(keys: KeyExtractor, batches: Batches) -> Batches:
    for rows in rebatch_by_size(batches, "text"):
        unique_keys, counts = np.unique_counts(np.concatenate(keys(rows)))
        yield pa.record_batch(
            {
                "cell": unique_keys[counts > 1] % _FREQUENCY_TABLE_SIZE,
                "count": counts[counts > 1],
            }
        )


def _broadcast_key_frequencies(texts: DataFrame, keys: KeyExtractor) -> Broadcast:
    """Broadcast a hashed table of log2 frequencies, counting only keys repeated within a batch."""
    repeated_keys = texts.mapInArrow(
        partial(_count_repeated_keys, keys), "cell long, count long"
    )
    cells = (
        repeated_keys.groupBy("cell")
        .agg(F.ceil(F.log2(F.sum("count"))).alias("level"))
        .toArrow()
    )
    log_counts = np.zeros(_FREQUENCY_TABLE_SIZE, np.uint8)
    log_counts[cells["cell"].to_numpy()] = cells["level"].to_numpy()
    return texts.sparkSession.sparkContext.broadcast(log_counts)


def _argsort_by_frequency(keys: np.ndarray, commonness: Broadcast) -> np.ndarray:
    return np.lexsort((keys, commonness.value[keys % _FREQUENCY_TABLE_SIZE]))


def _select_rare_shingles(
    method: OrderMinHash, commonness: Broadcast, rows: pa.Table
) -> list[np.ndarray]:
    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        min_overlap = math.ceil(len(shingles) * method.similarity - 1e-9)
        return shingles[
            _argsort_by_frequency(shingles, commonness)[
                : len(shingles) - min_overlap + 1
            ]
        ]

    return [select_prefix(shingles) for shingles in _extract_shingles(method, rows)]


def _select_rare_words(
    method: OrderMinHash, commonness: Broadcast, rows: pa.Table
) -> list[np.ndarray]:
    def select_prefix(words: np.ndarray) -> np.ndarray:
        unique_words, counts = np.unique_counts(words)
        order = _argsort_by_frequency(unique_words, commonness)
        within_edit_limit = lengths_to_offsets(counts[order])[:-1] <= method.most_edits(
            len(words)
        )
        can_reach_overlap = np.arange(
            len(order), 0, -1
        ) >= method.shared_vocabulary * len(order)
        return unique_words[order[within_edit_limit & can_reach_overlap]]

    return [select_prefix(words) for words in _extract_words(rows)]


def bucket_by_rare_shingles(
    texts: DataFrame, method: OrderMinHash, shared_only: bool = False
) -> DataFrame:
    """Return entries that bucket texts by their rarest shingles.

    Two texts share a bucket if each has at least ``similarity`` of its shingles in common with the
    other. This includes every pair whose shingles have a Jaccard index of ``similarity`` or more.
    With ``shared_only``, texts in the same component are not guaranteed to share a bucket.
    """
    texts = texts.select("node", "component", "text")
    frequencies = _broadcast_key_frequencies(texts, partial(_extract_shingles, method))
    return bucket_by_keys(
        texts, partial(_select_rare_shingles, method, frequencies), shared_only
    )


def drop_unmatchable_texts(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Drop texts that share too few trigrams to match any other component in their ``family``.

    One edit changes at most three of a text's word trigrams (Ukkonen, 1992), so a near-duplicate
    contains all the others. ``texts`` must have an ``n_words`` column.
    """
    member_id = F.xxhash64("node", "family")
    shared_counts = count_shared_keys(
        texts.withColumn("node", member_id), partial(_extract_ngrams, method)
    )
    joined = texts.join(
        shared_counts.toDF("member", "n_shared"), member_id == F.col("member"), "left"
    )
    min_overlap = F.col("n_words") * (1 - _NGRAM_WORDS * (1 - method.similarity))
    return joined.filter(F.zeroifnull("n_shared") >= min_overlap).select(texts.columns)


def bucket_by_rare_words(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return entries that bucket texts by their rarest words.

    Near-duplicates in the same ``family`` but different components always land in the bucket of
    their rarest shared word. Each occurrence of a rarer word costs an edit, and rarer words are
    not in the shared vocabulary, so only a text's few rarest words need to be indexed.
    """
    frequencies = _broadcast_key_frequencies(texts, _extract_distinct_words)
    return bucket_by_keys(
        texts, partial(_select_rare_words, method, frequencies), shared_only=True
    )


def in_tiles(entries: DataFrame, crowd: int) -> DataFrame:
    """Split each bucket into tiles that cover every cross-component pair of members exactly once.

    Members are hash-partitioned into slices of about ``crowd`` rows, and each tile pairs two
    slices, or a slice with itself. The largest component gets dedicated slices that are never
    paired with each other, so a huge group of duplicates plus a few other texts has linear cost.
    A bucket with at most ``crowd`` members becomes a single tile.

    Returns ``node``, the tile as ``bucket``, the original bucket as ``key``, and ``side``. Members
    on the same side of a tile are either compared in another tile or need no comparison.
    """
    component_sizes = entries.groupBy("bucket", "component").count()
    needs_split = F.sum("count") > crowd
    isolated_count = F.when(needs_split, F.max("count")).otherwise(0)
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.count("*").alias("classes"),
        F.when(needs_split, F.max(F.struct("count", "component")).component).alias(
            "largest"
        ),
        F.ceil(isolated_count / crowd).alias("inner_slices"),
        F.ceil((F.sum("count") - isolated_count) / crowd).alias("outer_slices"),
    )
    in_largest = F.col("component") == F.col("largest")
    node_hash = F.xxhash64("node")
    n_inner = F.col("inner_slices")
    n_outer = F.col("outer_slices")
    slice_id = F.when(in_largest, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    paired_slices = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    members = join_skewed(entries, bucket_stats.filter("classes > 1"), ["bucket"])
    return members.select(
        "node", "bucket", slice_id.alias("own"), F.explode(paired_slices).alias("met")
    ).select(
        "node",
        F.xxhash64("bucket", F.least("own", "met"), F.greatest("own", "met")).alias(
            "bucket"
        ),
        F.col("bucket").alias("key"),
        F.expr("if(own = met, node, own) AS side"),
    )
