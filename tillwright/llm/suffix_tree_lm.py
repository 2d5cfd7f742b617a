"""A word-level probabilistic suffix tree: a language model with variable-length contexts.

See Ron, Singer and Tishby, "The Power of Amnesia" (1996). A text's tokens are its ASCII-lowercased
words plus an end-of-text token, which also serves as the context of the first word.

- **Candidates** are all contexts that occur at least ``min_count`` times. The tree grows with the
  corpus, so its nodes and next-token counts are kept in DataFrames and read by sharded lookups.
- **The divergence test** retains a context ``s`` if ``N(s) * KL(P(.|s) || P(.|parent))`` exceeds
  ``penalty * followers(s)``, where ``followers(s)`` is the number of distinct next tokens. The
  parent is ``s`` without its oldest token. Ancestors of a retained context are also retained.
- **Smoothing** discounts every count by one and redistributes that mass according to the parent:
  ``P(w|s) = (max(c(s, w) - 1, 0) + followers(s) * P(w|parent)) / N(s)``. The root uses add-one
  smoothing over the vocabulary plus a single unknown token.
- **Scoring** predicts each token from the longest retained suffix of the preceding tokens.

Both ``N(s)`` and ``c(s, w)`` are n-gram counts. N-grams are identified and partitioned by 64-bit
hashes, so no single task receives every continuation of a frequent word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.joins import join_skewed
from tillwright.llm.grams import NgramLevel, TokenBlocks, Tokens
from tillwright.llm.support.arrays import factorize_hashes, assign_shards
from tillwright.llm.support.columns import PassthroughColumns, text_digest
from tillwright.llm.support.parcels import Batches, RecordCodec, shuffle_and_apply
from tillwright.llm.support.steps import Steps, stored

_ROOT_KEY = 0

# One block's partial sums per candidate context, used in the divergence test.
_CONTRIBUTION_CODEC = RecordCodec(candidate="u8", followers="u4", evidence="f8")
_CONTEXT_TOTALS_SCHEMA = "key long, followers long, evidence double"

_NGRAM_COLUMNS = ("key", "length", "count", "context", "parent")
_NGRAM_STATS_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _NGRAM_COLUMNS), _CONTRIBUTION_CODEC.schema]
)

_SCORE_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class SuffixTreeModel:
    """A suffix tree fitted on ``train_tokens`` tokens, of which ``vocabulary`` are distinct.

    ``nodes`` holds the ``key``, ``depth``, ``count`` and number of distinct next tokens
    (``followers``) of each retained context, including the root. ``counts`` holds the ``key``,
    ``length`` and ``count`` of each (context, token) pair that affects scoring.
    """

    nodes: DataFrame
    counts: DataFrame
    train_tokens: int
    vocabulary: int


def _build_ngram_table(*columns: np.ndarray | int) -> pa.Table:
    columns = [column.astype(np.int64) for column in np.broadcast_arrays(*columns)]
    return pa.table(columns, names=_NGRAM_COLUMNS)


def _compute_ngram_stats(
    max_depth: int,
    min_count: int,
    shards: int,
    tokens: Tokens,
    levels: Iterator[NgramLevel],
) -> pa.Table:
    """Return the n-grams owned by a block that the tree may need, with their contexts and parents.

    Rows with a non-null ``address`` hold packed per-context partial sums over the owned n-grams.
    """
    prev_level = next(levels)
    prev_counts = prev_level.numbers[:, 0] >> 1
    owned_unigrams = np.flatnonzero(prev_level.numbers & 1)
    ngram_tables = [
        _build_ngram_table(
            prev_level.keys[owned_unigrams],
            1,
            prev_counts[owned_unigrams],
            _ROOT_KEY,
            _ROOT_KEY,
        )
    ]
    contributions = [
        [np.empty(0, dtype) for dtype in _CONTRIBUTION_CODEC.types.values()]
    ]
    for length, level in enumerate(levels, 2):
        counts = level.numbers[:, 0] >> 1
        is_owned = (level.numbers[:, 0] & 1).astype(bool)
        follows_candidate = np.roll(
            (prev_counts >= min_count).take(prev_level.places), 1
        )
        positions = np.flatnonzero(follows_candidate & (level.places >= 0))
        # Any occurrence of an n-gram is enough to identify its context and parent.
        end_positions = np.full(len(counts), -1, np.int32)
        end_positions[level.places.take(positions)] = positions
        owned_indices = np.flatnonzero(is_owned & (end_positions >= 0))
        positions = end_positions.take(owned_indices)
        owned_counts = counts.take(owned_indices)
        context_indices = prev_level.places.take(positions - 1)
        parent_indices = prev_level.places.take(positions)
        evidence = np.bincount(
            context_indices,
            owned_counts * np.log(owned_counts / prev_counts.take(parent_indices)),
        )
        followers = np.bincount(context_indices)
        active_contexts = np.flatnonzero(followers > 0)
        contributions.append(
            [
                prev_level.keys[active_contexts],
                followers[active_contexts],
                evidence[active_contexts],
            ]
        )
        # Smoothing discounts singletons to zero. Sort the rest by context for better compression.
        retained = np.flatnonzero(owned_counts > 1)
        retained = retained[np.argsort(context_indices[retained])]
        is_candidate = (owned_counts[retained] >= min_count) & (length <= max_depth)
        context_keys = prev_level.keys[context_indices[retained]]
        parent_keys = np.where(
            is_candidate, prev_level.keys[parent_indices[retained]], _ROOT_KEY
        )
        ngram_tables.append(
            _build_ngram_table(
                level.keys[owned_indices[retained]],
                length,
                owned_counts[retained],
                context_keys,
                parent_keys,
            )
        )
        prev_level, prev_counts = level, counts
    fields = dict(
        zip(_CONTRIBUTION_CODEC.types, map(np.concatenate, zip(*contributions)))
    )
    packed_contributions = _CONTRIBUTION_CODEC.pack(
        assign_shards(fields["candidate"], shards), **fields
    )
    return pa.concat_tables(
        [*ngram_tables, pa.table(packed_contributions)], promote_options="default"
    )


def _sum_contributions(parcels: Batches) -> Batches:
    contributions = _CONTRIBUTION_CODEC.unpack(pa.Table.from_batches(parcels))
    keys, key_indices = factorize_hashes(contributions["candidate"])
    followers, evidence = (
        np.bincount(key_indices, contributions[name])
        for name in ("followers", "evidence")
    )
    yield pa.record_batch(
        {
            "key": keys.view(np.int64),
            "followers": followers.astype(np.int64),
            "evidence": evidence,
        }
    )


def _apply_divergence_test(
    ngrams: DataFrame,
    context_totals: DataFrame,
    total_tokens: int,
    min_count: int,
    penalty: float,
) -> DataFrame:
    """Return all candidate contexts, with the divergence test result in ``passes``."""
    count = F.col("count")
    followers = F.col("followers")
    frequent_ngrams = ngrams.filter(count >= min_count)
    nodes = frequent_ngrams.selectExpr(
        "key", "parent", "length AS depth", "count"
    ).join(context_totals, "key")
    parent_counts = frequent_ngrams.selectExpr("key AS parent", "count AS above")
    higher_order_nodes = join_skewed(
        nodes.filter("depth > 1"), parent_counts, ["parent"]
    )
    nodes = higher_order_nodes.unionByName(
        nodes.filter("depth = 1").withColumn("above", F.lit(total_tokens))
    )
    divergence = F.col("evidence") - count * F.log(count / F.col("above"))
    # If every next token occurs only once, smoothing reduces the context to its parent anyway.
    passes = (divergence > penalty * followers) & (followers < count)
    return nodes.withColumn("passes", passes).drop("evidence", "above")


def _prune_candidates(candidates: DataFrame, max_depth: int) -> DataFrame:
    """Keep the candidates that pass the divergence test or have a descendant that does."""
    retained = passing = candidates.filter("passes")
    for _ in range(max_depth - 1):
        parents = retained.selectExpr("parent AS key").distinct()
        ancestors = candidates.filter("NOT passes").join(parents, "key", "left_semi")
        retained = passing.unionByName(ancestors)
    return retained.select("key", "depth", "count", "followers")


def fit_suffix_tree(
    docs: DataFrame, max_depth: int = 3, min_count: int = 20, penalty: float = 3.0
) -> SuffixTreeModel:
    """Fit a suffix tree on the ``text`` column, with contexts of up to ``max_depth`` tokens.

    Counts are exact and cover all rows, including duplicates. Every context that occurs at least
    ``min_count`` times is tested, regardless of corpus size. Null text is treated as empty and
    contributes only an end-of-text token. Empty input produces a model that maps every token to
    the unknown token.
    """
    spark = docs.sparkSession
    with Steps() as steps:
        with Steps() as counting_steps:
            blocks = TokenBlocks(
                docs.select("text", F.lit(b"").alias("name")), counting_steps
            )
            compute_stats = partial(
                _compute_ngram_stats, max_depth, min_count, blocks.shards
            )
            ngram_totals = blocks.totals(max_depth + 1, min_count)
            ngram_stats = blocks.with_replies(
                ngram_totals, compute_stats, _NGRAM_STATS_SCHEMA, steps.store
            )
        contributions = ngram_stats.filter("address IS NOT NULL").drop(*_NGRAM_COLUMNS)
        context_totals = steps.store(
            shuffle_and_apply(
                contributions, _sum_contributions, _CONTEXT_TOTALS_SCHEMA
            ),
            "context-sums",
        )
        ngrams = ngram_stats.select(*_NGRAM_COLUMNS)
        unigrams = ngrams.filter("length = 1")
        total_tokens, vocab_size = (
            n or 0 for n in unigrams.agg(F.sum("count"), F.count("*")).first()
        )
        candidates = steps.store(
            _apply_divergence_test(
                ngrams, context_totals, total_tokens, min_count, penalty
            ),
            "contexts",
        )
        root = spark.range(1).select(
            *map(F.lit, (_ROOT_KEY, 0, total_tokens, vocab_size))
        )
        nodes = stored(
            _prune_candidates(candidates, max_depth).union(root), "suffix-tree"
        )
        contexts = nodes.selectExpr("key AS context").hint("shuffle_hash")
        retained_ngrams = join_skewed(
            ngrams.filter("length > 1"), contexts, ["context"], "left_semi"
        )
        counts = unigrams.unionByName(retained_ngrams).select("key", "length", "count")
        return SuffixTreeModel(
            nodes, stored(counts, "next-tokens"), total_tokens, vocab_size
        )


def _score_block(
    root_mass: int, tokens: Tokens, levels: Iterator[NgramLevel]
) -> pa.Table:
    """Score a block's texts, refining each token's probability from the root down.

    Only retained contexts have a nonzero ``followers`` count.
    """
    prev_level = next(levels)
    unigram_counts = prev_level.numbers[:, 0].take(prev_level.places)
    probs = (unigram_counts + 1) / root_mass
    base_log_probs = np.log10(probs)
    for level in levels:
        follows_context = np.roll(
            (prev_level.numbers[:, 1] > 0).take(prev_level.places), 1
        )
        positions = np.flatnonzero(follows_context & (level.places >= 0))
        context_counts, followers = prev_level.numbers.take(
            prev_level.places.take(positions - 1), axis=0
        ).T
        ngram_counts = level.numbers[level.places.take(positions), 0]
        probs[positions] = (
            np.maximum(ngram_counts - 1, 0) + followers * probs[positions]
        ) / context_counts
        prev_level = level
    token_metrics = (
        (unigram_counts > 0).astype(np.int64),
        base_log_probs,
        np.log10(probs),
    )
    text_totals = [
        np.diff(tokens.bounds),
        *(np.add.reduceat(metric, tokens.bounds[:-1]) for metric in token_metrics),
    ]
    return pa.table(
        [list(map(bytes, tokens.names)), *text_totals],
        names=["name", *_SCORE_COLUMN_TYPES],
    )


def score_texts(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Add each text's log10 probability under the model as ``score``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10
    probability under the root (unigram) model. Null or empty text is scored as one end-of-text
    token. Only ``text`` is read, so identical texts get identical scores. Each text is scored in
    full, regardless of length, and empty input produces an empty result. ``docs`` is evaluated
    again to join the scores back, so its texts must be deterministic.
    """
    passthrough = PassthroughColumns(docs, "text")
    nodes = model.nodes.withColumnRenamed("depth", "length")
    keyed_docs = passthrough.frame.withColumn("name", text_digest())
    lookup_table = nodes.unionByName(model.counts.withColumn("followers", F.lit(0)))
    max_ngram_length = nodes.agg(F.max("length")).first()[0] + 1
    score_block = partial(_score_block, model.train_tokens + model.vocabulary + 1)
    schema = ", ".join(["name binary", *map(" ".join, _SCORE_COLUMN_TYPES.items())])
    with Steps() as steps:
        blocks = TokenBlocks(keyed_docs, steps)
        lookup_results = blocks.looked_up(lookup_table, nodes, max_ngram_length)
        scores = blocks.with_replies(
            lookup_results, score_block, schema, stored
        ).dropDuplicates(["name"])
    return passthrough.restore(
        join_skewed(keyed_docs, scores, ["name"], "left"), *_SCORE_COLUMN_TYPES
    )
