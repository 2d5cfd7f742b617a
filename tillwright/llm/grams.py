"""Distributed n-gram counting and lookup over blocks of tokenised text.

A text's tokens are its words, with ASCII letters lowercased, plus an end marker. Each n-gram is
keyed by a 64-bit hash. Texts are tokenised once. Each block then sends one request per distinct
candidate n-gram to the shard for that key. Responses omit the keys: they follow the request order,
which the block can recompute.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.support.arrays import (
    MIX_1,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    factorize_hashes,
    assign_shards,
)
from tillwright.llm.support.parcels import (
    Batches,
    RecordCodec,
    shuffle_and_apply,
    group_consecutive_rows,
    estimate_shard_count,
)
from tillwright.llm.support.steps import Steps
from tillwright.llm.support.texts import (
    PIECE_BYTES,
    Texts,
    to_binary_array,
    flatten_binary_column,
    rebatch_by_size,
)

_END = MIX_1

# At or above this many tokens, blocks are cogrouped with their responses in two passes, so only
# half of the shuffle is on disk at a time.
HALVED_FROM_TOKENS = 10_000_000

_BLOCKS = (
    "block long, tokens long, words binary, codes binary, bounds binary, names binary"
)

# Each block is a single row of several megabytes, and Parquet buffers 100 rows regardless of size.
_BLOCKS_PER_FILE = 4

# Maximum size, in 64-bit words, of the bitmap for contexts of one length.
BITMAP_WORDS = 1 << 21

# Variable-width integers: small values take one byte, and a field's maximum value signals overflow
# into the next field.
_NUMBERS = RecordCodec(small="u1", medium="u2", large="i8")
_REPLIES = f"{_NUMBERS.schema}, shard long"

_QUESTIONS = "block long, key binary, address long"
_COUNTED_QUESTIONS = f"block long, key binary, {_NUMBERS.schema}"
_ENTRIES = RecordCodec(key="u8", count="i8", followers="i8")


class _Bitmap(NamedTuple):
    """Approximate membership filter with no false negatives. False positives rise as it fills."""

    words: Broadcast
    shift: int

    @classmethod
    def of(cls, keys: DataFrame) -> "_Bitmap":
        size = min(2 << (keys.count() // 12).bit_length(), BITMAP_WORDS)
        shift = 65 - size.bit_length()
        word_index = F.shiftrightunsigned("key", shift).alias("word")
        bits = F.expr("bit_or(shiftleft(1L, int(key & 63)))").alias("bits")
        masks = keys.groupBy(word_index).agg(bits).toArrow()
        words = np.zeros(size, np.uint64)
        words[masks["word"].to_numpy()] = masks["bits"].to_numpy().view(np.uint64)
        return cls(keys.sparkSession.sparkContext.broadcast(words), shift)

    def marks(self, keys: np.ndarray) -> np.ndarray:
        words = self.words.value.take((keys >> self.shift).view(np.int64))
        return ((words >> (keys & 63)).astype(np.uint8) & 1).view(bool)


class _ContextFilter(NamedTuple):
    """Filter that accepts n-grams whose context (all but the last token) is in ``contexts``.

    ``contexts`` has one bitmap per length, starting at 1. If ``themselves`` is set, the contexts
    are accepted too.
    """

    contexts: tuple[_Bitmap, ...]
    themselves: bool


class NgramLookup(NamedTuple):
    """Responses with ``width`` values for each unigram and each longer n-gram passing ``sieve``."""

    replies: DataFrame
    width: int
    sieve: _ContextFilter


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a block of texts.

    Text ``i`` is ``words[codes[bounds[i] : bounds[i + 1]]]``. Its name is ``names[i]``.
    """

    words: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray
    names: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> "Tokens":
        hashes, counts = [], []
        for _, chunk in Texts.of(docs["text"]).pieces():
            words = chunk.words()
            hashes.append(
                np.insert(chunk.lower_cased().hashes(words), words.bounds[1:], _END)
            )
            counts.append(words.counts + 1)
        codes, words = pd.factorize(
            np.concatenate(hashes), size_hint=sum(map(len, hashes)) // 5
        )
        # Give frequent words low codes so that the high bytes compress well.
        order = np.argsort(-np.bincount(codes))
        ranks = np.empty(len(words), "<u4")
        ranks[order] = np.arange(len(words))
        names = flatten_binary_column(docs["name"]).reshape(len(docs), -1)
        return cls(
            words[order],
            ranks.take(codes),
            lengths_to_offsets(np.concatenate(counts)),
            names,
        )

    def packed(self, number: int) -> pa.RecordBatch:
        """Serialise the block as one row, splitting codes into byte planes before compression."""
        planes = self.codes.view(np.uint8).reshape(-1, 4).T.ravel()
        row = {
            "block": number,
            "tokens": len(self.codes),
            "words": self.words.tobytes(),
            "codes": pa.compress(planes, "zstd", asbytes=True),
            "bounds": self.bounds.tobytes(),
            "names": self.names.tobytes(),
        }
        return pa.RecordBatch.from_pylist([row])

    @classmethod
    def unpacked(cls, block: pa.Table | pa.RecordBatch) -> "Tokens":
        planes = pa.decompress(
            flatten_binary_column(block["codes"]),
            4 * block["tokens"][0].as_py(),
            "zstd",
        )
        codes = np.stack(np.frombuffer(planes, np.uint8).reshape(4, -1), axis=1).ravel()
        words = flatten_binary_column(block["words"]).view("u8")
        bounds = flatten_binary_column(block["bounds"]).view("i8")
        names = flatten_binary_column(block["names"]).reshape(len(bounds) - 1, -1)
        return cls(words, codes.view("<u4"), bounds, names)

    def grams(
        self, min_length: int, max_length: int, sieve: _ContextFilter
    ) -> Iterator[list[np.ndarray]]:
        """For each length, yield the end positions and keys of the n-grams that pass ``sieve``.

        N-grams never cross text boundaries. ``min_length`` must be at least 2.
        """
        by_length = {length: [] for length in range(min_length, max_length + 1)}
        chunk_size = PIECE_BYTES // 8
        # Left-pad with the block's final end marker so that the first word also has a context.
        codes = np.concatenate([np.full(max_length - 1, self.codes[-1]), self.codes])
        for start in range(0, len(self.codes), chunk_size):
            keys = token_hashes = self.words.take(
                codes[start : start + chunk_size + max_length - 1]
            )
            size = len(token_hashes) - max_length + 1
            is_context = None
            within_text = np.ones(size, bool)
            is_word = token_hashes != _END
            for length in range(2, max_length + 1):
                context_keys = keys
                keys = mix64(keys[:-1]) ^ token_hashes[length - 1 :]
                if length >= min_length:
                    if is_context is None:
                        is_context = sieve.contexts[length - 2].marks(context_keys)
                    is_selected = is_context[-size - 1 : -1]
                    is_context = None
                    if sieve.themselves and length <= len(sieve.contexts):
                        is_context = sieve.contexts[length - 1].marks(keys)
                        is_selected = is_selected | is_context[-size:]
                    positions = np.flatnonzero(is_selected & within_text)
                    by_length[length].append(
                        (start + positions, keys[-size:].take(positions))
                    )
                within_text &= is_word[1 - length - size : 1 - length]
        for length in list(by_length):
            yield [np.concatenate(chunks) for chunks in zip(*by_length.pop(length))]

    def keys(self, length: int, sieve: _ContextFilter) -> np.ndarray:
        return next(self.grams(length, length, sieve))[1]


class NgramLevel(NamedTuple):
    """A block's requested n-grams of one length, sorted by key, with their values in ``numbers``.

    ``places`` gives the index of the n-gram ending at each token, or -1 if there is none.
    ``numbers`` ends with a sentinel row of zeros for that case.
    """

    keys: np.ndarray
    numbers: np.ndarray
    places: np.ndarray


def _blocks(batches: Batches) -> Batches:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, docs in enumerate(rebatch_by_size(batches, "text"), first_block_id):
        yield Tokens.of(docs).packed(block_id)


def _pack_numbers(values: np.ndarray, bounds: np.ndarray) -> dict[str, pa.BinaryArray]:
    """Encode integers as the ``_NUMBERS`` fields, with one row per range in ``bounds``."""
    fields = {}
    for name, dtype in _NUMBERS.types.items():
        encoded = values.astype(dtype)
        overflow_indices = np.flatnonzero(values >= np.iinfo(dtype).max)
        encoded[overflow_indices] = np.iinfo(dtype).max
        fields[name] = to_binary_array(encoded, bounds)
        values = values.take(overflow_indices)
        bounds = np.searchsorted(overflow_indices, bounds)
    return fields


def _unpack_numbers(parcels: pa.Table) -> np.ndarray:
    values, *narrower_fields = reversed(_NUMBERS.unpack(parcels).values())
    for encoded in narrower_fields:
        values, overflow_values = encoded.astype(np.int64), values
        values[np.flatnonzero(encoded == np.iinfo(encoded.dtype).max)] = overflow_values
    return values


def _shard_requests(
    keys: np.ndarray, shards: int, block: int
) -> tuple[dict, np.ndarray]:
    """Split sorted keys by shard and return the ``_QUESTIONS`` columns and the shard offsets."""
    shard_ids = assign_shards(keys, shards)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    bounds = np.append(starts, len(keys))
    block_ids = np.full(len(starts), block, np.int64)
    return {
        "block": block_ids,
        "key": to_binary_array(keys, bounds),
        "address": shard_ids[starts],
    }, bounds


def _iter_blocks(batches: Batches) -> Iterator[tuple[int, Tokens]]:
    for block_id, (block,) in group_consecutive_rows(batches, "block"):
        yield block_id, Tokens.unpacked(block)


def _build_count_requests(
    length: int, sieve: _ContextFilter, shards: int, batches: Batches
) -> Batches:
    """Build requests for each block's distinct n-grams of this length, with their local counts."""
    for block_id, tokens in _iter_blocks(batches):
        if length == 1:
            order = np.argsort(tokens.words)
            keys = tokens.words[order]
            counts = np.bincount(tokens.codes)[order]
        else:
            keys, counts = np.unique(tokens.keys(length, sieve), return_counts=True)
        columns, bounds = _shard_requests(keys, shards, block_id)
        yield pa.record_batch(columns | _pack_numbers(counts, bounds))


def _build_lookup_requests(
    length: int, sieve: _ContextFilter, shards: int, batches: Batches
) -> Batches:
    """Build requests for each block's distinct n-grams of this length."""
    for block_id, tokens in _iter_blocks(batches):
        keys = np.sort(tokens.keys(length, sieve) if length > 1 else tokens.words)
        yield pa.record_batch(
            _shard_requests(keys[run_start_mask(keys)], shards, block_id)[0]
        )


def _replies(requests: pa.Table, values: np.ndarray) -> pa.RecordBatch:
    """Build responses addressed to the requesting blocks from one row of ``values`` per n-gram."""
    bounds = (
        lengths_to_offsets(pc.binary_length(requests["key"]).to_numpy() // 8)
        * values.shape[1]
    )
    block_ids = requests["block"].to_numpy()
    shard_ids = requests["address"].to_numpy()
    return pa.record_batch(
        {
            "address": block_ids,
            **_pack_numbers(values.ravel(), bounds),
            "shard": shard_ids,
        }
    )


def _aggregate_ngram_counts(min_count: int, parcels: Batches) -> Batches:
    """Respond with each n-gram's total count, flagging exactly one requesting block as its owner.

    The first response also lists the shard's ``common`` n-grams, seen at least ``min_count`` times.
    """
    requests = pa.Table.from_batches(parcels)
    keys, key_indices = factorize_hashes(
        flatten_binary_column(requests["key"]).view(np.uint64)
    )
    counts = np.bincount(key_indices, _unpack_numbers(requests)).astype(np.int64)
    values = (2 * counts).take(key_indices)
    owners = np.empty(len(keys), np.int64)
    owners[key_indices] = np.arange(len(key_indices))
    values[owners] += 1
    frequent_keys = keys[counts >= min_count].view(np.int64)
    frequent_column = pa.ListArray.from_arrays(
        [0] + [len(frequent_keys)] * len(requests), frequent_keys
    )
    yield _replies(requests, values[:, None]).append_column("common", frequent_column)


def _pack_entries(shards: int, batches: Batches) -> Batches:
    # Combine Arrow batches, since a single batch has only a few entries per shard.
    for rows in map(pa.Table.from_batches, batched(batches, 32)):
        fields = {name: rows[name].to_numpy() for name in _ENTRIES.types}
        yield _ENTRIES.pack(
            assign_shards(fields["key"].view(np.uint64), shards), **fields
        )


def _serve_lookup_requests(parcels: Batches) -> Batches:
    """Load one shard of the lookup table, then stream requests against it and yield responses."""
    keys = pd.Index([], np.uint64)
    values = np.zeros((1, 2), np.int64)
    for is_request, rows in group_consecutive_rows(parcels, "is_question"):
        if not is_request:
            table = _ENTRIES.unpack(pa.Table.from_batches(rows))
            codes, unique_keys = pd.factorize(table["key"])
            keys = pd.Index(unique_keys)
            values = np.zeros((len(unique_keys) + 1, 2), np.int64)
            values[codes, 0] = table["count"]
            np.maximum.at(values[:, 1], codes, table["followers"])
            continue
        for requests in rebatch_by_size(rows, "key"):
            key_indices = keys.get_indexer(
                flatten_binary_column(requests["key"]).view(np.uint64)
            )
            yield _replies(requests, values.take(key_indices, axis=0))


def _iter_ngram_levels(
    tokens: Tokens, responses: pa.Table, width: int, sieve: _ContextFilter
) -> Iterator[NgramLevel]:
    """Match a block's n-grams to their responses, from length 1 to the longest length requested."""

    def unpack_values(length: int) -> np.ndarray:
        level_responses = responses.filter(
            pc.equal(responses["length"], length)
        ).sort_by("shard")
        return np.append(_unpack_numbers(level_responses), [0] * width).reshape(
            -1, width
        )

    keys, ranks = factorize_hashes(tokens.words)
    yield NgramLevel(keys, unpack_values(1), ranks.take(tokens.codes))
    for length, (ends, keys) in enumerate(
        tokens.grams(2, len(sieve.contexts) + 1, sieve), 2
    ):
        key_indices = np.full(len(tokens.codes), -1)
        keys, key_indices[ends] = factorize_hashes(keys)
        yield NgramLevel(keys, unpack_values(length), key_indices)


class TokenBlocks:
    """The tokenised ``text`` of ``docs``, with each text keyed by a fixed-length binary ``name``.

    Token blocks and n-gram responses are stored as intermediate tables in ``steps``.
    """

    def __init__(self, docs: DataFrame, steps: Steps):
        self._store = steps.store
        blocks = docs.select("name", "text").mapInArrow(_blocks, _BLOCKS)
        self._blocks = steps.store(blocks, "tokens", maxRecordsPerFile=_BLOCKS_PER_FILE)
        n_tokens = self._blocks.agg(F.sum("tokens")).first()[0] or 0
        self._turns = 2 if n_tokens >= HALVED_FROM_TOKENS else 1
        self.shards = estimate_shard_count(docs.sparkSession, n_tokens)

    def totals(self, max_length: int, min_count: int) -> NgramLookup:
        """Count all unigrams, and all n-grams whose context occurs at least ``min_count`` times.

        Each response value is twice the count, plus one for the single block that owns the n-gram.
        """
        responses = []
        context_filter = _ContextFilter((), themselves=False)
        aggregate = partial(_aggregate_ngram_counts, min_count)
        schema = f"{_REPLIES}, common array<long>"
        # Process one length at a time: only its shuffle is on disk, and its counts prune the next.
        for length in range(1, max_length + 1):
            build_requests = partial(
                _build_count_requests, length, context_filter, self.shards
            )
            counts = shuffle_and_apply(
                self._blocks.mapInArrow(build_requests, _COUNTED_QUESTIONS),
                aggregate,
                schema,
            )
            responses.append(
                self._store(counts.withColumn("length", F.lit(length)), "gram-totals")
            )
            if length < max_length:
                frequent_keys = responses[-1].selectExpr("explode(common) AS key")
                context_filter = context_filter._replace(
                    contexts=(*context_filter.contexts, _Bitmap.of(frequent_keys))
                )
        return NgramLookup(
            reduce(DataFrame.union, responses).drop("common"), 1, context_filter
        )

    def looked_up(
        self, entries: DataFrame, contexts: DataFrame, max_length: int
    ) -> NgramLookup:
        """Look up all unigrams, the ``contexts``, and all n-grams extending a context by one token.

        The response values are the ``count`` and ``followers`` of the entry matching the n-gram's
        ``key`` and ``length``, or zeros if there is no match. An entry may appear twice with the
        same count, in which case the larger ``followers`` is used.
        """
        bitmaps = (
            _Bitmap.of(contexts.where(F.col("length") == n))
            for n in range(1, max_length)
        )
        responses = []
        context_filter = _ContextFilter(tuple(bitmaps), themselves=True)
        spark = entries.sparkSession
        n_entries = entries.count()
        shards = max(self.shards, estimate_shard_count(spark, n_entries))
        entries = entries.coalesce(estimate_shard_count(spark, n_entries / max_length))
        for length in range(1, max_length + 1):
            level_entries = entries.where(F.col("length") == length).drop("length")
            lookup_table = level_entries.mapInArrow(
                partial(_pack_entries, shards), _ENTRIES.schema
            )
            requests = self._blocks.mapInArrow(
                partial(_build_lookup_requests, length, context_filter, shards),
                _QUESTIONS,
            )
            messages = lookup_table.unionByName(requests, allowMissingColumns=True)
            messages = messages.withColumn(
                "is_question", F.isnotnull("block").cast("int")
            )
            level_responses = shuffle_and_apply(
                messages, _serve_lookup_requests, _REPLIES, "is_question"
            )
            responses.append(
                self._store(
                    level_responses.withColumn("length", F.lit(length)), "answers"
                )
            )
        return NgramLookup(reduce(DataFrame.union, responses), 2, context_filter)

    def with_replies(
        self,
        lookup: NgramLookup,
        func: Callable[[Tokens, Iterator[NgramLevel]], pa.Table],
        schema: str,
        store: Callable[[DataFrame, str], DataFrame],
    ) -> DataFrame:
        """Apply ``func`` to each block and its n-gram levels, and return the stored results."""
        responses, width, context_filter = lookup

        def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            tokens = Tokens.unpacked(block)
            return func(
                tokens,
                _iter_ngram_levels(tokens, block_responses, width, context_filter),
            )

        results = []
        for pass_index in range(self._turns):
            grouped_blocks, grouped_responses = (
                df.where(F.pmod(F.xxhash64(key), self._turns) == pass_index).groupBy(
                    key
                )
                for df, key in ((self._blocks, "block"), (responses, "address"))
            )
            result = grouped_blocks.cogroup(grouped_responses).applyInArrow(
                process_block, schema
            )
            results.append(store(result, "block-results"))
        return reduce(DataFrame.union, results)
