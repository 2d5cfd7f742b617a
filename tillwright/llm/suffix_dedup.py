"""Deduplicate byte substrings with sharded suffix arrays, keeping the first occurrence.

Identical substrings must land in the same suffix array, so each is partitioned by its anchor
(minimizer): the short byte sequence within it that has the lowest hash. Adjacent substrings
usually share an anchor and are shuffled together as one *segment* of text.

1. Segments whose anchor is unique cannot contain a duplicate and are not shuffled.
2. The rest are shuffled by anchor. To keep shards small, only the earliest of identical segments
   is sent, and segments in oversized anchor groups are split again using longer anchors.
3. Each shard builds a suffix array and its LCP array. Adjacent suffixes that match for the full
   length are occurrences of one substring, and the earliest is its first occurrence.
4. Every substring in these segments that is not a first occurrence is removed from its text.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.joins import join_skewed
from tillwright.llm.suffix_array import compute_lcp_array, build_suffix_array
from tillwright.llm.support.arrays import (
    lengths_to_offsets,
    run_start_mask,
    intervals_to_mask,
    merge_intervals,
    mix64,
    span_hashes,
    expand_ranges,
    window_hashes,
)
from tillwright.llm.support.blocks import Block, Corpus, Replies
from tillwright.llm.support.parcels import (
    Batches,
    RecordCodec,
    Records,
    shuffle_and_apply,
    estimate_shard_count,
)
from tillwright.llm.support.repeats import DuplicateSearch
from tillwright.llm.support.steps import Steps, stored
from tillwright.llm.support.texts import SPANS_TYPE, Texts, to_binary_array

# Average input size of one suffix array, in bytes. A single anchor may contribute up to half.
SHARD_BYTES = 256 << 10

# Anchor lengths as fractions of the substring length. At 1.0, the anchor is the whole substring.
_ANCHOR_SHARES = (0.28, 0.64, 0.88, 1.0)

# Maximum substrings per segment. Only periodic text reaches this limit.
_MAX_STRINGS = 256

# A segment's source location. Sorting by these columns puts the earliest occurrence first.
_ORIGIN_COLUMNS = ("doc_id", "text_hash", "block", "place")
_SEGMENT_SCHEMA = f"anchor long, bytes binary, {', '.join(f'{name} long' for name in _ORIGIN_COLUMNS)}"

# Runs of substrings in a block: candidates sent to a suffix array, or first occurrences found there.
_RUN_CODEC = RecordCodec(place="u4", strings="u2", first="?")


def _sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32)


def _split_into_segments(texts: Texts, length: int, anchor_length: int) -> Records:
    """Group adjacent substrings into segments by anchor and count its occurrences in each."""
    chunk_results = []
    for chunk_offset, chunk in texts.pieces():
        hashes = window_hashes(chunk.data, anchor_length)
        anchor_positions = _sliding_window_argmin(hashes, length - anchor_length + 1)
        is_long_enough = chunk.lengths >= length
        valid_starts = chunk.bounds[:-1][is_long_enough]
        valid_ends = chunk.bounds[1:][is_long_enough] - length
        is_boundary = run_start_mask(anchor_positions)
        is_boundary[valid_starts] = True
        run_starts = np.flatnonzero(
            is_boundary & intervals_to_mask(len(is_boundary), valid_starts, valid_ends)
        )
        text_indices = np.searchsorted(valid_starts, run_starts, side="right") - 1
        anchors = hashes[anchor_positions[run_starts]]
        first_runs = np.flatnonzero(
            run_start_mask(
                text_indices,
                anchors,
                (run_starts - valid_starts[text_indices]) // _MAX_STRINGS,
            )
        )
        segment_ends = np.minimum(
            np.append(run_starts[first_runs], len(is_boundary))[1:],
            valid_ends[text_indices[first_runs]],
        )
        occurrences = np.diff(first_runs, append=len(run_starts))
        chunk_results.append(
            (
                chunk_offset + run_starts[first_runs],
                segment_ends - run_starts[first_runs],
                mix64(anchors[first_runs]),
                occurrences,
            )
        )
    field_names = ("offset", "strings", "anchor", "occurrences")
    return dict(zip(field_names, map(np.concatenate, zip(*chunk_results))))


def _build_anchor_requests(
    search: DuplicateSearch, length: int, anchor_length: int, block: Block
) -> pa.RecordBatch:
    """Build one request per segment. Replies contain the anchor and the ``_RUN_CODEC`` fields."""
    segments = _split_into_segments(block.texts, length, anchor_length)
    return search.requests(
        block,
        segments["offset"],
        repeated=segments["occurrences"] > 1,
        anchor=segments["anchor"],
        strings=segments["strings"],
        first=np.zeros(len(segments["offset"]), bool),
    )


def _build_segment_table(
    texts: Texts, length: int, offsets: np.ndarray, segments: Records, origin: dict
) -> pa.Table:
    """Build a ``_SEGMENT_SCHEMA`` table, copying a few thousand segments at a time."""
    sizes = segments["strings"].astype(np.int64) + length - 1
    row_slices = (slice(start, start + 4096) for start in range(0, len(sizes), 4096))
    byte_arrays = [
        to_binary_array(
            texts.data[expand_ranges(offsets[rows], sizes[rows])],
            lengths_to_offsets(sizes[rows]),
        )
        for rows in row_slices
    ]
    anchors = segments["anchor"].view(np.int64)
    return pa.table(
        {
            "anchor": anchors,
            "bytes": pa.chunked_array(byte_arrays, pa.binary()),
            **origin,
        }
    )


def _extract_shared_segments(length: int, block: Block, shared: Records) -> pa.Table:
    """Extract a block's shared segments in text order, so that overlapping bytes compress well."""
    order = np.argsort(shared["place"])
    shared = {name: values[order] for name, values in shared.items()}
    texts = block.texts
    offsets = shared["place"].astype(np.int64)
    text_indices = texts.owners(offsets)
    doc_ids = (
        block.rows["doc_id"]
        .cast(pa.int64())
        .fill_null(np.iinfo(np.int64).max)
        .to_numpy()
    )
    text_hashes = span_hashes(texts.data, texts.bounds[:-1], texts.lengths).view(
        np.int64
    )
    origin = (
        doc_ids[text_indices],
        text_hashes[text_indices],
        np.full(len(offsets), block.number),
        offsets,
    )
    return _build_segment_table(
        texts, length, offsets, shared, dict(zip(_ORIGIN_COLUMNS, origin))
    )


def _resplit_segments(length: int, anchor_length: int, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        texts = Texts.of(batch["bytes"])
        segments = _split_into_segments(texts, length, anchor_length)
        row_indices = texts.owners(segments["offset"])
        origin = {name: batch[name].to_numpy()[row_indices] for name in _ORIGIN_COLUMNS}
        origin["place"] += segments["offset"] - texts.bounds[row_indices]
        yield from _build_segment_table(
            texts, length, segments["offset"], segments, origin
        ).to_batches()


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = segments.groupBy("anchor", "bytes").agg(
        F.min(F.struct(*_ORIGIN_COLUMNS)).alias("origin")
    )
    return earliest.select(
        "anchor", "bytes", "origin.*", F.length("bytes").alias("size")
    )


def _split_oversized_groups(
    steps: Steps,
    segments: DataFrame,
    length: int,
    longer_anchor_lengths: list[int],
    max_bytes: int,
) -> DataFrame:
    """Deduplicate segments and split anchor groups that exceed ``max_bytes``."""
    completed = []
    remaining = steps.store(_deduplicate_segments(segments), "stretches")
    for anchor_length in longer_anchor_lengths:
        group_sizes = remaining.groupBy("anchor").agg(F.sum("size").alias("size"))
        hot_anchors = steps.store(
            group_sizes.filter(F.col("size") > max_bytes).select("anchor"), "crowded"
        )
        if hot_anchors.isEmpty():
            break
        completed.append(join_skewed(remaining, hot_anchors, ["anchor"], "left_anti"))
        split_segments = join_skewed(
            remaining, hot_anchors, ["anchor"], "left_semi"
        ).mapInArrow(partial(_resplit_segments, length, anchor_length), _SEGMENT_SCHEMA)
        remaining = steps.store(_deduplicate_segments(split_segments), "stretches")
    return reduce(lambda acc, df: acc.unionByName(df), completed, remaining)


def _find_first_occurrences(length: int, batches: Batches) -> Batches:
    """Build one shard's suffix array and yield the runs of first-occurrence substrings."""
    segments = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in _ORIGIN_COLUMNS]
    )
    texts = Texts.of(segments["bytes"])
    suffix_array = build_suffix_array(texts.data, length)
    substring_ids = np.cumsum(
        compute_lcp_array(texts.data, suffix_array, length) < length
    )
    is_full_length = intervals_to_mask(
        len(suffix_array), texts.bounds[:-1], texts.bounds[1:] - length
    )[suffix_array]
    first_offsets = np.sort(
        np.minimum.reduceat(
            suffix_array[is_full_length],
            np.flatnonzero(run_start_mask(substring_ids[is_full_length])),
        )
    )
    starts, ends = merge_intervals(first_offsets, first_offsets + 1)
    row_indices = texts.owners(starts)
    block_offsets = (
        segments["place"].to_numpy()[row_indices] + starts - texts.bounds[row_indices]
    )
    block_ids = segments["block"].to_numpy()[row_indices]
    yield _RUN_CODEC.pack(
        block_ids, place=block_offsets, strings=ends - starts, first=True
    )


def _remove_duplicate_spans(length: int, block: Block, runs: Records) -> dict:
    texts = block.texts

    def build_substring_mask(is_selected: np.ndarray) -> np.ndarray:
        starts = runs["place"][is_selected].astype(np.int64)
        return intervals_to_mask(
            len(texts.data),
            np.sort(starts),
            np.sort(starts + runs["strings"][is_selected]),
        )

    is_duplicate = build_substring_mask(~runs["first"]) & ~build_substring_mask(
        runs["first"]
    )
    boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    spans = merge_intervals(boundaries[::2], boundaries[1::2] + length - 1)
    return {"removed_spans": texts.spans(*spans), "kept_bytes": texts.without(*spans)}


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` and then by start offset, and the first is kept.
    Substrings never cross document boundaries. The result is exact: hashes only determine which
    substrings are compared. Adds these columns:

    - ``removed_spans``: the maximal removed byte ranges;
    - ``kept_bytes``: the remaining bytes, as binary because a span may end inside a character.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Null IDs sort
    last. Rows with the same ID are ordered by text hash, and one of any identical rows is treated
    as the earliest. Each text is processed in full, regardless of length. Empty input produces an
    empty result.
    """
    if not 1 <= length <= 10_000:
        raise ValueError("length must be between 1 and 10,000")
    anchor_length, *longer_anchor_lengths = sorted(
        {math.ceil(length * fraction) for fraction in _ANCHOR_SHARES}
    )
    corpus = Corpus(docs, "doc_id")
    shards = estimate_shard_count(
        docs.sparkSession, 2 * corpus.bytes / (length - anchor_length + 2)
    )
    search = DuplicateSearch(
        shards, {"anchor": "u8"}, anchor="u8", strings="u2", first="?"
    )
    anchor_requests = corpus.map(
        partial(_build_anchor_requests, search, length, anchor_length), search.schema
    )
    shared_anchors = search.replies(anchor_requests).through(stored, "shared-anchors")
    with Steps() as steps:
        segments = corpus.with_replies(
            shared_anchors, partial(_extract_shared_segments, length), _SEGMENT_SCHEMA
        )
        # Materialize here so that the text shuffle and the segment shuffle never coexist.
        segments = steps.store(segments, "shared-stretches")
        segments = _split_oversized_groups(
            steps, segments, length, longer_anchor_lengths, shard_bytes // 2
        )
        n_suffix_arrays = (
            segments.agg(F.sum("size")).first()[0] or 0
        ) // shard_bytes + 1
        sharded_segments = segments.select(
            F.pmod("anchor", n_suffix_arrays).alias("address"),
            "bytes",
            *_ORIGIN_COLUMNS,
        )
        first_occurrences = shuffle_and_apply(
            sharded_segments,
            partial(_find_first_occurrences, length),
            _RUN_CODEC.schema,
        )
        first_occurrences = stored(first_occurrences, "first-occurrences")
    runs = Replies(
        _RUN_CODEC, first_occurrences.unionByName(shared_anchors.frame.drop("anchor"))
    )
    result_schema = f"removed_spans {SPANS_TYPE}, kept_bytes binary"
    return corpus.with_results(
        runs, partial(_remove_duplicate_spans, length), result_schema
    )
