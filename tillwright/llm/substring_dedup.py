"""Remove duplicate word sequences using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences produce every residue.
For any two positions, some shift smaller than the period moves both into the cover. So if anchors
of ``window - period + 1`` words are hashed only at cover positions, any two identical windows
contain the same anchor at the same offset.

1. Hash the anchors (about a quarter of all positions) and find the duplicates.
2. Extend each duplicate anchor left and right into every full window that contains it.
3. Report the extensions that still match as duplicate windows.

All occurrences of an anchor are extended together and compared by 96-bit fingerprint rather than
pairwise, so the cost is linear in the number of occurrences of a passage.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwright.llm.support.arrays import (
    GOLDEN_RATIO_64,
    MIX_2,
    intervals_to_mask,
    merge_intervals,
    window_hashes,
)
from tillwright.llm.support.blocks import Block, Corpus
from tillwright.llm.support.parcels import Records, estimate_shard_count
from tillwright.llm.support.repeats import DuplicateSearch
from tillwright.llm.support.steps import Steps, stored
from tillwright.llm.support.texts import SPANS_TYPE

# Perfect difference sets, by period: every nonzero residue occurs as a difference exactly once.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Used only for shard sizing: a word and its trailing space take at least two bytes, usually six.
_BYTES_PER_WORD = 6


def choose_period(window: int) -> int:
    """Return the largest period whose anchors span at least a third of the window.

    Anchors of that length rarely match by chance.
    """
    return max(
        period for period in DIFFERENCE_COVERS if 3 * (window - period + 1) >= window
    )


def _build_anchor_requests(
    search: DuplicateSearch, window: int, period: int, block: Block
) -> pa.RecordBatch:
    anchor_length = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    offsets, hashes = [], []
    for chunk_offset, texts in block.texts.pieces():
        words = texts.words()
        anchor_starts = np.flatnonzero(
            in_cover[words.before() % period] & (words.remaining() >= anchor_length)
        )
        offsets.append(chunk_offset + words.starts[anchor_starts])
        hashes.append(window_hashes(texts.hashes(words), anchor_length)[anchor_starts])
    return search.requests(
        block, np.concatenate(offsets), anchor=np.concatenate(hashes)
    )


def _replies_to_mask(block: Block, replies: Records) -> np.ndarray:
    mask = np.zeros(len(block.texts.data), bool)
    mask[replies["place"]] = True
    return mask


def _build_extension_requests(
    search: DuplicateSearch, window: int, period: int, block: Block, shared: Records
) -> pa.RecordBatch:
    """Build requests for the windows starting 0 to ``period - 1`` words before a shared anchor."""
    is_shared = _replies_to_mask(block, shared)
    chunk_results = []
    for chunk_offset, texts in block.texts.pieces():
        words = texts.words()
        anchor_starts = np.flatnonzero(is_shared[chunk_offset + words.starts])
        earliest_starts = anchor_starts - np.minimum(
            words.before()[anchor_starts], period - 1
        )
        is_candidate = intervals_to_mask(
            len(words.starts), *merge_intervals(earliest_starts, anchor_starts + 1)
        )
        window_starts = np.flatnonzero(is_candidate & (words.remaining() >= window))
        hashes = texts.hashes(words)
        fingerprint_parts = (
            window_hashes(hashes, window, base)[window_starts]
            for base in (GOLDEN_RATIO_64, MIX_2)
        )
        chunk_results.append(
            (chunk_offset + words.starts[window_starts], *fingerprint_parts)
        )
    offsets, high, low = map(np.concatenate, zip(*chunk_results))
    return search.requests(block, offsets, high=high, low=low.astype(np.uint32))


def _remove_repeated_spans(window: int, block: Block, repeats: Records) -> dict:
    texts = block.texts
    words = texts.words()
    window_starts = np.flatnonzero(_replies_to_mask(block, repeats)[words.starts])
    is_removed = intervals_to_mask(
        len(words.starts), *merge_intervals(window_starts, window_starts + window)
    )
    # Each span includes trailing whitespace, up to the next word or the end of its text.
    byte_starts = words.starts[window_starts]
    next_word_starts = np.append(words.starts, len(texts.data))[window_starts + window]
    spans = merge_intervals(
        byte_starts,
        np.minimum(next_word_starts, texts.bounds[texts.owners(byte_starts) + 1] - 1),
    )
    return {
        "n_words": words.counts,
        "n_removed": np.diff(np.searchsorted(np.flatnonzero(is_removed), words.bounds)),
        "removed_spans": texts.spans(*spans),
        "kept_text": texts.without(*spans).view(pa.string()),
    }


def remove_repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first, and duplicates within one text count. Words
    are split on ASCII whitespace and compared without normalization. Adds these columns:

    - ``n_words`` and ``n_removed``;
    - ``removed_spans``: the removed UTF-8 byte ranges, including trailing whitespace;
    - ``kept_text``: the remaining text, with its formatting unchanged.

    Null text is treated as empty, and texts shorter than the window are unchanged. Only ``text``
    is read, so each row is a separate document and repeated rows count as duplicates. Each text is
    processed in full by one task, regardless of length. Empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = docs.sparkSession
    period = choose_period(window)
    corpus = Corpus(docs)
    estimated_words = corpus.bytes / _BYTES_PER_WORD
    anchor_density = len(DIFFERENCE_COVERS[period]) / period
    anchor_search = DuplicateSearch(
        estimate_shard_count(spark, estimated_words * anchor_density), {"anchor": "u8"}
    )
    window_search = DuplicateSearch(
        estimate_shard_count(spark, estimated_words), {"high": "u8", "low": "u4"}
    )
    with Steps() as steps:
        anchor_requests = corpus.map(
            partial(_build_anchor_requests, anchor_search, window, period),
            anchor_search.schema,
        )
        shared_anchors = anchor_search.replies(anchor_requests).through(
            steps.store, "shared-anchors"
        )
        extend_anchors = partial(
            _build_extension_requests, window_search, window, period
        )
        window_requests = corpus.with_replies(
            shared_anchors, extend_anchors, window_search.schema
        )
        duplicate_windows = window_search.replies(window_requests).through(
            stored, "repeated-windows"
        )
    result_schema = (
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
    )
    return corpus.with_results(
        duplicate_windows, partial(_remove_repeated_spans, window), result_schema
    )
