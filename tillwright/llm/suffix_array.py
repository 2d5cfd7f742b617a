"""Build a shard's suffix array by two-stage sorting, and its longest common prefix (LCP) array.

See Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999).
"""

import numpy as np

from tillwright.llm.support.arrays import (
    lengths_to_offsets,
    sliding_uint64_view,
    expand_ranges,
)


def _is_smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which sort before the suffix starting one byte later.

    The next differing byte determines the order.
    """
    run_ends = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    is_ascending = np.append(data[1:] > data[:-1], False)
    return np.repeat(is_ascending[run_ends], np.diff(run_ends, prepend=-1))


def _sort_suffixes_by_prefix(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    prefixes = np.ndarray(len(data), f"S{depth}", padded, strides=(1,))
    # Reverse first so that a zero-padded suffix sorts before a longer one with actual zero bytes.
    suffixes = suffixes[::-1]
    return suffixes[np.argsort(prefixes[suffixes], kind="stable")]


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successors) are sorted directly. They fill the
    tail of each first-byte bucket. A single induced-sorting pass then places each remaining suffix
    at the head of its bucket when the scan reaches its successor.
    """
    suffix_array = np.empty(len(data), np.int64)
    if not len(data):
        return suffix_array
    is_s_type = _is_smaller_than_successor(data)
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_type_counts = np.bincount(data[is_s_type], minlength=256)
    s_type_starts = bucket_offsets[1:] - s_type_counts
    suffix_array[expand_ranges(s_type_starts, s_type_counts)] = (
        _sort_suffixes_by_prefix(data, np.flatnonzero(is_s_type), depth)
    )
    bucket_heads = bucket_offsets[:-1].copy()

    def induce(successors: np.ndarray) -> None:
        suffixes = successors[successors > 0] - 1
        suffixes = suffixes[~is_s_type[suffixes]]
        first_bytes = data[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[expand_ranges(bucket_heads, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        np.add(bucket_heads, counts, out=bucket_heads)

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < bucket_heads[byte]:
            pending = suffix_array[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce(pending)
        induce(suffix_array[s_type_starts[byte] : bucket_offsets[byte + 1]])
    return suffix_array


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and the one before, capped at ``depth`` bytes."""
    chunks = sliding_uint64_view(data, padding=depth)
    lcp = np.zeros(len(suffix_array), np.int64)
    tied_ranks = np.arange(1, len(suffix_array))
    for offset in range(0, depth, 8):
        diff_bits = (
            chunks[suffix_array[tied_ranks - 1] + offset]
            ^ chunks[suffix_array[tied_ranks] + offset]
        )
        lcp[tied_ranks] += (
            np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
        )
        tied_ranks = tied_ranks[diff_bits == 0]
    min_suffix_lengths = len(data) - np.maximum(suffix_array, np.roll(suffix_array, 1))
    return np.minimum(lcp, np.minimum(min_suffix_lengths, depth))
