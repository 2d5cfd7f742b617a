"""Hashing and range arithmetic on NumPy arrays, for use inside tasks."""

import numpy as np

# Odd 64-bit multipliers: the golden ratio and the two of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one, so that every bit of the result depends on all of theirs."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= MIX_1
    mixed ^= mixed >> 27
    mixed *= MIX_2
    mixed ^= mixed >> 31
    return mixed


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Cut the 64-bit hashes into equal ranges: sorted hashes get sorted shards."""
    return ((hashes >> 32) * np.uint64(shards) >> 32).view(np.int64)


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where ranges of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Every index of every range ``[start, start + count)``."""
    bounds = lengths_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit hashes in ascending order, and the place of each hash among them.

    Sorting values is several times quicker than sorting indexes, so each index travels in the low
    bits of its hash. The few hashes that differ only in those bits are put in order afterwards.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~low
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= low
    order = packed.view(np.int64)
    ordered = hashes.take(order)
    if (ordered[1:] < ordered[:-1]).any():
        mended = np.argsort(ordered, kind="stable")
        order = order.take(mended)
        ordered = ordered.take(mended)
    is_first = run_start_mask(ordered)
    ranks = np.cumsum(is_first)
    places = np.empty(len(hashes), np.int64)
    ranks -= 1
    places[order] = ranks
    return ordered.compress(is_first), places


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join ranges, sorted by their starts, wherever they overlap or touch."""
    ends = np.maximum.accumulate(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def intervals_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A mask that is true inside the given sorted, disjoint ranges."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def sliding_uint64_view(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """A view whose entry ``i`` holds bytes ``i`` to ``i + 7``. Zeros follow the data."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each span of a byte array."""
    chunks = sliding_uint64_view(data)
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long = np.flatnonzero(lengths > 8)
    counts = (lengths[long] - 1) // 8
    owners = np.repeat(long, counts)
    skipped = 8 * expand_ranges(1, counts)
    rest = (
        chunks[starts[owners] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[owners] - skipped, 8)]
    )
    hashes[long] += np.add.reduceat(
        mix64(rest ^ mix64(skipped)), lengths_to_offsets(counts)[:-1]
    )
    return mix64(hashes)


def window_hashes(
    values: np.ndarray, width: int, base: np.uint64 = GOLDEN_RATIO_64
) -> np.ndarray:
    """A 64-bit polynomial hash of every run of ``width`` values, built by doubling its length."""
    values = values.astype(np.uint64, copy=False)
    if len(values) < width:
        return values[:0]
    hashes, length = values, 1
    for bit in bin(width)[3:]:
        shifted = hashes[:-length] * np.uint64(pow(int(base), length, 1 << 64))
        hashes = np.add(shifted, hashes[length:], out=shifted)
        length = 2 * length
        if bit == "1":
            hashes = hashes[:-1] * base + values[length:]
            length = length + 1
    return mix64(hashes)
