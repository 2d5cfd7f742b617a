"""Order MinHash text sketches and near-duplicate verification.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each shingle of a
text is labelled with its number of previous occurrences. A sketch selects the few labelled shingles
with the lowest hashes and lists them in text order, so two texts share a sketch only if they
contain those shingles with the same occurrence numbers and in the same order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwright.llm.alignment import Sequences, compute_banded_edit_distances
from tillwright.llm.support.arrays import (
    lengths_to_offsets,
    run_start_mask,
    mix64,
    expand_ranges,
    window_hashes,
)
from tillwright.llm.support.texts import Texts, to_binary_array

# Number of hash bins in the word histogram (counts saturate at 255) and of bits in the word bitmap.
# Both are used to prune pairs without reading their texts.
_BINS, _MARKS = 256, 512

# Maximum number of hash values held in memory at once while sketching a text.
_MAX_CELLS = 1 << 18

BAG_DTYPE = np.dtype(
    [
        ("words", "i4"),
        ("distinct", "i4"),
        ("counts", "u1", _BINS),
        ("marks", "u8", _MARKS // 64),
    ]
)

PROFILE_FIELDS = "n_words long, bag binary, sketches array<long>"


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity thresholds and search parameters for near-duplicate detection.

    Two texts match if ``1 - edit distance / longer word count`` is at least ``similarity``, and
    each shares at least a ``shared_vocabulary`` fraction of its distinct words with the other. The
    second check rejects unrelated texts that are padded with the same few repeated words.

    A pair whose shingles have Jaccard index ``J`` and the same order shares at least one of the
    ``sketches`` with probability ``1 - (1 - J ** minima) ** sketches``. Every such pair is
    resolved. If more than ``crowd`` texts share a sketch, they are rebucketed by their rare words.
    """

    similarity: float = 0.8
    shared_vocabulary: float = 0.5
    shingle_words: int = 5
    minima: int = 2
    sketches: int = 64
    crowd: int = 500
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")
        if self.shingle_words < 2 or min(self.minima, self.sketches, self.crowd) < 1:
            raise ValueError(
                "a shingle needs two words, and all counts must be positive"
            )

    def most_edits(self, longer_length: np.ndarray | int) -> np.ndarray:
        return np.floor((1 - self.similarity) * longer_length + 1e-9).astype(np.int64)


def _build_labelled_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return each text's shingle hashes, made unique by their occurrence numbers.

    Texts are zero-padded at both ends so that every word appears in the same number of shingles.
    """
    shingle_counts = word_counts + width - 1
    offsets = lengths_to_offsets(shingle_counts)
    padded = np.zeros(offsets[-1] + width - 1, np.uint64)
    padded[expand_ranges(offsets[:-1] + width - 1, word_counts)] = word_hashes
    shingles = window_hashes(padded, width)
    salted_hashes = shingles + np.repeat(mix64(offsets[:-1]), shingle_counts)
    # Few shingles repeat. A fast unstable sort finds the candidates; only those need a stable sort.
    sorted_hashes = np.sort(salted_hashes)
    repeats = np.flatnonzero(
        np.isin(
            salted_hashes >> 48,
            sorted_hashes[~run_start_mask(sorted_hashes)] >> 48,
            kind="table",
        )
    )
    repeats = repeats[np.argsort(salted_hashes[repeats], kind="stable")]
    run_starts = np.flatnonzero(run_start_mask(salted_hashes[repeats]))
    shingles[repeats] += expand_ranges(
        0, np.diff(run_starts, append=len(repeats))
    ).astype(np.uint64)
    return np.split(mix64(shingles), offsets[1:-1])


def _select_ordered_minima(
    shingles: np.ndarray, multipliers: np.ndarray, num_minima: int
) -> np.ndarray:
    """Return the ``num_minima`` lowest-hashing shingles for each multiplier, in text order."""
    hashes32 = shingles.astype(np.uint32) | np.uint32(1)
    positions = np.empty((len(multipliers), num_minima), np.int64)
    batch_size = max(1, _MAX_CELLS // len(hashes32))
    for start in range(0, len(multipliers), batch_size):
        hashes = multipliers[start : start + batch_size, None] * hashes32
        for rank in range(num_minima):
            positions[start : start + batch_size, rank] = min_positions = hashes.argmin(
                axis=1
            )
            hashes[np.arange(len(hashes)), min_positions] = 0xFFFFFFFF
    positions.sort(axis=1)
    return shingles[positions]


def _compute_sketches(words: Sequences, method: OrderMinHash) -> pa.ListArray:
    sketches = np.arange(method.sketches, dtype=np.uint64)
    multipliers = mix64(mix64(np.array([method.seed])) + sketches).astype(
        np.uint32
    ) | np.uint32(1)
    shingles_by_text = _build_labelled_shingles(
        words.symbols, words.lengths, method.shingle_words
    )
    minima = np.array(
        [
            _select_ordered_minima(shingles, multipliers, method.minima)
            for shingles in shingles_by_text
        ]
    )
    for rank in range(method.minima):
        sketches = mix64(sketches) ^ minima[:, :, rank]
    offsets = np.arange(len(minima) + 1, dtype=np.int32) * method.sketches
    return pa.ListArray.from_arrays(offsets, sketches.ravel().view(np.int64))


def _build_vocabularies(words: Sequences) -> np.ndarray:
    """Return each text's distinct words as sorted keys: the text index, then a 40-bit word hash."""
    text_indices = np.repeat(np.arange(len(words.lengths)), words.lengths)
    entries = np.sort(text_indices << 40 | (words.symbols >> 24).view(np.int64))
    return entries[run_start_mask(entries)]


def _count_distinct_words(vocabularies: np.ndarray, num_texts: int) -> np.ndarray:
    return np.bincount(vocabularies >> 40, minlength=num_texts)


def _build_word_bags(words: Sequences) -> pa.BinaryArray:
    bags = np.zeros(len(words.lengths), BAG_DTYPE)
    text_indices = np.repeat(np.arange(len(bags)), words.lengths)

    def build_histograms(num_bins: int) -> np.ndarray:
        bin_indices = text_indices * num_bins + (words.symbols % num_bins).view(
            np.int64
        )
        return np.bincount(bin_indices, minlength=len(bags) * num_bins).reshape(
            -1, num_bins
        )

    bags["words"], bags["distinct"] = words.lengths, _count_distinct_words(
        _build_vocabularies(words), len(bags)
    )
    bags["counts"] = build_histograms(_BINS).clip(0, 255)
    bags["marks"] = np.packbits(build_histograms(_MARKS) > 0, axis=1).view(np.uint64)
    return to_binary_array(bags, np.arange(len(bags) + 1))


def _iter_word_chunks(column: pa.ChunkedArray) -> Iterator[Sequences]:
    for _, texts in Texts.of(column).pieces():
        words = texts.words()
        yield Sequences(texts.lower_cased().hashes(words), words.bounds)


def compute_profiles(texts: pa.ChunkedArray, method: OrderMinHash) -> pa.Table:
    """Compute the ``PROFILE_FIELDS`` for each text."""

    def profile_chunk(words: Sequences) -> pa.Table:
        sketches = _compute_sketches(words, method)
        return pa.table(
            {
                "n_words": words.lengths,
                "bag": _build_word_bags(words),
                "sketches": sketches,
            }
        )

    return pa.concat_tables(
        map(profile_chunk, _iter_word_chunks(texts))
    ).combine_chunks()


def extract_shingles(texts: pa.ChunkedArray, method: OrderMinHash) -> list[np.ndarray]:
    """Return all labelled shingles of each text."""
    return [
        shingles.view(np.int64)
        for words in _iter_word_chunks(texts)
        for shingles in _build_labelled_shingles(
            words.symbols, words.lengths, method.shingle_words
        )
    ]


def extract_word_hashes(texts: pa.ChunkedArray) -> list[np.ndarray]:
    """Return the hash of every word in each text."""
    return [
        hashes.view(np.int64)
        for words in _iter_word_chunks(texts)
        for hashes in np.split(words.symbols, np.cumsum(words.lengths)[:-1])
    ]


def may_match(left: np.ndarray, right: np.ndarray, method: OrderMinHash) -> np.ndarray:
    """Prefilter pairs of word bags, returning False where too many words differ for a match."""
    max_edits = method.most_edits(np.maximum(left["words"], right["words"]))
    is_candidate = abs(left["words"] - right["words"]) <= max_edits
    max_counts = np.maximum(left["counts"], right["counts"])
    for bags, other_bags in ((left, right), (right, left)):
        is_candidate &= (max_counts - bags["counts"]).sum(
            axis=1, dtype=np.uint16
        ) <= max_edits
        unshared_bits = np.bitwise_count(bags["marks"] & ~other_bags["marks"]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate &= (
            bags["distinct"] - unshared_bits
            >= method.shared_vocabulary * bags["distinct"]
        )
    return is_candidate


def _build_word_sequences(column: pa.ChunkedArray) -> Sequences:
    symbols, lengths = zip(
        *((words.symbols, words.lengths) for words in _iter_word_chunks(column))
    )
    return Sequences(
        np.concatenate(symbols), lengths_to_offsets(np.concatenate(lengths))
    )


def verify_near_duplicates(
    left_texts: pa.ChunkedArray, right_texts: pa.ChunkedArray, method: OrderMinHash
) -> np.ndarray:
    """Return a mask of the text pairs that are near duplicates."""
    left = _build_word_sequences(left_texts)
    right = _build_word_sequences(right_texts)
    max_edits = method.most_edits(np.maximum(left.lengths, right.lengths))
    is_match = compute_banded_edit_distances(left, right, max_edits) >= 0
    vocabularies = _build_vocabularies(left), _build_vocabularies(right)
    shared_counts = _count_distinct_words(
        np.intersect1d(*vocabularies, assume_unique=True), len(left_texts)
    )
    for vocabulary in vocabularies:
        is_match &= shared_counts >= method.shared_vocabulary * _count_distinct_words(
            vocabulary, len(left_texts)
        )
    return is_match
