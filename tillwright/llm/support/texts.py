"""Batches of texts stored in one contiguous byte array for vectorized processing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwright.llm.support.arrays import (
    lengths_to_offsets,
    intervals_to_mask,
    span_hashes,
)

# Approximate amount of text a task buffers at once. A longer text is not split.
BLOCK_BYTES = 8 << 20

# Chunk size for operations that need several values per byte, chosen to fit the CPU cache.
PIECE_BYTES = 128 << 10

SPANS_TYPE = "array<struct<start: long, end: long>>"


class TokenizedTexts(NamedTuple):
    """Word offsets of a batch of texts. Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def before(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.starts)) - np.repeat(self.bounds[:-1], self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))


class Texts(NamedTuple):
    """Concatenated texts. ``data[bounds[i] : bounds[i + 1]]`` is text ``i`` plus a newline."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty strings."""
        values = pc.fill_null(column.cast(pa.binary()), b"")
        terminated = pc.binary_join_element_wise(values, b"", b"\n")
        return cls(
            flatten_binary_column(terminated),
            lengths_to_offsets(pc.binary_length(terminated).to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def rows(self, first: int, stop: int) -> "Texts":
        bounds = self.bounds[first : stop + 1]
        return Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def pieces(self, most_rows: int = 512) -> Iterator[tuple[int, "Texts"]]:
        """Yield ``(byte_offset, chunk)`` pairs of about ``PIECE_BYTES`` without splitting texts."""
        first = 0
        while first < len(self.bounds) - 1:
            stop_by_size = np.searchsorted(
                self.bounds, self.bounds[first] + PIECE_BYTES
            )
            stop = min(stop_by_size, first + most_rows)
            yield self.bounds[first], self.rows(first, stop)
            first = stop

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte offset."""
        return np.searchsorted(self.bounds, offsets, side="right") - 1

    def words(self) -> TokenizedTexts:
        """Tokenize the texts on ASCII whitespace."""
        is_word_byte = (self.data != 32) & (self.data - np.uint8(9) > 4)
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return TokenizedTexts(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, words: TokenizedTexts) -> np.ndarray:
        return span_hashes(self.data, words.starts, words.ends - words.starts)

    def lower_cased(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(65) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.bounds)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return each text with the given byte spans removed. Spans must be sorted and disjoint."""
        keep_mask = ~intervals_to_mask(len(self.data), starts, ends)
        keep_mask[self.bounds[1:] - 1] = False
        removed_lengths = np.diff(
            lengths_to_offsets(ends - starts)[np.searchsorted(starts, self.bounds)]
        )
        return to_binary_array(
            self.data[keep_mask], lengths_to_offsets(self.lengths - removed_lengths)
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Convert sorted spans to a ``SPANS_TYPE`` column with offsets relative to each text."""
        text_starts = self.bounds[self.owners(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, self.bounds).astype("i4"), spans
        )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a binary array in which value ``i`` holds ``data[bounds[i] : bounds[i + 1]]``."""
    offsets = pa.array(bounds * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def flatten_binary_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate a binary column into one byte array. The column must not contain nulls."""
    parts = [np.empty(0, np.uint8)]
    for chunk in filter(len, pa.chunked_array(column).cast(pa.binary()).chunks):
        _, offsets, data = chunk.buffers()
        start, end = np.frombuffer(offsets, np.int32)[
            [chunk.offset, chunk.offset + len(chunk)]
        ]
        parts.append(np.frombuffer(data, np.uint8)[start:end])
    return np.concatenate(parts)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.Table]:
    """Rebatch rows into tables that each hold about ``BLOCK_BYTES`` of a string or binary column."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        # Add a fixed per-row overhead so that long runs of empty values are also split.
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 16
        )
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + BLOCK_BYTES - buffered_bytes),
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            buffered_bytes = buffered_bytes + offsets[stop] - offsets[start]
            start = stop
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
