"""Banded edit distance, vectorised over batches of sequence pairs.

See Ukkonen, "Algorithms for Approximate String Matching" (1985).
"""

from typing import NamedTuple

import numpy as np

# Maximum number of lookahead symbols per vectorised comparison.
_MAX_CELLS = 1 << 18

_UNREACHED = -(1 << 40)


class Sequences(NamedTuple):
    """Flattened sequences, where sequence ``i`` is ``symbols[bounds[i] : bounds[i + 1]]``."""

    symbols: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)


def compute_banded_edit_distances(
    left: Sequences, right: Sequences, max_distances: np.ndarray
) -> np.ndarray:
    """Return the edit distance of each sequence pair, or -1 if it exceeds that pair's maximum.

    After ``d`` edits an alignment lies within ``d`` diagonals of the main diagonal. The band
    therefore starts at the main diagonal and widens with each edit, storing only the furthest row
    reached per diagonal. A pair leaves the active set once it is aligned or reaches its maximum.
    """
    distances = np.full(len(max_distances), -1)
    left_lengths = left.lengths
    right_lengths = right.lengths
    target_diagonals = right_lengths - left_lengths
    active = np.flatnonzero(abs(target_diagonals) <= max_distances)
    rows = np.zeros((len(active), 1), np.int64)
    edits = 0
    while len(active):
        diagonals = np.arange(-edits, edits + 1)
        max_rows = np.minimum(
            left_lengths[active, None], right_lengths[active, None] - diagonals
        )
        rows = np.minimum(rows, max_rows)
        starts = (
            left.bounds[active, None] + rows,
            right.bounds[active, None] + rows + diagonals,
        )
        rows += _count_matching_symbols(
            left.symbols, right.symbols, *starts, max_rows - rows
        )
        rows_on_target = rows[
            np.arange(len(active)),
            (target_diagonals[active] + edits).clip(0, 2 * edits),
        ]
        is_aligned = (abs(target_diagonals[active]) <= edits) & (
            rows_on_target == left_lengths[active]
        )
        distances[active[is_aligned]] = edits
        is_pending = ~is_aligned & (max_distances[active] > edits)
        active, edits = active[is_pending], edits + 1
        band = np.full((len(active), 2 * edits + 3), _UNREACHED)
        band[:, 2:-2] = rows[is_pending]
        rows = np.maximum(np.maximum(band[:, 1:-1], band[:, 2:]) + 1, band[:, :-2])
    return distances


def _count_matching_symbols(
    left: np.ndarray,
    right: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of start offsets, capped at ``max_lengths``."""

    def symbols_match(
        left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        return left.take(left_indices, mode="clip") == right.take(
            right_indices, mode="clip"
        )

    left_starts = left_starts.ravel()
    right_starts = right_starts.ravel()
    limits = max_lengths.ravel()
    match_lengths = np.zeros(len(limits), np.int64)
    active, step = np.flatnonzero(limits), 8
    active = active[symbols_match(left_starts[active], right_starts[active])]
    while len(active):
        step = max(1, min(step, _MAX_CELLS // len(active)))
        offsets = match_lengths[active, None] + np.arange(step + 1)
        is_match = symbols_match(
            left_starts[active, None] + offsets, right_starts[active, None] + offsets
        )
        is_match[:, step] = False
        run_lengths = is_match.argmin(axis=1)
        match_lengths[active] += run_lengths
        active = active[
            (run_lengths == step) & (match_lengths[active] < limits[active])
        ]
        step = 4 * step
    return np.minimum(match_lengths, limits).reshape(max_lengths.shape)
