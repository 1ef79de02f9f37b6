"""Find periodic runs in a word sequence using sparse dynamic programming over diagonals.

In a text's self-match matrix, cell `(i, lag)` is set if word `i` equals word `i - lag`. A
contiguous diagonal of `m` cells corresponds to a span of `m + lag` words with period `lag`. The
algorithm scans the words from left to right and visits only the set cells: each earlier occurrence
of a word increments the match length for its lag. A diagonal that the current word does not extend
is complete, and is emitted immediately if it is long enough. Words are processed in batches
(strips) to vectorize the counting with NumPy. Only active diagonals carry over between strips.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from auditlake.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    factorize,
    concat_ranges,
)

# Sized so that a strip's arrays fit in the CPU cache.
STRIP_CELLS = 1 << 16

# Texts with more cells per word are sparsified first. This affects the cost, never the result.
DENSE_CELLS_PER_WORD = 256

_LOW_32_BITS_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class RunThresholds:
    """Minimum length (`min_words`) and number of period repetitions (`min_repeats`) of a run."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("a run repeats its period at least three times")

    def accepts(self, length: np.ndarray, period: np.ndarray) -> np.ndarray:
        return length >= np.maximum(self.min_words, self.min_repeats * period)


@dataclass(frozen=True)
class _Occurrences:
    """Index of earlier occurrences. For word `i` they are `places[own[i] - earlier[i]:own[i]]`."""

    symbols: np.ndarray
    places: np.ndarray
    own: np.ndarray
    earlier: np.ndarray

    @classmethod
    def within(cls, symbols: np.ndarray, max_lags: np.ndarray) -> "_Occurrences":
        sorted_keys = np.sort(symbols << 32 | np.arange(len(symbols)))
        positions = sorted_keys & _LOW_32_BITS_MASK
        ranks = np.empty_like(positions)
        ranks[positions] = np.arange(len(positions))
        lookback_starts = np.searchsorted(
            sorted_keys, sorted_keys - max_lags[positions]
        )
        return cls(symbols, positions, ranks, ranks - lookback_starts[ranks])

    def strips(self) -> Iterator[tuple[int, int]]:
        starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(self.earlier)[:-1] // STRIP_CELLS)
        )
        return pairwise([*starts.tolist(), len(self.symbols)])

    def cells(self, start: int, end: int) -> np.ndarray:
        """Return a strip's cells as `lag << 32 | position`, excluding single-cell diagonals."""
        counts = self.earlier[start:end]
        symbol_at = self.symbols.take
        positions = np.repeat(np.arange(start, end), counts)
        earlier_positions = self.places[
            concat_ranges(self.own[start:end] - counts, counts)
        ]
        extends_diagonal = symbol_at(positions - 1) == symbol_at(earlier_positions - 1)
        selected = np.flatnonzero(
            extends_diagonal
            | (
                symbol_at(positions + 1, mode="clip")
                == symbol_at(earlier_positions + 1)
            )
        )
        return (positions[selected] - earlier_positions[selected]) << 32 | positions[
            selected
        ]


def find_periodic_runs(
    symbols: np.ndarray, offsets: np.ndarray, thresholds: RunThresholds
) -> np.ndarray:
    """Return all runs as `start, length, period` rows, sorted by start and then period.

    Text `i` is `symbols[offsets[i]:offsets[i + 1]]`, with words encoded as zero-based integer ids.
    """
    lengths = np.diff(offsets)
    position = np.arange(len(symbols)) - np.repeat(offsets[:-1], lengths)
    max_lags = np.minimum(
        position, np.repeat(lengths // thresholds.min_repeats, lengths)
    )
    occurrences = _Occurrences.within(symbols, max_lags)
    is_dense = (
        np.diff(lengths_to_offsets(occurrences.earlier)[offsets])
        > DENSE_CELLS_PER_WORD * lengths
    )

    sparse = replace(
        occurrences, earlier=occurrences.earlier * np.repeat(~is_dense, lengths)
    )
    run_batches = [
        np.empty((0, 3), np.int64),
        *_iter_completed_diagonals(sparse, thresholds),
    ]
    for start, end in zip(offsets[:-1][is_dense], offsets[1:][is_dense], strict=True):
        for context_size, sparsified in _iter_context_occurrences(
            symbols[start:end], thresholds
        ):
            run_batches += (
                runs + (start, 0, 0)
                for runs in _iter_completed_diagonals(
                    sparsified, thresholds, context_size
                )
            )
    return _keep_smallest_periods(np.concatenate(run_batches))


def _iter_completed_diagonals(
    occurrences: _Occurrences, thresholds: RunThresholds, context_size: int = 1
) -> Iterator[np.ndarray]:
    """Yield the qualifying runs completed in each strip. A symbol covers `context_size` words."""
    active_lags = active_matches = np.empty(0, np.int64)
    for start, end in occurrences.strips():
        # Carry each active diagonal as one cell just before the strip, weighted by its match count.
        carried = active_lags << 32 | start - 1
        cells = np.sort(np.concatenate((carried, occurrences.cells(start, end))))
        diagonal_starts = np.flatnonzero(run_start_mask(cells - np.arange(len(cells))))
        matches = np.diff(diagonal_starts, append=len(cells))
        lags = cells[diagonal_starts] >> 32
        stops = (cells[diagonal_starts] & _LOW_32_BITS_MASK) + matches
        matches[np.searchsorted(cells[diagonal_starts], carried)] += active_matches - 1

        is_active = (stops == end) & (end < len(occurrences.symbols))
        active_lags = lags[is_active]
        active_matches = matches[is_active]
        lengths = matches + lags + context_size - 1
        runs = np.column_stack((stops - matches - lags, lengths, lags))
        yield runs[~is_active & thresholds.accepts(lengths, lags)]


def _iter_context_occurrences(
    symbols: np.ndarray, thresholds: RunThresholds
) -> Iterator[tuple[int, _Occurrences]]:
    """Yield each word's previous occurrence in the same context, for context sizes 1, 2, 4, ...

    A word repeated a million times produces half a trillion cells. Within a run, however, a context
    at least as long as the period last occurred exactly one period earlier; otherwise the run would
    have a smaller period by the Fine-Wilf lemma. These few cells thus cover every run's diagonal.
    """
    context_size = 1
    max_period = len(symbols) // thresholds.min_repeats
    while context_size < 2 * max_period:
        occurrences = _Occurrences.within(
            symbols, np.minimum(np.arange(len(symbols)), context_size)
        )
        yield context_size, replace(
            occurrences, earlier=np.minimum(occurrences.earlier, 1)
        )
        symbols = factorize(symbols[:-context_size] << 32 | symbols[context_size:])[1]
        context_size *= 2


def _keep_smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by span, keeping the smallest period and dropping its multiples."""
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[run_start_mask(runs[:, 0]) | run_start_mask(runs[:, 1])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]
