"""Exact Jaccard similarity join of two bounded set collections, using set relations to skip work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join",
2017. Posting lists are split into blocks by set size and sorted by position, so a single binary
search prunes all entries in a block that cannot meet the threshold. When a set is similar to an
earlier one, its overlaps are computed incrementally from the difference between the two.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from auditlake.llm.arrays import run_start_mask, concat_ranges

_UNKNOWN = -1


@dataclass(frozen=True)
class SetCollection:
    """Sets of small integers, with members sorted in one global order, rarest first.

    Members unique to one set may be omitted from `members`, but still count towards `sizes`.
    """

    members: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self.members[self.bounds[set_id] : self.bounds[set_id + 1]]


def required_overlap(threshold: Fraction, size_sums: np.ndarray) -> np.ndarray:
    """Return the minimum overlap for two sets of the given combined size to meet `threshold`."""
    return -(
        -threshold.numerator
        * size_sums
        // (threshold.numerator + threshold.denominator)
    )


class SkipIndex:
    """Inverted index over the prefixes of the sets from `first_set_id` onwards.

    An entry's position is stored as a suffix length: the number of members from that position to
    the end of its set. The overlap of two sets is at most the smaller of their suffix lengths at
    their first common member.
    """

    def __init__(self, sets: SetCollection, threshold: Fraction, first_set_id: int = 0):
        self.sets, self.threshold = sets, threshold
        positions = np.arange(sets.bounds[first_set_id], sets.bounds[-1])
        set_ids = np.searchsorted(sets.bounds, positions, side="right") - 1
        members = sets.members[positions]
        sizes = sets.sizes[set_ids]
        suffix_lengths = sets.bounds[set_ids + 1] - positions
        self.memberships = np.sort(members * len(sets) + set_ids)

        entries = np.flatnonzero(self._in_prefix(suffix_lengths, sizes))
        entries = entries[
            np.lexsort((-suffix_lengths[entries], sizes[entries], members[entries]))
        ]
        is_block_start = run_start_mask(members[entries]) | run_start_mask(
            sizes[entries]
        )
        self.block_starts = np.flatnonzero(is_block_start)
        self.block_members = members[entries[is_block_start]]
        self.block_sizes = sizes[entries[is_block_start]]
        self.block_span = int(sets.sizes.max()) + 1
        self.entry_keys = (
            np.cumsum(is_block_start) - 1
        ) * self.block_span - suffix_lengths[entries]
        self.entry_sets = set_ids[entries]

    def candidates(self, set_id: int) -> np.ndarray:
        """Return the indexed sets that pass the prefix and positional filters for `set_id`."""
        members = self.sets[set_id]
        size = self.sets.sizes[set_id]
        suffix_lengths = np.arange(len(members), 0, -1)
        suffix_lengths = suffix_lengths[self._in_prefix(suffix_lengths, size)]
        first = np.searchsorted(self.block_members, members[: len(suffix_lengths)])
        counts = (
            np.searchsorted(
                self.block_members, members[: len(suffix_lengths)], side="right"
            )
            - first
        )
        blocks = concat_ranges(first, counts)

        min_overlap = required_overlap(self.threshold, size + self.block_sizes[blocks])
        can_match = np.repeat(suffix_lengths, counts) >= min_overlap
        blocks = blocks[can_match]
        min_overlap = min_overlap[can_match]
        starts = self.block_starts[blocks]
        ends = np.searchsorted(
            self.entry_keys, blocks * self.block_span - min_overlap, side="right"
        )
        return np.flatnonzero(
            np.bincount(self.entry_sets[concat_ranges(starts, ends - starts)])
        )

    def overlaps(self, members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count how many of `members` each candidate contains."""
        lookup_keys = members[:, None] * len(self.sets) + candidates
        nearest = self.memberships.take(
            np.searchsorted(self.memberships, lookup_keys), mode="clip"
        )
        return (nearest == lookup_keys).sum(axis=0)

    def _in_prefix(self, suffix_lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (
            suffix_lengths * self.threshold.denominator
            >= sizes * self.threshold.numerator
        )


class IncrementalOverlaps:
    """Compute overlaps for successive sets, reusing a pivot set's counts while they stay similar."""

    def __init__(self, index: SkipIndex):
        self.index = index
        self.pivot = np.empty(0, np.int64)
        self.known = np.full(len(index.sets), _UNKNOWN)

    def __call__(self, members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        added = np.setdiff1d(members, self.pivot, assume_unique=True)
        removed = np.setdiff1d(self.pivot, members, assume_unique=True)
        if 2 * (len(added) + len(removed)) > len(members):
            self.pivot = members
            self.known[:] = _UNKNOWN
            return self._of_pivot(candidates)
        gained, lost = (
            self.index.overlaps(delta, candidates) for delta in (added, removed)
        )
        return self._of_pivot(candidates) + gained - lost

    def _of_pivot(self, candidates: np.ndarray) -> np.ndarray:
        uncached = candidates[self.known[candidates] == _UNKNOWN]
        self.known[uncached] = self.index.overlaps(self.pivot, uncached)
        return self.known[candidates]


def find_similar_sets(
    sets: SetCollection, threshold: Fraction, split: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's ID with the IDs of the later sets that meet `threshold`, if there are any.

    If `split` is nonzero, only join the sets before that index to the sets at or after it.
    """
    index = SkipIndex(sets, threshold, split)
    overlaps = IncrementalOverlaps(index)
    for set_id in range(split or len(sets) - 1):
        candidates = index.candidates(set_id)
        candidates = candidates[candidates > set_id]
        if len(candidates):
            min_overlap = required_overlap(
                threshold, sets.sizes[set_id] + sets.sizes[candidates]
            )
            matches = candidates[overlaps(sets[set_id], candidates) >= min_overlap]
            if len(matches):
                yield set_id, matches
