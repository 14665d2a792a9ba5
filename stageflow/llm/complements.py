"""Histogram-based bin packing: choose which item lengths to pack into the same sequence.

The cost depends on the sequence capacity rather than the number of items, because each packing pattern is
found once and reused for as long as its lengths are available.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

# Short items fit anywhere, so avoid using two or three on a gap that one item fills to within this fraction of capacity.
_NEGLIGIBLE_SHARE = 1 / 128


class SumIndex:
    """Index of available item lengths for subset-sum lookups of one, two or three items."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._index()

    def complement(self, gap: int, reserved: Pattern) -> Pattern | None:
        """Return the fewest available items (at most three, excluding ``reserved``) that sum to ``gap``, or None."""
        if gap == 0:
            return ()
        available = self.counts - np.bincount(reserved, minlength=len(self.counts))
        if available[gap]:
            return (gap,)
        if self._pair_sums[gap] and (pair := _find_balanced_pair(available, gap)):
            return pair
        if self._triple_sums[gap]:
            candidates = np.flatnonzero(available[: gap + 1] * self._pair_sums[gap::-1])
            for length in candidates[
                np.argsort(np.abs(3 * candidates - gap), kind="stable")
            ].tolist():
                available[length] -= 1
                if pair := _find_balanced_pair(available, gap - length):
                    return (length, *pair)
                available[length] += 1
        return None

    def longest(self, limit: int, reserved: Pattern) -> int:
        """Return the longest available length up to ``limit``, excluding ``reserved`` items, or 0 if none fits."""
        available = self.counts - np.bincount(reserved, minlength=len(self.counts))
        return int(np.flatnonzero(available[: limit + 1]).max(initial=0))

    def consume(self, pattern: Pattern) -> int:
        """Subtract as many full copies of ``pattern`` as the counts allow, and return the number of copies."""
        lengths, required_counts = np.unique(pattern, return_counts=True)
        num_copies = int((self.counts[lengths] // required_counts).min())
        self.counts[lengths] -= num_copies * required_counts
        if not self.counts[lengths].all():
            self._index()
        return num_copies

    def _index(self) -> None:
        size = len(self.counts)
        spectrum = np.fft.rfft(self.counts > 0, 4 * size)
        self._pair_sums, self._triple_sums = (
            np.fft.irfft(spectrum**num_items)[:size] > 0.5 for num_items in (2, 3)
        )


def plan_patterns(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences to pack with each pattern of lengths.

    Lengths are processed in descending order and matched with complements that fill the remaining capacity exactly.
    If the gap is too large for three items, the longest items that fit are added first. Items of that length with
    no exact complement left then fall back to best fit, before a shorter length can consume the items they need.
    """
    index = SumIndex(counts, capacity)
    plan: Counter[Pattern] = Counter()
    for length in sorted(counts, reverse=True):
        while index.counts[length]:
            pattern = _find_exact_pattern(
                index, length, capacity
            ) or _find_best_fit_pattern(index, length, capacity)
            plan[pattern] += index.consume(pattern)
    return plan


def _find_exact_pattern(index: SumIndex, length: int, capacity: int) -> Pattern | None:
    pattern, gap = (length,), capacity - length
    if (
        best_fit := index.longest(gap, pattern)
    ) and 0 < gap - best_fit <= _NEGLIGIBLE_SHARE * capacity:
        return None
    while (complement := index.complement(gap, pattern)) is None:
        if not (next_length := index.longest(gap // 2, pattern)):
            return None
        pattern = (*pattern, next_length)
        gap = gap - next_length
    return pattern + complement


def _find_best_fit_pattern(index: SumIndex, length: int, capacity: int) -> Pattern:
    pattern = (length,)
    while next_length := index.longest(capacity - sum(pattern), pattern):
        pattern = (*pattern, next_length)
    return pattern


def _find_balanced_pair(available: np.ndarray, gap: int) -> Pattern | None:
    """Return the most balanced available pair that sums to ``gap``, which saves short items for small gaps."""
    shorter = np.arange(1, gap // 2 + 1)
    shorter = shorter[
        (available[shorter] > (2 * shorter == gap)) & (available[gap - shorter] > 0)
    ]
    return (gap - int(shorter[-1]), int(shorter[-1])) if len(shorter) else None
