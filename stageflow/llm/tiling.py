"""Greedy string tiling with running Karp-Rabin matching, based on Wise, "String similarity via greedy string tiling
and running Karp-Rabin matching" (1993)."""

from collections import defaultdict, deque

import numpy as np

from stageflow.llm.arrays import sizes_to_offsets
from stageflow.llm.words import HASH_BASE

_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


class _TokenSequence:
    """Token hashes with a mask of marked tokens. Prefix sums allow any window to be hashed in constant time."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.marked = np.zeros(len(values), bool)
        self._sums = np.append(
            np.uint64(0),
            np.cumsum(values * np.cumprod(np.full(len(values), HASH_BASE))),
        )
        self._scales = np.cumprod(np.full(len(values), _INVERSE_BASE))

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and Karp-Rabin hashes of windows that contain no marked tokens."""
        marked_counts = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._scales[starts],
        )


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return ``(pattern start, text start, length)`` tiles by repeatedly taking the longest unmarked match.

    Ties are broken by earliest position in the pattern, then in the text. Tiles never overlap.
    """
    pattern_tokens = _TokenSequence(pattern)
    text_tokens = _TokenSequence(text)
    tiles = []
    max_length = min(len(pattern), len(text))
    while (
        length := _longest_match_length(
            pattern_tokens, text_tokens, min_match, max_length
        )
    ) >= min_match:
        tiles += _mark_matches(pattern_tokens, text_tokens, length)
        max_length = length - 1
    return tiles


def _longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Binary search the range for the greatest length at which two unmarked windows have the same hash."""
    length = min_length
    while min_length <= max_length:
        if set(pattern.free_windows(length)[1].tolist()).isdisjoint(
            text.free_windows(length)[1].tolist()
        ):
            max_length = length - 1
        else:
            min_length = length + 1
        length = (min_length + max_length + 1) // 2
    return max_length


def _mark_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[tuple[int, int, int]]:
    spans_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        *(column.tolist() for column in text.free_windows(length))
    ):
        spans_by_hash[window_hash].append(slice(start, start + length))
    tiles = []
    for start, window_hash in zip(
        *(column.tolist() for column in pattern.free_windows(length))
    ):
        pattern_span = slice(start, start + length)
        candidates = spans_by_hash.get(window_hash)
        if not candidates or pattern.marked[pattern_span].any():
            continue
        while candidates and text.marked[candidates[0]].any():
            candidates.popleft()
        for text_span in candidates:
            if not text.marked[text_span].any() and np.array_equal(
                pattern.values[pattern_span], text.values[text_span]
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                tiles.append((start, text_span.start, length))
                break
    return tiles
