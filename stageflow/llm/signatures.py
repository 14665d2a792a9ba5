"""PartEnum signatures, based on Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins" (VLDB 2006).

Within a band of set sizes, a Jaccard threshold bounds the size of the symmetric difference of two sets.
The feature domain is split into more than half that many partitions, so similar sets differ by at most one
element in some partition. Each partition is split again into three parts, and a set's projection onto each
pair of parts is a signature: one of those pairs excludes the differing element, so both sets share it.

Prefix filtering limits the signatures a set emits. They are taken in ascending frequency until sharing none of
them would require more differences than the threshold allows. This keeps common passages and empty projections
out of the join without false negatives: two similar sets both emit the first signature they share.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from stageflow.llm.arrays import (
    distinct,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    take_rows,
)
from stageflow.llm.words import hash_whitespace_tokens, rolling_hashes

_NUM_PARTS = 3
# Extra partitions ensure that even the smallest sets have enough non-empty projections.
_EXTRA_PARTITIONS = 8


@dataclass(frozen=True)
class Signatures:
    """Set signatures, with one entry for each set and size band in which it could have a match.

    ``offsets`` delimits each entry's ``values``, ``sets`` holds each entry's set index, and ``max_differences``
    is the maximum number of elements by which a similar set in that band can differ from it.
    """

    values: np.ndarray
    offsets: np.ndarray
    sets: np.ndarray
    max_differences: np.ndarray

    def needed(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the prefix filter mask: each entry's rarest signatures, of which a similar set must share one."""
        entry_idx = offsets_to_row_indices(self.offsets)
        order = np.argsort(
            entry_idx << 32 | np.minimum(frequencies, (1 << 32) - 1), kind="stable"
        )
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        a, b, c = ranks.reshape(-1, _NUM_PARTS).T
        # One differing element changes two of a partition's signatures; changing the third requires a second.
        cost = np.zeros(len(order), np.int8)
        cost[np.minimum(np.minimum(a, b), c)] = cost[
            np.maximum(np.maximum(a, b), c)
        ] = 1
        cumulative_cost = sizes_to_offsets(cost)
        return (
            cumulative_cost[:-1]
            <= (cumulative_cost[self.offsets[:-1]] + self.max_differences)[entry_idx]
        )[ranks]


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes and offsets.

    A text with fewer than ``size`` words is treated as a single shingle.
    """
    hashes, offsets = hash_whitespace_tokens(texts)
    shingles = rolling_hashes(hashes, size)
    shingle_sets = [
        (
            distinct(shingles[start : end - size + 1])
            if end - start >= size
            else rolling_hashes(hashes[start:end], size)[:1]
        )
        for start, end in pairwise(offsets.tolist())
    ]
    return np.concatenate([hashes[:0], *shingle_sets]), sizes_to_offsets(
        list(map(len, shingle_sets))
    )


def enumerate_signatures(
    elements: np.ndarray, offsets: np.ndarray, threshold_pct: int
) -> Signatures:
    """Generate all signatures of the non-empty sets for a Jaccard similarity of at least ``threshold_pct`` percent.

    Band ``b`` covers sizes in ``(2 ** (b - 1), 2 ** b]``. A pair is matched in the band of its larger set.
    """
    sizes = np.diff(offsets)
    max_match_sizes = sizes * 100 // threshold_pct
    band_counts = (_size_band(max_match_sizes) - _size_band(sizes) + 1) * (sizes > 0)
    set_idx = offsets_to_row_indices(sizes_to_offsets(band_counts))
    bands = concat_ranges(_size_band(sizes), band_counts)
    num_partitions = (
        3 * _max_symmetric_difference(2 << bands, threshold_pct) // 4
        + _EXTRA_PARTITIONS
    )
    part_offsets = sizes_to_offsets(num_partitions * _NUM_PARTS)

    members, member_offsets = take_rows(elements, offsets, set_idx)
    entry_idx = offsets_to_row_indices(member_offsets)
    part_idx = part_offsets[entry_idx] + (
        (members >> 33).view(np.int64) * (num_partitions * _NUM_PARTS)[entry_idx] >> 31
    )
    projections = np.zeros(part_offsets[-1], np.uint64)
    np.add.at(projections, part_idx, members)

    a, b, c = projections.reshape(-1, _NUM_PARTS).T
    subset_hashes = np.column_stack([a + b, a + c, b + c]).ravel()
    salts = mix64(
        concat_ranges(bands << 40, num_partitions * _NUM_PARTS).view(np.uint64)
    )
    max_differences = _max_symmetric_difference(
        sizes[set_idx] + np.minimum(max_match_sizes[set_idx], 1 << bands), threshold_pct
    )
    return Signatures(
        mix64(subset_hashes + salts), part_offsets, set_idx, max_differences
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << np.arange(62), sizes)


def _max_symmetric_difference(total_size: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the maximum symmetric difference of two similar sets whose sizes sum to ``total_size``."""
    return total_size * (100 - threshold_pct) // (100 + threshold_pct)
