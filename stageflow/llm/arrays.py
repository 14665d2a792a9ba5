"""Executor-side NumPy helpers. A ragged array is a flat array plus ``offsets``: each row's start, then the end."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def take_rows(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the selected rows, in the order given."""
    sizes = np.diff(offsets)[rows]
    return values[concat_ranges(offsets[rows], sizes)], sizes_to_offsets(sizes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows])
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Uses a plain sort, which is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_starts(values)]


def group_by_value(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort non-negative 64-bit values, and the offsets of the groups of equal values.

    Each index is packed below its value's high bits and sorted with a plain sort, which is several times faster
    than ``np.argsort``. A second, stable sort is only needed for values that differ solely in the truncated low bits.
    """
    index_bits = len(values).bit_length()
    packed = values.view(np.uint64) >> max(
        0, int(values.max(initial=0)).bit_length() + index_bits - 64
    )
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    sort_indices = packed.view(np.int64)
    sorted_values = values[sort_indices]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        permutation = np.argsort(sorted_values, kind="stable")
        sort_indices = sort_indices[permutation]
        sorted_values = sorted_values[permutation]
    return sort_indices, np.flatnonzero(np.append(run_starts(sorted_values), True))


def scatter_group_values(
    group_values: np.ndarray, sort_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Scatter each group's value to its members' original positions, given the output of ``group_by_value``."""
    result = np.empty(len(sort_indices), group_values.dtype)
    result[sort_indices] = np.repeat(group_values, np.diff(offsets))
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column, treating null lists as empty."""
    column = combine_chunks(column)
    return column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each row as raw bytes, which Spark transfers without per-element processing."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column, treating nulls as empty."""
    column = combine_chunks(column.cast(pa.large_binary())).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
