"""NumPy helpers for ragged arrays: variable-length lists stored as flat values plus offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 mixer. Each `seed` gives a different bijection."""
    mixed = values.astype(np.uint64)
    mixed += (seed + 1) * GOLDEN_GAMMA % 2**64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value, given the list lengths in `counts`."""
    return np.repeat(np.arange(len(counts)), counts)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each range `[start, start + count)`, and return the parent indices and the flattened values."""
    parents = parent_indices(counts)
    return (
        parents,
        np.arange(len(parents)) + (starts - counts_to_offsets(counts)[:-1])[parents],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def find(sorted_array: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a non-empty `sorted_array` for `values`. Return their indices and a mask of those found."""
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return indices, sorted_array[indices] == values


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the lists into a binary column, which Spark shuffles without per-element overhead."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column created by `pack_lists` into flat values and offsets."""
    buffers = column.to_pylist()
    values = np.frombuffer(b"".join(buffers), dtype)
    return (
        values,
        counts_to_offsets([len(buffer) for buffer in buffers]) // values.itemsize,
    )
