"""Bit-plane encoding of integer vectors, with exact dot products (O'Neil and Quass, 1997).

Plane `b` of a vector holds bit `b` of every element. The dot product of two vectors is the sum, over all pairs of
planes, of the popcount of their bitwise AND times the product of their place values.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from fleetgauge.llm.arrays import is_run_start

_WORD_BITS = 64


@dataclass(frozen=True)
class SignedBitPlanes:
    """A two's complement vector with one row of `planes` per entry in `place_values`, the last of which is negative."""

    planes: np.ndarray
    place_values: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode `values` using the minimum number of bit planes."""
        n_planes = int(np.maximum(values, ~values).max()).bit_length() + 1
        bits = (
            np.pad(values, (0, -len(values) % _WORD_BITS))
            >> np.arange(n_planes)[:, None]
            & 1
        )
        place_values = 1 << np.arange(n_planes)
        place_values[-1] *= -1
        return cls(
            np.packbits(bits.astype(bool), axis=1, bitorder="little").view("<u8"),
            place_values,
        )

    def dot_counts(
        self, row_indices: np.ndarray, col_indices: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Return this vector's dot product with each row of the count matrix of the given (row, column) pairs."""
        totals = np.zeros(n_rows, np.int64)
        for bit, (rows, count_plane) in enumerate(
            iter_count_planes(row_indices, col_indices, self.planes.shape[1])
        ):
            popcounts = [
                np.bitwise_count(count_plane & plane).sum(axis=1, dtype=np.int64)
                for plane in self.planes
            ]
            totals[rows] += self.place_values @ popcounts << bit
        return totals


def iter_count_planes(
    row_indices: np.ndarray, col_indices: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit of the count matrix, lowest first, yield the rows with that bit set and their `width`-word planes."""
    flat_indices, counts = np.unique(
        row_indices * (width * _WORD_BITS) + col_indices, return_counts=True
    )
    for bit in range(int(counts.max(initial=0)).bit_length()):
        word_indices, bit_offsets = np.divmod(
            flat_indices[counts >> bit & 1 == 1], _WORD_BITS
        )
        run_starts = np.flatnonzero(is_run_start(word_indices))
        word_rows, word_cols = np.divmod(word_indices[run_starts], width)
        rows, plane_rows = np.unique(word_rows, return_inverse=True)
        plane = np.zeros((len(rows), width), np.uint64)
        plane[plane_rows, word_cols] = np.bitwise_or.reduceat(
            np.uint64(1) << bit_offsets.astype(np.uint64), run_starts
        )
        yield rows, plane
