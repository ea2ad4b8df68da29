"""Compare two tiles of shingle sets using prefix filtering under multiple global orderings, then exact verification.

If two sets meet the similarity threshold, their prefixes overlap under any global shingle ordering. A pair is thus a
candidate only if its prefixes overlap under every ordering (Rong et al., "Efficient and Scalable Processing of String
Similarity Join", 2013). Shingles unique to one document sort first in every ordering, so they are omitted here.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa

from fleetgauge.llm.arrays import (
    find,
    mix64,
    counts_to_offsets,
    is_run_start,
    parent_indices,
    expand_ranges,
)

_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Tile:
    """A batch of sets with `sizes` total shingles each, of which `n_shared` are stored in `shingles`, rarest first.

    A set's prefix is its first `prefix_lengths` shared shingles under a given ordering.
    """

    sizes: np.ndarray
    n_shared: np.ndarray
    prefix_lengths: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, records: pa.StructArray) -> Self:
        """Build a tile from the struct fields `n_shingles`, `n_shared`, `prefix_length` and `shared`."""
        counts = (
            records.field(name).to_numpy()
            for name in ("n_shingles", "n_shared", "prefix_length")
        )
        return cls(*counts, records.field("shared").flatten().to_numpy())

    def prefixes(self, ordering: int) -> tuple[np.ndarray, np.ndarray]:
        """Return set indices and their prefix shingles. Ordering 0 is by rarity; the rest are independent permutations."""
        starts = counts_to_offsets(self.n_shared)[:-1]
        if ordering == 0:
            set_indices, shingle_indices = expand_ranges(starts, self.prefix_lengths)
            return set_indices, self.shingles[shingle_indices]
        set_indices = parent_indices(self.n_shared)
        sort_keys = set_indices << 40 | (mix64(self.shingles, ordering) >> 24).view(
            np.int64
        )
        in_prefix = (
            sort_keys
            <= np.sort(sort_keys)[starts + self.prefix_lengths - 1][set_indices]
        )
        return set_indices[in_prefix], self.shingles[in_prefix]

    def whole(self, set_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return set indices and all shared shingles for the sets selected by `set_mask`."""
        set_indices, shingle_indices = expand_ranges(
            counts_to_offsets(self.n_shared)[:-1], self.n_shared * set_mask
        )
        return set_indices, self.shingles[shingle_indices]


def _count_overlaps(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], shape: tuple[int, ...]
) -> np.ndarray:
    """Count the shingles common to each pair of left and right sets by multiplying incidence matrices."""
    sorted_shingles = (np.sort(shingles) for _, shingles in (left, right))
    common = np.intersect1d(
        *(shingles[is_run_start(shingles)] for shingles in sorted_shingles),
        assume_unique=True
    )
    counts = np.zeros(shape)
    if not len(common):
        return counts
    sides = [
        (set_indices, *find(common, shingles))
        for set_indices, shingles in (left, right)
    ]
    for start in range(0, len(common), _COLUMN_BATCH_SIZE):
        width = min(_COLUMN_BATCH_SIZE, len(common) - start)
        incidence = [np.zeros((n_sets, width), np.float32) for n_sets in shape]
        for matrix, (set_indices, column_indices, is_common) in zip(
            incidence, sides, strict=True
        ):
            in_batch = (
                is_common & (column_indices >= start) & (column_indices < start + width)
            )
            matrix[set_indices[in_batch], column_indices[in_batch] - start] = 1
        counts += incidence[0] @ incidence[1].T
    return counts


def _min_required_overlaps(left: Tile, right: Tile, threshold: Fraction) -> np.ndarray:
    overlap_ratio = threshold / (1 + threshold)
    return -(
        -np.add.outer(left.sizes, right.sizes)
        * overlap_ratio.numerator
        // overlap_ratio.denominator
    )


def find_candidate_pairs(
    left: Tile, right: Tile, threshold: Fraction, n_orderings: int
) -> np.ndarray:
    """Return a mask of non-self pairs with enough shared shingles and overlapping prefixes under every ordering."""
    is_candidate = _min_required_overlaps(left, right, threshold) <= np.minimum.outer(
        left.n_shared, right.n_shared
    )
    if left is right:
        np.fill_diagonal(is_candidate, False)
    for ordering in range(n_orderings):
        if is_candidate.any():
            is_candidate &= (
                _count_overlaps(
                    left.prefixes(ordering),
                    right.prefixes(ordering),
                    is_candidate.shape,
                )
                > 0
            )
    return is_candidate


def find_similar_pairs(
    left: Tile, right: Tile, threshold: Fraction, n_orderings: int
) -> np.ndarray:
    """Return a mask of non-self pairs with a Jaccard similarity of at least `threshold`."""
    is_candidate = find_candidate_pairs(left, right, threshold, n_orderings)
    overlaps = _count_overlaps(
        left.whole(is_candidate.any(axis=1)),
        right.whole(is_candidate.any(axis=0)),
        is_candidate.shape,
    )
    return is_candidate & (overlaps >= _min_required_overlaps(left, right, threshold))
