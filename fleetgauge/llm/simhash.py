"""SimHash fingerprints of sliding windows (Charikar, 2002), with exact search by Hamming distance."""

from collections.abc import Sequence

import numpy as np

from fleetgauge.llm.arrays import counts_to_offsets

_NUM_BLOCKS = 4
_BLOCK_VALUES = 2**16
_WINDOW_BATCH_SIZE = 2048
_COMPARISON_BATCH_SIZE = 2**15


def window_fingerprints(
    features: np.ndarray, widths: Sequence[int]
) -> list[np.ndarray]:
    """For each of `widths`, fingerprint every sliding window of hashed `features` by bitwise majority vote."""
    max_width = max(widths)
    counter_dtype = np.min_scalar_type(max_width)
    batch_size = max(_WINDOW_BATCH_SIZE, max_width)
    fingerprints = [
        np.empty(max(len(features) - width + 1, 0), np.uint64) for width in widths
    ]
    for start in range(0, len(features), batch_size):
        batch = features[start : start + batch_size + max_width - 1]
        bits = (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .astype(counter_dtype, copy=False)
            .reshape(-1, 64)
        )
        # Pack several counters into each uint64 to add them at once. Carries cancel when prefix sums are subtracted.
        prefix_sums = np.zeros((len(batch) + 1, 8 * counter_dtype.itemsize), np.uint64)
        np.cumsum(bits.view(np.uint64), axis=0, out=prefix_sums[1:])
        for width, result in zip(widths, fingerprints, strict=True):
            bit_counts = (
                prefix_sums[width:][:batch_size] - prefix_sums[:-width][:batch_size]
            ).view(counter_dtype)
            result[start : start + batch_size] = np.packbits(
                bit_counts > width // 2, bitorder="little"
            ).view(np.uint64)
    return fingerprints


def _block(fingerprints: np.ndarray, block_index: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block_index::_NUM_BLOCKS].astype(np.intp)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012): finds every fingerprint within `radius` bits.

    Two fingerprints within Hamming distance `radius` differ by at most `radius // 4` bits in at least one of their
    four blocks. Each fingerprint is therefore indexed under every value within that distance of one of its blocks.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _NUM_BLOCKS
        )
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for block_index in range(_NUM_BLOCKS):
            keys = np.bitwise_xor.outer(
                _block(fingerprints, block_index), flip_masks
            ).reshape(-1)
            bucket_sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            postings = (np.argsort(keys) // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (
                    bucket_sizes > 0,
                    counts_to_offsets(bucket_sizes).astype(np.int32),
                    postings,
                )
            )

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return a 2 x N array of (query, fingerprint) index pairs within the radius. May contain duplicate pairs."""
        batch_size = (
            _COMPARISON_BATCH_SIZE // (len(self._tables[0][2]) // _BLOCK_VALUES + 1) + 1
        )
        matches = (
            self._search_block(queries[start : start + batch_size], block_index)
            + [[start], [0]]
            for block_index in range(_NUM_BLOCKS)
            for start in range(0, len(queries) + 1, batch_size)
        )
        return np.concatenate(list(matches), axis=1)

    def _search_block(self, queries: np.ndarray, block_index: int) -> np.ndarray:
        has_postings, offsets, postings = self._tables[block_index]
        keys = _block(queries, block_index)
        query_indices = has_postings.take(keys).nonzero()[0]
        keys = keys.take(query_indices)
        bucket_ends = offsets[1:].take(keys)
        bucket_sizes = (bucket_ends - offsets.take(keys)).astype(np.intp)
        cumulative_sizes = bucket_sizes.cumsum()
        base_offsets = (bucket_ends - cumulative_sizes).repeat(bucket_sizes)
        candidates = postings.take(base_offsets + np.arange(len(base_offsets)))
        distances = np.bitwise_count(
            queries.take(query_indices).repeat(bucket_sizes)
            ^ self._fingerprints.take(candidates)
        )
        match_indices = (distances <= self._radius).nonzero()[0]
        return np.array(
            [
                query_indices[cumulative_sizes.searchsorted(match_indices, "right")],
                candidates[match_indices],
            ]
        )
