"""A Bloom filter built on the executors, with a size cap so it can be broadcast regardless of the number of keys."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

MAX_BYTES = 32 * 2**20

_BYTES_PER_KEY = 8
_NUM_PROBES = 8
_LOW_32_MASK = 2**32 - 1


@dataclass(frozen=True)
class BloomFilter:
    """A membership filter with no false negatives. The false positive rate rises once the size cap is reached."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, max_bytes: int = MAX_BYTES) -> Self:
        """Build a filter from a single-column DataFrame of 64-bit hashes. Nulls are ignored."""
        keys = keys.toDF("key").dropna()
        bits = np.zeros(
            max(min(keys.count() * _BYTES_PER_KEY, max_bytes) // 8, 1), np.int64
        )
        start = col("key").bitwiseAND(_LOW_32_MASK)
        stride = shiftrightunsigned("key", 32)
        probes = array(
            *(
                (start + probe * stride) % (64 * len(bits))
                for probe in range(_NUM_PROBES)
            )
        )
        positions = keys.select(explode(probes).alias("place"))
        words = (
            positions.groupBy(shiftright("place", 6))
            .agg(expr("bit_or(shiftleft(1L, int(place & 63)))"))
            .toArrow()
        )
        bits[words[0].to_numpy()] = words[1].to_numpy()
        return cls(bits)

    def admitted(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned `hashes` that the filter might contain."""
        start = (hashes & _LOW_32_MASK).view(np.int64)
        stride = (hashes >> 32).view(np.int64)
        candidates = np.arange(len(hashes))
        for probe in range(_NUM_PROBES):
            positions = (start[candidates] + probe * stride[candidates]) % (
                64 * len(self.bits)
            )
            candidates = candidates[
                self.bits[positions >> 6] >> (positions & 63) & 1 == 1
            ]
        return candidates
