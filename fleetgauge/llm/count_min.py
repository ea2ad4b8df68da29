"""A count-min sketch (Cormode and Muthukrishnan, 2005), sharded so that it scales with the corpus.

A fixed-width sketch would saturate, and a wide enough one would be too large to broadcast. Instead, each block builds
a sparse sketch of its own keys, each shard merges its slice of those into rows of counters, and each block receives
the estimates for its keys. Estimates never undercount, and a key has the same estimate in every block.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetgauge.llm.arrays import mix64, pack_lists, unpack
from fleetgauge.llm.blocks import (
    BlockResponses,
    BlockedRows,
    hash_to_shard,
    split_by_shard,
)
from fleetgauge.llm.kernels import Columns


@dataclass(frozen=True)
class CountMinSketch:
    """Estimates counts, capped at `ceiling`. By default, about 1 in 400 keys that occur once is overestimated."""

    n_shards: int
    ceiling: int
    depth: int = 4
    counters_per_key: float = 4.0

    def count(
        self, blocks: BlockedRows, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> BlockResponses:
        """Count the 64-bit hashes that `extract_keys` returns for each block. Read the result with `estimates`."""
        return blocks.ask(
            lambda documents: self._sketch(documents, extract_keys(documents)),
            "block int, shard int, addresses binary, counts binary",
            self._merge,
            "block int, shard int, estimates binary",
        )

    def estimates(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the estimated count for each of a block's `keys`, given that block's `responses` from `count`."""
        estimates, _ = unpack(responses.sort_by("shard")["estimates"], self._count_type)
        return estimates[np.unique(self._addresses(keys), return_inverse=True)[1]]

    @property
    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(self.ceiling)

    def _addresses(self, keys: np.ndarray) -> np.ndarray:
        """Pack each key's shard id above its low 32 bits, which select its counters within that shard."""
        return hash_to_shard(keys, self.n_shards) << 32 | keys & 0xFFFFFFFF

    def _saturate(self, counts: np.ndarray) -> np.ndarray:
        return np.minimum(counts, self.ceiling).astype(self._count_type)

    def _sketch(self, documents: pa.Table, keys: np.ndarray) -> Columns:
        addresses, counts = np.unique(self._addresses(keys), return_counts=True)
        return split_by_shard(
            documents,
            addresses >> 32,
            addresses.astype(np.uint32),
            self._saturate(counts),
        )

    def _merge(self, sketches: pa.Table) -> Columns:
        addresses, offsets = unpack(sketches["addresses"], np.uint32)
        counts = unpack(sketches["counts"], self._count_type)[0].astype(np.float32)
        # Unlike 32-bit integers, float32 counters cannot wrap around, and they are exact up to the ceiling.
        counters = np.empty(int(self.counters_per_key * len(addresses)) + 1, np.float32)
        min_counts = np.full(len(addresses), np.inf, np.float32)
        for row in range(self.depth):
            buckets = hash_to_shard(mix64(addresses, row), len(counters)).view(np.int64)
            counters.fill(0)
            np.add.at(counters, buckets, counts)
            np.minimum(min_counts, counters[buckets], out=min_counts)
        return (
            sketches["block"],
            sketches["shard"],
            pack_lists(self._saturate(min_counts), offsets),
        )
