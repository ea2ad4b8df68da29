"""Model parameters stored in a table that may not fit on one machine, and per-text kernels that read them.

A small table is broadcast to avoid shuffling the texts. Otherwise the texts are partitioned into blocks, and each
block fetches the parameters it needs with a single join. Keys are deduplicated per block and prefiltered with a
size-bounded, single-hash Bloom filter.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, make_valid_utf8, pmod, shiftright

from fleetgauge.llm.arrays import find
from fleetgauge.llm.blocks import BLOCK_BYTES, BlockResponses, BlockedRows
from fleetgauge.llm.kernels import Columns, iter_chunks, map_chunks
from fleetgauge.scaling.lookup import Directory

_FILTER_BITS_PER_KEY = 256
_MAX_FILTER_BITS = 2**28


class LocalParameters:
    """An in-memory subset of the parameter table, sorted by key."""

    def __init__(self, sorted_table: pa.Table):
        self._keys = sorted_table["key"].to_numpy()
        self._values = sorted_table["value"].to_numpy()

    def get(self, keys: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        """Look up the values for `keys`, using `default` for missing keys."""
        if not len(self._keys):
            return np.broadcast_to(default, keys.shape)
        indices, is_found = find(self._keys, keys)
        return np.where(is_found, self._values[indices], default)


@dataclass(frozen=True)
class ParameterTable:
    """A materialized table that maps each 64-bit `key` to a `value`."""

    directory: Directory
    block_bytes: int = BLOCK_BYTES

    @classmethod
    def store(cls, df: DataFrame) -> Self:
        """Materialize `df`, which must have one row per `key`, and measure its size."""
        return cls(Directory.store(df, "key"))

    def evaluate(
        self,
        texts_df: DataFrame,
        extract_keys: Callable[[pa.Array], np.ndarray],
        kernel: Callable[[pa.Array, LocalParameters], np.ndarray],
        output_column: str,
    ) -> DataFrame:
        """Replace `text` with the numeric `output_column` in `texts_df`, which must have a `doc_id`.

        `kernel` computes the output for a batch of texts, given parameters covering at least the keys from `extract_keys`.
        """
        passthrough_df = texts_df.drop("text")
        passthrough_columns = passthrough_df.columns
        schema = f"{passthrough_df.schema.toDDL()}, {output_column} double"

        def apply_kernel(
            batch: pa.Table | pa.RecordBatch, params: LocalParameters
        ) -> Columns:
            results = [
                kernel(batch["text"][chunk], params)
                for chunk in iter_chunks(batch["text"])
            ]
            return [
                *(batch[column] for column in passthrough_columns),
                np.concatenate(results),
            ]

        if self.directory.is_broadcast:
            broadcast_params = texts_df.sparkSession.sparkContext.broadcast(
                self.directory.table.toArrow().sort_by("key")
            )
            return map_chunks(
                texts_df,
                lambda chunk: apply_kernel(
                    chunk, LocalParameters(broadcast_params.value)
                ),
                schema,
            )
        blocks = BlockedRows.deal(
            texts_df.withColumn("text", make_valid_utf8("text")),
            self.block_bytes,
            by=passthrough_columns,
        )
        responses = BlockResponses(
            self.directory.attach(self._questions(blocks, extract_keys))
        )
        return blocks.apply(
            lambda block, param_rows: apply_kernel(
                block, LocalParameters(param_rows.sort_by("key"))
            ),
            schema,
            responses,
        )

    def _questions(
        self, blocks: BlockedRows, extract_keys: Callable[[pa.Array], np.ndarray]
    ) -> DataFrame:
        """Return each block's distinct lookup keys that pass the Bloom filter."""
        n_bits, bitmap = self._filter()
        broadcast_bitmap = blocks.rows.sparkSession.sparkContext.broadcast(bitmap)

        def filter_keys(keys: np.ndarray) -> np.ndarray:
            bit_indices = keys % n_bits
            return np.unique(
                keys[
                    broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1
                    == 1
                ]
            )

        def build_requests(block: pa.Table) -> Columns:
            keys = np.unique(
                np.concatenate(
                    [
                        filter_keys(extract_keys(block["text"][chunk]))
                        for chunk in iter_chunks(block["text"])
                    ]
                )
            )
            return np.full(len(keys), block["block"][0].as_py(), np.int32), keys

        return blocks.apply(build_requests, "block int, key bigint")

    def _filter(self) -> tuple[int, np.ndarray]:
        """Build the Bloom filter: an odd size `n_bits`, and a bitmap with bit `key % n_bits` set for every key."""
        params_df = self.directory.table
        n_bits = min(params_df.count() * _FILTER_BITS_PER_KEY, _MAX_FILTER_BITS) + 1
        bit_indices_df = params_df.select(pmod("key", lit(n_bits)).alias("place"))
        words = (
            bit_indices_df.groupBy(shiftright("place", 6))
            .agg(expr("bit_or(shiftleft(1L, int(place & 63)))"))
            .toArrow()
        )
        bitmap = np.zeros(n_bits // 64 + 1, np.int64)
        bitmap[words[0].to_numpy()] = words[1].to_numpy()
        return n_bits, bitmap
