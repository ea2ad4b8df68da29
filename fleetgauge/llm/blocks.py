"""Partition a corpus into size-bounded blocks, for operators that run a lookup for every window of every text.

One Spark row per window would be many times larger than the text. Instead, each block pre-aggregates its windows
and sends one row of packed arrays to each shard of the hash space. The shards' responses are shuffled back to the
block. As in a partial aggregation, even a window found in a third of all documents reaches its shard only once per
block. When there are too many blocks to send one row to each shard, rows are batched through a `ShuffleRoute`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from fleetgauge.llm.arrays import is_run_start, pack_lists
from fleetgauge.llm.kernels import Columns, arrow_schema, release_memory
from fleetgauge.llm.routes import ShuffleRoute

# A Python worker needs about 20x this much memory. Larger blocks produce fewer, larger shuffle rows.
BLOCK_BYTES = 8 * 2**20
# Each hop adds a full shuffle, which only pays off when a direct row would hold less than a few hundred bytes.
# At the default block size, 32 GB of text can be exchanged directly, and 128 TB in two hops.
FAN_OUT = 4096

_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class BlockResponses:
    """Response `rows` keyed by destination `block`, and the `open` function that unpacks them."""

    rows: DataFrame
    open: Callable[[pa.Table], pa.Table] = lambda received: received


@dataclass(frozen=True)
class BlockedRows:
    """`rows` with a `block` id in `[0, count)`. All passes over them within one query reuse the same shuffle."""

    rows: DataFrame
    count: int
    fan_out: int = FAN_OUT

    @classmethod
    def deal(
        cls,
        texts: DataFrame,
        block_bytes: int,
        by: Sequence[str] = ("doc_id",),
        fan_out: int = FAN_OUT,
        lengths: DataFrame | None = None,
    ) -> Self:
        """Hash-partition `texts` on the `by` columns into blocks of about `block_bytes`, at least one per core.

        Pass `lengths`, a single-column DataFrame of text lengths in bytes, to avoid an extra scan of `texts`.
        """
        lengths = texts.select(octet_length("text")) if lengths is None else lengths
        total_bytes = (
            lengths.toDF("length")
            .agg(F.sum(zeroifnull("length") + _BYTES_PER_ROW))
            .first()[0]
            or 0
        )
        n_blocks = max(
            -(-total_bytes // block_bytes),
            texts.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(
            texts.withColumn("block", pmod(xxhash64(*by), lit(n_blocks)).cast("int")),
            n_blocks,
            fan_out,
        )

    def apply(
        self,
        kernel: Callable[..., Columns],
        schema: str | StructType,
        responses: BlockResponses | None = None,
    ):
        """Call `kernel` with each block's documents and, if `responses` is given, that block's responses.

        Every pass sees the documents in the same order: by `doc_id`, nulls last, and then by `text`.
        """
        output_schema = arrow_schema(schema)
        sort_keys = [("doc_id", "ascending"), ("text", "ascending")]

        def run_kernel(documents: pa.Table, *extra_tables: pa.Table) -> pa.Table:
            result = pa.table(
                list(kernel(documents.sort_by(sort_keys), *extra_tables)),
                schema=output_schema,
            )
            release_memory()
            return result

        # Re-alias the columns to avoid an ambiguous self-join: the responses derive from the same blocks.
        groups = self.rows.toDF(*self.rows.columns).groupBy("block")
        if responses is None:
            return groups.applyInArrow(lambda documents: run_kernel(documents), schema)
        cogrouped = groups.cogroup(responses.rows.groupBy("block"))
        unpack_responses = responses.open
        return cogrouped.applyInArrow(
            lambda docs, received: run_kernel(docs, unpack_responses(received)), schema
        )

    def ask(
        self,
        request_fn: Callable[..., Columns],
        request_schema: str,
        response_fn: Callable[[pa.Table], Columns],
        response_schema: str,
        previous: BlockResponses | None = None,
    ) -> BlockResponses:
        """Run `request_fn` on each block, as in `apply`, then `response_fn` on all the rows each shard receives.

        There are as many shards as blocks. Both schemas must include `block` and `shard` columns.
        """
        outbound = ShuffleRoute(
            request_schema, "block", "shard", self.count, self.fan_out
        )
        inbound = ShuffleRoute(
            response_schema, "shard", "block", self.count, self.fan_out
        )
        output_schema = arrow_schema(inbound.schema)

        def respond(received: pa.Table) -> pa.Table:
            result = pa.table(
                list(inbound.post(response_fn(outbound.open(received)))),
                schema=output_schema,
            )
            release_memory()
            return result

        requests = outbound.deliver(
            self.apply(
                lambda *tables: outbound.post(request_fn(*tables)),
                outbound.schema,
                previous,
            )
        )
        return BlockResponses(
            inbound.deliver(
                requests.groupBy("shard").applyInArrow(respond, inbound.schema)
            ),
            inbound.open,
        )


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each hash to a shard using its upper 32 bits."""
    return (hashes >> 32) * n_shards >> 32


def split_by_shard(
    documents: pa.Table, shards: np.ndarray, *arrays: np.ndarray
) -> Columns:
    """Return one row per distinct value in sorted `shards`: the block id, the shard id and its slices of `arrays`."""
    starts = np.flatnonzero(is_run_start(shards))
    offsets = np.append(starts, len(shards))
    block_ids = np.full(len(starts), documents["block"][0].as_py(), np.int32)
    return [
        block_ids,
        shards[starts].astype(np.int32),
        *(pack_lists(array, offsets) for array in arrays),
    ]
