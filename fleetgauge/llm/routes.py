"""An all-to-all shuffle that avoids creating a Spark row for every pair of nodes.

With up to `fan_out` nodes, rows are shuffled directly. With more, they are serialized into batches and repartitioned
over multiple hops: each hop replaces one more digit of the sender's id with the receiver's. No node then sends or
receives more than `fan_out` batches per hop, and each node holds about as much data as one sender wrote.
"""

from collections.abc import Callable
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgauge.llm.arrays import is_run_start
from fleetgauge.llm.kernels import Columns, arrow_schema


class ShuffleRoute:
    """Routes rows of `row_schema` from the node id in column `sender` to the one in `receiver`, both below `n_nodes`.

    The sender's kernel returns the output of `post`, as a table with `schema`. `deliver` shuffles that table, and the
    receiver's kernel calls `open` to get its rows. Row order is not guaranteed.
    """

    def __init__(
        self, row_schema: str, sender: str, receiver: str, n_nodes: int, fan_out: int
    ):
        if fan_out < 2:
            raise ValueError(f"fan_out must be at least 2, not {fan_out}")
        self._layout = arrow_schema(row_schema)
        self._sender = sender
        self._receiver = receiver
        self.hops = next(hops for hops in count(1) if fan_out**hops >= n_nodes)
        self._radix = next(radix for radix in count(1) if radix**self.hops >= n_nodes)
        self.schema = row_schema if self.hops == 1 else f"{receiver} int, parcel binary"

    def post(self, columns: Columns) -> Columns:
        """Prepare one sender's rows for the first hop."""
        return (
            columns
            if self.hops == 1
            else self._parcels(pa.table(list(columns), schema=self._layout), hop=1)
        )

    def deliver(self, df: DataFrame) -> DataFrame:
        """Run every hop except the last, which the caller performs by grouping on `receiver`."""
        for hop in range(2, self.hops + 1):
            df = df.groupBy(self._receiver).applyInArrow(self._relay(hop), self.schema)
        return df

    def open(self, received: pa.Table) -> pa.Table:
        """Return the rows received by one node, deserializing them if needed."""
        if self.hops == 1:
            return received
        buffers = map(pa.py_buffer, received["parcel"].to_pylist())
        return pa.Table.from_batches(
            [pa.ipc.read_record_batch(buffer, self._layout) for buffer in buffers],
            self._layout,
        )

    def _relay(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        output_schema = arrow_schema(self.schema)
        return lambda received: pa.table(
            self._parcels(self.open(received), hop), schema=output_schema
        )

    def _parcels(self, table: pa.Table, hop: int) -> Columns:
        modulus = self._radix**hop
        sender_ids, receiver_ids = (
            table[name].to_numpy().astype(np.int64)
            for name in (self._sender, self._receiver)
        )
        next_nodes = sender_ids // modulus * modulus + receiver_ids % modulus
        order = np.argsort(next_nodes, kind="stable")
        next_nodes, table = next_nodes[order], table.take(order).combine_chunks()
        starts = np.flatnonzero(is_run_start(next_nodes))
        batches = (
            table[start:end].to_batches()[0]
            for start, end in pairwise([*starts, len(table)])
        )
        return [
            next_nodes[starts].astype(np.int32),
            [batch.serialize().to_pybytes() for batch in batches],
        ]
