"""Buffers rows in Spark's state store, many per key, until the watermark reaches them.

State store cost scales with the number of keys, as each is read, written, logged, scanned and evicted separately.
Each task therefore packs rows with the same due time into parcels (compressed Arrow IPC payloads). It coalesces many
Arrow batches first, since each may have only a few rows per due time. Parcels are immutable, so a micro-batch still
adds only its own rows to the state.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A retried task may receive its rows in a different order and so produce different parcels. These settings let
# Spark detect the mismatch and avoid mixing the output of both attempts.
RETRY_CHECKSUM_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

_COALESCE_BYTES = 32 * 2**20
_ROWS_PER_PARCEL = 10_000
_UNPACKED_BYTES = 2 * 2**20


def buffer_until_watermark(df: DataFrame) -> DataFrame:
    """Pack streaming rows and emit each `parcel` once the watermark reaches its `due` time. Duplicates may remain."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch.sort_by("due")
            for batch in _coalesce_batches(batches, _COALESCE_BYTES)
        ):
            due_offsets = np.unique(
                batch["due"].cast(pa.int64()).to_numpy(), return_index=True
            )[1]
            parcel_offsets = np.union1d(
                due_offsets, np.arange(0, len(batch), _ROWS_PER_PARCEL)
            )
            payload = batch.drop_columns("due")
            parcels = [
                _serialize_parcel(payload[start:end])
                for start, end in pairwise([*parcel_offsets, len(batch)])
            ]
            digests = [hashlib.sha256(parcel).digest() for parcel in parcels]
            yield pa.record_batch(
                {
                    "due": batch["due"].take(parcel_offsets),
                    "digest": digests,
                    "parcel": parcels,
                }
            )

    packed_df = df.where("due IS NOT NULL").mapInArrow(
        pack_batches, "due timestamp, digest binary, parcel binary"
    )
    grouped = packed_df.withWatermark("due", "0 seconds").groupBy("due", "digest")
    return grouped.agg(F.max("parcel").alias("parcel")).select("parcel")


def unpack(parcels: DataFrame, schema: str) -> DataFrame:
    """Deserialize the single column of `parcels` into rows.

    `schema` is the schema of the rows passed to `buffer_until_watermark`, excluding `due`.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payloads = (
            _deserialize_parcel(parcel.as_buffer())
            for batch in batches
            for parcel in batch.column(0)
        )
        return _coalesce_batches(
            (
                batch if batch.schema == arrow_schema else batch.cast(arrow_schema)
                for batch in payloads
            ),
            _UNPACKED_BYTES,
        )

    return parcels.mapInArrow(unpack_batches, schema)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate `batches` into batches of at least `min_bytes`. The last one may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _deserialize_parcel(parcel: pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        parcel, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _serialize_parcel(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
