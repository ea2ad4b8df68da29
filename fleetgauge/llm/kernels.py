"""Runs NumPy kernels over texts in chunks, so worker memory scales with chunk size rather than partition size."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.llm.arrays import counts_to_offsets

Columns = Sequence[np.ndarray | pa.Array | pa.ChunkedArray | list]
Batches = Iterator[pa.RecordBatch]

_CHUNK_BYTES = 2**19


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    Spark reuses Python workers across tasks, and their allocators retain freed memory. Without this, every worker,
    busy or idle, would stay at the peak memory usage of the largest kernel it has run.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(
    func: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap a `mapInArrow` function to call `release_memory` when its task finishes."""

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return apply_and_release


def iter_chunks(texts: pa.Array, max_rows: int = 4096) -> Iterator[slice]:
    """Yield slices that divide `texts` into chunks of about 512 KiB. A longer text gets its own chunk, unsplit."""
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + _CHUNK_BYTES, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def map_chunks(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `kernel` to each chunk of `rows`, which must have a `text` column. Invalid UTF-8 becomes U+FFFD."""
    batch_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                yield pa.record_batch(list(kernel(batch[chunk])), schema=batch_schema)

    return rows.withColumn("text", make_valid_utf8("text")).mapInArrow(
        with_memory_release(apply), schema
    )


def map_text_column(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_rows: int = 4096,
) -> Column:
    """Apply `kernel` to the `text` column in chunks, as an Arrow UDF. Invalid UTF-8 becomes U+FFFD."""

    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in iter_chunks(texts, max_rows)]
        )
        release_memory()
        return values

    # Mark the UDF as nondeterministic so Spark does not evaluate it a second time for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(make_valid_utf8(text))
