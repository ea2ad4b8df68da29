"""Map-side deduplication, which Spark applies before the shuffle in batch queries but not in streaming."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null `key` in each Arrow batch, so that a burst of duplicates does not overload one task."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return rows.mapInArrow(deduplicate, rows.schema)
