"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from fleetgauge.scaling.ordered import OrderedGroups
from fleetgauge.scaling.scratch import materialize
from fleetgauge.scaling.sizes import estimate_uncompressed_bytes

logger = logging.getLogger(__name__)

MAX_BROADCAST_SETTING = "spark.fleetgauge.broadcast.maxBytes"

_DEFAULT_MAX_BROADCAST = 128 * 2**20


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform `rows.join(table, keys, how)` in a way that tolerates skewed keys in `rows`.

    Spark broadcasts `table` if it is small enough, and otherwise splits skewed partitions. However, adaptive
    query execution (AQE) only splits a join that reads directly from two shuffles and whose output
    partitioning is not required downstream. Using a synthetic key specific to this join ensures both.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    join_key = struct(
        *(col(name).alias(f"{name} of {' '.join(table.columns)}") for name in keys)
    )
    keyed_table = table.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in keys)
    ).withColumn("_key", join_key)
    return rows.join(keyed_table.drop(*keys), join_key == col("_key"), how).drop("_key")


@dataclass(frozen=True)
class Directory:
    """A materialised lookup `table` with one row per `key`. `is_broadcast` is set if its measured size allows."""

    table: DataFrame
    key: str
    is_broadcast: bool

    @classmethod
    def store(cls, table: DataFrame, key: str) -> Self:
        """Materialise `table` and choose a join strategy by its uncompressed size, where Spark would use file size."""
        max_bytes = int(
            table.sparkSession.conf.get(MAX_BROADCAST_SETTING, None)
            or _DEFAULT_MAX_BROADCAST
        )
        materialised = materialize(table)
        size_bytes = estimate_uncompressed_bytes(materialised)
        strategy = "broadcast" if size_bytes <= max_bytes else "merge"
        logger.info(
            "a directory by %s measures %d bytes: %s join", key, size_bytes, strategy
        )
        return cls(
            materialised.hint(strategy), key, is_broadcast=size_bytes <= max_bytes
        )

    def attach(
        self, rows: DataFrame, how: str = "inner", dedup_key: str | None = None
    ) -> DataFrame:
        """Join `rows` to the lookup table, optionally removing duplicates identified by `dedup_key`.

        The rows are shuffled at most once: without a broadcast, deduplication and the join share the same sort.
        """
        if self.is_broadcast:
            rows = rows.distinct() if dedup_key else rows
            table = self.table.withColumnRenamed(self.key, "_key")
            return rows.join(table, col(self.key) == col("_key"), how).drop("_key")
        if dedup_key is None:
            return lookup(rows, self.table, self.key, how)
        groups = OrderedGroups(rows, [self.key], [dedup_key], sample_on=())
        return groups.attach(groups.break_ties(rows, dedup_key), self.table, how)
