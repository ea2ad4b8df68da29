"""A data-skipping index of each file's key and time ranges, so that duplicate checks open only a few files.

Data files are immutable, so the index is just a cache of their min/max statistics. Unindexed files are scanned on the
next lookup. Appends therefore do not need to maintain the index, and an interrupted job cannot corrupt it.
"""

import bisect
import json
import posixpath
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    lit,
    substring_index,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from fleetgauge.scaling.blocks import count_at_most
from fleetgauge.sources import filesystem
from fleetgauge.sources.snapshots import SnapshotStore


class Extent(NamedTuple):
    """An inclusive key range (`low` to `high`) and time range (`first` to `last`, in epoch microseconds)."""

    low: int | str
    high: int | str
    first: int
    last: int

    def overlaps_time(self, start: int, end: int) -> bool:
        """Return whether this extent overlaps the inclusive time range from `start` to `end`."""
        return self.first <= end and start <= self.last

    def overlaps(self, other: "Extent") -> bool:
        """Return whether both the key ranges and the time ranges overlap."""
        return (
            self.low <= other.high
            and other.low <= self.high
            and self.overlaps_time(other.first, other.last)
        )


def extent_aggregates(key_col: str, time_col: str | None) -> list[Column]:
    """Return the min/max aggregate expressions for the fields of an `Extent`."""
    micros = zeroifnull(unix_micros(time_col)) if time_col else lit(0)
    return [F.min(key_col), F.max(key_col), F.min(micros), F.max(micros)]


@dataclass(frozen=True)
class FileRanges:
    """Min/max `key` and `time` statistics for each Parquet file under `root`, stored as one small index per folder."""

    spark: SparkSession
    root: str
    schema: str
    key: str
    time: str | None
    _lists: dict[str, SnapshotStore] = field(default_factory=dict, init=False)

    def extents(self, folders: Iterable[str]) -> dict[str, Extent]:
        """Return the extent of each non-empty file in `folders`, indexing new files. Paths are relative to `root`."""
        index, unindexed_paths = {}, []
        for folder in folders:
            if names := filesystem.list_visible_entries(
                self.spark, f"{self.root}/{folder}"
            ):
                cached_extents = self._list(folder).value({})
                index[folder] = {name: cached_extents.get(name) for name in names}
                unindexed_paths += [
                    posixpath.join(folder, name)
                    for name in names
                    if name not in cached_extents
                ]
        for path, *extent in self._measure(unindexed_paths):
            index[posixpath.dirname(path)][posixpath.basename(path)] = extent
        for folder in set(map(posixpath.dirname, unindexed_paths)):
            self._list(folder).save_value(index[folder])
        return {
            posixpath.join(folder, name): Extent(*extent)
            for folder, file_extents in index.items()
            for name, extent in file_extents.items()
            if extent
        }

    def holding(self, df: DataFrame, file_extents: dict[str, Extent]) -> list[str]:
        """Return the paths in `file_extents` that could contain a duplicate of a row in `df`.

        Rows are aggregated into buckets bounded by the files' minimum keys. A single very late duplicate therefore
        selects only its own file, rather than every file written since.
        """
        if len(file_extents) <= 1:
            return list(file_extents)
        min_keys = sorted({extent.low for extent in file_extents.values()})
        bounds = from_json(
            lit(json.dumps(min_keys)), ArrayType(df.schema[self.key].dataType)
        )
        buckets = df.dropna(subset=self.key).groupBy(
            count_at_most(bounds, len(min_keys), col(self.key))
        )
        extents = sorted(
            Extent(*stats)
            for _, *stats in buckets.agg(
                *extent_aggregates(self.key, self.time)
            ).collect()
        )
        starts = [extent.low for extent in extents]

        def overlaps_any_bucket(file: Extent) -> bool:
            candidates = extents[
                bisect.bisect_left(starts, file.low) : bisect.bisect_right(
                    starts, file.high
                )
            ]
            return any(map(file.overlaps, candidates))

        return [
            path for path, extent in file_extents.items() if overlaps_any_bucket(extent)
        ]

    def _list(self, folder: str) -> SnapshotStore:
        return self._lists.setdefault(
            folder,
            SnapshotStore(self.spark, f"{self.root}/_ranges/{folder}".rstrip("/")),
        )

    def _measure(self, files: list[str]) -> list[tuple]:
        if not files:
            return []
        df = self.spark.read.schema(self.schema).parquet(
            *(f"{self.root}/{file}" for file in files)
        )
        path = substring_index("_metadata.file_path", "/", -1 - files[0].count("/"))
        return (
            df.filter(isnotnull(self.key))
            .groupBy(path)
            .agg(*extent_aggregates(self.key, self.time))
            .collect()
        )
