"""Job progress state, saved as a full snapshot on each update."""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.sources import filesystem


@dataclass(frozen=True)
class SnapshotStore:
    """Versioned snapshots under `path`, written atomically. Each instance retains the last two of those it wrote."""

    spark: SparkSession
    path: str
    _saved: list[filesystem.OwnedFolder] = field(default_factory=list, init=False)

    def value(self, default: Any, before: float = float("inf")) -> Any:
        """Return the latest value with a version lower than `before`, or `default` if there is none."""
        version = self._latest(before)
        return (
            default
            if version < 0
            else json.loads(filesystem.read_text(self.spark, f"{self.path}/{version}"))
        )

    def save_value(self, value: Any, version: int | None = None) -> None:
        """Save a small JSON `value` as `version` (by default the next one), unless that version already exists."""
        self._save(
            partial(filesystem.write_text, self.spark, text=json.dumps(value)), version
        )

    def table(self, name: str, schema: str) -> DataFrame:
        """Read table `name` from the latest snapshot, or return an empty DataFrame if there is no snapshot."""
        if (version := self._latest()) < 0:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{version}/{name}")

    def save_tables(self, **tables: DataFrame) -> None:
        """Atomically save all `tables` as the next version."""

        def write_tables(staging_path: str) -> None:
            for name, df in tables.items():
                df.hint("rebalance").write.parquet(f"{staging_path}/{name}")

        self._save(write_tables, None)

    def _latest(self, before: float = float("inf")) -> int:
        versions = map(int, filesystem.list_visible_entries(self.spark, self.path))
        return max((version for version in versions if version < before), default=-1)

    def _save(self, write: Callable[[str], None], version: int | None) -> None:
        target_version = self._latest() + 1 if version is None else version
        if snapshot := filesystem.publish_atomically(
            self.spark, f"{self.path}/{target_version}", write
        ):
            self._saved.append(snapshot)
        while len(self._saved) > 2:
            self._saved.pop(0).remove()
