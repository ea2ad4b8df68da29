"""Parquet result tables whose writes are safe to interrupt and rerun. Each table assumes a single writer."""

import json
import logging
import posixpath
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructType

from fleetgauge.functions.clock import utc_date, utc_hour
from fleetgauge.scaling.lookup import lookup
from fleetgauge.sources import filesystem
from fleetgauge.sources.file_ranges import Extent, FileRanges, extent_aggregates

logger = logging.getLogger(__name__)

# Commit each task's files as soon as it finishes. By default they would stay in a staging folder, where a
# killed job leaves them for the next append to commit alongside its own output, duplicating rows.
TASK_COMMIT_CONF = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table in which the rows for each value of `keys` are written only once.

    `append(transform(unseen(rows)))` is idempotent: anything stored by an earlier run, even an interrupted
    one, is filtered out before it is processed. The table is partitioned by the column `split_by`
    and by the UTC date of the column `dated_by`, which the keys must determine. Streams add files all day,
    so their tables are also partitioned `hourly` to avoid listing a full day of files in each micro-batch.
    If the table is `indexed`, only files whose key and time ranges could match are opened.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    split_by: str | None = None
    dated_by: str | None = "ts"
    hourly: bool = False
    indexed: bool = False

    @cached_property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        """Return whether any data has been written."""
        return bool(filesystem.list_visible_entries(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._scan([""])

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose keys are not yet stored, scanning only their time partitions and key range."""
        if not (folders := self._folders_of(rows)):
            return rows
        low = min(extent.low for extent in folders.values())
        high = max(extent.high for extent in folders.values())
        paths = list(folders)
        if self.indexed:
            files = self._ranges.extents(folders).items()
            candidates = {
                file: extent
                for file, extent in files
                if extent.overlaps(folders[posixpath.dirname(file)])
            }
            paths = self._ranges.holding(rows, candidates)
        existing_df = self._scan(paths).filter(col(self.keys[0]).between(low, high))
        return lookup(rows, existing_df.select(*self.keys), self.keys, "left_anti")

    def around(self, rows: DataFrame, margin: int) -> DataFrame:
        """Return a superset of the stored rows within `margin` microseconds of `rows`, in the same time partitions."""
        folders = self._folders_of(rows)
        ranges = {
            folder: (extent.first - margin, extent.last + margin)
            for folder, extent in folders.items()
        }
        files = self._ranges.extents(folders).items()
        return self._scan(
            [
                file
                for file, extent in files
                if extent.overlaps_time(*ranges[posixpath.dirname(file)])
            ]
        )

    def append(self, rows: DataFrame) -> None:
        """Append `rows`. Output from completed tasks stays committed even if the job fails."""
        time_cols = self._calendar()
        partition_cols = (
            [self.split_by, *time_cols] if self.split_by else list(time_cols)
        )
        output_df = rows.select(*self.columns).withColumns(time_cols)
        output_df.write.mode("append").options(**TASK_COMMIT_CONF).partitionBy(
            *partition_cols
        ).parquet(self.path)
        logger.info("appended to %s", self.path)

    @cached_property
    def _ranges(self) -> FileRanges:
        return FileRanges(
            self.spark, self.path, self.schema, self.keys[0], self.dated_by
        )

    def _folders_of(self, rows: DataFrame) -> dict[str, Extent]:
        """Map each partition folder that could contain duplicates of `rows` to the extent of those rows."""
        if not (names := filesystem.list_visible_entries(self.spark, self.path)):
            return {}
        time_cols = self._calendar()
        path_exprs = [
            expr(f"'{name}=' || coalesce(string({name}), '{_NULL_PARTITION}')")
            for name in time_cols
        ]
        extent = struct(*extent_aggregates(self.keys[0], self.dated_by)).alias("extent")
        stats = (
            rows.withColumns(time_cols)
            .groupBy(*time_cols)
            .agg(extent)
            .select("extent", *path_exprs)
            .collect()
        )
        return {
            posixpath.join(prefix, *segments): Extent(*extent)
            for prefix in (names if self.split_by else [""])
            for extent, *segments in stats
            if extent[0] is not None
        }

    def _calendar(self) -> dict[str, Column]:
        """Return the partition columns derived from the `dated_by` timestamp."""
        if not self.dated_by:
            return {}
        transforms = (
            {"utc_date": utc_date, "utc_hour": utc_hour}
            if self.hourly
            else {"utc_date": utc_date}
        )
        return {
            name: transform(self.dated_by) for name, transform in transforms.items()
        }

    def _scan(self, paths: list[str]) -> DataFrame:
        full_paths = (f"{self.path}/{path}" for path in paths)
        if not (
            existing_paths := [
                path for path in full_paths if filesystem.exists(self.spark, path)
            ]
        ):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*self.columns)


@dataclass(frozen=True)
class VersionedTable:
    """A table that supports atomic overwrites and merges.

    Spark cannot overwrite Parquet files that it is reading, and an interrupted overwrite loses the table. Changed
    partitions are therefore written to a new folder, and a small versioned manifest then lists the active folders.
    `partition` gives each row's partition value, which must be a plain word, number or date.
    """

    spark: SparkSession
    path: str
    partition: Column | None = None
    _written: list[filesystem.OwnedFolder] = field(default_factory=list, init=False)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest()["version"] > 0

    def loads(self) -> dict[str, str]:
        """Return the latest metadata that `merge` recorded for each load."""
        return self._latest()["loads"]

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        manifest = self._latest()
        if not manifest["version"]:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._scan(
            StructType.fromJson(manifest["schema"]), manifest["folders"].values()
        )

    def superseded(self) -> list[str]:
        """List the folders used only by earlier versions. They can be deleted once those versions have no readers."""
        manifest = self._latest()
        versions = {
            name: int(name[1:].partition("-")[0])
            for name in filesystem.list_visible_entries(self.spark, self.path)
        }
        finished_folders = (
            name for name, version in versions.items() if version <= manifest["version"]
        )
        partitions = {
            f"{name}/{partition}"
            for name in finished_folders
            for partition in self._children(name)
        }
        return [
            f"{self.path}/{partition}"
            for partition in sorted(partitions - set(manifest["folders"].values()))
        ]

    def prune(self) -> None:
        """Delete the `superseded` folders written by this instance. Other folders are never deleted."""
        active_folders = set(self._latest()["folders"].values())
        for folder in list(self._written):
            name = posixpath.basename(folder.path)
            for partition in self._children(name):
                if f"{name}/{partition}" not in active_folders:
                    folder.remove(partition)
            if not self._children(name):
                folder.remove()
                self._written.remove(folder)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self._commit(rows, self._latest()["version"] + 1, kept={}, loads={})

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        loads: dict[str, str] | None = None,
        discard: Sequence[str] = (),
        like: DataFrame | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying `merge_fn` to the union of their rows and `changes_df`.

        `loads` is recorded in the same commit, so that callers can later check what has been merged.
        Existing rows in the partitions listed in `discard` are dropped from the new version.
        `like` is a cheaper DataFrame for finding affected partitions; it must cover every partition of `changes_df`.
        """
        manifest = self._latest()
        retained = {
            name: folder
            for name, folder in manifest["folders"].items()
            if name not in discard
        }
        affected = (
            self._partitions_of(changes_df if like is None else like)
            if retained
            else []
        )
        if retained and not (affected or loads or discard):
            return
        existing_df = self._scan(
            changes_df.schema,
            [retained.pop(name) for name in affected if name in retained],
        )
        merged_df = merge_fn(existing_df.unionByName(changes_df))
        self._commit(
            merged_df,
            manifest["version"] + 1,
            retained,
            {**manifest["loads"], **(loads or {})},
        )

    def _partition(self) -> Column:
        return lit("all") if self.partition is None else self.partition

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        partitions_df = rows.select(self._partition().alias("part")).distinct()
        return [
            name or _NULL_PARTITION
            for [name] in partitions_df.selectExpr("string(part)").collect()
        ]

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _children(self, folder: str) -> list[str]:
        return filesystem.list_visible_entries(self.spark, f"{self.path}/{folder}")

    def _listing(self, version: int) -> str:
        return f"{self.path}/_versions/{version}.json"

    def _latest(self) -> dict:
        # Version numbers are contiguous, so use exponential search to avoid listing a long history.
        version, step = 0, 1
        while step:
            if filesystem.exists(self.spark, self._listing(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version:
            return {"version": 0, "folders": {}, "loads": {}}
        return json.loads(filesystem.read_text(self.spark, self._listing(version)))

    def _commit(
        self, rows: DataFrame, version: int, kept: dict[str, str], loads: dict[str, str]
    ) -> None:
        folder = filesystem.create_unique_folder(self.spark, self.path, f"v{version}")
        self._written.append(folder)
        rows.withColumn("part", self._partition()).write.mode("append").partitionBy(
            "part"
        ).parquet(folder.path)
        folder_name = posixpath.basename(folder.path)
        partitions = self._children(folder_name)
        folders = {
            **kept,
            **{
                name.removeprefix("part="): f"{folder_name}/{name}"
                for name in partitions
            },
        }
        manifest = {
            "version": version,
            "schema": rows.schema.jsonValue(),
            "folders": folders,
            "loads": loads,
        }
        write_manifest = partial(
            filesystem.write_text, self.spark, text=json.dumps(manifest)
        )
        if not filesystem.publish_atomically(
            self.spark, self._listing(version), write_manifest
        ):
            raise RuntimeError(f"another job changed {self.path} at the same time")
        logger.info(
            "wrote version %d of %s: %d of %d partitions",
            version,
            self.path,
            len(partitions),
            len(folders),
        )
