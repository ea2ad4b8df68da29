"""Ingests capture files into the `packets` table, the input of all downstream capture jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, expr, lit, struct

from fleetgauge.fleet import Fleet
from fleetgauge.monitoring import write_with_failure_metrics
from fleetgauge.operators import frames
from fleetgauge.operators.inventory import DEFAULTS
from fleetgauge.scaling.lookup import Directory
from fleetgauge.scaling.ordered import OrderedGroups, row_number
from fleetgauge.scaling.scratch import Workspace
from fleetgauge.sources import filesystem, pcap
from fleetgauge.sources.listing import read_binary_files, list_files
from fleetgauge.sources.schemas import INPUT_SCHEMAS
from fleetgauge.sources.tables import create_empty_df

# packet_id = file_no * _FRAMES_PER_FILE + frame_no
_FRAMES_PER_FILE = 2**32
_FILE_VERSION_COLUMNS = ("path", "modificationTime", "length")
_TABLE_SCHEMAS = {
    "packets": INPUT_SCHEMAS["packets"],
    "quarantine": "path string, frame_no bigint, ts timestamp, target string, reason string",
    "files": (
        "file_no bigint, path string, modificationTime timestamp, length bigint, beginning bigint, frames bigint, "
        "packets bigint, other_frames bigint, quarantined bigint, reason string"
    ),
}


@dataclass(frozen=True)
class CaptureImporter:
    """Recursively imports the files in `folder` into the `packets`, `quarantine` and `files` tables under `output`.

    `addresses` maps each device's IP `address` to its `target`, and devices listen on `ports`. Files are parsed as
    classic pcap unless `envelopes` has a row for their `name`, relative to `folder`. Such a file contains one raw
    datagram, and the row supplies its `ts`, `target`, `flow` and `direction`. Files of up to `whole_bytes` are read
    into memory, and larger ones are streamed.

    Each load is staged atomically before it is moved into the tables, so an interruption causes no data loss or
    duplicates. Files that were already loaded are skipped. If a file has grown, only its new frames are appended.
    """

    spark: SparkSession
    folder: str
    output: str
    addresses: DataFrame
    ports: Sequence[int] = (DEFAULTS["port"],)
    envelopes: DataFrame | None = None
    keep_unlisted: bool = False
    whole_bytes: int = 32 * 2**20

    def table(self, name: str) -> DataFrame:
        """Read an output table. In `files`, `frames` counts all complete frames; other counts cover only new ones."""
        empty_df = create_empty_df(self.spark, _TABLE_SCHEMAS[name])
        if not filesystem.list_visible_entries(self.spark, f"{self.output}/{name}"):
            return empty_df
        return (
            self.spark.read.schema(empty_df.schema)
            .parquet(f"{self.output}/{name}")
            .select(*empty_df.columns)
        )

    def load(self, incoming_files: DataFrame | None = None) -> None:
        """Import new or changed files. If `incoming_files` is given, consider only those and any empty files."""
        self._reveal()
        candidates = list_files(self.spark, self.folder, recursive=True)
        if incoming_files is not None:
            candidates = incoming_files.select(*_FILE_VERSION_COLUMNS).unionByName(
                candidates.filter("length = 0")
            )
        version = struct(*_FILE_VERSION_COLUMNS).alias("version")
        loaded_files = self.table("files")
        with Workspace() as workspace:
            new_versions = candidates.select(version).join(
                loaded_files.select(version), "version", "left_anti"
            )
            new_files = workspace.store(new_versions.select("version.*"))
            n_files, n_large_files, min_mtime = new_files.selectExpr(
                "count(*)",
                f"count_if(length > {self.whole_bytes})",
                "unix_micros(min(modificationTime))",
            ).first()
            if n_files:
                first_file_no = (loaded_files.agg(F.max("file_no")).first()[0] or 0) + 1
                files = Directory.store(
                    self._numbered(new_files, first_file_no), "path"
                )
                classified = workspace.store(
                    self._judge(
                        self._with_content(files, n_large_files, min_mtime or 0)
                    )
                )
                staging_path = f"{self._staging}/load={first_file_no}"
                filesystem.publish_atomically(
                    self.spark,
                    staging_path,
                    lambda tmp_path: self._write(
                        files.table, classified, tmp_path, workspace
                    ),
                )
        self._reveal()

    @property
    def _staging(self) -> str:
        return f"{self.output}/_loads"

    @cached_property
    def _book(self) -> Directory:
        return frames.build_address_lookup(self.addresses)

    def _reveal(self) -> None:
        """Move any partitions of the latest load that are still staged into their tables."""
        for load_dir in sorted(
            filesystem.list_visible_entries(self.spark, self._staging),
            key=lambda name: (len(name), name),
        )[-1:]:
            for name in _TABLE_SCHEMAS:
                if filesystem.exists(
                    self.spark, staged_path := f"{self._staging}/{load_dir}/{name}"
                ):
                    filesystem.rename(
                        self.spark, staged_path, f"{self.output}/{name}/{load_dir}"
                    )

    def _numbered(self, new_files: DataFrame, first_file_no: int) -> DataFrame:
        """Assign each file a sequential `file_no` and left join its `envelope`."""
        files = new_files.withColumn("load", lit(first_file_no).cast("bigint"))
        numbered = OrderedGroups(files, ["load"], ["path"]).scan(
            files, place=row_number()
        )
        envelopes = (
            create_empty_df(self.spark, INPUT_SCHEMAS["envelopes"])
            if self.envelopes is None
            else self.envelopes
        )
        path = concat(
            lit(f"{filesystem.qualify_path(self.spark, self.folder)}/"), "name"
        ).alias("path")
        envelopes_by_path = envelopes.groupBy(path).agg(
            expr("max(struct(ts, target, flow, direction)) AS envelope")
        )
        return numbered.selectExpr(
            *_FILE_VERSION_COLUMNS, "load + place - 1 AS file_no"
        ).join(envelopes_by_path, "path", "left")

    def _with_content(
        self, files: Directory, n_large_files: int, min_mtime: int
    ) -> DataFrame:
        """Add `content` to small files modified since `min_mtime`, and repartition to one task per large file."""
        recent_files = read_binary_files(
            self.spark, self.folder, recursive=True
        ).filter(
            f"_metadata.file_modification_time >= timestamp_micros({min_mtime}) AND length <= {self.whole_bytes}"
        )
        small_files = files.attach(recent_files.select("path", "content")).filter(
            "length > 0"
        )
        streamed_files = files.table.join(
            recent_files.select("path"), "path", "left_anti"
        ).filter("length > 0")
        empty_files = files.table.filter("length = 0").withColumn("content", lit(b""))
        return small_files.unionByName(empty_files).unionByName(
            streamed_files.repartition(max(n_large_files, 1)), allowMissingColumns=True
        )

    def _judge(self, files: DataFrame) -> DataFrame:
        """Classify each frame and raw datagram by `kind`. `last_fault` is the error that aborted reading a file."""
        pcap_frames = pcap.split_captures(files.filter("envelope IS NULL")).withColumns(
            {
                "last_fault": col("fault"),
                "beginning": expr("IF(frame_no = 1, xxhash64(ts, frame), NULL)"),
            }
        )
        classified = frames.attribute(
            frames.dissect(pcap_frames), self._book, self.ports, self.keep_unlisted
        )
        if self.envelopes is not None:
            fault_expr = "CASE WHEN envelope.ts IS NULL THEN 'no_time' WHEN content IS NULL THEN 'oversized' END AS fault"
            datagrams = files.filter("envelope IS NOT NULL").selectExpr(
                "file_no",
                "1L AS frame_no",
                "envelope.*",
                "content AS payload",
                "xxhash64(content) AS beginning",
                fault_expr,
            )
            classified_datagrams = datagrams.withColumn(
                "kind", expr("IF(fault IS NULL, 'packets', 'quarantine')")
            )
            classified = classified.unionByName(
                classified_datagrams, allowMissingColumns=True
            )
        return classified.withColumn(
            "payload", expr("IF(kind = 'packets', payload, NULL)")
        )

    def _write(
        self,
        files: DataFrame,
        classified: DataFrame,
        tmp_path: str,
        workspace: Workspace,
    ) -> None:
        file_stats = classified.groupBy("file_no").agg(
            expr("max(beginning) AS beginning"),
            expr("count_if(last_fault IS NULL) AS frames"),
            expr("max(last_fault) AS reason"),
        )
        # A changed first frame means the path was reused for a new capture, e.g. by ring buffer rotation.
        loaded_counts = (
            self.table("files")
            .groupBy("path", "beginning")
            .agg(F.max("frames").alias("loaded"))
        )
        file_metadata = workspace.store(
            files.join(file_stats, "file_no", "left").join(
                loaded_counts, ["path", "beginning"], "left"
            )
        )
        file_lookup = Directory.store(
            file_metadata.select("file_no", "path", "loaded"), "file_no"
        )
        new_frames = file_lookup.attach(classified).filter(
            "loaded IS NULL OR frame_no > loaded"
        )

        def write_table(name: str, df: DataFrame) -> None:
            df.select(
                *create_empty_df(self.spark, _TABLE_SCHEMAS[name]).columns
            ).write.parquet(f"{tmp_path}/{name}")

        write_table(
            "packets",
            new_frames.filter("kind = 'packets'").withColumn("packet_id", _packet_id()),
        )
        quarantined = new_frames.filter("kind = 'quarantine'").withColumnRenamed(
            "fault", "reason"
        )
        write_with_failure_metrics(
            quarantined, lambda df: write_table("quarantine", df), "capture"
        )
        kinds = {
            "packets": "packets",
            "other_frames": "other",
            "quarantined": "quarantine",
        }
        counts = new_frames.groupBy("file_no").agg(
            *(count_if(col("kind") == kinds[name]).alias(name) for name in kinds)
        )
        write_table(
            "files",
            file_metadata.join(counts, "file_no", "left").fillna(0, ["frames", *kinds]),
        )


def _packet_id() -> Column:
    return col("file_no") * _FRAMES_PER_FILE + col("frame_no")


def create_capture_importer(
    fleet: Fleet,
    output: str,
    arrivals: str,
    ports: Sequence[int] | None,
    keep_unlisted: bool,
) -> CaptureImporter:
    """Create an importer for the `arrivals` directory using the fleet's `addresses` and optional `envelopes`."""
    envelopes = fleet.table("envelopes") if fleet.has_table("envelopes") else None
    ports = ports or CaptureImporter.ports
    return CaptureImporter(
        fleet.spark,
        arrivals,
        output,
        fleet.table("addresses"),
        ports,
        envelopes,
        keep_unlisted,
    )


def import_captures(
    fleet: Fleet,
    output: str,
    arrivals: str,
    ports: Sequence[int] | None = None,
    keep_unlisted: bool = False,
) -> DataFrame:
    """Append the datagrams from new pcap and raw datagram files to the `packets` table.

    The fleet's `addresses` table identifies the devices, and `envelopes` has the metadata of the raw files. Truncated
    frames and unreadable files go to `quarantine`, and `files` lists every file with its counts. Community strings
    are not redacted.
    """
    importer = create_capture_importer(fleet, output, arrivals, ports, keep_unlisted)
    importer.load()
    return importer.table("packets")
