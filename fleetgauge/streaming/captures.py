"""Streaming ingestion of capture files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetgauge.jobs.capture_files import CaptureImporter, create_capture_importer
from fleetgauge.sources.listing import BINARY_FILE_SCHEMA
from fleetgauge.streaming.job import StreamJob


@dataclass(frozen=True)
class CaptureStream(StreamJob):
    """Ingests the pcap files and raw datagram files that land in `arrivals` into the `packets` table.

    Produces the same rows as `import_captures`, and other streams can use the table's folder as their source. Spark
    picks up each file only once, so rename files into place once they are fully written. Every micro-batch reloads
    `addresses` and `envelopes`.
    """

    source = "packets"

    arrivals: str
    ports: Sequence[int] | None = None
    keep_unlisted: bool = False

    def read_source(self, folder: str, max_files: int | None) -> DataFrame:
        reader = self.fleet.spark.readStream.format("binaryFile").schema(
            BINARY_FILE_SCHEMA
        )
        reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader
        return reader.option("recursiveFileLookup", "true").load(folder).drop("content")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._import().load(batch_df)

    def result(self) -> DataFrame:
        return self._import().table("packets")

    def _import(self) -> CaptureImporter:
        return create_capture_importer(
            self.fleet, self.output, self.arrivals, self.ports, self.keep_unlisted
        )
