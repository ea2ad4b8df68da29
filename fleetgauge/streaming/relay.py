"""Mirrors collectors by tailing their logs and forwarding the accepted points to another collector."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetgauge.functions.clock import from_epoch_nanos
from fleetgauge.functions.http import parse_endpoint
from fleetgauge.jobs.export import ANSWER
from fleetgauge.jobs.outbox import Outbox, ThrottleConfig
from fleetgauge.monitoring import write_with_failure_metrics
from fleetgauge.operators import collector_logs
from fleetgauge.operators.documents import add_body
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.scratch import Workspace
from fleetgauge.sources.log_marks import (
    CHECKPOINT_SCHEMA,
    get_unread_from_batch,
    get_unread_from_folder,
)
from fleetgauge.sources.snapshots import SnapshotStore
from fleetgauge.sources.tables import AppendTable
from fleetgauge.sources.transports import Transport
from fleetgauge.streaming.job import StreamJob

_POINT_SCHEMA = (
    "target string, name string, unit string, value double, time_unix_nano bigint"
)
_LOGGED_POINT_SCHEMA = f"log_id string, line_no int, point_no int, {_POINT_SCHEMA}"


@dataclass(frozen=True)
class LogRelay(StreamJob):
    """Posts each distinct gauge point accepted by the source collectors to the `endpoint` URL and records `receipts`.

    Reads incoming `collector_log` rows or, if the fleet has a `log_folder`, tails the text files there. A point stays
    pending until the next access line or header in its log resolves it. Rejected points go to the `refused` table.
    At most `tasks` times `in_flight` requests run concurrently, over HTTP unless another `transport` is given.
    """

    source = "collector_log"

    endpoint: str
    transport: Transport | None = None
    in_flight: int = 1
    tasks: int | None = None

    def __post_init__(self) -> None:
        if self.fleet.spark.sql("SELECT 1").select(self._endpoint()).first()[0] is None:
            raise ValueError(f"cannot post to {self.endpoint!r}")

    def read_source(self, folder: str, max_files: int | None) -> DataFrame:
        if not self.fleet.log_folder:
            return super().read_source(folder, max_files)
        # Spark's file source does not detect appends to a file, so this stream only triggers micro-batches.
        return (
            self.fleet.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        checkpoints = self.marks()
        folder = self.fleet.log_folder
        with Workspace() as workspace:
            unread = (
                get_unread_from_folder(folder, checkpoints, workspace)
                if folder
                else get_unread_from_batch(batch_df, checkpoints, workspace)
            )
            # If a log's last line has changed, it is read again and its new points replace the old ones.
            resume_offsets = unread.lines.groupBy("log_id").agg(
                F.min("line_no").alias("resumed_at")
            )
            carryover_df = lookup(
                self.waiting(), resume_offsets, "log_id", "left"
            ).filter("(line_no >= resumed_at) IS NOT TRUE")
            events = collector_logs.extract_points_and_responses(unread.lines)
            events = workspace.store(
                events.unionByName(
                    carryover_df.drop("resumed_at"), allowMissingColumns=True
                )
            )
            classified_df = workspace.store(collector_logs.validate_points(events))
            if not classified_df.isEmpty():
                rejected_df = self._refused.unseen(
                    classified_df.filter("reason IS NOT NULL")
                ).distinct()
                write_with_failure_metrics(rejected_df, self._refused.append, "log")
                self._forward(classified_df.filter("is_decided AND reason IS NULL"))
            # Commit the checkpoints last: until they advance, a retried batch reads the same lines again.
            pending_df = classified_df.filter("NOT is_decided").select(
                *collector_logs.POINT_COLUMNS
            )
            self._progress.save_tables(marks=unread.marks, waiting=pending_df)

    def catch_up(self, wait: bool) -> None:
        self._outbox.flush(wait)

    def result(self) -> DataFrame:
        return self._outbox.receipts.read().withColumnRenamed("document", "body")

    def marks(self) -> DataFrame:
        """Return the checkpointed read position of each log."""
        return self._progress.table("marks", CHECKPOINT_SCHEMA)

    def waiting(self) -> DataFrame:
        """Return the pending points, for which the collector has not yet logged a response."""
        return self._progress.table("waiting", _LOGGED_POINT_SCHEMA)

    def _endpoint(self) -> Column:
        return parse_endpoint(lit(self.endpoint))

    def _forward(self, accepted_df: DataFrame) -> None:
        points = collector_logs.deduplicate_points(accepted_df).withColumn(
            "ts", from_epoch_nanos("time_unix_nano")
        )
        endpoint_columns = {
            "endpoint_url": lit(self.endpoint),
            "endpoint": self._endpoint(),
        }
        self._outbox.send(
            self._outbox.receipts.unseen(points).withColumns(endpoint_columns)
        )

    @cached_property
    def _progress(self) -> SnapshotStore:
        return SnapshotStore(self.fleet.spark, f"{self.output}/checkpoints/logs")

    @cached_property
    def _refused(self) -> AppendTable:
        path = f"{self.output}/refused"
        keys = ["log_id", "line_no", "point_no"]
        return AppendTable(
            self.fleet.spark,
            path,
            f"{_LOGGED_POINT_SCHEMA}, reason string",
            keys,
            dated_by=None,
            indexed=True,
        )

    @cached_property
    def _outbox(self) -> Outbox:
        def render(points: DataFrame) -> DataFrame:
            return add_body(points.withColumn("as_double", col("value"))).withColumn(
                "document", col("body")
            )

        spark = self.fleet.spark
        keys = ["time_unix_nano", "digest"]
        schema = (
            f"{_POINT_SCHEMA}, digest string, ts timestamp, document string, {ANSWER}"
        )
        receipts = AppendTable(
            spark, f"{self.output}/receipts", schema, keys, hourly=True, indexed=True
        )
        throttle = ThrottleConfig.of(
            spark, in_flight=self.in_flight, tasks_per_collector=self.tasks
        )
        return Outbox(
            receipts, f"{self.output}/outbox", self.transport, throttle, render
        )
