"""Streaming jobs for the main gauge pipeline and the latest-value table."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from fleetgauge.jobs.conversion import accepted, judge_new_replies, point_table
from fleetgauge.jobs.export import outgoing, receipt_table
from fleetgauge.jobs.outbox import Outbox, ThrottleConfig
from fleetgauge.monitoring import write_with_failure_metrics
from fleetgauge.operators import gauges
from fleetgauge.operators.documents import add_body, encode_points
from fleetgauge.sources.documents import as_lines, read_documents, write_lines
from fleetgauge.sources.tables import AppendTable
from fleetgauge.sources.transports import Transport
from fleetgauge.streaming.batches import BatchFolders
from fleetgauge.streaming.job import StreamJob, cached
from fleetgauge.streaming.revisions import RevisedTable

_LATEST_POINT_SCHEMA = "target string, oid string, sample_id bigint, name string, unit string, value double, ts timestamp"


@dataclass(frozen=True)
class GaugeStream(StreamJob):
    """Converts incoming reply datagrams to the `points` table and JSON Lines `documents`.

    If `transport` is set, also posts each document, with up to `in_flight` concurrent requests per task, and records
    `receipts`. Packets are deduplicated against the table itself, however late they arrive, so the job needs no
    in-memory state. A file index limits that lookup to the few files that could contain a duplicate. If `name_host`
    is false, documents omit the resource.
    """

    source = "packets"

    transport: Transport | None = None
    in_flight: int = 1
    name_host: bool = True

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            judge_new_replies(batch_df, self.fleet, self._points)
        ) as classified_df:
            points = classified_df.filter("kind = 'gauges'")
            self._documents.add(
                as_lines(encode_points(points, name_host=self.name_host)), batch_id
            )
            if self.transport:
                receipts = self._outbox.receipts
                self._outbox.send(outgoing(receipts.unseen(points), receipts))
            # Write the table last: a retried batch treats a packet as new until it is stored there.
            write_with_failure_metrics(classified_df, self._points.append, "reply")

    def catch_up(self, wait: bool) -> None:
        if self.transport:
            self._outbox.flush(wait)

    def result(self) -> DataFrame:
        return accepted(self._points)

    @cached_property
    def _points(self) -> AppendTable:
        return point_table(self.fleet.spark, self.output, "packet_id", hourly=True)

    @cached_property
    def _outbox(self) -> Outbox:
        receipts = receipt_table(
            self.fleet.spark, self.output, "packet_id", hourly=True
        )
        throttle = ThrottleConfig.of(self.fleet.spark, in_flight=self.in_flight)
        render = partial(add_body, name_host=self.name_host)
        return Outbox(
            receipts, f"{self.output}/outbox", self.transport, throttle, render
        )

    @cached_property
    def _documents(self) -> BatchFolders:
        def read_rebalanced(folder: str) -> DataFrame:
            return read_documents(self.fleet.spark, folder).hint(
                "rebalance", "endpoint"
            )

        return self.batch_folders("documents", read_rebalanced, write_lines)


def newest_points(points: DataFrame) -> DataFrame:
    """Return the latest point of each series by `ts`, breaking ties by highest `sample_id`."""
    return (
        points.groupBy("target", "oid")
        .agg(expr("max(struct(ts, sample_id, name, unit, value)) AS newest"))
        .select(
            "target",
            "oid",
            "newest.sample_id",
            "newest.name",
            "newest.unit",
            "newest.value",
            "newest.ts",
        )
    )


@dataclass(frozen=True)
class LatestGauges(StreamJob):
    """Maintains the `latest` table with the latest point of each series. Late data never overwrites newer data.

    Each batch appends only its own latest points. Targets are hashed into `buckets` for compaction, and the bucket
    count must not change for the lifetime of the table.
    """

    source = "samples"

    buckets: int = 8

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._latest.add(
            newest_points(
                gauges.to_gauges(gauges.fill_missing_ts(batch_df), self.fleet.profiles)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._latest.read()

    @cached_property
    def _latest(self) -> RevisedTable:
        return self.revised_table(
            "latest",
            _LATEST_POINT_SCHEMA,
            newest_points,
            pmod(xxhash64("target"), lit(self.buckets)),
        )
