"""Streaming request/reply matching, and the end-to-end pipeline from packets to collectors.

Each device's timeline is divided into periods. Polls that start in a period depend only on messages from shortly
before it to shortly after it. Spark's state store buffers those messages in parcels until the watermark has passed
them all. The batch operators then deduplicate and match the emitted messages. As a result, a batch writes only its
own messages to the state, and a poller that uses a single socket does not cause skew.
"""

import sys
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from fleetgauge.functions.clock import MINUTE, utc_date
from fleetgauge.jobs.conversion import point_table, quarantined_packets
from fleetgauge.jobs.export import outgoing, receipt_table
from fleetgauge.jobs.outbox import Outbox, ThrottleConfig
from fleetgauge.monitoring import write_with_failure_metrics
from fleetgauge.operators import gauges, ledger
from fleetgauge.operators.documents import add_body
from fleetgauge.operators.packets import decode_packets
from fleetgauge.operators.polls import (
    IS_ATTEMPT,
    IS_REPLY,
    POLL_COLUMNS,
    Traffic,
    aggregate_polls,
    group_attempts,
    with_settings,
)
from fleetgauge.scaling.sizes import partitions_for
from fleetgauge.session import setting
from fleetgauge.sources import filesystem
from fleetgauge.sources.schemas import INPUT_SCHEMAS
from fleetgauge.sources.tables import AppendTable, create_empty_df
from fleetgauge.sources.transports import Transport
from fleetgauge.streaming import parcels
from fleetgauge.streaming.batches import BatchFolders
from fleetgauge.streaming.job import StatefulJob, cached
from fleetgauge.streaming.revisions import RevisedTable

_MESSAGE_COLUMNS = (
    "packet_id",
    "ts",
    "target",
    "flow",
    "direction",
    "request_id",
    "oid",
    "reason",
)
_POLL_SCHEMA = (
    "poll_id bigint, target string, request_id bigint, oid string, ts timestamp, attempts int, "
    "outcome string, reply_packet_id bigint"
)
_POINT_SCHEMA = "poll_ts timestamp, oid string, name string, unit string, as_double double, time_unix_nano bigint, document string"
_CAPTURE_DURATION_BOUND = 2**59
_FINAL = "final"
# The JVM does not JIT-compile methods above this size, and whole-stage codegen would fuse poll conversion into one.
_CODEGEN_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit", 8000
# Keep state off-heap and upload only each batch's changes, unless the session overrides these settings.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class PollStream(StatefulJob):
    """Appends each poll to the `polls` table once no late packet can change it."""

    source = "packets"
    key = "packet_id"
    output_mode = "append"
    reply_values: ClassVar[tuple[str, ...]] = ()

    def watch(self, source_df: DataFrame) -> DataFrame:
        return source_df

    def inputs(self, input_df: DataFrame) -> DataFrame:
        return input_df.withWatermark("ts", f"{self.delay} microseconds")

    def track(self, input_df: DataFrame) -> DataFrame:
        messages = decode_packets(input_df).filter(f"({IS_ATTEMPT}) OR {IS_REPLY}")
        max_reply_delay = f"bigint(least((2D * greatest(retries, 0) + 1) * wait, {_CAPTURE_DURATION_BOUND}))"
        period_starts = (
            "sequence(at - ahead - pmod(at - ahead, period), at + 2 * wait, period)"
        )
        window_exprs = (
            "timestamp_micros(start + period + ahead) AS due",
            "start = at - pmod(at, period) AS is_home",
        )
        windowed_df = (
            with_settings(messages, self.fleet.timings)
            .selectExpr(
                "*",
                "unix_micros(ts) AS at",
                "greatest(timeout_us, 0) AS wait",
                f"{max_reply_delay} AS ahead",
            )
            .withColumn("period", expr(f"greatest({MINUTE}, ahead + 2 * wait)"))
            .withColumn("start", explode(expr(period_starts)))
            .selectExpr(*window_exprs, *_MESSAGE_COLUMNS, *self.reply_values)
        )
        # A message's event time here is the end of its window. The query uses its minimum watermark, and this one
        # is never earlier than any `due`, so the watermark from `inputs` determines when a window is emitted.
        return parcels.buffer_until_watermark(windowed_df)

    def state(self) -> DataFrame:
        """Return each message in the state store after the last batch as a `key` struct."""
        return self._messages(self._held_parcels()).selectExpr("struct(*) AS key")

    def _held_parcels(self) -> DataFrame:
        return super().state().select("value.*")

    def _messages(self, packed_df: DataFrame) -> DataFrame:
        return parcels.unpack(packed_df, self._message_schema)

    @cached_property
    def _message_schema(self) -> str:
        decoded_df = decode_packets(
            create_empty_df(self.fleet.spark, INPUT_SCHEMAS[self.source])
        )
        return ", ".join(
            [
                "is_home boolean",
                *map(
                    " ".join,
                    decoded_df.select(*_MESSAGE_COLUMNS, *self.reply_values).dtypes,
                ),
            ]
        )

    def settings(self) -> dict[str, str | int]:
        state_store_conf = {
            name: self.fleet.spark.conf.get(name, None) or default
            for name, default in _ROCKSDB_STATE_CONF.items()
        }
        required_conf = {
            **parcels.RETRY_CHECKSUM_CONF,
            "spark.sql.streaming.multipleWatermarkPolicy": "min",
        }
        return {**super().settings(), **state_store_conf, **required_conf}

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if filesystem.exists(self.fleet.spark, f"{self.output}/_complete"):
            raise RuntimeError(f"the input of {self.output} was declared complete")
        super().process(batch_df, batch_id)

    def storable(self, input_df: DataFrame) -> DataFrame:
        return decode_packets(input_df)

    def store(self, results: DataFrame, batch_id: int | str) -> None:
        spark = results.sparkSession
        with setting(spark, *_CODEGEN_METHOD_LIMIT), cached(
            self._messages(results)
        ) as messages:
            # A stream otherwise uses one shuffle partition per state store, regardless of how many rows a batch emits.
            with partitions_for(spark, messages.count()):
                self.store_polls(messages, batch_id)

    def store_polls(self, messages: DataFrame, batch_id: int | str) -> None:
        """Store the results derived from the emitted `messages`, which may contain duplicates."""
        self._polls.add(self.conclude(messages).select(*POLL_COLUMNS), batch_id)

    def conclude(self, messages: DataFrame) -> DataFrame:
        """Return the polls that start in the periods whose `messages` were emitted."""
        traffic = Traffic.from_messages(messages, prefer="is_home")
        attempts = group_attempts(
            traffic, self.fleet.timings, ["oid", *self.reply_values], ["is_home"]
        )
        return aggregate_polls(attempts.filter("opener.is_home"))

    def finish(self) -> DataFrame:
        """Finalize any open polls and return the result. The job cannot accept more input afterwards."""
        spark = self.fleet.spark
        if filesystem.list_visible_entries(spark, f"{self.checkpoint}/commits"):
            filesystem.publish_atomically(
                spark,
                f"{self.output}/_complete",
                lambda path: filesystem.write_text(spark, path, ""),
            )
            with cached(self._held_parcels()) as buffered_df:
                if buffered_df.count():
                    self.store(buffered_df, _FINAL)
        self.catch_up(wait=True)
        return self.result()

    def result(self) -> DataFrame:
        return self._read_polls(self._polls.path)

    def _read_polls(self, folder: str) -> DataFrame:
        spark = self.fleet.spark
        if not filesystem.exists(spark, folder):
            return create_empty_df(spark, _POLL_SCHEMA)
        return spark.read.schema(_POLL_SCHEMA).parquet(folder).select(*POLL_COLUMNS)

    @cached_property
    def _polls(self) -> BatchFolders:
        def read_rebalanced(folder: str) -> DataFrame:
            return self._read_polls(folder).hint("rebalance")

        return self.batch_folders(
            "polls", read_rebalanced, lambda polls, folder: polls.write.parquet(folder)
        )


@dataclass(frozen=True)
class CollectorStream(PollStream):
    """End-to-end pipeline: matches polls, converts values to named gauges, posts each point and records `receipts`.

    Only the reply that determines a poll's outcome is posted, over HTTP unless another `transport` is given. If
    `name_host` is false, documents omit the resource. The `points` table records every poll and invalid datagram with
    its outcome, and the `ledger` counts them all. Invalid datagrams are counted on arrival, and valid ones once their
    polls are final.
    """

    reply_values = gauges.VALUE_COLUMNS

    transport: Transport | None = None
    in_flight: int = 1
    name_host: bool = True

    def inspect(self, input_df: DataFrame, batch_id: int) -> None:
        quarantined_df = ledger.with_outcome(
            quarantined_packets(input_df, decode_packets(input_df))
        )
        with cached(quarantined_df):
            new_packets = self._points.unseen(quarantined_df)
            # Write the counts first. A retried batch finds fewer new rows, but its counts are already stored by then.
            self._verdict_counts.add(ledger.count_items(new_packets), 2 * batch_id)
            self._record(new_packets)

    def store_polls(self, messages: DataFrame, batch_id: int | str) -> None:
        screened_df = gauges.screen_polls(
            self.conclude(messages),
            self.fleet.unnamed_profiles,
            self.fleet.stored_mapping,
        )
        with cached(
            ledger.with_outcome(gauges.route_screened_rows(screened_df))
        ) as classified_df:
            points = classified_df.filter("kind = 'gauges'")
            receipts = self._outbox.receipts
            ledger_items = ledger.sound_datagrams(
                messages.filter("is_home")
            ).unionByName(ledger.poll_items(classified_df))
            self._verdict_counts.add(
                ledger.count_items(ledger_items),
                sys.maxsize if batch_id == _FINAL else 2 * batch_id + 1,
            )
            self._record(self._points.unseen(classified_df))
            self._outbox.send(
                outgoing(receipts.unseen(points), receipts), is_cached=True
            )
            self._count_posts(points)

    def catch_up(self, wait: bool) -> None:
        self._outbox.flush(wait)

    def result(self) -> DataFrame:
        return self._outbox.receipts.read().withColumnRenamed("document", "body")

    def ledger(self) -> DataFrame:
        """Return the `n_items` counted so far for each UTC minute, stage and outcome."""
        return self._verdict_counts.read().unionByName(self._post_counts.read())

    @cached_property
    def _outbox(self) -> Outbox:
        def render(points: DataFrame) -> DataFrame:
            return add_body(points, self.name_host).withColumn("document", col("body"))

        spark = self.fleet.spark
        receipts = replace(
            receipt_table(spark, self.output, "poll_id", _POINT_SCHEMA, hourly=True),
            dated_by="poll_ts",
        )
        throttle = ThrottleConfig.of(spark, in_flight=self.in_flight)
        return Outbox(
            receipts,
            f"{self.output}/outbox",
            self.transport,
            throttle,
            render,
            self._count_posts,
        )

    @cached_property
    def _points(self) -> AppendTable:
        return point_table(
            self.fleet.spark,
            self.output,
            "poll_id",
            "stage string",
            "outcome string",
            hourly=True,
        )

    @cached_property
    def _verdict_counts(self) -> RevisedTable:
        return self.revised_table(
            "ledger/verdicts",
            ledger.LEDGER,
            partial(ledger.combine, how=F.sum),
            _day_partition(),
        )

    @cached_property
    def _post_counts(self) -> RevisedTable:
        return self.revised_table(
            "ledger/posts",
            ledger.LEDGER,
            partial(ledger.combine, how=F.max),
            _day_partition(),
        )

    def _record(self, outcomes: DataFrame) -> None:
        aligned_df = outcomes.unionByName(
            create_empty_df(self.fleet.spark, self._points.schema),
            allowMissingColumns=True,
        )
        write_with_failure_metrics(
            aligned_df, self._points.append, col("stage"), expr("nullif(outcome, 'ok')")
        )

    def _count_posts(self, points: DataFrame) -> None:
        """Recompute receipt counts for the minutes covered by `points`.

        A minute's posts may be split across a failed batch, its retry and a flush after a pause. The count never
        decreases, so taking the maximum is correct however often it is recomputed.
        """
        counts = ledger.count_items(
            ledger.post_items(self._outbox.receipts.around(points, MINUTE))
        )
        self._post_counts.add(counts, self._post_counts.next_number())


def _day_partition() -> Column:
    return utc_date("minute_start")
