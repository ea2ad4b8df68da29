"""Event-time window aggregations."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, unix_seconds, when

from fleetgauge.functions.clock import HOUR, MINUTE, SECOND, floor_time, micros_between
from fleetgauge.operators.delivery import classify_receipts
from fleetgauge.operators.series import extract_finite_values
from fleetgauge.scaling.copies import deduplicate_within_batches
from fleetgauge.sources.tables import AppendTable
from fleetgauge.streaming.job import StatefulJob, StreamJob, cached
from fleetgauge.streaming.revisions import RevisedTable

_PARTITION_SPAN = 6 * HOUR
_GAUGE_WINDOW_SCHEMA = "oid string, window_start timestamp, points bigint, min_value double, max_value double, mean_value double"
_POST_COUNTS_SCHEMA = "endpoint_url string, window_start timestamp, posts bigint, failed_posts bigint, failed_points bigint"
_SEEN_RECEIPT_SCHEMA = "receipt_id bigint, ts timestamp"


def is_on_time(tolerance: int) -> Column:
    """Return whether a sample's `ts` is null or within `tolerance` microseconds of its arrival, in either direction."""
    return isnull("ts") | (F.abs(micros_between("ts", "received_at")) <= tolerance)


def time_partition(ts: Column | str) -> Column:
    """Return a time-based partition key, so that a merge rewrites only a table's recent partitions."""
    return unix_seconds(floor_time(ts, _PARTITION_SPAN))


def _get_latest_window_versions(windows: DataFrame) -> DataFrame:
    """Return the latest version of each window. Windows only grow, so this is the version with the most points."""
    return (
        windows.groupBy("oid", "window_start")
        .agg(expr("max(struct(points, min_value, max_value, mean_value)) AS fullest"))
        .select("oid", "window_start", "fullest.*")
    )


@dataclass(frozen=True)
class GaugeWindows(StatefulJob):
    """Maintains the `windows` table of fleet-wide aggregates per OID, in tumbling windows of `width` microseconds.

    Samples whose timestamp is more than `tolerance` from their arrival time are deduplicated and written to the
    `off_time` table instead. A window is evicted from state once no sample can update it. If samples can be heavily
    duplicated, `thin_floods` drops most duplicates before the shuffle, at the cost of passing the stream through Python.
    """

    source = "samples"
    key = "sample_id"

    width: int = 5 * MINUTE
    tolerance: int = 10 * MINUTE
    thin_floods: bool = False

    def watch(self, source_df: DataFrame) -> DataFrame:
        return extract_finite_values(source_df, "received_at")

    @property
    def delay(self) -> int:
        # Allow for clock skew both ways: one clock may be ahead by the tolerance and another behind.
        return 2 * self.tolerance + self.disorder + SECOND

    def clock(self) -> Column:
        return when(is_on_time(self.tolerance), col("ts"))

    def track(self, input_df: DataFrame) -> DataFrame:
        on_time_df = input_df.filter(is_on_time(self.tolerance)).drop(
            "target", "received_at"
        )
        return (
            (
                deduplicate_within_batches(on_time_df, "sample_id")
                if self.thin_floods
                else on_time_df
            )
            .withWatermark("ts", f"{self.delay} microseconds")
            .dropDuplicates(["sample_id", "ts"])
            .groupBy("oid", F.window("ts", f"{self.width} microseconds"))
            .agg(
                expr("count(*) AS points"),
                expr("min(value) AS min_value"),
                expr("max(value) AS max_value"),
                expr("avg(value) AS mean_value"),
            )
            .selectExpr("oid", "window.start AS window_start", "* EXCEPT (oid, window)")
        )

    def inspect(self, input_df: DataFrame, batch_id: int) -> None:
        self.set_aside("off_time", input_df.filter(~is_on_time(self.tolerance)))

    def store(self, results: DataFrame, batch_id: int) -> None:
        self._windows.add(results, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()

    @cached_property
    def _windows(self) -> RevisedTable:
        return self.revised_table(
            "windows",
            _GAUGE_WINDOW_SCHEMA,
            _get_latest_window_versions,
            time_partition("window_start"),
        )


@dataclass(frozen=True)
class DeliveryErrors(StreamJob):
    """Maintains the `windows` table of post and failure counts per endpoint. The result is the alerting windows.

    A window alerts if it has at least `min_posts` posts and a failure rate above 1 / `one_in`. Receipts are counted
    however late they arrive, so windows never close: the counts and `seen` IDs are stored in tables, not in memory.
    Each batch appends only its own counts.
    """

    source = "receipts"

    width: int = 10 * MINUTE
    slide: int = 5 * MINUTE
    min_posts: int = 5
    one_in: int = 5

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        window = F.window(
            "ts", f"{self.width} microseconds", f"{self.slide} microseconds"
        )
        with cached(classify_receipts(self._seen.unseen(batch_df))) as new_receipts:
            posts = new_receipts.select(
                "endpoint_url",
                window["start"].alias("window_start"),
                expr("1L AS posts"),
                expr("IF(ok, 0L, 1L) AS failed_posts"),
                expr("IF(ok, 0L, n_points) AS failed_points"),
            )
            # Write the counts first, keyed by batch ID, so a retried batch only appends the missing receipt IDs.
            self._windows.add(_sum_window_counts(posts), batch_id)
            self._seen.append(new_receipts)

    def result(self) -> DataFrame:
        return self._windows.read().filter(
            f"posts >= {self.min_posts} AND {self.one_in} * failed_posts > posts"
        )

    @cached_property
    def _seen(self) -> AppendTable:
        return AppendTable(
            self.fleet.spark,
            f"{self.output}/seen",
            _SEEN_RECEIPT_SCHEMA,
            ["receipt_id"],
            hourly=True,
            indexed=True,
        )

    @cached_property
    def _windows(self) -> RevisedTable:
        return self.revised_table(
            "windows",
            _POST_COUNTS_SCHEMA,
            _sum_window_counts,
            time_partition("window_start"),
        )


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name) for name in ("posts", "failed_posts", "failed_points")
    )
    return counts.groupBy("endpoint_url", "window_start").agg(*totals)
