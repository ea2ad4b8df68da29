"""Outbox with a per-collector circuit breaker. Each document gets one delivery attempt, however long an outage lasts.

A document either has been attempted and has a receipt, or is pending in the `outbox` directory. Documents are queued
there after several consecutive timeouts from their collector, since each further post would take a full timeout and
be lost. After a backoff delay, one pending document is sent as a probe. Any response ends the backoff and releases
the backlog. Otherwise the delay doubles. A new run picks up the existing backlog and starts with a probe.
"""

import logging
import random
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, fields
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    isnull,
    lit,
    lower,
    when,
)

from fleetgauge.monitoring import write_with_failure_metrics
from fleetgauge.operators.delivery import add_status, failure_reason
from fleetgauge.operators.posting import Waves, lane, post_documents
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.scratch import Workspace
from fleetgauge.sources import filesystem
from fleetgauge.sources.documents import endpoint_folder
from fleetgauge.sources.tables import TASK_COMMIT_CONF, AppendTable
from fleetgauge.sources.transports import HttpTransport, Transport

logger = logging.getLogger(__name__)

# Maps `ThrottleConfig` fields to their Spark config keys.
THROTTLE_CONFIG_KEYS = {
    "tasks_per_collector": "spark.fleetgauge.post.tasksPerCollector",
    "unit_size": "spark.fleetgauge.post.unitSize",
    "turn_s": "spark.fleetgauge.post.turnSeconds",
    "max_timeouts": "spark.fleetgauge.post.maxTimeouts",
    "pause_s": "spark.fleetgauge.post.pauseSeconds",
    "max_pause_s": "spark.fleetgauge.post.maxPauseSeconds",
    "patience_s": "spark.fleetgauge.post.patienceSeconds",
}


@dataclass(frozen=True)
class ThrottleConfig:
    """Throttling and backoff settings. A collector gets at most `tasks_per_collector * in_flight` concurrent requests.

    A task posts about `unit_size` documents. After `turn_s` seconds it defers the rest to a later wave, so that a slow
    collector does not block the others. `max_timeouts` consecutive timeouts trigger a backoff of `pause_s` seconds,
    which grows up to `max_pause_s`. An otherwise idle job waits `patience_s` seconds for a collector to recover.
    """

    in_flight: int = 1
    tasks_per_collector: int = 16
    unit_size: int = 20_000
    turn_s: float = 300.0
    max_timeouts: int = 3
    pause_s: float = 2.0
    max_pause_s: float = 60.0
    patience_s: float = 30.0

    def __post_init__(self) -> None:
        if (
            min(
                self.in_flight,
                self.tasks_per_collector,
                self.unit_size,
                self.max_timeouts,
            )
            < 1
        ):
            raise ValueError(f"the counts of {self} must be positive")

    @classmethod
    def of(cls, spark: SparkSession, **overrides: float | None) -> Self:
        """Build a config from `overrides`, falling back to the Spark session config and then to the defaults."""
        field_types = {field.name: field.type for field in fields(cls)}
        settings = {
            name: spark.conf.get(conf_key, None)
            for name, conf_key in THROTTLE_CONFIG_KEYS.items()
        }
        settings |= {
            name: value for name, value in overrides.items() if value is not None
        }
        return cls(
            **{
                name: field_types[name](value)
                for name, value in settings.items()
                if value is not None
            }
        )


class _Backoff(NamedTuple):
    ends_at: float
    length: float


def _collector_key() -> Column:
    return endpoint_folder(concat_ws(":", lower("endpoint.host"), "endpoint.port"))


def _matches_collectors(collectors: Iterable[str]) -> Column:
    return _collector_key().isin(list(collectors)) if collectors else lit(False)


def _count_by_lane(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy(lane()).count().collect())


class Outbox:
    """Posts rows to their `endpoint` over `transport` (HTTP by default) and appends the results to `receipts`.

    Rows are staged, partitioned and queued unrendered. Only the posting task calls `render` to add their `body`.
    `on_release` is called with queued rows after some of them get a receipt. It may see the same rows more than once.
    """

    def __init__(
        self,
        receipts: AppendTable,
        path: str,
        transport: Transport | None,
        throttle: ThrottleConfig,
        render: Callable[[DataFrame], DataFrame] = lambda documents: documents,
        on_release: Callable[[DataFrame], None] = lambda df: None,
    ):
        self.receipts = receipts
        self.path = path
        self.pace = throttle
        self._spark = receipts.spark
        self._transport = transport or HttpTransport()
        self._render = render
        self._on_release = on_release
        self._has_sent = False
        partition_dirs = filesystem.list_visible_entries(self._spark, path)
        self._pauses = {
            name.removeprefix("collector="): _Backoff(time.monotonic(), 0)
            for name in partition_dirs
        }

    def send(self, df: DataFrame, is_cached: bool = False) -> None:
        """Post or queue the rows of `df`, which must be distinct and have no receipt, then send any probes due.

        The rows are materialized before counting, unless their source `is_cached` and can safely be read twice.
        """
        with Workspace() as workspace:
            if (unsent := self._post_all(df, workspace, is_cached)) is not None:
                self._hold(unsent)
        self._has_sent = True
        self.flush(wait=False)

    def flush(self, wait: bool = True) -> None:
        """Probe collectors whose backoff has elapsed. With `wait`, repeat until none recovers within `patience_s`."""
        max_wait_s = self.pace.patience_s if wait else 0
        deadline = time.monotonic() + max_wait_s
        while (
            self._pauses
            and (next_probe_at := min(self._pauses.values()).ends_at) <= deadline
        ):
            time.sleep(max(next_probe_at - time.monotonic(), 0))
            if self._try(
                [
                    name
                    for name, backoff in self._pauses.items()
                    if backoff.ends_at <= time.monotonic()
                ]
            ):
                deadline = time.monotonic() + max_wait_s
        if wait and self._pauses:
            logger.warning(
                "documents for %d collectors wait in %s for the next run",
                len(self._pauses),
                self.path,
            )

    def waiting(self) -> DataFrame:
        """Return the keys and `collector` of the queued documents that have not been attempted yet."""
        keys = list(self.receipts.keys)
        if (backlog := self._held(self._pauses)) is None:
            return (
                self.receipts.read().select(*keys, lit("").alias("collector")).limit(0)
            )
        return (
            self.receipts.unseen(backlog)
            .select(*keys, _collector_key().alias("collector"))
            .distinct()
        )

    def _hold(self, df: DataFrame) -> None:
        keys = self.receipts.keys
        # Only a run's first batch can be a replay of an earlier batch or job, and so already be queued.
        if not self._has_sent and (backlog := self._held(self._pauses)) is not None:
            df = lookup(df, backlog.select(*keys), keys, "left_anti")
        by_collector = df.withColumn("collector", _collector_key()).hint(
            "rebalance", "collector"
        )
        by_collector.write.mode("append").options(**TASK_COMMIT_CONF).partitionBy(
            "collector"
        ).parquet(self.path)

    def _held(
        self, collectors: Iterable[str], sample_one_file: bool = False
    ) -> DataFrame | None:
        """Read the backlog of `collectors`, if any. It may contain duplicates or rows that already have a receipt."""
        paths = []
        for partition_dir in (f"{self.path}/collector={name}" for name in collectors):
            if files := filesystem.list_visible_entries(self._spark, partition_dir):
                paths.append(
                    f"{partition_dir}/{random.choice(files)}"
                    if sample_one_file
                    else partition_dir
                )
        return self._spark.read.parquet(*paths) if paths else None

    def _one_each(
        self, collectors: Iterable[str], workspace: Workspace
    ) -> DataFrame | None:
        """Select one row without a receipt as a probe for each of the `collectors` that has one.

        Reading a single file is almost always enough, so probe cost does not grow with the backlog during an outage.
        """
        remaining, probes = set(collectors), None
        for sample_one_file in (True, False):
            if (backlog := self._held(remaining, sample_one_file)) is not None:
                unsent = self.receipts.unseen(backlog).withColumn(
                    "collector", _collector_key()
                )
                selected = workspace.store(unsent.dropDuplicates(["collector"]))
                remaining -= {name for [name] in selected.select("collector").collect()}
                probes = selected if probes is None else probes.unionByName(selected)
        return None if probes is None else probes.drop("collector")

    def _try(self, collectors: list[str]) -> bool:
        """Probe `collectors`, release the backlog of those that respond, and return whether any recovered."""
        unresponsive = set()
        with Workspace() as workspace:
            if (selected := self._one_each(collectors, workspace)) is not None:
                probes, lane_counts = self._stage(selected, workspace)
                waves = Waves.plan(lane_counts, 1, self.pace.tasks_per_collector)
                for wave in range(len(waves)):
                    wave_df = waves.deal(waves.assign(probes, self.receipts.keys), wave)
                    unresponsive |= self._post_wave(wave_df, isnull("status_line"))[1]
                self._on_release(probes)
        self._pause(unresponsive)
        if recovered := set(collectors) - unresponsive:
            self._release(recovered)
        return bool(recovered)

    def _release(self, collectors: set[str]) -> None:
        for name in collectors:
            logger.info("posting to %s again", name)
            del self._pauses[name]
        if (backlog := self._held(collectors)) is not None:
            with Workspace() as workspace:
                self._post_all(
                    self.receipts.unseen(backlog).dropDuplicates(
                        list(self.receipts.keys)
                    ),
                    workspace,
                )
            self._on_release(backlog)
        for name in collectors - set(self._pauses):
            if filesystem.exists(
                self._spark, partition_dir := f"{self.path}/collector={name}"
            ):
                filesystem.rename(
                    self._spark,
                    partition_dir,
                    f"{self.path}/_posted/{name}-{uuid.uuid4().hex}",
                )

    def _pause(self, collectors: Iterable[str]) -> None:
        for name in collectors:
            prev_delay_s = self._pauses[name].length if name in self._pauses else 0
            delay_s = max(
                self.pace.pause_s, min(2 * prev_delay_s, self.pace.max_pause_s)
            )
            self._pauses[name] = _Backoff(time.monotonic() + delay_s, delay_s)
            logger.warning(
                "%s does not answer; its documents wait, and the next trial is in %g s",
                name,
                delay_s,
            )

    def _stage(
        self, df: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, dict[int, int]]:
        """Materialize `df` and return it with its row count per lane."""
        staged = workspace.store(df)
        return staged, _count_by_lane(staged)

    def _post_all(
        self, df: DataFrame, workspace: Workspace, is_cached: bool = False
    ) -> DataFrame | None:
        """Post the rows of `df`, and return any that were deferred because their collector is or becomes paused."""
        deferred = None
        while True:
            if self._pauses:
                df = workspace.store(df)
                unsent = df.filter(_matches_collectors(self._pauses))
                df = df.filter(~_matches_collectors(self._pauses))
                deferred = unsent if deferred is None else deferred.unionByName(unsent)
            df, lane_counts = (
                (df, _count_by_lane(df)) if is_cached else self._stage(df, workspace)
            )
            if self._post_in_waves(df, lane_counts) == sum(lane_counts.values()):
                return deferred
            df, is_cached = self.receipts.unseen(df), False

    def _post_in_waves(self, df: DataFrame, lane_counts: dict[int, int]) -> int:
        """Dispatch each row of the materialized `df` to a task once, and return the number of rows attempted."""
        waves = Waves.plan(
            lane_counts, self.pace.unit_size, self.pace.tasks_per_collector
        )
        n_attempted = 0
        with Workspace() as workspace:
            assigned = waves.assign(df, self.receipts.keys)
            if len(waves) > 1:
                assigned = workspace.store(
                    assigned.hint("rebalance", "wave"), partition_by=["wave"]
                )
            for wave in range(len(waves)):
                wave_df = waves.deal(
                    assigned.filter(~_matches_collectors(self._pauses)), wave
                )
                n_posts, unresponsive = self._post_wave(wave_df, col("gave_up"))
                n_attempted += n_posts
                self._pause(unresponsive)
        return n_attempted

    def _post_wave(
        self, wave_df: DataFrame, is_unresponsive: Column
    ) -> tuple[int, set[str]]:
        """Post a wave and write its receipts in one job. Return the receipt count and the unresponsive collectors."""
        throttle, observation = self.pace, Observation()
        documents, receipt_columns = self._render(wave_df), self.receipts.columns
        documents = documents.select(
            *(
                name
                for name in documents.columns
                if name in {*receipt_columns, "endpoint", "body"}
            )
        )
        responses = post_documents(
            documents,
            self._transport,
            throttle.in_flight,
            throttle.max_timeouts,
            throttle.turn_s,
        )
        unresponsive = collect_set(when(is_unresponsive, _collector_key())).alias(
            "silent"
        )
        receipts = add_status(
            responses.observe(observation, count("*").alias("posts"), unresponsive)
        ).select("*", "endpoint.*")
        write_with_failure_metrics(
            receipts, self.receipts.append, "export", failure_reason()
        )
        return observation.get["posts"], set(observation.get["silent"])
