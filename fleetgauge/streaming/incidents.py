"""Streaming detection of incidents with a start and an end: overheating and silent devices.

An incident is stored as soon as it is detected, and may be updated or retracted as out-of-order samples arrive.
For each target, Spark's state store holds only the events after the watermark and one summary of the earlier ones.
A batch reads and writes state only for the targets it has samples for.
"""

from abc import abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import zip_longest

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, ifnull, lit, timestamp_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetgauge.functions import oids
from fleetgauge.functions.clock import MILLISECOND, MINUTE, SECOND
from fleetgauge.operators.series import extract_finite_values
from fleetgauge.scaling.lookup import lookup
from fleetgauge.streaming.job import StatefulJob
from fleetgauge.streaming.revisions import RevisedTable
from fleetgauge.streaming.windows import is_on_time, time_partition

# Events are column arrays, with time in epoch microseconds first. Incidents map (start, id) to (end, size).
Events = list[np.ndarray]
Incidents = dict[tuple[int, int], tuple[int | None, float]]

_REVISION_SCHEMA = "target string, began bigint, id bigint, ended bigint, size double, withdrawn boolean"


def _update_incident_state(
    key: tuple,
    pdf_iter: Iterator[pd.DataFrame],
    state: GroupState,
    incidents: Callable[[Events], Incidents],
    summarise: Callable[[Events, int], Events],
    end_column: int = 0,
) -> Iterator[pd.DataFrame]:
    """Merge a target's new events into its state and yield the new, updated and retracted incidents."""
    watermark = state.getCurrentWatermarkMs() * MILLISECOND
    chunks = [[pdf[name].to_numpy() for name in pdf.columns[2:]] for pdf in pdf_iter]
    stored_events = (
        list(map(np.array, state.get))
        if state.exists
        else [column[:0] for column in chunks[0]]
    )
    events = _sort_distinct_events(
        _concat_events(
            stored_events,
            *(_select_events(chunk, chunk[end_column] > watermark) for chunk in chunks),
        )
    )
    if not len(events[0]):
        return
    previous = incidents(stored_events) if state.exists else {}
    current = incidents(events)
    retained_events = summarise(events, watermark)
    if len(retained_events[0]):
        state.update(tuple(column.tolist() for column in retained_events))
    else:
        state.remove()
    changes = [
        (*key, *incident_key, *values, False)
        for incident_key, values in current.items()
        if previous.get(incident_key) != values
    ]
    changes += [
        (*key, *incident_key, *values, True)
        for incident_key, values in previous.items()
        if incident_key not in current
    ]
    if changes:
        yield pd.DataFrame(
            changes,
            columns=[field.split()[0] for field in _REVISION_SCHEMA.split(",")],
            dtype=object,
        )


def _select_events(events: Events, indexer: np.ndarray | slice) -> Events:
    return [column[indexer] for column in events]


def _concat_events(*chunks: Events) -> Events:
    return list(map(np.concatenate, zip(*chunks, strict=True)))


def _sort_distinct_events(events: Events) -> Events:
    """Sort and deduplicate `events`."""
    events = _select_events(events, np.lexsort(events[::-1]))
    is_first_occurrence = np.ones(len(events[0]), bool)
    is_first_occurrence[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in events]
    )
    return _select_events(events, is_first_occurrence)


def _get_current_incidents(revisions: DataFrame) -> DataFrame:
    latest_revision = expr(
        "max_by(struct(ended, size, withdrawn, batch), batch) AS latest"
    )
    latest_df = revisions.groupBy("target", "began", "id").agg(latest_revision)
    return latest_df.select("target", "began", "id", "latest.*").where("NOT withdrawn")


@dataclass(frozen=True)
class IncidentJob(StatefulJob):
    """Base class for jobs that maintain the `incidents` table from each target's events."""

    source = "samples"
    key = "sample_id"

    @abstractmethod
    def events(self, input_df: DataFrame) -> DataFrame:
        """Return `target`, a watermarked timestamp and the event fields, in that column order."""

    @abstractmethod
    def rules(self) -> dict[str, object]:
        """Return the `incidents` and `summarise` callbacks for a target's sorted events, plus `end_column` for spans."""

    def track(self, input_df: DataFrame) -> DataFrame:
        events = self.events(input_df)
        rules = self.rules()
        state_schema = ", ".join(
            f"{name} array<{dtype}>" for name, dtype in events.dtypes[2:]
        )
        return events.groupBy("target").applyInPandasWithState(
            lambda key, pdf_iter, state: _update_incident_state(
                key, pdf_iter, state, **rules
            ),
            _REVISION_SCHEMA,
            state_schema,
            self.output_mode,
            GroupStateTimeout.NoTimeout,
        )

    def store(self, results: DataFrame, batch_id: int) -> None:
        self._incidents.add(
            results.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
        )

    @cached_property
    def _incidents(self) -> RevisedTable:
        start_partition = time_partition(timestamp_micros("began"))
        return self.revised_table(
            "incidents",
            f"{_REVISION_SCHEMA}, batch bigint",
            _get_current_incidents,
            start_partition,
        )


def _find_runs_at_or_above_threshold(
    readings: Events, raise_at: float
) -> tuple[Events, np.ndarray]:
    """Return the first reading of each run at or above `raise_at`, its value set to the peak, and the run end times."""
    timestamps, sample_ids, values = readings
    crossings = np.flatnonzero(np.diff(values >= raise_at, prepend=False))
    start_indices = crossings[::2]
    end_indices = crossings[1::2]
    return [
        timestamps[start_indices],
        sample_ids[start_indices],
        np.maximum.reduceat(values, start_indices),
    ], timestamps[end_indices]


def _detect_alerts(readings: Events, raise_at: float) -> Incidents:
    run_starts, end_times = _find_runs_at_or_above_threshold(readings, raise_at)
    runs = zip_longest(*(column.tolist() for column in (*run_starts, end_times)))
    return {(start, sample_id): (end, peak) for start, sample_id, peak, end in runs}


def _prune_alert_state(readings: Events, watermark: int, raise_at: float) -> Events:
    is_final = readings[0] <= watermark
    run_starts, end_times = _find_runs_at_or_above_threshold(
        _select_events(readings, is_final), raise_at
    )
    return _concat_events(
        _select_events(run_starts, slice(len(end_times), None)),
        _select_events(readings, ~is_final),
    )


@dataclass(frozen=True)
class ThresholdAlerts(IncidentJob):
    """Opens an alert when a target's `oid` reaches `raise_at`, and closes it at `clear_at` or below.

    Samples whose timestamp is more than `tolerance` microseconds from their arrival time are ignored.
    """

    oid: str = oids.TEMPERATURE
    raise_at: float = 65
    clear_at: float = 60
    tolerance: int = 10 * MINUTE

    def watch(self, source_df: DataFrame) -> DataFrame:
        readings = extract_finite_values(
            source_df.where((col("oid") == self.oid) & is_on_time(self.tolerance))
        )
        return readings.where(f"value >= {self.raise_at} OR value <= {self.clear_at}")

    @property
    def delay(self) -> int:
        return 2 * self.tolerance + self.disorder + SECOND

    def events(self, input_df: DataFrame) -> DataFrame:
        watermarked_df = input_df.withWatermark("ts", f"{self.delay} microseconds")
        return watermarked_df.selectExpr(
            "target", "ts", "unix_micros(ts) AS at", "sample_id", "value"
        )

    def rules(self) -> dict[str, object]:
        callbacks = {"incidents": _detect_alerts, "summarise": _prune_alert_state}
        return {
            name: partial(callback, raise_at=self.raise_at)
            for name, callback in callbacks.items()
        }

    def result(self) -> DataFrame:
        time_exprs = (
            "timestamp_micros(began) AS opened_ts",
            "timestamp_micros(ended) AS closed_ts",
        )
        return self._incidents.read().selectExpr(
            "id AS sample_id", "target", *time_exprs, "size AS peak"
        )


def _merge_spans(spans: Events) -> Events:
    """Merge consecutive arrival spans whose gap does not exceed the silence timeout."""
    starts, ends, timeouts = spans
    running_max_end = np.maximum.accumulate(ends)
    is_span_start = np.append(True, starts[1:] - running_max_end[:-1] > timeouts[1:])
    return [
        starts[is_span_start],
        *_select_events([running_max_end, timeouts], np.roll(is_span_start, -1)),
    ]


def _pauses(spans: Events) -> Incidents:
    starts, ends, timeouts = (column.tolist() for column in _merge_spans(spans))
    return {
        (gap_start, 0): (gap_end, float(timeout))
        for gap_start, timeout, gap_end in zip_longest(ends, timeouts, starts[1:])
    }


def _prune_spans(spans: Events, watermark: int) -> Events:
    merged = _merge_spans(spans)
    return _select_events(
        merged, slice(max(np.count_nonzero(merged[0] <= watermark) - 1, 0), None)
    )


def _aggregate_slot_bounds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = pa.table(batch).group_by(
            ["target", "patience", "slot"], use_threads=False
        )
        bounds = slots.aggregate([("at", "min"), ("at", "max")])
        yield from bounds.select(
            ["target", "at_min", "at_max", "patience"]
        ).to_batches()


@dataclass(frozen=True)
class SilentDevices(IncidentJob):
    """Reports devices with no samples received for more than `missed_intervals` polling intervals.

    The gap after each device's last arrival is always stored. It is reported once the latest arrival time across
    the fleet, tracked in the `clock` table, is more than the device's silence timeout past the start of the gap.
    """

    event_time = "received_at"

    missed_intervals: int = 3

    def watch(self, source_df: DataFrame) -> DataFrame:
        return source_df.select("sample_id", "target", "received_at")

    def events(self, input_df: DataFrame) -> DataFrame:
        timeouts = self.fleet.timings.selectExpr(
            "target", f"interval_s * {self.missed_intervals * SECOND}L AS patience"
        )
        # A slot is one silence timeout (`patience`) wide, so no gap within it can exceed the timeout.
        # Only its first and last arrival times need to be shuffled.
        return (
            lookup(input_df, timeouts, "target")
            .selectExpr(
                "target",
                "patience",
                "unix_micros(received_at) AS at",
                "at - pmod(at, patience) AS slot",
            )
            .mapInArrow(
                _aggregate_slot_bounds,
                "target string, at_min bigint, at_max bigint, patience bigint",
            )
            .selectExpr(
                "target",
                "timestamp_micros(at_max) AS received_at",
                "at_min",
                "at_max",
                "patience",
            )
            .withWatermark("received_at", f"{self.delay} microseconds")
        )

    def rules(self) -> dict[str, object]:
        return {"incidents": _pauses, "summarise": _prune_spans, "end_column": 1}

    def inspect(self, input_df: DataFrame, batch_id: int) -> None:
        self._clock.add(
            input_df.agg(expr("unix_micros(max(received_at)) AS now")), batch_id
        )

    def result(self) -> DataFrame:
        latest_arrival = lit(self._clock.read().first().now).cast("bigint")
        silences = self._incidents.read().where(
            ifnull("ended", latest_arrival) - col("began") > col("size")
        )
        time_exprs = (
            "timestamp_micros(began) AS silent_from",
            "timestamp_micros(ended) AS resumed_at",
        )
        return silences.selectExpr("target", *time_exprs)

    @cached_property
    def _clock(self) -> RevisedTable:
        return self.revised_table(
            "clock", "now bigint", lambda df: df.agg(F.max("now").alias("now"))
        )
