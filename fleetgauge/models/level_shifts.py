"""Change-point detection: segment time series at persistent level shifts.

A series is modelled as a linear trend, daily seasonality and a number of steps. Forward selection repeatedly adds
the step that most reduces the residual, while it is significant. Transient steps, such as those from a brief fault,
improve the fit but do not split the series; neither does variation explained by the trend or seasonality.

The model is fitted to the means of short time slots, in overlapping chunks of bounded size, so its cost is linear
in the series length and long series are distributed across tasks. Each change point is then refined to the exact
reading at which the new level begins.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    explode,
    expr,
    flatten,
    zeroifnull,
)

from fleetgauge.functions.clock import DAY, HOUR, MINUTE
from fleetgauge.operators.series import SERIES_KEYS
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.ordered import OrderedGroups, row_number
from fleetgauge.scaling.scratch import Workspace, materialize
from fleetgauge.scaling.sizes import bounded_tasks

_MIN_SLOTS = 5
# For short series, slot width and minimum duration shrink so that the time span fits this many slots and levels.
_SLOTS_PER_SPAN = 128
_LEVELS_PER_SPAN = 8
# Number of slots that one fit reports shifts for. It also reads half a chunk of context on either side.
_SLOTS_PER_CHUNK = 256
# Number of slots per UDF input row, excluding overlap. Must be a multiple of the chunk size.
_PIECE = 16 * _SLOTS_PER_CHUNK
# Thresholds, in standard errors, for adding a step to the model and for reporting a shift.
_MIN_T_STAT_TO_FIT = 4
_MIN_T_STAT_TO_REPORT = 7
# Minimum effect size, in standard deviations of the readings, so that dense series do not report negligible shifts.
_MIN_SHIFT = 4


def _build_design_matrix(at: np.ndarray) -> np.ndarray:
    days = (at - at[0]) / DAY
    seasonal_terms = [np.sin(2 * np.pi * days), np.cos(2 * np.pi * days)]
    return np.column_stack([np.ones(len(at)), days, *seasonal_terms])


def _select_significant_steps(
    base_design: np.ndarray, values: np.ndarray, noise: float
) -> list[int]:
    """Choose step positions by forward selection, using cumulative sums to score all positions at once.

    Selection also stops at one model term per two values, since the residuals then no longer estimate the noise.
    """
    basis, _ = np.linalg.qr(base_design)
    residual = values - basis @ (basis.T @ values)
    squared_norms = np.arange(1, len(values) + 1) - (basis.cumsum(axis=0) ** 2).sum(
        axis=1
    )
    steps = []
    while basis.shape[1] < len(values) / 2:
        gains = residual.cumsum() ** 2 / np.where(
            squared_norms > 1e-6, squared_norms, np.inf
        )
        if gains.max() <= (_MIN_T_STAT_TO_FIT * noise) ** 2:
            break
        steps.append(int(gains.argmax()) + 1)
        direction = (np.arange(len(values)) < steps[-1]) - basis @ basis[
            : steps[-1]
        ].sum(axis=0)
        direction /= np.linalg.norm(direction)
        basis = np.column_stack([basis, direction])
        residual = residual - direction * (direction @ residual)
        squared_norms = squared_norms - direction.cumsum() ** 2
    return sorted(steps)


def find_persistent_shifts(
    at: np.ndarray,
    values: np.ndarray,
    min_duration: int,
    search_range: slice = slice(None),
) -> list[tuple[int, float]]:
    """Return (index, size) for each shift in `search_range` whose levels both last `min_duration` microseconds."""
    shifts, overlap = [], _SLOTS_PER_CHUNK // 2
    for start in range(len(values))[search_range][::_SLOTS_PER_CHUNK]:
        end = min(start + _SLOTS_PER_CHUNK, len(values))
        low = min(
            max(start - overlap, 0), np.searchsorted(at, at[start] - 2 * min_duration)
        )
        high = max(end + overlap, np.searchsorted(at, at[end - 1] + 2 * min_duration))
        chunk_shifts = _shifts_within(at[low:high], values[low:high], min_duration)
        shifts += [
            (int(low + index), size)
            for index, size in chunk_shifts
            if start <= low + index < end
        ]
    return shifts


def _shifts_within(
    at: np.ndarray, values: np.ndarray, min_duration: int
) -> list[tuple[int, float]]:
    scale = np.ptp(values)
    if (
        len(values) < 2 * _MIN_SLOTS
        or at[-1] - at[0] < 2 * min_duration
        or not 0 < scale < np.inf
    ):
        return []
    scaled = (values - values.min()) / scale
    diffs = np.diff(scaled)
    deviations = np.sort(np.abs(diffs - np.median(diffs)))
    noise = max(deviations[: len(deviations) * 9 // 10].mean(), 1e-3)
    padded = np.pad(scaled, 1, mode="reflect")
    despiked = scaled.clip(
        np.minimum(padded[:-2], padded[2:]), np.maximum(padded[:-2], padded[2:])
    )

    base_design = _build_design_matrix(at)
    steps = _select_significant_steps(base_design, despiked, noise)
    if not steps:
        return []
    boundaries = [0, *steps, len(scaled)]
    segment_indicators = np.repeat(np.eye(len(steps) + 1), np.diff(boundaries), axis=0)
    design = np.column_stack([segment_indicators, base_design[:, 1:]])
    weights = np.linalg.pinv(design)
    residual_sd = max(noise, (despiked - design @ (weights @ despiked)).std())

    persistent_segments = [
        index
        for index, (start, end) in enumerate(pairwise(boundaries))
        if end - start >= _MIN_SLOTS and at[end - 1] - at[start] >= min_duration
    ]
    shifts = []
    for earlier, later in pairwise(persistent_segments):
        contrast = weights[later] - weights[earlier]
        size = contrast @ despiked
        if abs(size) >= residual_sd * max(
            _MIN_SHIFT, _MIN_T_STAT_TO_REPORT * np.linalg.norm(contrast)
        ):
            shifts.append((boundaries[later], size * scale))
    return shifts


def _slot_means(readings: DataFrame, slot_width: int) -> DataFrame:
    width = expr(
        f"least({slot_width}, (max(at) - min(at)) DIV {_SLOTS_PER_SPAN} + 1) AS width"
    )
    return (
        lookup(readings, readings.groupBy(*SERIES_KEYS).agg(width), SERIES_KEYS)
        .groupBy(*SERIES_KEYS, expr("at - pmod(at, width)"))
        .agg(expr("min(at) AS at"), expr("avg(value) AS value"))
        .select(*SERIES_KEYS, "at", "value")
    )


def _split_into_chunks(
    means: DataFrame, min_duration: int, slot_width: int
) -> DataFrame:
    """Split each series into overlapping `slots` arrays, whose first `n_before` entries are leading context.

    `lasting` is the minimum duration for a level of that series to count as persistent.
    """
    overlap = max(_SLOTS_PER_CHUNK // 2, 2 * min_duration // slot_width + 2)
    chunk_ids = f"sequence(greatest(place - 1 - {overlap}, 0) DIV {_PIECE}, (place - 1 + {overlap}) DIV {_PIECE})"
    chunks = (
        OrderedGroups(means, SERIES_KEYS, ["at"])
        .scan(means, place=row_number())
        .withColumn("piece", explode(expr(chunk_ids)))
        .groupBy(*SERIES_KEYS, "piece")
        .agg(
            expr("sort_array(collect_list(struct(at, value))) AS slots"),
            expr(f"count_if(place <= piece * {_PIECE}) AS n_before"),
        )
    )
    duration_threshold = expr(
        f"least({min_duration}, (max(at) - min(at)) DIV {_LEVELS_PER_SPAN}) AS lasting"
    )
    return lookup(
        chunks, means.groupBy(*SERIES_KEYS).agg(duration_threshold), SERIES_KEYS
    )


def _bracket_shifts(
    at: np.ndarray, values: np.ndarray, n_before: int, lasting: int
) -> list[tuple[int, int, float, float]]:
    def estimate_midpoint(index: int) -> float:
        return (
            np.median(values[index - 4 : index - 1]) / 2
            + np.median(values[index + 1 : index + 4]) / 2
        )

    shifts = find_persistent_shifts(
        at, values, lasting, slice(n_before, n_before + _PIECE)
    )
    return [
        (at[index - 1], at[index + 1], estimate_midpoint(index), size)
        for index, size in shifts
    ]


def _detect_coarse_shifts(chunks: DataFrame) -> DataFrame:
    """Detect each `shift` at slot resolution, with time bounds `low` and `high` and the level midpoint `midway`."""

    @arrow_udf(
        "array<struct<low: bigint, high: bigint, midway: double, shift: double>>"
    )
    def find_shifts(
        series: pa.Array, n_before: pa.Array, lasting: pa.Array
    ) -> pa.Array:
        slots = pc.list_flatten(series)
        end_offsets = pc.list_value_length(series).to_numpy().cumsum()
        times, values = (
            np.split(slots.field(name).to_numpy(), end_offsets)[:-1]
            for name in ("at", "value")
        )
        fields = {
            "low": pa.int64(),
            "high": pa.int64(),
            "midway": pa.float64(),
            "shift": pa.float64(),
        }
        brackets = map(
            _bracket_shifts, times, values, n_before.to_pylist(), lasting.to_pylist()
        )
        return pa.array(list(brackets), pa.list_(pa.struct(fields)))

    chunk_shifts = chunks.select(
        *SERIES_KEYS, find_shifts("slots", "n_before", "lasting").alias("shifts")
    )
    return chunk_shifts.groupBy(*SERIES_KEYS).agg(
        flatten(collect_list("shifts")).alias("shifts")
    )


def _refine_change_points(readings: DataFrame, coarse_shifts: DataFrame) -> DataFrame:
    """Return `splits` per series: the reading within each shift's bounds that best separates the two levels."""
    candidates = lookup(
        readings, coarse_shifts.filter("size(shifts) > 0"), SERIES_KEYS
    ).selectExpr(
        *readings.columns,
        "inline(filter(shifts, bracket -> at BETWEEN bracket.low AND bracket.high))",
    )
    new_level_score = expr("greatest(least((value - midway) / shift, 0.5), -0.5)")
    preceding_window = (
        Window.partitionBy(*SERIES_KEYS, "low")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.withColumn(
            "misplaced", zeroifnull(F.sum(new_level_score).over(preceding_window))
        )
        .groupBy(*SERIES_KEYS, "low", "shift")
        .agg(expr("min(struct(misplaced, at)).at AS at"))
        .groupBy(*SERIES_KEYS, "at")
        .agg(expr("max_by(shift, low) AS shift"))
        .groupBy(*SERIES_KEYS)
        .agg(expr("sort_array(collect_list(struct(at, shift))) AS splits"))
    )


def segment_by_level(
    readings: DataFrame, min_duration: int = 6 * HOUR, slot_width: int = 15 * MINUTE
) -> DataFrame:
    """Split each series at its level shifts into consecutive segments, numbered from 1, that cover all readings.

    Each segment has `start_ts`, `end_ts`, `n_readings` and a mean `level`. `shift` is the step at its start, net of
    trend and daily seasonality; null for the first. A level is persistent after `min_duration` microseconds or an
    eighth of the series' span, whichever is shorter. Slots are `slot_width` microseconds, or less in a short series.
    """
    with bounded_tasks(readings), Workspace() as workspace:
        stored = workspace.store(
            readings.selectExpr(*SERIES_KEYS, "unix_micros(ts) AS at", "value")
        )
        chunks = _split_into_chunks(
            workspace.store(_slot_means(stored, slot_width)), min_duration, slot_width
        )
        return materialize(
            _aggregate_segments(
                stored,
                _refine_change_points(
                    stored, workspace.store(_detect_coarse_shifts(chunks))
                ),
            )
        )


def _aggregate_segments(readings: DataFrame, splits: DataFrame) -> DataFrame:
    return (
        lookup(readings, splits, SERIES_KEYS, "left")
        .withColumn(
            "passed",
            expr("zeroifnull(array_size(filter(splits, split -> split.at <= at)))"),
        )
        .groupBy(*SERIES_KEYS, "passed", expr("get(splits, passed - 1).shift AS shift"))
        .agg(
            expr("timestamp_micros(min(at)) AS start_ts"),
            expr("timestamp_micros(max(at)) AS end_ts"),
            expr("count(*) AS n_readings"),
            expr("avg(value) AS level"),
        )
        .selectExpr(
            *SERIES_KEYS,
            "passed + 1 AS segment_no",
            "start_ts",
            "end_ts",
            "n_readings",
            "level",
            "shift",
        )
    )
