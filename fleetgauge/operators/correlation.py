"""Pairwise Pearson correlation between the time series of each device."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, unix_micros

from fleetgauge.functions.clock import HOUR, floor_time
from fleetgauge.functions.matrices import build_hourly_matrix
from fleetgauge.operators.series import SERIES_KEYS
from fleetgauge.scaling.ordered import OrderedGroups, group_size, row_number

_PAIR_SCHEMA = (
    "target string, oid_a string, oid_b string, n_hours bigint, correlation double"
)
_MAX_VALUES_PER_BATCH = 1_000_000


def _standardise(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Centre each row's values selected by `mask` and scale them to unit norm; return NaN if they are all equal."""
    row_min = values.min(axis=1, where=mask, initial=np.inf, keepdims=True)
    row_max = values.max(axis=1, where=mask, initial=-np.inf, keepdims=True)
    scaled = np.where(mask, (values - row_min) / (row_max - row_min), 0)
    centred = np.where(
        mask,
        scaled - scaled.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True),
        0,
    )
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _find_correlated_pairs(
    series: pa.Table, min_hours: int, min_abs_corr: float
) -> pa.Table:
    """Find strongly correlated pairs of series within a single tile or between two tiles."""
    _, peaks = build_hourly_matrix(series["hours"])
    position = series["place"].to_numpy()
    tile = series["tile"].to_numpy()
    rank = position if tile.min() == tile.max() else tile
    left_idx, right_idx = np.nonzero(rank[:, None] < rank)

    n_hours = np.zeros(len(left_idx), np.int64)
    correlation = np.zeros(len(left_idx))
    batch_size = max(1, _MAX_VALUES_PER_BATCH // peaks.shape[1])
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        a = peaks[left_idx[batch]]
        b = peaks[right_idx[batch]]
        overlap_mask = ~(np.isnan(a) | np.isnan(b))
        n_hours[batch] = overlap_mask.sum(axis=1)
        with np.errstate(all="ignore"):
            correlation[batch] = (
                _standardise(a, overlap_mask) * _standardise(b, overlap_mask)
            ).sum(axis=1)

    is_correlated = (n_hours >= min_hours) & (np.abs(correlation) >= min_abs_corr)
    return pa.table(
        {
            "target": pc.take(series["target"], left_idx[is_correlated]),
            "oid_a": pc.take(series["oid"], left_idx[is_correlated]),
            "oid_b": pc.take(series["oid"], right_idx[is_correlated]),
            "n_hours": n_hours[is_correlated],
            "correlation": correlation[is_correlated].clip(-1, 1),
        }
    )


def find_correlated_series(
    readings: DataFrame,
    min_hours: int = 12,
    min_abs_corr: float = 0.8,
    tile_size: int = 256,
) -> DataFrame:
    """Find pairs of OIDs per target whose hourly maxima are strongly correlated over their overlapping hours.

    Each series is aggregated to one row with a value per hour. A task compares at most two tiles of `tile_size`
    series and emits only the correlated pairs, so even a target with many OIDs is distributed across tasks.
    """
    candidates = (
        readings.groupBy(*SERIES_KEYS, unix_micros(floor_time("ts", HOUR)).alias("at"))
        .agg(F.max("value").alias("value"))
        .groupBy(*SERIES_KEYS)
        .agg(
            expr("collect_list(struct(at, value)) AS hours"),
            expr("min(value) < max(value) AS varies"),
        )
        .filter(f"varies AND size(hours) >= {min_hours}")
    )
    return (
        OrderedGroups(readings.select(*SERIES_KEYS).distinct(), ["target"], ["oid"])
        .scan(candidates, place=row_number(), n_series=group_size())
        .selectExpr("*", f"(place - 1) DIV {tile_size} AS tile")
        .selectExpr(
            "*", f"explode(sequence(0, (n_series - 1) DIV {tile_size})) AS partner"
        )
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .repartition("target", "low", "high")
        .groupBy("target", "low", "high")
        .applyInArrow(
            lambda series: _find_correlated_pairs(series, min_hours, min_abs_corr),
            _PAIR_SCHEMA,
        )
    )
