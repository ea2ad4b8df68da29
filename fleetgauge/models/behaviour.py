"""Unsupervised multivariate anomaly scoring of device hours.

The model is a robust location and covariance estimate of each device's hourly means, fitted to its inlier hours
following Rousseeuw and Van Driessen's minimum covariance determinant (1999). An hour scores high when a single
value is extreme, or when normally correlated values diverge.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetgauge.functions.matrices import build_hourly_matrix, row_medians
from fleetgauge.models.hourly import hourly_means
from fleetgauge.operators.series import SERIES_KEYS
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.ordered import OrderedGroups, group_size, row_number
from fleetgauge.scaling.scratch import materialize

_MIN_HOURS = 8
_INLIER_FRACTION = 0.75
_REFITS = 2
_PRIOR_HOURS = 4
_MAD_TO_SD = 1.4826
_PARTIAL_SCORE_SCHEMA = "target string, at bigint, n_oids bigint, distance double, top_share double, top_oid string"


def _robust_z_scores(values: np.ndarray) -> np.ndarray:
    """Compute robust z-scores per series, with NaN for missing hours and for series that are too short or constant."""
    diffs = np.diff(values, axis=1, prepend=np.nan)
    # Score cumulative series, such as uptime, on their first differences, since their level is not stationary.
    is_cumulative = (diffs > 0).sum(axis=1) > 0.85 * np.isfinite(diffs).sum(axis=1)
    values = np.where(is_cumulative[:, None], diffs, values)

    n_hours = np.isfinite(values).sum(axis=1, keepdims=True)
    centred = values - row_medians(values)
    # The median absolute deviation is 0 for a mostly constant series, so fall back to the mean absolute deviation.
    mean_deviation = np.nansum(np.abs(centred), axis=1, keepdims=True) / n_hours
    scale = np.maximum(_MAD_TO_SD * row_medians(np.abs(centred)), mean_deviation / 2)
    return np.where(n_hours >= _MIN_HOURS, centred / scale, np.nan)


def _mahalanobis_contributions(
    z: np.ndarray, is_observed: np.ndarray, inliers: np.ndarray
) -> np.ndarray:
    """Compute each observed series' contribution to each hour's squared Mahalanobis distance from the `inliers`.

    A prior of uncorrelated pseudo-observations keeps the covariance well conditioned, and is much stronger when series
    outnumber hours. The Woodbury identity limits each linear system to min(n_hours, n_series) dimensions.
    """
    n_hours, n_series = inliers.shape
    prior_weight = (
        min(n_series, _PRIOR_HOURS) + n_series * (n_series / (n_hours + n_series)) ** 2
    )
    r_factor = np.linalg.qr(inliers, mode="r")
    contributions = np.zeros_like(z)
    masks, mask_ids = np.unique(is_observed, axis=0, return_inverse=True)
    for mask_id, mask in enumerate(masks):
        group_z = z[mask_ids == mask_id]
        masked_r = r_factor * mask
        explained = (
            np.linalg.solve(
                masked_r @ masked_r.T + prior_weight * np.eye(len(masked_r)),
                masked_r @ group_z.T,
            ).T
            @ masked_r
        )
        contributions[mask_ids == mask_id] = (
            group_z * (group_z - explained) * (n_hours + prior_weight) / prior_weight
        )
    return contributions


def _score_device(series: pa.Table) -> pa.Table:
    """Compute each hour's squared Mahalanobis distance over the series observed in that hour."""
    series = series.sort_by("oid")
    times, values = build_hourly_matrix(series["hours"])
    with np.errstate(all="ignore"):
        raw_z = _robust_z_scores(values).T
    is_observed = np.isfinite(raw_z)
    z = np.where(is_observed, raw_z, 0)

    contributions = z * z
    for _ in range(_REFITS):
        distance = contributions.sum(axis=1)
        contributions = _mahalanobis_contributions(
            z, is_observed, z[distance <= np.quantile(distance, _INLIER_FRACTION)]
        )

    return pa.table(
        {
            "target": pa.repeat(series["target"][0], len(times)),
            "at": times,
            "n_oids": is_observed.sum(axis=1),
            "distance": contributions.sum(axis=1),
            "top_share": contributions.max(axis=1),
            "top_oid": series["oid"].take(contributions.argmax(axis=1)),
        }
    )


def _with_season(means: DataFrame, max_hours: int) -> DataFrame:
    """Add `season`, which splits each device's ordered hours into the fewest equal buckets of at most `max_hours`."""
    hours = means.select("target", "hour_start").distinct()
    numbered = OrderedGroups(hours, ["target"], ["hour_start"]).scan(
        hours, place=row_number(), n_hours=group_size()
    )
    season_expr = f"(place - 1) * ceil(n_hours / {max_hours}) DIV n_hours AS season"
    return lookup(
        means,
        numbered.selectExpr("target", "hour_start", season_expr),
        ["target", "hour_start"],
    )


def score_device_hours(
    readings: DataFrame, season_hours: int = 13 * 7 * 24
) -> DataFrame:
    """Return an anomaly score for each `target` and `hour_start` that has readings.

    `score` is the Mahalanobis distance divided by the square root of `n_oids`, the number of scorable series. It is
    about 1 for a normal hour, and 0 if no series could be scored. `top_oid` is the largest contributor.

    One model is fitted over all of a device's series per season of at most `season_hours` hours with readings. This
    lets the baseline drift over time and limits a task's input to one mean per series and hour of a single season.
    """
    series = (
        _with_season(materialize(hourly_means(readings)), season_hours)
        .groupBy(*SERIES_KEYS, "season")
        .agg(
            expr("collect_list(struct(unix_micros(hour_start) AS at, value)) AS hours")
        )
    )
    distances = (
        series.repartition("target", "season")
        .groupBy("target", "season")
        .applyInArrow(_score_device, _PARTIAL_SCORE_SCHEMA)
    )
    return distances.selectExpr(
        "target",
        "timestamp_micros(at) AS hour_start",
        "n_oids",
        "round(sqrt(greatest(distance, 0) / greatest(n_oids, 1)), 6) AS score",
        "IF(top_share > 0, top_oid, NULL) AS top_oid",
    )
