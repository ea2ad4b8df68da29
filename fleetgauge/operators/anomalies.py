"""Anomaly detection for readings and devices, against their own history or their peers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fleetgauge.functions.clock import utc_date
from fleetgauge.functions.evaluation import evaluate_once
from fleetgauge.operators.series import SERIES_KEYS, Series
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.ordered import exact_medians
from fleetgauge.scaling.scratch import materialize


def detect_stuck_runs(
    series: Series, min_run: int = 10, min_distinct: int = 10
) -> DataFrame:
    """Find runs of at least `min_run` equal readings in series with at least `min_distinct` distinct values."""
    distinct_counts = (
        series.readings.select(*SERIES_KEYS, "value")
        .distinct()
        .groupBy(*SERIES_KEYS)
        .count()
    )
    return (
        series.in_order.long_runs(
            series.readings,
            ["ts", "value"],
            lambda a, b: a["value"] == b["value"],
            min_run,
        )
        .transform(
            lookup, distinct_counts.filter(col("count") >= min_distinct), SERIES_KEYS
        )
        .selectExpr(
            *SERIES_KEYS,
            "ts AS start_ts",
            "run_last.ts AS end_ts",
            "run_length AS n_readings",
            "value",
            "run_next IS NULL AS ongoing",
        )
    )


def detect_rolling_spikes(
    series: Series, lookback: int = 20, threshold: float = 4.0
) -> DataFrame:
    """Find readings more than `threshold` standard deviations from the mean of the previous `lookback` readings."""
    lag_cols = [f"back_{lag}" for lag in range(1, lookback + 1)]
    # Centre on the previous reading to avoid losing precision when computing the variance of large values.
    total = " + ".join(f"({name} - back_1)" for name in lag_cols)
    sum_sq = " + ".join(f"({name} - back_1) * ({name} - back_1)" for name in lag_cols)
    return (
        series.in_order.lags(series.readings, "value", lag_cols)
        .filter(f"{lag_cols[-1]} IS NOT NULL")
        .withColumn(
            "offsets",
            evaluate_once(
                expr(f"struct(({total}) / {lookback} AS mean, {sum_sq} AS squares)")
            ),
        )
        .selectExpr(
            *SERIES_KEYS,
            "ts",
            "value",
            "back_1 + offsets.mean AS recent_mean",
            f"sqrt((offsets.squares - {lookback} * offsets.mean * offsets.mean) / {lookback - 1}) AS recent_sd",
            "try_divide(value - back_1 - offsets.mean, recent_sd) AS score",
        )
        .filter(f"nanvl(abs(score), 0) > {threshold}")
    )


def detect_peer_outliers(
    readings: DataFrame, min_peers: int = 5, threshold: float = 5.0
) -> DataFrame:
    """Find targets whose daily median for an OID is over `threshold` median absolute deviations from the fleet's."""
    keys = ["oid", "utc_date"]
    daily_medians = exact_medians(
        readings.withColumn("utc_date", utc_date("ts")),
        [*keys, "target"],
        "value",
        "ts",
    )
    levels = materialize(daily_medians.selectExpr(*keys, "target", "median AS level"))
    peer_medians = exact_medians(levels, keys, "level", "target").filter(
        col("n_rows") >= min_peers
    )
    deviations = materialize(
        lookup(levels, peer_medians, keys).selectExpr(
            *levels.columns,
            "n_rows AS peers",
            "median AS peer_median",
            "abs(level - median) AS distance",
        )
    )
    mads = exact_medians(deviations, keys, "distance", "target").selectExpr(
        *keys, "median AS peer_mad"
    )
    return (
        lookup(deviations, mads, keys)
        .filter(f"peer_mad > 0 AND distance > {threshold} * peer_mad")
        .drop("distance")
    )
