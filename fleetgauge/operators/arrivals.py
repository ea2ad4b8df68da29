"""Ingestion quality metrics: arrival lag and resent samples with conflicting values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetgauge.functions.clock import MINUTE, SECOND, micros_between
from fleetgauge.operators.series import SERIES_KEYS, extract_sample_values
from fleetgauge.scaling.scratch import materialize
from fleetgauge.scaling.sizes import bounded_tasks


def compute_arrival_lag(samples: DataFrame, tolerance: int = 10 * MINUTE) -> DataFrame:
    """Compute each target's lag range (arrival minus event time) and count samples over `tolerance` early or late.

    Transport only adds delay, so `min_lag_s` estimates how far the poller's clock is behind. The early and
    late samples are those that the windowed streams exclude.
    """
    lags = (
        samples.filter("target IS NOT NULL AND ts IS NOT NULL")
        .select("sample_id", "target", micros_between("ts", "received_at").alias("lag"))
        .distinct()
    )
    return lags.groupBy("target").agg(
        expr("count(*) AS n_samples"),
        expr(f"min(lag) / {SECOND} AS min_lag_s"),
        expr(f"max(lag) / {SECOND} AS max_lag_s"),
        expr(f"count_if(lag < -{tolerance}) AS early"),
        expr(f"count_if(lag > {tolerance}) AS late"),
    )


def find_resend_conflicts(samples: DataFrame) -> DataFrame:
    """Return the first and last sample for each series and timestamp that has conflicting values."""
    conflicts = (
        extract_sample_values(samples)
        .groupBy(*SERIES_KEYS, "ts")
        .agg(
            expr("min(value) < max(value) AS disagree"),
            expr("min(sample_id) AS first_sample_id"),
            expr("min_by(value, sample_id) AS first_value"),
            expr("max(sample_id) AS last_sample_id"),
            expr("max_by(value, sample_id) AS last_value"),
        )
        .filter("disagree")
        .drop("disagree")
    )
    # The grouping key is nearly unique, so each task's hash table is as large as its input partition.
    with bounded_tasks(samples):
        return materialize(conflicts)
