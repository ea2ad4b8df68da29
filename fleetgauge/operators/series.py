"""Extract readings, the fleet's cleaned numeric history, and apply basic time series operations.

A reading is the deduplicated finite value for a target, OID and timestamp. A series is the readings of one target
and OID in time order.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from fleetgauge.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    explode_time_buckets,
    micros_between,
)
from fleetgauge.functions.evaluation import evaluate_once
from fleetgauge.functions.values import decode_gauge_value, is_finite
from fleetgauge.operators.gauges import filter_gauge_types, fill_missing_ts
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.ordered import OrderedGroups, next_non_null, previous_non_null

SERIES_KEYS = ("target", "oid")


def count_samples(samples: DataFrame, *extra_keys: str) -> DataFrame:
    """Count distinct samples of any type (`n_samples`) and find their `last_ts`, per series and `extra_keys`."""
    rows = fill_missing_ts(samples).select(*SERIES_KEYS, *extra_keys, "sample_id", "ts")
    deduped = OrderedGroups(rows, SERIES_KEYS, ["sample_id"], sample_on=()).break_ties(
        rows, "sample_id"
    )
    return deduped.groupBy(*SERIES_KEYS, *extra_keys).agg(
        expr("count(*) AS n_samples"), expr("max(ts) AS last_ts")
    )


def extract_sample_values(samples: DataFrame) -> DataFrame:
    """Return every convertible sample with its decoded `value`, including duplicates."""
    return filter_gauge_types(fill_missing_ts(samples)).withColumn(
        "value", evaluate_once(decode_gauge_value())
    )


def extract_finite_values(samples: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `target`, `oid`, `ts`, `sample_id`, `value` and any `extra_columns` of samples with a finite value."""
    return (
        extract_sample_values(samples)
        .filter(is_finite("value"))
        .select(*SERIES_KEYS, "ts", "sample_id", "value", *extra_columns)
    )


def supersede(values: DataFrame) -> DataFrame:
    """Deduplicate the output of `extract_finite_values`, keeping the highest `sample_id` per series and `ts`."""
    return values.groupBy(*SERIES_KEYS, "ts").agg(
        expr("max(sample_id) AS sample_id"), expr("max_by(value, sample_id) AS value")
    )


@dataclass(frozen=True)
class Series:
    """`readings` and the `in_order` grouping used to scan each series in time order."""

    readings: DataFrame
    in_order: OrderedGroups

    @classmethod
    def from_readings(cls, readings: DataFrame) -> Self:
        """Build series from already cleaned readings, such as the stored history."""
        return cls(readings, OrderedGroups(readings, SERIES_KEYS, ["ts"]))

    @classmethod
    def from_samples(cls, samples: DataFrame) -> Self:
        """Build series from raw samples. Deduplication shares its shuffle with downstream per-series operations."""
        groups = OrderedGroups(
            filter_gauge_types(fill_missing_ts(samples)),
            SERIES_KEYS,
            ["ts"],
            sample_on=(),
        )
        return cls(
            groups.break_ties(extract_finite_values(samples), "sample_id"), groups
        )


def rollup(readings: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and last value of each series per UTC hour and UTC day (`grain`)."""
    hourly = readings.groupBy(
        *SERIES_KEYS, floor_time("ts", HOUR).alias("hour_start")
    ).agg(
        expr("count(*) AS n_readings"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        expr("sum(value) AS total"),
        expr("max_by(value, ts) AS last_value"),
    )
    return (
        hourly.select("*", explode_time_buckets("hour_start"))
        .groupBy(*SERIES_KEYS, "grain", "bucket_start")
        .agg(
            expr("sum(n_readings) AS n_readings"),
            expr("min(min_value) AS min_value"),
            expr("max(max_value) AS max_value"),
            expr("sum(total) / sum(n_readings) AS mean_value"),
            expr("max_by(last_value, hour_start) AS last_value"),
        )
    )


def resample(series: Series, step: int = 15 * MINUTE, max_age: int = HOUR) -> DataFrame:
    """Resample each series to a UTC grid of `step` microseconds, forward-filling values less than `max_age` old."""
    ts_us = "unix_micros(ts)"
    return (
        series.in_order.scan(series.readings, next_ts=next_non_null("ts"))
        .selectExpr(
            "*",
            f"{ts_us} + pmod(-{ts_us}, {step}) AS first_tick",
            f"least(unix_micros(next_ts), {ts_us} + {max_age}) AS stale_at",
        )
        .filter("first_tick < stale_at")
        .selectExpr("*", f"explode(sequence(first_tick, stale_at - 1, {step})) AS tick")
        .selectExpr(
            *SERIES_KEYS,
            "timestamp_micros(tick) AS grid_ts",
            "value",
            f"tick - {ts_us} AS age_us",
        )
    )


def detect_gaps(series: Series, devices: DataFrame) -> DataFrame:
    """Find gaps between consecutive readings that exceed two polling intervals, and count the missed polls."""
    interval_us = f"(interval_s * {SECOND}L)"
    return (
        series.in_order.scan(series.readings, gap_start=previous_non_null("ts"))
        .withColumn("distance", micros_between("gap_start", "ts"))
        .transform(lookup, devices.select("target", "interval_s"), "target")
        .filter(f"distance > 2 * {interval_us}")
        .selectExpr(
            *SERIES_KEYS,
            "gap_start",
            "ts AS gap_end",
            f"distance DIV {interval_us} - 1 AS missed_polls",
        )
    )


def compute_nearest_ratio(
    readings: DataFrame, used_oid: str, total_oid: str, tolerance: int = 60 * SECOND
) -> DataFrame:
    """Divide each `used_oid` reading by the same target's nearest `total_oid` reading (an as-of join).

    The two may be up to `tolerance` microseconds apart in either direction; ties use the earlier reading.
    """
    operands = readings.filter(col("oid").isin(used_oid, total_oid)).select(
        "target", "ts", "value", (col("oid") == used_oid).alias("is_used")
    )
    total = expr("IF(is_used, NULL, struct(ts AS total_ts, value AS total))")
    later_is_nearer = micros_between("ts", "later.total_ts") < micros_between(
        "earlier.total_ts", "ts"
    )
    nearest = when(later_is_nearer, col("later")).otherwise(
        coalesce("earlier", "later")
    )
    return (
        OrderedGroups(operands, ["target"], ["ts", "is_used"])
        .scan(operands, earlier=previous_non_null(total), later=next_non_null(total))
        .filter("is_used")
        .withColumn(
            "partner",
            when(
                F.abs(micros_between("ts", nearest["total_ts"])) <= tolerance, nearest
            ),
        )
        .selectExpr(
            "target",
            "ts",
            "value AS used",
            "partner.*",
            "try_divide(value, partner.total) AS utilisation",
        )
    )
