"""Monotonic counters: detect restarts from uptime ticks and compute rates from traffic counters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, when

from fleetgauge.functions import oids
from fleetgauge.functions.clock import MILLISECOND, SECOND, micros_between, add_micros
from fleetgauge.functions.values import (
    COUNTER32,
    COUNTER64,
    MILLIS_PER_TICK,
    TIME_TICKS,
    split_unsigned_counter,
)
from fleetgauge.scaling.ordered import OrderedGroups, previous_non_null

_COUNTER32_MODULUS = 2**32
_MICROS_PER_TICK = MILLIS_PER_TICK * MILLISECOND


def detect_uptime_resets(
    samples: DataFrame, oid: str = oids.UPTIME, tolerance: int = 60 * SECOND
) -> DataFrame:
    """Find decreases in each target's uptime and set `kind` to 'reboot' (with `boot_ts`) or 'wrap'.

    A decrease is a wraparound if the 32-bit counter was due to overflow by then, within `tolerance` microseconds.
    """
    uptimes = (
        samples.filter((col("oid") == oid) & (col("value_tag") == TIME_TICKS))
        .filter("target IS NOT NULL AND ts IS NOT NULL AND int_value IS NOT NULL")
        .groupBy("target", "ts")
        .agg(expr(f"pmod(max_by(int_value, sample_id), {_COUNTER32_MODULUS}) AS ticks"))
    )
    expected_uptime = col("previous_ticks") * _MICROS_PER_TICK + micros_between(
        "previous_ts", "ts"
    )
    is_wraparound = expected_uptime >= _COUNTER32_MODULUS * _MICROS_PER_TICK - tolerance
    return (
        OrderedGroups(uptimes, ["target"], ["ts"])
        .scan(
            uptimes,
            previous_ts=previous_non_null("ts"),
            previous_ticks=previous_non_null("ticks"),
        )
        .filter("ticks < previous_ticks")
        .select(
            "target",
            "ts",
            "previous_ts",
            "previous_ticks",
            "ticks",
            when(is_wraparound, "wrap").otherwise("reboot").alias("kind"),
            when(
                ~is_wraparound, add_micros("ts", col("ticks") * -_MICROS_PER_TICK)
            ).alias("boot_ts"),
        )
    )


def compute_counter_rates(samples: DataFrame, resets: DataFrame) -> DataFrame:
    """Compute the per-second rate between consecutive samples of each counter.

    Wraparound is handled for 32-bit counters. The rate is null if a 64-bit counter decreases or if `resets`
    shows that the device restarted between the two samples.
    """
    counter_keys = ["target", "oid", "value_tag"]
    counter_values = (
        samples.filter(
            f"value_tag IN ({COUNTER32}, {COUNTER64}) AND length(raw_value) BETWEEN 1 AND 9"
        )
        .filter("target IS NOT NULL AND oid IS NOT NULL AND ts IS NOT NULL")
        .groupBy(*counter_keys, "ts")
        .agg(
            *(
                max_by(half, "sample_id").alias(name)
                for name, half in split_unsigned_counter("raw_value").items()
            )
        )
    )
    increase_expr = f"""
        IF(value_tag = {COUNTER32},
           pmod(low - previous_low, {_COUNTER32_MODULUS}),
           double(high - previous_high) * {_COUNTER32_MODULUS} + (low - previous_low))
    """
    deltas = (
        OrderedGroups(counter_values, counter_keys, ["ts"])
        .scan(
            counter_values,
            previous_ts=previous_non_null("ts"),
            previous_high=previous_non_null("high"),
            previous_low=previous_non_null("low"),
        )
        .selectExpr(*counter_keys, "ts", "previous_ts", f"{increase_expr} AS increase")
    )

    # Boot events sort before deltas with the same timestamp, so the scan forward-fills the latest boot time to them.
    boots = resets.filter("boot_ts IS NOT NULL").selectExpr(
        "target", "'' AS oid", "0 AS value_tag", "boot_ts AS ts"
    )
    events = deltas.unionByName(boots.distinct(), allowMissingColumns=True)
    rate = col("increase") / (micros_between("previous_ts", "ts") / SECOND)
    is_valid = expr("increase >= 0 AND (last_boot > previous_ts) IS NOT TRUE")
    return (
        OrderedGroups(counter_values, ["target"], ["ts", "value_tag", "oid"])
        .scan(events, last_boot=previous_non_null(expr("IF(value_tag = 0, ts, NULL)")))
        .filter("previous_ts IS NOT NULL")
        .select(
            *counter_keys, "ts", "previous_ts", when(is_valid, rate).alias("rate_per_s")
        )
    )
