"""Detect poller configuration drift. Pollers read their settings only once, so a change requires a restart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from fleetgauge.functions.clock import MILLISECOND, micros_between
from fleetgauge.operators.audits import extract_address, profile_pollers
from fleetgauge.operators.polls import Traffic, group_attempts
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.ordered import (
    OrderedGroups,
    next_non_null,
    group_size,
    row_number,
)
from fleetgauge.scaling.scratch import Workspace, materialize

_POLLER = ("target", "address")


def _get_trusted_attempts(
    messages: DataFrame, devices: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return attempts from trusted addresses to known devices, keeping the first per poll and microsecond."""
    requests = messages.filter("direction = 'request'").distinct()
    trusted_addresses = (
        profile_pollers(requests, plan).filter("NOT suspect").select("address")
    )
    grouped = group_attempts(
        Traffic.from_messages(messages), devices, opener_columns=["flow"]
    )
    attempts = grouped.groupBy(
        "target",
        extract_address("opener.flow"),
        "oid",
        col("opener.packet_id").alias("poll_id"),
        "ts",
    ).agg(expr("min_by(outcome = 'timeout', packet_id) AS timed_out"))
    return lookup(
        lookup(attempts, devices.select("target"), "target", "left_semi"),
        trusted_addresses,
        "address",
        "left_semi",
    )


def _median_retry_delays(timed_attempts: DataFrame) -> DataFrame:
    """Return each poller's lower median delay between a timed-out attempt and its retry, computed by rank."""
    delays = timed_attempts.filter("timed_out AND wait_us IS NOT NULL").select(
        *_POLLER, "wait_us", "poll_id", "ts"
    )
    ranked = OrderedGroups(delays, _POLLER, ["wait_us", "poll_id", "ts"]).scan(
        delays, place=row_number(), n=group_size()
    )
    return ranked.filter("place = (n + 1) DIV 2").selectExpr(
        *_POLLER, "wait_us AS seen_timeout_us"
    )


def detect_poller_drift(
    messages: DataFrame,
    devices: DataFrame,
    plan: DataFrame,
    tolerance_percent: int = 10,
) -> DataFrame:
    """Infer the retries, timeout and OIDs for each device and poller address from the stored `messages`.

    A poller has `drifted` if its OIDs differ from the plan, it exceeds the configured retries, or its timeout
    deviates by more than `tolerance_percent`. Addresses that behave like scanners are excluded.
    """
    planned = plan.selectExpr("target", "oid", "true AS is_planned").distinct()
    with Workspace() as workspace:
        attempts = workspace.store(_get_trusted_attempts(messages, devices, plan))
        ordered = OrderedGroups(attempts, ["poll_id"], ["ts"]).scan(
            attempts, attempt_no=row_number(), next_ts=next_non_null("ts")
        )
        timed_attempts = materialize(
            ordered.withColumn("wait_us", micros_between("ts", "next_ts"))
        )

    oid_stats = timed_attempts.groupBy(*_POLLER, "oid").agg(
        expr("count_if(attempt_no = 1) AS polls"), expr("max(attempt_no) AS attempts")
    )
    observed = (
        lookup(oid_stats, planned, ["target", "oid"], "left")
        .groupBy(*_POLLER)
        .agg(
            expr("sum(polls) AS polls"),
            expr("int(max(attempts) - 1) AS seen_retries"),
            expr("count_if(is_planned IS NULL) AS extra_oids"),
            expr("count(is_planned) AS asked_oids"),
        )
    )
    planned_counts = planned.groupBy("target").agg(count("*").alias("planned_oids"))
    configured = devices.selectExpr(
        "target", "retries", f"timeout_ms * {MILLISECOND}L AS timeout_us"
    )
    comparison = lookup(
        observed, configured.join(planned_counts, "target", "left"), "target"
    )
    has_timeout_drift = (
        f"100 * abs(seen_timeout_us - timeout_us) > {tolerance_percent} * timeout_us"
    )
    return (
        comparison.join(_median_retry_delays(timed_attempts), list(_POLLER), "left")
        .withColumn("missing_oids", expr("coalesce(planned_oids, 0) - asked_oids"))
        .withColumn(
            "drifted",
            expr(
                f"extra_oids + missing_oids > 0 OR seen_retries > retries OR ({has_timeout_drift}) IS TRUE"
            ),
        )
        .select(
            *_POLLER,
            "polls",
            "seen_retries",
            "seen_timeout_us",
            "extra_oids",
            "missing_oids",
            "drifted",
        )
    )
