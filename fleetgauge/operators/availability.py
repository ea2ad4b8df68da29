"""Device availability and latency metrics, with timeout and retry tuning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    lag,
    lit,
    percentile_approx,
    struct,
)

from fleetgauge.functions.clock import (
    HOUR,
    MILLISECOND,
    SECOND,
    floor_time,
    micros_between,
)
from fleetgauge.operators.polls import classify_outcome
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.ordered import OrderedGroups, previous_non_null, exact_medians
from fleetgauge.scaling.scratch import materialize

CANDIDATE_TIMEOUTS_MS = (250, 500, 1000, 2000, 5000)


def _filter_known_devices(df: DataFrame, devices: DataFrame) -> DataFrame:
    return lookup(df, devices.select("target"), "target")


def compute_hourly_availability(polls: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute poll counts by outcome, the retried poll count and the success rate per device and UTC hour."""
    hourly_counts = polls.groupBy(
        "target", floor_time("ts", HOUR).alias("hour_start")
    ).agg(
        expr("count(*) AS polls"),
        expr("count_if(outcome = 'ok') AS ok_polls"),
        expr("count_if(outcome = 'malformed') AS malformed_polls"),
        expr("count_if(outcome = 'exhausted') AS exhausted_polls"),
        expr("count_if(attempts > 1) AS retried_polls"),
    )
    return _filter_known_devices(hourly_counts, devices).withColumn(
        "availability", expr("ok_polls / polls")
    )


def detect_outages(
    polls: DataFrame, devices: DataFrame, min_polls: int = 3
) -> DataFrame:
    """Find runs of at least `min_polls` consecutive unanswered polls per device, with their recovery times."""
    history = materialize(
        _filter_known_devices(polls, devices).selectExpr(
            "target", "ts", "poll_id", "outcome = 'exhausted' AS silent"
        )
    )
    runs = OrderedGroups(history, ["target"], ["ts", "poll_id"]).long_runs(
        history,
        ["ts", "silent"],
        lambda earlier, later: earlier["silent"] & later["silent"],
        min_polls,
    )
    return runs.filter("silent").selectExpr(
        "poll_id AS outage_id",
        "target",
        "ts AS start_ts",
        "run_last.ts AS last_ts",
        "run_length AS polls",
        "run_next.ts AS recovered_ts",
    )


def compute_retry_yield(polls: DataFrame, devices: DataFrame) -> DataFrame:
    """Count polls that `reached` and succeeded on (`won`) each attempt per device, with the cumulative success rate."""
    poll_counts = polls.groupBy("target", "attempts").agg(
        expr("count(*) AS polls"), expr("count_if(outcome = 'ok') AS ok_polls")
    )
    # Each device now has one row per distinct attempt count, so the window partitions are small.
    attempts_window = Window.partitionBy("target").orderBy("attempts")
    window_cols = {
        "all_polls": F.sum("polls").over(Window.partitionBy("target")),
        "ended": F.sum("polls").over(attempts_window),
        "all_won": F.sum("ok_polls").over(attempts_window),
        "fewer": lag("attempts", default=0).over(attempts_window),
    }
    return (
        _filter_known_devices(poll_counts, devices)
        .withColumns(window_cols)
        .filter("attempts > 0")
        .withColumn("attempt_no", expr("explode(sequence(fewer + 1, attempts))"))
        .selectExpr(
            "target",
            "attempt_no",
            "all_polls - ended + polls AS reached",
            "IF(attempt_no = attempts, ok_polls, 0) AS won",
            "(all_won - ok_polls + won) / all_polls AS cumulative_share",
        )
    )


def tune_timeouts(
    next_replies: DataFrame,
    devices: DataFrame,
    candidates_ms: Sequence[int] = CANDIDATE_TIMEOUTS_MS,
    percent: int = 99,
) -> DataFrame:
    """Count how many of each device's attempts would succeed under each candidate timeout.

    The shortest timeout that achieves at least `percent` percent of the longest one's successes is `recommended`.
    """
    trials = [
        struct(
            lit(timeout_ms).alias("candidate_ms"),
            count_if(classify_outcome(timeout_ms * MILLISECOND) == "ok").alias(
                "ok_attempts"
            ),
        )
        for timeout_ms in sorted(set(candidates_ms))
    ]
    trial_results = next_replies.groupBy("target").agg(
        count("*").alias("attempts"), array(*trials).alias("trials")
    )
    eligible = f"filter(trials, trial -> 100 * trial.ok_attempts >= {percent} * element_at(trials, -1).ok_attempts)"
    return (
        _filter_known_devices(trial_results, devices)
        .selectExpr(
            "target",
            "attempts",
            f"get({eligible}, 0).candidate_ms AS best",
            "inline(trials)",
        )
        .selectExpr(
            "target",
            "candidate_ms",
            "attempts",
            "ok_attempts",
            "candidate_ms = best AS recommended",
        )
    )


def compute_latency_quantiles(attempts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p95 and p99 latency of successful attempts per target, with rank error at most 1 / `accuracy`."""
    return (
        attempts.filter("outcome = 'ok'")
        .groupBy("target")
        .agg(
            count("*").alias("n_replies"),
            percentile_approx("latency_us", [0.5, 0.95, 0.99], accuracy).alias("q"),
        )
        .selectExpr(
            "target", "n_replies", "q[0] AS p50_us", "q[1] AS p95_us", "q[2] AS p99_us"
        )
    )


def compute_cycle_drift(polls: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute each device's actual polling period, measured between polls for the first OID in its plan.

    A poller sleeps only after a full cycle, so the period exceeds the configured interval by the factor `stretch`.
    """
    first_oids = plan.filter("position = 1").select("target", "oid", "interval_s")
    starts = materialize(
        lookup(polls, first_oids, ["target", "oid"]).select(
            "target", "interval_s", "ts", "poll_id"
        )
    )
    periods = (
        OrderedGroups(starts, ["target", "interval_s"], ["ts", "poll_id"])
        .scan(starts, previous_ts=previous_non_null("ts"))
        .filter("previous_ts IS NOT NULL")
        .withColumn("period_s", micros_between("previous_ts", "ts") / SECOND)
    )
    return exact_medians(
        materialize(periods), ["target", "interval_s"], "period_s", "poll_id"
    ).selectExpr(
        "target",
        "interval_s",
        "n_rows AS periods",
        "median AS median_s",
        "maximum AS max_s",
        "median / interval_s AS stretch",
    )
