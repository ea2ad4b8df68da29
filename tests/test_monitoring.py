"""Tests that failure metrics are reported while jobs run and match the stored rejects."""

import logging
from collections import Counter

import pytest

from fleetgauge.fleet import Fleet
from fleetgauge.jobs import configuration
from fleetgauge.monitoring import collected_failures, write_with_failure_metrics
from fleetgauge.sources.tables import VersionedTable
from tests.builders import at, make_reply, make_request, values


def make_poll_packets(
    request_id: int, seconds: float, target: str = "a", **reply_fields: object
) -> list[dict]:
    common_fields = {
        "target": target,
        "flow": f"poller:{request_id}",
        "request_id": request_id,
    }
    return [
        make_request(2 * request_id, seconds, **common_fields),
        make_reply(2 * request_id + 1, seconds + 0.5, **common_fields, **reply_fields),
    ]


def count_logged_failures(caplog) -> Counter:
    return sum(
        (record.failures for record in caplog.records if hasattr(record, "failures")),
        Counter(),
    )


def test_counts_failures_without_extra_spark_job(spark, caplog, output):
    df = spark.range(0, 30_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, NULL, concat('status_', id % 1500)) AS reason"
    )
    spark.sparkContext.setJobGroup("counted", "a write whose failures are counted")
    write_with_failure_metrics(
        df, lambda observed: observed.write.parquet(output), "export"
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("counted")) == 1
    assert count_logged_failures(caplog) == {
        ("export", f"status_{n}"): 20 for n in range(1500) if n % 3
    }


@pytest.mark.parametrize(
    ("job", "stages"),
    [
        (configuration.build_plan, {"config"}),
    ],
)
def test_failure_counts_match_stored_rejects(spark, awkward_dir, output, job, stages):
    with collected_failures() as failures:
        result = job(Fleet(spark, awkward_dir), output)
    if "config" in stages:
        rejects = VersionedTable(spark, f"{output}/refused").read()
    elif "export" in stages:
        rejects = result.filter("NOT ok").selectExpr(
            "concat('status_', status) AS reason"
        )
    else:
        rejects = spark.read.parquet(f"{output}/points/kind=quarantine")
    assert {stage for stage, _ in failures} == stages
    assert {reason: count for (_, reason), count in failures.items()} == Counter(
        values(rejects.select("reason"))
    )
