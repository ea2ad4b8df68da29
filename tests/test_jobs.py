"""Tests for batch job outputs, idempotency and recovery after interruption."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetgauge.fleet import Fleet
from fleetgauge.functions.clock import HOUR, SECOND
from fleetgauge.jobs import archive, captures, history
from fleetgauge.sources.tables import VersionedTable
from tests.builders import at, make_device, sample, values
from tests.comparison import assert_tables_equal


def _read_output_lines(folder: str) -> list[str]:
    return sorted(
        line
        for file in Path(folder).rglob("part-*.txt")
        for line in file.read_text().split("\n")[:-1]
    )


@pytest.mark.parametrize(
    "job",
    [
        captures.quarantine_responses,
        captures.redact_capture,
        archive.ingest_logs,
        archive.backfill_names,
        history.load_readings,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, output, job):
    fleet = Fleet(spark, awkward_dir)
    first_result = job(fleet, output).toArrow()
    assert_tables_equal(job(fleet, output), first_result)


def test_load_resumes_from_first_incomplete_day(spark, make_fleet, output, monkeypatch):
    correction = sample(3, 0, 30, received_at=at(86_400))
    rows = [sample(1, 0, 10), sample(2, 60, 20), correction, sample(4, 172_800, 40)]
    attempted_days = []
    original_merge = VersionedTable.merge

    def interrupt_second_merge(table, changes, combine, loads, like):
        attempted_days.extend(loads)
        if len(attempted_days) == 2:
            raise InterruptedError
        original_merge(table, changes, combine, loads, like=like)

    monkeypatch.setattr(VersionedTable, "merge", interrupt_second_merge)
    with pytest.raises(InterruptedError):
        history.load_readings(make_fleet(samples=rows), output)
    assert sorted(
        values(history.get_readings_table(spark, output).read(), "value")
    ) == [10, 20]
    history.load_readings(make_fleet(samples=rows), output)
    readings = history.load_readings(
        make_fleet(samples=[*rows, sample(5, 172_860, 50)]), output
    )

    assert attempted_days == [
        "2025-03-10",
        "2025-03-11",
        "2025-03-11",
        "2025-03-12",
        "2025-03-12",
    ]
    assert sorted(values(readings, "value")) == [20, 30, 40, 50]


def test_backfill_renames_each_point_only_once(make_fleet, output):
    metric = {"name": "snmp.1.0", "unit": "ms", "gauge": {"dataPoints": [{}]}}
    resource = {"attributes": [{"key": "host.name", "value": {"stringValue": "a"}}]}
    line = json.dumps(
        {
            "resourceMetrics": [
                {"resource": resource, "scopeMetrics": [{"metrics": [metric]}]}
            ]
        }
    )
    fleet = make_fleet(
        targets=[make_device(1, "a", mapping_id="m")],
        mapping_files=[
            ("m", json.dumps({"1.0": {"name": "snmp.2.0"}, "2.0": {"name": "too far"}}))
        ],
        collector_log=[("log", 1, line)],
    )
    for _ in range(2):
        renamed = archive.backfill_names(fleet, output)
        assert values(renamed, "name", "unit", "old_name") == [
            ("snmp.2.0", "ms", "snmp.1.0")
        ]


@pytest.mark.parametrize("job", [archive.ingest_logs, archive.backfill_names])
def test_rerun_ingests_completed_and_new_log_lines(make_fleet, output, job):
    line = json.dumps(
        {
            "resourceMetrics": [
                {"scopeMetrics": [{"metrics": [{"gauge": {"dataPoints": [{}]}}]}]}
            ]
        }
    )
    assert values(
        job(
            make_fleet(collector_log=[("log", 1, line), ("log", 2, line[:30])]), output
        ),
        "line_no",
    ) == [1]
    updated_fleet = make_fleet(
        collector_log=[("log", line_no, line) for line_no in (1, 2, 3)]
    )
    assert sorted(values(job(updated_fleet, output), "line_no")) == [1, 2, 3]


def test_interrupted_expiry_does_not_lose_or_duplicate_readings(
    spark, frame, output, monkeypatch
):
    rows = [sample(1, 0, 10), sample(2, 3599, 20), sample(3, 3600, 30)]
    store = history.HistoryStore.at(spark, output)
    now = int(at(10_799).timestamp()) * SECOND
    store.load(frame("samples", rows))
    expected = [
        (at(0), "hour", 2, 10, 20, 15, 20),
        (at(3600), "raw", 1, 30, 30, 30, 30),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(history.HistoryStore, "_delete_summarised", lambda _: None)
        store.expire(HOUR, now)
    assert sorted(values(store.read().drop("target", "oid"))) == expected

    store.load(frame("samples", [*rows, sample(4, 3600, 30)]))
    store.expire(HOUR, now)
    assert sorted(values(store.read().drop("target", "oid"))) == expected
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(output, "readings").rglob("*.parquet")
        )
        == 1
    )


def test_plan_supports_oid_lists_of_any_name_and_length(spark, make_fleet, tmp_path):
    (tmp_path / "lists").mkdir()
    for name in ("_core.txt", ".edge", "plain"):
        (tmp_path / "lists" / name).write_text(
            "\n".join(f"1.3.{arc}.0" for arc in range(130))
        )
    targets = [
        make_device(1, "a", list_id="_core.txt"),
        make_device(2, "b", list_id=".edge"),
    ]
    fleet = replace(make_fleet(targets=targets), oid_folder=str(tmp_path / "lists"))
    assert (fleet.plan.count(), replace(fleet, max_oids=None).plan.count()) == (
        256,
        260,
    )


def test_quarantines_late_readings_older_than_retention_cutoff(spark, frame, output):
    rows = [sample(10, 0, 10), sample(20, 7200, 20)]
    now = int(at(10_800).timestamp()) * SECOND
    store = history.HistoryStore.at(spark, output)
    store.load(frame("samples", rows))
    store.expire(HOUR, now)
    rows += [
        sample(30, 5, 30, received_at=at(9000)),
        sample(40, 6, 40, received_at=at(90_000)),
    ]
    store.load(frame("samples", rows))
    assert values(store.too_old.read(), "value", "reason") == [
        (30, "expired"),
        (40, "expired"),
    ]
    assert sorted(values(store.read(), "grain", "n_readings")) == [
        ("hour", 1),
        ("raw", 1),
    ]

    store.load(frame("samples", [*rows, sample(15, 7, 15)]))
    assert (
        values(store.too_old.read(), "reason")
        == ["maybe_summarised"] * 2 + ["expired"] * 2
    )
