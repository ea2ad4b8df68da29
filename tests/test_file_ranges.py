"""Tests for file pruning: an indexed table scans only the files that could contain duplicates."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from fleetgauge.sources.snapshots import SnapshotStore
from fleetgauge.sources.tables import AppendTable
from fleetgauge.streaming.gauges import GaugeStream
from tests.builders import OID, make_arrow_table, at, make_device, make_reply, values

SCHEMA = "id bigint, ts timestamp"


@pytest.fixture
def opened(monkeypatch, output) -> set[str]:
    """Track the data files under `output` that are inputs to any Spark Parquet read."""
    files = set()
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths):
        df = original_parquet(reader, *paths)
        files.update(file for file in df.inputFiles() if output in file)
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return files


def test_files_opened_per_batch_stay_bounded_over_fifty_batches(
    spark, frame, output, opened
):
    table = AppendTable(spark, output, SCHEMA, ["id"], hourly=True, indexed=True)
    file_counts = []
    partition_dir = Path(output, "utc_date=2025-03-10", "utc_hour=18")
    partition_dir.mkdir(parents=True)
    for batch in range(50):
        rows = [(n, at(n)) for n in range(10 * batch, 10 * batch + 10)]
        opened.clear()
        new_rows = table.unseen(
            frame(SCHEMA, [*rows, (3, at(3))] if batch % 10 == 9 else rows).coalesce(1)
        )
        file_counts.append(len(opened))
        if batch % 10 == 9:
            assert values(new_rows) == rows
        pq.write_table(
            make_arrow_table(SCHEMA, rows), partition_dir / f"{batch}.parquet"
        )
    # The previous batch's file is read to index its range. The second file holds the original of the late duplicate.
    assert file_counts == [0] + [2 if batch % 10 == 9 else 1 for batch in range(1, 50)]
    assert len(list(Path(output, "_ranges").rglob("[0-9]*"))) == 2


def test_index_persists_across_runs_and_late_duplicates_are_dropped(
    make_fleet, frame, output, opened
):
    fleet = make_fleet(targets=[make_device(1, "a")], oid_files=[("list", OID)])
    for batch_id in range(5):
        opened.clear()
        GaugeStream(fleet, output).process(
            frame("packets", [make_reply(batch_id, batch_id), make_reply(0, 0)]),
            batch_id,
        )
    assert len(opened) == 2
    assert values(GaugeStream(fleet, output).result(), "packet_id") == list(range(5))


@pytest.mark.parametrize(
    "layout", [{"hourly": True, "split_by": "kind"}, {"dated_by": None}], ids=str
)
def test_deduplicates_keys_regardless_of_arrival_order(spark, frame, output, layout):
    schema = "id string, ts timestamp, kind string"
    rng = random.Random(1)
    rows = [
        (f"{'aé😀￮'[n % 4]}{n}", at(n * 37 % 7000) if n % 9 else None, "xy"[n % 2])
        for n in range(120)
    ]
    table = AppendTable(spark, output, schema, ["id"], indexed=True, **layout)
    expected = set()
    for size in (0, 40, 3, 1, 40, 2):
        expected.update(batch := rng.sample(rows, size))
        table.append(table.unseen(frame(schema, batch).coalesce(2)))
    assert values(table.read()) == sorted(expected)


def test_run_deletes_only_its_own_snapshots(spark, output):
    for run in range(2):
        store = SnapshotStore(spark, output)
        for step in range(4):
            store.save_value([run, step])
    assert sorted(file.name for file in Path(output).glob("[0-9]*")) == [
        "2",
        "3",
        "6",
        "7",
    ]
    assert (
        store.value(None),
        store.value(None, before=6),
        store.value("none", before=2),
    ) == ([1, 3], [0, 3], "none")
