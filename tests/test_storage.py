"""Tests for result tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetgauge.scaling import scratch
from fleetgauge.sources import filesystem
from fleetgauge.sources.inputs import read_log_files
from fleetgauge.sources.tables import AppendTable, VersionedTable
from tests.builders import at, values


def _max_value_per_key(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


@pytest.mark.parametrize("layout", [{}, {"hourly": True}, {"dated_by": None}], ids=str)
def test_append_table_deduplicates_by_key(spark, frame, output, layout):
    schema = "id bigint, ts timestamp, kind string"
    table = AppendTable(spark, output, schema, ["id"], split_by="kind", **layout)
    rows = [(1, at(0), "a"), (2, at(90_000), "b"), (3, at(0), "b")]
    assert values(table.read()) == []
    for batch in ([], rows[:2], rows[1:], [], rows):
        table.append(table.unseen(frame(schema, batch)))
    assert values(table.read()) == rows


def test_hourly_table_prunes_partitions_when_deduplicating(spark, frame, output):
    schema = "id bigint, ts timestamp"
    table = AppendTable(spark, output, schema, ["id"], hourly=True)
    table.append(frame(schema, [(n, at(3600 * n)) for n in range(4)]))
    new_df = table.unseen(frame(schema, [(1, at(3600)), (9, at(7199.999999))]))
    assert values(new_df, "id") == [9]
    assert {Path(file).parent.name for file in new_df.inputFiles()} == {"utc_hour=19"}


def test_append_excludes_temporary_files_from_aborted_write(spark, frame, output):
    df = frame("id bigint", [(1,)])
    df.write.parquet(f"{output}/_temporary/0/task_202503101800_0000_m_000099")
    table = AppendTable(spark, output, "id bigint", ["id"], dated_by=None)
    table.append(table.unseen(df))
    assert values(table.read()) == [1]


def test_merge_rewrites_only_affected_partitions(spark, frame, output):
    table = VersionedTable(spark, output, col("key"))
    table.merge(
        frame("key int, value int", [(1, 1), (2, 2), (3, 3)]),
        _max_value_per_key,
        {"first": "x"},
    )
    original_files = set(table.read().inputFiles())
    table.merge(
        frame("key int, value int", [(2, 5), (4, 4)]),
        _max_value_per_key,
        {"second": "y"},
        discard=["3"],
    )
    assert values(table.read()) == [(1, 1), (2, 5), (4, 4)]
    assert [
        Path(file).parent.name
        for file in original_files & set(table.read().inputFiles())
    ] == ["part=1"]
    assert table.loads() == {"first": "x", "second": "y"}

    Path(output, "v3-unfinished", "part=1").mkdir(parents=True)
    superseded = [
        (Path(folder).parent.name[:2], Path(folder).name)
        for folder in table.superseded()
    ]
    assert superseded == [("v1", "part=2"), ("v1", "part=3")]


def test_merge_preserves_existing_rows_in_null_partition(spark, frame, output):
    table = VersionedTable(spark, output, col("key"))
    for value in (2, 1):
        table.merge(frame("key int, value int", [(None, value)]), _max_value_per_key)
    assert values(table.read()) == [(None, 2)]


def test_failed_update_preserves_last_committed_version(spark, frame, output):
    table = VersionedTable(spark, output)
    with pytest.raises(FileNotFoundError):
        table.read()
    for version in range(5):
        table.replace(frame("value int", [(version,)]))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().selectExpr(
                "IF(value = 4, raise_error('stopped'), value) AS value"
            )
        )
    assert values(table.read()) == [4]
    table.replace(table.read().limit(0))
    assert table.read().dtypes == [("value", "int")]
    assert table.read().isEmpty()


def test_directory_publish_is_atomic_and_idempotent(spark, output):
    def fail_mid_write(staging_dir):
        filesystem.write_text(spark, f"{staging_dir}/part", "half")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        filesystem.publish_atomically(spark, f"{output}/result", fail_mid_write)
    assert filesystem.list_visible_entries(spark, output) == []
    assert filesystem.publish_atomically(
        spark, f"{output}/result", spark.range(3).write.parquet
    )
    assert not filesystem.publish_atomically(spark, f"{output}/result", fail_mid_write)
    assert spark.read.parquet(f"{output}/result").count() == 3


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "rows"
        )


def test_log_line_numbers_are_preserved_across_input_splits(
    spark, configure, tmp_path, either_way
):
    configure({"spark.sql.files.maxPartitionBytes": 300})
    logs = {
        "a.log": [f"line {n}\r" * (n % 3) for n in range(200)],
        "b c.log": ["", "é"],
    }
    for name, lines in logs.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    expected = [
        (name, line_no, line)
        for name, lines in logs.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert sorted(values(read_log_files(spark, str(tmp_path)))) == expected
