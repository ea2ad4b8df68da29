"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetgauge.cli import main
from tests.builders import (
    OID,
    make_arrow_table,
    make_device,
    make_request,
    sample,
    values,
)


def test_job_reads_oid_lists_from_folder(spark, make_fleet, tmp_path, output):
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "list").write_text(OID)
    data_dir = make_fleet(
        targets=[make_device(1, "a")], samples=[sample(n, n, 1) for n in range(4)]
    ).data_dir
    main(
        [
            "job",
            "deliver",
            "--dry-run",
            "--data",
            data_dir,
            "--oid-folder",
            f"{tmp_path}/lists",
            "--output",
            output,
        ]
    )
    assert values(spark.read.parquet(f"{output}/receipts"), "status") == [
        503,
        -1,
        204,
        200,
    ]


def test_stream_runs_to_completion_with_finish_flag(
    spark, make_fleet, tmp_path, output
):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("packets", [make_request(1, 0)]),
        tmp_path / "inbox" / "first.parquet",
    )
    path_args = [
        "--data",
        make_fleet().data_dir,
        "--arrivals",
        f"{tmp_path}/inbox",
        "--output",
        output,
    ]
    main(["stream", "polls", "--finish", *path_args])
    assert values(spark.read.parquet(f"{output}/polls"), "outcome") == ["exhausted"]


def test_stream_replay_of_stored_table_is_idempotent(
    spark, make_fleet, tmp_path, output
):
    data_dir = make_fleet(
        packets=[make_request(n, 1000 * n) for n in range(3)]
    ).data_dir
    for _ in range(2):
        main(
            [
                "stream",
                "polls",
                "--replay",
                "2",
                "--data",
                data_dir,
                "--arrivals",
                f"{tmp_path}/in",
                "--output",
                output,
            ]
        )
        assert values(spark.read.parquet(f"{output}/polls"), "poll_id") == [0, 1, 2]


def test_query_prints_results_or_writes_parquet(make_fleet, capsys, output):
    command = [
        "query",
        "endpoint_route",
        "--data",
        make_fleet(targets=[make_device(1, "a")]).data_dir,
    ]
    main(command)
    assert "collector.example" in capsys.readouterr().out
    main([*command, "--output", output])
    assert list(Path(output).glob("*.parquet"))
