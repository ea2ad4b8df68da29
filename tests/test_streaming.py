"""Tests for streaming jobs with out-of-order data, duplicates across batches, and failures at critical points."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fleetgauge.functions import oids
from fleetgauge.operators.gauges import to_gauges
from fleetgauge.operators.packets import decode_packets
from fleetgauge.scaling.copies import deduplicate_within_batches
from fleetgauge.streaming.gauges import LatestGauges
from tests.builders import OID, at, make_device, sample, values


def test_hot_key_is_deduplicated_locally_before_shuffle(spark):
    df = spark.range(0, 30_000, 1, 3).selectExpr("IF(id % 3 = 0, 0, id) AS id")
    assert values(deduplicate_within_batches(df, "id")) == [0] * 3 + [
        n for n in range(30_000) if n % 3
    ]


def test_write_size_and_total_storage_stay_bounded_across_batches(
    spark, make_fleet, frame, output
):
    fleet = make_fleet(
        targets=[make_device(n, f"d{n}") for n in range(400)], oid_files=[("list", OID)]
    )
    job, file_sizes, bytes_written, bytes_stored = (
        LatestGauges(fleet, output, compact_every=10, prune=True),
        {},
        [],
        [],
    )
    for batch_id in range(50):
        device_ids = range(400) if batch_id == 0 else [batch_id]
        batch_df = frame(
            "samples",
            [
                sample(1000 * batch_id + n, batch_id, batch_id, f"d{n}")
                for n in device_ids
            ],
        )
        job.process(batch_df.coalesce(1), batch_id)
        previous_sizes, file_sizes = file_sizes, {
            file: file.stat().st_size for file in Path(output).rglob("*.parquet")
        }
        bytes_written.append(
            sum(size for file, size in file_sizes.items() if file not in previous_sizes)
        )
        bytes_stored.append(sum(file_sizes.values()))
    incremental_write_sizes = [
        size for index, size in enumerate(bytes_written) if 0 < index % 10 < 9
    ]
    assert max(incremental_write_sizes) < min(
        1.1 * bytes_written[1], bytes_written[0] / 2
    )
    assert max(bytes_stored[40:]) < 1.25 * max(bytes_stored[20:30])
    assert sorted(values(job.result(), "value")) == [0] * 351 + list(range(1, 50))
