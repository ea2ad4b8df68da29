"""Task count scales with input size to keep tasks bounded, even when the session has few shuffle partitions."""

import pytest

from fleetgauge.fleet import Fleet
from fleetgauge.models.level_shifts import segment_by_level
from fleetgauge.operators.arrivals import find_resend_conflicts
from fleetgauge.scaling.sizes import bounded_tasks, estimate_input_bytes
from tests.builders import OID, make_device, sample, values

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture
def fleet(make_fleet, configure) -> Fleet:
    """Build 50 series of 20 timestamps with two samples each, and set the session to one shuffle partition."""
    samples = [
        sample(n, n // 100, n % 2, target=f"d{n // 2 % 50}") for n in range(2000)
    ]
    test_fleet = make_fleet(
        samples=samples,
        targets=[make_device(n, f"d{n}") for n in range(50)],
        oid_files=[("list", OID)],
    )
    input_bytes = estimate_input_bytes(test_fleet.table("samples"))
    configure(
        {
            SHUFFLE_PARTITIONS_KEY: 1,
            "spark.sql.files.maxPartitionBytes": input_bytes,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": input_bytes,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return test_fleet


def test_shuffle_partitions_scale_with_input_and_session_conf_is_restored(spark):
    def get_num_partitions(df) -> int:
        with bounded_tasks(df):
            return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))

    original_conf = spark.conf.getAll
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("id int")
    assert (
        get_num_partitions(spark.range(10))
        == get_num_partitions(unknown_size_df)
        == int(original_conf[SHUFFLE_PARTITIONS_KEY])
    )
    assert get_num_partitions(spark.range(10**10)) == pytest.approx(
        10 * get_num_partitions(spark.range(10**9)), rel=0.01
    )
    assert spark.conf.getAll == original_conf


def test_level_segments_are_distributed_across_tasks(fleet):
    segments_df = segment_by_level(fleet.series.readings)
    assert values(segments_df, "n_readings") == [20] * 50
    assert len(segments_df.inputFiles()) >= 4


def test_resend_conflicts_are_distributed_across_tasks(fleet):
    conflicts_df = find_resend_conflicts(fleet.table("samples"))
    assert sorted(values(conflicts_df, "first_sample_id", "last_sample_id")) == [
        (n, n + 1) for n in range(0, 2000, 2)
    ]
    assert len(conflicts_df.inputFiles()) >= 4
