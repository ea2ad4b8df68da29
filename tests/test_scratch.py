"""Scratch tables are cleaned up when their scope exits. All network frames and addresses are synthetic."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import cloudpickle
from fleetgauge.scaling.scratch import (
    Workspace,
    current_scope,
    materialize,
    scratch_scope,
    within,
)
from fleetgauge.streaming.captures import CaptureStream
from tests.builders import sample, values
from tests.test_capture_files import (
    ADDRESSES,
    DEVICE,
    POLLER,
    make_pcap,
    make_udp_frame,
)


@pytest.fixture
def left_behind(spark) -> Callable[[], int]:
    """Return a function that counts the directories the test has added to the shared checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("*/*"))
    return lambda: len(set(checkpoint_dir.glob("*/*")) - existing_dirs)


def test_scope_deletes_only_its_own_tables(spark, left_behind):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        outer_scope = current_scope()
        with scratch_scope(), ThreadPoolExecutor(1) as pool:
            assert values(materialize(materialize(spark.range(2)))) == [0, 1]
            with within(outer_scope):
                outer_df = materialize(spark.range(3))
            other_thread_df = pool.submit(materialize, spark.range(4)).result()
            assert left_behind() == 5
        assert (outer_df.count(), left_behind()) == (3, 3)
    assert (unscoped_df.count(), other_thread_df.count(), left_behind()) == (1, 4, 2)


def test_failed_scope_deletes_retained_and_partially_written_tables(spark, left_behind):
    with pytest.raises(Exception, match="stopped"), scratch_scope():
        with Workspace() as workspace:
            retained_df = workspace.keep(workspace.store(spark.range(3)))
        materialize(
            retained_df.selectExpr("IF(id = 2, raise_error('stopped'), id) AS id")
        )
    assert (current_scope(), left_behind()) == (None, 0)


def test_scope_is_not_serialized_to_executors(spark):
    with scratch_scope():
        materialize(spark.range(1))
        assert cloudpickle.loads(cloudpickle.dumps(current_scope))() is None


def test_micro_batches_clean_up_scratch_tables(
    make_fleet, tmp_path, output, left_behind
):
    (input_dir := tmp_path / "inbox").mkdir()
    for index in range(2):
        (input_dir / f"{index}.pcap").write_bytes(
            make_pcap(make_udp_frame(POLLER, DEVICE, bytes([index])))
        )
    job = CaptureStream(make_fleet(addresses=ADDRESSES), output, str(input_dir))
    job.run(str(input_dir), interval=None, max_files=1)
    assert (sorted(values(job.result(), "payload")), left_behind()) == (
        [b"\0", b"\1"],
        0,
    )
