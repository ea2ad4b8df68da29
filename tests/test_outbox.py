"""Each document is sent once, in batches of bounded size. No test opens a connection."""

import re
import time
import uuid
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from fleetgauge.jobs.outbox import THROTTLE_CONFIG_KEYS, ThrottleConfig
from tests.builders import OID, at, make_device, sample, values

TABLES = {
    "targets": [make_device(1, "a", endpoint_url="http://flaky"), make_device(2, "b")],
    "oid_files": [("list", OID)],
}


@pytest.fixture
def pace(configure):
    return lambda **limits: configure(
        {THROTTLE_CONFIG_KEYS[name]: str(value) for name, value in limits.items()}
    )


@pytest.fixture
def posts(tmp_path) -> Path:
    (tmp_path / "posts").mkdir()
    return tmp_path / "posts"


def make_flaky_transport(posts_dir: Path, errors: list[type[Exception]]):
    """Build a fake transport that records each POST in `posts_dir`. The first POSTs to host 'flaky' raise `errors`."""

    class FlakyTransport:
        def post(self, endpoint, body, content_type):
            previous_attempts = len(list(posts_dir.glob("flaky-*")))
            (posts_dir / f"{endpoint.host}-{uuid.uuid4().hex}").write_bytes(body)
            if endpoint.host == "flaky" and previous_attempts < len(errors):
                raise errors[previous_attempts]
            return "HTTP/1.1 200 OK"

        def close(self):
            pass

    return FlakyTransport()


def count_unique_posts(posts_dir: Path) -> int:
    bodies = [file.read_bytes() for file in posts_dir.iterdir()]
    assert len(set(bodies)) == len(bodies)
    return len(bodies)


def make_task_reporting_transport(delay_s: float = 0):
    """Build a fake transport that responds with the stage and partition IDs. POSTs to host 'flaky' take `delay_s`."""

    class TaskReportingTransport:
        def post(self, endpoint, body, content_type):
            time.sleep(delay_s * (endpoint.host == "flaky"))
            task_context = TaskContext.get()
            return f"HTTP/1.1 200 {task_context.stageId()} {task_context.partitionId()}"

        def close(self):
            pass

    return TaskReportingTransport()


def test_throttle_config_prefers_arguments_then_spark_conf_then_defaults(spark, pace):
    pace(unit_size=7, tasks_per_collector=3)
    assert ThrottleConfig.of(
        spark, tasks_per_collector=5, unit_size=None
    ) == ThrottleConfig(unit_size=7, tasks_per_collector=5)
    with pytest.raises(ValueError, match="positive"):
        ThrottleConfig(in_flight=0)
