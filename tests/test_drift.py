"""Tests for inferring poller settings from a hand-built packet capture."""

from fleetgauge.plans.capture.queries import poller_config_drift
from tests.builders import OID, make_device, make_reply, make_request, values


def test_infers_retries_timeouts_and_oids(spark, make_fleet, either_way):
    def make_attempts(
        first_id: int,
        times: list[float],
        target: str,
        flow: str = "poller:1",
        **fields: object,
    ) -> list:
        return [
            make_request(
                first_id + n, seconds, target, flow, request_id=first_id, **fields
            )
            for n, seconds in enumerate(times)
        ]

    rows = [
        *make_attempts(10, [0, 0, 1.1, 2.6], "steady"),
        *make_attempts(20, [60], "steady"),
        make_reply(29, 60.1, "steady"),
    ]
    rows += [
        *make_attempts(30, [0, 1, 2, 3], "eager"),
        *make_attempts(40, [0, 1.100001], "patient"),
    ]
    rows += [
        *make_attempts(50, [0], "outdated"),
        *make_attempts(60, [9], "outdated", oid="1.3.9.0"),
    ]
    rows += [
        *make_attempts(70, [0], "steady", "scanner:1", oid="1.3.9.0"),
        *make_attempts(80, [0], "stranger"),
    ]
    targets = [
        make_device(1, "steady"),
        make_device(2, "eager"),
        make_device(3, "patient"),
        make_device(4, "outdated", list_id="two"),
    ]
    fleet = make_fleet(
        targets=targets,
        oid_files=[("list", OID), ("two", f"{OID}\n1.3.8.0")],
        packets=rows * 2,
    )
    assert values(poller_config_drift(spark, fleet.data_dir)) == [
        ("eager", "poller", 1, 3, 1_000_000, 0, 0, True),
        ("outdated", "poller", 2, 0, None, 1, 1, True),
        ("patient", "poller", 1, 1, 1_100_001, 0, 0, True),
        ("steady", "poller", 2, 2, 1_100_000, 0, 0, False),
    ]
