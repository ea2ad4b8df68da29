"""Tests for deriving the value, name, unit and timestamp of a gauge data point."""

import json
import math

from fleetgauge.operators import gauges
from tests.builders import OID, at, make_device, sample, values


def test_parses_numeric_prefix_of_text_values(frame):
    cases = {
        b"23.5 C": 23.5,
        b" \t\x0b-1.5e3x": -1500.0,
        b"1e": 1.0,
        b"1,5": 1.0,
        b".5": 0.5,
        b"3f": 3.0,
        b"-0": -0.0,
        b"0x1A": 26.0,
        b"-0X1.8P1": -3.0,
        b"0x1e+1": 30.0,
        b"0xg": 0.0,
        b"12\x0034": 12.0,
        b"12\xff": 12.0,
        b"\xa012": 0.0,
        b"- 1": 0.0,
        b"Linux": 0.0,
        b"": 0.0,
        None: 0.0,
        b" " * 126 + b"12": 1.0,
        b"9007199254740993": 9007199254740992.0,
        b"info": math.inf,
        b"-1e99999999999": -math.inf,
        b"-nano": math.nan,
    }
    rows = [
        sample(n, 0, None, value_tag=4, raw_value=text) for n, text in enumerate(cases)
    ]
    converted = values(gauges.add_value(frame("samples", rows)), "value")
    assert list(map(repr, converted)) == list(map(repr, cases.values()))


def test_converts_ticks_to_milliseconds_without_overflow(frame):
    rows = [
        sample(1, 0, -1, value_tag=67),
        sample(2, 0, 2**63 - 1, value_tag=67),
        sample(3, 0, None),
    ]
    assert values(gauges.add_value(frame("samples", rows)), "value") == [
        -10.0,
        2.0**63 * 10,
        0.0,
    ]


def test_resolves_name_and_unit_from_mapping(frame):
    fallback = f"snmp.{OID}"
    cases = {
        (None, None, 67): (fallback, "ms"),
        (None, None, 2): (fallback, ""),
        ("up", "s", 67): ("up", "s"),
        ("up", "", 67): ("up", "ms"),
        ("up", "", 4): ("up", ""),
        ("", "", 67): (fallback, "ms"),
        ("", "s", 67): (fallback, ""),
        ("", "s", 2): (fallback, ""),
    }
    schema = "n int, oid string, map_name string, map_unit string, value_tag int"
    df = frame(schema, [(n, OID, *case) for n, case in enumerate(cases)])
    assert values(gauges.add_metric_identity(df), "name", "unit") == list(
        cases.values()
    )


def test_missing_timestamp_falls_back_to_arrival_time(frame):
    deduplicated = gauges.deduplicate_samples(
        frame("samples", [sample(1, 0.000001, 5, ts=None)] * 2)
    )
    assert values(gauges.add_timestamp(deduplicated), "ts", "time_unix_nano") == [
        (at(0.000001), 1741629600000001000)
    ]


def test_reports_first_matching_quarantine_reason(make_fleet):
    fleet = make_fleet(
        targets=[
            make_device(1, "a", mapping_id="m"),
            make_device(2, "idle", list_id="absent"),
        ],
        oid_files=[("list", f"{OID}\n{OID}")],
        mapping_files=[("m", json.dumps({OID: {"name": "up"}}))],
        samples=[
            sample(1, 0, 1),
            sample(2, 0, 1, "A", value_tag=None),
            sample(3, 0, 1, "A", value_tag=65),
            sample(4, 0, 1, "idle"),
            sample(5, 0, 1, oid=f".{OID}", value_tag=65),
            sample(6, 0, 1, value_tag=66),
        ],
    )
    routed = gauges.route_screened_rows(
        gauges.screen(fleet.table("samples"), fleet.profiles)
    )
    assert values(routed, "kind", "name", "reason") == [
        ("gauges", "up", None),
        ("quarantine", None, "incomplete"),
        ("quarantine", None, "unknown_target"),
        ("quarantine", None, "unplanned"),
        ("quarantine", None, "unplanned"),
        ("quarantine", None, "unsupported_type"),
    ]
