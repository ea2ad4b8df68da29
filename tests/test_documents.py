"""Tests for serialising and parsing OTLP documents."""

import json
import math

import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from fleetgauge.operators.collector_logs import scan_documents
from tests.builders import sample, values

# Uptime polled every ten seconds, as (ticks reported by the device, export timestamp) pairs.
RECORDED_EXPORTS = [
    (7296532, 1759500732003603000),
    (7297533, 1759500742014181000),
    (7298534, 1759500752021713000),
    (7299535, 1759500762028939000),
    (7300536, 1759500772037354000),
    (7301536, 1759500782043293000),
    (7302537, 1759500792049580000),
    (7303538, 1759500802058429000),
]

_NEAR_TIES = st.builds(
    "{}5e{}".format, st.integers(10**9, 10**10), st.integers(-330, 290)
).map(float)
_NEAR_POWERS = st.builds(
    math.nextafter, st.integers(-30, 40).map(lambda power: 10.0**power), st.floats(0)
)


def _parse_strict_json(text: str) -> dict:
    return json.loads(text, parse_constant=pytest.fail)


def _parse_documents(documents):
    lines = documents.selectExpr("body AS line")
    return scan_documents(lines).selectExpr(
        "target", "name", "unit", "value AS as_double", "time_unix_nano"
    )


def test_fields_with_wrong_types_are_treated_as_missing(frame):
    points = [
        7,
        {"asDouble": "1.5", "timeUnixNano": 1.0},
        {"asDouble": 2, "timeUnixNano": "007"},
    ]
    metrics = [
        {"name": 5, "unit": None, "gauge": {"dataPoints": points}},
        {"name": "x", "gauge": []},
    ]
    line = json.dumps(
        {
            "resourceMetrics": [
                "x",
                {"resource": 1, "scopeMetrics": [{"metrics": metrics}]},
            ]
        }
    )
    parsed = scan_documents(frame("line string", [(line,)]))
    assert values(
        parsed, "point_no", "target", "name", "unit", "value", "time_unix_nano"
    ) == [
        (1, None, None, "", None, None),
        (2, None, None, "", None, None),
        (3, None, None, "", 2.0, 7),
    ]


def test_quarantines_malformed_documents(frame):
    # Synthetic lines, deliberately corrupted for this test.
    malformed = [
        '{"resourceMetrics":[',
        '{"resourceMetrics":[nan]}',
        '{"resourceMetrics":[]}]',
        '{"resourceMetrics":{}}',
    ]
    lines = [*malformed, '{"resourceMetrics":[]}', "receiver ready", "", None]
    parsed = scan_documents(frame("n int, line string", enumerate(lines)))
    assert values(parsed, "line", "kind") == [
        (line, "quarantine") for line in malformed
    ]
