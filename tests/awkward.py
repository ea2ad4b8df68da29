"""Generates a small random fleet dense in edge cases: ties, boundary values, nulls, duplicates and corrupt records.

All data is synthetic, including the community strings and the deliberately corrupted text and bytes.
"""

import json
from pathlib import Path
from random import Random

from fleetgauge.functions import oids
from tests.builders import (
    URL,
    at,
    encode_element,
    encode_integer,
    encode_message,
    write_tables,
)

TARGETS = [
    "hub",
    "a",
    "b",
    "c",
    "d",
    "e",
    "f",
    "zähler",
    "\uff21",
    "\U0001f4e1",
    'q"\\\n',
]
GAUGES = [
    oids.PROCESSOR_LOAD,
    oids.TEMPERATURE,
    oids.MEMORY_USED,
    oids.MEMORY_TOTAL,
    "1.3.60.0",
]
COUNTER = "1.3.6.4294967295.0"
PLANNED_OIDS = [oids.UPTIME, oids.UPLINK, *GAUGES, COUNTER]

URLS = [
    URL,
    "https://Collector.example",
    "HTTPS://É.example/p?q=1#f",
    "://h:\t+080x/a://b",
    "http://user@h?x/y:1\n",
    "http://h/" + "p" * 510,
]
BAD_URLS = [
    None,
    "",
    "h:1/p",
    "http://h:/",
    "http://h:65536",
    "otlphttp://h",
    "http://h/" + "é" * 256,
]
TEXTS = [
    *(
        b"41.5 C",
        b" \t-1.5e3x",
        b"1e",
        b"4,75",
        b".25",
        b"5.",
        b".",
        b"- 1",
        b"+7",
        b"",
        b"n/a",
        b"12\x0034",
    ),
    *(
        b"0x2F",
        b"-0X.8",
        b"0x1.8p1",
        b"0x1p",
        b"0xg",
        b"inflow",
        b"-INF",
        b"-nan",
        b"1e999",
        b"1e-999",
        b"3f",
    ),
    *(
        b"9\xfe\xff",
        b"\xa05",
        b" " * 126 + b"12",
        b"12345678905",
        b"1.2345678905",
        b"0.1234567891500",
        None,
    ),
]
WIRE_VALUES = [
    *(
        encode_integer(-123),
        encode_integer(2**32 - 1, 0x43),
        encode_element(0x43, b"\xff" * 4),
        encode_element(0x02, b"\x01" * 9),
    ),
    *(encode_element(0x02), encode_integer(7, 0x41)),
]
EDGE_CASE_REPLIES = [
    *(
        {"request_id": 2**62},
        {"version": 0},
        {"error_status": 5},
        {"varbinds": 2},
        {"pdu": 0xA7},
    ),
    *(
        {"oid": b"\xff" * 7},
        {"oid": b"\x2b" + b"\x01" * 70},
        {"oid": GAUGES[1]},
        {"length_bytes": 8},
    ),
]
LOG_TIMES = [
    *["11/Mar/2025 22:05:09"] * 5,
    "30/Feb/2025 22:05:09",
    "11/MAR/2025 22:05:09",
    "11/Mar/2025 24:00:00",
]
STATUS_LINES = [
    *["HTTP/1.1 200 OK"] * 12,
    *(
        "HTTP/1.1 299",
        "HTTP/1.1 404 No",
        "HTTP/1.1 503 Busy",
        "HTTP/2 200",
        "HTTP/1.0 \t+202x",
        "HTTP/1.1 OK 200",
    ),
    *(
        "HTTP/1.1 99999999999",
        "HTTP/1.1 -200 OK",
        "HTTP/1.1-proxy 20",
        "HTTP/éé 200",
        " HTTP/1.1 200 OK",
        "",
        None,
    ),
]
BAD_MAPPINGS = [
    *(
        None,
        "",
        "null",
        "[]",
        '{"1.0": {}',
        "{'1.0': {}}",
        '{"1.0": {}} x',
        '{"1.0": {}}]',
        '{"1.0": {},}',
    ),
    *(
        '{"1.0": null}',
        '{"1.0": "{}"}',
        '{"1.0": {"name": 1, "name": "x"}}',
        '{"1.0": {"type": null}}',
    ),
    *('{"1.0": {"x": NaN}}', '{"1.0": {}}, {"2.0": {}}'),
]


def _with_duplicates(rng: Random, rows: list[dict], id_column: str) -> list[dict]:
    rows_with_ids = [
        {id_column: row_id, **row}
        for row_id, row in enumerate(rng.sample(rows, len(rows)))
    ]
    rows_with_ids += (
        rng.choices(rows_with_ids, k=len(rows) // 10) + rows_with_ids[:1] * 50
    )
    return rng.sample(rows_with_ids, len(rows_with_ids))


def _with_nulls(rng: Random, row: dict, *columns: str) -> dict:
    return row | {name: None for name in columns if rng.random() < 0.01}


def _generate_targets(rng: Random) -> list[dict]:
    def make_row(target: str | None) -> dict:
        return {
            "target": target,
            "port": rng.choice([None, 0, 1161]),
            "community": rng.choice([None, "", "public", "made-up-é"]),
            "list_id": rng.choice(["full"] * 6 + ["long", "empty", "absent"]),
            "mapping_id": rng.choice(
                ["m0", "m1", "m2", "m3", "bad1", "absent", "", None]
            ),
            "endpoint_url": rng.choice(URLS),
            "interval_s": rng.choice([None, 100, 300, 600, 2**31 - 1]),
            "retries": rng.choice([None, None, -1, 0, 1, 2**31 - 1]),
            "timeout_ms": rng.choice([None, None, 250, 500, 0, -1, 2**31 - 1]),
        }

    valid_settings = {
        "list_id": "full",
        "mapping_id": "m0",
        "interval_s": 100,
        "retries": None,
        "timeout_ms": None,
    }
    rows = [make_row(rng.choice(TARGETS)) | {"endpoint_url": url} for url in BAD_URLS]
    rows += [
        make_row("hub") | valid_settings,
        make_row("a") | {"interval_s": 0},
        make_row(None),
        make_row(""),
        make_row("spare"),
    ]
    rows += [make_row(target) for target in TARGETS + TARGETS[:3]]
    return [{"config_id": config_id, **row} for config_id, row in enumerate(rows)]


def _generate_oid_files() -> list[tuple]:
    edge_case_lines = ["", " # note", "\t01.003.00", "1.3.0 ", "1.3.0\r", "\ufeff1.0"]
    edge_case_lines += [".1.0", "1..0", "1.3.10", "0", "1.4294967296.0"]
    long_oids = [".".join(["1"] * count + ["0"]) for count in (63, 64)]
    return [
        (
            "full",
            "\n".join([*PLANNED_OIDS, *edge_case_lines, *long_oids, PLANNED_OIDS[0]]),
        ),
        (
            "long",
            "\n".join(
                [
                    *PLANNED_OIDS[:3],
                    *(f"1.3.{n}.0" for n in range(124)),
                    "1.3.1",
                    *PLANNED_OIDS[3:],
                ]
            )
            + "\n",
        ),
        ("empty", ""),
        ("unreadable", None),
    ]


def _generate_mapping_files(rng: Random) -> list[tuple]:
    def make_entry() -> str:
        names = ["", "load", "Load", 'é"\\\u0001\n', *(f"chain{n}" for n in range(8))]
        fields = [
            ("name", rng.choice(names)),
            ("name", rng.choice(names)),
            ("unit", rng.choice(["", "%", "s"])),
        ]
        fields += [("type", "gauge"), ("Name", 1), ("more", {"name": [None]})]
        body = ", ".join(
            f'"{key}": {json.dumps(value)}'
            for key, value in rng.sample(fields, rng.randrange(5))
        )
        return f'"{rng.choice([*PLANNED_OIDS, "01.3.60.0", *(f"1.{n}" for n in range(9))])}": {{{body}}}'

    valid_mappings = [
        (f"m{n}", " {" + ",\r\n".join(make_entry() for _ in range(16)) + "}\n")
        for n in range(4)
    ]
    return [
        *valid_mappings,
        ("none", "{}"),
        *((f"bad{n}", text) for n, text in enumerate(BAD_MAPPINGS)),
    ]


def _generate_samples(rng: Random) -> list[dict]:
    rows = []

    def add_sample(
        target: str,
        seconds: float,
        oid: str,
        tag: int,
        int_value: int | None = None,
        raw: bytes | None = None,
    ):
        delay = rng.choice([0] * 12 + [600, -600, 600.000001, 30_000])
        row = {
            "target": target,
            "ts": at(seconds),
            "oid": oid,
            "value_tag": tag,
            "int_value": int_value,
            "raw_value": raw,
        }
        rows.append(_with_nulls(rng, row, *row) | {"received_at": at(seconds + delay)})

    outage_times = [rng.randrange(0, 108_000, 300) for _ in range(4)]
    for index, target in enumerate([*TARGETS, "HUB"]):
        uplink = rng.choice(
            [*TARGETS[max(index - 2, 0) : index]] * 5 + [target, "nowhere"]
        ).encode()
        boot_times = [
            -(2**32) / 100 + 50_000.96,
            *(
                outage + rng.choice([0, 0, 30, 60])
                for outage in rng.sample(outage_times, 3)
            ),
        ]
        gauge_value, counter_value = 62, 2**32 - 5_000
        for seconds in sorted(
            rng.choices(range(0, 108_000, 300), k=240 if target == "hub" else 60)
        ):
            ticks = round(
                (seconds - max(boot for boot in boot_times if boot <= seconds)) * 100
            )
            flapping = target == "hub" and rng.random() < 0.3
            add_sample(
                target,
                seconds,
                oids.UPTIME,
                67,
                rng.randrange(-1, 9_000, 1_500) if flapping else ticks,
            )
            add_sample(target, seconds, oids.UPLINK, 4, raw=uplink)
            counter_value += rng.choice([0, 500, 500, 2**62, -100])
            add_sample(
                target,
                seconds,
                COUNTER,
                rng.choice([65, 70]),
                raw=counter_value.to_bytes(10)[rng.choice([0, 1, 1, 1, 6]) :],
            )
            if not 30_000 < seconds < 60_000:
                gauge_value = rng.choice([60, 65, *range(55, 70)]) + (
                    300 if rng.random() < 0.02 else 0
                )
            for oid in GAUGES[:4]:
                add_sample(
                    target,
                    seconds + rng.choice([0, 0, 60, -60, 60.000001]),
                    oid,
                    2,
                    gauge_value * (rng.random() > 0.01),
                )
            add_sample(
                target,
                seconds,
                rng.choice([GAUGES[4]] * 5 + [".1.3.0", "01.3.060.0"]),
                4,
                raw=rng.choice(TEXTS),
            )
    return _with_duplicates(rng, rows, "sample_id")


def _corrupt_payload(rng: Random, payload: bytes) -> bytes:
    offset = rng.randrange(len(payload))
    byte = bytes([rng.choice([0x00, 0x09, 0x7F, 0x80, 0x81, 0x88, 0x89, 0xFF])])
    return rng.choice(
        [
            payload[:offset],
            payload + b"\x00\x01",
            *[payload[:offset] + byte + payload[offset + 1 :]] * 6,
        ]
    )


def _generate_packets(rng: Random) -> list[dict]:
    rows = []

    def add_packet(
        target: str, seconds: float, flow: str, direction: str, payload: bytes
    ):
        payload = _corrupt_payload(rng, payload) if rng.random() < 0.08 else payload
        row = {
            "target": target,
            "flow": flow,
            "direction": direction,
            "payload": payload,
        }
        rows.append(_with_nulls(rng, row, *row) | {"ts": at(seconds)})

    for target in [*TARGETS, "hub", "hub", "stranger"]:
        seconds = 0
        for _ in range(90):
            seconds += rng.choice([0, 0.25, 0.5, 1, 2, 2.000001, 60, 400])
            flow = rng.choice(["p:1", "p:1", "p:2", "[::1]:3", "bare"])
            request_fields = {
                "request_id": rng.choice([1, 1, -2]),
                "oid": rng.choice([*[PLANNED_OIDS[0]] * 3, GAUGES[0], "1.3.0"]),
            }
            add_packet(
                target,
                seconds,
                flow,
                "request",
                encode_message(
                    0xA0, community=rng.choice([b"public", b""]), **request_fields
                ),
            )
            for _ in range(0 if seconds % 1500 < 600 else rng.choice([0, 1, 1, 1, 2])):
                value = rng.choice(
                    [*WIRE_VALUES, encode_element(0x04, rng.choice(TEXTS) or b"")]
                )
                response = encode_message(
                    **request_fields
                    | {"value": value}
                    | rng.choice(EDGE_CASE_REPLIES + [{}] * 20)
                )
                add_packet(
                    target,
                    seconds + rng.choice([0, 0.25, 0.25, 0.5, 1, 1.000001, 5, 60]),
                    flow,
                    "response",
                    response,
                )
    return _with_duplicates(rng, rows, "packet_id")


def _generate_receipts(rng: Random) -> list[dict]:
    rows = [
        {
            "ts": at(rng.randrange(3000, 4800, 100)),
            "target": rng.choice(TARGETS[:3]),
            "endpoint_url": rng.choice(
                [*URLS[:3], URL.replace("collector", "COLLECTOR"), "broken"]
            ),
            "n_points": rng.choice([1, 2, 2**31 - 1]),
            "first_nano": 2**62 + rng.randrange(150),
            "status_line": rng.choice(STATUS_LINES),
        }
        for _ in range(300)
    ]
    return _with_duplicates(rng, rows, "receipt_id")


def _generate_document(rng: Random) -> str:
    def maybe_corrupt(value: object) -> object:
        return (
            rng.choice([None, 7, "x", True, [], {}]) if rng.random() < 0.04 else value
        )

    def make_list(factory) -> object:
        return maybe_corrupt(
            [maybe_corrupt(factory()) for _ in range(rng.choice([0, 1, 1, 1, 2]))]
        )

    def make_data_point() -> dict:
        time_ns = 2**62 + rng.randrange(150)
        return {
            "asDouble": maybe_corrupt(
                rng.choice(
                    [1, 0.1, -2.5e-300, 10**40, "NaN", "-Infinity", "1.5", "nan"]
                )
            ),
            "timeUnixNano": maybe_corrupt(
                rng.choice(
                    [str(time_ns)] * 6
                    + [time_ns, -1, "-1", "007", 2**63, str(2**63), 1.0]
                )
            ),
        }

    def make_metric() -> dict:
        metric_type = rng.choice(["gauge"] * 9 + ["sum"])
        name = rng.choice(["load", "snmp.", *(f"snmp.{oid}" for oid in PLANNED_OIDS)])
        return {
            "name": maybe_corrupt(name),
            "unit": maybe_corrupt("ms"),
            metric_type: maybe_corrupt({"dataPoints": make_list(make_data_point)}),
        }

    def make_attribute() -> dict:
        key = rng.choice(["host.name", "host.name", "service.name"])
        return {
            "key": maybe_corrupt(key),
            "value": maybe_corrupt(
                {"stringValue": maybe_corrupt(rng.choice(TARGETS[:3]))}
            ),
        }

    def make_scope() -> dict:
        return {"metrics": make_list(make_metric)}

    def make_resource() -> dict:
        return {
            "resource": maybe_corrupt({"attributes": make_list(make_attribute)}),
            "scopeMetrics": make_list(make_scope),
        }

    text = json.dumps({"resourceMetrics": make_list(make_resource)})
    return rng.choice(
        [text] * 14
        + [
            f" {text}\r",
            text[:-1],
            text + "]",
            f"[{text}]",
            text.replace('"NaN"', "nan"),
        ]
    )


def _generate_collector_log(rng: Random) -> list[tuple]:
    lines = []
    for _ in range(400):
        body = _generate_document(rng)
        timestamp = rng.choice(LOG_TIMES)
        header = rng.choice(
            [f"host /v1 len={len(body)}"] * 6
            + ["{h /v1 len=0", "h  /v1 len=1", "h / len=" + "1" * 19]
        )
        entry_lines = [
            header,
            body,
            f'host - - [{timestamp}] "POST /v1 HTTP/1.1" {rng.choice(["200", "050"])} -',
        ]
        lines += [
            line if rng.random() < 0.93 else rng.choice([None, "", "{é}"])
            for line in entry_lines
        ]
    rows = [
        (f"log{index // 900}", index % 900 + 1, line)
        for index, line in enumerate(lines[1:])
    ]
    return rng.sample(rows, len(rows))


def write_edge_case_fleet(directory: Path, seed: int) -> str:
    """Generate a fleet from `seed` and write its input tables to `directory`."""
    rng = Random(seed)
    labels = [
        (n, rng.choice(TARGETS), at(n % 30 * 3600), rng.choice([0, 1, 2, None]))
        for n in range(200)
    ]
    return write_tables(
        directory,
        targets=_generate_targets(rng),
        oid_files=_generate_oid_files(),
        mapping_files=_generate_mapping_files(rng),
        samples=_generate_samples(rng),
        packets=_generate_packets(rng),
        receipts=_generate_receipts(rng),
        collector_log=_generate_collector_log(rng),
        fault_labels=labels,
    )
