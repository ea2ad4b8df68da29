"""Tests for the inventory, OID lists, mapping files and the polling plan built from them."""

import json
from dataclasses import replace

from fleetgauge.jobs.configuration import build_plan
from fleetgauge.operators import inventory, mappings, oid_lists
from fleetgauge.sources.tables import VersionedTable
from tests.awkward import BAD_MAPPINGS
from tests.builders import OID, make_device, values
from tests.comparison import assert_tables_equal


def test_parses_endpoints_without_normalising(frame):
    cases = {
        "http://localhost:4318/v1/metrics": ("http", "localhost", 4318, "/v1/metrics"),
        "http://h": ("http", "h", 80, "/"),
        "https://h/p?q=1#f": ("https", "h", 443, "/p?q=1#f"),
        "HTTPS://H": ("HTTPS", "H", 80, "/"),
        "http://my_host: +080x/p": ("http", "my_host", 80, "/p"),
        "://user@h?q/a:1": ("", "user@h?q", 80, "/a:1"),
        f"seven77://{'h' * 255}:65535/{'p' * 510}": (
            "seven77",
            "h" * 255,
            65535,
            "/" + "p" * 510,
        ),
    }
    targets = frame(
        "targets",
        [make_device(n, "a", endpoint_url=url) for n, url in enumerate(cases)],
    )
    assert values(
        inventory.parse_endpoints(targets), "scheme", "host", "port", "path"
    ) == list(cases.values())


def test_rejects_invalid_endpoints(frame):
    urls = [
        None,
        "",
        "h:4318/p",
        "http:///p",
        "http://h:0/",
        "http://h:65536/",
        "http://h:/1",
        "http://h:-1",
    ]
    urls += [
        "http://[::1]:4318/",
        "eight888://h",
        "http://" + "é" * 128,
        "http://h/" + "p" * 511,
    ]
    targets = frame(
        "targets", [make_device(n, "a", endpoint_url=url) for n, url in enumerate(urls)]
    )
    parsed = values(
        inventory.parse_endpoints(targets), "scheme", "host", "port", "path", "reason"
    )
    assert set(parsed) == {(None, None, None, None, "invalid_endpoint")}


def test_keeps_first_valid_row_per_target(frame):
    targets = frame(
        "targets",
        [
            make_device(1, "a", interval_s=0),
            make_device(2, "a", endpoint_url="nowhere"),
            make_device(3, "a", retries=-1),
            make_device(4, "a"),
            make_device(5, "A"),
            make_device(6, None),
            make_device(7, "b", list_id=""),
        ],
    )
    resolved = inventory.resolve_targets(targets)
    reasons = [
        "invalid_target",
        "invalid_endpoint",
        None,
        "duplicate_target",
        None,
        *["invalid_target"] * 2,
    ]
    assert values(resolved, "reason") == reasons
    assert "community" not in resolved.columns
    settings = values(
        inventory.devices(targets),
        "target",
        "port",
        "interval_s",
        "retries",
        "timeout_ms",
    )
    assert settings == [("A", 161, 10, 2, 1000), ("a", 161, 10, -1, 1000)]


def test_skips_blank_lines_and_comments_but_preserves_line_numbers(frame):
    files = frame(
        "oid_files",
        [("l", "\n # note\n\t 1.3.0 \r\n\n1.3.0 # why"), ("empty", ""), ("lost", None)],
    )
    assert values(oid_lists.scan_lines(files), "line_no", "line") == [
        (3, "1.3.0 \r"),
        (5, "1.3.0 # why"),
    ]


def test_validates_each_oid_line(frame):
    valid_oids = {
        OID: OID,
        "01.003.00": "1.3.0",
        "1.3.4294967295.0": "1.3.4294967295.0",
        "0": "0",
        "0" * 30: "0",
    }
    invalid_oids = [
        "1.3.4294967296.0",
        "9" * 30 + ".0",
        ".1.3.0",
        "1..0",
        "1.3.",
        "1.x.0",
        "1.0\r",
        "1." * 64 + "0",
        "１.0",
    ]
    files = frame(
        "oid_files", [("l", "\n".join([*valid_oids, "1.3.6.10", *invalid_oids]))]
    )
    assert values(
        oid_lists.validate_lists(files).drop("list_id"), "oid", "position", "reason"
    ) == [
        *((oid, position, None) for position, oid in enumerate(valid_oids.values(), 1)),
        ("1.3.6.10", None, "not_scalar"),
        *[(None, None, "invalid_oid")] * len(invalid_oids),
    ]


def test_oid_limit_counts_duplicates_but_not_rejected_lines(frame):
    files = frame("oid_files", [("l", "junk\n" + "1.3.0\n" * 130)])
    reasons = values(oid_lists.validate_lists(files).drop("list_id"), "reason")
    assert reasons == ["invalid_oid", *[None] * 128, "over_limit", "over_limit"]
    assert (
        oid_lists.validate_lists(files, limit=None).filter("reason IS NULL").count()
        == 130
    )


def test_duplicate_mapping_keys_keep_first_entry_and_last_field(frame):
    content = r"""{
        "1.0": { "name": "old", "name": "caf\u00e9", "type": "gauge", "Unit": 3, "x": {"a": 1, "a": 2} },
        "1.0": { "name": "hidden", "unit": "s" },
        "01.0": {}
    }"""
    entries = mappings.scan_entries(
        frame("mapping_files", [("m", content), ("nothing", "{}")])
    )
    assert sorted(values(mappings.keep_first_entries(entries))) == [
        ("m", "01.0", 3, "", "", 0),
        ("m", "1.0", 1, "café", "", 1),
    ]


def test_long_names_and_units_are_not_truncated(frame):
    content = json.dumps({"1.0": {"name": "n" * 5000, "unit": "u" * 300}})
    entries = mappings.scan_entries(frame("mapping_files", [("m", content)]))
    assert values(entries, "name", "unit") == [("n" * 5000, "u" * 300)]


def test_invalid_mapping_yields_one_error_row_and_no_entries(frame):
    files = frame(
        "mapping_files", [(str(n), content) for n, content in enumerate(BAD_MAPPINGS)]
    )
    rows = values(
        mappings.scan_entries(files), "entry_no", "oid", "name", "unit", "reason"
    )
    assert rows == [(0, None, None, None, "invalid_mapping")] * len(BAD_MAPPINGS)


def test_folder_sources_match_table_sources(make_fleet, tmp_path):
    tables = {
        "oid_files": [("a b+c%20é.txt", "\ufeff1.0\r\n\n2.0"), ("empty.txt", "")],
        "mapping_files": [("m.json", '{\n"1.0": {"name": "é"}}\n'), ("empty.json", "")],
    }
    for table, files in tables.items():
        (tmp_path / table).mkdir()
        for name, content in files:
            (tmp_path / table / name).write_bytes(content.encode())
    table_fleet = make_fleet(**tables)
    folder_fleet = replace(
        table_fleet,
        oid_folder=str(tmp_path / "oid_files"),
        mapping_folder=str(tmp_path / "mapping_files"),
    )
    for table in tables:
        assert_tables_equal(folder_fleet.table(table), table_fleet.table(table))


def test_build_plan_reports_rejects_and_overwrites_previous_plan(
    spark, make_fleet, output
):
    build_plan(
        make_fleet(targets=[make_device(1, "retired")], oid_files=[("list", OID)]),
        output,
    )
    fleet = make_fleet(
        targets=[
            make_device(1, "a", mapping_id="cut"),
            make_device(2, "a"),
            make_device(3, "b", list_id="absent"),
        ],
        oid_files=[("list", f"{OID}\n1.3\n{OID}")],
        mapping_files=[("cut", "{")],
    )
    plan = build_plan(fleet, output)
    assert sorted(values(plan, "target", "position", "oid", "map_name")) == [
        ("a", 1, OID, None),
        ("a", 2, OID, None),
    ]
    assert set(values(VersionedTable(spark, f"{output}/refused").read())) == {
        ("inventory", "a", 2, "duplicate_target"),
        ("inventory", "b", 3, "no_valid_oids"),
        ("oid_list", "list", 2, "not_scalar"),
        ("mapping", "cut", None, "invalid_mapping"),
    }
