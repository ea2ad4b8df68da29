"""Tests for batch and streaming ingestion of packet capture files. All frames and addresses are synthetic."""

import ipaddress
import struct
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetgauge.cli import main
from fleetgauge.jobs.capture_files import create_capture_importer, import_captures
from fleetgauge.operators.frames import format_ip_address
from fleetgauge.operators.packets import decode_packets
from fleetgauge.sources.inputs import read_whole_files
from fleetgauge.sources.listing import list_files
from fleetgauge.streaming.captures import CaptureStream
from tests.builders import START, at, encode_message, values
from tests.comparison import assert_tables_equal
from tests.feeding import run_with_interruptions

ADDRESSES = [
    ("192.0.2.1", "a"),
    ("2001:DB8:0::0001", "six"),
    ("no address", "x"),
    (None, "y"),
]
POLLER = ("198.51.100.7", 40000)
DEVICE = ("192.0.2.1", 161)
POLLER6 = ("2001:db8:0:0:1::7", 5000)
DEVICE6 = ("2001:db8::1", 1161)
ETHERNET, COOKED = bytes(12), bytes(14)


def make_udp_frame(
    source,
    destination,
    payload: bytes,
    link_header=ETHERNET,
    options=b"",
    protocol=17,
    fragment=0x4000,
) -> bytes:
    addresses = b"".join(
        ipaddress.ip_address(endpoint[0]).packed for endpoint in (source, destination)
    )
    content = (
        options
        + struct.pack(">4H", source[1], destination[1], len(payload) + 8, 0)
        + payload
    )
    if len(addresses) == 8:
        leading_fields = 0x45 + len(options) // 4, 0, 20 + len(content)
        header = struct.pack(
            ">HBB3HBBH", 0x0800, *leading_fields, 0, fragment, 64, protocol, 0
        )
    else:
        header = struct.pack(">HIHBB", 0x86DD, 6 << 28, len(content), protocol, 64)
    return (link_header + header + addresses + content).ljust(60, b"\0")


def make_pcap(
    *frames: bytes,
    order: str = "<",
    nanoseconds: bool = False,
    link_type: int = 1,
    start: int = 0,
) -> bytes:
    magic, fraction = (0xA1B23C4D, 1999) if nanoseconds else (0xA1B2C3D4, 1)
    records = (
        struct.pack(
            f"{order}4I",
            int(START.timestamp()) + offset_seconds,
            fraction,
            len(frame),
            len(frame),
        )
        + frame
        for offset_seconds, frame in enumerate(frames, start)
    )
    return struct.pack(
        f"{order}IHHiIII", magic, 2, 4, 0, 0, 2**18, link_type
    ) + b"".join(records)


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "in box" / "deeper").mkdir(parents=True)
    return tmp_path / "in box"


def collect_with_file_names(df, *columns: str) -> list[tuple]:
    return sorted(
        (path.rpartition("/")[2], *rest) for path, *rest in values(df, "path", *columns)
    )


@pytest.mark.parametrize("whole_bytes", [2**20, 100], ids=["read whole", "streamed"])
def test_import_accounts_for_every_frame_and_file(
    make_fleet, inbox, output, whole_bytes
):
    request = make_udp_frame(POLLER, DEVICE, b"ask")
    vlan_header = ETHERNET + b"\x88\xa8\0\1\x81\0\0\2"
    hop_by_hop = b"\x11" + bytes(7)
    unrelated_frames = [
        make_udp_frame(POLLER, (DEVICE[0], 53), b""),
        make_udp_frame(POLLER, ("192.0.2.9", 161), b""),
        ETHERNET + b"\x08\x06",
    ]
    unrelated_frames += [
        make_udp_frame(POLLER, DEVICE, b"", protocol=6),
        make_udp_frame(POLLER, (DEVICE[0], 53), bytes(99))[:70],
    ]
    incomplete_frames = [
        make_udp_frame(POLLER, DEVICE, bytes(99))[:70],
        make_udp_frame(DEVICE, POLLER, b"", fragment=0x2000),
        request[:20],
    ]
    files = {
        "little.pcap": make_pcap(
            request,
            make_udp_frame(DEVICE, POLLER, b"", options=bytes(8)),
            make_udp_frame(POLLER, DEVICE, bytes(65507)),
        ),
        "big+%20.pcap": make_pcap(
            make_udp_frame(DEVICE6, POLLER6, b"six"),
            order=">",
            nanoseconds=True,
            start=3,
        ),
        "deeper/tagged": make_pcap(
            make_udp_frame(POLLER6, DEVICE6, b"hop", vlan_header, hop_by_hop, 0),
            nanoseconds=True,
            start=4,
        ),
        "cooked.pcap": make_pcap(
            make_udp_frame(POLLER, DEVICE, b"any", COOKED),
            order=">",
            link_type=113,
            start=5,
        ),
        "cut.pcap": make_pcap(request, request, start=6)[:-1],
        "mixed.pcap": make_pcap(*unrelated_frames, *incomplete_frames),
        "radio.pcap": make_pcap(request, link_type=105),
        "header only.pcap": make_pcap(),
        "empty.pcap": b"",
        "notes.txt": b"no capture at all, but long enough",
        "_uploading.pcap": make_pcap(request),
    }
    for name, content in files.items():
        (inbox / name).write_bytes(content)
    job = create_capture_importer(
        make_fleet(addresses=ADDRESSES),
        output,
        str(inbox),
        [161, 1161],
        keep_unlisted=False,
    )
    replace(job, whole_bytes=whole_bytes).load()

    ipv4_poller = "198.51.100.7:40000"
    ipv6_poller = "[2001:db8::1:0:0:7]:5000"
    packets_df = job.table("packets")
    assert values(packets_df.drop("packet_id")) == [
        (at(0.000001), "a", ipv4_poller, "request", b"ask"),
        (at(1.000001), "a", ipv4_poller, "response", b""),
        (at(2.000001), "a", ipv4_poller, "request", bytes(65507)),
        (at(3.000001), "six", ipv6_poller, "response", b"six"),
        (at(4.000001), "six", ipv6_poller, "request", b"hop"),
        (at(5.000001), "a", ipv4_poller, "request", b"any"),
        (at(6.000001), "a", ipv4_poller, "request", b"ask"),
    ]
    assert len(set(values(packets_df, "packet_id"))) == 7
    assert collect_with_file_names(job.table("quarantine"), "frame_no", "reason") == [
        ("cut.pcap", 2, "cut_frame"),
        ("empty.pcap", 0, "empty_file"),
        ("mixed.pcap", 6, "cut_frame"),
        ("mixed.pcap", 7, "fragment"),
        ("mixed.pcap", 8, "cut_frame"),
        ("notes.txt", 0, "not_a_capture"),
        ("radio.pcap", 1, "unsupported_link"),
    ]
    file_stats = {
        name: rest
        for name, *rest in collect_with_file_names(
            job.table("files"), "frames", "packets", "other_frames", "reason"
        )
    }
    assert len(file_stats) == 10 and file_stats["mixed.pcap"] == [8, 0, 5, None]
    assert file_stats["cut.pcap"] == [1, 1, 0, "cut_frame"]
    assert file_stats["empty.pcap"] == [0, 0, 0, "empty_file"] and file_stats[
        "header only.pcap"
    ] == [0, 0, 0, None]


def test_imports_exactly_once_across_interruptions_reruns_and_appends(
    make_fleet, inbox, output
):
    fleet = make_fleet()
    frames = [make_udp_frame(POLLER, DEVICE, bytes([i])) for i in range(5)]

    def import_payloads() -> list[bytes]:
        return sorted(
            values(
                import_captures(fleet, output, str(inbox), keep_unlisted=True),
                "payload",
            )
        )

    (inbox / "ring.pcap").write_bytes(make_pcap(*frames[:3])[:-9])
    assert run_with_interruptions(import_payloads) == 4
    assert import_payloads() == [b"\0", b"\1"]
    (inbox / "ring.pcap").write_bytes(make_pcap(*frames[:4]))
    assert import_payloads() == [b"\0", b"\1", b"\2", b"\3"]
    (inbox / "ring.pcap").write_bytes(make_pcap(frames[4], start=9))
    path_args = ["--data", fleet.data_dir, "--arrivals", str(inbox), "--output", output]
    main(["job", "import-captures", "--keep-unlisted", *path_args])
    imported_df = replace(fleet, locations={"packets": f"{output}/packets"}).table(
        "packets"
    )
    assert values(imported_df, "target", "payload") == [
        (DEVICE[0], bytes([i])) for i in range(5)
    ]
    assert imported_df.columns == fleet.table("packets").columns


def test_decoded_raw_files_match_source_table_in_batch_and_streaming(
    make_fleet, frame, awkward_dir, inbox, output
):
    packets_by_id = {
        row["packet_id"]: row
        for row in pq.read_table(f"{awkward_dir}/packets.parquet").to_pylist()[:150]
    }
    rows = [row for row in packets_by_id.values() if row["payload"] is not None]
    rows += [rows[0] | {"packet_id": -1, "payload": b""}, rows[0] | {"packet_id": -2}]
    for row in rows:
        (inbox / f"deeper/{row['packet_id']}.bin").write_bytes(row["payload"])
    envelopes = [row | {"name": f"deeper/{row['packet_id']}.bin"} for row in rows]
    (inbox / "one.pcap").write_bytes(
        make_pcap(make_udp_frame(DEVICE, POLLER, encode_message()))
    )
    rows.append(
        (0, at(0.000001), "a", "198.51.100.7:40000", "response", encode_message())
    )
    fleet = make_fleet(addresses=ADDRESSES, envelopes=envelopes)
    expected_df = frame("packets", rows)

    stream = CaptureStream(fleet, f"{output}/stream", str(inbox))
    stream.run(str(inbox), interval=None, max_files=100)
    assert len(list(Path(stream.output, "packets").iterdir())) == 2
    for imported_df in (
        import_captures(fleet, f"{output}/batch", str(inbox)),
        stream.result(),
    ):
        assert_tables_equal(
            decode_packets(imported_df).drop("packet_id"),
            decode_packets(expected_df).drop("packet_id"),
        )
        assert len(set(values(imported_df, "packet_id"))) == len(rows)


def test_formats_ip_addresses_in_canonical_form(frame):
    expected = [
        "0.0.0.0",
        "10.200.3.255",
        "::",
        "::1",
        "1::",
        "1:0:2:3:4:5:6:7",
        "1::2:0:0:3:4",
        "a0:0:0:b00::3",
    ]
    addresses_df = frame(
        "n int, address binary",
        enumerate(ipaddress.ip_address(address).packed for address in expected),
    )
    assert (
        values(addresses_df.withColumn("text", format_ip_address("address")), "text")
        == expected
    )


def test_lists_and_reads_directory_without_driver_side_python_io(
    spark, tmp_path, monkeypatch
):
    contents = {"a b+%41.txt": "é", "empty": "", "_core": "hidden", ".none": ""}
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    (tmp_path / "_temporary").mkdir()
    monkeypatch.delattr("fleetgauge.sources.filesystem.read_text")
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    assert dict(values(read_whole_files(spark, str(tmp_path), "list_id"))) == contents
    assert collect_with_file_names(list_files(spark, str(tmp_path)), "length") == [
        ("a b+%41.txt", 2),
        ("empty", 0),
    ]
