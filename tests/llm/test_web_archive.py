"""Tests for WARC compliance, lossless round trips, filter pushdown and column pruning. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import crc32, spark_partition_id
from pyspark.sql.datasource import EqualTo, IsNotNull, StringEndsWith
from pyspark.sql.types import StructType

from fleetgauge.llm import queries, warc_format, warc_source
from fleetgauge.llm.warc_format import CorruptArchiveError, encode_gzip_member
from fleetgauge.llm.web_archive import read_pages, read_records, write_pages
from tests.builders import values
from tests.comparison import assert_tables_equal
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.llm.statements import run_reference_query

PAGE_SCHEMA = "page_id bigint, url string, html string"
ARCHIVE_ENCODERS = {
    "plain": b"".join,
    "a member for each": lambda records: b"".join(map(gzip.compress, records)),
    "members that state their length": lambda records: b"".join(
        encode_gzip_member(record, 6) for record in records
    ),
    "one member for all": lambda records: gzip.compress(b"".join(records)),
}


def make_warc_record(record_type: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_response_record(body: bytes, *headers: str, http: str = "200 OK") -> bytes:
    return make_warc_record(
        "response",
        f"HTTP/1.1 {http}\r\n\r\n".encode() + body,
        "Content-Type: application/http",
        *headers,
    )


def noise(seed: int, length: int) -> bytes:
    return random.Random(seed).randbytes(length)


@pytest.fixture
def scan(spark, tmp_path):
    """Return a function that reads the files in tmp_path as Spark tasks would, but in the test process."""

    def read_rows(
        *filters, schema: str = warc_source.SCHEMA, **options: str
    ) -> list[dict]:
        reader = warc_source.WarcReader(
            StructType.fromDDL(schema), {"path": str(tmp_path), **options}
        )
        assert list(reader.pushFilters(list(filters))) == []
        return [
            row
            for partition in reader.partitions()
            for batch in reader.read(partition)
            for row in batch.to_pylist()
        ]

    return read_rows


@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
def test_reads_and_decodes_third_party_records(scan, tmp_path, packing):
    nested_archive = encode_gzip_member(
        make_response_record(b"not a record of the outer file"), 0
    ) + make_response_record(b"nor this")
    compressed = gzip.compress(b"z")
    chunked_body = b"%x;note\r\n%b\r\n2\r\n%b\r\n0\r\n\r\n" % (
        len(compressed) - 2,
        compressed[:-2],
        compressed[-2:],
    )
    chunked_gzip_head = "200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip"
    records = [
        make_warc_record(
            "warcinfo",
            b"software: other\r\n\r\n",
            "WARC-Date: 2025-03-10T18:00:00Z",
            "X-Note: folded\r\n line",
        ),
        make_response_record(
            nested_archive, "WARC-Target-URI: <http://a.example/>", "WARC-Date: soon"
        ),
        make_response_record(chunked_body, http=chunked_gzip_head),
        make_response_record(b"already decoded", http=chunked_gzip_head),
        make_response_record(noise(1, 3_000_000), http="404 Not Found"),
        make_warc_record("metadata", b"", f"X-Long: {'x' * 5000}"),
        make_warc_record(
            "response",
            b"HTTP/1.0 301 Moved\nServer: old\n\nbare",
            "Content-Type: application/http",
        ),
    ]
    (tmp_path / "other.warc.gz").write_bytes(ARCHIVE_ENCODERS[packing](records))
    rows = scan()
    expected_payloads = [
        b"software: other\r\n\r\n",
        nested_archive,
        b"z",
        b"already decoded",
        noise(1, 3_000_000),
        b"",
        b"bare",
    ]
    assert [row["payload"] for row in rows] == expected_payloads
    assert [row["http_status"] for row in rows] == [None, 200, 200, 200, 404, None, 301]
    assert (
        rows[0]["date"] == datetime(2025, 3, 10, 18, tzinfo=UTC)
        and ("x-note", "folded line") in rows[0]["headers"]
    )
    assert (rows[1]["date"], rows[1]["target_uri"]) == (None, "http://a.example/")
    assert scan(schema="offset bigint") == [{"offset": row["offset"]} for row in rows]
    if packing != "one member for all":
        assert [row["offset"] for row in rows] == [
            len(ARCHIVE_ENCODERS[packing](records[:n])) for n in range(len(records))
        ]


def test_filtered_and_pruned_payloads_are_not_decoded_or_decompressed(
    scan, tmp_path, monkeypatch
):
    records = [
        make_warc_record("resource", noise(1, 90_000)),
        make_response_record(noise(2, 90_000), http="500 Oops"),
        make_response_record(b"wanted"),
    ]
    members = [bytearray(encode_gzip_member(record, 6)) for record in records]
    for member in members[:2]:
        # Deliberately corrupt a byte. The reader only detects this if it decompresses this far.
        member[50_000] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "b.warc").write_bytes(b"never opened")
    decoded_bodies = []
    file_filter = StringEndsWith(("file",), "a.warc.gz")
    monkeypatch.setattr(
        warc_format, "decode_entity", lambda body, _: decoded_bodies.append(body)
    )

    assert (
        len(
            scan(
                file_filter,
                EqualTo(("record_type",), "response"),
                EqualTo(("http_status",), 200),
            )
        )
        == 1
    )
    assert (
        len(
            scan(file_filter, schema="file string, record_type string, http_status int")
        )
        == 3
    )
    assert decoded_bodies == [b"wanted"]
    with pytest.raises(
        CorruptArchiveError, match="at byte 0: a gzip member is corrupt"
    ):
        scan(file_filter)


@pytest.mark.parametrize("packing", list(ARCHIVE_ENCODERS)[:3])
@pytest.mark.parametrize(
    "schema", [warc_source.SCHEMA, "record_type string, offset bigint, error string"]
)
def test_truncated_file_yields_complete_records_and_reports_error(
    scan, tmp_path, packing, schema
):
    first, second = (
        ARCHIVE_ENCODERS[packing]([make_response_record(noise(seed, 5000))])
        for seed in (1, 2)
    )
    for tail in (
        second[:1],
        second[:30],
        second[:3000],
        second[:-20],
        b"not an archive",
    ):
        (tmp_path / "cut.warc").write_bytes(first + tail)
        rows = scan(schema=schema, failOnDamage="false")
        assert [(row["offset"], row["error"] is None) for row in rows] == [
            (0, True),
            (len(first), False),
        ]
        assert (
            len(scan(IsNotNull(("record_type",)), schema=schema, failOnDamage="false"))
            == 1
        )
        with pytest.raises(CorruptArchiveError, match=f"cut.warc at byte {len(first)}"):
            scan(schema=schema)


def test_round_trips_edge_case_pages_and_deduplicates_payloads(spark, frame, tmp_path):
    archive_dir = f"{tmp_path}/with blank %41"
    long_html = "<p>é</p>" * 400_000
    contents = [
        *EDGE_CASE_TEXTS,
        long_html,
        long_html,
        "one",
        "\r\n\r\nWARC/1.1\r\n",
        "four",
        "four",
    ]
    rows = [
        (i - 1, f"http://a.example/{i}é", html, "mine")
        for i, html in enumerate(contents)
    ]
    edge_case_rows = [
        rows[3],
        rows[9],
        (None, None, "four", None),
        (50, "<a b>\r\nWARC-Type: forged", "x", None),
    ]
    write_pages(
        frame(f"{PAGE_SCHEMA}, payload string", rows + edge_case_rows),
        archive_dir,
        min_revisit_bytes=4,
    )

    def make_expected_row(
        page_id: int | None, url: str | None, html: str | None
    ) -> tuple:
        original_id = {8: 7, 12: 11, None: 11}.get(page_id)
        return (
            page_id,
            url,
            "revisit" if original_id else "response",
            original_id,
            (html or "").encode(),
        )

    assert values(read_pages(spark, archive_dir)) == [
        *(make_expected_row(*row[:3]) for row in rows),
        make_expected_row(50, "%3Ca%20b%3E%0D%0AWARC-Type:%20forged", "x"),
        make_expected_row(None, None, "four"),
    ]
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(archive_dir).glob("*.warc.gz")
    )
    digest = base64.b32encode(hashlib.sha1(long_html.encode()).digest())
    assert (
        archive_bytes.count(long_html.encode()) == 1
        and archive_bytes.count(b"\r\nWARC-Payload-Digest: sha1:%b\r\n" % digest) == 2
    )
    assert (
        archive_bytes.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and archive_bytes.count(b"\r\nWARC-Refers-To: <urn:") == 3
    )
    assert not list(Path(archive_dir).glob("_*"))


@pytest.mark.parametrize("level", [0, 1])
def test_splits_large_files_at_indexed_offsets_and_coalesces_small_files(
    spark, frame, output, level
):
    rows = [
        (page_id, "http://a.example/", noise(page_id, 20_000).hex())
        for page_id in range(150)
    ]
    write_pages(frame(PAGE_SCHEMA, rows), output, gzipLevel=level, fileBytes=700_000)
    files = [file for file in Path(output).iterdir() if file.suffix != ".idx"]
    assert max(file.stat().st_size for file in files) < 750_000
    for partition_bytes in (200_000, 2**30):
        records_df = read_records(
            spark,
            output,
            "page_id >= 0",
            "page_id bigint, payload binary",
            partitionBytes=partition_bytes,
        )
        actual_rows = values(
            records_df.select("page_id", crc32("payload"), spark_partition_id())
        )
        assert [row[:2] for row in actual_rows] == [
            (page_id, zlib.crc32(html.encode())) for page_id, _, html in rows
        ]
        n_partitions = len({row[2] for row in actual_rows})
        assert (
            n_partitions > len(files) if partition_bytes < 2**30 else n_partitions == 1
        )


def test_filter_pushdown_matches_spark_and_does_not_affect_other_queries(
    spark, tmp_path
):
    records = [
        make_response_record(
            b"", f"WARC-Target-URI: http://{n}.example/", f"WARC-Date: 202{n}-01-01"
        )
        for n in (1, 2)
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                *records,
                make_response_record(b"abc", http="404 No"),
                make_warc_record("request", b""),
            ]
        )
    )
    unfiltered_df = read_records(spark, str(tmp_path))
    for condition in (
        "record_type IN ('request', 'revisit') AND target_uri IS NULL",
        "target_uri != 'http://1.example/' AND target_uri LIKE 'http%' AND content_length < 21",
        "NOT target_uri <=> 'http://1.example/' AND http_status NOT IN (200, 301)",
        "date >= TIMESTAMP '2022-01-01 00:00:00Z' AND length(payload) = 0",
    ):
        pushdown_df = read_records(spark, str(tmp_path), condition)
        assert len(values(pushdown_df, "offset")) == 1
        assert values(pushdown_df, "offset") == values(
            unfiltered_df.filter(condition), "offset"
        )
        assert (
            "PushedFilters: []"
            not in pushdown_df._jdf.queryExecution().executedPlan().toString()
        )
    assert (
        unfiltered_df.filter("http_status = 200")
        .union(unfiltered_df.filter("http_status = 404"))
        .count()
        == 3
    )
    assert unfiltered_df.count() == 4


def test_failed_and_empty_writes_commit_no_records(spark, frame, output):
    write_pages(frame(PAGE_SCHEMA, []), output)
    columns = [
        "'resource' AS record_type",
        "IF(id < 3, 'urn:x', raise_error('lost')) AS record_id",
        "now() AS date",
    ]
    with pytest.raises(Exception, match="lost"):
        spark.range(0, 4, 1, 4).selectExpr(*columns).write.format("warc").mode(
            "append"
        ).save(output)
    assert (
        read_records(spark, output).collect()
        == read_pages(spark, output).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_tables_equal(
        queries.warc_round_trip(spark, data_dir),
        run_reference_query("archived_pages", data_dir),
    )
