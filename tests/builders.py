"""Builders for small test inputs. All hosts, community strings and values are synthetic."""

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fleetgauge.sources.schemas import INPUT_SCHEMAS

START = datetime(2025, 3, 10, 18, tzinfo=UTC)
OID = "1.3.6.1.2.1.1.3.0"
URL = "http://collector.example:4318/v1/metrics"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after the start of the test data."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from `rows`. `schema` is an input table name or a DDL string; omitted columns are null."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, INPUT_SCHEMAS.get(schema, schema).split(","))
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(directory: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every input table to `directory` as Parquet; omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` (default: all) as tuples, or scalars for a single column, sorted by the first column of `df`."""
    table = df.toArrow().sort_by(df.columns[0])
    column_values = [table[name].to_pylist() for name in columns or df.columns]
    return (
        column_values[0]
        if len(column_values) == 1
        else list(zip(*column_values, strict=True))
    )


def encode_element(tag: int, content: bytes = b"", length_bytes: int = 0) -> bytes:
    """Encode a BER element, using the long-form length if `length_bytes` is set or the content requires it."""
    width = length_bytes or (2 if len(content) > 127 else 0)
    length = (
        bytes([0x80 + width]) + len(content).to_bytes(width)
        if width
        else bytes([len(content)])
    )
    return bytes([tag]) + length + content


def encode_integer(number: int, tag: int = 0x02) -> bytes:
    """Encode a signed integer as a BER element."""
    return encode_element(
        tag, number.to_bytes((number + (number < 0)).bit_length() // 8 + 1, signed=True)
    )


def encode_oid(oid: str | bytes) -> bytes:
    """Encode an OID element from dotted notation or pre-encoded content bytes."""
    if isinstance(oid, bytes):
        return encode_element(0x06, oid)
    first, second, *rest = map(int, oid.split("."))
    content = [first * 40 + second]
    for arc in rest:
        content += [
            0x80 | arc >> bits & 0x7F for bits in (35, 28, 21, 14, 7) if arc >> bits
        ] + [arc & 0x7F]
    return encode_element(0x06, bytes(content))


def encode_message(
    pdu: int = 0xA2,
    request_id: int = 1,
    oid: str | bytes = OID,
    value: bytes = b"\x05\x00",
    community: bytes = b"public",
    version: int = 1,
    error_status: int = 0,
    varbinds: int = 1,
    length_bytes: int = 0,
) -> bytes:
    """Encode an SNMP message (a response by default)."""
    varbind = encode_element(0x30, encode_oid(oid) + value, length_bytes)
    body = (
        encode_integer(request_id)
        + encode_integer(error_status)
        + encode_integer(0)
        + encode_element(0x30, varbind * varbinds)
    )
    return encode_element(
        0x30,
        encode_integer(version)
        + encode_element(0x04, community)
        + encode_element(pdu, body),
        length_bytes,
    )


def make_device(config_id: int, target: str | None, **settings: object) -> dict:
    """Build a device inventory row."""
    return {
        "config_id": config_id,
        "target": target,
        "list_id": "list",
        "endpoint_url": URL,
        **settings,
    }


def sample(
    sample_id: int,
    seconds: float,
    number: int | None,
    target: str = "a",
    **overrides: object,
) -> dict:
    """Build an integer sample row whose arrival time equals its event time."""
    timestamps = {"ts": at(seconds), "received_at": at(seconds)}
    return (
        {
            "sample_id": sample_id,
            "target": target,
            "oid": OID,
            "value_tag": 2,
            "int_value": number,
        }
        | timestamps
        | overrides
    )


def make_request(
    packet_id: int,
    seconds: float,
    target: str = "a",
    flow: str = "poller:1",
    **fields: object,
) -> dict:
    """Build a packet row for a captured request."""
    metadata = {
        "packet_id": packet_id,
        "ts": at(seconds),
        "target": target,
        "flow": flow,
    }
    return metadata | {
        "direction": "request",
        "payload": encode_message(0xA0, **fields),
    }


def make_reply(
    packet_id: int,
    seconds: float,
    target: str = "a",
    flow: str = "poller:1",
    **fields: object,
) -> dict:
    """Build a packet row for a captured response. The value defaults to the integer 7."""
    metadata = {
        "packet_id": packet_id,
        "ts": at(seconds),
        "target": target,
        "flow": flow,
    }
    return metadata | {
        "direction": "response",
        "payload": encode_message(**{"value": encode_integer(7), **fields}),
    }
