"""Locate the fields in SNMP messages, the only step for which Spark has no built-in function.

A message is a fixed sequence of BER tag-length-value elements, so parsing is vectorized with NumPy across all
datagrams in an Arrow batch, one element at a time. The kernel only locates fields and decodes
numbers; validating the values and slicing the payload are left to Spark.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fleetgauge.functions.oids import MAX_ARC, MAX_ARCS
from fleetgauge.functions.values import INTEGER, OCTET_STRING

OBJECT_IDENTIFIER = 0x06
SEQUENCE = 0x30

_WORD_BYTES = 8
_MAX_ELEMENT_SIZE = 2**31


class ElementSpec(NamedTuple):
    """Constraints on a BER element, and the error code (`fault`) to report if they are violated."""

    name: str
    fault: str
    tag: int | None = None
    min_size: int = 0
    max_size: int = _MAX_ELEMENT_SIZE
    nests: bool = False


# An SNMPv2c message in wire order, up to the end of its first varbind.
MESSAGE_LAYOUT = (
    ElementSpec("message", "invalid_message", SEQUENCE, nests=True),
    ElementSpec("version", "version_missing", INTEGER, 1, _WORD_BYTES),
    ElementSpec("community", "community_missing", OCTET_STRING),
    ElementSpec("pdu", "pdu_missing", nests=True),
    ElementSpec("request_id", "invalid_pdu_header", INTEGER, 1, _WORD_BYTES),
    ElementSpec("error_status", "invalid_pdu_header", INTEGER, 1, _WORD_BYTES),
    ElementSpec("error_index", "invalid_pdu_header", INTEGER, 1, _WORD_BYTES),
    ElementSpec("varbinds", "invalid_varbind_list", SEQUENCE, nests=True),
    ElementSpec("varbind", "invalid_varbind", SEQUENCE, nests=True),
    ElementSpec("oid", "invalid_oid", OBJECT_IDENTIFIER, 1),
    ElementSpec("value", "missing_value"),
)

_MESSAGE_SCHEMA = (
    "fault string, version bigint, community_at bigint, community_size bigint, pdu_tag int, "
    "request_id bigint, error_status bigint, error_index bigint, oid string, value_tag int, "
    "value_at bigint, value_size bigint, value_number bigint, extra_content boolean"
)


class _ElementSpans(NamedTuple):
    """The byte span of one element in each datagram of a batch. The span is empty where `found` is false."""

    found: np.ndarray
    tag: np.ndarray
    start: np.ndarray
    size: np.ndarray

    def column(self, values: np.ndarray) -> pa.Array:
        return pa.array(values, mask=~self.found)


def _decode_big_endian(
    data: np.ndarray, start: np.ndarray, size: np.ndarray, dtype: type
) -> np.ndarray:
    """Decode the 1- to 8-byte integers at `start`, returning 0 for other sizes. `dtype` determines signedness."""
    words = np.ndarray(
        len(data) - _WORD_BYTES + 1,
        np.dtype(dtype).newbyteorder(">"),
        data,
        strides=(1,),
    )
    shift_bits = (_WORD_BYTES - size.clip(1, _WORD_BYTES)) * 8
    return np.where(
        (size >= 1) & (size <= _WORD_BYTES), words[start] >> shift_bits.astype(dtype), 0
    )


def _walk(
    data: np.ndarray, payload_start: np.ndarray, payload_end: np.ndarray
) -> dict[str, _ElementSpans]:
    """Locate each element of `MESSAGE_LAYOUT`. Bounds are checked against the datagram, not the parent element."""
    spans = {}
    offset = payload_start
    found = np.ones(len(payload_start), bool)
    for element in MESSAGE_LAYOUT:
        tag = data[offset].astype(np.int32)
        size = data[offset + 1].astype(np.int64)
        start = offset + 2
        long_form = np.flatnonzero(size >= 0x80)
        num_octets = size[long_form] - 0x80
        declared_size = np.minimum(
            _decode_big_endian(data, start[long_form], num_octets, np.uint64),
            _MAX_ELEMENT_SIZE,
        )
        size[long_form] = np.where(
            (num_octets >= 1) & (num_octets <= _WORD_BYTES),
            declared_size,
            _MAX_ELEMENT_SIZE,
        )
        start[long_form] += num_octets

        found = (
            found
            & (start + size <= payload_end)
            & (size >= element.min_size)
            & (size <= element.max_size)
        )
        if element.tag is not None:
            found &= tag == element.tag
        start = np.where(found, start, payload_start)
        size = np.where(found, size, 0)
        spans[element.name] = _ElementSpans(found, tag, start, size)
        offset = start if element.nests else start + size
    return spans


def _decode_oid(content: bytes) -> str | None:
    """Decode an OID to dotted notation: two arcs from the first byte, then base-128 arcs truncated to 32 bits."""
    if not content:
        return None
    arcs = list(divmod(content[0], 40))
    is_continuation = False
    for byte in content[1:]:
        high_bits = arcs.pop() if is_continuation else 0
        arcs.append((high_bits * 128 + byte % 128) & MAX_ARC)
        is_continuation = byte >= 128
    return ".".join(map(str, arcs[:MAX_ARCS]))


def _decode_oid_batch(data: np.ndarray, oid_spans: _ElementSpans) -> pa.Array:
    """Decode a batch of OIDs. A fleet polls the same few OIDs repeatedly, so each distinct value is decoded once."""
    offsets = np.append(
        np.column_stack([oid_spans.start, oid_spans.start + oid_spans.size]), len(data)
    )
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    encoded = segments.take(np.arange(0, len(segments), 2)).dictionary_encode()
    return pa.array(map(_decode_oid, encoded.dictionary.to_pylist()), pa.string()).take(
        encoded.indices
    )


def locate_fields(payloads: pa.Array) -> pa.Array:
    """Parse each payload's fields, which are null from the first malformed element onward. Never raises."""
    payloads = payloads.fill_null(b"").cast(pa.large_binary())
    _, offsets, content = payloads.buffers()
    bounds = np.frombuffer(offsets, np.int64)[payloads.offset :][: len(payloads) + 1]
    data = np.append(
        np.frombuffer(content, np.uint8), np.zeros(2 * _WORD_BYTES, np.uint8)
    )
    payload_start = bounds[:-1]
    spans = _walk(data, payload_start, bounds[1:])

    def decode_integer(name: str) -> pa.Array:
        span = spans[name]
        return span.column(_decode_big_endian(data, span.start, span.size, np.int64))

    community, pdu, varbinds, varbind, value = (
        spans[name] for name in ("community", "pdu", "varbinds", "varbind", "value")
    )
    fault_codes = pa.array([element.fault for element in MESSAGE_LAYOUT] + [None])
    fields = {
        "fault": fault_codes.take(sum(span.found for span in spans.values())),
        "version": decode_integer("version"),
        "community_at": community.column(community.start - payload_start + 1),
        "community_size": community.column(community.size),
        "pdu_tag": pdu.column(pdu.tag),
        "request_id": decode_integer("request_id"),
        "error_status": decode_integer("error_status"),
        "error_index": decode_integer("error_index"),
        "oid": _decode_oid_batch(data, spans["oid"]),
        "value_tag": value.column(value.tag),
        "value_at": value.column(value.start - payload_start + 1),
        "value_size": value.column(value.size),
        "value_number": decode_integer("value"),
        "extra_content": varbind.column(
            varbinds.start + varbinds.size > varbind.start + varbind.size
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def parse_message_fields(payload: Column | str) -> Column:
    """Apply `locate_fields` to a binary column, returning a struct. Positions (`*_at`) are 1-based, as in Spark."""
    return arrow_udf(locate_fields, _MESSAGE_SCHEMA)(payload)
