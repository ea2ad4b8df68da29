"""Decode, quarantine and redact captured datagrams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    ifnull,
    isnotnull,
    overlay,
    regexp_replace,
)

from fleetgauge.functions.datagrams import parse_message_fields
from fleetgauge.functions.evaluation import evaluate_once
from fleetgauge.functions.values import INTEGER, TIME_TICKS

# SNMPv2c wire format: the version number and the GetRequest and Response PDU tags.
VERSION = 1
REQUEST_PDU = 0xA0
RESPONSE_PDU = 0xA2

REDACTION_BYTE = b"x"


def _deduplicate_packets(packets: DataFrame) -> DataFrame:
    return packets.select(
        "packet_id", "ts", "target", "flow", "direction", "payload"
    ).distinct()


def _with_wire_fields(packets: DataFrame) -> DataFrame:
    return packets.withColumn("wire", evaluate_once(parse_message_fields("payload")))


def decode_packets(packets: DataFrame, with_secrets: bool = False) -> DataFrame:
    """Decode the header and first varbind of each request and response, or set a `reason`. Requires no shuffle.

    The header is kept even if the varbind is malformed, because a poller checks the request ID first.
    `with_secrets` adds the `community` and the `payload` that contains it; neither may be stored.
    """
    expected_pdu = f"IF(direction = 'request', {REQUEST_PDU}, {RESPONSE_PDU})"
    mismatch_reason = f"""
        CASE WHEN wire.version != {VERSION} THEN 'version_mismatch'
             WHEN wire.pdu_tag != {expected_pdu} THEN 'unexpected_pdu' END
    """
    header_fields = ("request_id", "error_status", "error_index")
    has_header = "wrong_kind IS NULL AND wire.error_index IS NOT NULL"
    varbind_fields = {
        "oid": "wire.oid",
        "value_tag": "wire.value_tag",
        "int_value": f"IF(wire.value_tag IN ({INTEGER}, {TIME_TICKS}), wire.value_number, NULL)",
        "raw_value": "substring(payload, wire.value_at, wire.value_size)",
        "extra_content": "wire.extra_content",
    }
    secret_columns = [
        "substring(payload, wire.community_at, wire.community_size) AS community",
        "payload",
    ]
    return (
        _with_wire_fields(packets.filter("direction IN ('request', 'response')"))
        .withColumn("wrong_kind", expr(mismatch_reason))
        .withColumn("reason", coalesce("wrong_kind", "wire.fault"))
        .selectExpr(
            "packet_id",
            "ts",
            "target",
            "flow",
            "direction",
            *(
                f"IF({has_header}, wire.{name}, NULL) AS {name}"
                for name in header_fields
            ),
            *(
                f"IF(reason IS NULL, {field}, NULL) AS {name}"
                for name, field in varbind_fields.items()
            ),
            "reason",
            "length(payload) AS payload_len",
            *(secret_columns if with_secrets else []),
        )
    )


def decode_requests(packets: DataFrame, with_secrets: bool = False) -> DataFrame:
    """Apply `decode_packets` to requests only and deduplicate the result."""
    return decode_packets(
        packets.filter("direction = 'request'"), with_secrets
    ).distinct()


def decode_responses(packets: DataFrame, with_secrets: bool = False) -> DataFrame:
    """Apply `decode_packets` to responses only and deduplicate the result."""
    return decode_packets(
        packets.filter("direction = 'response'"), with_secrets
    ).distinct()


def find_invalid_packets(
    packets: DataFrame, decoded: DataFrame | None = None
) -> DataFrame:
    """Return `packet_id`, `ts`, `target` and `reason` for malformed packets and those of unknown socket or direction.

    Pass the already `decoded` packets to avoid parsing their payloads again.
    """
    id_columns = ("packet_id", "ts", "target")
    reason = "coalesce(reason, IF(target IS NULL OR flow IS NULL, 'unknown_socket', NULL)) AS reason"
    unknown_direction = packets.filter(
        "(direction IN ('request', 'response')) IS NOT TRUE"
    )
    return (
        (decode_packets(packets) if decoded is None else decoded)
        .selectExpr(*id_columns, reason)
        .filter("reason IS NOT NULL")
        .union(unknown_direction.selectExpr(*id_columns, "'unknown_direction'"))
        .distinct()
    )


def _format_hex_dump(payload: str) -> Column:
    return regexp_replace(F.hex(payload), "..(?=.)", "$0 ")


def find_malformed_responses(packets: DataFrame, hex_dump: bool = False) -> DataFrame:
    """Return the responses that fail validation, with the `reason` for the first failed check.

    `hex_dump` adds `payload_hex`. It is off by default because it exposes the community string.
    """
    dump_columns = (
        [_format_hex_dump("payload").alias("payload_hex")] if hex_dump else []
    )
    malformed = decode_packets(
        packets.filter("direction = 'response'"), hex_dump
    ).filter("reason IS NOT NULL")
    return malformed.select(
        "packet_id", "ts", "target", "reason", "payload_len", *dump_columns
    ).distinct()


def _redact_payload() -> Column:
    mask = expr(f"rpad(X'', wire.community_size, X'{REDACTION_BYTE.hex()}')")
    return overlay("payload", mask, "wire.community_at")


def redact(packets: DataFrame) -> DataFrame:
    """Deduplicate packets and mask the community string. If it cannot be located, set the payload to null."""
    redacted_columns = {
        "payload": _redact_payload(),
        "redacted": isnotnull("wire.community_at"),
    }
    return (
        _with_wire_fields(_deduplicate_packets(packets))
        .withColumns(redacted_columns)
        .drop("wire")
    )


def sanitise_packets(packets: DataFrame) -> DataFrame:
    """Mask community strings without otherwise changing how the packets decode.

    An unparseable payload might still contain one, so it is replaced by the shortest payload with the same fault.
    """
    placeholder_payload = f"""
        CASE WHEN wire.version != {VERSION} THEN X'3003020100'
             WHEN wire.fault = 'community_missing' THEN X'3003020101'
             WHEN wire.fault = 'version_missing' THEN X'3000'
             WHEN payload IS NOT NULL THEN X'' END
    """
    return (
        _with_wire_fields(packets)
        .withColumn("payload", ifnull(_redact_payload(), expr(placeholder_payload)))
        .drop("wire")
    )
