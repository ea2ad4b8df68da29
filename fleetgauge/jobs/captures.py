"""Maintenance jobs for stored captures."""

from pyspark.sql import DataFrame

from fleetgauge.fleet import Fleet
from fleetgauge.monitoring import write_with_failure_metrics
from fleetgauge.operators import packets
from fleetgauge.sources.schemas import INPUT_SCHEMAS
from fleetgauge.sources.tables import AppendTable


def quarantine_responses(
    fleet: Fleet, output: str, hex_dump: bool = False
) -> DataFrame:
    """Append malformed responses to the `quarantine` table. Enabling `hex_dump` exposes their community strings."""
    schema = (
        "packet_id bigint, ts timestamp, target string, reason string, payload_len int"
    )
    if hex_dump:
        schema += ", payload_hex string"
    table = AppendTable(fleet.spark, f"{output}/quarantine", schema, ["packet_id"])
    malformed = packets.find_malformed_responses(
        table.unseen(fleet.table("packets")), hex_dump
    )
    write_with_failure_metrics(malformed, table.append, "reply")
    return table.read()


def redact_capture(fleet: Fleet, output: str) -> DataFrame:
    """Mask the community strings of new packets and append the packets to the `redacted` table."""
    schema = f"{INPUT_SCHEMAS['packets']}, redacted boolean"
    table = AppendTable(fleet.spark, f"{output}/redacted", schema, ["packet_id"])
    table.append(packets.redact(table.unseen(fleet.table("packets"))))
    return table.read()
