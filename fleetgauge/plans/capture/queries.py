"""Queries on captured datagrams, from packet decoding to polling health."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.jobs import captures
from fleetgauge.operators import (
    audits,
    availability,
    drift,
    gauges,
    inventory,
    packets,
    polls,
)
from fleetgauge.scaling.scratch import materialize, scratch_folder

_ENVELOPE_COLUMNS = ("packet_id", "ts", "target", "flow", "request_id")


def capture_redact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the capture with credentials redacted, for sharing and archiving."""
    return captures.redact_capture(
        Fleet(spark, data_dir), scratch_folder(spark, "redacted")
    )


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed replies, recording the first validation check that each fails."""
    return captures.quarantine_responses(
        Fleet(spark, data_dir), scratch_folder(spark, "malformed")
    )


def response_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the header and first varbind of each reply."""
    return packets.decode_responses(Fleet(spark, data_dir).table("packets")).select(
        *_ENVELOPE_COLUMNS,
        "error_status",
        "error_index",
        "oid",
        "value_tag",
        "int_value",
        "raw_value",
        "reason"
    )


def request_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the target, OID and request id of each request."""
    return packets.decode_requests(Fleet(spark, data_dir).table("packets")).select(
        *_ENVELOPE_COLUMNS, "oid", "reason"
    )


def attempt_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to the reply its poller accepted and classify the outcome."""
    fleet = Fleet(spark, data_dir)
    attempts = polls.match_attempts(fleet.traffic, fleet.devices)
    return attempts.select(
        *_ENVELOPE_COLUMNS, "oid", "outcome", "reply_packet_id", "latency_us"
    )


def retry_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each request and its retries into one poll."""
    return Fleet(spark, data_dir).polls.select(*polls.POLL_COLUMNS)


def stray_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched replies and classify them as late, surplus or unsolicited."""
    fleet = Fleet(spark, data_dir)
    return polls.find_unmatched_replies(fleet.traffic, fleet.devices)


def device_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and retried polls per device and hour."""
    fleet = Fleet(spark, data_dir)
    return availability.compute_hourly_availability(fleet.polls, fleet.devices)


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages of three or more consecutive unanswered polls, with their recovery times."""
    fleet = Fleet(spark, data_dir)
    return availability.detect_outages(fleet.polls, fleet.devices)


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marginal yield of each additional attempt per device, for tuning its retry count."""
    fleet = Fleet(spark, data_dir)
    return availability.compute_retry_yield(fleet.polls, fleet.devices)


def timeout_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each device's attempts against five candidate timeouts and recommend one."""
    fleet = Fleet(spark, data_dir)
    return availability.tune_timeouts(
        polls.match_next_replies(fleet.traffic), fleet.devices
    )


def reply_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail reply latency of each target."""
    fleet = Fleet(spark, data_dir)
    return availability.compute_latency_quantiles(
        polls.match_attempts(fleet.traffic, fleet.devices)
    )


def cycle_period_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each device's observed polling period exceeds its configured interval."""
    fleet = Fleet(spark, data_dir)
    return availability.compute_cycle_drift(fleet.polls, fleet.plan)


def reply_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted replies with a mismatched OID or community, an error status or extra varbinds."""
    fleet = Fleet(spark, data_dir)
    traffic = polls.Traffic.from_packets(fleet.table("packets"), with_secrets=True)
    return audits.find_reply_mismatches(traffic, fleet.devices)


def community_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which devices use the default community string and which are polled with the wrong one."""
    fleet = Fleet(spark, data_dir)
    requests = packets.decode_requests(fleet.table("packets"), with_secrets=True)
    return audits.summarise_community_usage(
        requests, inventory.devices(fleet.table("targets"), with_community=True)
    )


def poller_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each request source address and flag likely scanners and rogue pollers."""
    fleet = Fleet(spark, data_dir)
    return audits.profile_pollers(
        packets.decode_requests(fleet.table("packets")), fleet.plan
    )


def poller_config_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poller's observed retries, timeout and OIDs, and flag drift from the configuration."""
    fleet = Fleet(spark, data_dir)
    messages = materialize(
        packets.decode_packets(fleet.table("packets")).drop(*gauges.VALUE_COLUMNS)
    )
    return drift.detect_poller_drift(
        messages, fleet.timings, materialize(fleet.plan.select("target", "oid"))
    )


def request_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List poller addresses and flag those with predictable request ids, which allow reply spoofing."""
    return audits.detect_predictable_ids(
        packets.decode_requests(Fleet(spark, data_dir).table("packets"))
    )
