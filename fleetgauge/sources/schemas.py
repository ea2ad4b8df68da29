"""Explicit schemas for the input tables. Schemas are never inferred from files."""

INPUT_SCHEMAS = {
    # The inventory: one row per configured poller. Null settings fall back to their defaults.
    "targets": (
        "config_id bigint, target string, port int, community string, list_id string, mapping_id string, "
        "endpoint_url string, interval_s int, retries int, timeout_ms int"
    ),
    # OID lists and metric mappings: one row per file.
    "oid_files": "list_id string, content string",
    "mapping_files": "mapping_id string, content string",
    # Polled values, already decoded. Rows with the same sample_id are duplicates.
    "samples": (
        "sample_id bigint, target string, ts timestamp, oid string, value_tag int, int_value bigint, "
        "raw_value binary, received_at timestamp"
    ),
    # Captured UDP datagrams; flow is the poller's address and port. Rows with the same packet_id are duplicates.
    "packets": "packet_id bigint, ts timestamp, target string, flow string, direction string, payload binary",
    # Lookup tables for importing capture files: each device's IP address, and metadata for each raw datagram file.
    "addresses": "address string, target string",
    "envelopes": "name string, ts timestamp, target string, flow string, direction string",
    # Senders' records of past POST requests. Rows with the same receipt_id are duplicates.
    "receipts": (
        "receipt_id bigint, ts timestamp, target string, endpoint_url string, n_points int, "
        "first_nano bigint, status_line string, error_text string"
    ),
    # The collectors' text logs: one row per line.
    "collector_log": "log_id string, line_no int, line string",
    # Operator-assigned fault labels by device and hour.
    "fault_labels": "label_id bigint, target string, hour_start timestamp, faulty int",
}
