"""Build the poll plan (the series each device should report), device profiles and related reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from fleetgauge.functions.text import ascii_lower
from fleetgauge.operators.mappings import attach_mapping
from fleetgauge.scaling.lookup import lookup


def _filter_valid_oids(oids: DataFrame) -> DataFrame:
    return oids.filter("reason IS NULL").select("list_id", "position", "oid")


def expand_plan(devices: DataFrame, oids: DataFrame) -> DataFrame:
    """Return one row per device and valid line of its OID list, with `position` and `oid`. Duplicate OIDs are kept."""
    return lookup(devices, _filter_valid_oids(oids), "list_id")


def build_device_profiles(
    devices: DataFrame, oids: DataFrame, mapping: DataFrame | None = None
) -> DataFrame:
    """Return one row per device, with a `series` map from each planned OID to its `map_name` and `map_unit`.

    A single join then resolves whether a fact row's device is known, whether its OID is planned and its metric
    name, with no fan-out. Each map is bounded by the size of one OID list.
    """
    device_oids = lookup(devices, _filter_valid_oids(oids), "list_id", "left")
    if mapping is None:
        device_oids = device_oids.selectExpr(
            "*", "string(NULL) AS map_name", "string(NULL) AS map_unit"
        )
    else:
        device_oids = attach_mapping(device_oids, mapping)
    series_entries = "collect_set(struct(oid, struct(map_name, map_unit))) FILTER (WHERE oid IS NOT NULL)"
    return device_oids.groupBy("target", "mapping_id", "endpoint_url", "endpoint").agg(
        expr(f"map_from_entries({series_entries}) AS series")
    )


def find_rejected_settings(
    targets: DataFrame, devices: DataFrame, oids: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return all settings that failed validation, as `source`, `name`, `row_no` and `reason`.

    Combines the results of `resolve_targets`, `validate_lists` and `scan_entries`, and adds the devices that
    have no valid OIDs to poll. `name` is the target or file; `row_no` is the config_id or line number.
    """
    devices_without_oids = lookup(
        devices, _filter_valid_oids(oids), "list_id", "left_anti"
    )
    return (
        targets.selectExpr(
            "'inventory' AS source", "target AS name", "config_id AS row_no", "reason"
        )
        .union(
            devices_without_oids.selectExpr(
                "'inventory'", "target", "config_id", "'no_valid_oids'"
            )
        )
        .union(oids.selectExpr("'oid_list'", "list_id", "line_no", "reason"))
        .union(entries.selectExpr("'mapping'", "mapping_id", "NULL", "reason"))
        .filter("reason IS NOT NULL")
    )


def estimate_collector_load(plan: DataFrame) -> DataFrame:
    """Estimate each collector's device count, poll count, peak point rate and number of devices that can overrun.

    A polling cycle overruns if timing out on every attempt for every OID takes longer than the device's interval.
    """
    per_device = plan.groupBy(
        "target", "endpoint", "interval_s", "retries", "timeout_ms"
    ).agg(count("*").alias("polls"))
    can_overrun = "double(polls) * (retries + 1L) * timeout_ms > interval_s * 1000L"
    return per_device.groupBy(
        ascii_lower("endpoint.host").alias("collector_host"),
        col("endpoint.port").alias("collector_port"),
    ).agg(
        expr("count(*) AS devices"),
        expr("sum(polls) AS planned_polls"),
        expr("sum(polls / interval_s) AS points_per_s"),
        expr(f"count_if({can_overrun}) AS overrun_devices"),
    )
