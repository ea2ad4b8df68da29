"""Queries over restarts, traffic and network topology."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.operators import availability, counters, restarts, topology


def reboot_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each decrease in a target's uptime as a restart or a tick counter wraparound."""
    return counters.detect_uptime_resets(Fleet(spark, data_dir).table("samples"))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second rates for the counters that the gauge export drops."""
    samples = Fleet(spark, data_dir).table("samples")
    return counters.compute_counter_rates(
        samples, counters.detect_uptime_resets(samples)
    )


def shared_restart_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of targets that repeatedly restart together."""
    return restarts.find_restart_groups(reboot_detect(spark, data_dir))


def uplink_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's upstream neighbour, root and depth in the uplink tree."""
    fleet = Fleet(spark, data_dir)
    return topology.build_uplink_tree(
        topology.get_latest_uplinks(fleet.table("samples"), fleet.devices)
    )


def outage_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each outage to the furthest upstream device that was also down, giving one incident per failure."""
    fleet = Fleet(spark, data_dir)
    uplinks = topology.get_latest_uplinks(fleet.table("samples"), fleet.devices)
    return topology.find_root_causes(
        availability.detect_outages(fleet.polls, fleet.devices), uplinks
    )
