"""Build the network topology from device-reported uplinks and trace cascading outages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fleetgauge.functions import oids
from fleetgauge.functions.values import OCTET_STRING
from fleetgauge.scaling.graphs import find_roots
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.ordered import OrderedGroups, next_non_null
from fleetgauge.scaling.scratch import materialize

_MAX_TIME = 2**63 - 1


def get_latest_uplinks(
    samples: DataFrame, devices: DataFrame, oid: str = oids.UPLINK
) -> DataFrame:
    """Return each device's `target` and latest reported `uplink`, which is null unless it is a known device."""
    latest_reports = (
        samples.filter((col("oid") == oid) & (col("value_tag") == OCTET_STRING))
        .filter("ts IS NOT NULL AND raw_value IS NOT NULL")
        .groupBy("target")
        .agg(expr("max_by(raw_value, struct(ts, sample_id)) AS named"))
    )
    known_uplinks = lookup(
        latest_reports,
        devices.selectExpr("binary(target) AS named", "target AS uplink"),
        "named",
    )
    return devices.join(known_uplinks, "target", "left").select("target", "uplink")


def build_uplink_tree(uplinks: DataFrame) -> DataFrame:
    """Add each device's `root` and `depth` to `uplinks`; both are null for devices in or downstream of a cycle."""
    edges = materialize(uplinks)
    return edges.join(find_roots(edges).withColumnRenamed("node", "target"), "target")


def find_root_causes(outages: DataFrame, uplinks: DataFrame) -> DataFrame:
    """Trace each outage to its root cause by following the chain of overlapping upstream outages."""
    intervals = materialize(
        lookup(outages, uplinks, "target", "left").selectExpr(
            "outage_id",
            "target",
            "uplink",
            "unix_micros(start_ts) AS start",
            f"coalesce(unix_micros(recovered_ts), {_MAX_TIME}) AS end",
        )
    )
    # A device's outages are disjoint, so the earliest overlapping uplink outage can only be the first to end after
    # this outage starts. Find it by sorting start events together with the uplink's end events and taking the next end.
    events = intervals.selectExpr(
        "*", "stack(2, target, end, false, uplink, start, true) AS (device, at, asks)"
    )
    end_event = expr("IF(asks, NULL, struct(outage_id, start))")
    parents = (
        OrderedGroups(events, ["device"], ["at", "asks", "start", "outage_id"])
        .scan(events, upstream=next_non_null(end_event))
        .filter("asks")
        .selectExpr("outage_id", "IF(upstream.start < end, upstream.outage_id, NULL)")
    )
    causes = intervals.selectExpr(
        "outage_id AS cause_outage_id", "target AS cause_target"
    )
    return (
        find_roots(parents)
        .toDF("outage_id", "cause_outage_id", "hops")
        .join(intervals.select("outage_id", "target"), "outage_id")
        .transform(lookup, causes, "cause_outage_id", "left")
        .select("outage_id", "target", "cause_outage_id", "cause_target", "hops")
    )
