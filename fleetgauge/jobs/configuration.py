"""Validates a fleet's configuration and builds its polling plan."""

from pyspark.sql import DataFrame

from fleetgauge.fleet import Fleet
from fleetgauge.monitoring import write_with_failure_metrics
from fleetgauge.operators.inventory import resolve_targets
from fleetgauge.operators.mappings import attach_mapping
from fleetgauge.operators.planning import find_rejected_settings
from fleetgauge.sources.tables import VersionedTable


def build_plan(fleet: Fleet, output: str) -> DataFrame:
    """Validate the inventory, OID lists and mappings, and overwrite the `plan` and `refused` tables."""
    resolved_targets = resolve_targets(fleet.table("targets"))
    rejected = find_rejected_settings(
        resolved_targets, fleet.devices, fleet.oids, fleet.mapping_entries
    )
    write_with_failure_metrics(
        rejected, VersionedTable(fleet.spark, f"{output}/refused").replace, "config"
    )

    plan_table = VersionedTable(fleet.spark, f"{output}/plan")
    plan_table.replace(
        attach_mapping(fleet.plan, fleet.mapping).selectExpr(
            "target",
            "position",
            "oid",
            "interval_s",
            "retries",
            "timeout_ms",
            "endpoint.host AS collector_host",
            "endpoint.port AS collector_port",
            "map_name",
            "map_unit",
        )
    )
    return plan_table.read()
