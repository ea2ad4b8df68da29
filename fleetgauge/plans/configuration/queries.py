"""Queries on the inventory, the OID lists and the mapping files."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.jobs.configuration import build_plan
from fleetgauge.operators import coverage, inventory, oid_lists, planning
from fleetgauge.scaling.scratch import scratch_folder


def poll_plan_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and write the polling plan: each device's OIDs, polling interval and collector."""
    return build_plan(Fleet(spark, data_dir), scratch_folder(spark, "plan"))


def poll_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests in one polling cycle: each device's address with its OIDs and their positions."""
    return Fleet(spark, data_dir).plan.select("target", "port", "position", "oid")


def target_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory row with defaults applied and its rejection reason, if any."""
    return inventory.resolve_targets(Fleet(spark, data_dir).table("targets"))


def endpoint_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each inventory row's collector endpoint into scheme, host, port and path."""
    return inventory.parse_endpoints(Fleet(spark, data_dir).table("targets"))


def oid_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the OID lists as numbered lines, skipping blank lines and comments."""
    return oid_lists.scan_lines(Fleet(spark, data_dir).table("oid_files"))


def oid_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each OID list line with its canonical OID, or flag it as invalid."""
    return oid_lists.parse_oids(oid_list_scan(spark, data_dir))


def oid_scalar_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed scalar OIDs that a Get request can fetch, without applying the list size limit."""
    validated = oid_lists.reject_non_scalars(oid_validate(spark, data_dir))
    return validated.filter("reason IS NULL").select("list_id", "line_no", "oid")


def oid_list_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled OIDs: the first 128 scalars of each list."""
    return (
        Fleet(spark, data_dir)
        .oids.filter("reason IS NULL")
        .select("list_id", "position", "oid")
    )


def oid_list_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each OID list line with its position in the polling cycle or its rejection reason."""
    return Fleet(spark, data_dir).oids.select(
        "list_id", "line_no", "oid", "n_arcs", "position", "reason"
    )


def mapping_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping entries in file order, plus one row for each invalid file."""
    return Fleet(spark, data_dir).mapping_entries


def mapping_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate mapping entries by file and OID, keeping the first and counting the entries it shadows."""
    return Fleet(spark, data_dir).mapping


def metric_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of OIDs connected by shared metric names; each group must be renamed as a unit."""
    return coverage.find_alias_groups(Fleet(spark, data_dir).mapping)


def collector_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the load on each collector from the configuration."""
    return planning.estimate_collector_load(Fleet(spark, data_dir).plan)
