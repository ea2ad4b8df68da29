"""Queries that convert decoded samples to gauges and report on the conversion."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.jobs.history import store_cardinality
from fleetgauge.operators import arrivals, coverage, gauges, volume
from fleetgauge.scaling.scratch import scratch_folder


def gauge_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric value and epoch nanoseconds for each sample of a convertible type, planned or not."""
    return gauges.add_value(gauges.add_timestamp(type_filter(spark, data_dir))).select(
        "sample_id", "target", "oid", "value_tag", "ts", "time_unix_nano", "value"
    )


def type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated integer, text and time-tick samples with their raw values."""
    return gauges.filter_gauge_types(
        gauges.deduplicate_samples(Fleet(spark, data_dir).table("samples"))
    )


def gauge_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the export timestamp for each sample."""
    return gauges.add_timestamp(
        gauges.deduplicate_samples(Fleet(spark, data_dir).table("samples"), "ts")
    )


def plan_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter samples to planned series, regardless of value type."""
    fleet = Fleet(spark, data_dir)
    samples = gauges.select_sample_columns(
        fleet.table("samples"), "target", "oid", "value_tag", "ts"
    )
    return gauges.filter_planned(
        samples, fleet.unnamed_profiles, once_by="sample_id"
    ).select(*samples.columns)


def mapping_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each device's samples with the name and unit from its mapping, where available."""
    fleet = Fleet(spark, data_dir)
    samples = gauges.deduplicate_samples(fleet.table("samples"), "target", "oid")
    return gauges.enrich_with_mapping(samples, fleet.devices, fleet.mapping).drop(
        "mapping_id"
    )


def metric_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the metric name and unit for each series that a device reports."""
    fleet = Fleet(spark, data_dir)
    return gauges.resolve_series_identities(
        fleet.table("samples"), fleet.devices, fleet.mapping
    )


def sample_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples that produce no gauge, with their rejection reason."""
    fleet = Fleet(spark, data_dir)
    rejected = gauges.screen(fleet.table("samples"), fleet.unnamed_profiles).filter(
        "reason IS NOT NULL"
    )
    return gauges.deduplicate_samples(
        rejected, "target", "oid", "value_tag", "ts", "reason"
    )


def plan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify series as reporting, missing or unplanned by comparing them with the plan."""
    fleet = Fleet(spark, data_dir)
    return coverage.compute_plan_coverage(fleet.table("samples"), fleet.plan)


def oid_list_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polled devices that produce a gauge for each listed OID, to identify list entries to remove."""
    fleet = Fleet(spark, data_dir)
    return coverage.compute_list_yield(fleet.table("samples"), fleet.plan)


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report OIDs exported under a fallback name, by cause and volume, to identify mapping entries to add."""
    fleet = Fleet(spark, data_dir)
    sample_counts = coverage.count_exported_samples(
        fleet.table("samples"), fleet.profiles
    )
    return coverage.find_unmapped_oids(sample_counts, fleet.table("mapping_files"))


def mapping_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most common name and unit from other mapping files for OIDs exported under a fallback name."""
    return coverage.suggest_mappings(
        mapping_coverage(spark, data_dir), Fleet(spark, data_dir).mapping
    )


def metric_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported names with multiple OIDs or units, which a collector would merge into one misleading metric."""
    fleet = Fleet(spark, data_dir)
    return coverage.find_name_conflicts(
        coverage.count_exported_samples(fleet.table("samples"), fleet.profiles)
    )


def conversion_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise values that the export silently drops, zeroes or rounds, per OID and wire type."""
    return coverage.summarise_conversion_loss(Fleet(spark, data_dir).table("samples"))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag from event time to arrival time per target, to reveal clock skew and backlogs."""
    return arrivals.compute_arrival_lag(Fleet(spark, data_dir).table("samples"))


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points resent with a different value, which give a collector conflicting values for one timestamp."""
    return arrivals.find_resend_conflicts(Fleet(spark, data_dir).table("samples"))


def oid_subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sample volume to each node of the OID tree."""
    return volume.subtree_rollup(Fleet(spark, data_dir).table("samples"))


def heavy_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets and OIDs that account for at least 0.5% of ingest volume."""
    return volume.find_heavy_hitters(Fleet(spark, data_dir).table("samples"))


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series that each endpoint receives per hour and per day."""
    return store_cardinality(
        Fleet(spark, data_dir), scratch_folder(spark, "cardinality")
    )
