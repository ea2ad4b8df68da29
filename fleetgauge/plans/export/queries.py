"""Queries on exported documents, their delivery and collector logs."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.functions.clock import from_epoch_nanos
from fleetgauge.jobs import archive
from fleetgauge.operators import collector_logs, failures, packets, polls
from fleetgauge.operators.gauges import VALUE_COLUMNS
from fleetgauge.plans.configuration.queries import target_resolve
from fleetgauge.plans.samples.queries import sample_quarantine
from fleetgauge.scaling.scratch import materialize, scratch_folder


def otlp_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the OTLP documents in the collector logs into gauge points without persisting them."""
    points = collector_logs.extract_points(
        Fleet(spark, data_dir).table("collector_log")
    )
    return points.select(
        "target",
        "name",
        "unit",
        "value",
        from_epoch_nanos("time_unix_nano").alias("ts"),
        "time_unix_nano",
    )


def collector_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the OTLP documents in the collector logs into a persisted table of points."""
    return archive.ingest_logs(Fleet(spark, data_dir), scratch_folder(spark, "logged"))


def collector_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per logged request, showing truncated bodies and missing responses."""
    return collector_logs.parse_request_records(
        Fleet(spark, data_dir).table("collector_log")
    )


def gauge_rename_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill mapped metric names for logged points that have a fallback name, and return the updated archive."""
    return archive.backfill_names(
        Fleet(spark, data_dir), scratch_folder(spark, "archive")
    )
