"""Queries over historical readings."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.functions import oids
from fleetgauge.functions.clock import HOUR
from fleetgauge.jobs import history
from fleetgauge.operators import anomalies, correlation, series, statistics
from fleetgauge.operators.deadband import Deadband
from fleetgauge.scaling.scratch import scratch_folder


def reading_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's new, late and corrected samples and return the stored history."""
    return history.load_readings(
        Fleet(spark, data_dir), scratch_folder(spark, "history")
    )


def reading_store_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after applying 24-hour, then 12-hour retention, with expired readings rolled up hourly."""
    fleet = Fleet(spark, data_dir)
    store = history.HistoryStore.at(spark, scratch_folder(spark, "history"))
    store.load(fleet.table("samples"))
    now = history.get_latest_arrival_time(fleet)
    for retention_hours in (24, 12):
        store.expire(retention_hours * HOUR, now)
    return store.read()


def gauge_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return hourly and daily rollups for each series."""
    return history.store_rollups(
        Fleet(spark, data_dir), scratch_folder(spark, "rollups")
    )


def series_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all series to a common 15-minute grid."""
    return series.resample(Fleet(spark, data_dir).series)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps caused by failed polls in each series."""
    fleet = Fleet(spark, data_dir)
    return series.detect_gaps(fleet.series, fleet.devices)


def deadband_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select readings for export using a 5% deadband and a six-hour heartbeat."""
    return Deadband().thin(Fleet(spark, data_dir).series)


def memory_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute used / total memory, matching by nearest timestamp as the two OIDs are never polled simultaneously."""
    return series.compute_nearest_ratio(
        Fleet(spark, data_dir).readings, oids.MEMORY_USED, oids.MEMORY_TOTAL
    )


def top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten targets by daily peak for each OID."""
    return statistics.rank_top_devices(Fleet(spark, data_dir).series.readings)


def gauge_quantile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fleet-wide quantiles per OID as a basis for alert thresholds."""
    return statistics.compute_daily_quantiles(Fleet(spark, data_dir).readings)


def capacity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each non-constant series and project it one week ahead."""
    return statistics.fit_linear_trends(Fleet(spark, data_dir).series)


def stuck_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors: long runs of a constant value in series that otherwise vary."""
    return anomalies.detect_stuck_runs(Fleet(spark, data_dir).series)


def rolling_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes relative to a rolling window of the previous 20 readings."""
    return anomalies.detect_rolling_spikes(Fleet(spark, data_dir).series)


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect targets whose daily level for an OID is an outlier among their peers."""
    return anomalies.detect_peer_outliers(Fleet(spark, data_dir).readings)


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find correlated OID pairs on each device, where polling both may be redundant."""
    return correlation.find_correlated_series(Fleet(spark, data_dir).series.readings)
