"""Queries that fit models to the readings."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.jobs.training import train_fault_model
from fleetgauge.models import behaviour, forecast, level_shifts, profiles
from fleetgauge.scaling.scratch import scratch_folder


def gauge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each device's CPU load forecast, holding out the last six hours."""
    return forecast.backtest(Fleet(spark, data_dir).readings)


def fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fault model on earlier verdicts, then score those from the last twelve hours."""
    return train_fault_model(Fleet(spark, data_dir), scratch_folder(spark, "faults"))


def device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into four operating profiles."""
    return profiles.cluster_devices(
        profiles.build_device_features(Fleet(spark, data_dir).readings)
    )


def gauge_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each device-hour."""
    return behaviour.score_device_hours(Fleet(spark, data_dir).series.readings)


def series_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series at persistent level shifts."""
    return level_shifts.segment_by_level(Fleet(spark, data_dir).series.readings)
