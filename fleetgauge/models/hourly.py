"""Hourly means, the models' shared input. Each series has at most one row per hour, regardless of sampling rate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from fleetgauge.functions.clock import HOUR, floor_time
from fleetgauge.operators.series import SERIES_KEYS


def hourly_means(readings: DataFrame) -> DataFrame:
    """Return the mean `value` per `target`, `oid` and UTC hour (`hour_start`)."""
    return readings.groupBy(
        *SERIES_KEYS, floor_time("ts", HOUR).alias("hour_start")
    ).agg(avg("value").alias("value"))
