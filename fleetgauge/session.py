"""SparkSession setup for the CLI. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Without this setting, Spark rejects JSON objects with duplicate keys, which the JSON standard allows.
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    ALLOW_DUPLICATE_KEYS_SETTING: "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The inventory and plan tables grow with the fleet. AQE broadcasts them while their runtime size
    # allows it; beyond that it falls back to a shuffle join and splits the skewed partitions of busy devices.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default codegen cache holds, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A streaming query runs in its own session. Disabling isolation lets it share compiled code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("fleetgauge").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    original_value = spark.conf.get(name, None)
    if is_different := original_value != str(value):
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        elif is_different:
            spark.conf.set(name, original_value)
