"""Input size estimation and partition tuning. These only affect performance, never results."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

from fleetgauge.session import setting

# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 64 * 2**10
# Telemetry expands to 10-40x its compressed size in a task's hash table or sort buffer.
_BYTES_PER_TASK = 16 * 2**20
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Approximate ratio of shuffle size to Parquet file size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 4
# This many decoded rows occupy about 100 MB in a sort buffer.
_ROWS_PER_TASK = 400_000
_UNKNOWN_SIZE = 2**63 - 1
_MAX_PARTITIONS = 2**16


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of the sources of `rows`. Sources of unknown size are treated as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def estimate_uncompressed_bytes(rows: DataFrame) -> int:
    """Estimate the size of `rows` from their JSON form. Repetitive data can be 100x larger in memory than on disk."""
    return rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def spread_out(rows: DataFrame) -> DataFrame:
    """Repartition to parallelise expensive per-row work, but only if the input is too small for Spark to split."""
    input_bytes = estimate_input_bytes(rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_cores, input_bytes // _MIN_BYTES_PER_TASK + 1)
    return (
        rows.repartition(n_tasks)
        if n_tasks >= 2 * (input_bytes // _MIN_SPLIT_BYTES + 1)
        else rows
    )


@contextmanager
def partitions_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily scale the shuffle partition count to fit `n_rows`, using a multiple of the configured count."""
    configured = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    required = configured * (n_rows // (configured * _ROWS_PER_TASK) + 1)
    with setting(
        spark,
        _SHUFFLE_PARTITIONS_SETTING,
        max(configured, min(required, _MAX_PARTITIONS)),
    ):
        yield


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Cap task size within a `with` block, so that larger inputs produce more tasks rather than larger ones.

    Adaptive execution coalesces shuffle partitions but never adds any, so their count must scale with the input.
    Session settings that already request smaller or more tasks are respected.
    """
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    configured = {
        name: spark.conf.get(name, None) or str(_BYTES_PER_TASK)
        for name in _TASK_SIZE_SETTINGS
    }
    overrides = {
        name: min(parse_bytes(value), _BYTES_PER_TASK)
        for name, value in configured.items()
    }
    if input_bytes < _UNKNOWN_SIZE:
        required = min(
            _SHUFFLE_EXPANSION_FACTOR * input_bytes // max(overrides.values()) + 1,
            _MAX_PARTITIONS,
        )
        overrides[_SHUFFLE_PARTITIONS_SETTING] = max(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), required
        )
    with ExitStack() as stack:
        for name, value in overrides.items():
            stack.enter_context(setting(spark, name, value))
        yield
