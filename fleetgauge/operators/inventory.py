"""Apply defaults to the device inventory, validate it and parse each device's collector endpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, struct

from fleetgauge.functions.evaluation import evaluate_once
from fleetgauge.functions.http import parse_endpoint

# Poller defaults for settings that are null in the inventory.
DEFAULTS = {
    "community": "public",
    "interval_s": 10,
    "retries": 2,
    "timeout_ms": 1000,
    "port": 161,
}

_SETTINGS = (
    "port",
    "list_id",
    "mapping_id",
    "endpoint_url",
    "interval_s",
    "retries",
    "timeout_ms",
)


def _with_endpoint(df: DataFrame) -> DataFrame:
    return df.withColumn("endpoint", evaluate_once(parse_endpoint("endpoint_url")))


def _validate_targets(targets: DataFrame) -> DataFrame:
    rejection_reason = """
        CASE WHEN (target != '' AND list_id != '' AND endpoint_url != '' AND interval_s > 0) IS NOT TRUE
             THEN 'invalid_target'
             WHEN endpoint IS NULL THEN 'invalid_endpoint' END
    """
    return _with_endpoint(targets.fillna(DEFAULTS)).withColumn(
        "reason", expr(rejection_reason)
    )


def parse_endpoints(targets: DataFrame) -> DataFrame:
    """Parse each inventory row's URL into `scheme`, `host`, `port` and `path`, or set `reason` if it is invalid."""
    return _with_endpoint(targets).selectExpr(
        "config_id",
        "target",
        "endpoint.*",
        "IF(endpoint IS NULL, 'invalid_endpoint', NULL) AS reason",
    )


def resolve_targets(targets: DataFrame) -> DataFrame:
    """Return every inventory row with defaults applied and a `reason` if it is invalid or a duplicate.

    For each target, the valid row with the lowest `config_id` takes effect. The community string is omitted.
    """
    validated = _validate_targets(targets)
    first_valid = (
        validated.filter("reason IS NULL")
        .groupBy("target")
        .agg(F.min("config_id").alias("config_id"))
    )
    return validated.join(
        first_valid.selectExpr("config_id", "true AS in_force"), "config_id", "left"
    ).selectExpr(
        "config_id",
        "target",
        *_SETTINGS,
        "coalesce(reason, IF(in_force, NULL, 'duplicate_target')) AS reason",
    )


def devices(targets: DataFrame, with_community: bool = False) -> DataFrame:
    """Return the first valid row for each target, with its settings and parsed `endpoint`."""
    columns = [
        "config_id",
        *_SETTINGS,
        "endpoint",
        *(["community"] if with_community else []),
    ]
    return (
        _validate_targets(targets)
        .filter("reason IS NULL")
        .groupBy("target")
        .agg(min_by(struct(*columns), "config_id").alias("first"))
        .select("target", "first.*")
    )
