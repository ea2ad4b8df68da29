"""Convert polled values to named gauge points.

Most of these operators accept any DataFrame with `target`, `oid`, `ts`, `value_tag`, `int_value` and `raw_value`:
decoded samples or decoded replies, batch or streaming. If `once_by` names the ID column that duplicates
share, they also deduplicate rows within a batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, try_element_at, when

from fleetgauge.functions.clock import epoch_nanos
from fleetgauge.functions.values import TIME_TICKS, decode_gauge_value, has_gauge_type
from fleetgauge.operators.mappings import attach_mapping
from fleetgauge.scaling.lookup import Directory, lookup

# An unmapped series is exported under this prefix followed by its OID.
FALLBACK_PREFIX = "snmp."
TICKS_UNIT = "ms"

VALUE_COLUMNS = ("value_tag", "int_value", "raw_value")


def fill_missing_ts(samples: DataFrame) -> DataFrame:
    """Fill `ts` with the arrival time where the poller did not provide one."""
    return samples.withColumn("ts", coalesce("ts", "received_at"))


def select_sample_columns(samples: DataFrame, *columns: str) -> DataFrame:
    """Apply `fill_missing_ts` and select `sample_id` and `columns`, which default to those a gauge needs."""
    return fill_missing_ts(samples).select(
        "sample_id", *(columns or ("target", "oid", "ts", *VALUE_COLUMNS))
    )


def deduplicate_samples(samples: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct rows of `select_sample_columns`."""
    return select_sample_columns(samples, *columns).distinct()


def filter_gauge_types(df: DataFrame) -> DataFrame:
    """Keep rows with non-null series keys and an integer, text or time ticks value."""
    return df.filter(has_gauge_type() & expr("target IS NOT NULL AND oid IS NOT NULL"))


def add_value(df: DataFrame) -> DataFrame:
    """Add `value` as a double, converting ticks to milliseconds and text to its numeric prefix. Defaults to 0."""
    return df.withColumn("value", decode_gauge_value())


def add_timestamp(df: DataFrame) -> DataFrame:
    """Add `time_unix_nano`, using event time rather than export time so that replays are deterministic."""
    return df.withColumn("time_unix_nano", epoch_nanos("ts"))


def add_metric_identity(df: DataFrame) -> DataFrame:
    """Derive the metric `name` and `unit` from `map_name` and `map_unit`. A mapped unit requires a mapped name."""
    unit = f"""
        CASE WHEN value_tag = {TIME_TICKS} AND coalesce(map_unit, '') = '' THEN '{TICKS_UNIT}'
             WHEN map_name != '' THEN map_unit
             ELSE '' END
    """
    name = f"IF(map_name != '', map_name, concat('{FALLBACK_PREFIX}', oid))"
    return df.withColumns({"name": expr(name), "unit": expr(unit)})


def enrich_with_mapping(
    df: DataFrame, devices: DataFrame, mapping: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `map_name` and `map_unit` from each device's mapping. A 'left' join also keeps unknown targets."""
    return attach_mapping(
        lookup(df, devices.select("target", "mapping_id"), "target", how), mapping
    )


def _with_entry(df: DataFrame) -> DataFrame:
    return df.withColumn("entry", try_element_at("series", "oid")).select(
        "*", "entry.*"
    )


def filter_planned(
    df: DataFrame, profiles: Directory, once_by: str | None = None
) -> DataFrame:
    """Keep rows of planned series, adding the device's endpoint and mapping and the mapped labels."""
    return (
        _with_entry(profiles.attach(df, "inner", once_by))
        .filter("entry IS NOT NULL")
        .drop("series", "entry")
    )


def screen(df: DataFrame, profiles: Directory, once_by: str | None = None) -> DataFrame:
    """Like `filter_planned`, but keep rows that yield no gauge and set their `reason` if it is not already set."""
    rejection_reason = (
        when(expr("target IS NULL OR oid IS NULL OR value_tag IS NULL"), "incomplete")
        .when(isnull("series"), "unknown_target")
        .when(isnull("entry"), "unplanned")
        .when(~has_gauge_type(), "unsupported_type")
    )
    reason = (
        coalesce("reason", rejection_reason)
        if "reason" in df.columns
        else rejection_reason
    )
    return (
        _with_entry(profiles.attach(df, "left", once_by))
        .withColumn("reason", reason)
        .drop("series", "entry")
    )


def add_gauge_columns(df: DataFrame) -> DataFrame:
    """Add the gauge point columns: `name`, `unit`, `value` and `time_unix_nano`."""
    return add_timestamp(add_value(add_metric_identity(df)))


def to_gauges(
    df: DataFrame, profiles: Directory, once_by: str | None = None
) -> DataFrame:
    """Convert rows of planned series with a supported value type to gauge points."""
    return add_gauge_columns(filter_planned(filter_gauge_types(df), profiles, once_by))


def route_screened_rows(screened: DataFrame) -> DataFrame:
    """Set each screened row's `kind` to 'gauges' or 'quarantine', populating gauge columns only for valid rows."""
    is_valid = isnull("reason")
    gauge_columns = {
        name: when(is_valid, col(name))
        for name in ("name", "unit", "value", "time_unix_nano")
    }
    kind = when(is_valid, "gauges").otherwise("quarantine")
    return add_gauge_columns(screened).withColumns({**gauge_columns, "kind": kind})


def screen_polls(
    polls: DataFrame, profiles: Directory, mapping: DataFrame
) -> DataFrame:
    """Apply `screen` to polls that include their reply's value.

    The requested OID must be planned, but the OID in the response determines the metric name.
    """
    flattened_polls = polls.selectExpr(
        "poll_id",
        "target",
        "oid",
        "ts AS poll_ts",
        "coalesce(reply.ts, ts) AS ts",
        "reply.oid AS answered_oid",
        *(f"reply.{name}" for name in VALUE_COLUMNS),
        "nullif(outcome, 'ok') AS reason",
    )
    screened = screen(flattened_polls, profiles).withColumn(
        "oid", expr("IF(reason IS NULL, answered_oid, oid)")
    )
    return attach_mapping(
        screened.drop("answered_oid", "map_name", "map_unit"), mapping
    )


def resolve_series_identities(
    samples: DataFrame, devices: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Return the `name` and `unit` for each target, OID and value type that a device reported, planned or not."""
    reported = (
        filter_gauge_types(samples).select("target", "oid", "value_tag").distinct()
    )
    return add_metric_identity(enrich_with_mapping(reported, devices, mapping)).select(
        "target", "oid", "value_tag", "name", "unit"
    )
