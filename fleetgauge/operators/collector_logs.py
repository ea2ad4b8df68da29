"""Parse collector logs into gauge data points and the HTTP requests that delivered them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    schema_of_variant,
    sha2,
    split,
    struct,
    substr,
    to_json,
    try_to_timestamp,
    when,
)

from fleetgauge.functions import strict_json
from fleetgauge.functions.evaluation import evaluate_once
from fleetgauge.functions.otlp import HOST_ATTRIBUTE
from fleetgauge.functions.text import regexp_extract_or_null
from fleetgauge.operators.gauges import FALLBACK_PREFIX, enrich_with_mapping
from fleetgauge.scaling.ordered import OrderedGroups, next_non_null
from fleetgauge.scaling.sizes import spread_out

POINT_COLUMNS = (
    "log_id",
    "line_no",
    "point_no",
    "target",
    "name",
    "unit",
    "value",
    "time_unix_nano",
)

# Leaf values are parsed as variants to preserve the distinction between JSON numbers and strings.
_DOCUMENT_SCHEMA = """
    resourceMetrics: array<struct<
        resource: struct<attributes: array<struct<key: string, value: struct<stringValue: variant>>>>,
        scopeMetrics: array<struct<metrics: array<struct<
            name: variant,
            unit: variant,
            gauge: struct<dataPoints: array<struct<asDouble: variant, timeUnixNano: variant>>>
        >>>>
    >>
"""
_POINTS_EXPR = f"""
    flatten(transform(document.resourceMetrics, r ->
        flatten(transform(coalesce(r.scopeMetrics, array()), s ->
            flatten(transform(coalesce(s.metrics, array()), m ->
                transform(coalesce(m.gauge.dataPoints, array()), p -> struct(
                    get(filter(r.resource.attributes, a -> a.key = '{HOST_ATTRIBUTE}'), 0).value AS host,
                    m.name AS name,
                    m.unit AS unit,
                    p.asDouble AS number,
                    p.timeUnixNano AS nano))))))))
"""

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_HEADER_LINE_PATTERN = r"\A[^ ]++ [^ ]++ len=[0-9]{1,18}\z"
_ACCESS_LINE_PATTERN = (
    rf"\A[^ ]++ - - \[([0-9]{{2}}/(?:{_MONTHS})/[0-9]{{4}} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])\] "
    r'"POST [^ ]++ HTTP/1\.1" [0-9]{3} -\z'
)


def _parse_double(value: Column) -> Column:
    is_numeric = schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    is_non_finite = strict_json.get_json_string(value).isin(
        "NaN", "Infinity", "-Infinity"
    )
    return when(is_numeric | is_non_finite, value.try_cast("double"))


def _parse_bigint(value: Column) -> Column:
    is_integer = strict_json.get_json_string(value).rlike(r"\A[0-9]+\z") | (
        schema_of_variant(value) == "BIGINT"
    )
    return when(is_integer, value.try_cast("bigint"))


def scan_documents(lines: DataFrame) -> DataFrame:
    """Parse the `line` column into gauge points (`kind` 'points') and malformed documents ('quarantine').

    A valid document is a line of standard JSON with a `resourceMetrics` array. Fields of the wrong type are
    treated as missing, so one bad field does not discard the other points. Other columns are passed through.
    """
    passthrough_cols = lines.drop("line").columns
    return (
        lines.filter(col("line").rlike(r"\A[ \t\r\n]*\{"))
        .transform(spread_out)
        .transform(strict_json.with_object, "line", "document", _DOCUMENT_SCHEMA)
        .selectExpr(
            *passthrough_cols,
            "IF(document.resourceMetrics IS NULL AND startswith(line, '{'), line, NULL) AS line",
            f"posexplode_outer({_POINTS_EXPR}) AS (index, point)",
        )
        .filter("index IS NOT NULL OR line IS NOT NULL")
        .select(
            *passthrough_cols,
            expr("index + 1 AS point_no"),
            strict_json.get_json_string(col("point.host.stringValue")).alias("target"),
            strict_json.get_json_string(col("point.name")).alias("name"),
            coalesce(strict_json.get_json_string(col("point.unit")), lit("")).alias(
                "unit"
            ),
            _parse_double(col("point.number")).alias("value"),
            _parse_bigint(col("point.nano")).alias("time_unix_nano"),
            "line",
            expr("IF(line IS NULL, 'points', 'quarantine') AS kind"),
        )
    )


def extract_points(log: DataFrame) -> DataFrame:
    """Return one row per gauge point in a log, numbered from 1 within each line."""
    return scan_documents(log).filter("kind = 'points'").select(*POINT_COLUMNS)


def _parse_access_time() -> Column:
    """Parse the timestamp of an access log line; return null for any other line."""
    return try_to_timestamp(
        concat(regexp_extract_or_null("line", _ACCESS_LINE_PATTERN), lit(" Z")),
        lit("dd/MMM/yyyy HH:mm:ss X"),
    )


def extract_points_and_responses(log: DataFrame) -> DataFrame:
    """Return the rows from `extract_points`, plus a row with an `answer` for each line that ends a request.

    `answer` is 'ok' (2xx) or 'status_<code>' for an access log line, and 'unanswered' for the next request's header.
    """
    status = expr(
        "IF(substring(line, -5, 1) = '2', 'ok', concat('status_', substring(line, -5, 3)))"
    )
    response = when(col("line").rlike(_HEADER_LINE_PATTERN), "unanswered").when(
        isnotnull(_parse_access_time()), status
    )
    responses = log.select(
        "log_id",
        "line_no",
        lit(0).alias("point_no"),
        evaluate_once(response).alias("answer"),
    )
    return extract_points(log).unionByName(
        responses.filter("answer IS NOT NULL"), allowMissingColumns=True
    )


def validate_points(events: DataFrame) -> DataFrame:
    """Return the points from `extract_points_and_responses` with an `is_decided` flag and any rejection `reason`."""
    reason_expr = """
        CASE WHEN verdict != 'ok' THEN verdict
             WHEN verdict = 'ok' AND (name IS NULL OR value IS NULL OR time_unix_nano IS NULL) THEN 'incomplete' END
    """
    matched = OrderedGroups(events, ["log_id"], ["line_no", "point_no"]).scan(
        events, verdict=next_non_null("answer")
    )
    points = matched.filter("answer IS NULL")
    return points.selectExpr(
        *POINT_COLUMNS, "verdict IS NOT NULL AS is_decided", f"{reason_expr} AS reason"
    )


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate points across logs, normalising -0.0 to 0.0, and add a `digest` of all fields but the timestamp."""
    deduplicated = points.selectExpr(
        "target", "name", "unit", "value + 0D AS value", "time_unix_nano"
    ).distinct()
    return deduplicated.withColumn(
        "digest", sha2(to_json(struct("target", "name", "unit", "value")), 256)
    )


def parse_request_records(log: DataFrame) -> DataFrame:
    """Build one row per logged request from its header, body and access log line.

    A request is `complete` if the body has the declared length and the collector responded.
    """
    # Project only per-line metadata to keep request bodies out of the shuffle.
    line_metadata = log.select(
        "log_id",
        "line_no",
        when(col("line").rlike(_HEADER_LINE_PATTERN), split("line", " ")).alias(
            "header"
        ),
        expr("IF(startswith(line, '{'), bigint(octet_length(line)), NULL) AS bytes"),
        _parse_access_time().alias("logged_ts"),
        expr("substring(line, -5, 3) AS status"),
    )
    matched = OrderedGroups(log, ["log_id"], ["line_no"]).scan(
        line_metadata,
        next_header=next_non_null(expr("IF(header IS NOT NULL, line_no, NULL)")),
        body=next_non_null(expr("IF(bytes IS NOT NULL, struct(line_no, bytes), NULL)")),
        access=next_non_null(
            expr("IF(logged_ts IS NOT NULL, struct(line_no, logged_ts, status), NULL)")
        ),
    )
    request_parts = {
        part: expr(f"IF({part}.line_no >= next_header, NULL, {part})")
        for part in ("body", "access")
    }
    return (
        matched.filter("header IS NOT NULL")
        .withColumns(request_parts)
        .selectExpr(
            "log_id",
            "line_no",
            "header[0] AS address",
            "header[1] AS path",
            "bigint(substring_index(header[2], '=', -1)) AS declared_bytes",
            "body.bytes AS body_bytes",
            "access.logged_ts",
            "int(access.status) AS status",
        )
        .withColumn(
            "complete", expr("body_bytes <=> declared_bytes AND status IS NOT NULL")
        )
    )


def rename_fallbacks(
    archive: DataFrame, devices: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Backfill the currently mapped name and unit for points exported under a fallback name.

    The previous name is saved in `old_name`; points that already have one are never renamed again.
    """
    is_candidate = f"old_name IS NULL AND target IS NOT NULL AND startswith(name, '{FALLBACK_PREFIX}')"
    fallback_points = archive.filter(is_candidate).withColumn(
        "oid", substr("name", lit(len(FALLBACK_PREFIX) + 1))
    )
    renamed = enrich_with_mapping(
        fallback_points, devices, mapping, "left"
    ).withColumns(
        {
            "name": expr("IF(map_name != '', map_name, name)"),
            "unit": expr("IF(map_name != '' AND map_unit != '', map_unit, unit)"),
            "old_name": expr("IF(map_name != '', name, NULL)"),
        }
    )
    return archive.filter(f"({is_candidate}) IS NOT TRUE").unionByName(
        renamed.select(*archive.columns)
    )
