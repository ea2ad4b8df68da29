"""Security checks on captured traffic. SNMP community strings are compared, but never returned."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, regexp_replace, struct, try_subtract

from fleetgauge.operators.inventory import DEFAULTS
from fleetgauge.operators.polls import IS_REPLY, Traffic, match_attempts
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.ordered import OrderedGroups, previous_non_null


def extract_address(flow_col: str) -> Column:
    """Extract a flow's `address`: everything before the last colon."""
    return regexp_replace(flow_col, r":[^:]*\z", "").alias("address")


def find_reply_mismatches(traffic: Traffic, devices: DataFrame) -> DataFrame:
    """Find accepted replies that differ from their requests in ways the poller does not validate.

    `traffic` must be decoded with its secrets. Matching may persist the replies that it carries across
    blocks, so their community strings are joined in afterwards.
    """
    checks = {
        "oid_differs": "reply.oid != oid",
        "community_differs": "reply_community != community",
        "agent_error": "reply.error_status != 0",
        "extra_content": "reply.extra_content",
    }
    replies = traffic.messages.filter(IS_REPLY)
    reply_communities = replies.selectExpr(
        "packet_id AS reply_packet_id", "community AS reply_community"
    )
    return (
        match_attempts(traffic, devices, ["oid", "error_status", "extra_content"])
        .filter("outcome = 'ok'")
        .transform(lookup, reply_communities.distinct(), "reply_packet_id")
        .select(
            "packet_id",
            "reply_packet_id",
            "target",
            *(expr(checks[name]).alias(name) for name in checks),
        )
        .filter(" OR ".join(checks))
    )


def summarise_community_usage(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Report whether each device has the default community, and count requests using the default or a wrong one.

    Both inputs must include the `community` column.
    """
    default_community = f"binary('{DEFAULTS['community']}')"
    configured = devices.selectExpr("target", "binary(community) AS configured")
    request_counts = (
        requests.filter("reason IS NULL").groupBy("target", "community").count()
    )
    usage = (
        lookup(request_counts, configured, "target")
        .groupBy("target")
        .agg(
            expr("sum(count) AS requests"),
            expr(
                f"sum(IF(community = {default_community}, count, 0)) AS default_requests"
            ),
            expr("sum(IF(community != configured, count, 0)) AS foreign_requests"),
            expr("count(*) AS communities"),
        )
    )
    all_devices = configured.selectExpr(
        "target", f"configured = {default_community} AS configured_default"
    )
    return all_devices.join(usage, "target", "left").fillna(0)


def profile_pollers(requests: DataFrame, plan: DataFrame) -> DataFrame:
    """Summarise requests per source address, flagging it as a possible scanner if most are invalid or unplanned."""
    request_counts = (
        requests.filter("flow IS NOT NULL")
        .groupBy(
            extract_address("flow"), "target", "oid", isnotnull("reason").alias("bad")
        )
        .agg(
            expr("count(*) AS sent"),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
        )
    )
    planned = plan.selectExpr("target", "oid", "true AS planned").distinct()
    return (
        lookup(request_counts, planned, ["target", "oid"], "left")
        .groupBy("address")
        .agg(
            expr("sum(sent) AS requests"),
            expr("sum(IF(bad, sent, 0)) AS bad_requests"),
            expr("sum(IF(NOT bad AND planned IS NULL, sent, 0)) AS unplanned_requests"),
            expr("count(DISTINCT target) AS n_targets"),
            expr("min(first_ts) AS first_ts"),
            expr("max(last_ts) AS last_ts"),
        )
        .withColumn(
            "suspect", expr("2 * (bad_requests + unplanned_requests) > requests")
        )
    )


def detect_predictable_ids(requests: DataFrame, max_step: int = 100) -> DataFrame:
    """Count, per source address, request IDs that are predictable from the previous ID sent to the same target.

    A poller accepts any reply with a matching ID, so predictable IDs allow spoofing. Excluding retries, `compared`
    counts requests with a predecessor; `reused` ones repeat its ID and `stepped` ones add at most `max_step`.
    """
    valid_requests = requests.filter(
        "reason IS NULL AND target IS NOT NULL AND flow IS NOT NULL"
    )
    request_ids = valid_requests.select(
        extract_address("flow"), "target", "ts", "packet_id", "request_id", "oid"
    )
    return (
        OrderedGroups(
            request_ids,
            ["address", "target"],
            ["ts", "packet_id"],
            sample_on=["packet_id"],
        )
        .scan(request_ids, previous=previous_non_null(struct("request_id", "oid")))
        .filter("previous != struct(request_id, oid)")
        .withColumn("step", try_subtract("request_id", "previous.request_id"))
        .groupBy("address")
        .agg(
            expr("count(*) AS compared"),
            expr("count_if(step = 0) AS reused"),
            expr(f"count_if(step BETWEEN 1 AND {max_step}) AS stepped"),
        )
        .withColumn("guessable", expr("2 * (reused + stepped) > compared"))
    )
