"""Reconstruct each poller's attempts, replies and polls from a bidirectional packet capture.

Instead of joining requests to replies, both are sorted together per socket and each request is matched to the
next reply. This avoids join skew when a poller sends everything from one port. The same sort also deduplicates
packets, so payloads can be decoded at read time and are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from fleetgauge.functions.clock import MILLISECOND, SECOND, micros_between
from fleetgauge.operators.inventory import DEFAULTS
from fleetgauge.operators.packets import decode_packets
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.ordered import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    is_duplicate,
)

POLL_COLUMNS = (
    "poll_id",
    "target",
    "request_id",
    "oid",
    "ts",
    "attempts",
    "outcome",
    "reply_packet_id",
)

IS_ATTEMPT = "direction = 'request' AND reason IS NULL AND target IS NOT NULL AND flow IS NOT NULL"
IS_REPLY = "direction = 'response'"

_POLL_KEYS = ("target", "request_id", "oid")


@dataclass(frozen=True)
class Traffic:
    """Decoded `messages`, including duplicates, and the `sockets` grouping used to scan them in order."""

    messages: DataFrame
    sockets: OrderedGroups

    @classmethod
    def from_messages(
        cls,
        messages: DataFrame,
        match_on: str = "flow",
        like: DataFrame | None = None,
        prefer: str | None = None,
    ) -> Self:
        """Build traffic from the attempts and replies in decoded `messages`.

        Use `match_on="request_id"` for pollers with several requests in flight on one socket. `like` is a cheaper
        DataFrame for detecting skewed sockets, such as the packets before decoding. When duplicates differ in the
        `prefer` column, a row with the highest value is kept.
        """
        # 'request' sorts before 'response', so a reply in the same microsecond still follows its request.
        order = ["ts", "direction", "packet_id"]
        directed = (messages if like is None else like).filter("direction IS NOT NULL")
        sockets = OrderedGroups(
            directed, ["target", match_on], order, sample_on=(), prefer=prefer
        )
        return cls(
            sockets.shrink_ties(
                messages.filter(f"({IS_ATTEMPT}) OR {IS_REPLY}"), prefer or "packet_id"
            ),
            sockets,
        )

    @classmethod
    def from_packets(cls, packets: DataFrame, with_secrets: bool = False) -> Self:
        """Build traffic from raw packets, decoding them with `decode_packets`."""
        return cls.from_messages(decode_packets(packets, with_secrets), like=packets)


def _with_next_reply(
    messages: DataFrame, sockets: OrderedGroups, reply_columns: Sequence[str]
) -> DataFrame:
    reply = when(
        expr(IS_REPLY),
        struct("packet_id", "ts", "request_id", "reason", *reply_columns),
    )
    scanned = sockets.scan(
        messages, reply=next_non_null(reply), copy=is_duplicate("packet_id")
    )
    return (
        scanned.filter("NOT copy")
        .drop("copy")
        .withColumn("latency_us", micros_between("ts", "reply.ts"))
    )


def with_settings(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add each target's `retries` and `timeout_us`, using the defaults for targets missing from `devices`."""
    defaults = {name: DEFAULTS[name] for name in ("timeout_ms", "retries")}
    enriched = lookup(df, devices.select("target", *defaults), "target", "left").fillna(
        defaults
    )
    return enriched.withColumn(
        "timeout_us", col("timeout_ms").cast("bigint") * MILLISECOND
    )


def match_next_replies(
    traffic: Traffic, reply_columns: Sequence[str] = ()
) -> DataFrame:
    """Match each valid request to the next `reply` on its socket, ignoring timeouts, and add `latency_us`."""
    return _with_next_reply(traffic.messages, traffic.sockets, reply_columns).filter(
        IS_ATTEMPT
    )


def classify_outcome(timeout_us: Column | int) -> Column:
    """Classify the outcome of a `match_next_replies` row under a timeout of `timeout_us`."""
    reply_outcome = """
        CASE WHEN reply.request_id != request_id THEN 'id_mismatch'
             WHEN reply.reason IS NOT NULL THEN 'malformed'
             ELSE 'ok' END
    """
    return when(col("latency_us") <= timeout_us, expr(reply_outcome)).otherwise(
        "timeout"
    )


def match_attempts(
    traffic: Traffic, devices: DataFrame, reply_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each valid request with its `outcome` under its device's timeout.

    `reply` holds the reply header and its `reply_columns`. It is null after a timeout, as are
    `reply_packet_id` and `latency_us`. Targets missing from the inventory use the default settings.
    """
    within_timeout = expr("latency_us <= timeout_us")
    return with_settings(
        match_next_replies(traffic, reply_columns), devices
    ).withColumns(
        {
            "outcome": classify_outcome(col("timeout_us")),
            "reply": when(within_timeout, col("reply")),
            "reply_packet_id": when(within_timeout, col("reply.packet_id")),
            "latency_us": when(within_timeout, col("latency_us")),
        }
    )


def group_attempts(
    traffic: Traffic,
    devices: DataFrame,
    reply_columns: Sequence[str] = (),
    opener_columns: Sequence[str] = (),
) -> DataFrame:
    """Sessionize the output of `match_attempts` into polls, keeping one row per attempt.

    A retry repeats the target, request id and OID within `retry_us` (twice the timeout); a longer gap is treated
    as request id reuse. Also adds `attempt_no`; `concludes`, which flags the attempt at which the poller stopped;
    the poll's `last_ts`; and `opener`, a struct of the first attempt's id, timestamp and `opener_columns`.
    """
    is_terminal = expr("outcome IN ('ok', 'malformed')")
    requests = traffic.messages.filter("direction = 'request'")
    runs = OrderedGroups(
        requests, _POLL_KEYS, ["ts", "packet_id"], sample_on=["packet_id"]
    ).runs(
        match_attempts(traffic, devices, reply_columns).withColumn(
            "retry_us", expr("2 * timeout_us")
        ),
        ["ts", "packet_id", *opener_columns],
        lambda previous, current: micros_between(previous["ts"], current["ts"])
        <= col("retry_us"),
        last_decision=previous_non_null(when(is_terminal, struct("ts", "packet_id"))),
    )
    max_attempt_no = "least(greatest(retries + 1L, 1), run_length)"
    already_resolved = (
        "last_decision >= struct(run_first.ts AS ts, run_first.packet_id AS packet_id)"
    )
    is_pending = expr(
        f"run_row <= {max_attempt_no} AND ({already_resolved}) IS NOT TRUE"
    )
    return runs.withColumns(
        {
            "attempt_no": col("run_row"),
            "concludes": is_pending
            & (is_terminal | expr(f"run_row = {max_attempt_no}")),
            "last_ts": col("run_last.ts"),
            "opener": col("run_first"),
        }
    ).drop(
        "last_decision", "run_row", "run_length", "run_first", "run_last", "run_next"
    )


def aggregate_polls(grouped_attempts: DataFrame) -> DataFrame:
    """Reduce `group_attempts` to one row per poll: 'ok' or 'malformed' with the accepted `reply`, or 'exhausted'."""
    is_resolved = "retries >= 0 AND outcome IN ('ok', 'malformed')"
    return grouped_attempts.filter("concludes").selectExpr(
        "opener.packet_id AS poll_id",
        *_POLL_KEYS,
        "opener.ts",
        "int(IF(retries >= 0, attempt_no, 0)) AS attempts",
        f"IF({is_resolved}, outcome, 'exhausted') AS outcome",
        f"IF({is_resolved}, reply.packet_id, NULL) AS reply_packet_id",
        f"IF({is_resolved}, reply, NULL) AS reply",
    )


def resolve_polls(
    traffic: Traffic, devices: DataFrame, reply_columns: Sequence[str] = ()
) -> DataFrame:
    """Collapse each request and its retries into one row per poll."""
    return aggregate_polls(group_attempts(traffic, devices, reply_columns))


def find_unmatched_replies(
    traffic: Traffic, devices: DataFrame, lookback: int = 60 * SECOND
) -> DataFrame:
    """Return the replies that no attempt accepted, classified by `kind`.

    A reply is 'late' if the last request on its socket timed out, 'surplus' if that request was already
    answered, and 'unsolicited' if there was no request in the preceding `lookback` microseconds.
    """
    sockets = traffic.sockets
    request = expr(
        f"IF({IS_ATTEMPT}, struct(packet_id, ts, reply.packet_id AS reply_id, latency_us), NULL)"
    )
    messages = _with_next_reply(sockets.pin(traffic.messages), sockets, ())
    replies = sockets.scan(messages, request=previous_non_null(request)).filter(
        IS_REPLY
    )
    # Checking the most recent request is enough: if any request accepted the reply, that one did too.
    is_answered = "request.latency_us <= timeout_us"
    is_recent = f"delay_us <= {lookback}"
    return (
        with_settings(replies, devices)
        .filter(f"({is_answered} AND request.reply_id = packet_id) IS NOT TRUE")
        .withColumn("delay_us", micros_between("request.ts", "ts"))
        .selectExpr(
            "packet_id",
            "target",
            "ts",
            f"IF({is_recent}, IF({is_answered}, 'surplus', 'late'), 'unsolicited') AS kind",
            f"IF({is_recent}, request.packet_id, NULL) AS request_packet_id",
            f"IF({is_recent}, delay_us, NULL) AS delay_us",
        )
    )
