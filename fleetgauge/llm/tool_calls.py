"""Converts chat logs with tool calls into ordered, validated events in canonical JSON.

Calls, results and dependencies are hash-joined on conversation ID and call ID. Events are ordered topologically:
a result follows its call, and a call follows the results it depends on. Turn order is preserved, since a model
cannot have used a result requested in a later turn; within a turn, calls are sorted by their dependencies.

Ordering is computed on IDs only, so message text is shuffled once. No conversation is collected into a single task,
regardless of its length. Only call arguments are serialized in Python; all other JSON is written in the JVM.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    ifnull,
    isnull,
    lit,
    make_valid_utf8,
    md5,
    posexplode,
    regexp_replace,
    size,
    some,
    sort_array,
    struct,
    substr,
    to_json,
    try_element_at,
    unhex,
    when,
)

from fleetgauge.functions.evaluation import evaluate_once
from fleetgauge.llm.json_schema import find_violations
from fleetgauge.llm.json_values import canonical, parse
from fleetgauge.scaling.lookup import Directory, lookup
from fleetgauge.scaling.ordered import OrderedGroups, previous_non_null, row_number
from fleetgauge.scaling.scratch import Workspace, materialize

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGES_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"

_MAX_TURN = 2**63 - 1
# The types of reference a message can make to a call ID, in the order they are applied.
_ANSWERS, _ISSUES, _NEEDS = range(3)
_RANKS_TYPE = pa.list_(pa.struct({"rank": pa.int32(), "in_cycle": pa.bool_()}))
_VALIDATION_RESULT_TYPE = pa.struct(
    {"json": pa.string(), "faults": pa.list_(pa.string())}
)
# Matches a JSON control character escape without its last hex digit, after any number of escaped backslashes.
_CONTROL_ESCAPE_PATTERN = r"(?<!\\)((?:\\\\)*+\\u00[01])"


def _rank_topologically(calls: list) -> list[tuple[int, bool]]:
    """Rank one message's calls with Kahn's algorithm, returning each call's rank and whether a cycle blocked it."""
    first_index_by_id = {
        call["id"]: index
        for index, call in reversed(list(enumerate(calls)))
        if call["id"] is not None
    }
    pending_deps = [
        {
            first_index_by_id[dep_id]
            for dep_id in call["needs"]
            if dep_id in first_index_by_id
        }
        for call in calls
    ]
    dependents = defaultdict(list)
    for index, deps in enumerate(pending_deps):
        for dep_index in deps:
            dependents[dep_index].append(index)
    ready = [index for index, deps in enumerate(pending_deps) if not deps]
    ranks = {}
    while ready:
        index = heapq.heappop(ready)
        ranks[index] = len(ranks)
        for dependent in dependents[index]:
            pending_deps[dependent].remove(index)
            if not pending_deps[dependent]:
                heapq.heappush(ready, dependent)
    return [
        (ranks.get(index, len(calls) + index), index not in ranks)
        for index in range(len(calls))
    ]


def _rank_topologically_batch(outlines: pa.Array) -> pa.Array:
    return pa.array(
        [_rank_topologically(calls) for calls in outlines.to_pylist()], _RANKS_TYPE
    )


def _validate_arguments(
    arguments: str, schema: str | None, parse_schema: Callable
) -> tuple[str | None, list[str]]:
    """Return a call's arguments as canonical JSON (None if malformed) and a list of validation faults."""
    faults = ["unknown_tool"] if schema is None else []
    try:
        value = parse(arguments or "{}")
    except ValueError:
        return None, [*faults, "malformed_arguments"]
    try:
        faults += [
            f"invalid_argument {violation}"
            for violation in find_violations(value, parse_schema(schema or "true"))
        ]
    except ValueError:
        faults.append("unusable_schema")
    return canonical(value), faults


def _validate_arguments_batch(arguments: pa.Array, schemas: pa.Array) -> pa.Array:
    """Apply `_validate_arguments` to each row, returning null for null arguments. Results are cached per batch."""
    validate = cache(partial(_validate_arguments, parse_schema=cache(parse)))
    is_call = arguments.is_valid().to_numpy(zero_copy_only=False)
    results = map(
        validate, arguments.drop_null().to_pylist(), schemas.filter(is_call).to_pylist()
    )
    return pa.array(list(results), _VALIDATION_RESULT_TYPE).take(
        pa.array(np.cumsum(is_call) - 1, mask=~is_call)
    )


def _to_json_object(**fields: Column) -> Column:
    sorted_struct = struct(*(fields[name].alias(name) for name in sorted(fields)))
    return to_json(sorted_struct, {"ignoreNullFields": "false"})


def _event_to_json(body: Column, arguments: Column) -> Column:
    """Serialize an event and its `body` to JSON. Calls use their canonical `arguments` instead, if not null."""
    kind = col("kind")
    base_fields = {"type": kind, "role": col("role")}
    tool_fields = base_fields | {
        "id": make_valid_utf8("id"),
        "name": make_valid_utf8("tool"),
    }
    return (
        when(kind == "message", _to_json_object(**base_fields, content=body))
        .when(kind == "result", _to_json_object(**tool_fields, content=body))
        .when(arguments.isNull(), _to_json_object(**tool_fields, raw_arguments=body))
        .otherwise(
            concat(
                lit('{"arguments":'),
                arguments,
                lit(","),
                substr(_to_json_object(**tool_fields), lit(2)),
            )
        )
    )


def _lowercase_control_escapes(json: Column) -> Column:
    """Lowercase the hex digits of control character escapes. Spark writes uppercase; canonical JSON uses lowercase."""
    lowercased = json
    for digit in "abcdef":
        lowercased = regexp_replace(
            lowercased, _CONTROL_ESCAPE_PATTERN + digit.upper(), f"$1{digit}"
        )
    return when(json.contains("\\u00"), lowercased).otherwise(json)


def _build_fault_array(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _event_sort_key(step: Column | int) -> Column:
    """Build an event's sort key: turn, then message hash, then `step` within the message."""
    turn = ifnull("turn", lit(_MAX_TURN))
    return struct(
        turn.alias("at_turn"),
        col("message").alias("at_message"),
        lit(step).cast("int").alias("step"),
    )


def _call_join_key(call_id: Column | str) -> Column:
    """Build a call's join key. A struct is used so that messages with a null `conv_id` join as one conversation."""
    return struct("conv_id", lit(call_id).alias("id"))


def _hash_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return lookup(df, lookup_df.hint("shuffle_hash"), "link", "left")


def _normalize_messages(messages: DataFrame) -> DataFrame:
    string_cols = (
        make_valid_utf8(col(name).cast("string")).alias(name)
        for name in ("role", "text", "tool_call_id")
    )
    calls = ifnull(array_compact(col("tool_calls").cast(TOOL_CALLS_SCHEMA)), array())
    normalized = messages.select(
        "conv_id",
        col("turn").cast("bigint"),
        *string_cols,
        evaluate_once(calls).alias("calls"),
    )
    return normalized.withColumns(
        {
            "message": unhex(md5(to_json(struct("*")))),
            "is_result": expr("tool_call_id IS NOT NULL OR role <=> 'tool'"),
        }
    )


def _explode_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call, with its 1-based index within the message as `slot`."""
    call_deps = expr(
        "transform(calls, c -> struct(c.id AS id, array_compact(ifnull(c.depends_on, array())) AS needs))"
    )
    rank_udf = arrow_udf(
        _rank_topologically_batch, "array<struct<rank: int, in_cycle: boolean>>"
    ).asNondeterministic()
    return (
        messages.filter("size(calls) > 0")
        .select(
            "conv_id",
            "turn",
            "message",
            "calls.name",
            call_deps.alias("outline"),
            rank_udf(call_deps).alias("order"),
        )
        .select(
            "conv_id",
            "turn",
            "message",
            posexplode(arrays_zip("name", "outline", "order")),
        )
        .select(
            "message",
            (col("pos") + 1).alias("slot"),
            _call_join_key(col("col.outline.id")).alias("link"),
            _event_sort_key(2 * col("col.order.rank") + 1).alias("place"),
            col("col.name").alias("tool"),
            "col.outline.needs",
            "col.order.in_cycle",
        )
        .distinct()
    )


def _find_reused_call_ids(
    refs_by_type: dict[int, DataFrame], workspace: Workspace
) -> DataFrame:
    """Map each reference (`mention`) to a call ID reissued after a result to the message that reissued it (`use`)."""
    call_counts = (
        refs_by_type[_ISSUES].filter("link.id IS NOT NULL").groupBy("link").count()
    )
    tagged_refs = (
        df.selectExpr("link", "place.at_turn", "message", f"{ref_type} AS way")
        for ref_type, df in refs_by_type.items()
    )
    duplicate_id_refs = lookup(
        reduce(DataFrame.union, tagged_refs),
        workspace.store(call_counts.filter("count > 1")),
        "link",
        "left_semi",
    )
    history = workspace.store(
        duplicate_id_refs.select("link.*", "at_turn", "message", "way").distinct()
    )
    ordered_groups = OrderedGroups(
        history, ["conv_id", "id"], ["at_turn", "message", "way"]
    )
    ref_type = col("way")
    states = ordered_groups.scan(
        history,
        last=previous_non_null(when(ref_type != _NEEDS, ref_type)),
        known=previous_non_null(when(ref_type == _ISSUES, True)),
    )
    reuse_start = when(
        (ref_type == _ISSUES) & (col("last") == _ANSWERS) & col("known"), col("message")
    )
    resolved_refs = ordered_groups.scan(
        states, begun=previous_non_null(reuse_start)
    ).withColumn("use", coalesce(reuse_start, "begun"))
    return workspace.store(
        resolved_refs.filter("use IS NOT NULL").select(
            struct("message", "id", "way").alias("mention"), "use"
        )
    )


def _disambiguate_call_ids(
    df: DataFrame, ref_type: int, reused_ids: DataFrame
) -> DataFrame:
    """Add a `use` field to the `link` join key to distinguish reuses of a call ID. It is null for the first use."""
    keyed = df.withColumn(
        "mention", struct("message", "link.id", lit(ref_type).alias("way"))
    )
    joined = lookup(keyed, reused_ids, "mention", "left")
    return joined.withColumn("link", col("link").withField("use", col("use"))).drop(
        "mention", "use"
    )


def _build_events(
    calls: DataFrame, non_calls: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return one event per call, result and plain message, with its sort key and any linking `faults`."""
    deps = calls.select(
        "message", "slot", "place", "link.conv_id", explode("needs").alias("need")
    )
    deps = deps.withColumn("link", _call_join_key(col("need")))
    refs_by_type = {
        _ANSWERS: non_calls.filter("is_result"),
        _ISSUES: calls,
        _NEEDS: deps,
    }
    reused_ids = _find_reused_call_ids(refs_by_type, workspace)
    has_id = col("link.id").isNotNull()
    results, calls, deps = (
        _disambiguate_call_ids(df, ref_type, reused_ids)
        for ref_type, df in refs_by_type.items()
    )
    first_calls = (
        calls.filter(has_id)
        .groupBy("link")
        .agg(F.min(struct("place", "tool")).alias("call"))
    )
    first_results = (
        results.filter(has_id).groupBy("link").agg(F.min("place").alias("answer"))
    )
    links = first_calls.join(first_results.hint("shuffle_hash"), "link", "left")

    dep_faults = _build_fault_array(
        unknown_dependency=some(isnull("call")),
        later_dependency=some(
            expr("call.place > place AND call.place.at_message != message")
        ),
    )
    deps_by_call = _hash_join(deps, links).groupBy("message", "slot")
    call_faults = _build_fault_array(
        missing_id=~has_id,
        repeated_id=col("call.place") != col("place"),
        missing_result=isnull("answer"),
        dependency_cycle=col("in_cycle"),
    )
    call_events = (
        _hash_join(calls, links)
        .join(deps_by_call.agg(dep_faults.alias("unmet")), ["message", "slot"], "left")
        .withColumns(
            {
                "kind": lit("call"),
                "faults": concat(call_faults, ifnull("unmet", array())),
            }
        )
    )

    is_linked = col("answer") == col("place")
    after_call_key = col("call.place").withField("step", col("call.place.step") + 1)
    result_events = _hash_join(results, links).withColumns(
        {
            "kind": lit("result"),
            "tool": col("call.tool"),
            "place": when(is_linked, after_call_key).otherwise(col("place")),
            "faults": _build_fault_array(
                orphan_result=isnull("call"), repeated_result=~is_linked
            ),
        }
    )
    message_events = non_calls.filter("NOT is_result").selectExpr(
        "*", "'message' AS kind", "NULL AS tool", "array() AS faults"
    )
    columns = (
        "link.conv_id",
        "place.*",
        "message",
        "slot",
        "kind",
        "link.id",
        "tool",
        "faults",
    )
    return (
        call_events.select(*columns)
        .union(result_events.select(*columns))
        .union(message_events.select(*columns))
    )


def _layout(messages: DataFrame) -> DataFrame:
    """Return the events of each `message` with their positions in the conversation."""
    with Workspace() as workspace:
        non_calls = messages.filter(
            "is_result OR size(calls) = 0 OR text != ''"
        ).select(
            "message",
            lit(0).alias("slot"),
            _call_join_key(col("tool_call_id")).alias("link"),
            _event_sort_key(0).alias("place"),
            "is_result",
        )
        events = workspace.store(
            _build_events(
                workspace.store(_explode_calls(messages)),
                workspace.store(non_calls.distinct()),
                workspace,
            )
        )
        numbered = OrderedGroups(
            events, ["conv_id"], ["at_turn", "at_message", "step"]
        ).scan(events, position=row_number())
        return materialize(
            numbered.select(
                "message", "slot", "position", "kind", "id", "tool", "faults"
            )
        )


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per event: `conv_id`, 1-based `position`, `turn`, `kind`, `call_id`, `tool`, `faults` and `json`.

    `messages` must have the columns in `MESSAGES_SCHEMA`; extra columns are ignored. A row with a `tool_call_id` or
    the role `tool` is a `result`. Each entry in `tool_calls` is a `call`, and the row's text is a `message` unless it
    is empty and the row has calls. `tools` holds each tool's `name` and the JSON Schema of its `parameters`. A null
    schema accepts anything; if a tool has several schemas, the lexicographically first is used.

    Invalid events are flagged, never dropped. Call faults are `missing_id`, `repeated_id`, `missing_result`,
    `dependency_cycle`, `unknown_dependency`, `later_dependency`, `unknown_tool`, `unusable_schema`,
    `malformed_arguments`, and `invalid_argument` with a path and a keyword. The first call with a given ID is matched
    to the first result with that ID. Other results stay at their own turn, flagged `orphan_result` or
    `repeated_result`. Once an ID has a result, a later call may reuse it, and subsequent results and dependencies
    refer to that call. A cycle spanning several messages always contains a forward reference, which is flagged
    `later_dependency`.

    Input rows are deduplicated. Messages in the same turn are ordered by content hash, and null turns sort last.
    Rows with a null `conv_id` are treated as one conversation. A null role or text is serialized as JSON null, and
    null or empty arguments as an empty object. Empty input returns no rows.
    """
    normalized = _normalize_messages(messages)
    first_schema = ifnull(F.min("parameters"), lit("true"))
    schemas = tools.groupBy(col("name").alias("tool")).agg(first_schema.alias("schema"))
    events = normalized.dropDuplicates(["message"]).join(_layout(normalized), "message")
    body = when(
        col("slot") > 0, try_element_at("calls", "slot")["arguments"]
    ).otherwise(col("text"))
    arguments = ifnull("body", lit(""))
    schema = make_valid_utf8("schema")
    validate_udf = arrow_udf(
        _validate_arguments_batch, "struct<json: string, faults: array<string>>"
    ).asNondeterministic()
    return (
        Directory.store(schemas, "tool")
        .attach(events.withColumn("body", make_valid_utf8(body)), "left")
        .withColumn(
            "checked",
            validate_udf(
                *(when(col("kind") == "call", column) for column in (arguments, schema))
            ),
        )
        .withColumn("json", _event_to_json(col("body"), col("checked.json")))
        .select(
            "conv_id",
            "position",
            "turn",
            "kind",
            col("id").alias("call_id"),
            "tool",
            expr("concat(faults, ifnull(checked.faults, array())) AS faults"),
            _lowercase_control_escapes(col("json")).alias("json"),
        )
    )


def build_transcripts(events: DataFrame, max_events: int = 1000) -> DataFrame:
    """Aggregate `link_tool_calls` output into one canonical JSON array per `conv_id` and `part`, with `n_faults`.

    A conversation with more than `max_events` events is split into multiple parts, numbered from 0.
    """
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    return events.groupBy(
        "conv_id", expr(f"(position - 1) DIV {int(max_events)}").alias("part")
    ).agg(
        F.sum(size("faults")).alias("n_faults"),
        concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("json"),
    )
