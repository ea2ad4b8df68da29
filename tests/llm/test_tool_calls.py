"""Tests for linking, ordering, validating and serializing tool calls and results. All chat turns are synthetic."""

import json
import random

import pytest

from fleetgauge.llm.json_schema import find_violations
from fleetgauge.llm.json_values import canonical, parse
from fleetgauge.llm.tool_calls import (
    MESSAGES_SCHEMA,
    link_tool_calls,
    build_transcripts,
)

WEATHER_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "properties": {
        "city": {"type": "string", "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1},
        "units": {"type": "array", "maxItems": 2, "items": {"enum": ["C", 1]}},
        "hour": {"anyOf": [{"type": "null"}, {"const": 12}]},
    },
    "additionalProperties": False,
}


def make_tool_call(call_id, *depends_on, name="free", arguments="{}"):
    return call_id, name, arguments, list(depends_on) or None


def make_assistant_turn(turn, *calls, conv_id=1, text=None):
    return conv_id, turn, "assistant", text, list(calls), None


def make_tool_turn(turn, call_id, text="ok", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


@pytest.fixture
def link(spark, frame):
    schemas = [
        ("weather", json.dumps(WEATHER_SCHEMA)),
        ("free", None),
        ("broken", '{"type": 7}'),
        (None, "{}"),
    ]

    def link_rows(rows):
        messages_df = (
            spark.createDataFrame(rows, MESSAGES_SCHEMA)
            .coalesce(1)
            .selectExpr("*", "0 AS message", "0 AS position")
        )
        tools_df = frame("name string, parameters string", schemas)
        return link_tool_calls(messages_df, tools_df).orderBy("conv_id", "position")

    return link_rows


def test_orders_results_after_calls_and_calls_after_dependencies(link, either_way):
    events_df = link(
        [
            make_tool_turn(2, "c"),
            make_tool_turn(9, "a"),
            make_tool_turn(0, "b"),
            make_assistant_turn(
                1,
                make_tool_call("c", "a", "b"),
                make_tool_call("b", "a"),
                make_tool_call("a"),
                text="Let me look.",
            ),
            (1, 0, "user", "Hello", None, None),
            make_assistant_turn(
                3,
                make_tool_call(
                    "d",
                    "c",
                    name="weather",
                    arguments='{ "days": 2.0, "city": "Z\\u00fcrich" }',
                ),
            ),
            make_tool_turn(4, "d", 'é"\n'),
            make_tool_turn(4, "d", conv_id=2),
        ]
    )
    rows = events_df.collect()
    assert [(row.position, row.kind, row.call_id) for row in rows[:-1]] == [
        (position, kind, call_id)
        for position, (call_id, kind) in enumerate(
            [(None, "message")] * 2
            + [(call_id, kind) for call_id in "abcd" for kind in ("call", "result")],
            1,
        )
    ]
    assert [row.faults for row in rows] == [[]] * 10 + [["orphan_result"]]
    assert [row.json for row in rows[8:10]] == [
        '{"arguments":{"city":"Zürich","days":2},"id":"d","name":"weather","role":"assistant","type":"call"}',
        '{"content":"é\\"\\n","id":"d","name":"weather","role":"tool","type":"result"}',
    ]
    parts = sorted(build_transcripts(events_df, max_events=4).collect())
    assert [(row.conv_id, row.part, row.n_faults) for row in parts] == [
        (1, 0, 0),
        (1, 1, 0),
        (1, 2, 0),
        (2, 0, 1),
    ]
    assert [canonical(event) for row in parts for event in parse(row.json)] == [
        row.json for row in rows
    ]


def test_reports_every_fault_without_dropping_events(link):
    answered_calls = [
        make_tool_call("loop", "back"),
        make_tool_call("back", "loop"),
        make_tool_call("lost", "nowhere"),
        make_tool_call("early", "twice"),
        make_tool_call("cut", arguments='{"a":'),
        make_tool_call("alien", name="teleport"),
        make_tool_call("odd", name="broken"),
        make_tool_call("bad", name="weather", arguments=None),
    ]
    rows = [
        make_assistant_turn(1, *answered_calls),
        *(make_tool_turn(2, call_id) for call_id, *_ in answered_calls),
    ]
    rows += [
        make_assistant_turn(3, make_tool_call("twice"), make_tool_call(None)),
        make_assistant_turn(4, make_tool_call("twice")),
        make_tool_turn(5, "twice"),
        make_tool_turn(6, "twice"),
    ]
    events = link([*rows, make_tool_turn(7, None)]).collect()
    assert len(events) == 22
    assert all(row.json == canonical(parse(row.json)) for row in events)
    assert [
        parse(row.json).get("raw_arguments") for row in events if row.call_id == "cut"
    ] == ['{"a":', None]
    assert [(row.call_id, *row.faults) for row in events if row.faults] == [
        ("lost", "unknown_dependency"),
        ("early", "later_dependency"),
        ("cut", "malformed_arguments"),
        ("alien", "unknown_tool"),
        ("odd", "unusable_schema"),
        ("bad", "invalid_argument $.city: required"),
        ("loop", "dependency_cycle"),
        ("back", "dependency_cycle"),
        (None, "missing_id", "missing_result"),
        ("twice", "repeated_id"),
        ("twice", "repeated_result"),
        (None, "orphan_result"),
    ]


def test_call_id_can_be_reused_after_its_result(link):
    rows = [
        make_assistant_turn(1, make_tool_call("a")),
        make_tool_turn(2, "a", "first"),
        make_assistant_turn(
            3, make_tool_call("b", "a"), make_tool_call("a", name="weather")
        ),
    ]
    events = link(
        [
            *rows,
            make_tool_turn(4, "b"),
            make_tool_turn(5, "a", "second"),
            make_assistant_turn(6, make_tool_call("a")),
        ]
    ).collect()
    assert [(row.turn, row.call_id, row.tool, *row.faults) for row in events] == [
        (1, "a", "free"),
        (2, "a", "free"),
        (3, "a", "weather", "invalid_argument $.city: required"),
        (5, "a", "weather"),
        (3, "b", "free"),
        (4, "b", "free"),
        (6, "a", "free", "missing_result"),
    ]


def replay_turns(turns: list[tuple[str, str, str | None]]) -> list[tuple]:
    """Replay (kind, call ID, dependency) turns and return the expected (turn, kind, faults) of each event."""
    initial_usages = {call_id: {"call": [], "result": []} for call_id in "abcd"}
    current_usages = dict(initial_usages)
    resolved_turns = []
    for turn, (kind, call_id, dependency_id) in enumerate(turns):
        usage = current_usages[call_id]
        if (
            kind == "call"
            and usage["call"]
            and max(usage["result"], default=-1) > usage["call"][-1]
        ):
            usage = current_usages[call_id] = {"call": [], "result": []}
        usage[kind].append(turn)
        resolved_turns.append((kind, usage, current_usages.get(dependency_id)))
    events = []
    for turn, (kind, usage, dependency) in enumerate(resolved_turns):
        if kind == "result":
            if not usage["call"] or turn != usage["result"][0]:
                events.append(
                    (
                        turn,
                        kind,
                        {"repeated_result" if usage["call"] else "orphan_result"},
                    )
                )
            continue
        faults = {
            "repeated_id": turn != usage["call"][0],
            "missing_result": not usage["result"],
            "unknown_dependency": dependency and not dependency["call"],
            "later_dependency": dependency
            and min(dependency["call"], default=0) > turn,
            "dependency_cycle": dependency is usage,
        }
        events.append(
            (turn, kind, {name for name, detected in faults.items() if detected})
        )
        if turn == usage["call"][0] and usage["result"]:
            events.append((usage["result"][0], "result", set()))
    return events


def test_matches_reference_replay_on_random_conversations(link, either_way):
    choice = random.Random(5).choice
    conversations = [
        [
            (choice(["call", "result"]), choice("abc"), choice([*"abcd", None]))
            for _ in range(n)
        ]
        for n in range(25)
    ]
    rows = [
        (
            make_assistant_turn(
                turn, make_tool_call(call_id, dependency_id), conv_id=conv_id
            )
            if kind == "call"
            else make_tool_turn(turn, call_id, conv_id=conv_id)
        )
        for conv_id, turns in enumerate(conversations)
        for turn, (kind, call_id, dependency_id) in enumerate(turns)
    ]
    expected = [
        (conv_id, *event)
        for conv_id, turns in enumerate(conversations)
        for event in replay_turns(turns)
    ]
    assert [
        (row.conv_id, row.turn, row.kind, set(row.faults))
        for row in link(rows).collect()
    ] == expected


def test_handles_nulls_ties_duplicates_and_long_texts(link):
    long_message = (1, 0, "user", "x" * 300_000, [], None)
    null_id_rows = [
        (None,) * 6,
        make_assistant_turn(1, make_tool_call("a"), None, conv_id=None),
        make_tool_turn(None, "a", None, conv_id=None),
    ]
    rows = [
        long_message,
        long_message,
        (1, 0, "user", "", None, None),
        *null_id_rows,
        *null_id_rows,
    ]
    events = link(rows).collect()
    assert [(row.conv_id, row.position, row.kind, row.faults) for row in events] == [
        (None, 1, "call", []),
        (None, 2, "result", []),
        (None, 3, "message", []),
        (1, 1, "message", []),
        (1, 2, "message", []),
    ]
    assert events[2].json == '{"content":null,"role":null,"type":"message"}'
    assert {parse(row.json)["content"] for row in events[3:]} == {"", long_message[3]}


def test_character_escaping_matches_canonical_encoder(link):
    special_chars = (
        "".join(map(chr, range(0xA1)))
        + "\u2028\ufffe😀 \\u001B \\\x1b \\\\u001F \x1e\x1e\x1f"
    )
    special_chars += "\\" * 50_001 + "\x0b"
    well_formed_call = make_tool_call(
        special_chars,
        name=special_chars,
        arguments=json.dumps({special_chars: special_chars}),
    )
    malformed_call = make_tool_call("cut", arguments=special_chars)
    events = link(
        [
            (1, 0, special_chars, special_chars, None, None),
            make_assistant_turn(1, well_formed_call, malformed_call),
            make_tool_turn(2, special_chars, special_chars),
        ]
    ).collect()
    assert [row.json for row in events] == [
        canonical({"type": "message", "role": special_chars, "content": special_chars}),
        canonical(
            {
                "type": "call",
                "role": "assistant",
                "id": special_chars,
                "name": special_chars,
                "arguments": {special_chars: special_chars},
            }
        ),
        canonical(
            {
                "type": "result",
                "role": "tool",
                "id": special_chars,
                "name": special_chars,
                "content": special_chars,
            }
        ),
        canonical(
            {
                "type": "call",
                "role": "assistant",
                "id": "cut",
                "name": "free",
                "raw_arguments": special_chars,
            }
        ),
    ]


def test_empty_input_returns_no_events(link):
    assert link([]).collect() == []


@pytest.mark.parametrize(
    "text",
    [
        "{",
        "NaN",
        "1e999",
        '{"a":1,"a":2}',
        '"\\ud800"',
        pytest.param("[" * 10**5, id="deep"),
    ],
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    ("arguments", "broken"),
    [
        ({"city": "Oslo", "days": 1, "units": ["C", 1], "hour": None}, []),
        ([], ["$: type"]),
        (
            {"city": "oslo", "days": True, "x": 1},
            ["$.city: pattern", "$.days: type", "$.x: not allowed"],
        ),
        ({"city": "Oslo", "days": 0, "hour": 13}, ["$.days: minimum", "$.hour: anyOf"]),
        (
            {"city": "Oslo", "units": ["C", True, 1]},
            ["$.units: maxItems", "$.units[1]: enum"],
        ),
    ],
)
def test_reports_schema_violations(arguments, broken):
    assert list(find_violations(arguments, WEATHER_SCHEMA)) == broken
