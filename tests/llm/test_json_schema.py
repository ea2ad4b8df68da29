"""Tests for argument validation against composed and recursive JSON schemas, using synthetic tools and calls."""

import json

import pytest

from fleetgauge.llm.json_schema import InvalidSchemaError, find_violations
from fleetgauge.llm.tool_calls import MESSAGES_SCHEMA, link_tool_calls

ROUTE_SCHEMA = {
    "$defs": {
        "stop": {"required": ["city"], "properties": {"then": {"$ref": "#/$defs/stop"}}}
    },
    "properties": {"start": {"$ref": "#/$defs/stop"}},
}
CONDITIONAL_UNIT_SCHEMA = {
    "if": {"required": ["unit"]},
    "then": {"required": ["amount"]},
    "else": {"maxProperties": 0},
}
TAGS_SCHEMA = {
    "patternProperties": {"^x-": {"type": "string"}},
    "additionalProperties": False,
}
PAIR_SCHEMA = {"prefixItems": [{"type": "string"}, {"type": "number"}], "items": False}


@pytest.mark.parametrize(
    ("schema", "good", "bad", "faults"),
    [
        (
            ROUTE_SCHEMA,
            {"start": {"city": "a"}},
            {"start": {"city": "a", "then": {}}},
            ["$.start.then.city: required"],
        ),
        (
            {"$defs": {"a/b ~": [{"const": 1}]}, "$ref": "#/$defs/a~1b%20~0/0"},
            1,
            True,
            ["$: const"],
        ),
        (
            {"allOf": [{"minimum": 1}, {"minimum": 2}, {"maximum": 3}]},
            2,
            0,
            ["$: minimum"],
        ),
        ({"oneOf": [{"type": "integer"}, {"minimum": 2}]}, 1, 3, ["$: oneOf"]),
        ({"oneOf": [{"type": "integer"}, {"minimum": 2}]}, 2.5, 1.5, ["$: oneOf"]),
        ({"not": {"type": "null"}}, 0, None, ["$: not"]),
        (
            CONDITIONAL_UNIT_SCHEMA,
            {"unit": "m", "amount": 1},
            {"unit": "m"},
            ["$.amount: required"],
        ),
        (CONDITIONAL_UNIT_SCHEMA, {}, {"amount": 1}, ["$: maxProperties"]),
        ({"multipleOf": 0.01}, 19.99, 19.995, ["$: multipleOf"]),
        (
            {"uniqueItems": True},
            [1, True],
            [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
            ["$: uniqueItems"],
        ),
        ({"contains": {"const": 1}}, [0, 1], [], ["$: contains"]),
        (
            {"contains": {"const": 1}, "minContains": 0, "maxContains": 1},
            [],
            [1, 1],
            ["$: contains"],
        ),
        (PAIR_SCHEMA, ["a", 1], [1, 1, 1], ["$[0]: type", "$[2]: not allowed"]),
        (
            TAGS_SCHEMA,
            {"x-a": "b"},
            {"x-a": 1, "y": "b"},
            ["$.x-a: type", "$.y: not allowed"],
        ),
        (
            {"propertyNames": {"maxLength": 2}},
            {"ab": 1},
            {"ab": 1, "abc": 1},
            ["$.abc: propertyNames"],
        ),
        ({"dependentRequired": {"a": ["b"]}}, {"b": 1}, {"a": 1}, ["$.b: required"]),
        (
            {"dependentSchemas": {"a": {"minProperties": 2}}},
            {"b": 1},
            {"a": 1},
            ["$: minProperties"],
        ),
    ],
)
def test_keywords_accept_valid_and_reject_invalid_values(schema, good, bad, faults):
    assert find_violations(good, schema) == []
    assert find_violations(bad, schema) == faults


@pytest.mark.parametrize(
    "schema",
    [
        {"$ref": "#"},
        {"$ref": "#/$defs/absent"},
        {"$ref": "other.json"},
        {"multipleOf": 0},
        [],
        "text",
    ],
)
def test_invalid_schema_raises(schema):
    with pytest.raises(InvalidSchemaError):
        find_violations(1, schema)


def test_recursive_one_of_avoids_exponential_blowup():
    branches = [
        {"properties": {"inner": {"$ref": "#"}, "op": {"const": op}}}
        for op in ("abs", "negate")
    ]
    nested = {"op": "abs"}
    for _ in range(60):
        nested = {"inner": nested, "op": "negate"}
    assert find_violations(nested, {"oneOf": branches}) == []


def test_linked_calls_report_nested_argument_violations(spark):
    calls = [
        ("1", "route", '{"start": {"city": "a"}}', []),
        ("2", "route", '{"start": {}}', []),
        ("3", "remote", "{}", []),
    ]
    results = [(1, 2, "tool", "done", None, call[0]) for call in calls]
    messages_df = spark.createDataFrame(
        [(1, 1, "assistant", "", calls, None), *results], MESSAGES_SCHEMA
    )
    schemas = [
        ("route", json.dumps(ROUTE_SCHEMA)),
        ("remote", '{"$ref": "other.json"}'),
    ]
    events_df = link_tool_calls(
        messages_df, spark.createDataFrame(schemas, "name string, parameters string")
    )
    assert dict(
        events_df.filter("kind = 'call'").select("call_id", "faults").collect()
    ) == {
        "1": [],
        "2": ["invalid_argument $.start.city: required"],
        "3": ["unusable_schema"],
    }
