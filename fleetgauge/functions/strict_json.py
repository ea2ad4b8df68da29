"""Strict, type-preserving JSON parsing in the JVM.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is wrapped in an
array whose second element contains a checksum of the text. The input is exactly one JSON value only if
the checksum is still the second element after parsing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    from_json,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from fleetgauge.functions.evaluation import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrap_with_checksum(text: str) -> Column:
    return expr(
        f"""concat('[', {text}, ',{{"seal":{{"digest":', xxhash64({text}), '}}}}]')"""
    )


def _verify_and_unwrap(
    rows: DataFrame, parsed: Column, text: str, name: str
) -> DataFrame:
    is_valid = (
        f"try_cast(get({name}, 1)['seal']['digest'] AS bigint) = xxhash64({text})"
    )
    return rows.withColumn(name, evaluate_once(parsed)).withColumn(
        name, expr(f"IF({is_valid}, get({name}, 0), NULL)")
    )


def with_object(rows: DataFrame, text: str, name: str, fields: str) -> DataFrame:
    """Parse the column `text` into the struct column `name`, which is null unless the input is exactly one JSON object.

    Fields at any depth that don't match the schema in `fields` are null. Duplicate keys are accepted
    only if `ALLOW_DUPLICATE_KEYS_SETTING` is enabled in the session; creating a `Fleet` enables it.
    """
    schema = f"array<struct<{fields}, seal: struct<digest: bigint>>>"
    return _verify_and_unwrap(
        rows,
        try_variant_get(try_parse_json(_wrap_with_checksum(text)), "$", schema),
        text,
        name,
    )


def with_nested_maps(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Like `with_object`, but parse an object of objects into maps of variants, preserving order and duplicate keys."""
    schema = "array<map<string, map<string, variant>>>"
    return _verify_and_unwrap(
        rows,
        from_json(_wrap_with_checksum(text), schema, _STRICT_JSON_OPTIONS),
        text,
        name,
    )


def is_json_string(value: Column) -> Column:
    """Return whether a variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def get_json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for other types, which a plain cast would stringify."""
    return when(is_json_string(value), value.cast("string"))
