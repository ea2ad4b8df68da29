"""Strict parsing and canonical serialization of the JSON in a tool call."""

import json
import math

_ENCODER = json.JSONEncoder(sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _parse_number(text: str) -> int | float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"{text} is not a finite number")
    return int(value) if value.is_integer() and abs(value) < 1e21 else value


def _parse_object(members: list[tuple[str, object]]) -> dict:
    if len(obj := dict(members)) < len(members):
        raise ValueError("a key is repeated")
    return obj


def canonical(value: object) -> str:
    """Serialize a parsed value as canonical JSON: keys sorted by code point, no whitespace and minimal escaping."""
    return _ENCODER.encode(value)


def parse(text: str) -> object:
    """Parse `text` as JSON, with whole numbers as integers. Raises ValueError if it has no `canonical` form."""
    try:
        value = json.loads(
            text,
            parse_float=_parse_number,
            parse_constant=_parse_number,
            object_pairs_hook=_parse_object,
        )
        canonical([[value]]).encode()
    except RecursionError as error:
        raise ValueError("the value is nested too deeply") from error
    return value
