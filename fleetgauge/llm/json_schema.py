"""Validates the parsed arguments of a tool call against the tool's JSON Schema."""

import operator
import re
from collections.abc import Iterator
from fractions import Fraction
from urllib.parse import unquote

from fleetgauge.llm.json_values import canonical

Schema = dict | bool

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}


class InvalidSchemaError(ValueError):
    """Raised when a schema is malformed, has an unresolvable reference, or recurses infinitely."""


def _has_type(value: object, names: str | list[str]) -> bool:
    return any(
        type(value) in _TYPES[name]
        for name in ([names] if isinstance(names, str) else names)
    )


def _meets_min_length(value: str | list | dict, bound: int) -> bool:
    return len(value) >= bound


def _meets_max_length(value: str | list | dict, bound: int) -> bool:
    return len(value) <= bound


# Keywords without subschemas, mapped to the type they apply to (None for all types) and their predicate.
_ASSERTIONS = {
    "type": (None, _has_type),
    "enum": (None, lambda value, choices: canonical(value) in map(canonical, choices)),
    "const": (None, lambda value, expected: canonical(value) == canonical(expected)),
    "pattern": ("string", lambda text, pattern: re.search(pattern, text)),
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "multipleOf": (
        "number",
        lambda number, divisor: Fraction(str(number)) % Fraction(str(divisor)) == 0,
    ),
    "minLength": ("string", _meets_min_length),
    "maxLength": ("string", _meets_max_length),
    "minItems": ("array", _meets_min_length),
    "maxItems": ("array", _meets_max_length),
    "uniqueItems": (
        "array",
        lambda items, required: not required
        or len(set(map(canonical, items))) == len(items),
    ),
    "minProperties": ("object", _meets_min_length),
    "maxProperties": ("object", _meets_max_length),
}


def find_violations(value: object, schema: Schema) -> list[str]:
    """Return the path and keyword of each distinct JSON Schema violation in `value`.

    Supports the draft 2020-12 keywords except `format`, `$dynamicRef`, `unevaluatedItems` and
    `unevaluatedProperties`, which are ignored like unknown keywords. A `$ref` must be a JSON pointer into the same
    schema; remote references are never fetched. Raises `InvalidSchemaError` if a rule cannot be evaluated.
    """
    try:
        return list(dict.fromkeys(_SchemaValidator(schema).check(value, schema, "$")))
    except (
        ValueError,
        TypeError,
        LookupError,
        AttributeError,
        ArithmeticError,
        RecursionError,
        re.error,
    ) as error:
        raise InvalidSchemaError(str(error)) from error


class _SchemaValidator:
    """Validates a single value against `root_schema`."""

    def __init__(self, root_schema: Schema):
        self._root, self._verdicts = root_schema, {}

    def check(self, value: object, schema: Schema, path: str) -> Iterator[str]:
        if isinstance(schema, bool):
            yield from () if schema else (f"{path}: not allowed",)
            return
        if not isinstance(schema, dict):
            raise TypeError("a schema is an object or a boolean")
        for keyword, (json_type, predicate) in _ASSERTIONS.items():
            if (
                keyword in schema
                and (json_type is None or type(value) in _TYPES[json_type])
                and not predicate(value, schema[keyword])
            ):
                yield f"{path}: {keyword}"
        yield from self._combinations(value, schema, path)
        if isinstance(value, dict):
            yield from self._members(value, schema, path)
        elif isinstance(value, list):
            yield from self._items(value, schema, path)

    def _fits(self, value: object, schema: Schema) -> bool:
        # Memoize results, or alternatives in a recursive schema would double the work at each nesting level.
        cache_key = id(value), id(schema)
        if cache_key not in self._verdicts:
            self._verdicts[cache_key] = not any(self.check(value, schema, "$"))
        return self._verdicts[cache_key]

    def _resolve(self, pointer: str) -> Schema:
        base, *tokens = unquote(pointer).split("/")
        if base != "#":
            raise ValueError(f"{pointer} does not point into the schema")
        target = self._root
        for token in tokens:
            target = target[
                (
                    int(token)
                    if isinstance(target, list)
                    else token.replace("~1", "/").replace("~0", "~")
                )
            ]
        return target

    def _combinations(self, value: object, schema: dict, path: str) -> Iterator[str]:
        if "$ref" in schema:
            yield from self.check(value, self._resolve(schema["$ref"]), path)
        for subschema in schema.get("allOf", ()):
            yield from self.check(value, subschema, path)
        if "anyOf" in schema and not any(
            self._fits(value, subschema) for subschema in schema["anyOf"]
        ):
            yield f"{path}: anyOf"
        if (
            "oneOf" in schema
            and sum(self._fits(value, subschema) for subschema in schema["oneOf"]) != 1
        ):
            yield f"{path}: oneOf"
        if "not" in schema and self._fits(value, schema["not"]):
            yield f"{path}: not"
        if "if" in schema:
            yield from self.check(
                value,
                schema.get("then" if self._fits(value, schema["if"]) else "else", True),
                path,
            )

    def _members(self, members: dict, schema: dict, path: str) -> Iterator[str]:
        required = list(schema.get("required", ()))
        for name, dependencies in schema.get("dependentRequired", {}).items():
            required += dependencies if name in members else ()
        yield from (
            f"{path}.{name}: required" for name in required if name not in members
        )
        for name, subschema in schema.get("dependentSchemas", {}).items():
            yield from self.check(members, subschema, path) if name in members else ()

        properties = schema.get("properties", {})
        pattern_properties = schema.get("patternProperties", {})
        for name, member in sorted(members.items()):
            if "propertyNames" in schema and not self._fits(
                name, schema["propertyNames"]
            ):
                yield f"{path}.{name}: propertyNames"
            subschemas = [properties[name]] if name in properties else []
            subschemas += [
                subschema
                for pattern, subschema in pattern_properties.items()
                if re.search(pattern, name)
            ]
            for subschema in subschemas or [schema.get("additionalProperties", True)]:
                yield from self.check(member, subschema, f"{path}.{name}")

    def _items(self, items: list, schema: dict, path: str) -> Iterator[str]:
        if "contains" in schema:
            n_matches = sum(self._fits(item, schema["contains"]) for item in items)
            if (
                not schema.get("minContains", 1)
                <= n_matches
                <= schema.get("maxContains", n_matches)
            ):
                yield f"{path}: contains"
        prefix_schemas = schema.get("prefixItems", ())
        item_schema = schema.get("items", True)
        for i, item in enumerate(items):
            yield from self.check(
                item,
                prefix_schemas[i] if i < len(prefix_schemas) else item_schema,
                f"{path}[{i}]",
            )
