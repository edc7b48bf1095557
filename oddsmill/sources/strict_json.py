"""A strict JSON parser with no depth or size limits, for bodies that Spark's parser rejects."""

import json
import re
import sys
from collections import deque
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.sql.types import ArrayType, DataType, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Reserved schema field names that expose an object's key presence and key count.
HAS_KEY_PREFIX = "has_"
KEY_COUNT_FIELD = "n_keys"

_STRING_OR_BRACKET_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


class JsonNumber(str):
    """A JSON number stored as its original text."""


def parse_json_object(body: str | None) -> dict | None:
    """Parse the body into a dict, or return None if it is not exactly one complete JSON object."""
    try:
        try:
            document = _parse_with_placeholders(body or "", deque())
        except RecursionError:
            document = _parse_bottom_up(body)
    except (ValueError, IndexError):
        return None
    return document if isinstance(document, dict) else None


def _parse_with_placeholders(text: str, children: deque) -> object:
    """Parse JSON, replacing each NaN with the next item in `children`. An extra NaN raises IndexError."""
    return json.loads(
        text,
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=lambda _: children.popleft(),
    )


def _parse_bottom_up(body: str) -> object:
    """Parse each array or object as soon as it closes, so that `json.loads` never sees nested input."""
    stack = []
    parts = []
    children = deque()
    offset = 0
    for token in _STRING_OR_BRACKET_PATTERN.finditer(body):
        if token[0] in ("[", "{"):
            parts.append(body[offset : token.start()] + " NaN ")
            stack.append((parts, children))
            parts = []
            children = deque()
            offset = token.start()
        elif token[0] in ("]", "}"):
            container = _parse_with_placeholders(
                "".join(parts) + body[offset : token.end()], children
            )
            (parts, children), offset = stack.pop(), token.end()
            children.append(container)
    return _parse_with_placeholders("".join(parts) + body[offset:], children)


def project_to_schema(value: object, data_type: DataType) -> object:
    """Project a parsed JSON value onto a Spark data type. Text is returned as UTF-8 bytes."""
    if isinstance(data_type, ArrayType):
        return (
            [project_to_schema(item, data_type.elementType) for item in value]
            if isinstance(value, list)
            else None
        )
    if not isinstance(data_type, StructType):
        return None if value is None else to_text(value).encode(errors="replace")
    if not isinstance(value, dict):
        return None
    key_metadata = {
        name: name.removeprefix(HAS_KEY_PREFIX) in value
        for name in data_type.names
        if name.startswith(HAS_KEY_PREFIX)
    }
    key_metadata[KEY_COUNT_FIELD] = len(value)
    return {
        f.name: project_to_schema(value.get(f.name), f.dataType) for f in data_type
    } | key_metadata


def to_text(value: object) -> str:
    """Return a string unchanged, or serialize any other value as compact JSON, preserving key order.

    Integers keep their digits. Other numbers become the nearest double in plain notation, so 7.50
    is '7.5' and 4.75e1 is '47.5'. Numbers that overflow a double keep their original text.
    """
    if type(value) is str:
        return value
    parts, stack = [], [("", value)]
    while stack:
        prefix, value = stack.pop()
        if isinstance(value, dict | list):
            is_object = isinstance(value, dict)
            keys = [f"{_serialize_scalar(key)}:" if is_object else "" for key in value]
            member_prefixes = keys[:1] + [f",{key}" for key in keys[1:]]
            members = list(zip(member_prefixes, value.values() if is_object else value))
            stack += [("}" if is_object else "]", ...), *reversed(members)]
            parts += prefix, "{" if is_object else "["
        else:
            parts += prefix, "" if value is ... else _serialize_scalar(value)
    return "".join(parts)


def _serialize_scalar(value: object) -> str:
    if not isinstance(value, JsonNumber):
        return json.dumps(value, ensure_ascii=False)
    if value.removeprefix("-").isdigit():
        return "0" if value == "-0" else value
    nearest_double = Decimal(repr(float(value) + 0.0))
    integer_part, _, fractional_part = f"{nearest_double:f}".partition(".")
    return (
        f"{integer_part}.{fractional_part or 0}"
        if nearest_double.is_finite()
        else value
    )
