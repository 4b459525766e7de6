"""Validate JSON objects that exceed parser limits and reduce them to their top-level fields."""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An integer this long already overflows every numeric type, so longer ones can be truncated.
_MAX_DIGITS = 400

_TOKEN = re.compile(
    r"""(?P<s>"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")"""
    r"|(?P<v>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)"
    r"|[][{}:,]|(?P<stray>[^ \t\n\r])"
)
# Matches the token sequence of an array or object, where s is a string and v is any other value.
_FLAT_CONTAINER_PATTERN = re.compile(
    r"\[(?:[sv](?:,[sv])*+)?\]|\{(?:s:[sv](?:,s:[sv])*+)?\}"
)


def outlines(texts: pa.Array) -> pa.Array:
    """Apply :func:`simplify_json` to each text, passing through nulls and empty strings."""
    return pa.array(
        [text and simplify_json(text) for text in texts.to_pylist()], pa.string()
    )


def simplify_json(text: str) -> str | None:
    """Return the JSON object with nested containers emptied and oversized numbers shortened.

    Return None unless the text is exactly one well-formed object. Duplicate keys keep their first
    value.
    """
    stack, top_level_tokens = [[]], []
    for token in _TOKEN.finditer(text):
        token_type, value = token.lastgroup, token[0]
        if token_type == "stray":
            return None
        if value in ("[", "{"):
            stack.append([])
        elif value in ("]", "}"):
            container = "".join(stack.pop()) + value
            if not _FLAT_CONTAINER_PATTERN.fullmatch(container):
                return None
            token_type, value = "v", container[0] + value
        stack[-1].append(token_type or value)
        if token_type and len(stack) == 2:
            top_level_tokens.append(value)
    if stack != [["v"]] or not text.lstrip().startswith("{"):
        return None
    fields = {}
    for name, value in zip(top_level_tokens[::2], top_level_tokens[1::2]):
        fields.setdefault(json.loads(name), f"{name}:{_shorten_value(value)}")
    return "{" + ",".join(fields.values()) + "}"


def _shorten_value(value: str) -> str:
    if len(value) <= _MAX_DIGITS or value.startswith('"'):
        return value
    if value.lstrip("-").isdigit():
        return value[:_MAX_DIGITS]
    return repr(float(value)).replace("inf", "1e999")
