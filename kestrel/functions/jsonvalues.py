"""Single JSON values read inside tasks, where number text and nesting of any depth matter."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator


class Whole(str):
    """Text of a number without fraction and exponent."""


class Real(str):
    """Text of any other number."""


_NUMBER = re.compile(r"(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?")


def read_value(text: str):
    """The value of a JSON text; numbers keep their text, and the last of repeated keys counts."""
    return json.loads(text, parse_int=Whole, parse_float=Real)


def type_name(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    return {Whole: "integer", Real: "number", str: "string", dict: "object", list: "array"}[type(value)]


def typed_paths(document: dict) -> Iterator[tuple[tuple, str, object]]:
    """(path, type, value) of everything inside an object; a path has its keys, and 0 for the elements of an array."""
    waiting: list[tuple[tuple, object]] = [((), document)]
    while waiting:
        path, value = waiting.pop()
        for key, item in value.items() if isinstance(value, dict) else ((0, item) for item in value):
            yield (*path, key), type_name(item), item
            if isinstance(item, (dict, list)):
                waiting.append(((*path, key), item))


def path_text(path: tuple) -> str:
    """Keys joined by dots, with ``[]`` for the elements of an array."""
    text = "".join("[]" if key == 0 else f".{key}" for key in path)
    return text[1:]


def keeps_value(text: str) -> bool:
    """Whether a double holds exactly the number that ``text`` writes, as far as it shows."""
    return _NUMBER.fullmatch(repr(float(text))) is not None and canonical_text(Real(repr(float(text)))) == canonical_text(Real(text))


def _plain_number(text: str) -> str:
    """One text for all numbers of the same value, whatever their size."""
    sign, whole, fraction, exponent = _NUMBER.fullmatch(text).groups(default="")
    digits = (whole + fraction).lstrip("0")
    short = digits.rstrip("0")
    if not short:
        return "0"
    return f"{sign}{short}e{int(exponent or 0) - len(fraction) + len(digits) - len(short)}"


def canonical_text(value) -> str:
    """One text for all JSON values that are equal: key order, spacing, escapes and number forms don't matter."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(key)}:{canonical_text(value[key])}" for key in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(canonical_text, value)) + "]"
    return _plain_number(value) if isinstance(value, (Whole, Real)) else json.dumps(value)
