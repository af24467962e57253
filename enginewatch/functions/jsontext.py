"""The exact text a reading's signature covers, and Python truthiness.

Signatures cover the reading re-serialised the way Python's ``json.dumps``
writes it by default: members in received order (a repeated name keeps its
last value at its first position), ", " and ": " separators, every
non-ASCII character escaped as \\uXXXX, floats in shortest round-trip form.
Spark's JSON writers differ in spacing, escaping and number text, so this
text is produced with Python's own ``json`` module inside Arrow UDFs.
"""

from __future__ import annotations

import json
from typing import Any

_MISSING = object()


def parse_line(raw: bytes | None) -> Any:
    """The JSON value of a UTF-8 line, or _MISSING when it is not one.

    NaN and Infinity are accepted, as senders that write JSON with Python may
    sign them.
    """
    if raw is None:
        return _MISSING
    try:
        return json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError, RecursionError):
        return _MISSING


def canonical(value: Any) -> str:
    """Python's default JSON text of a parsed value."""
    return json.dumps(value)


def truthy(value: Any) -> bool:
    """Python truthiness of a parsed JSON value: null, false, 0, 0.0, "", {}
    and [] are false; everything else (including " ") is true."""
    return bool(value)


def is_missing(value: Any) -> bool:
    return value is _MISSING


def without_constants(text: str) -> str:
    """The JSON text with null for NaN and Infinity, which standard JSON lacks."""
    return json.dumps(json.loads(text, parse_constant=lambda name: None))
