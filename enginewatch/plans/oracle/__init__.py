"""DuckDB statements of what some queries return, as independent checks.

Each ``<query>.sql`` file is one SELECT over the stored tables, registered
as views under their own names.  A file may use the common table
expressions of ``decoded_messages.sql`` (every broker message with its
first reject reason or its decoded reading) and ``feed_lines`` as is.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read().strip().rstrip(";")


def available() -> list[str]:
    return sorted(
        f[:-4] for f in os.listdir(_HERE)
        if f.endswith(".sql") and f != "decoded_messages.sql"
    )


def statement(name: str) -> str:
    """The complete statement for a query, with shared expressions prefixed."""
    body = _read(name)
    if "decoded" not in body:
        return body
    shared = f"decoded AS ({_read('decoded_messages')})"
    if body[:4].upper() == "WITH":
        return f"WITH {shared},\n{body[4:].lstrip()}"
    return f"WITH {shared}\n{body}"
