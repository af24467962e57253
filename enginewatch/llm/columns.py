"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An array that a lambda indexes would otherwise be inlined into the lambda
    and rebuilt for every element.
    """
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter alone."""
    return F.translate(text, UPPER, UPPER.lower())


def positions(first: int, count: Column) -> Column:
    """The ``count`` integers from ``first``; an empty array for none."""
    return F.when(count > 0, F.sequence(F.lit(first), count + F.lit(first - 1))).otherwise(
        F.array().cast("array<int>"))
