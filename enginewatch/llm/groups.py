"""Joins of rows with values of their groups, however unequal the groups are."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large if it holds more than one in so many rows; there are fewer large groups than this.
LARGE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str) -> DataFrame:
    """``rows`` with the other columns of their group.

    ``groups`` has a row for each combination of ``keys`` that ``rows`` holds, null
    included, and the number of its rows in ``size``.  The few large groups are
    broadcast, so that their rows stay where they are; all others are small
    enough to meet their rows in an ordinary join.
    """
    named = groups.withColumnsRenamed({k: f"group_{k}" for k in keys})
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * LARGE > total
    large, small = F.broadcast(named.where(is_large)), named.where(~is_large)

    def same(other: DataFrame):
        return reduce(and_, [rows[k].eqNullSafe(other[f"group_{k}"]) for k in keys])

    spread = rows.join(large, same(large))
    joined = rows.join(large, same(large), "left_anti").join(small, same(small))
    return spread.union(joined).drop(*[f"group_{k}" for k in keys])
