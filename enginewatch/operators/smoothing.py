"""Exponential smoothing along each key's reading order.

The recurrence e_1 = x_1, e_i = a * x_i + (1 - a) * e_(i-1) is sequential,
which no built-in aggregate expresses.  It runs in three distributed steps:

1. per (key, day): the recurrence started afresh at the day's first row.
   Rows are hash-partitioned by (key, day) and sorted inside partitions, so
   one ``mapInPandas`` pass walks each partition's groups in order;
2. per key, over one summary row per day: the smoothed value entering each
   day (the same walk over a table of days, not readings);
3. per row: the local value corrected by the carried-in value,
   e_i = l_i + (1 - a)^i * (carry - x_first), a built-in expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enginewatch.operators.scans import time_segment


def _group_starts(pdf: pd.DataFrame, group_cols: list[str]) -> np.ndarray:
    """Boolean array: row i starts a new group (differs from row i - 1)."""
    starts = np.zeros(len(pdf), dtype=bool)
    if len(pdf):
        starts[0] = True
    for c in group_cols:
        v = pdf[c].to_numpy()
        starts[1:] |= v[1:] != v[:-1]
    return starts


def _local_walk(alpha: float, group_cols: list[str], value: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, acc, pos = None, 0.0, 0
        for pdf in batches:
            if pdf.empty:
                continue
            starts = _group_starts(pdf, group_cols)
            first_key = tuple(pdf[c].iloc[0] for c in group_cols)
            if last_key is not None and first_key == last_key:
                starts[0] = False
            x = pdf[value].to_numpy(dtype="float64")
            local = np.empty_like(x)
            positions = np.empty(len(x), dtype="int64")
            for i in range(len(x)):
                if starts[i]:
                    acc, pos = x[i], 1
                else:
                    acc, pos = alpha * x[i] + (1.0 - alpha) * acc, pos + 1
                local[i] = acc
                positions[i] = pos
            last_key = tuple(pdf[c].iloc[-1] for c in group_cols)
            yield pdf.assign(_local=local, _pos=positions)

    return run


def _carry_walk(alpha: float, key_cols: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, c = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            starts = _group_starts(pdf, key_cols)
            first_key = tuple(pdf[k].iloc[0] for k in key_cols)
            if last_key is not None and first_key == last_key:
                starts[0] = False
            carries = np.full(len(pdf), np.nan)
            n = pdf["_n"].to_numpy()
            x_first = pdf["_x_first"].to_numpy(dtype="float64")
            l_last = pdf["_l_last"].to_numpy(dtype="float64")
            for i in range(len(pdf)):
                if starts[i]:
                    c = None
                carries[i] = np.nan if c is None else c
                c = l_last[i] if c is None else l_last[i] + (1.0 - alpha) ** int(n[i]) * (c - x_first[i])
            last_key = tuple(pdf[k].iloc[-1] for k in key_cols)
            out = pdf[key_cols + ["_seg", "_x_first"]].assign(_carry=carries)
            yield out

    return run


def ewma(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    alpha: float = 0.1,
    segment_s: int = 86400,
    out: str = "ewma",
) -> DataFrame:
    """Add ``out``, the exponentially smoothed ``value`` along ``order``.

    ``order[0]`` must be the timestamp column; rows with a null ``value`` or
    timestamp must be filtered out beforehand.
    """
    keys, order = list(keys), list(order)
    seg_keys = keys + ["_seg"]
    data = df.withColumn("_seg", time_segment(F.col(order[0]), segment_s))
    local_schema = T.StructType(
        data.schema.fields
        + [T.StructField("_local", T.DoubleType()), T.StructField("_pos", T.LongType())]
    )
    local = (
        data.repartition(*[F.col(c) for c in seg_keys])
        .sortWithinPartitions(*seg_keys, *order)
        .mapInPandas(_local_walk(alpha, seg_keys, value), local_schema)
    )
    summary = local.groupBy(*seg_keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.col(value), F.col("_pos")).alias("_x_first"),
        F.max_by(F.col("_local"), F.col("_pos")).alias("_l_last"),
    )
    key_fields = [f for f in summary.schema.fields if f.name in keys]
    carry_schema = T.StructType(
        key_fields
        + [
            T.StructField("_seg", T.LongType()),
            T.StructField("_x_first", T.DoubleType()),
            T.StructField("_carry", T.DoubleType()),
        ]
    )
    carry = (
        summary.repartition(*[F.col(k) for k in keys])
        .sortWithinPartitions(*seg_keys)
        .mapInPandas(_carry_walk(alpha, keys), carry_schema)
    )
    joined = local.join(carry, on=seg_keys, how="left")
    corrected = F.when(
        F.col("_carry").isNull() | F.isnan("_carry"), F.col("_local")
    ).otherwise(
        F.col("_local")
        + F.pow(F.lit(1.0 - alpha), F.col("_pos")) * (F.col("_carry") - F.col("_x_first"))
    )
    return joined.select(*[F.col(c) for c in df.columns], corrected.alias(out))
