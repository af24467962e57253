"""Ordered scans per key, split into segments so that a hot key is spread
over many tasks.

Spark's window functions put every row of a partition key into one task.  A
key holding a third of a table would then run on one core.  The helpers
here add a segment column (a time bucket that respects the scan order) to
the partition key, run the scan inside each (key, segment), and carry the
state across segments through a small per-segment summary table: one row
per key and segment, however many rows the segment holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def time_segment(ts: Column, segment_s: int) -> Column:
    """Bucket number of an instant; buckets follow time order."""
    return F.floor(F.unix_micros(ts) / F.lit(segment_s * _MICROS)).cast("bigint")


def _by_segment(df: DataFrame, segment: Column, seg_keys: list[str]) -> DataFrame:
    """Rows hash-partitioned by (key, segment).

    The in-segment scan and the per-segment summary both need exactly this
    distribution, so they share one exchange (Spark reuses it) and the
    input, however costly to compute, is evaluated once.
    """
    return df.withColumn("_seg", segment).repartition(*[F.col(c) for c in seg_keys])


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    segment: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` columns: values of the immediately preceding row of the
    same key in ``order`` (null for a key's first row).

    ``segment`` must be non-decreasing along ``order`` within a key.
    """
    keys, order, values = list(keys), list(order), list(values)
    seg_keys = keys + ["_seg"]
    data = _by_segment(df, segment, seg_keys)
    row = F.struct(*[F.col(v) for v in values])
    ordering = F.struct(*[F.col(c) for c in order])
    in_seg = Window.partitionBy(*seg_keys).orderBy(*[F.col(c) for c in order])
    data = data.withColumn("_prev", F.lag(row).over(in_seg))
    last = data.groupBy(*seg_keys).agg(F.max_by(row, ordering).alias("_last"))
    per_key = Window.partitionBy(*keys).orderBy("_seg")
    carry = last.select(*seg_keys, F.lag("_last").over(per_key).alias("_carry"))
    joined = data.join(carry, on=seg_keys, how="left")
    prev = F.when(F.col("_prev").isNull(), F.col("_carry")).otherwise(F.col("_prev"))
    joined = joined.withColumn("_p", prev)
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.col("_p")[v].alias(f"{prefix}{v}") for v in values],
    )
    return out


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    segment: Column,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the key's rows up to this one
    in ``order`` (``inclusive=False`` excludes the row itself)."""
    keys, order = list(keys), list(order)
    seg_keys = keys + ["_seg"]
    data = _by_segment(df, segment, seg_keys)
    seg_max = data.groupBy(*seg_keys).agg(F.max(value).alias("_seg_max"))
    earlier = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = seg_max.select(*seg_keys, F.max("_seg_max").over(earlier).alias("_carry"))
    frame_end = Window.currentRow if inclusive else -1
    within = (
        Window.partitionBy(*seg_keys)
        .orderBy(*[F.col(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    joined = data.join(carry, on=seg_keys, how="left")
    result = F.greatest(F.col("_carry"), F.max(value).over(within))
    return joined.select(*[F.col(c) for c in df.columns], result.alias(out))


def trailing_range(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    range_s: int,
    aggs: dict[str, Column],
    segment_s: int = 3600,
) -> DataFrame:
    """Aggregates over each row's trailing frame [ts - range_s, ts] of its key.

    Rows are bucketed by time; every row near the start of a bucket is also
    copied, as a halo, into the bucket after its own, so each bucket holds
    all rows its frames need.  Halo copies are dropped after the window.
    """
    if range_s > segment_s:
        raise ValueError("segment must be at least as long as the range")
    keys = list(keys)
    seg = time_segment(F.col(ts), segment_s)
    next_start = (seg + 1) * F.lit(segment_s * _MICROS)
    near_next = F.unix_micros(F.col(ts)) >= next_start - F.lit(range_s * _MICROS)
    homes = F.array(F.struct(seg.alias("_seg"), F.lit(True).alias("_home")))
    both = F.array(
        F.struct(seg.alias("_seg"), F.lit(True).alias("_home")),
        F.struct((seg + 1).alias("_seg"), F.lit(False).alias("_home")),
    )
    data = df.select("*", F.inline(F.when(near_next, both).otherwise(homes)))
    frame = (
        Window.partitionBy(*keys, "_seg")
        .orderBy(F.unix_micros(F.col(ts)))
        .rangeBetween(-range_s * _MICROS, 0)
    )
    cols = [agg.over(frame).alias(name) for name, agg in aggs.items()]
    out = data.select(*[F.col(c) for c in df.columns], F.col("_home"), *cols)
    return out.where(F.col("_home")).drop("_home")
