"""Event-time tumbling windows, window means and per-key lateness.

Windows are aligned to an origin: window number k covers
[origin + k * length, origin + (k + 1) * length).  Window numbers are computed
with exact integer arithmetic on microseconds, so instants before the origin
and unaligned lengths get the floor, never a truncation toward zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enginewatch.config import (
    ARRIVAL_ORDER,
    LATENESS_SECONDS,
    METRICS,
    WINDOW_ORIGIN_EPOCH,
    WINDOW_SECONDS,
)

_MICROS = 1_000_000


def window_number(ts: Column, length_s: int = WINDOW_SECONDS,
                  origin_epoch: int = WINDOW_ORIGIN_EPOCH) -> Column:
    """floor((epoch seconds of ts - origin) / length) as bigint."""
    d = F.unix_micros(ts) - F.lit(origin_epoch * _MICROS)
    length = F.lit(length_s * _MICROS)
    return ((d - F.pmod(d, length)) / length).cast("bigint")


def window_bounds(window_id: Column, length_s: int = WINDOW_SECONDS,
                  origin_epoch: int = WINDOW_ORIGIN_EPOCH) -> tuple[Column, Column]:
    start = F.timestamp_seconds(F.lit(origin_epoch) + window_id * F.lit(length_s))
    end = F.timestamp_seconds(F.lit(origin_epoch) + (window_id + F.lit(1)) * F.lit(length_s))
    return start, end


def window_label(window_id: Column) -> Column:
    """The stored ``watermark`` value: the window number read as epoch seconds."""
    return F.timestamp_seconds(window_id)


def whole_epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 UTC to ts, floored (negative before 1970)."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(_MICROS))) / F.lit(_MICROS)).cast("bigint")


def label_windows(aggregates: DataFrame, length_s: int = WINDOW_SECONDS,
                  origin_epoch: int = WINDOW_ORIGIN_EPOCH) -> DataFrame:
    """Recover window_id and real bounds from a stored ``watermark`` column."""
    wid = whole_epoch_seconds(F.col("watermark"))
    start, end = window_bounds(wid, length_s, origin_epoch)
    return aggregates.select(
        "id", "engine_id",
        wid.alias("window_id"), start.alias("window_start"), end.alias("window_end"),
    )


def _first_of(ordering: Sequence[str], value: str) -> Column:
    """Value of the row with the least ordering tuple (two-phase aggregate)."""
    return F.min_by(F.col(value), F.struct(*[F.col(c) for c in ordering]))


def window_means(
    readings: DataFrame,
    keys: Sequence[str] = ("engine_id",),
    length_s: int = WINDOW_SECONDS,
    origin_epoch: int = WINDOW_ORIGIN_EPOCH,
    arrival: Sequence[str] = ARRIVAL_ORDER,
    with_watermark: bool = True,
) -> DataFrame:
    """One row per key and window: means of the seven metrics and the count.

    When the key omits ``factory_id`` the row is labelled with the factory of
    the window's first reading: least timestamp, ties by arrival order.  The
    label is a ``min_by`` inside the same aggregate, so the whole operator is
    one shuffle with map-side partial aggregation; a hot key is pre-reduced on
    every mapper before it is exchanged.
    """
    keys = list(keys)
    wid = window_number(F.col("timestamp"), length_s, origin_epoch)
    df = readings.withColumn("window_id", wid)
    aggs = []
    if "factory_id" not in keys:
        aggs.append(_first_of(["timestamp", *arrival], "factory_id").alias("factory_id"))
    aggs += [F.avg(m).alias(f"avg_{m}") for m in METRICS]
    aggs.append(F.count(F.lit(1)).cast("int").alias("batch_size"))
    out = df.groupBy(*keys, "window_id").agg(*aggs)
    start, end = window_bounds(F.col("window_id"), length_s, origin_epoch)
    cols = [
        F.col("factory_id"), F.col("engine_id"), F.col("window_id"),
        start.alias("window_start"), end.alias("window_end"),
    ]
    if with_watermark:
        cols.append(window_label(F.col("window_id")).alias("watermark"))
    cols += [F.col(f"avg_{m}") for m in METRICS] + [F.col("batch_size")]
    extra = [F.col(k) for k in keys if k not in ("factory_id", "engine_id")]
    return out.select(*extra, *cols)


def collect_windows(
    readings: DataFrame,
    keys: Sequence[str] = ("engine_id",),
    length_s: int = WINDOW_SECONDS,
    origin_epoch: int = WINDOW_ORIGIN_EPOCH,
    arrival: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Each key's window with all its readings, ordered by time then arrival.

    A window holds at most ``length_s`` seconds of one key's readings, so the
    collected array is bounded by the key's reading rate, not by table size.
    """
    keys = list(keys)
    wid = window_number(F.col("timestamp"), length_s, origin_epoch)
    element = F.struct(
        F.col("timestamp").alias("_t"),
        *[F.col(c).alias(f"_a{i}") for i, c in enumerate(arrival)],
        F.col("factory_id"), F.col("timestamp"), *[F.col(m) for m in METRICS],
    )
    grouped = (
        readings.withColumn("window_id", wid)
        .groupBy(*keys, "window_id")
        .agg(F.sort_array(F.collect_list(element)).alias("_items"))
    )
    fields = ["factory_id", "timestamp", *METRICS]
    items = F.transform(
        F.col("_items"), lambda e: F.struct(*[e[f].alias(f) for f in fields])
    )
    start, _ = window_bounds(F.col("window_id"), length_s, origin_epoch)
    return grouped.select(*keys, "window_id", start.alias("window_start"), items.alias("readings"))


def flag_late(
    readings: DataFrame,
    key: str = "engine_id",
    delay_s: int = LATENESS_SECONDS,
    arrival: Sequence[str] = ARRIVAL_ORDER,
    segment: Column | None = None,
    segment_s: int = 3600,
    newest: DataFrame | None = None,
) -> DataFrame:
    """Per-key event clock: add ``key_clock`` and ``late``.

    ``key_clock`` is the greatest timestamp among readings of the same key
    that arrived strictly earlier, minus the delay (null for a key's first
    reading); a reading is late when its timestamp is before the clock.

    The running maximum is a segmented scan (see ``scans.running_max``): the
    arrival order is cut into time segments, so a hot key is spread over
    many tasks and only one small row per key and segment crosses between
    them.  ``segment`` must not decrease along ``arrival``; by default it
    buckets the first arrival column, a broker timestamp, by ``segment_s``.
    ``newest`` (the key and ``newest``) brings the greatest timestamps of
    readings that arrived before all of these.
    """
    from enginewatch.operators import scans

    arrival = list(arrival)
    if segment is None:
        segment = scans.time_segment(F.col(arrival[0]), segment_s)
    prev_max = scans.running_max(
        readings, keys=(key,), order=arrival, value="timestamp", segment=segment,
        out="_prev_max", inclusive=False,
    )
    if newest is not None:
        prev_max = prev_max.join(newest, key, "left").withColumn(
            "_prev_max", F.greatest("_prev_max", "newest")).drop("newest")
    clock = F.col("_prev_max") - F.expr(f"INTERVAL {int(delay_s)} SECONDS")
    out = prev_max.withColumn("key_clock", clock).drop("_prev_max")
    return out.withColumn(
        "late", F.coalesce(F.col("timestamp") < F.col("key_clock"), F.lit(False))
    )
