"""Analytics over the stored raw table (one row per inserted reading).

All functions take the raw table as a DataFrame and return a DataFrame.
Per-engine aggregates are grouped aggregates with map-side partial
aggregation; ordered per-engine scans use the segmented helpers in
``scans`` so a hot engine is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enginewatch.config import METRICS, VIBRATION_ALARM, WINDOW_ORIGIN_EPOCH, WINDOW_SECONDS
from enginewatch.operators import scans, windows
from enginewatch.operators.smoothing import ewma

PAIR = ("factory_id", "engine_id")
VALUE_COLUMNS = ("factory_id", "engine_id", "timestamp") + METRICS
_MICROS = 1_000_000
WINDOWS_PER_DAY = 86400 // WINDOW_SECONDS


def with_time(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("timestamp").isNotNull())


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (floored), as bigint."""
    d = F.unix_micros(later) - F.unix_micros(earlier)
    return ((d - F.pmod(d, F.lit(_MICROS))) / F.lit(_MICROS)).cast("bigint")


def daily_stats(raw: DataFrame) -> DataFrame:
    df = with_time(raw).withColumn("day", F.to_date("timestamp"))
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m, name in (("temp_exhaust", "exhaust"), ("vibration", "vibration")):
        aggs += [
            F.avg(m).alias(f"{name}_mean"), F.min(m).alias(f"{name}_min"),
            F.max(m).alias(f"{name}_max"), F.stddev_samp(m).alias(f"{name}_stddev"),
        ]
    return df.groupBy(*PAIR, "day").agg(*aggs)


def vibration_spikes(raw: DataFrame, threshold: float = VIBRATION_ALARM,
                     segment_s: int = 86400) -> DataFrame:
    """Readings at or above the alarm level, with the engine's previous reading."""
    df = with_time(raw).select("id", *PAIR, "timestamp", "vibration")
    prev = scans.previous_row(
        df, keys=PAIR, order=("timestamp", "id"), values=("vibration", "timestamp"),
        segment=scans.time_segment(F.col("timestamp"), segment_s),
    )
    return prev.where(F.col("vibration") >= F.lit(threshold)).select(
        "id", *PAIR, "timestamp", "vibration", "prev_vibration", "prev_timestamp"
    )


def activity_sessions(raw: DataFrame, gap_s: int = 60, segment_s: int = 86400) -> DataFrame:
    """Sessions of readings separated by silences longer than ``gap_s``.

    A row starts a session when it is the key's first or follows its
    predecessor by more than the gap; the predecessor's time is then the
    previous session's end.  The session of a row is the latest start at or
    before it (a running maximum).  Both steps are segmented scans, and the
    sessions themselves are a grouped aggregate.
    """
    df = with_time(raw).select("id", *PAIR, "timestamp")
    seg = scans.time_segment(F.col("timestamp"), segment_s)
    prev = scans.previous_row(df, PAIR, ("timestamp", "id"), ("timestamp",), seg)
    gap = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("prev_timestamp"))
    is_start = F.col("prev_timestamp").isNull() | (gap > F.lit(gap_s * _MICROS))
    starts = prev.select(
        "id", *PAIR, "timestamp",
        F.when(is_start, F.col("timestamp")).alias("_start"),
        F.when(is_start, seconds_between(F.col("timestamp"), F.col("prev_timestamp"))).alias("_gap"),
    )
    tagged = scans.running_max(starts, PAIR, ("timestamp", "id"), "_start", seg,
                               out="session_start")
    return tagged.groupBy(*PAIR, "session_start").agg(
        F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("readings"),
        F.max("_gap").alias("gap_before_s"),
    ).select(*PAIR, "session_start", "session_end", "readings", "gap_before_s")


def exhaust_zscores(raw: DataFrame, z_min: float = 4.0) -> DataFrame:
    stats = raw.groupBy(*PAIR).agg(
        F.avg("temp_exhaust").alias("engine_mean"),
        F.stddev_pop("temp_exhaust").alias("engine_stddev"),
    )
    df = raw.where(F.col("temp_exhaust").isNotNull()).select("id", *PAIR, "timestamp", "temp_exhaust")
    joined = df.join(stats, on=list(PAIR))
    z = (F.col("temp_exhaust") - F.col("engine_mean")) / F.col("engine_stddev")
    scored = joined.where(F.col("engine_stddev") > 0).withColumn("z", z)
    return scored.where(F.abs(F.col("z")) >= F.lit(z_min)).select(
        "id", *PAIR, "timestamp", "temp_exhaust", "engine_mean", "engine_stddev", "z"
    )


# Reference instant of the drift trend's time axis: 2026-01-01 00:00:00 UTC.
DRIFT_EPOCH = 1767225600


def exhaust_drift(raw: DataFrame, epoch_s: int = DRIFT_EPOCH) -> DataFrame:
    """Least-squares slope of exhaust temperature over hours, per engine.

    slope = cov(x, y) / var(x), from Spark's numerically stable streaming
    moments, merged across partitions.
    """
    x = (F.unix_micros(F.col("timestamp")) - F.lit(epoch_s * _MICROS)) / F.lit(3600.0 * _MICROS)
    df = raw.where(F.col("timestamp").isNotNull() & F.col("temp_exhaust").isNotNull()).select(
        *PAIR, x.alias("x"), F.col("temp_exhaust").alias("y")
    )
    g = df.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("points"),
        F.min("x").alias("x_min"), F.max("x").alias("x_max"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
    )
    slope = F.when(F.col("x_max") > F.col("x_min"), F.try_divide(F.col("cxy"), F.col("vx")))
    return g.select(
        *PAIR, "points", (F.col("x_max") - F.col("x_min")).alias("span_hours"),
        slope.alias("slope_per_hour"),
    )


def top_hot_engines(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k engines with the highest mean exhaust temperature.

    ``orderBy().limit(k)`` plans as a distributed top-k (each partition keeps
    k rows); the rank is then taken over those k rows only.
    """
    means = raw.groupBy(*PAIR).agg(
        F.avg("temp_exhaust").alias("mean_exhaust"), F.count(F.lit(1)).alias("readings")
    ).where(F.col("mean_exhaust").isNotNull())
    order = [F.col("mean_exhaust").desc(), F.col("factory_id"), F.col("engine_id")]
    top = means.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *PAIR, "mean_exhaust", "readings")


def rpm_exhaust_correlation(raw: DataFrame) -> DataFrame:
    """Pearson correlation from streaming co-moments; null for fewer than two
    pairs or a constant series."""
    both = F.col("rpm").isNotNull() & F.col("temp_exhaust").isNotNull()
    x = F.when(both, F.col("rpm"))
    y = F.when(both, F.col("temp_exhaust"))
    g = raw.groupBy(*PAIR).agg(
        F.count(F.when(both, 1)).alias("pairs"),
        F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    corr = F.col("_cxy") / (F.sqrt(F.col("_vx")) * F.sqrt(F.col("_vy")))
    return g.select(*PAIR, "pairs", F.when(ok, corr).alias("corr"))


def rank_in_factory(raw: DataFrame) -> DataFrame:
    """Dense rank of engines by mean vibration within each factory.

    The window runs over one row per engine, never over readings.
    """
    means = raw.groupBy(*PAIR).agg(F.avg("vibration").alias("mean_vibration")).where(
        F.col("mean_vibration").isNotNull()
    )
    by_factory = Window.partitionBy("factory_id")
    ranked = Window.partitionBy("factory_id").orderBy(F.col("mean_vibration").desc())
    return means.select(
        *PAIR, "mean_vibration",
        F.dense_rank().over(ranked).cast("int").alias("rank"),
        F.count(F.lit(1)).over(by_factory).alias("engines"),
    )


def exhaust_ewma(raw: DataFrame, alpha: float = 0.1) -> DataFrame:
    df = raw.where(F.col("timestamp").isNotNull() & F.col("temp_exhaust").isNotNull()).select(
        "id", *PAIR, "timestamp", "temp_exhaust"
    )
    return ewma(df, keys=PAIR, order=("timestamp", "id"), value="temp_exhaust", alpha=alpha)


def trailing_vibration(raw: DataFrame, range_s: int = 60) -> DataFrame:
    df = with_time(raw).select("id", *PAIR, "timestamp", "vibration")
    out = scans.trailing_range(
        df, PAIR, "timestamp", range_s,
        {"trailing_mean": F.avg("vibration"), "trailing_count": F.count("vibration")},
    )
    return out.select("id", *PAIR, "timestamp", "trailing_mean", "trailing_count")


def exhaust_quantiles(raw: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 95th and 99th percentile per engine, rank error <= n / accuracy."""
    g = raw.where(F.col("temp_exhaust").isNotNull()).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temp_exhaust", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return g.select(*PAIR, "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(("p50", "p95", "p99"))])


def copy_groups(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Add ``original_id`` and ``copies`` to rows that have a copy: rows equal
    in every column but the id (nulls equal).  Rows without a copy get nulls.

    The groups are a grouped aggregate (map-side combined, so one copy group
    holding a third of the table is reduced on every mapper), joined back on
    all value columns with null-safe equality.  Only groups of two or more
    take part in the join; AQE broadcasts them when small and splits a
    skewed key when not.
    """
    values = [c for c in df.columns if c != id_col]
    groups = df.groupBy(*values).agg(
        F.min(id_col).alias("original_id"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2)
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in values], "original_id", "copies")
    cond = None
    for c in values:
        eq = F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        cond = eq if cond is None else cond & eq
    joined = df.join(g, on=cond, how="left")
    return joined.select(*df.columns, "original_id", "copies")


def restart_duplicates(df: DataFrame) -> DataFrame:
    groups = copy_groups(df)
    return groups.where(F.col("id") > F.col("original_id")).select("id", "original_id", "copies")


def dedupe(raw: DataFrame) -> DataFrame:
    """One row per copy group, with the group's smallest id.  A grouped
    aggregate: each mapper already drops the copies it holds."""
    values = [c for c in raw.columns if c != "id"]
    return raw.groupBy(*values).agg(F.min("id").alias("id")).select("id", *values)


def quality_flags(raw: DataFrame) -> DataFrame:
    checked = ("timestamp",) + METRICS
    nulls = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checked]), lambda x: x.isNotNull()
    )
    bad = F.lit(False)
    for c in checked:
        bad = bad | F.col(c).isNull()
    reason = F.when(F.col("timestamp").isNull(), F.lit("null_timestamp")).otherwise(F.lit("null_metric"))
    return raw.where(bad).select("id", reason.alias("reason"), nulls.alias("null_columns"))


def inventory(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("null_timestamps"),
    )


def data_availability(raw: DataFrame) -> DataFrame:
    df = with_time(raw).select(
        *PAIR, F.to_date("timestamp").alias("day"),
        windows.window_number(F.col("timestamp")).alias("w"),
    )
    g = df.groupBy(*PAIR, "day").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("w").alias("windows_with_data")
    )
    return g.withColumn("availability", F.col("windows_with_data") / F.lit(float(WINDOWS_PER_DAY)))


def daily_health(raw: DataFrame, spike: float = VIBRATION_ALARM) -> DataFrame:
    groups = copy_groups(raw)
    df = with_time(groups).withColumn("day", F.to_date("timestamp"))
    is_copy = F.coalesce(F.col("id") > F.col("original_id"), F.lit(False))
    any_null = F.lit(False)
    for m in METRICS:
        any_null = any_null | F.col(m).isNull()
    return df.groupBy("factory_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("engine_id").alias("engines"),
        F.avg("temp_exhaust").alias("mean_exhaust"),
        F.count(F.when(F.col("vibration") >= F.lit(spike), 1)).alias("spikes"),
        F.count(F.when(any_null, 1)).alias("null_metric_rows"),
        F.count(F.when(is_copy, 1)).alias("duplicate_rows"),
    )


def hourly_rollup(raw: DataFrame) -> DataFrame:
    df = with_time(raw).withColumn("hour", F.date_trunc("hour", F.col("timestamp")))
    return df.groupBy(*PAIR, "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(m).alias(f"avg_{m}") for m in METRICS],
        F.max("temp_exhaust").alias("max_temp_exhaust"),
        F.max("vibration").alias("max_vibration"),
    )


def complete_readings(raw: DataFrame) -> DataFrame:
    ok = F.col("timestamp").isNotNull()
    for m in METRICS:
        ok = ok & F.col(m).isNotNull()
    return raw.where(ok)


def backfill_windows(raw: DataFrame, keys: Sequence[str] = PAIR,
                     length_s: int = WINDOW_SECONDS,
                     origin_epoch: int = WINDOW_ORIGIN_EPOCH) -> DataFrame:
    """Window means rebuilt from stored readings.  With an engine-only key
    the factory label is the first reading's, ties broken by row id."""
    return windows.window_means(complete_readings(raw), keys=keys, length_s=length_s,
                                origin_epoch=origin_epoch, arrival=("id",))


def finite(value: Column) -> Column:
    """The value, or null for NaN and infinities."""
    return F.when(F.abs(value) < float("inf"), value)


def hourly_series(raw: DataFrame) -> DataFrame:
    """A row for every hour between an engine's first and last reading.

    Metrics are hourly means of finite values.  An hour without any takes the
    value on the straight line between the nearest hours on both sides that have
    one, and ``filled`` names the metrics concerned; with one side only it stays
    null.  Readings are reduced to hours first, so what is ordered per engine
    grows with its lifetime, not with its readings.
    """
    keys = ("factory_id", "engine_id")
    hourly = raw.where("timestamp is not null").groupBy(*keys, F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count("*").alias("readings"), *[F.avg(finite(F.col(m))).alias(m) for m in METRICS])
    forward, backward = (Window.partitionBy(*keys).orderBy(o) for o in (F.asc("hour"), F.desc("hour")))
    hour = F.expr("interval 1 hour")
    until = F.coalesce(F.lead("hour").over(forward) - hour, F.col("hour"))
    every = hourly.withColumn("until", until).select(
        *keys, "readings", *METRICS, F.posexplode(F.sequence("hour", "until", hour)).alias("gap", "hour"))
    measured = every.select(*keys, "hour", F.when(F.col("gap") == 0, F.col("readings")).otherwise(0).alias("readings"),
                            *[F.when(F.col("gap") == 0, F.col(m)).alias(m) for m in METRICS])

    def known(metric: str) -> Column:
        return F.when(F.col(metric).isNotNull(), F.struct(F.unix_seconds("hour").alias("at"), F.col(metric).alias("value")))

    around = measured.select("*", *[F.last(known(m), ignorenulls=True).over(order).alias(f"{side}_{m}")
                                    for side, order in (("before", forward), ("after", backward)) for m in METRICS])

    def between(metric: str) -> Column:
        a, b = F.col(f"before_{metric}"), F.col(f"after_{metric}")
        share = (F.unix_seconds("hour") - a["at"]) / (b["at"] - a["at"])
        line = a["value"] * (1 - share) + b["value"] * share
        low, high = F.least(a["value"], b["value"]), F.greatest(a["value"], b["value"])
        return F.when(a.isNotNull() & b.isNotNull(), F.greatest(low, F.least(high, line)))  # rounding must not leave the range

    filled = F.array_compact(F.array(*[F.when(F.col(m).isNull() & between(m).isNotNull(), m) for m in METRICS]))
    return around.select(*keys, "hour", "readings", *[F.coalesce(m, F.when(F.col(m).isNull(), between(m))).alias(m) for m in METRICS],
                         filled.alias("filled"))


def metric_values(readings: DataFrame, *columns: str) -> DataFrame:
    """A row (``metric``, ``value``) for each metric of each reading."""
    each = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])
    return readings.select(*columns, F.inline(each))


def metric_baselines(raw: DataFrame, min_values: int = 10) -> DataFrame:
    """Mean and standard deviation of each engine's metrics over their finite
    values; only metrics that vary and have at least ``min_values`` of them."""
    values = metric_values(raw, "factory_id", "engine_id").withColumn("value", finite(F.col("value"))).where("value is not null")
    return values.groupBy("factory_id", "engine_id", "metric").agg(
        F.avg("value").alias("baseline_mean"), F.stddev_pop("value").alias("baseline_stddev"),
        F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"),
    ).where((F.col("n") >= min_values) & (F.col("low") < F.col("high"))).drop("n", "low", "high")
