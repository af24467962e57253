"""Jobs over the stored raw table: ``job(spark, tables_dir, ...) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginewatch import session
from enginewatch.config import DEFAULT_TOPICS, VIBRATION_ALARM
from enginewatch.operators import history as H
from enginewatch.operators import reconcile, repair
from enginewatch.sources import sinks
from enginewatch.sources.tables import read_table
from enginewatch.streaming import batches


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_history")


def engine_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily exhaust-temperature and vibration statistics per engine."""
    return H.daily_stats(raw(spark, tables_dir))


def vibration_spikes(spark: SparkSession, tables_dir: str,
                     threshold: float = VIBRATION_ALARM) -> DataFrame:
    """Readings at or above the vibration alarm, with the previous reading."""
    return H.vibration_spikes(raw(spark, tables_dir), threshold)


def engine_activity_sessions(spark: SparkSession, tables_dir: str, gap_s: int = 60) -> DataFrame:
    """Activity sessions per engine, split at silences longer than ``gap_s``."""
    return H.activity_sessions(raw(spark, tables_dir), gap_s)


def exhaust_zscore_anomalies(spark: SparkSession, tables_dir: str, z_min: float = 4.0) -> DataFrame:
    """Readings whose exhaust temperature is ``z_min`` deviations off the engine mean."""
    return H.exhaust_zscores(raw(spark, tables_dir), z_min)


def exhaust_drift_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares exhaust-temperature slope per engine, in degrees per hour."""
    return H.exhaust_drift(raw(spark, tables_dir))


def top_hot_engines(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k engines with the highest mean exhaust temperature."""
    return H.top_hot_engines(raw(spark, tables_dir), k)


def rpm_exhaust_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of rpm and exhaust temperature per engine."""
    return H.rpm_exhaust_correlation(raw(spark, tables_dir))


def engine_rank_in_factory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engines ranked by mean vibration within their factory."""
    return H.rank_in_factory(raw(spark, tables_dir))


def exhaust_ewma(spark: SparkSession, tables_dir: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially smoothed exhaust temperature, reading by reading."""
    return H.exhaust_ewma(raw(spark, tables_dir), alpha)


def trailing_minute_vibration(spark: SparkSession, tables_dir: str, range_s: int = 60) -> DataFrame:
    """Each reading's trailing one-minute mean vibration for its engine."""
    return H.trailing_vibration(raw(spark, tables_dir), range_s)


def approx_exhaust_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate exhaust-temperature median, p95 and p99 per engine."""
    return H.exhaust_quantiles(raw(spark, tables_dir))


def raw_history_restart_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that a consumer restart inserted again under a new id."""
    return H.restart_duplicates(raw(spark, tables_dir))


def dedupe_raw_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw table without restart re-inserts; returns the written table."""
    out_dir = out_dir or session.fresh_dir(spark, "dedupe-raw")
    path = f"{out_dir}/raw_clean"
    cleaned = H.dedupe(raw(spark, tables_dir))
    sinks.write_table(cleaned, path, mode="errorifexists")
    return spark.read.parquet(path).select(*cleaned.columns)


def raw_history_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with a missing event time or metric, and which columns are null."""
    return H.quality_flags(raw(spark, tables_dir))


def factory_engine_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every factory and engine in stored history with first and last reading."""
    return H.inventory(raw(spark, tables_dir))


def engine_data_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of 10 s windows holding at least one reading, per engine."""
    return H.data_availability(raw(spark, tables_dir))


def factory_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-factory volume, engines, exhaust, spikes, nulls and re-inserts."""
    return H.daily_health(raw(spark, tables_dir))


def hourly_engine_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means and extremes per factory and engine."""
    return H.hourly_rollup(raw(spark, tables_dir))


def fill_hourly_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless hourly series of every engine, for charts and forecasts."""
    return H.hourly_series(raw(spark, tables_dir))


def backfill_windows_from_raw_history(spark: SparkSession, tables_dir: str,
                                      out_dir: str | None = None) -> DataFrame:
    """Rebuild 10 s window aggregates per factory and engine from the raw table
    and store them under ``out_dir``, replacing the days that they cover.

    Each run writes its days anew and readers take the newest version of every
    day.  A rerun thus adds no window and corrects those whose readings changed,
    and readers of the older version are not disturbed.
    """
    aggs = H.backfill_windows(raw(spark, tables_dir))
    table = f"{out_dir or session.fresh_dir(spark, 'backfill')}/aggregates"
    rows = aggs.withColumn("day", F.to_date("window_start"))
    batches.write_once(spark, rows, table, len(batches.committed_attempts(spark, table)), partition_by=("day",))
    versions = batches.read(spark, table, schema=rows.schema)
    newest = versions.groupBy("day").agg(F.max("batch").alias("batch"))
    return versions.join(newest, ["day", "batch"]).select(*aggs.columns)


def reconcile_aggregates_with_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored window aggregates against a recomputation from the raw table."""
    return reconcile.reconcile(
        raw(spark, tables_dir), read_table(spark, tables_dir, "window_history"),
        factories=DEFAULT_TOPICS,
    )


def rebuild_aggregate_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair the aggregate table: windows are recomputed per factory and engine where
    the raw table has their readings and kept where it has not.

    Writes the new table with ids in order of time, and to ``quarantine`` the
    stored rows that break the table's contract, with the rule they break.
    """
    out_dir = out_dir or session.fresh_dir(spark, "rebuilt-aggregates")
    kept, refused = repair.usable_windows(read_table(spark, tables_dir, "window_history"))
    sinks.write_table(refused, f"{out_dir}/quarantine", partition_by=("violation",))
    rebuilt = sinks.stage(spark, repair.rebuild_windows(raw(spark, tables_dir), kept), "rebuilt-windows")
    hour = F.floor(F.col("window_id") / 360)
    sinks.write_table(sinks.with_gapless_ids(rebuilt, ("window_id", "factory_id", "engine_id"), hour), f"{out_dir}/aggregates")
    return spark.read.parquet(f"{out_dir}/aggregates")
