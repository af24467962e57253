"""Dashboard jobs over the stored aggregate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginewatch import session
from enginewatch.config import DEFAULT_FACTORY, WINDOW_ORIGIN_EPOCH, WINDOW_SECONDS
from enginewatch.operators import history, snapshot, windows
from enginewatch.sources.tables import read_table


def read_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored aggregate table."""
    return read_table(spark, tables_dir, "window_history")


def latest_snapshot(spark: SparkSession, tables_dir: str, factory: str = DEFAULT_FACTORY) -> DataFrame:
    """For one factory, each engine's most recent stored window aggregate."""
    return snapshot.latest_snapshot(read_aggregates(spark, tables_dir), factory)


def latest_snapshot_all_factories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored window aggregate for every factory and engine."""
    return snapshot.latest_all_factories(read_aggregates(spark, tables_dir))


def snapshot_json(spark: SparkSession, tables_dir: str, factory: str = DEFAULT_FACTORY) -> DataFrame:
    """The dashboard API document for one factory."""
    return snapshot.snapshot_json(spark, read_aggregates(spark, tables_dir), factory)


def engine_cards(spark: SparkSession, tables_dir: str, factory: str = DEFAULT_FACTORY,
                 out_dir: str | None = None) -> DataFrame:
    """The dashboard's engine cards as a report table, written once per refresh."""
    cards = snapshot.engine_cards(snapshot.latest_snapshot(read_aggregates(spark, tables_dir), factory))
    out_dir = out_dir or session.fresh_dir(spark, "engine-cards")
    cards.write.mode("errorifexists").parquet(f"{out_dir}/cards")
    return spark.read.parquet(f"{out_dir}/cards")


def label_windows(spark: SparkSession, tables_dir: str,
                  length_s: int = WINDOW_SECONDS, origin_epoch: int = WINDOW_ORIGIN_EPOCH) -> DataFrame:
    """Real window bounds of every stored aggregate row."""
    return windows.label_windows(read_aggregates(spark, tables_dir), length_s, origin_epoch)


def stale_engines(spark: SparkSession, tables_dir: str, max_age_s: int = 60) -> DataFrame:
    """Engines whose latest window ends more than ``max_age_s`` before the
    newest window of the table.

    The newest window end is a one-row global aggregate joined to the
    per-engine aggregate (a broadcast of one row).
    """
    df = read_aggregates(spark, tables_dir).where(F.col("watermark").isNotNull())
    _, end = windows.window_bounds(windows.whole_epoch_seconds(F.col("watermark")))
    df = df.select("factory_id", "engine_id", end.alias("window_end"))
    per_engine = df.groupBy("factory_id", "engine_id").agg(F.max("window_end").alias("last_window_end"))
    newest = df.agg(F.max("window_end").alias("newest"))
    joined = per_engine.crossJoin(F.broadcast(newest))
    age = history.seconds_between(F.col("newest"), F.col("last_window_end"))
    return joined.select("factory_id", "engine_id", "last_window_end", age.alias("age_s")).where(
        F.col("age_s") > F.lit(max_age_s)
    )


def aggregate_replay_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored aggregate rows that a consumer restart inserted again."""
    return history.restart_duplicates(read_aggregates(spark, tables_dir))
