"""Consumer jobs over the broker log: decode, store raw readings, window.

Each public function here is a runnable job of the form
``job(spark, tables_dir, ...) -> DataFrame``.  ``tables_dir`` is the folder
holding the Parquet tables; outputs that a job must store go to a fresh
folder below the session's checkpoint root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginewatch import session
from enginewatch.config import (
    ARRIVAL_ORDER,
    DEFAULT_TOPICS,
    LATENESS_SECONDS,
    METRICS,
    WINDOW_ORIGIN_EPOCH,
)
from enginewatch.operators import contract, decode, windows
from enginewatch.sources import sinks
from enginewatch.sources.tables import read_topics

RAW_COLUMNS = ("id", "topic", "partition", "offset", "factory_id", "engine_id", "timestamp") + METRICS
REJECT_COLUMNS = ("topic", "partition", "offset", "reason", "value")
RAW_SCHEMA = ("id bigint, topic string, partition int, offset bigint, factory_id string, "
              "engine_id string, timestamp timestamp, "
              + ", ".join(f"{m} double" for m in METRICS))
REJECT_SCHEMA = "topic string, partition int, offset bigint, reason string, value binary"
AGGREGATE_COLUMNS = (
    "factory_id", "engine_id", "window_id", "window_start", "window_end", "watermark",
    *[f"avg_{m}" for m in METRICS], "batch_size",
)


def accepted(spark: SparkSession, tables_dir: str,
             topics: Sequence[str] | None = DEFAULT_TOPICS) -> DataFrame:
    """Accepted readings of the chosen topics (all topics when None), with
    their message coordinates and broker time."""
    msgs = read_topics(spark, tables_dir, topics)
    return decode.accepted_readings(msgs).select(
        *ARRIVAL_ORDER, *decode.READING_COLUMNS
    )


def write_raw(spark: SparkSession, readings: DataFrame, raw_path: str) -> None:
    """Append readings to the raw table with ids increasing in arrival order.

    The table is partitioned by factory and event date, so per-factory and
    per-day readers prune folders.
    """
    rows = readings.select(
        "msg_timestamp", "topic", "partition", "offset", *decode.READING_COLUMNS,
        F.to_date("timestamp").alias("date"),
    )
    sinks.append_with_ids(spark, rows, raw_path, order=ARRIVAL_ORDER,
                          partition_by=("factory_id", "date"))


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path).select(*RAW_COLUMNS)


def write_aggregates(spark: SparkSession, aggregates: DataFrame, path: str) -> None:
    """Append window aggregates with ids increasing in window order."""
    sinks.append_with_ids(spark, contract.checked(aggregates.select(*AGGREGATE_COLUMNS), "aggregate"), path,
                          order=("window_id", "engine_id"))


def consume_raw_readings_batch(spark: SparkSession, tables_dir: str,
                         topics: Sequence[str] = DEFAULT_TOPICS,
                         out_dir: str | None = None) -> DataFrame:
    """The consumer as one batch job: decode the chosen topics, append
    accepted readings to the raw table with row ids, write rejects with
    their reason.  Returns the stored raw table.  The restartable form is
    ``streaming.consumer.consume_raw_readings``.
    """
    out_dir = out_dir or session.fresh_dir(spark, "consume-raw")
    msgs = read_topics(spark, tables_dir, topics)
    write_raw(spark, decode.accepted_readings(msgs), f"{out_dir}/raw")
    sinks.write_table(decode.rejected_messages(msgs).select(*REJECT_COLUMNS),
                      f"{out_dir}/rejects", partition_by=("topic",), mode="append")
    return read_raw(spark, f"{out_dir}/raw")


def message_rejects(spark: SparkSession, tables_dir: str,
                    topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """Every consumed message that cannot be stored, with its first reason."""
    msgs = read_topics(spark, tables_dir, topics)
    return decode.rejected_messages(msgs).select(*REJECT_COLUMNS)


def window_aggregates(spark: SparkSession, tables_dir: str,
                      topics: Sequence[str] = DEFAULT_TOPICS,
                      out_dir: str | None = None) -> DataFrame:
    """10 s window means keyed by engine only, labelled with the factory of
    the first reading; appended to the aggregate table with row ids."""
    aggs = windows.window_means(accepted(spark, tables_dir, topics), keys=("engine_id",))
    out_dir = out_dir or session.fresh_dir(spark, "window-aggregates")
    path = f"{out_dir}/aggregates"
    write_aggregates(spark, aggs, path)
    return spark.read.parquet(path).select(*AGGREGATE_COLUMNS)


def window_aggregates_by_factory(spark: SparkSession, tables_dir: str,
                                 topics: Sequence[str] | None = None) -> DataFrame:
    """10 s window means keyed by factory and engine (all topics by default)."""
    return windows.window_means(
        accepted(spark, tables_dir, topics), keys=("factory_id", "engine_id")
    ).select(*AGGREGATE_COLUMNS)


def minute_window_aggregates(spark: SparkSession, tables_dir: str,
                             length_s: int = 60,
                             origin_epoch: int = WINDOW_ORIGIN_EPOCH) -> DataFrame:
    """Window means per factory and engine with a longer window length."""
    out = windows.window_means(
        accepted(spark, tables_dir, None), keys=("factory_id", "engine_id"),
        length_s=length_s, origin_epoch=origin_epoch, with_watermark=False,
    )
    return out


def flagged_readings(spark: SparkSession, tables_dir: str,
                     topics: Sequence[str] = DEFAULT_TOPICS,
                     delay_s: int = LATENESS_SECONDS) -> DataFrame:
    """Accepted readings with ``key_clock`` and ``late`` under the per-engine
    event clock.  The decoded readings are staged once, because the clock's
    segmented scan reads its input twice."""
    readings = sinks.stage(spark, accepted(spark, tables_dir, topics), "decoded-readings")
    return windows.flag_late(readings, key="engine_id", delay_s=delay_s)


def late_readings_per_key(spark: SparkSession, tables_dir: str,
                          topics: Sequence[str] = DEFAULT_TOPICS,
                          delay_s: int = LATENESS_SECONDS) -> DataFrame:
    """Each consumed reading flagged on time or late under its engine's clock;
    the late readings are also written to their own table."""
    flagged = flagged_readings(spark, tables_dir, topics, delay_s).select(
        "topic", "partition", "offset", "engine_id", "timestamp", "key_clock", "late"
    )
    flagged.where(F.col("late")).write.mode("errorifexists").parquet(
        session.fresh_dir(spark, "late-readings"))
    return flagged


def on_time_readings(spark: SparkSession, tables_dir: str,
                     topics: Sequence[str] = DEFAULT_TOPICS,
                     delay_s: int = LATENESS_SECONDS) -> DataFrame:
    flagged = flagged_readings(spark, tables_dir, topics, delay_s)
    return flagged.where(~F.col("late")).drop("late", "key_clock")


def late_rate_by_engine(spark: SparkSession, tables_dir: str,
                        topics: Sequence[str] = DEFAULT_TOPICS,
                        delay_s: int = LATENESS_SECONDS) -> DataFrame:
    """Share of each engine's readings that its event clock leaves out."""
    flagged = flagged_readings(spark, tables_dir, topics, delay_s)
    lateness = (F.unix_micros(F.col("key_clock")) + F.lit(delay_s * 1_000_000)
                - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    out = flagged.groupBy("engine_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.max(F.when(F.col("late"), lateness)).alias("max_lateness_s"),
    )
    return out.select(
        "engine_id", "readings", "late",
        (F.col("late") / F.col("readings")).alias("late_share"), "max_lateness_s",
    )


def on_time_window_aggregates(spark: SparkSession, tables_dir: str,
                                        topics: Sequence[str] = DEFAULT_TOPICS,
                                        delay_s: int = LATENESS_SECONDS) -> DataFrame:
    """Window means over the on-time readings only (late ones stay raw)."""
    on_time = on_time_readings(spark, tables_dir, topics, delay_s)
    return windows.window_means(on_time, keys=("engine_id",)).select(*AGGREGATE_COLUMNS)


def trace_windows(spark: SparkSession, tables_dir: str,
                  topics: Sequence[str] = DEFAULT_TOPICS,
                  delay_s: int = LATENESS_SECONDS,
                  out_dir: str | None = None) -> DataFrame:
    """Each closed engine window with its on-time readings in order, written
    as JSON lines."""
    on_time = on_time_readings(spark, tables_dir, topics, delay_s)
    traced = windows.collect_windows(on_time, keys=("engine_id",))
    out_dir = out_dir or session.fresh_dir(spark, "trace-windows")
    traced.write.mode("append").json(f"{out_dir}/trace")
    return traced


def mixed_factory_windows(spark: SparkSession, tables_dir: str,
                          topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """Engine-keyed windows whose readings come from two or more factories."""
    df = accepted(spark, tables_dir, topics).withColumn(
        "window_id", windows.window_number(F.col("timestamp"))
    )
    first = F.min_by(F.col("factory_id"),
                     F.struct(F.col("timestamp"), *[F.col(c) for c in ARRIVAL_ORDER]))
    out = df.groupBy("engine_id", "window_id").agg(
        F.count_distinct("factory_id").alias("factories"),
        first.alias("first_factory"),
        F.count(F.lit(1)).cast("int").alias("batch_size"),
    )
    return out.where(F.col("factories") >= 2)


def shared_engine_ids(spark: SparkSession, tables_dir: str,
                      topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """Engine ids used by more than one factory on the consumed topics.

    Pre-aggregated to one row per (engine, factory) before the per-engine
    step, so the factory array is bounded by the number of factories.
    """
    per_pair = accepted(spark, tables_dir, topics).groupBy("engine_id", "factory_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = per_pair.groupBy("engine_id").agg(
        F.sort_array(F.collect_list("factory_id")).alias("factories"),
        F.sum("n").alias("readings"),
    )
    return out.where(F.size("factories") >= 2)


def missing_windows_per_engine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty 10 s windows between each engine's first and last window."""
    df = accepted(spark, tables_dir, None).select(
        "factory_id", "engine_id", windows.window_number(F.col("timestamp")).alias("w")
    )
    out = df.groupBy("factory_id", "engine_id").agg(
        F.min("w").alias("first_window"), F.max("w").alias("last_window"),
        F.count_distinct("w").alias("present"),
    )
    return out.withColumn(
        "missing", F.col("last_window") - F.col("first_window") + 1 - F.col("present")
    )
