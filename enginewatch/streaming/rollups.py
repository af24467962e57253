"""Minute, hour and day means of every engine, kept current by scheduled runs.

A run takes the messages that no earlier run took and adds their sums and
counts to the stored periods they belong to, however late they are.  Means
come from the stored sums, so they equal one computation over the whole log.

How far each topic and partition has been read is stored before a run touches
the rollups.  A run that failed midway is repeated with the same messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginewatch import session
from enginewatch.config import METRICS
from enginewatch.operators import decode
from enginewatch.sources.tables import read_topics
from enginewatch.streaming import batches
from enginewatch.streaming.state import KeyedState

LEVELS = ("minute", "hour", "day")
PERIOD = ("level", "factory_id", "engine_id", "period_start")
SUMS = ("level string, factory_id string, engine_id string, period_start timestamp, readings bigint, "
        + ", ".join(f"{m} double" for m in METRICS) + ", runs int, last_run timestamp")
PROGRESS = "topic string, partition int, through bigint, run_at timestamp"


def period_sums(readings: DataFrame) -> DataFrame:
    """Counts and sums of each engine's minutes, hours and days; the longer periods
    are added up from the minutes."""
    totals = [F.sum(c).alias(c) for c in ("readings", *METRICS)]
    minutes = (readings.select("factory_id", "engine_id", F.date_trunc("minute", "timestamp").alias("minute"),
                               F.lit(1).cast("long").alias("readings"), *METRICS)
               .groupBy("factory_id", "engine_id", "minute").agg(*totals))
    periods = F.array(*[F.struct(F.lit(level).alias("level"), F.date_trunc(level, "minute").alias("period_start")) for level in LEVELS])
    return minutes.select("*", F.inline(periods)).groupBy(*PERIOD).agg(*totals)


def claim(spark: SparkSession, messages: DataFrame, table: str, run: int, run_at: dt.datetime) -> DataFrame:
    """The messages that belong to a run: appended before ``run_at`` and not taken
    by an earlier run.  ``run_at`` is the time that the run's progress names.

    A message counts as taken if it was in the log when an earlier run looked and had a time
    before that run's.  The filter on plain columns reaches the scan, so old parts
    of the log are not read again (unless topics have unequal numbers of partitions).
    """
    before = batches.read_batch(spark, table, run - 1, PROGRESS)
    last_at, least, logs, topics, partitions = before.agg(
        F.max("run_at"), F.min("through"), F.count("*"), F.collect_set("topic"), F.collect_set("partition")).first()
    unread = messages
    if logs and logs == len(topics) * len(partitions):  # every other combination is new
        unread = messages.where((F.col("msg_timestamp") >= F.lit(last_at)) | (F.col("offset") > least)
                                | ~F.col("topic").isin(topics) | ~F.col("partition").isin(partitions))
    if not batches.committed(spark, table, run):
        ends = unread.groupBy("topic", "partition").agg(F.max("offset").alias("through"))
        ends = ends.union(before.select(*ends.columns)).groupBy("topic", "partition").agg(F.max("through").alias("through"))
        batches.write_once(spark, ends.withColumn("run_at", F.lit(run_at).cast("timestamp")), table, run)
    now = batches.read_batch(spark, table, run, PROGRESS)
    limits = now.join(before.select("topic", "partition", F.col("through").alias("done")), ["topic", "partition"], "left")
    is_new = F.col("done").isNull() | (F.col("offset") > F.col("done"))
    if last_at is not None:
        is_new = is_new | (F.col("msg_timestamp") >= F.lit(last_at))
    return unread.where(F.col("msg_timestamp") < F.lit(run_at)).join(F.broadcast(limits), ["topic", "partition"]).where(
        is_new & (F.col("offset") <= F.col("through"))).select(*messages.columns)


def refresh_rollups(spark: SparkSession, messages: DataFrame, out_dir: str, run_at: dt.datetime) -> None:
    """One scheduled run over the log of topic ``messages``.  ``run_at`` must not go back."""
    rollups, progress = stored_rollups(spark, out_dir), f"{out_dir}/progress"
    done = batches.newest_batch(spark, rollups.path)
    run = 0 if done is None else done + 1
    if batches.committed(spark, progress, run):  # finish the run that failed midway first
        run_at = batches.read_batch(spark, progress, run, PROGRESS).agg(F.max("run_at")).first()[0] or run_at
    # What arrived in an hour lies close together in the log, so it is dealt out before it is decoded.
    claimed = claim(spark, messages, progress, run, run_at).repartition(
        4 * spark.sparkContext.defaultParallelism, "topic", "partition", "offset")
    added = period_sums(decode.accepted_readings(claimed))
    before = rollups.before(run)
    totals = [(F.col(f"a.{c}") + F.coalesce(f"b.{c}", F.lit(0))).alias(c) for c in ("readings", *METRICS)]
    merged = added.alias("a").join(before.alias("b"), list(PERIOD), "left").select(
        *PERIOD, *totals, (F.coalesce("b.runs", F.lit(0)) + 1).alias("runs"), F.lit(run_at).cast("timestamp").alias("last_run"))
    rollups.change(run, merged)


def stored_rollups(spark: SparkSession, out_dir: str) -> KeyedState:
    return KeyedState(spark, f"{out_dir}/rollups", PERIOD, SUMS)


def read_rollups(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored means of all periods."""
    rollups = stored_rollups(spark, out_dir)
    done = batches.newest_batch(spark, rollups.path)
    return rollups.after(-1 if done is None else done).select(
        *PERIOD, "readings", *[(F.col(m) / F.col("readings")).alias(f"avg_{m}") for m in METRICS], "runs", "last_run")


def scheduled_rollup_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the refresh for every full hour that the broker log spans, as a scheduler
    would have done, and return the rollups."""
    out_dir = out_dir or session.fresh_dir(spark, "rollups")
    messages = read_topics(spark, tables_dir)
    first, last = messages.agg(*[f(F.unix_seconds(F.date_trunc("hour", "msg_timestamp"))) for f in (F.min, F.max)]).first()
    for hour in range(first, last + 1, 3600) if first is not None else ():
        refresh_rollups(spark, messages, out_dir, dt.datetime.fromtimestamp(hour + 3600, dt.timezone.utc))
    return read_rollups(spark, out_dir)
