"""Monitoring jobs over the broker log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from enginewatch.plans.consumer import accepted
from enginewatch.sources.tables import read_topics

_MICROS = 1_000_000


def retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose bytes repeat an earlier message of the same topic.

    The copy group is (topic, value); its original is the least
    (msg_timestamp, partition, offset).  Groups are a grouped aggregate
    (combined on every mapper, so a value retried millions of times costs
    one row per mapper) and are joined back on (topic, value) only for
    groups with a copy.
    """
    msgs = read_topics(spark, tables_dir, None).select(
        "topic", "partition", "offset", "msg_timestamp", "value"
    )
    first = F.min(F.struct("msg_timestamp", "partition", "offset"))
    msgs = msgs.withColumn("value", F.sha2("value", 256))  # short keys to shuffle
    groups = msgs.groupBy("topic", "value").agg(
        first.alias("_o"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") >= 2).drop("_n")
    tagged = msgs.join(groups, on=["topic", "value"])
    is_copy = F.struct("msg_timestamp", "partition", "offset") != F.col("_o")
    return tagged.where(is_copy).select(
        "topic", "partition", "offset",
        F.col("_o.partition").alias("original_partition"),
        F.col("_o.offset").alias("original_offset"),
    )


def arrival_delay_by_topic(spark: SparkSession, tables_dir: str, allowance_s: int = 10) -> DataFrame:
    """Per topic: delay from event time to broker arrival of accepted readings."""
    df = accepted(spark, tables_dir, None)
    delay = (F.unix_micros("msg_timestamp") - F.unix_micros("timestamp")) / F.lit(float(_MICROS))
    d = df.select("topic", delay.alias("d"))
    return d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.avg("d").alias("mean_delay_s"), F.min("d").alias("min_delay_s"),
        F.max("d").alias("max_delay_s"),
        F.count(F.when(F.col("d") > F.lit(allowance_s), 1)).alias("over_10s"),
    )


def traffic_per_factory_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted readings and distinct engines per factory and event minute."""
    df = accepted(spark, tables_dir, None).select(
        "factory_id", "engine_id", F.date_trunc("minute", "timestamp").alias("minute")
    )
    return df.groupBy("factory_id", "minute").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("engine_id").alias("engines")
    )


def approx_active_engines_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and distinct engines per event hour.

    Readings are first counted per hour and engine, combined on every mapper,
    which leaves so few rows that the engines are counted exactly.
    """
    engines = accepted(spark, tables_dir, None).groupBy(
        F.date_trunc("hour", "timestamp").alias("hour"), "factory_id", "engine_id").count()
    return engines.groupBy("hour").agg(
        F.sum("count").alias("readings"), F.count(F.lit(1)).alias("active_engines"))


def approx_top_engines_by_traffic(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k busiest (factory, engine) pairs by accepted readings.

    Counts are exact: a grouped count with map-side combining emits one row
    per pair, and a distributed top-k keeps k of them.
    """
    counts = accepted(spark, tables_dir, None).groupBy("factory_id", "engine_id").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.orderBy(F.col("count").desc(), "factory_id", "engine_id").limit(k)
