"""Structured Streaming consumer jobs over the broker log.

Every job reads the log as a stream (a landing folder of Parquet files here;
``sources.kafka_topics`` on a live broker), keeps its progress in a
checkpoint, and writes each micro-batch exactly once.  A job function runs
until all input available at start has been processed (``availableNow``),
which is also how a scheduled incremental run behaves; ``trigger`` can be
replaced with a processing-time trigger for a continuously running job.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enginewatch import session
from enginewatch.config import ARRIVAL_ORDER, DEFAULT_TOPICS, METRICS, VIBRATION_ALARM
from enginewatch.operators import decode, history
from enginewatch.plans.consumer import RAW_COLUMNS, RAW_SCHEMA, REJECT_COLUMNS, REJECT_SCHEMA
from enginewatch.sources import sinks
from enginewatch.sources.tables import read_table, table_path
from enginewatch.streaming import batches, sources


def topic_stream(spark: SparkSession, tables_dir: str, topics: Sequence[str] | None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The broker log as a stream, restricted to ``topics`` (all when None).

    Decoding is CPU-bound, and a landing folder may hold few large files per
    micro-batch, so the batch is spread round-robin over the cluster's
    cores before decoding.  (A Kafka source gets the same effect without a
    shuffle from its ``minPartitions`` option.)
    """
    df = sources.parquet_stream(spark, table_path(tables_dir, "broker_messages"), max_files_per_trigger)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df.repartition(spark.sparkContext.defaultParallelism)


def store_messages(spark: SparkSession, messages: DataFrame, batch_id: int, out_dir: str,
                   arrival: Sequence[str] = ARRIVAL_ORDER, reject_columns: Sequence[str] = REJECT_COLUMNS) -> None:
    """Decode a batch of messages once: accepted readings go to ``<out>/raw``
    (ids increasing in order of ``arrival``, partitioned by factory and date), rejects
    with their reason to ``<out>/rejects``.  No lateness rule applies here."""
    decoded = decode.decode_messages(messages).persist()
    accepted = decoded.where(F.col("reason").isNull()).select(
        *arrival, *decode.READING_COLUMNS, F.to_date("timestamp").alias("date"))
    batches.append_with_ids(spark, accepted, arrival, f"{out_dir}/raw", batch_id, partition_by=("factory_id", "date"))
    rejects = decoded.where(F.col("reason").isNotNull()).select(*reject_columns)
    batches.write_once(spark, rejects, f"{out_dir}/rejects", batch_id, partition_by=("topic",))
    decoded.unpersist()


def raw_consumer(spark: SparkSession, messages: DataFrame, out_dir: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start the raw branch over any stream of topic messages."""
    return (
        messages.writeStream.foreachBatch(lambda batch, batch_id: store_messages(spark, batch, batch_id, out_dir))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/raw")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_raw_consumer(spark: SparkSession, tables_dir: str, out_dir: str,
                     topics: Sequence[str] = DEFAULT_TOPICS,
                     max_files_per_trigger: int | None = None) -> None:
    q = raw_consumer(spark, topic_stream(spark, tables_dir, topics, max_files_per_trigger), out_dir)
    q.awaitTermination()


def read_raw(spark: SparkSession, out_dir: str) -> DataFrame:
    return batches.read(spark, f"{out_dir}/raw", RAW_COLUMNS, RAW_SCHEMA)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return batches.read(spark, f"{out_dir}/rejects", REJECT_COLUMNS, REJECT_SCHEMA)


def consume_raw_readings(spark: SparkSession, tables_dir: str,
                         topics: Sequence[str] = DEFAULT_TOPICS,
                         out_dir: str | None = None) -> DataFrame:
    """Whole consumer job: read the chosen topics, decode and validate each
    message, append accepted readings to the raw table with row ids and
    rejects with their reason, keeping progress in a checkpoint so a
    restart adds no row twice.  Returns the raw table."""
    out_dir = out_dir or session.fresh_dir(spark, "consume-raw")
    run_raw_consumer(spark, tables_dir, out_dir, topics)
    return read_raw(spark, out_dir)


def stream_raw_sink(spark: SparkSession, tables_dir: str,
                    topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """Streaming raw branch; returns the raw table once the stream is drained."""
    out_dir = session.fresh_dir(spark, "stream-raw")
    run_raw_consumer(spark, tables_dir, out_dir, topics)
    return read_raw(spark, out_dir)


def stream_message_rejects(spark: SparkSession, tables_dir: str,
                           topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """Streaming rejects branch; returns the rejects table once drained."""
    out_dir = session.fresh_dir(spark, "stream-rejects")
    run_raw_consumer(spark, tables_dir, out_dir, topics)
    return read_rejects(spark, out_dir)


def consumer_restart_resume(spark: SparkSession, tables_dir: str,
                            topics: Sequence[str] = DEFAULT_TOPICS,
                            out_dir: str | None = None, whole_batches: int = 0,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stop the raw consumer in the middle of a batch, then let it finish.

    It reads file by file and is stopped once ``whole_batches`` are done and the
    next has begun.  The second run repeats the batch that was cut off, so the
    raw table equals one uninterrupted run: no row twice, ids unique.  It takes
    ``max_files_per_trigger`` of the other files at a time, or all at once.
    """
    out_dir = out_dir or session.fresh_dir(spark, "consumer-restart")
    query = raw_consumer(spark, topic_stream(spark, tables_dir, topics, max_files_per_trigger=1), out_dir)
    while query.isActive and not session.path_exists(spark, f"{out_dir}/_checkpoints/raw/offsets/{whole_batches}"):
        time.sleep(0.05)
    query.stop()
    run_raw_consumer(spark, tables_dir, out_dir, topics, max_files_per_trigger)
    return read_raw(spark, out_dir)


def stream_vibration_alerts(spark: SparkSession, tables_dir: str,
                            threshold: float = VIBRATION_ALARM, out_dir: str | None = None) -> DataFrame:
    """Every accepted reading at or above the vibration alarm, from all
    topics, appended exactly once by the file sink.

    Like the other streams below, a run with the same ``out_dir`` reads new messages only.
    """
    out_dir = out_dir or session.fresh_dir(spark, "vibration-alerts")
    readings = decode.accepted_readings(topic_stream(spark, tables_dir, None))
    alerts = readings.where(F.col("vibration") >= F.lit(threshold)).select(
        "topic", "partition", "offset", "factory_id", "engine_id", "timestamp", "vibration"
    )
    q = (
        alerts.writeStream.format("parquet")
        .option("path", f"{out_dir}/alerts")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/alerts")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(alerts.schema).parquet(f"{out_dir}/alerts")


def stream_baseline_alerts(spark: SparkSession, tables_dir: str, z_min: float = 4.0, min_values: int = 10,
                           out_dir: str | None = None) -> DataFrame:
    """Every metric of a live reading that is at least ``z_min`` standard
    deviations off its engine's stored history, from all topics, appended
    exactly once by the file sink.  The baselines are computed once per run."""
    out_dir = out_dir or session.fresh_dir(spark, "baseline-alerts")
    baselines = sinks.stage(spark, history.metric_baselines(read_table(spark, tables_dir, "raw_history"), min_values), "baselines")
    readings = decode.accepted_readings(topic_stream(spark, tables_dir, None))
    values = history.metric_values(readings, "topic", "partition", "offset", "factory_id", "engine_id", "timestamp")
    z = (F.col("value") - F.col("baseline_mean")) / F.col("baseline_stddev")
    alerts = values.join(baselines, ["factory_id", "engine_id", "metric"]).withColumn("z", z).where(F.abs("z") >= z_min).select(
        *values.columns, "baseline_mean", "baseline_stddev", "z")
    (alerts.writeStream.format("parquet").option("path", f"{out_dir}/alerts")
     .option("checkpointLocation", f"{out_dir}/_checkpoints/alerts").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(alerts.schema).parquet(f"{out_dir}/alerts")


def acceptance(messages: DataFrame) -> DataFrame:
    return decode.decode_messages(messages).select(
        "topic", "msg_timestamp", F.col("reason").isNull().alias("ok")
    )


def stream_topic_traffic(spark: SparkSession, tables_dir: str, delay_s: int = 60, out_dir: str | None = None) -> DataFrame:
    """Messages, accepted and rejected per topic and broker-time minute.

    A watermark on broker time closes each minute once, in append mode.
    When the input is drained, the minutes still open are counted by one
    final batch step over exactly those minutes (the ones ending after the
    final watermark), so every minute is returned once.  A later run closes them.
    """
    out_dir = out_dir or session.fresh_dir(spark, "topic-traffic")
    stream = topic_stream(spark, tables_dir, None)
    flagged = acceptance(stream)
    windowed = (
        flagged.withWatermark("msg_timestamp", f"{int(delay_s)} seconds")
        .groupBy("topic", F.window("msg_timestamp", "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("ok"), 1)).alias("accepted"),
        )
        .select("topic", F.col("w.start").alias("minute"), "messages", "accepted",
                (F.col("messages") - F.col("accepted")).alias("rejected"))
    )
    (
        windowed.writeStream.format("parquet").outputMode("append")
        .option("path", f"{out_dir}/traffic/closed_by_watermark")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/traffic")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    emitted = spark.read.schema(windowed.schema).parquet(f"{out_dir}/traffic/closed_by_watermark")
    messages = spark.read.parquet(table_path(tables_dir, "broker_messages"))
    newest = F.max("msg_timestamp") - F.make_dt_interval(mins=F.lit(1), secs=F.lit(int(delay_s)))
    # The stream has closed every minute that ended before its clock, the newest time less the delay.
    messages = messages.join(F.broadcast(messages.agg(newest.alias("open_after"))), F.col("msg_timestamp") > F.col("open_after"))
    remaining = (
        acceptance(messages)
        .withColumn("minute", F.date_trunc("minute", "msg_timestamp"))
        .groupBy("topic", "minute")
        .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("ok"), 1)).alias("accepted"))
        .withColumn("rejected", F.col("messages") - F.col("accepted"))
        .join(emitted.select("topic", "minute"), on=["topic", "minute"], how="left_anti")
    )
    columns = ("topic", "minute", "messages", "accepted", "rejected")
    return emitted.select(*columns).union(sinks.stage(spark, remaining.select(*columns), "open-minutes"))


CURRENT_STATE = "factory_id string, engine_id string, timestamp timestamp, " + ", ".join(f"{m} double" for m in METRICS)
ARRIVAL = "msg_timestamp timestamp, topic string, partition int, offset bigint"


def stream_latest_reading_per_engine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each factory engine's newest reading, kept current as messages arrive.

    Every batch merges its readings into the state table that the batch before
    left and writes the next one, with a row per factory and engine.  Readers
    take the newest; a late reading never replaces a newer one.
    """
    out_dir = out_dir or session.fresh_dir(spark, "latest-reading")
    table, schema = f"{out_dir}/current", f"{CURRENT_STATE}, {ARRIVAL}"
    columns = [*decode.READING_COLUMNS, *ARRIVAL_ORDER]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = decode.accepted_readings(batch).select(*columns).union(
            batches.read_batch(spark, table, batch_id - 1, schema).select(*columns))
        newest = F.max_by(F.struct(*columns), F.struct("timestamp", *ARRIVAL_ORDER)).alias("r")
        batches.write_once(spark, rows.groupBy("factory_id", "engine_id").agg(newest).select("r.*"), table, batch_id)

    checkpoint = f"{out_dir}/_checkpoints/latest"
    (topic_stream(spark, tables_dir, None).writeStream.foreachBatch(upsert)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return batches.read_batch(spark, table, batches.last_committed_batch(spark, checkpoint), schema).select(
        *decode.READING_COLUMNS)
