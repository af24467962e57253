"""End-to-end job: landed signed feed lines to the dashboard snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginewatch import session
from enginewatch.config import DEFAULT_FACTORY, DEFAULT_TOPICS, LATENESS_SECONDS, METRICS
from enginewatch.operators import decode, envelopes, scans, windows
from enginewatch.plans.consumer import REJECT_COLUMNS, write_aggregates
from enginewatch.plans.verification import MESSAGE_SCHEMA, classified
from enginewatch.sources import sinks

AVG = [f"avg_{m}" for m in METRICS]


def feed_to_snapshot(spark: SparkSession, tables_dir: str, factory: str = DEFAULT_FACTORY,
                     topics: Sequence[str] = DEFAULT_TOPICS, delay_s: int = LATENESS_SECONDS,
                     out_dir: str | None = None) -> DataFrame:
    """Verify and route the feed, consume two topics, window with per-engine
    lateness and publish ``factory``'s latest window per engine.

    Arrival order is the landing order (``line_id``).  Every stage writes
    its table under ``out_dir``: feed rejects, messages by topic, raw
    readings, message rejects, aggregates with ids and the snapshot.
    """
    out_dir = out_dir or session.fresh_dir(spark, "feed-to-snapshot")
    judged = sinks.stage(spark, classified(spark, tables_dir), "judged-lines")  # signatures are checked once
    sinks.write_table(judged.where(F.col("outcome") != "valid").select(
        "line_id", "landing_file", "line_no", "outcome", "line"), f"{out_dir}/feed_rejects", partition_by=("outcome",))
    sinks.write_table(judged.where(F.col("outcome") == "valid").select(
        "line_id", "received_at", "topic", "payload",
        envelopes.encode_message(F.col("payload")).alias("value"),
    ), f"{out_dir}/messages", partition_by=("topic",))

    messages = spark.read.schema(f"{MESSAGE_SCHEMA}, received_at timestamp").parquet(f"{out_dir}/messages").where(F.col("topic").isin(list(topics)))
    decoded = decode.decode_messages(messages)
    decoded.where(F.col("reason").isNotNull()).select(
        "topic", F.lit(0).alias("partition"), F.col("line_id").alias("offset"), "reason", "value"
    ).select(*REJECT_COLUMNS).write.mode("errorifexists").parquet(f"{out_dir}/message_rejects")
    accepted = decoded.where(F.col("reason").isNull()).select(
        "line_id", "received_at", "topic", *decode.READING_COLUMNS
    )
    sinks.append_with_ids(spark, accepted.drop("received_at"), f"{out_dir}/raw",
                          order=("line_id",), partition_by=("factory_id",))

    raw = spark.read.schema(accepted.drop("received_at").schema).parquet(f"{out_dir}/raw").join(
        messages.select("line_id", "received_at"), on="line_id"
    )
    flagged = windows.flag_late(
        raw, key="engine_id", delay_s=delay_s, arrival=("line_id",),
        segment=scans.time_segment(F.col("received_at"), 3600),
    )
    on_time = flagged.where(~F.col("late"))
    aggs = windows.window_means(on_time, keys=("engine_id",), arrival=("line_id",))
    write_aggregates(spark, aggs, f"{out_dir}/aggregates")

    stored = spark.read.parquet(f"{out_dir}/aggregates").where(F.col("factory_id") == F.lit(factory))
    best = F.max_by(F.struct("window_id", "watermark", *AVG, "batch_size"), F.col("window_id"))
    snap = stored.groupBy("engine_id", "factory_id").agg(best.alias("s")).select(
        "engine_id", "factory_id", *[F.col("s")[c].alias(c) for c in
                                     ("window_id", "watermark", *AVG, "batch_size")],
    )
    snap.write.mode("errorifexists").parquet(f"{out_dir}/snapshot")
    return spark.read.parquet(f"{out_dir}/snapshot")
