"""Streaming verification: verify feed lines as files land and publish
valid readings to per-factory topics exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginewatch import session
from enginewatch.operators import envelopes
from enginewatch.plans.verification import valid_messages
from enginewatch.sources import sinks
from enginewatch.sources.tables import read_public_key, table_path
from enginewatch.streaming import batches, sources

MESSAGE_COLUMNS = ("line_id", "topic", "payload", "value")


def run_verifier(spark: SparkSession, lines: DataFrame, public_pem: str, out_dir: str,
                 trigger: dict | None = None, kafka_servers: str | None = None):
    """Start the verification stream: rejects with their outcome to
    ``<out>/feed_rejects``, messages partitioned by topic to ``<out>/messages``
    and, when ``kafka_servers`` is given, to the broker as well (at least
    once there: a replayed batch sends again, as any Kafka producer retry)."""
    msg_path, rej_path = f"{out_dir}/messages", f"{out_dir}/feed_rejects"
    judged = envelopes.classify_lines(lines, public_pem)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rejects = batch.where(F.col("outcome") != "valid").select(
            "line_id", "landing_file", "line_no", "outcome", "line"
        )
        batches.write_once(spark, rejects, rej_path, batch_id, partition_by=("outcome",))
        messages = valid_messages(batch)
        if kafka_servers and not batches.committed(spark, msg_path, batch_id):
            sinks.publish_to_kafka(messages, kafka_servers)
        batches.write_once(spark, messages, msg_path, batch_id, partition_by=("topic",))
        batch.unpersist()

    return (
        judged.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/verify")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_verify_route_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming verification job; returns the published messages once the
    landed lines are drained."""
    out_dir = session.fresh_dir(spark, "stream-verify")
    lines = sources.parquet_stream(spark, table_path(tables_dir, "feed_lines"))
    run_verifier(spark, lines, read_public_key(spark, tables_dir), out_dir).awaitTermination()
    return batches.read(spark, f"{out_dir}/messages", MESSAGE_COLUMNS,
                        "line_id bigint, topic string, payload string, value binary")
