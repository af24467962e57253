"""The signed feed as streams: landed files to topics, topics to the dashboard.

Each job is a stream with its own checkpoint and folder and can be stopped and
resumed alone.  They hand over batch by batch and in feed order (file, line):

* the intake numbers files in the order in which they land in a folder;
* the publisher verifies their lines, writes good readings to the topic of their
  factory and keeps the other lines with their outcome;
* the dashboard job reads topics, stores readings and closed windows, and
  publishes each engine's latest window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enginewatch import session
from enginewatch.config import DEFAULT_FACTORY, DEFAULT_TOPICS, METRICS
from enginewatch.operators import envelopes
from enginewatch.sources import feed
from enginewatch.sources.tables import read_public_key, table_path
from enginewatch.streaming import batches, chain, sources, windows
from enginewatch.streaming.state import KeyedState

FILES = "id bigint, path string, landed_at timestamp, content binary"
TOPICS = "file_id bigint, line_no int, outcome string, topic string, value binary, line binary"
LATEST = ("factory_id string, engine_id string, window_id bigint, watermark timestamp, "
          + ", ".join(f"avg_{m} double" for m in METRICS) + ", batch_size int")


def feed_order() -> windows.Arrival:
    """As the lines stand in the feed."""
    line = ("file_id", "line_no")
    return windows.Arrival(line, "file_id bigint, line_no int", F.col("file_id"), (*line, "topic", "reason", "value"))


def start_intake(spark: SparkSession, folder: str, out_dir: str, max_files: int | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Take in whole files as they land below ``folder`` and number them (``<out>/files``)."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batches.append_with_ids(spark, batch, ("landed_at", "path"), f"{out_dir}/files", batch_id, part_rows=100)  # whole files
        chain.announce(spark, f"{out_dir}/files", batch_id)

    return (feed.stream_feed_files(spark, folder, max_files).writeStream.foreachBatch(each)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/files").trigger(**(trigger or {"availableNow": True})).start())


class TooManyRejects(RuntimeError):
    """More lines of a batch failed verification than the stream allows."""


def publish_batch(spark: SparkSession, files: DataFrame, batch_id: int, public_pem: str, out_dir: str,
                  max_reject_share: float = 1.0) -> None:
    """Verify the lines of ``files`` (``file_id``, ``content``) and write them, once, to
    ``<out>/topics``: good ones as messages in their topic's folder, others as received.

    The write itself counts the rejects.  Above ``max_reject_share`` of the lines, the
    stream stops before it hands the batch on; starting it again accepts the batch.
    """
    judged = envelopes.classify_lines(feed.lines_of_files(files), public_pem)
    is_valid = F.col("outcome") == "valid"
    message = envelopes.encode_message(envelopes.standard_json(F.col("payload")))
    counts = Observation()
    rows = judged.select(
        "file_id", "line_no", "outcome", "topic", F.when(is_valid, message).alias("value"), F.when(~is_valid, F.col("line")).alias("line")
    ).observe(counts, F.count("*").alias("lines"), F.count_if(~is_valid).alias("rejects"))
    if not batches.committed(spark, f"{out_dir}/topics", batch_id):
        batches.write_once(spark, rows, f"{out_dir}/topics", batch_id, partition_by=("outcome", "topic"))
        found = counts.get
        if found["rejects"] > max_reject_share * found["lines"]:
            raise TooManyRejects(f"batch {batch_id}: {found['rejects']} of {found['lines']} lines failed verification")
    chain.announce(spark, f"{out_dir}/topics", batch_id)


def start_publisher(spark: SparkSession, files: DataFrame, public_pem: str, out_dir: str,
                    trigger: dict | None = None, max_reject_share: float = 1.0) -> StreamingQuery:
    """Verify and publish a stream of ``files``, which must arrive in order of ``file_id``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        publish_batch(spark, batch, batch_id, public_pem, out_dir, max_reject_share)

    return (files.writeStream.foreachBatch(each)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/topics").trigger(**(trigger or {"availableNow": True})).start())


def follow_intake(spark: SparkSession, intake_dir: str, public_pem: str, out_dir: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Verify and publish the files that ``start_intake`` has numbered."""
    def each(files: DataFrame, number: int) -> None:
        publish_batch(spark, files.withColumnRenamed("id", "file_id"), number, public_pem, out_dir)

    return chain.follow(spark, f"{intake_dir}/files", FILES, out_dir, each, trigger)


def start_dashboard(spark: SparkSession, topics_dir: str, out_dir: str, topics: Sequence[str] = DEFAULT_TOPICS,
                    factory: str = DEFAULT_FACTORY, trigger: dict | None = None, max_batches: int | None = None) -> StreamingQuery:
    """Window the published readings of ``topics`` and keep ``factory``'s snapshot current.

    Below ``out_dir`` it writes what ``windows.start_window_consumer`` does, and a
    snapshot for every batch once there is one.
    """
    def each(rows: DataFrame, number: int) -> None:
        messages = rows.where((F.col("outcome") == "valid") & F.col("topic").isin(list(topics)))
        windows.consume_batch(spark, messages, number, out_dir, feed_order())
        closed = batches.read_batch(spark, f"{out_dir}/aggregates", number, windows.AGGREGATES)
        fresh = windows.latest_windows(closed, factory)
        latest = latest_of(spark, out_dir)
        known = latest.before(number).join(fresh, "engine_id", "left_semi").select(*latest.columns)
        latest.change(number, windows.latest_windows(fresh.select(*latest.columns).union(known), factory))
        publish_snapshot(spark, out_dir, number, factory, version=2 * number)

    return chain.follow(spark, f"{topics_dir}/topics", TOPICS, out_dir, each, trigger, max_batches)


def latest_of(spark: SparkSession, out_dir: str) -> KeyedState:
    return KeyedState(spark, f"{out_dir}/latest", ["engine_id"], LATEST)


def publish_snapshot(spark: SparkSession, out_dir: str, number: int, factory: str, version: int) -> None:
    """Publish each engine's latest closed window after batch ``number``, unless there is none."""
    state = latest_of(spark, out_dir)
    at_end = batches.read(spark, f"{out_dir}/aggregates_closed_at_end", schema=windows.AGGREGATES)
    rows = windows.latest_windows(state.after(number).union(at_end.select(*state.columns)), factory)
    if not rows.isEmpty():
        batches.write_once(spark, rows, f"{out_dir}/snapshots", version)


def finish_dashboard(spark: SparkSession, out_dir: str, factory: str = DEFAULT_FACTORY) -> None:
    """End of input: close the windows still open and publish once more."""
    windows.close_open_windows(spark, out_dir, checkpoint="followed", arrival=feed_order())
    last = batches.last_committed_batch(spark, f"{out_dir}/_checkpoints/followed")
    if last is not None:
        publish_snapshot(spark, out_dir, last, factory, version=2 * last + 1)


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest published snapshot; no rows before the first one."""
    newest = batches.newest_batch(spark, f"{out_dir}/snapshots")
    return batches.read_batch(spark, f"{out_dir}/snapshots", newest, LATEST)


def stream_feed_to_snapshot(spark: SparkSession, tables_dir: str, factory: str = DEFAULT_FACTORY,
                            topics: Sequence[str] = DEFAULT_TOPICS, out_dir: str | None = None,
                            input_finished: bool = True) -> DataFrame:
    """Landed files to the dashboard in two chained streams; returns ``factory``'s
    latest window per engine.  A run with the same ``out_dir`` goes on where the
    last one stopped; ``input_finished`` also closes the windows still open."""
    out_dir = out_dir or session.fresh_dir(spark, "feed-streams")
    files = sources.parquet_stream(spark, table_path(tables_dir, "landed_files")).select("file_id", "content")
    start_publisher(spark, files, read_public_key(spark, tables_dir, "landing_keys"), f"{out_dir}/verified").awaitTermination()
    start_dashboard(spark, f"{out_dir}/verified", f"{out_dir}/dashboard", topics, factory).awaitTermination()
    if input_finished:
        finish_dashboard(spark, f"{out_dir}/dashboard", factory)
    return read_snapshot(spark, f"{out_dir}/dashboard").select(
        "engine_id", "factory_id", *[c for c in latest_of(spark, out_dir).columns if c not in ("engine_id", "factory_id")])
