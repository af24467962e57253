"""Streaming window aggregates with a per-engine event clock.

Spark's own watermark is one clock per query: a busy engine would make a
quiet engine's readings late.  The consumer keeps one clock per engine
instead: a reading is late when its timestamp is more than the allowance
behind the greatest timestamp of that engine's earlier arrivals.

Every micro-batch

* stores its readings and rejects, from one decode of the messages;
* flags its readings late or on time, going on from the clocks that the
  batch before left;
* adds on-time readings to the windows that the batch before left open, and
  stores each window once its engine's clock has passed its end.

Clocks and open windows are kept as changes of batches, so a batch costs the same
however long the job has been running and however many engines are idle, and a
busy engine's readings spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enginewatch import session
from enginewatch.config import (
    ARRIVAL_ORDER, DEFAULT_FACTORY, DEFAULT_TOPICS, LATENESS_SECONDS, METRICS, WINDOW_ORIGIN_EPOCH, WINDOW_SECONDS,
)
from enginewatch.operators import contract, scans, windows
from enginewatch.plans.consumer import AGGREGATE_COLUMNS, REJECT_COLUMNS
from enginewatch.sources import sinks
from enginewatch.streaming import batches
from enginewatch.streaming.consumer import ARRIVAL, CURRENT_STATE, store_messages, topic_stream
from enginewatch.streaming.state import KeyedState

AVG = [f"avg_{m}" for m in METRICS]
CLOCKS = "engine_id string, newest timestamp"
AGGREGATES = ("id bigint, factory_id string, engine_id string, window_id bigint, window_start timestamp, "
              "window_end timestamp, watermark timestamp, " + ", ".join(f"{a} double" for a in AVG) + ", batch_size int")

#: Seconds of arrivals of one engine that a task flags at once.
ARRIVALS_PER_TASK = 60


class Arrival(NamedTuple):
    """The order in which messages count as received.

    ``segment`` numbers stretches of it that one task flags for an engine;
    ``rejects`` are the columns kept of a message without a reading.
    """

    columns: tuple[str, ...]
    schema: str
    segment: Column
    rejects: tuple[str, ...]


def broker_order() -> Arrival:
    """As the broker appended the messages."""
    return Arrival(ARRIVAL_ORDER, ARRIVAL, scans.time_segment(F.col(ARRIVAL_ORDER[0]), ARRIVALS_PER_TASK), REJECT_COLUMNS)


def clocks_of(spark: SparkSession, out_dir: str) -> KeyedState:
    """The newest timestamp of each engine."""
    return KeyedState(spark, f"{out_dir}/clocks", ["engine_id"], CLOCKS)


def windows_of(spark: SparkSession, out_dir: str, arrival: Arrival) -> KeyedState:
    """Windows as sums, until they are closed."""
    schema = (f"engine_id string, window_id bigint, first struct<timestamp: timestamp, {arrival.schema}, factory_id: string>, "
              "readings bigint, " + ", ".join(f"{m} double" for m in METRICS) + ", closed boolean")
    return KeyedState(spark, f"{out_dir}/windows", ["engine_id", "window_id"], schema, live="not closed")


def _means(state: DataFrame, length_s: int, origin_epoch: int) -> DataFrame:
    """Aggregate rows of windows kept as sums, held to the aggregate table's contract."""
    start, end = windows.window_bounds(F.col("window_id"), length_s, origin_epoch)
    rows = state.select(
        F.col("first.factory_id").alias("factory_id"), "engine_id", "window_id", start.alias("window_start"),
        end.alias("window_end"), windows.window_label(F.col("window_id")).alias("watermark"),
        *[(F.col(m) / F.col("readings")).alias(a) for m, a in zip(METRICS, AVG)],
        F.col("readings").cast("int").alias("batch_size"))
    return contract.checked(rows, "aggregate")


def consume_batch(spark: SparkSession, messages: DataFrame, batch_id: int, out_dir: str, arrival: Arrival,
                  length_s: int = WINDOW_SECONDS, origin_epoch: int = WINDOW_ORIGIN_EPOCH, delay_s: int = LATENESS_SECONDS) -> None:
    """Store a batch of messages and the windows that it closes.

    Only engines with new readings are touched: without them neither an engine's
    clock nor its windows can change.
    """
    clocks, open_windows = clocks_of(spark, out_dir), windows_of(spark, out_dir, arrival)
    stored = f"{arrival.schema}, {CURRENT_STATE}"
    store_messages(spark, messages, batch_id, out_dir, arrival.columns, arrival.rejects)
    readings = batches.read_batch(spark, f"{out_dir}/raw", batch_id, stored)
    before = clocks.before(batch_id)
    flags = windows.flag_late(readings, delay_s=delay_s, arrival=arrival.columns, segment=arrival.segment, newest=before)
    batches.write_once(spark, flags, f"{out_dir}/flags", batch_id, partition_by=("late",))
    seen = readings.groupBy("engine_id").agg(F.max("timestamp").alias("latest")).join(before, "engine_id", "left")
    clocks.change(batch_id, seen.select("engine_id", F.greatest("latest", "newest").alias("newest")))

    on_time = batches.read_batch(spark, f"{out_dir}/flags", batch_id, f"{stored}, late boolean").where("not late")
    added = on_time.select(
        "engine_id", windows.window_number(F.col("timestamp"), length_s, origin_epoch).alias("window_id"),
        F.struct("timestamp", *arrival.columns, "factory_id").alias("first"), F.lit(1).cast("long").alias("readings"), *METRICS)
    waiting = open_windows.before(batch_id).drop("closed")
    merged = added.union(waiting).groupBy("engine_id", "window_id").agg(
        F.min("first").alias("first"), *[F.sum(c).alias(c) for c in ("readings", *METRICS)])
    _, end = windows.window_bounds(F.col("window_id"), length_s, origin_epoch)
    passed = end <= F.col("newest") - F.make_dt_interval(secs=F.lit(delay_s))
    open_windows.change(batch_id, merged.join(clocks.changed(batch_id), "engine_id").withColumn("closed", passed))

    closed = _means(open_windows.changed(batch_id).where("closed"), length_s, origin_epoch)
    at_end = batches.read(spark, f"{out_dir}/aggregates_closed_at_end", schema=AGGREGATES)
    last = at_end.agg(F.max("id")).first()[0]
    if last is not None:  # the input had been declared finished, yet went on
        closed = closed.join(at_end, ["engine_id", "window_id"], "left_anti")
    batches.append_with_ids(spark, closed.select(*AGGREGATE_COLUMNS), ("window_id", "engine_id"), f"{out_dir}/aggregates",
                            batch_id, least_id=0 if last is None else last + 1)


def start_window_consumer(spark: SparkSession, messages: DataFrame, out_dir: str,
                          length_s: int = WINDOW_SECONDS, origin_epoch: int = WINDOW_ORIGIN_EPOCH,
                          delay_s: int = LATENESS_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Start the consumer over any stream of topic messages, such as
    ``sources.kafka_topics``.

    Below ``out_dir`` it writes ``raw`` and ``rejects``, ``flags`` (every reading
    with its late flag, in a folder for each), and ``aggregates`` (closed windows
    with row ids).
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        consume_batch(spark, batch, batch_id, out_dir, broker_order(), length_s, origin_epoch, delay_s)

    return (messages.writeStream.foreachBatch(each)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/windows")
            .trigger(**(trigger or {"availableNow": True})).start())


def run_window_consumer(spark: SparkSession, tables_dir: str, out_dir: str,
                        topics: Sequence[str] = DEFAULT_TOPICS,
                        length_s: int = WINDOW_SECONDS, origin_epoch: int = WINDOW_ORIGIN_EPOCH,
                        delay_s: int = LATENESS_SECONDS,
                        max_files_per_trigger: int | None = None,
                        input_finished: bool = False) -> None:
    """Run the consumer to the end of the stored log.

    Windows still open wait for the next run, which may bring more of their
    readings; only ``input_finished`` closes them."""
    messages = topic_stream(spark, tables_dir, topics, max_files_per_trigger)
    start_window_consumer(spark, messages, out_dir, length_s, origin_epoch, delay_s).awaitTermination()
    if input_finished:
        close_open_windows(spark, out_dir, length_s, origin_epoch)


def close_open_windows(spark: SparkSession, out_dir: str, length_s: int = WINDOW_SECONDS,
                       origin_epoch: int = WINDOW_ORIGIN_EPOCH, checkpoint: str = "windows", arrival: Arrival | None = None) -> None:
    """End of input: store the windows still open, once.

    They go to a table of their own under the last batch's number, so that a
    rerun finds them written."""
    position = batches.last_committed_batch(spark, f"{out_dir}/_checkpoints/{checkpoint}")
    table = f"{out_dir}/aggregates_closed_at_end"
    if position is None or batches.committed(spark, table, position):
        return
    done = batches.read(spark, table, schema=AGGREGATES)
    last = done.agg(F.max("id")).first()[0]
    following = batches.read_batch(spark, f"{out_dir}/aggregates_next_id", position, "next_id long").first().next_id
    waiting = windows_of(spark, out_dir, arrival or broker_order()).after(position)
    rows = _means(waiting, length_s, origin_epoch).join(done, ["engine_id", "window_id"], "left_anti").select(*AGGREGATE_COLUMNS)
    start = max(following, 0 if last is None else last + 1)
    batches.write_once(spark, sinks.with_row_ids(rows, ("window_id", "engine_id"), start, spacing=rows.count()), table, position)


def read_aggregates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every stored window: closed by the stream or at the end of input."""
    columns = ["id", *AGGREGATE_COLUMNS]
    closed, at_end = (batches.read(spark, f"{out_dir}/{t}", columns, AGGREGATES)
                      for t in ("aggregates", "aggregates_closed_at_end"))
    return closed.union(at_end)


def latest_windows(aggregates: DataFrame, factory: str) -> DataFrame:
    """The newest window of each engine that is labelled with ``factory``."""
    columns = ("window_id", "watermark", *AVG, "batch_size")
    return (aggregates.where(F.col("factory_id") == factory).groupBy("factory_id", "engine_id")
            .agg(F.max_by(F.struct(*columns), "window_id").alias("w")).select("factory_id", "engine_id", "w.*"))


def stream_window_aggregates(spark: SparkSession, tables_dir: str,
                             topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """Streaming consumer: raw table, rejects and per-engine-lateness windows;
    returns the aggregate rows once every window has closed."""
    out_dir = session.fresh_dir(spark, "stream-windows")
    run_window_consumer(spark, tables_dir, out_dir, topics, input_finished=True)
    return read_aggregates(spark, out_dir).select(*AGGREGATE_COLUMNS)


def consume_to_snapshot(spark: SparkSession, tables_dir: str,
                        factory: str = DEFAULT_FACTORY) -> DataFrame:
    """Consumer to dashboard: raw table, rejects, windowed aggregates with
    ids, then the published snapshot of ``factory``'s latest windows."""
    out_dir = session.fresh_dir(spark, "consume-to-snapshot")
    run_window_consumer(spark, tables_dir, out_dir, DEFAULT_TOPICS, input_finished=True)
    latest_windows(read_aggregates(spark, out_dir), factory).drop("batch_size").write.parquet(f"{out_dir}/snapshot")
    return spark.read.parquet(f"{out_dir}/snapshot")
