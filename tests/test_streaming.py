"""Streaming jobs: restarts add nothing twice, and stream results equal the
batch definitions."""

from __future__ import annotations

import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from enginewatch import session
from enginewatch.plans import consumer
from enginewatch.streaming import consumer as stream_consumer
from enginewatch.streaming import windows as stream_windows


def landing_copy(spark, tables_dir: str, files: int) -> str:
    """The broker log split into ``files`` Parquet files in arrival order,
    as a landing folder would receive it."""
    folder = tempfile.mkdtemp(prefix="landing-")
    msgs = spark.read.parquet(f"{tables_dir}/broker_messages.parquet")
    arrival = Window.orderBy("msg_timestamp", "topic", "partition", "offset")
    ranked = msgs.withColumn("_part", F.ntile(files).over(arrival))
    for i in range(1, files + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part={i:03d}-data")
        time.sleep(0.05)
    return folder


def _stream(spark, folder):
    schema = spark.read.parquet(f"{folder}/part=001-data").schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder)
            .where(F.col("topic").isin("factory_001", "factory_002")))


def test_restart_after_each_batch_equals_one_run(spark, tiny_tables):
    folder = landing_copy(spark, tiny_tables, 4)
    out = session.fresh_dir(spark, "restart-test")
    runs = 0
    while True:
        stream = _stream(spark, folder)
        q = stream_consumer.raw_consumer(spark, stream, out, trigger={"processingTime": "0 seconds"})
        deadline = time.time() + 60
        while q.lastProgress is None and time.time() < deadline:
            time.sleep(0.2)
        q.stop()
        runs += 1
        done = stream_consumer.read_raw(spark, out).count() if session.path_exists(
            spark, f"{out}/raw") else 0
        if done >= consumer.accepted(spark, tiny_tables).count() or runs > 10:
            break
    raw = stream_consumer.read_raw(spark, out)
    want = consumer.accepted(spark, tiny_tables)
    assert raw.count() == want.count()
    assert raw.select("topic", "partition", "offset").distinct().count() == raw.count()
    assert raw.select("id").distinct().count() == raw.count()
    key = ["topic", "partition", "offset"]
    assert raw.select(*key).subtract(want.select(*key)).count() == 0
    rejects = stream_consumer.read_rejects(spark, out)
    assert rejects.count() == consumer.message_rejects(spark, tiny_tables).count()


def test_ids_increase_in_arrival_order(spark, tiny_tables):
    raw = stream_consumer.stream_raw_sink(spark, tiny_tables)
    msgs = spark.read.parquet(f"{tiny_tables}/broker_messages.parquet")
    ordered = raw.join(msgs.select("topic", "partition", "offset", "msg_timestamp"),
                       on=["topic", "partition", "offset"]).orderBy(
        "msg_timestamp", "topic", "partition", "offset").select("id").collect()
    ids = [r["id"] for r in ordered]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


def test_stream_windows_equal_batch_over_on_time_readings(spark, small_tables):
    streamed = stream_windows.stream_window_aggregates(spark, small_tables)
    batch = consumer.on_time_window_aggregates(spark, small_tables)
    key = ["engine_id", "window_id"]
    assert streamed.count() == batch.count()
    joined = streamed.alias("s").join(batch.alias("b"), on=key)
    assert joined.count() == batch.count()
    assert joined.where(
        (F.col("s.batch_size") != F.col("b.batch_size"))
        | (F.col("s.factory_id") != F.col("b.factory_id"))
        | (F.abs(F.col("s.avg_temp_air") - F.col("b.avg_temp_air")) > 1e-9)
    ).count() == 0


def test_trace_lengths_equal_batch_sizes(spark, small_tables):
    traced = consumer.trace_windows(spark, small_tables)
    aggs = consumer.on_time_window_aggregates(spark, small_tables)
    j = traced.join(aggs, on=["engine_id", "window_id"])
    assert j.count() == aggs.count() == traced.count()
    assert j.where(F.size("readings") != F.col("batch_size")).count() == 0


def test_streamed_verification_equals_batch(spark, small_tables):
    from enginewatch.plans import verification
    from enginewatch.streaming import verification as stream_verification

    streamed = stream_verification.stream_verify_route_feed(spark, small_tables)
    batch = verification.verify_route_feed(spark, small_tables)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_window_consumer_rerun_emits_nothing_twice(spark, tiny_tables):
    out = session.fresh_dir(spark, "window-rerun")
    stream_windows.run_window_consumer(spark, tiny_tables, out, input_finished=True)
    first = stream_windows.read_aggregates(spark, out)
    n = first.count()
    assert first.select("engine_id", "window_id").distinct().count() == n
    assert first.select("id").distinct().count() == n
    stream_windows.run_window_consumer(spark, tiny_tables, out)  # restart from checkpoint
    stream_windows.close_open_windows(spark, out)
    assert stream_windows.read_aggregates(spark, out).count() == n


def test_a_consumer_stopped_in_mid_batch_resumes(spark, tiny_tables):
    raw = stream_consumer.consumer_restart_resume(spark, tiny_tables)
    key = ["topic", "partition", "offset"]
    assert sorted(raw.select(*key).collect()) == sorted(consumer.accepted(spark, tiny_tables).select(*key).collect())
    assert raw.select("id").distinct().count() == raw.count()


def test_alert_and_state_streams_resume(spark, tiny_tables):
    """A second run reads only what is new, and nothing shows twice."""
    log = spark.read.parquet(f"{tiny_tables}/broker_messages.parquet")
    middle = log.approxQuantile("offset", [0.5], 0.01)[0]
    tables = session.fresh_dir(spark, "log")
    spark.read.parquet(f"{tiny_tables}/raw_history.parquet").write.parquet(f"{tables}/raw_history.parquet")
    jobs = {f: session.fresh_dir(spark, f.__name__) for f in (
        stream_consumer.stream_vibration_alerts, stream_consumer.stream_baseline_alerts,
        stream_consumer.stream_latest_reading_per_engine, stream_consumer.stream_topic_traffic)}
    for part in (log.where(F.col("offset") <= middle), log.where(F.col("offset") > middle)):
        part.coalesce(1).write.mode("append").parquet(f"{tables}/broker_messages.parquet")
        got = {f: f(spark, tables, out_dir=out) for f, out in jobs.items()}
    for job, out in jobs.items():
        if job is not stream_consumer.stream_topic_traffic:  # its first half is too late for the second's clock
            assert sorted(map(str, got[job].collect())) == sorted(map(str, job(spark, tiny_tables).collect()))
        before = got[job].count()
        assert job(spark, tables, out_dir=out).count() == before
