"""Laws that hold for any input: outcomes partition the input, window counts
add up, and results do not depend on how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from enginewatch.operators import decode, windows
from enginewatch.plans import consumer, verification
from enginewatch.sources.tables import read_topics


def test_accepted_plus_rejected_is_everything(spark, small_tables):
    msgs = read_topics(spark, small_tables, ("factory_001", "factory_002"))
    assert (consumer.accepted(spark, small_tables).count()
            + consumer.message_rejects(spark, small_tables).count()) == msgs.count()


def test_outcomes_cover_non_empty_lines(spark, small_tables):
    lines = spark.read.parquet(f"{small_tables}/feed_lines.parquet")
    outcomes = verification.feed_line_outcomes(spark, small_tables)
    assert outcomes.count() == lines.where(F.length("line") > 0).count()
    valid = outcomes.where(F.col("outcome") == "valid").count()
    assert valid == verification.verify_route_feed(spark, small_tables).count()


def test_batch_sizes_sum_to_readings(spark, small_tables):
    by_factory = consumer.window_aggregates_by_factory(spark, small_tables)
    total = by_factory.agg(F.sum("batch_size")).collect()[0][0]
    assert total == consumer.accepted(spark, small_tables, None).count()
    on_time = consumer.on_time_window_aggregates(spark, small_tables).agg(F.sum("batch_size")).collect()[0][0]
    flagged = consumer.late_readings_per_key(spark, small_tables)
    assert on_time == flagged.where(~F.col("late")).count()


def test_results_ignore_partitioning(spark, small_tables):
    msgs = spark.read.parquet(f"{small_tables}/broker_messages.parquet")
    readings = decode.accepted_readings(msgs)
    a = windows.window_means(readings, keys=("engine_id",))
    b = windows.window_means(readings.repartition(7, "offset").sortWithinPartitions(F.rand(5)),
                             keys=("engine_id",))
    cols = ["engine_id", "window_id", "factory_id", "batch_size"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    diff = a.alias("a").join(b.alias("b"), ["engine_id", "window_id"]).where(
        F.abs(F.col("a.avg_temp_air") - F.col("b.avg_temp_air")) > 1e-9)
    assert diff.count() == 0


def test_batch_and_streaming_consumers_store_the_same_rows(spark, tiny_tables):
    from enginewatch.streaming import consumer as stream_consumer

    batch = consumer.consume_raw_readings_batch(spark, tiny_tables)
    streamed = stream_consumer.consume_raw_readings(spark, tiny_tables)
    cols = [c for c in batch.columns if c != "id"]
    assert batch.count() == streamed.count()
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0
