"""Jobs that run again, and inputs without good or without bad records."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from enginewatch import session
from enginewatch.operators import decode, envelopes
from enginewatch.plans import consumer, verification
from enginewatch.streaming import consumer as stream_consumer
from enginewatch.streaming import windows as stream_windows

# Made-up readings.
READING = {"factory_id": "001", "engine_id": "e", "timestamp": "2026-06-01 00:00:01", "temp_air": 1.5, "temp_oil": 2,
           "temp_exhaust": 3, "vibration": 4, "pressure_1": 5, "pressure_2": 6, "rpm": 7}


def message(n: int, topic: str = "001", text: str | None = None, **members):
    value = json.dumps(json.dumps(READING | {"factory_id": topic} | members)) if text is None else text
    return topic, 0, n, value.encode()


def land(spark, folder: str, rows) -> None:
    frame = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    at = F.timestamp_seconds(F.lit(1780272000) + F.col("offset"))
    frame.coalesce(1).withColumn("msg_timestamp", at).write.mode("append").parquet(f"{folder}/broker_messages.parquet")


def test_windows_wait_for_readings_of_later_runs(spark):
    tables, out = session.fresh_dir(spark, "parts"), session.fresh_dir(spark, "windows")
    for part in range(3):
        land(spark, tables, [message(4 * part + i) for i in range(4)])
        stream_windows.run_window_consumer(spark, tables, out, topics=["001"], input_finished=part == 2)
    assert [r.batch_size for r in stream_windows.read_aggregates(spark, out).collect()] == [12]


@pytest.mark.parametrize("texts", [["{}"], [None], ["{}", None]])
def test_tables_without_rows_read_back_empty(spark, texts):
    """All rejected, none rejected, and a first run with rejects alone."""
    tables, out = session.fresh_dir(spark, "tables"), session.fresh_dir(spark, "raw")
    for n, text in enumerate(texts):
        land(spark, tables, [message(2 * n, "001", text), message(2 * n + 1, "", text)])
        stream_consumer.run_raw_consumer(spark, tables, out, topics=["001", ""])
    good = texts.count(None)
    assert sorted(r.factory_id for r in stream_consumer.read_raw(spark, out).collect()) == [""] * good + ["001"] * good
    bad = len(texts) - good
    assert sorted(r.topic for r in stream_consumer.read_rejects(spark, out).collect()) == [""] * bad + ["001"] * bad
    assert len({r.id for r in stream_consumer.read_raw(spark, out).collect()}) == 2 * good


def test_verification_can_run_again(spark, tiny_tables):
    out = session.fresh_dir(spark, "verify")
    counts = []
    for _ in range(2):
        messages = verification.verify_route_feed(spark, tiny_tables, out)
        rejects = spark.read.schema("line_id long").parquet(f"{out}/feed_rejects")
        counts.append((messages.count(), rejects.count()))
    assert counts[0] == counts[1] and min(counts[0]) > 0


def test_half_characters_get_an_outcome(spark, tiny_tables):
    lines = [r'{"data": {"factory_id": "a"}, "signature": "\ud800"}', r'{"data": {"factory_id": "\ud800"}, "signature": "eA=="}', "[1]"]
    frame = spark.createDataFrame([(i, text.encode()) for i, text in enumerate(lines)], "line_id long, line binary")
    key = spark.read.parquet(f"{tiny_tables}/key_pairs.parquet").first().public_pem
    got = envelopes.classify_lines(frame, key).select("line_id", "outcome").orderBy("line_id").collect()
    assert [r.outcome for r in got] == ["bad_signature", "bad_signature", "unparseable"]
    assert envelopes.parsed_envelopes(frame).count() == 2


def test_only_standard_json_is_accepted(spark):
    good = json.dumps(READING)
    contents = [good, json.dumps(READING | {"note": "}{ \\\" " * 900, "more": {"a": [{}]}}),
                good.replace('"', "'"), good + good, good + ', "x": ' + good, good + ' {"a": {}}', good.replace("1.5", "NaN"),
                good.replace("1.5", "Infinity")]
    texts = [json.dumps(c) for c in contents] + [json.dumps(good) + ' "more"', json.dumps(good).replace('"{', '"\n{')]
    frame = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "i int, value binary")
    got = decode.decode_messages(frame).select("i", "reason").orderBy("i").collect()
    assert [r.reason for r in got] == [None, None, *["not_json"] * 8]
