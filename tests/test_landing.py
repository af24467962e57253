"""Landed feed files to the raw table."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from enginewatch import session
from enginewatch.functions import rsapss
from enginewatch.plans import landing
from enginewatch.sources import feed

# Made-up readings.
READING = {"factory_id": "001", "engine_id": "e", "timestamp": "2026-06-01 00:00:01", "temp_air": 1.5, "temp_oil": 2,
           "temp_exhaust": 3, "vibration": 4, "pressure_1": 5, "pressure_2": 6, "rpm": 7}


def test_lines_end_at_any_line_end(spark):
    contents = [b"a\r\nb\rc\n\nd", b"\xff\xfe\n", b"", None]
    files = spark.createDataFrame(list(enumerate(contents)), "file_id long, content binary")
    got = sorted((r.file_id, r.line_no, bytes(r.line)) for r in feed.lines_of_files(files).collect())
    assert got == [(0, 1, b"a"), (0, 2, b"b"), (0, 3, b"c"), (0, 5, b"d"), (1, 1, b"\xff\xfe")]


def test_each_line_gets_its_first_outcome(spark, tiny_tables):
    keys = spark.read.parquet(f"{tiny_tables}/key_pairs.parquet").first()
    signer = rsapss.Signer(keys.private_pem)

    def signed(**members) -> str:
        data = READING | members
        return json.dumps({"data": data, "signature": signer.sign_base64(json.dumps(data).encode())})

    lines = {signed(): "stored", signed(note=float("nan")): "stored", signed(rpm=float("inf")): "bad_metric",
             signed(engine_id="e" * 16): "bad_id", signed(timestamp="2026-06-01T00:00:01"): "bad_timestamp",
             signed(factory_id=None): "unroutable", signed().replace("1.5", "1.6"): "bad_signature",
             '{"data": {}}': "incomplete", "[1]": "unparseable"}
    frame = spark.createDataFrame([(0, i, t.encode()) for i, t in enumerate(lines)], "file_id long, line_no int, line binary")
    got = landing.judge_lines(frame, keys.public_pem).orderBy("line_no").collect()
    assert [r.outcome for r in got] == list(lines.values())
    assert [r.factory_id for r in got if r.outcome == "stored"] == ["001", "001"]


def test_a_rerun_stores_nothing_twice(spark, tiny_tables):
    out = session.fresh_dir(spark, "landing-test")
    first, again = (Counter(r.outcome for r in landing.load_landed_files(spark, tiny_tables, out).collect()) for _ in range(2))
    assert first == again and first["stored"] > 0
    ids = spark.read.schema("id long").parquet(f"{out}/raw")
    assert ids.select(F.count("id"), F.count_distinct("id")).first() == (first["stored"],) * 2
