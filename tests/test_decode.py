"""Topic message decoding: one reading or the first reject reason."""

from __future__ import annotations

import json

from enginewatch.operators import decode

READING = {
    "factory_id": "factory_001", "engine_id": "engine_001", "timestamp": "2025-01-01 00:00:01",
    "temp_air": 100.0, "temp_oil": 90.5, "temp_exhaust": 760.25, "vibration": 2.75,
    "pressure_1": 150.0, "pressure_2": 149.5, "rpm": 3000,
}


def message(obj) -> bytes:
    """The consumer's wire form: the reading's JSON inside a JSON string."""
    return json.dumps(json.dumps(obj)).encode("utf-8")


def variant(**changes):
    r = dict(READING)
    for k, v in changes.items():
        if v is ...:
            r.pop(k)
        else:
            r[k] = v
    return r


# Made-up messages for the test, including deliberately broken ones.
CASES = [
    (message(READING), None),
    (message({**READING, "firmware": "x" * 5000}), None),
    (message(variant(timestamp="2025-1-1 0:0:1")), None),
    (message(variant(rpm=3001.5)), None),
    (json.dumps(READING).encode(), "not_json"),
    (b'"not json at all', "not_json"),
    (b"\xff\xfe\x00", "not_utf8"),
    (message([1, 2]), "not_json"),
    (message(variant(timestamp="2025-01-01T00:00:01")), "bad_timestamp"),
    (message(variant(timestamp="2025-02-30 00:00:00")), "bad_timestamp"),
    (message(variant(timestamp="2025-01-01 00:00:01.5")), "bad_timestamp"),
    (message(variant(timestamp=...)), "bad_timestamp"),
    (message(variant(temp_air=...)), "bad_metric"),
    (message(variant(temp_air=None)), "bad_metric"),
    (message(variant(temp_air="100.0")), "bad_metric"),
    (message(variant(rpm=True)), "bad_metric"),
    (message(variant(engine_id=None)), "bad_id"),
    (message(variant(engine_id="e" * 16)), "bad_id"),
    (message(variant(factory_id=7)), "bad_id"),
    (message(variant(engine_id="e" * 15)), None),
]


def test_reasons(spark):
    rows = [(i, v) for i, (v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "offset long, value binary")
    got = {r["offset"]: r["reason"] for r in decode.decode_messages(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(CASES)}


def test_values(spark):
    df = spark.createDataFrame([(message(READING),)], "value binary")
    row = decode.accepted_readings(df).collect()[0]
    assert row["factory_id"] == "factory_001"
    assert row["timestamp"].isoformat().startswith("2025-01-01T00:00:01")
    assert row["rpm"] == 3000.0 and row["temp_exhaust"] == 760.25


def test_unpadded_time_is_utc(spark):
    df = spark.createDataFrame([(message(variant(timestamp="2026-6-1 0:5:7")),)], "value binary")
    row = decode.accepted_readings(df).selectExpr("cast(unix_seconds(timestamp) as long) s").collect()[0]
    assert row["s"] == 1780272307
