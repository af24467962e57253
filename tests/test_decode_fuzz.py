"""Random messages: the decoder's verdict equals a plain-Python decoder that
uses ``json.loads`` and ``datetime.strptime``, as a consumer written in
Python would."""

from __future__ import annotations

import datetime as dt
import json
import random

from enginewatch.operators import decode

METRICS = ("temp_air", "temp_oil", "temp_exhaust", "vibration", "pressure_1", "pressure_2", "rpm")


def python_reason(value: bytes):
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        inner = json.loads(text)
        obj = json.loads(inner) if isinstance(inner, str) else None
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    for k in ("factory_id", "engine_id"):
        if not isinstance(obj.get(k), str) or len(obj[k]) > 15:
            return "bad_id"
    ts = obj.get("timestamp")
    try:
        if not isinstance(ts, str):
            raise ValueError
        dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "bad_timestamp"
    for m in METRICS:
        v = obj.get(m)
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return "bad_metric"
    return None


def random_value(rnd):
    return rnd.choice([
        lambda: rnd.randint(-5, 5000), lambda: round(rnd.uniform(-10, 1000), rnd.randint(0, 4)),
        lambda: None, lambda: True, lambda: "100.5", lambda: "", lambda: [1], lambda: {"x": 1},
        lambda: "é" * rnd.randint(1, 20), lambda: "engine_" + str(rnd.randint(0, 10**12)),
    ])()


def random_time(rnd):
    y, mo, d = rnd.choice([2024, 2026]), rnd.randint(1, 12), rnd.randint(1, 31)
    h, mi, s = rnd.randint(0, 23), rnd.randint(0, 59), rnd.randint(0, 59)
    pad = rnd.random() < 0.7
    fmt = (f"{y}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}" if pad else f"{y}-{mo}-{d} {h}:{mi}:{s}")
    return rnd.choice([
        lambda: fmt, lambda: fmt, lambda: fmt.replace(" ", "T"), lambda: fmt + ".5",
        lambda: fmt + "Z", lambda: fmt.replace(" ", "  "), lambda: f"{y}-02-30 00:00:00",
        lambda: f"{y}-02-29 12:00:00", lambda: f"{y}-13-01 00:00:00", lambda: f"{y}-01-01 24:00:00",
        lambda: f"{y}-01-01 00:60:00", lambda: f"{y}-01-01 00:00:60", lambda: 20260601,
    ])()


def random_message(rnd) -> bytes:
    obj = {"factory_id": "factory_00" + str(rnd.randint(1, 3)), "engine_id": "engine_00" + str(rnd.randint(1, 9)),
           "timestamp": random_time(rnd)}
    for m in METRICS:
        obj[m] = round(rnd.uniform(0, 3000), 2) if rnd.random() < 0.9 else random_value(rnd)
    for k in list(obj):
        r = rnd.random()
        if r < 0.03:
            del obj[k]
        elif r < 0.06:
            obj[k] = random_value(rnd)
    if rnd.random() < 0.1:
        obj["firmware"] = "x" * rnd.randint(0, 3000)
    text = json.dumps(obj, ensure_ascii=rnd.random() < 0.5)
    wrap = rnd.random()
    if wrap < 0.8:
        out = json.dumps(text).encode("utf-8")
    elif wrap < 0.85:
        out = text.encode("utf-8")
    elif wrap < 0.9:
        out = json.dumps(text).encode("utf-8")[: rnd.randint(1, 60)]
    elif wrap < 0.95:
        out = b"\xff" + json.dumps(text).encode("utf-8")
    else:
        out = json.dumps(json.dumps([1, 2])).encode("utf-8")
    return out


def test_random_messages_match_python_decoder(spark):
    rnd = random.Random(20260601)
    values = [random_message(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value binary")
    got = {r["offset"]: r["reason"] for r in decode.decode_messages(df).select("offset", "reason").collect()}
    want = {i: python_reason(v) for i, v in enumerate(values)}
    diffs = [(i, values[i][:200], got[i], want[i]) for i in want if got[i] != want[i]]
    assert not diffs, diffs[:5]
    kinds = set(want.values())
    assert {None, "not_utf8", "not_json", "bad_id", "bad_timestamp", "bad_metric"} <= kinds
