"""Feed-line jobs against a plain-Python reading of the same rules, on the
regular tables and the copy with odd rows."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest

from enginewatch.functions.rsapss import Verifier
from enginewatch.plans import dashboard, history, pipeline, verification

from .conftest import data_dir

METRICS = ("temp_air", "temp_oil", "temp_exhaust", "vibration", "pressure_1", "pressure_2", "rpm")
TIME = re.compile(r"^(\d{4})-(1[0-2]|0[1-9]|[1-9])-(3[01]|[12]\d|0[1-9]|[1-9])\s+"
                  r"(2[0-3]|[01]\d|\d):([0-5]\d|\d):([0-5]\d|\d)$")


def scales():
    out = [data_dir("sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def parse(raw):
    try:
        return json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None


def judge(tables):
    """line_id -> (outcome, envelope) for every non-empty line."""
    key = pq.read_table(f"{tables}/key_pairs.parquet").to_pylist()[0]["public_pem"]
    verifier = Verifier(key)
    out = {}
    for r in pq.read_table(f"{tables}/feed_lines.parquet").to_pylist():
        if not r["line"]:
            continue
        env = parse(r["line"])
        if not isinstance(env, dict):
            out[r["line_id"]] = ("unparseable", None, r)
            continue
        data, sig = env.get("data"), env.get("signature")
        if not (data and sig):
            out[r["line_id"]] = ("incomplete", env, r)
            continue
        ok = False
        if isinstance(sig, str):
            try:
                ok = verifier.verify(json.dumps(data).encode(), base64.b64decode(sig))
            except (binascii.Error, ValueError):
                ok = False
        if not ok:
            out[r["line_id"]] = ("bad_signature", env, r)
        elif not (isinstance(data, dict) and isinstance(data.get("factory_id"), str)):
            out[r["line_id"]] = ("unroutable", env, r)
        else:
            out[r["line_id"]] = ("valid", env, r)
    return out


def reading_reason(obj):
    def is_num(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)

    for k in ("factory_id", "engine_id"):
        if not isinstance(obj.get(k), str) or len(obj[k]) > 15:
            return "bad_id"
    ts = obj.get("timestamp")
    if not isinstance(ts, str) or not TIME.match(ts):
        return "bad_timestamp"
    try:
        dt.datetime(*[int(x) for x in TIME.match(ts).groups()])
    except ValueError:
        return "bad_timestamp"
    if not all(is_num(obj.get(m)) for m in METRICS):
        return "bad_metric"
    return None


@pytest.mark.parametrize("tables", scales())
def test_parse_and_complete(spark, tables):
    want_parsed, want_complete = {}, {}
    for r in pq.read_table(f"{tables}/feed_lines.parquet").to_pylist():
        env = parse(r["line"])
        if not isinstance(env, dict):
            continue
        sig = env.get("signature")
        sig_text = sig if isinstance(sig, str) else (None if sig is None else json.dumps(sig))
        data_json = json.dumps(env["data"]) if "data" in env else None
        want_parsed[r["line_id"]] = ("data" in env, "signature" in env, data_json, sig_text)
        if env.get("data") and sig:
            want_complete[r["line_id"]] = (data_json, sig_text)
    got = {r["line_id"]: (r["has_data"], r["has_signature"], r["data_json"], r["signature"])
           for r in verification.parse_envelopes(spark, tables).collect()}
    assert got == want_parsed
    got = {r["line_id"]: (r["data_json"], r["signature"])
           for r in verification.complete_envelopes(spark, tables).collect()}
    assert got == want_complete


@pytest.mark.parametrize("tables", scales())
def test_signatures_replays_quality_and_storability(spark, tables):
    judged = judge(tables)
    got = {r["line_id"]: r["valid"] for r in verification.verify_signatures(spark, tables).collect()}
    assert got == {i: o not in ("incomplete",) and o != "bad_signature"
                   for i, (o, _, _) in judged.items() if o not in ("unparseable", "incomplete")}

    groups = {}
    for i, (o, env, _) in sorted(judged.items()):
        if o == "valid":
            k = (json.dumps(env["data"]), base64.b64decode(env["signature"]))
            groups.setdefault(k, []).append(i)
    want = {i: (min(ids), len(ids)) for ids in groups.values() if len(ids) > 1
            for i in ids if i != min(ids)}
    got = {r["line_id"]: (r["first_line_id"], r["copies"])
           for r in verification.feed_replays(spark, tables).collect()}
    assert got == want

    lines = pq.read_table(f"{tables}/feed_lines.parquet").to_pandas()
    got = {r["landing_file"]: r.asDict() for r in verification.feed_quality_by_file(spark, tables).collect()}
    for f, g in lines.groupby("landing_file"):
        row = got[f]
        assert row["lines"] == len(g)
        assert row["empty"] == int((g["line"].map(len) == 0).sum())
        for o in ("valid", "unparseable", "incomplete", "bad_signature", "unroutable"):
            assert row[o] == sum(1 for i in g["line_id"] if i in judged and judged[i][0] == o)

    want = {}
    for i, (o, env, _) in judged.items():
        if o == "valid":
            reason = reading_reason(env["data"])
            if reason:
                want[i] = (env["data"]["factory_id"], reason)
    got = {r["line_id"]: (r["topic"], r["reason"])
           for r in verification.verified_but_unstorable(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("tables", scales())
def test_feed_to_snapshot(spark, tables):
    judged = judge(tables)
    rows = []
    for i, (o, env, _) in sorted(judged.items()):
        if o != "valid" or env["data"]["factory_id"] not in ("factory_001", "factory_002"):
            continue
        d = env["data"]
        if reading_reason(d) is None:
            ts = dt.datetime(*[int(x) for x in TIME.match(d["timestamp"]).groups()])
            rows.append((i, d["factory_id"], d["engine_id"], ts, *[float(d[m]) for m in METRICS]))
    clock, on_time = {}, []
    for r in rows:
        e = r[2]
        if not (e in clock and r[3] < clock[e] - dt.timedelta(seconds=10)):
            on_time.append(r)
        clock[e] = max(clock.get(e, r[3]), r[3])
    origin = dt.datetime(2025, 1, 1)
    wins = {}
    for r in on_time:
        w = math.floor((r[3] - origin).total_seconds() / 10)
        wins.setdefault((r[2], w), []).append(r)
    want = {}
    for (e, w), rs in wins.items():
        label = min(rs, key=lambda r: (r[3], r[0]))[1]
        if label == "factory_001" and (e not in want or w > want[e][0]):
            want[e] = (w, len(rs), sum(r[4] for r in rs) / len(rs))
    got = {r["engine_id"]: (r["window_id"], r["batch_size"], r["avg_temp_air"])
           for r in pipeline.feed_to_snapshot(spark, tables).collect()}
    assert set(got) == set(want)
    for e in want:
        assert got[e][:2] == want[e][:2] and abs(got[e][2] - want[e][2]) < 1e-9


def half_away(v, places):
    q = Decimal(1).scaleb(-places)
    return str(Decimal(v).quantize(q, rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("tables", scales())
def test_cards_and_json_follow_the_snapshot(spark, tables):
    snap = {r["engine_id"]: r for r in dashboard.latest_snapshot(spark, tables).collect()}
    cards = dashboard.engine_cards(spark, tables).collect()
    assert {c["engine_id"] for c in cards} == {e for e in snap if re.fullmatch(r"engine_00[1-6]", e)}
    for c in cards:
        s = snap[c["engine_id"]]
        if s["avg_temp_air"] is not None:
            assert c["temp_air"] == half_away(s["avg_temp_air"], 2) + " °C"
        if s["avg_vibration"] is not None:
            assert c["vibration"] == half_away(s["avg_vibration"], 2)
        if s["avg_rpm"] is not None:
            assert c["rpm"] == half_away(s["avg_rpm"], 0)
    doc = dashboard.snapshot_json(spark, tables).collect()[0]
    data = json.loads(doc["data"])
    assert doc["engines"] == len(snap) == len(data)
    assert [d["engine_id"] for d in data] == sorted(snap)
    for d in data:
        assert d["avg_temp_exhaust"] == snap[d["engine_id"]]["avg_temp_exhaust"]


@pytest.mark.parametrize("tables", scales())
def test_ewma_on_stored_history(spark, tables):
    got = {r["id"]: r["ewma"] for r in history.exhaust_ewma(spark, tables).collect()}
    pdf = pd.read_parquet(f"{tables}/raw_history.parquet").dropna(subset=["timestamp", "temp_exhaust"])
    pdf = pdf.sort_values(["factory_id", "engine_id", "timestamp", "id"])
    assert len(got) == len(pdf)
    for _, g in pdf.groupby(["factory_id", "engine_id"]):
        e = None
        for i, x in zip(g["id"], g["temp_exhaust"]):
            e = x if e is None else 0.1 * x + 0.9 * e
            assert abs(got[i] - e) < 1e-9
