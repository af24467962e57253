"""Segmented per-key scans equal one-partition-per-key window functions,
including keys that span many segments and repeated timestamps."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from enginewatch.operators import history, scans

BASE = dt.datetime(2026, 5, 25)


def raw_rows(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b"])
        t = BASE + dt.timedelta(seconds=rnd.choice([0, 0, 5, 30, 61, 200, 4000]) * rnd.randint(0, 60))
        vib = None if rnd.random() < 0.05 else round(rnd.uniform(1, 7), 2)
        rows.append((i, "f", key, t, 100.0, 90.0, round(rnd.uniform(740, 780), 2), vib, 150.0, 150.0, 3000.0))
    schema = ("id long, factory_id string, engine_id string, timestamp timestamp, temp_air double, "
              "temp_oil double, temp_exhaust double, vibration double, pressure_1 double, "
              "pressure_2 double, rpm double")
    return spark.createDataFrame(rows, schema)


def test_previous_row(spark):
    df = raw_rows(spark)
    got = scans.previous_row(df, ["engine_id"], ["timestamp", "id"], ["vibration", "id"],
                             scans.time_segment(F.col("timestamp"), 600))
    w = Window.partitionBy("engine_id").orderBy("timestamp", "id")
    want = df.select("id", F.lag("id").over(w).alias("prev_id"))
    diff = got.select("id", "prev_id").exceptAll(want)
    assert diff.count() == 0


def test_running_max(spark):
    df = raw_rows(spark)
    got = scans.running_max(df, ["engine_id"], ["timestamp", "id"], "temp_exhaust",
                            scans.time_segment(F.col("timestamp"), 300), "m", inclusive=False)
    w = Window.partitionBy("engine_id").orderBy("timestamp", "id").rowsBetween(
        Window.unboundedPreceding, -1)
    want = df.select("id", F.max("temp_exhaust").over(w).alias("m"))
    assert got.select("id", "m").exceptAll(want).count() == 0


def test_trailing_range(spark):
    df = raw_rows(spark)
    got = history.trailing_vibration(df).select("id", "trailing_mean", "trailing_count")
    w = Window.partitionBy("factory_id", "engine_id").orderBy(F.unix_micros("timestamp")).rangeBetween(
        -60_000_000, 0)
    want = df.select("id", F.avg("vibration").over(w).alias("m"), F.count("vibration").over(w).alias("c"))
    j = got.join(want, "id")
    assert j.count() == df.count()
    assert j.where((F.col("trailing_count") != F.col("c"))
                   | (F.abs(F.coalesce(F.col("trailing_mean") - F.col("m"), F.lit(0.0))) > 1e-9)).count() == 0


def test_sessions_split_only_beyond_gap(spark):
    df = raw_rows(spark)
    sessions = history.activity_sessions(df, gap_s=60, segment_s=900).collect()
    pdf = df.toPandas().sort_values(["engine_id", "timestamp", "id"])
    want = 0
    for _, g in pdf.groupby("engine_id"):
        ts = g["timestamp"].to_numpy()
        want += 1 + int((np.diff(ts) > np.timedelta64(60, "s")).sum())
    assert len(sessions) == want
    assert sum(r["readings"] for r in sessions) == len(pdf)


def test_ewma_matches_sequential(spark):
    df = raw_rows(spark)
    got = {r["id"]: r["ewma"] for r in history.exhaust_ewma(df, alpha=0.1).collect()}
    pdf = df.toPandas().sort_values(["factory_id", "engine_id", "timestamp", "id"])
    for _, g in pdf.groupby(["factory_id", "engine_id"]):
        e = None
        for i, x in zip(g["id"], g["temp_exhaust"]):
            e = x if e is None else 0.1 * x + 0.9 * e
            assert abs(got[i] - e) < 1e-9
