"""Window arithmetic, window means, first-reading labels and the per-engine
event clock, on small hand-made readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from enginewatch.operators import windows

ORIGIN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# seq, factory, engine, seconds after origin, temp_air, rpm; the other
# metrics copy temp_air.
ROWS = [
    (1, 1, 1, -1, 98.0, 2998), (2, 1, 1, 0, 100.0, 3000), (3, 2, 1, 0, 104.0, 3004),
    (4, 1, 1, 9, 102.0, 2999), (5, 1, 2, 9, 99.0, 3000), (6, 1, 2, 9, 101.25, 3001),
    (7, 2, 1, 10, 110.0, 3010), (8, 1, 1, 11, 100.0, 3000), (10, 2, 3, 15, 97.0, 2990),
]


def readings(spark):
    data = [
        (s, f"factory_{f:03d}", f"engine_{e:03d}", ORIGIN + dt.timedelta(seconds=t),
         ORIGIN + dt.timedelta(seconds=100 + s), "t", 0, s, a, a, a, a, a, a, float(r))
        for s, f, e, t, a, r in ROWS
    ]
    schema = ("seq long, factory_id string, engine_id string, timestamp timestamp, "
              "msg_timestamp timestamp, topic string, partition int, offset long, "
              "temp_air double, temp_oil double, temp_exhaust double, vibration double, "
              "pressure_1 double, pressure_2 double, rpm double")
    return spark.createDataFrame(data, schema)


def test_engine_only_key(spark):
    out = windows.window_means(readings(spark), keys=("engine_id",)).collect()
    got = {(r["engine_id"], r["window_id"]): (r["factory_id"], r["avg_temp_air"], r["avg_rpm"],
                                              r["batch_size"], r["watermark"]) for r in out}
    epoch = dt.datetime(1970, 1, 1)
    assert got == {
        ("engine_001", -1): ("factory_001", 98.0, 2998.0, 1, epoch - dt.timedelta(seconds=1)),
        ("engine_001", 0): ("factory_001", 102.0, 3001.0, 3, epoch),
        ("engine_001", 1): ("factory_002", 105.0, 3005.0, 2, epoch + dt.timedelta(seconds=1)),
        ("engine_002", 0): ("factory_001", 100.125, 3000.5, 2, epoch),
        ("engine_003", 1): ("factory_002", 97.0, 2990.0, 1, epoch + dt.timedelta(seconds=1)),
    }


def test_factory_and_engine_key(spark):
    out = windows.window_means(readings(spark), keys=("factory_id", "engine_id")).collect()
    assert len(out) == 7
    assert sum(r["batch_size"] for r in out) == len(ROWS)


def test_window_number_floors_before_origin(spark):
    df = spark.createDataFrame([(ORIGIN - dt.timedelta(microseconds=1),), (ORIGIN,)], "t timestamp")
    got = [r[0] for r in df.select(windows.window_number(F.col("t"), 7)).collect()]
    assert got == [-1, 0]


def test_per_key_clock(spark):
    # Five deliveries of key:t, ten-second windows and delay (made-up keys).
    deliveries = [[("a", 1), ("a", 9), ("b", 2)], [("a", 35)], [("a", 36)],
                  [("a", 3), ("a", 22), ("b", 4)], [("a", 100)]]
    data, n = [], 0
    for batch, rows in enumerate(deliveries):
        for key, t in rows:
            n += 1
            data.append((key, ORIGIN + dt.timedelta(seconds=t),
                         ORIGIN + dt.timedelta(seconds=1000 + n), "t", 0, n))
    df = spark.createDataFrame(
        data, "engine_id string, timestamp timestamp, msg_timestamp timestamp, topic string, "
              "partition int, offset long")
    flagged = windows.flag_late(df, key="engine_id", delay_s=10, segment_s=3)
    late = {(r["engine_id"], int((r["timestamp"] - ORIGIN.replace(tzinfo=None)).total_seconds()))
            for r in flagged.where("late").collect()}
    assert late == {("a", 3), ("a", 22)}


def test_label_windows(spark):
    df = spark.createDataFrame(
        [(1, "e", dt.datetime(1970, 1, 1, 0, 0, 1)), (2, "e", None),
         (3, "e", dt.datetime(1969, 12, 31, 23, 59, 59, 500000))],
        "id long, engine_id string, watermark timestamp")
    got = {r["id"]: (r["window_id"], r["window_start"]) for r in windows.label_windows(df).collect()}
    assert got[1] == (1, dt.datetime(2025, 1, 1, 0, 0, 10))
    assert got[2] == (None, None)
    assert got[3][0] == -1
