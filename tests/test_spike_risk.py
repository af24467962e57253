"""Forecasts of vibration spikes against plain Python, and their quality on stored history."""

from __future__ import annotations

import math
import os
import random
from datetime import datetime, timedelta

from enginewatch.operators import spike_risk

START = datetime(2026, 5, 1)
SCHEMA = "id long, factory_id string, engine_id string, timestamp timestamp, vibration double"


def readings(days: int, seed: int = 3) -> list[tuple]:
    """Made-up readings: some engines spike often, one starts late, one is silent for days."""
    draw, rows = random.Random(seed), []
    for engine in range(12):
        for day in range(4 if engine == 1 else 0, days):
            for _ in range(0 if engine == 2 and day % 3 else draw.randint(1, 4)):
                spike = draw.random() < (0.4 if engine % 4 == 0 else 0.03)
                value = draw.choice([5.0, 9.5]) if spike else draw.choice([1.0, 4.99, None, math.nan, math.inf])
                rows.append((len(rows), "f", f"e{engine}", START + timedelta(days=day, hours=draw.randrange(24)), value))
    return [*rows, (-1, "f", "e0", None, 7.0), (-2, "f", "never", None, 1.0), rows[0]]


def forecasts(spark, rows) -> dict:
    got = spike_risk.forecast(spike_risk.daily_spikes(spark.createDataFrame(rows, SCHEMA))).collect()
    found = {(r.engine_id, (r.day - START.date()).days): r for r in got}
    assert len(found) == len(got)
    return found


def test_days_counts_and_outcomes(spark):
    rows = readings(9)
    got, want = forecasts(spark, rows), {}
    timed = [(e, (t - START).days, v) for _, _, e, t, v in rows if t]
    for engine in {e for e, _, _ in timed}:
        for day in range(3, 10):
            before = sum(e == engine and d < day for e, d, _ in timed)
            spiked = any(e == engine and d == day and v is not None and 5 <= v < math.inf for e, d, v in timed)
            if before:
                want[engine, day] = (before, spiked if day < 9 else None)
    assert {k: (r.readings_before, r.spiked) for k, r in got.items()} == want
    assert all(0 < r.risk < 1 for r in got.values())
    assert got["e0", 9].risk > 2 * got["e3", 9].risk


def test_later_readings_change_no_earlier_risk(spark):
    rows = readings(9)
    earlier = [r for r in rows if r[3] is None or r[3] < START + timedelta(days=6)]
    all_days, six_days = forecasts(spark, rows), forecasts(spark, earlier)
    assert {d for _, d in six_days} == {3, 4, 5, 6}
    assert all(all_days[k].risk == r.risk for k, r in six_days.items())


def test_short_and_empty_tables(spark):
    one_day = [(1, "f", "e", START, 6.0)]
    assert forecasts(spark, []) == forecasts(spark, one_day) == {}
    later = forecasts(spark, [*one_day, (2, "f", "e", START + timedelta(days=2), 1.0)])
    assert list(later) == [("e", 3)] and 0 < later["e", 3].risk < 1 and later["e", 3].spiked is None
