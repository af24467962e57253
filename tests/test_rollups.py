"""Scheduled rollups: any spacing of runs gives what one computation gives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from enginewatch import session
from enginewatch.config import METRICS
from enginewatch.operators import decode
from enginewatch.plans import consumer
from enginewatch.streaming import rollups

LEVELS = {"minute": dict(second=0), "hour": dict(second=0, minute=0), "day": dict(second=0, minute=0, hour=0)}


def periods(readings) -> dict:
    """Readings, means, runs and last run of every period, by a plain walk; runs are hourly."""
    held: dict = {}
    for r in readings:
        hour = r.msg_timestamp.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
        for level, start in LEVELS.items():
            held.setdefault((level, r.factory_id, r.engine_id, r.timestamp.replace(**start)), []).append((hour, r))
    return {k: (len(v), *[round(sum(r[m] for _, r in v) / len(v), 6) for m in METRICS], len({h for h, _ in v}), max(h for h, _ in v))
            for k, v in held.items()}


def shown(frame) -> dict:
    return {tuple(r[:4]): (r.readings, *[round(r[f"avg_{m}"], 6) for m in METRICS], r.runs, r.last_run) for r in frame.collect()}


def test_hourly_runs_equal_one_computation(spark, tiny_tables):
    out = session.fresh_dir(spark, "rollups")
    want = periods(consumer.accepted(spark, tiny_tables, None).collect())
    assert shown(rollups.scheduled_rollup_refresh(spark, tiny_tables, out)) == want
    messages = spark.read.parquet(f"{tiny_tables}/broker_messages.parquet")
    rollups.refresh_rollups(spark, messages, out, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))  # nothing new
    assert shown(rollups.read_rollups(spark, out)) == want


def test_runs_take_every_message_once(spark, tiny_tables, monkeypatch):
    """Messages that reach the log after a run, with times before it, and a run that fails midway."""
    log = spark.read.parquet(f"{tiny_tables}/broker_messages.parquet").where("topic in ('factory_001', 'factory_002', 'factory_003')")
    ends = dict(log.groupBy("topic").agg(F.max("offset")).collect())
    half = F.create_map(*[F.lit(x) for t, end in ends.items() for x in (t, end // 2)])[F.col("topic")]
    early = log.where((F.col("offset") <= half) & (F.col("topic") != "factory_003"))
    out, late = session.fresh_dir(spark, "rollups"), dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc)
    rollups.refresh_rollups(spark, early, out, dt.datetime(2026, 6, 1, 1, tzinfo=dt.timezone.utc))
    rollups.refresh_rollups(spark, early, out, late)

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(rollups.KeyedState, "change", fail)
        try:
            rollups.refresh_rollups(spark, log.where("topic <> 'factory_002'"), out, late)
        except RuntimeError:
            pass
    rollups.refresh_rollups(spark, log, out, late)
    rollups.refresh_rollups(spark, log, out, late)
    got = {k: v[:-2] for k, v in shown(rollups.read_rollups(spark, out)).items()}
    assert got == {k: v[:-2] for k, v in periods(decode.accepted_readings(log).collect()).items()}


def test_messages_of_a_run_are_decoded_on_all_cores(spark, tiny_tables, monkeypatch):
    """Also when they lie in one part of the log."""
    log = spark.read.parquet(f"{tiny_tables}/broker_messages.parquet").coalesce(1)
    parts, decoded = [], decode.accepted_readings

    def watched(messages):
        parts.append(messages.rdd.getNumPartitions())
        return decoded(messages)

    monkeypatch.setattr(decode, "accepted_readings", watched)
    rollups.refresh_rollups(spark, log, session.fresh_dir(spark, "rollups"), dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc))
    assert len(parts) == 1 and parts[0] >= spark.sparkContext.defaultParallelism
