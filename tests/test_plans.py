"""Physical plans have the shape the scale design relies on: filters reach
the scan, Python runs only where needed and once, and no step gathers
everything into one partition."""

from __future__ import annotations

from enginewatch.plans import consumer, dashboard, history, verification


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_reaches_the_scan(spark, small_tables):
    p = plan_of(consumer.message_rejects(spark, small_tables))
    assert "PushedFilters: [In(topic, [factory_001,factory_002])]" in p


def test_factory_filter_reaches_the_scan_and_no_ranking_window(spark, small_tables):
    p = plan_of(dashboard.latest_snapshot(spark, small_tables))
    assert "EqualTo(factory_id,factory_001)" in p
    assert "Window" not in p


def test_window_path_has_no_python(spark, small_tables):
    for df in (consumer.window_aggregates_by_factory(spark, small_tables),
               consumer.late_readings_per_key(spark, small_tables),
               history.backfill_windows_from_raw_history(spark, small_tables)):
        p = plan_of(df)
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_each_udf_runs_once_per_row(spark, small_tables):
    p = plan_of(verification.feed_line_outcomes(spark, small_tables))
    assert p.count("ArrowEvalPython") == 2  # parse once, verify once


def test_no_single_partition_steps(spark, small_tables):
    for df in (consumer.late_readings_per_key(spark, small_tables),
               history.vibration_spikes(spark, small_tables),
               history.engine_activity_sessions(spark, small_tables),
               history.trailing_minute_vibration(spark, small_tables),
               dashboard.latest_snapshot_all_factories(spark, small_tables)):
        assert "SinglePartition" not in plan_of(df)


def test_scan_reads_only_needed_columns(spark, small_tables):
    p = plan_of(history.engine_daily_stats(spark, small_tables))
    schema = p[p.index("ReadSchema: "):].split("\n")[0]
    assert "temp_air" not in schema and "pressure_1" not in schema
