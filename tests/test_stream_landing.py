"""Landing as a stream: the batch job's lines, with repeated readings recognised."""

from __future__ import annotations

import base64
import json
from enginewatch.sources import feed
from enginewatch.streaming import landing as stream_landing


def test_lines_are_examined_in_one_python_process_per_task(spark, small_tables):
    lines = stream_landing.examined_lines(spark.read.parquet(f"{small_tables}/landed_files.parquet"))
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
