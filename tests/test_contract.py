"""Holding rows to the stored tables' contract, and reading landed feed files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from enginewatch.operators import contract
from enginewatch.sources import sinks
from enginewatch.sources.feed import read_feed_text


def test_violations(spark):
    rows = [
        (1, "factory_001", "engine_001", dt.datetime(2026, 6, 1), "1.5"),
        (2, None, "engine_001", dt.datetime(2026, 6, 1), "1.5"),
        (3, "factory_001", "e" * 16, dt.datetime(2026, 6, 1), "1.5"),
        (4, "factory_001", "engine_001", dt.datetime(2026, 6, 1), "warm"),
    ]
    df = spark.createDataFrame(rows, "id long, factory_id string, engine_id string, timestamp timestamp, "
                                     "temp_air string")
    got = {r["id"]: r["violation"] for r in contract.enforce(df, "raw").collect()}
    assert got == {1: None, 2: "missing_factory_id", 3: "long_engine_id", 4: "bad_temp_air"}
    assert [r["id"] for r in contract.conforming(df, "raw").collect()] == [1]


def test_landed_files_keep_bytes(spark, tmp_path):
    # Made-up feed files: one valid-looking line, an empty one, invalid bytes.
    (tmp_path / "a.jsonl").write_bytes(b'{"x": 1}\n\n\xff\xfe bad\nlast')
    (tmp_path / "b.jsonl").write_bytes(b"one\ntwo\n")
    rows = read_feed_text(spark, str(tmp_path)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["landing_file"].rsplit("/", 1)[-1], []).append((r["line_no"], bytes(r["line"])))
    assert sorted(by_file["a.jsonl"]) == [(1, b'{"x": 1}'), (2, b""), (3, b"\xff\xfe bad"), (4, b"last")]
    assert sorted(by_file["b.jsonl"]) == [(1, b"one"), (2, b"two")]
    assert len({r["line_id"] for r in rows}) == len(rows)


def test_folders_hold_few_files_and_ids_no_gaps(spark, tmp_path):
    rows = spark.range(0, 50_000, 1, 16).select(F.col("id").alias("n"), F.when(F.col("id") % 3 > 0, "hot").otherwise("cold").alias("kind"))
    numbered = sinks.with_gapless_ids(rows, ["n"], F.floor(F.col("n") / 7000), start=5)
    sinks.write_table(numbered, str(tmp_path / "t"), partition_by=("kind",))
    assert [len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "t").glob("by_kind=*")] == [1, 1]
    assert spark.read.parquet(str(tmp_path / "t")).where("id = n + 5").count() == 50_000


def test_a_write_fails_on_a_broken_row(spark):
    good, bad = (spark.createDataFrame([("f", e, 3)], "factory_id string, engine_id string, batch_size int") for e in ("e", "e" * 16))
    assert contract.checked(good, "aggregate").collect() == good.collect()
    with pytest.raises(Exception, match="long_engine_id"):
        contract.checked(good.union(bad), "aggregate").collect()
