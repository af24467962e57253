"""Repair of the stored aggregate table from stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enginewatch.config import MAX_ID_LENGTH, METRICS
from enginewatch.operators import contract, history, windows

MEANS = tuple(f"avg_{m}" for m in METRICS)
WINDOW = ("factory_id", "engine_id", "window_id")


def usable_windows(window_history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored rows that keep the table's contract and name their window, the latest
    insert of each; and all other rows with their ``violation``."""
    held = contract.enforce(window_history, "aggregate")
    held = held.withColumn("violation", F.coalesce("violation", F.when(F.col("watermark").isNull(), "missing_watermark")))
    rows = held.where("violation is null").withColumn("window_id", windows.whole_epoch_seconds(F.col("watermark")))
    latest = rows.groupBy(*WINDOW).agg(F.max_by(F.struct(*MEANS, "batch_size"), "id").alias("w"))
    return latest.select(*WINDOW, "w.*"), held.where("violation is not null")


def rebuild_windows(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """A row per factory, engine and window: recomputed from ``raw`` without restart
    copies where it has readings (``source`` raw), else as in ``stored``."""
    fits = (F.length("factory_id") <= MAX_ID_LENGTH) & (F.length("engine_id") <= MAX_ID_LENGTH)
    columns = (*WINDOW, *MEANS, "batch_size")
    recomputed = history.backfill_windows(history.dedupe(raw.where(fits))).select(*columns, F.lit("raw").alias("source"))
    others = stored.join(recomputed, list(WINDOW), "left_anti").select(*columns, F.lit("stored").alias("source"))
    start, end = windows.window_bounds(F.col("window_id"))
    return recomputed.union(others).select(
        *WINDOW, start.alias("window_start"), end.alias("window_end"), windows.window_label(F.col("window_id")).alias("watermark"),
        *MEANS, "batch_size", "source")
