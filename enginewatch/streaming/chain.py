"""Streams that follow another stream's table, batch by batch.

A stream announces each batch once it is stored whole.  The follower reads the
announcements as a stream of its own, with its own checkpoint, and takes the
announced batches in the order in which they were written.  Either stream can
be stopped and resumed alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enginewatch import session
from enginewatch.streaming import batches

THROUGH = "through bigint"


def announce(spark: SparkSession, table: str, batch_id: int) -> None:
    """Say that ``table`` is complete up to this batch."""
    batches.write_once(spark, spark.range(1).select(F.lit(batch_id).cast("long").alias("through")), f"{table}_announced", batch_id)


def follow(spark: SparkSession, table: str, schema: str, out_dir: str, each: Callable[[DataFrame, int], None],
           trigger: dict | None = None, max_batches: int | None = None) -> StreamingQuery:
    """Call ``each(rows, number)`` for the new batches of ``table``; ``number`` counts
    the calls.  A call that is repeated after a failure gets the same rows.
    ``max_batches`` is how many announcements a call takes at most."""
    session.make_dir(spark, f"{table}_announced")
    reader = spark.readStream.schema(THROUGH).option("recursiveFileLookup", "true")
    if max_batches:
        reader = reader.option("maxFilesPerTrigger", max_batches)

    def step(announced: DataFrame, number: int) -> None:
        before = batches.read_batch(spark, f"{out_dir}/followed", number - 1, THROUGH).first()
        done = before.through if before else -1
        # announcements of one moment can arrive in any order; each stands for all batches before it
        newest = announced.agg(F.max("through")).first()[0]
        through = done if newest is None else max(done, newest)
        rows = batches.read_batches(spark, table, done + 1, through, schema)
        each(spark.createDataFrame([], schema) if rows is None else rows.drop("batch"), number)
        batches.write_once(spark, spark.range(1).select(F.lit(through).cast("long").alias("through")), f"{out_dir}/followed", number)

    return (reader.parquet(f"{table}_announced").writeStream.foreachBatch(step)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/followed")
            .trigger(**(trigger or {"availableNow": True})).start())
