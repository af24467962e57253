"""Streaming landing job: each signed reading is stored once, however often it is sent.

What was signed is known by a hash of the canonical payload and the decoded
signature.  A table holds the verdict on every such pair with the line that
brought it first, so a line that is sent again costs no second signature check
and is recognised as a replay many runs later.  A replay carries the time of
its first copy, so the table is kept in a folder per day of the readings, and
a batch looks only into the days that it holds itself.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark.sql.streaming import StreamingQuery

from enginewatch import session
from enginewatch.operators import decode, envelopes
from enginewatch.plans.landing import LINE, judge_readings
from enginewatch.plans.verification import signature_bytes
from enginewatch.sources import feed
from enginewatch.sources.tables import read_public_key, table_path
from enginewatch.streaming import batches, sources

VERDICTS = "signed string, day string, file_id bigint, line_no int, valid boolean"
EXAMINED = ("file_id bigint, line_no int, line binary, env struct<parsed: boolean, complete: boolean, factory_id: string>, "
            "payload string, signature string, signed string, day string")
RESULT = (*LINE, "outcome", "first_file_id", "first_line_no", *decode.READING_COLUMNS)
STORED = ("file_id bigint, line_no int, line binary, outcome string, first_file_id bigint, first_line_no int, "
          "factory_id string, engine_id string, timestamp timestamp, temp_air double, temp_oil double, temp_exhaust double, "
          "vibration double, pressure_1 double, pressure_2 double, rpm double")

#: Lines that a Python process holds at once.
ARROW_ROWS = 1000


@pandas_udf(T.StructType([*envelopes.ENVELOPE.fields, T.StructField("proof", T.BinaryType())]))
def examine_signed_lines(lines: pd.Series) -> pd.DataFrame:
    """``envelopes.examine_lines`` with the decoded signature (``proof``): a function
    of its own for that would take another Python process per task."""
    rows = [envelopes.examine_line(raw) for raw in lines]
    proofs = [signature_bytes(r["signature"]) if r["complete"] and r["signature_is_text"] else None for r in rows]
    return pd.DataFrame(rows, columns=envelopes.ENVELOPE.fieldNames()).assign(proof=pd.Series(proofs, dtype="object"))


def examined_lines(files: DataFrame) -> DataFrame:
    """The lines of ``files`` with what was signed (``signed``; null if there is nothing to verify)."""
    lines = feed.lines_of_files(files).withColumn("env", examine_signed_lines.asNondeterministic()(F.col("line")))
    can_verify = F.col("env.complete") & F.col("env.signature_is_text")
    lines = lines.select(*LINE, "line", "env", F.when(can_verify, F.col("env.signature")).alias("signature"))
    proof = F.coalesce("env.proof", F.col("signature").cast("binary"))
    signed = F.sha2(F.concat(F.unhex(F.sha2("env.data_json", 256)), proof), 256)
    day = F.regexp_extract("env.data_json", r'"timestamp": "(\d{4}-\d{1,2}-\d{1,2})', 1)
    return lines.select(*LINE, "line", F.struct("env.parsed", "env.complete", "env.factory_id").alias("env"),
                        F.col("env.data_json").alias("payload"), "signature", signed.alias("signed"), day.alias("day"))


def new_verdicts(lines: DataFrame, known: DataFrame, public_pem: str) -> DataFrame:
    """Check what no earlier line has signed, once for all lines of the batch that repeat it."""
    signed = lines.where("signed is not null")
    first = signed.join(known, "signed", "left_anti").groupBy("signed", "day").agg(
        F.min(F.struct(*LINE, "payload", "signature")).alias("first"))
    valid = envelopes.verify_udf(public_pem)(F.col("first.payload"), F.col("first.signature"))
    return first.select("signed", "day", "first.file_id", "first.line_no", valid.alias("valid"))


def land_batch(spark: SparkSession, files: DataFrame, batch_id: int, public_pem: str, out_dir: str) -> None:
    """Store the new readings of ``files`` and quarantine all other lines with their outcome."""
    verdicts = f"{out_dir}/verdicts"
    batches.write_once(spark, examined_lines(files), f"{out_dir}/examined", batch_id)
    lines = batches.read_batch(spark, f"{out_dir}/examined", batch_id, EXAMINED)
    days = [r.day for r in lines.where("signed is not null").select("day").distinct().collect()]  # few: the feed is live
    earlier = batches.read(spark, verdicts, schema=f"{VERDICTS}, by_day string").where(
        (F.col("batch") < batch_id) & F.coalesce("by_day", F.lit("")).isin(days)).select("signed", *LINE, "valid")
    batches.write_once(spark, new_verdicts(lines, earlier, public_pem), verdicts, batch_id, partition_by=("day",))

    fresh = batches.read_batch(spark, verdicts, batch_id, VERDICTS).select(*earlier.columns)
    known = earlier.union(fresh).select("signed", F.col("file_id").alias("first_file_id"), F.col("line_no").alias("first_line_no"), "valid")
    judged = judge_readings(envelopes.with_outcome(lines.join(known, "signed", "left"), F.col("valid")), ("first_file_id", "first_line_no"))
    is_replay = (F.col("outcome") == "stored") & (
        (F.col("first_file_id") != F.col("file_id")) | (F.col("first_line_no") != F.col("line_no")))
    stays = (F.col("outcome") == "stored") & ~is_replay
    rows = judged.select(
        *LINE, F.when(~stays, F.col("line")).alias("line"), F.when(is_replay, "replay").otherwise(F.col("outcome")).alias("outcome"),
        *[F.when(is_replay, F.col(c)).alias(c) for c in ("first_file_id", "first_line_no")],
        *[F.when(stays, F.col(c)).alias(c) for c in decode.READING_COLUMNS])
    batches.write_once(spark, rows, f"{out_dir}/judged", batch_id, partition_by=("outcome",))
    judged = batches.read_batch(spark, f"{out_dir}/judged", batch_id, STORED)
    batches.append_with_ids(spark, judged.where("outcome = 'stored'").select(*LINE, *decode.READING_COLUMNS), LINE, f"{out_dir}/raw",
                            batch_id, partition_by=("factory_id",))


def start_landing(spark: SparkSession, files: DataFrame, public_pem: str, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Land a stream of whole ``files`` (``file_id``, ``content``), which must arrive in order."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    return (files.writeStream.foreachBatch(lambda batch, batch_id: land_batch(spark, batch, batch_id, public_pem, out_dir))
            .option("checkpointLocation", f"{out_dir}/_checkpoints/landing").trigger(**(trigger or {"availableNow": True})).start())


def read_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line so far with its outcome; quarantined ones keep their bytes in ``judged``."""
    return batches.read(spark, f"{out_dir}/judged", RESULT, STORED)


def stream_land_feed_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land all files that have arrived; a run with the same ``out_dir`` takes new files only."""
    out_dir = out_dir or session.fresh_dir(spark, "landing-stream")
    files = sources.parquet_stream(spark, table_path(tables_dir, "landed_files")).select("file_id", "content")
    start_landing(spark, files, read_public_key(spark, tables_dir, "landing_keys"), out_dir).awaitTermination()
    return read_lines(spark, out_dir)
