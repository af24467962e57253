"""Verification jobs over landed feed lines: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

import base64
import binascii

import pandas as pd

from enginewatch import session
from enginewatch.functions import readings as R
from enginewatch.operators import envelopes, signing
from enginewatch.sources import sinks
from enginewatch.sources.tables import read_private_key, read_public_key, read_table

OUTCOMES = ("valid", "unparseable", "incomplete", "bad_signature", "unroutable")


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def parse_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that are UTF-8 JSON objects, split into data and signature."""
    return envelopes.parsed_envelopes(lines(spark, tables_dir))


def complete_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed envelopes whose data and signature are both present and truthy."""
    return envelopes.complete_envelopes(lines(spark, tables_dir))


def canonical_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact text each complete envelope's signature covers."""
    return envelopes.canonical_payloads(lines(spark, tables_dir))


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes.classify_lines(lines(spark, tables_dir), read_public_key(spark, tables_dir))


def verify_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every complete envelope, whether its signature verifies."""
    judged = classified(spark, tables_dir)
    return judged.where(F.col("env.complete")).select(
        "line_id", F.col("valid_signature").alias("valid")
    )


def feed_line_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty feed line with its verification outcome."""
    return classified(spark, tables_dir).select("line_id", "landing_file", "line_no", "outcome", "topic")


MESSAGE_SCHEMA = "line_id bigint, topic string, payload string, value binary"


def valid_messages(judged: DataFrame) -> DataFrame:
    valid = judged.where(F.col("outcome") == "valid")
    return valid.select(
        "line_id", "topic", "payload", envelopes.encode_message(F.col("payload")).alias("value")
    )


def route_by_factory(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Publish messages to their factory's topic: append them to the topic
    log partitioned by topic, skipping line ids already published there, so
    a rerun over the same lines adds nothing.  (``sinks.publish_to_kafka``
    sends the same rows to a broker.)"""
    messages = new_lines(spark, messages, path)
    sinks.write_table(messages, path, partition_by=("topic",), mode="append")


def new_lines(spark: SparkSession, rows: DataFrame, path: str, line: Sequence[str] = ("line_id",)) -> DataFrame:
    """The rows whose line, known by the columns ``line``, is not yet in the table at ``path``."""
    if not session.path_exists(spark, path):
        return rows
    return rows.join(spark.read.schema(rows.select(*line).schema).parquet(path), on=list(line), how="left_anti")


def verify_route_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole verification job: verify landed lines, write rejects with their
    outcome and publish valid readings as per-factory topic messages."""
    out_dir = out_dir or session.fresh_dir(spark, "verify-route")
    judged = sinks.stage(spark, classified(spark, tables_dir), "judged-lines")  # signatures are checked once
    rejects = judged.where(F.col("outcome") != "valid").select(
        "line_id", "landing_file", "line_no", "outcome", "line"
    )
    rejects_path = f"{out_dir}/feed_rejects"
    sinks.write_table(new_lines(spark, rejects, rejects_path), rejects_path, partition_by=("outcome",), mode="append")
    route_by_factory(spark, valid_messages(judged), f"{out_dir}/messages")
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{out_dir}/messages").select("line_id", "topic", "payload", "value")


def signature_bytes(text: str | None) -> bytes | None:
    """A signature as Python's lenient base64 decoder reads it; None if it cannot."""
    try:
        return None if text is None else base64.b64decode(text)
    except (binascii.Error, ValueError, TypeError):
        return None


@pandas_udf(T.BinaryType())
def decoded_signature(signatures: pd.Series) -> pd.Series:
    return pd.Series([signature_bytes(s) for s in signatures], dtype="object")


def feed_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines that repeat an earlier valid payload with the same
    signature bytes.  Copy groups are a grouped aggregate joined back for
    groups with a copy, so a line replayed many times stays cheap."""
    valid = classified(spark, tables_dir).where(F.col("outcome") == "valid")
    keyed = valid.select(
        "line_id", "payload", decoded_signature(F.col("env.signature")).alias("sig")
    )
    groups = keyed.groupBy("payload", "sig").agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2)
    tagged = keyed.join(groups, on=["payload", "sig"]).select("line_id", "first_line_id", "copies")
    return tagged.where(F.col("line_id") > F.col("first_line_id"))


def feed_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: line count, empty lines and each verification outcome."""
    all_lines = lines(spark, tables_dir)
    empty = all_lines.where(F.length("line") == 0).select(
        "landing_file", "received_at", F.lit("empty").alias("outcome")
    )
    judged = classified(spark, tables_dir).select("landing_file", "received_at", "outcome")
    both = empty.unionByName(judged)
    counts = [F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in ("empty", *OUTCOMES)]
    return both.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("lines"), *counts,
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
    ).select("landing_file", "lines", "empty", "valid", "unparseable", "incomplete",
             "bad_signature", "unroutable", "first_received", "last_received")


def verified_but_unstorable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed lines whose reading the consumer's checks would reject."""
    valid = valid_messages(classified(spark, tables_dir))
    parsed = valid.select("line_id", "topic", F.inline(F.array(F.struct(
        R.parse_members(envelopes.standard_json(F.col("payload"))).alias("_obj")))))
    examined = parsed.select("line_id", "topic", F.inline(F.array(F.struct(
        R.member_types(F.col("_obj")).alias("_schema"), R.extract(F.col("_obj")).alias("_vals")))))
    reason = R.reading_reason(F.col("_schema"), F.col("_vals"))
    return examined.select("line_id", "topic", reason.alias("reason")).where(F.col("reason").isNotNull())


def sign_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sign every complete stored reading as a feed line and write the lines
    as newline-delimited text.

    A signature costs milliseconds, so the readings are dealt out evenly however
    the table is stored, in several parts per core.
    """
    raw = read_table(spark, tables_dir, "raw_history").repartition(4 * spark.sparkContext.defaultParallelism)
    signed = signing.sign_readings(raw, read_private_key(spark, tables_dir))
    out_dir = out_dir or session.fresh_dir(spark, "signed-feed")
    signed.write.mode("errorifexists").parquet(f"{out_dir}/signed")
    stored = spark.read.parquet(f"{out_dir}/signed")
    stored.select("line").write.mode("errorifexists").text(f"{out_dir}/lines")
    return stored
