"""Landing job: signed feed files to the raw table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginewatch import session
from enginewatch.functions import readings as R
from enginewatch.operators import contract, decode, envelopes
from enginewatch.plans.verification import new_lines
from enginewatch.sources import feed, sinks
from enginewatch.sources.tables import read_public_key, read_table

LINE = ("file_id", "line_no")


def judge_lines(lines: DataFrame, public_pem: str) -> DataFrame:
    """Each line with its ``outcome`` and, where that is ``stored``, its reading
    in the raw table's types.

    The signature decides first, then the reading's own checks, then the
    table's contract.
    """
    return judge_readings(envelopes.classify_lines(lines, public_pem))


def judge_readings(judged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``judge_lines`` for lines whose signature has been judged (``outcome``,
    ``payload``); the columns ``keep`` stay."""
    kept = (*LINE, "line", *keep)
    parsed = judged.select(*kept, "outcome", F.when(F.col("outcome") == "valid", envelopes.standard_json(F.col("payload"))).alias("payload"))
    parsed = parsed.select("*", F.inline(F.array(F.struct(R.parse_members(F.col("payload")).alias("members")))))
    parsed = parsed.select(*kept, "outcome", F.inline(F.array(F.struct(
        R.member_types(F.col("members")).alias("types"), R.extract(F.col("members")).alias("values")))))
    reason = F.when(F.col("outcome") != "valid", F.col("outcome")).otherwise(R.reading_reason(F.col("types"), F.col("values")))
    readings = parsed.select(*kept, reason.alias("reason"), *R.reading_columns(F.col("values")))
    held = contract.enforce(readings, "raw", keep=(*kept, "reason"))
    return held.select(*kept, F.coalesce("reason", "violation", F.lit("stored")).alias("outcome"), *decode.READING_COLUMNS)


def load_landed_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Verify every line of the landed files, append good readings to the raw
    table with row ids and quarantine the other lines with their bytes and outcome.

    Lines are known by file and number: a rerun with the same ``out_dir`` adds no
    row to either table.  Returns all non-empty lines with their outcome.
    """
    out_dir = out_dir or session.fresh_dir(spark, "landing")
    raw, quarantine = f"{out_dir}/raw", f"{out_dir}/quarantine"
    lines = feed.lines_of_files(read_table(spark, tables_dir, "landed_files"))
    judged = sinks.stage(spark, judge_lines(lines, read_public_key(spark, tables_dir, "landing_keys")), "judged-lines")
    good, bad = judged.where("outcome = 'stored'").drop("line"), judged.where("outcome <> 'stored'").select(*LINE, "outcome", "line")
    sinks.append_with_ids(spark, new_lines(spark, good, raw, LINE), raw, order=LINE, partition_by=("factory_id",))
    sinks.write_table(new_lines(spark, bad, quarantine, LINE), quarantine, partition_by=("outcome",), mode="append")
    columns = [*LINE, "outcome", *decode.READING_COLUMNS]
    stored, rejected = (spark.read.schema(judged.drop("line").schema).parquet(path).select(*columns) for path in (raw, quarantine))
    return stored.union(rejected)
