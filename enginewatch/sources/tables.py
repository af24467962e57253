"""Readers for the stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a tables
folder.  Readers select the needed columns and apply simple filters, which
Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginewatch import session


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    session.prepare(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_topics(
    spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Broker log restricted to the subscribed topics (all when None).

    The topic filter is an ``IN`` on a plain column, so it reaches the scan
    as a pushed filter, and on a log stored with ``partitionBy("topic")`` it
    prunes whole folders.
    """
    df = read_table(spark, tables_dir, "broker_messages")
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return spread(spark, df)


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    Decoding messages is CPU-bound JSON work.  A log landed as a few large
    row groups would otherwise decode on a few cores; a large log already has
    many splits and is left alone, so no shuffle is added at scale.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_public_key(spark: SparkSession, tables_dir: str, table: str = "key_pairs") -> str:
    """PEM of the trusted public key; the key table holds exactly one row."""
    rows = read_table(spark, tables_dir, table).select("public_pem").limit(2).collect()
    if len(rows) != 1:
        raise ValueError("the key table must hold exactly one key")
    return rows[0]["public_pem"]


def read_private_key(spark: SparkSession, tables_dir: str) -> str:
    rows = read_table(spark, tables_dir, "key_pairs").select("private_pem").limit(2).collect()
    if len(rows) != 1:
        raise ValueError("the key table must hold exactly one key")
    return rows[0]["private_pem"]
