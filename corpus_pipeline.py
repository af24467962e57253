"""Clean a document corpus and pack it for training.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept, and is written and read again before the next one starts, so a
failed run loses one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginewatch.llm import decontamination, jobs, quality, severity, simhash
from enginewatch.sources import sinks


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, jobs.read_corpus(spark, tables_dir, "labels"), "quality")
    return docs.where(quality.quality(model, F.col("text")) >= jobs.LEAST_QUALITY)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of high expected severity."""
    model = severity.fit(docs, jobs.read_corpus(spark, tables_dir, "labels"), "toxic")
    return docs.where(severity.severity(model, F.col("text")) < jobs.TOXIC_SEVERITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_duplicates(docs, shingle=3, distance=2)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.without_contaminated(docs, jobs.read_corpus(spark, tables_dir, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = jobs.read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = sinks.stage(spark, stage(spark, docs, tables_dir), name)
    return docs
