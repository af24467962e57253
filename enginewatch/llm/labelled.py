"""Labelled documents for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents.

    The choice is random but fixed: rows come in the order of a hash of their
    doc_id.  Its bounded size allows broadcasting it, so texts are not shuffled.
    """
    chosen = (labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null and label is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
