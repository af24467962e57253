"""Exact duplicates by composable polynomial fingerprints.

A text's bytes are the digits of a number to a fixed base, taken modulo a
prime.  Chunks are hashed independently of each other, and the hash of two
neighbours follows from theirs: the left one is shifted by the length of the
right one and both are added.  A huge text is thus never looked at as a whole.
Texts with equal fingerprints are then compared chunk by chunk.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enginewatch.llm.groups import join_groups
from enginewatch.sources import sinks

#: Bytes of a chunk.
CHUNK = 1 << 16

#: A prime below 2^31: a byte times a power, summed over a chunk, fits 64 bits.
PRIME = (1 << 31) - 1

#: Two bases give two independent hashes of 31 bits.
BASES = (911_382_323, 972_663_749)


class ChunkHash(NamedTuple):
    """The hash of a run of bytes for each base, and the run's length."""

    values: tuple[int, ...]
    length: int


class Polynomial:
    """Hashes bytes as numbers to the given bases, modulo ``prime``."""

    def __init__(self, prime: int = PRIME, bases: tuple[int, ...] = BASES):
        self.prime, self.bases = prime, bases
        self.powers = []
        for base in bases:
            powers = np.ones(1, np.int64)
            while len(powers) < CHUNK:  # powers[i] = base ** i
                powers = np.concatenate([powers, powers * pow(base, len(powers), prime) % prime])
            self.powers.append(powers[::-1].copy())  # the last byte of a chunk has weight 1

    def of_chunk(self, chunk: bytes) -> ChunkHash:
        digits = np.frombuffer(chunk, np.uint8).astype(np.int64)
        return ChunkHash(tuple(int(digits @ p[CHUNK - len(digits):]) % self.prime for p in self.powers), len(digits))

    def join(self, left: ChunkHash, right: ChunkHash) -> ChunkHash:
        """The hash of both runs in a row."""
        values = tuple((a * pow(base, right.length, self.prime) + b) % self.prime
                       for base, a, b in zip(self.bases, left.values, right.values))
        return ChunkHash(values, left.length + right.length)

    def of_text(self, text: bytes) -> int:
        whole, *rest = [self.of_chunk(text[at:at + CHUNK]) for at in range(0, max(len(text), 1), CHUNK)]
        for part in rest:
            whole = self.join(whole, part)
        return sum(value << 31 * i for i, value in enumerate(whole.values))


def fingerprint(text: Column, prime: int = PRIME) -> Column:
    """The fingerprint of a text's UTF-8 bytes as a column."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        polynomial = Polynomial(prime)
        return pd.Series([polynomial.of_text(t.encode()) for t in texts], dtype="int64")

    return hashed(text)


def chunks(text: Column) -> Column:
    """The chunks of a text's bytes, in order; an empty text is one empty chunk."""
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(text) - 1, F.lit(0)), F.lit(CHUNK))
    return F.transform(starts, lambda at: F.substring(text.cast("binary"), at + 1, F.lit(CHUNK)))


def unlike_texts(texts: DataFrame, rows: DataFrame, prime: int) -> DataFrame:
    """The fingerprints (``fingerprint``, ``n_bytes``) that unlike texts share.

    Compares the texts of each repeated fingerprint chunk by chunk: at every
    place, all of them must hold the same chunk.  Copies are folded where they are
    read, so a group costs little more than one of its texts.
    """
    alike = Window.partitionBy("fingerprint", "n_bytes")
    repeated = (rows.groupBy("fingerprint", "n_bytes", "text_hash").agg(F.count("*").alias("n"))
                .withColumn("group_size", F.sum("n").over(alike)).where("group_size > 1")
                .groupBy("text_hash").agg(F.sum("n").alias("n")))
    candidates = join_groups(texts, sinks.stage(rows.sparkSession, repeated, "repeated-fingerprints"), ["text_hash"], "n")
    places = candidates.select(
        fingerprint(F.col("text"), prime).alias("fingerprint"), F.octet_length("text").alias("n_bytes"),
        F.posexplode(chunks(F.col("text"))).alias("place", "chunk"))
    return (places.distinct().groupBy("fingerprint", "n_bytes", "place").count().where("count > 1")
            .select("fingerprint", "n_bytes").distinct())


def exact_duplicates(documents: DataFrame, prime: int = PRIME) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) by equal texts.

    Returns a row per document: ``doc_id``, ``text_sha256``, ``group_size``,
    ``keep_id`` (the greatest doc_id of its group) and ``kept``, which is true for
    one row of each group: one with that id.  A null text counts as empty.  A null
    id is less than any other, so ``keep_id`` is null only where all are.  Other
    columns are ignored.  ``prime`` sets the fingerprint's strength, not the
    result: where the comparison meets unlike texts, their SHA-256 parts them.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    rows = sinks.stage(spark, texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", F.octet_length("text").alias("n_bytes"),
        F.sha2("text", 256).alias("text_sha256"), fingerprint(F.col("text"), prime).alias("fingerprint")), "text-fingerprints")

    unlike = sinks.stage(spark, unlike_texts(texts.select("text", "text_hash"), rows, prime), "unlike-texts")
    parted = rows.join(unlike.withColumn("unlike", F.lit(True)), ["fingerprint", "n_bytes"], "left").withColumn(
        "part", F.when(F.col("unlike"), F.col("text_sha256")))
    key = ["fingerprint", "n_bytes", "part"]
    groups = sinks.stage(spark, parted.groupBy(*key).agg(
        F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"),
        F.coalesce(F.max_by("row", "doc_id"), F.min("row")).alias("kept_row")), "equal-texts")
    return join_groups(parted, groups, key, "group_size").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("kept_row")).alias("kept"), "text_sha256")
