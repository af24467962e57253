"""Uniform shuffle of a table into shards of exact size.

Every task permutes the rows it reads.  A communication matrix, drawn from
the multivariate hypergeometric law, says how many rows each task sends to
each shard; the rows are exchanged accordingly and permuted again within
their shard.  All permutations of the table are equally likely, and shard
sizes differ by at most one row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enginewatch.sources import sinks

#: Rows that one task sorts and numbers within a shard; they are whole, so few enough to fit its memory.
ROWS_PER_RUN = 50_000


#: Items that are drawn one by one.
FEW = 32


def draw_from_groups(sizes: np.ndarray, items: int, draw: np.random.Generator) -> np.ndarray:
    """How many of ``items``, drawn without replacement, come from each group.

    Every member is first taken with equal chance, independently of the others.  That
    takes some too many or too few, about the root of ``items``; as many are then
    drawn from those taken, or from those left, and corrected.  The result
    follows the multivariate hypergeometric law exactly, for groups of any size.
    """
    if items <= FEW:
        taken = np.zeros_like(sizes)
        for _ in range(items):
            ends = (sizes - taken).cumsum()
            taken[np.searchsorted(ends, draw.integers(ends[-1]), side="right")] += 1
        return taken
    taken = draw.binomial(sizes, items / int(sizes.sum()))
    surplus = int(taken.sum()) - items
    if surplus > 0:
        return taken - draw_from_groups(taken, surplus, draw)
    return taken + draw_from_groups(sizes - taken, -surplus, draw)


def communication_matrix(sent: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each sender gives to each shard.

    Row sums equal ``sent`` and column sums differ by at most one.  The matrix
    has a row per task, so its size follows the number of tasks, not of rows.
    """
    total, draw = sum(sent), np.random.default_rng(seed)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)])
    matrix = np.zeros((len(sent), shards), np.int64)
    for i, rows in enumerate(sent):
        matrix[i] = draw_from_groups(room, rows, draw)
        room -= matrix[i]
    return matrix


def shuffle_to_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in it).

    Existing columns of these names are replaced.  Rows count one by one:
    nulls, repeated rows and repeated keys need no care.  A run with the same
    seed over the same input splits gives the same result.  Every row is
    exchanged with all its columns, so pass only those that the shards are to hold.
    """
    spark = rows.sparkSession
    payload = rows.select(F.struct(*[c for c in rows.columns if c not in ("shard", "slot")]).alias("row"))
    place = F.monotonically_increasing_id()  # task in the upper bits, position in the lower 33
    sent = sinks.stage(spark, payload.sortWithinPartitions(F.rand(seed)).select(
        "row", F.shiftright(place, 33).alias("sender"), place.bitwiseAND((1 << 33) - 1).alias("position")), "shards")

    counts = sorted(sent.groupBy("sender").count().collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    bounds = spark.createDataFrame(
        [(sender, ends.tolist()) for (sender, _), ends in zip(counts, matrix.cumsum(axis=1))],
        "sender long, bounds array<long>")
    exchanged = sent.join(F.broadcast(bounds), "sender").select(
        "row", F.size(F.filter("bounds", lambda end: end <= F.col("position"))).alias("shard"),
        F.xxhash64(F.lit(seed), "sender", "position").alias("order"), "sender", "position")

    runs = max(1, -(-sum(n for _, n in counts) // (shards * ROWS_PER_RUN)))
    exchanged = exchanged.withColumn("run", F.shiftrightunsigned("order", 32) * runs / F.lit(1 << 32))
    exchanged = exchanged.withColumn("run", F.floor("run").cast("int"))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    firsts = exchanged.groupBy("shard", "run").count().select(
        "shard", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "run").orderBy("order", "sender", "position")
    return (exchanged.withColumn("rank", F.row_number().over(within))
            .join(F.broadcast(firsts), ["shard", "run"])
            .select("row.*", "shard", (F.col("first") + F.col("rank") - 1).alias("slot")))
