"""Compression of vectors to short codes by product quantisation.

Vectors are cut into equal parts, and each part is replaced by the number of
the nearest entry in the codebook of its position.  Codebooks are learned from
all vectors in rounds of assigning parts and averaging them.  All arithmetic is
on integers, so results do not depend on how the table is split.

The nearest entry is found through a geometric near-neighbour access tree.  A
node holds split points; every other entry lies below the nearest of them, and
the node stores in which range of distances from each split point the entries
below each other one lie.  A query that is known to lie too far outside a range
can't have its nearest entry there, so that subtree is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enginewatch.llm.groups import join_groups
from enginewatch.sources import sinks

#: A component of 1 becomes this integer.
UNIT = 4096

#: Components beyond it are refused: their squared distances might not fit 64 bits.
LARGEST = 1 << 14

#: Split points of a tree node.
DEGREE = 4

#: Relative error allowed for in distances, which are roots rounded to doubles.
ROUNDING = 2.0 ** -48


def squared_distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.square(points - to).sum(axis=-1)


class Nearest:
    """The best entry found so far for each query."""

    def __init__(self, queries: int):
        self.distance = np.full(queries, np.iinfo(np.int64).max)  # squared
        self.entry = np.full(queries, np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, distance: np.ndarray, entry: int) -> None:
        """Of equally near entries the one with the lower number counts."""
        better = (distance < self.distance[rows]) | ((distance == self.distance[rows]) & (entry < self.entry[rows]))
        self.distance[rows[better]], self.entry[rows[better]] = distance[better], entry


class AccessTree:
    """A geometric near-neighbour access tree over ``entries``, known by ``numbers``."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        chosen, gap = [0], squared_distances(entries, entries[0])
        while len(chosen) < min(DEGREE, len(entries)):  # split points lie far apart
            gap[chosen] = -1
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, squared_distances(entries, entries[chosen[-1]]))
        self.splits, self.numbers = entries[chosen], numbers[chosen]
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        squared = np.stack([squared_distances(entries[rest], s) for s in self.splits])
        below, distance = squared.argmin(axis=0), np.sqrt(squared)
        self.children = []
        for child in range(len(chosen)):
            held = below == child
            if held.any():
                ranges = distance[:, held].min(axis=1) * (1 - ROUNDING), distance[:, held].max(axis=1) * (1 + ROUNDING)
                self.children.append((*ranges, AccessTree(entries[rest[held]], numbers[rest[held]])))

    def search(self, queries: np.ndarray, rows: np.ndarray, nearest: Nearest) -> None:
        """Improve ``nearest`` for the ``queries`` numbered ``rows``."""
        squared = np.stack([squared_distances(queries[rows], s) for s in self.splits])
        for distance, number in zip(squared, self.numbers):
            nearest.offer(rows, distance, number)
        distance = np.sqrt(squared)
        low, high = distance * (1 - ROUNDING), distance * (1 + ROUNDING)
        for least, greatest, child in self.children:
            reach = np.sqrt(nearest.distance[rows]) * (1 + ROUNDING)
            # an entry at exactly the best distance may still have a lower number
            open_ = ((least[:, None] - high <= reach) & (low - greatest[:, None] <= reach)).all(axis=0)
            if open_.any():
                child.search(queries, rows[open_], nearest)

    def nearest(self, queries: np.ndarray) -> Nearest:
        found = Nearest(len(queries))
        self.search(queries, np.arange(len(queries)), found)
        return found


class Codebooks(NamedTuple):
    """``entries[part][number]`` is a list of components."""

    entries: list[list[list[int]]]

    def trees(self) -> list[AccessTree]:
        return [AccessTree(np.array(book, np.int64)) for book in self.entries]

    def text(self) -> str:
        """All components in order, joined by commas."""
        return ",".join(str(x) for book in self.entries for entry in book for x in entry)


def integer_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Replace ``vector`` by integer components.  Drops rows without a vector, and
    those with a component that is null, not finite or beyond ``LARGEST``."""
    x = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))  # NaN is greater than any number
    return vectors.where(F.coalesce(usable & (F.size(vector) > 0), F.lit(False))).withColumn(
        vector, F.transform(x, lambda c: F.floor(c * UNIT).cast("int")))


def parts_of(batch: pa.RecordBatch, vector: str, parts: int) -> np.ndarray:
    """Components by part, row and position."""
    flat = batch[vector].flatten().to_numpy().astype(np.int64)
    return np.ascontiguousarray(flat.reshape(batch.num_rows, parts, -1).transpose(1, 0, 2))


def improved(vectors: DataFrame, books: Codebooks, vector: str) -> Codebooks:
    """Replace each entry by the mean of the parts nearest to it, rounded down.
    An entry without parts stays."""
    parts = len(books.entries)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = books.trees()
        width = len(books.entries[0][0])
        sums = np.zeros((parts, len(books.entries[0]), width + 1), np.int64)  # the last column counts
        for batch in batches:
            for part, points in enumerate(parts_of(batch, vector, parts)):
                entry = trees[part].nearest(points).entry
                np.add.at(sums[part], entry, np.column_stack([points, np.ones(len(points), np.int64)]))
        part, entry, position = (i.ravel() for i in np.indices(sums.shape))
        yield pa.RecordBatch.from_arrays([*(pa.array(i, pa.int32()) for i in (part, entry, position)), pa.array(sums.ravel())],
                                         ["part", "entry", "position", "total"])

    added = vectors.select(vector).mapInArrow(add_up, "part int, entry int, position int, total long")
    totals = {(r.part, r.entry, r.position): int(r.total) for r in added.groupBy("part", "entry", "position").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}  # one row per component of the codebooks

    def mean(part: int, entry: int, old: list[int]) -> list[int]:
        count = totals.get((part, entry, len(old)), 0)
        return [totals[part, entry, i] // count for i in range(len(old))] if count else old

    return Codebooks([[mean(p, e, old) for e, old in enumerate(book)] for p, book in enumerate(books.entries)])


def learn_codebooks(vectors: DataFrame, key: str, vector: str, parts: int = 8, size: int = 16, rounds: int = 6) -> Codebooks:
    """Codebooks of ``size`` entries for integer ``vectors``, which start as the parts
    of the rows with the smallest keys."""
    first = vectors.orderBy(F.asc_nulls_last(key), vector).select(vector).limit(size).collect()
    width = len(first[0][0]) // parts
    books = Codebooks([[row[0][p * width:(p + 1) * width] for row in first] for p in range(parts)])
    for _ in range(rounds):
        books = improved(vectors, books, vector)
    return books


def encode(vectors: DataFrame, books: Codebooks, vector: str) -> DataFrame:
    """Replace ``vector`` by ``code`` (entry numbers in order of the parts, a byte
    each) and ``error`` (the squared distance to what the code stands for)."""
    others = [c for c in vectors.columns if c != vector]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = books.trees()
        for batch in batches:
            found = [tree.nearest(points) for tree, points in zip(trees, parts_of(batch, vector, len(trees)))]
            codes = np.column_stack([f.entry for f in found]).astype(np.uint8)
            error = sum(f.distance for f in found)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in others), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error, pa.int64())],
                [*others, "code", "error"])

    schema = vectors.select(*others, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return vectors.select(*others, vector).mapInArrow(run, schema)


def compress(vectors: DataFrame, key: str = "vec_id", label: str = "label", vector: str = "embedding",
             parts: int = 8, size: int = 16, rounds: int = 6) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from all vectors and encode them.

    Returns the codebooks and a row per vector: ``key``, ``label``, ``code``, ``error`` and
    ``label_error``, the errors of all rows with this label (nulls are one label).
    Rows that ``integer_vectors`` refuses are left out, and so are vectors of
    another length than the one with the smallest key, or all if that length can't
    be cut into ``parts``.  Repeated rows count one by one, null keys come last, and
    fewer than ``size`` rows make fewer entries.  ``size`` is at most 256.
    """
    spark = vectors.sparkSession
    whole = sinks.stage(spark, integer_vectors(vectors.select(key, label, vector), vector), "integer-vectors")
    first = whole.orderBy(F.asc_nulls_last(key), vector).select(F.size(vector)).first()
    length = first[0] if first else 0
    whole = whole.where(F.size(vector) == (length if length and length % parts == 0 else -1))
    books = learn_codebooks(whole, key, vector, parts, size, rounds) if length and length % parts == 0 else Codebooks([])
    coded = encode(whole, books, vector)
    if not books.entries:
        return coded.withColumn("label_error", F.col("error")), books
    coded = sinks.stage(spark, coded, "vector-codes")
    labels = sinks.stage(spark, coded.groupBy(label).agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "label-errors")
    return join_groups(coded, labels, [label], "n").drop("n"), books
