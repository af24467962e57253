"""Ranked lexical search with the roles of documents and queries reversed.

The queries are known beforehand, so they are indexed: a broadcast inverted
index leads from each of their terms to the items that hold it.  The documents
stream past it, each as its term counts; every task keeps the best documents
of each item in a bounded heap, and the heaps are merged at the end.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enginewatch.sources import sinks

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z are lower-cased.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

#: Pairs of item and term that one index may hold.  More items are searched in blocks, one index after another.
INDEX_PAIRS = 1_000_000

#: What the share of a document's length counts in percent: the rest of the norm is fixed.
LENGTH_PERCENT = 90


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


class ItemIndex(NamedTuple):
    """The items of a block under their terms."""

    items: list[str | None]
    terms: dict[bytes, int]  # term to its number
    starts: np.ndarray  # the items of term t are holders[starts[t]:starts[t + 1]]
    holders: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[str | None, bytes]]) -> ItemIndex:
        """From distinct pairs of item and term."""
        items = {item: i for i, item in enumerate(dict.fromkeys(item for item, _ in rows))}
        terms = {term: i for i, term in enumerate(dict.fromkeys(term for _, term in rows))}
        pairs = sorted((terms[term], items[item]) for item, term in rows)
        counts = np.bincount([t for t, _ in pairs], minlength=len(terms))
        return cls(list(items), terms, np.concatenate([[0], np.cumsum(counts)]), np.array([i for _, i in pairs], np.int64))


class Collection(NamedTuple):
    """What the scores need to know about all documents."""

    documents: int  # those with at least one term
    terms: int  # of all documents, repeats included
    weights: np.ndarray  # of the indexed terms

    def norm(self, length: int) -> int:
        return 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * self.documents // self.terms


def term_weight(documents: int, holders: int) -> int:
    """The rarer a term, the more it tells."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


class Heaps:
    """The ``size`` best documents of each item."""

    def __init__(self, items: int, size: int):
        self.size = size
        self.heaps: list[list[tuple]] = [[] for _ in range(items)]
        self.least = np.ones(items, np.int64)  # a score below it can't enter

    def offer(self, doc_id: int | None, scores: np.ndarray) -> None:
        # of equal scores the smallest id wins, and null after all others
        rank = (doc_id is not None, -(doc_id or 0))
        for item in np.flatnonzero(scores >= self.least):
            heap, entry = self.heaps[item], (int(scores[item]), *rank)
            if len(heap) < self.size:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.size:
                self.least[item] = heap[0][0]

    def rows(self, items: list[str | None]) -> pa.RecordBatch:
        found = [(items[i], -minus if known else None, score) for i, heap in enumerate(self.heaps) for score, known, minus in heap]
        item, doc, score = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(item, pa.string()), pa.array(doc, pa.int64()), pa.array(score, pa.int64())], ["item_id", "doc_id", "score"])


def term_counts(documents: DataFrame, index: ItemIndex) -> DataFrame:
    """Of every document with terms: its length and how often it holds which of
    the indexed terms."""
    known = documents.sparkSession.sparkContext.broadcast(index.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value
        for batch in batches:
            ids, lengths, terms, counts = [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                words = terms_of(text)
                if words:
                    found = Counter(words)
                    held = [w for w in found if w in numbers]
                    ids.append(doc_id)
                    lengths.append(len(words))
                    terms.append([numbers[w] for w in held])
                    counts.append([found[w] for w in held])
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "length", "terms", "counts"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")


def best_documents(counted: DataFrame, index: ItemIndex, collection: Collection, size: int) -> DataFrame:
    """Each task's ``size`` best documents of every item."""
    shared = counted.sparkSession.sparkContext.broadcast((index, collection))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, collection = shared.value
        heaps = Heaps(len(index.items), size)
        held_by = np.split(index.holders, index.starts[1:-1])
        for batch in batches:
            for doc_id, length, terms, counts in zip(*(batch[c].to_pylist() for c in ("doc_id", "length", "terms", "counts"))):
                if not terms:
                    continue
                often = 1000 * np.array(counts, np.int64)
                gains = collection.weights[terms] * (1_000_000 * often // (often + 8 * collection.norm(length)))
                holders = [held_by[t] for t in terms]
                scores = np.zeros(len(index.items), np.int64)
                np.add.at(scores, np.concatenate(holders), np.repeat(gains, [len(h) for h in holders]))
                heaps.offer(doc_id, scores)
        yield heaps.rows(index.items)

    return counted.mapInArrow(search, "item_id string, doc_id long, score long")


def item_blocks(items: DataFrame, pairs: int = INDEX_PAIRS) -> Iterator[ItemIndex]:
    """Indexes over all ``items`` (``item_id``, ``text``), each of at most ``pairs``
    pairs of item and term unless a single item has more."""
    spark = items.sparkSession

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [(item, term) for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist())
                    for term in set(terms_of(text))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in held], pa.string()), pa.array([t for _, t in held], pa.binary())], ["item_id", "term"])

    held = sinks.stage(spark, items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        split, "item_id string, term binary").distinct(), "item-terms")
    sizes = held.groupBy("item_id").agg(F.count("*").alias("n"))
    count, blocks = sizes.count(), 1
    while blocks < count and sizes.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks))).agg(F.sum("n").alias("n")).where(
            F.col("n") > pairs).count():
        blocks *= 2
    for block in range(blocks):
        rows = held.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            yield ItemIndex.build([(item, bytes(term)) for item, term in rows])


def rank_documents(documents: DataFrame, items: DataFrame, size: int = 10, pairs: int = INDEX_PAIRS) -> DataFrame:
    """The ``size`` documents that match each item best.

    Takes ``documents`` (``doc_id``, ``text``) and ``items`` (``item_id``,
    ``text``); other columns are ignored.  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, which is above 0.  Of equal scores the
    smallest id comes first, and a null id last; repeated rows are ranked one by
    one.  Null and empty texts have no terms.  Rows that share an item_id, null
    included, are one item with the terms of all.
    """
    spark = documents.sparkSession
    found = spark.createDataFrame([], "item_id string, doc_id long, score long")
    for index in item_blocks(items, pairs):
        counted = sinks.stage(spark, term_counts(documents, index), "term-counts")
        n, length = counted.agg(F.count("*"), F.sum("length")).first()
        holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one per indexed term
        weights = np.array([term_weight(n, holders.get(t, 0)) for t in range(len(index.terms))], np.int64)
        best = best_documents(counted, index, Collection(n, length or 0, weights), size)
        found = found.union(sinks.stage(spark, best, "best-documents"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.select(
        F.col("item_id").cast(items.schema["item_id"].dataType), F.row_number().over(order).alias("rank"), "doc_id", "score"
    ).where(F.col("rank") <= size)
