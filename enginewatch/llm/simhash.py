"""SimHash near-duplicates through a Gray-order hierarchical index.

Fingerprints that differ in at most ``distance`` bits agree on all but that
many of their eight bytes.  The index's upper nodes are those masked patterns:
every fingerprint stands under one node per choice of masked bytes, and two
near ones share a node.  Within a node (at most 2^16 fingerprints for distance
2) they are sorted by Gray rank and grouped into a tree whose inner nodes hold
the bits their members share; descending it in pairs prunes whole groups as
soon as their shared bits differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from enginewatch.llm import components
from enginewatch.sources import sinks

#: Members of a leaf, and children of an inner node of the tree.
FANOUT = 8

#: Pairs of nodes that are opened at once.
BLOCK = 16_384

#: Shingle hashes whose bits are counted at once.
COUNT_ROWS = 65_536


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text, as a signed number.

    A-Z are lower-cased, words are split at ASCII white space, and every run of
    ``shingle`` words is hashed by XXH64 (seed 42), repeats included.  A text
    with fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), runs), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), COUNT_ROWS):
        part = hashes[start:start + COUNT_ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray order, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Codes in Gray order under nodes that hold their members' shared bits."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        ones, zeros = self.codes, ~self.codes
        self.levels = [(ones, zeros)]  # bits that all members have set, and unset
        while len(ones) > 1:
            starts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            self.levels.append((ones, zeros))

    def near_pairs(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Indices of all pairs of codes that differ in at most ``distance`` bits,
        in blocks."""
        children = np.arange(FANOUT)
        waiting = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            level, a, b = waiting.pop()
            if level == 0:
                yield a[a < b], b[a < b]
                continue
            ones, zeros = self.levels[level - 1]
            a = np.repeat(a[:, None] * FANOUT + children, FANOUT, axis=1).ravel()
            b = np.tile(b[:, None] * FANOUT + children, FANOUT).ravel()
            inside = (a <= b) & (b < len(ones))
            a, b = a[inside], b[inside]
            near = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b])) <= distance
            a, b = a[near], b[near]
            waiting += [(level - 1, a[i:i + BLOCK], b[i:i + BLOCK]) for i in range(0, len(a), BLOCK)]


def links_within(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For each code that has a near one: the code, and another that stands for
    all codes it is linked with, directly or through others."""
    tree = GrayTree(codes)
    root = np.arange(len(codes))
    for a, b in tree.near_pairs(distance):
        while len(a):
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root[root] != root).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    linked = root != np.arange(len(codes))
    return tree.codes[linked], tree.codes[root[linked]]


def near_links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``fingerprint`` values within
    ``distance`` bits of each other, directly or through others.

    A group of near copies yields a link per member and node, not all pairs.
    """
    masks = [sum(0 if byte in free else 0xFF << 8 * byte for byte in range(8)) for free in combinations(range(8), distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    nodes = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(m) for m in signed])).alias("mask", "pattern")
    members = (fingerprints.select("fingerprint", nodes).groupBy("mask", "pattern")
               .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [links_within(m.values.to_numpy().view(np.uint64), distance) for m in batch["members"]]
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return members.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) by linked fingerprints.

    Returns a row per document: ``doc_id``, ``text_hash`` (tells rows apart that
    share an id), ``fingerprint`` (long), ``component_id``, the smallest doc_id
    of its group, and ``root``, a fingerprint that belongs to this group alone
    (groups whose ids are null or repeated can share a component_id).  Null and
    empty texts have fingerprint 0 and are grouped like any other.  Copies are
    folded before the search.
    """
    spark = documents.sparkSession
    prints = sinks.stage(spark, documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), simhash(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = components.connected_components(near_links(distinct, distance))
    rooted = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return prints.join(groups, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def without_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Keep one document of each group, with all its columns: the one with the
    smallest id (of rows that share it, the one with the smallest text hash)."""
    groups = near_duplicates(documents, shingle, distance)
    kept = groups.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")).select("kept.*")
    same = documents["doc_id"].eqNullSafe(kept["doc_id"]) & (F.xxhash64(documents["text"]) == kept["text_hash"])
    return documents.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
