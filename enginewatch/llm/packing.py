"""Packing of tokenised documents into training sequences of equal length.

Whole windows are cut off long documents; what remains of each document is
placed online by the sum-of-squares rule: of all fill levels it fits on, take
the one that leaves the sum of squared counts of partly filled windows
smallest.  Levels thus stay varied and later documents find exact fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from enginewatch.llm import tokenization

#: Partly filled windows a task keeps.  Beyond it, those of the most common fill
#: level are joined and cut: documents that would complete them don't come.
MAX_OPEN = 4096

#: Bytes of token ids in one batch of results.
BATCH_BYTES = 4_000_000

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


class Piece(NamedTuple):
    """A run of one document's tokens, four bytes each."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at:])


class Packer:
    """Places pieces into windows of ``size`` tokens; yields finished windows."""

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)  # windows open at each fill level
        self.open: dict[int, list[list[Piece]]] = {}

    def choose(self, length: int) -> int:
        """The fill level (0: a new window) on which to place ``length`` tokens."""
        source = self.levels[: self.size - length + 1]
        change = 1 - 2 * source  # a window leaves its level
        change[0] = 0
        arrives = 2 * self.levels[length:] + 1  # and joins a higher one
        arrives[-1] = 0  # a full window counts no more
        change = np.where(source > 0, change + arrives, np.iinfo(np.int64).max)
        change[0] = arrives[0]
        return len(change) - 1 - int(np.argmin(change[::-1]))  # ties: the fullest

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while piece.length >= self.size:
            whole, piece = piece.cut(self.size)
            yield [whole]
        if not piece.length:
            return
        level = self.choose(piece.length)
        window = []
        if level:
            window = self.take(level)
        window.append(piece)
        level += piece.length
        if level == self.size:
            yield window
            return
        self.open.setdefault(level, []).append(window)
        self.levels[level] += 1
        if self.levels.sum() > MAX_OPEN:
            yield from self.relieve()

    def take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self.open[level].pop()

    def relieve(self) -> Iterator[list[Piece]]:
        """Close the windows of the most common level; what is left over stays open."""
        common = np.argsort(-self.levels, kind="stable")
        chosen = common[:1 if self.levels[common[0]] > 1 else 2]  # one window alone would stay as it is
        for window in self.joined([self.take(h) for h in chosen.tolist() for _ in range(self.levels[h])]):
            fill = sum(p.length for p in window)
            if fill == self.size:
                yield window
            else:
                self.open.setdefault(fill, []).append(window)
                self.levels[fill] += 1

    def close(self) -> Iterator[list[Piece]]:
        """Join all open windows end to end; only the last one stays short."""
        yield from self.joined([self.take(h) for h in range(self.size - 1, 0, -1) for _ in range(self.levels[h])])

    def joined(self, windows: list[list[Piece]]) -> Iterator[list[Piece]]:
        """The pieces of ``windows`` end to end, cut at full length."""
        window, room = [], self.size
        for piece in (p for w in windows for p in w):
            while piece.length >= room:
                head, piece = piece.cut(room)
                yield [*window, head]
                window, room = [], self.size
            if piece.length:
                window.append(piece)
                room -= piece.length
        if window:
            yield window


def pack(documents: DataFrame, definition: str, end_id: int, size: int = 1024) -> DataFrame:
    """Pack ``documents`` (``doc_id``, ``text``) into sequences of ``size`` tokens.

    Returns a row per piece: the document, where the piece starts in it, its
    length, the document's tokens in all, its sequence and offset there, and
    its ids as little-endian unsigned 32-bit integers.  Each document is closed
    by ``end_id``; null texts count as empty; rows with repeated or null ids are
    packed like any other.  Every task packs the documents it reads, so nothing
    is shuffled and at most one sequence a task is left short.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = tokenization.encoder(tokenizer.value), Packer(size)
        end = np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 32

        def windows() -> Iterator[list[Piece]]:
            for batch in batches:
                texts = [t or "" for t in batch["text"].to_pylist()]
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(texts)):
                    yield from packer.add(Piece(doc_id, 0, len(ids) // 4 + 1, ids + end))
            yield from packer.close()

        rows, held = [], 0
        for number, window in enumerate(windows()):
            offset = 0
            for p in window:
                rows.append((p.doc_id, p.start, p.length, p.doc_tokens, first + number, offset, p.ids))
                offset += p.length
            held += 4 * offset
            if held >= BATCH_BYTES:
                yield _batch(rows)
                rows, held = [], 0
        if rows:
            yield _batch(rows)

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    *numbers, ids = zip(*rows)
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([*(pa.array(n, pa.int64()) for n in numbers), pa.array(ids, pa.binary())], names)
