"""Token-id files: equal-length sequences in the Arrow file format.

Each file holds record batches of two fixed-size-list columns, ``tokens`` and
``mask`` (false on padding), so any sequence is one offset away and a
memory-mapped file is read without copying.  ``ends`` lists the documents that
end in a sequence and where.  Documents run on from one sequence to the next
in ascending id order; only the last sequence of a file is padded.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enginewatch.llm import tokenization
from enginewatch.sources import sinks

#: Sequences per record batch.
BATCH_SEQUENCES = 256


def file_schema(length: int, vocabulary: int) -> pa.Schema:
    """Ids take two bytes when the vocabulary allows it."""
    ids = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    ends = pa.list_(pa.struct([("doc_id", pa.int64()), ("end", pa.int32())]))
    return pa.schema([("tokens", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length)), ("ends", ends)])


class SequenceWriter:
    """Cuts a stream of documents into sequences and writes full batches."""

    def __init__(self, sink, schema: pa.Schema):
        self.file = pa.ipc.new_file(sink, schema)
        self.schema = schema
        self.length = schema.field("tokens").type.list_size
        self.dtype = schema.field("tokens").type.value_type.to_pandas_dtype()
        self.waiting: list[np.ndarray] = []
        self.ends: list[tuple[int | None, int]] = []
        self.filled = self.documents = self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.filled += len(ids)
        self.ends.append((doc_id, self.filled))
        self.documents += 1
        self.tokens += len(ids)
        if self.filled >= self.length * BATCH_SEQUENCES:
            self._write(self.filled // self.length * self.length)

    def _write(self, count: int) -> None:
        """Write the first ``count`` waiting tokens, padded to whole sequences."""
        stream = np.concatenate(self.waiting)
        rows = -(-count // self.length)
        tokens = np.zeros(rows * self.length, self.dtype)
        tokens[:count] = stream[:count]
        mask = np.arange(len(tokens)) < count
        ends: list[list[dict]] = [[] for _ in range(rows)]
        kept = []
        for doc_id, end in self.ends:
            if end <= count:
                row = (end - 1) // self.length
                ends[row].append({"doc_id": doc_id, "end": end - row * self.length})
            else:
                kept.append((doc_id, end - count))
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(tokens), self.length),
                   pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
                   pa.array(ends, self.schema.field("ends").type)]
        whole = pa.record_batch(columns, schema=self.schema)
        for start in range(0, rows, BATCH_SEQUENCES):
            self.file.write_batch(whole.slice(start, BATCH_SEQUENCES))
        self.waiting, self.ends, self.filled = [stream[count:]], kept, len(stream) - count

    def close(self) -> None:
        if self.filled:
            self._write(self.filled)
        self.file.close()


def write_token_files(documents: DataFrame, folder: str, definition: str, end_id: int,
                      length: int = 2048) -> DataFrame:
    """Encode ``documents`` (``doc_id``, ``text``) and write them below ``folder``.

    Ids ascend within a file and from file to file; rows without an id come
    first.  A null text counts as empty, and every document is closed by
    ``end_id``, so repeated and empty rows all appear.  Returns the list of
    files (``part``, ``file``, ``documents``, ``tokens``); a file of a task
    that failed or ran twice is not in the list and so never read.  ``folder``
    is any location that Arrow's file systems reach from every executor.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenization.encoder(tokenizer.value)
        schema = file_schema(length, encoder.tokenizer.get_vocab_size())
        end = np.array([end_id], "<u4").tobytes()
        writer = path = sink = None
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(texts)):
                if writer is None:
                    store, root = fs.FileSystem.from_uri(folder)
                    store.create_dir(root, recursive=True)
                    path = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.arrow"
                    sink = store.open_output_stream(f"{root}/{path}")
                    writer = SequenceWriter(sink, schema)
                writer.add(doc_id, np.frombuffer(ids + end, "<u4"))
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [f"{folder}/{path}"],
                "documents": [writer.documents], "tokens": [writer.tokens]})

    ordered = (documents.select("doc_id", "text")
               .repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    files = ordered.mapInArrow(write, "part int, file string, documents long, tokens long")
    return sinks.stage(documents.sparkSession, files, "token-files")


def open_sequences(file: str) -> pa.ipc.RecordBatchFileReader:
    """Random access to a file's batches; local files are memory-mapped."""
    store, path = fs.FileSystem.from_uri(file)
    local = isinstance(store, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))


def documents_in(file: str) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """The documents of a file in order, batch by batch: ids and token bytes
    (little-endian unsigned 32-bit integers)."""
    reader = open_sequences(file)
    carried = b""
    for number in range(reader.num_record_batches):
        batch = reader.get_batch(number)
        tokens, length = batch["tokens"].flatten().to_numpy(), batch["tokens"].type.list_size
        ids, texts, start = [], [], 0
        for row, ends in enumerate(batch["ends"].to_pylist()):
            for document in ends:
                end = row * length + document["end"]
                ids.append(document["doc_id"])
                texts.append(carried + tokens[start:end].astype("<u4").tobytes())
                carried, start = b"", end
        rest = tokens[start:][batch["mask"].flatten().to_numpy(zero_copy_only=False)[start:]]
        carried += rest.astype("<u4").tobytes()
        yield ids, texts


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` (tokens of all
    documents before it) and ``ids`` (binary, as ``documents_in`` gives them)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                for ids, texts in documents_in(file):
                    starts = start + np.cumsum([0, *(len(t) // 4 for t in texts)])
                    start = int(starts[-1])
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(ids, pa.int64()), "start": pa.array(starts[:-1], pa.int64()),
                        "ids": pa.array(texts, pa.binary())})

    spread = placed.repartition(max(1, files.count()))  # a task for each file
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")
