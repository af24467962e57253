"""Token files, packing and the encoder, against whole-text encoding."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from enginewatch import session
from enginewatch.llm import packing, token_files, tokenization

NAMES = ("word_bpe_49k.json", "byte_bpe_50k.json")
# Made-up texts with odd spacing, accents, control characters and markers.
TEXTS = [None, "", " ", "a", "  two  spaces ", "it's\n\na  line\n x\t", "é École ß İ", "x \x1c y", "<|endoftext|> end",
         "word " * 3000, "same text", "same text", "🙂🙂 ok 12345"]


def definition(name: str) -> str:
    return tokenization.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def whole(encoder, text) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", NAMES)
@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from(list(" \n\t\x1c\x85'abAé\u03011!Σ🙂")) | st.characters(codec="utf-8")), max_size=5))
def test_pieces_encode_like_whole_texts(name, texts):
    encoder = tokenization.encoder(definition(name))
    assert [np.frombuffer(e, "<u4").tolist() for e in encoder.encode(texts)] == [whole(encoder, t) for t in texts]


def table(spark, texts):
    rows = [(i // 2 if i % 5 == 0 else 100 - i, t, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int")  # clashing names


@pytest.mark.parametrize("length", [4, 64])
def test_files_return_every_document_in_order(spark, length):
    documents, name = table(spark, TEXTS), NAMES[0]
    files = token_files.write_token_files(documents, session.fresh_dir(spark, "sequences"), definition(name), 2, length)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    encoder = tokenization.encoder(definition(name))
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in documents.collect())
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted(
        (r.doc_id, whole(encoder, r.text) + [2]) for r in documents.collect())
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) // 4 for r in got)])[:-1].tolist()
    reader = token_files.open_sequences(files.first().file)
    assert reader.get_batch(0)["tokens"].type.list_size == length


def test_no_documents_make_no_files(spark):
    files = token_files.write_token_files(table(spark, []), session.fresh_dir(spark, "sequences"), definition(NAMES[0]), 2)
    assert token_files.read_token_files(files).count() == 0


def test_packing_places_every_token_once(spark):
    documents, size = table(spark, TEXTS * 9), 32
    pieces = packing.pack(documents, definition(NAMES[1]), end_id=0, size=size).collect()
    encoder = tokenization.encoder(definition(NAMES[1]))
    want = sorted(len(whole(encoder, r.text)) + 1 for r in documents.collect())
    assert sum(p.length for p in pieces) == sum(want)
    assert sorted(p.doc_tokens for p in pieces if p.start == 0) == want
    sequences: dict[int, list] = {}
    for p in pieces:
        assert p.length == len(p.ids) // 4 and p.start + p.length <= p.doc_tokens
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    short = 0
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        total = sum(n for _, n in parts)
        assert total <= size
        short += total < size
    assert short <= documents.rdd.getNumPartitions()


@given(st.lists(st.integers(1, 40), max_size=60))
def test_placing_follows_the_least_sum_of_squares(lengths):
    packer = packing.Packer(16)
    for length in (n for n in lengths if n < 16):
        def after(level):
            levels = packer.levels.copy()
            levels[level] -= level > 0
            levels[level + length] += level + length < 16
            return int(np.square(levels[1:]).sum())
        fits = [0, *(h for h in range(1, 17 - length) if packer.levels[h])]
        assert after(packer.choose(length)) == min(map(after, fits))
        list(packer.add(packing.Piece(1, 0, length, bytes(4 * length))))


@pytest.mark.parametrize("most_open", [3, 4096])
@settings(suppress_health_check=[HealthCheck.function_scoped_fixture], deadline=None)
@given(lengths=st.lists(st.integers(1, 40), max_size=80))
def test_all_tokens_stay_when_many_windows_are_open(monkeypatch, most_open, lengths):
    monkeypatch.setattr(packing, "MAX_OPEN", most_open)
    packer, windows = packing.Packer(16), []
    for i, n in enumerate(lengths):
        windows += packer.add(packing.Piece(i, 0, n, np.arange(n, dtype="<u4").tobytes()))
        assert packer.levels.sum() == sum(map(len, packer.open.values())) <= most_open
    windows += packer.close()
    fills = [sum(p.length for p in w) for w in windows]
    assert all(f == 16 for f in fills[:-1]) and sum(fills) == sum(lengths) and not packer.levels.any()
    pieces = sorted((p.doc_id, p.start, p.ids) for w in windows for p in w)
    assert [b"".join(ids for d, _, ids in pieces if d == i) for i in range(len(lengths))] == [
        np.arange(n, dtype="<u4").tobytes() for n in lengths]


def test_no_documents_make_no_sequences(spark):
    assert packing.pack(table(spark, []), definition(NAMES[1]), end_id=0).count() == 0
