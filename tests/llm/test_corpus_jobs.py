"""Output columns of the corpus jobs, each value against plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from enginewatch.llm import jobs

WORDS = "harbour river stone window garden winter letter market silver morning engine paper bridge summer forest".split()


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return ". ".join(" ".join(draw.choices(WORDS, k=8)).capitalize() for _ in range(-(-words // 8))) + "."


def rubbish(seed: int) -> str:
    return "!!! ".join(w.upper() for w in prose(60, seed).split()) + "$$$"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Made-up tables with nulls, repeated rows and repeated ids."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [(i, prose(40 + i, i)) for i in range(60)]
    poor = [(100 + i, rubbish(i)) for i in range(30)]
    toxic = [(200 + i, f"{prose(40, 500 + i)} You wretched blockhead.") for i in range(30)]
    odd = [(300, None), (301, ""), (None, prose(50, 900)), (302, "É 🙂 x\x00"), (302, prose(30, 901)), (303, good[0][1]), good[1], good[1]]
    leaked = [(400, f"{prose(20, 902)} {prose(64, 903)}")]
    pages = [(i, f"http://{h}.org/{i}", f"<body><nav>Menu</nav><article><p>{text(i)}</p></article></body>")
             for i, (h, text) in enumerate([("spam", rubbish), ("news", lambda s: prose(60, s))] * 40)]
    tables = {
        "documents": (good + poor + toxic + odd + leaked, "doc_id long, text string"),
        "labels": ([(i, int(not 100 <= i < 200), int(200 <= i < 300)) for i, _ in good + poor + toxic], "doc_id long, quality int, toxic int"),
        "benchmark": ([(7, prose(64, 903)), (12, prose(24, 903)), (8, None)], "item_id long, text string"),
        "pages": (pages + [(900, "http://spam.org/new", None), (901, None, "<p>x</p>")], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def documents(spark, corpus) -> list[tuple[int | None, str]]:
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()]


def by_value(rows) -> list:
    return sorted(rows, key=repr)


def test_urls_are_judged_by_what_their_pages_hold(spark, corpus):
    got = {r.page_id: r for r in jobs.page_url_verdicts(spark, corpus).collect()}
    assert len(got) == 82 and {r.mined_rule for r in got.values()} == {None, "host:spam"}
    assert all((r.verdict == "block") == (r.host == "spam.org") for r in got.values())
    assert got[900].verdict == "block" and (got[901].host, got[901].verdict) == ("", "allow")


def test_shards_name_size_and_checksum(spark, corpus):
    got = jobs.document_shards(spark, corpus, shards=7).collect()
    want = [(d, len(t.encode()) + 16, crc32(t.encode())) for d, t in documents(spark, corpus)]
    assert by_value((r.doc_id, r["size"], r.text_crc32) for r in got) == by_value(want)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_hold_whole_documents(spark, corpus, monkeypatch):
    shuffle, dealt = jobs.sharding.shuffle_to_shards, []
    monkeypatch.setattr(jobs.sharding, "shuffle_to_shards", lambda rows, shards: dealt.append(shuffle(rows, shards)) or dealt[0])
    jobs.document_shards(spark, corpus, shards=7)
    assert by_value((r.doc_id, r.text or "") for r in dealt[0].collect()) == by_value(documents(spark, corpus))


def tokens(name: str, text: str, end: int) -> np.ndarray:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return np.array([*tokenizer.encode(text, add_special_tokens=False).ids, end], "<u4")


def test_token_files_are_indexed(spark, corpus):
    got = sorted(jobs.document_token_files(spark, corpus).collect(), key=lambda r: r.start)
    want = [(d, tokens("word_bpe_49k.json", t, 2)) for d, t in documents(spark, corpus)]
    assert by_value((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == by_value((d, len(i), crc32(i.tobytes())) for d, i in want)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()


def check_pieces(pieces, texts: list[tuple[int | None, str]]) -> None:
    """Each token of each text lies in one piece, and pieces fill their sequences without gaps."""
    ids = defaultdict(list)
    for d, t in texts:
        ids[d].append(tokens("byte_bpe_50k.json", t, 0))
    assert sum(p.length for p in pieces) == sum(len(i) for of in ids.values() for i in of)
    sequences = defaultdict(list)
    for p in pieces:
        assert any(len(i) == p.doc_tokens and crc32(i[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for i in ids[p.doc_id])
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 1024


def test_packed_pieces_hold_their_documents(spark, corpus):
    check_pieces(jobs.packed_documents(spark, corpus).collect(), documents(spark, corpus))


def test_overlap_names_benchmark_items(spark, corpus):
    got = jobs.benchmark_overlap(spark, corpus).collect()
    hit = [r for r in got if r.contaminated]
    assert [(r.doc_id, r.n_words, r.n_hit, r.n_items) for r in hit] == [(400, 88, 64, 2)]
    assert hit[0].items_sha256 == sha256(b"12,7").hexdigest()
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    assert by_value((r.doc_id, r.n_words) for r in got) == by_value((d, len(word.findall(t))) for d, t in documents(spark, corpus))
    assert {r.items_sha256 for r in got if not r.contaminated} == {sha256(b"").hexdigest()}


def test_near_duplicates_are_named_by_their_least_id(spark, corpus):
    got = jobs.near_duplicate_groups(spark, corpus).collect()
    assert len(got) == len(documents(spark, corpus)) and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in got)
    assert {r.component_id for r in got if r.doc_id in (0, 303)} == {0}
    assert {(r.fingerprint, r.component_id) for r in got if r.doc_id in (300, 301)} == {("0" * 16, 300)}


def test_pipeline_keeps_clean_texts_once(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    kept = {p.doc_id for p in pieces}
    assert not kept & {*range(100, 130), *range(200, 230), 400}
    assert kept >= {None, *range(1, 60)} and len(kept & {0, 303}) == 1
    assert sum(p.doc_id == 1 and p.start == 0 for p in pieces) == 1
    of = defaultdict(list)
    for d, t in documents(spark, corpus):
        of[d].append(t)
    stored = [(p.doc_id, next(t for t in of[p.doc_id] if len(tokens("byte_bpe_50k.json", t, 0)) == p.doc_tokens)) for p in pieces if p.start == 0]
    check_pieces(pieces, stored)
