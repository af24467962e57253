"""Ranked search, vector codes and exact duplicates: against SQL on the stored
tables, and against brute force on small made-up ones."""

from __future__ import annotations

import hashlib
import os
import random

import duckdb
import numpy as np
import pytest

from enginewatch.llm import exact_duplicates, jobs, lexical_search, vector_codes

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def stated(name: str, tables: str, columns: list[str]) -> list[tuple]:
    """What the SQL statement beside the operators returns."""
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables}/{table}.parquet')")
    return con.sql(f"SELECT {', '.join(columns)} FROM ({jobs.statement(name)}) ORDER BY ALL").fetchall()


@pytest.mark.parametrize("name", ["ranked_documents", "repeated_texts"])
@pytest.mark.parametrize("odd", [False, pytest.param(True, marks=pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables"))])
def test_jobs_return_what_sql_states(spark, small_tables, name, odd):
    tables = ODD if odd else small_tables
    got = getattr(jobs, name)(spark, tables)
    assert sorted(map(tuple, got.collect())) == stated(name, tables, got.columns)


def scored(documents, items, size):
    """Scores of all pairs, straight from the formula."""
    lengths = [len(lexical_search.terms_of(t)) for _, t in documents]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    found = []
    for item in {i for i, _ in items}:
        terms = {w for i, t in items if i == item for w in lexical_search.terms_of(t)}
        rows = []
        for (doc_id, text), length in zip(documents, lengths):
            words, score = lexical_search.terms_of(text), 0
            for term in terms & set(words):
                holders = sum(term in lexical_search.terms_of(t) for _, t in documents)
                tf, norm = words.count(term), 10 + 90 * length * n // total
                score += lexical_search.term_weight(n, holders) * (10**9 * tf // (1000 * tf + 8 * norm))
            if score:
                rows.append((-score, doc_id is None, doc_id or 0))
        found += [(item, rank, None if null else doc, -score) for rank, (score, null, doc) in enumerate(sorted(rows)[:size], 1)]
    return found


@pytest.mark.parametrize("pairs", [1, 12, 10**6])  # an index per item, several, one
def test_ranking_equals_scoring_all_pairs(spark, pairs):
    draw = random.Random(4)
    texts = [None, "", "!?", "Éa B-c", "éa b"] + [" ".join(draw.choices("ab B cc d. É 字 e1".split(), k=draw.randrange(1, 9))) for _ in range(60)]
    documents = [(None if i % 7 == 3 else i // 2, t) for i, t in enumerate(texts + texts[5:9])]
    items = [(1, "A, b"), (2, "cc É e1"), (2, "d"), (3, None), (4, "zz"), (None, "字 b b"), (5, "")]
    found = lexical_search.rank_documents(
        spark.createDataFrame([(*d, 7) for d in documents], "doc_id long, text string, score int"),
        spark.createDataFrame(items, "item_id int, text string"), size=6, pairs=pairs)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(scored(documents, items, 6), key=key)


def test_search_in_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert lexical_search.rank_documents(none, items).collect() == []
    assert lexical_search.rank_documents(none, items.where("false")).collect() == []


def quantised(vectors, parts, size, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    cut = np.floor(np.array(vectors) * 4096).astype(int).reshape(len(vectors), parts, -1)
    books = [cut[:size, p].copy() for p in range(parts)]
    for _ in range(rounds + 1):
        distance = [np.square(cut[:, p, None] - books[p]).sum(-1) for p in range(parts)]
        nearest = [d.argmin(1) for d in distance]
        final = [b.copy() for b in books]
        for p, book in enumerate(books):
            for e in range(len(book)):
                if (nearest[p] == e).any():
                    book[e] = cut[nearest[p] == e, p].sum(0) // (nearest[p] == e).sum()
    return np.column_stack(nearest).tolist(), sum(d.min(1) for d in distance).tolist(), [b.tolist() for b in final]


@pytest.mark.parametrize("rows", [3, 400])
def test_codes_equal_comparing_every_entry(spark, rows):
    draw = np.random.default_rng(rows)
    vectors = (draw.integers(-3, 4, (rows, 16)) / 4).tolist()  # a coarse grid has many ties
    odd = [(900, None, 1), (901, [0.5] * 15 + [None], 1), (902, [float("nan")] * 16, 1), (903, [float("inf")] * 16, None), (904, [1e30] * 16, 1)]
    table = spark.createDataFrame([(i, v, i % 3 or None) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress(table.repartition(5), parts=4, size=9, rounds=3)
    codes, errors, entries = quantised(vectors, 4, 9, 3)
    got = sorted(coded.collect(), key=lambda r: r.vec_id)
    assert [list(r.code) for r in got] == codes and [r.error for r in got] == errors and books.entries == entries
    by_label = [sum(e for j, e in enumerate(errors) if j % 3 == i % 3) for i in range(rows)]
    assert [r.label_error for r in got] == by_label


def test_codes_of_an_empty_table(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress(table)
    assert coded.columns == ["vec_id", "label", "code", "error", "label_error"] and coded.collect() == [] and books.text() == ""


def test_tree_leaves_subtrees_out_and_keeps_ties(monkeypatch):
    draw = np.random.default_rng(1)
    entries = draw.integers(-5, 6, (300, 3)) * 10
    entries[200:] = entries[:100]  # repeated entries: the lower number wins
    queries = draw.integers(-60, 61, (500, 3))
    compared = []
    count = vector_codes.squared_distances
    tree = vector_codes.AccessTree(entries)
    monkeypatch.setattr(vector_codes, "squared_distances", lambda a, b: compared.append(len(a)) or count(a, b))
    found = tree.nearest(queries)
    distance = np.square(queries[:, None] - entries).sum(-1)
    assert (found.entry == distance.argmin(1)).all() and (found.distance == distance.min(1)).all()
    assert sum(compared) < 0.6 * distance.size


def test_chunk_hashes_join_to_the_hash_of_the_whole():
    polynomial = exact_duplicates.Polynomial()
    data = random.Random(3).randbytes(3 * exact_duplicates.CHUNK + 11)
    want = [sum(b * pow(base, len(data) - 1 - i, polynomial.prime) for i, b in enumerate(data)) % polynomial.prime for base in polynomial.bases]
    assert polynomial.of_text(data) == want[0] + (want[1] << 31)
    left, middle, right = (polynomial.of_chunk(data[a:b]) for a, b in ((0, 5), (5, 5), (5, 900)))
    assert polynomial.join(polynomial.join(left, middle), right) == polynomial.of_chunk(data[:900])


@pytest.mark.parametrize("prime", [exact_duplicates.PRIME, 5])  # with 5, unlike texts share fingerprints
def test_copies_are_grouped_and_one_row_of_each_group_stays(spark, prime):
    long = "ä" * exact_duplicates.CHUNK
    texts = [None, "", " ", "a", "A", "a", "a ", long + "x", long + "y", long + "x", "\0", *(f"{i % 40:02d}" for i in range(120))]
    rows = [(None if i < 2 or i == 4 else i // 2, t, i) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, group_size int").repartition(6)
    got = exact_duplicates.exact_duplicates(table, prime).collect()
    groups: dict[str, list] = {}
    for doc_id, text, _ in rows + rows[-1:]:
        groups.setdefault(text or "", []).append(doc_id)
    want = sorted((str(d), str(max((i for i in ids if i is not None), default=None)), len(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for d in ids)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    kept = [(r.text_sha256, r.doc_id == r.keep_id or r.keep_id is None) for r in got if r.kept]
    assert len(kept) == len(groups) == len(set(kept)) and all(right for _, right in kept)


def test_no_documents_have_no_copies(spark):
    assert exact_duplicates.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
