"""Sharding, decontamination, near duplicates, fingerprints and URL rules,
against brute force on small made-up tables."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from enginewatch.llm import components, decontamination, order_minhash, sharding, simhash, url_rules

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(count: int, seed: int, vocabulary: int = 12) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["Ab", "c", "É", "ef", "g1", "h", "i", "jj", "K", "l", "m", "n"][:vocabulary]) for _ in range(count))


def documents(spark, texts):
    rows = [(None if i == 3 else i // 2 * 2, t, 1) for i, t in enumerate(texts)]  # repeated and null ids
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int")


@pytest.mark.parametrize("rows", [0, 1, 39, 1000])
def test_shards_are_equal_and_gapless(spark, rows):
    table = spark.range(rows).select("id", F.lit("same").alias("text"), F.lit(1).alias("shard"))
    got = sharding.shuffle_to_shards(table, 7, seed=5).collect()
    assert sorted(r.id for r in got) == list(range(rows))
    shards = [sorted(r.slot for r in got if r.shard == s) for s in range(7)]
    assert all(slots == list(range(len(slots))) for slots in shards)
    assert max(map(len, shards)) - min(map(len, shards)) <= 1


def test_shuffle_is_uniform():
    """Cell means of the matrix equal sender rows times the shard's share."""
    sent = [100, 5, 0, 45]
    draws = np.array([sharding.communication_matrix(sent, 3, seed) for seed in range(2000)])
    assert (draws.sum(axis=2) == sent).all() and (draws.sum(axis=1) == 50).all()
    assert np.allclose(draws.mean(axis=0), np.array(sent)[:, None] / 3, atol=0.35)


def test_draws_follow_the_hypergeometric_law():
    sizes, draw = np.array([60, 0, 25, 15]), np.random.default_rng(3)
    got = np.array([sharding.draw_from_groups(sizes, 70, draw) for _ in range(20_000)])
    want = draw.multivariate_hypergeometric(sizes, 70, size=20_000)
    assert (got.sum(axis=1) == 70).all() and (got <= sizes).all() and (got >= 0).all()
    for group in (0, 2, 3):
        seen, known = (np.bincount(x[:, group], minlength=61) / len(x) for x in (got, want))
        assert np.abs(seen - known).max() < 0.015


def test_tables_beyond_a_billion_rows_are_dealt_out():
    sent = [3 * 10**12 + 1, 7, 10**9, 0]
    matrix = sharding.communication_matrix(sent, 40, seed=1)
    assert matrix.sum(axis=1).tolist() == sent and np.ptp(matrix.sum(axis=0)) <= 1 and (matrix >= 0).all()


def test_contamination_equals_comparing_every_window(spark):
    texts = [None, "", "!!", words_of(9, 1), words_of(400, 2, 3), words_of(50, 3), words_of(3000, 4), words_of(50, 3)]
    texts += [f"Start. {words_of(50, 3)[20:70].upper()}; end", "K l!m", "\u212a l m"]
    bench = [(1, words_of(50, 3)), (1, words_of(40, 2, 3)), (20, words_of(30, 3)), (3, "k, L m"), (None, "h"), (5, None), (6, "")]
    got = decontamination.contamination(documents(spark, texts), spark.createDataFrame(bench, "item_id long, text string"))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows: dict[tuple, set] = {}
    for item, text in bench:
        w = split(text)
        for i in range(max(0, len(w) - min(len(w), 10) + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).update({str(item)} if item is not None else ())
    want = []
    for text in texts:
        w, hit, items = split(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    items |= windows[tuple(w[i:i + n])]
        want.append((len(w), len(hit), sorted(items)))
    assert sorted((r.n_words, r.n_hit, r["items"]) for r in got.collect()) == sorted(want)


def test_copies_in_greek_capitals_are_found(spark):
    text = ".".join(f"{a}{b}Σ" for a in "ΑΒΓΔΕ" for b in "ΖΗΘΙΚ")  # made-up words that end in a sigma
    found = decontamination.contamination(documents(spark, [f"ΑΒ {text} ΑΒ"]), spark.createDataFrame([(1, text)], "item_id long, text string"))
    assert [(r.n_words, r.n_hit) for r in found.collect()] == [(27, 25)]


@pytest.mark.parametrize("bench", [[], [(1, None)]])
def test_nothing_is_contaminated_by_an_empty_benchmark(spark, bench):
    table = documents(spark, ["a b c", None])
    found = decontamination.contamination(table, spark.createDataFrame(bench, "item_id long, text string"))
    assert sorted((r.n_words, r.n_hit) for r in found.collect()) == [(0, 0), (3, 0)]


def test_clean_documents_keep_all_columns(spark):
    table = documents(spark, [words_of(30, 1), "clean", "clean", None])
    kept = decontamination.without_contaminated(table, spark.createDataFrame([(1, words_of(12, 1))], "item_id long, text string"))
    assert kept.columns == table.columns and [r.text for r in kept.orderBy("text").collect()] == [None, "clean", "clean"]


def near_copies() -> list[str | None]:
    base = [words_of(60, s) for s in range(30)]
    return [*base, *(b.replace("jj", "j2", 1) for b in base), base[0], base[0].lower(), None, "", " ", "one", "ONE two"]


def test_groups_equal_linking_all_pairs(spark):
    texts = near_copies()
    got = simhash.near_duplicates(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), distance=3)
    prints = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        h = [xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    group = list(range(len(texts)))
    for _ in texts:
        for i in group[:]:
            for j, p in enumerate(prints):
                if (prints[i] ^ p).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in got.collect()} == dict(enumerate(zip(prints, group)))


def test_one_document_of_each_group_stays(spark):
    table = documents(spark, near_copies() * 2)
    kept = simhash.without_near_duplicates(table)
    groups = simhash.near_duplicates(kept).select("root").collect()
    assert kept.columns == table.columns and len(groups) == len(set(groups)) > 10
    assert len(groups) == simhash.near_duplicates(table).select("root").distinct().count()
    assert simhash.without_near_duplicates(table.limit(0)).count() == 0


def test_unlike_texts_without_ids_of_their_own_stay(spark):
    texts = [words_of(60, s) for s in range(12)]
    table = spark.createDataFrame([(None if i % 2 else 7, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.text for r in simhash.without_near_duplicates(table.union(table)).collect()) == sorted(texts)


def test_tree_finds_all_near_codes():
    codes = np.unique(np.random.default_rng(1).integers(0, 1 << 14, 700, dtype=np.uint64))
    tree = simhash.GrayTree(codes)
    found = {(int(x), int(y)) for a, b in tree.near_pairs(2) for x, y in zip(a, b)}
    near = np.bitwise_count(tree.codes[:, None] ^ tree.codes) <= 2
    assert found == {(int(x), int(y)) for x, y in zip(*np.nonzero(near)) if x < y}


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(-5, 139), (7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: -5 for i in (-5, *range(100, 140))}}


def test_fingerprints_follow_text_and_order(spark):
    text = words_of(300, 8)
    half = text.split()
    pairs = [(text, text), (text, text + " more"), (text, " ".join(half[150:] + half[:150])), (text, words_of(300, 9)),
             (None, " "), ("a", "b"), ("a a a a", "a a a"), ("w " * 9000, "w " * 9000)]
    f = order_minhash.fingerprint
    got = spark.createDataFrame(pairs, "a string, b string").select(order_minhash.likeness(f(F.col("a")), f(F.col("b")))).collect()
    same, longer, swapped, other, blank, a_b, _, repeated = (r[0] for r in got)
    assert same == blank == repeated == 1 and a_b == 0
    assert longer > 0.9 > swapped and other < swapped


def test_fingerprints_follow_text_without_spaces(spark):
    draw = random.Random(4)
    runs = ["".join(chr(draw.randrange(first, first + 80)) for _ in range(400)) for first in (0x4E00, 0x3041, 0x0E01, 0x0400)]
    pairs = [(r, r[:200] + "x" + r[201:]) for r in runs] + [(r, r[::-1]) for r in runs]  # made-up letters
    f = order_minhash.fingerprint
    got = spark.createDataFrame(pairs, "a string, b string").select(order_minhash.likeness(f(F.col("a")), f(F.col("b")))).collect()
    assert all(r[0] > 0.8 for r in got[:4]) and all(r[0] < 0.3 for r in got[4:])


def test_listed_rules_and_url_parts(spark):
    urls = [None, "", "no scheme", "http://Www.Example.COM/en/a?x#y", "a://example.com/en/", "a://example.com/e", "x://com",
            "x://org/q?u=http://com/", "x://notexample.com/en/", "x://a.net/fr/", "x://a.net/FR/"]
    rules = [url_rules.ListedRule("allow", "com"), url_rules.ListedRule("block", "example.com", "/en/"),
             url_rules.ListedRule("allow", "www.example.com", "/en/"), url_rules.ListedRule("block", "net", "/fr/")]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = url_rules.judge_urls(pages, rules, spark.createDataFrame([], url_rules.RULES)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("example.com", "/en/", "example.com/en/", "block"),
        ("example.com", "/e", "com/", "allow"), ("com", "", None, "allow"), ("org", "/q", None, "allow"),
        ("notexample.com", "/en/", "com/", "allow"), ("a.net", "/fr/", "net/fr/", "block"), ("a.net", "/FR/", None, "allow")]


def test_mined_rules_block_unseen_urls(spark):
    rows = [(f"http://{h}.org/{p}/{i}", h == "shop" and p == "win") for i in range(40) for h in ("shop", "news") for p in ("win", "doc")]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "url string, unwanted boolean"))
    assert [sorted(r.antecedent) for r in mined.collect()] == [["host:shop", "path:win"]]
    pages = spark.createDataFrame([("z://shop.org/win/new",), ("z://shop.org/doc",), ("z://news.org/win",), (None,)], "url string")
    got = url_rules.judge_urls(pages, [], mined).collect()
    assert sorted((r.url or "", r.verdict) for r in got) == [
        ("", "allow"), ("z://news.org/win", "allow"), ("z://shop.org/doc", "allow"), ("z://shop.org/win/new", "block")]


def test_copies_of_a_long_url_are_mined_in_time(spark):
    """Made-up pages: all segments of the path stand in the same URLs."""
    path = "/".join(f"part{chr(97 + i)}" for i in range(24))
    rows = [(f"http://spam.net/{path}", True)] * 40 + [(f"http://good.org/{i}", i == 0) for i in range(60)] + [(None, None), (None, True)]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "url string, unwanted boolean"))
    assert [r.antecedent for r in mined.collect()] == [["host:net"]]
    assert url_rules.mine_rules(spark.createDataFrame(rows[40:], "url string, unwanted boolean")).count() == 0


def test_mined_rules_equal_counting_all_combinations(spark):
    draw = random.Random(6)
    urls = [[w for w in ("a", "b", "c", "d", "e") if draw.random() < 0.5] for _ in range(300)]
    rows = [("x://h/" + "/".join(u), draw.random() < (0.9 if {"a", "c"} <= {*u} else 0.1)) for u in urls]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "url string, unwanted boolean"))
    sure = {}
    for n in range(1, 6):
        for combination in itertools.combinations("abcde", n):
            found = [bad for u, (_, bad) in zip(urls, rows) if {*combination} <= {*u}]
            if sum(found) >= 20 and sum(found) >= 0.6 * len(found):
                sure[frozenset(f"path:{w}" for w in combination)] = sum(found) / len(found)
    want = {c: s for c, s in sure.items() if not any(fewer < c and sure[fewer] >= s for fewer in sure)}
    got = {frozenset(r.antecedent): r.confidence for r in mined.collect() if "host:h" not in r.antecedent}
    assert got.keys() == want.keys() and all(abs(got[c] - want[c]) < 1e-9 for c in got) and want
