"""Quality and toxicity models by held-out accuracy; main texts of made-up pages."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from enginewatch.llm import jobs, main_text, quality, severity


@pytest.fixture(scope="module")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def held_out(spark, tables, scores):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return scores.join(labels, "doc_id").where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0)


def test_quality_on_held_out_documents(spark, tables):
    scores = held_out(spark, tables, jobs.quality_scores(spark, tables))
    right = scores.select(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.avg(F.col("held_out").cast("int"))).first()
    assert right[0] > 0.97 and right[1] == 1


def test_shapes_cover_text_without_spaces():
    run = "字" * 30 + "，" + "字" * 100 + "。"
    found = quality.shape_ngrams(run * 50 + "BUY!!")
    assert {"a，", "a。", "A!", ("a。", "A!")} <= found
    assert quality.shape_ngrams("x" * 1000) == {"a", ("a", "a")}


def test_severity_on_held_out_documents(spark, tables):
    documents, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    train = labels.where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 0)
    model = severity.fit(documents, train, "toxic")
    graded = held_out(spark, tables, documents.select("doc_id", severity.severity(model, F.col("text")).alias("s")))
    flagged = F.avg((F.col("s") >= jobs.TOXIC_SEVERITY).cast("int"))
    shares = dict(graded.groupBy("toxic").agg(flagged).collect())
    assert shares[1] > 0.85 and shares[0] < 0.01


def test_severity_learns_from_few_labels(spark, tiny_tables):
    documents, labels = (spark.read.parquet(f"{tiny_tables}/{t}.parquet") for t in ("documents", "labels"))
    model = severity.fit(documents, labels, "toxic")
    graded = documents.join(labels, "doc_id").select("toxic", (severity.severity(model, F.col("text")) >= jobs.TOXIC_SEVERITY).alias("found"))
    shares = dict(graded.groupBy("toxic").agg(F.avg(F.col("found").cast("int"))).collect())
    assert shares[1] > 0.85 and shares[0] < 0.05


def test_ordinal_thresholds_share_weights():
    draw = np.random.default_rng(2)
    x = draw.integers(0, 3, (4000, 3)).astype(float)
    noisy = x @ [2.0, 1.0, 0.0] + draw.logistic(size=4000)
    weights, thresholds = severity.fit_ordinal(x, np.searchsorted([1.0, 3.0, 5.0], noisy))
    assert np.allclose(weights, [2, 1, 0], atol=0.2) and np.allclose(thresholds, [1, 3, 5], atol=0.3)


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, None)]])
def test_odd_training_tables_give_defined_scores(spark, labels):
    documents = spark.createDataFrame([(1, "A text."), (1, None), (None, ""), (2, "x " * 100_000)], "doc_id long, text string")
    graded = spark.createDataFrame(labels, "doc_id long, label int")
    q, s = quality.fit(documents, graded, "label"), severity.fit(documents, graded, "label")
    rows = documents.select(quality.quality(q, F.col("text")), severity.severity(s, F.col("text"))).collect()
    assert len(rows) == 4 and all(0 <= r[0] <= 1 and r[1] < 1e-9 for r in rows)


PAGES = {
    "<p>One &amp; two<br>three</p><p> four\n\n five</p>": "One & two three\n\nfour five",
    "<body><nav><p>Home</p></nav><article><header><h1>Title</h1></header><p>Text.</p><div class='ad'>Buy</div>"
    "<section id=comments><p>First!</p></section></article><footer>(c)</footer>": "Title\n\nText.",
    "<body><div class='site-menu'>Menu</div><div><h1>News</h1><p>A longer paragraph of text, which is the content.</p><p>No.</p></div>"
    "<div><a>a</a> <a>b</a> <a>c</a></div><form>Name</form>": "News\n\nA longer paragraph of text, which is the content.\n\nNo.",
    "<script>var a='<p>x</p>'</script><style>p{}</style>": "",
    "<head><title>T</title><meta charset=x><body><p>No end tag.</p>": "No end tag.",
    "<head><title>T</title><p>No body tag.</p>": "No body tag.",
    "<body class=no-sidebar><div class='page has-sidebar'><article><p>Text.</p><div class=comments><article>First!</article></div></article>"
    "</div></body>": "Text.",
    "<div class='site-menu'>Menu</div><div id=content class=no-sidebar><p>The text of the page.</p></div>": "The text of the page.",
    "<div class=ad>Buy</div>": "",
    "<body><div><p>A longer paragraph of text, which is the content of the page.</p><table><tr><th>1</th><th>2</th><td>3</td></tr>"
    "<tr><td>4</td><td><a>Five</a></td><td>6</td></tr></table><div>Short.</div><div>" + "<p><a>more</a></p>" * 6 + "</div></div></body>":
    "A longer paragraph of text, which is the content of the page.\n\n1\n\n2\n\n3\n\n4\n\nFive\n\n6\n\nShort.",
    "<div><section><p>A longer paragraph of text, which is the content.</p></section><section><p>No.</p><p>Yes.</p><p>No.</p></section></div>":
    "A longer paragraph of text, which is the content.\n\nNo.\n\nYes.\n\nNo.",
    "<body><form action=x><div class=menu>Menu</div><div><p>A longer paragraph of text, which is the content.</p><p>No.</p></div>"
    "</form></body>": "A longer paragraph of text, which is the content.\n\nNo.",
    "<form><main><p>Text.</p></main></form><p>Something longer that stands outside of it.</p>": "Text.",
    "plain text": "plain text", "": "", None: "", "<p>unclosed <b>bold": "unclosed bold",
}


def test_main_texts(spark):
    table = spark.createDataFrame([(i, html) for i, html in enumerate(PAGES)], "i int, html string")
    got = table.select("i", main_text.extract_main_text(F.col("html"))).orderBy("i").collect()
    assert [r[1] for r in got] == list(PAGES.values())


def test_time_grows_with_the_length_of_a_page():
    page = "<b>x</i>" * 40_000  # no end tag fits
    start = time.process_time()
    assert main_text.main_text(page) == "x" * 40_000
    assert time.process_time() - start < 10


@pytest.mark.parametrize("letters, insult", [("的一是不了人我在有他这为之大来以个中上们", "白痴滚蛋"), ("กขคงจฉชซญดตถทธนบปผพฟ", "ไอ้โง่")])
def test_insults_are_found_in_text_without_spaces(letters, insult):
    """Made-up sentences, a tenth of them with an insult; the later ones are held out."""
    draw = random.Random(5)

    def sentence(toxic: bool) -> str:
        run = "".join(draw.choices(letters, k=60))
        at = draw.randrange(60)
        return run[:at] + insult * toxic + run[at:]

    texts = [(sentence(i % 10 == 0), i % 10 == 0) for i in range(1200)]
    model = severity.learn([(severity.text_features(t), int(toxic)) for t, toxic in texts[:800]])
    graded = next(model.grade(iter([[t for t, _ in texts[800:]]])))
    found = [(grade >= jobs.TOXIC_SEVERITY, toxic) for grade, (_, toxic) in zip(graded, texts[800:])]
    assert sum(f for f, toxic in found if toxic) >= 36 and sum(f for f, toxic in found if not toxic) <= 4
