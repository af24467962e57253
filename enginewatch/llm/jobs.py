"""Corpus jobs: each applies one text operator to a whole stored table.

The tables are ``documents`` (``doc_id``, ``text``), ``pages`` (``page_id``,
``url``, ``html``), ``benchmark`` (``item_id``, ``text``), ``labels``
(``doc_id``, ``quality``, ``toxic``) and ``embeddings`` (``vec_id``,
``embedding``, ``label``).
"""

from __future__ import annotations

import os
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginewatch import session
from enginewatch.llm import (decontamination, exact_duplicates, lexical_search, main_text, packing, quality, severity,
                             sharding, simhash, token_files, tokenization, url_rules, vector_codes)
from enginewatch.sources import tables

#: URL policy: listed hosts and paths decide before any mined rule.
URL_POLICY = (
    url_rules.ListedRule("allow", "com"),
    url_rules.ListedRule("block", "example.com", "/en/"),
    url_rules.ListedRule("allow", "www.example.com", "/en/"),
    url_rules.ListedRule("block", "net", "/es/"),
    url_rules.ListedRule("block", "net", "/fr/"),
)

#: Quality score from which a document is kept.
LEAST_QUALITY = 0.3

#: Expected severity from which a document counts as toxic.
TOXIC_SEVERITY = 0.25

#: Documents that a Python task holds at once.
ARROW_ROWS = 1000


def read_corpus(spark: SparkSession, tables_dir: str, name: str, arrow_rows: int = ARROW_ROWS) -> DataFrame:
    """A text table; texts are long, so Python tasks get them in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", arrow_rows)
    return tables.read_table(spark, tables_dir, name)


def statement(job: str) -> str:
    """What a job returns, stated in SQL for DuckDB."""
    return Path(__file__).with_name(f"{job}.sql").read_text()


def _tokenizer(name: str, folder: str | None) -> str:
    return tokenization.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL.

    Rules are mined from all pages: one whose main text the quality or the
    toxicity model rejects marks its URL as unwanted.  Pages without text say
    nothing about theirs.
    """
    pages = read_corpus(spark, tables_dir, "pages")
    documents, labels = (read_corpus(spark, tables_dir, name) for name in ("documents", "labels"))
    good, toxic = quality.fit(documents, labels, "quality"), severity.fit(documents, labels, "toxic")

    @F.pandas_udf("boolean")  # all in one function: a Python process for each step would hold its own batches and models
    def unwanted(html: pd.Series) -> pd.Series:
        texts = html.map(main_text.main_text)
        rejected = (good.scores(texts) < LEAST_QUALITY) | (next(toxic.grade(iter([texts]))) >= TOXIC_SEVERITY)
        return rejected.astype(object).where(texts != "", None)

    mined = url_rules.mine_rules(pages.select("url", unwanted("html").alias("unwanted")))
    return url_rules.judge_urls(pages.select("page_id", "url"), URL_POLICY, mined).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, free of menus, notices and markup."""
    pages = read_corpus(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Deal all documents at random into shards of equal row counts.

    Whole texts go to their shards; size and checksum are those of what arrived.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return sharding.shuffle_to_shards(rows, shards).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_token_files(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents as sequence files and index what the
    files hold.  ``tokenizers`` is the folder of tokenizer definitions, by
    default the one that TOKENIZER_DIR names."""
    files = token_files.write_token_files(
        read_corpus(spark, tables_dir, "documents"), session.fresh_dir(spark, "sequences"),
        _tokenizer("word_bpe_49k.json", tokenizers), end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def pack_documents(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into training sequences of at most 1024 tokens; the ids
    themselves are reduced to a checksum per piece."""
    pieces = packing.pack(documents, _tokenizer("byte_bpe_50k.json", tokenizers), end_id=0, size=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    return pack_documents(read_corpus(spark, tables_dir, "documents"), tokenizers)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark texts, in runs of ten words."""
    found = decontamination.contamination(
        read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are linked by two bits or fewer."""
    groups = simhash.near_duplicates(read_corpus(spark, tables_dir, "documents"), shingle=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade the toxicity of every document; labels know the grades 0 and 1."""
    documents = read_corpus(spark, tables_dir, "documents")
    model = severity.fit(documents, read_corpus(spark, tables_dir, "labels"), "toxic")
    return documents.select("doc_id", severity.severity(model, F.col("text")).alias("severity")).withColumn(
        "toxic", F.col("severity") >= TOXIC_SEVERITY)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document.  A fifth of the ids is held out from
    training, so that scores can be checked on them."""
    documents = read_corpus(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = quality.fit(documents, read_corpus(spark, tables_dir, "labels").where(~held_out), "quality")
    return documents.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality.quality(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(
        read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"), size=10)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress all embeddings to eight bytes each, with the error that this
    makes for each vector and for each label."""
    codes, books = vector_codes.compress(read_corpus(spark, tables_dir, "embeddings", arrow_rows=20_000))
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                        F.sha2(F.lit(books.text()), 256).alias("codebooks_sha256"))


def repeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_duplicates.exact_duplicates(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
