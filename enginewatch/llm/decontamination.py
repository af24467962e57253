"""Overlap of training documents with benchmark texts, by winnowing.

Of every ``window`` consecutive words only the smallest hash of its word
k-grams is kept as a fingerprint, on both sides alike.  Two texts that share
``window`` words therefore share a fingerprint, so looking up fingerprints
and then comparing the words around each hit finds every shared window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enginewatch.llm.columns import ascii_lower, bind, positions
from enginewatch.sources import sinks

#: What separates words: ASCII but for letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Words in a k-gram.
GRAM = 5

#: Benchmark fingerprints that each task may hold to screen documents before
#: the join.  A larger benchmark goes to the join unscreened, with the same result.
MAX_SCREEN = 100_000


def word_array(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null.  Other letters stay
    as they are: how some of them are lower-cased depends on the text around."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), SEPARATORS), ""), F.array().cast("array<string>"))


def gram_hashes(word_hashes: Column, size: int) -> Column:
    """A hash for every run of ``size`` words."""
    return F.transform(positions(0, F.size(word_hashes) - (size - 1)),
                       lambda i: F.xxhash64(*[F.get(word_hashes, i + j) for j in range(size)]))


def window_fingerprints(words: Column, window: int) -> Column:
    """For each run of ``window`` words its smallest k-gram hash (a run of k
    words or fewer has one hash)."""
    gram = min(GRAM, window)
    width = window - gram + 1

    def smallest(grams: Column) -> Column:
        return F.transform(positions(0, F.size(grams) - (width - 1)),
                           lambda i: F.least(*[F.get(grams, i + j) for j in range(width)]))

    def of(hashes: Column) -> Column:
        grams = gram_hashes(hashes, gram)
        return grams if width == 1 else bind(grams, smallest)

    return bind(F.transform(words, lambda w: F.xxhash64(w)), of)


def windows_at(words: Column, fingerprints: Column, window: int, keep=None) -> Column:
    """(at, length, fingerprint, words) of the runs whose fingerprint ``keep``
    accepts."""
    found = F.transform(fingerprints, lambda f, i: F.struct(i.alias("at"), f.alias("fingerprint")))
    if keep is not None:
        found = F.filter(found, lambda x: keep(x["fingerprint"]))
    return F.transform(found, lambda x: F.struct(
        x["at"].alias("at"), F.lit(window).alias("length"), x["fingerprint"].alias("fingerprint"),
        F.array_join(F.slice(words, x["at"] + 1, window), " ").alias("words")))


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows of the benchmark with the ids of the items they occur in.

    An item shorter than ``window`` is one window of its own length.
    """
    items = benchmark.select("item_id", word_array(F.col("text")).alias("w")).where(F.size("w") > 0)
    runs = reduce(F.coalesce, [
        F.when(F.size("w") == n, windows_at(F.col("w"), window_fingerprints(F.col("w"), n), n))
        for n in range(1, window)
    ] + [windows_at(F.col("w"), window_fingerprints(F.col("w"), window), window)])
    return (items.select("item_id", F.explode(runs).alias("run")).select("item_id", "run.*")
            .groupBy("fingerprint", "length", "words").agg(F.collect_set("item_id").alias("items")))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """What every document shares with the benchmark.

    Takes ``documents`` (``doc_id``, ``text``) and ``benchmark`` (``item_id``,
    ``text``).  Returns a row per document, repeated rows included: ``doc_id``,
    ``text_hash`` (tells rows apart that share an id), ``n_words``, ``n_hit`` (words inside any shared window) and ``items`` (ids
    of the items it shares windows with, ascending as text).  Null and empty
    texts have no words.  An item without an id still marks words as hit.
    """
    spark = documents.sparkSession
    wanted = sinks.stage(spark, benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = [n for (n,) in wanted.select("length").distinct().collect()]  # at most ``window``
    known = wanted.agg(F.collect_set("fingerprint"))

    def counted(words: Column) -> Column:
        prints = F.flatten(F.array(F.array().cast("array<bigint>"), *[window_fingerprints(words, n) for n in lengths]))
        return F.struct(F.size(words).alias("n_words"), prints.alias("fingerprints"))

    def runs(words: Column) -> Column:
        return F.flatten(F.array(*[
            windows_at(words, window_fingerprints(words, n), n, lambda f: F.array_contains("shared", f)) for n in lengths]))

    screened = documents.select("doc_id", "text", bind(word_array(F.col("text")), counted).alias("m"))
    few = wanted.select("fingerprint").distinct().count() <= MAX_SCREEN
    shared = F.array_intersect("m.fingerprints", known.scalar()) if few else F.array_distinct("m.fingerprints")
    screened = screened.select("doc_id", "text", "m.n_words", F.xxhash64("text").alias("text_hash"), shared.alias("shared")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", "n_words",
        *([F.when(F.size("shared") > 0, bind(word_array(F.col("text")), runs)).alias("runs")] if lengths else []))
    screened = sinks.stage(spark, screened, "screened-documents")
    if not lengths:
        return screened.select("doc_id", "text_hash", "n_words", F.lit(0).alias("n_hit"), F.array().cast("array<string>").alias("items"))

    hits = (screened.select("row", F.explode("runs").alias("run")).select("row", "run.*")
            .join(wanted, ["fingerprint", "length", "words"]))
    return _covered(screened, hits)


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents, with all their columns, that share no window with the benchmark."""
    found = contamination(documents, benchmark, window).where("n_hit > 0").select("doc_id", "text_hash").distinct()
    same = documents["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(documents["text"]) == found["text_hash"])
    return documents.join(found, same, "left_anti")


def _covered(screened: DataFrame, hits: DataFrame) -> DataFrame:
    """Count the words under the hit runs of each row."""
    before = Window.partitionBy("row").orderBy("at", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("at") + F.col("length")
    fresh = F.greatest(F.lit(0), end - F.greatest(F.col("at"), F.coalesce(F.max(end).over(before), F.lit(0))))
    per_row = hits.select("row", "items", fresh.alias("fresh")).groupBy("row").agg(
        F.sum("fresh").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return screened.drop("runs").join(per_row, "row", "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(items, F.array().cast("array<string>")).alias("items"))
