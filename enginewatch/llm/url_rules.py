"""URL filtering by listed rules and by rules mined from labelled URLs.

FP-growth finds combinations of URL tokens that come with unwanted pages often
enough (support) and reliably enough (confidence).  The mined rules are looked
up through an inverted index: each stands under its rarest token, so a URL
meets only rules that share a token with it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enginewatch.llm.columns import ascii_lower
from enginewatch.llm.groups import join_groups
from enginewatch.sources import sinks

#: The item that stands for the label "unwanted" among a URL's tokens.
UNWANTED = "unwanted"

RULES = "antecedent array<string>, confidence double, support double"


class ListedRule(NamedTuple):
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return F.endswith(F.concat(F.lit("."), host), F.lit(f".{self.host}")) & F.startswith(path, F.lit(self.path))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z lower-cased; empty for null and for URLs without ``://``."""
    return ascii_lower(_part(url, 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty as for ``host_of``."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens: labels of the host, segments of the path (numbers count
    as one token) and names of query parameters."""
    names = F.regexp_extract_all(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit(r"(?:^|&)([^=&]+)"), F.lit(1))
    segments = F.split(F.regexp_replace(path_of(url), r"\d+", "0"), "/")

    def marked(kind: str, tokens: Column) -> Column:
        return F.transform(tokens, lambda t: F.concat(F.lit(kind), t))

    parts = marked("host:", F.split(host_of(url), r"\.")), marked("path:", segments), marked("query:", names)
    return F.filter(F.array_distinct(F.coalesce(F.concat(*parts), F.array().cast("array<string>"))),
                    lambda t: ~t.endswith(":"))


def merged_items(tokens: DataFrame, least_urls: float) -> DataFrame:
    """The frequent tokens of each URL (``row``, ``token``), as ``row`` and ``item``.

    Tokens that stand in exactly the same URLs say the same, so the first of them
    speaks for all.  Otherwise the combinations to mine would double with each
    segment of a path that many pages share.
    """
    mark = F.struct(F.count("*").alias("urls"), *[F.bit_xor(F.xxhash64(F.lit(i), "row")).alias(f"rows_{i}") for i in range(2)])
    frequent = tokens.groupBy("token").agg(mark.alias("found_in")).where(F.col("found_in.urls") >= least_urls)
    items = frequent.groupBy("found_in").agg(F.min("token").alias("token"))
    return tokens.join(F.broadcast(items), "token").select("row", F.col("token").alias("item"))


def mine_rules(labelled: DataFrame, min_urls: int = 20, min_support: float = 0.002, min_confidence: float = 0.6) -> DataFrame:
    """Token combinations that mark unwanted URLs.

    Takes ``url`` and ``unwanted`` (boolean; null rows are ignored).  A rule
    needs ``min_urls`` URLs and the share ``min_support`` of all, and at least
    ``min_confidence`` of the URLs it fits must be unwanted.  A rule is dropped
    when one with fewer of its tokens is as reliable.  The support bounds the number
    of tokens that take part: the tokens of a URL on average, over ``min_support``.
    """
    urls = sinks.stage(labelled.sparkSession, labelled.where("unwanted is not null").select(
        F.monotonically_increasing_id().alias("row"), "unwanted", url_tokens(F.col("url")).alias("tokens")), "labelled-urls")
    total, unwanted = urls.agg(F.count("*"), F.count_if("unwanted")).first()
    support = max(min_support, min_urls / max(total, 1))
    if unwanted < support * total or not unwanted:
        return labelled.sparkSession.createDataFrame([], RULES)
    items = merged_items(urls.select("row", F.explode("tokens").alias("token")), support * total)
    marks = urls.where("unwanted").select("row", F.lit(UNWANTED).alias("item"))
    baskets = items.union(marks).groupBy("row").agg(F.collect_list("item").alias("items"))
    # Rows without a frequent token are in no basket, which raises the share that a combination needs.
    present = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, support * total / present), minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.array_contains("consequent", UNWANTED)).select(
        "antecedent", "confidence", (F.col("support") * present / total).alias("support"))
    rules = sinks.stage(labelled.sparkSession, rules, "url-rules")
    wider = rules.select(F.col("antecedent").alias("fewer"), F.col("confidence").alias("as_sure"))
    implied = (F.size("fewer") < F.size("antecedent")) & (F.size(F.array_except("fewer", "antecedent")) == 0) & (
        F.col("as_sure") >= F.col("confidence"))
    shared = rules.withColumn("token", F.explode("antecedent")).join(
        wider.withColumn("token", F.element_at("fewer", 1)), "token").where(implied)
    return rules.join(shared.select("antecedent").distinct(), "antecedent", "left_anti")


def judged_token_sets(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``tokens`` sets, each with its number of ``urls`` and the surest
    mined rule that fits it (``mined_rule``; null for none)."""
    sets = tokens.groupBy("tokens").agg(F.count("*").alias("urls"))
    frequency = sets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    index = (rules.select("antecedent", "confidence", F.explode("antecedent").alias("token")).join(frequency, "token")
             .groupBy("antecedent", "confidence").agg(F.min_by("token", F.struct("count", "token")).alias("token")))
    fitting = (sets.withColumn("token", F.explode("tokens")).join(index, "token")
               .where(F.size(F.array_except("antecedent", "tokens")) == 0)
               .groupBy("tokens").agg(F.max(F.struct("confidence", "antecedent")).alias("best")))
    return sets.join(fitting, "tokens", "left").select("tokens", "urls", F.array_join("best.antecedent", " ").alias("mined_rule"))


def judge_urls(pages: DataFrame, listed: Sequence[ListedRule], mined: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` to pages.

    The longest listed rule that fits decides.  Where none does, ``rule`` is null
    and the verdict is ``block`` if a mined rule fits and ``allow`` otherwise.
    Pages without a readable URL have an empty host and path and are allowed.
    Existing columns of these names are replaced; repeated rows stay.
    """
    added = ("host", "path", "rule", "verdict", "mined_rule", "tokens", "listed", "urls")
    judged = pages.select(*[c for c in pages.columns if c not in added], host_of(F.col("url")).alias("host"),
                          path_of(F.col("url")).alias("path"), url_tokens(F.col("url")).alias("tokens"))
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(listed, key=lambda r: (len(r.host + r.path), r)):
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        choice = F.when(rule.fits(F.col("host"), F.col("path")), found).otherwise(choice)
    sets = sinks.stage(pages.sparkSession, judged_token_sets(judged, mined), "url-token-sets")
    return join_groups(judged.withColumn("listed", choice), sets, ["tokens"], "urls").select(
        *[c for c in judged.columns if c != "tokens"], "listed.rule",
        F.coalesce("listed.verdict", F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        "mined_rule")
