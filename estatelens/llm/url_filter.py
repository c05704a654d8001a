"""URL filtering with many pattern rules.

Running every rule's regular expression on every URL costs rules times URLs. Here each
rule is indexed by its rarest literal token, counted over the URLs at hand; the tokens of
a URL fetch the few rules that could match it, and only those run their expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.text import fold_ascii

# Rules of about 200 bytes: 20 MB at most. Longer lists are matched by a shuffle join.
MAX_BROADCAST_RULES = 100_000
NOT_TOKEN = r"[^a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in ``host + path``; every word in ``literals`` occurs in all that it matches.

    The words may stand in the host or the path, in any case. A rule without any is tried on every URL.
    The matching rule with the highest ``tier``, then the longest ``name``, decides.
    """

    name: str
    verdict: str
    pattern: str
    literals: tuple[str, ...]
    tier: int = 0


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains, and the paths that start as given: ``example.net/en/``."""
    host, slash, path = site.partition("/")
    return Rule(site, verdict, rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(host.split(".")), 1)


def phrase_rule(verdict: str, phrase: str) -> Rule:
    """A rule for hosts with a label that contains the phrase's words in order, joined by hyphens."""
    return Rule(phrase, verdict, rf"^[^/]*\b{re.escape(phrase)}\b[^/]*(/|$)", tuple(phrase.split("-")))


SITE_RULES = (
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
)
# Host labels of advertising, gambling, spam and adult sites.
UNWANTED_HOSTS = tuple(
    phrase_rule("block", phrase)
    for phrase in ("adult", "ads", "bets", "betting", "casino", "cheap-pills", "poker", "porn", "spam", "tracker", "xxx")
)
DEFAULT_RULES = SITE_RULES + UNWANTED_HOSTS


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: Column) -> Column:
    """The words of a host and path, and the empty word, which rules without literals are found by."""
    return F.array_distinct(F.concat(F.split(fold_ascii(address), NOT_TOKEN), F.array(F.lit(""))))


def index_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rules, each under the one of its literals that fewest URLs contain.

    ``urls`` has ``host, path``. Returns ``token, rank, name, verdict, pattern``; the matching
    rule of the highest rank decides.
    """
    spark = urls.sparkSession
    ordered = sorted(rules, key=lambda r: (r.tier, len(r.name), r.name))
    table = spark.createDataFrame(
        [(i, r.name, r.verdict, r.pattern, r.tier, list(r.literals)) for i, r in enumerate(ordered)],
        "rank int, name string, verdict string, pattern string, tier int, literals array<string>",
    )
    words = F.flatten(F.transform("literals", _tokens))
    literals = table.select("rank", F.explode(F.array_union(words, F.array(F.lit("")))).alias("token"))
    counts = (
        urls.select(F.explode(_tokens(F.concat("host", "path"))).alias("token"))
        .join(_small(literals.select("token").distinct(), len(rules)), "token")
        .groupBy("token").count()
    )
    rarest = (
        literals.join(counts, "token", "left")
        .groupBy("rank").agg(F.min(F.struct(F.col("token") == "", F.coalesce("count", F.lit(0)), "token")).alias("rarest"))
        .select("rank", "rarest.token")
    )
    return table.drop("literals").join(rarest, "rank")


def _small(rules: DataFrame, n: int) -> DataFrame:
    return F.broadcast(rules) if n <= MAX_BROADCAST_RULES else rules


def judge_urls(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """One row per page: ``id_col, host, path``, the deciding ``rule`` with its ``tier``, and ``verdict``.

    A page that no rule matches is allowed, with a null rule. A null URL, or one without
    ``://``, has an empty host and path and is allowed. Repeated rows keep a row each.
    """
    urls = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    index = index_rules(urls, rules)
    fits = F.rlike(F.concat("host", "path"), F.col("pattern"))
    best = (
        urls.withColumn("row", F.monotonically_increasing_id())
        .select("*", F.explode(_tokens(F.concat("host", "path"))).alias("token"))
        .join(_small(index.select("token", "rank", "pattern"), len(rules)), "token", "left")
        .groupBy("row", "id", "host", "path").agg(F.max(F.when(fits, F.col("rank"))).alias("rank"))
    )
    return best.join(_small(index.select("rank", "name", "verdict", "tier"), len(rules)), "rank", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("name").alias("rule"), "tier",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
    )
