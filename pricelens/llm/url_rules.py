"""Judge URLs by pattern rules that are looked up through their rarest literal token.

A rule names a host and a path prefix, or any regular expression over
``host + path``.  Every rule is filed under one token that each URL it fits must
contain.  Among its tokens that is the one found in the fewest URLs.  A URL
fetches the rules filed under its own tokens, and only those run their regular
expression.  So the work grows with the rules that share a rare word with a URL,
not with all rules.

Of the rules that fit, listed ones come before general ones, then the longest decides; among equally long ones, blocking
wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.session import load_table

BROADCAST_RULES = 100_000  # a longer list is joined by a shuffle


@dataclass(frozen=True)
class Rule:
    """``name`` appears in results; ``pattern`` is searched in host + path; ``tokens`` are words it can't match without."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    listed: bool = True


def words(text: str) -> tuple[str, ...]:
    return tuple(dict.fromkeys(re.findall("[a-z0-9]+", text.lower())))


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host, all its subdomains and every path that starts with ``path``.

    The last word of a path may be cut short (``/en`` fits ``/english``), so it is no token of the rule unless a
    separator ends it.
    """
    whole = path if re.search("[^A-Za-z0-9]$", path) else re.sub("[A-Za-z0-9]+$", "", path)
    pattern = rf"^(?:[^/?#]*\.)?{re.escape(host.lower())}{re.escape(path)}"
    return Rule(host.lower() + path, verdict, pattern, words(host + " " + whole))


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def small(side: DataFrame, rules: int) -> DataFrame:
    """Mark a table with a few rows for each rule for broadcast, unless there are very many rules."""
    return F.broadcast(side) if rules <= BROADCAST_RULES else side


def judge(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    ``rule`` names the deciding rule if it is a listed one.  Without any fitting rule a URL with a host is allowed and
    one without (null or malformed) is blocked.
    """
    spark = pages.sparkSession
    parts = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    # Equal addresses are judged once, however many rows share them.
    sites = parts.select("host", "path").distinct()
    tokens = sites.select(
        "host", "path", F.explode(F.array_distinct(F.split(F.lower(F.concat_ws(" ", "host", "path")), "[^a-z0-9]+"))).alias("token")
    )
    # Each rule is filed under its rarest token; the counts that reach the driver are of the rules' own tokens only.
    named = spark.createDataFrame([(token,) for rule in rules for token in rule.tokens], "token string").distinct()
    counted = tokens.join(small(named, len(rules)), "token").groupBy("token").agg(F.count("*").alias("urls"))
    urls = {row["token"]: row["urls"] for row in counted.collect()}
    index = spark.createDataFrame(
        [(min(r.tokens, key=lambda t: (urls.get(t, 0), t)), r.name, r.verdict, r.pattern, r.listed) for r in rules],
        "token string, name string, rule_verdict string, pattern string, listed boolean",
    )
    fits = (
        tokens.join(small(index, len(rules)), "token")
        .where(F.expr("concat(host, path) rlike pattern"))
        .groupBy("host", "path")
        .agg(F.max(F.struct("listed", F.length("name"), F.col("rule_verdict") == "block", "name", "rule_verdict")).alias("best"))
    )
    default = F.when(F.col("host") == "", "block").otherwise("allow")
    return (
        parts.join(fits, ["host", "path"], "left")
        .withColumn("rule", F.when(F.col("best.listed"), F.col("best.name")))
        .withColumn("verdict", F.coalesce("best.rule_verdict", default))
        .drop("best")
    )


# Sites to crawl and to leave out, as the crawl's owners decided.
SITE_RULES = [
    site_rule("allow", "com", "/"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
]
# Files that hold no readable text, and hosts named for advertising or adult content, wherever they are.
GENERAL_RULES = [
    Rule(f"*.{ending}", "block", rf"(?i)/[^/]*\.{ending}$", (ending,), listed=False)
    for ending in ("css", "exe", "gif", "jpg", "js", "mp4", "png", "zip")
] + [
    Rule(f"{word}-*", "block", rf"^(?:[^/]*[.-])?{word}[.-]", (word,), listed=False)
    for word in ("ads", "adult", "casino", "porn", "track")
]


def judge_pages(spark, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    return judge(pages, SITE_RULES + GENERAL_RULES).select("page_id", "host", "path", "rule", "verdict")
