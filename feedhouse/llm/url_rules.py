"""Allow and block rules for URLs, matched through hashed host and path expressions.

Each URL is expanded into every (host suffix, path prefix) expression that a rule could name.
The expressions meet the rules in an equi-join on a short hash, so a list of any length is
matched without trying every rule on every URL; a full SHA-256 digest then confirms the match
and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.common import ascii_lower, read

SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path): both empty for a null URL and for one without ``://``."""
    mark = F.instr(url, "://")
    rest = F.coalesce(F.when(mark > 0, F.substring(url, mark + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return ascii_lower(host), path


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) of every distinct (host, path) in ``urls`` that a rule fits.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains where the
    URL's path starts with the rule's path. The rule with the longest host and path wins; of
    two equally long ones the longer host, then ``allow``. A rule with a null part fits nothing.
    """
    known = rules.select("host", "path", "verdict").dropna().withColumns({
        "host": ascii_lower(F.col("host")), "digest": _digest(ascii_lower(F.col("host")), F.col("path"))})
    known = known.withColumn("short", _short(F.col("digest")))
    lengths = F.array(*[F.lit(r[0]) for r in known.select(F.length("path")).distinct().collect()])
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    pages = urls.select("host", "path").distinct()
    prefixes = F.transform(F.filter(lengths.cast("array<int>"), lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = (pages.select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
                   .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
                   .withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
                   .select("host", "path", "digest", _short(F.col("digest")).alias("short")))
    found = expressions.alias("e").join(known.alias("k"), "short").where("e.digest = k.digest")
    rank = F.struct((F.length("k.host") + F.length("k.path")).alias("size"),
                    F.length("k.host").alias("host_size"), (F.col("verdict") == "allow").alias("allow"),
                    F.concat("k.host", "k.path").alias("rule"), F.col("verdict").alias("verdict"))
    best = found.groupBy("e.host", "e.path").agg(F.max(rank).alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` (with a ``url``) plus host, path, rule and verdict.

    Where no rule fits, the rule is null and the verdict is ``default``. Columns of ``pages``
    that have one of these four names are replaced.
    """
    host, path = split_url(F.col("url"))
    split = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    return split.join(match_rules(split, rules), ["host", "path"], "left").select(
        *split.columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page under the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    pages = read(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
