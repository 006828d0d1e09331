"""Allow and block rules for urls, looked up by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrlens.llm.common import ascii_lower, let, table, without

# Hex digits of a digest that the join compares; the whole digest is confirmed afterwards.
PREFIX_DIGITS = 8
DEFAULT_VERDICT = "allow"
# Host, path and verdict of the rules that page selection applies.
PAGE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _expressions(host: Column, path: Column, most_labels: int, lengths: list[int]) -> Column:
    """Every host suffix of up to ``most_labels`` labels, joined to the path prefixes of the given lengths."""
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path)), lambda n: F.left(path, n))
    suffixes = let(F.split(host, r"\."), lambda labels: F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - (most_labels - 1)), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has host, path and verdict (allow or block).  A rule fits its
    host and all subdomains when the url's path starts with the rule's path.
    The longest fitting rule decides; among equally long ones the longer host,
    then ``block``.  Without one, ``rule`` is null and the verdict ``allow``.

    Each distinct host and path is looked up once, so a url that fills a third
    of the table costs one lookup.  Null urls and urls without ``://`` have an
    empty host and path; a host may have any number of labels, of which only as
    many as a rule has are looked up; an empty table gives an empty result, and
    without rules every url is allowed.  Columns of ``pages`` that share an added name are
    replaced; repeated rows stay.
    """
    rule = F.concat(F.col("host"), F.col("path"))
    digest = F.sha2(rule, 256)
    known = rules.where("host is not null and path is not null").select(
        rule.alias("_rule"), digest.alias("_digest"), F.left(digest, F.lit(PREFIX_DIGITS)).alias("_prefix"),
        F.length("host").alias("_host_length"), (F.col("verdict") == "block").alias("_block"))
    # No more lengths than the longest rule path has characters.
    lengths, most_labels = rules.agg(F.sort_array(F.collect_set(F.length("path"))), F.max(F.size(F.split("host", r"\.")))).first()

    source = F.col(url)
    added = {"host": url_host(source), "path": url_path(source)}
    keyed = pages.withColumns({f"_url_{k}": v for k, v in added.items()})
    urls = keyed.select("_url_host", "_url_path").distinct()
    asked = urls.select("*", F.explode(_expressions(F.col("_url_host"), F.col("_url_path"), most_labels or 1, lengths or [0])).alias("_asked"))
    asked = asked.withColumn("_asked", F.sha2("_asked", 256)).withColumn("_prefix", F.left("_asked", F.lit(PREFIX_DIGITS)))
    best = (
        asked.join(known, "_prefix").where(F.col("_asked") == F.col("_digest"))
        .groupBy("_url_host", "_url_path")
        .agg(F.max(F.struct(F.length("_rule").alias("n"), "_host_length", "_block", "_rule")).alias("_best"))
    )
    verdict = F.when(F.col("_best._block"), "block").when(~F.col("_best._block"), "allow").otherwise(DEFAULT_VERDICT)
    kept = [c for c in without(pages, "host", "path", "rule", "verdict").columns]
    return keyed.join(best, ["_url_host", "_url_path"], "left").select(
        *(F.col(f"`{c}`") for c in kept), F.col("_url_host").alias("host"), F.col("_url_path").alias("path"),
        F.col("_best._rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the page rules for every crawled page."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
