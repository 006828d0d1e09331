"""Cross-site boilerplate: lines that many distinct sites carry are removed from every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrlens.llm.common import table, without

# A line that this many sites carry is boilerplate.
MIN_SITES = 5
# log2 of the sketch's registers; the standard error is about 1.04 / sqrt(2 ** LOG_REGISTERS).
LOG_REGISTERS = 10
# Estimates within this share of the threshold, over four standard errors, are counted exactly.
MARGIN = 0.25


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    """Hash of a line without the blanks around it."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def widespread_lines(docs: DataFrame, site: str = "source", text: str = "text", min_sites: int = MIN_SITES) -> DataFrame:
    """Hash of every non-blank line that at least ``min_sites`` distinct sites carry.

    One HyperLogLog sketch per line merges the sites' partial sketches; only
    lines whose estimate is near the threshold are counted exactly.  A null
    site counts as one site of its own.
    """
    lines = docs.select(F.coalesce(F.col(site).cast("string"), F.lit("\x00")).alias("site"),
                        F.explode(_lines(F.col(text))).alias("line"))
    lines = lines.where(F.btrim("line", F.lit(" \t\r")) != "").select("site", _line_hash(F.col("line")).alias("line"))
    sites = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS))).alias("n"))
    # A copy of a line on one site tells nothing of its spread, so most lines end here.
    wide = sites.where(F.col("n") > min_sites * (1 + MARGIN)).select("line")
    near = sites.where(F.col("n").between(min_sites * (1 - MARGIN), min_sites * (1 + MARGIN))).select("line")
    exact = lines.join(near, "line", "left_semi").distinct().groupBy("line").count().where(F.col("count") >= min_sites)
    return wide.unionByName(exact.select("line"))


def drop_widespread_lines(docs: DataFrame, site: str = "source", text: str = "text", key: str = "doc_id",
                          min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without its boilerplate lines, and ``n_dropped``, how many lines went.

    Blank lines and the order of the others stay; a null text stays null, and
    a text that is all boilerplate becomes empty.  Only line hashes and keys
    are shuffled to find each document's boilerplate.  Rows that share a key
    are cleaned alike, since a boilerplate line is one everywhere.
    """
    docs = without(docs, "n_dropped")
    found = widespread_lines(docs, site, text, min_sites)
    hashes = docs.select(F.col(key).alias("_key"), F.explode(F.array_distinct(
        F.transform(_lines(F.col(text)), _line_hash))).alias("line"))
    per_doc = hashes.join(found, "line", "left_semi").groupBy("_key").agg(F.collect_set("line").alias("_boilerplate"))
    kept = F.filter(_lines(F.col(text)), lambda x: ~F.array_contains("_boilerplate", _line_hash(x)))
    cleaned = docs.join(per_doc, docs[key].eqNullSafe(F.col("_key")), "left").withColumn("_kept", F.when(F.col("_boilerplate").isNotNull(), kept))
    return cleaned.withColumns({
        "n_dropped": F.coalesce(F.size(_lines(F.col(text))) - F.size("_kept"), F.lit(0)),
        text: F.when(F.col("_kept").isNull(), F.col(text)).otherwise(F.array_join("_kept", "\n")),
    }).drop("_key", "_boilerplate", "_kept")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that at least five sources share."""
    return drop_widespread_lines(table(spark, folder, "documents").select("doc_id", "source", "text"))
