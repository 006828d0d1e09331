"""From raw documents to training shards: quality, near duplicates, benchmark passages, source mix, shuffle."""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrlens.llm.common import stage, table
from attrlens.llm.compression import score_quality
from attrlens.llm.decontam import find_passages
from attrlens.llm.mixing import WEIGHTS, mix, with_tree
from attrlens.llm.near_duplicates import near_duplicate_classes
from attrlens.llm.sharding import shuffle_into_shards


# Columns that the stages work on.  Others travel under names that no operator uses, and keep their values.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeping_other_columns(step):
    """A stage that returns columns beyond DOCUMENT_COLUMNS as they were, whatever their names."""

    @wraps(step)
    def apart(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        other = {c: f"_column_{i}" for i, c in enumerate(docs.columns) if c not in DOCUMENT_COLUMNS}
        return step(spark, docs.withColumnsRenamed(other), sf_dir).withColumnsRenamed({new: old for old, new in other.items()})

    return apart


@keeping_other_columns
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier takes for bad ones."""
    return score_quality(docs, table(spark, sf_dir, "labels")).where("predicted = 1").select(docs.columns)


@keeping_other_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group of near duplicates; of rows that share it, always the same one."""
    classed = near_duplicate_classes(docs)
    order = F.struct("doc_id", F.xxhash64(*docs.columns))
    kept = classed.groupBy("class_id").agg(F.min_by(F.struct(*docs.columns), order).alias("row"))
    return kept.select("row.*")


@keeping_other_columns
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    found = find_passages(keyed, table(spark, sf_dir, "benchmark"), key="_text")
    return keyed.join(found, "_text", "left_anti").select(docs.columns)


@keeping_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their target weights."""
    mixed = mix(with_tree(docs), weights=WEIGHTS)
    return mixed.withColumn("_epoch", F.explode(F.sequence(F.lit(1), "epochs"))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffles the documents and gives each its shard and slot."""
    return shuffle_into_shards(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
