"""Two-pass external shuffle of a table into equally long shards."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrlens.llm.common import stage, table, without
from attrlens.session import fresh_dir

SHARDS = 16
# Text bytes of one bucket, about; a task holds about four buckets.
BUCKET_BYTES = 8 << 20
SEED = 20_011


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) and one for the row's end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _ordered(docs: DataFrame, seed: int, most_bytes: int, text: str) -> DataFrame:
    """(_order, _row): every row with a seeded hash of all its columns (maps aside).

    Equal rows have equal hashes, which would put them all into one bucket.
    Where they take more than ``most_bytes``, they are counted instead of moved,
    and each copy's number is hashed too.
    """
    columns = [F.col(f"`{name}`") for name in docs.columns]
    hashed = F.xxhash64(F.lit(seed), *(F.col(f"`{name}`") for name, kind in docs.dtypes if "map<" not in kind))
    rows = docs.select(hashed.alias("_order"), F.struct(*columns).alias("_row"))
    # Each stands for over `most_bytes` of text, so there are fewer of them than buckets.
    many = docs.select(hashed.alias("_order"), text_size(F.col(f"`{text}`")).alias("n")).groupBy("_order").agg(
        F.sum("n").alias("n")).where(F.col("n") > most_bytes).select("_order")
    many = F.broadcast(stage(many, "repeated-rows"))
    copies = rows.join(many, "_order", "left_semi").groupBy("_order", "_row").agg(F.count(F.lit(1)).alias("n")).select(
        "_order", "_row", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))
    return rows.join(many, "_order", "left_anti").unionByName(copies.select(F.xxhash64("_order", "copy").alias("_order"), "_row"))


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED,
                        bucket_bytes: int = BUCKET_BYTES, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its ``shard`` and its ``slot`` there, in seeded random order.

    The first pass scatters rows by a seeded hash into buckets of about
    ``bucket_bytes``.  The second gathers each bucket, puts it into a fixed
    order and applies Fisher-Yates.  Buckets follow one another, and the whole
    is cut into ``shards`` runs whose row counts differ by one at most; slots
    count from 0 without gaps.

    Nulls are hashed like values; repeated rows stay and spread over buckets,
    however many there are; a text longer than a bucket fills one; an empty
    table gives an empty result, and columns named shard or slot are replaced.
    """
    docs = without(docs, "shard", "slot")
    rows, size = docs.agg(F.count(F.lit(1)), F.sum(text_size(F.col(text)))).first()
    buckets = max(1, math.ceil((size or 0) / bucket_bytes))
    scattered = _ordered(docs, seed, bucket_bytes, text).select(
        F.pmod("_order", F.lit(buckets)).alias("_bucket"), F.struct(F.col("_order").alias("order"), F.col("_row").alias("row")).alias("_row"))

    counts = scattered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))

    by_order = lambda a, b: F.when(a["order"] < b["order"], -1).when(a["order"] > b["order"], 1).otherwise(0)
    gathered = (
        scattered.repartition(max(1, math.ceil(buckets / 4)), "_bucket")
        .groupBy("_bucket").agg(F.collect_list("_row").alias("_rows"))
        .join(starts, "_bucket").sortWithinPartitions("_bucket")
        .select("_start", F.posexplode(F.shuffle(F.array_sort("_rows", by_order), seed)).alias("_pos", "_row"))
    )
    place = F.col("_start") + F.col("_pos")
    short, longer = divmod(rows, shards)  # the first `longer` shards have one row more
    border = longer * (short + 1)
    in_longer = place < border
    shard = F.when(in_longer, F.floor(place / (short + 1))).otherwise(
        longer + F.floor((place - border) / max(short, 1)))
    slot = F.when(in_longer, place % (short + 1)).otherwise((place - border) % max(short, 1))
    return gathered.select("_row.row.*", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Writes the shuffled rows as Parquet, one folder per shard, each file in slot order."""
    shuffle_into_shards(docs, **options).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, slot, size and checksum of every document, read from the written shards."""
    path = fresh_dir(spark, "shards")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    write_shards(docs, path)
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    schema = T.StructType([*docs.schema, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    return spark.read.schema(schema).parquet(path).select(
        "doc_id", text_size(F.col("text")).alias("size"), F.crc32(body).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
