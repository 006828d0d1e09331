"""Exact ranks, folds, splits, batches and name orders under any partitioning."""

import pytest
from pyspark.sql import functions as F

from attrlens.operators import ranking


def test_exact_rank_matches_sorting(spark):
    df = spark.range(0, 997).select((F.col("id") % 4).alias("g"), "id", F.md5(F.col("id").cast("string")).alias("h"))
    for rows_per_range in (10**9, 23):
        out = ranking.exact_rank(df.repartition(7), ["g"], [F.col("h"), F.col("id")], size_col="n",
                                 rows_per_range=rows_per_range).collect()
        got = {(r["g"], r["id"]): (r["rank"], r["n"]) for r in out}
        rows = sorted(df.collect(), key=lambda r: (r["g"], r["h"], r["id"]))
        pos = {}
        for r in rows:
            k = pos.get(r["g"], 0)
            assert got[(r["g"], r["id"])][0] == k
            pos[r["g"]] = k + 1
        assert {g: n for (g, _), (_, n) in got.items()} == pos


def test_thirteen_rows(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(13)], "key string")
    folds = sorted(r["count"] for r in ranking.assign_folds(df, "key", 5, 42, rows_per_range=4)
                   .groupBy("fold").count().collect())
    assert folds == [2, 2, 3, 3, 3]
    sizes = {r["fold"]: r["count"] for r in ranking.assign_folds(df, "key").groupBy("fold").count().collect()}
    assert [sizes[i] for i in range(5)] == [3, 3, 3, 2, 2]
    split = {r["split"]: r["count"] for r in ranking.holdout_split(df, "key").groupBy("split").count().collect()}
    assert split == {"train": 10, "val": 3}
    again = ranking.holdout_split(df.repartition(5), "key").collect()
    first = ranking.holdout_split(df, "key").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_too_few_rows_for_folds(spark):
    df = spark.createDataFrame([("a",), ("b",)], "key string")
    with pytest.raises(ValueError):
        ranking.assign_folds(df, "key", 5)


def test_sample_exact_sizes(spark):
    df = spark.createDataFrame([(f"s{i}",) for i in range(50)], "image_id string")
    assert ranking.sample_exact(df, "image_id", 20).count() == 20
    assert ranking.sample_exact(df, "image_id", 5000).count() == 50
    a = [r[0] for r in ranking.sample_exact(df.repartition(3), "image_id", 10).collect()]
    b = [r[0] for r in ranking.sample_exact(df, "image_id", 10).collect()]
    assert sorted(a) == sorted(b)


def test_natural_and_plain_name_order(spark):
    names = ["10.png", "2.png", "1.png", "a02b.png", "a2b.png", "A2.png", "a", "b1.png", "a10.png"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    natural = [r["n"] for r in df.orderBy(ranking.natural_key(F.col("n")), "n").collect()]
    assert natural == ["1.png", "2.png", "10.png", "a", "A2.png", "a2b.png", "a02b.png", "a10.png", "b1.png"]
    plain = [r["n"] for r in df.where(F.col("n").rlike("^[0-9]")).orderBy(F.lower("n")).collect()]
    assert plain == ["1.png", "10.png", "2.png"]


def test_rows_of_one_name_spread_over_ranges(spark):
    df = spark.range(3_000).select(F.lit("lot").alias("g"), F.lit("same.png").alias("name"), F.col("id"))
    out = ranking.exact_rank(df, ["g"], [F.col("name"), F.col("id")], rows_per_range=200)
    assert out.where("rank != id").count() == 0 and out.count() == 3_000
    key = F.struct("g", "name", "id")
    bounds = [("lot", "same.png", i) for i in range(500, 3_000, 500)]
    sizes = ranking._with_range_index(df.withColumn("k", key), "k", "r", bounds).groupBy("r").count().collect()
    assert {r["count"] for r in sizes} == {500}


def test_fold_column_equals_assigned_folds(spark):
    rows = spark.range(103).select(F.concat(F.lit("name "), "id").alias("key"))
    want = {r["key"]: r["fold"] for r in ranking.assign_folds(rows, "key", 5, 3).collect()}
    got = rows.withColumn("fold", ranking.fold_column(rows, "key", 5, 3)).collect()
    assert {r["key"]: r["fold"] for r in got} == want and len(got) == 103
