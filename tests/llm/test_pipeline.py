"""The corpus pipeline over small documents with odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_keep_clean_documents(spark, odd_docs, no_docs, tmp_path):
    item = prose(500, 30)
    more = spark.createDataFrame(
        [(200, prose(3, 33), "en", "s9", 1), (201, f"{prose(77, 60)} {item}", "en", "s1", 1)]
        # Made-up junk for the classifier to learn.
        + [(300 + i, "JUNK!! " * (20 + i), "en", "s2", 1) for i in range(60)], odd_docs.schema)
    docs = odd_docs.union(more)
    root = str(tmp_path)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 300)) for i in [*range(40), *range(300, 360)]], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")

    ids = lambda frame: {r["doc_id"] for r in frame.collect()}
    (_, good), (_, single), (_, clean), (_, mixed), (_, sharded) = corpus_pipeline.STAGES
    kept = ids(good(spark, docs, root))
    assert not kept & set(range(300, 360)) and set(range(40)) <= kept
    kept = ids(single(spark, docs, root))
    assert 3 in kept and not kept & {44, 200}
    kept = ids(clean(spark, docs, root))
    assert kept == ids(docs) - {201}
    for _, step in corpus_pipeline.STAGES[:-1]:
        assert step(spark, docs, root).columns == docs.columns
        assert step(spark, no_docs, root).count() == 0
    assert ids(mixed(spark, docs, root)) <= ids(docs)

    docs.write.parquet(f"{root}/documents.parquet")
    result = corpus_pipeline.run(spark, root)
    assert {"shard", "slot"} <= set(result.columns) and 0 < result.count()


def test_other_columns_keep_their_values(spark, odd_docs, tmp_path):
    """Columns that are named like those of an operator come out as they went in."""
    names = ["score", "predicted", "held_out", "class_id", "epochs"]
    docs = odd_docs.withColumns({c: F.concat(F.lit(f"{c} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for c in names})
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len(rows) > 30 and all(r[c] == f"{c} of {'none' if r['doc_id'] is None else r['doc_id']}" for r in rows for c in names)
