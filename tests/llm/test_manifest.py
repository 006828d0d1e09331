"""Manifests of odd and changed tables."""

from pyspark.sql import functions as F

from attrlens.llm import manifest
from attrlens.session import fresh_dir

COLUMNS = ["doc_id", "lang", "text"]


def test_changed_new_and_missing_rows_are_told(spark, odd_docs):
    docs = odd_docs.withColumn("leaf", F.lit(1))
    path = fresh_dir(spark, "manifest")
    manifest.write_manifest(docs, path, COLUMNS)
    same = manifest.verify(docs, path, COLUMNS).collect()
    assert len(same) == odd_docs.count() and all(r["verified"] for r in same)
    assert len({r["root"] for r in same}) == 1 and len({r["subroot"] for r in same}) == 4
    # Two neighbours are equal, and so are their siblings.
    assert len({r["proof_sha256"] for r in same}) == len(same) - 1

    changed = docs.where("doc_id IS NULL OR doc_id != 7").withColumn("text", F.when(F.col("doc_id") == 41, None).when(
        F.col("doc_id") == 46, F.lower("text")).otherwise(F.col("text"))).withColumn("doc_id", F.when(F.col("doc_id") == 8, 80).otherwise(F.col("doc_id")))
    got = {(r["doc_id"], r["leaf"] is not None, r["folded_root"] is not None) for r in manifest.verify(changed, path, COLUMNS).where("NOT verified").collect()}
    assert got == {(7, True, False), (8, True, False), (80, False, False), (41, True, True), (46, True, True)}


def test_small_tables(spark, odd_docs, no_docs):
    for docs, n in ((no_docs, 0), (odd_docs.where("doc_id = 5"), 1), (odd_docs.where("doc_id IN (5, 6)"), 2)):
        path = fresh_dir(spark, "manifest")
        manifest.write_manifest(docs, path, COLUMNS)
        got = manifest.verify(docs, path, COLUMNS).collect()
        assert len(got) == n and all(r["verified"] for r in got)
    # The root of a single row is its leaf.
    path = fresh_dir(spark, "manifest")
    manifest.write_manifest(odd_docs.where("doc_id = 5"), path, COLUMNS)
    row = manifest.verify(no_docs, path, COLUMNS).first()
    assert row["leaf"] == row["root"] == row["subroot"] and not row["verified"]
