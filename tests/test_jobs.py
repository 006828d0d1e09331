"""Jobs with side effects: streams with restarts, upserts, committed stages, writers."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from attrlens import spec
from attrlens.operators import  scores
from attrlens.operators import labels as label_ops
from attrlens.plans import labels as label_plans
from attrlens.plans import scores as score_plans
from attrlens.sources import  tables
from frames import rows_of_spark


def _drop_parts(df, folder, name):
    """Writes df as one Parquet file named ``name`` inside ``folder``."""
    stage = folder + "_stage_" + name
    df.coalesce(1).write.mode("overwrite").parquet(stage)
    part = glob.glob(os.path.join(stage, "part-*.parquet"))[0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(part, os.path.join(folder, name + ".parquet"))


def test_latest_scores_rerun_on_own_output(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    latest = scores.latest_scores(tables.score_results(spark, root))
    assert rows_of_spark(scores.latest_scores(latest)) == rows_of_spark(latest)


def test_sidecars_of_two_roots_with_one_name_are_refused(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    stored = spark.read.parquet(f"{root}/annotation_files.parquet").limit(5)
    # Made up: the same lot below two first folders.
    other = stored.withColumn("path", F.regexp_replace("path", "^data/", "more/"))
    stored.unionByName(other).write.parquet(str(tmp_path / "annotation_files.parquet"))
    spark.read.parquet(f"{root}/code_map_files.parquet").write.parquet(str(tmp_path / "code_map_files.parquet"))
    with pytest.raises(ValueError):
        label_plans.run_label_sidecars(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_only_lines_of_wanted_keys_are_parsed_for_codes(spark):
    # Made-up annotation bodies: repeated and quoted keys, a missing value, no line and no body.
    bodies = [('"glasses", 11 ,extra\n\nnose,5\r\nglasses,0\nhair,3.0',), ("nose\nhair\nhair,2\r",), ("",), (None,)]
    docs = spark.createDataFrame(bodies, "body string")
    got = [r["lines"] for r in label_ops.with_parsed_lines(docs, spec.WANTED_KEYS).collect()]
    assert got == [[(1, "glasses", "11", 11), (4, "glasses", "0", 0), (5, "hair", "3.0", None)], [(2, "hair", "", None), (3, "hair", "2", 2)], [], None]
    every = [r["lines"] for r in label_ops.with_parsed_lines(docs).collect()]
    assert got == [lines and [line for line in lines if line["key"] in spec.WANTED_KEYS] for lines in every]


def test_annotation_parsing_edge_cases(spark):
    # Made-up annotation bodies covering the delivery quirks.
    bodies = [
        ("data/l/a.csv", "l", "﻿glasses,3\r\nfacial_hair,0\nhair_color,4\nhair,8"),
        ("data/l/b.csv", "l", '"glasses", 11 ,extra\n\nglasses,0\nfacial_hair,x\nhair,3.0\n'),
        ("data/l/c.csv", "l", ""),
        ("data/l/d.csv", "l", "Glasses,1\nglasses\nhair,-2\n"),
    ]
    df = spark.createDataFrame([(p, lot, "2026-01-01 00:00:00", b) for p, lot, b in bodies],
                               "path string, lot string, modified_at string, body string") \
        .withColumn("modified_at", F.to_timestamp("modified_at"))
    codes = {r["path"]: r for r in label_ops.annotation_codes(df).collect()}
    assert (codes["data/l/a.csv"]["glasses"], codes["data/l/a.csv"]["hair"]) == (3, 8)
    assert codes["data/l/b.csv"]["glasses"] == 11  # first line wins, quotes and padding removed
    assert codes["data/l/b.csv"]["facial_hair"] is None and codes["data/l/b.csv"]["hair"] is None
    assert codes["data/l/c.csv"]["glasses"] is None  # empty body keeps its row
    assert codes["data/l/d.csv"]["glasses"] is None and codes["data/l/d.csv"]["hair"] == -2
    lines = {(r["path"], r["line_no"]): r for r in label_ops.annotation_lines(df).collect()}
    assert ("data/l/b.csv", 2) not in lines  # empty line skipped but counted
    assert lines[("data/l/b.csv", 3)]["key"] == "glasses"
    assert lines[("data/l/d.csv", 2)]["value"] == ""


def test_labels_csv_has_a_header_and_every_row(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    label_plans.run_labels_csv(spark, root, str(tmp_path / "labels"))
    back = spark.read.option("header", True).csv(str(tmp_path / "labels"))
    assert back.columns == ["filename", *spec.LABEL_FLAGS]
    assert back.count() == label_plans.build_labels(spark, root).count()


def test_scores_csv_reads_back_whole(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    score_plans.run_scores_csv(spark, root, str(tmp_path))
    for name, build in (("flags", score_plans.scores_to_onehot), ("final", score_plans.final_vector), ("selection", score_plans.export_selection)):
        want = build(spark, root)
        back = spark.read.option("header", True).csv(str(tmp_path / name))
        assert back.columns == want.columns and back.count() == want.count() > 0


def _portrait_root(spark, data_root, folder):
    """A root whose images and annotations have no colliding names."""
    root = os.path.join(data_root, "sf0.001")
    for name, source in (("image_files", "portrait_files"), ("annotation_files", "portrait_annotations"), ("code_map_files", "code_map_files")):
        spark.read.parquet(f"{root}/{source}.parquet").limit(60).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_sidecar_job_writes_a_file_per_label(spark, data_root, tmp_path):
    root = _portrait_root(spark, data_root, tmp_path / "root")
    n = label_plans.run_label_sidecars(spark, root, str(tmp_path / "out"))
    labels = label_plans.build_labels(spark, root).collect()
    read = {p.relative_to(tmp_path / "out").as_posix(): p.read_text() for p in (tmp_path / "out").rglob("*.csv")}
    assert len(read) == n == len(labels) > 0
    for r in labels:
        want = "".join(f"{flag};{r[flag]}\n" for flag in spec.LABEL_FLAGS)
        assert want.strip() in {body.strip() for name, body in read.items() if name.endswith(f"/{r['image_id']}.csv")}


def test_preprocessing_job_writes_every_image(spark, data_root, tmp_path):
    from attrlens.functions import png
    from attrlens.plans import images as image_plans

    root = _portrait_root(spark, data_root, tmp_path / "root")
    stored = image_plans.run_preprocessing(spark, root, str(tmp_path / "stored"), str(tmp_path / "png"))
    rows = stored.where("image IS NOT NULL").collect()
    assert len(rows) == 60 == len(list((tmp_path / "png").rglob("*.png")))
    for r in rows:
        h, w, data = png.decode((tmp_path / "png" / r["lot"] / r["path"].rsplit("/", 1)[1]).read_bytes())
        assert (h, w, bytes(data)) == (64, 64, bytes(r["image"]["data"]))


def test_annotation_sample_job(spark, data_root, tmp_path):
    from attrlens.plans import images as image_plans

    root = os.path.join(data_root, "sf0.01")
    told = image_plans.run_annotation_sample(spark, root, str(tmp_path / "names"), n=50)
    names = [r[0] for r in spark.read.text(str(tmp_path / "names")).collect()]
    stems = {r[0] for r in image_plans.dedup_by_stem(spark, root).select("image_id").collect()}
    assert len(names) == len(set(names)) == told["written"] == 50 and set(names) <= stems
    assert told["candidates"] == len(stems)
    tables.image_files(spark, root, with_content=True).where("length = 0").write.parquet(str(tmp_path / "none" / "image_files.parquet"))
    with pytest.raises(ValueError):
        image_plans.run_annotation_sample(spark, str(tmp_path / "none"), str(tmp_path / "no-names"))


def test_trial_summaries_read_back_as_nested_records(spark, data_root, tmp_path):
    from attrlens.plans import experiments as experiment_plans

    root = os.path.join(data_root, "sf0.01")
    experiment_plans.write_trial_summaries(spark, root, str(tmp_path / "trials"))
    want = experiment_plans.trial_summaries(spark, root)
    back = spark.read.schema(want.schema).json(str(tmp_path / "trials"))
    assert sorted(map(str, back.collect())) == sorted(map(str, want.collect()))


def test_union_of_lots_keeps_duplicates_and_names_missing_folders(spark, data_root, caplog):
    from attrlens.plans import images as image_plans

    root = os.path.join(data_root, "sf0.001")
    both = tables.image_files(spark, root).union(tables.image_files(spark, root, name="portrait_files")).collect()
    lots = sorted({r["lot"] for r in both}, key=str.encode)
    want = sorted((lots.index(r["lot"]), r["lot"], r["path"], r["path"].rsplit("/", 1)[1], r["length"]) for r in both
                  if r["path"].lower().endswith(".png") and r["path"] == f"data/{r['lot']}/" + r["path"].rsplit("/", 1)[1])
    got = image_plans.union_lots(spark, root)
    assert got.columns == ["folder_no", "lot", "path", "filename", "length"]
    assert sorted(map(tuple, got.collect())) == want
    assert "skipping missing folder archive" in caplog.text
