"""Raw-folder readers: exact round trips of the stored tables through real files, odd names, unions, CSV tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from attrlens.plans import ingest
from attrlens.plans import labels as label_plans
from attrlens.sources import folders, tables
from pngmaker import rgb_png


def _newest_per_path(rows, key="path"):
    out = {}
    for r in sorted(rows, key=lambda r: (r.get("modified_at") is not None, r.get("modified_at"))):
        out[r[key]] = r
    return out


def _write(root, rel, data):
    full = os.path.join(root, rel)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "wb") as fh:
        fh.write(data)


@pytest.fixture(scope="module")
def raw_root(spark, data_root, tmp_path_factory):
    """The sf0.01 tables written out as the folder tree they describe (one file per path)."""
    sf = os.path.join(data_root, "sf0.01")
    root = str(tmp_path_factory.mktemp("raw"))
    images = [r.asDict() for r in tables.image_files(spark, sf, with_content=True).collect()]
    notes = _newest_per_path([r.asDict() for r in tables.annotation_files(spark, sf).collect()])
    truth = _newest_per_path([r.asDict() for r in tables.sidecar_files(spark, sf).collect()])
    for r in images:
        _write(root, r["path"], r["content"])
    for r in notes.values():
        _write(root, r["path"], r["body"].encode("utf-8"))
    for r in truth.values():
        _write(root, r["path"], r["body"].encode("utf-8"))
    for r in tables.code_map_files(spark, sf).collect():
        _write(root, f"code_maps/{r['file_name']}", r["body"].encode("utf-8"))
    # Made-up extra files for odd names: a space, '+', an accent and a literal '%'.
    _write(root, "data/odd lot/a b+c é%20.png", rgb_png(np.full((5, 4, 3), 9, np.uint8)))
    _write(root, "data/odd lot/a b+c é%20.csv", b"glasses,1\n")
    _write(root, "data/stray.png", b"not inside a lot")
    return root, images, notes, truth


def test_images_round_trip(spark, raw_root):
    root, images, _, _ = raw_root
    got = {r["path"]: r for r in folders.scan_images(spark, f"{root}/data").collect()}
    want = {r["path"]: r for r in images}
    want_odd = "data/odd lot/a b+c é%20.png"
    assert set(got) == set(want) | {want_odd}
    for path, r in want.items():
        assert got[path]["lot"] == r["lot"]
        assert got[path]["length"] == r["length"] and bytes(got[path]["content"]) == bytes(r["content"])
    assert got[want_odd]["lot"] == "odd lot"


def test_listing_equals_a_plain_walk(spark, raw_root, tmp_path):
    root = raw_root[0]
    want = {}
    for folder, _, names in os.walk(f"{root}/data"):
        for name in names:
            full = os.path.join(folder, name)
            want[os.path.relpath(full, root)] = (os.path.getsize(full), int(os.path.getmtime(full)))
    for folder in (f"{root}/data", f"file://{root}/data/"):
        rows = folders.list_files(spark, folder).select("path", "length", F.unix_seconds("modified_at").alias("at")).collect()
        assert len(rows) == len(want) and {r["path"]: (r["length"], r["at"]) for r in rows} == want
    assert folders.list_files(spark, str(tmp_path)).count() == 0


def test_flat_scan_skips_subfolders_and_pattern_filters_names(spark, raw_root):
    root, images, _, _ = raw_root
    flat = {r["path"] for r in folders.scan_images(spark, f"{root}/data", recursive=False,
                                                   content=False).collect()}
    assert flat == {r["path"] for r in images if r["path"].count("/") == 2} | {"data/odd lot/a b+c é%20.png"}
    pngs = {r["path"] for r in folders.scan_images(spark, f"{root}/data", pattern="*.[pP][nN][gG]",
                                                   content=False).collect()}
    assert pngs == {r["path"] for r in images if r["path"].lower().endswith(".png")} | {"data/odd lot/a b+c é%20.png"}


def test_texts_round_trip(spark, raw_root):
    root, _, notes, truth = raw_root
    got = {r["path"]: r for r in folders.scan_annotations(spark, f"{root}/data").collect()}
    assert set(got) == set(notes) | {"data/odd lot/a b+c é%20.csv"}
    assert all(got[p]["body"] == r["body"] and got[p]["lot"] == r["lot"] for p, r in notes.items())
    side = {r["path"]: r["body"] for r in folders.scan_sidecars(spark, f"{root}/truth").collect()}
    assert side == {p: r["body"] for p, r in truth.items()}


def test_ingest_then_labels_equal_labels_of_tables(spark, data_root, raw_root, tmp_path):
    root, _, notes, _ = raw_root
    out = str(tmp_path / "tables")
    counts = ingest.ingest_folders(spark, root, out)
    assert counts["code_map_files"] == 5 and counts["annotation_files"] == len(notes) + 1
    # A folder holds one file per path, the newest delivery, which is what labelling keeps.
    got = label_plans.build_labels(spark, out).where(F.col("lot") != "odd lot")
    want = label_plans.build_labels(spark, os.path.join(data_root, "sf0.01"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_ingest_without_truth_folder(spark, tmp_path):
    _write(tmp_path, "data/lot/a.csv", b"glasses,1\n")
    _write(tmp_path, "code_maps/glasses.csv", b"1,yes\n")
    counts = ingest.ingest_folders(spark, str(tmp_path), str(tmp_path / "tables"))
    assert counts == {"image_files": 0, "annotation_files": 1, "code_map_files": 1, "sidecar_files": 0}


def test_union_lots_keeps_duplicates_and_skips_missing(spark, raw_root):
    root, images, _, _ = raw_root
    df = folders.union_lots(spark, [f"{root}/data", f"{root}/absent", f"{root}/data"],
                            lambda s, p: folders.scan_images(s, p, content=False))
    ranks = {r["dir_rank"]: r["n"] for r in df.groupBy("dir_rank").agg(F.count("*").alias("n")).collect()}
    assert ranks == {0: len(images) + 1, 2: len(images) + 1}
    with pytest.raises(FileNotFoundError):
        folders.union_lots(spark, [f"{root}/absent"])


def test_list_lots_counts_files(spark, raw_root):
    root, images, _, _ = raw_root
    lots = {r["lot"]: r["n_files"] for r in folders.list_lots(
        folders.scan_images(spark, f"{root}/data", content=False)).collect()}
    want = {}
    for r in images:
        want[r["lot"]] = want.get(r["lot"], 0) + 1
    want["odd lot"] = 1
    assert lots == want


def test_read_csv_table_by_name_with_casts(spark, tmp_path):
    path = tmp_path / "pred.csv"
    path.write_text("extra,hair,filename,glasses\n1,2,a.png,1.0\n2,x,b.png,0\n")
    df = folders.read_csv_table(spark, str(path), "filename string, glasses double, hair int")
    assert df.columns == ["filename", "glasses", "hair"]
    assert sorted(tuple(r) for r in df.collect()) == [("a.png", 1.0, 2), ("b.png", 0.0, None)]
    with pytest.raises(ValueError, match="missing columns"):
        folders.read_csv_table(spark, str(path), "filename string, beard double")
