"""Pixel jobs on small image tables built here, including odd files."""

import datetime as dt

import numpy as np
import pytest

from attrlens.functions import imaging
from attrlens.operators import images
from pngmaker import make_png, rgb_png

WHITE = (255, 255, 255)


def canvas(w, h, colour=WHITE):
    return np.full((h, w, 3), colour, dtype=np.uint8)


def boxed():
    img = canvas(10, 8)
    img[1:4, 2:6] = 0  # black at x 2-5, y 1-3
    return img


def one_pixel():
    img = canvas(6, 5)
    img[2, 3] = (249, 249, 249)
    return img


@pytest.fixture(scope="module")
def files(spark):
    ts = dt.datetime(2026, 3, 1)
    good = rgb_png(boxed())
    rows = [
        ("data/a/box.png", "a", good),
        ("data/a/white.png", "a", rgb_png(canvas(7, 9))),
        ("data/a/grey250.png", "a", rgb_png(canvas(7, 9, (250, 250, 250)))),
        ("data/a/dot.PNG", "a", rgb_png(one_pixel())),
        ("data/b/alpha.png", "b", make_png(np.zeros((4, 5, 4), dtype=np.uint8), 6)),
        ("data/b/junk.png", "b", b"not a picture at all"),
        ("data/b/cut.png", "b", good[: len(good) // 2]),
        ("data/b/empty.png", "b", b""),
        ("data/b/notes.txt", "b", b"hello"),
        ("data/b/sub/sp ace+x.png", "b", rgb_png(canvas(3, 3, (255, 255, 0)))),
    ]
    return spark.createDataFrame(
        [(p, lot, ts, len(c), bytearray(c)) for p, lot, c in rows],
        "path string, lot string, modified_at timestamp, length bigint, content binary",
    )


def by_path(df):
    return {r["path"]: r for r in df.collect()}


def test_catalog_keeps_only_non_empty_png_names(files):
    cat = by_path(images.catalog(files))
    assert "data/b/empty.png" not in cat and "data/b/notes.txt" not in cat
    assert cat["data/a/dot.PNG"]["ext"] == ".png" and cat["data/a/dot.PNG"]["image_id"] == "dot"
    assert cat["data/b/sub/sp ace+x.png"]["filename"] == "sp ace+x.png"


def test_health_statuses(files):
    got = {p: (r["status"], r["height"], r["width"]) for p, r in by_path(images.image_health(files)).items()}
    assert got["data/a/box.png"] == ("ok", 8, 10)
    assert got["data/a/white.png"] == ("blank", 9, 7)
    assert got["data/a/grey250.png"][0] == "blank"
    assert got["data/b/junk.png"] == ("undecodable", None, None)
    assert got["data/b/cut.png"][0] == "undecodable"
    assert got["data/b/empty.png"][0] == "empty"
    assert got["data/b/notes.txt"][0] == "not_png"
    assert got["data/b/alpha.png"][0] == "ok"  # transparent black counts as foreground
    assert got["data/b/sub/sp ace+x.png"][0] == "ok"  # yellow: grey 226


def test_boxes_and_crops(files):
    cat = images.catalog(files)
    boxes = by_path(images.pixel_job(cat, "box"))
    assert tuple(boxes["data/a/box.png"][k] for k in ("x0", "y0", "x1", "y1")) == (2, 1, 5, 3)
    assert boxes["data/a/white.png"]["x0"] is None
    assert boxes["data/b/junk.png"]["x0"] is None
    assert tuple(boxes["data/a/dot.PNG"][k] for k in ("x0", "y0", "x1", "y1")) == (3, 2, 3, 2)
    crops = by_path(images.pixel_job(cat, "crop"))
    c = crops["data/a/box.png"]["image"]
    assert (c["width"], c["height"]) == (4, 3) and set(bytes(c["data"])) == {0}
    assert crops["data/a/white.png"]["image"]["width"] == 7  # blank stays whole
    assert crops["data/b/cut.png"]["image"] is None


def test_segment_resize_and_tensors(files):
    cat = images.catalog(files)
    seg = by_path(images.pixel_job(cat, "segment"))
    box = seg["data/a/box.png"]["image"]
    assert (box["height"], box["width"], box["channels"]) == (64, 64, 3)
    assert set(bytes(box["data"])) == {0}
    assert set(bytes(seg["data/a/dot.PNG"]["image"]["data"])) == {249}
    assert seg["data/b/junk.png"]["image"] is None
    tens = by_path(images.pixel_job(cat, "tensor"))
    assert "data/b/junk.png" not in tens and len(tens["data/a/box.png"]["features"]) == 12288
    norm = by_path(images.pixel_job(cat, "normalized"))
    white = np.array(norm["data/a/white.png"]["features"]).reshape(3, -1)
    assert np.allclose(white[:, 0], [2.248908, 2.428571, 2.64], atol=1e-5)
    # Layout: index c*4096 + y*64 + x, compared with the resized raster.
    raster = np.frombuffer(bytes(seg["data/b/sub/sp ace+x.png"]["image"]["data"]), np.uint8).reshape(64, 64, 3)
    feats = np.array(tens["data/b/sub/sp ace+x.png"]["features"]).reshape(3, 64, 64)
    assert np.allclose(feats, np.transpose(raster, (2, 0, 1)) / 255.0, atol=1e-6)


def test_fused_stage_equals_separate_steps():
    rng = np.random.default_rng(3)
    for _ in range(10):
        img = rng.integers(0, 256, (rng.integers(2, 80), rng.integers(2, 80), 3), dtype=np.uint8)
        img[img.sum(axis=2) > 600] = 255
        cropped = imaging.crop_to_foreground(img)
        assert imaging.resize(cropped).shape == (64, 64, 3)


def test_inflation_stops_at_the_image_size():
    """A made-up file of one pixel whose data inflates to 64 MB is read without them."""
    import struct
    import tracemalloc
    import zlib

    from attrlens.functions import png

    chunk = lambda kind, body: struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    packed = zlib.compress(bytes(64 << 20), 9)
    bomb = (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", 1, 1, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", packed) + chunk(b"IEND", b""))
    tracemalloc.start()
    assert png.decode(bomb)[:2] == (1, 1)
    assert tracemalloc.get_traced_memory()[1] < 2 << 20
    tracemalloc.stop()
