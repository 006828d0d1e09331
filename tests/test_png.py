"""PNG decoding against an independent writer, plus malformed files."""

import numpy as np
import pyarrow as pa
import pytest

from attrlens.functions import png
from attrlens.operators import images
from pngmaker import make_png, rgb_png

RNG = np.random.default_rng(7)


def decode_rgb(data):
    h, w, raw = png.decode(data)
    return np.frombuffer(raw, dtype=np.uint8).reshape(h, w, 3)


@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
@pytest.mark.parametrize("interlace", [False, True])
def test_rgb_all_filters(filters, interlace):
    img = RNG.integers(0, 256, (9, 13, 3), dtype=np.uint8)
    assert (decode_rgb(rgb_png(img, filters=filters, interlace=interlace)) == img).all()


@pytest.mark.parametrize("depth", [1, 2, 4, 8, 16])
def test_grey_depths_are_scaled_and_replicated(depth):
    top = (1 << depth) - 1
    grey = RNG.integers(0, top + 1, (5, 11, 1))
    out = decode_rgb(make_png(grey, 0, depth, filters=(0, 4)))
    if depth == 16:
        want = (grey >> 8).astype(np.uint8)
    else:
        want = (grey * (255 // top)).astype(np.uint8)
    assert (out == np.repeat(want, 3, axis=2)).all()


def test_rgba_drops_alpha_without_compositing():
    img = np.zeros((3, 4, 4), dtype=np.uint8)  # fully transparent black
    assert (decode_rgb(make_png(img, 6)) == 0).all()


def test_grey_alpha_and_16_bit_rgb():
    ga = RNG.integers(0, 256, (4, 6, 2))
    assert (decode_rgb(make_png(ga, 4)) == np.repeat(ga[..., :1], 3, axis=2)).all()
    rgb16 = RNG.integers(0, 65536, (4, 6, 3))
    assert (decode_rgb(make_png(rgb16, 2, 16, filters=(3,))) == (rgb16 >> 8)).all()


@pytest.mark.parametrize("depth", [1, 2, 4, 8])
def test_palette_expanded(depth):
    n = 1 << depth
    palette = RNG.integers(0, 256, (n, 3))
    idx = RNG.integers(0, n, (6, 7, 1))
    assert (decode_rgb(make_png(idx, 3, depth, palette=palette)) == palette[idx[..., 0]]).all()


def test_channel_order_is_rgb_direct_and_by_palette():
    direct = rgb_png(np.array([[[10, 20, 30]]], dtype=np.uint8))
    assert png.decode(direct)[2] == bytes([10, 20, 30])
    pal = make_png(np.zeros((1, 1, 1), dtype=np.uint8), 3, 8, palette=[[10, 20, 30]])
    assert png.decode(pal)[2] == bytes([10, 20, 30])


def test_malformed_files_do_not_decode():
    good = rgb_png(RNG.integers(0, 256, (8, 8, 3), dtype=np.uint8))
    assert png.try_decode(good) is not None
    assert png.try_decode(b"") is None
    assert png.try_decode(b"junk bytes that are not an image") is None
    assert png.try_decode(good[: len(good) // 2]) is None  # truncated
    assert png.try_decode(good[:-12]) is None  # IEND missing
    broken = bytearray(good)
    broken[40] ^= 0xFF  # flips a byte inside IDAT: checksum fails
    assert png.try_decode(bytes(broken)) is None
    bad_index = make_png(np.full((2, 2, 1), 3), 3, 8, palette=[[0, 0, 0]])
    assert png.try_decode(bad_index) is None


def test_encode_round_trip():
    img = RNG.integers(0, 256, (5, 9, 3), dtype=np.uint8)
    assert (decode_rgb(png.encode(5, 9, img.tobytes())) == img).all()


def test_very_wide_images_decode():
    img = RNG.integers(0, 256, (2, 40_000, 3), dtype=np.uint8)
    assert (decode_rgb(rgb_png(img, filters=(0, 4))) == img).all()


def test_batches_are_cut_by_decoded_size():
    files = [rgb_png(np.zeros((10, 10, 3), np.uint8))] * 7 + [None, b"junk"]
    batch = pa.record_batch([pa.array(range(9)), pa.array(files, pa.binary())], names=["id", "content"])
    parts = list(images.bounded([batch], limit=650))
    assert [p.num_rows for p in parts] == [2, 2, 2, 3]
    assert pa.Table.from_batches(parts).column("id").to_pylist() == list(range(9))
    assert [p.num_rows for p in images.bounded([batch.slice(0, 0)])] == [0]
    # What is made of a file may be larger than its pixels.
    assert [p.num_rows for p in images.bounded([batch], limit=4000, least=1000)] == [4, 4, 1]
