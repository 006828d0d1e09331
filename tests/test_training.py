"""Training: gradients, Adam, data-parallel epochs against sequential NumPy, evaluation, folds and runs."""

import hashlib
import os
import threading
import time

import numpy as np
import pytest

from attrlens import session

# A deliberately narrow network keeps the brute-force comparisons fast; the
# training code reads layer shapes from the weights it is given.
SMALL_LAYERS = (
    ("features.0.weight", (4, 3, 3, 3)), ("features.0.bias", (4,)),
    ("features.3.weight", (4, 4, 3, 3)), ("features.3.bias", (4,)),
    ("features.6.weight", (4, 4, 3, 3)), ("features.6.bias", (4,)),
    ("fc.weight", (8, 4 * 8 * 8)), ("fc.bias", (8,)),
    ("head_glasses.weight", (1, 8)), ("head_glasses.bias", (1,)),
    ("head_beard.weight", (1, 8)), ("head_beard.bias", (1,)),
    ("head_mustache.weight", (1, 8)), ("head_mustache.bias", (1,)),
    ("head_color.weight", (5, 8)), ("head_color.bias", (5,)),
    ("head_hair.weight", (3, 8)), ("head_hair.bias", (3,)),
)


def _face(rng, w, h, bg=255):
    img = np.full((h, w, 3), bg, np.uint8)
    img[h // 4: 3 * h // 4, w // 3: 2 * w // 3] = rng.integers(0, 200, 3, dtype=np.uint8)
    return img


def _shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}


def test_brief_shuffles_restore_the_setting(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    with session.brief_shuffles(spark):
        with session.brief_shuffles(spark):
            pass
        assert spark.conf.get(name) == "true"
    assert spark.conf.get(name) == before


# Made-up learnable images for the test: the face box takes one of five
# colours (the colour target) and a dark bar across the eyes marks glasses.
_FILLS = ((200, 40, 40), (40, 200, 40), (40, 40, 200), (200, 200, 40), (120, 40, 160))


def _learnable_frame(spark, n, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        color, glasses = int(rng.integers(0, 5)), int(rng.integers(0, 2))
        img = np.full((64, 64, 3), 255, np.uint8)
        img[8:60, 12:52] = _FILLS[color]
        if glasses:
            img[20:26, 14:50] = 10
        img = np.clip(img.astype(int) + rng.integers(-12, 13, img.shape), 0, 255).astype(np.uint8)
        rows.append((f"data/syn/{seed}_{i:04d}.png", 0, glasses, int(rng.integers(0, 2)), int(rng.integers(0, 2)),
                     color, int(rng.integers(0, 3)), img.tobytes()))
    schema = "path string, fold int, glasses int, beard int, mustache int, color int, hair int, raster binary"
    return spark.createDataFrame(rows, schema).repartition(2, "path").checkpoint(eager=True)
