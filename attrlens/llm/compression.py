"""Text quality from how well dictionaries of good and of bad texts compress a text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrlens.llm.common import id_crc32, table, without
from attrlens.session import ship_package

# Labelled texts of each class that the classifier is fitted on, about, and the longest of them in bytes.
SAMPLE_PER_CLASS = 3_000
SAMPLE_TEXT_BYTES = 32_768
DICTIONARY_BYTES = 112_640
LEVEL = 3
# Rows whose id has this CRC-32 remainder never teach the classifier.
FOLDS, HELD_OUT_FOLD = 3, 1


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the calibration of the compressed sizes to a score."""

    good: bytes
    bad: bytes
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def _compressors(*dictionaries: bytes) -> list[Callable[[bytes], bytes]]:
    out = []
    for content in dictionaries:
        known = zstandard.ZstdCompressionDict(content)
        known.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(
            level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False).compress)
    return out


def _features(texts: list[bytes], compressors: list[Callable[[bytes], bytes]]) -> np.ndarray:
    """The normalised difference of a text's two compressed sizes; and what calibrates it: how far the text shrinks, its length, and products.

    Chance differences grow with the root of the length, so that is the norm.
    """
    sizes = np.array([[*(len(c(t)) for c in compressors), len(t)] for t in texts], float).reshape(-1, 3)
    good, bad, length = sizes.T
    difference, shrink, length = (bad - good) / np.sqrt(length + 1), good / (length + 1), np.log1p(length)
    base = [difference, shrink, length]
    return np.column_stack(base + [a * b for i, a in enumerate(base) for b in base[i:]])


def _dictionary(texts: list[bytes]) -> bytes:
    """Trained dictionary; the texts themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES]


def _calibrate(features: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton steps on standardised features."""
    mean, scale = features.mean(0), features.std(0) + 1e-9
    x = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curvature, x.T @ (p - good) + ridge * weights)
    return mean, scale, weights


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> QualityModel | None:
    """Fits the classifier on a bounded sample of labelled texts; None unless both classes have two texts.

    About SAMPLE_PER_CLASS texts of each class, none empty or over
    SAMPLE_TEXT_BYTES, are drawn by hashed key.  Only keys are joined with the
    labels; then the drawn texts are fetched.  Half of them make the
    dictionaries, the other half calibrates, since a dictionary flatters the
    texts it was made of.
    """
    usable = docs.where(F.octet_length(text).between(1, SAMPLE_TEXT_BYTES))
    labelled = usable.select(key).join(labels.where("quality in (0, 1)").select(key, "quality"), key)
    count = {r[0]: r[1] for r in labelled.groupBy("quality").count().collect()}
    if min(count.get(0, 0), count.get(1, 0)) < 2:
        return None
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("quality") == 1, SAMPLE_PER_CLASS / count[1]).otherwise(SAMPLE_PER_CLASS / count[0])
    drawn = labelled.where(draw <= share).dropDuplicates([key])
    rows = usable.select(key, text).join(F.broadcast(drawn), key).collect()
    rows = sorted((r["quality"], r[key], r[text].encode()) for r in rows)
    by_class = [[r[2] for r in rows if r[0] == value] for value in (1, 0)]
    if min(map(len, by_class)) < 2:
        return None
    good, bad = (_dictionary(texts[::2]) for texts in by_class)
    held = [texts[1::2] for texts in by_class]
    features = _features(held[0] + held[1], _compressors(good, bad))
    mean, scale, weights = _calibrate(features, np.repeat([1.0, 0.0], [len(held[0]), len(held[1])]))
    # The sample may take the classes more evenly than they are; the score refers to how common they are.
    weights[0] += np.log(count[1] / count[0]) - np.log(len(held[0]) / len(held[1]))
    return QualityModel(good, bad, mean, scale, weights)


def quality_score(spark: SparkSession, text: Column, model: QualityModel | None) -> Column:
    """Likelihood, 0 to 1, that a text is good; 0.5 without a model.  Null texts count as empty."""
    if model is None:
        return F.lit(0.5)
    ship_package(spark)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _compressors(model.good, model.bad)
        for texts in batches:
            x = (_features([(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts], compressors) - model.mean) / model.scale
            yield pa.array(1 / (1 + np.exp(-np.clip(model.weights[0] + x @ model.weights[1:], -30, 30))))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Adds ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) to every text.

    ``labels`` has the key and ``quality`` 0 or 1.  Rows of the held-out fold
    and rows with a null key or label teach nothing.  Only the text enters a
    score, so repeated texts score alike; columns with these names are replaced.
    """
    docs = without(docs, "held_out", "score", "predicted")
    held_out = id_crc32(F.col(key)) % FOLDS == HELD_OUT_FOLD
    model = fit_quality(docs.where(~held_out), labels, text, key)
    scored = docs.withColumns({"held_out": held_out, "score": quality_score(docs.sparkSession, F.col(text), model)})
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, table(spark, folder, "labels")).drop("text")
