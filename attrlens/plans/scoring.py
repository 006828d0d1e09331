"""Scoring usable images of every lot with stored weights."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrlens import session
from attrlens.operators import images as image_ops
from attrlens.operators import scores as score_ops
from attrlens.operators import scoring
from attrlens.sources import store, tables

DEFAULT_MODEL = "cnn_main"


def predict_lot(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL, batch_size: int = 64) -> DataFrame:
    """Scores for every decodable catalog image: preprocess, tensors, CNN, decode.

    Refuses to score when the model's stored layers are incomplete or mis-shaped.
    """
    session.ship_package(spark)
    weights = scoring.load_model(tables.model_weights(spark, root), model_id)
    cat = image_ops.catalog(tables.image_files(spark, root, with_content=True))
    scored = scoring.score_images(cat.select("path", "lot", "filename", "content"), weights, batch_size)
    return scored.select("lot", "filename", "path", "glasses", "beard", "mustache", "color", "hair")


def predict_final_vector(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL,
                         batch_size: int = 64) -> DataFrame:
    """The final five-attribute vector of freshly scored images, end to end from the image files.

    Scores every decodable image (see ``predict_lot``), expands the scores
    into the eleven prediction flags and collapses them into the output
    vector: image_name (the file name without '.png'), barbe, moustache,
    lunettes, taille_cheveux, couleur_cheveux.  ``path`` is kept because two
    files of one lot may share a file name.
    """
    keys = ("lot", "filename", "path")
    onehot = score_ops.to_onehot(predict_lot(spark, root, model_id, batch_size), keys)
    return score_ops.final_vector(onehot, keys)


def run_refresh(spark: SparkSession, root: str, table: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Brings the score table in the folder ``table`` up to date and returns it.

    The stored scoring results are merged in first.  Then every image is
    scored that has no current score or was modified after it, and the new
    scores are merged by (lot, filename); of images that share both, the one
    modified last counts, then the greatest path.  ``rescored`` tells which
    rows this run scored; a second run scores none.
    """
    session.ship_package(spark)
    weights = scoring.load_model(tables.model_weights(spark, root), model_id)
    keys, order = ["lot", "filename"], ["written_at", "job_id"]
    store.upsert_latest(spark, table, score_ops.latest_scores(tables.score_results(spark, root)), keys, order)

    images = image_ops.catalog(tables.image_files(spark, root))
    written = store.read(spark, table).select(*keys, "written_at")
    due = images.join(written, keys, "left").where(
        F.col("written_at").isNull() | (F.col("modified_at") > F.col("written_at"))).select("path")
    files = image_ops.catalog(tables.image_files(spark, root, with_content=True)).join(due, "path", "left_semi")
    scored = scoring.score_images(files.select("path", *keys, "modified_at", "content"), weights)
    values = ["glasses", "beard", "mustache", "color", "hair"]
    newest = scored.groupBy(*keys).agg(F.max(F.struct("modified_at", "path", *values)).alias("s"))
    job = time.time_ns()  # greater than the ids of all jobs before
    fresh = newest.select(*keys, F.lit(job).alias("job_id"), *[F.col(f"s.{v}").alias(v) for v in values],
                          F.greatest(F.current_timestamp(), "s.modified_at").alias("written_at"))
    store.upsert_latest(spark, table, fresh, keys, order)
    return store.read(spark, table).select(*keys, *values, (F.col("job_id") == job).alias("rescored"))


def refresh_scores(spark: SparkSession, root: str) -> DataFrame:
    """Current score of every image, where only new and changed images are scored."""
    return run_refresh(spark, root, session.fresh_dir(spark, "scores"))
