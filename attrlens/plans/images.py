"""Image queries: the file catalog, pixel jobs, duplicates and the preprocessing job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrlens import session
from attrlens.operators import images as ops
from attrlens.operators import ranking
from attrlens.sources import sinks, tables


def _catalog(spark: SparkSession, root: str, with_content: bool = False) -> DataFrame:
    return ops.catalog(tables.image_files(spark, root, with_content))


def union_lots(spark: SparkSession, root: str, also: tuple[str, ...] = ("archive",)) -> DataFrame:
    """PNG files of both deliveries in one list, by the place of their folder in the list of folders.

    The list has every lot of either delivery in binary order, then ``also``.
    Files that share a name or their content stay; a folder that neither
    delivery has is named in a warning.
    """
    files = tables.image_files(spark, root).unionByName(tables.image_files(spark, root, name="portrait_files"))
    lots = ranking.exact_rank(files.select("lot").distinct(), [], [F.col("lot")], rank_col="folder_no")
    extra = spark.createDataFrame([(lot, i) for i, lot in enumerate(also)], "lot string, place long")
    listed = lots.unionByName(extra.crossJoin(lots.agg(F.count(F.lit(1)).alias("n"))).select("lot", (F.col("n") + F.col("place")).alias("folder_no")))
    return ops.union_lots(files, listed.select("lot", F.col("folder_no").cast("int").alias("folder_no")))


def catalog_images(spark: SparkSession, root: str) -> DataFrame:
    """Usable image files of every lot with file name, stem and extension."""
    return _catalog(spark, root)


def lot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """File, image and byte counts per lot."""
    return ops.lot_catalog(tables.image_files(spark, root))


def image_health(spark: SparkSession, root: str) -> DataFrame:
    """Status and decoded size of every file."""
    session.ship_package(spark)
    return ops.image_health(tables.image_files(spark, root, with_content=True))


def _pixels(spark: SparkSession, root: str, mode: str) -> DataFrame:
    session.ship_package(spark)
    return ops.pixel_job(_catalog(spark, root, with_content=True), mode)


def decode_images(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog image as an 8-bit RGB raster (null when it does not decode)."""
    return _pixels(spark, root, "decode")


def foreground_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Inclusive foreground bounding box of every catalog image."""
    return _pixels(spark, root, "box").drop("image_id")


def crop_images(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog image cropped to its foreground."""
    return _pixels(spark, root, "crop").drop("image_id")


def resize_images(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog image resized, uncropped, to 64x64."""
    return _pixels(spark, root, "resize").drop("image_id")


def segment_and_resize(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog image cropped to its foreground and resized to 64x64."""
    return _pixels(spark, root, "segment")


def image_tensors(spark: SparkSession, root: str) -> DataFrame:
    """Channel-first float tensors in 0..1 of every preprocessed image."""
    return _pixels(spark, root, "tensor")


def normalized_tensors(spark: SparkSession, root: str) -> DataFrame:
    """Tensors standardised per channel, fused into the pixel stage."""
    return _pixels(spark, root, "normalized")


def dedup_by_stem(spark: SparkSession, root: str) -> DataFrame:
    """One file per case-sensitive stem across all lots, with duplicates counted."""
    return ops.dedup_by_stem(_catalog(spark, root))


def duplicate_content(spark: SparkSession, root: str) -> DataFrame:
    """Groups of files with identical bytes."""
    return ops.duplicate_content(tables.image_files(spark, root, with_content=True))


def approx_distinct_stems(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct stems per lot."""
    return ops.approx_distinct_stems(_catalog(spark, root))


def annotation_sample(spark: SparkSession, root: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Up to n distinct stems across all lots, drawn by a seeded shuffle; fails when no image is found."""
    if _catalog(spark, root).isEmpty():
        raise ValueError(f"no image found under {root}")
    return ranking.sample_exact(dedup_by_stem(spark, root), "image_id", n, seed).select("image_id")


def assign_batches(spark: SparkSession, root: str, size: int = 64) -> DataFrame:
    """Scoring batches of each lot's images in (filename, path) order."""
    ranked = ranking.exact_rank(_catalog(spark, root), ["lot"], [F.col("filename"), F.col("path")])
    return ranked.select("path", "lot", (F.col("rank") / size).cast("int").alias("batch"))


def order_by_name(spark: SparkSession, root: str) -> DataFrame:
    """0-based index in case-insensitive name order within each lot."""
    ranked = ranking.exact_rank(
        _catalog(spark, root), ["lot"], [F.lower("filename"), F.col("filename"), F.col("path")], rank_col="idx"
    )
    return ranked.select("path", "lot", "filename", "idx")


def natural_order(spark: SparkSession, root: str) -> DataFrame:
    """0-based index in natural name order (digit runs by value) within each lot."""
    cat = _catalog(spark, root).withColumn("_nk", ranking.natural_key(F.col("filename")))
    ranked = ranking.exact_rank(cat, ["lot"], [F.col("_nk"), F.col("filename"), F.col("path")], rank_col="idx")
    return ranked.select("path", "lot", "filename", "idx")


# ------------------------------------------------------------------ jobs

def run_preprocessing(spark: SparkSession, root: str, store: str, export_root: str | None = None) -> DataFrame:
    """Whole preprocessing job.

    Stores segment_and_resize partitioned by lot at ``store`` and skips that
    stage when a committed result is already there.  With ``export_root``,
    also writes every non-null image as a PNG at <lot>/<basename> in that new
    folder, failing when two images would share a path.  Returns the stored table.
    """
    stored = sinks.materialize(spark, store, lambda: segment_and_resize(spark, root), partition_by=("lot",))
    if export_root is not None:
        session.ship_package(spark)
        sinks.write_files(ops.png_records(stored), export_root, names=ops.png_names(stored).select("rel_path"))
    return stored


def run_annotation_sample(spark: SparkSession, root: str, out: str, n: int = 5000, seed: int = 42) -> dict:
    """Whole sampling job: stems of all lots, duplicates dropped, n drawn and written.

    Returns the counts it reports: candidates, duplicate files dropped and
    names written.  Fails when no image is found.
    """
    stems = dedup_by_stem(spark, root)
    stats = stems.agg(F.count(F.lit(1)).alias("stems"), F.sum("n_duplicates").alias("dropped")).first()
    if not stats["stems"]:
        raise ValueError(f"no image found under {root}")
    picked = ranking.sample_exact(stems, "image_id", n, seed).select("image_id")
    sinks.write_lines(picked, "image_id", out)
    return {"candidates": stats["stems"], "duplicates_dropped": int(stats["dropped"] or 0),
            "written": min(n, stats["stems"])}
