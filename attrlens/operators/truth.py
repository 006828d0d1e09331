"""Ground-truth sidecars: parsing, the wide truth table and task targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrlens import spec
from attrlens.functions import paths, text


def latest_sidecars(sidecars: DataFrame) -> DataFrame:
    """One row per sidecar path (the greatest body wins) with lot and image_id."""
    best = sidecars.groupBy("path").agg(F.max("body").alias("body"))
    return best.select(
        "path",
        paths.path_segment(F.col("path"), 2).alias("lot"),
        F.regexp_replace(paths.basename(F.col("path")), r"\.csv$", "").alias("image_id"),
        "body",
    )


def truth_lines(sidecars: DataFrame) -> DataFrame:
    """One row per non-empty sidecar line: (path, lot, image_id, line_no, attr, val)."""
    parsed = latest_sidecars(sidecars).select(
        "path", "lot", "image_id", F.explode(text.sidecar_lines(F.col("body"))).alias("l")
    )
    return parsed.select(
        "path", "lot", "image_id",
        F.col("l.line_no").alias("line_no"), F.col("l.attr").alias("attr"), F.col("l.val").alias("val"),
    )


def truth_table(sidecars: DataFrame) -> DataFrame:
    """Wide truth: the last value of each of the eleven flags, 0 when unnamed or invalid."""
    parsed = latest_sidecars(sidecars).withColumn("lines", text.sidecar_lines(F.col("body")))
    return parsed.select(
        "path", "lot", "image_id",
        *[F.coalesce(text.last_value(F.col("lines"), f), F.lit(0)).alias(f) for f in spec.LABEL_FLAGS],
    )


def first_max_index(flags: list[Column]) -> Column:
    """0-based position of the first maximum; 0 when all are equal."""
    arr = F.array(*flags)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def with_true_classes(truth: DataFrame) -> DataFrame:
    """Adds ``color`` and ``hair`` class indices (first maximum of the class flags)."""
    color = [F.col(c) for c in spec.COLOR_CLASSES]
    hair = [F.col(c) for c in spec.HAIR_CLASSES]
    return truth.select(
        "*",
        first_max_index(color).alias("color"),
        first_max_index(hair).alias("hair"),
        F.exists(F.array(*color), lambda x: x != 0).alias("known_color"),
        F.exists(F.array(*hair), lambda x: x != 0).alias("known_hair"),
    )


def truth_classes(truth: DataFrame) -> DataFrame:
    """Five task targets per sidecar: three flags and two class indices."""
    return with_true_classes(truth).select(
        "path", "lot", "image_id", "glasses", "beard", "mustache", "color", "hair", "known_color", "known_hair"
    )


def attribute_counts(lines: DataFrame) -> DataFrame:
    """Lines per attribute name with the overall line total on every row."""
    per_attr = lines.groupBy("attr").agg(F.count(F.lit(1)).alias("n"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    return per_attr.withColumn("total", total)
