"""Stored scoring results: current scores, decoded predictions and views of them.

Scoring jobs append rows (lot, filename, glasses, beard, mustache, color,
hair).  glasses is stored as 0.0/1.0, beard and mustache as probabilities,
color and hair as class indices.  A probability means "yes" only when it is
strictly above the threshold; null and NaN mean "no".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrlens import spec
from attrlens.functions import paths

THRESHOLD = 0.5
SCORE_COLUMNS = ("lot", "filename", "job_id", "glasses", "beard", "mustache", "color", "hair", "written_at")


def is_yes(prob: Column, threshold: float = THRESHOLD) -> Column:
    """True iff the probability is a number above the threshold (NaN and null are no)."""
    return F.coalesce((prob > threshold) & ~F.isnan(prob), F.lit(False))


def latest_scores(scores: DataFrame) -> DataFrame:
    """One current score per (lot, filename): newest written_at, then greatest job_id.

    Remaining ties are settled by the greatest (beard, mustache, glasses,
    color, hair), nulls lowest and NaN above every number, so the result does
    not depend on row order and re-running it on its own output is a no-op.
    """
    order = F.struct("written_at", "job_id", "beard", "mustache", "glasses", "color", "hair")
    best = scores.groupBy("lot", "filename").agg(F.max(F.struct(order.alias("o"), F.struct(*SCORE_COLUMNS).alias("r"))).alias("b"))
    return best.select(*[F.col(f"b.r.{c}").alias(c) for c in SCORE_COLUMNS])


def decoded(scores: DataFrame) -> DataFrame:
    """Adds 0/1 ``*_yes`` columns for the binary tasks."""
    return scores.select("*", *[is_yes(F.col(t)).cast("int").alias(f"{t}_yes") for t in spec.BINARY_TASKS])


def to_onehot(scores: DataFrame, keys: tuple[str, ...] = ("lot", "filename")) -> DataFrame:
    """Eleven 0/1 prediction flags in the prediction file layout, after the ``keys`` columns.

    A null or out-of-range class index gives zeros for its whole group.
    """
    flags = [is_yes(F.col(t)).cast("int").alias(t) for t in spec.BINARY_TASKS]
    flags += [(F.coalesce(F.col("color") == i, F.lit(False))).cast("int").alias(c)
              for i, c in enumerate(spec.COLOR_CLASSES)]
    flags += [(F.coalesce(F.col("hair") == i, F.lit(False))).cast("int").alias(c)
              for i, c in enumerate(spec.HAIR_CLASSES)]
    out = scores.select(*keys, *flags)
    return out.select(*keys, *spec.PREDICTION_FLAGS)


def _first_one(cols: list[str]) -> Column:
    arr = F.array(*[F.col(c) for c in cols])
    return F.greatest(F.array_position(arr, F.lit(1)) - 1, F.lit(0)).cast("int")


def final_vector(onehot: DataFrame, keys: tuple[str, ...] = ("lot", "filename")) -> DataFrame:
    """Five-attribute output vector with the French column names, after the ``keys`` columns.

    Every lower-case '.png' is removed from the name; the class of each
    multi-class task is the position of its first set flag, 0 when none is set.
    """
    return onehot.select(
        *keys,
        F.replace(F.col("filename"), F.lit(".png"), F.lit("")).alias("image_name"),
        F.col("beard").alias("barbe"),
        F.col("mustache").alias("moustache"),
        F.col("glasses").alias("lunettes"),
        _first_one(list(spec.HAIR_CLASSES)).alias("taille_cheveux"),
        _first_one(list(spec.COLOR_CLASSES)).alias("couleur_cheveux"),
    )


def preview(final: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows in (image_name, lot, filename) order with their position."""
    top = final.orderBy("image_name", "lot", "filename").limit(n)
    # top holds at most n rows, so numbering them in one partition is bounded.
    w = Window.orderBy("image_name", "lot", "filename")
    return top.select((F.row_number().over(w) - 1).cast("int").alias("idx"), *final.columns)


def facet_filter(scores: DataFrame, beard: str = "any", mustache: str = "any", glasses: str = "any",
                 hair: str = "any", color: str = "any") -> DataFrame:
    """Rows passing every facet: 'any', 'yes' or 'no' for the binary scores and
    'any' or a class index (as text) for hair and color."""
    cond = F.lit(True)
    for name, facet in (("beard", beard), ("mustache", mustache), ("glasses", glasses)):
        if facet == "yes":
            cond = cond & is_yes(F.col(name))
        elif facet == "no":
            cond = cond & ~is_yes(F.col(name))
        elif facet != "any":
            raise ValueError(f"facet {name} must be any, yes or no, not {facet!r}")
    for name, facet in (("hair", hair), ("color", color)):
        if facet != "any":
            cond = cond & F.coalesce(F.col(name).cast("string") == F.lit(str(facet)), F.lit(False))
    return scores.where(cond).select("lot", "filename", "glasses", "beard", "mustache", "color", "hair")


def positive_counts(scores: DataFrame) -> DataFrame:
    """Per job: rows and rows positive for glasses, beard and mustache."""
    return scores.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(is_yes(F.col(t))).alias(f"n_{t}") for t in spec.BINARY_TASKS],
    )


def _display(index: Column, names: tuple[str, ...]) -> Column:
    lookup = F.array(*[F.lit(n) for n in names])
    ok = index.isNotNull() & (index >= 0) & (index < len(names))
    return F.when(ok, F.try_element_at(lookup, index + 1)).otherwise(F.lit(""))


def export_selection(scores: DataFrame, selected: DataFrame | None) -> DataFrame:
    """Selected rows (a semi-join on lot, filename) with display names for classes.

    ``selected`` None means nothing is selected, which exports nothing.
    """
    if selected is None:
        picked = scores.limit(0)
    else:
        picked = scores.join(selected.select("lot", "filename").distinct(), ["lot", "filename"], "left_semi")
    return picked.select(
        "lot", "filename", "glasses", "beard", "mustache",
        _display(F.col("color"), spec.COLOR_DISPLAY).alias("couleur_cheveux"),
        _display(F.col("hair"), spec.HAIR_DISPLAY).alias("taille_cheveux"),
    )


def score_consistency(scores: DataFrame) -> DataFrame:
    """Files scored by two or more jobs whose decoded predictions disagree."""
    pred = F.struct(*[is_yes(F.col(t)).alias(t) for t in spec.BINARY_TASKS], F.col("color"), F.col("hair"))
    # Reduce to distinct (file, job, prediction) first, so a hot file's rows
    # are combined map-side before they meet in one group.
    per_pred = scores.select("lot", "filename", "job_id", pred.alias("p")).distinct()
    agg = per_pred.groupBy("lot", "filename").agg(
        F.count_distinct("job_id").alias("n_jobs"),
        F.count_distinct(F.to_json("p")).alias("n_variants"),
    )
    return agg.where((F.col("n_jobs") >= 2) & (F.col("n_variants") >= 2))


def score_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p25/p50/p75/p90 of beard and mustache per lot (nulls and NaN ignored)."""
    long = latest.select(
        "lot", F.explode(F.array(*[
            F.struct(F.lit(a).alias("attr"), F.col(a).alias("v")) for a in ("beard", "mustache")
        ])).alias("x")
    ).select("lot", "x.attr", "x.v").where(F.col("v").isNotNull() & ~F.isnan("v"))
    return long.groupBy("lot", "attr").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"),
    ).select("lot", "attr", "n", *[F.col("q")[i].alias(f"p{p}") for i, p in enumerate((25, 50, 75, 90))])


def score_image_id(filename: Column) -> Column:
    return paths.strip_suffix(filename)
