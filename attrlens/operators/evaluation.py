"""Stored predictions against ground truth: pairs, confusion counts and metrics.

Every metric is computed from one aggregate: the confusion counts per task
(true class, predicted class).  That table has a handful of rows whatever the
data size, so accuracy, binary F1 and macro F1 are cheap follow-ups on it and
the pairs are scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrlens import spec
from attrlens.operators import scores as score_ops
from attrlens.operators import truth as truth_ops

TASK_CLASSES = {"glasses": 2, "beard": 2, "mustache": 2, "color": len(spec.COLOR_CLASSES),
                "hair": len(spec.HAIR_CLASSES)}


def pairs(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Every score row (reruns included) with the truth row of the same lot and image_id.

    Columns: lot, filename, job_id, truth_path, the stored score columns as
    ``s_*``, predicted values ``p_*`` and true values ``t_*`` for the five
    tasks, and the eleven true flags ``tf_*``.
    """
    t = truth_ops.with_true_classes(truth).select(
        "lot", "image_id", F.col("path").alias("truth_path"),
        *[F.col(c).alias(f"t_{c}") for c in ("glasses", "beard", "mustache", "color", "hair")],
        *[F.col(f).alias(f"tf_{f}") for f in spec.LABEL_FLAGS],
    )
    s = scores.select(
        "lot", "filename", "job_id", "written_at",
        score_ops.score_image_id(F.col("filename")).alias("image_id"),
        *[F.col(c).alias(f"s_{c}") for c in ("glasses", "beard", "mustache", "color", "hair")],
    )
    joined = s.join(t, ["lot", "image_id"], "inner")
    return joined.select(
        "*",
        *[score_ops.is_yes(F.col(f"s_{b}")).cast("int").alias(f"p_{b}") for b in spec.BINARY_TASKS],
        F.col("s_color").alias("p_color"),
        F.col("s_hair").alias("p_hair"),
    )


def confusion(p: DataFrame) -> DataFrame:
    """(task, true_class, pred_class, n); predicted indices kept as stored, null included."""
    long = p.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("task"), F.col(f"t_{t}").cast("int").alias("true_class"),
                 F.col(f"p_{t}").cast("int").alias("pred_class"))
        for t in TASK_CLASSES
    ])).alias("x")).select("x.*")
    return long.groupBy("task", "true_class", "pred_class").agg(F.count(F.lit(1)).alias("n"))


def _hit() -> Column:
    return F.coalesce(F.col("true_class") == F.col("pred_class"), F.lit(False))


def class_stats(conf: DataFrame) -> DataFrame:
    """Per (task, class): tp, fp, fn and whether the class counts for macro F1.

    A class counts when it occurs as a true class or as a valid predicted
    index; a null or out-of-range prediction is only a miss of the true class.
    Everything else is derived from this one small table, so the pairs are
    aggregated once.
    """
    k = F.create_map(*[F.lit(x) for t, n in TASK_CLASSES.items() for x in (t, n)])
    hit = _hit()
    contrib = conf.select("task", F.explode(F.array(
        F.struct(F.col("true_class").alias("cls"),
                 F.when(hit, F.col("n")).otherwise(0).alias("tp"),
                 F.lit(0).cast("long").alias("fp"),
                 F.when(hit, 0).otherwise(F.col("n")).alias("fn")),
        F.struct(F.col("pred_class").alias("cls"),
                 F.lit(0).cast("long").alias("tp"),
                 F.when(hit, 0).otherwise(F.col("n")).alias("fp"),
                 F.lit(0).cast("long").alias("fn")),
    )).alias("x")).select("task", "x.*").where(F.col("cls").isNotNull())
    stats = contrib.groupBy("task", "cls").agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn")
    )
    valid = (F.col("cls") >= 0) & (F.col("cls") < k[F.col("task")])
    seen = (F.col("tp") + F.col("fn") > 0) | ((F.col("tp") + F.col("fp") > 0) & valid)
    return stats.withColumn("seen", seen)


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return F.coalesce(F.try_divide((2 * tp).cast("double"), (2 * tp + fp + fn).cast("double")), F.lit(0.0))


def task_metrics(conf: DataFrame) -> DataFrame:
    """One row per task: n_pairs, accuracy, tp/fp/fn/F1 of class 1, n_classes and macro F1.

    Tasks without pairs get zeros.
    """
    stats = class_stats(conf)
    one = F.col("cls") == 1
    per_task = stats.groupBy("task").agg(
        F.sum(F.col("tp") + F.col("fn")).alias("n_pairs"),
        F.sum("tp").alias("hits"),
        F.sum(F.when(one, F.col("tp")).otherwise(0)).alias("tp"),
        F.sum(F.when(one, F.col("fp")).otherwise(0)).alias("fp"),
        F.sum(F.when(one, F.col("fn")).otherwise(0)).alias("fn"),
        F.count_if(F.col("seen")).alias("n_classes"),
        F.avg(F.when(F.col("seen"), _f1(F.col("tp"), F.col("fp"), F.col("fn")))).alias("macro_f1"),
    )
    # The five task names as an inline table.  per_task has at most one row
    # per task name, so it is broadcast and the join needs no shuffle.
    tasks = conf.sparkSession.range(1).select(F.explode(F.array(*[F.lit(t) for t in TASK_CLASSES])).alias("task"))
    out = tasks.join(F.broadcast(per_task), "task", "left")
    z = F.lit(0)
    return out.select(
        "task",
        F.coalesce("n_pairs", z).cast("long").alias("n_pairs"),
        F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("n_pairs").cast("double")), F.lit(0.0))
        .alias("accuracy"),
        F.coalesce("tp", z).cast("long").alias("tp"),
        F.coalesce("fp", z).cast("long").alias("fp"),
        F.coalesce("fn", z).cast("long").alias("fn"),
        _f1(F.coalesce("tp", z), F.coalesce("fp", z), F.coalesce("fn", z)).alias("f1"),
        F.coalesce("n_classes", z).cast("int").alias("n_classes"),
        F.coalesce("macro_f1", F.lit(0.0)).alias("macro_f1"),
    )


def task_accuracy(conf: DataFrame) -> DataFrame:
    """Pooled accuracy per task; 0.0 when there are no pairs."""
    return task_metrics(conf).select("task", "n_pairs", "accuracy")


def binary_f1(conf: DataFrame) -> DataFrame:
    """tp, fp, fn and F1 of class 1 for glasses, beard and mustache."""
    return task_metrics(conf).where(F.col("task").isin(*spec.BINARY_TASKS)).select("task", "tp", "fp", "fn", "f1")


def macro_f1(conf: DataFrame) -> DataFrame:
    """Mean per-class F1 for color and hair over classes seen in truth or prediction."""
    return task_metrics(conf).where(F.col("task").isin(*spec.MULTICLASS_TASKS)).select(
        "task", "n_classes", "macro_f1")


def evaluate(conf: DataFrame) -> DataFrame:
    """One row: pairs, five accuracies, three binary F1 and two macro F1."""
    m = task_metrics(conf)

    def pick(task: str, col: str) -> Column:
        return F.max(F.when(F.col("task") == task, F.col(col)))

    return m.agg(
        pick("glasses", "n_pairs").alias("n_pairs"),
        *[pick(t, "accuracy").alias(f"acc_{t}") for t in TASK_CLASSES],
        *[pick(t, "f1").alias(f"f1_{t}") for t in spec.BINARY_TASKS],
        *[pick(t, "macro_f1").alias(f"f1_{t}_macro") for t in spec.MULTICLASS_TASKS],
    )


def flag_accuracy(p: DataFrame) -> DataFrame:
    """Match rate of each of the eleven flags between prediction and truth."""
    pred_flags = {b: F.col(f"p_{b}") for b in spec.BINARY_TASKS}
    for i, c in enumerate(spec.COLOR_CLASSES):
        pred_flags[c] = F.coalesce(F.col("p_color") == i, F.lit(False)).cast("int")
    for i, c in enumerate(spec.HAIR_CLASSES):
        pred_flags[c] = F.coalesce(F.col("p_hair") == i, F.lit(False)).cast("int")
    agg = p.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        *[F.count_if(pred_flags[f] == F.col(f"tf_{f}")).alias(f) for f in spec.LABEL_FLAGS],
    )
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("attr"), F.col("n_pairs").alias("n_pairs"),
                 F.try_divide(F.col(f).cast("double"), F.col("n_pairs").cast("double")).alias("accuracy"))
        for f in spec.LABEL_FLAGS
    ])))


def batch_mean_accuracy(ranked: DataFrame, batch_size: int = 32) -> DataFrame:
    """Mean over batches of per-batch accuracy, per task.

    ``ranked`` holds pairs with a 0-based ``rank`` within their job; batch
    ``rank div batch_size`` of each job is one scoring batch.
    """
    hits = [F.coalesce(F.col(f"p_{t}") == F.col(f"t_{t}"), F.lit(False)) for t in TASK_CLASSES]
    per_batch = ranked.groupBy("job_id", (F.col("rank") / batch_size).cast("long").alias("batch")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(h).alias(t) for h, t in zip(hits, TASK_CLASSES)]
    )
    overall = per_batch.agg(
        F.count(F.lit(1)).alias("n_batches"),
        *[F.avg(F.col(t) / F.col("n")).alias(t) for t in TASK_CLASSES],
    )
    return overall.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("task"), F.col("n_batches").alias("n_batches"),
                 F.coalesce(F.col(t), F.lit(0.0)).alias("accuracy"))
        for t in TASK_CLASSES
    ])))


def sigmoid_loss(logit: Column, target: Column) -> Column:
    """Cross-entropy of a 0/1 target under the sigmoid of ``logit``, finite for any finite logit."""
    return F.greatest(logit, F.lit(0.0)) - logit * target + F.log1p(F.exp(-F.abs(logit)))


def softmax_loss(logits: Column, target: Column) -> Column:
    """Cross-entropy of a class index under the softmax of an array of logits, finite for any finite logits."""
    greatest = F.array_max(logits)
    total = F.aggregate(logits, F.lit(0.0), lambda a, x: a + F.exp(x - greatest))
    return F.log(total) + greatest - F.get(logits, target)


def task_losses(outputs: DataFrame) -> DataFrame:
    """Adds the loss of each task, and ``loss``, their sum, to rows of ``logits`` and five targets.

    ``logits`` holds glasses, beard, mustache, five hair colours and three hair lengths.
    """
    binary = {f"loss_{t}": sigmoid_loss(F.get("logits", F.lit(i)), F.col(t)) for i, t in enumerate(spec.BINARY_TASKS)}
    n, colors, hair = len(spec.BINARY_TASKS), len(spec.COLOR_CLASSES), len(spec.HAIR_CLASSES)
    classes = {"loss_color": softmax_loss(F.slice("logits", n + 1, colors), F.col("color")),
               "loss_hair": softmax_loss(F.slice("logits", n + colors + 1, hair), F.col("hair"))}
    losses = binary | classes
    return outputs.withColumns(losses).withColumn("loss", sum((F.col(c) for c in losses), F.lit(0.0)))


# Scores from 0 to 1 are summed up in so many bands, so that no task orders all of them.
BANDS = 4096


def best_thresholds(p: DataFrame, tasks: tuple[str, ...] = ("beard", "mustache")) -> DataFrame:
    """For each task, the threshold whose predictions have the best F1, and the area under the ROC curve.

    A pair is predicted as yes if its score is greater than the threshold; a
    missing score never is, and ranks below all others.  Candidates are 0 and
    every score; of equally good ones the smallest counts.  ``auc`` is the
    chance that a true yes has a greater score than another pair, where equal
    ones count half; it is null if all pairs are of one kind.
    """
    scored = F.array(*(F.struct(F.lit(t).alias("task"), F.nanvl(F.col(f"s_{t}").cast("double"), F.lit(None)).alias("score"),
                                F.coalesce(F.col(f"t_{t}") == 1, F.lit(False)).alias("yes")) for t in tasks))
    found = p.select(F.inline(scored)).groupBy("task", "score").agg(F.count_if("yes").alias("yes"), F.count_if(~F.col("yes")).alias("no"))
    zero = p.sparkSession.createDataFrame([(t, 0.0, 0, 0) for t in tasks], "task string, score double, yes long, no long")
    counts = found.union(zero).groupBy("task", "score").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    # A missing score is in a band of its own, below all others.
    band = F.floor(F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)) * BANDS)
    counts = counts.withColumn("band", F.when(F.col("score").isNull(), -1).otherwise(band))

    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    bands = counts.groupBy("task", "band").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    whole = Window.partitionBy("task")
    bands = bands.select("task", "band", so_far("yes", before("task", "band")).alias("yes_before"), so_far("no", before("task", "band")).alias("no_before"),
                         F.sum("yes").over(whole).alias("all_yes"), F.sum("no").over(whole).alias("all_no"))
    within = before("task", "band", "score")
    placed = counts.join(bands, ["task", "band"]).withColumns({
        "yes_before": F.col("yes_before") + so_far("yes", within), "no_before": F.col("no_before") + so_far("no", within)})

    ratio = lambda a, b: F.when(b == 0, 0.0).otherwise(a / b)
    tp, fp = F.col("all_yes") - F.col("yes_before") - F.col("yes"), F.col("all_no") - F.col("no_before") - F.col("no")
    choice = F.struct(ratio(2 * tp, tp + fp + F.col("all_yes")).alias("f1"), (-F.col("score")).alias("below"),
                      ratio(tp, tp + fp).alias("precision"), ratio(tp, F.col("all_yes")).alias("recall"))
    best = placed.groupBy("task", "all_yes", "all_no").agg(
        F.max(F.when(F.col("score").isNotNull(), choice)).alias("b"), F.sum(F.col("yes") * (F.col("no_before") + F.col("no") / 2)).alias("ordered"))
    all_pairs = F.col("all_yes").cast("double") * F.col("all_no")
    return best.select("task", (F.col("all_yes") + F.col("all_no")).alias("n_pairs"), (F.lit(0.0) - F.col("b.below")).alias("threshold"),
                       "b.precision", "b.recall", "b.f1", F.when(all_pairs > 0, F.col("ordered") / all_pairs).alias("auc"))
