"""Metric operators on hand-computed cases."""

import pytest

from attrlens.operators import evaluation
from pyspark.sql import functions as F


def conf_from(spark, task, truth, pred):
    rows = [(task, t, p) for t, p in zip(truth, pred)]
    df = spark.createDataFrame(rows, "task string, true_class int, pred_class int")
    return df.groupBy("task", "true_class", "pred_class").agg(F.count(F.lit(1)).alias("n"))


def test_binary_f1_cases(spark):
    got = {r["task"]: r["f1"] for r in evaluation.binary_f1(conf_from(spark, "glasses", [1, 1, 0, 0], [1, 0, 1, 0])).collect()}
    assert got["glasses"] == pytest.approx(0.5)
    assert got["beard"] == 0.0  # no pairs
    zeros = {r["task"]: r["f1"] for r in evaluation.binary_f1(conf_from(spark, "beard", [0, 0], [0, 0])).collect()}
    assert zeros["beard"] == 0.0


def test_macro_f1_counts_classes_seen(spark):
    conf = conf_from(spark, "color", [0, 0, 1, 1, 2], [0, 1, 1, 1, 3])
    got = {r["task"]: (r["n_classes"], r["macro_f1"]) for r in evaluation.macro_f1(conf).collect()}
    assert got["color"][0] == 4
    assert got["color"][1] == pytest.approx(0.366667, abs=1e-6)
    assert got["hair"] == (0, 0.0)


def test_out_of_range_prediction_is_not_a_class(spark):
    conf = conf_from(spark, "hair", [0, 1, 2], [0, 7, None])
    got = {r["task"]: (r["n_classes"], r["macro_f1"]) for r in evaluation.macro_f1(conf).collect()}
    assert got["hair"][0] == 3
    assert got["hair"][1] == pytest.approx(1 / 3)


def test_pooled_accuracy_and_batch_mean(spark):
    rows = [(1, 0, 1, 1), (1, 1, 1, 1), (1, 2, 1, 0)]
    df = spark.createDataFrame(rows, "job_id long, rank long, p_glasses int, t_glasses int")
    for t in ("beard", "mustache", "color", "hair"):
        df = df.withColumn(f"p_{t}", F.lit(0)).withColumn(f"t_{t}", F.lit(0))
    got = {r["task"]: (r["n_batches"], r["accuracy"]) for r in evaluation.batch_mean_accuracy(df, 2).collect()}
    assert got["glasses"] == (2, pytest.approx(0.5))
    conf = conf_from(spark, "glasses", [1, 1, 0], [1, 1, 1])
    acc = {r["task"]: r["accuracy"] for r in evaluation.task_accuracy(conf).collect()}
    assert acc["glasses"] == pytest.approx(2 / 3) and acc["hair"] == 0.0


def test_best_thresholds_are_those_of_a_plain_search(spark):
    import random

    draw = random.Random(4)
    scores = [None, float("nan"), 0.0, 0.5, 1.0, *(draw.random() for _ in range(30))]
    rows = [(draw.choice(scores), draw.choice(scores[:6]), draw.randint(0, 1), draw.randint(0, 1)) for _ in range(400)]
    frame = spark.createDataFrame(rows, "s_beard double, s_mustache double, t_beard int, t_mustache int")
    got = {r["task"]: tuple(r)[1:] for r in evaluation.best_thresholds(frame).collect()}
    for k, task in enumerate(("beard", "mustache")):
        pairs = [(-1.0 if r[k] is None or r[k] != r[k] else r[k], r[2 + k]) for r in rows]
        best = None
        for t in sorted({0.0, *(s for s, _ in pairs if s >= 0)}):
            tp, fp = (sum(s > t and y == v for s, y in pairs) for v in (1, 0))
            yes = sum(y for _, y in pairs)
            f1 = 2 * tp / (tp + fp + yes) if tp + fp + yes else 0.0
            if best is None or f1 > best[3]:
                best = (t, tp / (tp + fp) if tp + fp else 0.0, tp / yes, f1)
        wins = [(a > b) + (a == b) / 2 for a, y in pairs if y for b, z in pairs if not z]
        assert got[task][0] == 400 and got[task][1:5] == best
        assert abs(got[task][5] - sum(wins) / len(wins)) < 1e-12
    assert sorted(map(tuple, evaluation.best_thresholds(frame.limit(0)).collect())) == [
        (task, 0, 0.0, 0.0, 0.0, 0.0, None) for task in ("beard", "mustache")]
