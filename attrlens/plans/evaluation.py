"""Stored predictions against ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrlens.operators import evaluation as ops
from attrlens.operators import ranking
from attrlens.operators import truth as truth_ops
from attrlens.plans.truth import TRUTH_SQL
from attrlens.sources import tables


def pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every score row with its truth row."""
    truth = truth_ops.truth_table(tables.sidecar_files(spark, root))
    return ops.pairs(tables.score_results(spark, root), truth)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """True versus predicted class counts per task."""
    return ops.confusion(pairs(spark, root))


def flag_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Match rate of each flag."""
    return ops.flag_accuracy(pairs(spark, root))


def task_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Pooled accuracy per task."""
    return ops.task_accuracy(confusion_matrix(spark, root))


def binary_f1(spark: SparkSession, root: str) -> DataFrame:
    """F1 of the positive class for the binary tasks."""
    return ops.binary_f1(confusion_matrix(spark, root))


def macro_f1(spark: SparkSession, root: str) -> DataFrame:
    """Macro F1 for hair colour and length."""
    return ops.macro_f1(confusion_matrix(spark, root))


def evaluate_scores(spark: SparkSession, root: str) -> DataFrame:
    """One row of all metrics."""
    return ops.evaluate(confusion_matrix(spark, root))


def best_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Best decision threshold of the beard and mustache scores, and how well they separate yes from no."""
    return ops.best_thresholds(pairs(spark, root))


def batch_mean_accuracy(spark: SparkSession, root: str, batch_size: int = 32) -> DataFrame:
    """Mean of per-batch accuracy, batches of each job's pairs in name order."""
    p = pairs(spark, root)
    order = [F.col(c) for c in ("filename", "truth_path", "s_glasses", "s_beard", "s_mustache", "s_color",
                                "s_hair", "written_at", "lot")]
    ranked = ranking.exact_rank(p, ["job_id"], order)
    return ops.batch_mean_accuracy(ranked, batch_size)


# ----------------------------------------------------------------- oracle SQL

PAIRS_SQL = TRUTH_SQL + r""",
pairs AS (
  SELECT s.lot, s.filename, s.job_id, s.written_at, t.path AS truth_path,
    s.glasses AS s_glasses, s.beard AS s_beard, s.mustache AS s_mustache, s.color AS s_color, s.hair AS s_hair,
    coalesce(s.glasses > 0.5 AND NOT isnan(s.glasses), false)::INT AS p_glasses,
    coalesce(s.beard > 0.5 AND NOT isnan(s.beard), false)::INT AS p_beard,
    coalesce(s.mustache > 0.5 AND NOT isnan(s.mustache), false)::INT AS p_mustache,
    s.color AS p_color, s.hair AS p_hair,
    t.glasses AS t_glasses, t.beard AS t_beard, t.mustache AS t_mustache, t.color AS t_color, t.hair_cls AS t_hair,
    t.glasses AS tf_glasses, t.beard AS tf_beard, t.mustache AS tf_mustache, t.blond AS tf_blond,
    t.light_brown AS tf_light_brown, t.dark_brown AS tf_dark_brown, t.redhead AS tf_redhead,
    t.gray_blue AS tf_gray_blue, t.long AS tf_long, t.short AS tf_short, t.bald AS tf_bald
  FROM score_results s JOIN truth_cls t
    ON s.lot = t.lot AND regexp_replace(s.filename, '\.[^./]*$', '') = t.image_id
),
conf AS (
  SELECT 'glasses' AS task, t_glasses AS true_class, p_glasses AS pred_class FROM pairs UNION ALL
  SELECT 'beard', t_beard, p_beard FROM pairs UNION ALL
  SELECT 'mustache', t_mustache, p_mustache FROM pairs UNION ALL
  SELECT 'color', t_color, p_color FROM pairs UNION ALL
  SELECT 'hair', t_hair, p_hair FROM pairs
),
confusion AS (
  SELECT task, true_class::INTEGER AS true_class, pred_class::INTEGER AS pred_class, count(*)::BIGINT AS n
  FROM conf GROUP BY ALL
),
tasks AS (SELECT * FROM (VALUES ('glasses', 2), ('beard', 2), ('mustache', 2), ('color', 5), ('hair', 3)) v(task, k)),
acc AS (
  SELECT t.task, coalesce(sum(c.n), 0)::BIGINT AS n_pairs,
    coalesce(sum(CASE WHEN c.true_class = c.pred_class THEN c.n ELSE 0 END) / sum(c.n), 0.0) AS accuracy
  FROM tasks t LEFT JOIN confusion c USING (task) GROUP BY t.task
),
bf1 AS (
  SELECT t.task,
    coalesce(sum(CASE WHEN true_class = 1 AND pred_class = 1 THEN n ELSE 0 END), 0)::BIGINT AS tp,
    coalesce(sum(CASE WHEN true_class <> 1 AND pred_class = 1 THEN n ELSE 0 END), 0)::BIGINT AS fp,
    coalesce(sum(CASE WHEN true_class = 1 AND pred_class <> 1 THEN n ELSE 0 END), 0)::BIGINT AS fn
  FROM tasks t LEFT JOIN confusion c USING (task) WHERE t.task IN ('glasses', 'beard', 'mustache') GROUP BY t.task
),
bf1s AS (SELECT *, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM bf1),
seen AS (
  SELECT DISTINCT task, true_class AS cls FROM confusion WHERE task IN ('color', 'hair')
  UNION
  SELECT DISTINCT c.task, c.pred_class FROM confusion c JOIN tasks t USING (task)
  WHERE c.task IN ('color', 'hair') AND c.pred_class >= 0 AND c.pred_class < t.k
),
per_class AS (
  SELECT s.task, s.cls,
    coalesce(sum(CASE WHEN c.true_class = s.cls AND c.pred_class = s.cls THEN c.n ELSE 0 END), 0) AS tp,
    coalesce(sum(CASE WHEN c.pred_class = s.cls AND c.true_class <> s.cls THEN c.n ELSE 0 END), 0) AS fp,
    coalesce(sum(CASE WHEN c.true_class = s.cls AND (c.pred_class IS NULL OR c.pred_class <> s.cls) THEN c.n ELSE 0 END), 0) AS fn
  FROM seen s JOIN confusion c ON c.task = s.task GROUP BY s.task, s.cls
),
mf1 AS (
  SELECT t.task, count(p.cls)::INTEGER AS n_classes,
    coalesce(avg(CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END), 0.0) AS macro_f1
  FROM tasks t LEFT JOIN per_class p USING (task) WHERE t.task IN ('color', 'hair') GROUP BY t.task
)
"""

CONFUSION_MATRIX_SQL = "WITH" + PAIRS_SQL + "SELECT * FROM confusion"

TASK_ACCURACY_SQL = "WITH" + PAIRS_SQL + "SELECT * FROM acc"

BINARY_F1_SQL = "WITH" + PAIRS_SQL + "SELECT task, tp, fp, fn, f1 FROM bf1s"

MACRO_F1_SQL = "WITH" + PAIRS_SQL + "SELECT * FROM mf1"

EVALUATE_SCORES_SQL = "WITH" + PAIRS_SQL + r"""
SELECT (SELECT n_pairs FROM acc WHERE task = 'glasses') AS n_pairs,
  (SELECT accuracy FROM acc WHERE task = 'glasses') AS acc_glasses,
  (SELECT accuracy FROM acc WHERE task = 'beard') AS acc_beard,
  (SELECT accuracy FROM acc WHERE task = 'mustache') AS acc_mustache,
  (SELECT accuracy FROM acc WHERE task = 'color') AS acc_color,
  (SELECT accuracy FROM acc WHERE task = 'hair') AS acc_hair,
  (SELECT f1 FROM bf1s WHERE task = 'glasses') AS f1_glasses,
  (SELECT f1 FROM bf1s WHERE task = 'beard') AS f1_beard,
  (SELECT f1 FROM bf1s WHERE task = 'mustache') AS f1_mustache,
  (SELECT macro_f1 FROM mf1 WHERE task = 'color') AS f1_color_macro,
  (SELECT macro_f1 FROM mf1 WHERE task = 'hair') AS f1_hair_macro
"""

FLAG_ACCURACY_SQL = "WITH" + PAIRS_SQL + r""",
pf AS (
  SELECT *,
    coalesce(p_color = 0, false)::INT AS p_blond, coalesce(p_color = 1, false)::INT AS p_light_brown,
    coalesce(p_color = 2, false)::INT AS p_redhead, coalesce(p_color = 3, false)::INT AS p_dark_brown,
    coalesce(p_color = 4, false)::INT AS p_gray_blue, coalesce(p_hair = 0, false)::INT AS p_bald,
    coalesce(p_hair = 1, false)::INT AS p_short, coalesce(p_hair = 2, false)::INT AS p_long
  FROM pairs
),
m AS (
  SELECT 'glasses' AS attr, p_glasses = tf_glasses AS ok FROM pf UNION ALL
  SELECT 'beard', p_beard = tf_beard FROM pf UNION ALL
  SELECT 'mustache', p_mustache = tf_mustache FROM pf UNION ALL
  SELECT 'blond', p_blond = tf_blond FROM pf UNION ALL
  SELECT 'light_brown', p_light_brown = tf_light_brown FROM pf UNION ALL
  SELECT 'dark_brown', p_dark_brown = tf_dark_brown FROM pf UNION ALL
  SELECT 'redhead', p_redhead = tf_redhead FROM pf UNION ALL
  SELECT 'gray_blue', p_gray_blue = tf_gray_blue FROM pf UNION ALL
  SELECT 'long', p_long = tf_long FROM pf UNION ALL
  SELECT 'short', p_short = tf_short FROM pf UNION ALL
  SELECT 'bald', p_bald = tf_bald FROM pf
),
attrs AS (SELECT unnest(['glasses', 'beard', 'mustache', 'blond', 'light_brown', 'dark_brown', 'redhead',
                         'gray_blue', 'long', 'short', 'bald']) AS attr)
SELECT a.attr, count(m.ok)::BIGINT AS n_pairs, avg(m.ok::DOUBLE) AS accuracy
FROM attrs a LEFT JOIN m USING (attr) GROUP BY a.attr
"""

BATCH_MEAN_ACCURACY_SQL = "WITH" + PAIRS_SQL + r""",
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY job_id ORDER BY filename, truth_path, s_glasses, s_beard,
             s_mustache, s_color, s_hair, written_at, lot) - 1) // 32 AS batch
  FROM pairs
),
per_batch AS (
  SELECT job_id, batch, count(*) AS n,
    count_if(coalesce(p_glasses = t_glasses, false)) AS glasses, count_if(coalesce(p_beard = t_beard, false)) AS beard,
    count_if(coalesce(p_mustache = t_mustache, false)) AS mustache, count_if(coalesce(p_color = t_color, false)) AS color,
    count_if(coalesce(p_hair = t_hair, false)) AS hair
  FROM ranked GROUP BY job_id, batch
)
SELECT task, n_batches::BIGINT AS n_batches, coalesce(accuracy, 0.0) AS accuracy FROM (
  SELECT 'glasses' AS task, count(*) AS n_batches, avg(glasses / n) AS accuracy FROM per_batch UNION ALL
  SELECT 'beard', count(*), avg(beard / n) FROM per_batch UNION ALL
  SELECT 'mustache', count(*), avg(mustache / n) FROM per_batch UNION ALL
  SELECT 'color', count(*), avg(color / n) FROM per_batch UNION ALL
  SELECT 'hair', count(*), avg(hair / n) FROM per_batch)
"""
