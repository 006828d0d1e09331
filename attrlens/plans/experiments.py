"""Experiment-tracking queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrlens.operators import experiments as ops
from attrlens.sources import sinks, tables


def run_metric_history(spark: SparkSession, root: str) -> DataFrame:
    """Logged metrics, one row per run, fold, metric and step."""
    return ops.metric_history(tables.tracking_metrics(spark, root))


def fold_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean accuracy at each fold's last epoch."""
    return ops.fold_scores(run_metric_history(spark, root))


def best_fold(spark: SparkSession, root: str) -> DataFrame:
    """Best fold per run."""
    return ops.best_fold(fold_scores(spark, root))


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    """Best finished tuning trial per experiment."""
    return ops.best_trial(tables.tracking_runs(spark, root), best_fold(spark, root))


def trial_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One nested summary per tuning trial."""
    return ops.trial_summaries(tables.tracking_runs(spark, root), best_fold(spark, root))


def write_trial_summaries(spark: SparkSession, root: str, out: str) -> None:
    """Writes one JSON record per trial."""
    sinks.write_json(trial_summaries(spark, root), out)


def experiment_overview(spark: SparkSession, root: str) -> DataFrame:
    """Run counts, best trial and final run per experiment."""
    return ops.experiment_overview(tables.tracking_runs(spark, root), best_fold(spark, root))


def incomplete_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs missing folds or epochs."""
    return ops.incomplete_runs(tables.tracking_runs(spark, root), run_metric_history(spark, root))


def metric_curves(spark: SparkSession, root: str) -> DataFrame:
    """Train and validation loss side by side."""
    return ops.metric_curves(run_metric_history(spark, root))


# ----------------------------------------------------------------- oracle SQL

HISTORY_SQL = r"""
parsed AS (
  SELECT run_id, TRY_CAST(regexp_extract(key, '^fold([0-9]+)_(.+)$', 1) AS INTEGER) AS fold,
         regexp_extract(key, '^fold([0-9]+)_(.+)$', 2) AS metric, step, value, logged_at
  FROM tracking_metrics WHERE regexp_matches(key, '^fold([0-9]+)_(.+)$')
),
history AS (
  SELECT run_id, fold, metric, step, value, logged_at FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, fold, metric, step
                                 ORDER BY logged_at DESC, value DESC NULLS LAST) AS rn
    FROM parsed WHERE fold IS NOT NULL) WHERE rn = 1
),
last_acc AS (
  SELECT run_id, fold, metric, step, value FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, fold, metric ORDER BY step DESC) AS rn
    FROM history WHERE metric IN ('acc_glasses', 'acc_beard', 'acc_mustache', 'acc_color', 'acc_hair')) WHERE rn = 1
),
fold_scores AS (
  SELECT f.run_id, f.fold, max(a.step) AS last_step,
    CASE WHEN count(a.metric) = 5 AND count_if(isnan(a.value)) = 0 THEN avg(a.value) END AS mean_acc
  FROM (SELECT DISTINCT run_id, fold FROM history) f LEFT JOIN last_acc a USING (run_id, fold)
  GROUP BY f.run_id, f.fold
),
best_fold AS (
  SELECT run_id, fold, mean_acc FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mean_acc DESC, fold ASC) AS rn
    FROM fold_scores WHERE mean_acc IS NOT NULL) WHERE rn = 1
),
trials AS (
  SELECT run_id, experiment, start_time, status,
         TRY_CAST(trim(params['lr']) AS DOUBLE) AS lr, TRY_CAST(trim(params['batch_size']) AS INTEGER) AS batch_size
  FROM tracking_runs WHERE tags['phase'] = 'tuning'
),
best_trial AS (
  SELECT experiment, run_id, lr, batch_size, fold, loss FROM (
    SELECT t.*, b.fold, 1.0 - b.mean_acc AS loss,
      row_number() OVER (PARTITION BY t.experiment ORDER BY 1.0 - b.mean_acc, t.start_time, t.run_id) AS rn
    FROM trials t JOIN best_fold b USING (run_id) WHERE t.status = 'FINISHED') WHERE rn = 1
)
"""

RUN_METRIC_HISTORY_SQL = "WITH" + HISTORY_SQL + "SELECT * FROM history"

FOLD_SCORES_SQL = "WITH" + HISTORY_SQL + "SELECT * FROM fold_scores"

BEST_FOLD_SQL = "WITH" + HISTORY_SQL + "SELECT * FROM best_fold"

BEST_TRIAL_SQL = "WITH" + HISTORY_SQL + "SELECT * FROM best_trial"

TRIAL_SUMMARIES_SQL = "WITH" + HISTORY_SQL + r"""
SELECT t.run_id, t.experiment, {'lr': t.lr, 'batch_size': t.batch_size} AS trial_params,
  CASE WHEN b.fold IS NOT NULL THEN {'fold': b.fold, 'mean_acc': b.mean_acc} END AS best_info,
  1.0 - b.mean_acc AS objective_loss
FROM trials t LEFT JOIN best_fold b USING (run_id)
"""

EXPERIMENT_OVERVIEW_SQL = "WITH" + HISTORY_SQL + r"""
, counts AS (
  SELECT experiment, count(*)::BIGINT AS n_runs, count_if(status = 'FINISHED')::BIGINT AS n_finished,
         count_if(status <> 'FINISHED')::BIGINT AS n_failed
  FROM tracking_runs GROUP BY experiment
),
final AS (
  SELECT experiment, run_id AS final_run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id DESC) AS rn
    FROM tracking_runs WHERE tags['phase'] = 'final') WHERE rn = 1
)
SELECT c.experiment, n_runs, n_finished, n_failed, b.run_id AS best_run_id, b.loss AS best_loss, f.final_run_id
FROM counts c LEFT JOIN best_trial b USING (experiment) LEFT JOIN final f USING (experiment)
"""

INCOMPLETE_RUNS_SQL = "WITH" + HISTORY_SQL + r"""
, points AS (
  SELECT DISTINCT run_id, fold, metric, step FROM history
  WHERE metric IN ('val_loss', 'acc_glasses', 'acc_beard', 'acc_mustache', 'acc_color', 'acc_hair') AND step IN (0, 1)
),
complete AS (SELECT run_id, count(*) AS n_complete FROM (
  SELECT run_id, fold FROM points GROUP BY run_id, fold HAVING count(*) = 12) GROUP BY run_id)
SELECT r.run_id, r.experiment, r.status, coalesce(c.n_complete, 0)::INTEGER AS n_complete,
       coalesce(TRY_CAST(trim(r.params['n_splits']) AS INTEGER), 5) AS n_expected
FROM tracking_runs r LEFT JOIN complete c USING (run_id)
WHERE coalesce(c.n_complete, 0) < coalesce(TRY_CAST(trim(r.params['n_splits']) AS INTEGER), 5)
"""

METRIC_CURVES_SQL = "WITH" + HISTORY_SQL + r"""
SELECT run_id, fold, step,
  max(value) FILTER (WHERE metric = 'train_loss') AS train_loss,
  max(value) FILTER (WHERE metric = 'val_loss') AS val_loss,
  max(value) FILTER (WHERE metric = 'val_loss') - max(value) FILTER (WHERE metric = 'train_loss') AS gap
FROM history WHERE metric IN ('train_loss', 'val_loss') GROUP BY run_id, fold, step
"""
