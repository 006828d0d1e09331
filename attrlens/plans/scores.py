"""Scoring-result queries: current scores, output layouts, facets and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrlens.operators import results
from attrlens.operators import scores as ops
from attrlens.sources import sinks, tables


def latest_scores(spark: SparkSession, root: str) -> DataFrame:
    """One current score per (lot, filename)."""
    return ops.latest_scores(tables.score_results(spark, root))


def scores_to_onehot(spark: SparkSession, root: str) -> DataFrame:
    """Eleven prediction flags per current score."""
    return ops.to_onehot(latest_scores(spark, root))


def final_vector(spark: SparkSession, root: str) -> DataFrame:
    """Final five-attribute vector per current score."""
    return ops.final_vector(scores_to_onehot(spark, root))


def preview_final(spark: SparkSession, root: str) -> DataFrame:
    """First five rows of the final vector in name order."""
    return ops.preview(final_vector(spark, root), 5)


def facet_filter(spark: SparkSession, root: str, beard: str = "yes", mustache: str = "any",
                 glasses: str = "no", hair: str = "1", color: str = "any") -> DataFrame:
    """Current scores passing the facets (default: bearded, no glasses, short hair)."""
    return ops.facet_filter(latest_scores(spark, root), beard=beard, mustache=mustache, glasses=glasses,
                            hair=hair, color=color)


def positive_counts(spark: SparkSession, root: str) -> DataFrame:
    """Positive rows per scoring job."""
    return ops.positive_counts(tables.score_results(spark, root))


def export_selection(spark: SparkSession, root: str, lot: str = "inbox") -> DataFrame:
    """Display export of a selection: by default every current score of one lot."""
    latest = latest_scores(spark, root)
    selected = latest.where(F.col("lot") == lot).select("lot", "filename")
    return ops.export_selection(latest, selected)


def score_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Files whose scoring jobs disagree."""
    return ops.score_consistency(tables.score_results(spark, root))


def score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of beard and mustache per lot."""
    return ops.score_quantiles(latest_scores(spark, root))


def run_scores_csv(spark: SparkSession, root: str, out: str) -> None:
    """Writes the prediction flags, the final vector and the export as CSV with headers, each in a folder of ``out``."""
    for name, build in (("flags", scores_to_onehot), ("final", final_vector), ("selection", export_selection)):
        sinks.write_csv(build(spark, root), f"{out.rstrip('/')}/{name}")


def import_results(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every complete prediction CSV file."""
    return results.import_results(tables.result_files(spark, root))


def run_import_results(spark: SparkSession, root: str, out: str) -> None:
    """Stores the imported rows in ``out``/results, and the files set aside with what they lack in ``out``/incomplete."""
    import_results(spark, root).write.mode("overwrite").parquet(f"{out.rstrip('/')}/results")
    sinks.write_json(results.incomplete_results(tables.result_files(spark, root)), f"{out.rstrip('/')}/incomplete")


# ----------------------------------------------------------------- oracle SQL

LATEST_SQL = r"""
latest AS (
  SELECT lot, filename, job_id, glasses, beard, mustache, color, hair, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY lot, filename ORDER BY written_at DESC, job_id DESC,
      beard DESC NULLS LAST, mustache DESC NULLS LAST, glasses DESC NULLS LAST, color DESC NULLS LAST,
      hair DESC NULLS LAST) AS rn
    FROM score_results) WHERE rn = 1
),
onehot AS (
  SELECT lot, filename,
    (coalesce(glasses > 0.5 AND NOT isnan(glasses), false))::INT AS glasses,
    (coalesce(beard > 0.5 AND NOT isnan(beard), false))::INT AS beard,
    (coalesce(mustache > 0.5 AND NOT isnan(mustache), false))::INT AS mustache,
    coalesce(color = 0, false)::INT AS blond, coalesce(color = 1, false)::INT AS light_brown,
    coalesce(color = 2, false)::INT AS redhead, coalesce(color = 3, false)::INT AS dark_brown,
    coalesce(color = 4, false)::INT AS gray_blue,
    coalesce(hair = 0, false)::INT AS bald, coalesce(hair = 1, false)::INT AS short,
    coalesce(hair = 2, false)::INT AS long
  FROM latest
),
final AS (
  SELECT lot, filename, replace(filename, '.png', '') AS image_name, beard AS barbe, mustache AS moustache,
    glasses AS lunettes,
    CASE WHEN bald = 1 THEN 0 WHEN short = 1 THEN 1 WHEN long = 1 THEN 2 ELSE 0 END AS taille_cheveux,
    CASE WHEN blond = 1 THEN 0 WHEN light_brown = 1 THEN 1 WHEN redhead = 1 THEN 2 WHEN dark_brown = 1 THEN 3
         WHEN gray_blue = 1 THEN 4 ELSE 0 END AS couleur_cheveux
  FROM onehot
)
"""

LATEST_SCORES_SQL = "WITH" + LATEST_SQL + "SELECT * FROM latest"

SCORES_TO_ONEHOT_SQL = "WITH" + LATEST_SQL + "SELECT * FROM onehot"

FINAL_VECTOR_SQL = "WITH" + LATEST_SQL + "SELECT * FROM final"

PREVIEW_FINAL_SQL = "WITH" + LATEST_SQL + r"""
SELECT (row_number() OVER (ORDER BY image_name, lot, filename) - 1)::INTEGER AS idx, *
FROM final ORDER BY image_name, lot, filename LIMIT 5
"""

FACET_FILTER_SQL = "WITH" + LATEST_SQL + r"""
SELECT lot, filename, glasses, beard, mustache, color, hair FROM latest
WHERE coalesce(beard > 0.5 AND NOT isnan(beard), false)
  AND NOT coalesce(glasses > 0.5 AND NOT isnan(glasses), false)
  AND coalesce(CAST(hair AS VARCHAR) = '1', false)
"""

POSITIVE_COUNTS_SQL = r"""
SELECT job_id, count(*)::BIGINT AS n_rows,
  count_if(coalesce(glasses > 0.5 AND NOT isnan(glasses), false))::BIGINT AS n_glasses,
  count_if(coalesce(beard > 0.5 AND NOT isnan(beard), false))::BIGINT AS n_beard,
  count_if(coalesce(mustache > 0.5 AND NOT isnan(mustache), false))::BIGINT AS n_mustache
FROM score_results GROUP BY job_id
"""

EXPORT_SELECTION_SQL = "WITH" + LATEST_SQL + r"""
SELECT lot, filename, glasses, beard, mustache,
  CASE color WHEN 0 THEN 'blond' WHEN 1 THEN 'châtain' WHEN 2 THEN 'roux' WHEN 3 THEN 'brun'
             WHEN 4 THEN 'gris-bleu' ELSE '' END AS couleur_cheveux,
  CASE hair WHEN 0 THEN 'chauve' WHEN 1 THEN 'court' WHEN 2 THEN 'long' ELSE '' END AS taille_cheveux
FROM latest WHERE lot = 'inbox'
"""

SCORE_CONSISTENCY_SQL = r"""
WITH d AS (
  SELECT lot, filename, job_id,
    coalesce(glasses > 0.5 AND NOT isnan(glasses), false) AS g,
    coalesce(beard > 0.5 AND NOT isnan(beard), false) AS b,
    coalesce(mustache > 0.5 AND NOT isnan(mustache), false) AS m,
    coalesce(CAST(color AS VARCHAR), 'null') AS c, coalesce(CAST(hair AS VARCHAR), 'null') AS h
  FROM score_results
)
SELECT lot, filename, count(DISTINCT job_id)::BIGINT AS n_jobs,
       count(DISTINCT (g, b, m, c, h))::BIGINT AS n_variants
FROM d GROUP BY lot, filename
HAVING count(DISTINCT job_id) >= 2 AND count(DISTINCT (g, b, m, c, h)) >= 2
"""
