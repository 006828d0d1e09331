"""Scoring-job progress, dataset pairing, lot coverage and model weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrlens.operators import images as image_ops
from attrlens.operators import labels as label_ops
from attrlens.operators import pairing, progress, weights
from attrlens.plans import labels as label_plans
from attrlens.plans.labels import DELIVERIES_SQL
from attrlens.sources import tables


def job_progress(spark: SparkSession, root: str) -> DataFrame:
    """Clean per-step progress of every scoring job."""
    return progress.job_progress(tables.job_events(spark, root))


def job_status(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every scoring job (batch form of the status stream)."""
    return progress.job_status(tables.job_events(spark, root))


def _images(spark: SparkSession, root: str) -> DataFrame:
    return image_ops.catalog(tables.image_files(spark, root))


def pair_examples(spark: SparkSession, root: str) -> DataFrame:
    """Labels paired with their image files (null image_path when missing)."""
    return pairing.pair_examples(label_plans.build_labels(spark, root), _images(spark, root))


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Annotations without images and images without annotations."""
    deliveries = label_ops.latest_deliveries(tables.annotation_files(spark, root))
    return pairing.orphan_report(deliveries, _images(spark, root))


def validate_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Pre-training checks."""
    labels = label_ops.latest_deliveries(tables.annotation_files(spark, root)).select("path", "lot")
    return pairing.validate_dataset(_images(spark, root), labels, k=5)


def lot_summary(spark: SparkSession, root: str) -> DataFrame:
    """File, annotation, truth and scoring coverage per lot."""
    return pairing.lot_summary(tables.image_files(spark, root), tables.annotation_files(spark, root),
                               tables.sidecar_files(spark, root), tables.score_results(spark, root))


def load_model_weights(spark: SparkSession, root: str) -> DataFrame:
    """Layer-by-layer check of every stored model."""
    return weights.check_weights(tables.model_weights(spark, root))


# ----------------------------------------------------------------- oracle SQL

CATALOG_SQL = r"""
catalog AS (
  SELECT path, lot, regexp_replace(path, '^.*/', '') AS filename,
         regexp_replace(regexp_replace(path, '^.*/', ''), '\.[^./]*$', '') AS image_id, length, modified_at
  FROM image_files WHERE length > 0 AND lower(regexp_replace(path, '^.*/', '')) LIKE '%.png'
)
"""

JOB_PROGRESS_SQL = r"""
WITH steps AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, seq ORDER BY logged_at, status, processed, total,
                                 message NULLS FIRST, folder) AS rn
    FROM job_events) WHERE rn = 1
)
SELECT job_id, seq, status, processed, total,
  CASE WHEN total = 0 THEN 0 ELSE floor(100.0 * processed / total) END::INTEGER AS percent,
  message, logged_at, seq = max(seq) OVER (PARTITION BY job_id) AS is_last
FROM steps
"""

JOB_STATUS_STREAM_SQL = r"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq DESC, status DESC, processed DESC, total DESC,
                                 message DESC NULLS LAST, folder DESC) AS rn
    FROM job_events) WHERE rn = 1
)
SELECT c.job_id, c.status, c.processed, c.total,
  CASE WHEN c.total = 0 THEN 0 ELSE floor(100.0 * c.processed / c.total) END::INTEGER AS percent,
  c.message, t.first_at, t.last_at
FROM cur c JOIN (SELECT job_id, min(logged_at) AS first_at, max(logged_at) AS last_at FROM job_events GROUP BY job_id) t
USING (job_id)
"""

PAIR_EXAMPLES_SQL = "WITH" + CATALOG_SQL + "," + DELIVERIES_SQL.strip() + r"""
SELECT l.path AS label_path, c.path AS image_path, l.lot, l.image_id,
  l.glasses, l.beard, l.mustache, l.blond, l.light_brown, l.dark_brown, l.redhead, l.gray_blue, l.long, l.short, l.bald
FROM labels l LEFT JOIN catalog c
  ON c.lot = l.lot AND regexp_replace(c.path, '\.[^./]*$', '') = regexp_replace(l.path, '\.[^./]*$', '')
"""

ORPHAN_REPORT_SQL = "WITH" + CATALOG_SQL + "," + DELIVERIES_SQL.strip() + r""",
ann AS (SELECT path, lot FROM deliveries)
SELECT a.path, a.lot, 'label_without_image' AS kind FROM ann a
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.lot = a.lot
                  AND regexp_replace(c.path, '\.[^./]*$', '') = regexp_replace(a.path, '\.[^./]*$', ''))
UNION ALL
SELECT c.path, c.lot, 'image_without_label' FROM catalog c
WHERE NOT EXISTS (SELECT 1 FROM ann a WHERE c.lot = a.lot
                  AND regexp_replace(c.path, '\.[^./]*$', '') = regexp_replace(a.path, '\.[^./]*$', ''))
"""

VALIDATE_DATASET_SQL = "WITH" + CATALOG_SQL + "," + DELIVERIES_SQL.strip() + r""",
ann AS (SELECT path, lot FROM deliveries),
matched AS (SELECT a.path, EXISTS (SELECT 1 FROM catalog c WHERE c.lot = a.lot
            AND regexp_replace(c.path, '\.[^./]*$', '') = regexp_replace(a.path, '\.[^./]*$', '')) AS has_image FROM ann a)
SELECT 'images' AS "check", (SELECT count(*) FROM catalog)::BIGINT AS n, (SELECT count(*) FROM catalog) > 0 AS ok
UNION ALL SELECT 'labels', (SELECT count(*) FROM ann), (SELECT count(*) FROM ann) > 0
UNION ALL SELECT 'examples', (SELECT count_if(has_image) FROM matched), (SELECT count_if(has_image) FROM matched) >= 5
UNION ALL SELECT 'labels_without_image', (SELECT count_if(NOT has_image) FROM matched),
                 (SELECT count_if(NOT has_image) FROM matched) = 0
"""

LOT_SUMMARY_SQL = r"""
WITH lots AS (
  SELECT lot FROM image_files UNION SELECT lot FROM annotation_files
  UNION SELECT split_part(path, '/', 2) FROM sidecar_files UNION SELECT lot FROM score_results
)
SELECT l.lot,
  (SELECT count(*) FROM image_files i WHERE i.lot = l.lot AND i.length > 0
     AND lower(regexp_replace(i.path, '^.*/', '')) LIKE '%.png')::BIGINT AS n_images,
  (SELECT count(DISTINCT path) FROM annotation_files a WHERE a.lot = l.lot)::BIGINT AS n_annotated,
  (SELECT count(DISTINCT path) FROM sidecar_files s WHERE split_part(s.path, '/', 2) = l.lot)::BIGINT AS n_truth,
  (SELECT count(DISTINCT filename) FROM score_results r WHERE r.lot = l.lot)::BIGINT AS n_scored,
  (SELECT count(DISTINCT job_id) FROM score_results r WHERE r.lot = l.lot)::BIGINT AS n_jobs
FROM lots l
"""

LOAD_MODEL_WEIGHTS_SQL = r"""
WITH stored AS (
  SELECT DISTINCT ON (model_id, regexp_replace(name, '^module\.', ''))
    model_id, regexp_replace(name, '^module\.', '') AS name, shape, len("values")::BIGINT AS n_values
  FROM model_weights
),
expected AS (
  SELECT m.model_id, e.name, e.shape AS exp_shape FROM (SELECT DISTINCT model_id FROM model_weights) m,
  (VALUES ('features.0.weight', [32, 3, 3, 3]), ('features.0.bias', [32]), ('features.3.weight', [64, 32, 3, 3]),
          ('features.3.bias', [64]), ('features.6.weight', [128, 64, 3, 3]), ('features.6.bias', [128]),
          ('fc.weight', [256, 8192]), ('fc.bias', [256]), ('head_glasses.weight', [1, 256]), ('head_glasses.bias', [1]),
          ('head_beard.weight', [1, 256]), ('head_beard.bias', [1]), ('head_mustache.weight', [1, 256]),
          ('head_mustache.bias', [1]), ('head_color.weight', [5, 256]), ('head_color.bias', [5]),
          ('head_hair.weight', [3, 256]), ('head_hair.bias', [3])) e(name, shape)
)
SELECT coalesce(e.model_id, s.model_id) AS model_id, coalesce(e.name, s.name) AS name,
  CASE WHEN e.name IS NULL THEN 'unexpected' WHEN s.name IS NULL THEN 'missing'
       WHEN s.shape::INTEGER[] <> e.exp_shape::INTEGER[]
         OR s.n_values <> list_reduce(list_transform(s.shape, lambda x: x::BIGINT), lambda a, b: a * b) THEN 'shape_mismatch'
       ELSE 'ok' END AS status,
  s.n_values
FROM expected e FULL JOIN stored s ON e.model_id = s.model_id AND e.name = s.name
"""

LOT_CATALOG_SQL = r"""
SELECT lot, count(*)::BIGINT AS n_files,
  count_if(length > 0 AND lower(regexp_replace(path, '^.*/', '')) LIKE '%.png')::BIGINT AS n_images,
  count_if(length = 0)::BIGINT AS n_empty, sum(length)::BIGINT AS bytes, max(modified_at) AS last_modified
FROM image_files GROUP BY lot
"""

CATALOG_IMAGES_SQL = "WITH" + CATALOG_SQL + r"""
SELECT path, lot, filename, image_id,
  lower(regexp_extract(filename, '(\.[^./]*)$', 1)) AS ext, length, modified_at FROM catalog
"""

DEDUP_BY_STEM_SQL = "WITH" + CATALOG_SQL + r"""
SELECT image_id, min(path) AS kept_path, arg_min(lot, path) AS lot, (count(*) - 1)::BIGINT AS n_duplicates
FROM catalog GROUP BY image_id
"""

DUPLICATE_CONTENT_SQL = r"""
SELECT min(path) AS first_path, any_value(length) AS length, count(*)::BIGINT AS n_files,
       count(DISTINCT lot)::BIGINT AS n_lots
FROM image_files WHERE length > 0 GROUP BY content HAVING count(*) >= 2
"""

ASSIGN_BATCHES_SQL = "WITH" + CATALOG_SQL + r"""
SELECT path, lot, ((row_number() OVER (PARTITION BY lot ORDER BY filename, path) - 1) // 64)::INTEGER AS batch
FROM catalog
"""

ORDER_BY_NAME_SQL = "WITH" + CATALOG_SQL + r"""
SELECT path, lot, filename, row_number() OVER (PARTITION BY lot ORDER BY lower(filename), filename, path) - 1 AS idx
FROM catalog
"""
