"""Label queries: annotation parsing, code maps, label tables and their profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrlens import session, spec
from attrlens.operators import labels as ops
from attrlens.operators import ranking
from attrlens.sources import sinks, store, tables


def code_map_table(spark: SparkSession, root: str) -> DataFrame:
    """Five ragged code-map files as one long (task, source_key, class, code) lookup."""
    return ops.code_map_table(tables.code_map_files(spark, root))


def annotation_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned key/value lines of the newest delivery of every annotation path."""
    return ops.annotation_lines(tables.annotation_files(spark, root))


def annotation_codes(spark: SparkSession, root: str) -> DataFrame:
    """Raw code of each wanted key per annotation path."""
    return ops.annotation_codes(tables.annotation_files(spark, root))


def build_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label table: eleven 0/1 flags per annotation path."""
    return ops.build_labels(tables.annotation_files(spark, root), code_map_table(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and percentage of labelled images per class of each task."""
    return ops.class_distribution(build_labels(spark, root))


def unmapped_codes(spark: SparkSession, root: str) -> DataFrame:
    """Annotation codes that no class of a task lists, with file counts."""
    return ops.unmapped_codes(annotation_codes(spark, root), code_map_table(spark, root))


def annotation_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per annotation key: files, lines, repeats and invalid values."""
    return ops.annotation_key_profile(annotation_lines(spark, root))


def _write_sidecars(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Writes every label row's sidecar under ``out``; returns all of them (rel_path, body)."""
    session.ship_package(spark)
    session.work_dir(spark)
    bodies = ops.sidecar_bodies(build_labels(spark, root)).checkpoint()
    named = bodies.where(F.col("rel_path").isNotNull())
    sinks.write_files(named.select("rel_path", F.col("body").alias("payload")), out)
    return bodies


def write_label_sidecars(spark: SparkSession, root: str) -> DataFrame:
    """Writes a sidecar file for every label row and returns all of them (rel_path, body).

    A file keeps its label's path below the first folder, so equal names in a
    lot and in its subfolder stay apart.  Fails when two label rows would
    still share a file.
    """
    return _write_sidecars(spark, root, session.fresh_dir(spark, "sidecars"))


def run_label_sidecars(spark: SparkSession, root: str, out: str) -> int:
    """Writes one sidecar file per label row into the new folder ``out``; returns how many."""
    return _write_sidecars(spark, root, out).count()


def run_labels_csv(spark: SparkSession, root: str, out: str) -> None:
    """Writes the label table as CSV with a header: filename, then the eleven flags."""
    sinks.write_csv(build_labels(spark, root), out, ["filename", *spec.LABEL_FLAGS])


def holdout_split(spark: SparkSession, root: str, val_ratio: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded exact 80/20 split of the label rows."""
    return ranking.holdout_split(build_labels(spark, root), "path", val_ratio, seed).select("path", "split")


def assign_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Seeded k-fold assignment of the label rows with exact fold sizes."""
    return ranking.assign_folds(build_labels(spark, root), "path", k, seed).select("path", "fold")


def label_upsert(spark: SparkSession, root: str, n_batches: int = 3) -> DataFrame:
    """Merges annotation deliveries, in batches of increasing modified_at, into a label
    table keyed by path; returns the final table."""
    table = session.fresh_dir(spark, "label-upsert")
    merge_deliveries(spark, root, table, n_batches)
    return store.read(spark, table).select("path", "lot", "image_id", "modified_at", *spec.LABEL_FLAGS)


def merge_deliveries(spark: SparkSession, root: str, table: str, n_batches: int = 4) -> int:
    """Upserts label rows into ``table`` batch by batch; returns the last version.

    Each batch holds the deliveries of one modified_at range; a row replaces
    the stored one only if its delivery is newer (or equally new with a
    greater body), so batches may be replayed in any order.
    """
    annotations = tables.annotation_files(spark, root)
    code_map = code_map_table(spark, root)
    micros = F.unix_micros("modified_at")
    cuts = annotations.agg(
        F.percentile_approx(micros, [i / n_batches for i in range(1, n_batches)], 10_000)
    ).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    version = 0
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros >= lo)
        if hi is not None:
            cond = cond & (micros < hi)
        batch = ops.build_labels(annotations.where(cond), code_map, keep=("modified_at", "body"))
        version = store.upsert_latest(spark, table, batch, ["path"], ["modified_at", "body"])
    return version


# ----------------------------------------------------------------- oracle SQL
# DuckDB statements over views named after the tables; tests compare each
# query with its statement.

DELIVERIES_SQL = r"""
deliveries AS (
  SELECT path, lot, modified_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, body DESC) AS rn
    FROM annotation_files) WHERE rn = 1
),
raw_lines AS (
  SELECT path, lot, modified_at, body,
         unnest(string_split(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END, chr(10))) AS raw,
         generate_subscripts(string_split(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END, chr(10)), 1) AS line_no
  FROM deliveries
),
clean_lines AS (
  SELECT path, lot, line_no::INTEGER AS line_no,
         trim(replace(split_part(l, ',', 1), '"', '')) AS key,
         trim(replace(split_part(l, ',', 2), '"', '')) AS value
  FROM (SELECT *, regexp_replace(raw, '\r$', '') AS l FROM raw_lines) WHERE l <> ''
),
lines AS (
  SELECT *, CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS code
  FROM clean_lines
),
codes AS (
  SELECT d.path, d.lot, d.modified_at, d.body,
         regexp_replace(regexp_replace(d.path, '^.*/', ''), '\.[^./]*$', '') AS image_id,
         c.glasses, c.facial_hair, c.hair_color, c.hair
  FROM deliveries d LEFT JOIN (
    SELECT path,
      arg_min_null(code, line_no) FILTER (WHERE key = 'glasses') AS glasses,
      arg_min_null(code, line_no) FILTER (WHERE key = 'facial_hair') AS facial_hair,
      arg_min_null(code, line_no) FILTER (WHERE key = 'hair_color') AS hair_color,
      arg_min_null(code, line_no) FILTER (WHERE key = 'hair') AS hair
    FROM lines GROUP BY path) c USING (path)
),
cm_files AS (
  SELECT regexp_replace(file_name, '\.csv$', '') AS task,
         string_split(replace(body, chr(13), ''), chr(10)) AS ls FROM code_map_files
),
cm_rows AS (
  SELECT task, string_split(ls[1], ';') AS header, unnest(ls[2:]) AS row FROM cm_files
),
cm_cells AS (
  SELECT task, header, unnest(string_split(row, ';')) AS cell,
         generate_subscripts(string_split(row, ';'), 1) AS idx FROM cm_rows
),
code_map AS (
  SELECT DISTINCT task,
    CASE task WHEN 'glasses' THEN 'glasses' WHEN 'beard' THEN 'facial_hair' WHEN 'mustache' THEN 'facial_hair'
              WHEN 'hair_color' THEN 'hair_color' WHEN 'hair' THEN 'hair' END AS source_key,
    trim(header[idx]) AS class,
    CASE WHEN regexp_full_match(trim(cell), '-?[0-9]+') THEN TRY_CAST(trim(cell) AS INTEGER) END AS code
  FROM cm_cells
),
code_map_clean AS (
  SELECT * FROM code_map WHERE source_key IS NOT NULL AND class IS NOT NULL AND class <> '' AND code IS NOT NULL
),
labels AS (
  SELECT path, lot, image_id, image_id || '.png' AS filename, modified_at, body,
    coalesce(glasses IN (SELECT code FROM code_map_clean WHERE task = 'glasses' AND class = 'yes'), false)::INT AS glasses,
    coalesce(facial_hair IN (SELECT code FROM code_map_clean WHERE task = 'beard' AND class = 'yes'), false)::INT AS beard,
    coalesce(facial_hair IN (SELECT code FROM code_map_clean WHERE task = 'mustache' AND class = 'yes'), false)::INT AS mustache,
    coalesce(hair_color IN (SELECT code FROM code_map_clean WHERE task = 'hair_color' AND class = 'blond'), false)::INT AS blond,
    coalesce(hair_color IN (SELECT code FROM code_map_clean WHERE task = 'hair_color' AND class = 'light_brown'), false)::INT AS light_brown,
    coalesce(hair_color IN (SELECT code FROM code_map_clean WHERE task = 'hair_color' AND class = 'dark_brown'), false)::INT AS dark_brown,
    coalesce(hair_color IN (SELECT code FROM code_map_clean WHERE task = 'hair_color' AND class = 'redhead'), false)::INT AS redhead,
    coalesce(hair_color IN (SELECT code FROM code_map_clean WHERE task = 'hair_color' AND class = 'gray_blue'), false)::INT AS gray_blue,
    coalesce(hair IN (SELECT code FROM code_map_clean WHERE task = 'hair' AND class = 'long'), false)::INT AS long,
    coalesce(hair IN (SELECT code FROM code_map_clean WHERE task = 'hair' AND class = 'short'), false)::INT AS short,
    coalesce(hair IN (SELECT code FROM code_map_clean WHERE task = 'hair' AND class = 'bald'), false)::INT AS bald
  FROM codes
)
"""

FLAG_LIST_SQL = "glasses, beard, mustache, blond, light_brown, dark_brown, redhead, gray_blue, long, short, bald"

CODE_MAP_TABLE_SQL = "WITH" + DELIVERIES_SQL + "SELECT task, source_key, class, code FROM code_map_clean"

ANNOTATION_LINES_SQL = "WITH" + DELIVERIES_SQL + "SELECT path, lot, line_no, key, value, code FROM lines"

ANNOTATION_CODES_SQL = ("WITH" + DELIVERIES_SQL +
                        "SELECT path, lot, image_id, glasses, facial_hair, hair_color, hair FROM codes")

BUILD_LABELS_SQL = "WITH" + DELIVERIES_SQL + f"SELECT path, lot, image_id, filename, {FLAG_LIST_SQL} FROM labels"

LABEL_UPSERT_SQL = ("WITH" + DELIVERIES_SQL +
                    f"SELECT path, lot, image_id, modified_at, {FLAG_LIST_SQL} FROM labels")

LABEL_STREAM_SQL = "WITH" + DELIVERIES_SQL + f"SELECT path, lot, image_id, {FLAG_LIST_SQL} FROM labels"

CLASS_DISTRIBUTION_SQL = "WITH" + DELIVERIES_SQL + r""",
counts AS (
  SELECT 'glasses' AS task, '0' AS class, count_if(glasses = 0) AS n FROM labels UNION ALL
  SELECT 'glasses', '1', count_if(glasses = 1) FROM labels UNION ALL
  SELECT 'beard', '0', count_if(beard = 0) FROM labels UNION ALL
  SELECT 'beard', '1', count_if(beard = 1) FROM labels UNION ALL
  SELECT 'mustache', '0', count_if(mustache = 0) FROM labels UNION ALL
  SELECT 'mustache', '1', count_if(mustache = 1) FROM labels UNION ALL
  SELECT 'color', 'blond', count_if(blond = 1) FROM labels UNION ALL
  SELECT 'color', 'light_brown', count_if(light_brown = 1) FROM labels UNION ALL
  SELECT 'color', 'redhead', count_if(redhead = 1) FROM labels UNION ALL
  SELECT 'color', 'dark_brown', count_if(dark_brown = 1) FROM labels UNION ALL
  SELECT 'color', 'gray_blue', count_if(gray_blue = 1) FROM labels UNION ALL
  SELECT 'hair', 'bald', count_if(bald = 1) FROM labels UNION ALL
  SELECT 'hair', 'short', count_if(short = 1) FROM labels UNION ALL
  SELECT 'hair', 'long', count_if(long = 1) FROM labels
)
SELECT task, class, n::BIGINT AS n,
       CASE WHEN sum(n) OVER (PARTITION BY task) = 0 THEN NULL
            ELSE 100.0 * n / sum(n) OVER (PARTITION BY task) END AS pct
FROM counts
"""

UNMAPPED_CODES_SQL = "WITH" + DELIVERIES_SQL + r""",
per_task AS (
  SELECT path, 'glasses' AS task, glasses AS code FROM codes UNION ALL
  SELECT path, 'beard', facial_hair FROM codes UNION ALL
  SELECT path, 'mustache', facial_hair FROM codes UNION ALL
  SELECT path, 'hair_color', hair_color FROM codes UNION ALL
  SELECT path, 'hair', hair FROM codes
)
SELECT task, code, count(DISTINCT path)::BIGINT AS n_files
FROM per_task p
WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_map_clean m WHERE m.task = p.task AND m.code = p.code)
GROUP BY task, code
"""

ANNOTATION_KEY_PROFILE_SQL = "WITH" + DELIVERIES_SQL + r""",
per_file AS (SELECT key, path, count(*) AS n, count_if(code IS NULL) AS bad FROM lines GROUP BY key, path)
SELECT key, sum(n)::BIGINT AS n_lines, count(*)::BIGINT AS n_files, count_if(n > 1)::BIGINT AS n_repeated,
       sum(bad)::BIGINT AS n_invalid, key IN ('glasses', 'facial_hair', 'hair_color', 'hair') AS wanted
FROM per_file GROUP BY key
"""

WRITE_LABEL_SIDECARS_SQL = "WITH" + DELIVERIES_SQL + r"""
SELECT regexp_replace(path, '^[^/]*/', '') AS rel_path,
  'glasses;' || glasses || chr(10) || 'beard;' || beard || chr(10) || 'mustache;' || mustache || chr(10) ||
  'blond;' || blond || chr(10) || 'light_brown;' || light_brown || chr(10) || 'dark_brown;' || dark_brown || chr(10) ||
  'redhead;' || redhead || chr(10) || 'gray_blue;' || gray_blue || chr(10) || 'long;' || long || chr(10) ||
  'short;' || short || chr(10) || 'bald;' || bald || chr(10) AS body
FROM labels
"""
