"""Ground-truth queries over the sidecar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrlens.operators import truth as ops
from attrlens.sources import tables


def truth_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty sidecar line as (attr, val)."""
    return ops.truth_lines(tables.sidecar_files(spark, root))


def truth_table(spark: SparkSession, root: str) -> DataFrame:
    """Wide truth table: last value of each flag per sidecar."""
    return ops.truth_table(tables.sidecar_files(spark, root))


def attribute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sidecar lines per attribute with the overall total."""
    return ops.attribute_counts(truth_lines(spark, root))


def truth_classes(spark: SparkSession, root: str) -> DataFrame:
    """Five task targets per sidecar."""
    return ops.truth_classes(truth_table(spark, root))


# ----------------------------------------------------------------- oracle SQL

TRUTH_SQL = r"""
sidecars AS (
  SELECT path, max(body) AS body FROM sidecar_files GROUP BY path
),
raw_truth AS (
  SELECT path, split_part(path, '/', 2) AS lot,
         regexp_replace(regexp_replace(path, '^.*/', ''), '\.csv$', '') AS image_id,
         unnest(string_split(body, chr(10))) AS raw,
         generate_subscripts(string_split(body, chr(10)), 1) AS line_no
  FROM sidecars
),
trimmed AS (
  SELECT path, lot, image_id, line_no::INTEGER AS line_no,
         regexp_replace(regexp_replace(raw, '\r$', ''), '^\s+|\s+$', '', 'g') AS line
  FROM raw_truth
),
truth_lines AS (
  SELECT path, lot, image_id, line_no,
    CASE WHEN strpos(line, ';') > 0 THEN regexp_replace(split_part(line, ';', 1), '^\s+|\s+$', '', 'g') ELSE line END AS attr,
    CASE WHEN strpos(line, ';') > 0 AND regexp_full_match(regexp_replace(substr(line, strpos(line, ';') + 1), '^\s+|\s+$', '', 'g'), '-?[0-9]+')
         THEN TRY_CAST(regexp_replace(substr(line, strpos(line, ';') + 1), '^\s+|\s+$', '', 'g') AS INTEGER) END AS val
  FROM trimmed WHERE line <> ''
),
truth AS (
  SELECT s.path, split_part(s.path, '/', 2) AS lot,
         regexp_replace(regexp_replace(s.path, '^.*/', ''), '\.csv$', '') AS image_id,
    coalesce(arg_max_null(val, line_no) FILTER (WHERE attr = 'glasses'), 0) AS glasses,
    coalesce(arg_max_null(val, line_no) FILTER (WHERE attr = 'beard'), 0) AS beard,
    coalesce(arg_max_null(val, line_no) FILTER (WHERE attr = 'mustache'), 0) AS mustache,
    coalesce(arg_max_null(val, line_no) FILTER (WHERE attr = 'blond'), 0) AS blond,
    coalesce(arg_max_null(val, line_no) FILTER (WHERE attr = 'light_brown'), 0) AS light_brown,
    coalesce(arg_max_null(val, line_no) FILTER (WHERE attr = 'dark_brown'), 0) AS dark_brown,
    coalesce(arg_max_null(val, line_no) FILTER (WHERE attr = 'redhead'), 0) AS redhead,
    coalesce(arg_max_null(val, line_no) FILTER (WHERE attr = 'gray_blue'), 0) AS gray_blue,
    coalesce(arg_max_null(val, line_no) FILTER (WHERE attr = 'long'), 0) AS long,
    coalesce(arg_max_null(val, line_no) FILTER (WHERE attr = 'short'), 0) AS short,
    coalesce(arg_max_null(val, line_no) FILTER (WHERE attr = 'bald'), 0) AS bald
  FROM sidecars s LEFT JOIN truth_lines l USING (path)
  GROUP BY s.path
),
truth_cls AS (
  SELECT *,
    (list_position([blond, light_brown, redhead, dark_brown, gray_blue],
                   greatest(blond, light_brown, redhead, dark_brown, gray_blue)) - 1)::INTEGER AS color,
    (list_position([bald, short, long], greatest(bald, short, long)) - 1)::INTEGER AS hair_cls,
    (blond <> 0 OR light_brown <> 0 OR redhead <> 0 OR dark_brown <> 0 OR gray_blue <> 0) AS known_color,
    (bald <> 0 OR short <> 0 OR long <> 0) AS known_hair
  FROM truth
)
"""

TRUTH_LINES_SQL = "WITH" + TRUTH_SQL + "SELECT path, lot, image_id, line_no, attr, val FROM truth_lines"

TRUTH_TABLE_SQL = ("WITH" + TRUTH_SQL + "SELECT path, lot, image_id, glasses, beard, mustache, blond, light_brown, "
                   "dark_brown, redhead, gray_blue, long, short, bald FROM truth")

ATTRIBUTE_COUNTS_SQL = ("WITH" + TRUTH_SQL + "SELECT attr, count(*)::BIGINT AS n, "
                        "(SELECT count(*) FROM truth_lines)::BIGINT AS total FROM truth_lines GROUP BY attr")

TRUTH_CLASSES_SQL = ("WITH" + TRUTH_SQL + "SELECT path, lot, image_id, glasses, beard, mustache, color, "
                     "hair_cls AS hair, known_color, known_hair FROM truth_cls")
