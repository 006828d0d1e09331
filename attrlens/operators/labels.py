"""Annotation files and code maps to label tables.

Plan shape of the label job: one shuffle to keep the newest delivery per
path, then row-local parsing with higher-order array functions and one join
with the code map.  No Python runs in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrlens import spec
from attrlens.functions import paths, text


def latest_deliveries(annotations: DataFrame) -> DataFrame:
    """One row per path: the delivery with the latest modified_at, ties by greatest body."""
    best = annotations.groupBy("path").agg(F.max(F.struct("modified_at", "body", "lot")).alias("d"))
    return best.select("path", F.col("d.lot").alias("lot"), F.col("d.modified_at").alias("modified_at"),
                       F.col("d.body").alias("body"))


def with_parsed_lines(deliveries: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``lines``: cleaned key/value lines of each body, in body order; only those of ``keys`` if given."""
    return deliveries.withColumn("lines", text.annotation_lines(F.col("body"), keys))


def annotation_lines(annotations: DataFrame) -> DataFrame:
    """One row per non-empty line of the newest delivery of every path."""
    parsed = with_parsed_lines(latest_deliveries(annotations))
    return parsed.select("path", "lot", F.explode("lines").alias("l")).select(
        "path", "lot",
        F.col("l.line_no").alias("line_no"),
        F.col("l.key").alias("key"),
        F.col("l.value").alias("value"),
        F.col("l.code").alias("code"),
    )


def with_codes(parsed: DataFrame) -> DataFrame:
    """Adds ``code_<key>``: the first code of each wanted key (null when missing or invalid)."""
    return parsed.select(
        "*", *[text.first_code(F.col("lines"), k).alias(code_col(k)) for k in spec.WANTED_KEYS]
    )


def code_col(key: str) -> str:
    return f"code_{key}"


def annotation_codes(annotations: DataFrame) -> DataFrame:
    """One row per path with the raw code of glasses, facial_hair, hair_color and hair."""
    coded = with_codes(with_parsed_lines(latest_deliveries(annotations), spec.WANTED_KEYS))
    return coded.select(
        "path", "lot", paths.strip_suffix(paths.basename(F.col("path"))).alias("image_id"),
        *[F.col(code_col(k)).alias(k) for k in spec.WANTED_KEYS],
    )


def code_map_table(code_maps: DataFrame) -> DataFrame:
    """Ragged ';' code-map files to one row per (task, source_key, class, code).

    The first line is the header of class names; every later line lists one
    code per class column.  Blank or non-integer cells are ignored and a code
    repeated in a column gives one row.
    """
    source_key = F.create_map(*[F.lit(x) for kv in spec.MAP_SOURCE_KEYS.items() for x in kv])
    lines = F.split(F.regexp_replace(F.col("body"), "\r", ""), "\n")
    by_file = code_maps.select(
        F.regexp_replace("file_name", r"\.csv$", "").alias("task"),
        F.transform(F.split(lines[0], ";"), lambda c: F.trim(c)).alias("header"),
        F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))).alias("rows"),
    )
    cells = by_file.select("task", "header", F.explode("rows").alias("row")).select(
        "task", "header", F.posexplode(F.split("row", ";")).alias("idx", "cell")
    )
    out = cells.select(
        "task",
        F.try_element_at(source_key, F.col("task")).alias("source_key"),
        F.try_element_at(F.col("header"), F.col("idx") + 1).alias("class"),
        text.int_code(F.trim("cell")).alias("code"),
    )
    return out.where(
        F.col("source_key").isNotNull() & F.col("class").isNotNull() & (F.col("class") != "")
        & F.col("code").isNotNull()
    ).distinct()


def encode_labels(coded: DataFrame, code_map: DataFrame) -> DataFrame:
    """Adds the eleven 0/1 flags from the four code columns, by a join on (key, code).

    A flag is 1 iff the task's code is listed in that flag's column; missing
    keys, invalid values and unlisted codes give 0.
    """
    flag_of = {}
    for t in spec.TASKS:
        for map_class, flag in t.flags:
            flag_of[(t.map_task, map_class)] = flag
    flag_map = F.create_map(*[F.lit(x) for (tk, cl), fl in flag_of.items() for x in (f"{tk}/{cl}", fl)])
    long_codes = coded.select(
        "path", F.explode(F.array(*[
            F.struct(F.lit(k).alias("source_key"), F.col(code_col(k)).alias("code")) for k in spec.WANTED_KEYS
        ])).alias("c")
    ).select("path", "c.source_key", "c.code").where(F.col("code").isNotNull())
    hits = long_codes.join(code_map, ["source_key", "code"]).select(
        "path", F.try_element_at(flag_map, F.concat_ws("/", "task", "class")).alias("flag")
    ).where(F.col("flag").isNotNull())
    wide = hits.groupBy("path").agg(
        *[F.max(F.when(F.col("flag") == f, 1)).alias(f) for f in spec.LABEL_FLAGS]
    )
    out = coded.join(wide, "path", "left")
    return out.select(*coded.columns, *[F.coalesce(F.col(f), F.lit(0)).alias(f) for f in spec.LABEL_FLAGS])


def build_labels(annotations: DataFrame, code_map: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label table: one row per annotation path with the eleven flags.

    ``keep`` names extra delivery columns to carry (for example modified_at).
    """
    coded = with_codes(with_parsed_lines(latest_deliveries(annotations), spec.WANTED_KEYS))
    encoded = encode_labels(coded, code_map)
    image_id = paths.strip_suffix(paths.basename(F.col("path")))
    return encoded.select(
        "path", "lot", image_id.alias("image_id"), F.concat(image_id, F.lit(".png")).alias("filename"),
        *keep, *spec.LABEL_FLAGS,
    )


def class_distribution(labels: DataFrame) -> DataFrame:
    """Count and percentage of label rows per class within each task.

    All fourteen classes appear, with n = 0 when empty.  Binary tasks count
    rows per flag value; colour and hair count rows with the class flag set,
    and the percentage denominator is the task's sum of n, so rows with no
    class set are left out.  A zero denominator gives a null percentage.
    """
    sums = labels.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.col(f).cast("long")).alias(f) for f in spec.LABEL_FLAGS],
    )
    entries = []
    for t in spec.TASKS:
        if t.kind == "binary":
            flag = F.coalesce(F.col(t.name), F.lit(0))
            counts = [("0", F.col("_rows") - flag), ("1", flag)]
        else:
            counts = [(c, F.coalesce(F.col(c), F.lit(0))) for c in t.classes]
        total = sum((n for _, n in counts[1:]), counts[0][1])
        for cls, n in counts:
            entries.append(F.struct(
                F.lit(t.name).alias("task"), F.lit(cls).alias("class"), n.cast("long").alias("n"),
                F.try_divide(n.cast("double") * 100.0, total.cast("double")).alias("pct"),
            ))
    return sums.select(F.inline(F.array(*entries)))


def unmapped_codes(codes: DataFrame, code_map: DataFrame) -> DataFrame:
    """Codes present in annotation files but listed in no column of a task's map."""
    listed = code_map.select("task", "code").distinct()
    per_task = codes.select(
        "path", F.explode(F.array(*[
            F.struct(F.lit(task).alias("task"), F.col(key).alias("code"))
            for task, key in spec.MAP_SOURCE_KEYS.items()
        ])).alias("c")
    ).select("path", "c.task", "c.code").where(F.col("code").isNotNull())
    missing = per_task.join(listed, ["task", "code"], "left_anti")
    return missing.groupBy("task", "code").agg(F.count_distinct("path").alias("n_files"))


def annotation_key_profile(lines: DataFrame) -> DataFrame:
    """Per cleaned key: line and file counts, repeats and non-integer values."""
    per_file = lines.groupBy("key", "path").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("code").isNull()).alias("bad")
    )
    return per_file.groupBy("key").agg(
        F.sum("n").cast("long").alias("n_lines"),
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("n") > 1).alias("n_repeated"),
        F.sum("bad").cast("long").alias("n_invalid"),
    ).withColumn("wanted", F.col("key").isin(*spec.WANTED_KEYS))


def sidecar_bodies(labels: DataFrame) -> DataFrame:
    """One eleven-line ``flag;value`` body per label row, keyed by the label's path without its first folder."""
    body = F.concat(*[F.concat(F.lit(f + ";"), F.col(f).cast("string"), F.lit("\n")) for f in spec.LABEL_FLAGS])
    return labels.select(
        F.regexp_replace("path", "^[^/]*/", "").alias("rel_path"),
        body.alias("body"),
    )
