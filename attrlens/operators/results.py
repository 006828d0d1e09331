"""Prediction CSV files of earlier runs, read into one typed table.

The files come as whole bodies, each with its own column order, so Spark
expressions cut a body into records and a record into fields.  A comma or
line break counts only where the quotes before it are balanced; a doubled
quote closes and reopens its field, so it needs no rule of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrlens import spec

ALWAYS = ("filename", *spec.BINARY_TASKS)
INDICES = ("color", "hair")
FLAGS = (*spec.COLOR_CLASSES, *spec.HAIR_CLASSES)

_RECORD = r'([^"\n]*+(?:"[^"]*+(?:"|\z)[^"\n]*+)*+)(?:\n|\z)'
_FIELD = r',([^",]*+(?:"[^"]*+(?:"|\z)[^",]*+)*+)'
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _records(body: Column) -> Column:
    """Records of a CSV text without its empty lines; the first is the header."""
    text = F.regexp_replace(body, "^\ufeff", "")
    lines = F.transform(F.regexp_extract_all(text, F.lit(_RECORD), 1), lambda r: F.regexp_replace(r, r"\r\z", ""))
    return F.filter(lines, lambda r: r != "")


def _fields(record: Column) -> Column:
    """Unquoted fields of one record."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.replace(F.regexp_replace(f, r'^"|"\z', ""), F.lit('""'), F.lit('"'))).otherwise(f))


def _with_header(files: DataFrame) -> DataFrame:
    """Adds the records, the header's names and the names that the file lacks."""
    parsed = files.select("path", _records(F.col("body")).alias("records")).withColumn(
        "header", F.coalesce(_fields(F.get("records", F.lit(0))), F.array().cast("array<string>")))
    lacking = lambda names: F.array_except(F.array(*map(F.lit, names)), F.col("header"))
    # A file that names some flags is one of flags.
    has_flags = F.arrays_overlap(F.array(*map(F.lit, FLAGS)), F.col("header"))
    classes = F.when((F.size(lacking(INDICES)) == 0) | (F.size(lacking(FLAGS)) == 0), F.array().cast("array<string>")) \
        .when(has_flags, lacking(FLAGS)).otherwise(lacking(INDICES))
    return parsed.withColumns({"missing": F.concat(lacking(ALWAYS), classes), "by_flags": F.size(lacking(FLAGS)) == 0})


def incomplete_results(files: DataFrame) -> DataFrame:
    """Files that lack a needed column, with the names that are missing."""
    return _with_header(files).where(F.size("missing") > 0).select("path", "missing")


def import_results(files: DataFrame) -> DataFrame:
    """One row per record of every complete file: path, row_no, filename, three scores, color and hair.

    Colour and hair come from the flags where a file has all of them (the
    first greatest flag, a null one counting as 0), else from the indices, if
    whole.  Values that are not numbers are null.
    """
    rows = _with_header(files).where(F.size("missing") == 0).select(
        "path", "header", "by_flags", F.posexplode("records").alias("row_no", "record")).where(F.col("row_no") > 0)
    rows = rows.withColumn("fields", _fields(F.col("record")))

    def text(name: str) -> Column:
        return F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)

    def number(name: str) -> Column:
        value = F.trim(text(name))
        return F.when(value.rlike(_NUMBER), value.try_cast("double"))

    def index(name: str, classes: tuple[str, ...]) -> Column:
        flags = F.array(*[F.coalesce(number(c), F.lit(0.0)) for c in classes])
        first = (F.array_position(flags, F.array_max(flags)) - 1).cast("int")
        whole = F.when(number(name) == F.floor(number(name)), number(name).try_cast("int"))
        return F.when(F.col("by_flags"), first).otherwise(whole).alias(name)

    return rows.select("path", "row_no", text("filename").alias("filename"),
                       *[number(t).alias(t) for t in spec.BINARY_TASKS],
                       index("color", spec.COLOR_CLASSES), index("hair", spec.HAIR_CLASSES))
