"""Expressions that parse small delimited text bodies without leaving the JVM.

Annotation files, ground-truth sidecars and code maps are a few lines each.
They are parsed with higher-order array functions on the row itself, so
parsing needs no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^-?[0-9]+\z"
BOM = "﻿"


def int_code(text: Column) -> Column:
    """Integer when the text is an optional minus and digits, else null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def _lines(body: Column) -> Column:
    """Lines of a body split on LF, each with one trailing CR dropped.

    Returns array<struct<line_no:int, line:string>> with 1-based positions that
    count empty lines; empty lines are removed afterwards by the callers.
    """
    raw = F.split(F.regexp_replace(body, "^" + BOM, ""), "\n")
    return F.transform(
        raw,
        lambda line, i: F.struct(
            (i + 1).alias("line_no"),
            F.regexp_replace(line, r"\r\z", "").alias("line"),
        ),
    )


def annotation_lines(body: Column, keys: tuple[str, ...] = ()) -> Column:
    """Cleaned ``key,value`` lines of an annotation body.

    A leading BOM is dropped, empty lines are skipped, only the first two
    comma fields are kept, every double quote is removed and both fields are
    trimmed.  If ``keys`` are given, lines with other keys are left out.
    Result: array<struct<line_no, key, value, code>>.
    """
    kept = F.filter(_lines(body), lambda s: s["line"] != "")

    def clean(text: Column) -> Column:
        return F.trim(F.replace(text, F.lit('"'), F.lit("")))

    # A lambda computes an expression each time it names it, so parts and values that are named again get a step of their own.
    split = F.transform(kept, lambda s: F.struct(s["line_no"].alias("line_no"), F.split(s["line"], ",", 3).alias("parts")))
    keyed = F.transform(split, lambda s: F.struct(
        s["line_no"].alias("line_no"), clean(s["parts"][0]).alias("key"), F.try_element_at(s["parts"], F.lit(2)).alias("rest")))
    if keys:
        keyed = F.filter(keyed, lambda s: s["key"].isin(*keys))
    valued = F.transform(keyed, lambda s: F.struct(
        s["line_no"].alias("line_no"), s["key"].alias("key"), clean(F.coalesce(s["rest"], F.lit(""))).alias("value")))
    return F.transform(valued, lambda s: F.struct(
        s["line_no"].alias("line_no"), s["key"].alias("key"), s["value"].alias("value"), int_code(s["value"]).alias("code")))


def first_code(lines: Column, key: str) -> Column:
    """Code of the first line with this key (null if none or not a code)."""
    hits = F.filter(lines, lambda s: s["key"] == F.lit(key))
    return F.try_element_at(hits, F.lit(1))["code"]


def _strip_ws(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def sidecar_lines(body: Column) -> Column:
    """Parsed ``attr;value`` lines of a ground-truth sidecar.

    Lines are split on LF, a trailing CR dropped, whitespace trimmed and empty
    lines skipped; the text is split at the first ';'.  Result:
    array<struct<line_no, attr, val>>, val null when not an integer.
    """
    trimmed = F.transform(
        _lines(body), lambda s: F.struct(s["line_no"].alias("line_no"), _strip_ws(s["line"]).alias("line"))
    )
    kept = F.filter(trimmed, lambda s: s["line"] != "")

    def parse(s: Column) -> Column:
        line = s["line"]
        has_sep = F.instr(line, ";") > 0
        attr = F.when(has_sep, _strip_ws(F.substring_index(line, ";", 1))).otherwise(line)
        rest = F.when(has_sep, _strip_ws(F.regexp_replace(line, "^[^;]*;", "")))
        return F.struct(s["line_no"].alias("line_no"), attr.alias("attr"), int_code(rest).alias("val"))

    return F.transform(kept, parse)


def last_value(lines: Column, attr: str) -> Column:
    """Value of the last line naming ``attr`` (null if none)."""
    hits = F.filter(lines, lambda s: s["attr"] == F.lit(attr))
    return F.try_element_at(hits, F.lit(-1))["val"]
