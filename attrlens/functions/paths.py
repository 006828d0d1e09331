"""File-name expressions: basename, stem, extension and lot segment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def basename(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def strip_suffix(name: Column) -> Column:
    """Remove the last dot-suffix of the final path segment, if any."""
    return F.regexp_replace(name, r"\.[^./]*$", "")


def extension(name: Column) -> Column:
    """Last dot-suffix of a file name, lower-cased, with its dot; '' if none."""
    return F.lower(F.regexp_extract(name, r"(\.[^./]*)$", 1))


def path_segment(path: Column, index: int) -> Column:
    """1-based '/'-segment of a path, null when absent."""
    return F.try_element_at(F.split(path, "/"), F.lit(index))


def is_png_name(name: Column) -> Column:
    return F.lower(name).endswith(".png")


def is_catalog_file(path: Column, length: Column) -> Column:
    """Usable image file: non-empty and named '*.png' in any letter case."""
    return (length > 0) & is_png_name(basename(path))
