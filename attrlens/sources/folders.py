"""Readers for raw folders: image lots, annotation files, code maps, truth sidecars, CSV tables.

A raw image root holds the folders the stored tables describe:
``data/<lot>/[sub/]<name>`` images with their ``<stem>.csv`` annotations,
``truth/<lot>/<stem>.csv`` sidecars and a folder of code-map CSVs.  Each
reader returns the layout of the matching stored table (see
``attrlens.sources.tables``), with paths written relative to the parent of
the folder read (``data/<lot>/...``), so every operator runs on raw folders
exactly as on the tables.

The driver lists the lots only.  Tasks walk one lot each and return its files'
names and sizes, which are dealt to all tasks again to read the contents, so
neither file lists nor files pass through the driver.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterator, Sequence
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrlens.functions import paths
from attrlens.session import ship_package

log = logging.getLogger(__name__)

_LISTED = "path string, modified_at timestamp, length long"
# Files that one task lists at once, and bytes of contents that it returns at once.
_LISTED_ROWS, _READ_BYTES = 10_000, 32 << 20


def _open(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder (a local path or a URI that Arrow knows), and the folder's path in it."""
    store, path = FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))
    return store, path.rstrip("/")


def _rows(files: list[FileInfo], root: str) -> pa.RecordBatch:
    """Listed files, with paths written as '<name of root>/<rest>'."""
    above = len(os.path.dirname(root).rstrip("/")) + 1
    return pa.record_batch([
        pa.array([f.path[above:] for f in files], pa.string()),
        pa.array([f.mtime_ns // 1_000 for f in files], pa.timestamp("us", "UTC")),
        pa.array([f.size for f in files], pa.int64())], names=["path", "modified_at", "length"])


def list_files(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """Every file below ``folder`` whose name matches the glob ``pattern``: path, modified_at, length.

    The driver lists ``folder`` itself; tasks walk its subfolders, one each.
    Empty files and names that start with '_' or '.' count like all others.
    A missing folder raises FileNotFoundError.
    """
    ship_package(spark)
    store, root = _open(folder)
    top = store.get_file_info(FileSelector(root))
    matches = lambda f: f.type == FileType.File and (pattern is None or fnmatchcase(f.base_name, pattern))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                waiting, found = [f"{root}/{name}"], []
                while waiting:
                    for entry in store.get_file_info(FileSelector(waiting.pop())):
                        if entry.type == FileType.Directory:
                            waiting.append(entry.path)
                        elif matches(entry):
                            found.append(entry)
                    while len(found) >= _LISTED_ROWS or (found and not waiting):
                        yield _rows(found[:_LISTED_ROWS], root)
                        found = found[_LISTED_ROWS:]

    lots = [(f.base_name,) for f in top if f.type == FileType.Directory]
    direct = [tuple(r.values()) for r in _rows([f for f in top if matches(f)], root).to_pylist()]
    below = spark.createDataFrame(lots, "name string").repartition(max(1, len(lots))).mapInArrow(walk, _LISTED)
    return below.unionByName(spark.createDataFrame(direct, _LISTED)) if direct else below


def with_content(files: DataFrame, folder: str) -> DataFrame:
    """Adds the ``content`` of files that ``list_files`` found in ``folder``."""
    schema = T.StructType([*files.schema.fields, T.StructField("content", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        above = os.path.dirname(root).rstrip("/")
        for batch in batches:
            start, size, contents = 0, 0, []
            for i, path in enumerate(batch.column("path").to_pylist(), 1):
                with store.open_input_stream(f"{above}/{path}") as file:
                    contents.append(file.read())
                size += len(contents[-1])
                if size >= _READ_BYTES or i == len(batch):
                    yield batch.slice(start, i - start).append_column("content", pa.array(contents, pa.binary()))
                    start, size, contents = i, 0, []

    # One lot may hold most files, so only their names are dealt out anew.
    return files.repartition("path").mapInArrow(read, schema)


def _lot_files(rel: DataFrame, recursive: bool) -> DataFrame:
    """Keeps files inside a lot folder (flat: directly inside it) and adds ``lot``."""
    depth = F.size(F.split("path", "/"))
    keep = (depth >= 3) if recursive else (depth == 3)
    return rel.where(keep).withColumn("lot", paths.path_segment(F.col("path"), 2))


def scan_images(spark: SparkSession, folder: str, recursive: bool = True, pattern: str | None = None,
                content: bool = True) -> DataFrame:
    """Files of every lot under ``folder`` in the image-file layout: path, lot, modified_at, length[, content].

    ``recursive`` also lists files in subfolders of a lot (as the Spark
    preprocessing job does); otherwise only files directly inside a lot.
    ``pattern`` is a file-name glob applied while listing, for example
    ``*.[pP][nN][gG]``, so other files are never read; without one every
    file is listed except annotation CSVs.  ``content`` is read only when
    asked for.
    """
    files = list_files(spark, folder, pattern)
    if not pattern:
        files = files.where(paths.extension(paths.basename(F.col("path"))) != ".csv")
    files = _lot_files(files, recursive)
    return (with_content(files, folder) if content else files).select(
        "path", "lot", "modified_at", "length", *(["content"] if content else []))


def scan_texts(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every file under ``folder`` matching ``pattern`` as one row: path (relative), modified_at, body (UTF-8)."""
    return with_content(list_files(spark, folder, pattern), folder).select(
        "path", "modified_at", F.col("content").cast("string").alias("body"))


def scan_annotations(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Annotation CSVs of every lot in the annotation-file layout: path, lot, modified_at, body."""
    return _lot_files(scan_texts(spark, folder, "*.csv"), recursive).select("path", "lot", "modified_at", "body")


def scan_sidecars(spark: SparkSession, folder: str) -> DataFrame:
    """Ground-truth sidecars (``<lot>/<stem>.csv`` under ``folder``) in the sidecar layout: path, body."""
    return _lot_files(scan_texts(spark, folder, "*.csv"), True).select("path", "body")


def scan_code_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Code-map CSVs directly in ``folder`` in the code-map layout: file_name, body."""
    texts = scan_texts(spark, folder, "*.csv")
    return texts.where(F.size(F.split("path", "/")) == 2).select(
        paths.basename(F.col("path")).alias("file_name"), "body")


def list_lots(files: DataFrame) -> DataFrame:
    """Lots that hold at least one file, with their file count (empty folders do not appear)."""
    return files.groupBy("lot").agg(F.count(F.lit(1)).alias("n_files"))


def union_lots(spark: SparkSession, folders: Sequence[str],
               reader: Callable[[SparkSession, str], DataFrame] = scan_images) -> DataFrame:
    """The files of several folders, duplicates kept, each tagged with ``dir_rank`` (its 0-based position).

    A folder that does not exist is skipped with a warning; if none exists
    the union is an error.
    """
    parts = []
    for rank, folder in enumerate(folders):
        try:
            df = reader(spark, folder)
        except FileNotFoundError:
            log.warning("skipping missing folder %s", folder)
            continue
        parts.append(df.withColumn("dir_rank", F.lit(rank)))
    if not parts:
        raise FileNotFoundError(f"none of the folders exists: {list(folders)}")
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A CSV table with a header, columns picked by name and cast to ``schema``.

    Extra columns are ignored and column order does not matter; a missing
    column raises.  Values that do not cast become null.
    """
    wanted = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw = spark.read.option("header", "true").option("enforceSchema", "false").csv(path)
    missing = [f.name for f in wanted.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in wanted.fields])
