"""Readers for the stored tables of an image root.

Each raw input is one Parquet table named after its content (image_files,
annotation_files, code_map_files, sidecar_files, score_results, job_events,
model_weights, tracking_runs, tracking_metrics, portrait_files,
portrait_annotations, result_files).  Readers only name the
columns they need so that Parquet column pruning and filter pushdown apply;
in particular ``image_files.content`` is read only by the pixel jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "image_files",
    "annotation_files",
    "code_map_files",
    "sidecar_files",
    "score_results",
    "job_events",
    "model_weights",
    "tracking_runs",
    "tracking_metrics",
    "portrait_files",
    "portrait_annotations",
    "result_files",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.parquet(table_path(root, name))


def image_files(spark: SparkSession, root: str, with_content: bool = False, name: str = "image_files") -> DataFrame:
    cols = ["path", "lot", "modified_at", "length"] + (["content"] if with_content else [])
    return read_table(spark, root, name).select(*cols)


def annotation_files(spark: SparkSession, root: str, name: str = "annotation_files") -> DataFrame:
    return read_table(spark, root, name).select("path", "lot", "modified_at", "body")


def code_map_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "code_map_files").select("file_name", "body")


def sidecar_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sidecar_files").select("path", "body")


def score_results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_results").select(
        "job_id", "lot", "filename", "glasses", "beard", "mustache", "color", "hair", "written_at"
    )


def job_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_events").select(
        "job_id", "seq", "status", "processed", "total", "folder", "message", "logged_at"
    )


def model_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_weights").select("model_id", "name", "shape", "values")


def tracking_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracking_runs").select(
        "run_id", "experiment", "run_name", "status", "start_time", "params", "tags"
    )


def tracking_metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracking_metrics").select("run_id", "key", "step", "value", "logged_at")


def result_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "result_files").select("path", "written_at", "body")
