"""Streaming scoring of image files.

Rows of the image-file table are read as a file stream.  Each micro-batch
keeps the usable PNG files, runs them through the fused decode, crop,
resize and network stage with broadcast weights, and merges the scores into a
table keyed by path.  An image that arrives again, changed, replaces its row;
of several deliveries the last modified one counts, in whatever order they
arrive.  The file source's checkpoint records which table files were
consumed, so a restart or a rerun scores only files added since the last run,
and a batch that runs twice leaves the same rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from attrlens.operators import images as image_ops
from attrlens.operators import scoring
from attrlens.sources import store

SCORE_COLUMNS = ("lot", "filename", "path", "glasses", "beard", "mustache", "color", "hair")


def start(spark: SparkSession, folder: str, pattern: str, weights: dict[str, np.ndarray], sink: str,
          checkpoint: str, files_per_trigger: int | None = 1, batch_size: int = 64,
          available_now: bool = True) -> StreamingQuery:
    """Starts scoring the Parquet image-file tables in ``folder`` whose names match ``pattern``."""
    files = store.read_stream(spark, folder, pattern, files_per_trigger) \
        .select("path", "lot", "modified_at", "length", "content")

    def score(batch: DataFrame, number: int) -> None:
        # A table file may be one large row group; hash-spread its rows over all task slots.
        cat = image_ops.catalog(batch).select("path", "lot", "filename", "modified_at", "content") \
            .repartition(spark.sparkContext.defaultParallelism, "path")
        scored = scoring.score_images(cat, weights, batch_size, spread_rows=False).select(*SCORE_COLUMNS, "modified_at")
        store.upsert_latest(spark, sink, scored, ["path"], ["modified_at"])

    writer = files.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_sink(spark: SparkSession, sink: str) -> DataFrame | None:
    return store.read(spark, sink)
