"""Streaming label job.

Annotation deliveries are read as a file stream.  A streaming aggregation
keeps, in Spark's checkpointed state store, the newest delivery of every path
(latest modified_at, ties by greatest body), so late and repeated deliveries
are resolved exactly as in the batch job.  Each micro-batch's updated paths
are encoded to labels and upserted into a keyed sink table by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attrlens import spec
from attrlens.functions import paths
from attrlens.operators import labels as ops
from attrlens.sources import store

LABEL_COLUMNS = ("path", "lot", "image_id", *spec.LABEL_FLAGS)


def start(spark: SparkSession, folder: str, pattern: str, code_map: DataFrame, sink: str, checkpoint: str,
          files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Starts the stream over the Parquet files in ``folder`` whose names match ``pattern``."""
    events = store.read_stream(spark, folder, pattern, files_per_trigger).select("path", "lot", "modified_at", "body")
    newest = events.groupBy("path").agg(F.max(F.struct("modified_at", "body", "lot")).alias("d"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        deliveries = batch.select("path", F.col("d.lot").alias("lot"), F.col("d.modified_at").alias("modified_at"),
                                  F.col("d.body").alias("body"))
        coded = ops.with_codes(ops.with_parsed_lines(deliveries, spec.WANTED_KEYS))
        encoded = ops.encode_labels(coded, code_map)
        image_id = paths.strip_suffix(paths.basename(F.col("path")))
        rows = encoded.select("path", "lot", image_id.alias("image_id"), *spec.LABEL_FLAGS)
        store.replace_rows(spark, sink, rows, ["path"], store.stream_id(spark, checkpoint), batch_id)

    writer = newest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_sink(spark: SparkSession, sink: str) -> DataFrame | None:
    return store.read(spark, sink)
