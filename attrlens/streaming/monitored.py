"""Scoring stream that reports its own progress, one job per lot.

Every micro-batch of image files leaves three things in the output folder,
each under the batch's number: the scores, how many images of each lot it
found and scored, and a progress line for each of these lots.  A batch that is
run again after a stop overwrites its own, so nothing is lost or counted twice.
Progress lines have the columns of the ``job_events`` table, so all queries on
job progress read them as they are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrlens.operators import images as image_ops
from attrlens.operators import progress, scoring
from attrlens.sources import sinks, store

EVENTS = ("job_id long, seq int, status string, processed long, total long, folder string, message string, "
          "logged_at timestamp")
SCORES = ("job_id long, lot string, filename string, glasses double, beard double, mustache double, color int, "
          "hair int, written_at timestamp")
_COUNTS = "lot string, found long, scored long"
_NO_IMAGE = "no image of this lot can be read"


def _job_id(lot: Column) -> Column:
    return F.pmod(F.xxhash64(lot), F.lit(1 << 62))


def _part(out: str, kind: str, number: int) -> str:
    return f"{out.rstrip('/')}/{kind}/part={number:08d}"


def _parts(spark: SparkSession, out: str, kind: str, schema: str) -> DataFrame:
    """All rows of one kind; none before the first batch."""
    path = f"{out.rstrip('/')}/{kind}"
    empty = spark.createDataFrame([], f"{schema}, part int")
    return spark.read.schema(empty.schema).parquet(path) if sinks.exists(spark, path) else empty


def read_events(spark: SparkSession, out: str) -> DataFrame:
    """The progress log so far, in the columns of ``job_events``."""
    return _parts(spark, out, "events", EVENTS).drop("part")


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """The scores so far, in the columns of ``score_results``."""
    return _parts(spark, out, "scores", SCORES).drop("part")


def _log(lots: DataFrame, out: str, seq: int, status: Column, message: Column) -> None:
    """Writes one line for each of ``lots`` (lot, processed, total)."""
    lots.select(_job_id(F.col("lot")).alias("job_id"), F.lit(seq).alias("seq"), status.alias("status"), "processed", "total",
                F.col("lot").alias("folder"), message.cast("string").alias("message"), F.current_timestamp().alias("logged_at")) \
        .write.mode("overwrite").parquet(_part(out, "events", seq))


def _so_far(spark: SparkSession, out: str, known: DataFrame, before: int | None = None) -> DataFrame:
    """Per lot of ``known`` (lot, n_images): images scored, and those that it has as far as is known.

    Files that turned out not to be images no longer count.
    """
    counts = _parts(spark, out, "counts", _COUNTS)
    counts = counts if before is None else counts.where(F.col("part") < before)
    summed = counts.groupBy("lot").agg(F.sum("found").alias("found"), F.sum("scored").alias("scored"))
    found, scored = (F.coalesce(c, F.lit(0)) for c in ("found", "scored"))
    return known.join(summed, "lot", "left").select(
        "lot", scored.alias("processed"), (F.greatest("n_images", found) - found + scored).alias("total"))


def run(spark: SparkSession, folder: str, name: str, weights: dict[str, np.ndarray], out: str,
        files_per_trigger: int | None = 1, batch_size: int = 64) -> None:
    """Scores all images of the table ``name`` in ``folder`` that earlier runs into ``out`` haven't scored.

    Each lot's job is logged as queued, then as running after every batch that
    holds some of its images, and at last as done; a lot without a readable
    image ends as an error.  If the run fails, the lots that aren't finished
    get an error line with the reason, and the next run goes on from there.
    """
    source, pattern = store.stream_source(spark, folder, name)
    stored = spark.read.option("pathGlobFilter", pattern).parquet(source)
    usable = image_ops.catalog(stored.drop("content")).groupBy("lot").agg(F.count(F.lit(1)).alias("n_images"))
    known = stored.select("lot").distinct().join(usable, "lot", "left").fillna(0, ["n_images"])
    # Reading names and sizes once a run is enough to tell how far each lot is.
    known.write.mode("overwrite").parquet(f"{out.rstrip('/')}/known")
    known = spark.read.parquet(f"{out.rstrip('/')}/known")
    if not sinks.exists(spark, _part(out, "events", 0)):
        nothing = F.lit(0).cast("long")
        _log(known.select("lot", nothing.alias("processed"), nothing.alias("total")), out, 0, F.lit("queued"), F.lit(None))

    def score(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        images = image_ops.catalog(batch).select("lot", "filename", "content")
        # The batch may be one file, so its rows are dealt to all task slots.
        dealt = images.repartition(session.sparkContext.defaultParallelism)
        scoring.score_images(dealt, weights, batch_size, spread_rows=False).select(
            _job_id(F.col("lot")).alias("job_id"), "*", F.current_timestamp().alias("written_at")) \
            .write.mode("overwrite").parquet(_part(out, "scores", number))
        scored = session.read.schema(SCORES).parquet(_part(out, "scores", number)).groupBy("lot").agg(F.count(F.lit(1)).alias("scored"))
        images.groupBy("lot").agg(F.count(F.lit(1)).alias("found")).join(scored, "lot", "left").fillna(0, ["scored"]) \
            .select("lot", "found", "scored").write.mode("overwrite").parquet(_part(out, "counts", number))
        active = session.read.schema(_COUNTS).parquet(_part(out, "counts", number)).where("scored > 0")
        _log(_so_far(session, out, known, number + 1).join(active, "lot", "left_semi"), out, 2 * number + 2, F.lit("running"), F.lit(None))

    reasons: list[str] = []

    def score_or_tell(batch: DataFrame, number: int) -> None:
        try:
            score(batch, number)
        except Exception as failure:
            reasons.append(f"{type(failure).__name__}: {failure}")
            raise

    files = store.read_stream(spark, folder, name, files_per_trigger)
    query = files.writeStream.foreachBatch(score_or_tell).option("checkpointLocation", f"{out.rstrip('/')}/checkpoint") \
        .trigger(availableNow=True).start()

    def last() -> int:
        """The number of the line after the last batch."""
        batch = _parts(spark, out, "counts", _COUNTS).agg(F.max("part")).first()[0]
        return 1 if batch is None else 2 * batch + 3

    try:
        query.awaitTermination()
    except Exception as failure:
        _log(_so_far(spark, out, known).where("processed < total"), out, last(), F.lit("error"), F.lit((reasons or [str(failure)])[0][:500]))
        raise
    empty = F.col("total") == 0
    _log(_so_far(spark, out, known), out, last(), F.when(empty, "error").otherwise("done"), F.when(empty, _NO_IMAGE))


def lot_states(spark: SparkSession, out: str) -> DataFrame:
    """Each lot's last state and how many running lines its job has logged."""
    steps = progress.job_progress(read_events(spark, out)).join(
        read_events(spark, out).select("job_id", F.col("folder").alias("lot")).distinct(), "job_id")
    return steps.groupBy("lot").agg(
        F.max(F.struct("seq", "status", "processed", "total", "percent")).alias("last"),
        F.count_if(F.col("status") == "running").alias("n_updates"),
    ).select("lot", "last.status", "last.processed", "last.total", "last.percent", "n_updates")
