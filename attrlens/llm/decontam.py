"""Benchmark passages in documents, also reordered ones, found by greedy string tiling."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrlens.llm.common import stage, table
from attrlens.llm.shingles import SHINGLE_WORDS, shingle_hashes, slices, word_hashes
from attrlens.session import ship_package

# Share of a benchmark item's words that tiles must cover.
MIN_COVERAGE = 0.8
# Size of the filter that drops shingles no benchmark item has; it is as large for any benchmark.
FILTER_BITS = 1 << 24

# Pairs of places that are compared at once.
PAIRS = 1 << 20

_SEEDS = "row long, n_words int, at int, seed long"


def _seeds(batches: Iterator[pa.RecordBatch], allowed: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Hash and place of every five-word run of each text, if the filter allows it."""
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            words, bounds = word_hashes(texts, punctuation=False)
            hashes, starts = shingle_hashes(words, bounds)
            kept = np.arange(len(hashes)) if allowed is None else np.flatnonzero(
                allowed[(hashes % np.uint64(FILTER_BITS)).astype(np.int64)])
            text = np.searchsorted(starts, kept, "right") - 1
            rows = batch.column("row").slice(first, len(texts)).take(pa.array(text))
            yield pa.record_batch([rows, pa.array(np.diff(bounds)[text].astype(np.int32)),
                                   pa.array((kept - starts[text]).astype(np.int32)), pa.array(hashes[kept].view(np.int64))],
                                  names=["row", "n_words", "at", "seed"])


def _filter_bits(spark: SparkSession, seeds: DataFrame) -> np.ndarray:
    """One flag per filter slot, gathered as 64-bit words: at most FILTER_BITS / 64 rows."""
    slot = F.col("seed").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = seeds.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int"))).alias("bits")).toPandas()
    packed = np.zeros(FILTER_BITS // 64, np.int64)
    packed[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return np.unpackbits(packed.view(np.uint8), bitorder="little").astype(bool)


def _matches(doc_at: np.ndarray, doc_seed: np.ndarray, item_at: np.ndarray, item_seed: np.ndarray,
             shortest: int) -> Iterator[tuple[int, int, int]]:
    """(-words, place in the document, place in the item) of every run that can't be longer.

    A run keeps its distance between the two places, so the distances are gone
    through in ranges that hold no more than PAIRS pairs of places.
    """
    seeds, doc_seed = np.unique(doc_seed, return_inverse=True)
    shared = np.isin(item_seed, seeds)
    item_at, item_seed = item_at[shared], np.searchsorted(seeds, item_seed[shared])
    if not len(item_at):
        return
    end = int(doc_at.max()) + 1
    places = np.unique(doc_seed * end + doc_at)
    width = max(1, PAIRS // len(item_at))
    for low in range(int(doc_at.min() - item_at.max()), end - int(item_at.min()), width):
        first, last = (np.searchsorted(places, item_seed * end + np.clip(item_at + edge, 0, end)) for edge in (low, low + width))
        n = last - first
        if not n.any():
            continue
        at = np.repeat(item_at, n)
        shift = places[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())] % end - at
        order = np.lexsort((at, shift))
        at, shift = at[order], shift[order]
        starts = np.flatnonzero(np.append(True, (np.diff(shift) != 0) | (np.diff(at) != 1)))
        lengths = np.diff(np.append(starts, len(at))) + shortest - 1
        yield from zip((-lengths).tolist(), (shift + at)[starts].tolist(), at[starts].tolist())


def tiles(doc_at: np.ndarray, doc_seed: np.ndarray, item_at: np.ndarray, item_seed: np.ndarray,
          shortest: int = SHINGLE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two texts from the places and hashes of their runs of ``shortest`` words.

    Returns (place in the document, place in the item, words).  The longest
    match is marked first; what marked words leave of another match competes
    again while it is long enough, so no word is in two tiles.
    """
    matches = list(_matches(doc_at, doc_seed, item_at, item_seed, shortest))
    coverable = len({i + k for n, i in {(n, i) for n, _, i in matches} for k in range(-n)})
    heapq.heapify(matches)
    in_doc, in_item, found = set(), set(), []
    while matches and coverable - len(in_item) >= shortest:
        n, d, i = heapq.heappop(matches)
        free = [k for k in range(-n) if d + k not in in_doc and i + k not in in_item]
        if len(free) == -n:
            found.append((d, i, -n))
            in_doc.update(range(d, d - n))
            in_item.update(range(i, i - n))
            continue
        cuts = np.flatnonzero(np.diff(free) != 1) + 1
        for part in np.split(np.array(free, int), cuts):
            if len(part) >= shortest:
                heapq.heappush(matches, (-len(part), d + int(part[0]), i + int(part[0])))
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE,
                  key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """Benchmark items that documents contain, in any order of their parts.

    Returns (key, item_id, coverage, tiles): ``coverage`` is the share of the
    item's words in tiles, ``tiles`` lists place in the document, place in the
    item and length, in words.  Words are runs of letters and digits in lower
    case.  Texts join the benchmark on hashed runs of five words; a fixed-size
    filter drops runs that no item has before anything is shuffled, whatever
    the size of the benchmark.

    Null and empty texts and empty tables contain nothing; long and repetitive
    texts are compared in parts, and whole.  Keys are cast to integers, and rows
    with a null key are joined as one document.  Items under five words are found
    only as whole documents of these words.  Rows that share a key are joined as one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item).cast("long").alias("row"), F.col(text).alias("text")).where("text is not null")
    known = stage(items.mapInArrow(lambda batches: _seeds(batches, None), _SEEDS), "benchmark-seeds").select(
        "seed", F.struct(F.col("row").alias("item_id"), F.col("n_words").alias("words")).alias("item"), "at").distinct()
    allowed = spark.sparkContext.broadcast(np.packbits(_filter_bits(spark, known)))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _seeds(batches, np.unpackbits(allowed.value).astype(bool))

    found = docs.select(F.col(key).cast("long").alias("row"), F.col(text).alias("text")).mapInArrow(hits, _SEEDS)
    # Places are paired only inside the tiling, since a repetitive text has very many pairs.
    in_item = known.groupBy("seed", "item").agg(F.count(F.lit(1)).alias("n"))
    pairs = found.join(in_item, "seed").groupBy("row", "item").agg(
        F.collect_set(F.struct("at", "seed")).alias("doc_seeds"), F.collect_set(F.struct("seed", "n")).alias("shared"))
    # The places in the item that the document has bound the item's coverage.
    covered = F.aggregate("shared", F.lit(0).cast("long"), lambda n, s: n + s["n"]) * SHINGLE_WORDS
    item_seeds = known.groupBy("item").agg(F.collect_list(F.struct("at", "seed")).alias("item_seeds"))
    pairs = pairs.where(covered >= F.col("item.words") * min_coverage).drop("shared").join(item_seeds, "item")

    @F.arrow_udf("array<struct<doc_at:int,item_at:int,words:int>>")
    def tile(doc_seeds: pa.Array, item_seeds: pa.Array) -> pa.Array:
        out = []
        for sides in zip(doc_seeds, item_seeds):
            places = [side.values.field(name).to_numpy().astype(np.int64) for side in sides for name in ("at", "seed")]
            out.append([dict(zip(("doc_at", "item_at", "words"), t)) for t in tiles(*places)])
        return pa.array(out, pa.list_(pa.struct([("doc_at", pa.int32()), ("item_at", pa.int32()), ("words", pa.int32())])))

    tiled = pairs.select(F.col("row").alias(key), "item.item_id", F.col("item.words").alias("item_words"), tile("doc_seeds", "item_seeds").alias("tiles"))
    words = F.aggregate("tiles", F.lit(0), lambda n, t: n + t["words"])
    return tiled.withColumn("coverage", words / F.col("item_words")).where(F.col("coverage") >= min_coverage).select(
        key, "item_id", "coverage", "tiles")


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    return find_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
