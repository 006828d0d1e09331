"""Near-duplicate texts by ProbMinHash signatures of even and weighted shingles, banding and verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrlens.llm.common import stage, table, without
from attrlens.llm.components import components
from attrlens.llm.shingles import mix64, shingle_hashes, slices, word_hashes
from attrlens.session import ship_package

MIN_SIMILARITY = 0.8
# Texts that are 0.8 alike share a band with a chance of 1 - (1 - 0.8 ** 5) ** 25, or 0.99995.
BANDS, BAND_ROWS = 25, 5
REGISTERS = BANDS * BAND_ROWS
# One bit of each of so many registers sketches a text.  Of two texts that are 0.8 alike a tenth of
# the bits differ, give or take 19.2; five times that more are still compared.
SKETCH_BITS, MAX_DIFFERING = 4096, 506
# Texts of up to so many distinct shingles keep them beside the sketch, and are told apart by them.
SHORT_TEXT = 64
_ELEMENT_BITS = 40


def _weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, element and count of each distinct five-word shingle of every text, ordered by text and element."""
    hashes, starts = shingle_hashes(*word_hashes(texts))
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts))
    keyed = np.sort(text << np.uint64(_ELEMENT_BITS) | hashes >> np.uint64(64 - _ELEMENT_BITS))
    first = np.flatnonzero(np.append(True, keyed[1:] != keyed[:-1])) if len(keyed) else np.zeros(0, int)
    distinct = keyed[first]
    return ((distinct >> np.uint64(_ELEMENT_BITS)).astype(np.int64), distinct & np.uint64((1 << _ELEMENT_BITS) - 1),
            np.diff(np.append(first, len(keyed))))


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int,
               registers: int = REGISTERS) -> np.ndarray:
    """ProbMinHash signature of each text: for every register, the element that arrives there first.

    An element's arrivals are a Poisson process whose rate is its weight; each
    goes to a random register.  An element stops once its next arrival is later
    than all of its text's registers were taken.  Two texts share a register's
    element with their probability Jaccard similarity.
    """
    taken = np.full(n_texts * registers, np.inf)
    holder = np.zeros(n_texts * registers, np.uint64)
    state, time, turn = mix64(element + np.uint64(1)), np.zeros(len(element)), 0
    while len(element):
        turn += 1
        drawn = mix64(state + np.uint64(turn) * np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((drawn >> np.uint64(20)).astype(float) + 1) / (1 << 44)) / weight
        place = text * registers + (mix64(drawn) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(taken, place, time)
        won = taken[place] == time
        holder[place[won]] = element[won]
        going = time < taken.reshape(n_texts, registers).max(1)[text]
        text, element, weight, state, time = (x[going] for x in (text, element, weight, state, time))
    return holder.reshape(n_texts, registers)


def similarities(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Exact Jaccard similarity of the shingle sets of each pair of texts; 1 if both have none."""
    (text_a, element_a, _), (text_b, element_b, _) = _weighted_shingles(a), _weighted_shingles(b)
    keys = np.concatenate([text.astype(np.uint64) << np.uint64(_ELEMENT_BITS) | element
                           for text, element in ((text_a, element_a), (text_b, element_b))])
    keys.sort()
    both = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(_ELEMENT_BITS)).astype(np.int64), minlength=len(a))
    all_ = np.bincount(text_a, minlength=len(a)) + np.bincount(text_b, minlength=len(a)) - both
    return np.where(all_ > 0, both / np.maximum(all_, 1), 1.0)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel().view(np.int64)), rows.shape[1]).cast(pa.list_(pa.int64()))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys of each text, with all shingles weighing the same, then with more weight, by the logarithm, for repeated ones.

    The first match how texts are compared.  Texts that repeat nothing have
    the same keys twice.
    """
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            text, element, count = _weighted_shingles(texts)
            even = signatures(text, element, np.ones(len(count)), len(texts))
            weighted, repeats = even.copy(), np.bincount(text, count > 1, len(texts)) > 0
            some = repeats[text]
            weighted[repeats] = signatures((np.cumsum(repeats) - 1)[text[some]], element[some], 1 + np.log(count[some]), repeats.sum())
            signed = np.stack([even, weighted], 1)
            keys = np.full((len(texts), 2, BANDS), np.arange(BANDS), np.uint64)
            for i in range(BAND_ROWS):
                keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + signed[:, :, i::BAND_ROWS])
            yield pa.record_batch([batch.column("node").slice(first, len(texts)), _lists(keys.reshape(-1, 2 * BANDS))], names=["node", "bands"])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit of every register of each text's signature, with all shingles weighing the same; and a short text's shingles.

    The bit depends on the register too, so that registers with the same
    shingle are independent.
    """
    register = np.arange(SKETCH_BITS, dtype=np.uint64) << np.uint64(_ELEMENT_BITS)
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            text, element, count = _weighted_shingles(texts)
            bits = mix64(signatures(text, element, np.ones(len(count)), len(texts), SKETCH_BITS) | register) & np.uint64(1)
            packed = np.packbits(bits.astype(bool), axis=1).view(np.int64)
            own = np.split(element.view(np.int64), np.searchsorted(text, np.arange(1, len(texts))))
            short = pa.array([e if len(e) <= SHORT_TEXT else None for e in own], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column("node").slice(first, len(texts)), _lists(packed), short], names=["node", "sketch", "shingles"])


def _alike(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Those pairs (a, b) of nodes whose texts are alike."""

    @F.arrow_udf("double")
    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        runs = [similarities(some, b.slice(first, len(some))) for first, some in slices(a)]
        return pa.array(np.concatenate([*runs, np.zeros(0)]))

    one = lambda side: texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}"))
    return pairs.join(one("a"), "a").join(one("b"), "b").where(similarity("text_a", "text_b") >= min_similarity).select("a", "b")


def _differing(a: Column, b: Column) -> Column:
    """Bits that differ between two sketches."""
    return reduce(Column.__add__, (F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH_BITS // 64)))


def _maybe_alike(a: str, b: str, min_similarity: float) -> Column:
    """Whether two texts can be alike: by the shingles of short ones, else by their sketches.  Takes prefixes of column names."""
    one, other = F.col(f"{a}shingles"), F.col(f"{b}shingles")
    both = F.size(F.array_intersect(one, other))
    exact = both + 1e-9 >= min_similarity * (F.size(one) + F.size(other) - both)
    return F.when(one.isNotNull() & other.isNotNull(), exact).otherwise(
        _differing(F.col(f"{a}sketch"), F.col(f"{b}sketch")) <= MAX_DIFFERING)


def _placed(led: DataFrame, links: DataFrame) -> DataFrame:
    """Members of buckets with their ``component`` and ``main``, that of the bucket's leader."""
    named = components(links)
    of = lambda side, name: named.select(F.col("node").alias(side), F.col("component").alias(f"_{name}"))
    return led.join(of("node", "component"), "node", "left").join(of("leader", "main"), "leader", "left").select(
        "band", "node", F.coalesce("_component", "node").alias("component"), F.coalesce("_main", "leader").alias("main"))


def near_duplicate_links(docs: DataFrame, node: str = "node", text: str = "text",
                         min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Links (a, b) that connect all texts that are alike, without listing every pair of a group.

    ``node`` identifies a text; rows of equal texts share it.  First, each
    bucket of texts with an equal band has a leader, the one that shares most
    buckets with others, and each member is compared with it.  An original
    leads its edited copies in this way, and a group costs as many comparisons
    as it has members.  Then each text outside its leader's component, a stray,
    is compared with a random member of that component in every bucket.  What
    is still astray is compared with all members of its buckets that other
    components hold, if their sketches or, of short texts, their shingles are
    near enough.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(node).alias("node"), F.col(text).alias("text"))
    signed = stage(texts.mapInArrow(_sign, "node long, bands array<long>"), "signatures")
    banded = signed.dropDuplicates(["node"]).select("node", F.explode(F.array_distinct("bands")).alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stage(banded.join(shared, "band"), "buckets")

    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    leaders = members.join(reach, "node").groupBy("band").agg(F.max(F.struct("reach", "node"))["node"].alias("leader"))
    led = stage(members.select("band", "node").join(leaders, "band"), "led")
    wanted = stage(texts.join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "compared-texts")
    near = stage(_alike(led.where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct(),
                        wanted, min_similarity), "near-links")

    placed = _placed(led, near)
    guides = placed.where("component = main").groupBy("band").agg(F.min_by("node", F.xxhash64("band", "node")).alias("guide"))
    guided = placed.where("component != main").join(guides, "band").select(F.col("node").alias("a"), F.col("guide").alias("b")).distinct()
    near = stage(near.union(_alike(guided, wanted, min_similarity)), "near-links")

    placed = stage(_placed(led, near), "placed")
    open_ = placed.join(placed.where("component != main").select("band").distinct(), "band")
    sketches = wanted.join(open_.select("node").distinct(), "node", "left_semi").mapInArrow(_sketch, "node long, sketch array<long>, shingles array<long>")
    shared = open_.groupBy("node").agg(F.sort_array(F.collect_set("band")).alias("bands"))
    sketched = stage(open_.join(sketches.join(shared, "node"), "node"), "sketches")
    strays = sketched.where("component != main").select(
        "band", *(F.col(c).alias(f"stray_{c}") for c in ("node", "component", "sketch", "shingles", "bands")))
    # Two strays meet once, not twice; and a pair counts in the first bucket that it shares.
    once = (F.col("component") == F.col("main")) | (F.col("node") < F.col("stray_node"))
    first = F.get(F.array_intersect("bands", "stray_bands"), F.lit(0)) == F.col("band")
    apart = sketched.join(strays, "band").where(
        (F.col("component") != F.col("stray_component")) & once & _maybe_alike("", "stray_", min_similarity) & first)
    rest = apart.select(F.least("node", "stray_node").alias("a"), F.greatest("node", "stray_node").alias("b")).distinct()
    return near.union(_alike(rest, wanted, min_similarity))


def near_duplicate_classes(docs: DataFrame, text: str = "text", min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Adds ``class_id`` to every row: rows have the same one if a chain of alike texts connects them.

    Texts are alike if they share ``min_similarity`` of their distinct
    five-word shingles (Jaccard); words stand between blanks, in lower case,
    and a text under five words is one shingle.
    Equal texts are always alike, so are null and empty ones.  Repeated rows
    stay, and a column named class_id is replaced.
    """
    docs = without(docs, "class_id")
    node = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    linked = near_duplicate_links(docs.where(F.col(text) != "").select(node.alias("node"), text), text=text, min_similarity=min_similarity)
    named = components(linked).withColumnRenamed("node", "_node")
    return docs.withColumn("_node", node).join(named, "_node", "left").withColumn(
        "class_id", F.coalesce("component", "_node")).drop("_node", "component")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
