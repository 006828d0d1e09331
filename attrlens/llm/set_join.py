"""Exact join of texts whose sets of word shingles are alike, by keys of small sets and inverted lists of large ones.

Shingles have one order for all texts, with common ones last.  Two sets that
are alike share elements among their first few.  Small sets are joined on pairs
of these, which unlike sets hardly share; there are too many pairs in a large
set, so large sets are found in the inverted lists of single elements.  The
size between the two is the one that costs least on the given texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrlens.llm.common import stage, table, without
from attrlens.llm.components import components
from attrlens.llm.shingles import mix64, shingle_hashes, slices, word_hashes
from attrlens.session import ship_package

# Percent of all their shingles that alike texts share.
MIN_PERCENT = 80
# Slots of the table that tells common shingles, and those that one row of it has.  Its size is the same for any input.
SLOTS, SLOTS_A_ROW = 1 << 22, 1 << 16
# Steps of commonness for each doubling.
STEPS = 8
# No set above this size is treated as small; a set of so many shingles has about a hundred pairs.
LARGEST_SMALL = 64
# Bins that a set's shingles are counted in.
BINS = 256

_SET = "key long, text_id long, size int, node long, first array<long>, n_rare int, scanned double, bins array<tinyint>"


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and hash of every five-word shingle; a shorter text is one shingle."""
    hashes, starts = shingle_hashes(*word_hashes(texts, ascii_case=True))
    return np.repeat(np.arange(len(texts)), np.diff(starts)), hashes


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.int32)
    for batch in batches:
        for _, texts in slices(batch.column("text")):
            np.add.at(counts, _slot(_shingles(texts)[1]), np.int32(1))
    if counts.any():
        # Most rows have small counts, which fit in a byte each.
        rows = [r.astype(np.min_scalar_type(r.max())) for r in counts.reshape(-1, SLOTS_A_ROW)]
        yield pa.record_batch([pa.array(range(len(rows)), pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())], names=["row", "counts"])


def _commonness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By how much each slot exceeds what chance would put there, as a logarithm in one byte."""
    total: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(SLOTS_A_ROW, np.int64))
    for batch in batches:
        for row, counts in zip(batch.column("row").to_pylist(), batch.column("counts")):
            total[row] += np.frombuffer(counts.as_buffer(), f"u{counts.as_buffer().size // SLOTS_A_ROW}")
    levels = []
    for counts in total.values():
        usual = np.median(counts)
        excess = np.maximum(counts - usual - 5 * np.sqrt(usual) - 1, 0)
        levels.append(np.minimum(STEPS * np.log2(1 + excess), 255).astype(np.uint8).tobytes())
    yield pa.record_batch([pa.array(total.keys(), pa.int32()), pa.array(levels, pa.binary())], names=["row", "levels"])


def _common_shingles(texts: DataFrame) -> np.ndarray:
    """Commonness of every slot over all texts."""
    counted = texts.select("text").mapInArrow(_count_slots, "row int, counts binary")
    rows = counted.repartition("row").mapInArrow(_commonness, "row int, levels binary").collect()
    levels = np.zeros((SLOTS // SLOTS_A_ROW, SLOTS_A_ROW), np.uint8)
    for row, of_row in rows:
        levels[row] = np.frombuffer(of_row, np.uint8)
    return levels.ravel()


def _first(size: Column | np.ndarray, percent: int) -> Column | np.ndarray:
    """Of a set's ordered shingles, so many have one that any alike set has among its own first."""
    least = (size * percent + 99) / 100
    return size - (F.floor(least).cast("int") if isinstance(size, Column) else least.astype(np.int64)) + 1


def _sets(batches: Iterator[pa.RecordBatch], levels: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """Size and hash of each text's set, its first shingles in the common order, and how long their lists are, about.

    ``n_rare`` of the first shingles are no more frequent than chance has it.
    ``bins`` has the number of shingles by their last bits, up to 127.
    """
    for batch in batches:
        for start, texts in slices(batch.column("text")):
            text, hashes = _shingles(texts)
            level = levels[_slot(hashes)]
            # By text, then commonness, then hash; equal ones meet.
            order = np.argsort(hashes, kind="stable")
            order = order[np.argsort((text[order] << 8) | level[order], kind="stable")]
            text, hashes, level = text[order], hashes[order], level[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(text)]
            text, hashes, level = text[new], hashes[new], level[new]
            size = np.bincount(text, minlength=len(texts))
            begins = np.cumsum(size) - size
            whole = np.zeros(len(texts), np.uint64)
            np.add.at(whole, text, mix64(hashes))
            place = np.arange(len(text)) - begins[text]
            # One more than needed, for pairs.
            kept = place <= _first(size, percent)[text]
            ends = np.append(0, np.cumsum(np.bincount(text[kept], minlength=len(texts))))
            scanned = np.bincount(text[kept], 2.0 ** (level[kept] / STEPS), len(texts))
            rare = np.bincount(text[kept & (level == 0)], minlength=len(texts))
            bins = np.bincount(text * BINS + (hashes % np.uint64(BINS)).astype(np.int64), minlength=len(texts) * BINS)
            yield pa.record_batch([
                batch.column("key").slice(start, len(texts)), batch.column("text_id").slice(start, len(texts)), pa.array(size, pa.int32()), pa.array(mix64(whole + size.astype(np.uint64)).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[kept].view(np.int64))), pa.array(rare, pa.int32()), pa.array(scanned),
                pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BINS, pa.int32()), pa.array(np.minimum(bins, 127), pa.int8())),
            ], names=["key", "text_id", "size", "node", "first", "n_rare", "scanned", "bins"])


def _largest_small(sets: DataFrame, percent: int) -> int:
    """The size up to which sets are joined on pairs, so that keys made and list entries read are fewest."""
    by_size = {r["size"]: r for r in sets.where(F.col("size") <= 2 * LARGEST_SMALL).groupBy("size").agg(
        F.count(F.lit(1)).alias("n"), F.sum("scanned").alias("scanned")).collect()}

    def cost(border: int) -> float:
        total = 0.0
        for size, r in by_size.items():
            first = int(_first(np.array(size), percent))
            if size <= border:
                total += r["n"] * first * (first + 1) / 2
            if size * 100 >= percent * (border + 1):
                total += r["n"] * first + r["scanned"]
        return total

    return min(range(LARGEST_SMALL + 1), key=cost)


def _postings(sets: DataFrame, border: int, percent: int) -> DataFrame:
    """Keys of all sets: pairs of first shingles up to the border's size, single ones from the size on that can be like a larger set.

    ``place`` is where the key's last shingle is in the set, less one for a pair; ``common`` is whether that shingle is common.
    """
    size, first = F.col("size"), _first(F.col("size"), percent)
    entry = lambda key, place, i: F.struct(key.alias("key"), place.cast("int").alias("place"), (i >= F.col("n_rare")).alias("common"))
    single = F.transform(F.slice("first", 1, first), lambda x, i: entry(x, i, i))
    pairs = F.flatten(F.transform("first", lambda x, i: F.transform(F.slice("first", 1, i), lambda y: entry(F.xxhash64(y, x), i - 1, i))))
    in_lists = sets.where(size * 100 >= percent * (border + 1)).select("node", "size", F.inline(single))
    small = sets.where((size > 1) & (size <= border)).select("node", "size", F.inline(pairs))
    return in_lists.union(small).select("key", "node", "size", "place", "common")


def _lists(sets: DataFrame, border: int, percent: int) -> DataFrame:
    """The postings whose key others have too, each with the earliest of its list as ``lead``.

    Lists of rare shingles are short, so they are sorted out where they meet.
    A common one may be in much of the input; its list is never in one place.
    """
    columns = ["key", "node", "size", "place"]
    lead, of_key = F.min(F.struct("place", "node", "size")), Window.partitionBy("key")
    rare = _postings(sets, border, percent).where("NOT common").select(*columns, F.count(F.lit(1)).over(of_key).alias("n")).where("n > 1")
    common = _postings(sets.where(F.col("n_rare") < F.size("first")), border, percent).where("common").select(columns)
    lists = common.groupBy("key").agg(F.count(F.lit(1)).alias("n"), lead.alias("lead")).where("n > 1")
    return rare.select(*columns, lead.over(of_key).alias("lead")).union(common.join(lists, "key").select(*columns, "lead"))


def _can_be_alike(a: str, b: str, percent: int) -> Column:
    """Whether two sets can share enough, if the key is the first that they share.  Takes prefixes of column names."""
    size_a, size_b = F.col(f"{a}size"), F.col(f"{b}size")
    most = F.least(size_a - F.col(f"{a}place"), size_b - F.col(f"{b}place"))
    return most * (100 + percent) >= (size_a + size_b) * percent


def overlaps(a: pa.Array, b: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shared and all distinct shingles of each pair of texts."""
    pairs, keys, sizes = [], [], np.zeros(len(a), np.int64)
    for texts in (a, b):
        pair, hashes = _shingles(texts)
        # Shingles of other pairs differ.
        distinct, at = np.unique(mix64(hashes + mix64(pair.astype(np.uint64))), return_index=True)
        pairs.append(pair[at])
        keys.append(distinct)
        sizes += np.bincount(pair[at], minlength=len(a))
    pair, key = np.concatenate(pairs), np.concatenate(keys)
    order = np.argsort(key)
    twice = order[1:][key[order][1:] == key[order][:-1]]
    shared = np.bincount(pair[twice], minlength=len(a))
    return shared, sizes - shared


def _alike(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of nodes whose texts share enough.

    Shingles that only one of two sets has are at least as many as their bins
    differ by, which rules out most pairs before any text is moved.
    """

    @F.arrow_udf("boolean")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        found = [np.zeros(0, bool)]
        for first, some in slices(a):
            shared, all_ = overlaps(some, b.slice(first, len(some)))
            found.append(100 * shared >= percent * all_)
        return pa.array(np.concatenate(found))

    binned = lambda side: sets.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("text_id", "size", "bins")))
    apart = F.aggregate(F.zip_with("bins_a", "bins_b", lambda x, y: F.abs(x.cast("int") - y)), F.lit(0), lambda total, x: total + x)
    near = stage(pairs.join(binned("a"), "a").join(binned("b"), "b").where(
        apart * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)).select("a", "b", "text_id_a", "text_id_b"), "near-pairs")
    ids = stage(near.select(F.explode(F.array("text_id_a", "text_id_b")).alias("text_id")).distinct(), "compared-ids")
    compared = stage(texts.join(ids, "text_id").dropDuplicates(["text_id"]), "compared-texts")
    one = lambda side: compared.select(F.col("text_id").alias(f"text_id_{side}"), F.col("text").alias(f"text_{side}"))
    return near.join(one("a"), "text_id_a").join(one("b"), "text_id_b").where(alike("text_a", "text_b")).select("a", "b")


def _links(sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``sets`` that are alike.

    In each list, every set is first compared with the one that has the key
    earliest, so a group of copies costs as many comparisons as it has sets.
    Then only sets that are still in different components are compared with
    each other, unless their sizes and the key's places rule it out.
    """
    members = stage(_lists(sets, _largest_small(sets, percent), percent), "lists")
    led = members.select("*", *(F.col(f"lead.{c}").alias(f"lead_{c}") for c in ("node", "size", "place"))).where(
        (F.col("node") != F.col("lead_node")) & _can_be_alike("", "lead_", percent))
    near = stage(_alike(led.select(F.col("node").alias("a"), F.col("lead_node").alias("b")).distinct(), sets, texts, percent), "links")

    placed = members.drop("lead").join(components(near), "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = stage(placed, "placed")
    split = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("greatest"), F.min("size").alias("smallest")).where(
        "least != greatest").select("key", "smallest")
    # What a set shares with any other of the list is at most what it has from the key on.
    rest = F.col("size") - F.col("place")
    hopeful = placed.join(split, "key").where(rest * (100 + percent) >= (F.col("size") + F.greatest("smallest", rest)) * percent)
    other = hopeful.select("key", *(F.col(c).alias(f"other_{c}") for c in ("node", "size", "place", "component")))
    apart = hopeful.join(other, "key").where(
        (F.col("node") < F.col("other_node")) & (F.col("component") != F.col("other_component")) & _can_be_alike("", "other_", percent))
    return near.union(_alike(apart.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct(), sets, texts, percent))


def alike_components(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = MIN_PERCENT) -> DataFrame:
    """Adds ``n_shingles`` and ``component_id``, the least integer key that a chain of alike texts reaches from a row.

    Texts are alike if the distinct five-word shingles that they share are at
    least ``percent`` of all that they have.  Words stand between blanks, with
    A-Z in lower case; a text under five words is one shingle.  No link
    between texts of different sets is missed, by whatever number of texts.

    Null and empty texts have no shingles and stay alone.  Repeated rows are
    alike; rows without a key follow the others of their component.  Very long
    texts are compared whole.  Columns of these names are replaced.
    """
    docs = without(docs, "n_shingles", "component_id")
    spark = docs.sparkSession
    ship_package(spark)
    text_id = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    source = docs.select(F.col(key).cast("long").alias("key"), text_id.alias("text_id"), F.col(text).alias("text"))
    levels = spark.sparkContext.broadcast(_common_shingles(source))
    sets = stage(source.mapInArrow(lambda b: _sets(b, levels.value, percent), _SET), "sets")
    linked = _links(stage(sets.where("size > 1").dropDuplicates(["node"]), "distinct-sets"), source.select("text_id", "text"), percent)

    of_text = sets.groupBy("text_id").agg(F.first("size").alias("n_shingles"), F.first("node").alias("node"), F.min("key").alias("least"))
    placed = of_text.join(components(linked), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.where("n_shingles > 0").groupBy("component").agg(F.min("least").alias("component_id"))
    found = placed.join(least, "component", "left").select(F.col("text_id").alias("_text"), "n_shingles", "component_id")
    return docs.withColumn("_text", text_id).join(found, "_text").withColumns({
        "n_shingles": F.col("n_shingles").cast("long"), "component_id": F.coalesce("component_id", F.col(key).cast("long"))}).drop("_text")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the least id that a chain of alike documents reaches."""
    return alike_components(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
