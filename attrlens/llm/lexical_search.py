"""Ranked lexical search: one automaton of all query terms scans the texts, so that no index of them is needed.

The items that ask are few beside the texts.  Their terms make an Aho-Corasick
automaton, each between two blanks, so that it finds whole terms alone.  A
first scan counts how many texts have each term, a second one scores every text
for every item that shares a term with it.  Tasks return their best texts only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrlens.llm.common import ascii_lower, stage, table
from attrlens.llm.shingles import slices
from attrlens.session import ship_package

TOP = 10
# Terms of items that one automaton holds, about; items with more of them take turns.
TERMS_AT_ONCE = 1 << 20
# Scores that a task adds up at once.
SCORED_AT_ONCE = 1 << 21
# An item's candidates are ranked in so many groups before the best of these meet.
GROUPS = 64

# ASCII characters that stand between terms: all but letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BLANK = 32
_PLAIN = np.array([_BLANK if b < 128 and not chr(b).isalnum() else ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint8)
# Stands for a missing key, which comes before all others.
_NO_KEY = np.iinfo(np.int64).min


def terms(text: Column) -> Column:
    """The terms of a text: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BETWEEN), "")


@dataclass
class Postings:
    """The terms of some items: ``items[starts[t]:starts[t + 1]]`` have term t."""

    terms: list[str]
    starts: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, rows: list, n_items: int) -> Postings:
        """``rows`` are pairs of a term and the number of an item."""
        names = sorted({term for term, _ in rows})
        place = {term: i for i, term in enumerate(names)}
        coded = np.unique(np.array([place[term] * n_items + item for term, item in rows], np.int64))
        return cls(names, np.searchsorted(coded, np.arange(len(names) + 1) * n_items), coded % n_items)

    def automaton(self) -> ahocorasick.Automaton:
        """Finds every term between blanks; bytes stand for characters."""
        found = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            found.add_word(f" {term.encode().decode('latin-1')} ", i)
        found.make_automaton()
        return found


def _scan(automaton: ahocorasick.Automaton, n_terms: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text, and text, term and count of every term of the automaton that a text has."""
    plain = [b" " + t.as_buffer().to_pybytes().translate(_PLAIN.tobytes()) + b" " if t.is_valid else b" " for t in texts]
    joined = b"".join(plain)
    ends = np.cumsum([len(p) for p in plain])
    inside = np.frombuffer(joined, np.uint8) != _BLANK
    begun = np.concatenate([[0], np.cumsum(inside[1:] & ~inside[:-1])])
    lengths = np.diff(begun[ends - 1], prepend=0)
    found = np.fromiter(chain.from_iterable(automaton.iter(joined.decode("latin-1"))) if n_terms else (), np.int64).reshape(-1, 2)
    coded, count = np.unique(np.searchsorted(ends, found[:, 0]) * n_terms + found[:, 1], return_counts=True)
    return lengths, coded // max(n_terms, 1), coded % max(n_terms, 1), count


def _count(batches: Iterator[pa.RecordBatch], postings: Postings) -> Iterator[pa.RecordBatch]:
    """How many texts have each term; as term -1, how many have any, and the terms of all."""
    automaton, n = postings.automaton(), len(postings.terms)
    having, filled, total = np.zeros(n, np.int64), 0, 0
    for batch in batches:
        for _, texts in slices(batch.column("text")):
            lengths, _, term, _ = _scan(automaton, n, texts)
            having += np.bincount(term, minlength=n)
            filled, total = filled + int((lengths > 0).sum()), total + int(lengths.sum())
    used = np.flatnonzero(having)
    yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(having[used], filled)),
                           pa.array(np.append(np.zeros(len(used), np.int64), total))], names=["term", "texts", "total"])


def _best(item: np.ndarray, key: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` rows of each item by score, then key."""
    order = np.lexsort((key, -score, item))
    item = item[order]
    place = np.arange(len(item)) - np.searchsorted(item, item)
    kept = order[place < top]
    return item[place < top], key[kept], score[kept]


def _score(batches: Iterator[pa.RecordBatch], postings: Postings, weights: np.ndarray, n_texts: int, total: int, n_items: int,
           top: int) -> Iterator[pa.RecordBatch]:
    """The best texts of this task for each item."""
    automaton, sizes = postings.automaton(), np.diff(postings.starts)
    best = (np.zeros(0, np.int64),) * 3
    # What a text must reach to be among the best of an item.
    least = np.ones(n_items, np.int64)
    for batch in batches:
        keys = batch.column("key").fill_null(_NO_KEY).to_numpy(zero_copy_only=False)
        for first, texts in slices(batch.column("text")):
            lengths, text, term, count = _scan(automaton, len(postings.terms), texts)
            length = 10 + 90 * lengths * n_texts // total
            gain = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[text]))
            scored = np.cumsum(sizes[term])
            start = 0
            while start < len(text):
                # Whole texts, and at least one.
                end = np.searchsorted(scored, (scored[start - 1] if start else 0) + SCORED_AT_ONCE, "right")
                end = max(np.searchsorted(text, text[min(end, len(text) - 1)]) if end < len(text) else end,
                          np.searchsorted(text, text[start], "right"))
                some, repeats = slice(start, end), sizes[term[start:end]]
                at = np.arange(repeats.sum()) + np.repeat(postings.starts[term[some]] - np.cumsum(repeats) + repeats, repeats)
                pair = np.repeat(text[some], repeats) * n_items + postings.items[at]
                order = np.argsort(pair, kind="stable")
                pair = pair[order]
                new = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
                score = np.add.reduceat(np.repeat(gain[some], repeats)[order], new)
                item = pair[new] % n_items
                good = score >= least[item]
                joined = (item[good], keys[first + pair[new][good] // n_items], score[good])
                best = _best(*(np.concatenate(x) for x in zip(best, joined)), top)
                full = np.flatnonzero(np.bincount(best[0], minlength=n_items) == top)
                least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
                start = end
    yield pa.record_batch([pa.array(best[0]), pa.array(best[1], mask=best[1] == _NO_KEY), pa.array(best[2])], names=["item", "key", "score"])


def _top(found: DataFrame, top: int, *group: Column | str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_first("key")))
    return found.withColumn("rank", place).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """The ``top`` texts of ``docs`` for each row of ``items``: item, rank from 1, the text's integer key, score.

    A text scores, for each distinct term that it shares with the item, more
    the oftener it has the term, the fewer texts have it and the shorter the
    text is (BM25 in integers).  Only scores above 0 count; equal ones go by
    ascending key, a missing key first.

    Null and empty texts have no terms, so they neither find nor are found.
    Rows of ``items`` that share an id are one item.  Rows of ``docs`` that
    share a key stay separate.  Very long texts are scanned whole.  Without
    texts or items the result is empty.  Other columns don't matter.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    asked = stage(items.select(F.col(item).alias("item"), F.explode(terms(F.col(text))).alias("term")).distinct(), "item-terms")
    turns = max(1, math.ceil(asked.count() / TERMS_AT_ONCE))
    results = []
    for turn in range(turns):
        # No more rows than an automaton is to hold, whatever the number of items.
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(turns)) == turn).collect()
        ids = list(dict.fromkeys(r["item"] for r in rows))
        place = {i: n for n, i in enumerate(ids)}
        sent = spark.sparkContext.broadcast(Postings.of([(r["term"], place[r["item"]]) for r in rows], len(ids)))
        counted = texts.select("text").mapInArrow(lambda b, sent=sent: _count(b, sent.value), "term long, texts long, total long")
        having = {t: (n, total) for t, n, total in counted.groupBy("term").agg(F.sum("texts"), F.sum("total")).collect()}
        n_texts, total = having.pop(-1, (0, 0))
        weights = np.zeros(len(sent.value.terms), np.int64)
        for term, (n, _) in having.items():
            weights[term] = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1)))

        def score(batches: Iterator[pa.RecordBatch], sent=sent, weights=weights, n_texts=n_texts, total=total, n=len(ids)) -> Iterator[pa.RecordBatch]:
            return _score(batches, sent.value, weights, n_texts, max(total, 1), n, top)

        found = stage(texts.mapInArrow(score, "item long, key long, score long"), "found-texts")
        best = _top(_top(found, top, "item", F.pmod(F.xxhash64("key"), F.lit(GROUPS))), top, "item")
        names = spark.createDataFrame([(n, i) for i, n in place.items()], f"item long, _id {items.schema[item].dataType.simpleString()}")
        results.append(best.join(F.broadcast(names), "item").select(
            F.col("_id").alias(item), "rank", F.col("key").alias(key), "score"))
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
