"""One-permutation MinHash fingerprints of texts, and how alike two fingerprints are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrlens.llm.common import let, without, words

SHINGLE_WORDS = 5
# Bins of the one permutation, a power of two; each keeps the low 4 bits of its least hash, one hex digit.
LOG_BINS = 7
BINS = 1 << LOG_BINS
# Chance that two unrelated bins hold the same digit.
CHANCE = 1 / 16


def _shingle_hashes(text: Column) -> Column:
    """Hash of every run of five words; a shorter text is one run, an empty one has none."""
    hashes = lambda hashed: F.when(F.size(hashed) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(hashed) - SHINGLE_WORDS, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(hashed, i + j) for j in range(SHINGLE_WORDS)))))
    return let(F.transform(words(text), lambda w: F.xxhash64(w)), hashes)


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - LOG_BINS).cast("int")


def _least_per_bin(hashes: Column) -> Column:
    """Least hash of each bin that has one.  The bin is the top bits, so sorting puts it first."""
    return let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1)))))


def _densified(least: Column) -> Column:
    """A hash for every bin.

    An empty bin borrows from the first filled one on a path through all bins
    that depends on nothing but the bin's number: its start and its odd step
    are hashes.  So texts that fill the same bins borrow alike, and borrowed
    bins differ in where they look.
    """
    by_bin = lambda filled: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.get(
        least, F.array_position(filled, b).cast("int") - 1))

    def borrow(slots: Column) -> Column:
        def probe(b: Column) -> Column:
            start, step = F.xxhash64(F.lit(1), b), F.xxhash64(F.lit(2), b).bitwiseOR(F.lit(1))
            at = lambda j: F.pmod(F.pmod(start, F.lit(BINS)) + j * F.pmod(step, F.lit(BINS)), F.lit(BINS)).cast("int")
            return F.aggregate(F.sequence(F.lit(1), F.lit(BINS)), F.lit(None).cast("bigint"),
                               lambda found, j: F.coalesce(found, F.get(slots, at(j))))
        return F.transform(slots, lambda h, b: F.coalesce(h, probe(b)))

    return let(let(F.transform(least, _bin), by_bin), borrow)


def fingerprint(text: Column) -> Column:
    """128 hex digits that stand for the set of five-word shingles of a text; empty for a text without words.

    Equal texts have equal fingerprints.
    """
    digits = lambda least: F.when(F.size(least) == 0, "").otherwise(F.array_join(F.transform(
        _densified(least), lambda h: F.substr(F.lit("0123456789abcdef"), h.bitwiseAND(F.lit(15)).cast("int") + 1, F.lit(1))), ""))
    return let(_least_per_bin(_shingle_hashes(text)), digits)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingle sets from their fingerprints, 0 to 1.

    The share of equal digits is corrected for those that are equal by chance.
    Two empty fingerprints are alike (1), an empty and a filled one are not (0).
    """
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substr(a, i, F.lit(1)) == F.substr(b, i, F.lit(1)))) / BINS
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.greatest((same - CHANCE) / (1 - CHANCE), F.lit(0.0)))


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``fingerprint`` of the column ``text``, replacing a column of that name.  A null text counts as empty."""
    return without(docs, "fingerprint").withColumn("fingerprint", fingerprint(F.coalesce(F.col(text), F.lit(""))))
