"""Exact 0-based ranks, seeded shuffles, splits, folds and batches at scale.

A window ordered over a whole group puts the group in one task, and a lot
may hold a third of all files.  ``exact_rank`` instead cuts the ordered key
space into ranges from a bounded sample, counts rows per (group, range),
prefix-sums that small count table and adds a ``row_number`` inside each
range.  Ranks are exact whatever the ranges are; the ranges only bound how
many rows one task sorts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrlens import session

# Rows one task should rank at most; the number of ranges follows from it.
ROWS_PER_RANGE = 2_000_000
# Sample rows drawn per range boundary.
SAMPLES_PER_RANGE = 20


def _with_range_index(df: DataFrame, key_col: str, out_col: str, bounds: list) -> DataFrame:
    """Adds the number of boundaries <= key, by binary search over a literal array.

    One projection per search step keeps each expression small.
    """
    if not bounds:
        return df.withColumn(out_col, F.lit(0))
    key_type = df.schema[key_col].dataType
    arr = F.array(*[
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(b, key_type.fields)]) for b in bounds
    ])
    out = df.withColumn(out_col, F.lit(0))
    step = 1 << len(bounds).bit_length()
    while step >= 1:
        probe = F.col(out_col) + step
        hit = F.coalesce(F.try_element_at(arr, probe) <= F.col(key_col), F.lit(False))
        out = out.withColumn(out_col, F.when(hit, probe).otherwise(F.col(out_col)))
        step >>= 1
    return out


def exact_rank(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    rank_col: str = "rank",
    size_col: str | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
    seed: int = 7,
) -> DataFrame:
    """Adds ``rank_col``: the exact 0-based position of each row within its group.

    ``order_cols`` are ascending sort expressions.  All of them cut the
    ranges, so many rows of one name still spread.  Rows that tie on every
    order column get distinct but arbitrary ranks.  ``size_col``, if given,
    receives the group's row count.  The input is computed once and
    checkpointed, since the counts, the sample and the ranks all read it.
    """
    session.work_dir(df.sparkSession)
    order = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)]
    keyed = df.withColumn("_k", F.struct(*[F.col(g) for g in group_cols], *order)).checkpoint()
    n = keyed.count()
    n_ranges = math.ceil(n / max(rows_per_range, 1))
    bounds: list = []
    if n_ranges > 1:
        fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / max(n, 1))
        sample = [r["_k"] for r in keyed.select("_k").sample(False, fraction, seed).orderBy("_k").collect()]
        if sample:
            step = len(sample) / n_ranges
            picks = [tuple(sample[min(len(sample) - 1, int(round(i * step)))]) for i in range(1, n_ranges)]
            bounds = list(dict.fromkeys(picks))  # already in Spark's sort order
    ranged = _with_range_index(keyed, "_k", "_r", bounds)

    counts = ranged.groupBy(*group_cols, "_r").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group_cols).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, "_r",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
        *([F.sum("_c").over(Window.partitionBy(*group_cols)).alias(size_col)] if size_col else []),
    )
    joined = ranged.join(offsets, [*group_cols, "_r"], "inner")
    within = Window.partitionBy(*group_cols, "_r").orderBy("_k")
    out = joined.withColumn(rank_col, F.col("_off") + F.row_number().over(within) - 1)
    return out.drop("_r", "_off", "_k")


def seeded_key(key: Column, seed: int) -> Column:
    """Seeded pseudo-random sort key: md5 of 'seed:key', independent of partitioning."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def holdout_split(df: DataFrame, key: str, val_ratio: float = 0.2, seed: int = 42, **kw) -> DataFrame:
    """Adds ``split``: exactly floor((1 - val_ratio) * n) rows 'train', the rest 'val'."""
    ranked = exact_rank(df, [], [seeded_key(F.col(key), seed), F.col(key)], size_col="_n", **kw)
    n_train = F.floor((1.0 - val_ratio) * F.col("_n"))
    return ranked.withColumn("split", F.when(F.col("rank") < n_train, "train").otherwise("val")).drop("rank", "_n")


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42, **kw) -> DataFrame:
    """Adds ``fold`` in 0..k-1 with sizes q+1 for the first n mod k folds and q for the rest."""
    ranked = exact_rank(df, [], [seeded_key(F.col(key), seed), F.col(key)], size_col="_n", **kw)
    n = ranked.select(F.max("_n")).first()[0] or 0
    if n < k:
        raise ValueError(f"{n} rows cannot fill {k} folds")
    q, m = divmod(n, k)
    r = F.col("rank")
    big = m * (q + 1)
    fold = F.when(r < big, (r / (q + 1)).cast("int")).otherwise((F.lit(m) + ((r - big) / q).cast("int")).cast("int"))
    return ranked.withColumn("fold", fold.cast("int")).drop("rank", "_n")


def fold_column(df: DataFrame, key: str, k: int = 5, seed: int = 42, **kw) -> Column:
    """The folds of ``assign_folds`` as an expression of ``key``, so that wide rows get them without a join.

    Folds are ranges of the seeded order, so the first key of each tells them
    apart.  Rows with equal keys share a fold.
    """
    place = F.struct(seeded_key(F.col(key), seed).alias("h"), F.col(key).alias("k"))
    folds = assign_folds(df.select(key), key, k, seed, **kw)
    starts = folds.where("fold > 0").groupBy("fold").agg(F.min(place).alias("s")).select("s.h", "s.k").collect()
    later = [(place >= F.struct(F.lit(h).alias("h"), F.lit(first).alias("k"))).cast("int") for h, first in starts]
    return sum(later, F.lit(0))


def sample_exact(df: DataFrame, key: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows drawn without replacement by seeded key order.

    Spark plans this as a bounded top-n (each task keeps n candidates).
    """
    return df.orderBy(seeded_key(F.col(key), seed), F.col(key)).limit(n)


def natural_key(name: Column) -> Column:
    """Binary-sortable natural-order key of a name.

    The lower-cased name is cut into runs of ASCII digits and of other
    characters.  A digit run becomes 0x01, its significant-digit count (5
    digits), the digits without leading zeros and the leading-zero count (3
    digits); a text run becomes 0x02, the text and 0x00.  Comparing keys then
    compares digit runs by value (fewer leading zeros first), puts digit runs
    before text runs and a prefix name first.
    """
    runs = F.regexp_extract_all(F.lower(name), F.lit("([0-9]+|[^0-9]+)"), 1)

    def encode(run: Column) -> Column:
        stripped = F.regexp_replace(run, "^0+", "")
        zeros = F.length(run) - F.length(stripped)
        digit = F.concat(F.lit("\x01"), F.lpad(F.length(stripped).cast("string"), 5, "0"), stripped,
                         F.lpad(zeros.cast("string"), 3, "0"))
        return F.when(run.rlike("^[0-9]"), digit).otherwise(F.concat(F.lit("\x02"), run, F.lit("\x00")))

    return F.array_join(F.transform(runs, encode), "")
