"""Mixing of sources to target weights over a tree of domains, languages and sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrlens.llm.common import table, without, words

LEVELS = ("domain", "lang", "source")
# Target weights of tree nodes, by path from the root; siblings that are not named weigh 1.
WEIGHTS = {("crawl",): 1.0, ("curated",): 2.0, ("crawl", "en"): 2.0, ("curated", "en"): 2.0}
# Sources that are bulk crawls; all others are curated collections.
CRAWLS = ("src0",)
MAX_EPOCHS = 2
SEED = 4_099
# Documents that one task orders to find where a source's last, partial epoch ends.
DOCS_PER_CELL = 4_096


def domain_of(source: Column) -> Column:
    return F.when(source.isin(*CRAWLS), "crawl").otherwise("curated")


def _weight(names: list[str], weights: dict[tuple[str, ...], float]) -> Column:
    """Weight of a node at the depth of ``names``."""
    named = [(path, w) for path, w in weights.items() if len(path) == len(names)]
    fits = lambda path: reduce(Column.__and__, (F.col(c) == part for c, part in zip(names, path)))
    return reduce(lambda rest, node: F.when(fits(node[0]), float(node[1])).otherwise(rest), named, F.lit(1.0))


def _share_out(nodes: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Splits each parent's ``_budget`` among its children in proportion to ``_weight``, up to ``_room``.

    What a full child can't take goes to its siblings by their weights.  In
    the order of room per weight the full children come first, and the share
    per weight of the first child with room to spare holds for all after it.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("_room") / F.col("_weight"), name)
    taken = F.coalesce(F.sum("_room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    leveled = nodes.where(F.col("_weight") > 0).withColumn("_level", (F.col("_budget") - taken) / weight_left)
    full = F.col("_level") * F.col("_weight") >= F.col("_room")
    level = F.first(F.when(~full, F.col("_level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return leveled.withColumn("_budget", F.when(full, F.col("_room")).otherwise(level * F.col("_weight"))).drop("_level")


def source_budgets(leaves: DataFrame, budget: float, levels: tuple[str, ...] = LEVELS,
                   weights: dict[tuple[str, ...], float] | None = None, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``budget`` to every leaf of a tree, given the ``tokens`` that it holds.

    The root's budget goes down level by level.  No node gets more than its
    leaves hold in ``max_epochs`` passes, so a shortage is made up by siblings
    first and reaches another branch only if the whole branch is exhausted.
    A node of weight 0 and everything below it is left out.
    """
    levels = list(levels)
    leaves = leaves.withColumn("_room", F.col("tokens") * float(max_epochs)).where(F.col("_room") > 0)
    budgets = leaves.agg(F.least(F.lit(float(budget)), F.sum("_room")).alias("_budget"))
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("_room").alias("_room")).withColumn("_weight", _weight(path, weights or {}))
        nodes = nodes.join(budgets, path[:-1]) if depth > 1 else nodes.crossJoin(F.broadcast(budgets))  # one row
        budgets = _share_out(nodes, path[:-1], path[-1]).select(*path, "_budget")
    return leaves.drop("_room").join(budgets.withColumnRenamed("_budget", "budget"), levels)


def mix(docs: DataFrame, budget_share: float = 1.0, levels: tuple[str, ...] = LEVELS,
        weights: dict[tuple[str, ...], float] | None = None, max_epochs: float = MAX_EPOCHS,
        seed: int = SEED, key: str = "doc_id", tokens: str = "n_tokens") -> DataFrame:
    """Rows of ``docs`` that the mix takes, with ``epochs``, how often it takes each.

    The budget is ``budget_share`` of all tokens.  A source whose budget is
    several times its size is taken whole that many times; the rest is the
    longest prefix within the budget of the order that the seed gives the next
    epoch.  Prefixes are found from the token sums of cells of that order, so a
    source with a third of all rows is never ordered in one task.

    A null level counts as ``unknown``.  Rows without tokens are taken when the
    prefix passes them.  Repeated rows are separate rows; ``epochs`` is replaced.
    """
    docs = without(docs, "epochs")
    names = [f"_level{i}" for i in range(len(levels))]
    keyed = docs.withColumns({n: F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for n, c in zip(names, levels)})
    leaves = keyed.groupBy(*names).agg(F.sum(tokens).alias("tokens"), F.count(F.lit(1)).alias("_rows"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = source_budgets(leaves, total * budget_share, tuple(names), weights, max_epochs).select(
        *names, F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("_whole"), "tokens", "budget",
        F.ceil(F.col("_rows") / DOCS_PER_CELL).alias("_cells"))
    plan = plan.withColumn("_rest", F.greatest(F.col("budget") - F.col("_whole") * F.col("tokens"), F.lit(0.0))).drop("tokens", "budget")

    order = F.xxhash64(F.lit(seed), F.col("_whole"), F.col(key))
    planned = keyed.join(plan, names).withColumn("_order", F.shiftrightunsigned(order, 11))
    planned = planned.withColumn("_cell", F.floor(F.col("_order") / float(1 << 53) * F.col("_cells")))
    # Dealt by cell, not by source: a source's rows must not meet in one task.
    planned = planned.repartition(*names, "_cell")
    cells = planned.groupBy(*names, "_cell").agg(F.sum(tokens).alias("_sum"))
    earlier = Window.partitionBy(*names).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(*names, "_cell", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*names, "_cell").orderBy("_order", key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.col("_before") + F.sum(tokens).over(within)
    taken = planned.join(cells, [*names, "_cell"]).withColumn(
        "epochs", (F.col("_whole") + (reached <= F.col("_rest")).cast("int")).cast("int"))
    return taken.where("epochs > 0").select(*(F.col(f"`{c}`") for c in docs.columns), "epochs")


def with_tree(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that place a document in the tree and its size in words."""
    return docs.withColumns({"domain": domain_of(F.col("source")), "n_tokens": F.size(words(F.col("text"))).cast("long")})


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training mix of the corpus' own size takes, and how often."""
    docs = with_tree(table(spark, folder, "documents").select("doc_id", "lang", "source", "text"))
    return mix(docs.drop("text"), weights=WEIGHTS)
