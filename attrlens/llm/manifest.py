"""Dataset manifest: a Merkle tree over all rows, stored as linked nodes, that tells which rows have changed.

Every row is a leaf, and leaves of one group follow each other by key.  Runs of
eight nodes become one node above, until one is left for each group; these make
a tree of their own in the same way.  To verify a table, a recursive query
climbs from each leaf to the root and folds the row's present digest with the
stored siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrlens.llm.common import stage
from attrlens.operators.ranking import exact_rank

# Nodes that share a parent.
FAN_OUT = 8
# The tree above those of the groups.  A group's tree is named after it, behind an equals sign; that of rows without a group has no name.
_TOP = "/"
_LEAVES = "tree string, pos long, size long, key long, nth int, leaf binary"

# The leaves of a run climb in one row, since they have all siblings above their own run in common.
CLIMB_SQL = """
WITH RECURSIVE climb (run, node, folded, above) AS (
    SELECT node, node, folded, X'' FROM {runs}
    UNION ALL
    SELECT c.run, n.parent,
           transform(c.folded, digest -> unhex(sha2(lower(hex(concat(n.earlier, digest, n.later))), 256))),
           concat(c.above, n.earlier, n.later)
    FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT run, folded, above, root.digest AS root
FROM (SELECT * FROM climb LIMIT ALL) climb JOIN {root} root ON climb.node = root.node
"""


def row_digest(*values: Column) -> Column:
    """SHA-256 of some values, each with its length in bytes before it; a missing one is a dash."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def _text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda a, b: F.concat(a, b))


def _around(digests: Column, i: Column) -> tuple[Column, Column]:
    """The digests before and after place ``i`` of a run, joined."""
    return _joined(F.slice(digests, 1, i)), _joined(F.slice(digests, i + 2, FAN_OUT))


def _fold(*digests: Column) -> Column:
    """SHA-256 of digests, which are joined as text."""
    return F.unhex(F.sha2(_text(F.concat(*digests)), 256))


def _digests(docs: DataFrame, columns: list[str], key: str) -> DataFrame:
    """``docs`` with ``leaf``, its digest, and ``who`` and ``nth``, which tell rows apart.

    Rows that share a key are numbered by their digests; rows without one are told by these.
    """
    leaf = docs.withColumn("leaf", row_digest(*(F.col(f"`{c}`") for c in columns)))
    who = F.coalesce(F.col(key).cast("string"), F.hex("leaf"))
    return leaf.withColumn("who", who).withColumn("nth", F.row_number().over(Window.partitionBy("who").orderBy("leaf")))


def _raise(level: DataFrame, height: int) -> DataFrame:
    """The nodes above ``level``, each with those ``below`` it."""
    below = F.array_sort(F.collect_list(F.struct("pos", "node", "digest"))).alias("below")
    runs = level.groupBy("tree", F.floor(F.col("pos") / FAN_OUT).alias("pos"), F.ceil(F.col("size") / FAN_OUT).alias("size")).agg(below)
    return runs.select("tree", "pos", "size", F.struct("tree", F.lit(height).alias("height"), "pos").alias("node"),
                       _fold(_joined(F.col("below.digest"))).alias("digest"), "below")


def _links(raised: DataFrame) -> DataFrame:
    """A row for each node below: its parent and, joined, the digests of its earlier and its later siblings."""
    earlier, later = _around(F.col("below.digest"), F.col("i"))
    return raised.select(F.posexplode("below").alias("i", "child"), F.col("node").alias("parent"), "below").select(
        "child.node", "parent", earlier.alias("earlier"), later.alias("later"))


def _grow(level: DataFrame, path: str, links_from: int) -> DataFrame:
    """Builds whole trees over ``level`` (tree, pos, size, node, digest) and returns the top node of each.

    Links of nodes from height ``links_from`` on are added to the stored ones.
    """
    tops, height = level.where("size = 1"), 0
    longest = level.agg(F.max("size")).first()[0] or 0
    while longest > 1:
        height, longest = height + 1, -(-longest // FAN_OUT)
        raised = stage(_raise(level.where("size > 1"), height), "manifest-level")
        if height > links_from:
            _links(raised).write.mode("append").parquet(f"{path}/nodes")
        level = raised.drop("below")
        tops = tops.union(level.where("size = 1"))
    return tops


def write_manifest(docs: DataFrame, path: str, columns: list[str], key: str = "doc_id", group: str = "lang") -> None:
    """Stores the Merkle tree of ``docs`` in the new folder ``path``.

    ``columns`` make a row's digest, in this order.  Leaves ascend by the
    integer ``key`` in each ``group``; a missing key or group comes first, and
    rows that share a key go by their digests.  ``path`` gets ``leaves``,
    ``nodes`` (each with its parent and siblings), ``groups`` (the top node of
    each) and ``root``.

    The text itself is read once and not shuffled.  Nulls differ from empty
    texts.  An empty table has no root.
    """
    spark = docs.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _digests(docs, columns, key).select(tree.alias("tree"), F.col(key).cast("long").alias("key"), "nth", "leaf")
    exact_rank(leaves, ["tree"], [F.col("key"), F.col("leaf")], "pos", size_col="size").select(
        "tree", "pos", "size", "key", "nth", "leaf").write.parquet(f"{path}/leaves")

    bottom = spark.read.schema(_LEAVES).parquet(f"{path}/leaves").select(
        "tree", "pos", "size", F.struct("tree", F.lit(0).alias("height"), "pos").alias("node"), F.col("leaf").alias("digest"))
    _links(_raise(bottom.limit(0), 1)).write.parquet(f"{path}/nodes")
    groups = _grow(bottom, path, 1)
    groups.select("tree", "node", "digest").write.parquet(f"{path}/groups")
    groups = exact_rank(spark.read.parquet(f"{path}/groups"), [], [F.col("tree")], "pos", size_col="size")
    root = _grow(groups.select(F.lit(_TOP).alias("tree"), "pos", "size", "node", "digest"), path, 0)
    root.select("node", "digest").write.parquet(f"{path}/root")


def verify(docs: DataFrame, path: str, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Compares every row of ``docs`` with the manifest in ``path``.

    Returns the key; the stored ``leaf``, ``subroot`` (of the row's group) and
    ``root``; ``proof_sha256``, the digest of all siblings on the way from leaf
    to root; ``folded_root``, which follows from the row as it is now; and
    ``verified``, whether that is the stored root.

    A row that has gone has no folded root, a row that is new has no leaf;
    neither is verified.  Of rows that share a key, a change may flag several.
    """
    spark = docs.sparkSession
    stored = spark.read.schema(_LEAVES).parquet(f"{path}/leaves").withColumn("who", F.coalesce(F.col("key").cast("string"), F.hex("leaf")))
    now = _digests(docs, columns, key).select("who", "nth", F.col(key).cast("long").alias("new_key"), F.col("leaf").alias("now"))
    both = stage(stored.join(now, ["who", "nth"], "full_outer"), "manifest-rows")

    # The only leaf of a group is its top node.
    node = F.struct("tree", F.when(F.col("size") == 1, 0).otherwise(1).alias("height"), F.floor(F.col("pos") / FAN_OUT).alias("pos"))
    runs = stage(both.where("leaf IS NOT NULL").groupBy(node.alias("node")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "key", "leaf", "now"))).alias("own")), "manifest-runs")

    def folded(one: Column, i: Column) -> Column:
        earlier, later = _around(F.col("own.leaf"), i)
        return F.when(F.col("node.height") == 0, one["now"]).otherwise(_fold(earlier, one["now"], later))

    climbed = spark.sql(CLIMB_SQL, runs=runs.select("node", F.transform("own", folded).alias("folded")),
                        nodes=spark.read.parquet(f"{path}/nodes"), root=spark.read.parquet(f"{path}/root"))
    groups = spark.read.parquet(f"{path}/groups").select("tree", F.col("digest").alias("subroot"))
    each = runs.select(F.col("node").alias("run"), "node.tree", F.transform("own", lambda x: x.dropFields("now")).alias("own")).join(
        climbed, "run").join(groups, "tree").select("subroot", "root", "own", "folded", "above", F.posexplode("own").alias("i", "one"))
    proof = F.sha2(_text(F.concat(*_around(F.col("own.leaf"), F.col("i")), "above")), 256)
    known = each.select(F.col("one.key").alias(key), _text(F.col("one.leaf")).alias("leaf"), _text(F.col("subroot")).alias("subroot"),
                        _text(F.col("root")).alias("root"), proof.alias("proof_sha256"), _text(F.get("folded", F.col("i"))).alias("folded_root"))
    missing = [F.lit(None).cast("string").alias(c) for c in known.columns[1:]]
    new = both.where("leaf IS NULL").select(F.col("new_key").alias(key), *missing)
    return known.union(new).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
