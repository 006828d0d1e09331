"""Connected components of a table of links, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrlens.llm.common import stage


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named after its least node.

    Every round, each node takes the least name among its own and its
    neighbours', then the name that this one has taken.  So names jump
    along chains, and the rounds grow with the logarithm of a chain's length.
    Each round is written, and only a count returns to the driver.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "components")
    while True:
        near = both.join(names.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        lower = names.join(near, "node").select("node", F.least("component", "near").alias("new"), "component")
        jump = names.select(F.col("node").alias("new"), F.col("component").alias("next"))
        new = stage(lower.join(jump, "new").select("node", F.least("new", "next").alias("component"),
                                                   (F.least("new", "next") < F.col("component")).alias("changed")), "components")
        names = new.select("node", "component")
        if not new.where("changed").limit(1).count():
            return names
