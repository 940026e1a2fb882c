"""Connected components of a graph of links, by repeated contraction.

Each round points every node at its smallest neighbour, shortens the pointers
until they reach their roots, and contracts the links to links between roots.
The links shrink at least by half each round. Every pass is a join or an
aggregate with map-side combining, its result is written to the shared
checkpoint folder, and joins read those tables directly, so that adaptive
execution can split a hub that most nodes link to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeboard.llm.staging import staged


def _pointers_to_roots(parents: DataFrame) -> DataFrame:
    """Replace each parent by its own parent until nothing changes."""
    while True:
        upper = parents.select(F.col("node").alias("_parent"), F.col("parent").alias("_grand"))
        shorter = staged(
            parents.join(upper, parents["parent"] == upper["_parent"], "left").select(
                "node",
                F.coalesce("_grand", "parent").alias("parent"),
                (F.coalesce("_grand", "parent") != F.col("parent")).alias("_moved"),
            ),
            "pointers",
        )
        if shorter.where("_moved").isEmpty():
            return shorter.drop("_moved")
        parents = shorter.drop("_moved")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, root)`` per linked node; ``root`` is the smallest node it can reach.

    Nodes may have any orderable type. Links from a node to itself or with a
    null end are ignored, repeated links count once, and no links give an
    empty table.
    """
    edges = staged(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "links")
    roots: DataFrame | None = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min("other").alias("_low"))
        parents = staged(nearest.select("node", F.least("node", "_low").alias("parent")), "parents")
        parents = _pointers_to_roots(parents)
        if roots is None:
            roots = parents.withColumnRenamed("parent", "root")
        else:
            moved = parents.select(F.col("node").alias("root"), F.col("parent").alias("_up"))
            roots = staged(
                roots.join(moved, "root", "left").select("node", F.coalesce("_up", "root").alias("root")), "roots"
            )
        left = parents.select(F.col("node").alias("a"), F.col("parent").alias("_a"))
        right = parents.select(F.col("node").alias("b"), F.col("parent").alias("_b"))
        edges = staged(
            edges.join(left, "a").join(right, "b").where("_a != _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct(),
            "links",
        )
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
