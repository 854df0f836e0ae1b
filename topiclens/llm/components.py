"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges(a, b)`` so that two nodes share ``root``
    exactly when a path links them. Nodes without edges are absent.

    Randomized contraction: in each pass every node joins the neighbour that
    comes first in a random order, if that comes before the node itself, and
    the edges are rewritten between what remains. The graph shrinks by a
    constant factor a pass whatever its shape, so the number of passes grows
    with the logarithm of its size. The order depends on node ids and the pass
    number alone, so recomputed tasks agree.
    """
    steps = []
    left = edges.where("a <> b").select("a", "b")
    while True:
        left = stored(left.distinct(), "component-edges")
        if left.isEmpty():
            break
        order = F.lit(len(steps))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", order).alias("h"), F.col("b"))).alias("m"))
        own = F.struct(F.xxhash64("a", order).alias("h"), F.col("a").alias("b"))
        step = stored(first.select(F.col("a").alias("node"), F.least("m", own)["b"].alias("root")), "component-steps")
        steps.append(step)
        left = (
            left.join(step.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
        )
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)

    def follow(later: DataFrame, step: DataFrame) -> DataFrame:
        onward = later.select(F.col("node").alias("root"), F.col("root").alias("onward"))
        return step.join(onward, "root", "left").select("node", F.coalesce("onward", "root").alias("root"))

    return stored(reduce(follow, reversed(steps)), "components")


def label_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Sum up what tasks found about ``nodes(node, id, copies)``.

    ``links(node, links, root)`` says how many rows a node links with in one
    task, and which node stands for its connected part there. Returns for each
    node the smallest ``id`` of its component and ``n_links``, in which the
    other copies of the node itself count as linked.
    """
    total = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    joined = nodes.join(total, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = joined.groupBy("root").agg(F.min("id").alias("class_id"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return stored(joined.join(smallest, "root").select("node", "class_id", n_links.alias("n_links")), "component-labels")
