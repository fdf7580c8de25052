"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """One row (node, root) for every node of `links` (a, b), with the same
    root exactly for nodes that are connected.

    Every node joins the neighbour that comes first in an order drawn anew
    each round, and the joined nodes' links are carried on. That at least
    halves long chains on average, so rounds grow with the logarithm of the
    longest chain. Every round is stored, so a lost executor costs one step.
    """
    edges = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    joined: list[DataFrame] = []
    while not edges.isEmpty():
        drawn = lambda c: F.struct(F.xxhash64(c, F.lit(len(joined))).alias("draw"), F.col(c).alias("node"))
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(drawn("b")).alias("first"))
        joined.append(stored(
            first.select(F.col("a").alias("node"), F.least("first", drawn("a"))["node"].alias("root")), "joined_nodes"))
        for end in ("a", "b"):
            to = joined[-1].select(F.col("node").alias(end), F.col("root").alias("_root"))
            edges = edges.join(to, end).withColumn(end, F.col("_root")).drop("_root")
        edges = stored(edges.select("a", "b").filter("a <> b").distinct(), "links")
    if not joined:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = joined.pop()
    while joined:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("_last"))
        found = joined.pop().join(later, "root", "left").select("node", F.coalesce("_last", "root").alias("root"))
        found = stored(found, "joined_nodes")
    return found
