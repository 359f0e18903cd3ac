"""Connected components of a graph of any size and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewake.llm.tables import written


def _to_minimum(edges: DataFrame) -> DataFrame:
    """For edges (a, b), add the smallest of a and all its b as ``least``."""
    least = edges.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("least"))
    return edges.join(least, "a")


def connected(edges: DataFrame, most_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Large-star and small-star steps in turn link each node's neighbours to the
    smallest of them, until only stars are left. A step needs per-node minima
    and equi-joins only, so a node with very many neighbours can be split.
    """
    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges, before = written(edges.select("a", "b").filter("a <> b").distinct(), "edges"), None
    for _ in range(most_rounds):
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        large = _to_minimum(both(edges)).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
        small = _to_minimum(down)
        edges = written(
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .filter("a <> b").distinct(), "edges")
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
