"""Connected components of a large graph, by rounds of joins that pull every node to the smallest of its component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.tables import keep


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (all, or just the larger ones) to the smallest node among them and itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("root"))
    linked = edges.join(least, "a")
    if larger_only:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    return linked.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", F.col("root").alias("b"))).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `root` (the smallest node reachable) for every node of `edges` (a, b) that is not its own root."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = keep(_to_smallest(_to_smallest(both, True), False), "components")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
