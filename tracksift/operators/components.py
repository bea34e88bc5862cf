"""Connected components of a graph of any size, by alternating star operations.

Edges are pairs of longs.  Every step links neighbours to the smallest node
they know; only one minimum per node is computed before anything is joined, so
a node with very many neighbours is summed first and its edges are split as
join skew.  Nothing passes through the driver but a checksum per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.sources.storage import store


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them."""
    links = edges if not both_ways else edges.select(F.inline(F.array(
        F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )))
    least = store(
        links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least-neighbours"
    )
    moved = links.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("a"), F.col("m").alias("b"))
    return store(moved.where("a != b").distinct(), "component-edges")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge to another; root is the smallest node reachable."""
    a, b = edges.columns
    down = store(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), "component-edges"
    )
    seen = _checksum(down)
    while seen[0]:
        down = _stars(_stars(down, both_ways=True), both_ways=False)
        now = _checksum(down)
        if now == seen:
            break
        seen = now
    nodes = down.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(nodes.select(F.col("root").alias("node"), "root").distinct())
