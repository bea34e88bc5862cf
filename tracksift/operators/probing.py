"""Groups of client addresses that request nearly the same failing paths.

Scanners spread over many addresses share most of the paths they try.  Addresses
with exactly the same paths count as one set from the start.  The others are found
through an inverted index: a set's paths are ordered from the rarest to the most
frequent, and two sets similar enough must share one of the first few.

A popular path may list very many sets.  They are first compared with one set of the
list only, which settles nearly all members of a large campaign; then just those that
stand outside the list's largest part are compared with the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksift.operators.components import components
from tracksift.sources.storage import store

LEAST_PATHS = 5
PERCENT = 80


def _shared_at_least(size: Column, percent: int) -> Column:
    """How many members of a set of this size must be shared."""
    return F.ceil(size * percent / 100)


def _similar(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that share enough of their union, checked in full."""
    of_a = members.select(F.col("node").alias("a"), F.col("size").alias("size_a"), "path")
    of_b = members.select(F.col("node").alias("b"), F.col("size").alias("size_b"), "path")
    shared = pairs.join(of_a, "a").join(of_b, ["b", "path"]).groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("both"))
    return shared.where(100 * F.col("both") >= percent * (F.col("size_a") + F.col("size_b") - F.col("both"))).select("a", "b")


def _fits(size: str, other: str, percent: int) -> Column:
    return (100 * F.col(size) >= percent * F.col(other)) & (100 * F.col(other) >= percent * F.col(size))


def probing_groups(events: DataFrame, least_paths: int = LEAST_PATHS, percent: int = PERCENT) -> DataFrame:
    """Addresses in groups of two or more: src_ip, group_id, group_size and probed_paths.

    A group is connected by pairs that share at least `percent` of their failing
    (4xx) paths; addresses with fewer than least_paths of them take no part.
    """
    probes = store(events.where(F.col("status_code").between(400, 499)).select("src_ip", "path").distinct(), "failing-paths")
    hashes = [F.bit_xor(F.xxhash64("path", F.lit(k))) for k in (1, 2)]
    addresses = probes.groupBy("src_ip").agg(F.count(F.lit(1)).alias("size"), F.struct(*hashes).alias("content"))
    addresses = store(
        addresses.where(F.col("size") >= least_paths).select("src_ip", "size", F.xxhash64("size", "content").alias("node")), "probing-addresses"
    )
    first = addresses.groupBy("node", "size").agg(F.min("src_ip").alias("src_ip"))
    members = store(probes.join(first, "src_ip").select("node", "size", "path"), "probe-sets")

    holders = members.groupBy("path").agg(F.count(F.lit(1)).alias("holders"))
    rarest = Window.partitionBy("node").orderBy("holders", "path")
    index = store(
        members.join(holders, "path").withColumn("place", F.row_number().over(rarest))
        .where(F.col("place") <= F.col("size") - _shared_at_least(F.col("size"), percent) + 1).select("path", "node", "size"), "path-index",
    )
    heads = index.groupBy("path").agg(F.min(F.struct("node", "size")).alias("head"))
    with_head = index.join(heads, "path").select(F.col("head.node").alias("a"), F.col("node").alias("b"), "size", F.col("head.size").alias("other"))
    near = store(_similar(with_head.where("a != b").where(_fits("size", "other", percent)).select("a", "b").distinct(), members, percent), "probe-links")

    parts = components(near)
    placed = store(index.join(parts, "node", "left").select("path", "node", "size", F.coalesce("root", "node").alias("part")), "path-index-parts")
    largest = placed.groupBy("path", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("path").agg(F.max(F.struct("n", "part")).alias("main"))
    outside = placed.join(largest, "path").where("part != main.part").select(
        "path", F.col("node").alias("other_node"), F.col("size").alias("other"), F.col("part").alias("other_part")
    )
    left = placed.join(outside, "path").where("part != other_part").where(_fits("size", "other", percent)).select(
        F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")
    ).distinct()
    groups = components(near.unionByName(_similar(left, members, percent)))
    grouped = store(addresses.join(groups, "node", "left").select("src_ip", "size", F.coalesce("root", "node").alias("root")), "probing-groups")
    named = grouped.groupBy("root").agg(F.min("src_ip").alias("group_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return grouped.join(named, "root").select("src_ip", "group_id", "group_size", F.col("size").alias("probed_paths"))
