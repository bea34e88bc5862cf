"""Exact links between shingle sets that were found to be possible neighbours.

The sets of a group are dealt into blocks of bounded size.  Each block is compared
with itself and with the group's first block; what then stands outside the group's
largest part is compared with all blocks.  Sets that already belong together are
not compared again, and a comparison returns links that join parts, never all pairs.

Every set has a bitmap with one bit for each of its members' hashes.  Two sets differ
in at least as many members as their bitmaps in bits, which rules out most pairs
without any loss; the others are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.llm.shingles import shingle_set
from tracksift.operators.components import components
from tracksift.sources.storage import store

#: Set members in a block: 2 MB.
BLOCK = 1 << 18
BITS = 2048
MARKED_ROWS = 1 << 18


def _hash_slot() -> tuple:
    """Which of MARKED_ROWS rows, and which of its 64 bits, a text's key falls on."""
    hashed = F.xxhash64("doc_key", "text_hash")
    return F.pmod(hashed, F.lit(MARKED_ROWS)), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")


def only_marked(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop most rows that `wanted` doesn't name before their texts are shuffled.

    The marks are bits in a table of at most MARKED_ROWS rows, whatever the data's
    size; rows that share a bit by chance pass, and the join after this drops them.
    """
    row, bit = _hash_slot()
    marks = wanted.groupBy(row.alias("mark_row")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("marks")
    )
    return source.withColumn("mark_row", row).join(F.broadcast(marks), "mark_row").where(
        F.getbit("marks", bit) == 1
    ).drop("mark_row", "marks")


def _bitmap(members: np.ndarray) -> bytes:
    bits = np.zeros(BITS, bool)
    bits[(members >> np.uint64(20)) % np.uint64(BITS)] = True
    return np.packbits(bits).tobytes()


def _load(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                sets = [shingle_set(t, size) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("node", "loose", "block", "blocks")]
                    + [pa.array([_bitmap(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["node", "loose", "block", "blocks", "bits", "shingles"],
                )
    return run


def _links(percent: int):
    """Links that join the parts of one comparison: `probe` rows against all rows."""
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        _, first, again = np.unique(nodes, return_index=True, return_inverse=True)
        probe = np.zeros(len(first), bool)
        np.logical_or.at(probe, again, table.column("probe").to_numpy(zero_copy_only=False))
        nodes = nodes[first]
        bits = np.stack([np.frombuffer(table.column("bits")[int(i)].as_buffer(), np.uint64) for i in first])
        sets = [np.frombuffer(table.column("shingles")[int(i)].as_buffer(), np.uint64) for i in first]
        sizes = np.array([len(s) for s in sets])
        part, found = np.arange(len(nodes)), []
        for i in np.flatnonzero(probe):
            rest = np.flatnonzero(
                (part != part[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
            )
            apart = np.bitwise_count(bits[rest] ^ bits[i]).sum(1, dtype=np.int64)
            rest = rest[(100 + percent) * apart <= (100 - percent) * (sizes[rest] + sizes[i])]
            while len(rest):
                # A few at a time, since a link may settle the others.
                now, rest = rest[:64], rest[64:]
                at = np.searchsorted(sets[i], members := np.concatenate([sets[j] for j in now]))
                shared = sets[i][np.minimum(at, sizes[i] - 1)] == members
                both = np.add.reduceat(shared, np.cumsum(sizes[now]) - sizes[now], dtype=np.int64)
                for j in now[100 * both >= percent * (sizes[now] + sizes[i] - both)]:
                    if part[j] != part[i]:
                        part[part == part[j]] = part[i]
                        found.append((nodes[i], nodes[j]))
                rest = rest[part[rest] != part[i]]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    return rows.groupBy("loose", "block", "against").applyInArrow(_links(percent), "a long, b long")


def exact_links(source: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between sets of the same group that connect all that belongs together.

    source has doc_key, text_hash and text; groups has node, loose (its group), n_shingles
    and the doc_key and text_hash of one of its texts.
    """
    sizes = store(groups.groupBy("loose").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks")), "set-blocks")
    dealt = store(
        groups.join(sizes, "loose").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")), "sets-dealt"
    )
    members = store(
        only_marked(source, dealt).join(dealt, ["doc_key", "text_hash"]).dropDuplicates(["node"])
        .select("node", "loose", "block", "blocks", "text")
        .mapInArrow(_load(shingle_words), "node long, loose long, block int, blocks int, bits binary, shingles binary"), "sets",
    )
    first = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    near = store(_compare(
        members.withColumn("probe", F.lit(True)).withColumn("against", F.lit(0)).withColumn("block", F.explode(first)), percent,
    ), "set-links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return near
    parts = components(near).select("node", "root")
    placed = store(
        large.select("node", "loose").join(parts, "node", "left").select("node", "loose", F.coalesce("root", "node").alias("root"))
        .join(dealt.select("node", "n_shingles"), "node"), "set-parts",
    )
    of_part = placed.groupBy("loose", "root").agg(F.sum("n_shingles").alias("n"))
    largest = store(
        of_part.groupBy("loose").agg(F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("all"))
        .select("loose", F.col("top.root").alias("main"), F.ceil((F.col("all") - F.col("top.n")) / BLOCK).cast("int").alias("turns")),
        "largest-set-parts",
    )
    outside = store(
        placed.join(largest, "loose").where("root != main").select(
            "node", F.pmod(F.xxhash64("node", F.lit(1)), "turns").cast("int").alias("against")
        ), "sets-outside",
    )
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    every_turn = F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
    probes = large.join(outside, "node").withColumn("block", every_block).withColumn("probe", F.lit(True))
    others = large.join(largest.where("turns > 0").drop("main"), "loose").withColumn("against", every_turn).drop("turns")
    return near.unionByName(_compare(probes.unionByName(others.withColumn("probe", F.lit(False))), percent))
