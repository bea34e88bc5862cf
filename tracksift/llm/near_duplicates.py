"""Groups of near-duplicate documents: sketches, banding, exact verification.

1. Each whole text becomes its set of word shingles.  Texts with equal sets are
   one node from here on, however many copies there are.
2. A node's sketch is cut into bands; nodes that share a band may be similar.
   Linking each node of a band to the band's smallest gives loose groups that
   contain every link.  A pair at the required similarity shares no band with a
   probability of about 3 in a million.
3. The nodes of a loose group are dealt into blocks.  Each block is compared
   with itself and with the group's first block; what then stands outside the
   group's largest part is compared with all blocks.  Only pairs whose full
   sets reach the similarity link, and a comparison returns links that join
   parts, never all pairs.  No task holds more than two blocks.

Defined results: a text without words (or null) has an empty set and no links;
a text with fewer words than a shingle is one shingle; repeated rows are copies
of one another; an empty table gives an empty result.  Keys must be longs; rows
with a null key are grouped too, and count as the largest key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.llm.shingles import BINS, mix, shingle_set, sketches
from tracksift.llm.text import pass_few_texts
from tracksift.operators.components import components
from tracksift.sources.storage import store

SHINGLE_WORDS = 5
PERCENT = 80
BAND_ROWS = 6
BLOCK = 64
MARKED_ROWS = 1 << 18
LAST_KEY = (1 << 63) - 1


def _describe(size: int):
    """Set size, set identity and band keys of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                sets = [shingle_set(t, size) for t in part.column("text").to_pylist()]
                full = [i for i, s in enumerate(sets) if len(s)]
                ids, bands = [None] * len(sets), [None] * len(sets)
                drawn = sketches([sets[i] for i in full])
                keys = np.zeros((len(full), BINS // BAND_ROWS), np.uint64)
                for k in range(BAND_ROWS):
                    keys = mix(keys + drawn[:, k::BAND_ROWS])
                keys = mix(keys + np.arange(keys.shape[1], dtype=np.uint64)).view(np.int64)
                for i, row in zip(full, keys):
                    ids[i] = int(mix(np.array([mix(sets[i]).sum() + np.uint64(len(sets[i]))])).view(np.int64)[0])
                    bands[i] = row
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_key"), part.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(ids, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_key", "text_hash", "n_shingles", "node", "bands"],
                )
    return run


def _load_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                sets = [shingle_set(t, size) for t in part.column("text").to_pylist()]
                drawn = (sketches(sets) & np.uint64(255)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("node", "loose", "block", "blocks")]
                    + [pa.array([x.tobytes() for x in drawn], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["node", "loose", "block", "blocks", "sketch", "shingles"],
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
        drawn = np.stack([np.frombuffer(table.column("sketch")[int(i)].as_buffer(), np.uint8) for i in first])
        sets = [np.frombuffer(table.column("shingles")[int(i)].as_buffer(), np.uint64) for i in first]
        sizes = np.array([len(s) for s in sets])
        share = percent / 100
        # Five standard deviations below the agreement expected at the required similarity.
        enough = BINS * share - 5 * np.sqrt(BINS * share * (1 - share))
        part, found = np.arange(len(nodes)), []
        for i in np.flatnonzero(probe):
            rest = np.flatnonzero(
                (part != part[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
            )
            rest = rest[(drawn[rest] == drawn[i]).sum(1) >= enough]
            if not len(rest):
                continue
            at = np.searchsorted(sets[i], members := np.concatenate([sets[j] for j in rest]))
            shared = sets[i][np.minimum(at, sizes[i] - 1)] == members
            both = np.add.reduceat(shared, np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
            for j in rest[100 * both >= percent * (sizes[rest] + sizes[i] - both)]:
                if part[j] != part[i]:
                    part[part == part[j]] = part[i]
                    found.append((nodes[i], nodes[j]))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    return rows.groupBy("loose", "block", "against").applyInArrow(_links(percent), "a long, b long")


def _exact_links(members: DataFrame, percent: int) -> DataFrame:
    """Links between members of the same loose group that connect all that belongs together."""
    first = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    near = store(_compare(
        members.withColumn("probe", F.lit(True)).withColumn("against", F.lit(0))
        .withColumn("block", F.explode(first)), percent,
    ), "near-links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return near
    parts = components(near).select("node", "root")
    placed = store(
        large.select("node", "loose").join(parts, "node", "left").select("node", "loose", F.coalesce("root", "node").alias("root")),
        "near-parts",
    )
    largest = store(
        placed.groupBy("loose", "root").count().groupBy("loose").agg(
            F.max(F.struct("count", "root")).alias("top"), F.sum("count").alias("all")
        ).select("loose", F.col("top.root").alias("main"), F.ceil((F.col("all") - F.col("top.count")) / BLOCK).cast("int").alias("turns")),
        "near-largest",
    )
    outside = store(
        placed.join(largest, "loose").where("root != main").select(
            "node", F.pmod(F.xxhash64("node", F.lit(1)), "turns").cast("int").alias("turn")
        ), "near-outside",
    )
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    every_turn = F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
    probes = large.join(outside, "node").withColumn("against", F.col("turn")).drop("turn").withColumn("block", every_block)
    others = large.join(largest.where("turns > 0").drop("main"), "loose").withColumn("against", every_turn).drop("turns")
    rest = _compare(
        probes.withColumn("probe", F.lit(True)).unionByName(others.withColumn("probe", F.lit(False))), percent
    )
    return near.unionByName(rest)


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text",
    shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
) -> DataFrame:
    """Per row: key, text_hash, n_shingles and component_id, the smallest key its links reach.

    Two texts link when their sets share at least `percent` of their union.
    """
    pass_few_texts(documents.sparkSession)
    source = documents.select(
        F.coalesce(F.col(key).cast("long"), F.lit(LAST_KEY)).alias("doc_key"),
        F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"),
    )
    described = store(source.mapInArrow(
        _describe(shingle_words), "doc_key long, text_hash long, n_shingles long, node long, bands array<long>"
    ), "near-sketches")
    with_words = described.where("node is not null")
    nodes = store(with_words.groupBy("node").agg(
        F.min(F.struct("doc_key", "text_hash")).alias("copy"), F.first("bands").alias("bands")
    ).select("node", "copy.*", "bands"), "near-nodes")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    heads = store(
        banded.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("other"))
        .where("head != other").select("band", "head"), "near-bands",
    )
    loose = store(components(banded.join(heads, "band").select("node", "head")), "near-loose")
    sizes = store(loose.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "near-sizes")
    dealt = store(
        loose.join(sizes, "root").join(nodes.select("node", "doc_key", "text_hash"), "node").select(
            "node", F.col("root").alias("loose"), "doc_key", "text_hash", "blocks",
            F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"),
        ), "near-dealt",
    )
    members = store(
        _only_marked(source, dealt).join(dealt, ["doc_key", "text_hash"]).select("node", "loose", "block", "blocks", "text").mapInArrow(
            _load_sets(shingle_words), "node long, loose long, block int, blocks int, sketch binary, shingles binary"
        ), "near-members",
    )
    groups = components(_exact_links(members, percent))
    own = nodes.select("node", F.col("doc_key").alias("least"))
    grouped = store(own.join(groups, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root")), "near-groups")
    least = store(grouped.groupBy("root").agg(F.min("least").alias("component_id")), "near-least")
    named = store(grouped.join(least, "root").select("node", "component_id"), "near-named")
    return described.drop("bands").join(named, "node", "left").select(
        F.col("doc_key").alias(key), "text_hash", "n_shingles", F.coalesce("component_id", "doc_key").alias("component_id")
    )


def _hash_slot() -> tuple:
    """Which of MARKED_ROWS rows, and which of its 64 bits, a text's key falls on."""
    hashed = F.xxhash64("doc_key", "text_hash")
    return F.pmod(hashed, F.lit(MARKED_ROWS)), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")


def _only_marked(source: DataFrame, wanted: DataFrame) -> DataFrame:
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


def keep_first(documents: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The input rows, with one row of each group of near-duplicates: that with the smallest key."""
    firsts = near_duplicates(documents, key, text, **options).where(F.col(key) == F.col("component_id"))
    firsts = store(firsts.select(F.col(key).alias("kept_key"), F.col("text_hash").alias("kept_text")).distinct(), "near-firsts")
    rows = documents.select(
        F.struct("*").alias("row"), F.coalesce(F.col(key).cast("long"), F.lit(LAST_KEY)).alias("kept_key"),
        F.xxhash64(text).alias("kept_text"),
    )
    return rows.join(firsts, ["kept_key", "kept_text"], "left_semi").dropDuplicates(
        ["kept_key", "kept_text"]
    ).select("row.*")
