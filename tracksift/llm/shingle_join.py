"""Join of documents with nearly equal shingle sets, by prefixes of token combinations.

All sets order their tokens (shingles) alike, the rarest first.  A set that lacks at
most e of its tokens in another must share one of its first e + 1 with it, so only
this prefix is indexed.  Frequent tokens would make long lists there.  They are dealt
into classes instead, and each class is indexed by the combinations of two tokens:
missing all of them takes one missing token less than the class has, so the prefix
grows by one token for each class in use.  Rare tokens are indexed alone.

A set whose prefix is full of tokens that no other set has is done at once.  That is
decided on a fixed part of all tokens (one in SAMPLED by hash), which come first in
the order, so only these are counted; sets with too few of them add others.  Lists are
kept apart by set size, as sets that link are of similar size.

Sets that share a list form loose groups, within which set_links finds the exact links.

Defined results: a text without words (or null) has an empty set and no links; a
text with fewer words than a shingle is one shingle; texts with equal sets count as
one; repeated rows are copies of one another; an empty table gives an empty result.
Keys must be longs; rows with a null key are grouped too and have no key of their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.llm.set_links import exact_links
from tracksift.llm.shingles import mix, shingle_set
from tracksift.operators.components import components
from tracksift.sources.storage import store

SHINGLE_WORDS = 3
PERCENT = 90
#: One token in this many is counted.
SAMPLED = 4
#: Tokens in more sets than this are indexed by combinations.
FREQUENT = 50
#: Stands for a null key while rows are grouped.
LAST_KEY = (1 << 63) - 1


def missing(size, percent: int):
    """How many tokens of a set a linked one may lack."""
    return size - -(-percent * size // 100)


def smallest(percent: int) -> int:
    """Size of the smallest set that links with a different one."""
    return max(1, -(-percent // (100 - percent)))


def classes(percent: int) -> int:
    """Classes of frequent tokens: so few that even the smallest set fills its prefix."""
    return max(0, -(-percent * smallest(percent) // 100) - 1)


def _describe(size: int, percent: int):
    """Identity and size of every text's set with the tokens that its prefix may need."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                nodes, sizes, counted, others = [], [], [], []
                for text in part.column("text").to_pylist():
                    own = shingle_set(text, size)
                    sizes.append(len(own))
                    nodes.append(int(mix(np.array([mix(own).sum() + np.uint64(len(own))])).view(np.int64)[0]) if len(own) else None)
                    if len(own) < smallest(percent):
                        own = own[:0]
                    chosen = own % np.uint64(SAMPLED) == 0
                    few = max(0, missing(len(own), percent) + 1 + classes(percent) - int(chosen.sum()))
                    counted.append(own[chosen].view(np.int64))
                    others.append(own[~chosen][:few].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_key"), part.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                     pa.array(counted, pa.list_(pa.int64())), pa.array(others, pa.list_(pa.int64()))],
                    ["doc_key", "text_hash", "n_shingles", "node", "counted", "others"],
                )
    return run


def signatures(size: int, alone: int, tokens: list[tuple[int, int]], percent: int, frequent: int) -> list[tuple]:
    """What to index of a set: single tokens and pairs of frequent ones.

    alone counts its tokens that no other set has; tokens holds (number of sets, token)
    of the others, with 0 for those that are not counted.
    """
    needed, out, by_class = missing(size, percent) + 1 - alone, [], defaultdict(list)
    for n, token in sorted(tokens, key=lambda t: (t[0] == 0, *t)):
        if needed <= 0:
            break
        if n > frequent and classes(percent):
            own = by_class[(token >> 40) % classes(percent)]
            own.append(token)
            needed -= len(own) > 1
        else:
            out.append((token,))
            needed -= 1
    return out + [tuple(sorted(pair)) for own in by_class.values() for pair in combinations(own, 2)]


def _index(percent: int, frequent: int):
    """List keys of every set: its signatures with its own and the next larger class of sizes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for row in batch.select(["n_shingles", "n_counted", "ns", "tokens"]).to_pylist():
                size, ns = row["n_shingles"], row["ns"]
                alone = row["n_counted"] - sum(n > 0 for n in ns)
                found = signatures(size, alone, list(zip(ns, row["tokens"])), percent, frequent)
                own = int(log(size) / log(100 / percent) + 1e-9)
                pairs = np.array([(s[0], s[-1] if len(s) > 1 else 0) for s in found], np.int64).reshape(-1, 2).view(np.uint64)
                mixed = mix(mix(pairs[:, 0]) + pairs[:, 1])
                keys.append(np.concatenate([mix(mixed + np.uint64(k)) for k in (own, own + 1)]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(keys, pa.list_(pa.int64()))], ["node", "lists"])
    return run


def _loose_groups(described: DataFrame, percent: int, frequent: int) -> DataFrame:
    """node and root of all sets that share a list, directly or through others."""
    sets = described.where(F.size("counted") + F.size("others") > 0).select("node", "n_shingles", "counted", "others").dropDuplicates(["node"])
    sets = store(sets.withColumn("n_counted", F.size("counted")), "distinct-sets")
    shared = store(
        sets.select(F.explode("counted").alias("token")).groupBy("token").agg(F.count("*").alias("n")).where("n > 1"), "shared-tokens"
    )
    key = ["node", "n_shingles", "n_counted"]
    tokens = sets.select(*key, F.explode("counted").alias("token")).join(shared, "token").select(*key, "token", "n")
    uncounted = sets.select(*key, F.explode("others").alias("token")).withColumn("n", F.lit(0).cast("long"))
    lists = store(
        tokens.unionByName(uncounted).groupBy(*key).agg(F.collect_list(F.struct("n", "token")).alias("found"))
        .select(*key, F.col("found.n").alias("ns"), F.col("found.token").alias("tokens"))
        .mapInArrow(_index(percent, frequent), "node long, lists array<long>")
        .select("node", F.explode("lists").alias("list")), "set-lists",
    )
    heads = store(
        lists.groupBy("list").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head != last").select("list", "head"),
        "list-heads",
    )
    return components(lists.join(heads, "list").select("node", "head"))


def join_similar(
    documents: DataFrame, key: str = "doc_id", text: str = "text",
    shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, frequent: int = FREQUENT,
) -> DataFrame:
    """Per row: key, n_shingles and component_id, the smallest key that its links reach.

    Two texts link when their sets share at least `percent` of their union.
    """
    source = documents.select(
        F.coalesce(F.col(key).cast("long"), F.lit(LAST_KEY)).alias("doc_key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")
    )
    described = store(source.mapInArrow(
        _describe(shingle_words, percent),
        "doc_key long, text_hash long, n_shingles long, node long, counted array<long>, others array<long>",
    ), "shingle-sets")
    nodes = store(
        described.where("node is not null").groupBy("node", "n_shingles")
        .agg(F.min("doc_key").alias("least"), F.min(F.struct("doc_key", "text_hash")).alias("copy")), "set-copies",
    )
    loose = _loose_groups(described, percent, frequent).select("node", F.col("root").alias("loose"))
    groups = store(loose.join(nodes, "node").select("node", "loose", "n_shingles", "copy.*"), "loose-groups")
    roots = components(exact_links(source, groups, shingle_words, percent))
    placed = store(
        nodes.join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root")), "set-components"
    )
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(least, "root").select("node", "component_id")
    return described.select("doc_key", "n_shingles", "node").join(named, "node", "left").select(
        F.nullif("doc_key", F.lit(LAST_KEY)).alias(key), "n_shingles",
        F.nullif(F.coalesce("component_id", "doc_key"), F.lit(LAST_KEY)).alias("component_id"),
    )
