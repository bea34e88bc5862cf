"""Ranked search of documents by the words they share with a query, exact to the last place.

Spark deals the documents out; every task indexes its own in shards of bounded
size and keeps the best answers to each query, which a window merges.  In a shard
each term has a posting list with the points it adds to a document (its impact).

A query's terms are taken in pairs.  For each pair the shard holds the list of
documents with both terms and the most points that any document gets from the two
together.  That joint maximum is mostly less than the sum of both terms' own
maxima, so the sum over pairs bounds a document's score more tightly.  Pairs that
cannot lift a document among the best even together are left until last, and only
for documents that the other pairs have found and that may still win.

Queries go out in blocks of ITEMS_AT_ONCE, so what every task holds of them is
bounded; statistics come from all documents.

Defined results: terms are runs of ASCII letters, digits and all characters beyond
ASCII, with A-Z in lower case; a null text has none; documents without a common
term are no answer; equal scores go to the smaller key; repeated documents are rows
of their own, repeated queries are answered once; rows with a null key take no
part; an empty table gives an empty result.  Keys must be longs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksift.sources.storage import store

ITEMS_AT_ONCE = 5000
SHARD_DOCUMENTS = 20_000
#: How a document's length dampens its points, in hundredths: a fixed part and one relative to the mean length.
FIXED, RELATIVE = 10, 90

_APART = bytes(b for b in range(128) if not chr(b).isalnum())
_LETTERS = bytes.maketrans(_APART, b" " * len(_APART))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    # bytes.lower() knows ASCII letters only.
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).lower().split()


def weight(documents: int, holding: int) -> int:
    """A term's weight by the number of documents that hold it."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def _count_terms(vocabulary: dict[bytes, int]):
    """Every document's length, and how often it holds each term of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, times = [], [], []
            for text in batch.column("text").to_pylist():
                found = terms(text)
                ids = np.fromiter(map(vocabulary.get, found, repeat(-1)), np.int32, len(found))
                ids, n = np.unique(ids[ids >= 0], return_counts=True)
                sizes.append(len(found))
                held.append(ids.tobytes())
                times.append(n.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_key"), pa.array(sizes, pa.int64()), pa.array(held, pa.binary()), pa.array(times, pa.binary())],
                ["doc_key", "n_terms", "held", "times"],
            )
    return run


def _numbers(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.int32) for x in column]


def _count_holding(vocabulary: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for held in _numbers(batch.column("held")):
                total[held] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])
    return run


class Shard:
    """Posting lists of some documents by term, and of term pairs with their joint maxima."""

    def __init__(self, keys, damping, held, times, weights):
        self.keys = keys
        at = np.repeat(np.arange(len(keys)), [len(x) for x in held])
        term, tf = np.concatenate(held), np.concatenate(times).astype(np.int64)
        points = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * damping[at]))
        order = np.argsort(term, kind="stable")
        self.at, self.points = at[order], points[order]
        self.begin = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        used = np.flatnonzero(np.diff(self.begin))
        if len(used):
            self.most[used] = np.maximum.reduceat(self.points, self.begin[used])
        self.pairs = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.begin[term], self.begin[term + 1])
        return self.at[own], self.points[own]

    def pair(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Documents with both terms, their points from both, and the most any document gets from the two."""
        if (a, b) not in self.pairs:
            (at_a, by_a), (at_b, by_b) = self.postings(a), self.postings(b)
            both, i, j = np.intersect1d(at_a, at_b, assume_unique=True, return_indices=True)
            joint = by_a[i] + by_b[j]
            self.pairs[a, b] = both, joint, max(joint.max(initial=0), self.most[a], self.most[b])
        return self.pairs[a, b]

    def add(self, term: int, documents: np.ndarray, scores: np.ndarray) -> None:
        """Add a term's points to the scores of some documents, in ascending order."""
        at, points = self.postings(term)
        i = np.minimum(np.searchsorted(at, documents), len(at) - 1)
        scores += np.where(at[i] == documents, points[i], 0)

    def search(self, wanted: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """The k best of earlier answers (rows of score and key) and this shard's documents."""
        wanted = wanted[self.most[wanted] > 0]
        if not len(wanted):
            return best
        wanted = np.sort(wanted)
        wanted = wanted[np.argsort(-self.most[wanted], kind="stable")].tolist()
        groups = [tuple(sorted(wanted[i:i + 2])) for i in range(0, len(wanted), 2)]
        bounds = [self.pair(*g)[2] if len(g) == 2 else self.most[g[0]] for g in groups]
        order = np.argsort(bounds, kind="stable")
        upto = np.cumsum(np.array(bounds)[order])

        # The fullest list of the strongest pair gives k scores to start from.
        seeds, joint, _ = self.pair(*groups[order[-1]]) if len(groups[order[-1]]) == 2 else (np.empty(0, np.int64),) * 2 + (0,)
        seeds = np.sort(seeds[np.argsort(-joint, kind="stable")[:k]])
        scores = np.zeros(len(seeds), np.int64)
        for term in wanted if len(seeds) else ():
            self.add(term, seeds, scores)
        known = np.sort(np.concatenate([best[0], scores]))
        floor_ = known[-k] if len(known) >= k else 1

        late = int(np.searchsorted(upto, floor_, side="left"))  # these pairs together stay below
        found = np.zeros(len(self.keys), np.int64)
        for i in order[late:]:
            for term in groups[i]:
                at, points = self.postings(term)
                found[at] += points
        documents = np.flatnonzero((found > 0) & (found + (upto[late - 1] if late else 0) >= floor_))
        scores = found[documents]
        for i in range(late - 1, -1, -1):
            for term in groups[order[i]]:
                self.add(term, documents, scores)
            alive = scores + (upto[i - 1] if i else 0) >= floor_
            documents, scores = documents[alive], scores[alive]
        rows = np.concatenate([best, np.stack([scores, self.keys[documents]])], 1)
        return rows[:, np.lexsort((rows[1], -rows[0]))[:k]]


def _search(items: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, length: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty((2, 0), np.int64) for _ in items]
        for batch in batches:
            for a in range(0, len(batch), SHARD_DOCUMENTS):
                part = batch.slice(a, SHARD_DOCUMENTS)
                damping = FIXED + RELATIVE * part.column("n_terms").to_numpy() * documents // length
                shard = Shard(
                    part.column("doc_key").to_numpy(), damping, _numbers(part.column("held")), _numbers(part.column("times")), weights
                )
                best = [shard.search(wanted, found, k) for (_, wanted), found in zip(items, best)]
        for (item, _), (score, key) in zip(items, best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), item)), pa.array(key), pa.array(score)], ["item", "doc_key", "score"])
    return run


def _answers(texts: DataFrame, queries: list[tuple[int, str]], k: int) -> DataFrame:
    """Every partition's best answers to one block of queries."""
    spark, vocabulary = texts.sparkSession, {}
    items = [
        (key, np.array(sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms(text)}), np.int64)) for key, text in queries
    ]
    indexed = store(texts.mapInArrow(_count_terms(vocabulary), "doc_key long, n_terms long, held binary, times binary"), "term-counts")
    documents, length = indexed.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    # At most one row for each term of the block's queries.
    counts = indexed.select("held").mapInArrow(_count_holding(len(vocabulary)), "term long, n long").groupBy("term").sum("n").collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holding in counts:
        weights[term] = weight(documents, holding)
    rows = "item long, doc_key long, score long"
    if not counts:
        return spark.createDataFrame([], rows)
    with_terms = indexed.where("n_terms > 0 and doc_key is not null")
    return store(with_terms.mapInArrow(_search(items, weights, documents, length, k), rows), "search-answers")


def search(
    documents: DataFrame, items: DataFrame, k: int = 10,
    key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The k documents with the highest scores above 0 for every item: item key, rank, document key and score."""
    texts = documents.select(F.col(key).cast("long").alias("doc_key"), F.col(text).alias("text"))
    asked = store(
        items.select(F.col(item_key).cast("long").alias("item"), F.col(item_text).alias("text")).dropna().distinct(), "search-items"
    )
    blocks = -(-asked.count() // ITEMS_AT_ONCE)
    found = documents.sparkSession.createDataFrame([], "item long, doc_key long, score long")
    for block in range(blocks):
        queries = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        found = found.unionByName(_answers(texts, [tuple(q) for q in queries], k))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_key), "rank", F.col("doc_key").alias(key), "score"
    )
