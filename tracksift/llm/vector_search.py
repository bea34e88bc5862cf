"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments; of each only the mean and the deviation from it
are kept.  The inner product of two vectors is at most that of their segment
means plus that of their deviations, so a few numbers per vector rule out most
pairs.  Candidates are bounded coarse to fine, and exact products are computed
for the survivors alone.

Queries are a stated part of the table and go out in blocks of bounded size;
the vectors themselves are never shuffled, whatever their number.  Each task
keeps the best of its own vectors per query, and a window merges them.

Defined results: vectors that are null or hold null, non-finite or a different
number of components take no part; equal scores go to the smaller id; repeated
ids are rows of their own but never answer a query with their own id; an empty
table gives an empty result.  Components are whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (1, 4, 16)
QUERIES_AT_ONCE = 8192
#: Queries and vectors compared at a time: 8 MB for a number of every pair.
QUERY_BLOCK = 1024
VECTOR_BLOCK = 1024
#: Components of surviving pairs multiplied at a time: 32 MB an array.
COMPONENTS_AT_ONCE = 1 << 22
#: Survivors are multiplied pair by pair where they are at most this share of a block.
FEW = 1 / 16
#: Sums below this are exact in double precision.
EXACT = 1 << 53


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled segment means and deviations, whose inner product bounds that of the vectors."""
    parts = np.array_split(np.arange(vectors.shape[1]), min(segments, vectors.shape[1]))
    out = []
    for part in parts:
        own = vectors[:, part]
        mean = own.mean(1)
        out += [mean * np.sqrt(len(part)), np.sqrt(np.square(own - mean[:, None]).sum(1))]
    return np.stack(out, 1)


def _exact(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether double precision holds every inner product of the rows without rounding."""
    return np.abs(a).max() * np.abs(b).max() * a.shape[1] < EXACT


def _products(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact inner products of rows a[i] and b[j], pair by pair."""
    if not _exact(a, b):
        return np.array([sum(int(x) * int(y) for x, y in zip(a[u], b[v])) for u, v in zip(i, j)], np.int64)
    out, step = np.empty(len(i), np.int64), max(1, COMPONENTS_AT_ONCE // a.shape[1])
    for k in range(0, len(i), step):
        out[k:k + step] = np.einsum("ij,ij->i", a[i[k:k + step]], b[j[k:k + step]])
    return out


class _Block:
    """Some queries with the k best answers so far of each."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.levels = [summaries(queries, s) for s in SEGMENTS]
        self.rows = np.empty((3, 0), np.int64)  # query, score, id
        self.least = np.full(len(ids), -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([query, score, ids])], 1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0], side="left")
        self.rows = rows[:, rank < self.k]
        last = rank == self.k - 1
        self.least[rows[0][last]] = rows[1][last]

    def compare(self, ids: np.ndarray, vectors: np.ndarray, levels: list[np.ndarray]) -> None:
        """Bound all pairs coarse to fine, then multiply those that may reach the best."""
        # Rounding in a bound must not rule out an equal score.
        floor = np.where(np.isinf(self.least), self.least, self.least - 1e-9 * (1 + np.abs(self.least)))
        q, c = np.arange(len(self.ids)), np.arange(len(ids))
        alive = self.ids[:, None] != ids
        for own, other in zip(self.levels, levels):
            alive &= own[q] @ other[c].T >= floor[q, None]
            some_q, some_c = alive.any(1), alive.any(0)
            q, c, alive = q[some_q], c[some_c], alive[np.ix_(some_q, some_c)]
            if not len(q):
                return
        i, j = np.nonzero(alive)
        if len(i) <= FEW * len(self.ids) * len(ids) or not _exact(self.queries, vectors):
            self.add(q[i], _products(self.queries, q[i], vectors, c[j]), ids[c[j]])
            return
        scores = np.where(alive, self.queries[q] @ vectors[c].T, -np.inf)
        if len(c) > self.k:  # what is below a query's k best here can't be among its k best
            alive &= scores >= np.partition(scores, -self.k, 1)[:, -self.k, None]
            i, j = np.nonzero(alive)
        self.add(q[i], scores[i, j].astype(np.int64), ids[c[j]])


def _search(ids: np.ndarray, queries: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [
            _Block(ids[a:a + QUERY_BLOCK], queries[a:a + QUERY_BLOCK], k) for a in range(0, len(ids), QUERY_BLOCK)
        ]
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy()
            own_ids, vectors = batch.column("id").to_numpy(), flat.reshape(len(batch), -1)
            if vectors.shape[1] != queries.shape[1]:
                raise ValueError("vectors differ in length")
            for a in range(0, len(vectors), VECTOR_BLOCK):
                part = vectors[a:a + VECTOR_BLOCK]
                levels = [summaries(part, s) for s in SEGMENTS]
                for block in blocks:
                    block.compare(own_ids[a:a + VECTOR_BLOCK], part, levels)
        for block in blocks:
            query, score, found = block.rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.ids[query]), pa.array(found), pa.array(score)], ["query_id", "id", "score"]
            )

    return run


def top_k(vectors: DataFrame, is_query: Column, key: str, vector: str, k: int) -> DataFrame:
    """query_id, rank, id and score of the k best other rows of every query row."""
    usable = vectors.where(
        F.col(vector).isNotNull() & F.col(key).isNotNull() & (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    usual = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size(vector) == (usual["length"] if usual else 0))
    rows = usable.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    queries = rows.where("asks").drop("asks")
    blocks = -(-queries.count() // QUERIES_AT_ONCE)
    found = None
    for block in range(blocks):
        # One block holds about QUERIES_AT_ONCE vectors, whatever the table's size.
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if not len(part):
            continue
        ids = part.column("id").to_numpy()
        matrix = np.stack(part.column("vector").to_numpy())
        answers = rows.select("id", "vector").mapInArrow(_search(ids, matrix, k), "query_id long, id long, score long")
        found = answers if found is None else found.unionByName(answers)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
