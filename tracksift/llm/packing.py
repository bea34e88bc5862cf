"""Pack token sequences of fixed length by cutting-stock column generation.

Documents longer than a sequence fill whole sequences.  What is left of each is
one piece, or two if it is longer than half a sequence: long pieces alone would
leave gaps that no other piece fits.  Pieces are counted by length class, and a linear program over
patterns (sets of classes that fit one sequence) finds how often to use each
pattern; new patterns are priced by a knapsack dynamic program.  The program's
size depends on the number of length classes alone, not on the data.  Pieces
are ranked within their class as they are made, and arithmetic on the rank
assigns each to a slot of a pattern.  The few pieces that the rounded-down
patterns leave over are laid end to end and cut at the sequence length.

Defined results: a null or empty text is its end id alone; repeated rows are
packed each for itself; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksift.llm.text import pass_few_texts
from tracksift.llm.tokens import encoder, slices
from tracksift.sources.storage import store

CAPACITY = 1024
RESOLUTION = 8  # tokens per length class
PIECES = "row_id long, doc_tokens long, start long, length long, ids_crc32 long, class int, task int, rank long, rest binary"


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The set of classes worth most whose sizes (1, 2, ... units) fit len(prices) units."""
    units = len(prices)
    worth, last = np.zeros(units + 1), np.zeros(units + 1, np.int64)
    for c in range(1, units + 1):
        options = prices[:c] + worth[c - 1::-1]
        last[c] = options.argmax()
        worth[c] = options[last[c]]
    pattern, c = np.zeros(units), units
    while c > 0 and worth[c] > 0:
        pattern[last[c]] += 1
        c -= last[c] + 1
    return worth[units], pattern


def solve_patterns(demand: np.ndarray, tolerance: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a row) and how often to use each, rounded down.

    demand[i] pieces of i + 1 units are cut from stock of len(demand) units.
    Stops when the best lower bound shows that at most `tolerance` is left to gain.
    """
    used = np.flatnonzero(demand)
    units, m = len(demand), len(used)
    if not m:
        return np.zeros((0, units), int), np.zeros(0, int)
    fits = units // (used + 1)
    patterns = np.zeros((m, units))
    patterns[np.arange(m), used] = fits
    inverse = np.diag(1.0 / fits)  # of the basis, whose columns are the patterns
    need = demand[used].astype(float)
    amount = inverse @ need
    bound = need @ (used + 1) / units  # no packing takes less than all pieces' size
    for step in range(20 * m + 200):
        prices = np.zeros(units)
        prices[used] = np.maximum(inverse.sum(0), 0)
        worth, pattern = best_pattern(prices)
        bound = max(bound, amount.sum() / max(worth, 1.0))
        if amount.sum() <= (1 + tolerance) * bound:
            break
        column = pattern[used]
        direction = inverse @ column
        ratio = np.where(direction > 1e-9, amount / np.maximum(direction, 1e-9), np.inf)
        out = int(ratio.argmin())
        amount -= ratio[out] * direction
        amount[out] = ratio[out]
        row = inverse[out] / direction[out]
        inverse -= np.outer(direction, row)
        inverse[out] = row
        patterns[out] = pattern
        if step % 200 == 199:  # keep rounding errors from piling up
            inverse = np.linalg.inv(patterns[:, used].T)
            amount = np.maximum(inverse @ need, 0)
    times = np.floor(np.maximum(amount, 0) + 1e-7).astype(np.int64)
    patterns = patterns.astype(np.int64)
    while (over := np.flatnonzero(times @ patterns > demand)).size:  # rounding noise only
        times[np.flatnonzero((patterns[:, over[0]] > 0) & (times > 0))[0]] -= 1
    return patterns[times > 0], times[times > 0]


def _cut(tokenizer: str, end_id: int, capacity: int, resolution: int):
    """Tokenize documents into whole sequences (class 0) and shorter pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        task = TaskContext.get().partitionId()
        made = np.zeros(capacity // resolution + 2, np.int64)
        for batch in batches:
            texts, rows = batch.column("text").to_pylist(), batch.column("row_id").to_pylist()
            for a, b in slices([len(t or "") for t in texts]):
                out = []
                for row, ids in zip(rows[a:b], encode.encode(texts[a:b])):
                    ids = np.append(ids, end_id).astype("<u4")
                    starts = [*range(0, len(ids), capacity)]
                    if capacity // 2 < len(ids) - starts[-1] < capacity:
                        starts.append(starts[-1] + capacity // 2)
                    for start, stop in zip(starts, [*starts[1:], len(ids)]):
                        part = ids[start:stop]
                        data, n = part.tobytes(), len(part)
                        kind = 0 if n == capacity else -(-n // resolution)
                        out.append((row, len(ids), start, n, zlib.crc32(data), kind, task, int(made[kind]), data if kind else None))
                        made[kind] += 1
                types = [pa.int64()] * 5 + [pa.int32(), pa.int32(), pa.int64(), pa.binary()]
                names = [field.split()[0] for field in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
    return run


def _lay_out(capacity: int, first: int):
    """Cut leftover pieces where a sequence ends; `begin` is their place when laid end to end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                done = 0
                while done < r["length"]:
                    place = r["begin"] + done
                    n = min(r["length"] - done, capacity - place % capacity)
                    out.append((r["row_id"], r["start"] + done, n, zlib.crc32(r["rest"][4 * done:4 * (done + n)]),
                                r["doc_tokens"], first + place // capacity, place % capacity))
                    done += n
            names = ["row_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)
    return run


def pack(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    row_id: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """One row per piece: row_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    row_id must be a long; it need not be unique.  capacity must be a multiple
    of resolution.
    """
    spark = documents.sparkSession
    pass_few_texts(spark)
    pieces = store(
        documents.select(F.col(row_id).cast("long").alias("row_id"), F.col(text).alias("text")).mapInArrow(
            _cut(tokenizer, end_id, capacity, resolution), PIECES
        ),
        "pieces",
    )
    # Ranks within a class run on from task to task.
    earlier = Window.partitionBy("class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    made = store(
        pieces.groupBy("class", "task").agg(F.count("*").alias("n")).select(
            "class", "task", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
        ),
        "piece-counts",
    )
    units = capacity // resolution
    demand = np.zeros(units + 1, np.int64)
    for kind, n in made.groupBy("class").agg(F.sum("n")).collect():  # one row per length class
        demand[kind] = n
    patterns, times = solve_patterns(demand[1:])
    first_of = np.cumsum(times) - times + demand[0]  # whole sequences take the first numbers
    slots, taken = [(0, 0, int(demand[0]), 1, 0)], np.zeros(units + 1, np.int64)
    for pattern, n, first in zip(patterns, times, first_of):
        for kind in np.flatnonzero(pattern):
            each = int(pattern[kind])
            slots.append((int(kind) + 1, int(taken[kind + 1]), int(taken[kind + 1] + each * n), each, int(first)))
            taken[kind + 1] += each * n
    table = spark.createDataFrame(slots, "slot_class int, low long, high long, each long, first long")
    ranked = pieces.join(made.drop("n"), ["class", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    # At most one row per pattern and class it holds: bounded by the square of the number of classes.
    placed = ranked.drop("rest").join(
        F.broadcast(table),
        (F.col("class") == F.col("slot_class")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")),
    ).withColumn("sequence_id", F.col("first") + F.expr("(rank - low) div each"))
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank").rowsBetween(
        Window.unboundedPreceding, -1
    )
    columns = ["row_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    full = placed.where("class = 0").withColumn("offset", F.lit(0).cast("long"))
    mixed = placed.where("class > 0").withColumn("offset", F.coalesce(F.sum("length").over(in_sequence), F.lit(0)))
    # Fewer pieces are left than all patterns hold together, whatever the data's size.
    limits = spark.createDataFrame([(i, int(n)) for i, n in enumerate(taken) if i], "left_class int, used long")
    end_to_end = Window.orderBy(F.desc("class"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    rest = (
        ranked.join(F.broadcast(limits), (F.col("class") == F.col("left_class")) & (F.col("rank") >= F.col("used")))
        .withColumn("begin", F.coalesce(F.sum("length").over(end_to_end), F.lit(0)))
        .select("row_id", "start", "length", "doc_tokens", "rest", "begin")
        .mapInArrow(_lay_out(capacity, int(demand[0] + times.sum())), ", ".join(f"{c} long" for c in columns))
    )
    return full.select(columns).unionByName(mixed.select(columns)).unionByName(rest)
