"""Quality by perplexity under an interpolated modified Kneser-Ney model of words.

The model is trained on all trusted texts and reads words as they are written,
in any script.  Runs of up to four words are counted and finished in joins that
Spark shards by run, and a text is scored by joining its runs with the model, so
no machine ever holds the model or the counts.

What a run adds to a text's log probability is stored as a difference to the
run without its first word.  A word's log probability is then the sum over all
runs that end at it or just before it, and runs the model lacks add nothing: one
equi-join and one sum score a text.

A trusted text would find all its own runs in the model.  It is therefore scored
without the runs that no other trusted text has, which makes its perplexity
comparable with that of unseen texts.  Texts are kept unless their perplexity
lies above a quantile of the trusted texts in their language.

Defined results: a text without words has no perplexity and is kept; a null
language is a language of its own; a language without trusted documents is kept
whole; repeated rows are judged alike; an empty table gives an empty result.
Words, runs and texts are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.llm.text import words
from tracksift.sources.storage import store

ORDER = 4
QUANTILE = 0.998
# Stand for the places before and after a text, and the factor that tells places in a run apart.
BEFORE, AFTER, FACTOR = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
#: Counts a text's predicted words; each adds the same to its log probability.
PLACE = 0


def _runs(own: np.ndarray) -> list[np.ndarray]:
    """Hashes of the runs of 1 to ORDER words that end at each place, from the one before the text on."""
    x = np.concatenate([np.full(ORDER, BEFORE), own.view(np.uint64), [AFTER]])
    out, factor = [x[ORDER - 1:]], FACTOR
    for k in range(1, ORDER):
        out.append(out[-1] + x[ORDER - 1 - k:-k] * factor)
        factor = factor * FACTOR
    return [r.view(np.int64) for r in out]


def _hashed(texts: DataFrame, text: str, *more: str) -> DataFrame:
    return texts.select(
        F.xxhash64(text).alias("of_text"), F.transform(words(F.col(text)), lambda w: F.xxhash64(w)).alias("words"), *more
    ).where(F.size("words") > 0)


RUNS = [f"run{k}" for k in range(1, ORDER + 1)]
CONTEXTS = [f"context{k}" for k in range(1, ORDER + 1)]


def _to_learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word the runs that end at it, and those that end before it."""
    with np.errstate(over="ignore"):
        for batch in batches:
            for key, own in zip(batch.column("of_text"), batch.column("words")):
                runs = _runs(own.values.to_numpy())
                n = len(runs[0]) - 1
                before = [np.zeros(n, np.int64), *(r[:-1] for r in runs[:-1])]
                columns = [np.full(n, key.as_py()), *(r[1:] for r in runs), *before]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["of_text", *RUNS, *CONTEXTS])


def _to_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different runs of each text with their numbers."""
    with np.errstate(over="ignore"):
        for batch in batches:
            for key, trusted, own in zip(batch.column("of_text"), batch.column("trusted"), batch.column("words")):
                runs = _runs(own.values.to_numpy())
                runs[-1] = runs[-1][1:]  # the longest runs are never a context
                found, n = np.unique(np.concatenate(runs), return_counts=True)
                found, n = np.append(found, PLACE), np.append(n, len(runs[-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), key.as_py())), pa.array(np.full(len(n), trusted.as_py())), pa.array(found), pa.array(n)],
                    ["of_text", "trusted", "run", "n"],
                )


def _discount(counts: DataFrame):
    """How much a count gives up to unseen runs, by Chen and Goodman's estimate."""
    seen = dict(counts.where("n <= 4").groupBy("n").count().collect())  # four rows at most
    n1, n2, n3, n4 = (max(seen.get(k, 0), 1) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    a, b, c = (min(max(k - (k + 1) * y * n / m, 0.1), k - 0.1) for k, m, n in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    return F.when(F.col("n") == 1, a).when(F.col("n") == 2, b).otherwise(c)


def train(trusted: DataFrame, text: str = "text") -> DataFrame:
    """run, value and shared: what a run adds to a text's log probability, and the same if several texts have it."""
    columns = ", ".join(f"{c} long" for c in ["of_text", *RUNS, *CONTEXTS])
    places = _hashed(trusted, text).mapInArrow(_to_learn, columns)
    several = [F.min("first").alias("first"), F.max("last").alias("last")]
    counts = [store(
        places.withColumns({"first": F.col("of_text"), "last": F.col("of_text")}).groupBy(*RUNS, *CONTEXTS)
        .agg(F.count("*").alias("n"), *several), "runs",
    )]
    for k in range(ORDER - 1, 0, -1):  # shorter runs count the different words seen before them
        counts.append(store(counts[-1].groupBy(*RUNS[:k], *CONTEXTS[:k]).agg(F.count("*").alias("n"), *several), "runs"))
    known, values = None, []
    for k, table in enumerate(reversed(counts), 1):
        rows = table.select(
            F.col(f"run{k}").alias("run"), F.col(f"context{k}").alias("context"), F.col(f"run{max(k - 1, 1)}").alias("shorter"),
            "n", _discount(table).alias("off"), "first", "last",
        )
        contexts = rows.groupBy("context").agg(
            (F.sum("off") / F.sum("n")).alias("share"), F.sum("n").alias("all"), *several
        )
        if k == 1:  # one row: the words' total, and how many there are besides unknown ones
            total = rows.agg(F.sum("n"), F.sum("off"), F.count("*")).first()
            if not total[2]:
                return trusted.sparkSession.createDataFrame([], "run long, value double, shared double")
            unseen = total[1] / total[0] / (total[2] + 1)
            found = rows.withColumn("rest", F.lit(unseen)).withColumn("own", (F.col("n") - F.col("off")) / total[0])
            place = trusted.sparkSession.range(1).select(
                F.lit(PLACE).cast("long").alias("run"), F.lit(float(np.log(unseen))).alias("value"), F.lit(True).alias("several")
            )
            values.append(place)
        else:
            found = rows.join(contexts.select("context", "share", "all"), "context").join(known, "shorter").select(
                "run", "first", "last", (F.col("share") * F.col("p")).alias("rest"), ((F.col("n") - F.col("off")) / F.col("all")).alias("own")
            )
            values.append(contexts.select(F.col("context").alias("run"), F.log("share").alias("value"), (F.col("first") != F.col("last")).alias("several")))
        found = store(found.select("run", "first", "last", "rest", (F.col("own") + F.col("rest")).alias("p")), "run-probabilities")
        known = found.select(F.col("run").alias("shorter"), "p")
        values.append(found.select("run", F.log(F.col("p") / F.col("rest")).alias("value"), (F.col("first") != F.col("last")).alias("several")))
    return store(
        reduce(DataFrame.unionByName, values).groupBy("run")
        .agg(F.sum("value").alias("value"), F.sum(F.when(F.col("several"), F.col("value")).otherwise(0.0)).alias("shared")), "word-model",
    )


def perplexities(documents: DataFrame, trusted: DataFrame, model: DataFrame, text: str = "text") -> DataFrame:
    """of_text and perplexity of every different text of both tables that has words."""
    texts = documents.select(F.col(text).alias("text"), F.lit(False).alias("trusted")).union(
        trusted.select(F.col(text).alias("text"), F.lit(True).alias("trusted"))
    )
    runs = _hashed(texts, "text", "trusted").mapInArrow(_to_score, "of_text long, trusted boolean, run long, n long")
    # Copies of a text add to both sums alike.
    mean = lambda value: F.sum(F.col("n") * F.col(value)) / F.sum(F.when(F.col("run") == PLACE, F.col("n")))
    return runs.join(model, "run").groupBy("of_text").agg(
        F.exp(-F.when(F.max("trusted"), mean("shared")).otherwise(mean("value"))).alias("perplexity")
    )


def judge(
    documents: DataFrame, trusted: DataFrame, text: str = "text", lang: str = "lang", quantile: float = QUANTILE
) -> DataFrame:
    """The packed input rows with perplexity, their language's limit and whether they are kept.

    trusted holds documents with the same text and language columns.
    """
    scores = store(perplexities(documents, trusted, train(trusted, text), text), "perplexities")
    limits = store(
        trusted.select(F.xxhash64(text).alias("of_text"), F.col(lang).alias("of_lang")).join(scores, "of_text").groupBy("of_lang")
        .agg(F.percentile_approx("perplexity", quantile, 10_000).alias("limit")), "perplexity-limits",
    )
    scored = documents.select(F.struct("*").alias("row"), F.xxhash64(text).alias("of_text")).join(scores, "of_text", "left")
    return scored.join(F.broadcast(limits), F.col("row")[lang].eqNullSafe(F.col("of_lang")), "left").select(
        "row", "perplexity", "limit", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)).alias("kept")
    )
