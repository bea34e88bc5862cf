"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed position: the leading bits of a hash of its key and
text.  A source's words are summed by position bucket; the bucket in which the
source's budget runs out is refined by its next bits, level by level, until a
single position is left.  A document is taken when its position lies below its
source's threshold, so budgets nest: a larger budget keeps what a smaller one
took.  Only Spark's own functions run, each level shuffles one partial sum per
source and bucket, and a hot source is summed before the shuffle.

Defined results: a null or empty text has size 0 and is taken with its
position; a null source is a source of its own, ranked last; repeated rows
share a position and are taken or left together; an empty table gives an empty
mix.  Reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksift.llm.text import n_words
from tracksift.sources.storage import store

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
LEVELS = 4
LEVEL_BITS = 12


def _position(key: Column, text: Column) -> Column:
    """The leading LEVELS * LEVEL_BITS bits of the document's hash."""
    return F.shiftrightunsigned(F.xxhash64(key, text), 64 - LEVELS * LEVEL_BITS)


def document_sizes(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Key, source, size in words and position of every document, stored once."""
    return store(
        documents.select(
            F.col(key).alias("doc_key"),
            F.col(source).alias("source"),
            n_words(F.col(text)).alias("size"),
            _position(F.col(key), F.col(text)).alias("position"),
        ),
        "mix-sizes",
    )


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """Each source's size and target, one row per source.

    Sources in code point order (null last) weigh as `weights`, repeating, and
    share total_share times all words.  A target stops at most_repeats times its
    source's size; what is left over is shared again by weight.  The windows
    order one row per source, never documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighed = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("turn", (F.row_number().over(by_name) - 1) % len(weights))
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("turn") + 1))
        .withColumn("cap", F.col("source_size") * most_repeats)
        .withColumn("budget", F.sum("source_size").over(everything) * total_share)
        .withColumn("all_weights", F.sum("weight").over(everything))
    )
    # Sources reach their caps in order of cap per weight.
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left_before = F.col("budget") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    weight_before = F.col("all_weights") - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    capped = weighed.withColumn("full", left_before * F.col("weight") >= F.col("cap") * weight_before)
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return capped.select(
        "source", "source_size",
        F.when(F.col("full"), F.col("cap")).otherwise(rest * F.col("weight") / open_weight).alias("target"),
    )


def _same_source(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["source"])


def source_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each source is taken whole, and the last position taken once more.

    One row per source: whole_copies, and last_position (-1 for none), at which
    the words taken come nearest to the target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.select(
        "source", "source_size", "target",
        whole.cast("long").alias("whole_copies"),
        (F.round("target").cast("long") - whole.cast("long") * F.col("source_size")).alias("left"),
        F.lit(0).cast("long").alias("prefix"),
    )
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    for level in range(1, LEVELS + 1):
        bits = (LEVELS - level) * LEVEL_BITS
        known = state.select("source", "left", "prefix")
        rows = sizes.join(known, _same_source(sizes, known)).where(
            F.shiftrightunsigned("position", bits + LEVEL_BITS) == F.col("prefix")
        )
        found = (
            rows.groupBy(sizes["source"], "left", F.shiftrightunsigned("position", bits).alias("bucket"))
            .agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(running))
            .where(F.col("upto") > F.col("left"))
            .groupBy("source")
            .agg(F.min(F.struct("bucket", "words", (F.col("upto") - F.col("words")).alias("before"))).alias("edge"))
        )
        # A source with no edge bucket is used up exactly: every position in it is taken.
        state = store(
            state.join(found, _same_source(state, found), "left").select(
                state["source"], "source_size", "target", "whole_copies",
                F.when(F.col("edge").isNull(), F.col("left")).otherwise(F.col("left") - F.col("edge.before")).alias("left"),
                F.coalesce("edge.bucket", F.shiftleft(F.col("prefix") + 1, LEVEL_BITS)).alias("prefix"),
                F.coalesce("edge.words", F.lit(0).cast("long")).alias("edge_words"),
            ),
            "mix-thresholds",
        )
    take_edge = (F.col("left") > 0) & (F.col("edge_words") - F.col("left") < F.col("left"))
    return state.select(
        "source", "source_size", "target", "whole_copies",
        F.when(take_edge, F.col("prefix")).otherwise(F.col("prefix") - 1).alias("last_position"),
    )


def _copies() -> Column:
    return F.col("whole_copies") + F.when(F.col("position") <= F.col("last_position"), 1).otherwise(0)


def mix_shares(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **budget) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    sizes = document_sizes(documents, key, text, source)
    limits = source_thresholds(sizes, store(source_targets(sizes, **budget), "mix-targets"))
    return sizes.join(limits, _same_source(sizes, limits)).select(
        F.col("doc_key").alias(key), "size", "source_size", "target",
        (F.col("size") * _copies()).cast("long").alias("taken"),
    )


def mixed(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **budget) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its input columns."""
    sizes = document_sizes(documents, key, text, source)
    limits = source_thresholds(sizes, store(source_targets(sizes, **budget), "mix-targets"))
    placed = documents.select(
        F.struct("*").alias("row"), _position(F.col(key), F.col(text)).alias("position"),
        F.col(source).alias("of_source"),
    )
    return (
        placed.join(limits, placed["of_source"].eqNullSafe(limits["source"]))
        .select("row", F.explode(F.array_repeat(F.lit(1), _copies().cast("int"))))
        .select("row.*")
    )
