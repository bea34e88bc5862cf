"""Groups spelling variants: words one edit apart, each led to the most frequent form.

One edit touches one place of a word; all before and behind it stays.  Words are
therefore dealt into groups by what stands outside a window of places, so that
every pair one edit apart meets in the group of the window that holds its edit.
Windows start as the two halves of a word and are cut in half again wherever a
group is large, down to a single place, where the alphabet bounds a group.  No
task thus needs the whole vocabulary, however many words share a beginning.

Within a group the insides of the windows are compared by dynamic programming over
their sorted list.  Neighbours share prefixes, so the edit-matrix row of a shared
prefix is computed once for the whole range of words that begin with it; only the
three cells around the diagonal are kept, and a range is skipped as soon as its
prefix is more than one edit away.  All words of a group go through the list side
by side.

Defined results: null and empty texts have no words; words shorter than
SHORTEST or rarer than LEAST are left out; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksift.sources.storage import store

SHORTEST = 5
LEAST = 3
#: A word's variants lead to a form that is at least this many times as frequent.
LEAD = 2
#: Groups with more words than this are cut into smaller windows.
LARGE_GROUP = 2000
#: Words that a task compares at a time, and different words that it counts before passing them on.
WORDS_AT_ONCE = 20_000
COUNTED_AT_ONCE = 1_000_000
_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _count(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            kept = [w for w in counts if len(w) >= shortest]
            return pa.RecordBatch.from_arrays(
                [pa.array([w.translate(_LOWER) for w in kept], pa.string()), pa.array([counts[w] for w in kept], pa.int64())], ["word", "n"]
            )

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(_RUN.findall(text or ""))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield rows()
                    counts.clear()
        yield rows()
    return run


def vocabulary(texts: DataFrame, text: str = "text", shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """word and n, its number of occurrences in all texts."""
    counted = texts.select(F.col(text).alias("text")).mapInArrow(_count(shortest), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _in_windows(words: DataFrame, begin: Column, end: Column) -> DataFrame:
    """Place every word in its groups: size is the length of a pair's shorter word, the window [begin, end) holds the edit."""
    behind = F.col("size") - F.col("end")
    return words.withColumns({"begin": begin, "end": end}).withColumn(
        "outside",
        F.concat_ws(
            " ", "size", "begin", F.substring("word", F.lit(1), F.col("begin")),
            F.substring("word", F.length("word") - behind + 1, behind),
        ),
    )


def _groups(words: DataFrame, large: int) -> DataFrame:
    """Every word with the groups in which it may meet words one edit away."""
    sized = words.withColumn("size", F.explode(F.array(F.length("word"), F.length("word") - 1)))
    half = F.floor(F.col("size") / 2).cast("int")
    side = sized.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
    open_ = _in_windows(side, F.when(F.col("side") == 0, 0).otherwise(half), F.when(F.col("side") == 0, half).otherwise(F.col("size")))
    done = None
    while True:
        open_ = store(open_.select("word", "n", "size", "begin", "end", "outside"), "word-groups")
        sizes = store(
            open_.groupBy("outside").agg(
                F.count("*").alias("members"), F.count_if(F.length("word") == F.col("size")).alias("short"),
                F.max(F.col("end") - F.col("begin")).alias("places"),
            ).where("members > 1 and short > 0").select("outside", ((F.col("members") > large) & (F.col("places") > 1)).alias("cut")),
            "word-group-sizes",
        )
        ready = open_.join(sizes.where("not cut"), "outside").drop("cut")
        done = ready if done is None else done.unionByName(ready)
        if sizes.where("cut").isEmpty():
            return done
        middle = F.floor((F.col("begin") + F.col("end")) / 2).cast("int")
        halves = open_.join(sizes.where("cut"), "outside").drop("cut", "outside").withColumn("middle", middle).withColumn(
            "side", F.explode(F.array(F.lit(0), F.lit(1)))
        )
        open_ = _in_windows(
            halves, F.when(F.col("side") == 0, F.col("begin")).otherwise(F.col("middle")),
            F.when(F.col("side") == 0, F.col("middle")).otherwise(F.col("end")),
        )


def one_edit_apart(group: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ordered pairs of words in the same group that one edit turns into each other.

    Rows are sorted by group and word, and no word is twice in a group.
    """
    lengths = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    first = np.cumsum(lengths) - lengths
    codes = np.append(codes, [0, 0])

    def letter(word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The letter at a place of each word, -1 outside of it."""
        inside = (place >= 0) & (place < lengths[word])
        return np.where(inside, codes[np.where(inside, first[word] + place, 0)], -1)

    # Ranges of the list whose words share a prefix of `depth` letters; at first whole groups.
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    ends = np.append(starts[1:], len(words))
    range_of = np.repeat(np.arange(len(starts)), ends - starts)
    # Every word walks down the ranges with its edit-matrix row: cells left of, on and right of the diagonal.
    word, at = np.arange(len(words)), range_of
    cells = np.tile(np.array([[9], [0], [1]]), len(words))
    pairs_a, pairs_b, depth = [], [], 0
    while len(word):
        # A range's shortest word ends here if it has `depth` letters; it is the first in the list.
        ended = lengths[starts] == depth
        gap = lengths[word] - depth
        close = ended[at] & (np.abs(gap) <= 1)
        hit = close & (cells[np.clip(gap + 1, 0, 2), np.arange(len(word))] == 1)
        pairs_a.append(word[hit])
        pairs_b.append(starts[at[hit]])
        # Split every range by its words' next letters.
        begin = starts + ended
        size = ends - begin
        member = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
        owner = np.repeat(np.arange(len(starts)), size)
        following = letter(member, np.full(len(member), depth))
        new = np.append(True, (owner[1:] != owner[:-1]) | (following[1:] != following[:-1]))[: len(member)]
        heads = np.flatnonzero(new)
        child_of, child_letter = owner[heads], following[heads]
        child_start, child_end = member[heads], member[np.append(heads, len(member))[1:] - 1] + 1
        children = np.bincount(child_of, minlength=len(starts))
        first_child = np.cumsum(children) - children
        # Walk on into every child.
        times = children[at]
        step = np.repeat(np.arange(len(word)), times)
        child = np.repeat(first_child[at] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        word, old, now = word[step], cells[:, step], child_letter[child]
        left = np.minimum(old[0] + (letter(word, np.full(len(word), depth - 1)) != now), old[1] + 1)
        on = np.minimum(np.minimum(old[1] + (letter(word, np.full(len(word), depth)) != now), old[2] + 1), left + 1)
        right = np.minimum(old[2] + (letter(word, np.full(len(word), depth + 1)) != now), on + 1)
        cells = np.stack([left, on, right])
        alive = cells.min(0) <= 1
        word, at, cells = word[alive], child[alive], cells[:, alive]
        starts, ends = child_start, child_end
        depth += 1
    return np.concatenate(pairs_a), np.concatenate(pairs_b)


def _compare(table: pa.Table) -> pa.Table:
    """For each word of some groups: its words one edit away, and the most frequent of them."""
    table = table.sort_by([("outside", "ascending"), ("inside", "ascending")])
    words, inside, n = (table.column(c).to_pylist() for c in ("word", "inside", "n"))
    size, end = (table.column(c).to_numpy() for c in ("size", "end"))
    n, lengths = np.array(n), np.array([len(w) for w in words])
    _, group = np.unique(np.array(table.column("outside").to_pylist(), object), return_inverse=True)
    edges = np.flatnonzero(np.append(True, group[1:] != group[:-1])).tolist() + [len(words)]
    found, a = [], 0
    for b in edges[1:]:
        if b - a >= WORDS_AT_ONCE or b == len(words):
            found.append(np.stack(one_edit_apart(group[a:b], inside[a:b])) + a)
            a = b
    x, y = np.concatenate(found, 1)
    # Two of the longer words are compared where their own length leads.
    own = np.minimum(lengths[x], lengths[y]) == size[x]
    x, y = x[own], y[own]
    # A letter added right behind a window may also be seen as added in the next one.
    for k in np.flatnonzero((lengths[x] != lengths[y]) & (end[x] < size[x])).tolist():
        short, long = sorted((inside[x[k]], inside[y[k]]), key=len)
        if long.startswith(short):
            x[k] = -1
    x, y = x[x >= 0], y[x >= 0]
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((rank[y], -n[y], x))
    x, y = x[order], y[order]
    heads = np.flatnonzero(np.append(True, x[1:] != x[:-1])[: len(x)])
    return pa.table({
        "word": pa.array([words[i] for i in x[heads].tolist()], pa.string()),
        "near": pa.array(np.diff(np.append(heads, len(x)))),
        "top_n": pa.array(n[y[heads]]),
        "top": pa.array([words[i] for i in y[heads].tolist()], pa.string()),
    })


def _roots(forms: DataFrame) -> DataFrame:
    """word and root for every word with a form: where following forms ends.

    A form is at least LEAD times as frequent as its word, so chains are short and
    never close; each step doubles the distance that a word has come.
    """
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = store(
            forms.join(ahead, "root", "left")
            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots",
        )
        forms = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms


def spelling_variants(words: DataFrame, large_group: int = LARGE_GROUP) -> DataFrame:
    """Per row of word and n: form, root, n_near and form_n.

    The form is the most frequent word one edit away (of equals the smallest), if it
    is at least LEAD times as frequent; the root is the last of a chain of forms.
    """
    words = store(words.select("word", "n"), "vocabulary")
    width = F.length("word") - F.col("size") + F.col("end") - F.col("begin")
    groups = store(_groups(words, large_group).withColumn("inside", F.substring("word", F.col("begin") + 1, width)), "word-windows")
    tasks = max(1, -(-groups.count() // WORDS_AT_ONCE))
    near = (
        groups.withColumn("task", F.pmod(F.xxhash64("outside"), F.lit(tasks))).groupBy("task")
        .applyInArrow(_compare, "word string, near long, top_n long, top string")
        .groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("top_n")).alias("less"), "top")).alias("top"))
    )
    leads = -F.col("top.less") >= LEAD * F.col("n")
    found = store(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, F.col("top.top")).alias("form"), F.when(leads, -F.col("top.less")).alias("form_n"),
        ), "word-forms",
    )
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
