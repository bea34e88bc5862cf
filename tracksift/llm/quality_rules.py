"""Rule-based quality filter: a threshold table compiled into one projection.

Every rule bounds one measure of a text.  The measures are ratios of its
words, symbols, stop words and lines, all built from Spark's own functions,
so the filter is a map over the rows: no shuffle, no Python, and a hot source
or a very long text changes nothing but its own row.

Stop words are known for the languages in STOP_WORD_LANGUAGES.  Where a column
names a text's language and it is another, the stop-word rule doesn't apply and
its measure is null; texts without a stated language are held to it.

Defined results: a null or empty text has no words, so every count is 0 and
it fails the length rule; repeated rows are judged alike; an empty table gives
an empty result.  Input columns beyond the key and the text never clash with
the measures, because the measures are computed beside the packed input row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksift.llm.text import NON_BLANK, let, words

WINDOW = 8

# Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "was", "for", "on", "with", "as", "be", "at", "by",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im",
    "le", "la", "les", "des", "et", "un", "une", "du", "en", "que", "est", "pour", "qui", "dans",
    "el", "los", "las", "de", "y", "por", "con", "una", "para", "del", "se", "no",
)
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")


@dataclass(frozen=True)
class Rule:
    """Bounds of one measure; a text passes when low <= measure <= high."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("too_short", "n_words", low=20),
    Rule("repeated_passages", "repeated_share", high=0.30),
    Rule("word_length", "mean_word_length", low=2.0, high=15.0),
    Rule("symbols", "symbols_per_word", high=0.30),
    Rule("stop_words", "stop_word_share", low=0.02),
    Rule("repeated_lines", "duplicate_line_share", high=0.50),
    Rule("stuttered_words", "stuttered_share", high=0.30),
)


def _repeated_positions(hashes: Column) -> Column:
    """Start positions, ascending, of windows whose hash occurs twice or more."""
    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(
        ranked,
        lambda s: F.sort_array(
            F.transform(
                F.filter(
                    s,
                    lambda e, k: e["h"].eqNullSafe(F.get(s, k - 1)["h"])
                    | e["h"].eqNullSafe(F.get(s, k + 1)["h"]),
                ),
                lambda e: e["i"],
            )
        ),
    )


def _covered(starts: Column) -> Column:
    """Words covered by the windows that begin at the given positions."""
    return let(
        starts,
        lambda p: F.aggregate(
            F.transform(p, lambda v, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - v, F.lit(WINDOW)))),
            F.lit(0).cast("long"),
            lambda total, step: total + step,
        ),
    )


def with_measures(df: DataFrame, text: str = "text", lang: str | None = None) -> DataFrame:
    """The input rows packed as `row`, with the measures of their text beside them."""
    body = F.coalesce(F.col("row")[text], F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(NON_BLANK))
    n = F.size("words")
    # Constant-folded hashes of the stop words as written, capitalized and in capitals.
    stop_hashes = [
        F.xxhash64(F.lit(form))
        for form in sorted({form for w in STOP_WORDS for form in (w, w.capitalize(), w.upper())})
    ]
    window_hashes = F.when(
        n >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), n - WINDOW),
            lambda i: F.xxhash64(*(F.get(F.col("word_hashes"), i + k) for k in range(WINDOW))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    language = F.lower(F.substring_index(F.col("row")[lang], "-", 1)) if lang else F.lit(None).cast("string")
    listed = F.coalesce(language.isin(*STOP_WORD_LANGUAGES), F.lit(True))
    ratio = lambda a, b: F.when(b > 0, a / b).otherwise(F.lit(0.0))
    return (
        df.select(F.struct("*").alias("row"))
        .select("row", words(body).alias("words"), lines.alias("lines"),
                F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
        .select(
            "row", "n_symbols", "words",
            F.transform("words", lambda w: F.xxhash64(w)).alias("word_hashes"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size(F.array_distinct("lines")).cast("long").alias("n_distinct_lines"),
        )
        .select(
            "row", "n_symbols", "n_lines",
            n.cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.size(F.filter("word_hashes", lambda h: h.isin(*stop_hashes))).cast("long").alias("n_stop_words"),
            F.size(F.filter("word_hashes", lambda h, i: h == F.get("word_hashes", i - 1)))
            .cast("long").alias("n_stuttered"),
            (F.col("n_lines") - F.col("n_distinct_lines")).alias("n_dup_lines"),
            window_hashes.alias("window_hashes"),
        )
        .select(
            "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_stop_words", "n_lines", "n_stuttered",
            F.when(F.size(F.array_distinct("window_hashes")) == F.size("window_hashes"), F.lit(0).cast("long"))
            .otherwise(_covered(_repeated_positions(F.col("window_hashes"))))
            .alias("n_repeat_words"),
        )
        .select(
            "*",
            ratio(F.col("n_repeat_words"), F.col("n_words")).alias("repeated_share"),
            ratio(F.col("word_chars"), F.col("n_words")).alias("mean_word_length"),
            ratio(F.col("n_symbols"), F.col("n_words")).alias("symbols_per_word"),
            F.when(listed, ratio(F.col("n_stop_words"), F.col("n_words"))).alias("stop_word_share"),
            ratio(F.col("n_dup_lines"), F.col("n_lines")).alias("duplicate_line_share"),
            ratio(F.col("n_stuttered"), F.col("n_words")).alias("stuttered_share"),
        )
    )


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a row of measures breaks."""
    def broken(rule: Rule) -> Column:
        tests = []
        if rule.low is not None:
            tests.append(F.col(rule.measure) < rule.low)
        if rule.high is not None:
            tests.append(F.col(rule.measure) > rule.high)
        return F.when(reduce(Column.__or__, tests), F.lit(rule.name))

    return F.array_compact(F.array(*(broken(rule) for rule in rules)))


def judge(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, lang: str | None = None) -> DataFrame:
    """The packed input rows with their measures and the rules they break."""
    # A column that depends on the task keeps later filters above this projection;
    # pushed below, they would repeat every measure's expression inside the others.
    return with_measures(df, text, lang).withColumns({"failed_rules": failed_rules(rules), "task": F.spark_partition_id()})


def keep_good(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, lang: str | None = None) -> DataFrame:
    """The input rows, unchanged, whose text breaks no rule."""
    return judge(df, text, rules, lang).where((F.size("failed_rules") == 0) & (F.col("task") >= 0)).select("row.*")
