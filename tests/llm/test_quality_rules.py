"""Quality measures against a plain per-text count."""

import random
import re

from tracksift.llm import quality_rules as rules

SCHEMA = "doc_id long, text string, n_words string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def counts(text):
    found = WORD.findall(text or "")
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(covered),
    )


def made_up_texts():
    pick = random.Random(5)
    texts = [None, "", " \n\t", "a", "x\u00a0y z", "é ü\x0bñ\x0c!", "a b c d e f g h " * 9, "same same " * 40, "##\n##\n \n##"]
    for n in (7, 8, 9, 30, 200):
        for kinds in (2, 5, 60):
            texts.append("".join(f"w{pick.randrange(kinds)}{pick.choice([' ', '  ', chr(10)])}" for _ in range(n)))
    return texts + [" ".join(f"w{i % 701}" for i in range(5000))]


def test_measures_equal_a_plain_count(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {
        r.id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        for r in rules.judge(df).selectExpr("row.doc_id id", "*").collect()
    }
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_good_rows_come_back_unchanged(spark):
    good = "The cat sat on the mat and then it went to look for the other one in the garden of a friend, as cats do."
    rows = [(1, good, "x"), (1, good, "x"), (2, None, "y"), (3, "$$$ " * 50, "z"), (4, "word " * 60, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = rules.keep_good(df)
    assert kept.schema == df.schema
    assert [tuple(r) for r in kept.collect()] == rows[:2]
    assert rules.keep_good(df.limit(0)).count() == 0


def test_stop_words_only_where_a_list_exists(spark):
    russian = " ".join(f"слово{i}" for i in range(40))  # made up: clean but for its lack of listed stop words
    df = spark.createDataFrame([(1, russian, "ru"), (2, russian, "en"), (3, russian, None), (4, russian, "de-AT")], "doc_id long, text string, lang string")
    assert [r.doc_id for r in rules.keep_good(df, lang="lang").collect()] == [1]
