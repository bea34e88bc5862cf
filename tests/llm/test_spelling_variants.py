"""Spelling variants against all pairs of words compared in plain Python."""

import random
import re
from collections import Counter

import pytest

from tracksift.llm.spelling_variants import spelling_variants, vocabulary


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    forms, near = {}, {}
    for w, n in counts.items():
        own = [v for v in counts if one_edit(w, v)]
        near[w] = len(own)
        top = min(own, key=lambda v: (-counts[v], v), default=None)
        forms[w] = top if top is not None and counts[top] >= 2 * n else None
    out = set()
    for w, n in counts.items():
        root = w
        while forms[root] is not None:
            root = forms[root]
        out.add((w, forms[w], root, n, near[w], counts[forms[w]] if forms[w] else None))
    return out


@pytest.mark.parametrize("large_group", [2000, 6])
def test_equals_all_pairs(spark, large_group):
    pick = random.Random(5)
    words = {"".join(pick.choice("abñ") for _ in range(pick.randrange(5, 9))): pick.randrange(3, 200) for _ in range(500)}
    for base in list(words)[:60]:
        at = pick.randrange(len(base) + 1)
        words.setdefault(base[:at] + pick.choice("abcé") + base[at:], pick.randrange(3, 20))
    words |= {"a" * k: 1 << (14 - k) for k in range(5, 12)}  # a chain of forms
    words["z" * 3000] = 9
    words["z" * 3001] = 90
    df = spark.createDataFrame([(w, n, "clash") for w, n in words.items()], "word string, n long, root string").repartition(4)
    found = spelling_variants(df, large_group)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == plain_variants(words)


def test_vocabulary_counts_runs_of_letters(spark):
    texts = [None, "", "Hello hello,HELLO", "École École école ÉCOLE", "hello1world world_WORLD", "abcd " * 9, "naïve×naïve " * 2]
    df = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    counts = Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    want = {(w, n) for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert {tuple(r) for r in vocabulary(df).collect()} == want


def test_empty_table(spark):
    assert spelling_variants(vocabulary(spark.createDataFrame([], "text string"))).count() == 0
