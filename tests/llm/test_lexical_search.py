"""Ranked search against every document scored in plain Python."""

import math
import random
import re

import pytest

from tracksift.llm import lexical_search
from tracksift.llm.lexical_search import search

DOCUMENTS = "doc_id long, text string, item_id string, score string"


def plain_terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in found]


def plain_search(documents, items, k):
    split = {key: plain_terms(text) for key, text in documents}
    n, length = sum(1 for t in split.values() if t), sum(map(len, split.values()))
    out = []
    for item, text in items:
        weights = {}
        for term in set(plain_terms(text)):
            holding = sum(term in t for t in split.values())
            weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * holding + 1)))
        scores = []
        for key, own in split.items():
            m = 10 + 90 * len(own) * n // length
            score = sum(w * (10**9 * own.count(t) // (1000 * own.count(t) + 8 * m)) for t, w in weights.items() if t in own)
            if score > 0:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [7, 20_000])
def test_equals_scoring_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
    pick = random.Random(3)
    word = lambda: f"w{min(pick.randrange(40), pick.randrange(40))}"
    texts = [" ".join(word() for _ in range(pick.randrange(1, 60))) for _ in range(300)]
    texts += [None, "", "  \n", "W1 w1-W1\x00É é", "É", "w3", "w3", "w3 " * 5000, "a_b a b"]
    items = [(i, " ".join(word() for _ in range(size))) for i, size in enumerate((1, 2, 3, 8, 15, 30))]
    items += [(90, None), (91, ""), (92, "unseen"), (93, "É w39"), (94, "A b B")]
    documents = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "clash", "clash") for i, t in documents], DOCUMENTS).repartition(5)
    asked = spark.createDataFrame([*items, items[2]], "item_id long, text string")
    found = search(df, asked, 10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search(documents, items, 10)


def test_blocks_of_queries_and_null_keys(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 2)
    df = spark.createDataFrame([(1, "red fox"), (2, "red"), (None, "red fox")], "doc_id long, text string")
    asked = spark.createDataFrame([(i, t) for i, t in enumerate(["red", "fox", "red fox", "dog", "fox red"])], "item_id long, text string")
    found = {(r.item_id, r.rank): r.doc_id for r in search(df, asked, 1).collect()}
    assert found == {(0, 1): 2, (1, 1): 1, (2, 1): 1, (4, 1): 1}


def test_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert search(df, asked).count() == 0
    assert search(asked.toDF("doc_id", "text"), asked.limit(0)).count() == 0
