"""The join of similar shingle sets against all pairs compared in plain Python."""

import random

import pytest

from tests.llm.test_near_duplicates import made_up_corpus
from tracksift.llm import set_links
from tracksift.llm.shingle_join import classes, join_similar, missing, smallest

SCHEMA = "doc_id long, text string, node string"


def plain_components(texts, size, percent):
    def shingles(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def with_tiny_differences(pick):
    """Copies of short texts that differ by a word at an end: sets of 9 to 30 shingles around the limit."""
    texts = []
    for size in range(10, 33):
        base = [f"t{pick.randrange(60)}" for _ in range(size)]
        texts += [" ".join(base), " ".join(base + ["end"]), " ".join(["start", *base]), " ".join(base[:-2])]
    return texts


@pytest.mark.parametrize("frequent,block,percent", [(50, 1 << 18, 90), (3, 500, 90), (3, 500, 80)])
def test_components_equal_all_pairs(spark, monkeypatch, frequent, block, percent):
    monkeypatch.setattr(set_links, "BLOCK", block)
    texts = made_up_corpus() + with_tiny_differences(random.Random(2))
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = join_similar(df, percent=percent, frequent=frequent)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == plain_components(texts, 3, percent)


@pytest.mark.parametrize("percent", [50, 80, 90, 95])
def test_every_set_that_may_link_fills_its_prefix(percent):
    for size in range(smallest(percent), 500):
        assert size - classes(percent) >= missing(size, percent) + 1


def test_empty_table_and_null_key(spark):
    assert join_similar(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(None, text, ""), (5, text + " more", ""), (7, text, ""), (None, None, "")], SCHEMA)
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in join_similar(df).collect()}
    assert found == {(None, 28, 5), (5, 29, 5), (7, 28, 5), (None, 0, None)}
