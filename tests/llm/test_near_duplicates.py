"""Near-duplicate groups against all pairs compared in plain Python."""

import random

from tracksift.llm.near_duplicates import keep_first, near_duplicates

SCHEMA = "doc_id long, text string, node string"


def made_up_corpus():
    pick = random.Random(11)
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "É x", "é x"]
    for size, copies, most in ((60, 25, 4), (200, 230, 12), (30, 6, 2), (500, 3, 20)):
        base = [f"w{pick.randrange(5000)}" for _ in range(size)]
        for _ in range(copies):
            words = list(base)
            for _ in range(pick.randrange(most)):
                words[pick.randrange(size)] = f"x{pick.randrange(9999)}"
            texts.append(" ".join(words))
    texts += [texts[9]] * 40
    shared = " ".join(f"s{i}" for i in range(40))
    texts += [shared + " " + " ".join(f"u{pick.randrange(9999)}" for _ in range(60)) for _ in range(40)]
    pick.shuffle(texts)
    return texts


def plain_groups(texts, size):
    def shingles(text):
        words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()]
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_groups_equal_all_pairs(spark):
    texts = made_up_corpus()
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(6)
    want = plain_groups(texts, 4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, shingle_words=4).collect()}
    assert got == want
    kept = keep_first(df.union(df), shingle_words=4)
    assert kept.schema == df.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in want.values()})


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(df).count() == 0 and keep_first(df).count() == 0
