"""Word model: perplexities follow the definition, and noise and scrambled words score worse than unseen clean text."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tracksift.llm import language_quality as lq


def test_model_and_thresholds(spark):
    draw = np.random.default_rng(4)
    say = lambda n: " ".join(draw.choice(["the", "cat", "sat", "on", "a", "mat", "and", "ran", "home"], n))
    trusted = spark.createDataFrame([(say(60), "en") for _ in range(60)] + [(None, None), ("", "en")], "text string, lang string")
    rows = [(1, say(80), "en"), (2, "XQ!! ZV$$ " * 20, "en"), (3, None, "en"), (4, "zz", None), (5, "XQ!! " * 20, "xx"), (6, say(20000), "en")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, perplexity int")
    got = {r.row.doc_id: r.kept for r in lq.judge(df, trusted).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: True, 6: True}
    assert lq.train(trusted.limit(0)).count() == 0
    assert lq.judge(df.limit(0), trusted.limit(0)).count() == 0


def brute_model(texts):
    """Probability of a word after a context, straight from the definition, and the words."""
    order, counts = lq.ORDER, [Counter() for _ in range(lq.ORDER)]
    for text in texts:
        x = ["<"] * order + text.split() + [">"]
        counts[-1].update(tuple(x[i - order + 1:i + 1]) for i in range(order, len(x)))
    for k in range(order - 1, 0, -1):
        counts[k - 1].update(run[1:] for run in counts[k])
    offs = []
    for table in counts:
        n1, n2, n3, n4 = (max(sum(n == k for n in table.values()), 1) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        offs.append([min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))])

    def p(run):
        if not run:
            return 1 / (len(counts[0]) + 1)
        table, off = counts[len(run) - 1], lambda n: offs[len(run) - 1][min(n, 3) - 1]
        after = [n for other, n in table.items() if other[:-1] == run[:-1]]
        if not after:
            return p(run[1:])
        n = table[run]
        return ((n - off(n) if n else 0) + sum(map(off, after)) * p(run[1:])) / sum(after)

    return p, [w for w, in counts[0]]


def test_perplexity_is_that_of_the_definition(spark):
    learnt, asked = ["a b a c", "a b b", "c a b a c a", "b a b a"], ["a b a c b", "x a b", "c", "b b b x x a b a"]
    p, known = brute_model(learnt)
    assert abs(sum(p(("b", "a", "b", w)) for w in [*known, "never seen"]) - 1) < 1e-9
    frame = lambda texts: spark.createDataFrame([(t,) for t in texts], "text string")
    trusted, documents = frame(learnt), frame(asked + asked[:1])
    found = lq.perplexities(documents, trusted.limit(0), lq.train(trusted))
    got = dict(documents.distinct().select(F.xxhash64("text").alias("of_text"), "text").join(found, "of_text").select("text", "perplexity").collect())
    for text in asked:
        x = ["<"] * lq.ORDER + text.split() + [">"]
        want = np.exp(-np.mean([np.log(p(tuple(x[i - lq.ORDER + 1:i + 1]))) for i in range(lq.ORDER, len(x))]))
        assert abs(got[text] / want - 1) < 1e-9


def test_word_order_and_scripts_matter(spark):
    # Made-up sentences in two scripts; the faulty texts hold the same words in another order.
    draw = np.random.default_rng(5)
    parts = {
        "en": ["the old house stands near the river", "we walked home along a narrow road", "she reads many letters every morning"],
        "ru": ["старый дом стоит у самой реки", "мы шли домой по узкой дороге", "она читает письма каждое утро"],
    }
    say = lambda lang, n=12: " ".join(draw.choice(parts[lang], n))
    trusted = spark.createDataFrame([(say(lang), lang) for lang in parts for _ in range(40)], "text string, lang string")
    rows = [(f"{lang} clean", say(lang, 40), lang) for lang in parts]
    rows += [(f"{lang} scrambled", " ".join(draw.permutation(say(lang).split())), lang) for lang in parts]
    df = spark.createDataFrame(rows, "name string, text string, lang string")
    got = {r.row.name: r.kept for r in lq.judge(df, trusted).collect()}
    assert got == {"en clean": True, "ru clean": True, "en scrambled": False, "ru scrambled": False}
