"""Toxicity scores: held-out accuracy on the labelled table, gradients, odd rows."""

import numpy as np

from tracksift.llm import toxicity
from tracksift.llm.queries import toxicity_scores


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = toxicity_scores(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    ).collect()
    toxic = [r.score for r in scored if r.toxic]
    clean = [r.score for r in scored if not r.toxic]
    # Some labels of this table contradict their texts.
    assert np.mean(np.array(toxic) >= 0.5) > 0.85
    assert np.mean(np.array(clean) >= 0.5) < 0.03


def test_gradients():
    net, draw = toxicity.Network(), np.random.default_rng(0)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    mask = (np.arange(toxicity.WINDOW)[:, None] < np.array([32, 5, 1])).astype(float)[:, :, None]
    x, y = draw.normal(size=(toxicity.WINDOW, 3, 3)) * mask, np.array([1, 0, 1.0])
    logit, kept = net.forward(x, mask, keep=True)
    found = net.gradients(x, mask, 1 / (1 + np.exp(-logit)) - y, kept)
    loss = lambda: np.log1p(np.exp(-(2 * y - 1) * net.forward(x, mask)[0])).sum()
    for name, value in net.p.items():
        flat, i = value.reshape(-1), value.size // 2
        old, both = flat[i], []
        for flat[i] in (old + 1e-4, old - 1e-4):
            both.append(loss())
        flat[i] = old
        assert abs((both[0] - both[1]) / 2e-4 - found[name].reshape(-1)[i]) < 1e-3


def test_odd_rows(spark):
    # Made-up words stand for toxic ones.
    rows = [(i, f"word{i % 7} and other{i % 5} text " * 15 + "zorky grumph " * (i % 2), "clash") for i in range(80)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    df = spark.createDataFrame(rows + [(None, None, None), (100, "", "x"), (101, " \n", "x"), (0, rows[0][1], "clash")],
                               "doc_id long, text string, score string")
    model = toxicity.train_on_labels(df, labels)
    kept = toxicity.keep_civil(df, model)
    assert kept.schema == df.schema
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == sorted(
        [(False, i) for i in range(0, 80, 2)] + [(True, 0), (False, 100), (False, 101), (False, 0)]
    )
    long_text = "word1 and text " * 5000 + "zorky grumph zorky grumph " + "other2 and text " * 5000
    assert model.score([long_text])[0] > 0.5
    assert toxicity.train_on_labels(df, labels.where("toxic = 0")) is None
    assert toxicity.keep_civil(df.limit(0), None).count() == 0
