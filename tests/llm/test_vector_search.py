"""Top-k search against all products."""

import numpy as np
from pyspark.sql import functions as F

from tracksift.llm.vector_search import top_k


def test_equals_all_products(spark):
    draw = np.random.default_rng(2)
    vectors = np.floor(64 * draw.normal(size=(700, 10)) + 40 * draw.normal(size=(700, 1)))
    vectors[100:160] = vectors[100]
    vectors[7] *= 1e4
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(1000, None, None), (1020, [1.0, None] * 5, None), (1040, [float("nan")] * 10, None), (1060, [float("inf")] * 10, None)]
    odd += [(1080, [1e3] * 15, None), (1100, [1e3] * 5, None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string").repartition(5)
    got = {(r.query_id, r.rank): (r.id, r.score) for r in top_k(df, F.col("vec_id") % 20 == 0, "vec_id", "embedding", 20).collect()}
    want, whole = {}, vectors.astype(np.int64)
    for q in range(0, 700, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:20]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert got == want
    few = top_k(df.where("vec_id < 3"), F.col("vec_id") == 0, "vec_id", "embedding", 20)
    assert sorted((r["rank"], r.id) for r in few.collect()) == sorted((k, want_id) for k, (_, want_id) in enumerate(
        sorted((-int(whole[0] @ whole[i]), i) for i in (1, 2)), 1))
    assert top_k(df.limit(0), F.lit(True), "vec_id", "embedding", 20).count() == 0
