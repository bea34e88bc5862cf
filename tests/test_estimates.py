"""Estimates against exact computations, and the models against held-out data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tracksift.operators import approx, learning
from tracksift.plans.whole_log import WholeLog
from tracksift.sources.tables import LogTables


@pytest.fixture(scope="module")
def whole(spark, data_root):
    return WholeLog(LogTables.load(spark, os.path.join(data_root, "sf0.01")))


def test_distinct_actors_within_five_percent(whole):
    est = {r.event_date: r for r in approx.daily_distinct_actors(whole.events).collect()}
    exact = whole.events.groupBy("event_date").agg(
        F.count_distinct("src_ip").alias("ips"),
        F.count_distinct(F.struct("src_ip", "user_agent")).alias("actors"),
    ).collect()
    assert len(exact) == len(est)
    for r in exact:
        e = est[r.event_date]
        assert abs(e.distinct_ips - r.ips) <= 0.05 * r.ips
        assert abs(e.distinct_actors - r.actors) <= 0.05 * r.actors


def test_quantiles_are_occurring_values_near_the_exact_rank(whole):
    scored = whole.scored
    got = approx.feature_quantiles(scored).collect()
    assert got
    for r in got:
        values = sorted(
            float(v[0]) for v in scored.where(F.col("risk_band") == r.risk_band)
            .select(r.feature).where(F.col(r.feature).isNotNull()).collect()
        )
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters_bounds(whole):
    got = {(r.event_date, r.src_ip): r.est_requests for r in approx.heavy_hitter_ips(whole.events).collect()}
    counts = whole.events.groupBy("event_date", "src_ip").count().collect()
    totals = {r.event_date: r["count"] for r in whole.events.groupBy("event_date").count().collect()}
    for r in counts:
        share = r["count"] / totals[r.event_date]
        key = (r.event_date, r.src_ip)
        if share >= 0.01:
            assert key in got and abs(got[key] - r["count"]) <= 0.005 * totals[r.event_date]
        if share < 0.005:
            assert key not in got


def test_path_diversity_within_bound(whole):
    est = {r.session_id: r for r in approx.session_path_diversity(whole.sessionized).collect()}
    for r in whole.features.select("session_id", "unique_paths", "unique_path_templates").collect():
        e = est[r.session_id]
        assert abs(e.unique_paths - r.unique_paths) <= max(1, 0.03 * r.unique_paths)
        assert abs(e.unique_path_templates - r.unique_path_templates) <= max(1, 0.03 * r.unique_path_templates)


def test_model_beats_chance_on_held_out_sessions(whole):
    out = learning.model_scores(whole.scored)
    rows = out.collect()
    assert len(rows) == whole.scored.count()
    assert all(0.0 <= r.bot_probability <= 1.0 for r in rows)
    assert rows[0].holdout_auc is not None and rows[0].holdout_auc > 0.7
    held = [r for r in rows if r.in_holdout]
    assert 0.1 < len(held) / len(rows) < 0.3


def test_clusters_cover_every_session(whole):
    out = learning.behaviour_clusters(whole.scored, k=5).collect()
    assert len(out) == whole.scored.count()
    assert {r.cluster for r in out} <= set(range(5))
    sizes = {}
    for r in out:
        sizes[r.cluster] = sizes.get(r.cluster, 0) + 1
    assert all(sizes[r.cluster] == r.cluster_size for r in out)
