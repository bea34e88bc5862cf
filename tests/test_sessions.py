"""Sessionization, features and scoring: the rules case by case and a
row-by-row check of whole-log sessions on a real table."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tracksift.config import Settings, Thresholds
from tracksift.operators import features, rules, sessions
from tracksift.plans.whole_log import WholeLog
from tracksift.sources.tables import LogTables

EVENT_SCHEMA = (
    "source_file string, line_no bigint, event_time timestamp, event_date date, src_ip string, "
    "user_agent string, path string, path_template string, referer string, status_code int, "
    "is_asset boolean, line_hash string"
)


def events_df(spark, rows):
    """rows: (time, ip, agent, path, referer, status, is_asset)."""
    data = []
    for i, (t, ip, ua, path, ref, status, asset) in enumerate(rows):
        ts = dt.datetime.fromisoformat(t)
        data.append(("f.log", i + 1, ts, ts.date(), ip, ua, path, path, ref, status, asset, f"h{i:04d}"))
    return spark.createDataFrame(data, EVENT_SCHEMA)


def test_sessions_of_interleaved_actors(spark):
    # Made-up requests of two agents behind one address; only the reader pauses for too long.
    ev = events_df(spark, [
        ("2026-03-07 23:41:10", "10.8.0.3", "Reader", "/news", None, 200, False),
        ("2026-03-07 23:52:00", "10.8.0.3", "Feed", "/feed", None, 200, False),
        ("2026-03-08 00:11:10", "10.8.0.3", "Reader", "/news/2", None, 200, False),
        ("2026-03-08 00:20:00", "10.8.0.3", "Feed", "/feed", None, 304, False),
        ("2026-03-08 07:00:00", "10.8.0.3", "Reader", "/", None, 200, False),
        ("2026-03-08 07:00:45", "10.8.0.3", "Reader", "/news", None, 200, False),
    ])
    out = {(r.user_agent, r.event_time.strftime("%d %H:%M:%S")): r for r in sessions.sessionize(ev).collect()}
    places = {at: (r.session_sequence, r.event_order_in_session) for at, r in out.items()}
    assert places == {
        ("Reader", "07 23:41:10"): (1, 1), ("Reader", "08 00:11:10"): (1, 2),
        ("Reader", "08 07:00:00"): (2, 1), ("Reader", "08 07:00:45"): (2, 2),
        ("Feed", "07 23:52:00"): (1, 1), ("Feed", "08 00:20:00"): (1, 2),
    }
    crossing = out["Reader", "08 00:11:10"]
    assert crossing.session_date == dt.date(2026, 3, 7) and crossing.session_duration_sec == 1800
    assert out["Reader", "08 07:00:00"].gap_from_prev_request_sec == 24530


def test_exact_timeout_continues(spark):
    ev = events_df(spark, [
        ("2026-01-01 10:00:00", "1.1.1.1", None, "/a", None, 200, False),
        ("2026-01-01 10:30:00", "1.1.1.1", None, "/a", None, 200, False),
        ("2026-01-01 11:00:01", "1.1.1.1", None, "/a", None, 200, False),
    ])
    out = sessions.sessionize(ev).orderBy("event_time").collect()
    assert [r.session_sequence for r in out] == [1, 1, 2]
    import hashlib
    assert out[0].session_id == hashlib.sha256(b"1.1.1.1||1").hexdigest()


def test_features_of_a_page_with_its_assets(spark):
    # Made-up visit: one page requested twice, its images and style sheet, one of them gone.
    ev = events_df(spark, [
        ("2026-03-05 08:30:00", "10.8.0.9", None, "/shop", "https://search.example/", 200, False),
        ("2026-03-05 08:30:03", "10.8.0.9", None, "/shop.css", "/shop", 200, True),
        ("2026-03-05 08:30:03", "10.8.0.9", None, "/img/1.png", "/shop", 410, True),
        ("2026-03-05 08:30:04", "10.8.0.9", None, "/img/2.png", "/shop", 200, True),
        ("2026-03-05 08:34:00", "10.8.0.9", None, "/shop", None, 200, False),
    ])
    f = features.session_features(sessions.sessionize(ev)).first()
    assert (f.request_count, f.session_duration_sec, f.unique_paths) == (5, 240, 4)
    assert f.requests_per_minute == 1.25 and f.mean_inter_request_gap == 60.0
    assert f.missing_referer_ratio == f.status_4xx_ratio == 0.2
    assert f.html_to_asset_ratio == pytest.approx(2 / 3)


def test_single_request_and_gap_scope(spark):
    ev = events_df(spark, [
        ("2026-01-01 09:00:00", "2.2.2.2", "UA", "/x", None, 200, False),
        ("2026-01-01 10:00:00", "1.1.1.1", "UA", "/a", None, 200, False),
        ("2026-01-01 11:00:00", "1.1.1.1", "UA", "/a", None, 200, False),
        ("2026-01-01 11:00:01", "1.1.1.1", "UA", "/a", None, 200, False),
    ])
    sz = sessions.sessionize(ev)
    actor = {r.src_ip + str(r.session_date): r for r in features.session_features(sz).collect()
             if r.src_ip == "2.2.2.2"}
    single = list(actor.values())[0]
    assert single.session_duration_sec == 0 and single.requests_per_minute == 1.0
    assert single.mean_inter_request_gap is None and single.html_to_asset_ratio is None
    second = [r for r in features.session_features(sz).collect()
              if r.src_ip == "1.1.1.1" and r.request_count == 2][0]
    assert second.mean_inter_request_gap == pytest.approx(1800.5)
    in_session = [r for r in features.session_features(sz, Settings(gap_scope="session")).collect()
                  if r.src_ip == "1.1.1.1" and r.request_count == 2][0]
    assert in_session.mean_inter_request_gap == pytest.approx(1.0)


def test_long_sessions_have_the_same_features_in_parts(spark, monkeypatch):
    # Made-up visits: nine requests, among them repeated paths and one without a path, and a single one.
    paths = ["/a", "/b", "/a", None, "/c", "/b", "/a", "/d", "/d"]
    rows = [(f"2026-01-01 10:00:{i:02d}", "1.1.1.1", "UA", path, None, 404 if i % 2 else 200, i % 3 == 0) for i, path in enumerate(paths)]
    sz = sessions.sessionize(events_df(spark, [*rows, ("2026-01-01 10:00:00", "2.2.2.2", None, "/a", None, 200, False)]))
    whole = sorted(features.session_features(sz).collect())
    monkeypatch.setattr(features, "TOGETHER", 2)
    assert sorted(features.session_features(sz).collect()) == whole
    assert {(r.src_ip, r.request_count, r.unique_paths) for r in whole} == {("1.1.1.1", 9, 4), ("2.2.2.2", 1, 1)}


def test_rate_keeps_division_order(spark):
    seconds = [2 * i for i in range(22)] + [46]
    rows = [(f"2026-01-01 10:00:{s:02d}", "1.1.1.1", "UA", "/a", None, 200, False) for s in seconds]
    f = features.session_features(sessions.sessionize(events_df(spark, rows))).collect()[0]
    assert f.session_duration_sec == 46 and f.request_count == 23
    assert f.requests_per_minute < 30


# A session that no rule flags, made up for the tests; each case changes what it is about.
QUIET = dict(
    session_id="quiet", session_date=dt.date(2026, 3, 5), src_ip="10.4.4.9", user_agent="Reader/3.1",
    session_start_ts=dt.datetime(2026, 3, 5, 18, 20), request_count=14, requests_per_minute=2.8,
    session_duration_sec=300, unique_paths=9, unique_path_templates=7, missing_referer_ratio=0.25,
    html_to_asset_ratio=0.75, status_4xx_ratio=0.125, mean_inter_request_gap=23.0, hostname=None,
    has_hostname=False, is_known_bot_domain=False, is_known_bot_ua=False,
)


SCHEMA = (
    "session_id string, session_date date, src_ip string, user_agent string, session_start_ts timestamp, "
    "request_count bigint, requests_per_minute double, session_duration_sec bigint, unique_paths bigint, "
    "unique_path_templates bigint, missing_referer_ratio double, html_to_asset_ratio double, "
    "status_4xx_ratio double, mean_inter_request_gap double, hostname string, has_hostname boolean, "
    "is_known_bot_domain boolean, is_known_bot_ua boolean"
)


def test_high_risk_and_benign(spark):
    limits = Thresholds()
    rows = [
        # Just beyond every threshold.
        QUIET | dict(session_id="hi", requests_per_minute=limits.requests_per_minute + 0.5,
                     unique_paths=limits.unique_paths + 1, unique_path_templates=limits.unique_path_templates + 1,
                     missing_referer_ratio=limits.missing_referer_ratio + 0.01,
                     html_to_asset_ratio=limits.html_to_asset_ratio + 0.5,
                     status_4xx_ratio=limits.status_4xx_ratio + 0.01,
                     mean_inter_request_gap=limits.mean_inter_request_gap - 0.5, is_known_bot_ua=True),
        QUIET | dict(session_id="lo"),
        # Exactly on four thresholds, one template short of the fifth, and without the optional values.
        QUIET | dict(session_id="edge", requests_per_minute=limits.requests_per_minute,
                     unique_paths=limits.unique_paths, unique_path_templates=limits.unique_path_templates - 1,
                     missing_referer_ratio=limits.missing_referer_ratio, html_to_asset_ratio=None,
                     status_4xx_ratio=limits.status_4xx_ratio, mean_inter_request_gap=None,
                     hostname="reader.example", has_hostname=True),
    ]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    out = {r.session_id: r for r in rules.score_sessions(df).collect()}
    hi, lo, edge = out["hi"], out["lo"], out["edge"]
    assert hi.risk_band == "high" and hi.rule_score == 7 and hi.context_tag == "known_bot_candidate"
    assert hi.top_reasons[:3] == ["high_requests_per_minute", "high_unique_paths", "high_unique_path_templates"]
    assert lo.rule_score == 0 and lo.risk_band == "benign" and lo.top_reasons == []
    assert lo.context_tag == "unresolved_host"
    assert edge.top_reasons == ["high_requests_per_minute", "high_unique_paths",
                                "high_missing_referer_ratio", "high_4xx_ratio"]
    assert edge.risk_band == "high" and edge.context_tag == "no_context_signal"
    assert "is_known_bot_ua" not in rules.score_sessions(df).columns


@pytest.fixture(scope="module")
def whole(spark, data_root):
    return WholeLog(LogTables.load(spark, os.path.join(data_root, "sf0.01")))


def test_sessions_do_not_depend_on_bucket_width(spark, whole):
    cols = ["source_file", "line_no", "line_hash", "session_id", "event_order_in_session",
            "session_event_count", "session_start_ts", "session_end_ts", "gap_from_prev_request_sec"]
    wide = sessions.sessionize(whole.events, Settings(bucket_seconds=1800)).select(*cols)
    narrow = sessions.sessionize(whole.events, Settings(bucket_seconds=1)).select(*cols)
    assert wide.exceptAll(narrow).count() == 0 and narrow.exceptAll(wide).count() == 0


def test_features_do_not_depend_on_the_order_within_a_second(whole):
    ordered = features.session_features(whole.sessionized)
    assert ordered.exceptAll(whole.features).count() == 0 and whole.features.exceptAll(ordered).count() == 0


def test_midnight_crossings_match_the_events(spark):
    from tracksift.operators import traffic

    # Made-up requests: one session runs past midnight, one starts at midnight.
    ev = events_df(spark, [
        (f"2026-01-{time}", ip, "UA", "/a", None, 200, False) for ip, time in [
            ("1.1.1.1", "01 23:59:58"), ("1.1.1.1", "02 00:00:00"), ("1.1.1.1", "02 00:20:00"),
            ("2.2.2.2", "02 00:00:00"), ("2.2.2.2", "02 00:00:01"),
        ]
    ])
    for width in (600, 1800, 700):  # buckets of 700 seconds would run past midnight
        rows = traffic.midnight_crossing_sessions(sessions.sessions_by_bucket(ev, Settings(bucket_seconds=width))).collect()
        assert [(r.src_ip, r.session_event_count, r.events_after_midnight) for r in rows] == [("1.1.1.1", 3, 2)]


def test_session_invariants(whole):
    f = whole.features
    scored = whole.scored
    assert f.count() == f.select("session_id").distinct().count()
    assert scored.count() == f.count() == whole.enriched.count()
    bad = scored.where(F.col("rule_score") != F.size("top_reasons")).count()
    assert bad == 0
    total = whole.sessionized.groupBy("session_id").agg(F.count("*").alias("n"), F.min("session_event_count").alias("c"))
    assert total.where(F.col("n") != F.col("c")).count() == 0
    orders = whole.sessionized.groupBy("session_id").agg(
        F.min("event_order_in_session").alias("lo"), F.max("event_order_in_session").alias("hi"),
        F.count("*").alias("n"))
    assert orders.where((F.col("lo") != 1) | (F.col("hi") != F.col("n"))).count() == 0


def test_gap_histogram_buckets(spark):
    from tracksift.operators import traffic

    # Made-up requests of one human and one crawler.
    ev = events_df(spark, [
        ("2026-01-01 10:00:00", "1.1.1.1", "UA", "/a", None, 200, False),
        ("2026-01-01 10:00:00", "1.1.1.1", "UA", "/a", None, 200, False),
        ("2026-01-01 10:00:01", "1.1.1.1", "UA", "/a", None, 200, False),
        ("2026-01-01 10:00:04", "1.1.1.1", "UA", "/a", None, 200, False),
        ("2026-01-01 10:30:04", "1.1.1.1", "UA", "/a", None, 200, False),
        ("2026-01-01 10:00:00", "2.2.2.2", "FindlyBot", "/a", None, 200, False),
        ("2026-01-01 10:00:08", "2.2.2.2", "FindlyBot", "/a", None, 200, False),
    ])
    rows = traffic.session_gap_histogram(sessions.sessionize(ev), ["findlybot"]).collect()
    got = sorted((r.is_known_bot_ua, r.gap_from_sec, r.gap_to_sec, r.gaps) for r in rows)
    assert got == [(False, 0, 0, 1), (False, 1, 1, 1), (False, 2, 3, 1), (False, 1024, 2047, 1),
                   (True, 8, 15, 1)]
    human = sorted((r.gap_from_sec, r.cumulative_share) for r in rows if not r.is_known_bot_ua)
    assert human[-1][1] == pytest.approx(1.0) and human[0][1] == pytest.approx(0.25)
