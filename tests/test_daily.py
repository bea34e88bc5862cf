"""Daily runs over date-partitioned datasets."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tracksift.plans.daily import DailyRunner, prepare_raw_partitions
from tracksift.sources import datasets as D
from tracksift.sources.datasets import Layout, read
from tracksift.sources.tables import LogTables

DAY = "2026-03-04"
NEXT = "2026-03-05"


def fresh_runner(spark, tables):
    layout = Layout(tempfile.mkdtemp(prefix="tracksift-daily-"))
    prepare_raw_partitions(spark, tables.access_lines, layout)
    return DailyRunner(spark, layout, tables.host_lookup, tables.bot_signatures)


def rows(df, key=("session_date", "session_id")):
    return sorted(tuple(r) for r in df.select(*key, *[c for c in df.columns if c not in key]).collect())


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return LogTables.load(spark, os.path.join(data_root, "sf0.01"))


@pytest.fixture(scope="module")
def single(spark, tables):
    r = fresh_runner(spark, tables)
    outcome = r.run([DAY])
    return r, outcome


def test_run_writes_every_dataset(spark, single):
    r, outcome = single
    assert outcome.status == "success"
    for ds in (D.NORMALIZED_EVENTS, D.SESSIONIZED_EVENTS, D.SESSION_FEATURES,
               D.SESSION_FEATURES_ENRICHED, D.SUSPICIOUS_SESSIONS, D.DAILY_ABUSE_SUMMARY,
               D.QUARANTINED_RAW_EVENTS, D.PARSE_FAILURE_SUMMARY, D.MANIFESTS):
        assert read(spark, r.layout, ds, [DAY]).count() > 0, ds.name
    m = read(spark, r.layout, D.MANIFESTS, [DAY]).collect()[0]
    assert m.run_id.startswith(DAY + "__") and m.dq_passed
    assert m.session_feature_rows == m.session_feature_enriched_rows == m.suspicious_session_rows
    assert m.summary_rows == 1 and m.validation_errors == ""


def test_replay_is_idempotent_and_replaces_stale_rows(spark, tables, single):
    clean, _ = single
    r = fresh_runner(spark, tables)
    from tracksift.config import Settings
    stale = DailyRunner(spark, r.layout, tables.host_lookup, tables.bot_signatures,
                        Settings(session_timeout_seconds=300, bucket_seconds=60))
    stale.run([DAY, NEXT])
    r.run([DAY])
    r.run([DAY])
    for ds in (D.SESSIONIZED_EVENTS, D.SESSION_FEATURES, D.SUSPICIOUS_SESSIONS, D.DAILY_ABUSE_SUMMARY):
        cols = [c for c in D.read(spark, r.layout, ds, [DAY]).columns]
        got = read(spark, r.layout, ds, [DAY]).select(*cols)
        want = read(spark, clean.layout, ds, [DAY]).select(*cols)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, ds.name
    # The other date keeps what the earlier run wrote.
    assert read(spark, r.layout, D.SUSPICIOUS_SESSIONS, [NEXT]).count() > 0


def test_backfill_equals_separate_runs(spark, tables, single):
    one_day, _ = single
    other = fresh_runner(spark, tables)
    other.run([NEXT])
    both = fresh_runner(spark, tables)
    both.run([DAY, NEXT])
    assert rows(both.scored([DAY])) == rows(one_day.scored([DAY]))
    assert rows(both.scored([NEXT])) == rows(other.scored([NEXT]))


def test_empty_date_succeeds_and_clears(spark, tables):
    r = fresh_runner(spark, tables)
    empty_day = "2026-03-20"
    stale = spark.createDataFrame(
        [(dt.date(2026, 3, 20), "ValueError", 5)], "process_date date, error_type string, error_count bigint"
    )
    stale.write.mode("overwrite").partitionBy("process_date").parquet(r.layout.path(D.PARSE_FAILURE_SUMMARY))
    outcome = r.run([empty_day])
    assert outcome.failed_stage is None
    assert read(spark, r.layout, D.PARSE_FAILURE_SUMMARY, [empty_day]).count() == 0
    assert read(spark, r.layout, D.DAILY_ABUSE_SUMMARY, [empty_day]).count() == 0
    m = read(spark, r.layout, D.MANIFESTS, [empty_day]).collect()[0]
    assert m.summary_rows == 0 and m.session_feature_rows == 0


def test_checks_fire_on_corrupted_metrics(spark):
    from tracksift.operators import quality
    base = {m: (0.0 if m == "non_benign_ratio_pct" else 0) for m in quality.RUN_METRICS}
    base.update(raw_partition_rows=10, normalized_rows=12, summary_rows=2, session_feature_rows=5,
                session_feature_enriched_rows=4, flagged_session_rows=5, suspicious_session_rows=5,
                invalid_mean_gap_rows=1, benign_rows=0)
    df = spark.createDataFrame([tuple(base.values())], ", ".join(
        f"{k} {'double' if k == 'non_benign_ratio_pct' else 'bigint'}" for k in base))
    v = quality.validate(df).collect()[0]
    assert not v.dq_passed
    for msg in ("normalized_rows > raw_partition_rows", "summary_rows must be 0 or 1",
                "session_feature_enriched_rows != session_feature_rows", "invalid_mean_gap_rows > 0"):
        assert msg in v.validation_errors
    assert "flagged_ratio > 0.9" in v.validation_warnings and "benign_rows == 0" in v.validation_warnings
    assert len(quality.run_checks()) == 29
    assert sum(c.severity == "error" for c in quality.run_checks()) == 24


def test_an_unreadable_date_costs_the_others_no_second_run(spark, tables, monkeypatch):
    layout = Layout(tempfile.mkdtemp(prefix="tracksift-damaged-"))
    dates = ["2026-03-03", "2026-03-04", "2026-03-05"]
    prepare_raw_partitions(spark, tables.access_lines, layout, dates)
    # Made-up damage: text where the middle date's Parquet files should be.
    spark.createDataFrame([("no Parquet",)], "value string").write.mode("overwrite").text(f"{layout.path(D.RAW_LOGS)}/dt={dates[1]}")
    parsed, parse = [], DailyRunner.parse
    monkeypatch.setattr(DailyRunner, "parse", lambda self, days: parsed.append(days) or parse(self, days))
    outcomes = DailyRunner(spark, layout, tables.host_lookup, tables.bot_signatures).run_range(dates)
    assert parsed == [dates[1:2], dates[::2]]
    assert {d: o.completed for o in outcomes for d in o.dates} == dict(zip(dates, (True, False, True)))


def test_failed_stage_stops_later_stages_and_writes_manifest(spark, tables):
    layout = Layout(tempfile.mkdtemp(prefix="tracksift-fail-"))
    prepare_raw_partitions(spark, tables.access_lines, layout)
    # Signatures that can't be read make the enrichment stage fail.
    unreadable = tables.bot_signatures.withColumn("pattern", F.raise_error(F.lit("unreadable")).cast("string"))
    r = DailyRunner(spark, layout, tables.host_lookup, unreadable)
    outcome = r.run([DAY])
    assert outcome.status == "failed" and outcome.failed_stage == "enrich"
    assert read(spark, layout, D.SESSION_FEATURES, [DAY]).count() > 0
    assert read(spark, layout, D.SESSION_FEATURES_ENRICHED, [DAY]).count() == 0
    assert read(spark, layout, D.SUSPICIOUS_SESSIONS, [DAY]).count() == 0
    m = read(spark, layout, D.MANIFESTS, [DAY]).collect()[0]
    assert m.status == "failed" and m.error_message.startswith("enrich failed")
    with pytest.raises(RuntimeError, match="enrich failed"):
        outcome.require_success()
