"""Physical plan checks: the jobs stay in the JVM and shuffle only where needed."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tracksift import jobs
from tracksift.operators import sessions

WHOLE_LOG_JOBS = (
    "parse_access_log", "quarantine_parse_errors", "sessionize_log", "session_features_log",
    "score_sessions_log", "daily_top_ips", "context_signal_mix", "ip_bucket_share",
    "bot_traffic_share_daily", "duplicate_lines", "late_arrivals", "dq_row_counts",
    "approx_feature_quantiles", "session_gap_histogram",
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", WHOLE_LOG_JOBS)
def test_no_python_or_cross_products(spark, sf001, job):
    plan = plan_of(getattr(jobs, job)(spark, sf001))
    assert not [f for f in FORBIDDEN if f in plan]


def test_sessionizer_shuffles_events_once(spark, sf001):
    w = jobs.whole_log(spark, sf001)
    plan = plan_of(w.sessionized)
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    # Bucket counts may move several times; the events, with their other columns, move once.
    assert sum("raw_path" in columns for columns in exchanges) == 1


def wide_exchanges(df) -> int:
    """How many shuffles move events with all their columns."""
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan_of(df))
    return sum("raw_path" in columns for columns in exchanges)


def test_date_runs_shuffle_events_once(spark, sf001):
    runner = jobs._runner(spark, sf001, "test-date-run", [jobs.DEFAULT_DATE])
    runner.parse([jobs.DEFAULT_DATE])
    assert wide_exchanges(runner.sessionized_for([jobs.DEFAULT_DATE])) == 1


def test_events_move_without_columns_that_others_determine(spark, sf001):
    runner = jobs._runner(spark, sf001, "test-date-run", [jobs.DEFAULT_DATE])
    runner.parse([jobs.DEFAULT_DATE])
    for df in (jobs.whole_log(spark, sf001).sessionized, runner.sessionized_for([jobs.DEFAULT_DATE])):
        exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan_of(df))
        assert not any(column in e for e in exchanges for column in ("query_string", "asset_type", "is_robots_request"))


def test_parsing_a_date_stores_only_its_datasets(spark, sf001, monkeypatch):
    from tracksift.plans import daily

    stored = []
    monkeypatch.setattr(daily, "materialize", lambda df: stored.append(df) or df)
    runner = jobs._runner(spark, sf001, "test-date-run", [jobs.DEFAULT_DATE])
    runner.parse([jobs.DEFAULT_DATE])
    assert not stored


def test_first_events_of_a_date_need_no_shuffle_by_date(spark, tmp_path):
    from tracksift import schemas
    from tracksift.operators.sessions import first_events

    spark.createDataFrame([], schemas.EVENTS).write.parquet(f"{tmp_path}/events")
    plan = plan_of(first_events(spark.read.schema(schemas.EVENTS).parquet(f"{tmp_path}/events"), 5))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_kept_requests_hold_only_what_is_read(spark, sf001):
    columns = jobs.whole_log(spark, sf001).keep_requests("event_time").sessionized.columns
    assert "event_time" in columns and "session_id" in columns and "raw_path" not in columns


def test_scores_move_no_order_columns(spark, sf001):
    plan = plan_of(jobs.score_sessions_log(spark, sf001))
    assert not any(column in plan for column in ("line_hash", "_hash", "line_no", "raw_path"))


def test_features_move_requests_before_any_sort(spark, sf001):
    from tracksift.operators.features import session_features
    from tracksift.sources.storage import store

    plan = plan_of(session_features(store(jobs.whole_log(spark, sf001).sessionized, "test-sessionized")))
    first = lambda node: min(int(n) for n in re.findall(rf"\((\d+)\) {node}\n", plan))
    assert first("Exchange") < first("SortAggregate") and "Expand" not in plan


def test_run_metrics_count_equal_lines_by_short_hashes(spark, sf001):
    from tracksift.plans.daily import run_metrics

    runner = jobs._runner(spark, sf001, "test-metrics", [jobs.DEFAULT_DATE])
    runner.parse([jobs.DEFAULT_DATE])
    assert "unhex(line_hash" not in plan_of(run_metrics(spark, runner.layout, [jobs.DEFAULT_DATE]))


def test_bucket_rows_move_packed_session_ids(spark, sf001):
    w = jobs.whole_log(spark, sf001)
    schema = dict(sessions._stitched(
        w.requests.selectExpr("struct(src_ip, user_agent) _actor", "unix_seconds(event_time) _t", "unix_seconds(event_time) div 600 _b"), ["_actor"], 1800
    ).dtypes)
    assert schema["_sid"] == "struct<raw:binary,text:string>"


def test_midnight_crossings_join_no_events(spark, sf001):
    assert "Join" not in plan_of(jobs.midnight_crossing_sessions(spark, sf001))


def test_parse_filter_stays_above_the_checks(spark, sf001):
    plan = plan_of(jobs.parse_access_log(spark, sf001))
    assert "CollectMetrics" in plan
    filters = [line for line in plan.splitlines() if line.startswith("Condition")]
    assert all("regexp_replace" not in f and "RLIKE" not in f for f in filters)


def test_date_reads_prune_partitions(spark):
    import tempfile

    from pyspark.sql import functions as F

    from tracksift.sources import datasets as D
    from tracksift.sources.datasets import Layout, read, replace_dates

    layout = Layout(tempfile.mkdtemp(prefix="tracksift-prune-"))
    rows = spark.createDataFrame(
        [("2026-03-01", "ValueError", 1), ("2026-03-02", "ValueError", 2)],
        "process_date string, error_type string, error_count bigint",
    ).withColumn("process_date", F.col("process_date").cast("date"))
    replace_dates(spark, rows, layout, D.PARSE_FAILURE_SUMMARY, ["2026-03-01", "2026-03-02"])
    plan = plan_of(read(spark, layout, D.PARSE_FAILURE_SUMMARY, ["2026-03-02"]))
    scan = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert scan and "2026-03-02" in scan[0]


def test_log_scan_reads_only_the_line_columns(spark, sf001):
    plan = plan_of(jobs.parse_access_log(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<source_file:string,line_no:bigint,raw_line:string>"]
