"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` is a folder holding the input tables as Parquet
(access_lines, log_files, host_lookup, bot_signatures).  Jobs that publish
date-partitioned datasets write them under a fresh folder inside the
session's shared checkpoint folder (spark.checkpoint.dir) and return what
they wrote.  Dates default to 2026-03-04 and the range to the seven days
2026-03-02 to 2026-03-08; every job also accepts its own parameters.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksift.config import Settings
from tracksift.functions import parsing as P
from tracksift.operators import (
    approx,
    clients,
    deliveries,
    enrich,
    features,
    harvest,
    learning,
    networks,
    parse,
    probing,
    quality,
    rate_limit,
    reports,
    routing,
    sessions,
    summaries,
    traffic,
)
from tracksift.plans import published
from tracksift.plans.daily import DailyRunner, date_range, prepare_raw_partitions, require_all
from tracksift.plans.whole_log import WholeLog
from tracksift.sources import datasets as D
from tracksift.sources.datasets import Layout, read
from tracksift.sources.storage import materialize, work_dir
from tracksift.sources.tables import LogTables

DEFAULT_DATE = "2026-03-04"
DEFAULT_START = "2026-03-02"
DEFAULT_END = "2026-03-08"


def whole_log(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> WholeLog:
    return WholeLog(LogTables.load(spark, data_dir), settings)


# -- parsing ---------------------------------------------------------------


def partition_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write routed lines by date and rejected lines; return every line with its date or reject reason."""
    w = whole_log(spark, data_dir)
    prepare_raw_partitions(spark, w.tables.access_lines, Layout(work_dir(spark, "partition_raw_lines")))
    return w.routed_tags


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that passes all checks, as a typed request event."""
    return whole_log(spark, data_dir).events


def quarantine_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that fails parsing, with its first failed check."""
    return whole_log(spark, data_dir).rejects


def split_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request target of well-formed requests, split into
    path and query string."""
    tagged = whole_log(spark, data_dir).tagged
    requests = tagged.where(
        F.col("error_code").isNull() | F.col("error_code").isin(parse.BAD_TARGET, parse.BAD_BYTES)
    )
    targets = requests.select(F.col("_target").alias("target")).distinct()
    return P.with_split_target(targets, "target").withColumnRenamed("target_ok", "ok")


def path_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event path with its template."""
    w = whole_log(spark, data_dir)
    paths = w.events.select("path").distinct()
    return P.with_path_template(paths, "path", w.settings.template_families)


def classify_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event path with its asset class and robots flag."""
    paths = whole_log(spark, data_dir).events.select("path").distinct()
    return P.with_asset_class(paths, "path")


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line fingerprints that occur more than once across all files."""
    return traffic.duplicate_lines(LogTables.load(spark, data_dir).access_lines)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date, events that arrived in files received after the date."""
    w = whole_log(spark, data_dir)
    return traffic.late_arrivals(w.events, w.tables.log_files)


# -- sessions, features, context, scores -------------------------------------


def sessionize_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of the whole log with its session."""
    return whole_log(spark, data_dir).sessionized


def session_features_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight behavioural features for every session of the whole log."""
    return whole_log(spark, data_dir).features


def session_features_in_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session features with the mean gap taken inside each session only."""
    return whole_log(spark, data_dir, Settings(gap_scope="session")).features


def clean_hostname_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable hostname per client address from the reverse-DNS export."""
    return enrich.clean_hostname_lookup(LogTables.load(spark, data_dir).host_lookup)


def enrich_sessions_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session with hostname and known-bot context."""
    return whole_log(spark, data_dir).enriched


def score_sessions_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session scored by the seven rules, with band, reasons and context."""
    return whole_log(spark, data_dir).scored


def midnight_crossing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-log sessions that run past midnight UTC."""
    w = whole_log(spark, data_dir)
    return traffic.midnight_crossing_sessions(sessions.sessions_by_bucket(w.events, w.settings))


# -- traffic and actors -------------------------------------------------------


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hourly_traffic_profile(whole_log(spark, data_dir).events)


def template_error_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.template_error_hotspots(whole_log(spark, data_dir).events)


def robots_fetchers(spark: SparkSession, data_dir: str) -> DataFrame:
    w = whole_log(spark, data_dir)
    return traffic.robots_fetchers(w.events, w.bot_agents)


def bot_traffic_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.bot_traffic_share_daily(whole_log(spark, data_dir).scored)


def hourly_flagged_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """When automated traffic peaks: flagged sessions' share of each hour's requests."""
    w = whole_log(spark, data_dir).keep_requests("event_time")
    return traffic.hourly_flagged_share(w.sessionized, w.scored)


def actor_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.actor_daily_activity(whole_log(spark, data_dir).scored)


def repeat_offender_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.repeat_offender_ips(whole_log(spark, data_dir).scored)


def probing_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that request nearly the same failing paths, as scanners spread over many addresses do."""
    return probing.probing_groups(whole_log(spark, data_dir).events)


def session_history_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session with what its address did on earlier dates."""
    return clients.session_history(whole_log(spark, data_dir).keep("scored").scored)


def session_entry_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page sequences by which sessions enter and move through the site, per risk band."""
    w = whole_log(spark, data_dir).keep_requests("event_order_in_session")
    return clients.entry_paths(w.sessionized, w.scored)


def crawler_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose user agent claims to be a known crawler, checked against their hostname."""
    w = whole_log(spark, data_dir)
    return clients.crawler_identity(w.scored, w.tables.bot_signatures, w.bot_agents)


def rate_limit_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom a limit of 30 requests, regained one every two seconds, would have blocked."""
    w = whole_log(spark, data_dir).keep_requests(*sessions.ORDER_COLUMNS)
    return rate_limit.blocked_clients(w.sessionized, w.scored)


def network_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short list of networks to block that spares every client that isn't flagged."""
    return networks.blocklist(whole_log(spark, data_dir).scored)


def content_harvest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date by date, how much of each page family automated sessions have fetched so far."""
    w = whole_log(spark, data_dir).keep_requests("event_date")
    return harvest.harvest_progress(w.sessionized, w.scored)


# -- deliveries -----------------------------------------------------------------


def log_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours for which a server shipped no log, so that incomplete dates aren't taken for quiet ones."""
    w = whole_log(spark, data_dir)
    return deliveries.delivery_gaps(w.events, w.tables.log_files)


def merge_repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each request once where logs were shipped again, and show the sessions that had been inflated.

    The merged lines are written by date, ready for a daily run, with a
    quarantine of those without a readable time.
    """
    tables = LogTables.load(spark, data_dir)
    merged = materialize(deliveries.merge_deliveries(tables.access_lines, tables.log_files))
    prepare_raw_partitions(spark, merged, Layout(work_dir(spark, "merge_repeated_deliveries")))
    return deliveries.inflated_sessions(WholeLog(tables).scored, WholeLog(replace(tables, access_lines=merged)).scored)


# -- summaries and reports ----------------------------------------------------


def daily_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.daily_risk_counts(whole_log(spark, data_dir).flagged)


def daily_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.daily_top_ips(whole_log(spark, data_dir).flagged)


def daily_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.daily_band_distribution(whole_log(spark, data_dir).flagged)


def context_signal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.context_signal_mix(whole_log(spark, data_dir).scored)


def ip_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ip_concentration(whole_log(spark, data_dir).scored)


def ip_bucket_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ip_bucket_share(reports.ip_concentration(whole_log(spark, data_dir).scored))


def risk_distribution(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    return reports.risk_distribution(whole_log(spark, data_dir).scored, date)


def context_distribution(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    return reports.context_distribution(whole_log(spark, data_dir).scored, date)


def top_suspicious_sessions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.top_suspicious_sessions(whole_log(spark, data_dir).scored, n)


def session_drilldown(
    spark: SparkSession, data_dir: str, session_id: str | None = None
) -> DataFrame:
    """First ten requests of one session; by default the most suspicious one."""
    w = whole_log(spark, data_dir).keep_requests(*sessions.ORDER_COLUMNS, "event_order_in_session")
    if session_id is None:
        ids = reports.top_suspicious_sessions(w.scored, 1).select("session_id")
    else:
        ids = spark.createDataFrame([(session_id,)], "session_id string")
    return reports.session_drilldown(w.sessionized, ids)


def benign_vs_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.benign_vs_high_risk(whole_log(spark, data_dir).scored)


def _routed_rejects(w: WholeLog) -> DataFrame:
    """Rejects of lines that routing gave a date, with that date."""
    routed = routing.routed(w.routed_tags)
    return parse.rejects(parse.tag_lines(routed), keep=("dt",))


def top_quarantine_errors(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The most frequent parse error types over all dates, with the total."""
    return reports.top_quarantine_errors(_routed_rejects(whole_log(spark, data_dir)), n)


# -- data quality ---------------------------------------------------------------


def dq_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each log dataset per date."""
    w = whole_log(spark, data_dir).keep_requests().keep("features", "scored")
    parts = [
        quality.row_counts(routing.routed(w.routed_tags), "routed_lines", "dt"),
        quality.row_counts(routing.rejected(w.routed_tags), "raw_rejects", None),
        quality.row_counts(w.requests, "events", "event_date"),
        quality.row_counts(w.sessionized, "sessionized_events", "session_date"),
        quality.row_counts(w.features, "session_features", "session_date"),
        quality.row_counts(w.scored, "scored_sessions", "session_date"),
        quality.row_counts(w.flagged, "flagged_sessions", "session_date"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beyond the first per key in each dataset and date."""
    w = whole_log(spark, data_dir)
    events = w.stored_events  # before the features, which are then made from them
    w.keep("features", "enriched", "scored")
    return (
        quality.duplicate_counts(events, "events", "event_date", "line_hash")
        .unionByName(quality.duplicate_counts(w.features, "session_features", "session_date", "session_id"))
        .unionByName(quality.duplicate_counts(w.enriched, "enriched_sessions", "session_date", "session_id"))
        .unionByName(quality.duplicate_counts(w.scored, "scored_sessions", "session_date", "session_id"))
    )


def dq_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in required event columns and session ids per event date."""
    w = whole_log(spark, data_dir)
    ev = quality.null_counts(
        w.stored_events,
        "event_date",
        {c: f"null_{c}" for c in ("event_time", "src_ip", "method", "path")},
    )
    ses = quality.null_counts(w.session_requests, "event_date", {"session_id": "null_session_id"})
    out = ev.join(ses, "event_date", "left")
    return out.select(
        "event_date", "null_event_time", "null_src_ip", "null_method", "null_path",
        F.coalesce("null_session_id", F.lit(0)).alias("null_session_id"),
    )


def dq_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.range_counts(whole_log(spark, data_dir).scored)


def dq_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_value_counts(whole_log(spark, data_dir).scored)


def dq_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rejects of routed lines and their distinct error types and codes per dt."""
    return quality.reject_value_counts(_routed_rejects(whole_log(spark, data_dir)))


def dq_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.risk_counts(whole_log(spark, data_dir).scored)


# -- estimates and models ---------------------------------------------------------


def approx_daily_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.daily_distinct_actors(whole_log(spark, data_dir).events)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.feature_quantiles(whole_log(spark, data_dir).scored)


def approx_heavy_hitter_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_ips(whole_log(spark, data_dir).events)


def approx_session_path_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.session_path_diversity(whole_log(spark, data_dir).session_requests)


def session_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.behaviour_clusters(whole_log(spark, data_dir).scored)


def model_based_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.model_scores(whole_log(spark, data_dir).scored)


# -- daily runs over written datasets ---------------------------------------------


def _runner(
    spark: SparkSession, data_dir: str, purpose: str, dates: list[str], settings: Settings = Settings()
) -> DailyRunner:
    """A runner over a fresh layout whose routed lines cover `dates` and the day before each."""
    import datetime as _dt

    tables = LogTables.load(spark, data_dir)
    layout = Layout(work_dir(spark, purpose))
    needed = sorted(
        set(dates)
        | {(_dt.date.fromisoformat(d) - _dt.timedelta(days=1)).isoformat() for d in dates}
    )
    prepare_raw_partitions(spark, tables.access_lines, layout, needed)
    return DailyRunner(spark, layout, tables.host_lookup, tables.bot_signatures, settings)


def _through(runner: DailyRunner, stage: str, dates: list[str]) -> None:
    """Run the daily stages for `dates` up to and including `stage`."""
    from tracksift.plans.daily import STAGES

    for name in STAGES[: STAGES.index(stage) + 1]:
        getattr(runner, name)(dates)


def parse_day(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Parse one date's routed lines; events and rejects are written."""
    r = _runner(spark, data_dir, "parse_day", [date])
    _through(r, "parse", [date])
    return read(spark, r.layout, D.NORMALIZED_EVENTS, [date])


def sessionize_day(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    r = _runner(spark, data_dir, "sessionize_day", [date])
    _through(r, "sessionize", [date])
    return read(spark, r.layout, D.SESSIONIZED_EVENTS, [date])


def session_features_day(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    r = _runner(spark, data_dir, "session_features_day", [date])
    _through(r, "features", [date])
    return read(spark, r.layout, D.SESSION_FEATURES, [date])


def enrich_sessions_day(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    r = _runner(spark, data_dir, "enrich_sessions_day", [date])
    _through(r, "enrich", [date])
    return read(spark, r.layout, D.SESSION_FEATURES_ENRICHED, [date])


def detect_sessions_day(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    r = _runner(spark, data_dir, "detect_sessions_day", [date])
    _through(r, "detect", [date])
    return read(spark, r.layout, D.SUSPICIOUS_SESSIONS, [date])


def abuse_summary_day(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    r = _runner(spark, data_dir, "abuse_summary_day", [date])
    _through(r, "abuse_summary", [date])
    return read(spark, r.layout, D.DAILY_ABUSE_SUMMARY, [date])


def parse_failure_summary_day(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    r = _runner(spark, data_dir, "parse_failure_summary_day", [date])
    r.parse([date])
    r.parse_failure_summary([date])
    return read(spark, r.layout, D.PARSE_FAILURE_SUMMARY, [date])


def daily_run(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Every daily stage for one date plus the audit; returns the scored sessions."""
    r = _runner(spark, data_dir, "daily_run", [date])
    r.run([date]).require_success()
    return r.scored([date])


def audit_day(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """The run manifest of one date: status, timing, verdict and metrics."""
    r = _runner(spark, data_dir, "audit_day", [date])
    r.run([date]).require_success()
    return read(spark, r.layout, D.MANIFESTS, [date])


def run_metrics(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """All 33 quality metrics of one date's run in one row."""
    r = _runner(spark, data_dir, "run_metrics", [date])
    r.run([date]).require_success()
    return r.metrics([date])


def validate_run(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """The verdict on one date's run: pass or fail with error and warning messages."""
    r = _runner(spark, data_dir, "validate_run", [date])
    r.run([date]).require_success()
    return quality.validate(r.metrics([date])).select(
        "process_date", "dq_passed", "validation_errors", "validation_warnings"
    )


def backfill_range(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """The daily job for every date of an inclusive range, in one plan per stage."""
    dates = date_range(start, end)
    r = _runner(spark, data_dir, "backfill_range", dates)
    require_all(r.run_range(dates))
    return r.scored(dates)


def refit_rule_thresholds(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Fit the thresholds to the traffic of a published range and show how sessions change bands."""
    from tracksift.plans.refit import refit_thresholds

    dates = date_range(start, end)
    r = _runner(spark, data_dir, "refit_rule_thresholds", dates)
    require_all(r.run_range(dates))
    return refit_thresholds(r, dates)


def erase_client_data(
    spark: SparkSession, data_dir: str, address: str = "10.250.3.1", start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Erase one client from everything a range published and report what was removed."""
    from tracksift.plans.erasure import erase_client

    tables, layout = LogTables.load(spark, data_dir), Layout(work_dir(spark, "erase_client_data"))
    prepare_raw_partitions(spark, tables.access_lines, layout)
    runner = DailyRunner(spark, layout, tables.host_lookup, tables.bot_signatures)
    require_all(runner.run_range(date_range(start, end)))
    return erase_client(spark, layout, address)


def inspect_published_outputs(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Review what a backfilled range published for one date, from the stored datasets."""
    dates = date_range(start, end)
    r = _runner(spark, data_dir, "inspect_published_outputs", dates)
    require_all(r.run_range(dates))
    return published.review(spark, r.layout, date)


def sample_day(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE, n: int = 100_000
) -> DataFrame:
    """The first n events of one date in time order, for a small local run."""
    r = _runner(spark, data_dir, "sample_day", [date])
    r.parse([date])
    return sessions.first_events(read(spark, r.layout, D.NORMALIZED_EVENTS, [date]), n)


def daily_summary_listing(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, n: int = 10
) -> DataFrame:
    """The first n daily abuse summaries of a backfilled range, by date."""
    dates = date_range(start, end)
    r = _runner(spark, data_dir, "daily_summary_listing", dates)
    r.run(dates).require_success()
    return reports.first_by_date(read(spark, r.layout, D.DAILY_ABUSE_SUMMARY, dates), n)


def sessionize_carry_over(spark: SparkSession, data_dir: str, days_per_step: int = 1) -> DataFrame:
    """Whole-log session features built one date at a time with carried state."""
    from tracksift.plans.carry_over import CarryOverRun

    w = whole_log(spark, data_dir)
    events = w.stored_events
    dates = sorted(str(r[0]) for r in events.select("event_date").distinct().collect())
    run = CarryOverRun(spark, work_dir(spark, "sessionize_carry_over"), w.settings)
    return run.run(events, dates, days_per_step)


def ingest_new_files(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """Route log files incrementally in arrival order, resuming without loss or repeats.

    Runs the ingestion in two passes over the same storage: up to the
    midpoint of the arrival period and up to the cutoff (default: the latest
    arrival).  Returns everything ingested, as routed lines.
    """
    import datetime as _dt

    from tracksift.plans.ingest import IncrementalIngest

    tables = LogTables.load(spark, data_dir)
    bounds = tables.log_files.agg(
        F.unix_micros(F.min("received_at")).alias("lo"), F.unix_micros(F.max("received_at")).alias("hi")
    ).collect()[0]
    # Read as numbers, so that the driver's own time zone plays no part.
    at = lambda micros: _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)
    final = _dt.datetime.fromisoformat(cutoff) if cutoff else at(bounds.hi)
    final = final.replace(tzinfo=_dt.timezone.utc) if final.tzinfo is None else final
    lo = at(bounds.lo)
    middle = lo + (final - lo) / 2
    ingest = IncrementalIngest(spark, work_dir(spark, "ingest_new_files"))
    ingest.run(tables.access_lines, tables.log_files, middle)
    ingest.run(tables.access_lines, tables.log_files, final)
    return ingest.result()


def late_file_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each date's published figures change as log files arrive, some of them days late."""
    from tracksift.plans.revisions import FileRevisions

    t = LogTables.load(spark, data_dir)
    revisions = FileRevisions(spark, work_dir(spark, "late_file_revisions"), t.host_lookup, t.bot_signatures)
    return revisions.apply(t.access_lines, t.log_files)


def session_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-of-two histogram of request gaps per actor, bots apart, for tuning the timeout."""
    w = whole_log(spark, data_dir)
    return traffic.session_gap_histogram(w.session_requests, w.bot_agents)


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions each rule flags at 0.5x to 1.5x its threshold, to tune thresholds per site."""
    w = whole_log(spark, data_dir)
    return reports.rule_threshold_sweep(w.scored, w.settings.thresholds)


def actor_user_agent_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses whose user agent changes across a day's sessions."""
    return traffic.actor_user_agent_churn(whole_log(spark, data_dir).scored)
