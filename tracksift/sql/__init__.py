"""Reference SQL in DuckDB's dialect for the jobs whose result it can state.

log_chain.sql holds the common table expressions of the whole-log chain;
each other file is the final SELECT of one job over those expressions.  The
tests run them on DuckDB over the same Parquet tables and compare with the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# Job name -> file holding the final SELECT (named for what it computes).
REFERENCE_FILES = {
    "parse_access_log": "parsed_events",
    "quarantine_parse_errors": "parse_rejects",
    "partition_raw_lines": "routed_lines",
    "split_target": "target_splits",
    "path_template": "path_templates",
    "classify_asset": "asset_classes",
    "duplicate_lines": "repeated_line_fingerprints",
    "late_arrivals": "late_event_counts",
    "sessionize_log": "sessionized_events",
    "session_features_log": "session_features",
    "session_features_in_session_gaps": "session_features_in_session_gaps",
    "clean_hostname_lookup": "clean_hostnames",
    "enrich_sessions_log": "enriched_sessions",
    "midnight_crossing_sessions": "midnight_crossing_sessions",
    "hourly_traffic_profile": "hourly_traffic",
    "template_error_hotspots": "template_errors",
    "robots_fetchers": "robots_fetchers",
    "bot_traffic_share_daily": "daily_traffic_share",
    "hourly_flagged_share": "hourly_flagged_requests",
    "actor_daily_activity": "actor_daily_activity",
    "repeat_offender_ips": "repeat_offender_addresses",
    "daily_risk_counts": "daily_risk_counts",
    "daily_top_ips": "daily_top_addresses",
    "daily_band_distribution": "daily_band_counts",
    "context_signal_mix": "context_signal_mix",
    "ip_concentration": "address_concentration",
    "ip_bucket_share": "address_bucket_share",
    "risk_distribution": "risk_band_counts",
    "context_distribution": "context_tag_counts",
    "benign_vs_high_risk": "benign_vs_high_risk_means",
    "dq_row_counts": "dataset_row_counts",
    "dq_duplicates": "dataset_duplicate_counts",
    "dq_nulls": "required_null_counts",
    "dq_out_of_range": "feature_range_violations",
    "dq_invalid_values": "invalid_label_counts",
    "dq_distinct_values": "reject_value_counts",
    "dq_risk_metrics": "daily_risk_metrics",
    "top_quarantine_errors": "top_reject_types",
    "session_drilldown": "top_session_first_requests",
    "session_gap_histogram": "request_gap_histogram",
    "rule_threshold_sweep": "rule_threshold_counts",
    "actor_user_agent_churn": "agent_churn_by_address",
}


def reference_sql(job: str) -> str:
    """Full DuckDB query for a job: the shared chain plus its final SELECT."""
    chain = (HERE / "log_chain.sql").read_text()
    final = (HERE / f"{REFERENCE_FILES[job]}.sql").read_text()
    return "WITH\n" + chain.strip() + "\n" + final
