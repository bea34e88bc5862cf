"""Declared schemas of every input and dataset; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "array<string>": T.ArrayType(T.StringType()),
}

TOP_IPS_TYPE = T.ArrayType(
    T.StructType([T.StructField("src_ip", T.StringType()), T.StructField("session_count", T.LongType())])
)
BAND_COUNTS_TYPE = T.ArrayType(
    T.StructType([T.StructField("risk_band", T.StringType()), T.StructField("session_count", T.LongType())])
)
_COMPLEX = {"top_ips": TOP_IPS_TYPE, "band_counts": BAND_COUNTS_TYPE}


def _struct(spec: str) -> T.StructType:
    """Schema from "name type, name type, ..." with the simple types above."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _COMPLEX.get(kind) or _SIMPLE[kind], True))
    return T.StructType(fields)


# Inputs
ACCESS_LINES = _struct("source_file string, line_no bigint, raw_line string")
LOG_FILES = _struct(
    "source_file string, server string, utc_offset string, log_hour timestamp, "
    "received_at timestamp, delivery int"
)
HOST_LOOKUP = _struct(
    "client string, hostname string, alias_list string, address_list string, "
    "looked_up_at timestamp"
)
BOT_SIGNATURES = _struct("kind string, pattern string, added_at timestamp")

# Routing
RAW_REJECTS = _struct(
    "source_file string, line_no bigint, raw_line string, raw_timestamp string, "
    "error_type string, error_message string"
)

# Parsing
EVENT_COLUMNS = (
    "source_file string, line_no bigint, event_time timestamp, event_date date, "
    "src_ip string, method string, raw_path string, path string, path_template string, "
    "query_string string, protocol string, status_code int, bytes_sent bigint, "
    "referer string, user_agent string, is_asset boolean, asset_type string, "
    "is_robots_request boolean, line_hash string"
)
EVENTS = _struct(EVENT_COLUMNS)
PARSE_REJECTS = _struct(
    "source_file string, line_no bigint, raw_line string, error_code string, "
    "error_type string, error_message string, line_hash string"
)

# Sessions
SESSION_COLUMNS = (
    "prev_event_time timestamp, gap_from_prev_request_sec bigint, is_new_session int, "
    "session_sequence bigint, event_order_in_session int, session_id string, "
    "session_date date, session_event_count bigint, session_start_ts timestamp, "
    "session_end_ts timestamp, session_duration_sec bigint"
)
SESSIONIZED_EVENTS = _struct(EVENT_COLUMNS + ", " + SESSION_COLUMNS)

FEATURE_COLUMNS = (
    "session_id string, session_date date, src_ip string, user_agent string, "
    "session_start_ts timestamp, request_count bigint, requests_per_minute double, "
    "session_duration_sec bigint, unique_paths bigint, unique_path_templates bigint, "
    "missing_referer_ratio double, html_to_asset_ratio double, status_4xx_ratio double, "
    "mean_inter_request_gap double"
)
SESSION_FEATURES = _struct(FEATURE_COLUMNS)
ENRICHED_SESSIONS = _struct(
    FEATURE_COLUMNS
    + ", hostname string, has_hostname boolean, is_known_bot_domain boolean, "
    "is_known_bot_ua boolean"
)
SCORED_SESSIONS = _struct(
    FEATURE_COLUMNS
    + ", hostname string, has_hostname boolean, is_known_bot_domain boolean, "
    "context_tag string, rule_score int, risk_band string, top_reasons array<string>"
)
ABUSE_SUMMARY = _struct(
    "event_date date, suspicious_session_count bigint, high_risk_session_count bigint, "
    "medium_risk_session_count bigint, low_risk_session_count bigint, "
    "top_flagged_ips top_ips, risk_band_distribution band_counts"
)
PARSE_FAILURE_SUMMARY = _struct("process_date date, error_type string, error_count bigint")


def names(schema: T.StructType) -> list[str]:
    """Column names of a schema, in order."""
    return [f.name for f in schema.fields]
