"""Data-quality metrics and checks, as aggregates over the datasets.

Every metric is a count over one dataset and date; all metrics of a run
come from one aggregate per dataset, joined on the date.  Checks are data:
a list of (severity, message, condition) compiled into one projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksift.functions.parsing import packed
from tracksift.operators.rules import CONTEXT_TAGS, RISK_BANDS


def row_counts(df: DataFrame, dataset: str, date_col: str | None) -> DataFrame:
    """(dataset, date, rows) for each date present; date NULL when undated."""
    date = F.col(date_col) if date_col else F.lit(None).cast("date")
    return df.groupBy(date.alias("date")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(dataset).alias("dataset"), "date", "rows"
    )


def duplicate_counts(df: DataFrame, dataset: str, date_col: str, key: str) -> DataFrame:
    """Rows beyond the first per key value, per date; a NULL key is one value."""
    return df.groupBy(F.col(date_col).alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct(packed(F.col(key)))).alias("duplicate_rows"),
    ).select(F.lit(dataset).alias("dataset"), "date", "rows", "duplicate_rows")


def null_counts(df: DataFrame, date_col: str, columns: dict[str, str]) -> DataFrame:
    """Per date, NULLs of each column, named by `columns` (column -> metric)."""
    return df.groupBy(F.col(date_col).alias(date_col)).agg(
        *[F.count_if(F.col(c).isNull()).alias(m) for c, m in columns.items()]
    )


def out_of_range(col: str, lower: float | None, upper: float | None = None) -> Column:
    """True when outside the inclusive bounds; NULL values pass."""
    c = F.col(col)
    cond = F.lit(False)
    if lower is not None:
        cond = cond | (c < lower)
    if upper is not None:
        cond = cond | (c > upper)
    return F.coalesce(cond, F.lit(False))


RANGE_METRICS = (
    ("invalid_missing_referer_ratio_rows", "missing_referer_ratio", 0, 1),
    ("invalid_status_4xx_ratio_rows", "status_4xx_ratio", 0, 1),
    ("invalid_html_to_asset_ratio_rows", "html_to_asset_ratio", 0, None),
    ("invalid_requests_per_minute_rows", "requests_per_minute", 0, None),
    ("invalid_session_duration_rows", "session_duration_sec", 0, None),
    ("invalid_mean_gap_rows", "mean_inter_request_gap", 0, None),
)


def range_counts(scored: DataFrame, date_col: str = "session_date") -> DataFrame:
    """Per date, sessions whose feature values fall outside their valid range."""
    return scored.groupBy(date_col).agg(
        *[F.count_if(out_of_range(c, lo, hi)).alias(m) for m, c, lo, hi in RANGE_METRICS]
    )


def invalid_value_counts(scored: DataFrame, date_col: str = "session_date") -> DataFrame:
    """Per date, sessions whose band or context tag is not an allowed value."""
    return scored.groupBy(date_col).agg(
        F.count_if(~F.col("risk_band").isin(*RISK_BANDS)).alias("invalid_risk_band_rows"),
        F.count_if(~F.col("context_tag").isin(*CONTEXT_TAGS)).alias("invalid_context_tag_rows"),
    )


def reject_value_counts(rejects: DataFrame, date_col: str = "dt") -> DataFrame:
    """Per date, rejects and their distinct error types and codes."""
    return rejects.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("reject_rows"),
        F.count_distinct("error_type").alias("error_types"),
        F.count_distinct("error_code").alias("error_codes"),
    )


def risk_counts(scored: DataFrame, date_col: str = "session_date") -> DataFrame:
    """Per date, sessions per band, flagged sessions and the flagged percentage
    (rounded half to even)."""
    agg = scored.groupBy(date_col).agg(
        *[F.count_if(F.col("risk_band") == b).alias(f"{b}_risk_rows") for b in ("high", "medium", "low")],
        F.count_if(F.col("risk_band") == "benign").alias("benign_rows"),
        F.count_if(F.col("risk_band") != "benign").alias("flagged_session_rows"),
        F.count(F.lit(1)).alias("_all"),
    )
    return agg.select(
        date_col,
        "high_risk_rows",
        "medium_risk_rows",
        "low_risk_rows",
        "benign_rows",
        "flagged_session_rows",
        F.bround(
            F.lit(100.0) * F.col("flagged_session_rows") / F.greatest(F.col("_all"), F.lit(1)), 2
        ).alias("non_benign_ratio_pct"),
    )


@dataclass(frozen=True)
class Check:
    severity: str  # "error" or "warning"
    message: str
    fires: Column


def _m(name: str) -> Column:
    """A metric column; a missing value counts as 0."""
    return F.coalesce(F.col(name), F.lit(0))


def run_checks() -> list[Check]:
    """The 24 error checks and 5 warnings over one row of run metrics."""

    def gt(a: str, b: str) -> Column:
        return _m(a) > _m(b)

    checks = [
        Check("error", "normalized_rows > raw_partition_rows", gt("normalized_rows", "raw_partition_rows")),
        Check("error", "quarantined_raw_lines > raw_partition_rows", gt("quarantined_raw_lines", "raw_partition_rows")),
        Check("error", "session_feature_enriched_rows != session_feature_rows",
              _m("session_feature_enriched_rows") != _m("session_feature_rows")),
        Check("error", "session_feature_rows > sessionized_rows", gt("session_feature_rows", "sessionized_rows")),
        Check("error", "suspicious_session_rows > session_feature_rows", gt("suspicious_session_rows", "session_feature_rows")),
        Check("error", "suspicious_session_rows > session_feature_enriched_rows",
              gt("suspicious_session_rows", "session_feature_enriched_rows")),
        Check("error", "flagged_session_rows > suspicious_session_rows", gt("flagged_session_rows", "suspicious_session_rows")),
        Check("error", "summary_rows must be 0 or 1", ~_m("summary_rows").isin(0, 1)),
        Check("warning", "normalized_duplicate_rows > 0", _m("normalized_duplicate_rows") > 0),
    ]
    for name in ("session_feature_duplicate_rows", "session_feature_enriched_duplicate_rows",
                 "suspicious_duplicate_rows"):
        checks.append(Check("error", f"{name} > 0", _m(name) > 0))
    checks.append(Check("warning", "quarantined_raw_lines > 0", _m("quarantined_raw_lines") > 0))
    checks.append(Check("warning", "parse_error_raw_events > 0", _m("parse_error_raw_events") > 0))
    for name in ("normalized_null_event_time_rows", "normalized_null_src_ip_rows",
                 "normalized_null_method_rows", "normalized_null_path_rows",
                 "sessionized_null_session_id_rows"):
        checks.append(Check("error", f"{name} > 0", _m(name) > 0))
    for name, _, _, _ in RANGE_METRICS:
        checks.append(Check("error", f"{name} > 0", _m(name) > 0))
    for name in ("invalid_risk_band_rows", "invalid_context_tag_rows"):
        checks.append(Check("error", f"{name} > 0", _m(name) > 0))
    checks.append(Check(
        "warning",
        "flagged_ratio > 0.9",
        (_m("session_feature_rows") > 0)
        & (_m("flagged_session_rows") / _m("session_feature_rows") > 0.9),
    ))
    checks.append(Check(
        "warning",
        "benign_rows == 0",
        (_m("session_feature_rows") > 0) & (_m("benign_rows") == 0),
    ))
    return checks


def validate(metrics: DataFrame, checks: list[Check] | None = None) -> DataFrame:
    """Add dq_passed, validation_errors and validation_warnings (arrays of
    messages in check order) to each row of run metrics."""
    checks = checks or run_checks()

    def fired(severity: str) -> Column:
        return F.array_compact(
            F.array(*[F.when(c.fires, F.lit(c.message)) for c in checks if c.severity == severity])
        )

    return metrics.select(
        "*",
        fired("error").alias("validation_errors"),
        fired("warning").alias("validation_warnings"),
    ).withColumn("dq_passed", F.size("validation_errors") == 0)


# The 33 run metrics in manifest order; all are counts except the percentage.
VOLUME_METRICS = (
    "raw_partition_rows",
    "normalized_rows",
    "quarantined_raw_lines",
    "parse_error_raw_events",
    "parse_error_type_count",
    "sessionized_rows",
    "session_feature_rows",
    "session_feature_enriched_rows",
    "suspicious_session_rows",
    "summary_rows",
)
RISK_METRICS = (
    "flagged_session_rows",
    "non_benign_ratio_pct",
    "high_risk_rows",
    "medium_risk_rows",
    "low_risk_rows",
    "benign_rows",
)
DUPLICATE_METRICS = (
    "normalized_duplicate_rows",
    "session_feature_duplicate_rows",
    "session_feature_enriched_duplicate_rows",
    "suspicious_duplicate_rows",
)
NULL_METRICS = (
    "normalized_null_event_time_rows",
    "normalized_null_src_ip_rows",
    "normalized_null_method_rows",
    "normalized_null_path_rows",
    "sessionized_null_session_id_rows",
)
ALLOWED_VALUE_METRICS = ("invalid_risk_band_rows", "invalid_context_tag_rows")
RUN_METRICS = (
    VOLUME_METRICS
    + RISK_METRICS
    + DUPLICATE_METRICS
    + NULL_METRICS
    + tuple(m for m, _, _, _ in RANGE_METRICS)
    + ALLOWED_VALUE_METRICS
)
