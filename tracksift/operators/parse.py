"""Parse access-log lines into typed request events, keeping rejects.

One tagged plan yields both outputs: every line gets either the event
columns or the first failed check, so each input line lands in exactly one
of `events` and `rejects`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tracksift import schemas
from tracksift.config import DEFAULT_TEMPLATE_FAMILIES
from tracksift.functions import parsing as P

# First failed check, in the order the checks run.
BAD_LINE = "bad_line"
BAD_TIMESTAMP = "bad_timestamp"
BAD_REQUEST = "bad_request"
BAD_TARGET = "bad_target"
BAD_BYTES = "bad_bytes"
ERROR_CODES = (BAD_LINE, BAD_TIMESTAMP, BAD_REQUEST, BAD_TARGET, BAD_BYTES)
ERROR_TYPE = "ValueError"


def _checked_fields(lines: DataFrame) -> DataFrame:
    """Raw fields of each line and the outcome of each check, in check order."""
    fields = P.with_groups(
        lines, "raw_line", P.LINE_PATTERN, {"_" + k: v for k, v in P.LINE_GROUPS.items()}, "_line_ok"
    )
    fields = P.with_groups(
        fields, "_request", P.REQUEST_PATTERN, {"_method": 1, "_target": 2, "_protocol": 3}, "_request_ok"
    )
    checked = fields.select(
        "*",
        P.parse_log_time(F.col("_time_token")).alias("_event_time"),
        P.bytes_ok(F.col("_bytes")).alias("_bytes_ok"),
    )
    error_code = (
        F.when(~F.col("_line_ok"), F.lit(BAD_LINE))
        .when(F.col("_event_time").isNull(), F.lit(BAD_TIMESTAMP))
        .when(~F.col("_request_ok"), F.lit(BAD_REQUEST))
        .when(~P.target_ok(F.col("_target")), F.lit(BAD_TARGET))
        .when(~F.col("_bytes_ok"), F.lit(BAD_BYTES))
    )
    return checked.select("*", error_code.alias("error_code"))


def _observed(checked: DataFrame, observation: Observation | None) -> DataFrame:
    """Count checked lines and rejects as the plan runs.

    Besides giving free parse counters, the CollectMetrics node keeps
    Catalyst from pushing the event and reject filters below the checks,
    which would evaluate every field regex a second time inside the filter.
    """
    return checked.observe(
        observation or Observation(),
        F.count(F.lit(1)).alias("checked_lines"),
        F.count_if(F.col("error_code").isNotNull()).alias("rejected_lines"),
    )


def _event_columns(
    checked: DataFrame,
    template_families: tuple[tuple[str, str], ...],
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed event columns from the raw fields of lines that passed every check."""
    staged = P.with_split_target(checked, "_target", prefix="_")
    staged = P.with_path_template(staged, "_path", template_families, out="_template")
    staged = P.with_asset_class(staged, "_path")
    return staged.select(
        "source_file",
        "line_no",
        F.col("_event_time").alias("event_time"),
        P.utc_date(F.col("_event_time")).alias("event_date"),
        F.col("_src_ip").alias("src_ip"),
        F.col("_method").alias("method"),
        F.col("_target").alias("raw_path"),
        F.col("_path").alias("path"),
        F.col("_template").alias("path_template"),
        F.col("_query_string").alias("query_string"),
        F.when(F.col("_protocol") != "", F.col("_protocol")).alias("protocol"),
        F.col("_status").try_cast("int").alias("status_code"),
        P.parse_bytes(F.col("_bytes")).alias("bytes_sent"),
        P.dash_to_null(F.col("_referer")).alias("referer"),
        P.dash_to_null(F.col("_user_agent")).alias("user_agent"),
        "is_asset",
        "asset_type",
        "is_robots_request",
        P.line_fingerprint(F.col("raw_line")).alias("line_hash"),
        *keep,
    )


def _reject_columns(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    code = F.col("error_code")
    message = (
        F.when(code == BAD_LINE, F.lit(P.BAD_LINE_MESSAGE))
        .when(code == BAD_TIMESTAMP, F.concat(F.lit("Unreadable time token: "), F.col("_time_token")))
        .when(code == BAD_REQUEST, F.concat(F.lit(P.BAD_REQUEST_PREFIX), F.col("_request")))
        .when(code == BAD_TARGET, F.concat(F.lit("Invalid target: "), F.col("_target")))
        .otherwise(F.concat(F.lit("Invalid byte count: "), F.col("_bytes")))
    )
    return checked.select(
        "source_file",
        "line_no",
        "raw_line",
        "error_code",
        F.lit(ERROR_TYPE).alias("error_type"),
        message.alias("error_message"),
        P.line_fingerprint(F.col("raw_line")).alias("line_hash"),
        *keep,
    )


def tag_lines(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Check every line; `error_code` names the first failed check or is NULL.

    Input columns: source_file, line_no, raw_line.  The result keeps the raw
    fields so that `events` and `rejects` can finish the work: typed columns
    are derived only after the filter, and the observed counters stop the
    filter from being pushed below the checks.
    """
    return _observed(_checked_fields(lines), observation)


def events(
    tagged: DataFrame,
    template_families: tuple[tuple[str, str], ...] = DEFAULT_TEMPLATE_FAMILIES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Parsed request events, one per passing line, repeats kept.

    `keep` names input columns to carry along, such as a routing date.
    """
    return _event_columns(tagged.where(F.col("error_code").isNull()), template_families, keep)


def rejects(tagged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that failed parsing, with the first failed check and lineage."""
    return _reject_columns(tagged.where(F.col("error_code").isNotNull()), keep)


def parse_lines(
    lines: DataFrame,
    template_families: tuple[tuple[str, str], ...] = DEFAULT_TEMPLATE_FAMILIES,
) -> DataFrame:
    """Shortcut: the events of `lines`."""
    return events(tag_lines(lines), template_families)


#: Event columns that raw_path and event_time determine.
DERIVED = ("event_date", "path", "query_string", "is_asset", "asset_type", "is_robots_request")


def without_derived(events: DataFrame) -> DataFrame:
    """Events as they move through a shuffle: `with_derived` gives the left-out columns back."""
    return events.drop(*DERIVED)


def with_derived(events: DataFrame) -> DataFrame:
    """Add the columns that `without_derived` left out."""
    dated = events.withColumn("event_date", P.utc_date(F.col("event_time")))
    return P.with_asset_class(P.with_split_target(dated, "raw_path").drop("target_ok"), "path")
