"""Eight behavioural features per session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksift import schemas
from tracksift.config import Settings
from tracksift.functions.parsing import packed, unpacked


#: What session features are made of.
INPUT = (
    "src_ip", "user_agent", "path", "path_template", "referer", "status_code", "is_asset", "session_date", "session_id",
    "session_start_ts", "session_duration_sec", "session_event_count", "gap_from_prev_request_sec", "is_new_session",
)

#: Requests of a longer session are dealt to many tasks; all others stay together.
TOGETHER = 100_000


def requests(events: DataFrame) -> DataFrame:
    """What sessions and their features are made of: a fraction of what the events weigh.

    Of the referer it keeps only whether there is one.
    """
    return events.select(
        "event_time", "event_date", "src_ip", "user_agent", "path", "path_template", "status_code", "is_asset",
        F.when(F.col("referer").isNotNull(), F.lit("")).alias("referer"),
    )


def request_flags(events: DataFrame) -> DataFrame:
    """Per-request 0/1 flags: page (non-asset), asset, missing referer, 4xx."""
    return events.select(
        "*",
        F.when(~F.col("is_asset"), 1).otherwise(0).alias("is_html_request"),
        F.when(F.col("is_asset"), 1).otherwise(0).alias("is_asset_request"),
        F.when(F.col("referer").isNull(), 1).otherwise(0).alias("is_missing_referer"),
        F.when(F.col("status_code").between(400, 499), 1).otherwise(0).alias("is_4xx"),
    )


def requests_per_minute(count, duration):
    """count / (duration / 60.0) in that order, or the count for a zero duration."""
    return F.when(duration == 0, count.cast("double")).otherwise(
        count / (duration / F.lit(60.0))
    )


def _hashed(name: str) -> Column:
    """The 64-bit hash of a text, under its own name; NULL stays NULL."""
    return F.when(F.col(name).isNotNull(), F.xxhash64(name)).alias(name)


def _ratio(part: str, whole: str) -> Column:
    """NULL for an empty whole."""
    return F.try_divide(F.col(part).cast("double"), F.col(whole))


def session_features(
    sessionized: DataFrame,
    settings: Settings = Settings(),
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """One row per session with its eight features.

    Sessions are keyed by (session_date, session_id): identifiers restart in
    every daily run, so only the pair is unique across dates.  The input holds
    whole sessions, as `sessionize` returns them.

    The mean gap includes the idle time before the session's first request
    (the gap is measured per actor) unless settings.gap_scope is "session",
    which keeps only gaps between requests of the same session.

    Every request moves once, as a few numbers: 64-bit hashes stand for its
    session, path and template, and only a session's first request carries the
    address, agent and identifier.  Paths and templates are counted one row each,
    never as a set in memory, and a very long session is split by them, so a
    crawler's session doesn't have to fit in one task.
    """
    gap = F.col("gap_from_prev_request_sec")
    if settings.gap_scope == "session":
        gap = F.when(F.col("is_new_session") == 0, gap)
    keys = [*extra_keys, "session_date", "session_start_ts", "_session"]
    sums = {"_n": F.lit(1), "_no_referer": F.col("is_missing_referer"), "_html": F.col("is_html_request"),
            "_assets": F.col("is_asset_request"), "_4xx": F.col("is_4xx"), "_gap": gap, "_gaps": gap.isNotNull().cast("int")}
    about = F.struct("src_ip", "user_agent", "session_duration_sec", packed(F.col("session_id")).alias("session_id"))
    requests = request_flags(sessionized).select(
        *extra_keys, "session_date", "session_start_ts", F.xxhash64("session_id").alias("_session"),
        _hashed("path"), _hashed("path_template"), *[value.alias(name) for name, value in sums.items()],
        F.when(F.col("is_new_session") == 1, about).alias("_about"), (F.col("session_event_count") > TOGETHER).alias("_long"),
    )
    # Each request counts for its path and its template, and the first one also tells about its session.
    roles = F.array_compact(F.array(F.lit("path"), F.lit("path_template"), F.when(F.col("_about").isNotNull(), "about")))
    role = F.col("_role")
    value = F.when(role == "path", F.col("path")).when(role == "path_template", F.col("path_template"))
    dealt = (
        requests.withColumn("_role", F.explode(F.when(F.col("_long"), roles).otherwise(F.array(F.lit(None).cast("string")))))
        .withColumn("_part", value).drop("_long").repartition("_session", "_part")
        .withColumn("_role", F.explode(F.when(role.isNull(), roles).otherwise(F.array(role))))
    )
    total = lambda names: [F.sum(name).alias(name) for name in names]
    values = dealt.groupBy(*keys, "_part", "_role", value.alias("_value"), F.when(role == "about", F.col("_about")).alias("_about")).agg(
        *[F.sum(F.when(role == "path", F.col(name))).alias(name) for name in sums]
    )
    # Texts are a key until one row per session is left: aggregates over texts sort their input.
    distinct = {"unique_paths": "path", "unique_path_templates": "path_template"}
    parts = values.groupBy(*keys, "_part", "_about").agg(
        *total(sums), *[F.count(F.when(role == kind, F.col("_value"))).alias(name) for name, kind in distinct.items()]
    )
    agg = parts.groupBy(*keys).agg(F.min("_about").alias("_about"), *total([*sums, *distinct])).select(
        "*", "_about.*", F.col("_n").alias("request_count")
    )
    return agg.select(
        *extra_keys,
        unpacked(F.col("session_id")).alias("session_id"),
        "session_date",
        "src_ip",
        "user_agent",
        "session_start_ts",
        F.col("request_count").cast("bigint").alias("request_count"),
        requests_per_minute(F.col("request_count"), F.col("session_duration_sec")).alias(
            "requests_per_minute"
        ),
        "session_duration_sec",
        F.col("unique_paths").cast("bigint").alias("unique_paths"),
        F.col("unique_path_templates").cast("bigint").alias("unique_path_templates"),
        _ratio("_no_referer", "_n").alias("missing_referer_ratio"),
        _ratio("_html", "_assets").alias("html_to_asset_ratio"),
        _ratio("_4xx", "_n").alias("status_4xx_ratio"),
        _ratio("_gap", "_gaps").alias("mean_inter_request_gap"),
    )


FEATURE_NAMES = schemas.names(schemas.SESSION_FEATURES)
