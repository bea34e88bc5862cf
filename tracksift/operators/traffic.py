"""Traffic, actor and delivery analyses over events and scored sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksift.functions.parsing import line_fingerprint, utc_date, utc_hour
from tracksift.operators.enrich import known_bot_agent
from tracksift.operators.rules import flagged


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line fingerprints that occur on two or more rows, across all files.

    The fingerprint covers the untrimmed line, so lines that differ only in
    trailing white space differ.  Counts aggregate partially on the map side,
    so a fingerprint shared by a large share of all rows (blank lines, say)
    does not load one task.
    """
    fp = lines.select(line_fingerprint(F.col("raw_line")).alias("line_hash"), "source_file", "raw_line")
    return (
        fp.groupBy("line_hash")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("raw_line").alias("raw_line"),
        )
        .where(F.col("copies") >= 2)
    )


def late_arrivals(events: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per event date: events, events whose file arrived after the date ended,
    the largest arrival delay and the last arrival time.

    log_files has one row per shipped file and grows with servers times
    hours, not with traffic; adaptive execution broadcasts it when small.
    """
    files = log_files.select("source_file", "received_at")
    joined = events.select("source_file", "event_time", "event_date").join(
        files, "source_file", "left"
    )
    day_end = (F.unix_date("event_date").cast("bigint") + 1) * 86400
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    return joined.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.unix_micros("received_at") >= day_end * 1_000_000).alias("late_events"),
        (F.max(delay_us) / F.lit(1_000_000)).cast("bigint").alias("max_delay_sec"),
        F.max("received_at").alias("last_received_at"),
    )


def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    """Requests, distinct clients, bytes and error counts per UTC hour and asset type."""
    return events.groupBy(utc_hour(F.col("event_time")).alias("hour"), "asset_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("src_ip").alias("distinct_ips"),
        F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("status_code").between(400, 499)).alias("status_4xx"),
        F.count_if(F.col("status_code").between(500, 599)).alias("status_5xx"),
    )


def template_error_hotspots(events: DataFrame) -> DataFrame:
    """Every page template with its requests, actors and client-error share."""
    agg = events.groupBy("path_template").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(F.struct("src_ip", "user_agent")).alias("actors"),
        F.count_if(F.col("status_code").between(400, 499)).alias("status_4xx"),
        F.count_if(F.col("status_code").between(500, 599)).alias("status_5xx"),
    )
    return agg.withColumn(
        "share_4xx", F.col("status_4xx").cast("double") / F.col("requests")
    ).orderBy(F.desc("status_4xx"), F.desc("share_4xx"), "path_template")


def robots_fetchers(events: DataFrame, bot_agents: list[str]) -> DataFrame:
    """Actors that fetched robots.txt or sitemap.xml, with their traffic."""
    agg = events.groupBy("src_ip", "user_agent").agg(
        F.count_if("is_robots_request").alias("robots_requests"),
        F.count(F.lit(1)).alias("total_requests"),
        F.min(F.when(F.col("is_robots_request"), F.col("event_time"))).alias("first_robots_time"),
    )
    return agg.where(F.col("robots_requests") > 0).select(
        "src_ip",
        "user_agent",
        "robots_requests",
        "total_requests",
        "first_robots_time",
        known_bot_agent(F.col("user_agent"), bot_agents).alias("is_known_bot_ua"),
    )


def bot_traffic_share_daily(scored: DataFrame) -> DataFrame:
    """Per date, sessions and requests by context tag and risk band.

    A session's request_count is its number of events, so the split needs
    no join back to the events.  The per-date total is a window over at most
    twelve rows per date.
    """
    agg = scored.groupBy("session_date", "context_tag", "risk_band").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("request_count").cast("bigint").alias("requests"),
    )
    day_total = F.sum("requests").over(Window.partitionBy("session_date"))
    return agg.withColumn("request_share", F.col("requests").cast("double") / day_total)


def hourly_flagged_share(sessionized: DataFrame, scored: DataFrame) -> DataFrame:
    """Per UTC hour, the share of requests that belong to flagged sessions.

    Requests are summed per session and hour before the join.
    """
    per_hour = sessionized.groupBy("session_id", utc_hour(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    bands = scored.select("session_id", (F.col("risk_band") != "benign").alias("is_flagged"))
    return per_hour.join(bands, "session_id").groupBy("hour").agg(
        F.sum("n").alias("requests"),
        F.sum(F.when(F.col("is_flagged"), F.col("n")).otherwise(0)).alias("flagged_requests"),
    ).withColumn("flagged_share", F.col("flagged_requests") / F.col("requests"))


def actor_daily_activity(scored: DataFrame) -> DataFrame:
    """Per actor and date: sessions, requests, flagged sessions, top score."""
    return scored.groupBy("session_date", "src_ip", "user_agent").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("request_count").cast("bigint").alias("requests"),
        F.count_if(F.col("risk_band") != "benign").alias("flagged_sessions"),
        F.max("rule_score").cast("int").alias("max_rule_score"),
    )


def repeat_offender_ips(scored: DataFrame, min_days: int = 2) -> DataFrame:
    """Addresses flagged on at least `min_days` distinct dates."""
    agg = flagged(scored).groupBy("src_ip").agg(
        F.count_distinct("session_date").alias("days_flagged"),
        F.count(F.lit(1)).alias("flagged_sessions"),
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
        F.count_if(F.col("risk_band") == "high").alias("high_sessions"),
    )
    return agg.where(F.col("days_flagged") >= min_days)


def midnight_crossing_sessions(parts: DataFrame) -> DataFrame:
    """Sessions whose last event falls on a later UTC date than their start,
    with the number of events after that midnight.

    parts holds sessions by time bucket.  Session columns repeat on every part, so
    the filter keeps only those of crossing sessions before the shuffle.
    """
    crossing = parts.where(utc_date(F.col("session_end_ts")) > F.col("session_date"))
    agg = crossing.groupBy("session_id").agg(
        F.min("session_date").alias("session_date"),
        F.min("src_ip").alias("src_ip"),
        F.min("user_agent").alias("user_agent"),
        F.min("session_event_count").alias("session_event_count"),
        F.sum(F.when(F.col("event_date") > F.col("session_date"), F.col("requests")).otherwise(0)).alias("events_after_midnight"),
        F.min("session_start_ts").alias("session_start_ts"),
        F.min("session_end_ts").alias("session_end_ts"),
    )
    return agg


def session_gap_histogram(sessionized: DataFrame, bot_agents: list[str]) -> DataFrame:
    """Distribution of gaps between consecutive requests of an actor.

    Gaps fall into power-of-two buckets ([0, 0], [1, 1], [2, 3], [4, 7], ...),
    split by whether the agent is a known bot, with each bucket's share of
    that class's gaps and the running share.  It shows where the session
    timeout cuts the gap distribution, for tuning it from the data.  The
    bucket is the gap's binary length, so bucket edges are exact.  The
    shares are windows over at most a few dozen bucket rows per class.
    """
    gap = F.col("gap_from_prev_request_sec")
    bits = F.when(gap <= 0, F.lit(0)).otherwise(F.length(F.conv(gap.cast("string"), 10, 2)))
    gaps = sessionized.where(gap.isNotNull()).select(
        bits.alias("_bits"),
        known_bot_agent(F.col("user_agent"), bot_agents).alias("is_known_bot_ua"),
    )
    counts = gaps.groupBy("_bits", "is_known_bot_ua").agg(F.count(F.lit(1)).alias("gaps"))
    per_class = Window.partitionBy("is_known_bot_ua")
    running = per_class.orderBy("_bits").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.when(F.col("_bits") == 0, F.lit(0)).otherwise(F.pow(F.lit(2.0), F.col("_bits") - 1))
    end = F.when(F.col("_bits") == 0, F.lit(0)).otherwise(F.pow(F.lit(2.0), F.col("_bits")) - 1)
    return counts.select(
        start.cast("bigint").alias("gap_from_sec"),
        end.cast("bigint").alias("gap_to_sec"),
        "is_known_bot_ua",
        "gaps",
        (F.col("gaps") / F.sum("gaps").over(per_class)).alias("share"),
        (F.sum("gaps").over(running) / F.sum("gaps").over(per_class)).alias("cumulative_share"),
    )


def actor_user_agent_churn(scored: DataFrame, min_agents: int = 2) -> DataFrame:
    """Addresses that show several user agents across one day's sessions.

    Rotating agents is a common sign of evasive scrapers, while a shared
    NAT address shows the same pattern for benign reasons; the flagged
    counts and the known-bot context help tell them apart.  A NULL agent
    counts as one agent.
    """
    agg = scored.groupBy("session_date", "src_ip").agg(
        F.count_distinct(F.struct("user_agent")).alias("distinct_agents"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("risk_band") != "benign").alias("flagged_sessions"),
        F.count_if(F.col("context_tag") == "known_bot_candidate").alias("known_bot_sessions"),
        F.max("rule_score").cast("int").alias("max_rule_score"),
    )
    return agg.where(F.col("distinct_agents") >= min_agents)
