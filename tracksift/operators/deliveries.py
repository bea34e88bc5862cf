"""Shipped log files: hours that no file covers, and logs that arrived more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def delivery_gaps(events: DataFrame, log_files: DataFrame) -> DataFrame:
    """Runs of hours for which a server shipped no file, with the requests that others logged meanwhile."""
    hour = F.floor(F.unix_seconds("log_hour") / HOUR)
    covered = log_files.select("server", hour.alias("hour")).distinct()
    # An hour before the first file of all servers and one after the last bound the gaps at the ends.
    before, after = covered.agg(F.min("hour") - 1).scalar(), covered.agg(F.max("hour") + 1).scalar()
    servers = covered.select("server").distinct()
    ends = servers.withColumn("hour", before).unionByName(servers.withColumn("hour", after))
    along = Window.partitionBy("server").orderBy("hour")
    gaps = (
        covered.unionByName(ends).withColumn("next", F.lead("hour").over(along)).where("next > hour + 1")
        .select("server", (F.col("hour") + 1).alias("first"), (F.col("next") - 1).alias("last"))
    )
    by_file = events.groupBy("source_file", F.floor(F.unix_seconds("event_time") / HOUR).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    by_server = by_file.join(log_files.select("source_file", "server"), "source_file").groupBy("server", "hour").agg(F.sum("n").alias("own"))
    everyone = by_server.groupBy("hour").agg(F.sum("own").alias("total"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return (
        gaps.withColumn("hour", F.explode(F.sequence("first", "last")))
        .join(by_server, ["server", "hour"], "left").join(everyone, "hour", "left")
        .groupBy("server", "first", "last").agg(total("own").alias("own_requests"), total("total").alias("_all"))
        .select(
            "server",
            F.timestamp_seconds(F.col("first") * HOUR).alias("first_hour"),
            F.timestamp_seconds(F.col("last") * HOUR).alias("last_hour"),
            (F.col("last") - F.col("first") + 1).alias("missing_hours"),
            "own_requests",
            (F.col("_all") - F.col("own_requests")).alias("other_requests"),
        )
    )


def merge_deliveries(lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """The log's lines with every log counted once, however many times it was shipped.

    Each line occurs as often as in the delivery that has it most often.  Only
    files whose log came more than once are compared; all other lines pass through.
    """
    log = Window.partitionBy("server", "log_hour")
    repeated = (
        log_files.select("source_file", "server", "log_hour", F.count(F.lit(1)).over(log).alias("_deliveries"))
        .where("_deliveries > 1").select("source_file", F.struct("server", "log_hour").alias("_log"))
    )
    once = lines.join(repeated, "source_file", "left_anti")
    copies = lines.join(repeated, "source_file").withColumn(
        "_copy", F.row_number().over(Window.partitionBy("source_file", "raw_line").orderBy("line_no"))
    )
    kept = copies.groupBy("_log", "raw_line", "_copy").agg(F.min(F.struct("source_file", "line_no")).alias("_from"))
    return once.unionByName(kept.select("_from.*", "raw_line").select(*lines.columns))


def inflated_sessions(scored: DataFrame, merged: DataFrame) -> DataFrame:
    """Sessions that have fewer requests once repeated deliveries are merged, with both scores."""
    after = merged.select("session_id", *[F.col(c).alias(f"merged_{c}") for c in ("request_count", "rule_score", "risk_band")])
    return scored.join(after, "session_id").where("merged_request_count < request_count").select(
        "session_id", "session_date", "request_count", "merged_request_count",
        "rule_score", "merged_rule_score", "risk_band", "merged_risk_band",
    )
