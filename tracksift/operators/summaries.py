"""Daily summaries of flagged sessions and parse failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FLAGGED_BANDS = ("high", "medium", "low")


def daily_risk_counts(flagged: DataFrame, date_col: str = "session_date") -> DataFrame:
    """Flagged sessions per date, in total and per band."""
    return flagged.groupBy(F.col(date_col).alias("event_date")).agg(
        F.count(F.lit(1)).alias("suspicious_session_count"),
        *[
            F.count_if(F.col("risk_band") == b).alias(f"{b}_risk_session_count")
            for b in FLAGGED_BANDS
        ],
    )


def daily_top_ips(flagged: DataFrame, n: int = 5, date_col: str = "session_date") -> DataFrame:
    """The n addresses with the most flagged sessions per date.

    Ties go to the smaller address in binary order.  The rank filter lets
    Spark keep only the top rows per date on the map side, so a date with
    millions of addresses never sorts them all in one task.
    """
    per_ip = flagged.groupBy(F.col(date_col).alias("event_date"), "src_ip").agg(
        F.count(F.lit(1)).alias("session_count")
    )
    w = Window.partitionBy("event_date").orderBy(F.desc("session_count"), F.asc("src_ip"))
    ranked = per_ip.withColumn("ip_rank", F.row_number().over(w))
    return ranked.where(F.col("ip_rank") <= n).select(
        "event_date", F.col("ip_rank").cast("int"), "src_ip", "session_count"
    )


def band_distribution_array(counts: DataFrame) -> DataFrame:
    """Add risk_band_distribution: (band, count) for present bands, high first."""
    entries = F.array(
        *[
            F.struct(
                F.lit(b).alias("risk_band"),
                F.col(f"{b}_risk_session_count").alias("session_count"),
            )
            for b in FLAGGED_BANDS
        ]
    )
    return counts.withColumn(
        "risk_band_distribution", F.filter(entries, lambda e: e["session_count"] > 0)
    )


def daily_band_distribution(flagged: DataFrame, date_col: str = "session_date") -> DataFrame:
    """One row per (date, band) that has flagged sessions."""
    return flagged.groupBy(F.col(date_col).alias("event_date"), "risk_band").agg(
        F.count(F.lit(1)).alias("session_count")
    )


def abuse_summary(flagged: DataFrame, date_col: str = "session_date") -> DataFrame:
    """One row per date with flagged sessions: band counts, top five
    addresses in rank order, and the band distribution from high to low."""
    counts = band_distribution_array(daily_risk_counts(flagged, date_col))
    top = (
        daily_top_ips(flagged, 5, date_col)
        .groupBy("event_date")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("ip_rank", "src_ip", "session_count"))
            ).alias("_top")
        )
        .select(
            "event_date",
            F.transform(
                "_top",
                lambda e: F.struct(
                    e["src_ip"].alias("src_ip"), e["session_count"].alias("session_count")
                ),
            ).alias("top_flagged_ips"),
        )
    )
    return counts.join(top, on="event_date", how="left").select(
        "event_date",
        "suspicious_session_count",
        "high_risk_session_count",
        "medium_risk_session_count",
        "low_risk_session_count",
        F.coalesce(
            "top_flagged_ips",
            F.array().cast("array<struct<src_ip:string,session_count:bigint>>"),
        ).alias("top_flagged_ips"),
        "risk_band_distribution",
    )


def parse_failure_summary(rejects: DataFrame, date_col: str = "process_date") -> DataFrame:
    """Rejects per date and error type."""
    return (
        rejects.groupBy(F.col(date_col).alias("process_date"), "error_type")
        .agg(F.count(F.lit(1)).alias("error_count"))
        .orderBy("process_date", "error_type")
    )
