"""Low-cost estimates over events and sessions.

Each estimate picks the cheapest Spark plan that stays inside its error
bound.  Cardinalities per date use HyperLogLog++ sketches (one small
buffer per date).  Quantiles per band use Spark's Greenwald-Khanna based
percentile_approx, which returns values that occur in the data.  Heavy
hitters and per-session distinct counts are exact: after map-side
combining, the shuffle carries only distinct (date, address) or
(session, path) pairs, which costs less than one sketch buffer per group
and keeps every task's memory bounded no matter how large one group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.sources.storage import materialize

QUANTILE_FEATURES = ("requests_per_minute", "mean_inter_request_gap", "request_count")
QUANTILES = (0.5, 0.9, 0.99)


def daily_distinct_actors(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct addresses and actors per event date."""
    return events.groupBy("event_date").agg(
        F.approx_count_distinct("src_ip", rsd).alias("distinct_ips"),
        F.approx_count_distinct(F.struct("src_ip", "user_agent"), rsd).alias("distinct_actors"),
    )


def feature_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of key features per band.

    The rank error is at most n / accuracy; NULL values are ignored and a
    (band, feature) pair with no values has no row.
    """
    long = scored.select(
        "risk_band",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                    for f in QUANTILE_FEATURES
                ]
            )
        ),
    ).where(F.col("value").isNotNull())
    q = long.groupBy("risk_band", "feature").agg(
        F.percentile_approx("value", list(QUANTILES), accuracy).alias("q")
    )
    return q.select(
        "risk_band",
        "feature",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heavy_hitter_ips(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Addresses making at least `min_share` of a date's events, with counts.

    The counts are stored, so the log is read once; the totals derived from
    them are one row per date and are broadcast.
    """
    per_ip = materialize(events.groupBy("event_date", "src_ip").agg(F.count(F.lit(1)).alias("est_requests")))
    totals = per_ip.groupBy("event_date").agg(F.sum("est_requests").alias("_total"))
    return (
        per_ip.join(F.broadcast(totals), "event_date")
        .where(F.col("est_requests") >= F.lit(min_share) * F.col("_total"))
        .select("event_date", "src_ip", "est_requests")
    )


def session_path_diversity(sessionized: DataFrame) -> DataFrame:
    """Distinct paths and templates per session, with bounded task memory."""
    return sessionized.groupBy("session_id").agg(
        F.count_distinct("path").alias("unique_paths"),
        F.count_distinct("path_template").alias("unique_path_templates"),
    )
