"""Analyst reports over scored sessions and their events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksift.operators.rules import CONTEXT_TAGS, flagged
from tracksift.operators.sessions import ORDER_COLUMNS

BAND_ORDER_HIGH_FIRST = ("high", "medium", "low", "benign")
BAND_ORDER_BENIGN_FIRST = ("benign", "low", "medium", "high")
IP_BUCKETS = ("1", "2-5", "6-10", "11-20", "20+")


def _position(col: Column, values: tuple[str, ...]) -> Column:
    """Index of a value in a fixed presentation order; unknown values last."""
    out = F.lit(len(values))
    for i, v in reversed(list(enumerate(values))):
        out = F.when(col == v, F.lit(i)).otherwise(out)
    return out


def round_half_up(c: Column, digits: int = 2) -> Column:
    """Round half away from zero."""
    return F.round(c, digits)


def pct(part: Column, whole: Column) -> Column:
    return round_half_up(F.lit(100.0) * part / whole)


def context_signal_mix(scored: DataFrame) -> DataFrame:
    """Per band: sessions, and count and percentage of each context tag."""
    tags = {
        "known_bot_candidate": "known_bot_pct",
        "unresolved_host": "unresolved_host_pct",
        "no_context_signal": "no_context_signal_pct",
    }
    agg = scored.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        *[F.count_if(F.col("context_tag") == t).alias(t) for t in tags],
    )
    cols = ["risk_band", "total_sessions"]
    out = agg.select(
        *cols,
        *[
            c
            for t, p in tags.items()
            for c in (F.col(t), pct(F.col(t), F.col("total_sessions")).alias(p))
        ],
    )
    return out.orderBy(_position(F.col("risk_band"), BAND_ORDER_BENIGN_FIRST), "risk_band")


def _ip_bucket(n: Column) -> Column:
    return (
        F.when(n == 1, F.lit("1"))
        .when(n <= 5, F.lit("2-5"))
        .when(n <= 10, F.lit("6-10"))
        .when(n <= 20, F.lit("11-20"))
        .otherwise(F.lit("20+"))
    )


def ip_concentration(scored: DataFrame) -> DataFrame:
    """How many addresses have 1, 2-5, 6-10, 11-20 or more than 20 medium or
    high risk sessions."""
    per_ip = (
        scored.where(F.col("risk_band").isin("medium", "high"))
        .groupBy("src_ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_ip.groupBy(_ip_bucket(F.col("n")).alias("suspicious_sessions_bucket"))
        .agg(F.count(F.lit(1)).alias("ip_count"))
        .orderBy(_position(F.col("suspicious_sessions_bucket"), IP_BUCKETS))
    )


def ip_bucket_share(concentration: DataFrame) -> DataFrame:
    """Each bucket's share of all addresses, as a percentage.

    The total is a window over the five bucket rows at most.
    """
    total = F.sum("ip_count").over(Window.partitionBy(F.lit(1)))
    return concentration.select(
        "suspicious_sessions_bucket",
        "ip_count",
        pct(F.col("ip_count"), total).alias("percentage"),
    ).orderBy(_position(F.col("suspicious_sessions_bucket"), IP_BUCKETS))


def _on_date(scored: DataFrame, date: str | None) -> DataFrame:
    if date is None:
        return scored
    return scored.where(F.col("session_date") == F.lit(date).cast("date"))


def risk_distribution(scored: DataFrame, date: str | None = None) -> DataFrame:
    """Sessions per band, high first; one date or all."""
    return (
        _on_date(scored, date)
        .groupBy("risk_band")
        .agg(F.count(F.lit(1)).alias("session_count"))
        .orderBy(_position(F.col("risk_band"), BAND_ORDER_HIGH_FIRST), "risk_band")
    )


def context_distribution(scored: DataFrame, date: str | None = None) -> DataFrame:
    """Sessions per context tag, largest first; one date or all."""
    return (
        _on_date(scored, date)
        .groupBy("context_tag")
        .agg(F.count(F.lit(1)).alias("session_count"))
        .orderBy(F.desc("session_count"), "context_tag")
    )


def top_suspicious_sessions(scored: DataFrame, n: int = 10, include_benign: bool = False) -> DataFrame:
    """The n flagged (or of all) sessions with the highest score, then request rate."""
    return (
        (scored if include_benign else flagged(scored))
        .orderBy(
            F.desc("rule_score"),
            F.desc("requests_per_minute"),
            F.asc("session_date"),
            F.asc("session_id"),
        )
        .limit(n)
    )


def session_drilldown(
    sessionized: DataFrame, session_ids: DataFrame, n: int = 10
) -> DataFrame:
    """The first n requests of the sessions named in `session_ids`.

    `session_ids` is a one-column frame (session_id), for example the top
    row of top_suspicious_sessions; a semi join keeps the choice inside the
    plan instead of passing it through the driver.
    """
    picked = sessionized.join(session_ids.select("session_id"), "session_id", "left_semi")
    return (
        picked.orderBy(*ORDER_COLUMNS)
        .limit(n)
        .select("event_order_in_session", "event_time", "path_template", "status_code", "referer")
    )


BENIGN_VS_HIGH_FEATURES = (
    ("Requests per minute", "requests_per_minute"),
    ("Inter-request gap (sec)", "mean_inter_request_gap"),
    ("Unique paths", "unique_paths"),
    ("Missing referer ratio", "missing_referer_ratio"),
)


def benign_vs_high_risk(scored: DataFrame) -> DataFrame:
    """Average of four features for benign and for high risk sessions."""
    means = []
    for i, (_, col) in enumerate(BENIGN_VS_HIGH_FEATURES):
        for band, name in (("benign", "b"), ("high", "h")):
            means.append(
                F.avg(F.when(F.col("risk_band") == band, F.col(col).cast("double"))).alias(
                    f"{name}{i}"
                )
            )
    wide = scored.agg(*means)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(label).alias("feature"),
                round_half_up(F.col(f"b{i}")).alias("benign"),
                round_half_up(F.col(f"h{i}")).alias("high_risk"),
            )
            for i, (label, _) in enumerate(BENIGN_VS_HIGH_FEATURES)
        ]
    )
    return (
        wide.select(F.inline(rows))
        .orderBy("pos")
        .select("feature", "benign", "high_risk")
    )


def top_quarantine_errors(rejects: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent error types with the total number of rejects."""
    per_type = rejects.groupBy("error_type").agg(F.count(F.lit(1)).alias("error_count"))
    total = F.sum("error_count").over(Window.partitionBy(F.lit(1)))
    return (
        per_type.select("error_type", "error_count", total.alias("total_rejects"))
        .orderBy(F.desc("error_count"), F.asc("error_type"))
        .limit(n)
    )


def first_by_date(summary: DataFrame, n: int = 10) -> DataFrame:
    """The first n daily summaries in date order."""
    return summary.orderBy("event_date").limit(n)


__all__ = [
    "CONTEXT_TAGS",
    "benign_vs_high_risk",
    "context_distribution",
    "context_signal_mix",
    "first_by_date",
    "ip_bucket_share",
    "ip_concentration",
    "risk_distribution",
    "session_drilldown",
    "top_quarantine_errors",
    "top_suspicious_sessions",
]


SWEEP_FACTORS = (0.5, 0.75, 1.0, 1.25, 1.5)


def rule_threshold_sweep(scored: DataFrame, thresholds=None, factors=SWEEP_FACTORS) -> DataFrame:
    """How many sessions each rule would flag at scaled thresholds.

    For every rule and factor, the threshold is the configured one times
    the factor, and the count is of sessions whose feature fires at it (a
    NULL feature never fires).  One aggregate computes every count, so the
    sweep costs one pass over the sessions whatever the number of factors.
    """
    from tracksift.config import Thresholds
    from tracksift.operators.rules import Rule, default_rules

    base = default_rules(thresholds or Thresholds())
    aggs, rows = [], []
    for i, rule in enumerate(base):
        for j, factor in enumerate(factors):
            scaled = Rule(rule.reason, rule.feature, rule.op, rule.threshold * factor)
            name = f"c{i}_{j}"
            aggs.append(F.count_if(scaled.fires()).alias(name))
            rows.append(
                F.struct(
                    F.lit(i).alias("rule_order"),
                    F.lit(rule.reason).alias("rule"),
                    F.lit(float(factor)).alias("factor"),
                    F.lit(float(rule.threshold * factor)).alias("threshold"),
                    F.col(name).alias("sessions_flagged"),
                    (F.col(name) / F.col("_total")).alias("share_flagged"),
                )
            )
    wide = scored.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    return (
        wide.select(F.inline(F.array(*rows)))
        .orderBy("rule_order", "factor")
        .drop("rule_order")
    )
