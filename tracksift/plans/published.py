"""Reviews of what daily runs published, read from the stored datasets."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksift.operators.reports import top_suspicious_sessions
from tracksift.plans.daily import RunOutcome
from tracksift.sources import datasets as D
from tracksift.sources.datasets import Layout, read

COUNTED = (
    D.NORMALIZED_EVENTS,
    D.SESSIONIZED_EVENTS,
    D.SESSION_FEATURES,
    D.SESSION_FEATURES_ENRICHED,
    D.SUSPICIOUS_SESSIONS,
    D.DAILY_ABUSE_SUMMARY,
)


def published_counts(spark: SparkSession, layout: Layout, outcomes: list[RunOutcome]) -> DataFrame:
    """One row per date of a range: whether its run completed, and what it published."""
    dates = [d for o in outcomes for d in o.dates]
    runs = spark.createDataFrame(
        [(dt.date.fromisoformat(d), o.completed) for o in outcomes for d in o.dates],
        "process_date date, completed boolean",
    )
    events = read(spark, layout, D.NORMALIZED_EVENTS, dates).groupBy(F.col("event_date").alias("process_date"))
    scored = read(spark, layout, D.SUSPICIOUS_SESSIONS, dates).groupBy(F.col("session_date").alias("process_date"))
    return (
        runs.join(events.agg(F.count(F.lit(1)).alias("events")), "process_date", "left")
        .join(
            scored.agg(
                F.count(F.lit(1)).alias("sessions"),
                F.count_if(F.col("risk_band") != "benign").alias("flagged_sessions"),
            ),
            "process_date",
            "left",
        )
        .na.fill(0)
    )


def _item(rows: DataFrame, section: str, item: str, value: Column) -> DataFrame:
    return rows.agg(value.alias("value")).select(F.lit(section).alias("section"), F.lit(item).alias("item"), "value")


def _items(rows: DataFrame, section: str, column: str) -> DataFrame:
    counts = rows.groupBy(F.col(column).alias("item")).agg(F.count(F.lit(1)).alias("value"))
    return counts.select(F.lit(section).alias("section"), "item", "value")


def review(spark: SparkSession, layout: Layout, date: str) -> DataFrame:
    """Volumes, session grain, rejects, risk bands and context tags of one published date.

    Returns (section, item, value).  Rejects are counted over all dates; a
    dataset that was never written counts 0; missing_datasets names it.
    """
    count = F.count(F.lit(1))
    rejects = read(spark, layout, D.QUARANTINED_RAW_EVENTS)
    scored = read(spark, layout, D.SUSPICIOUS_SESSIONS, [date])
    parts = [_item(read(spark, layout, ds, [date]), "row_counts", ds.name, count) for ds in COUNTED]
    parts.append(_item(rejects, "row_counts", D.QUARANTINED_RAW_EVENTS.name, count))
    for ds in (D.SESSION_FEATURES, D.SESSION_FEATURES_ENRICHED):
        parts.append(
            _item(read(spark, layout, ds, [date]), "distinct_sessions", ds.name, F.count_distinct("session_id"))
        )
    parts.append(_items(rejects, "quarantine", "error_type"))
    parts += [_items(scored, column, column) for column in ("risk_band", "context_tag")]
    return reduce(DataFrame.unionByName, parts)


def missing_datasets(spark: SparkSession, layout: Layout) -> list[str]:
    """Names of the reviewed datasets that were never written."""
    def written(path: str) -> bool:
        try:
            spark.read.format("binaryFile").load(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    return [ds.name for ds in (*COUNTED, D.QUARANTINED_RAW_EVENTS) if not written(layout.path(ds))]


def review_sessions(spark: SparkSession, layout: Layout, date: str, n: int = 10, include_benign: bool = False) -> DataFrame:
    """The most suspicious sessions that were published for a date, benign ones among them if asked for."""
    return top_suspicious_sessions(read(spark, layout, D.SUSPICIOUS_SESSIONS, [date]), n, include_benign)


def review_summary(spark: SparkSession, layout: Layout, date: str) -> DataFrame:
    """The abuse summary that was published for a date."""
    return read(spark, layout, D.DAILY_ABUSE_SUMMARY, [date])
