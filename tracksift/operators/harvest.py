"""How much of each page family automated sessions have fetched so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksift.sources.storage import materialize


def harvest_progress(sessionized: DataFrame, scored: DataFrame) -> DataFrame:
    """Per page family and date: pages requested so far, and those that automated sessions have fetched.

    A page counts from its first successful request.  Requests are reduced to the
    first date of each page per session before the sessions' scores are joined,
    so a crawler's session brings one row for each page and not for each request.
    """
    visits = sessionized.where("not is_asset and status_code between 200 and 299").groupBy("session_id", "path_template", "path").agg(
        F.min("event_date").alias("date"), F.max("event_date").alias("latest")
    )
    harvests = (F.col("risk_band") != "benign") & ~F.col("context_tag").eqNullSafe("known_bot_candidate")
    pages = visits.join(scored.select("session_id", "risk_band", "context_tag"), "session_id").groupBy("path_template", "path").agg(
        F.min("date").alias("seen"), F.min(F.when(harvests, F.col("date"))).alias("harvested"), F.max("latest").alias("latest")
    )
    days = materialize(
        pages.select("path_template", "latest", F.inline(F.array(
            F.struct(F.col("seen").alias("event_date"), F.lit(1).alias("page"), F.lit(0).alias("taken")),
            F.struct(F.col("harvested").alias("event_date"), F.lit(0).alias("page"), F.lit(1).alias("taken")),
        ))).where("event_date is not null")
        .groupBy("path_template", "event_date").agg(F.sum("page").alias("page"), F.sum("taken").alias("taken"), F.max("latest").alias("latest"))
    )
    last = days.agg(F.max("latest")).scalar()
    calendar = days.groupBy("path_template").agg(F.min("event_date").alias("first")).withColumn("last", last).select(
        "path_template", F.explode(F.sequence("first", "last")).alias("event_date")
    )
    so_far = Window.partitionBy("path_template").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    count = lambda name: F.coalesce(name, F.lit(0))
    return calendar.join(days, ["path_template", "event_date"], "left").select(
        "event_date", "path_template",
        F.sum(count("page")).over(so_far).alias("pages"),
        F.sum(count("taken")).over(so_far).alias("harvested_pages"),
        count("taken").alias("new_harvested_pages"),
    ).withColumn("harvested_share", F.col("harvested_pages") / F.col("pages"))
