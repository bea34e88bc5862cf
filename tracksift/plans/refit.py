"""Fit the rule thresholds to a site's own traffic and score its published dates anew."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.operators import rules
from tracksift.plans.daily import DailyRunner
from tracksift.sources import datasets as D
from tracksift.sources.datasets import read
from tracksift.sources.storage import store

#: Folder beside the datasets that keeps the thresholds of every fit.
FITTED = "fitted_thresholds"


def refit_thresholds(runner: DailyRunner, dates: list[str]) -> DataFrame:
    """Replace the scored sessions and abuse summaries of `dates`; return how sessions moved between bands.

    Everything starts from the stored session features, so no log line is read
    and the datasets of earlier stages stay as they are.  The features don't
    depend on thresholds, so another fit gives the same ones.
    """
    spark, layout = runner.spark, runner.layout
    keys = ["session_date", "session_id"]
    before = store(runner.scored(dates).select(*keys, F.col("risk_band").alias("old_risk_band")), "earlier-bands")
    fitted = rules.fit_thresholds(read(spark, layout, D.SESSION_FEATURES_ENRICHED, dates))
    at = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame(
        [(at, r.reason, r.feature, r.op, float(r.threshold)) for r in rules.default_rules(fitted)],
        "fitted_at timestamp, rule string, feature string, op string, threshold double",
    ).coalesce(1).write.mode("append").parquet(f"{layout.root.rstrip('/')}/{FITTED}")
    anew = DailyRunner(spark, layout, runner.host_lookup, runner.bot_signatures, replace(runner.settings, thresholds=fitted))
    anew.detect(dates)
    anew.abuse_summary(dates)
    after = anew.scored(dates).select(*keys, F.col("risk_band").alias("new_risk_band"))
    return before.join(after, keys).groupBy("session_date", "old_risk_band", "new_risk_band").agg(F.count(F.lit(1)).alias("sessions"))
