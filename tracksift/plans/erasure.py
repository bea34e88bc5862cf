"""Erase one client address from every published dataset."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksift.operators import rules, summaries
from tracksift.sources import datasets as D
from tracksift.sources.datasets import Dataset, Layout, read, replace_all, replace_dates
from tracksift.sources.storage import COMPRESSION, read_if_written, store, work_dir

#: Datasets that hold rows of single clients.  The raw lines go first, so that a replay can't bring them back.
PERSONAL = (
    D.RAW_LOGS, D.QUARANTINED_RAW_LINES, D.NORMALIZED_EVENTS, D.QUARANTINED_RAW_EVENTS,
    D.SESSIONIZED_EVENTS, D.SESSION_FEATURES, D.SESSION_FEATURES_ENRICHED, D.SUSPICIOUS_SESSIONS,
)
#: Beside the datasets: copies that were about to replace a dataset without dates, and those that have.
REPLACEMENTS = "replacements"
REPLACEMENT = "copy string, finished boolean"


def _is_client(ds: Dataset, address: str) -> Column:
    """Whether a row is the client's: by its address, or by the start of its raw line."""
    if "src_ip" in ds.schema.names:
        return F.coalesce(F.col("src_ip") == address, F.lit(False))
    return F.coalesce(F.col("raw_line").rlike(rf"^\s*{re.escape(address)}\s"), F.lit(False))


def _counts(spark: SparkSession, layout: Layout, ds: Dataset, address: str) -> DataFrame:
    """The dates on which the dataset holds the client, with the rows to remove and to keep."""
    date = F.col(ds.partition_col) if ds.partition_col else F.lit(None).cast("date")
    own = _is_client(ds, address)
    return read(spark, layout, ds).groupBy(date.alias("data_date")).agg(
        F.count_if(own).alias("removed_rows"), F.count_if(~own).alias("remaining_rows")
    ).where("removed_rows > 0").select(F.lit(ds.name).alias("dataset"), "data_date", "removed_rows", "remaining_rows")


def _replace_whole(spark: SparkSession, layout: Layout, ds: Dataset, copy: str) -> None:
    """Put a finished copy in the place of a dataset without dates, noting when that begins and ends.

    An overwrite that is stopped half-way loses rows; the note lets the next run repeat it.
    """
    note = lambda done: spark.createDataFrame([(copy, done)], REPLACEMENT).coalesce(1).write.mode("append").parquet(
        f"{layout.root.rstrip('/')}/{REPLACEMENTS}"
    )
    note(False)
    replace_all(spark.read.schema(ds.schema).parquet(copy), layout, ds)
    note(True)


def _finish_replacements(spark: SparkSession, layout: Layout) -> None:
    schema = spark.createDataFrame([], REPLACEMENT).schema
    noted = read_if_written(spark, f"{layout.root.rstrip('/')}/{REPLACEMENTS}", schema)
    for (copy,) in noted.groupBy("copy").agg(F.max("finished").alias("done")).where("not done").select("copy").collect():
        _replace_whole(spark, layout, D.QUARANTINED_RAW_LINES, copy)


def erase_client(spark: SparkSession, layout: Layout, address: str) -> DataFrame:
    """Remove a client's rows and return, per dataset and date, how many went and how many stay.

    Only dates that hold the client are rewritten.  Sessions never mix clients,
    so what stays equals a run over the log without the client's lines; daily
    summaries are made again before the rows they count are removed.  After a
    stop, the next call finds what is left and completes it; until then no other
    job should write the quarantined lines.  Run manifests hold no client data
    and keep the figures of their run.
    """
    _finish_replacements(spark, layout)
    report = store(reduce(DataFrame.unionByName, [_counts(spark, layout, ds, address) for ds in PERSONAL]), "erasure-report")
    dates: dict[str, list[str]] = {}
    for name, day in report.select("dataset", F.col("data_date").cast("string")).collect():  # a row for each date
        dates.setdefault(name, []).append(day)
    for ds in PERSONAL:
        days = dates.get(ds.name)
        if not days:
            continue
        if ds.partition_col is None:
            copy = work_dir(spark, "kept-rows")
            read(spark, layout, ds).where(~_is_client(ds, address)).write.parquet(copy, compression=COMPRESSION)
            _replace_whole(spark, layout, ds, copy)
            continue
        # Dates are replaced only once all their rows are read and written, so no copy is needed between.
        kept = read(spark, layout, ds, days).where(~_is_client(ds, address))
        if ds is D.SUSPICIOUS_SESSIONS:
            replace_dates(spark, summaries.abuse_summary(rules.flagged(kept)), layout, D.DAILY_ABUSE_SUMMARY, days)
        if ds is D.QUARANTINED_RAW_EVENTS:
            replace_dates(spark, summaries.parse_failure_summary(kept), layout, D.PARSE_FAILURE_SUMMARY, days)
        replace_dates(spark, kept, layout, ds, days, gather=False)
    return report
