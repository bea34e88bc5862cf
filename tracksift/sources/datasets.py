"""Date-partitioned Parquet datasets: declared layout, readers and writers.

Writers replace only the dates they are given.  Dynamic partition
overwrite replaces the partitions a write produces; a date whose new output
is empty is afterwards overwritten with an empty frame, which clears it, so a
replay never keeps stale rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksift import schemas
from tracksift.operators.quality import RUN_METRICS
from tracksift.sources.storage import COMPRESSION, read_if_written


@dataclass(frozen=True)
class Dataset:
    name: str
    schema: T.StructType
    partition_col: str | None
    fmt: str = "parquet"


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("process_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("duration_sec", T.LongType()),
        T.StructField("dq_passed", T.BooleanType()),
        T.StructField("validation_errors", T.StringType()),
        T.StructField("validation_warnings", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
    + [
        T.StructField(m, T.DoubleType() if m == "non_benign_ratio_pct" else T.LongType())
        for m in RUN_METRICS
    ]
)

RAW_LOGS = Dataset(
    "raw_logs",
    T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("raw_line", T.StringType()),
            T.StructField("dt", T.DateType()),
        ]
    ),
    "dt",
)
QUARANTINED_RAW_LINES = Dataset("quarantined_raw_lines", schemas.RAW_REJECTS, None)
NORMALIZED_EVENTS = Dataset("normalized_events", schemas.EVENTS, "event_date")
QUARANTINED_RAW_EVENTS = Dataset(
    "quarantined_raw_events",
    _with(schemas.PARSE_REJECTS, T.StructField("process_date", T.DateType())),
    "process_date",
)
SESSIONIZED_EVENTS = Dataset("sessionized_events", schemas.SESSIONIZED_EVENTS, "session_date")
SESSION_FEATURES = Dataset("session_features", schemas.SESSION_FEATURES, "session_date")
SESSION_FEATURES_ENRICHED = Dataset(
    "session_features_enriched", schemas.ENRICHED_SESSIONS, "session_date"
)
SUSPICIOUS_SESSIONS = Dataset("suspicious_sessions", schemas.SCORED_SESSIONS, "session_date")
DAILY_ABUSE_SUMMARY = Dataset("daily_abuse_summary", schemas.ABUSE_SUMMARY, "event_date")
PARSE_FAILURE_SUMMARY = Dataset(
    "parse_failure_summary", schemas.PARSE_FAILURE_SUMMARY, "process_date"
)
MANIFESTS = Dataset("manifests", MANIFEST_SCHEMA, "process_date", "json")


@dataclass(frozen=True)
class Layout:
    """Where each dataset lives under one root folder."""

    root: str

    def path(self, ds: Dataset) -> str:
        return f"{self.root.rstrip('/')}/{ds.name}"


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read(
    spark: SparkSession,
    layout: Layout,
    ds: Dataset,
    dates: list[str] | None = None,
) -> DataFrame:
    """Read a dataset with its declared schema, optionally only some dates.

    A dataset that was never written reads as an empty frame, so a day with
    no rejects or no flagged sessions is not an error.  The date filter is
    on the partition column, so only those partition folders are listed.
    """
    df = read_if_written(spark, layout.path(ds), ds.schema, ds.fmt)
    if dates is not None and ds.partition_col:
        df = df.where(_dated(ds, dates))
    return df.select(*schemas.names(ds.schema))


def _first_files(spark: SparkSession, layout: Layout, ds: Dataset, dates: list[str]) -> dict[str, str]:
    """For each of `dates` that has rows, the name of its first file."""
    stored = read_if_written(spark, layout.path(ds), ds.schema, ds.fmt)
    files = stored.where(_dated(ds, dates)).select(F.col(ds.partition_col), F.input_file_name().alias("file"))
    return {str(day): file for day, file in files.groupBy(ds.partition_col).agg(F.min("file")).collect()}


def _dated(ds: Dataset, dates: list[str]) -> Column:
    return F.col(ds.partition_col).isin([F.lit(d).cast("date") for d in dates])


def replace_dates(
    spark: SparkSession, df: DataFrame, layout: Layout, ds: Dataset, dates: list[str], gather: bool = True
) -> None:
    """Replace exactly `dates` of a partitioned dataset with the rows of `df`.

    New rows replace their dates by dynamic partition overwrite, so a write
    that fails leaves the published rows as they were.  A date that still
    holds its old files afterwards came out empty and is cleared.  Rows of
    other dates in `df` are not written, and running the same write twice
    leaves the same data.

    Rows are gathered by date first, which makes few files.  Without `gather`,
    each task writes its own file for every date it holds: for wide rows, whose
    shuffle would cost more than those files.
    """
    col = ds.partition_col
    before = _first_files(spark, layout, ds, dates)
    rows = df.where(_dated(ds, dates)).select(*schemas.names(ds.schema))
    (
        _writer(rows.hint("rebalance", col) if gather else rows, ds)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(col)
        .save(layout.path(ds))
    )
    if before:
        after = _first_files(spark, layout, ds, list(before))
        rows = T.StructType([f for f in ds.schema.fields if f.name != col])
        for day in [d for d, first in before.items() if after.get(d) == first]:
            empty(spark, rows).write.mode("overwrite").format(ds.fmt).save(f"{layout.path(ds)}/{col}={day}")


def _writer(df: DataFrame, ds: Dataset) -> DataFrameWriter:
    writer = df.write.mode("overwrite").format(ds.fmt)
    return writer.option("compression", COMPRESSION) if ds.fmt == "parquet" else writer


def replace_all(df: DataFrame, layout: Layout, ds: Dataset) -> None:
    """Rebuild a whole dataset, partitioned by its date column if it has one."""
    writer = _writer(df.select(*schemas.names(ds.schema)), ds)
    if ds.partition_col:
        writer = writer.partitionBy(ds.partition_col)
    writer.save(layout.path(ds))
