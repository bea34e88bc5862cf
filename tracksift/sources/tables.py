"""Readers for the input tables, always with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksift import schemas


def read_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with a declared schema."""
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Spread a scan over the cluster's cores when it has too few splits.

    Parsing is CPU-bound, so an input of a few large unsplittable files
    would leave most cores idle; a round-robin repartition fixes that.  An
    input that already has at least as many splits as the default
    parallelism, as any large input has, is returned unchanged, so no
    shuffle is added at scale.  `scan` is the scan that df filters, if df
    isn't one itself; then only the rows that are left move.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if (scan or df).rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read plain-text log files as (source_file, line_no, raw_line).

    Files are split like any text input, so their size is not limited.  A
    line's number is its place in its split plus the lines of the file's
    earlier splits; only one row per split is needed to know those.
    """
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("raw_line"),
        )
    )
    splits = lines.groupBy("source_file", "_split").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source_file",
        "_split",
        (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"),
    )
    return lines.join(F.broadcast(offsets), ["source_file", "_split"]).select(
        "source_file", (F.col("_row") + F.col("_offset")).alias("line_no"), "raw_line"
    )


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a reverse-DNS export written as CSV with a header row.

    Columns are found by name, in whatever order the file has them; an
    empty field is NULL.
    """
    table = spark.read.option("header", True).csv(path)
    return table.select(
        *[F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in schemas.HOST_LOOKUP.fields]
    )


@dataclass(frozen=True)
class LogTables:
    """The four inputs of the log jobs."""

    access_lines: DataFrame
    log_files: DataFrame
    host_lookup: DataFrame
    bot_signatures: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "LogTables":
        return cls(
            access_lines=read_table(spark, data_dir, "access_lines", schemas.ACCESS_LINES),
            log_files=read_table(spark, data_dir, "log_files", schemas.LOG_FILES),
            host_lookup=read_table(spark, data_dir, "host_lookup", schemas.HOST_LOOKUP),
            bot_signatures=read_table(
                spark, data_dir, "bot_signatures", schemas.BOT_SIGNATURES
            ),
        )
