"""Shared storage locations taken from the Spark session."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Of stored Parquet files.  Fingerprints and session ids are hexadecimal text, which Snappy can't shrink.
COMPRESSION = "zstd"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder the cluster names, or None if unset."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    return found or spark.conf.get("spark.checkpoint.dir", None)


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result that several branches read, so that none computes it again.

    On one machine without a checkpoint folder the plan is returned
    unchanged; on a cluster a missing folder is an error.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is None and spark.sparkContext.master.startswith("local"):
        return df
    return store(df, "intermediate")


def read_if_written(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a path with its declared schema; empty when nothing was written there yet.

    Only a missing path counts as empty: any other failure is raised, so
    damaged or unreachable state is never mistaken for a first run.
    """
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's datasets under the shared checkpoint folder.

    Each call returns a new, unused path, so runs never overwrite each
    other's output.  Raises when the session names no checkpoint folder.
    """
    base = checkpoint_dir(spark)
    if base is None:
        raise ValueError("set spark.checkpoint.dir to a shared folder for job outputs")
    return f"{base.rstrip('/')}/tracksift/{purpose}-{uuid.uuid4().hex}"


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to shared storage as Parquet and read it back.

    Later branches then read only the columns they need, and a lost executor
    never forces a recompute from the raw input.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
