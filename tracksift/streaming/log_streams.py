"""Continuous parsing and sessionization of arriving log files.

Lines arrive as files in a landing folder and are read with Spark's file
stream source.  Every micro-batch goes through `foreachBatch`, and every
write is keyed so that replaying a batch after a failure rewrites the same
rows: the checkpoint gives each batch a stable id and content, so the
outputs are exactly-once.

Sessions cannot be finalized by a watermark here: files arrive up to days
late, and a late request can join, split or merge sessions and renumber an
actor's later sessions.  So the stream keeps what sessions need of every event in a store
partitioned by a hash bucket of the actor, and each batch sessionizes again the
full history of the actors it touched.  Their sessions are written as that
batch's version; an actor's current sessions are those of the last batch that
touched it.  Nothing written earlier is changed, and readers see a batch only
once all its outputs are there, so a stop at any moment loses no rows.  Older
versions stay on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tracksift import schemas
from tracksift.config import Settings
from tracksift.operators import enrich, features, parse, rules, sessions
from tracksift.sources.storage import COMPRESSION, read_if_written


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of (source_file, line_no, raw_line) rows from Parquet files landing in a folder."""
    reader = spark.readStream.schema(schemas.ACCESS_LINES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def actor_bucket(n: int):
    return F.pmod(F.xxhash64("src_ip", "user_agent"), F.lit(n)).cast("int")


def _versioned(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


class LogStream:
    """Parses arriving lines; optionally keeps sessions and flagged sessions current.

    Output folders under `root`: events/ and rejects/ (one folder per batch
    id), and with sessions enabled also store/ (events by batch and actor
    bucket), sessions/ and flagged/ (by batch) and finished/ (one row per batch
    whose outputs are complete).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = Settings(),
        sessions_enabled: bool = False,
        host_lookup: DataFrame | None = None,
        bot_signatures: DataFrame | None = None,
        buckets: int = 64,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings
        self.sessions_enabled = sessions_enabled
        self.host_lookup = host_lookup
        self.bot_signatures = bot_signatures
        self.buckets = buckets

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- one micro-batch ------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        tagged = parse.tag_lines(batch).persist()
        try:
            events = parse.events(tagged, self.settings.template_families)
            events.write.mode("overwrite").parquet(f"{self.path('events')}/batch_id={batch_id}", compression=COMPRESSION)
            parse.rejects(tagged).write.mode("overwrite").parquet(
                f"{self.path('rejects')}/batch_id={batch_id}", compression=COMPRESSION
            )
        finally:
            tagged.unpersist()
        if self.sessions_enabled:
            self._refresh_sessions(batch_id)

    def _refresh_sessions(self, batch_id: int) -> None:
        spark = self.spark
        version = f"batch_id={batch_id}"
        new = features.requests(spark.read.schema(schemas.EVENTS).parquet(f"{self.path('events')}/{version}"))
        new.withColumn("bucket", actor_bucket(self.buckets)).write.mode("overwrite").partitionBy(
            "bucket"
        ).parquet(f"{self.path('store')}/{version}", compression=COMPRESSION)
        touched = [r[0] for r in new.select(actor_bucket(self.buckets)).distinct().collect()]
        actor = sessions.actor_key()
        history = (
            spark.read.schema(T.StructType([*new.schema.fields, T.StructField("bucket", T.IntegerType())]))
            .parquet(self.path("store"))
            .where(F.col("bucket").isin(touched))
            .drop("bucket")
            .join(new.select(actor.alias("_actor")).distinct(), actor == F.col("_actor"), "left_semi")
        )
        fresh = features.session_features(sessions.sessionize(history, self.settings), self.settings)
        fresh.write.mode("overwrite").parquet(f"{self.path('sessions')}/{version}", compression=COMPRESSION)
        if self.host_lookup is not None and self.bot_signatures is not None:
            scored = rules.score_sessions(
                enrich.enrich_sessions(
                    spark.read.schema(schemas.SESSION_FEATURES).parquet(f"{self.path('sessions')}/{version}"),
                    enrich.clean_hostname_lookup(self.host_lookup),
                    enrich.signature_patterns(self.bot_signatures, "domain"),
                    enrich.signature_patterns(self.bot_signatures, "agent"),
                ),
                self.settings.thresholds,
                self.settings.risk_bands,
            )
            rules.flagged(scored).write.mode("overwrite").parquet(f"{self.path('flagged')}/{version}", compression=COMPRESSION)
        spark.createDataFrame([(batch_id,)], "finished long").write.mode("overwrite").parquet(
            f"{self.path('finished')}/{version}"
        )

    def _current(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of each actor's last complete version."""
        done = read_if_written(self.spark, self.path("finished"), "finished long").agg(F.max("finished")).first()[0]
        complete = F.col("batch_id") <= F.lit(-1 if done is None else done)
        last = (
            read_if_written(self.spark, self.path("sessions"), _versioned(schemas.SESSION_FEATURES)).where(complete)
            .groupBy(sessions.actor_key().alias("_actor")).agg(F.max("batch_id").alias("_last"))
        )
        rows = read_if_written(self.spark, self.path(name), _versioned(schema)).where(complete)
        return rows.join(
            last, (sessions.actor_key() == F.col("_actor")) & (F.col("batch_id") == F.col("_last")), "left_semi"
        ).select(*schemas.names(schema))

    # -- running and reading --------------------------------------------

    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = lines.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.path("checkpoint")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def process_available(self, lines: DataFrame) -> None:
        """Process everything that has landed, then stop (a restartable run)."""
        query = self.start(lines, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def events(self) -> DataFrame:
        return read_if_written(self.spark, self.path("events"), schemas.EVENTS).select(*schemas.names(schemas.EVENTS))

    def rejects(self) -> DataFrame:
        return read_if_written(self.spark, self.path("rejects"), schemas.PARSE_REJECTS).select(
            *schemas.names(schemas.PARSE_REJECTS)
        )

    def sessions(self) -> DataFrame:
        return self._current("sessions", schemas.SESSION_FEATURES)

    def flagged(self) -> DataFrame:
        return self._current("flagged", schemas.SCORED_SESSIONS)
