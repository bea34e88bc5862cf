"""Split each actor's requests into sessions.

An actor is the pair (src_ip, user_agent); a NULL agent is a value of its
own.  An actor's events are ordered by (event_time, line_hash, source_file,
line_no); a gap above the timeout, or the actor's first event, starts a new
session, and sessions are numbered from 1 per actor.

Scale design.  A window over whole actors puts a busy crawler into a single
task.  Instead every event falls into a time bucket no wider than the
timeout, so a gap inside a bucket can never start a session: session starts
can only happen at a bucket's first event.  The plan is therefore

1. count each (actor, bucket) with its first and last time; the counts are
   combined before the shuffle, so no event moves for them;
2. stitch the bucket rows of each actor in time order with windows to get
   session numbers, extents and each bucket's offset in its session; an
   actor has at most one row per bucket, so this table is bounded by time
   range, not by traffic;
3. hash-partition the events by (actor, bucket), number them inside each
   bucket and join the bucket rows, which meet them on the same keys.

The events are read twice but shuffled once, with packed fingerprints and with
address and agent only inside the key.  Callers pass stored events, so the first
read takes only the actor and time columns.

Which session a request falls into and how long an actor paused before it depend on
times alone.  Callers that don't number a session's requests therefore leave out the
other order columns, which are most of what an event weighs.

Optional `extra_keys` add columns to the actor key (for example a run date),
so several independent sessionizations run in one plan.  `start_key` names one of
them that holds a date: only sessions that start on it are kept.  They are chosen
among the bucket rows, since a filter on the result would join the events by one more
key and shuffle them again.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksift.config import Settings
from tracksift.functions.parsing import packed, unpacked, utc_date

ORDER_COLUMNS = ("event_time", "line_hash", "source_file", "line_no")


def actor_key() -> Column:
    """Non-null key of an actor; struct equality treats a NULL agent as a value."""
    return F.struct(F.col("src_ip"), F.col("user_agent"))


def session_id(src_ip: Column, user_agent: Column, sequence: Column) -> Column:
    """SHA-256 hex of src_ip, user_agent and the sequence joined by '||'.

    concat_ws skips a NULL agent together with its separator.
    """
    return F.sha2(F.concat_ws("||", src_ip, user_agent, sequence.cast("string")), 256)


def _stitched(ev: DataFrame, keys: list[str], timeout: int) -> DataFrame:
    """One row per actor and time bucket, with the session in which the bucket begins."""
    buckets = ev.groupBy("_b", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first_t"), F.max("_t").alias("_last_t")
    )

    by_actor = Window.partitionBy(*keys).orderBy("_b")
    buckets = buckets.withColumn("_prev_last_t", F.lag("_last_t").over(by_actor))
    buckets = buckets.withColumn(
        "_starts",
        (
            F.col("_prev_last_t").isNull()
            | (F.col("_first_t") - F.col("_prev_last_t") > F.lit(timeout))
        ).cast("int"),
    )
    buckets = buckets.withColumn(
        "_seq",
        F.sum("_starts").over(
            by_actor.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ).cast("bigint"),
    )
    by_session = Window.partitionBy(*keys, "_seq")
    before = by_session.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *keys,
        "_b",
        "_n",
        "_prev_last_t",
        "_starts",
        "_seq",
        F.sum("_n").over(by_session).alias("_sess_n"),
        F.min("_first_t").over(by_session).alias("_sess_start"),
        F.max("_last_t").over(by_session).alias("_sess_end"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    # Session-level values are computed once per bucket, not per event.
    return buckets.select(
        "*",
        packed(session_id(F.col("_actor.src_ip"), F.col("_actor.user_agent"), F.col("_seq"))).alias("_sid"),
        F.timestamp_seconds(F.col("_sess_start")).alias("_start_ts"),
        F.timestamp_seconds(F.col("_sess_end")).alias("_end_ts"),
    )


def sessions_by_bucket(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Every session in parts: its requests in one time bucket of one UTC date.

    Reads the events once and moves only their counts, so that what sessions hold
    on which date costs no sort of events.
    """
    width = gcd(settings.bucket_seconds, 86400)  # no bucket runs past midnight
    second = F.unix_seconds("event_time")
    ev = events.select(actor_key().alias("_actor"), second.alias("_t"), F.floor(second / F.lit(width)).alias("_b"))
    return _stitched(ev, ["_actor"], settings.session_timeout_seconds).select(
        unpacked(F.col("_sid")).alias("session_id"), "_actor.src_ip", "_actor.user_agent",
        utc_date(F.col("_start_ts")).alias("session_date"), F.col("_start_ts").alias("session_start_ts"),
        F.col("_end_ts").alias("session_end_ts"), F.col("_sess_n").cast("bigint").alias("session_event_count"),
        utc_date(F.timestamp_seconds(F.col("_b") * width)).alias("event_date"), F.col("_n").alias("requests"),
    )


def sessionize(
    events: DataFrame,
    settings: Settings = Settings(),
    extra_keys: tuple[str, ...] = (),
    start_key: str | None = None,
) -> DataFrame:
    """Annotate every event with its session.

    Input: event columns, at least src_ip, user_agent and event_time.  Requests
    of the same second are put in order by those of the other order columns
    that are there, and in any order without them.

    Output: the input columns plus prev_event_time, gap_from_prev_request_sec,
    is_new_session, session_sequence, event_order_in_session, session_id, session_date, session_event_count,
    session_start_ts, session_end_ts and session_duration_sec.
    """
    timeout = settings.session_timeout_seconds
    width = settings.bucket_seconds
    keys = ["_actor", *extra_keys]
    # The bucket leads the partition keys so sorts start on a plain number.
    bucket_keys = ["_b", *keys]

    ev = events.select(
        "*",
        actor_key().alias("_actor"),
        F.unix_seconds("event_time").alias("_t"),
    ).withColumn("_b", F.floor(F.col("_t") / F.lit(width)))

    # Columns left out here come back from the key, the time and the packed fingerprint.
    moved = ev.drop("src_ip", "user_agent", "_t")
    if "line_hash" in events.columns:
        moved = moved.withColumn("_hash", packed(F.col("line_hash"))).drop("line_hash")
    order = [c for c in ("event_time", "_hash", "source_file", "line_no") if c in moved.columns]
    ordered = Window.partitionBy(*bucket_keys).orderBy(*order)
    numbered = moved.select(
        "*",
        F.lag("event_time").over(ordered).alias("_local_prev"),
        F.row_number().over(ordered).alias("_rn"),
    )
    buckets = _stitched(ev, keys, timeout)

    if start_key is not None:
        buckets = buckets.where(utc_date(F.col("_start_ts")) == F.col(start_key))

    joined = numbered.join(buckets, on=bucket_keys, how="inner")

    back = {"src_ip": F.col("_actor.src_ip"), "user_agent": F.col("_actor.user_agent")}
    if "line_hash" in events.columns:
        back["line_hash"] = unpacked(F.col("_hash"))
    prev_t = F.coalesce(F.unix_seconds("_local_prev"), F.col("_prev_last_t"))
    first_in_bucket = F.col("_local_prev").isNull()
    is_new = F.when(first_in_bucket, F.col("_starts")).otherwise(F.lit(0))
    start_ts = F.col("_start_ts")
    out = joined.select(
        *[back[c].alias(c) if c in back else F.col(c) for c in events.columns],
        F.timestamp_seconds(prev_t).alias("prev_event_time"),
        (F.unix_seconds("event_time") - prev_t).cast("bigint").alias("gap_from_prev_request_sec"),
        is_new.cast("int").alias("is_new_session"),
        F.col("_seq").alias("session_sequence"),
        (F.col("_offset") + F.col("_rn")).cast("int").alias("event_order_in_session"),
        unpacked(F.col("_sid")).alias("session_id"),
        utc_date(start_ts).alias("session_date"),
        F.col("_sess_n").cast("bigint").alias("session_event_count"),
        start_ts.alias("session_start_ts"),
        F.col("_end_ts").alias("session_end_ts"),
        (F.col("_sess_end") - F.col("_sess_start")).cast("bigint").alias("session_duration_sec"),
    )
    return out


def first_events(events: DataFrame, n: int) -> DataFrame:
    """The first n events of every date, in the order in which sessions see them.

    Counts per second tell in which second a date reaches n; only the events
    of that second are put in order.
    """
    second = F.unix_seconds("event_time")
    counts = events.groupBy("event_date", second.alias("_cut")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("event_date").orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        counts.withColumn("_room", F.lit(n) - F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .where((F.col("_room") > 0) & (F.col("_room") <= F.col("_n"))).select("event_date", "_cut", "_room")
    )
    dated = events.join(F.broadcast(cuts), "event_date", "left")  # a row for each date
    whole = dated.where(F.col("_cut").isNull() | (second < F.col("_cut")))
    place = F.row_number().over(Window.partitionBy("event_date").orderBy(*ORDER_COLUMNS))
    last = dated.where(second == F.col("_cut")).withColumn("_place", place).where("_place <= _room")
    return whole.select(*events.columns).unionByName(last.select(*events.columns))
