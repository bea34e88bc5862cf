"""Replay requests against a rate limit per client address.

An address has an allowance that grows evenly up to a maximum; a request uses up
one unit, or is blocked when less than one is left and then uses nothing.  Whether
a request passes therefore depends on all earlier ones, and a plain replay would
walk through a busy crawler's whole history in one task.

Log times are whole seconds, so an allowance has few possible values.  The history
is cut into stretches of time.  For each stretch, all tasks work out at once which
allowance it leaves for every allowance it may start with.  One short pass over the
stretches of an address then tells each one's true start, and the stretches are
replayed from there, again side by side.  Addresses that never ask for more than
half the maximum within a stretch can't be blocked and skip all of this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksift.operators.sessions import ORDER_COLUMNS

#: Requests that an address may make at once, and seconds in which it regains one.
BURST = 30
SECONDS_PER_REQUEST = 2
#: Seconds of a stretch; a task holds at most one row for each.
STRETCH = 900


def blocked_clients(
    sessionized: DataFrame,
    scored: DataFrame,
    burst: int = BURST,
    seconds_per_request: int = SECONDS_PER_REQUEST,
    stretch: int = STRETCH,
) -> DataFrame:
    """Every address with its requests and those that the limit would have blocked.

    Allowances are counted in seconds of growth, so all arithmetic is exact.
    """
    if stretch < burst * seconds_per_request:
        raise ValueError("a stretch must be long enough to regain the whole allowance")
    full, each = F.lit(burst * seconds_per_request), F.lit(seconds_per_request)
    events = sessionized.select("src_ip", "session_id", *ORDER_COLUMNS, F.unix_seconds("event_time").alias("at"))
    seconds = events.groupBy("src_ip", "at").agg(F.count(F.lit(1)).alias("n"))
    stretches = seconds.groupBy("src_ip", F.floor(F.col("at") / stretch).alias("stretch")).agg(
        F.sum("n").alias("requests"),
        F.sort_array(F.collect_list(F.struct((F.col("at") % stretch).cast("int").alias("at"), F.col("n").cast("int").alias("n")))).alias("seconds"),
    )
    busy = stretches.groupBy("src_ip").agg(F.max("requests").alias("most")).where(F.col("most") > burst // 2).select("src_ip")
    stretches = stretches.join(busy, "src_ip", "left_semi")

    def grown(state: Column, at: Column) -> Column:
        return F.least(full, state["left"] + at - state["at"])

    def passed(state: Column, second: Column) -> Column:
        return F.least(second["n"], F.floor(grown(state, second["at"]) / each).cast("int"))

    def after(state: Column, second: Column) -> Column:
        left = grown(state, second["at"]) - each * passed(state, second)
        return F.struct(left.alias("left"), second["at"].alias("at"))

    def start(left: Column) -> Column:
        return F.struct(left.cast("int").alias("left"), F.lit(0).alias("at"))

    # What a stretch leaves at its end, for every allowance at its start.
    leaves = F.transform(
        F.sequence(F.lit(0), full), lambda left: F.aggregate("seconds", start(left), after, lambda s: grown(s, F.lit(stretch)))
    )
    outcomes = stretches.select("src_ip", "stretch", leaves.alias("leaves")).groupBy("src_ip").agg(
        F.sort_array(F.collect_list(F.struct("stretch", "leaves"))).alias("along")
    )

    def follow(state: Column, own: Column) -> Column:
        # A whole stretch without requests restores the full allowance.
        left = F.when(own["stretch"] == state["next"], state["left"]).otherwise(full)
        begun = F.struct(own["stretch"].alias("stretch"), left.alias("left"))
        return F.struct(
            (own["stretch"] + 1).alias("next"), F.get(own["leaves"], left).alias("left"), F.concat(state["starts"], F.array(begun)).alias("starts")
        )

    none = F.array().cast("array<struct<stretch:bigint,left:int>>")
    first = F.struct(F.lit(None).cast("bigint").alias("next"), full.alias("left"), none.alias("starts"))
    starts = outcomes.select("src_ip", F.inline(F.aggregate("along", first, follow, lambda s: s["starts"])))

    def replay(state: Column, second: Column) -> Column:
        let = F.struct(second["at"].alias("at"), passed(state, second).alias("passed"))
        then = after(state, second)
        return F.struct(
            then["left"].alias("left"), then["at"].alias("at"),
            F.when(passed(state, second) < second["n"], F.concat(state["full"], F.array(let))).otherwise(state["full"]).alias("full"),
        )

    begin = F.struct(F.col("left").alias("left"), F.lit(0).alias("at"), F.array().cast("array<struct<at:int,passed:int>>").alias("full"))
    limited = stretches.join(starts, ["src_ip", "stretch"]).select(
        "src_ip", "stretch", F.inline(F.aggregate("seconds", begin, replay, lambda s: s["full"]))
    ).select("src_ip", (F.col("stretch") * stretch + F.col("at")).alias("at"), "passed")

    # Within a second that is over the limit, the first requests pass.
    place = F.row_number().over(Window.partitionBy("src_ip", "at").orderBy(*ORDER_COLUMNS))
    blocked = events.join(limited, ["src_ip", "at"]).withColumn("place", place).where("place > passed")
    by_session = blocked.groupBy("src_ip", "session_id").agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first"))
    by_client = by_session.join(scored.select("session_id", "risk_band", "context_tag"), "session_id").groupBy("src_ip").agg(
        F.sum("n").alias("blocked"),
        F.sum(F.when(F.col("risk_band") == "benign", F.col("n"))).alias("benign"),
        F.sum(F.when(F.col("context_tag") == "known_bot_candidate", F.col("n"))).alias("crawler"),
        F.min("first").alias("first_blocked_time"),
    )
    count = lambda name: F.coalesce(name, F.lit(0))
    return events.groupBy("src_ip").agg(F.count(F.lit(1)).alias("requests")).join(by_client, "src_ip", "left").select(
        "src_ip", "requests", count("blocked").alias("blocked_requests"), count("benign").alias("blocked_benign_requests"),
        count("crawler").alias("blocked_crawler_requests"), "first_blocked_time",
    )
