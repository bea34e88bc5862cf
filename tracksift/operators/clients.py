"""What client addresses did before, how they move through the site, and whether they are who they claim to be."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksift.operators.enrich import known_bot_agent

#: Events of a session that are put in order together.
STRETCH = 1000


def _flagged():
    return F.count_if(F.col("risk_band") != "benign")


def session_history(scored: DataFrame) -> DataFrame:
    """Every session with what its address did on earlier dates; the session's own date never counts.

    Sessions are summed by address and date first, so the running totals work
    on one row for each date of an address, however busy it is.
    """
    days = scored.groupBy("src_ip", "session_date").agg(F.count(F.lit(1)).alias("sessions"), _flagged().alias("flagged"))
    before = Window.partitionBy("src_ip").orderBy("session_date").rowsBetween(Window.unboundedPreceding, -1)
    history = days.select(
        "src_ip",
        "session_date",
        F.count(F.lit(1)).over(before).alias("prior_days"),
        F.coalesce(F.sum("sessions").over(before), F.lit(0)).alias("prior_sessions"),
        F.coalesce(F.sum("flagged").over(before), F.lit(0)).alias("prior_flagged_sessions"),
        F.max(F.when(F.col("flagged") > 0, F.col("session_date"))).over(before).alias("last_flagged_date"),
    )
    return scored.select("session_id", "session_date", "src_ip", "risk_band").join(history, ["src_ip", "session_date"]).select(
        "session_id", "session_date", "src_ip", "risk_band",
        "prior_days", "prior_sessions", "prior_flagged_sessions", "last_flagged_date",
    )


def entry_paths(sessionized: DataFrame, scored: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Runs of three consecutive pages per risk band: sessions that start with them, sessions that have them, and all runs.

    A session with one or two pages is a run of its own.  Sessions are cut into
    stretches of events, so a crawler's session is spread over many tasks; a
    small table with the first two pages of each stretch tells what follows the
    stretch before.
    """
    keys = ["session_id", "stretch"]
    pages = sessionized.where(~F.col("is_asset")).select(
        "session_id", F.floor(F.col("event_order_in_session") / stretch).alias("stretch"), "event_order_in_session", "path_template"
    )
    in_order = Window.partitionBy(*keys).orderBy("event_order_in_session")
    pages = pages.select(
        *keys,
        F.row_number().over(in_order).alias("place"),
        F.col("path_template").alias("page_1"),
        F.lead("path_template", 1).over(in_order).alias("next_1"),
        F.lead("path_template", 2).over(in_order).alias("next_2"),
    )
    along = Window.partitionBy("session_id").orderBy("stretch")
    second = F.lead("next_1").over(along)
    borders = pages.where("place = 1").join(scored.select("session_id", "risk_band"), "session_id").select(
        *keys,
        "risk_band",
        F.lag("stretch").over(along).isNull().alias("opens"),
        F.lead("page_1").over(along).alias("after_1"),
        F.coalesce(second, F.lead("page_1", 2).over(along)).alias("after_2"),
    )
    runs = pages.join(borders, keys).select(
        "session_id",
        "risk_band",
        "page_1",
        F.coalesce("next_1", "after_1").alias("page_2"),
        F.when(F.col("next_1").isNull(), F.col("after_2")).otherwise(F.coalesce("next_2", "after_1")).alias("page_3"),
        (F.col("opens") & (F.col("place") == 1)).alias("entry"),
    ).where(F.col("page_3").isNotNull() | F.col("entry"))
    run = ["risk_band", "page_1", "page_2", "page_3"]
    by_session = runs.groupBy(*run, "session_id").agg(F.count(F.lit(1)).alias("n"), F.max("entry").alias("entry"))
    return by_session.groupBy(*run).agg(
        F.count_if("entry").alias("entry_sessions"), F.count(F.lit(1)).alias("sessions"), F.sum("n").alias("occurrences")
    )


def crawler_identity(scored: DataFrame, signatures: DataFrame, bot_agents: list[str]) -> DataFrame:
    """Clients whose agent names a known crawler, and whether their hostname bears that out.

    A hostname is confirmed by a listed domain that it equals or lies below,
    label by label: it is expanded into its suffixes, which are joined with the
    domains.
    """
    clients = (
        scored.groupBy("src_ip", "user_agent", "hostname")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("request_count").alias("requests"), _flagged().alias("flagged_sessions"))
        .where(known_bot_agent(F.col("user_agent"), bot_agents))
    )
    labels = F.split(F.lower("hostname"), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    domains = signatures.where("kind = 'domain' and pattern != ''").select(F.lower("pattern").alias("suffix")).distinct()
    known = (
        clients.where("hostname is not null").select("hostname").distinct()
        .select("hostname", F.explode(suffixes).alias("suffix"))
        .join(domains, "suffix").select("hostname", F.lit(True).alias("known")).distinct()
    )
    verdict = F.when(F.col("hostname").isNull(), "unresolved").when(F.col("known"), "confirmed").otherwise("contradicted")
    return clients.join(known, "hostname", "left").select(
        "src_ip", "user_agent", "hostname", verdict.alias("verdict"), "sessions", "requests", "flagged_sessions"
    )
