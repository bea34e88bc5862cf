"""Hostname and known-bot context for sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNRESOLVED_ALIAS = "[Errno 1] Unknown host"


def clean_hostname_lookup(lookup: DataFrame) -> DataFrame:
    """One usable hostname per client address: (src_ip, hostname).

    Spaces (only U+0020) are trimmed from both ends; rows with no hostname
    left, or whose alias list is NULL or reports an unknown host, are
    dropped; the smallest remaining hostname in binary order wins.
    """
    trimmed = lookup.select(
        F.col("client").alias("src_ip"),
        F.trim(F.col("hostname")).alias("hostname"),
        "alias_list",
    )
    usable = trimmed.where(
        F.col("hostname").isNotNull()
        & (F.col("hostname") != "")
        & F.col("alias_list").isNotNull()
        & (F.col("alias_list") != UNRESOLVED_ALIAS)
    )
    return usable.groupBy("src_ip").agg(F.min("hostname").alias("hostname"))


def signature_patterns(signatures: DataFrame, kind: str) -> list[str]:
    """Lower-cased patterns of one kind: a curated list that doesn't grow with traffic."""
    rows = (
        signatures.where(F.col("kind") == kind)
        .select(F.lower(F.col("pattern")).alias("p"))
        .where(F.col("p").isNotNull() & (F.col("p") != ""))
        .distinct()
        .collect()
    )
    return sorted(r["p"] for r in rows)


def _any_pattern(value: Column, patterns: list[str], fits) -> Column:
    """Whether fits(lower-cased value, pattern) holds for a listed pattern; NULL values give false.

    The patterns are one constant array, so the plan's size doesn't depend on
    their number.
    """
    listed = F.split(F.lit("\0".join(patterns)), "\0")
    found = F.transform(F.array(F.lower(value)), lambda low: F.exists(listed, lambda p: fits(low, p)))
    return F.coalesce(F.element_at(found, 1), F.lit(False))


# Characters that may not precede a matched domain suffix.
WORD_CHAR = r"[\p{L}\p{N}_]"


def known_bot_domain(hostname: Column, domains: list[str]) -> Column:
    """Hostname ends with a listed domain, case ignored, at a word boundary.

    The character before the match must be absent or not a letter, digit or
    underscore; trailing characters such as a tab prevent a match.  NULL
    hostnames and an empty list give false.
    """
    if not domains:
        return F.lit(False)
    def ends_with(low: Column, domain: Column) -> Column:
        before = F.length(low) - F.length(domain)
        return low.endswith(domain) & ((before == 0) | ~F.substring(low, before, F.lit(1)).rlike("^" + WORD_CHAR + "$"))

    return _any_pattern(hostname, domains, ends_with)


def known_bot_agent(user_agent: Column, patterns: list[str]) -> Column:
    """Agent contains a listed pattern, case ignored; NULL agents give false."""
    if not patterns:
        return F.lit(False)
    return _any_pattern(user_agent, patterns, lambda low, p: low.contains(p))


def enrich_sessions(
    features: DataFrame,
    lookup: DataFrame,
    domains: list[str],
    agents: list[str],
) -> DataFrame:
    """Add hostname, has_hostname, is_known_bot_domain and is_known_bot_ua.

    A left join on src_ip keeps the session grain, because the cleaned
    lookup has one row per address.  The join strategy is left to adaptive
    execution: the lookup grows with the number of client addresses, so it
    is broadcast only when its measured size is under the broadcast limit.
    """
    joined = features.join(lookup, on="src_ip", how="left")
    cols = [c for c in features.columns]
    return joined.select(
        *cols,
        "hostname",
        F.col("hostname").isNotNull().alias("has_hostname"),
        known_bot_domain(F.col("hostname"), domains).alias("is_known_bot_domain"),
        known_bot_agent(F.col("user_agent"), agents).alias("is_known_bot_ua"),
    )
