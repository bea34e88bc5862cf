"""Networks to block that hold flagged addresses and spare every other client.

An address is a pair of longs, its upper and lower 64 bits; IPv4 fills the
first 32.  The largest safe network around an address ends where it would take in
the nearest address that must be spared, and the nearest ones in numeric order
share the longest prefix.  So one ordered window per /24 or /48 finds all networks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The largest networks that may be blocked.
WIDEST_V4, WIDEST_V6 = 24, 48
OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
V4 = rf"{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}"


def _joined_octets(text: Column, pattern: str, octets: range) -> Column:
    """The four decimal numbers of an address as one number."""
    value = F.lit(0).cast("bigint")
    for group in octets:
        value = value * 256 + F.regexp_extract(text, pattern, group).cast("bigint")
    return value


def _with_bits(df: DataFrame, address: str) -> DataFrame:
    """Add v6, hi and lo; hi is NULL where the text is no address."""
    text = F.col(address)
    tail = f"^(.*:){V4}$"  # IPv6 may write its last 32 bits like an IPv4 address
    number = _joined_octets(text, tail, range(2, 6))
    low = F.concat_ws(":", F.hex(F.shiftright(number, 16)), F.hex(number.bitwiseAND(0xFFFF)))
    df = df.withColumns({
        "_v4": text.rlike(f"^{V4}$"),
        "_text": F.when(text.rlike(tail), F.concat(F.regexp_extract(text, tail, 1), low)).otherwise(text),
    })
    groups = lambda part: F.when(part == "", F.array().cast("array<string>")).otherwise(F.split(part, ":"))
    df = df.withColumn("_halves", F.split("_text", "::"))
    left, right = groups(F.get("_halves", F.lit(0))), groups(F.coalesce(F.get("_halves", F.lit(1)), F.lit("")))
    df = df.withColumns({"_left": left, "_right": right})
    missing = 8 - F.size("_left") - F.size("_right")
    whole = F.when(F.size("_halves") == 1, missing == 0).otherwise((F.size("_halves") == 2) & (missing >= 1))
    df = df.withColumn("_groups", F.when(whole, F.concat("_left", F.array_repeat(F.lit("0"), missing), "_right")))
    valid = F.forall("_groups", lambda g: g.rlike("^[0-9A-Fa-f]{1,4}$"))
    df = df.withColumn("_hex", F.when(valid, F.array_join(F.transform("_groups", lambda g: F.lpad(g, 4, "0")), "")))
    half = lambda start: F.conv(F.substring("_hex", start, 16), 16, -10).cast("bigint")
    return df.withColumns({
        "v6": ~F.col("_v4"),
        "hi": F.when(F.col("_v4"), F.shiftleft(_joined_octets(text, f"^{V4}$", range(1, 5)), 32)).otherwise(half(1)),
        "lo": F.when(F.col("_v4"), F.lit(0).cast("bigint")).otherwise(half(17)),
    }).drop("_v4", "_text", "_halves", "_left", "_right", "_groups", "_hex")


def _shared(a: Column, b: Column) -> Column:
    """Leading bits that two addresses have in common."""
    hi, lo = a["hi"].bitwiseXOR(b["hi"]), a["lo"].bitwiseXOR(b["lo"])
    return F.when(hi != 0, 64 - F.length(F.bin(hi))).when(lo != 0, 128 - F.length(F.bin(lo))).otherwise(128)


def _masked(hi: Column, lo: Column, prefix: Column) -> tuple[Column, Column]:
    """The first `prefix` bits of an address, at least one, with zeros after them."""
    ones = lambda kept: F.call_function("shiftleft", F.lit(-1).cast("bigint"), (64 - kept).cast("int"))
    return (
        F.when(prefix < 64, hi.bitwiseAND(ones(prefix))).otherwise(hi),
        F.when(prefix <= 64, F.lit(0).cast("bigint")).when(prefix < 128, lo.bitwiseAND(ones(prefix - 64))).otherwise(lo),
    )


#: Runs of zero groups that IPv6 writes as '::', longest first.
ZERO_RUNS = [":" + "0:" * n for n in range(8, 1, -1)]


def _with_spelling(df: DataFrame) -> DataFrame:
    """Add the standard spelling of the address in v6, hi and lo.

    Each step is a column of its own, so that none is computed twice.
    """
    dotted = lambda value: F.concat_ws(".", *[F.shiftright(value, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)])
    groups = [F.lower(F.hex(F.shiftright(half, s).bitwiseAND(0xFFFF))) for half in ("hi", "lo") for s in (48, 32, 16, 0)]
    df = df.withColumn("_long", F.concat(F.lit(":"), F.concat_ws(":", *groups), F.lit(":")))
    df = df.withColumn("_run", F.get(F.filter(F.array(*map(F.lit, ZERO_RUNS)), lambda run: F.contains("_long", run)), F.lit(0)))
    at = F.position("_run", "_long")
    cut = F.concat(F.substring("_long", F.lit(1), at - 1), F.lit("::"), F.substring("_long", at + F.length("_run"), F.lit(50)))
    df = df.withColumn("_short", F.coalesce(cut, "_long"))
    short = F.regexp_replace("_short", "^:(?!:)|(?<!:):$", "")
    mapped = (F.col("hi") == 0) & (F.shiftright("lo", 32) == 0xFFFF)
    text = F.when(~F.col("v6"), dotted(F.shiftright("hi", 32))).when(mapped, F.concat(F.lit("::ffff:"), dotted("lo"))).otherwise(short)
    return df.withColumn("address", text).drop("_long", "_run", "_short")


def blocklist(scored: DataFrame) -> DataFrame:
    """Networks that hold only addresses all of whose sessions are of medium or high risk and no known crawler's."""
    bad = F.col("risk_band").isin("medium", "high") & ~F.col("context_tag").eqNullSafe("known_bot_candidate")
    spellings = scored.groupBy("src_ip").agg(
        F.coalesce(F.bool_and(bad), F.lit(False)).alias("bad"), F.count(F.lit(1)).alias("sessions"), F.sum("request_count").alias("requests")
    )
    clients = _with_bits(spellings, "src_ip").where("hi is not null").groupBy("v6", "hi", "lo").agg(
        F.bool_and("bad").alias("bad"), F.sum("sessions").alias("sessions"), F.sum("requests").alias("requests")
    )
    widest = F.when(F.col("v6"), WIDEST_V6).otherwise(WIDEST_V4)
    own = F.struct("hi", "lo")
    # Signed numbers in unsigned order: those with the highest bit set come last.
    near = Window.partitionBy("v6", "_block").orderBy(F.col("hi") < 0, "hi", F.col("lo") < 0, "lo")
    spared = F.when(~F.col("bad"), own)
    rooms = clients.withColumn("_block", _masked(F.col("hi"), F.col("lo"), widest)[0]).withColumns({
        "_below": F.last(spared, ignorenulls=True).over(near.rowsBetween(Window.unboundedPreceding, -1)),
        "_above": F.first(spared, ignorenulls=True).over(near.rowsBetween(1, Window.unboundedFollowing)),
    }).where("bad")
    beyond = lambda other: F.when(F.col(other).isNotNull(), _shared(own, F.col(other)) + 1).otherwise(0)
    rooms = rooms.withColumn("_room", F.greatest(widest, beyond("_below"), beyond("_above")))
    hi, lo = _masked(F.col("hi"), F.col("lo"), F.col("_room"))
    order = F.struct(F.col("hi") < 0, "hi", F.col("lo") < 0, "lo")
    found = rooms.groupBy("v6", "_room", hi.alias("_hi"), lo.alias("_lo")).agg(
        F.min_by(own, order).alias("low"), F.max_by(own, order).alias("high"),
        F.count(F.lit(1)).alias("addresses"), F.sum("sessions").alias("sessions"), F.sum("requests").alias("requests"),
    )
    found = found.withColumn("prefix", F.least(_shared(F.col("low"), F.col("high")), F.when(F.col("v6"), 128).otherwise(32)))
    base_hi, base_lo = _masked(F.col("low.hi"), F.col("low.lo"), F.col("prefix"))
    return _with_spelling(found.withColumns({"hi": base_hi, "lo": base_lo})).select(
        F.concat_ws("/", "address", F.col("prefix").cast("string")).alias("network"), "addresses", "sessions", "requests"
    )
