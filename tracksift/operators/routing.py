"""Route raw lines to the UTC date of their time token, or quarantine them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.functions import parsing as P

MISSING = "timestamp_missing"
UNREADABLE = "timestamp_parse_failed"
MESSAGES = {
    MISSING: "The line has no time in square brackets.",
    UNREADABLE: "The time in square brackets is not a valid date, time and offset.",
}


def route_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tag every line with its routing date or its rejection reason.

    Returns one row per input row: source_file, line_no, raw_line,
    raw_timestamp ('' without a token), dt (NULL for rejects) and error_type
    (NULL for routed lines), plus any `keep` columns.  The date comes from
    the line alone, never from the file that holds it.
    """
    token = P.time_token(F.col("raw_line"))
    tagged = lines.select("source_file", "line_no", "raw_line", *keep, token.alias("raw_timestamp"))
    ts = P.parse_log_time(F.col("raw_timestamp"))
    return tagged.select(
        "source_file",
        "line_no",
        "raw_line",
        "raw_timestamp",
        P.utc_date(ts).alias("dt"),
        F.when(F.col("raw_timestamp") == "", F.lit(MISSING))
        .when(ts.isNull(), F.lit(UNREADABLE))
        .alias("error_type"),
        *keep,
    )


def routed(tagged: DataFrame) -> DataFrame:
    """Lines that have a routing date: raw_line, source_file, line_no, dt."""
    return tagged.where(F.col("error_type").isNull()).select(
        "source_file", "line_no", "raw_line", "dt"
    )


def rejected(tagged: DataFrame) -> DataFrame:
    """Lines without a readable time token, with the reason and a message."""
    msg = F.when(F.col("error_type") == MISSING, F.lit(MESSAGES[MISSING])).otherwise(
        F.lit(MESSAGES[UNREADABLE])
    )
    return tagged.where(F.col("error_type").isNotNull()).select(
        "source_file",
        "line_no",
        "raw_line",
        "raw_timestamp",
        "error_type",
        msg.alias("error_message"),
    )
