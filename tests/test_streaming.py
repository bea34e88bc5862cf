"""Streamed sessions, batch by batch."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tracksift import jobs
from tracksift.sources.tables import LogTables
from tracksift.streaming.log_streams import LogStream


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_stop_inside_a_batch_loses_no_sessions(spark, sf001):
    tables = LogTables.load(spark, sf001)
    early = F.pmod(F.xxhash64("source_file"), F.lit(2)) == 0
    # Signatures that can't be read stop a batch after its sessions are written.
    unreadable = tables.bot_signatures.withColumn("pattern", F.raise_error(F.lit("unreadable")).cast("string"))
    root = tempfile.mkdtemp(prefix="tracksift-stream-")
    stream = lambda signatures: LogStream(
        spark, root, sessions_enabled=True, host_lookup=tables.host_lookup, bot_signatures=signatures, buckets=4
    )
    good = stream(tables.bot_signatures)
    assert good.sessions().isEmpty()
    good.process_batch(tables.access_lines.where(early), 0)
    sessions, flagged = rows(good.sessions()), rows(good.flagged())
    assert sessions and flagged
    with pytest.raises(Exception, match="unreadable"):
        stream(unreadable).process_batch(tables.access_lines.where(~early), 1)
    assert rows(good.sessions()) == sessions and rows(good.flagged()) == flagged
    good.process_batch(tables.access_lines.where(~early), 1)
    want = jobs.score_sessions_log(spark, sf001)
    assert rows(good.sessions()) == rows(want.select(*good.sessions().columns))
    assert rows(good.flagged()) == rows(want.where("risk_band != 'benign'").select(*good.flagged().columns))
