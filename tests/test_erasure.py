"""An erased client leaves what a run over the log without its lines leaves."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tracksift.plans import erasure
from tracksift.plans.daily import DailyRunner, prepare_raw_partitions
from tracksift.sources import datasets as D
from tracksift.sources.datasets import Layout, read
from tracksift.sources.tables import LogTables

DAYS = ["2026-03-03", "2026-03-04"]
DATASETS = (*erasure.PERSONAL, D.DAILY_ABUSE_SUMMARY, D.PARSE_FAILURE_SUMMARY)


def published(spark, tables, lines):
    layout = Layout(tempfile.mkdtemp(prefix="tracksift-erasure-"))
    prepare_raw_partitions(spark, lines, layout)
    runner = DailyRunner(spark, layout, tables.host_lookup, tables.bot_signatures)
    runner.run(DAYS).require_success()
    return runner


def contents(spark, layout):
    return {ds.name: Counter(map(str, read(spark, layout, ds).collect())) for ds in DATASETS}


def test_erasure_equals_a_run_without_the_client(spark, data_root, monkeypatch):
    t = LogTables.load(spark, os.path.join(data_root, "sf0.001"))
    busiest = F.regexp_extract("raw_line", r"^\s*(\S+)\s", 1)
    client = t.access_lines.groupBy(busiest.alias("ip")).count().orderBy(F.desc("count"), "ip").first().ip
    # Made-up lines of the client: no readable time, an unreadable request, and a longer address that must stay.
    more = spark.createDataFrame(
        [("made-up", i, line) for i, line in enumerate([
            f"  {client} - - [no-time] x", f'{client} - - [04/Mar/2026:10:00:00 +0000] "junk" 400 0 "-" "-"',
            f"{client}7 - - [no-time] x", f'{client}7 - - [04/Mar/2026:10:00:00 +0000] "junk" 400 0 "-" "-"'])],
        t.access_lines.schema,
    )
    lines = t.access_lines.unionByName(more)
    runner = published(spark, t, lines)
    want = contents(spark, published(spark, t, lines.where(busiest != client)).layout)
    before = {ds.name: read(spark, runner.layout, ds).count() for ds in erasure.PERSONAL}

    # The first attempt stops while the quarantined lines are being replaced.
    replace = erasure.replace_all

    def stop(df, layout, ds):
        replace(df.limit(0), layout, ds)
        raise RuntimeError("stopped")

    monkeypatch.setattr(erasure, "replace_all", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_client(spark, runner.layout, client)
    monkeypatch.setattr(erasure, "replace_all", replace)
    report = erasure.erase_client(spark, runner.layout, client).collect()
    assert contents(spark, runner.layout) == want
    gone = Counter()
    for r in report:
        gone[r.dataset] += r.removed_rows
    for name, rows in before.items():
        if name not in ("raw_logs", "quarantined_raw_lines"):  # erased by the first attempt
            assert gone[name] == rows - sum(want[name].values()) > 0
    assert erasure.erase_client(spark, runner.layout, client).count() == 0
    runner.replay(DAYS[1])
    assert contents(spark, runner.layout) == want
