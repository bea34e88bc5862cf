"""Published results that follow late log files, and reviews of what was published."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tracksift.plans import published
from tracksift.plans.daily import DailyRunner, prepare_raw_partitions
from tracksift.schemas import BOT_SIGNATURES, HOST_LOOKUP
from tracksift.sources.datasets import Layout, read

DATES = ["2026-03-05", "2026-03-06"]


def made_up_log(spark):
    """Five shipped files over three arrival dates; the last one changes an evening that the next date looks back on."""
    def line(day, time, ip="10.1.1.1", path="/"):
        return f'{ip} - - [{day}/Mar/2026:{time} +0000] "GET {path} HTTP/1.1" 200 1 "-" "Reader"'
    files = {
        "a": (dt.datetime(2026, 3, 5, 12), [line("05", "10:00:00"), line("05", "10:00:01", path="/x"), "no time", line("05", "10:00:00")]),
        "b": (dt.datetime(2026, 3, 5, 23, 59, 59), [line("05", "23:20:00", "10.1.1.2")]),
        "c": (dt.datetime(2026, 3, 6, 1), [line("06", "00:10:00"), line("06", "00:10:00", "10.1.1.2")]),
        "a.1": (dt.datetime(2026, 3, 6, 2), [line("05", "10:00:00")]),
        "d": (dt.datetime(2026, 3, 8), [line("05", "23:45:00"), line("05", "11:00:00", "10.1.1.3")]),
        "e": (dt.datetime(2026, 3, 8), ["no time either"]),
    }
    rows = [(f, i, text) for f, (_, own) in files.items() for i, text in enumerate(own, 1)]
    lines = spark.createDataFrame([*rows, ("unlisted", 1, line("05", "09:00:00"))], "source_file string, line_no bigint, raw_line string")
    return lines, spark.createDataFrame([(f, at) for f, (at, _) in files.items()], "source_file string, received_at timestamp")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_date_alone_reads_only_the_minutes_before_it(spark):
    lines, _ = made_up_log(spark)
    layout = Layout(tempfile.mkdtemp(prefix="tracksift-evening-"))
    prepare_raw_partitions(spark, lines, layout)
    runner = DailyRunner(spark, layout, spark.createDataFrame([], HOST_LOOKUP), spark.createDataFrame([], BOT_SIGNATURES))
    runner.parse(["2026-03-06"])
    times = lambda: sorted(r[0] for r in runner._events_with_lookback(["2026-03-06"]).select(F.date_format("event_time", "dd HH:mm")).collect())
    assert times() == ["05 23:45", "06 00:10", "06 00:10"]
    runner.parse(["2026-03-05"])  # the day before is published now
    assert times() == ["05 23:45", "06 00:10", "06 00:10"]
    plan = runner._events_with_lookback(["2026-03-06"])._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_time" in plan
