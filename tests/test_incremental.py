"""Incremental ingestion and day-by-day sessionization with carried state."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from tracksift.plans.carry_over import CarryOverRun
from tracksift.plans.whole_log import WholeLog
from tracksift.sources.tables import LogTables


def same(a, b):
    cols = b.columns
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_carry_over_equals_whole_log(spark, data_root):
    w = WholeLog(LogTables.load(spark, os.path.join(data_root, "sf0.001")))
    events = w.stored_events
    dates = sorted(str(r[0]) for r in events.select("event_date").distinct().collect())
    root = tempfile.mkdtemp(prefix="tracksift-carry-")
    first = CarryOverRun(spark, root).run(events, dates[:3])
    assert first.count() > 0
    # The restart takes two dates at a time where the first run took one.
    resumed = CarryOverRun(spark, root).run(events, dates, 2)
    assert same(resumed, w.features)
