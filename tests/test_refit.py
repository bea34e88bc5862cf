"""Fitted thresholds, rescored dates and runs over a date's first events."""

from __future__ import annotations

import os
import random
import tempfile
from dataclasses import astuple

from pyspark.sql import functions as F

from tracksift.config import Settings
from tracksift.operators import rules, sessions
from tracksift.plans.daily import DailyRunner, prepare_raw_partitions
from tracksift.plans.refit import refit_thresholds
from tracksift.sources import datasets as D
from tracksift.sources.datasets import Layout, read
from tracksift.sources.tables import LogTables

DAYS = ["2026-03-03", "2026-03-04"]


def plain_fit(rows):
    """Tries every value of each feature."""
    out = []
    for i, rule in enumerate(rules.default_rules()):
        own = [r[i] for r in rows if r[i] is not None]
        fires = lambda v: sum(x >= v if rule.op == ">=" else x <= v for x in own)
        fit = [(fires(v), v) for v in set(own) if 20 * fires(v) <= len(rows)]
        out.append(max(fit)[1] if fit else float("inf") if rule.op == ">=" else -float("inf"))
    return out


def test_fit_equals_a_trial_of_every_value(spark):
    # Made-up features: common and rare values, NULLs, one value that is always too common.
    pick = random.Random(2)
    rows = [(pick.random() * 90, pick.randrange(9), None if i % 3 else pick.randrange(400), 1.0, pick.choice([0.0, 2.5, None]),
             pick.random() ** 9, round(pick.random() * 50, 1)) for i in range(900)]
    names = [f"{r.feature} {'int' if r.feature.startswith('unique') else 'double'}" for r in rules.default_rules()]
    for some in (rows, rows[:30], rows[:5], []):
        df = spark.createDataFrame(some, ", ".join(names))
        for parts in (3, 200):
            assert list(astuple(rules.fit_thresholds(df, parts=parts))) == plain_fit(some)


def test_refit_rescores_published_dates(spark, data_root):
    t = LogTables.load(spark, os.path.join(data_root, "sf0.001"))
    layout = Layout(tempfile.mkdtemp(prefix="tracksift-refit-"))
    prepare_raw_partitions(spark, t.access_lines, layout)
    r = DailyRunner(spark, layout, t.host_lookup, t.bot_signatures)
    r.run(DAYS).require_success()
    old = {(x.session_date, x.session_id): x.risk_band for x in r.scored(DAYS).collect()}
    names = [x.feature for x in rules.default_rules()]
    fitted = plain_fit([tuple(x) for x in read(spark, layout, D.SESSION_FEATURES_ENRICHED, DAYS).select(*names).collect()])
    moved = refit_thresholds(r, DAYS).collect()
    want = {}
    for x in r.scored(DAYS).collect():
        score = sum(x[rule.feature] is not None and (x[rule.feature] >= v if rule.op == ">=" else x[rule.feature] <= v)
                    for rule, v in zip(rules.default_rules(), fitted))
        band = "high" if score >= 4 else "medium" if score >= 2 else "low" if score else "benign"
        assert (x.rule_score, x.risk_band) == (score, band)
        key = (x.session_date, old.pop((x.session_date, x.session_id)), band)
        want[key] = want.get(key, 0) + 1
    assert not old and {tuple(x)[:3]: x.sessions for x in moved} == want
    again = refit_thresholds(r, DAYS).collect()
    assert all(x.old_risk_band == x.new_risk_band for x in again)


def test_a_run_can_take_only_the_first_events_of_a_date(spark, data_root):
    t = LogTables.load(spark, os.path.join(data_root, "sf0.001"))
    layout = Layout(tempfile.mkdtemp(prefix="tracksift-first-"))
    prepare_raw_partitions(spark, t.access_lines, layout)
    r = DailyRunner(spark, layout, t.host_lookup, t.bot_signatures, Settings(events_per_date=60))
    r.parse(DAYS)
    events = read(spark, layout, D.NORMALIZED_EVENTS, DAYS)
    key = lambda e: (e.event_time, e.line_hash, e.source_file, e.line_no)
    stored = {day: sorted((e for e in events.where(F.col("event_date") == day).collect()), key=key) for day in DAYS}
    for n in (1, 60, 10**6):
        got = sessions.first_events(events, n).collect()
        assert sorted(map(key, got)) == sorted(key(e) for own in stored.values() for e in own[:n])
    r.sessionize(DAYS)
    taken = [key(e) for own in stored.values() for e in own[:60]]
    written = [e for e in read(spark, layout, D.SESSIONIZED_EVENTS, DAYS).collect() if str(e.event_date) == str(e.session_date)]
    assert written and {key(e) for e in written} <= set(taken)
