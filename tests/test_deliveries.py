"""Delivery gaps, merged deliveries and harvested pages against plain Python counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from tracksift.operators.deliveries import delivery_gaps, merge_deliveries
from tracksift.operators.harvest import harvest_progress

# All files, lines and visits here are made up for the tests.
START = dt.datetime(2026, 3, 4)
HOUR = dt.timedelta(hours=1)


def test_gaps_equal_a_walk_over_all_hours(spark):
    pick = random.Random(3)
    files = [(f"{s}-{h}", s, START + h * HOUR + dt.timedelta(minutes=pick.choice([0, 0, 20]))) for s in "abc" for h in range(30) if pick.random() < 0.6]
    files += [("a-again", "a", files[0][2]), ("lone", "d", START + 7 * HOUR)]
    events = [(pick.choice(files)[0] if pick.random() < 0.9 else "unknown", START + dt.timedelta(minutes=pick.randrange(-100, 2000))) for _ in range(900)]
    server = {f: s for f, s, _ in files}
    floor = lambda t: t.replace(minute=0)
    hours = {floor(t) for _, _, t in files}
    want = set()
    for s in set(server.values()):
        have, run, at = {floor(t) for _, o, t in files if o == s}, [], min(hours)
        while at <= max(hours) + HOUR:
            if at not in have and at <= max(hours):
                run.append(at)
            elif run:
                during = [server[f] == s for f, t in events if f in server and floor(t) in run]
                want.add((s, run[0], run[-1], len(run), sum(during), len(during) - sum(during)))
                run = []
            at += HOUR
    got = delivery_gaps(
        spark.createDataFrame(events, "source_file string, event_time timestamp"),
        spark.createDataFrame(files, "source_file string, server string, log_hour timestamp"),
    )
    assert {tuple(r) for r in got.collect()} == want


def test_merged_lines_keep_the_highest_count_of_any_delivery(spark):
    files = {"x": ("a", 0), "x.1": ("a", 0), "x.2": ("a", 0), "y": ("a", 1), "z": ("b", 0)}
    texts = {"x": "ppqr", "x.1": "pqqr", "x.2": "", "y": "pp", "z": "pq", "unlisted": "pp", "unlisted.1": "p"}
    lines = [(f, i, t) for f, own in texts.items() for i, t in enumerate(own, 1)]
    want, logs = Counter(), defaultdict(Counter)
    for f, own in texts.items():
        logs[files.get(f, f)] |= Counter(own)
    for log in logs.values():
        want += log
    got = merge_deliveries(
        spark.createDataFrame(lines, "source_file string, line_no bigint, raw_line string"),
        spark.createDataFrame([(f, s, START + h * HOUR) for f, (s, h) in files.items()], "source_file string, server string, log_hour timestamp"),
    ).collect()
    assert Counter(r.raw_line for r in got) == want
    assert len({(r.source_file, r.line_no) for r in got}) == len(got)


def test_harvest_equals_a_count_for_each_date(spark):
    pick = random.Random(8)
    bands = {f"s{i}": (pick.choice(["benign", "low", "high"]), pick.choice([None, "known_bot_candidate", "no_signal"])) for i in range(12)}
    day = lambda n: START.date() + dt.timedelta(days=n)
    events = []
    for _ in range(250):
        family = pick.choice("abc")
        events.append((pick.choice(list(bands)), f"/{family}", f"/{family}/{pick.randrange(25)}", day(pick.randrange(2 * (family == "b"), 7)),
                       pick.random() < 0.2, pick.choice([200, 204, 299, 300, 404])))
    good = [e for e in events if not e[4] and 200 <= e[5] < 300]
    taken = [e for e in good if bands[e[0]][0] != "benign" and bands[e[0]][1] != "known_bot_candidate"]
    want = set()
    for family in {e[1] for e in good}:
        at, before = min(e[3] for e in good if e[1] == family), 0
        while at <= max(e[3] for e in good):
            pages, got = (len({e[2] for e in some if e[1] == family and e[3] <= at}) for some in (good, taken))
            want.add((at, family, pages, got, got - before, got / pages))
            at, before = at + dt.timedelta(days=1), got
    sessionized = spark.createDataFrame(events, "session_id string, path_template string, path string, event_date date, is_asset boolean, status_code int")
    scored = spark.createDataFrame([(s, *b) for s, b in bands.items()], "session_id string, risk_band string, context_tag string")
    assert {tuple(r) for r in harvest_progress(sessionized, scored).collect()} == want
