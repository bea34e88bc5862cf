"""Address history, page sequences and crawler identities against plain Python counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tracksift.operators import clients

# All sessions and clients here are made up for the tests.


def test_history_counts_earlier_dates_only(spark):
    pick = random.Random(4)
    rows = [
        (f"s{i}", dt.date(2026, 3, pick.randrange(1, 8)), f"10.0.0.{pick.randrange(6)}", pick.choice(["benign", "benign", "low", "high"]))
        for i in range(120)
    ]
    df = spark.createDataFrame(rows, "session_id string, session_date date, src_ip string, risk_band string")
    want = set()
    for sid, day, ip, band in rows:
        before = [(d, b) for _, d, i, b in rows if i == ip and d < day]
        bad = [d for d, b in before if b != "benign"]
        want.add((sid, day, ip, band, len({d for d, _ in before}), len(before), len(bad), max(bad, default=None)))
    assert {tuple(r) for r in clients.session_history(df).collect()} == want


@pytest.mark.parametrize("stretch", [1, 3, 1000])
def test_entry_paths_equal_a_plain_count(spark, stretch):
    pick = random.Random(9)
    visits = {f"s{i}": [(pick.choice("abc"), pick.random() < 0.4) for _ in range(pick.randrange(1, 12))] for i in range(60)}
    visits["crawler"] = [(pick.choice("abcd"), pick.random() < 0.1) for _ in range(400)]
    band = {s: pick.choice(["benign", "high"]) for s in visits}
    entry, having, runs = Counter(), defaultdict(set), Counter()
    for s, events in visits.items():
        pages = [p for p, asset in events if not asset]
        found = [tuple(pages[i:i + 3]) for i in range(len(pages) - 2)] or ([tuple((pages + [None, None])[:3])] if pages else [])
        for i, run in enumerate(found):
            key = (band[s], *run)
            runs[key] += 1
            having[key].add(s)
            entry[key] += i == 0
    events = spark.createDataFrame(
        [(s, i, p, asset) for s, own in visits.items() for i, (p, asset) in enumerate(own, 1)],
        "session_id string, event_order_in_session int, path_template string, is_asset boolean",
    )
    scored = spark.createDataFrame(list(band.items()), "session_id string, risk_band string")
    got = {tuple(r) for r in clients.entry_paths(events, scored, stretch).collect()}
    assert got == {(*k, entry[k], len(having[k]), n) for k, n in runs.items()}


def test_crawlers_are_confirmed_label_by_label(spark):
    hosts = {
        "10.1.0.1": ("crawl-1.spider.example", "confirmed"), "10.1.0.2": ("Spider.Example", "confirmed"),
        "10.1.0.3": ("evil-spider.example", "contradicted"), "10.1.0.4": ("spider.example.net", "contradicted"),
        "10.1.0.5": (None, "unresolved"), "10.1.0.6": ("a.spider.example\t", "contradicted"),
    }
    rows = [(ip, agent, host, n, band) for ip, (host, _) in hosts.items()
            for agent, n, band in (("FindlyBot/2", 5, "benign"), ("FindlyBot/2", 7, "high"), ("Reader", 1, "high"), (None, 1, "high"))]
    scored = spark.createDataFrame(rows, "src_ip string, user_agent string, hostname string, request_count bigint, risk_band string")
    signatures = spark.createDataFrame(
        [("domain", "spider.example"), ("domain", "SPIDER.example"), ("domain", ""), ("agent", "net")], "kind string, pattern string"
    )
    got = {tuple(r) for r in clients.crawler_identity(scored, signatures, ["findlybot"]).collect()}
    assert got == {(ip, "FindlyBot/2", host, verdict, 2, 12, 1) for ip, (host, verdict) in hosts.items()}
