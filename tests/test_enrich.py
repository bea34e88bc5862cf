"""Hostname cleaning and known-bot matching."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracksift.operators import enrich

LOOKUP_SCHEMA = "client string, hostname string, alias_list string, address_list string, looked_up_at timestamp"


def test_clean_lookup(spark):
    # A made-up reverse-DNS export with padded, unresolved and missing names.
    rows = [
        ("1.1.1.1", " b.example ", "[]", "['1.1.1.1']", None),
        ("1.1.1.1", "a.example\t", "[]", "['1.1.1.1']", None),
        ("1.1.1.1", "a.example\t", "[]", "['1.1.1.1']", None),
        ("2.2.2.2", "2.2.2.2", "[Errno 1] Unknown host", "['2.2.2.2']", None),
        ("3.3.3.3", "h3.example", None, "['3.3.3.3']", None),
        ("4.4.4.4", "   ", "[]", "['4.4.4.4']", None),
        ("5.5.5.5", None, "[]", "['5.5.5.5']", None),
        ("6.6.6.6", "UPPER.Example", "['x']", "['6.6.6.6']", None),
    ]
    out = {r.src_ip: r.hostname for r in enrich.clean_hostname_lookup(
        spark.createDataFrame(rows, LOOKUP_SCHEMA)).collect()}
    assert out == {"1.1.1.1": "a.example\t", "6.6.6.6": "UPPER.Example"}


# Made-up hostnames around one listed domain.
@pytest.mark.parametrize(
    "host,expected",
    [
        ("crawl-1.spider.example", True),
        ("evil-spider.example", True),
        ("spider.example", True),
        ("CRAWL-1.SPIDER.EXAMPLE", True),
        ("notspider.example", False),
        ("spider.example.net", False),
        ("x_spider.example", False),
        ("spider.example\t", False),
        (None, False),
    ],
)
def test_bot_domain(spark, host, expected):
    df = spark.createDataFrame([(host,)], "h string")
    got = df.select(enrich.known_bot_domain(F.col("h"), ["spider.example"]).alias("m")).collect()[0].m
    assert got is expected


def test_bot_agent_and_empty_lists(spark):
    df = spark.createDataFrame([("Mozilla (compatible; FindlyBot/3.2)",), (None,), ("curl",)], "ua string")
    got = [r.m for r in df.select(enrich.known_bot_agent(F.col("ua"), ["findlybot"]).alias("m")).collect()]
    assert got == [True, False, False]
    none = [r.m for r in df.select(enrich.known_bot_agent(F.col("ua"), []).alias("m")).collect()]
    assert none == [False, False, False]


def test_enrichment_keeps_grain(spark):
    feats = spark.createDataFrame(
        [("s1", "1.1.1.1", "findlybot"), ("s2", "9.9.9.9", None), ("s3", "1.1.1.1", "x")],
        "session_id string, src_ip string, user_agent string",
    )
    lookup = spark.createDataFrame([("1.1.1.1", "crawl.findly.example")], "src_ip string, hostname string")
    out = {r.session_id: r for r in enrich.enrich_sessions(feats, lookup, ["findly.example"], ["findlybot"]).collect()}
    assert len(out) == 3
    assert out["s1"].is_known_bot_domain and out["s1"].is_known_bot_ua and out["s1"].has_hostname
    assert out["s2"].hostname is None and not out["s2"].has_hostname and not out["s2"].is_known_bot_ua
    assert out["s3"].is_known_bot_domain and not out["s3"].is_known_bot_ua


def test_long_signature_lists(spark):
    words = [f"bot{i}x" for i in range(20_000)]
    names = [f"host{i}.example" for i in range(20_000)]
    rows = [("A Bot19999X/1", "a.HOST7.example"), ("bot20000x", "ahost7.example"), (None, None), ("x", "host19999.example")]
    df = spark.createDataFrame(rows, "agent string, host string")
    found = df.select(enrich.known_bot_agent(df.agent, words), enrich.known_bot_domain(df.host, names)).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False), (False, False), (False, True)]
