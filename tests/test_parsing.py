"""Line parsing: the rules case by case, and a row-by-row check on real tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tracksift.functions import parsing as P
from tracksift.operators import parse, routing

# A well-formed line, made up for the tests.
GOOD = (
    '10.7.0.42 - - [09/Mar/2026:23:41:05 -0200] "GET /images/7731/front/large HTTP/2.0" '
    '206 81920 "https://shop.example/m/product/lamp" "Reader/3.1 (Tablet; X11)" "edge-2"'
)


def lines_df(spark, raws):
    return spark.createDataFrame(
        [(f"f{i}.log", i + 1, r) for i, r in enumerate(raws)], "source_file string, line_no bigint, raw_line string"
    )


def test_parse_success(spark):
    ev = parse.parse_lines(lines_df(spark, [GOOD])).collect()
    assert len(ev) == 1
    e = ev[0]
    assert e.src_ip == "10.7.0.42" and e.method == "GET" and e.status_code == 206 and e.bytes_sent == 81920
    assert e.path == "/images/7731/front/large"
    assert e.path_template == "/images/{id}/front/large"
    assert e.is_asset and e.asset_type == "image"
    assert str(e.event_time) == "2026-03-10 01:41:05" and str(e.event_date) == "2026-03-10"
    assert e.referer == "https://shop.example/m/product/lamp" and e.protocol == "HTTP/2.0"


def test_parse_failure_binary_request(spark):
    # A made-up line whose request is escaped TLS handshake bytes.
    raw = '1.2.3.4 - - [05/Mar/2026:11:20:30 +0100] "\\x16\\x03\\x02\\x9f" 400 166 "-" "-" "-"'
    tagged = parse.tag_lines(lines_df(spark, [raw]))
    rej = parse.rejects(tagged).collect()
    assert len(rej) == 1
    assert rej[0].error_type == "ValueError" and rej[0].error_code == "bad_request"
    assert rej[0].error_message.startswith("Invalid request line: ")


@pytest.mark.parametrize(
    "target,path,query,template_,kind",
    [
        ("/a;sid=1?x=1#f", "/a", "x=1", "/a", "html"),
        ("/a;x/b;y", "/a;x/b", None, "/a;x/b", "html"),
        ("/a#f?x", "/a", None, "/a", "html"),
        ("//cdn/x.js", "/x.js", None, "/x.js", "js"),
        ("http://h.example/p?q", "/p", "q", "/p", "html"),
        ("http://h.example", "/", None, "/", "html"),
        ("h.example:443", "443", None, "/{id}", "html"),
        ("*", "*", None, "/*", "html"),
        ("/filter/27|13", "/filter/27|13", None, "/filter/{filter_expr}", "html"),
        ("/product/", "/product/", None, "/product", "html"),
        ("/x/1/2/deadbeef", "/x/1/2/deadbeef", None, "/x/{id}/{id}/{id}", "html"),
        ("/static/app.js", "/static/app.js", None, "/static/app.js", "asset"),
        ("/api/logo.png", "/api/logo.png", None, "/api/logo.png", "api"),
        ("/Robots.TXT", "/Robots.TXT", None, "/Robots.TXT", "special"),
        ("/x/١٢٣/a", "/x/١٢٣/a", None, "/x/{id}/a", "html"),
        ("/a//b/", "/a//b/", None, "/a//b", "html"),
    ],
)
def test_target_edge_cases(spark, target, path, query, template_, kind):
    raw = f'1.2.3.4 - - [05/Mar/2026:11:20:30 +0000] "GET {target} HTTP/1.1" 200 1 "-" "ua"'
    ev = parse.parse_lines(lines_df(spark, [raw])).collect()
    assert len(ev) == 1
    e = ev[0]
    assert (e.path, e.query_string, e.path_template, e.asset_type) == (path, query, template_, kind)
    assert e.is_robots_request == (kind == "special")


def test_bad_target_quarantined(spark):
    raw = '1.2.3.4 - - [05/Mar/2026:11:20:30 +0000] "GET http://[bad/x HTTP/1.1" 200 1 "-" "ua"'
    rej = parse.rejects(parse.tag_lines(lines_df(spark, [raw]))).collect()
    assert [r.error_code for r in rej] == ["bad_target"]


# Deliberately damaged lines, made up for the tests.
@pytest.mark.parametrize(
    "raw,code",
    [
        ("", "bad_line"),
        ("   ", "bad_line"),
        ('1.2.3.4 - - [05/Mar/2026:11:20:30 +0000] "GET / HTTP/1.1" 200 12', "bad_line"),
        ('1.2.3.4 - - [05/Mar/2026:11:20:30 +03:30] "GET / HTTP/1.1" 200 1 "-" "-"', "bad_timestamp"),
        ('1.2.3.4 - - [5/Mar/2026:11:20:30 +0000] "GET / HTTP/1.1" 200 1 "-" "-"', "bad_timestamp"),
        ('1.2.3.4 - - [05/Mrz/2026:11:20:30 +0000] "GET / HTTP/1.1" 200 1 "-" "-"', "bad_timestamp"),
        ('1.2.3.4 - - [31/Feb/2026:11:20:30 +0000] "GET / HTTP/1.1" 200 1 "-" "-"', "bad_timestamp"),
        ('1.2.3.4 - - [05/Mar/2026:11:20:30 +0000] "get / http/1.1" 200 1 "-" "-"', "bad_request"),
        ('1.2.3.4 - - [05/Mar/2026:11:20:30 +0000] "-" 200 1 "-" "-"', "bad_request"),
        ('1.2.3.4 - - [05/Mar/2026:11:20:30 +0000] "GET / HTTP/1.1" 200 n/a "-" "-"', "bad_bytes"),
        ('1.2.3.4 - - [05/Mar/2026:11:20:30 +0000] "GET / HTTP/1.1" 200 1_000 "-" "-"', "bad_bytes"),
        ('1.2.3.4 - - [05/Mar/2026:11:20:30 +0000] "GET / HTTP/1.1" 200 1 "-" "a \\"q\\" b"', "bad_line"),
    ],
)
def test_first_failed_check(spark, raw, code):
    rej = parse.rejects(parse.tag_lines(lines_df(spark, [raw]))).collect()
    assert [r.error_code for r in rej] == [code]


def test_odd_separators_and_fields(spark):
    # Made-up lines with tab separators, a carriage return and padding.
    raws = [
        '1.2.3.4\t-\t-\t[05/Mar/2026:11:20:30 +0000]\t"GET /a HTTP/1.0"\t200\t-\t""\t""\r',
        '  1.2.3.4 - - [05/Mar/2026:11:20:30 -0500] "POST /a" 404 7 "-" "-" "extra"  ',
    ]
    ev = parse.parse_lines(lines_df(spark, raws)).orderBy("line_no").collect()
    assert len(ev) == 2
    assert ev[0].referer == "" and ev[0].user_agent == "" and ev[0].bytes_sent is None
    assert ev[1].protocol is None and ev[1].referer is None and ev[1].user_agent is None
    assert str(ev[1].event_time) == "2026-03-05 16:20:30"


def test_separator_in_line_uses_exact_path(spark):
    raw = '1.2.3.4 - - [05/Mar/2026:11:20:30 +0000] "GET /a HTTP/1.1" 200 1 "-" "ua\u0001x"'
    ev = parse.parse_lines(lines_df(spark, [raw])).collect()
    assert len(ev) == 1 and ev[0].user_agent == "ua\u0001x"


def test_fingerprint_is_of_untrimmed_line(spark):
    raws = [GOOD, GOOD + " "]
    ev = parse.parse_lines(lines_df(spark, raws)).collect()
    assert len({e.line_hash for e in ev}) == 2


def test_routing_tokens(spark):
    raws = [
        GOOD,
        '1.2.3.4 - - [bad-time] "GET / HTTP/1.1" 200 1 "-" "-"',
        '1.2.3.4 - - "GET / HTTP/1.1" 200 1 "-" "-"',
        '1.2.3.4 - - [05/Mar/2026:01:00:00 +0330] "GET / HTTP/1.1" 200 1 "-" "-"',
    ]
    rows = routing.route_lines(lines_df(spark, raws)).orderBy("line_no").collect()
    assert [r.error_type for r in rows] == [None, "timestamp_parse_failed", "timestamp_missing", None]
    assert str(rows[3].dt) == "2026-03-04"
    assert rows[2].raw_timestamp == "" and rows[2].dt is None


def test_parameters_stay_where_the_scheme_has_none(spark):
    from tracksift.functions.parsing import with_split_target

    want = {"h.example:443;x": "443;x", "HTTP://h/a;x": "/a", "git://h/a;x": "/a;x", "/a;x/b;y": "/a;x/b", "a;http:x": "a"}
    df = with_split_target(spark.createDataFrame([(t,) for t in want], "target string"), "target")
    assert {r.target: r.path for r in df.collect()} == want


def test_packed_texts_come_back(spark):
    digest = "0a" * 32
    texts = [digest, digest.upper(), "0a", "", "x" * 64, None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", P.packed(F.col("t")).alias("p"))
    got = rows.select("i", "p.raw", P.unpacked(F.col("p")).alias("t")).orderBy("i").collect()
    assert [r.t for r in got] == texts
    assert [r.raw is not None for r in got] == [True, False, False, False, False, False]
