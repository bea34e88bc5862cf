"""URL verdicts against a direct comparison with every rule."""

import re

from tracksift.llm.url_filter import UrlRule, allowed_pages, judge_urls

RULES = [
    UrlRule("org/", "allow"), UrlRule("example.org/es/", "block"), UrlRule("example.org/en/1", "block"),
    UrlRule("com/de/", "block"), UrlRule("a.com/d", "allow"), UrlRule("com/d", "block"),
]
URLS = [
    None, "", "no-scheme.org/", "http://", "http://EXAMPLE.org/es/x", "https://m.example.org/es/", "https://xexample.org/es/",
    "http://example.org/en/12?q=://", "http://example.org/en/2#x", "http://example.org", "http://example.org?x=/es/",
    "http://a.com/de/1", "http://b.a.com/d", "http://com/de/", "http://É.org/a\nb", "x://y://z.org/", "http://a.com/de/1",
    "http://" + "a." * 3000 + "org/" + "p" * 5000,
]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    if not found:
        return "", "", None, "allow"
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in found[1])
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and found[2].startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.pattern), len(r.host)), default=None)
    return host, found[2], best and best.pattern, best.verdict if best else "allow"


def test_verdicts(spark):
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, RULES).collect()}
    assert got == {i: plain(u) for i, u in enumerate(URLS)}
    kept = allowed_pages(df, RULES)
    assert kept.columns == df.columns
    assert {r.page_id for r in kept.collect()} == {i for i, v in got.items() if v[3] == "allow"}
    assert judge_urls(df.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(df, []).collect()} == {"allow"}
