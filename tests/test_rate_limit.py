"""The rate limit against a request-by-request replay."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest

from tracksift.operators.rate_limit import blocked_clients


def replayed(requests, burst, seconds):
    """Blocked requests of one address, in order."""
    left, before, out = Fraction(burst), None, []
    for request in sorted(requests):
        at = request[0]
        if before is not None:
            left = min(Fraction(burst), left + Fraction(int((at - before).total_seconds()), seconds))
        before = at
        if left >= 1:
            left -= 1
        else:
            out.append(request)
    return out


@pytest.mark.parametrize("burst, seconds, stretch", [(30, 2, 900), (30, 2, 60), (5, 3, 15), (4, 1, 7)])
def test_equals_a_plain_replay(spark, burst, seconds, stretch):
    # Made-up traffic: one address never rests, others come in bursts or seldom.
    pick, start = random.Random(burst + stretch), dt.datetime(2026, 3, 3, 23, 50)
    rows = []
    for ip, pauses in {"a": [0, 0, 1, 2], "b": [0] * 40 + [61, 700], "c": [100, 3000], "d": [0, 1, 1, 3, 5], "e": [0, 0, 0, 59]}.items():
        at = start
        for i in range(500 if ip != "c" else 20):
            at += dt.timedelta(seconds=pick.choice(pauses))
            rows.append((ip, f"{ip}{i // 50 % 3}", at, f"{pick.randrange(10**6)}", "f", i))
    bands = {f"{ip}{k}": (("benign", "high")[k % 2], ("known_bot_candidate", None, "unresolved_host")[k]) for ip in "abcde" for k in range(3)}
    events = spark.createDataFrame(rows, "src_ip string, session_id string, event_time timestamp, line_hash string, source_file string, line_no bigint")
    scored = spark.createDataFrame([(s, *b) for s, b in bands.items()], "session_id string, risk_band string, context_tag string")
    want = set()
    for ip in "abcde":
        own = [(r[2], r[3], r[4], r[5], r[1]) for r in rows if r[0] == ip]
        blocked = replayed(own, burst, seconds)
        of = [bands[r[-1]] for r in blocked]
        want.add((ip, len(own), len(blocked), sum(b == "benign" for b, _ in of), sum(c == "known_bot_candidate" for _, c in of),
                  blocked[0][0] if blocked else None))
    assert any(w[2] for w in want) and not all(w[2] for w in want)
    assert {tuple(r) for r in blocked_clients(events, scored, burst, seconds, stretch).collect()} == want
