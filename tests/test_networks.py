"""Networks to block against a search over all networks of each address."""

from __future__ import annotations

import ipaddress
import random
from collections import defaultdict

from tracksift.operators.networks import blocklist


def address(text):
    try:
        found = ipaddress.ip_address(text)
    except ValueError:
        return None
    return None if "%" in text else found


def searched(rows):
    """Tries every network around each blockable address, widest first."""
    clients = defaultdict(list)
    for ip, band, tag, n in rows:
        if address(ip) is not None:
            clients[address(ip)].append((band, tag, n))
    bad = {a: all(b in ("medium", "high") and t != "known_bot_candidate" for b, t, _ in own) for a, own in clients.items()}
    rooms = defaultdict(list)
    for a in (a for a in clients if bad[a]):
        for prefix in range(24 if a.version == 4 else 48, a.max_prefixlen + 1):
            room = ipaddress.ip_network((a, prefix), strict=False)
            if all(bad[b] for b in clients if b.version == a.version and b in room):
                rooms[room].append(a)
                break
    out = set()
    for own in rooms.values():
        prefix = next(p for p in range(own[0].max_prefixlen, -1, -1) if len({ipaddress.ip_network((a, p), strict=False) for a in own}) == 1)
        sessions = [s for a in own for s in clients[a]]
        out.add((str(ipaddress.ip_network((own[0], prefix), strict=False)), len(own), len(sessions), sum(n for _, _, n in sessions)))
    return out


def test_equals_a_search_over_all_networks(spark):
    # All addresses are made up.
    pick = random.Random(6)
    ips = [f"10.0.{pick.randrange(4)}.{pick.randrange(256)}" for _ in range(90)] + ["200.1.2.3", "200.1.2.130", "255.255.255.255"]
    ips += [f"2001:db8:{pick.randrange(3)}:{pick.choice(['', '0:', 'a:0:'])}:{pick.randrange(1 << 16):x}" for _ in range(60)]
    ips += [f"fe80::{pick.choice(['8000', 'f000', '1'])}:0:0:{n:x}" for n in range(5)]
    ips += ["::", "::1", "1::", "2001:DB8:0:0:0:0:0:7", "2001:db8::7", "::ffff:9.8.7.6", "64:ff9b::9.8.7.6", "1:2:3:4:5:6:7:8", "1:0:0:4:0:0:7:8", "a:b:c:d:e:f:0::"]
    odd = ["", "10.0.0.256", "10.0.0.01", "1.2.3", "1:2:3", ":::", "1::2::3", "12345::", "1:2:3:4:5:6:7:8:9", "1:2:3:4::5:6:7:8", "proxy", "::1.2.3", ":1:2:3:4:5:6:7", "1:2:3:4:5:6:7:"]
    rows = [(ip, pick.choice(["high", "medium", "high", "high", "benign" if pick.random() < 0.5 else "high"]),
             pick.choice([None, "no_signal", "unresolved_host"]), pick.randrange(1, 50)) for ip in ips * 2 + odd]
    rows += [(ip, "high", "known_bot_candidate", 3) for ip in ips[5:90:20]]
    scored = spark.createDataFrame(rows, "src_ip string, risk_band string, context_tag string, request_count bigint")
    got, want = {tuple(r) for r in blocklist(scored).collect()}, searched(rows)
    assert (got - want, want - got) == (set(), set())
