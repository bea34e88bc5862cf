"""Groups of probing addresses against all pairs compared in plain Python."""

from __future__ import annotations

import random

from tracksift.operators.probing import probing_groups

SCHEMA = "src_ip string, path string, status_code int"


def plain_groups(rows):
    sets = {}
    for ip, path, status in rows:
        if 400 <= status < 500:
            sets.setdefault(ip, set()).add(path)
    sets = {ip: s for ip, s in sets.items() if len(s) >= 5}
    group = {ip: ip for ip in sets}
    for a in sets:
        for b in sets:
            if a < b and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {ip: low if g == high else g for ip, g in group.items()}
    members = list(group.values())
    return {(ip, g, members.count(g), len(sets[ip])) for ip, g in group.items() if members.count(g) > 1}


def test_groups_equal_all_pairs(spark):
    # Made-up scans: campaigns whose addresses leave out or add a few paths, and one path that all request.
    pick = random.Random(8)
    rows = []
    for campaign, size in enumerate((5, 9, 12, 20, 40)):
        paths = [f"/c{campaign}/{i}.php" for i in range(size)]
        for k in range(25):
            own = set(paths) - set(pick.sample(paths, pick.randrange(0, size // 4 + 1)))
            own |= {f"/x{pick.randrange(30)}" for _ in range(pick.randrange(0, size // 5 + 1))}
            rows += [(f"10.{campaign}.0.{k}", p, pick.choice([400, 404, 499])) for p in own | {"/wp-login.php"}]
    # Exactly four of five paths in common, and one path less than that.
    rows += [("a", f"/e{i}", 404) for i in range(5)] + [("b", f"/e{i}", 404) for i in range(4)] + [("b", "/e0", 404)]
    rows += [("c", f"/f{i}", 404) for i in range(8)] + [("d", f"/f{i}", 404) for i in range(10)]
    rows += [("e", f"/g{i}", 404) for i in range(9)] + [("f", f"/g{i}", 404) for i in range(2, 11)]
    rows += [("same1", f"/h{i}", 404) for i in range(6)] + [("same2", f"/h{i}", 404) for i in range(6)]
    rows += [("fine", f"/h{i}", 200) for i in range(6)] + rows[:50]
    found = probing_groups(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["src_ip", "group_id", "group_size", "probed_paths"]
    want = plain_groups(rows)
    assert {"c", "d", "same1"} <= {ip for ip, *_ in want} and "e" not in {ip for ip, *_ in want}
    assert {tuple(r) for r in found.collect()} == want


def test_no_failing_requests(spark):
    assert probing_groups(spark.createDataFrame([("a", "/", 200)], SCHEMA)).count() == 0
