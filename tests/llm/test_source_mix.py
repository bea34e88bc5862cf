"""Mix targets against a plain loop, and nested thresholds on small sources."""

from collections import defaultdict

from tracksift.llm import source_mix

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(names)
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] >= 2 * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


def corpus(spark):
    rows = [(i, "w " * (i % 37), f"s{(i % 11) // 3}", "clash") for i in range(900)]
    rows += [(1000 + i, "big " * 30, "hot", "clash") for i in range(700)]
    rows += [(2000, None, None, None), (2001, "one two", None, None), (2002, "lone", "é", None), (2003, "", "void", None)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_targets_and_taken_words(spark):
    rows, df = corpus(spark)
    result = source_mix.mix_shares(df).collect()
    assert sorted(r.doc_id for r in result) == sorted(r[0] for r in rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    source = {r[0]: r[2] for r in rows}
    for i, text, s, _ in rows:
        sizes[s] += len((text or "").split())
    for r in result:
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[source[r.doc_id]]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    want = plain_targets(sizes)
    for s in sizes:
        assert abs(target[s] - want[s]) < 1e-6 * (1 + want[s])
        assert abs(taken[s] - want[s]) <= 37, s
    assert {tuple(r) for r in result} == {tuple(r) for r in source_mix.mix_shares(df).collect()}


def test_mix_repeats_whole_rows(spark):
    rows, df = corpus(spark)
    shares = {r.doc_id: r for r in source_mix.mix_shares(df).collect()}
    out = source_mix.mixed(df)
    assert out.schema == df.schema
    copies = defaultdict(int)
    for r in out.collect():
        copies[r.doc_id] += 1
    assert all(shares[i].taken == copies[i] * shares[i].size for i in shares)
    assert source_mix.mixed(df.limit(0)).count() == 0
