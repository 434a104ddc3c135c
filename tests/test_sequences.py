"""Chunked ordered operators against a brute-force computation, with one very hot key."""

import random

from pyspark.sql import functions as F

from capturelake.operators import graph, sequences


def _data(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(40)}"
        if rnd.random() < 0.02:
            key = None
        rows.append((key, i * 7 + rnd.randrange(5), rnd.randrange(1000)))
    return rows


def test_lead_within_matches_brute_force(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    got = sequences.lead_within(df, ["k"], ["seq"], sequences.sequence_chunk("seq", 500), ["v", "seq"]).collect()
    by_key = {}
    for k, s, v in rows:
        by_key.setdefault(k, []).append((s, v))
    expect = {}
    for k, items in by_key.items():
        items.sort()
        for i, (s, v) in enumerate(items):
            nxt = items[i + 1] if i + 1 < len(items) else (None, None)
            expect[(k, s)] = (nxt[1], nxt[0], i + 1, i + 1 < len(items))
    assert len(got) == len(rows)
    for r in got:
        assert (r["next_v"], r["next_seq"], r["position"], r["has_next"]) == expect[(r["k"], r["seq"])]


def test_max_before_matches_brute_force(spark):
    rows = _data(seed=5)
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    got = sequences.max_before(df, ["k"], ["seq"], sequences.sequence_chunk("seq", 300), "v").collect()
    by_key = {}
    for k, s, v in rows:
        by_key.setdefault(k, []).append((s, v))
    expect = {}
    for k, items in by_key.items():
        items.sort()
        best = None
        for s, v in items:
            expect[(k, s)] = best
            best = v if best is None else max(best, v)
    for r in got:
        assert r["max_before"] == expect[(r["k"], r["seq"])]


def test_connected_components(spark):
    edges = [("v:a", "m:1"), ("v:b", "m:1"), ("v:b", "m:2"), ("v:c", "m:2"), ("v:d", "m:3")]
    chain = [(f"v:z{i:03d}", f"m:z{i:03d}") for i in range(30)] + [(f"v:z{i + 1:03d}", f"m:z{i:03d}") for i in range(30)]
    df = spark.createDataFrame(edges + chain, "src string, dst string")
    comp = {r["node"]: r["component"] for r in graph.connected_components(spark, df).collect()}
    assert comp["v:a"] == comp["v:c"] == comp["m:2"] == "m:1"
    assert comp["v:d"] == "m:3"
    assert len({comp[f"v:z{i:03d}"] for i in range(31)}) == 1
