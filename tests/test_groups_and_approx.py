"""Graph, trip and approximate analyses against plain-Python versions."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from geotrail.plans import movement as M
from geotrail.sources.tables import read_tables


@pytest.fixture(scope="module", params=["odd", "sf001"])
def tables(spark, request):
    return read_tables(spark, request.getfixturevalue(request.param))


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_colocation_links_chains(spark):
    # made-up visits: a-b share one (cell, hour), b-c another, d is alone
    from geotrail.operators.components import connected_components

    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "d"), ("f", "e")], "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "d"}


def test_a_long_winding_chain_is_one_component(spark, capsys):
    # a made-up chain whose numbers rise and fall, so that it has many small beginnings
    from geotrail.operators.components import connected_components

    chain = [(x % 60 if x // 60 % 2 else 59 - x % 60) * 100 + x // 60 for x in range(600)]
    found = connected_components(spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long"))
    assert {(r.vertex, r.component) for r in found.collect()} == {(v, min(chain)) for v in chain}
    # the size that Spark assumes must not multiply from round to round
    found.explain("cost")
    assert "iB" in (plan := capsys.readouterr().out) and "E+" not in plan


def test_split_at_gaps(tables):
    pts = tables.trackpoints.dropDuplicates(["activity_id", "seq"]).select("activity_id", "seq", "date_time").collect()
    by_act = defaultdict(list)
    for r in pts:
        by_act[r.activity_id].append((r.seq, r.date_time))
    want = {}
    for a, ps in by_act.items():
        ps.sort()
        trip, start = 1, 0
        for i in range(1, len(ps) + 1):
            t0, t1 = (ps[i - 1][1], ps[i][1]) if i < len(ps) else (None, None)
            new = i < len(ps) and t0 is not None and t1 is not None and (t1 - t0).total_seconds() >= 300
            if i == len(ps) or new:
                want[(a, trip)] = (ps[start][0], ps[i - 1][0], i - start)
                trip, start = trip + 1, i
    got = {(r.activity_id, r.trip_no): (r.start_seq, r.end_seq, r.n_points)
           for r in M.split_at_gaps(tables.trackpoints).collect()}
    assert got == want
    lengths = {r.activity_id: r.distance_km for r in M.activity_path_length(tables.trackpoints).collect()}
    trips = defaultdict(float)
    for r in M.split_at_gaps(tables.trackpoints).collect():
        trips[r.activity_id] += r.distance_km
    for a, d in trips.items():
        assert d <= lengths[a] + 1e-9
