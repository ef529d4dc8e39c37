"""Frequent routes on small made-up visits and on the given logs, against a plain count of subsequences."""

from __future__ import annotations

import os
import random
from itertools import combinations

from geotrail.plans.frequent_routes import frequent_routes, place_visits, routes_of_visits

VISITS = "user_id string, activity_id long, pos int, place string"


def counted(visits, min_support):
    """Every subsequence of every activity's visits, listed one by one."""
    days, users = {}, {}
    for r in sorted(visits, key=lambda r: (r[1], r[2])):
        days.setdefault(r[1], []).append(r[3])
        users[r[1]] = r[0]
    followers = {}
    for day, places in days.items():
        for n in range(2, len(places) + 1):
            for route in combinations(places, n):
                followers.setdefault(route, set()).add(day)
    return {(" > ".join(r), len(r), len(d), len({users[x] for x in d})) for r, d in followers.items() if len(d) >= min_support}


def test_routes_equal_a_plain_count(spark):
    rng = random.Random(4)
    visits = []
    for day in range(30):
        last, pos = None, 0
        for _ in range(rng.randint(0, 8)):
            place = rng.choice([p for p in "abcde" if p != last])
            pos += rng.randint(1, 3)
            visits.append((f"u{day % 4}", day, pos, place))
            last = place
    want = counted(visits, 3)
    got = [tuple(r) for r in routes_of_visits(spark.createDataFrame(visits, VISITS)).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert max(r[1] for r in want) > 3 and any("a > b > a" in r[0] for r in want)


def test_no_visits_no_routes(spark):
    assert routes_of_visits(spark.createDataFrame([], VISITS)).collect() == []


def test_routes_of_the_given_logs(spark, sf001):
    tracks = spark.read.parquet(os.path.join(sf001, "day_tracks.parquet"))
    want = counted([tuple(r) for r in place_visits(tracks).collect()], 3)
    assert {tuple(r) for r in frequent_routes(tracks.unionByName(tracks)).collect()} == want and want
