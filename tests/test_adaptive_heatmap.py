"""The adaptive map against one that cuts cells one by one in plain Python."""

from __future__ import annotations

import random

import pytest

from geotrail.plans.adaptive_heatmap import adaptive_heatmap
from geotrail.schema import ACTIVITIES_SCHEMA, TRACKPOINTS_SCHEMA
from geotrail.sources.tables import read_tables


def plain(points, max_points, max_level):
    out, todo = {}, [(0, 0, 0, -180.0, 180.0, -90.0, 90.0, points)]
    while todo:
        level, x, y, west, east, south, north, inside = todo.pop()
        if len(inside) <= max_points or level == max_level:
            if inside:
                out[level, x, y] = (len(inside), len({u for u, _, _ in inside}))
            continue
        lon, lat = (west + east) / 2, (south + north) / 2
        for right, (a, b) in enumerate(((west, lon), (lon, east))):
            for upper, (c, d) in enumerate(((south, lat), (lat, north))):
                part = [p for p in inside if (p[2] >= lon) == right and (p[1] >= lat) == upper]
                todo.append((level + 1, 2 * x + right, 2 * y + upper, a, b, c, d, part))
    return out


def found(*args):
    return {(r.level, r.x, r.y): (r.n_points, r.n_users) for r in adaptive_heatmap(*args).collect()}


@pytest.mark.parametrize("max_points", [1000, 20])
def test_given_tables(spark, sf01, max_points):
    t = read_tables(spark, sf01)
    owner = {r.activity_id: r.user_id for r in t.activities.collect()}
    points = {(r.activity_id, r.seq): (owner[r.activity_id], r.lat, r.lon) for r in t.trackpoints.dropna(subset=["lat", "lon"]).collect() if r.activity_id in owner}
    want = plain(list(points.values()), max_points, 20)
    assert found(t.trackpoints, t.activities, max_points) == want
    assert sum(n for n, _ in want.values()) == len(points)


def test_borders_and_ranges(spark):
    # made-up points on and right beside the dividing lines, at the ends of the ranges, and outside of them
    draw, edge = random.Random(2), 5e-324
    at = [(0.0, 0.0), (-edge, -edge), (-1e-17, 90.0), (90.0, 180.0), (-90.0, -180.0), (45.0, 179.99999999999997), (91.0, 0.0), (0.0, -180.1), (None, None)]
    at += [(draw.choice([0.0, 45.0, -1e-17, 22.5]), draw.choice([0.0, 90.0, -1e-16, 180.0])) for _ in range(60)]
    rows = [(f"u{k % 3}", k % 3, k, lat, lon, 0, 0.0, None) for k, (lat, lon) in enumerate(at)]
    acts = [(i, f"u{i}", None, None, None, "x") for i in range(3)]
    good = [(r[0], r[3], r[4]) for r in rows if r[3] is not None and abs(r[3]) <= 90 and abs(r[4]) <= 180]
    tables = spark.createDataFrame(rows + rows[:4], TRACKPOINTS_SCHEMA), spark.createDataFrame(acts, ACTIVITIES_SCHEMA)
    for level in (20, 3, 0):
        assert found(*tables, 4, level) == plain(good, 4, level)
    assert found(tables[0].limit(0), tables[1]) == {}
