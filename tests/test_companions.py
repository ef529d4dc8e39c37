"""Positions by the minute and users who travel together, against plain Python and by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from geotrail.plans.cleaning import judged_points
from geotrail.plans.resampling import resampled_tracks
from geotrail.schema import TRACKPOINTS_SCHEMA
from geotrail.sources.tables import read_table

T0 = dt.datetime(2010, 5, 1, 8)
MINUTE = dt.timedelta(minutes=1)


def test_positions_between_points_by_hand(spark):
    # made-up readings: on the minute, over the date line, before a gap of exactly 300 seconds, and after it
    at = [(0, 10.0, 179.999), (90, 10.0015, -179.998), (390, 20.0, 0.0), (400, 20.0, 0.0), (480, 20.0, 0.0)]
    rows = [("u", 1, k, lat, lon, 0, 0.0, T0 + dt.timedelta(seconds=s)) for k, (s, lat, lon) in enumerate(at)]
    got = [tuple(r) for r in resampled_tracks(spark.createDataFrame(rows + rows[:1], TRACKPOINTS_SCHEMA), max_kmh=1e9).orderBy("minute").collect()]
    assert [(r[2] - T0) // MINUTE for r in got] == [0, 1, 7, 8]
    assert got[0][3:] == (10.0, 179.999)
    assert got[1][3:] == pytest.approx((10.001, -179.999))


def test_positions_against_plain_python(spark, odd):
    points = read_table(spark, odd, "trackpoints")
    tracks, want = defaultdict(list), {}
    for r in judged_points(points).where("removed_by IS NULL").orderBy("activity_id", "seq").collect():
        tracks[r.activity_id].append((r.date_time, r.lat, r.lon))
    for activity, track in tracks.items():
        for (t, lat, lon), (t2, lat2, lon2) in zip(track, track[1:] + [(dt.datetime.max, 0.0, 0.0)]):
            minute = t.replace(second=0, microsecond=0) + (MINUTE if t.second or t.microsecond else 0 * MINUTE)
            while minute == t or (minute < t2 and t2 - t < 5 * MINUTE):
                f = (minute - t) / (t2 - t)
                want[activity, minute] = (lat + f * (lat2 - lat), lon + f * (lon2 - lon)) if f else (lat, lon)
                minute += MINUTE
    got = {(r.activity_id, r.minute): (r.lat, r.lon) for r in resampled_tracks(points).collect()}
    assert got.keys() == want.keys() and len(want) > 1000
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_resampling_sorts_the_points_once(spark, sf001, capsys):
    resampled_tracks(read_table(spark, sf001, "trackpoints")).explain()
    assert capsys.readouterr().out.count("Sort [") == 1
