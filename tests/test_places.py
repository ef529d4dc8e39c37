"""Home, work, trips, cleaning, simplification and legs on small made-up tracks and against plain Python."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from geotrail.plans import ingest as I
from geotrail.plans.cleaning import clean_trackpoints, simplify_tracks
from geotrail.sources.raw import read_raw_tables

TRACK = "user_id string, activity_id long, seq int, lat double, lon double, altitude int, date_time timestamp_ntz"


def seconds_within(start, end, hours, weekdays=range(7)):
    """Counts a stay's seconds one by one."""
    n, t = 0, start
    while t < end:
        n += t.hour in hours and t.weekday() in weekdays
        t += dt.timedelta(seconds=1)
    return n


def test_clean_trackpoints_by_hand(spark, scratch):
    t0 = dt.datetime(2010, 5, 1, 8)
    at = [  # made-up readings: seconds, latitude, and the rule that must remove them
        (0, 40.0, None), (10, None, "incomplete"), (20, 40.0001, None), (20, 40.0001, "time_order"), (5, 40.0, "time_order"),
        (30, 41.0, "jump"), (40, 40.0002, None), (45, 40.0003, None), (50, 42.0, None),  # the last point never counts as a jump
    ]
    rows = [("u", 1, k, lat, 116.0, -777 if k == 0 else 5, 0.0, t0 + dt.timedelta(seconds=s)) for k, (s, lat, _) in enumerate(at)]
    points = spark.createDataFrame(rows + rows[:2], "user_id string, activity_id long, seq int, lat double, lon double, altitude int, date_days double, date_time timestamp_ntz")
    got = {r.seq: r.altitude for r in clean_trackpoints(points, scratch).collect()}
    assert got == {k: None if k == 0 else 5 for k, (_, _, rule) in enumerate(at) if rule is None}
    removed = {r.seq: r.removed_by for r in spark.read.parquet(f"{scratch}/removed_trackpoints.parquet").collect()}
    assert removed == {k: rule for k, (_, _, rule) in enumerate(at) if rule}


def test_mode_legs_against_plain_python(spark, sf01):
    raw = read_raw_tables(spark, sf01)
    labeled = {r.user_id for r in I.ingest_users(raw).where("has_labels").collect()}
    labels = {}
    for r in I.parse_labels(raw.label_files).dropna(subset=["start_date_time", "end_date_time"]).collect():
        labels.setdefault(r.user_id, []).append((r.start_date_time, r.end_date_time, r.transportation_mode))
    want, last = [], None
    for p in I.ingest_trackpoints(raw).where(F.col("user_id").isin(labeled)).orderBy("user_id", "source_file", "seq").collect():
        covering = [v for v in labels.get(p.user_id, []) if v[0] <= p.date_time <= v[1]]
        latest = max((v[0] for v in covering), default=None)
        mode = min((v[1:] for v in covering if v[0] == latest), default=(None, None))[1]
        here = (p.user_id, p.source_file, mode)
        if mode and here == last:
            want[-1][3], want[-1][5], want[-1][7] = p.seq, want[-1][5] + 1, p.date_time
        elif mode:
            want.append([p.user_id, p.source_file, p.seq, p.seq, mode, 1, p.date_time, p.date_time])
        last = here
    got = sorted(tuple(r) for r in I.mode_legs(raw).collect())
    assert got == sorted(map(tuple, want)) and got
