"""Totals kept batch by batch equal a full recount of all deliveries up to each batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geotrail.plans import ingest as I
from geotrail.plans import movement as M
from geotrail.sources.raw import read_raw_tables
from geotrail.streaming.user_totals import incremental_user_totals, log_shares, month_number, totals_after_batches


def recount(raw):
    """Per user the totals of a load of the whole dataset."""
    job = I.Ingest(raw)
    points, activities = job.trackpoints, job.activities
    got = {r.user_id: [r.n, 0, 0.0, 0.0, 0] for r in activities.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    for r in points.groupBy("user_id").count().collect():
        got[r.user_id][1] = r["count"]
    for r in M.user_point_pairs(points, activities, columns=M.PLACES).groupBy("user_id").agg(F.sum("distance_km").alias("d")).collect():
        got[r.user_id][2] = r.d or 0.0
    for r in M.altitude_gain_by_user(points, activities).collect():
        got[r.user_id][3] = r.altitude_gain
    for r in M.invalid_activities(points, activities).collect():
        got[r.user_id][4] = r.n_gaps
    return got


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_totals_equal_a_recount(spark, request, scratch, folder):
    raw = read_raw_tables(spark, request.getfixturevalue(folder))
    rows = {(r.month, r.user_id): list(r)[2:] for r in incremental_user_totals(raw, scratch).collect()}
    months = sorted({m for m, _ in rows})
    number = month_number("modified_at")
    for month in (months[len(months) // 2], months[-1]):
        want = recount(raw.with_plt_files(raw.plt_files.where(number <= month.year * 12 + month.month - 1)))
        last = {}
        for m, user in sorted(rows):
            if m <= month:
                last[user] = rows[m, user]
        assert {u for u, v in last.items() if v[0]} == set(want)
        for user, values in last.items():
            assert values == pytest.approx(want.get(user, [0] * 5), abs=1e-6)


def test_a_bad_correction_takes_everything_back(spark, scratch):
    # made-up files: two points a minute and about 111 m apart, then a version with a broken line
    head = "".join(f"line {k}\n" for k in range(6))
    good = head + "40.0,116.0,0,100,39000.1,2009-01-01,10:00:00\n40.001,116.0,0,130,39000.2,2009-01-01,10:10:00\n"
    path = "Data/000/Trajectory/a.plt"
    files = spark.createDataFrame(
        [(1, path, "2010-01-05", good), (1, path, "2010-01-05", good), (3, path, "2010-03-05", head + "broken\n")],
        "batch_id int, path string, day string, content string",
    ).withColumn("modified_at", F.col("day").cast("timestamp")).drop("day")
    log_shares(files.where("batch_id = 1"), scratch)
    log_shares(files.where("batch_id = 3"), scratch)
    rows = {r.batch_id: r for r in totals_after_batches(spark, scratch).collect()}
    assert (rows[1].n_activities, rows[1].n_points, rows[1].altitude_gain, rows[1].n_gaps) == (1, 2, 30, 1)
    assert float(rows[1].distance_km) == pytest.approx(0.1112, abs=1e-4)
    assert [rows[3][c] for c in ("n_activities", "n_points", "distance_km", "altitude_gain", "n_gaps")] == [0] * 5
