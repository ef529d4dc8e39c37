"""Physical plans: no Python in the DataFrame jobs, no unpartitioned window,
pushed-down cell boxes, and one exchange of the points on activity_id."""

from __future__ import annotations

import re

import pytest

from geotrail import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

DATAFRAME_JOBS = [
    "table_counts", "avg_activities_per_user", "top_users_by_activities", "users_by_mode", "mode_counts",
    "busiest_year", "hours_by_year", "most_used_mode", "segments", "points_with_user", "distance_travelled",
    "top_altitude_gain", "invalid_activities", "users_at_location", "points_in_cell", "activity_speed_stats",
    "activity_features", "split_at_gaps", "daily_distance_by_user", "top_cells_by_users", "approx_gap_percentiles",
    "approx_top_cells", "integrity_audit", "duplicate_rows_report", "ingest_users", "parse_labels",
    "trajectory_size_cap",
]

PAIR_JOBS = ["segments", "top_altitude_gain", "invalid_activities", "split_at_gaps", "activity_speed_stats",
             "daily_distance_by_user"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", DATAFRAME_JOBS)
def test_no_python_and_partitioned_windows(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for node in PYTHON_NODES:
        assert node not in text
    for partition_keys in re.findall(r"Window \[.*?\], \[(.*?)\], \[", text):
        assert partition_keys.strip(), "a window without partition keys runs in one task"


@pytest.mark.parametrize("name", ["users_at_location", "points_in_cell"])
def test_cell_box_reaches_the_scan(spark, sf001, name):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line and "trackpoints" in line)
    assert "GreaterThanOrEqual(lat" in scan and "LessThanOrEqual(lon" in scan


@pytest.mark.parametrize("name", PAIR_JOBS)
def test_points_exchanged_once_on_activity(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    keyed = re.findall(r"Exchange hashpartitioning\(activity_id#\d+L?, \d+\)", text)
    assert len(keyed) == 1, text


def test_raw_file_contents_are_not_shuffled_by_path(spark, request):
    from geotrail.plans import ingest as I
    from geotrail.sources.raw import read_raw_tables

    raw = read_raw_tables(spark, request.getfixturevalue("sf01"))
    text = plan(I.parse_trajectory_files(raw.plt_files))
    assert "hashpartitioning(path" not in text
    assert "BroadcastHashJoin" in text


def test_a_point_stored_many_times_is_combined_before_the_exchange(spark):
    from pyspark.sql import functions as F

    from geotrail.operators.pairs import segments
    from geotrail.schema import TRACKPOINTS_SCHEMA

    # made-up points: seq 2 of activity 1 is stored 200,000 times
    base = spark.createDataFrame(
        [("u", 1, s, 40.0 + s / 1000, 116.0, 10 * s, 0.0, None) for s in range(1, 5)], TRACKPOINTS_SCHEMA
    )
    copies = spark.range(200_000).select(
        F.lit("u").alias("user_id"), F.lit(1).cast("bigint").alias("activity_id"), F.lit(2).alias("seq"),
        F.lit(40.002).alias("lat"), F.lit(116.0).alias("lon"), F.lit(20).alias("altitude"),
        F.lit(0.0).alias("date_days"), F.lit(None).cast("timestamp_ntz").alias("date_time"),
    )
    df = segments(base.unionByName(copies))
    rows = sorted((r.seq, r.prev_seq, r.altitude_delta) for r in df.collect())
    assert rows == [(2, 1, 10), (3, 2, 10), (4, 3, 10)]
    text = plan(df)
    first_exchange = text.rfind("Exchange")
    assert "HashAggregate" in text[first_exchange:], "copies must be combined before the first exchange"
