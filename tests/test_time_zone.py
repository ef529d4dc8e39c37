"""Times are zone-free: results do not change with the session time zone.

2010-03-14 02:30 does not exist in New York (clocks jump from 02:00 to
03:00); a zone-free value must keep it as written. The rows are made up for
the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geotrail.functions.text import parse_datetime
from geotrail.functions.time import hour_start, seconds_between
from geotrail.plans import activity_stats as A


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_parse_and_truncate_in_a_daylight_saving_gap(new_york):
    df = new_york.createDataFrame([("2010/03/14", "02:30:15", "2010-03-14", "03:10:00")], "d string, t string, d2 string, t2 string")
    row = df.select(
        parse_datetime("d", "t").alias("a"), parse_datetime("d2", "t2").alias("b")
    ).select("a", "b", hour_start("a").alias("h"), seconds_between("a", "b").alias("s")).first()
    assert row.a == dt.datetime(2010, 3, 14, 2, 30, 15)
    assert row.h == dt.datetime(2010, 3, 14, 2, 0, 0)
    assert row.s == 39 * 60 + 45


def test_hours_by_year_ignores_the_zone(new_york):
    acts = new_york.createDataFrame(
        [(1, "u", None, dt.datetime(2010, 3, 14, 1, 30), dt.datetime(2010, 3, 14, 3, 30), "f")],
        "activity_id bigint, user_id string, transportation_mode string, start_date_time timestamp_ntz, "
        "end_date_time timestamp_ntz, source_file string",
    )
    assert [tuple(r) for r in A.hours_by_year(acts).collect()] == [(2010, 7200, 2, 2)]
    assert A.hourly_start_histogram(acts).select("hour").first().hour == 1
    assert acts.select(F.to_date("start_date_time")).first()[0] == dt.date(2010, 3, 14)
