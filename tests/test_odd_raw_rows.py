"""Ingest rules on small raw rows built here, each an awkward case.

All paths, points and labels are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from geotrail.plans import activity_stats as A
from geotrail.plans import ingest as I
from geotrail.schema import RAW_SCHEMAS
from geotrail.sources.raw import RawDataset

H = "h1\nh2\nh3\nh4\nh5\nh6\n"
T0 = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2011, 6, 1, tzinfo=dt.timezone.utc)


def line(lat, lon, alt, d, t, sep=","):
    return sep.join([str(lat), str(lon), "0", str(alt), "0", d, t])


PLT = [
    # tab and ", " separators, slashed dates, LF endings, halves of altitude
    ("Data/001/Trajectory/20080101000000.plt",
     H + line(39.9, 116.3, 110.5, "2008/01/01", "00:00:05", "\t") + "\n"
     + line(39.9, 116.3, -776.6, "2008/01/01", "00:00:00", ", ") + "\n", T0),
    # upper-case extension; stem differs from the first point's time by seconds
    ("Data/001/Trajectory/20080102000000.PLT",
     H + line(40, 116, 1, "2008-01-02", "00:00:03") + "\r\n" + line(40, 116, 2, "2008-01-02", "00:10:00") + "\r\n", T0),
    ("Data/001/Trajectory/header_only.plt", H, T0),
    ("Data/001/Trajectory/short.plt", H + line(1, 1, 1, "2008-01-01", "00:00:00") + "\n1,2,3\n", T0),
    ("Data/001/Trajectory/bad_date.plt",
     H + line(1, 1, 1, "2008-01-01", "00:00:00") + "\n" + line(1, 1, 1, "2008-02-30", "00:00:00") + "\n", T0),
    ("Data/001/Trajectory/blank_end.plt", H + line(1, 1, 1, "2008-01-01", "00:00:00") + "\n\n", T0),
    # a malformed file over the cap is dropped, not quarantined
    ("Data/001/Trajectory/big_bad.plt", H + "x\n" * 2501, T0),
    # delivered twice: the later, shorter version counts; plus an identical copy of it
    ("Data/002/Trajectory/20090101000000.plt",
     H + "".join(line(0, 0, 0, "2009-01-01", f"00:00:0{i}") + "\n" for i in range(5)), T0),
    ("Data/002/Trajectory/20090101000000.plt", H + line(0, 0, 0, "2009-01-01", "00:00:00") + "\n", T1),
    ("Data/002/Trajectory/20090101000000.plt", H + line(0, 0, 0, "2009-01-01", "00:00:00") + "\n", T1),
    # a user without a Data/<user> directory row is not loaded
    ("Data/009/Trajectory/20090101000000.plt", H + line(0, 0, 0, "2009-01-01", "00:00:00") + "\n", T0),
]

LABELS = [
    ("Data/001/labels.txt",
     "Start\tEnd\tMode\n2008/01/01 00:00:00\t2008/01/01 00:00:00\tTaxi\n"
     "2008/01/02 00:00:00\t2008/01/02 00:10:00\tBUS\n", T0),
    ("Data/002/labels.txt", "Start\tEnd\tMode\n2009/01/01 00:00:00\t2009/01/01 01:00:00\twalk\n", T0),
    ("Data/003/labels.txt", "Start\tEnd\tMode\n", T0),
]

DIRS = ["Data/001", "Data/001/Trajectory", "Data/002", "Data/002/Trajectory", "Data/003", "Data/003/Trajectory",
        "Data/004", "Data/009/Trajectory"]
IDS = [" 001\t", "002\r", "", "003", "003", "005"]


@pytest.fixture(scope="module")
def raw(spark):
    def frame(rows, name):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    return RawDataset(
        frame([(p,) for p in DIRS], "data_dirs"),
        frame([(x,) for x in IDS], "labeled_ids"),
        frame(PLT, "plt_files"),
        frame(LABELS, "label_files"),
    )


def test_users_and_flags(raw):
    assert {r.user_id for r in I.labeled_user_ids(raw.labeled_ids).collect()} == {"001", "002", "003", "005"}
    # 003 is listed with a header-only labels.txt; 004 has no Trajectory folder
    assert {r.user_id: r.has_labels for r in I.ingest_users(raw).collect()} == {
        "001": True, "002": True, "003": True}


def test_quarantine_and_cap(raw):
    bad = {r.path.split("/")[-1]: (r.reason, r.line_no) for r in I.quarantine_bad_files(raw.plt_files).collect()}
    assert bad == {"header_only.plt": ("no_points", None), "short.plt": ("short_line", 2),
                   "bad_date.plt": ("bad_value", 2), "blank_end.plt": ("short_line", 2)}
    capped = [(r.path.split("/")[-1], r.n_points) for r in I.trajectory_size_cap(raw.plt_files).collect()]
    assert capped == [("big_bad.plt", 2501)]


def test_points(raw):
    pts = {(r.user_id, r.source_file, r.seq): (r.altitude, r.date_time)
           for r in I.ingest_trackpoints(raw).collect()}
    assert pts == {
        ("001", "20080101000000.plt", 1): (110, dt.datetime(2008, 1, 1, 0, 0, 5)),
        ("001", "20080101000000.plt", 2): (-777, dt.datetime(2008, 1, 1, 0, 0, 0)),
        ("001", "20080102000000.PLT", 1): (1, dt.datetime(2008, 1, 2, 0, 0, 3)),
        ("001", "20080102000000.PLT", 2): (2, dt.datetime(2008, 1, 2, 0, 10, 0)),
        ("002", "20090101000000.plt", 1): (0, dt.datetime(2009, 1, 1, 0, 0, 0)),
    }


def test_activities(raw):
    acts = {(r.user_id, r.source_file): (r.transportation_mode, r.start_date_time, r.end_date_time)
            for r in I.ingest_activities(raw).collect()}
    assert acts == {
        # bounds are the first and last line even when time goes backward
        ("001", "20080101000000.plt"): ("taxi", dt.datetime(2008, 1, 1, 0, 0, 5), dt.datetime(2008, 1, 1)),
        # matched on the file stem, not on the first point's time
        ("001", "20080102000000.PLT"): ("bus", dt.datetime(2008, 1, 2, 0, 0, 3), dt.datetime(2008, 1, 2, 0, 10)),
        # the label strictly contains the trip, so the ends differ
        ("002", "20090101000000.plt"): (None, dt.datetime(2009, 1, 1), dt.datetime(2009, 1, 1)),
    }
    assert [r.user_id for r in A.users_by_mode(I.ingest_activities(raw), "TAXI").collect()] == ["001"]


def test_inventory(raw):
    inv = {r.user_id: (r.n_files, r.n_accepted, r.n_capped, r.n_quarantined, r.n_points, r.n_redelivered)
           for r in I.raw_file_inventory(raw).collect()}
    assert inv == {"001": (7, 2, 1, 4, 4, 0), "002": (1, 1, 0, 0, 1, 1), "003": (0, 0, 0, 0, 0, 0)}


def test_unmatched_labels(raw):
    got = {(r.user_id, r.stem): (r.transportation_mode, r.reason) for r in I.unmatched_labels(raw).collect()}
    assert got == {("002", "20090101000000"): ("walk", "end_mismatch")}


def test_load_can_fail_on_a_bad_file(raw, tmp_path):
    with pytest.raises(I.BadTrajectoryFile, match="Data/001/Trajectory/bad_date.plt: bad_value at point line 2"):
        I.load_dataset(raw, str(tmp_path), on_bad_file="fail")
    assert not (tmp_path / "users.parquet").exists()
