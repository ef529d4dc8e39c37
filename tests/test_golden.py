"""End to end on a tiny hand-made raw tree with answers worked out by hand.

The tree is written as real files, read back through the directory-tree
source, loaded into the three tables, and every analysis is checked. The
trajectories and labels are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from geotrail.plans import activity_stats as A
from geotrail.plans import ingest as I
from geotrail.plans import movement as M
from geotrail.sources.raw import read_raw_tree
from geotrail.sources.tables import read_tables

HEADER = "Geolife trajectory\r\nWGS 84\r\nAltitude is in Feet\r\nReserved 3\r\n0,2,255,My Track,0,0,2,8421376\r\n0\r\n"


def plt(points):
    body = "".join(f"{lat},{lon},0,{alt},0,{d},{t}\r\n" for lat, lon, alt, d, t in points)
    return HEADER + body


def seconds_from(day: str, n: int):
    start = dt.datetime.fromisoformat(f"{day} 00:00:00")
    return [(10, 10, 0, (start + dt.timedelta(seconds=i)).strftime("%Y-%m-%d"),
             (start + dt.timedelta(seconds=i)).strftime("%H:%M:%S")) for i in range(n)]


TRAJECTORIES = {
    ("000", "20081023025304"): [(39.916, 116.397, 100, "2008-10-23", "02:53:04"),
                                (39.917, 116.397, 110.5, "2008-10-23", "02:58:03"),
                                (39.918, 116.397, 111.5, "2008-10-23", "03:03:03"),
                                (39.919, 116.397, 105, "2008-10-23", "03:13:03")],
    ("000", "20090101000000"): seconds_from("2009-01-01", 2500),
    ("010", "20070804033032"): [(40, 116, 50, "2007-08-04", "03:30:32"), (40, 116.001, -777, "2007-08-04", "03:30:37"),
                                (40, 116.002, 80, "2007-08-04", "03:30:42"), (40, 116.003, 90, "2007-08-04", "03:30:47")],
    ("010", "20070805100000"): [(40.1, 116.1, 0, "2007/08/05", "10:00:00"), (40.1, 116.1, 0, "2007/08/06", "11:00:00")],
    ("010", "20080101000000"): [(39.9164, 116.3974, 10, "2008-01-01", "00:00:00")],
    ("112", "20080601080000"): [(0, 0, -10, "2008-06-01", "08:00:00"), (0, 1, -5, "2008-06-01", "10:00:00")],
    ("112", "20090601080000"): [(0, 0, 0, "2009-06-01", "08:00:00"), (1, 0, 0, "2009-06-01", "08:01:00")],
    ("181", "20090101000000"): seconds_from("2009-01-01", 2501),
}

LABELS = {
    "000": [("2008/10/23 02:53:04", "2008/10/23 03:13:03", "taxi")],
    "010": [("2007/08/04 03:30:32", "2007/08/04 03:30:47", "bus"),
            ("2007/08/04 03:30:32", "2007/08/04 03:30:47", "taxi"),
            ("2007/08/05 10:00:00", "2007/08/06 11:00:00", "bus"),
            ("2008/01/01 00:00:00", "2008/01/01 00:00:00", "walk"),
            ("2008/01/01 00:00:00", "2008/01/01 00:00:01", "bike")],
    "112": [("2008/06/01 08:00:00", "2008/06/01 10:00:00", "walk"),
            ("2009/06/01 08:00:00", "2009/06/01 08:01:00", "walk")],
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    for (user, stem), points in TRAJECTORIES.items():
        d = root / "Data" / user / "Trajectory"
        d.mkdir(parents=True, exist_ok=True)
        (d / f"{stem}.plt").write_bytes(plt(points).encode())
    for user, rows in LABELS.items():
        text = "Start Time\tEnd Time\tTransportation Mode\r\n" + "".join(
            f"{s}\t{e}\t{m}\r\n" for s, e, m in rows)
        (root / "Data" / user / "labels.txt").write_bytes(text.encode())
    (root / "labeled_ids.txt").write_text("010\n112\n")
    raw = read_raw_tree(spark, str(root))
    out = str(Path(root) / "tables")
    counts = {r.table_name: r.n_rows for r in I.load_dataset(raw, out).collect()}
    return raw, read_tables(spark, out), counts


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_load_counts(golden):
    _, t, counts = golden
    assert counts == {"users": 4, "activities": 7, "trackpoints": 2515}
    assert {r.user_id: r.has_labels for r in t.users.collect()} == {
        "000": False, "010": True, "112": True, "181": False}


def test_size_cap(golden):
    raw, _, _ = golden
    assert rows(I.trajectory_size_cap(raw.plt_files)) == [("Data/181/Trajectory/20090101000000.plt", "181", 2501)]


def test_modes(golden):
    _, t, _ = golden
    modes = {(r.user_id, r.source_file[:14]): r.transportation_mode for r in t.activities.collect()}
    assert modes == {
        ("000", "20081023025304"): None, ("000", "20090101000000"): None,
        ("010", "20070804033032"): "taxi", ("010", "20070805100000"): "bus", ("010", "20080101000000"): None,
        ("112", "20080601080000"): "walk", ("112", "20090601080000"): "walk",
    }


def test_counts_and_rankings(golden):
    _, t, _ = golden
    u, a, p = t.users, t.activities, t.trackpoints
    assert sorted(rows(A.table_counts(u, a, p))) == [("activities", 7), ("trackpoints", 2515), ("users", 4)]
    assert rows(A.avg_activities_per_user(u, a)) == [(1.75,)]
    assert rows(A.top_users_by_activities(a)) == [("010", 3), ("000", 2), ("112", 2)]
    assert rows(A.users_by_mode(a)) == [("010",)]
    assert sorted(rows(A.mode_counts(a))) == [("bus", 1), ("taxi", 1), ("walk", 2)]
    assert rows(A.busiest_year(a)) == [(2008, 3)]
    assert sorted(rows(A.most_used_mode(a))) == [("010", "bus"), ("112", "walk")]


def test_hours_by_year(golden):
    _, t, _ = golden
    by_year = {r.year: (r.hours_mod_day, r.total_hours) for r in A.hours_by_year(t.activities).collect()}
    assert by_year == {2007: (1, 25), 2008: (2, 2), 2009: (0, 0)}
    assert rows(A.top_year_by_hours(t.activities)) == [(2008, 2)]
    assert rows(A.top_year_by_total_hours(t.activities)) == [(2007, 25)]


def test_movement(golden):
    _, t, _ = golden
    a, p = t.activities, t.trackpoints
    assert rows(M.distance_travelled(a, p)) == [(222.39,)]
    assert rows(M.distance_travelled(a, p, year=2008)) == [(111.195,)]
    assert rows(M.top_altitude_gain(p, a)) == [("000", 12.0), ("010", 10.0), ("112", 5.0)]
    assert sorted(rows(M.invalid_activities(p, a))) == [("000", 2, 1), ("010", 1, 1), ("112", 1, 1)]
    assert sorted(rows(M.users_at_location(p, a))) == [("000",), ("010",)]


def test_tree_with_empty_trajectory_folder_and_no_labels(spark, tmp_path):
    # made-up tree: 050 has an empty Trajectory folder, 060 has none, 070 one file
    (tmp_path / "Data" / "050" / "Trajectory").mkdir(parents=True)
    (tmp_path / "Data" / "060").mkdir(parents=True)
    (tmp_path / "Data" / "070" / "Trajectory").mkdir(parents=True)
    (tmp_path / "Data" / "070" / "Trajectory" / "20100101000000.plt").write_text(
        plt([(1, 2, 3, "2010-01-01", "00:00:00")]))
    raw = read_raw_tree(spark, str(tmp_path))
    assert sorted(r.user_id for r in I.discover_users(raw.data_dirs).collect()) == ["050", "070"]
    counts = {r.table_name: r.n_rows for r in I.load_dataset(raw, str(tmp_path / "out")).collect()}
    assert counts == {"users": 2, "activities": 1, "trackpoints": 1}
