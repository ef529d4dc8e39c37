"""Ingest jobs agree with an independent plain-Python reading of the raw files."""

from __future__ import annotations

import pytest

from geotrail import jobs
from tests import brute_ingest as B

FOLDERS = ["odd", "sf001", "sf01"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_discover_users(spark, folder):
    got = {r.user_id for r in jobs.discover_users(spark, folder).collect()}
    assert got == B.discover_users(folder)


def test_labeled_user_ids(spark, folder):
    got = [r.user_id for r in jobs.labeled_user_ids(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == B.labeled_ids(folder)


def test_ingest_users(spark, folder):
    got = {r.user_id: r.has_labels for r in jobs.ingest_users(spark, folder).collect()}
    assert got == B.users(folder)


def test_parse_labels(spark, folder):
    got = {(r.user_id, r.stem): (r.start_date_time, r.end_date_time, r.transportation_mode)
           for r in jobs.parse_labels(spark, folder).collect()}
    assert got == B.labels(folder)


def test_size_cap_and_quarantine(spark, folder):
    files = B.trajectory_files(folder)
    capped = {r.path: r.n_points for r in jobs.trajectory_size_cap(spark, folder).collect()}
    assert capped == {p: f["n_points"] for p, f in files.items() if f["status"] == "capped"}
    bad = {r.path: (r.reason, r.line_no) for r in jobs.quarantine_bad_files(spark, folder).collect()}
    assert bad == {p: (f["reason"], f["line_no"]) for p, f in files.items() if f["status"] == "quarantined"}


def test_ingest_activities(spark, folder):
    rows = jobs.ingest_activities(spark, folder).collect()
    got = {(r.user_id, r.source_file): (r.transportation_mode, r.start_date_time, r.end_date_time) for r in rows}
    assert len(got) == len(rows)
    assert got == B.activities(folder)
    ids = {r.activity_id for r in rows}
    assert len(ids) == len(rows)


def test_ingest_trackpoints(spark, folder):
    users = B.users(folder)
    want = {}
    for f in B.trajectory_files(folder).values():
        if f["status"] == "accepted" and f["user"] in users:
            for p in f["points"]:
                want[(f["user"], f["name"], p[0])] = p[1:]
    rows = jobs.ingest_trackpoints(spark, folder).collect()
    got = {(r.user_id, r.source_file, r.seq): (r.lat, r.lon, r.altitude, r.date_days, r.date_time) for r in rows}
    assert len(got) == len(rows)
    assert got == want


def test_activity_ids_match_between_tables(spark, folder):
    acts = {(r.user_id, r.source_file): r.activity_id for r in jobs.ingest_activities(spark, folder).collect()}
    for r in jobs.ingest_trackpoints(spark, folder).select("user_id", "source_file", "activity_id").distinct().collect():
        assert acts[(r.user_id, r.source_file)] == r.activity_id


def test_label_mode_match_and_unmatched(spark, folder):
    users = B.users(folder)
    labs = B.labels(folder)
    files = {k: v for k, v in B.trajectory_files(folder).items() if v["status"] == "accepted" and users.get(v["user"])}
    want = {}
    for f in files.values():
        lab = labs.get((f["user"], B.stem_of(f["name"])))
        end = f["points"][-1][5]
        outcome = "no_label" if lab is None else ("matched" if lab[1] == end else "end_mismatch")
        want[(f["user"], f["name"])] = (outcome, lab[2] if outcome == "matched" else None, lab[1] if lab else None)
    got = {(r.user_id, r.source_file): (r.outcome, r.transportation_mode, r.label_end)
           for r in jobs.label_mode_match(spark, folder).collect()}
    assert got == want
    stems = {}
    for f in files.values():
        stems.setdefault((f["user"], B.stem_of(f["name"])), []).append(f["points"][-1][5])
    want_un = {}
    for (u, stem), (_, end, mode) in labs.items():
        if not users.get(u):
            continue
        ends = stems.get((u, stem))
        if ends is None:
            want_un[(u, stem)] = (mode, "no_trajectory")
        elif end not in ends:
            want_un[(u, stem)] = (mode, "end_mismatch")
    got_un = {(r.user_id, r.stem): (r.transportation_mode, r.reason)
              for r in jobs.unmatched_labels(spark, folder).collect()}
    assert got_un == want_un


def test_raw_file_inventory(spark, folder):
    users = B.users(folder)
    want = {u: [0, 0, 0, 0, 0, 0] for u in users}
    for f in B.trajectory_files(folder).values():
        if f["user"] in users:
            w = want[f["user"]]
            w[0] += 1
            w[1] += f["status"] == "accepted"
            w[2] += f["status"] == "capped"
            w[3] += f["status"] == "quarantined"
            w[4] += f["n_points"] if f["status"] == "accepted" else 0
            w[5] += f["n_versions"] > 1
    got = {r.user_id: [r.n_files, r.n_accepted, r.n_capped, r.n_quarantined, r.n_points, r.n_redelivered]
           for r in jobs.raw_file_inventory(spark, folder).collect()}
    assert got == want
    for v in got.values():
        assert v[0] == v[1] + v[2] + v[3]
