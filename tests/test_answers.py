"""The whole job from delivered files to answers equals the questions asked of the ingested tables."""

from __future__ import annotations

from geotrail.plans import activity_stats as A
from geotrail.plans import ingest as I
from geotrail.plans import movement as M
from geotrail.plans.tasks import ANSWER_COLUMNS, raw_to_answers
from geotrail.sources.raw import read_raw_tables


def test_answers_from_delivered_files(spark, odd, scratch):
    raw = read_raw_tables(spark, odd)
    doubled = raw.with_plt_files(raw.plt_files.unionByName(raw.plt_files))
    rows = raw_to_answers(raw, f"{scratch}/once").collect()
    found = {(r.question, r.item): (r.value, r.mode) for r in rows}
    assert len(found) == len(rows) and {q for q, _ in found} <= set(ANSWER_COLUMNS)
    assert {(r.question, r.item): (r.value, r.mode) for r in raw_to_answers(doubled, f"{scratch}/twice").collect()} == found

    activities, points = I.ingest_activities(raw), I.ingest_trackpoints(raw)
    assert found["table_counts", "activities"] == (activities.count(), None)
    assert found["table_counts", "trackpoints"] == (points.count(), None)
    assert {i: v for (q, i), v in found.items() if q == "most_used_mode"} == {
        r.user_id: (None, r.transportation_mode) for r in A.most_used_mode(activities).collect()
    }
    assert {i: v for (q, i), v in found.items() if q == "invalid_activities"} == {
        r.user_id: (r.n_gaps, None) for r in M.invalid_activities(points, activities).collect()
    }
    assert found["distance_travelled", "all"] == (M.distance_travelled(activities, points).first()[0], None)
