"""Whole loads, partial loads, table round trips, deletes, SQL and the classifier."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geotrail.plans import ingest as I
from geotrail.plans import maintenance as T
from geotrail.plans.classify import mode_classifier
from geotrail.plans.tasks import run_all_tasks
from geotrail.sources.raw import read_raw_tables
from geotrail.sources.tables import read_tables


def multiset_equal(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def raw(spark, request):
    # sf0.1 holds capped, quarantined and re-delivered files
    return read_raw_tables(spark, request.getfixturevalue("sf001").replace("sf0.01", "sf0.1"))


@pytest.fixture(scope="module")
def loaded(spark, raw, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("load"))
    counts = {r.table_name: r.n_rows for r in I.load_dataset(raw, out).collect()}
    return out, counts


def test_load_writes_consistent_tables(spark, loaded):
    out, counts = loaded
    t = read_tables(spark, out)
    assert counts == {"users": t.users.count(), "activities": t.activities.count(),
                      "trackpoints": t.trackpoints.count()}
    audit = {r.rule: r.n_violations for r in T.integrity_audit(t.users, t.activities, t.trackpoints).collect()}
    assert set(audit.values()) == {0}
    q = spark.read.parquet(f"{out}/quarantine.parquet")
    assert {r.reason for r in q.collect()} == {"no_points", "short_line", "bad_value"}
    assert [f.name for f in t.trackpoints.schema.fields] == [
        "user_id", "activity_id", "seq", "lat", "lon", "altitude", "date_days", "date_time"]


def test_load_is_repeatable_in_overwrite_mode(spark, raw, loaded, tmp_path):
    out, _ = loaded
    again = str(tmp_path)
    I.load_dataset(raw, again)
    I.load_dataset(raw, again, mode="overwrite")
    a, b = read_tables(spark, out), read_tables(spark, again)
    for name in ("users", "activities", "trackpoints"):
        assert multiset_equal(getattr(a, name), getattr(b, name))


def test_append_mode_appends(spark, raw, loaded, tmp_path):
    out, counts = loaded
    I.load_dataset(raw, str(tmp_path))
    I.load_dataset(raw, str(tmp_path), mode="append")
    assert read_tables(spark, str(tmp_path)).activities.count() == 2 * counts["activities"]


def test_partial_load_equals_filtered_full_load(spark, raw, loaded, tmp_path):
    out, _ = loaded
    stop = "5006"
    I.partial_load(raw, str(tmp_path), stop)
    part, full = read_tables(spark, str(tmp_path)), read_tables(spark, out)
    for name in ("users", "activities", "trackpoints"):
        assert multiset_equal(getattr(part, name), getattr(full, name).where(F.col("user_id") < stop))
    assert part.users.count() > 0


def test_empty_stop_user_loads_everyone(spark, raw, loaded, tmp_path):
    _, counts = loaded
    got = {r.table_name: r.n_rows for r in I.load_dataset(raw, str(tmp_path), stop_at_user="").collect()}
    assert got == counts


def test_table_round_trip(spark, odd, tmp_path):
    t = read_tables(spark, odd)
    rows = T.table_round_trip(t, str(tmp_path)).collect()
    rows = T.table_round_trip(t, str(tmp_path), mode="overwrite").collect()
    assert {r.table_name: (r.rows_written == r.rows_read, r.same_content) for r in rows} == {
        "users": (True, True), "activities": (True, True), "trackpoints": (True, True)}


def test_cascade_delete(spark, odd, tmp_path):
    t = read_tables(spark, odd)
    one_activity = t.activities.where("user_id <> '000'").orderBy("activity_id").first().activity_id
    counts = {r.table_name: (r.rows_before, r.rows_after)
              for r in T.cascade_delete(t, str(tmp_path), ["000"], [one_activity]).collect()}
    after = read_tables(spark, str(tmp_path))
    removed = t.activities.where((F.col("user_id") == "000") | (F.col("activity_id") == one_activity)).select(
        "activity_id").distinct()
    assert multiset_equal(after.users, t.users.where("user_id <> '000'"))
    assert multiset_equal(after.activities,
                          t.activities.where((F.col("user_id") != "000") & (F.col("activity_id") != one_activity)))
    assert multiset_equal(after.trackpoints, t.trackpoints.join(removed, "activity_id", "left_anti"))
    assert counts["trackpoints"][0] == t.trackpoints.count()
    assert counts["trackpoints"][1] == after.trackpoints.count()


def test_cascade_delete_with_id_frames(spark, odd, tmp_path):
    t = read_tables(spark, odd)
    users = t.users.where("user_id IN ('000', '001')").select("user_id")
    acts = t.activities.where("user_id = '002'").select("activity_id")
    T.cascade_delete(t, str(tmp_path), users, acts).collect()
    after = read_tables(spark, str(tmp_path))
    gone = t.activities.where("user_id IN ('000', '001', '002')").select("activity_id").distinct()
    assert multiset_equal(after.users, t.users.where("user_id NOT IN ('000', '001')"))
    assert multiset_equal(after.activities, t.activities.where("user_id NOT IN ('000', '001', '002')"))
    assert multiset_equal(after.trackpoints, t.trackpoints.join(gone, "activity_id", "left_anti"))


def test_sql_over_tables(spark, odd):
    t = read_tables(spark, odd)
    df = T.sql_over_tables(spark, t, "SELECT count(DISTINCT user_id) AS n FROM users WHERE user_id >= :lo",
                           args={"lo": "0"})
    assert df.first().n == t.users.select("user_id").distinct().count()


def test_run_all_tasks(spark, odd):
    rows = run_all_tasks(read_tables(spark, odd)).collect()
    assert {r.task_no for r in rows} == set(range(1, 15))


def test_mode_classifier_quality_and_holdout(spark, tmp_path):
    import json
    import os

    t = read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    pred = mode_classifier(t.activities, t.trackpoints, model_path=str(tmp_path))
    metrics = json.loads(spark.read.text(f"{tmp_path}/metrics.json").first().value)
    assert metrics["accuracy"] >= metrics["majority_baseline"] + 0.10
    # changing held-out labels must not change any prediction
    flipped = t.activities.withColumn(
        "transportation_mode",
        F.when((F.pmod("activity_id", F.lit(5)) == 0) & F.col("transportation_mode").isNotNull(), F.lit("walk"))
        .otherwise(F.col("transportation_mode")),
    )
    again = mode_classifier(flipped, t.trackpoints)
    a = {r.activity_id: r.predicted_mode for r in pred.collect()}
    b = {r.activity_id: r.predicted_mode for r in again.collect()}
    assert a == b


def test_existing_tables_are_not_replaced_by_default(spark, raw, tmp_path):
    from pyspark.errors import AnalysisException

    I.load_dataset(raw, str(tmp_path))
    with pytest.raises(AnalysisException):
        I.load_dataset(raw, str(tmp_path))
