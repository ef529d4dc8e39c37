"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds the loaded tables (``users``, ``activities``,
``trackpoints``) and the raw dataset tables (``data_dirs``, ``labeled_ids``,
``plt_files``, ``label_files``) as ``<name>.parquet``. Jobs that write tables
write them to a new folder under the shared root (see :mod:`geotrail.session`).
Every job returns a DataFrame and leaves collecting it to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.operators.pairs import segments as _segments
from geotrail.plans import activity_stats as A
from geotrail.plans import approx as X
from geotrail.plans import ingest as I
from geotrail.plans import maintenance as T
from geotrail.plans import movement as M
from geotrail.plans import spatial as S
from geotrail.session import run_dir
from geotrail.sources.raw import read_raw_tables
from geotrail.sources.tables import clustered, read_table, read_tables, table_path


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Loaded-table analyses ----------------------------------------------------------------------


def table_counts(spark, data_dir):
    t = read_tables(spark, data_dir)
    return A.table_counts(t.users, t.activities, t.trackpoints)


def avg_activities_per_user(spark, data_dir):
    return A.avg_activities_per_user(_t(spark, data_dir, "users"), _t(spark, data_dir, "activities"))


def top_users_by_activities(spark, data_dir):
    return A.top_users_by_activities(_t(spark, data_dir, "activities"))


def users_by_mode(spark, data_dir):
    return A.users_by_mode(_t(spark, data_dir, "activities"))


def mode_counts(spark, data_dir):
    return A.mode_counts(_t(spark, data_dir, "activities"))


def busiest_year(spark, data_dir):
    return A.busiest_year(_t(spark, data_dir, "activities"))


def hours_by_year(spark, data_dir):
    return A.hours_by_year(_t(spark, data_dir, "activities"))


def top_year_by_hours(spark, data_dir):
    return A.top_year_by_hours(_t(spark, data_dir, "activities"))


def top_year_by_total_hours(spark, data_dir):
    return A.top_year_by_total_hours(_t(spark, data_dir, "activities"))


def most_used_mode(spark, data_dir):
    return A.most_used_mode(_t(spark, data_dir, "activities"))


def activities_per_user(spark, data_dir):
    return A.activities_per_user(_t(spark, data_dir, "users"), _t(spark, data_dir, "activities"))


def activities_by_year(spark, data_dir):
    return A.activities_by_year(_t(spark, data_dir, "activities"))


def mode_counts_by_user(spark, data_dir):
    return A.mode_counts_by_user(_t(spark, data_dir, "activities"))


def activity_durations(spark, data_dir):
    return A.activity_durations(_t(spark, data_dir, "activities"))


def monthly_activity_counts(spark, data_dir):
    return A.monthly_activity_counts(_t(spark, data_dir, "activities"))


def hourly_start_histogram(spark, data_dir):
    return A.hourly_start_histogram(_t(spark, data_dir, "activities"))


def label_coverage(spark, data_dir):
    return A.label_coverage(_t(spark, data_dir, "users"), _t(spark, data_dir, "activities"))


# Movement ----------------------------------------------------------------------------------


def _pa(spark, data_dir):
    return _t(spark, data_dir, "trackpoints"), _t(spark, data_dir, "activities")


def segments(spark, data_dir):
    return _segments(_t(spark, data_dir, "trackpoints"))


def points_with_user(spark, data_dir):
    return M.points_with_user_table(*_pa(spark, data_dir))


def distance_travelled(spark, data_dir):
    """Kilometres user 112 walked, over all years."""
    p, a = _pa(spark, data_dir)
    return M.distance_travelled(a, p, "112", "walk")


def distance_travelled_2008(spark, data_dir):
    """Kilometres user 112 walked in activities that started in 2008."""
    p, a = _pa(spark, data_dir)
    return M.distance_travelled(a, p, "112", "walk", year=2008)


def altitude_gain_by_user(spark, data_dir):
    return M.altitude_gain_by_user(*_pa(spark, data_dir))


def top_altitude_gain(spark, data_dir):
    return M.top_altitude_gain(*_pa(spark, data_dir))


def recording_gaps(spark, data_dir):
    return M.recording_gaps(*_pa(spark, data_dir))


def invalid_activities(spark, data_dir):
    return M.invalid_activities(*_pa(spark, data_dir))


def users_at_location(spark, data_dir):
    return M.users_at_location(*_pa(spark, data_dir))


def points_in_cell(spark, data_dir):
    return M.points_in_cell(_t(spark, data_dir, "trackpoints"))


def points_of_user_mode(spark, data_dir):
    p, a = _pa(spark, data_dir)
    return M.points_of_user_mode(a, p)


def activity_bounds_from_points(spark, data_dir):
    return M.activity_bounds_from_points(*_pa(spark, data_dir))


def activity_path_length(spark, data_dir):
    return M.activity_path_length(_t(spark, data_dir, "trackpoints"))


def activity_size_histogram(spark, data_dir):
    return M.activity_size_histogram(_t(spark, data_dir, "trackpoints"))


def activity_speed_stats(spark, data_dir):
    return M.activity_speed_stats(_t(spark, data_dir, "trackpoints"))


def activity_features(spark, data_dir):
    p, a = _pa(spark, data_dir)
    return M.activity_features(a, p)


def mode_speed_profile(spark, data_dir):
    p, a = _pa(spark, data_dir)
    return M.mode_speed_profile(a, p)


def distance_by_user_mode_year(spark, data_dir):
    p, a = _pa(spark, data_dir)
    return M.distance_by_user_mode_year(a, p)


def daily_distance_by_user(spark, data_dir):
    return M.daily_distance_by_user(*_pa(spark, data_dir))


def user_first_last_seen(spark, data_dir):
    return M.user_first_last_seen(*_pa(spark, data_dir))


def user_bounding_boxes(spark, data_dir):
    return M.user_bounding_boxes(*_pa(spark, data_dir))


def invalid_altitude_share(spark, data_dir):
    return M.invalid_altitude_share(*_pa(spark, data_dir))


def timestamp_anomalies(spark, data_dir):
    return M.timestamp_anomalies(_t(spark, data_dir, "trackpoints"))


def split_at_gaps(spark, data_dir):
    return M.split_at_gaps(_t(spark, data_dir, "trackpoints"))


# Cells, groups and approximations ------------------------------------------------------------


def top_cells_by_users(spark, data_dir):
    return S.top_cells_by_users(*_pa(spark, data_dir))


def busy_cell_regions(spark, data_dir):
    return S.busy_cell_regions(*_pa(spark, data_dir))


def user_colocation_components(spark, data_dir):
    return S.user_colocation_components(*_pa(spark, data_dir))


def approx_distinct_cells_per_user(spark, data_dir):
    return X.approx_distinct_cells_per_user(*_pa(spark, data_dir))


def approx_distinct_users_per_day(spark, data_dir):
    return X.approx_distinct_users_per_day(*_pa(spark, data_dir))


def approx_gap_percentiles(spark, data_dir):
    return X.approx_gap_percentiles(*_pa(spark, data_dir))


def approx_top_cells(spark, data_dir):
    return X.approx_top_cells(_t(spark, data_dir, "trackpoints"))


def mode_classifier(spark, data_dir):
    """Train on labeled activities, predict every activity; the model and its
    hold-out accuracy are saved in a new folder under the shared root."""
    from geotrail.plans.classify import mode_classifier as classify

    p, a = _pa(spark, data_dir)
    return classify(a, p, model_path=run_dir(spark, "mode_classifier"))


# Table maintenance --------------------------------------------------------------------------


def integrity_audit(spark, data_dir):
    t = read_tables(spark, data_dir)
    return T.integrity_audit(t.users, t.activities, t.trackpoints)


def duplicate_rows_report(spark, data_dir):
    t = read_tables(spark, data_dir)
    return T.duplicate_rows_report(t.users, t.activities, t.trackpoints)


def table_round_trip(spark, data_dir):
    """Write the three tables to a new folder and compare what is read back."""
    return T.table_round_trip(read_tables(spark, data_dir), run_dir(spark, "round_trip"))


def sql_over_tables(spark, data_dir):
    """An example question (the 20 users with the most activities) as SQL over the tables."""
    return T.sql_over_tables(spark, read_tables(spark, data_dir))


def cascade_delete(spark, data_dir):
    """Delete user 000 with its activities and points, writing the result to a new folder."""
    return T.cascade_delete(read_tables(spark, data_dir), run_dir(spark, "cascade_delete"), ("000",), ())


def run_all_tasks(spark, data_dir):
    from geotrail.plans.tasks import run_all_tasks as run_all

    return run_all(read_tables(spark, data_dir))


# Ingest -------------------------------------------------------------------------------------


def _raw(spark, data_dir):
    return read_raw_tables(spark, data_dir)


def discover_users(spark, data_dir):
    return I.discover_users(_raw(spark, data_dir).data_dirs)


def labeled_user_ids(spark, data_dir):
    return I.labeled_user_ids(_raw(spark, data_dir).labeled_ids)


def _written(spark, df, name):
    """Write one table to a new folder and return what is read back."""
    path = table_path(run_dir(spark, f"ingest_{name}"), name)
    clustered(df, name).write.parquet(path)
    return spark.read.parquet(path)


def ingest_users(spark, data_dir):
    """Write the users table to a new folder and read it back."""
    return _written(spark, I.ingest_users(_raw(spark, data_dir)), "users")


def parse_labels(spark, data_dir):
    return I.parse_labels(_raw(spark, data_dir).label_files)


def ingest_activities(spark, data_dir):
    """Write the activities table to a new folder and read it back."""
    return _written(spark, I.ingest_activities(_raw(spark, data_dir)), "activities")


def ingest_trackpoints(spark, data_dir):
    """Write the trackpoints table, with each point's source file, to a new folder and read it back."""
    return _written(spark, I.ingest_trackpoints(_raw(spark, data_dir)), "trackpoints")


def label_mode_match(spark, data_dir):
    return I.label_mode_match(_raw(spark, data_dir))


def unmatched_labels(spark, data_dir):
    return I.unmatched_labels(_raw(spark, data_dir))


def trajectory_size_cap(spark, data_dir):
    return I.trajectory_size_cap(_raw(spark, data_dir).plt_files)


def quarantine_bad_files(spark, data_dir):
    """Write the list of bad files to a new folder and read it back."""
    return _written(spark, I.quarantine_bad_files(_raw(spark, data_dir).plt_files), "quarantine")


def raw_file_inventory(spark, data_dir):
    return I.raw_file_inventory(_raw(spark, data_dir))


def load_dataset(spark, data_dir):
    """Load the raw dataset tables into users, activities and trackpoints in a new folder."""
    return I.load_dataset(_raw(spark, data_dir), run_dir(spark, "load_dataset"))


def middle_user(raw) -> str:
    """A user id near the middle of the discovered ones.

    Ids are text, so the middle comes from 64 ids sampled by hash; no global
    sort is needed."""
    users = I.discover_users(raw.data_dirs)
    some = sorted(r["user_id"] for r in users.orderBy(F.xxhash64("user_id"), "user_id").limit(65).collect())
    return some[len(some) // 2]


def partial_load(spark, data_dir, stop_at_user: str | None = None):
    """Load the users before ``stop_at_user`` (by default a user in the middle); an empty one loads everyone."""
    raw = _raw(spark, data_dir)
    return I.partial_load(raw, run_dir(spark, "partial_load"), middle_user(raw) if stop_at_user is None else stop_at_user)


# Streams ------------------------------------------------------------------------------------


def _streams():
    from geotrail.streaming import jobs as stream_jobs
    from geotrail.streaming.sources import table_stream

    return stream_jobs, table_stream


def stream_mode_counts(spark, data_dir):
    """Streams the activities table to completion; state and output go to a new folder."""
    sj, stream = _streams()
    return sj.stream_mode_counts(stream(spark, data_dir, "activities"), run_dir(spark, "stream_mode_counts"))


def stream_cell_visits_hourly(spark, data_dir):
    sj, stream = _streams()
    return sj.stream_cell_visits_hourly(
        stream(spark, data_dir, "trackpoints"), _t(spark, data_dir, "activities"),
        run_dir(spark, "stream_cell_visits_hourly"),
    )


def stream_gap_counts(spark, data_dir):
    sj, stream = _streams()
    return sj.stream_gap_counts(
        stream(spark, data_dir, "trackpoints"), _t(spark, data_dir, "activities"), run_dir(spark, "stream_gap_counts")
    )


def stream_daily_distance(spark, data_dir):
    sj, stream = _streams()
    return sj.stream_daily_distance(
        stream(spark, data_dir, "trackpoints"), _t(spark, data_dir, "activities"),
        run_dir(spark, "stream_daily_distance"),
    )


def stream_ingest_trajectories(spark, data_dir):
    sj, stream = _streams()
    return sj.stream_ingest_trajectories(
        stream(spark, data_dir, "plt_files"), _raw(spark, data_dir), run_dir(spark, "stream_ingest_trajectories")
    )


def stream_label_matching(spark, data_dir):
    sj, stream = _streams()
    return sj.stream_label_matching(
        stream(spark, data_dir, "plt_files"), stream(spark, data_dir, "label_files"), _raw(spark, data_dir),
        run_dir(spark, "stream_label_matching"),
    )


def stay_points(spark, data_dir):
    from geotrail.plans.stays import stay_points as stays

    return stays(*_pa(spark, data_dir))


def significant_places(spark, data_dir):
    from geotrail.plans.stays import significant_places as places

    return places(*_pa(spark, data_dir))


def cell_hourly_heatmap(spark, data_dir):
    return S.cell_hourly_heatmap(*_pa(spark, data_dir))


def activity_mode_by_speed_rule(spark, data_dir):
    """Guess modes by speed; the accuracy on held-out activities goes to a new folder."""
    from geotrail.plans.classify import activity_mode_by_speed_rule as guess

    p, a = _pa(spark, data_dir)
    return guess(a, p, metrics_path=run_dir(spark, "speed_rule"))


def clean_trackpoints(spark, data_dir):
    """Write cleaned and removed trackpoints to a new folder; return the cleaned ones."""
    from geotrail.plans.cleaning import clean_trackpoints as clean

    return clean(_t(spark, data_dir, "trackpoints"), run_dir(spark, "clean_trackpoints"))


def simplify_tracks(spark, data_dir):
    from geotrail.plans.cleaning import simplify_tracks as simplify

    return simplify(_t(spark, data_dir, "trackpoints"))


def mode_legs(spark, data_dir):
    return I.mode_legs(_raw(spark, data_dir))


def compact_trackpoint_log(spark, data_dir):
    """Log the deliveries by month in a new folder and compact them into one table."""
    from geotrail.streaming.file_log import compact_trackpoint_log as compact

    return compact(_raw(spark, data_dir), run_dir(spark, "trackpoint_log"))


def home_and_work(spark, data_dir):
    from geotrail.plans.places import home_and_work as places

    return places(spark.read.parquet(table_path(data_dir, "day_tracks")))


def trips_between_places(spark, data_dir):
    from geotrail.plans.places import trips_between_places as trips

    return trips(spark.read.parquet(table_path(data_dir, "day_tracks")))


def resampled_tracks(spark, data_dir):
    from geotrail.plans.resampling import resampled_tracks as resample

    return resample(_t(spark, data_dir, "trackpoints"))


def stay_clusters(spark, data_dir):
    from geotrail.plans.stay_clusters import stay_clusters as clusters

    return clusters(spark.read.parquet(table_path(data_dir, "day_tracks")))


def nearest_places(spark, data_dir):
    """The three places of day-long logs nearest to where each activity starts."""
    from geotrail.plans import nearest

    places = nearest.stay_places(spark.read.parquet(table_path(data_dir, "day_tracks")))
    return nearest.nearest_places(nearest.activity_starts(_t(spark, data_dir, "trackpoints")), places)


def similar_tracks(spark, data_dir):
    from geotrail.plans.routes import similar_tracks as routes

    return routes(spark.read.parquet(table_path(data_dir, "day_tracks")))


def publishable_tracks(spark, data_dir):
    """Write the day-long logs without ids, homes and workplaces to a new folder and read them back."""
    from geotrail.plans.publishing import publishable_tracks as publish

    return publish(spark.read.parquet(table_path(data_dir, "day_tracks")), run_dir(spark, "publishable_tracks"))


def adaptive_heatmap(spark, data_dir):
    from geotrail.plans.adaptive_heatmap import adaptive_heatmap as heatmap

    return heatmap(*_pa(spark, data_dir))


def frequent_routes(spark, data_dir):
    from geotrail.plans.frequent_routes import frequent_routes as routes

    return routes(spark.read.parquet(table_path(data_dir, "day_tracks")))


def incremental_user_totals(spark, data_dir):
    """Log what each delivered file adds in a new folder and return each user's totals month by month."""
    from geotrail.streaming.user_totals import incremental_user_totals as totals

    return totals(_raw(spark, data_dir), run_dir(spark, "user_totals"))


def live_trips(spark, data_dir):
    """Stream the trackpoints to completion into trips; state and output go to a new folder."""
    from geotrail.streaming.live_trips import live_trips as trips
    from geotrail.streaming.sources import table_stream

    return trips(table_stream(spark, data_dir, "trackpoints"), run_dir(spark, "live_trips"))


def raw_to_answers(spark, data_dir):
    """Load the raw dataset into a new folder and answer all questions from the tables written there."""
    from geotrail.plans.tasks import raw_to_answers as answer

    return answer(_raw(spark, data_dir), run_dir(spark, "raw_to_answers"))
