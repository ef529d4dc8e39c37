"""Analyses over consecutive point pairs: distance, altitude, gaps, speed.

All of them run the same plan shape: (join to activities on activity_id) ->
de-duplicate (activity_id, seq) -> one window by activity ordered by seq ->
aggregate. Points are shuffled once, on activity_id; the per-user aggregates
that follow are partial (map-side) aggregates, so a user holding a large
share of the points does not concentrate work in one task.

The ``*_SQL`` constants restate results in plain SQL for DuckDB, over tables
named ``activities`` and ``trackpoints``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import in_cell
from geotrail.operators.pairs import point_pairs, segments, trajectory_window
from geotrail.operators.points import points_with_user, selected_activity_ids
from geotrail.schema import (
    INVALID_ALTITUDE,
    LANDMARK_LAT,
    LANDMARK_LON,
    MIN_GAP_S,
)
from geotrail.sources.tables import distinct_activities, distinct_points

__all__ = ["segments"]

# Pairs of each point with its predecessor, in DuckDB; shared by the SQL below.
PAIRS_SQL = """
WITH p AS (SELECT DISTINCT activity_id, seq, lat, lon, altitude, date_time FROM trackpoints),
w AS (
  SELECT *, lag(seq) OVER w AS prev_seq, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon,
         lag(altitude) OVER w AS palt, lag(date_time) OVER w AS ptime
  FROM p WINDOW w AS (PARTITION BY activity_id ORDER BY seq)),
h AS (
  SELECT *, pow(sin(radians(lat - plat) / 2), 2)
            + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2) AS hav
  FROM w)
SELECT activity_id, seq, prev_seq, lat, lon, altitude, date_time,
       CASE WHEN hav IS NOT NULL THEN 2 * 6371.0088 * asin(sqrt(least(hav, 1.0))) END AS distance_km,
       CASE WHEN altitude IS NOT NULL AND palt IS NOT NULL AND altitude <> -777 AND palt <> -777
            THEN altitude - palt END AS altitude_delta,
       date_diff('second', ptime, date_time) AS gap_s
FROM h
"""

SEGMENTS_SQL = f"""
SELECT activity_id, seq, prev_seq, distance_km, altitude_delta::INT AS altitude_delta, gap_s::BIGINT AS gap_s
FROM ({PAIRS_SQL}) WHERE prev_seq IS NOT NULL
"""

# Points of known activities with the activity's user, in DuckDB.
USER_PAIRS_SQL = f"""
SELECT a.user_id, p.* FROM ({PAIRS_SQL}) p
JOIN (SELECT DISTINCT activity_id, user_id FROM activities) a USING (activity_id)
"""


KEYS = ("activity_id", "seq")
TIMES = (*KEYS, "date_time")
PLACES = (*KEYS, "lat", "lon")
ALTITUDES = (*KEYS, "altitude")
MOVES = (*KEYS, "lat", "lon", "date_time")


def user_point_pairs(
    trackpoints: DataFrame, activities: DataFrame, *extra: str, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Pairs over points of known activities, with the activity's user;
    ``columns`` limits the point columns shuffled (and so the measures)."""
    return point_pairs(points_with_user(trackpoints, activities, *extra, columns=columns))


def points_with_user_table(trackpoints: DataFrame, activities: DataFrame) -> DataFrame:
    """Trackpoints of known activities with the owning user from activities."""
    return points_with_user(trackpoints, activities).select(
        "user_id", "activity_id", "seq", "lat", "lon", "altitude", "date_time"
    )


POINTS_WITH_USER_SQL = """
SELECT a.user_id, p.activity_id, p.seq, p.lat, p.lon, p.altitude, p.date_time
FROM (SELECT DISTINCT activity_id, seq, lat, lon, altitude, date_time FROM trackpoints) p
JOIN (SELECT DISTINCT activity_id, user_id FROM activities) a USING (activity_id)
"""


def distance_travelled(
    activities: DataFrame,
    trackpoints: DataFrame,
    user_id: str = "112",
    mode: str = "walk",
    year: int | None = None,
) -> DataFrame:
    """Kilometres one user covered in one mode, summed over consecutive points
    of the selected activities and rounded to 3 decimals (0.0 if none)."""
    selected = selected_activity_ids(activities, user_id, mode, year)
    points = distinct_points(trackpoints.join(selected, "activity_id", "left_semi"), *PLACES)
    total = point_pairs(points).agg(F.sum("distance_km").alias("d"))
    return total.select(F.round(F.coalesce("d", F.lit(0.0)), 3).alias("distance_km"))


DISTANCE_TRAVELLED_SQL = f"""
SELECT round(coalesce(sum(distance_km), 0.0), 3) AS distance_km FROM ({PAIRS_SQL})
WHERE activity_id IN (SELECT activity_id FROM activities
                      WHERE user_id = '112' AND lower(transportation_mode) = 'walk')
"""

DISTANCE_TRAVELLED_2008_SQL = f"""
SELECT round(coalesce(sum(distance_km), 0.0), 3) AS distance_km FROM ({PAIRS_SQL})
WHERE activity_id IN (SELECT activity_id FROM activities
                      WHERE user_id = '112' AND lower(transportation_mode) = 'walk'
                        AND year(start_date_time) = 2008)
"""


def altitude_gain_by_user(trackpoints: DataFrame, activities: DataFrame, scale: float = 1.0) -> DataFrame:
    """Summed rises between consecutive valid altitude readings, per user.

    ``scale`` converts the stored unit (feet); 0.3048 reports metres."""
    pairs = user_point_pairs(trackpoints, activities, columns=ALTITUDES).where(F.col("altitude_delta") > 0)
    return pairs.groupBy("user_id").agg(
        (F.sum("altitude_delta").cast("double") * F.lit(float(scale))).alias("altitude_gain")
    )


ALTITUDE_GAIN_BY_USER_SQL = f"""
SELECT user_id, sum(altitude_delta)::DOUBLE AS altitude_gain FROM ({USER_PAIRS_SQL})
WHERE altitude_delta > 0 GROUP BY user_id
"""


def top_altitude_gain(trackpoints: DataFrame, activities: DataFrame, k: int = 20, scale: float = 1.0) -> DataFrame:
    """The k users with the largest altitude gain; ties by user_id."""
    gains = altitude_gain_by_user(trackpoints, activities, scale)
    return gains.orderBy(F.desc("altitude_gain"), F.asc("user_id")).limit(k)


TOP_ALTITUDE_GAIN_SQL = f"""
SELECT * FROM ({ALTITUDE_GAIN_BY_USER_SQL}) ORDER BY altitude_gain DESC, user_id ASC LIMIT 20
"""


def recording_gaps(trackpoints: DataFrame, activities: DataFrame, min_gap_s: int = MIN_GAP_S) -> DataFrame:
    """Every point recorded at least ``min_gap_s`` seconds after its predecessor."""
    pairs = user_point_pairs(trackpoints, activities, columns=TIMES)
    return pairs.where(F.col("gap_s") >= min_gap_s).select("user_id", "activity_id", "seq", "gap_s")


RECORDING_GAPS_SQL = f"""
SELECT user_id, activity_id, seq, gap_s::BIGINT AS gap_s FROM ({USER_PAIRS_SQL}) WHERE gap_s >= 300
"""


def invalid_activities(trackpoints: DataFrame, activities: DataFrame, min_gap_s: int = MIN_GAP_S) -> DataFrame:
    """Per user with gaps: the number of gaps and of activities holding one.

    Gaps are first counted per (activity_id, user_id), which the activity
    partitioning of the pairs already satisfies (no exchange), so the
    distinct-activity count needs no separate distinct aggregation."""
    gaps = recording_gaps(trackpoints, activities, min_gap_s)
    per_activity = gaps.groupBy("activity_id", "user_id").agg(F.count("*").alias("n"))
    return per_activity.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("n_gaps"), F.count("*").alias("n_invalid_activities")
    )


INVALID_ACTIVITIES_SQL = f"""
SELECT user_id, count(*)::BIGINT AS n_gaps, count(DISTINCT activity_id)::BIGINT AS n_invalid_activities
FROM ({RECORDING_GAPS_SQL}) GROUP BY user_id
"""


def users_at_location(
    trackpoints: DataFrame, activities: DataFrame, lat: float = LANDMARK_LAT, lon: float = LANDMARK_LON,
    decimals: int = 3,
) -> DataFrame:
    """Users with a point in the grid cell of (lat, lon).

    The cell filter runs on trackpoints before the join, and its coordinate
    box is pushed down to the Parquet scan."""
    in_target = trackpoints.where(in_cell("lat", "lon", lat, lon, decimals))
    return points_with_user(in_target, activities, columns=KEYS).select("user_id").distinct()


USERS_AT_LOCATION_SQL = """
SELECT DISTINCT a.user_id FROM trackpoints p
JOIN activities a USING (activity_id)
WHERE round_even(p.lat * 1000, 0) = 39916 AND round_even(p.lon * 1000, 0) = 116397
"""


def points_in_cell(
    trackpoints: DataFrame, lat: float = LANDMARK_LAT, lon: float = LANDMARK_LON, decimals: int = 3
) -> DataFrame:
    """Every distinct point inside the grid cell of (lat, lon), whatever its activity."""
    return (
        trackpoints.where(in_cell("lat", "lon", lat, lon, decimals))
        .select("activity_id", "seq", "user_id", "lat", "lon", "date_time")
        .distinct()
    )


POINTS_IN_CELL_SQL = """
SELECT DISTINCT activity_id, seq, user_id, lat, lon, date_time FROM trackpoints
WHERE round_even(lat * 1000, 0) = 39916 AND round_even(lon * 1000, 0) = 116397
"""


def points_of_user_mode(
    activities: DataFrame, trackpoints: DataFrame, user_id: str = "112", mode: str = "walk"
) -> DataFrame:
    """All distinct points of one user's activities in one mode."""
    selected = selected_activity_ids(activities, user_id, mode)
    return (
        trackpoints.join(selected, "activity_id", "left_semi")
        .select("activity_id", "seq", "lat", "lon", "date_time")
        .distinct()
    )


POINTS_OF_USER_MODE_SQL = """
SELECT DISTINCT activity_id, seq, lat, lon, date_time FROM trackpoints
WHERE activity_id IN (SELECT activity_id FROM activities
                      WHERE user_id = '112' AND lower(transportation_mode) = 'walk')
"""


def activity_bounds_from_points(trackpoints: DataFrame, activities: DataFrame) -> DataFrame:
    """Start and end recomputed from the first and last point in file order,
    with the time range and whether they equal the stored bounds."""
    bounds = distinct_points(trackpoints, *TIMES).groupBy("activity_id").agg(
        F.count("*").alias("n_points"),
        F.min_by("date_time", "seq").alias("first_time"),
        F.max_by("date_time", "seq").alias("last_time"),
        F.min("date_time").alias("min_time"),
        F.max("date_time").alias("max_time"),
    )
    stored = distinct_activities(activities, "activity_id", "start_date_time", "end_date_time")
    matches = (F.col("first_time") == F.col("start_date_time")) & (F.col("last_time") == F.col("end_date_time"))
    return bounds.join(stored, "activity_id").select(
        "activity_id", "n_points", "first_time", "last_time", "min_time", "max_time",
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )


ACTIVITY_BOUNDS_FROM_POINTS_SQL = """
WITH p AS (SELECT DISTINCT activity_id, seq, date_time FROM trackpoints),
b AS (SELECT activity_id, count(*)::BIGINT AS n_points, arg_min(date_time, seq) AS first_time,
             arg_max(date_time, seq) AS last_time, min(date_time) AS min_time, max(date_time) AS max_time
      FROM p GROUP BY 1)
SELECT b.*, coalesce(b.first_time = a.start_date_time AND b.last_time = a.end_date_time, false) AS matches
FROM b JOIN (SELECT DISTINCT activity_id, start_date_time, end_date_time FROM activities) a USING (activity_id)
"""


def _per_activity_pair_stats(pairs: DataFrame, speed_quantiles: bool = False) -> DataFrame:
    """Aggregates of all points of each activity (first points included).

    With ``speed_quantiles``, also the median and 90th percentile of the pair
    speeds, which a few glitch points cannot move the way they move the peak."""
    positive = F.col("gap_s") > 0
    speed = F.col("distance_km") / (F.col("gap_s") / F.lit(3600.0))
    moving = F.when(positive & F.col("distance_km").isNotNull(), speed)
    quantiles = (
        [F.percentile_approx(moving, [0.5, 0.9], 1000).alias("speed_q")] if speed_quantiles else []
    )
    return pairs.groupBy("activity_id").agg(
        *quantiles,
        F.count("*").alias("n_points"),
        F.count("prev_seq").alias("n_pairs"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km"),
        F.coalesce(F.sum(F.when(positive, F.col("gap_s"))), F.lit(0)).cast("bigint").alias("elapsed_s"),
        F.max(F.when(positive & F.col("distance_km").isNotNull(), speed)).alias("max_kmh"),
        F.count(F.when(F.col("gap_s") >= MIN_GAP_S, 1)).alias("n_long_gaps"),
        *(
            [F.avg(
                F.when(F.col("altitude").isNull() | (F.col("altitude") == INVALID_ALTITUDE), 1.0).otherwise(0.0)
            ).alias("invalid_altitude_share")]
            if "altitude" in pairs.columns else []
        ),
    )


def _avg_kmh():
    return F.when(F.col("elapsed_s") > 0, F.col("distance_km") / (F.col("elapsed_s") / F.lit(3600.0)))


def activity_path_length(trackpoints: DataFrame) -> DataFrame:
    """Path length in km of every activity of trackpoints (0.0 for one point)."""
    stats = _per_activity_pair_stats(point_pairs(distinct_points(trackpoints, *MOVES)))
    return stats.select("activity_id", "n_points", "distance_km")


ACTIVITY_PATH_LENGTH_SQL = f"""
SELECT activity_id, count(*)::BIGINT AS n_points, coalesce(sum(distance_km), 0.0) AS distance_km
FROM ({PAIRS_SQL}) GROUP BY activity_id
"""


def activity_size_histogram(trackpoints: DataFrame, bucket: int = 100) -> DataFrame:
    """Activities and points per size bucket of ``bucket`` points."""
    sizes = distinct_points(trackpoints, *KEYS).groupBy("activity_id").agg(F.count("*").alias("n"))
    return sizes.groupBy(
        (F.floor(F.col("n") / F.lit(bucket)) * F.lit(bucket)).cast("bigint").alias("bucket_start")
    ).agg(F.count("*").alias("n_activities"), F.sum("n").cast("bigint").alias("n_points"))


ACTIVITY_SIZE_HISTOGRAM_SQL = """
SELECT (floor(n / 100) * 100)::BIGINT AS bucket_start, count(*)::BIGINT AS n_activities,
       sum(n)::BIGINT AS n_points
FROM (SELECT activity_id, count(*) AS n FROM (SELECT DISTINCT activity_id, seq FROM trackpoints) GROUP BY 1)
GROUP BY 1
"""


def activity_speed_stats(trackpoints: DataFrame) -> DataFrame:
    """Average and peak speed of every activity with at least one pair."""
    stats = _per_activity_pair_stats(point_pairs(distinct_points(trackpoints, *MOVES)))
    return stats.where(F.col("n_pairs") > 0).select(
        "activity_id", "distance_km", "elapsed_s", _avg_kmh().alias("avg_kmh"), "max_kmh"
    )


ACTIVITY_SPEED_STATS_SQL = f"""
SELECT activity_id, coalesce(sum(distance_km), 0.0) AS distance_km,
       coalesce(sum(CASE WHEN gap_s > 0 THEN gap_s END), 0)::BIGINT AS elapsed_s,
       CASE WHEN coalesce(sum(CASE WHEN gap_s > 0 THEN gap_s END), 0) > 0
            THEN coalesce(sum(distance_km), 0.0) / (sum(CASE WHEN gap_s > 0 THEN gap_s END) / 3600.0) END AS avg_kmh,
       max(CASE WHEN gap_s > 0 AND distance_km IS NOT NULL THEN distance_km / (gap_s / 3600.0) END) AS max_kmh
FROM ({PAIRS_SQL}) WHERE prev_seq IS NOT NULL GROUP BY activity_id
"""


def activity_features(activities: DataFrame, trackpoints: DataFrame, speed_quantiles: bool = False) -> DataFrame:
    """Movement features of every activity with at least two points, with its
    lower-cased mode as label where known. ``speed_quantiles`` adds
    ``median_kmh`` and ``p90_kmh`` of the pair speeds (null without movement)."""
    stats = _per_activity_pair_stats(point_pairs(distinct_points(trackpoints)), speed_quantiles).where(
        F.col("n_points") >= 2
    )
    labels = distinct_activities(activities, "activity_id", "transportation_mode").select(
        "activity_id", F.lower("transportation_mode").alias("label")
    )
    extra = [F.col("speed_q")[0].alias("median_kmh"), F.col("speed_q")[1].alias("p90_kmh")] if speed_quantiles else []
    return stats.join(labels, "activity_id").select(
        "activity_id", "n_points", "distance_km", "elapsed_s", _avg_kmh().alias("avg_kmh"), "max_kmh",
        "invalid_altitude_share", "n_long_gaps", "label", *extra,
    )


# Per-activity aggregates of the pairs, in DuckDB, shared by the SQL below.
ACTIVITY_PAIR_STATS_SQL = f"""
SELECT activity_id, count(*) AS n_points, count(prev_seq) AS n_pairs,
       coalesce(sum(distance_km), 0.0) AS distance_km,
       coalesce(sum(CASE WHEN gap_s > 0 THEN gap_s END), 0)::BIGINT AS elapsed_s,
       max(CASE WHEN gap_s > 0 AND distance_km IS NOT NULL THEN distance_km / (gap_s / 3600.0) END) AS max_kmh,
       count(CASE WHEN gap_s >= 300 THEN 1 END)::BIGINT AS n_long_gaps,
       avg(CASE WHEN altitude IS NULL OR altitude = -777 THEN 1.0 ELSE 0.0 END) AS invalid_altitude_share
FROM ({PAIRS_SQL}) GROUP BY activity_id
"""

ACTIVITY_FEATURES_SQL = f"""
SELECT s.activity_id, s.n_points::BIGINT AS n_points, s.distance_km, s.elapsed_s,
       CASE WHEN s.elapsed_s > 0 THEN s.distance_km / (s.elapsed_s / 3600.0) END AS avg_kmh, s.max_kmh,
       s.invalid_altitude_share, s.n_long_gaps, lower(a.transportation_mode) AS label
FROM ({ACTIVITY_PAIR_STATS_SQL}) s
JOIN (SELECT DISTINCT activity_id, transportation_mode FROM activities) a USING (activity_id)
WHERE s.n_points >= 2
"""


def mode_speed_profile(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Per mode: activities, kilometres, hours and overall speed."""
    moded = distinct_activities(activities, "activity_id", "transportation_mode").where(
        F.col("transportation_mode").isNotNull()
    ).select(
        "activity_id", F.lower("transportation_mode").alias("transportation_mode")
    )
    moving = point_pairs(distinct_points(trackpoints.join(moded, "activity_id", "left_semi"), *MOVES))
    stats = _per_activity_pair_stats(moving)
    per_act = moded.join(stats, "activity_id", "left").select(
        "transportation_mode",
        F.when(F.col("n_pairs") > 0, F.col("distance_km")).otherwise(0.0).alias("distance_km"),
        F.when(F.col("n_pairs") > 0, F.col("elapsed_s")).otherwise(0).alias("elapsed_s"),
    )
    per_mode = per_act.groupBy("transportation_mode").agg(
        F.count("*").alias("n_activities"),
        F.sum("distance_km").alias("total_km"),
        F.sum(F.col("elapsed_s") / F.lit(3600.0)).alias("total_hours"),
    )
    return per_mode.select(
        "*", F.when(F.col("total_hours") > 0, F.col("total_km") / F.col("total_hours")).alias("avg_kmh")
    )


MODE_SPEED_PROFILE_SQL = f"""
WITH a AS (SELECT DISTINCT activity_id, lower(transportation_mode) AS transportation_mode FROM activities
           WHERE transportation_mode IS NOT NULL),
per AS (
  SELECT a.transportation_mode,
         CASE WHEN s.n_pairs > 0 THEN s.distance_km ELSE 0.0 END AS distance_km,
         CASE WHEN s.n_pairs > 0 THEN s.elapsed_s ELSE 0 END AS elapsed_s
  FROM a LEFT JOIN ({ACTIVITY_PAIR_STATS_SQL}) s USING (activity_id))
SELECT transportation_mode, count(*)::BIGINT AS n_activities, sum(distance_km) AS total_km,
       sum(elapsed_s / 3600.0) AS total_hours,
       CASE WHEN sum(elapsed_s / 3600.0) > 0 THEN sum(distance_km) / sum(elapsed_s / 3600.0) END AS avg_kmh
FROM per GROUP BY transportation_mode
"""


def distance_by_user_mode_year(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Kilometres per (user, mode, start year), with activity counts."""
    acts = distinct_activities(
        activities, "activity_id", "user_id", "transportation_mode", "start_date_time"
    ).where(F.col("start_date_time").isNotNull()).select(
        "activity_id",
        "user_id",
        F.coalesce(F.lower("transportation_mode"), F.lit("unknown")).alias("transportation_mode"),
        F.year("start_date_time").alias("year"),
    )
    lengths = activity_path_length(trackpoints.join(acts, "activity_id", "left_semi")).select(
        "activity_id", "distance_km"
    )
    per_act = acts.join(lengths, "activity_id", "left")
    return per_act.groupBy("user_id", "transportation_mode", "year").agg(
        F.count("*").alias("n_activities"),
        F.round(F.coalesce(F.sum("distance_km"), F.lit(0.0)), 3).alias("distance_km"),
    )


DISTANCE_BY_USER_MODE_YEAR_SQL = f"""
WITH a AS (SELECT DISTINCT activity_id, user_id, coalesce(lower(transportation_mode), 'unknown') AS transportation_mode,
                  year(start_date_time)::INT AS year
           FROM activities WHERE start_date_time IS NOT NULL)
SELECT a.user_id, a.transportation_mode, a.year, count(*)::BIGINT AS n_activities,
       round(coalesce(sum(s.distance_km), 0.0), 3) AS distance_km
FROM a LEFT JOIN ({ACTIVITY_PAIR_STATS_SQL}) s USING (activity_id)
GROUP BY 1, 2, 3
"""


def daily_distance_by_user(trackpoints: DataFrame, activities: DataFrame) -> DataFrame:
    """Kilometres per (user, calendar day of the later point)."""
    pairs = user_point_pairs(trackpoints, activities, columns=MOVES).where(
        F.col("distance_km").isNotNull() & F.col("date_time").isNotNull()
    )
    return pairs.groupBy("user_id", F.to_date("date_time").alias("day")).agg(
        F.count("*").alias("n_pairs"), F.sum("distance_km").alias("distance_km")
    )


DAILY_DISTANCE_BY_USER_SQL = f"""
SELECT user_id, date_time::DATE AS day, count(*)::BIGINT AS n_pairs, sum(distance_km) AS distance_km
FROM ({USER_PAIRS_SQL}) WHERE distance_km IS NOT NULL AND date_time IS NOT NULL GROUP BY 1, 2
"""


def user_first_last_seen(trackpoints: DataFrame, activities: DataFrame) -> DataFrame:
    """First and last point time, recording days and points of each user."""
    pts = points_with_user(trackpoints, activities, columns=TIMES).where(F.col("date_time").isNotNull())
    return pts.groupBy("user_id").agg(
        F.min("date_time").alias("first_seen"),
        F.max("date_time").alias("last_seen"),
        F.count_distinct(F.to_date("date_time")).alias("n_days"),
        F.count("*").alias("n_points"),
    )


USER_FIRST_LAST_SEEN_SQL = f"""
SELECT user_id, min(date_time) AS first_seen, max(date_time) AS last_seen,
       count(DISTINCT date_time::DATE)::BIGINT AS n_days, count(*)::BIGINT AS n_points
FROM ({POINTS_WITH_USER_SQL}) WHERE date_time IS NOT NULL GROUP BY user_id
"""


def user_bounding_boxes(trackpoints: DataFrame, activities: DataFrame) -> DataFrame:
    """Coordinate extent and point count of each user's located points."""
    pts = points_with_user(trackpoints, activities, columns=PLACES).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    return pts.groupBy("user_id").agg(
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.count("*").alias("n_points"),
    )


USER_BOUNDING_BOXES_SQL = f"""
SELECT user_id, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon,
       count(*)::BIGINT AS n_points
FROM ({POINTS_WITH_USER_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY user_id
"""


def invalid_altitude_share(trackpoints: DataFrame, activities: DataFrame) -> DataFrame:
    """Share of each user's points whose altitude is invalid or missing."""
    pts = points_with_user(trackpoints, activities, columns=ALTITUDES)
    bad = F.col("altitude").isNull() | (F.col("altitude") == INVALID_ALTITUDE)
    agg = pts.groupBy("user_id").agg(F.count("*").alias("n_points"), F.count(F.when(bad, 1)).alias("n_invalid"))
    return agg.select("*", (F.col("n_invalid") / F.col("n_points")).alias("share"))


INVALID_ALTITUDE_SHARE_SQL = f"""
SELECT user_id, count(*)::BIGINT AS n_points,
       count(CASE WHEN altitude IS NULL OR altitude = -777 THEN 1 END)::BIGINT AS n_invalid,
       count(CASE WHEN altitude IS NULL OR altitude = -777 THEN 1 END) / count(*) AS share
FROM ({POINTS_WITH_USER_SQL}) GROUP BY user_id
"""


def timestamp_anomalies(trackpoints: DataFrame) -> DataFrame:
    """Per activity: repeated and backward timestamps between consecutive points."""
    pairs = point_pairs(distinct_points(trackpoints, *TIMES)).where(
        F.col("prev_seq").isNotNull() & F.col("gap_s").isNotNull()
    )
    agg = pairs.groupBy("activity_id").agg(
        F.count(F.when(F.col("gap_s") == 0, 1)).alias("n_repeats"),
        F.count(F.when(F.col("gap_s") < 0, 1)).alias("n_backward"),
        F.min(F.when(F.col("gap_s") < 0, F.col("gap_s"))).alias("min_gap_s"),
    )
    return agg.where((F.col("n_repeats") + F.col("n_backward")) > 0)


TIMESTAMP_ANOMALIES_SQL = f"""
SELECT * FROM (
  SELECT activity_id, count(CASE WHEN gap_s = 0 THEN 1 END)::BIGINT AS n_repeats,
         count(CASE WHEN gap_s < 0 THEN 1 END)::BIGINT AS n_backward,
         min(CASE WHEN gap_s < 0 THEN gap_s END)::BIGINT AS min_gap_s
  FROM ({SEGMENTS_SQL}) WHERE gap_s IS NOT NULL GROUP BY activity_id)
WHERE n_repeats + n_backward > 0
"""


def split_at_gaps(trackpoints: DataFrame, min_gap_s: int = MIN_GAP_S) -> DataFrame:
    """Trips of each activity, split where consecutive points are at least
    ``min_gap_s`` apart. The trip number is a running count over the same
    per-activity window as the pairs, so no further shuffle is needed."""
    pairs = point_pairs(distinct_points(trackpoints, *MOVES))
    starts = F.coalesce(F.col("gap_s") >= min_gap_s, F.lit(False))
    running = trajectory_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tripped = pairs.select(
        "*", starts.alias("starts_trip"), (F.sum(starts.cast("int")).over(running) + 1).alias("trip_no")
    )
    return tripped.groupBy("activity_id", "trip_no").agg(
        F.min("seq").alias("start_seq"),
        F.max("seq").alias("end_seq"),
        F.count("*").alias("n_points"),
        F.min_by("date_time", "seq").alias("start_time"),
        F.max_by("date_time", "seq").alias("end_time"),
        F.coalesce(F.sum(F.when(~F.col("starts_trip"), F.col("distance_km"))), F.lit(0.0)).alias("distance_km"),
    ).select(
        "activity_id", F.col("trip_no").cast("int").alias("trip_no"), "start_seq", "end_seq", "n_points",
        "start_time", "end_time", "distance_km",
    )


SPLIT_AT_GAPS_SQL = f"""
WITH p AS (SELECT *, coalesce(gap_s >= 300, false) AS starts_trip FROM ({PAIRS_SQL})),
t AS (SELECT *, 1 + sum(starts_trip::INT) OVER (PARTITION BY activity_id ORDER BY seq
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no
      FROM p)
SELECT activity_id, trip_no::INT AS trip_no, min(seq) AS start_seq, max(seq) AS end_seq, count(*)::BIGINT AS n_points,
       arg_min(date_time, seq) AS start_time, arg_max(date_time, seq) AS end_time,
       coalesce(sum(CASE WHEN NOT starts_trip THEN distance_km END), 0.0) AS distance_km
FROM t GROUP BY activity_id, trip_no
"""
