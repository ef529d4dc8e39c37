"""Analyses over the users and activities tables.

Rows stored twice count once: every count is over distinct keys. Modes are
compared and grouped lower-cased, so 'Bus' and 'bus' are one mode. Rankings
break ties by the key ascending so that results are deterministic.

The ``*_SQL`` constants state the same results in plain SQL over tables named
``users`` and ``activities``; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.time import seconds_between
from geotrail.sources.tables import distinct_activities, distinct_users

def lower_mode():
    """The activity's mode, lower-cased."""
    return F.lower(F.col("transportation_mode"))


def _counted(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), F.col("n").cast("bigint").alias("n_rows"))


def table_counts(users: DataFrame, activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Rows per table, counting distinct keys; orphans count."""
    u = users.agg(F.count_distinct("user_id").alias("n"))
    a = activities.agg(F.count_distinct("activity_id").alias("n"))
    t = trackpoints.agg(F.count_distinct("activity_id", "seq").alias("n"))
    return _counted(u, "users").unionByName(_counted(a, "activities")).unionByName(_counted(t, "trackpoints"))


TABLE_COUNTS_SQL = """
SELECT 'users' AS table_name, count(DISTINCT user_id)::BIGINT AS n_rows FROM users
UNION ALL
SELECT 'activities', count(DISTINCT activity_id)::BIGINT FROM activities
UNION ALL
SELECT 'trackpoints', count(*)::BIGINT FROM (SELECT DISTINCT activity_id, seq FROM trackpoints)
"""


def avg_activities_per_user(users: DataFrame, activities: DataFrame) -> DataFrame:
    """Distinct activities divided by distinct users (null when there are no users)."""
    ids = activities.select(F.col("activity_id"), F.lit(None).cast("string").alias("user_id")).unionByName(
        users.select(F.lit(None).cast("bigint").alias("activity_id"), F.col("user_id"))
    )
    counts = ids.agg(
        F.count_distinct("activity_id").alias("n_activities"), F.count_distinct("user_id").alias("n_users")
    )
    return counts.select(
        F.try_divide(F.col("n_activities").cast("double"), F.col("n_users")).alias("avg_activities")
    )


AVG_ACTIVITIES_PER_USER_SQL = """
SELECT CASE WHEN u.n = 0 THEN NULL ELSE a.n::DOUBLE / u.n END AS avg_activities
FROM (SELECT count(DISTINCT activity_id) AS n FROM activities) a,
     (SELECT count(DISTINCT user_id) AS n FROM users) u
"""


def activity_counts_by_user(activities: DataFrame) -> DataFrame:
    """Distinct activities per activities.user_id."""
    return distinct_activities(activities, "activity_id", "user_id").groupBy("user_id").agg(F.count("*").alias("n_activities"))


def top_users_by_activities(activities: DataFrame, k: int = 20) -> DataFrame:
    """The k users with the most activities; ties by user_id as text."""
    return activity_counts_by_user(activities).orderBy(F.desc("n_activities"), F.asc("user_id")).limit(k)


TOP_USERS_BY_ACTIVITIES_SQL = """
SELECT user_id, count(DISTINCT activity_id)::BIGINT AS n_activities
FROM activities GROUP BY user_id
ORDER BY n_activities DESC, user_id ASC LIMIT 20
"""


def users_by_mode(activities: DataFrame, mode: str = "taxi") -> DataFrame:
    """Users with at least one activity in ``mode`` (case ignored)."""
    return activities.where(lower_mode() == F.lit(mode.lower())).select("user_id").distinct()


USERS_BY_MODE_SQL = """
SELECT DISTINCT user_id FROM activities WHERE lower(transportation_mode) = 'taxi'
"""


def mode_counts(activities: DataFrame) -> DataFrame:
    """Distinct activities per lower-cased, non-null mode."""
    return (
        distinct_activities(activities, "activity_id", "transportation_mode")
        .where(F.col("transportation_mode").isNotNull())
        .groupBy(lower_mode().alias("transportation_mode"))
        .agg(F.count("*").alias("n_activities"))
    )


MODE_COUNTS_SQL = """
SELECT lower(transportation_mode) AS transportation_mode, count(DISTINCT activity_id)::BIGINT AS n_activities
FROM activities WHERE transportation_mode IS NOT NULL GROUP BY 1
"""


def mode_counts_by_user(activities: DataFrame) -> DataFrame:
    """Distinct activities per (user, lower-cased mode), modes present only."""
    return (
        distinct_activities(activities, "activity_id", "user_id", "transportation_mode")
        .where(F.col("transportation_mode").isNotNull())
        .groupBy("user_id", lower_mode().alias("transportation_mode"))
        .agg(F.count("*").alias("n_activities"))
    )


MODE_COUNTS_BY_USER_SQL = """
SELECT user_id, lower(transportation_mode) AS transportation_mode,
       count(DISTINCT activity_id)::BIGINT AS n_activities
FROM activities WHERE transportation_mode IS NOT NULL GROUP BY 1, 2
"""


def activities_by_year(activities: DataFrame) -> DataFrame:
    """Distinct activities per calendar year of the start."""
    return (
        distinct_activities(activities, "activity_id", "start_date_time")
        .where(F.col("start_date_time").isNotNull())
        .groupBy(F.year("start_date_time").alias("year"))
        .agg(F.count("*").alias("n_activities"))
    )


ACTIVITIES_BY_YEAR_SQL = """
SELECT year(start_date_time)::INT AS year, count(DISTINCT activity_id)::BIGINT AS n_activities
FROM activities WHERE start_date_time IS NOT NULL GROUP BY 1
"""


def busiest_year(activities: DataFrame) -> DataFrame:
    """The start year with the most activities; ties go to the smaller year."""
    return activities_by_year(activities).orderBy(F.desc("n_activities"), F.asc("year")).limit(1)


BUSIEST_YEAR_SQL = """
SELECT year(start_date_time)::INT AS year, count(DISTINCT activity_id)::BIGINT AS n_activities
FROM activities WHERE start_date_time IS NOT NULL GROUP BY 1
ORDER BY n_activities DESC, year ASC LIMIT 1
"""


def activity_durations(activities: DataFrame) -> DataFrame:
    """Signed duration of every activity from its stored start and end."""
    duration = seconds_between("start_date_time", "end_date_time")
    acts = distinct_activities(activities, "activity_id", "user_id", "start_date_time", "end_date_time")
    return acts.select(
        "activity_id",
        "user_id",
        F.year("start_date_time").alias("year"),
        duration.alias("duration_s"),
        F.floor(duration / F.lit(3600)).cast("bigint").alias("whole_hours"),
    )


ACTIVITY_DURATIONS_SQL = """
SELECT activity_id, user_id, year(start_date_time)::INT AS year,
       date_diff('second', start_date_time, end_date_time)::BIGINT AS duration_s,
       floor(date_diff('second', start_date_time, end_date_time) / 3600)::BIGINT AS whole_hours
FROM (SELECT DISTINCT * FROM activities)
"""


def hours_by_year(activities: DataFrame) -> DataFrame:
    """Recorded seconds per start year, with the hours-modulo-a-day figure
    (the total taken modulo 24 hours, then whole hours) and total hours."""
    acts = distinct_activities(activities, "activity_id", "start_date_time", "end_date_time").where(
        F.col("start_date_time").isNotNull() & F.col("end_date_time").isNotNull()
    )
    totals = acts.groupBy(F.year("start_date_time").alias("year")).agg(
        F.sum(seconds_between("start_date_time", "end_date_time")).cast("bigint").alias("total_seconds")
    )
    return totals.select(
        "year",
        "total_seconds",
        F.expr("pmod(total_seconds, 86400) div 3600").cast("int").alias("hours_mod_day"),
        F.expr("(total_seconds - pmod(total_seconds, 3600)) div 3600").cast("bigint").alias("total_hours"),
    )


HOURS_BY_YEAR_SQL = """
WITH t AS (
  SELECT year(start_date_time)::INT AS year,
         sum(date_diff('second', start_date_time, end_date_time))::BIGINT AS total_seconds
  FROM (SELECT DISTINCT * FROM activities)
  WHERE start_date_time IS NOT NULL AND end_date_time IS NOT NULL
  GROUP BY 1)
SELECT year, total_seconds,
       (((total_seconds % 86400) + 86400) % 86400 // 3600)::INT AS hours_mod_day,
       floor(total_seconds / 3600)::BIGINT AS total_hours
FROM t
"""


def top_year_by_hours(activities: DataFrame) -> DataFrame:
    """The year with the largest hours-modulo-a-day figure; ties to the smaller year."""
    return (
        hours_by_year(activities)
        .orderBy(F.desc("hours_mod_day"), F.asc("year"))
        .limit(1)
        .select("year", "hours_mod_day")
    )


def top_year_by_total_hours(activities: DataFrame) -> DataFrame:
    """The year with the most recorded seconds; ties to the smaller year."""
    return (
        hours_by_year(activities)
        .orderBy(F.desc("total_seconds"), F.asc("year"))
        .limit(1)
        .select("year", "total_hours")
    )


TOP_YEAR_BY_HOURS_SQL = f"""
SELECT year, hours_mod_day FROM ({HOURS_BY_YEAR_SQL}) ORDER BY hours_mod_day DESC, year ASC LIMIT 1
"""

TOP_YEAR_BY_TOTAL_HOURS_SQL = f"""
SELECT year, total_hours FROM ({HOURS_BY_YEAR_SQL}) ORDER BY total_seconds DESC, year ASC LIMIT 1
"""


def most_used_mode(activities: DataFrame) -> DataFrame:
    """Each user's commonest lower-cased mode; ties go to the first mode
    alphabetically. The pick is an aggregate (minimum of (-count, mode)), so
    no per-user window is needed."""
    counts = mode_counts_by_user(activities)
    best = counts.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n_activities")).alias("neg_n"), F.col("transportation_mode"))).alias("best")
    )
    return best.select("user_id", F.col("best.transportation_mode").alias("transportation_mode"))


MOST_USED_MODE_SQL = """
SELECT user_id, arg_min(transportation_mode, (-n, transportation_mode)) AS transportation_mode
FROM (SELECT user_id, lower(transportation_mode) AS transportation_mode, count(DISTINCT activity_id) AS n
      FROM activities WHERE transportation_mode IS NOT NULL GROUP BY 1, 2)
GROUP BY user_id
"""


def activities_per_user(users: DataFrame, activities: DataFrame) -> DataFrame:
    """Activities of every user known from either table, 0 for none."""
    known = users.select("user_id").distinct().withColumn("in_users", F.lit(True))
    counts = activity_counts_by_user(activities)
    return known.join(counts, "user_id", "full").select(
        "user_id",
        F.coalesce("n_activities", F.lit(0)).cast("bigint").alias("n_activities"),
        F.coalesce("in_users", F.lit(False)).alias("in_users"),
    )


ACTIVITIES_PER_USER_SQL = """
SELECT coalesce(u.user_id, a.user_id) AS user_id, coalesce(a.n, 0)::BIGINT AS n_activities,
       u.user_id IS NOT NULL AS in_users
FROM (SELECT DISTINCT user_id FROM users) u
FULL JOIN (SELECT user_id, count(DISTINCT activity_id) AS n FROM activities GROUP BY 1) a
  ON u.user_id = a.user_id
"""


def monthly_activity_counts(activities: DataFrame) -> DataFrame:
    """Activities, users and recorded seconds per (year, month) of the start."""
    acts = distinct_activities(activities, "activity_id", "user_id", "start_date_time", "end_date_time").where(F.col("start_date_time").isNotNull())
    return acts.groupBy(
        F.year("start_date_time").alias("year"), F.month("start_date_time").alias("month")
    ).agg(
        F.count("*").alias("n_activities"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum(seconds_between("start_date_time", "end_date_time")).cast("bigint").alias("total_seconds"),
    )


MONTHLY_ACTIVITY_COUNTS_SQL = """
SELECT year(start_date_time)::INT AS year, month(start_date_time)::INT AS month,
       count(DISTINCT activity_id)::BIGINT AS n_activities, count(DISTINCT user_id)::BIGINT AS n_users,
       sum(date_diff('second', start_date_time, end_date_time))::BIGINT AS total_seconds
FROM (SELECT DISTINCT * FROM activities) WHERE start_date_time IS NOT NULL GROUP BY 1, 2
"""


def hourly_start_histogram(activities: DataFrame) -> DataFrame:
    """Activities per (mode, hour of start); unknown modes as 'unknown'."""
    acts = distinct_activities(activities, "activity_id", "transportation_mode", "start_date_time").where(F.col("start_date_time").isNotNull())
    return acts.groupBy(
        F.coalesce(lower_mode(), F.lit("unknown")).alias("transportation_mode"),
        F.hour("start_date_time").alias("hour"),
    ).agg(F.count("*").alias("n_activities"))


HOURLY_START_HISTOGRAM_SQL = """
SELECT coalesce(lower(transportation_mode), 'unknown') AS transportation_mode,
       hour(start_date_time)::INT AS hour, count(DISTINCT activity_id)::BIGINT AS n_activities
FROM activities WHERE start_date_time IS NOT NULL GROUP BY 1, 2
"""


def label_coverage(users: DataFrame, activities: DataFrame) -> DataFrame:
    """Per user of activities: its flag, activities, and how many carry a mode."""
    per_user = (
        distinct_activities(activities, "activity_id", "user_id", "transportation_mode")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_activities"),
            F.count("transportation_mode").alias("n_labeled"),
        )
    )
    flags = distinct_users(users, "user_id", "has_labels")
    return per_user.join(flags, "user_id", "left").select(
        "user_id",
        "has_labels",
        "n_activities",
        "n_labeled",
        (F.col("n_labeled") / F.col("n_activities")).alias("share"),
    )


LABEL_COVERAGE_SQL = """
SELECT a.user_id, u.has_labels, a.n_activities::BIGINT AS n_activities, a.n_labeled::BIGINT AS n_labeled,
       a.n_labeled / a.n_activities AS share
FROM (SELECT user_id, count(*) AS n_activities, count(transportation_mode) AS n_labeled
      FROM (SELECT DISTINCT * FROM activities) GROUP BY 1) a
LEFT JOIN (SELECT DISTINCT user_id, has_labels FROM users) u ON a.user_id = u.user_id
"""
