"""Points joined to their activities, and activity selections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.sources.tables import distinct_activities, distinct_points


def points_with_user(
    trackpoints: DataFrame, activities: DataFrame, *extra: str, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Trackpoints of known activities, one row per (activity_id, seq), with
    the owning user taken from activities (not the point's own copy).

    ``extra`` names further activity columns to carry along, such as
    ``transportation_mode``; ``columns`` names the point columns to keep
    (activity_id and seq included), by default all analysed ones. Points are de-duplicated first, on their numeric
    columns only, after one exchange on activity_id; the join (broadcast when
    the activities are small, sort-merge otherwise) keeps that partitioning,
    so a per-activity window that follows needs no further shuffle.
    """
    acts = distinct_activities(activities, "activity_id", "user_id", *extra)
    return distinct_points(trackpoints, *(columns or ())).join(acts, "activity_id", "inner")


def selected_activity_ids(
    activities: DataFrame, user_id: str | None = None, mode: str | None = None, year: int | None = None
) -> DataFrame:
    """Distinct activity ids of one user, in one mode (ignoring case), and
    optionally starting in one calendar year."""
    cond = F.lit(True)
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    if mode is not None:
        cond = cond & (F.lower(F.col("transportation_mode")) == F.lit(mode.lower()))
    if year is not None:
        cond = cond & (F.year("start_date_time") == F.lit(year))
    return activities.where(cond).select("activity_id").distinct()
