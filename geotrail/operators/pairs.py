"""Consecutive point pairs within an activity.

A point's predecessor is the point of the same activity with the next smaller
``seq``; order is by ``seq`` (file order), never by time. All pair measures
come from one window partitioned by activity and ordered by ``seq``, so the
points are shuffled and sorted once however many measures are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import haversine_km
from geotrail.functions.time import seconds_between
from geotrail.schema import EARTH_RADIUS_KM, INVALID_ALTITUDE
from geotrail.sources.tables import distinct_points

def trajectory_window():
    """Points of one activity in file order."""
    return Window.partitionBy("activity_id").orderBy("seq")


def point_pairs(points: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Every point with its predecessor's measures.

    ``points`` must hold one row per (activity_id, seq). Adds ``prev_seq`` and,
    for the columns present, ``distance_km`` (great-circle distance to the
    predecessor, null if either end lacks coordinates; needs lat and lon),
    ``altitude_delta`` (null if either reading is null or invalid, so an
    invalid reading breaks the chain; needs altitude) and ``gap_s`` (signed
    seconds since the predecessor; needs date_time). Callers shuffle only the
    columns their question needs. The first point of an activity has a null
    ``prev_seq`` and null measures.
    """
    w = trajectory_window()
    cols = set(points.columns)
    lagged = [c for c in ("lat", "lon", "altitude", "date_time") if c in cols]
    with_prev = points.select(
        "*", F.lag("seq").over(w).alias("prev_seq"), *[F.lag(c).over(w).alias(f"_prev_{c}") for c in lagged]
    )
    measures = []
    if {"lat", "lon"} <= cols:
        measures.append(
            haversine_km(F.col("_prev_lat"), F.col("_prev_lon"), F.col("lat"), F.col("lon"), radius_km).alias(
                "distance_km"
            )
        )
    if "altitude" in cols:
        valid = (
            F.col("altitude").isNotNull()
            & F.col("_prev_altitude").isNotNull()
            & (F.col("altitude") != INVALID_ALTITUDE)
            & (F.col("_prev_altitude") != INVALID_ALTITUDE)
        )
        measures.append(F.when(valid, F.col("altitude") - F.col("_prev_altitude")).cast("int").alias("altitude_delta"))
    if "date_time" in cols:
        measures.append(seconds_between(F.col("_prev_date_time"), F.col("date_time")).alias("gap_s"))
    return with_prev.select(*[c for c in with_prev.columns if not c.startswith("_prev")], *measures)


def segments(trackpoints: DataFrame) -> DataFrame:
    """One row per point that has a predecessor: the pair's distance, altitude
    change and time gap."""
    pairs = point_pairs(distinct_points(trackpoints))
    return pairs.where(F.col("prev_seq").isNotNull()).select(
        "activity_id", "seq", "prev_seq", "distance_km", "altitude_delta", "gap_s"
    )
