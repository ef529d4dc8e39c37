"""Positions at each whole minute, so that tracks recorded at different rates can be compared and joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.time import exact_seconds, from_epoch_seconds
from geotrail.operators.pairs import trajectory_window
from geotrail.plans.cleaning import MAX_KMH, judged_points
from geotrail.schema import MIN_GAP_S


def resampled_tracks(trackpoints: DataFrame, min_gap_s: int = MIN_GAP_S, max_kmh: float = MAX_KMH) -> DataFrame:
    """``user_id, activity_id, minute, lat, lon``: where each activity was at every whole minute.

    Unusable points are left out as :func:`geotrail.plans.cleaning.judged_points`
    has it. Between two points less than ``min_gap_s`` apart the position
    follows the time passed, along the shorter way round the globe; inside a
    longer gap there is no row. The user is that of the point at or before the
    minute.
    """
    points = judged_points(trackpoints.drop("altitude"), max_kmh).where("removed_by IS NULL")
    here = F.struct(exact_seconds("date_time").alias("s"), "lat", "lon")
    pairs = points.select("user_id", "activity_id", here.alias("a"), F.lead(here).over(trajectory_window()).alias("b"))
    first, step = F.ceil(F.col("a.s") / 60) * 60, F.lit(60).cast("bigint")
    # without a point soon after, only a point right on the minute counts
    last = F.when(F.col("b.s") - F.col("a.s") < min_gap_s, F.ceil(F.col("b.s") / 60) * 60 - 60).otherwise(F.floor(F.col("a.s") / 60) * 60)
    minutes = pairs.withColumn("minute", F.explode(F.when(first <= last, F.sequence(first, last, step))))
    passed = F.when(F.col("minute") > F.col("a.s"), (F.col("minute") - F.col("a.s")) / (F.col("b.s") - F.col("a.s"))).otherwise(0.0)
    between = lambda start, way: F.when(passed > 0, start + passed * way).otherwise(start)
    east = F.col("b.lon") - F.col("a.lon")
    lon = between(F.col("a.lon"), F.when(east > 180, east - 360).when(east < -180, east + 360).otherwise(east))
    return minutes.select(
        "user_id", "activity_id", from_epoch_seconds("minute").alias("minute"), between(F.col("a.lat"), F.col("b.lat") - F.col("a.lat")).alias("lat"),
        F.when(lon > 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon).alias("lon"),
    )
