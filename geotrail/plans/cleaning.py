"""Trackpoints made ready for analysis: cleaned of unusable readings, or reduced to their shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import haversine_km
from geotrail.functions.time import exact_seconds
from geotrail.plans.simplification import simplify_group
from geotrail.schema import INVALID_ALTITUDE
from geotrail.session import materialize
from geotrail.sources.tables import distinct_points

MAX_KMH = 1000.0
TOLERANCE_M = 10.0


def judged_points(trackpoints: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Every distinct point with the rule that removes it (``removed_by``), or null.

    The rules, one after the other: ``incomplete`` (no position or time),
    ``time_order`` (not later than every earlier complete point) and ``jump``
    (faster than ``max_kmh`` both from the point before and to the point after,
    among those that the first two rules leave)."""
    columns = ("user_id", "activity_id", "seq", "lat", "lon", "altitude", "date_time")
    points = distinct_points(trackpoints, *[c for c in columns if c in trackpoints.columns])
    complete = F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("date_time").isNotNull()
    earlier = Window.partitionBy("activity_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(complete, F.col("date_time"))).over(earlier)
    first_rules = points.withColumn("latest", latest).withColumn(
        "removed_by", F.when(~complete, "incomplete").when(F.col("date_time") <= F.col("latest"), "time_order")
    )

    # all windows share one order, so the points are sorted once
    here = F.struct("lat", "lon", "date_time")
    beside = lambda side: F.expr(f"{side}(here) IGNORE NULLS OVER (PARTITION BY activity_id ORDER BY seq)")

    def too_fast(a: Column, b: Column) -> Column:
        hours = (exact_seconds(b["date_time"]) - exact_seconds(a["date_time"])) / 3600
        return haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]) > hours * max_kmh

    left = first_rules.withColumn("here", F.when(F.col("removed_by").isNull(), here))
    around = left.select("*", beside("lag").alias("before"), beside("lead").alias("after"))
    jump = too_fast(F.col("before"), F.col("here")) & too_fast(F.col("here"), F.col("after"))
    return around.withColumn("removed_by", F.coalesce("removed_by", F.when(jump, "jump"))).drop("latest", "here", "before", "after")


def clean_trackpoints(trackpoints: DataFrame, output_root: str, max_kmh: float = MAX_KMH) -> DataFrame:
    """Write the points that no rule removes to ``clean_trackpoints.parquet`` and
    the others, with their rule, to ``removed_trackpoints.parquet``; return the former.

    An invalid altitude becomes null; the point stays."""
    judged = materialize(judged_points(trackpoints, max_kmh))
    root = output_root.rstrip("/")
    judged.where("removed_by IS NOT NULL").write.parquet(f"{root}/removed_trackpoints.parquet")
    clean = judged.where("removed_by IS NULL").drop("removed_by")
    clean.withColumn("altitude", F.nullif("altitude", F.lit(INVALID_ALTITUDE))).write.parquet(f"{root}/clean_trackpoints.parquet")
    return trackpoints.sparkSession.read.parquet(f"{root}/clean_trackpoints.parquet")


def simplify_tracks(trackpoints: DataFrame, tolerance_m: float = TOLERANCE_M) -> DataFrame:
    """The points of each activity that keep its shape within ``tolerance_m`` metres.

    Points without a position are left out. An activity is one task's work; the load bounds its size."""
    points = distinct_points(trackpoints, "activity_id", "seq", "lat", "lon").dropna(subset=["lat", "lon"])
    return points.groupBy("activity_id").applyInPandas(
        simplify_group(float(tolerance_m)), "activity_id long, seq int, lat double, lon double"
    )
