"""Sequences of places that people visit in the same order on several days.

Routes grow by one place at a time. Of each activity that follows a route, only
the earliest visit that completes it is kept: whatever can follow the route in
that activity comes after it. Routes with too few activities are left out before
they grow, since no longer route has more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.plans.places import placed_stays
from geotrail.session import materialize

MIN_SUPPORT = 3


def place_visits(day_tracks: DataFrame) -> DataFrame:
    """``user_id, activity_id, pos, place`` of every visit; stays in the same cell one after the other are one visit."""
    in_order = Window.partitionBy("activity_id").orderBy("stay_no")
    stays = placed_stays(day_tracks).withColumn("place", F.concat_ws(",", "cell_lat", "cell_lon"))
    return stays.withColumn("before", F.lag("place").over(in_order)).where("before IS NULL OR before != place").select(
        "user_id", "activity_id", F.col("stay_no").alias("pos"), "place"
    )


def routes_of_visits(visits: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """``route, n_places, n_activities, n_users`` of every route of two or more places.

    An activity follows a route if it visits its places in this order, whatever
    lies between, and counts once. A place may occur in a route again."""
    visits = materialize(visits)

    def frequent(followed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The routes with enough activities, and these activities."""
        counts = materialize(
            followed.groupBy("route").agg(F.count("*").alias("n_activities"), F.count_distinct("user_id").alias("n_users"))
            .where(F.col("n_activities") >= min_support)
        )
        return counts, followed.join(counts, "route", "left_semi")

    first = materialize(visits.groupBy(F.col("place").alias("route"), "activity_id", "user_id").agg(F.min("pos").alias("pos")))
    places, followed = frequent(first)
    following = materialize(visits.join(places, F.col("place") == F.col("route"), "left_semi")).select(
        "activity_id", "place", F.col("pos").alias("next")
    )
    found, n = [places.limit(0).withColumn("n_places", F.lit(0))], 1
    while not places.isEmpty():
        n += 1
        longer = followed.join(following, "activity_id").where("next > pos")
        followed = materialize(
            longer.groupBy(F.concat_ws(" > ", "route", "place").alias("route"), "activity_id", "user_id").agg(F.min("next").alias("pos"))
        )
        places, followed = frequent(followed)
        found.append(places.withColumn("n_places", F.lit(n)))
    return reduce(DataFrame.unionByName, found).select("route", "n_places", "n_activities", "n_users")


def frequent_routes(day_tracks: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Routes over the places where day-long logs stay, that at least ``min_support`` activities follow."""
    return routes_of_visits(place_visits(day_tracks), min_support)
