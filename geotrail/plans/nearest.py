"""The places nearest to where activities start, however far away.

Space is cut into cubes, large ones first. Each cube that holds starts looks at the
cubes that hold places and drops those that can't hold one of the nearest of any
start in it: nearer cubes hold enough already. What is left is cut into smaller
cubes, until places themselves are compared. Starts far from everything thus look
at the rim of a city, not at all places in it, and those in the city at a few
streets; many starts in one street look only once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import cube, haversine_km
from geotrail.plans.places import placed_stays
from geotrail.session import stored

#: Edges of the cubes in km; each is a whole number of the next.
EDGES = (4096.0, 1024.0, 256.0, 64.0, 16.0, 4.0, 1.0, 0.25)
SLACK_KM = 1e-6  # more than rounding can do


def activity_starts(trackpoints: DataFrame) -> DataFrame:
    """``activity_id, lat, lon`` of each activity's first point that has a position."""
    first = F.min(F.struct("seq", "lat", "lon")).alias("p")
    return trackpoints.dropna(subset=["lat", "lon"]).groupBy("activity_id").agg(first).select("activity_id", "p.lat", "p.lon")


def stay_places(day_tracks: DataFrame) -> DataFrame:
    """``cell_lat, cell_lon`` of every cell where somebody stayed."""
    return placed_stays(day_tracks).select("cell_lat", "cell_lon").distinct()


def nearest_places(starts: DataFrame, places: DataFrame, k: int = 3) -> DataFrame:
    """``activity_id, place_rank, cell_lat, cell_lon, distance_km``: the ``k`` places nearest to each start.

    ``starts`` has one row per ``activity_id`` with ``lat, lon``; ``places`` are
    grid cells without repetition. Of places equally far the smallest cell comes
    first. With fewer than ``k`` places, all are returned."""
    cubes = lambda lat, lon, of: [cube(lat, lon, e).alias(f"{of}_{i}") for i, e in enumerate(EDGES)]
    places = stored(places.select("cell_lat", "cell_lon", *cubes(F.col("cell_lat") / 1000, F.col("cell_lon") / 1000, "place")), "places")
    starts = stored(starts.select("activity_id", "lat", "lon", *cubes(F.col("lat"), F.col("lon"), "start")), "starts")
    left = None
    for i, edge in enumerate(EDGES):
        start, place = f"start_{i}", f"place_{i}"
        if left is None:  # the globe touches about a hundred of the largest cubes
            found = starts.select(start).distinct().crossJoin(F.broadcast(places.groupBy(place).agg(F.count("*").alias("n"))))
        else:
            found = left.join(starts.select(f"start_{i - 1}", start).distinct(), f"start_{i - 1}").join(
                places.groupBy(f"place_{i - 1}", place).agg(F.count("*").alias("n")), f"place_{i - 1}"
            )
        of_start = Window.partitionBy(start)
        km = edge * F.sqrt(reduce(lambda a, b: a + b, [F.pow(F.col(f"{start}.{c}") - F.col(f"{place}.{c}"), 2) for c in "xyz"]))
        # the nearest cubes with k places together reach so far; what lies in two cubes is
        # nearer or farther than their centres by half of each one's longest way at most
        enough = F.sum("n").over(of_start.orderBy("km").rangeBetween(Window.unboundedPreceding, 0)) >= k
        reach = F.min(F.when(F.col("enough"), F.col("km"))).over(of_start) + 2 * 3**0.5 * edge + SLACK_KM
        left = found.withColumn("km", km).withColumn("enough", enough).withColumn("reach", reach).where("reach IS NULL OR km <= reach").select(start, place)
    near = left.join(places.select("cell_lat", "cell_lon", place), place).groupBy(start).agg(F.collect_list(F.struct("cell_lat", "cell_lon")).alias("near"))
    km = lambda p: haversine_km(F.col("lat"), F.col("lon"), p["cell_lat"] / 1000, p["cell_lon"] / 1000)
    by_distance = F.array_sort(F.transform("near", lambda p: F.struct(km(p).alias("distance_km"), p["cell_lat"].alias("cell_lat"), p["cell_lon"].alias("cell_lon"))))
    ranked = starts.select("activity_id", "lat", "lon", start).join(near, start).select("activity_id", F.posexplode(F.slice(by_distance, 1, k)).alias("at", "p"))
    return ranked.select("activity_id", (F.col("at") + 1).alias("place_rank"), "p.cell_lat", "p.cell_lon", "p.distance_km")
