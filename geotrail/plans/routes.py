"""Trips that follow the same route.

Two trips are alike if one can walk along both, never going back, and stay within
a distance of the other all the way (their discrete Fréchet distance). Such trips
start near each other, end near each other and fill about the same box, so only
trips that share a cube around both ends are looked at. Everyday ways share their
ends a thousand times over. There, each trip is first held against the smallest
of its ends, which puts most of them on one route; only trips that are still on
different routes are held against each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import cubes_around, space_km
from geotrail.operators.components import connected_components
from geotrail.plans.places import placed_stays
from geotrail.session import materialize

MAX_KM = 0.3


def trips(day_tracks: DataFrame) -> DataFrame:
    """``activity_id, start_seq, path`` of every trip between stays in different cells.

    ``path`` holds ``seq, lat, lon`` of the points from the last one of a stay to
    the first one of the next."""
    in_order = Window.partitionBy("activity_id").orderBy("stay_no")
    ways = placed_stays(day_tracks).withColumn("to", F.lead(F.struct("cell_lat", "cell_lon", "start_seq")).over(in_order)).where(
        (F.col("to.cell_lat") != F.col("cell_lat")) | (F.col("to.cell_lon") != F.col("cell_lon"))
    ).select("activity_id", F.col("end_seq").alias("first"), F.col("to.start_seq").alias("last"))
    points = day_tracks.dropna(subset=["lat", "lon", "date_time"]).select("activity_id", "seq", "lat", "lon").distinct()
    # trips of an activity share their end points at most, so a point is in two of them at most
    inside = points.join(ways, "activity_id").where(F.col("seq").between(F.col("first"), F.col("last")))
    return inside.groupBy("activity_id", F.col("first").alias("start_seq")).agg(F.sort_array(F.collect_list(F.struct("seq", "lat", "lon"))).alias("path"))


def alike(a: np.ndarray, b: np.ndarray, chord: float) -> bool:
    """Whether two paths through space can be walked within ``chord`` of each other."""
    reached = np.zeros(len(b) + 1, bool)
    reached[0] = True  # before both first points
    places = np.arange(len(b))
    for point in a:
        close = ((b - point) ** 2).sum(1) <= chord * chord
        entered = close & (reached[1:] | reached[:-1])
        # from there on along the other path, up to the next point that is too far
        along = np.maximum.accumulate(np.where(entered, places, -1)) > np.maximum.accumulate(np.where(close, -1, places))
        reached = np.concatenate([[False], along])
        if not along.any():
            return False
    return bool(reached[-1])


def _confirmed(chord: float):
    """Arrow task: the pairs whose paths are alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.asarray(path.values).reshape(-1, 3) for path in batch[c]] for c in ("path_a", "path_b")]
            yield batch.select(["src", "dst"]).filter(pa.array([alike(a, b, chord) for a, b in zip(*sides)], pa.bool_()))

    return run


def shared_routes(tracks: DataFrame, max_km: float = MAX_KM) -> DataFrame:
    """``activity_id, start_seq, route_activity_id, route_start_seq, n_tracks`` of every track.

    ``tracks`` are named by ``activity_id, start_seq``; ``path`` holds their points
    in order. Tracks within ``max_km`` of each other share a route, and so do
    those that others lead to. A route is named by its smallest track."""
    xyz = F.flatten(F.transform("path", lambda p: F.array(*space_km(p["lat"], p["lon"]))))
    ends = [F.element_at("path", i) for i in (1, -1)]
    key = [F.explode(cubes_around(p["lat"], p["lon"], 3 * max_km, max_km / 2)) for p in ends]
    axis = lambda i: F.transform("path", lambda p: space_km(p["lat"], p["lon"])[i])
    box = F.array(*[f(axis(i)) for i in range(3) for f in (F.array_min, F.array_max)])
    placed = materialize(tracks.select(F.struct("activity_id", "start_seq").alias("id"), "path", xyz.alias("xyz"), box.alias("box")))
    paths = placed.select("id", "xyz")
    keyed = placed.withColumn("cube_a", key[0]).withColumn("cube_b", key[1]).select("id", "box", "cube_a", "cube_b")
    hubs = keyed.groupBy("cube_a", "cube_b").agg(F.min("id").alias("hub"))
    shared = materialize(keyed.join(hubs, ["cube_a", "cube_b"]))

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda name, path: paths.select(F.col("id").alias(name), F.col("xyz").alias(path))
        chosen = pairs.join(side("src", "path_a"), "src").join(side("dst", "path_b"), "dst").select("src", "dst", "path_a", "path_b")
        kind = "struct<activity_id: bigint, start_seq: int>"
        # a great circle's chord, a little longer for rounding
        return materialize(chosen.mapInArrow(_confirmed(2 * 6371.0088 * np.sin(max_km / 2 / 6371.0088) * (1 + 1e-12)), f"src {kind}, dst {kind}"))

    links = confirmed(shared.where("id != hub").select(F.col("hub").alias("src"), F.col("id").alias("dst")).distinct())
    routes = connected_components(links)
    known = shared.join(routes, shared.id == routes.vertex, "left").select("id", "box", "cube_a", "cube_b", F.coalesce("component", "id").alias("route"))
    a, b = known.alias("a"), known.alias("b")
    apart = F.array_max(F.zip_with("a.box", "b.box", lambda x, y: F.abs(x - y)))
    rest = a.join(b, [F.col("a.cube_a") == F.col("b.cube_a"), F.col("a.cube_b") == F.col("b.cube_b"), F.col("a.id") < F.col("b.id"), F.col("a.route") != F.col("b.route"), apart <= max_km])
    more = confirmed(rest.select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")).distinct())
    final = connected_components(links.unionByName(more)) if not more.isEmpty() else routes
    named = placed.select("id").join(final, F.col("id") == F.col("vertex"), "left").select("id", F.coalesce("component", "id").alias("route"))
    sizes = named.groupBy("route").agg(F.count("*").alias("n_tracks"))
    return named.join(sizes, "route").select(
        "id.*", F.col("route.activity_id").alias("route_activity_id"), F.col("route.start_seq").alias("route_start_seq"), "n_tracks"
    )


def similar_tracks(day_tracks: DataFrame, max_km: float = MAX_KM) -> DataFrame:
    """The trips of day-long logs by the route that they follow."""
    return shared_routes(trips(day_tracks), max_km)
