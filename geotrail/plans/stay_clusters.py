"""Places as dense clusters of stays, whatever grid one would lay over them.

A stay with enough others around it is a core; cores near each other belong
together, and so do the stays at their edge. Many stays are at the same few
places, so pairs of stays are avoided wherever a cube of space settles the
matter. Cubes are so small that all stays in one are near each other: a cube with
enough stays has cores only, and all cores of a cube belong together. Only the
few stays of the other cubes are held against those around them. Two cubes belong
together if a core of one is near a core of the other; that is found by comparing
one core of each, and smaller and smaller parts of both as long as it could be
either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geo import cube, cubes_around, haversine_km
from geotrail.operators.components import connected_components
from geotrail.plans.places import placed_stays
from geotrail.session import materialize

CLUSTER_KM = 0.2
MIN_STAYS = 5
EDGE = 0.55  # of the distance; the cube's longest way is 0.953 of it
PARTS = 4  # into which an edge is cut


def _touching(cores: DataFrame, near_km: float) -> DataFrame:
    """Pairs of cubes ``src, dst`` that have two cores no further apart than ``near_km``."""
    edge = EDGE * near_km
    place = F.struct("lat", "lon")

    def parts(rows: DataFrame, size: float) -> DataFrame:
        """One place in each part of a cube, and whether all cores of the part are there."""
        grouped = rows.groupBy("cube", cube(F.col("lat"), F.col("lon"), size).alias("part"))
        return grouped.agg(F.min(place).alias("p"), (F.min(place) == F.max(place)).alias("single"))

    whole = parts(cores, edge)
    side = lambda cube, part, p, one: [F.col("cube").alias(cube), F.col("part").alias(part), F.col("p").alias(p), F.col("single").alias(one)]
    box = F.explode(cubes_around(F.col("p.lat"), F.col("p.lon"), edge, near_km + 2 * edge)).alias("dst")
    pairs = whole.select(*side("src", "part_a", "a", "one_a"), box).join(whole.select(*side("dst", "part_b", "b", "one_b")), "dst").where("src < dst")
    found = None
    while True:
        apart = haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
        judged = pairs.withColumn("km", apart).where(F.col("km") <= near_km + 3.5 * edge).checkpoint()
        near = judged.where(F.col("km") <= near_km).select("src", "dst").distinct()
        found = near if found is None else found.unionByName(near)
        unsure = judged.where(~(F.col("one_a") & F.col("one_b"))).join(near, ["src", "dst"], "left_anti")
        unsure = unsure.select("src", "dst", F.col("part_a").alias("in_a"), F.col("part_b").alias("in_b")).checkpoint()
        if unsure.isEmpty():
            return found
        # the same pairs by the parts of their parts
        size = edge / PARTS
        left = cores.join(unsure.select(F.explode(F.array("src", "dst")).alias("cube")).distinct(), "cube", "left_semi")
        inner = parts(left, size).withColumn("outer", cube(F.col("p.lat"), F.col("p.lon"), edge)).checkpoint()
        part_of = lambda *names: inner.select(*side(*names), F.col("outer").alias(f"in_{names[2]}"))
        pairs = unsure.join(part_of("src", "part_a", "a", "one_a"), ["src", "in_a"]).join(part_of("dst", "part_b", "b", "one_b"), ["dst", "in_b"])
        edge = size


def cluster_stays(stays: DataFrame, cluster_km: float = CLUSTER_KM, min_stays: int = MIN_STAYS) -> DataFrame:
    """``activity_id, start_seq, lat, lon, role, cluster_activity_id, cluster_start_seq`` of every stay.

    ``stays`` are named by ``activity_id, start_seq``. A ``core`` has at least
    ``min_stays`` stays no further than ``cluster_km`` away, itself included. A
    ``border`` stay is near a core and goes with the nearest (of equally near
    ones the smallest); it never joins two clusters. The rest is ``noise``. A
    cluster is named by its smallest core.
    """
    edge = EDGE * cluster_km
    id = F.struct("activity_id", "start_seq")
    placed = materialize(stays.select("activity_id", "start_seq", "lat", "lon", cube(F.col("lat"), F.col("lon"), edge).alias("cube")))
    full = placed.groupBy("cube").agg(F.count("*").alias("n")).where(F.col("n") >= min_stays).select("cube", F.lit(True).alias("full"))
    sized = materialize(placed.join(full, "cube", "left"))

    def neighbours(rows: DataFrame, others: DataFrame) -> DataFrame:
        """Each stay ``s`` of ``rows`` with the ``others`` near it and their distance."""
        box = rows.select(id.alias("s"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), F.explode(cubes_around(F.col("lat"), F.col("lon"), edge, cluster_km)).alias("cube"))
        return box.join(others, "cube").withColumn("km", haversine_km(F.col("s_lat"), F.col("s_lon"), F.col("lat"), F.col("lon"))).where(F.col("km") <= cluster_km)

    few = sized.where("full IS NULL")
    crowded = neighbours(few, placed).groupBy("s").agg(F.count("*").alias("n")).where(F.col("n") >= min_stays).select("s.*", F.lit(True).alias("crowded"))
    roles = materialize(sized.join(crowded, ["activity_id", "start_seq"], "left").withColumn("core", F.coalesce("full", "crowded", F.lit(False))).drop("full", "crowded"))
    cores = roles.where("core")
    joined = connected_components(_touching(cores, cluster_km)).select(F.col("vertex").alias("cube"), "component")
    grouped = cores.groupBy("cube").agg(F.min(id).alias("first")).join(joined, "cube", "left").withColumn("component", F.coalesce("component", "cube"))
    names = grouped.groupBy("component").agg(F.min("first").alias("cluster"))
    clusters = materialize(grouped.join(names, "component").select("cube", "cluster"))

    nearest = neighbours(roles.where("NOT core"), cores).groupBy("s").agg(F.min(F.struct("km", "activity_id", "start_seq", "cube")).alias("core"))
    border = nearest.select("s.*", F.col("core.cube").alias("cube")).join(clusters, "cube").select("activity_id", "start_seq", F.col("cluster").alias("beside"))
    found = roles.join(clusters, "cube", "left").join(border, ["activity_id", "start_seq"], "left")
    cluster = F.when(F.col("core"), F.col("cluster")).otherwise(F.col("beside"))
    return found.select(
        "activity_id", "start_seq", "lat", "lon", F.when(F.col("core"), "core").when(F.col("beside").isNotNull(), "border").otherwise("noise").alias("role"),
        cluster["activity_id"].alias("cluster_activity_id"), cluster["start_seq"].alias("cluster_start_seq"),
    )


def stay_clusters(day_tracks: DataFrame, cluster_km: float = CLUSTER_KM, min_stays: int = MIN_STAYS) -> DataFrame:
    """The stays of day-long logs in clusters."""
    return cluster_stays(placed_stays(day_tracks), cluster_km, min_stays)
