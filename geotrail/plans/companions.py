"""Users who travel together: near each other, at the same time, for a while.

Being near somebody for a moment is common, so pairs are not made minute by
minute. Time is cut into blocks of half the time asked for. Whoever is together
long enough is so at the start of two blocks in a row, and only users who are
near each other at both are paired: people who pass through the same crowd in
different directions never meet in the join. Minutes are compared for these pairs
only, block by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import cubes_around, haversine_km
from geotrail.functions.time import epoch_seconds, from_epoch_seconds
from geotrail.session import materialize

MAX_KM = 0.1
MIN_MINUTES = 10


def companions(positions: DataFrame, max_km: float = MAX_KM, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """``user_a, user_b, start_minute, end_minute`` of every unbroken run of minutes together.

    ``positions`` are those of :func:`geotrail.plans.resampling.resampled_tracks`.
    Two users are together at a minute if any position of one is within
    ``max_km`` of any of the other; a run may thus span several activities. Its
    last minute is at least ``min_minutes`` after its first. ``user_a`` is the
    smaller id.
    """
    step = max(1, min_minutes // 2)
    at = F.struct(F.floor(epoch_seconds("minute") / 60).alias("minute"), "lat", "lon")
    blocks = materialize(
        positions.select("user_id", at.alias("at"))
        .groupBy("user_id", F.floor(F.col("at.minute") / step).alias("block"))
        .agg(F.collect_set("at").alias("track"))
    )

    def near(a, b):
        return haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]) <= max_km

    # where a user is as a block starts, and as the next one does
    starts = blocks.select("user_id", "block", F.explode(F.filter("track", lambda p: p["minute"] == F.col("block") * step)).alias("p"))
    following = starts.select("user_id", (F.col("block") - 1).alias("block"), F.col("p").alias("q"))
    cells = lambda p: F.explode(cubes_around(F.col(f"{p}.lat"), F.col(f"{p}.lon"), 3 * max_km, max_km / 2))
    both = starts.join(following, ["user_id", "block"]).withColumn("cell_p", cells("p")).withColumn("cell_q", cells("q"))
    a, b = both.alias("a"), both.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("block", "cell_p", "cell_q")]
    pairs = a.join(b, [*same, F.col("a.user_id") < F.col("b.user_id"), near(F.col("a.p"), F.col("b.p")), near(F.col("a.q"), F.col("b.q"))]).select(
        F.col("a.user_id").alias("user_a"), F.col("b.user_id").alias("user_b"), F.col("a.block").alias("block")
    )
    # a run can begin in the block before and end in the one that starts last
    tried = pairs.withColumn("block", F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1))).distinct()
    side = lambda user, track: blocks.select(F.col("user_id").alias(user), "block", F.col("track").alias(track))
    tracks = tried.join(side("user_a", "track_a"), ["user_a", "block"]).join(side("user_b", "track_b"), ["user_b", "block"])
    together = F.filter("track_a", lambda p: F.exists("track_b", lambda q: (p["minute"] == q["minute"]) & near(p, q)))
    minutes = tracks.select("user_a", "user_b", F.explode(F.array_distinct(F.transform(together, lambda p: p["minute"]))).alias("minute"))
    order = Window.partitionBy("user_a", "user_b").orderBy("minute")
    runs = minutes.withColumn("run", F.col("minute") - F.row_number().over(order)).groupBy("user_a", "user_b", "run").agg(
        F.min("minute").alias("first"), F.max("minute").alias("last")
    )
    return runs.where(F.col("last") - F.col("first") >= min_minutes).select(
        "user_a", "user_b", from_epoch_seconds(F.col("first") * 60).alias("start_minute"), from_epoch_seconds(F.col("last") * 60).alias("end_minute")
    )
