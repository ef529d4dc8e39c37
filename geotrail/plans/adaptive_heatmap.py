"""A density map whose cells are small where many points lie and large where few do.

The world is one cell at level 0, and a cell with too many points is cut into four.
Counts of all levels come from one pass: points are first counted in the smallest
cells, and those counts are added up for every level at once, so a crowded cell
is a few rows by the time it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.operators.points import points_with_user
from geotrail.session import materialize

MAX_POINTS = 1000
MAX_LEVEL = 20


def _place(coordinate: str, span: float, level: int) -> Column:
    """Which of ``2**level`` equal parts of a range around 0 a coordinate lies in; a border belongs to the part above it, the last border to the last part."""
    edge = span / 2**level
    border = lambda k: k * edge - span / 2  # exact: the spans are whole numbers
    guess = F.least(F.floor((F.col(coordinate) + span / 2) / edge), F.lit(2**level - 1))
    # the sum above may round over a border
    return F.when(F.col(coordinate) < border(guess), guess - 1).when((F.col(coordinate) >= border(guess + 1)) & (guess < 2**level - 1), guess + 1).otherwise(guess)


def adaptive_heatmap(trackpoints: DataFrame, activities: DataFrame, max_points: int = MAX_POINTS, max_level: int = MAX_LEVEL) -> DataFrame:
    """``level, x, y, n_points, n_users`` of every cell with a point that isn't cut further.

    ``x`` and ``y`` count the cells of a level from the west and from the south.
    Only cells of ``max_level`` hold more than ``max_points`` points. Points of
    unknown activities and outside the ranges of latitude and longitude are left
    out."""
    points = points_with_user(trackpoints, activities, columns=("activity_id", "seq", "lat", "lon")).where(
        F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    )
    smallest = materialize(
        points.groupBy(_place("lon", 360.0, max_level).alias("x"), _place("lat", 180.0, max_level).alias("y"), "user_id").agg(F.count("*").alias("n"))
    )
    at_level = lambda c: F.expr(f"shiftright({c}, {max_level} - level)").alias(c)
    levels = F.explode(F.sequence(F.lit(0), F.lit(max_level))).alias("level")
    counted = smallest.groupBy("x", "y").agg(F.sum("n").alias("n")).select("*", levels).groupBy("level", at_level("x"), at_level("y")).agg(F.sum("n").alias("n_points"))
    cells = materialize(counted)
    cut = cells.where((F.col("n_points") > max_points) & (F.col("level") < max_level))
    parents = cut.select((F.col("level") + 1).alias("level"), F.col("x").alias("over_x"), F.col("y").alias("over_y"))
    whole = cells.where((F.col("n_points") <= max_points) | (F.col("level") == max_level)).withColumn("over_x", F.shiftright("x", 1)).withColumn("over_y", F.shiftright("y", 1))
    inside = whole.join(parents, ["level", "over_x", "over_y"], "left_semi").unionByName(whole.where("level = 0"))
    kept = materialize(inside.select("level", "x", "y", "n_points"))
    used = [r.level for r in kept.select("level").distinct().collect()]  # 21 numbers at most
    visits = smallest.select("x", "y", "user_id", F.explode(F.array(*map(F.lit, used)) if used else F.array().cast("array<int>")).alias("level"))
    users = visits.select("level", at_level("x"), at_level("y"), "user_id").join(kept, ["level", "x", "y"]).groupBy("level", "x", "y", "n_points")
    return users.agg(F.count_distinct("user_id").alias("n_users"))
