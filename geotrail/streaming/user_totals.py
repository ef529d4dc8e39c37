"""Totals of each user, kept current as trajectory files are delivered and corrected.

Each delivered file is parsed once, in its batch, and leaves one row in a log:
its share of its user's totals. A newer version of a path takes back the share of
the one before it and adds its own, so a batch changes totals by what it brought
and no file is read again. Kilometres are decimals in the log, so that what is
taken back is exactly what was added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import haversine_km
from geotrail.functions.time import seconds_between
from geotrail.plans.ingest import discover_users, parse_trajectory_files
from geotrail.schema import INVALID_ALTITUDE, MAX_POINTS, MIN_GAP_S
from geotrail.sources.raw import RawDataset
from geotrail.streaming.log import read_log

SHARE = {
    "n_activities": "bigint", "n_points": "bigint", "distance_km": "decimal(38,12)", "altitude_gain": "bigint", "n_gaps": "bigint",
}
SHARES = "path string, user_id string, " + ", ".join(f"{name} {kind}" for name, kind in SHARE.items())


def month_number(time: str) -> Column:
    """Months since the year 0 of an instant, in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def file_shares(files: DataFrame, *keep: str) -> DataFrame:
    """What each parsed file adds to its user's totals: nothing unless it is accepted."""
    before, after = F.slice("points", 1, F.size("points") - 1), F.slice("points", 2, F.size("points") - 1)

    def over_pairs(start, measure) -> Column:
        return F.aggregate(F.zip_with(before, after, measure), F.lit(start), lambda total, x: total + F.coalesce(x, F.lit(start)))

    def rise(a: Column, b: Column) -> Column:
        valid = (a["altitude"] != INVALID_ALTITUDE) & (b["altitude"] != INVALID_ALTITUDE)
        return F.when(valid, F.greatest(b["altitude"] - a["altitude"], F.lit(0))).cast("bigint")

    measures = {
        "n_activities": F.lit(1),
        "n_points": F.col("n_points"),
        "distance_km": over_pairs(0.0, lambda a, b: haversine_km(a["lat"], a["lon"], b["lat"], b["lon"])),
        "altitude_gain": over_pairs(0, lambda a, b: rise(a, b).cast("int")),
        "n_gaps": over_pairs(0, lambda a, b: (seconds_between(a["date_time"], b["date_time"]) >= MIN_GAP_S).cast("int")),
    }
    accepted = F.col("status") == "accepted"
    return files.select(
        *keep, "path", "user_id",
        *[F.when(accepted, measures[name]).otherwise(0).cast(kind).alias(name) for name, kind in SHARE.items()],
    )


def log_shares(files: DataFrame, out: str, max_points: int = MAX_POINTS) -> None:
    """Parse delivered files and log their shares under their ``batch_id``.

    A batch that is written again replaces what it wrote before."""
    parsed = parse_trajectory_files(files, max_points, by=("batch_id",))
    file_shares(parsed, "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_id"
    ).parquet(f"{out}/shares")


def totals_after_batches(spark: SparkSession, out: str) -> DataFrame:
    """Per batch and user with a file in it: the user's totals over all batches up to this one."""
    versions = Window.partitionBy("path").orderBy("batch_id")
    change = [(F.col(name) - F.coalesce(F.lag(name).over(versions), F.lit(0))).alias(name) for name in SHARE]
    changes = read_log(spark, f"{out}/shares", SHARES).select("batch_id", "user_id", *change)
    per_batch = changes.groupBy("batch_id", "user_id").agg(*[F.sum(name).alias(name) for name in SHARE])
    so_far = Window.partitionBy("user_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select("batch_id", "user_id", *[F.sum(name).over(so_far).alias(name) for name in SHARE])


def incremental_user_totals(raw: RawDataset, out: str, max_points: int = MAX_POINTS) -> DataFrame:
    """Take in the deliveries, a batch for each month (UTC), and return the totals after each.

    One row per month and known user with a trajectory file in that month's
    deliveries. ``out`` keeps the log; later deliveries can be added to it."""
    log_shares(raw.plt_files.withColumn("batch_id", month_number("modified_at")), out, max_points)
    totals = totals_after_batches(raw.data_dirs.sparkSession, out).join(discover_users(raw.data_dirs), "user_id", "left_semi")
    return totals.select(
        F.make_date(F.floor(F.col("batch_id") / 12).cast("int"), F.col("batch_id") % 12 + 1, F.lit(1)).alias("month"),
        "user_id", "n_activities", "n_points", F.col("distance_km").cast("double").alias("distance_km"),
        F.col("altitude_gain").cast("double").alias("altitude_gain"), "n_gaps",
    )
