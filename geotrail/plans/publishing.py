"""Day-long logs made fit for publication: no ids, and nothing near anyone's home or workplace."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geo import haversine_km
from geotrail.operators.pairs import trajectory_window
from geotrail.plans.places import home_and_work

HIDE_KM = 0.5


def publishable_tracks(day_tracks: DataFrame, output_root: str, hide_km: float = HIDE_KM) -> DataFrame:
    """Write ``track_id, seq, lat, lon, date_time`` to ``publishable_tracks.parquet`` and return them.

    A user's points within ``hide_km`` of the centre of their own home or work
    cell are left out, in all their activities, and so are all points of users
    without a known home, since what to hide is unknown. ``track_id`` follows
    from the activity and a secret that is made for this run and not written
    with the tracks; Spark's own logs of the run show it. Rows lie in the order of
    these ids, so their place tells nothing either."""
    secret = secrets.token_hex(32)
    hidden = home_and_work(day_tracks).where("home_cell_lat IS NOT NULL").drop("night_s", "day_s")
    points = day_tracks.dropna(subset=["lat", "lon", "date_time"]).select("user_id", "activity_id", "seq", "lat", "lon", "date_time").distinct()

    def near(place: str):
        centre = [F.col(f"{place}_cell_{c}") / 1000 for c in ("lat", "lon")]
        return F.coalesce(haversine_km(F.col("lat"), F.col("lon"), *centre) <= hide_km, F.lit(False))

    left = points.join(hidden, "user_id").where(~near("home") & ~near("work"))
    track = F.sha2(F.concat_ws(":", F.lit(secret), F.col("activity_id").cast("string")), 256)
    named = left.select(track.alias("track_id"), F.row_number().over(trajectory_window()).alias("seq"), "lat", "lon", "date_time")
    path = f"{output_root.rstrip('/')}/publishable_tracks.parquet"
    named.repartitionByRange("track_id", "seq").sortWithinPartitions("track_id", "seq").write.parquet(path)
    return day_tracks.sparkSession.read.parquet(path)
