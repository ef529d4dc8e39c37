"""The loaded tables: users, activities and trackpoints.

Tables are Parquet datasets named ``<root>/<table>.parquet``. Writes apply the
declared schema, and trackpoints are clustered by user: rows are range
partitioned on (user_id, activity_id, seq) so that a user's points sit
together in few files while a user (or even one activity) holding a large
share of the data is still split over many tasks, then sorted by
(user_id, activity_id, seq) within each file so that Parquet statistics prune
by user and activity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.schema import TABLE_SCHEMAS


@dataclass(frozen=True)
class LoadedTables:
    users: DataFrame
    activities: DataFrame
    trackpoints: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"users": self.users, "activities": self.activities, "trackpoints": self.trackpoints}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one loaded table, cast to its declared column types."""
    df = spark.read.parquet(table_path(root, name))
    schema = TABLE_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, root: str) -> LoadedTables:
    return LoadedTables(
        read_table(spark, root, "users"),
        read_table(spark, root, "activities"),
        read_table(spark, root, "trackpoints"),
    )


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns of a table, in declared order."""
    schema = TABLE_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def clustered(df: DataFrame, name: str) -> DataFrame:
    """Physical layout used when writing a table."""
    if name == "trackpoints":
        return df.repartitionByRange("user_id", "activity_id", "seq").sortWithinPartitions(
            "user_id", "activity_id", "seq"
        )
    if name == "activities":
        return df.sortWithinPartitions("user_id", "activity_id")
    return df


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> str:
    """Write a table with its declared schema; ``mode`` is Spark's save mode.

    The default refuses to replace an existing table; pass ``"overwrite"`` to
    replace it or ``"append"`` to add to it."""
    path = table_path(root, name)
    clustered(conform(df, name), name).write.mode(mode).parquet(path)
    return path


def write_tables(tables: LoadedTables, root: str, mode: str = "errorifexists") -> None:
    for name, df in tables.as_dict().items():
        write_table(df, root, name, mode)


# Point columns the analyses read; the point's own user_id and date_days are left out.
POINT_COLUMNS = ("activity_id", "seq", "lat", "lon", "altitude", "date_time")


def distinct_users(users: DataFrame, *columns: str) -> DataFrame:
    """One row per user_id (rows with equal user_id are copies)."""
    return users.select(*(columns or users.columns)).distinct()


def distinct_activities(activities: DataFrame, *columns: str) -> DataFrame:
    """One row per activity_id (rows with equal activity_id are copies).

    Because copies are identical, de-duplicating the selected columns is a
    key-only hash aggregate; ``columns`` should include activity_id."""
    return activities.select(*(columns or activities.columns)).distinct()


def distinct_points(trackpoints: DataFrame, *columns: str) -> DataFrame:
    """One row per (activity_id, seq).

    Rows with equal (activity_id, seq) are copies, so de-duplicating the
    selected columns is exact. Copies are first combined map-side (a partial
    aggregate), so even a point stored a huge number of times never reaches
    one task as many rows. What follows decides how the points are exchanged.
    """
    cols = columns or tuple(c for c in POINT_COLUMNS if c in trackpoints.columns)
    return trackpoints.select(*cols).distinct()
