"""Table maintenance: integrity audit, duplicates, round trip, cascading delete, SQL.

The loaded tables are Parquet, which enforces no key, reference or not-null
rule, so these checks and the cascading delete are jobs over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.sources.tables import LoadedTables, conform, read_tables, table_path, write_table


def _rule(df: DataFrame, name: str, count: F.Column) -> DataFrame:
    return df.agg(count.cast("bigint").alias("n_violations")).select(F.lit(name).alias("rule"), "n_violations")


def _duplicates(df: DataFrame, *keys: str) -> DataFrame:
    """Rows beyond the first per key, as a one-row ``n_violations`` frame."""
    per_key = df.groupBy(*keys).agg(F.count("*").alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("n_violations"))


def _side_by_side(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row holding the row count of each named frame, without a join:
    each frame contributes a 1 to its own column and the sums are taken."""
    names = [n for n, _ in parts]
    tagged = None
    for name, df in parts:
        cols = [F.lit(1 if n == name else 0).alias(n) for n in names]
        t = df.select(*cols)
        tagged = t if tagged is None else tagged.unionByName(t)
    return tagged.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def integrity_audit(users: DataFrame, activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Rows that break the declared keys, references and not-null rules.

    Every rule has a row, with 0 when nothing breaks it. Trackpoints are read
    once and counted per activity before these counts meet the activities.
    """
    dup = _duplicates
    user_ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    activity_ids = activities.select("activity_id").where(F.col("activity_id").isNotNull()).distinct()
    per_activity = (
        trackpoints.groupBy("activity_id", "seq").agg(F.count("*").alias("n"))
        .groupBy("activity_id").agg(F.sum("n").alias("n_rows"), F.sum(F.col("n") - 1).alias("n_repeats"))
    )
    null_id, unknown = F.col("activity_id").isNull(), F.col("known").isNull()
    points = per_activity.join(activity_ids.withColumn("known", F.lit(True)), "activity_id", "left").agg(
        F.sum("n_repeats").alias("trackpoints_duplicate_key"),
        F.sum(F.when(null_id, F.col("n_rows"))).alias("trackpoints_null_activity"),
        F.sum(F.when(unknown & ~null_id, F.col("n_rows"))).alias("trackpoints_orphan_activity"),
    )
    point_rules = points.na.fill(0).unpivot([], points.columns, "rule", "n_violations")
    rules = [
        ("users_duplicate_key", dup(users, "user_id")),
        ("users_null", _rule(users, "", F.count_if(F.col("user_id").isNull() | F.col("has_labels").isNull()))),
        ("activities_duplicate_key", dup(activities, "activity_id")),
        ("activities_null_user", _rule(activities, "", F.count_if(F.col("user_id").isNull()))),
        (
            "activities_orphan_user",
            _rule(activities.where(F.col("user_id").isNotNull()).join(user_ids, "user_id", "left_anti"), "",
                  F.count("*")),
        ),
    ]
    out = point_rules
    for name, df in rules:
        out = out.unionByName(df.select(F.lit(name).alias("rule"), "n_violations"))
    return out


INTEGRITY_AUDIT_SQL = """
SELECT 'users_duplicate_key' AS rule, (count(*) - count(DISTINCT user_id)
        - CASE WHEN count(*) > count(user_id) THEN 1 ELSE 0 END)::BIGINT AS n_violations FROM users
UNION ALL SELECT 'users_null', count(*) FILTER (WHERE user_id IS NULL OR has_labels IS NULL)::BIGINT FROM users
UNION ALL SELECT 'activities_duplicate_key', (count(*) - count(DISTINCT activity_id)
        - CASE WHEN count(*) > count(activity_id) THEN 1 ELSE 0 END)::BIGINT FROM activities
UNION ALL SELECT 'activities_null_user', count(*) FILTER (WHERE user_id IS NULL)::BIGINT FROM activities
UNION ALL SELECT 'activities_orphan_user', count(*)::BIGINT FROM activities a
  WHERE a.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = a.user_id)
UNION ALL SELECT 'trackpoints_duplicate_key', (count(*) - (SELECT count(*) FROM
        (SELECT DISTINCT activity_id, seq FROM trackpoints)))::BIGINT FROM trackpoints
UNION ALL SELECT 'trackpoints_null_activity', count(*) FILTER (WHERE activity_id IS NULL)::BIGINT FROM trackpoints
UNION ALL SELECT 'trackpoints_orphan_activity', count(*)::BIGINT FROM trackpoints t
  WHERE t.activity_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM activities a WHERE a.activity_id = t.activity_id)
"""


def duplicate_rows_report(users: DataFrame, activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Keys stored more than once, with the number of copies and whether all
    copies are equal in every column.

    Keys are counted first, so only rows of repeated keys are compared whole."""

    def report(df: DataFrame, name: str, key: F.Column, *keys: str) -> DataFrame:
        repeated = df.groupBy(*keys).count().where("count > 1").select(*keys)
        different = df.join(repeated, list(keys), "left_semi").groupBy(*df.columns).agg(F.count("*").alias("n"))
        return different.groupBy(*keys).agg(F.sum("n").alias("n_copies"), F.count("*").alias("n_different")).select(
            F.lit(name).alias("table_name"), key.alias("key_value"), "n_copies", (F.col("n_different") == 1).alias("identical")
        )

    return (
        report(users, "users", F.col("user_id"), "user_id")
        .unionByName(report(activities, "activities", F.col("activity_id").cast("string"), "activity_id"))
        .unionByName(
            report(
                trackpoints, "trackpoints",
                F.concat_ws(":", F.col("activity_id").cast("string"), F.col("seq").cast("string")),
                "activity_id", "seq",
            )
        )
    )


DUPLICATE_ROWS_REPORT_SQL = """
SELECT 'users' AS table_name, user_id AS key_value, count(*)::BIGINT AS n_copies,
       count(DISTINCT (user_id, has_labels)) = 1 AS identical
FROM users GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'activities', activity_id::VARCHAR, count(*)::BIGINT,
       count(DISTINCT (activity_id, user_id, transportation_mode, start_date_time, end_date_time, source_file)) = 1
FROM activities GROUP BY activity_id HAVING count(*) > 1
UNION ALL
SELECT 'trackpoints', activity_id::VARCHAR || ':' || seq::VARCHAR, count(*)::BIGINT,
       count(DISTINCT (user_id, activity_id, seq, lat, lon, altitude, date_days, date_time)) = 1
FROM trackpoints GROUP BY activity_id, seq HAVING count(*) > 1
"""


def table_round_trip(tables: LoadedTables, output_root: str, mode: str = "errorifexists") -> DataFrame:
    """Write the three tables with their declared schemas, read them back with
    the same schemas, and compare the rows as multisets (repeats included,
    nulls equal to nulls). ``mode`` is Spark's save mode; the default refuses
    to replace existing tables."""
    spark = tables.users.sparkSession
    written = {}
    for name, df in tables.as_dict().items():
        write_table(df, output_root, name, mode)
        written[name] = df
    back = read_tables(spark, output_root).as_dict()
    out = None
    for name, df in written.items():
        src = conform(df, name)
        got = back[name]
        diff = src.exceptAll(got).unionByName(got.exceptAll(src))
        row = _side_by_side([("rows_written", src), ("rows_read", got), ("n_diff", diff)]).select(
            F.lit(name).alias("table_name"), "rows_written", "rows_read",
            (F.col("n_diff") == 0).alias("same_content"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def register_views(tables: LoadedTables) -> None:
    """Expose the tables to SQL as temporary views users, activities, trackpoints."""
    for name, df in tables.as_dict().items():
        df.createOrReplaceTempView(name)


# An example caller question over two tables, in Spark's SQL dialect: how many labeled and unlabeled users travelled each month.
EXAMPLE_SQL = """
SELECT date_format(a.start_date_time, 'yyyy-MM') AS month, u.has_labels, count(DISTINCT u.user_id) AS travellers
FROM users u JOIN activities a ON a.user_id = u.user_id
GROUP BY ALL
ORDER BY month, has_labels
"""


def sql_over_tables(spark: SparkSession, tables: LoadedTables, query: str = EXAMPLE_SQL,
                    args: dict | None = None) -> DataFrame:
    """Run caller SQL (Spark's dialect, optional named parameters) over the tables."""
    register_views(tables)
    return spark.sql(query, args=args) if args else spark.sql(query)


def _ids(spark: SparkSession, ids, column: str, ddl_type: str) -> DataFrame:
    """Ids to delete as a one-column DataFrame: a DataFrame is used as given
    (so id sets of any size stay distributed), a list becomes a small one."""
    if isinstance(ids, DataFrame):
        return ids.select(F.col(column).cast(ddl_type).alias(column)).distinct()
    return spark.createDataFrame([(v,) for v in ids], f"{column} {ddl_type}").distinct()


def cascade_delete(
    tables: LoadedTables, output_root: str, user_ids=("000",), activity_ids=(),
) -> DataFrame:
    """Delete users and activities with everything that depends on them.

    Removes the listed users, every activity of a listed user, the listed
    activities, and every trackpoint of a removed activity; nothing else
    changes. ``user_ids`` and ``activity_ids`` are lists or DataFrames with a
    ``user_id`` / ``activity_id`` column; deletions are anti joins, so Spark
    broadcasts the ids only when it measures them as small. The three tables
    are written under ``output_root``. Returns the rows before and after per
    table.
    """
    spark = tables.users.sparkSession
    users_out = _ids(spark, user_ids, "user_id", "string")
    listed_acts = _ids(spark, activity_ids, "activity_id", "bigint")
    removed = (
        tables.activities.join(users_out, "user_id", "left_semi").select("activity_id")
        .unionByName(tables.activities.select("activity_id").join(listed_acts, "activity_id", "left_semi"))
        .distinct()
    )
    after = LoadedTables(
        tables.users.join(users_out, "user_id", "left_anti"),
        tables.activities.join(users_out, "user_id", "left_anti").join(listed_acts, "activity_id", "left_anti"),
        tables.trackpoints.join(removed, "activity_id", "left_anti"),
    )
    for name, df in after.as_dict().items():
        write_table(df, output_root, name)
    back = read_tables(spark, output_root).as_dict()
    out = None
    for name, df in tables.as_dict().items():
        row = _side_by_side([("rows_before", df), ("rows_after", back[name])]).select(
            F.lit(name).alias("table_name"), "rows_before", "rows_after"
        )
        out = row if out is None else out.unionByName(row)
    return out


__all__ = [
    "cascade_delete",
    "duplicate_rows_report",
    "integrity_audit",
    "register_views",
    "sql_over_tables",
    "table_path",
    "table_round_trip",
]
