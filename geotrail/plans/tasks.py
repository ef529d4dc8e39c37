"""All eleven standard analyses over the loaded tables, in order, as one report.

Each answer row becomes ``(task_no, task, answer)`` with the row as JSON, so
the report is one DataFrame that can be shown, written or compared. Q7 and
Q8 share the pair computation through the same plan shape; results stay
lazy until the caller acts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.plans import activity_stats as A
from geotrail.plans import movement as M
from geotrail.plans.ingest import load_dataset
from geotrail.sources.raw import RawDataset
from geotrail.sources.tables import LoadedTables, read_tables


def analyses(t: LoadedTables) -> list[tuple[str, DataFrame]]:
    u, a, p = t.users, t.activities, t.trackpoints
    return [
        ("table_counts", A.table_counts(u, a, p)),
        ("avg_activities_per_user", A.avg_activities_per_user(u, a)),
        ("top_users_by_activities", A.top_users_by_activities(a)),
        ("users_by_mode", A.users_by_mode(a)),
        ("mode_counts", A.mode_counts(a)),
        ("busiest_year", A.busiest_year(a)),
        ("top_year_by_hours", A.top_year_by_hours(a)),
        ("top_year_by_total_hours", A.top_year_by_total_hours(a)),
        ("distance_travelled", M.distance_travelled(a, p)),
        ("distance_travelled_2008", M.distance_travelled(a, p, year=2008)),
        ("top_altitude_gain", M.top_altitude_gain(p, a)),
        ("invalid_activities", M.invalid_activities(p, a)),
        ("users_at_location", M.users_at_location(p, a)),
        ("most_used_mode", A.most_used_mode(a)),
    ]


def run_all_tasks(tables: LoadedTables) -> DataFrame:
    """One row per answer row of every analysis, in task order."""
    out = None
    for i, (name, df) in enumerate(analyses(tables), start=1):
        rows = df.select(
            F.lit(i).alias("task_no"), F.lit(name).alias("task"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("answer"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


#: For each question, the column that names a row of its answer and the column with the row's number.
ANSWER_COLUMNS = {
    "table_counts": ("table_name", "n_rows"),
    "avg_activities_per_user": (None, "avg_activities"),
    "top_users_by_activities": ("user_id", "n_activities"),
    "users_by_mode": ("user_id", None),
    "mode_counts": ("transportation_mode", "n_activities"),
    "busiest_year": ("year", "n_activities"),
    "top_year_by_hours": ("year", "hours_mod_day"),
    "distance_travelled": (None, "distance_km"),
    "top_altitude_gain": ("user_id", "altitude_gain"),
    "invalid_activities": ("user_id", "n_gaps"),
    "users_at_location": ("user_id", None),
    "most_used_mode": ("user_id", None),
}


def answers(tables: LoadedTables) -> DataFrame:
    """``question, item, value, mode``: one row per row of each answer.

    Answers that are a single number have the item 'all'; only most_used_mode has a mode."""
    found = dict(analyses(tables))

    def rows(question: str, item: str | None, value: str | None) -> DataFrame:
        return found[question].select(
            F.lit(question).alias("question"),
            (F.col(item).cast("string") if item else F.lit("all")).alias("item"),
            (F.col(value) if value else F.lit(None)).cast("double").alias("value"),
            (F.col("transportation_mode") if question == "most_used_mode" else F.lit(None).cast("string")).alias("mode"),
        )

    return reduce(DataFrame.unionByName, [rows(question, *columns) for question, columns in ANSWER_COLUMNS.items()])


def raw_to_answers(raw: RawDataset, output_root: str) -> DataFrame:
    """Load delivered files into tables under ``output_root``, with a report of
    malformed files beside them, and answer all questions from these tables."""
    load_dataset(raw, output_root)
    return answers(read_tables(raw.data_dirs.sparkSession, output_root))
