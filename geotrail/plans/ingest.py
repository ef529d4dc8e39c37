"""Ingest: turn the raw dataset into the users, activities and trackpoints tables.

Each trajectory file is one row holding its whole text, so parsing is a set of
column expressions evaluated on executors, file by file, with no shuffle:

1. keep the latest delivery of every path (one aggregate on path);
2. split the text into lines, drop the six header lines, and drop files with
   more than ``max_points`` point lines before any field is converted;
3. tokenize the point lines and find, with array functions, the first line
   that is short or holds a value that does not parse; such files are
   quarantined with that reason instead of aborting the load;
4. an accepted file yields one activity (bounds from its first and last line,
   mode from the user's label with the same start key and the same end) and
   one trackpoint per line, numbered in file order.

Ids are deterministic: ``activity_id`` is a 64-bit hash of (user_id,
source_file), so a rerun, a resumed run or a merge of re-delivered files
produces the same ids as one uninterrupted load.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.text import (
    DATE_PATTERN,
    NUMBER_PATTERN,
    TIME_PATTERN,
    file_stem,
    label_stem,
    parse_datetime,
    split_lines,
    tokenize,
)
from geotrail.functions.time import epoch_seconds
from geotrail.schema import LABEL_HEADER_LINES, MAX_POINTS, TRAJECTORY_HEADER_LINES
from geotrail.sources.raw import RawDataset
from geotrail.session import materialize
from geotrail.sources.tables import read_table, read_tables, write_table

TRAJECTORY_PATH = r"^Data/([^/]+)/Trajectory/([^/]+)$"
LABELS_PATH = r"^Data/([^/]+)/labels\.txt$"
USER_DIR = r"^Data/([^/]+)$"
TRAJECTORY_DIR = r"^Data/([^/]+)/Trajectory$"
# Fewest tokens a point line must have: lat, lon, unused, altitude, days, date, time.
MIN_POINT_TOKENS = 7


def _latest_by_aggregate(files: DataFrame, keys: list[str]) -> DataFrame:
    """Latest version per path by one aggregate; copies combine map-side."""
    return files.groupBy(*keys).agg(
        F.max_by("content", "modified_at").alias("content"),
        F.max("modified_at").alias("modified_at"),
        F.count_distinct("modified_at").alias("n_versions"),
    )


def latest_versions(files: DataFrame, *by: str) -> DataFrame:
    """One row per path: the content of its latest delivery, when that was,
    and how many distinct deliveries the path had. ``by`` names columns within
    whose values each path is taken on its own, such as the batch it came in.

    Sources that hold every path once say so with an ``n_versions`` column;
    their rows are returned as they are.

    For files read from storage, file contents are never shuffled: a small
    aggregate over (path, modified_at, source file, row index) picks one copy
    of the latest delivery of every path delivered more than once; those
    paths are materialized and joined back to the scan. Where Spark measures
    them as small it broadcasts them, and every file stays where it was read. Frames without file metadata (built in memory,
    streaming micro-batches) use one aggregate instead."""
    if "n_versions" in files.columns:
        return files
    keys = ["path", *by]
    try:
        ident = files.select(
            *keys, "modified_at",
            F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"),
        )
    except AnalysisException:
        return _latest_by_aggregate(files, keys)
    per_path = ident.groupBy(*keys).agg(
        F.count("*").alias("_copies"),
        F.count_distinct("modified_at").alias("_versions"),
        F.max(F.struct("modified_at", "_file", "_row")).alias("_pick"),
    )
    repeated = materialize(
        per_path.where(F.col("_copies") > 1).select(
            *keys, "_versions", F.col("_pick._file").alias("_pick_file"), F.col("_pick._row").alias("_pick_row")
        )
    )
    rows = files.select(
        *keys, "content", "modified_at",
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"),
    )
    kept = rows.join(repeated, keys, "left").where(
        F.col("_pick_file").isNull() | ((F.col("_file") == F.col("_pick_file")) & (F.col("_row") == F.col("_pick_row")))
    )
    return kept.select(*keys, "content", "modified_at", F.coalesce("_versions", F.lit(1)).cast("bigint").alias("n_versions"))


def discover_users(data_dirs: DataFrame) -> DataFrame:
    """Users: every ``Data/<name>`` directory that also has ``Data/<name>/Trajectory``.

    The name is kept exactly as written, including case and white space."""
    dirs = data_dirs.select("path")
    user_dirs = dirs.where(F.col("path").rlike(USER_DIR)).select(
        F.regexp_extract("path", USER_DIR, 1).alias("user_id")
    )
    traj_dirs = dirs.where(F.col("path").rlike(TRAJECTORY_DIR)).select(
        F.regexp_extract("path", TRAJECTORY_DIR, 1).alias("user_id")
    )
    return user_dirs.join(traj_dirs, "user_id", "left_semi").distinct()


DISCOVER_USERS_SQL = r"""
SELECT DISTINCT regexp_extract(d.path, '^Data/([^/]+)$', 1) AS user_id
FROM data_dirs d
WHERE regexp_matches(d.path, '^Data/[^/]+$')
  AND EXISTS (SELECT 1 FROM data_dirs t WHERE t.path = d.path || '/Trajectory')
"""


def labeled_user_ids(labeled_ids: DataFrame) -> DataFrame:
    """Ids listed in labeled_ids.txt, stripped of surrounding white space."""
    ids = F.regexp_replace("line", r"^\s+|\s+$", "")
    return labeled_ids.select(ids.alias("user_id")).where(F.col("user_id") != "").distinct()


LABELED_USER_IDS_SQL = r"""
SELECT DISTINCT trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS user_id
FROM labeled_ids
WHERE trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
"""


def ingest_users(raw: RawDataset) -> DataFrame:
    """One row per discovered user; has_labels is true when the user is listed
    in labeled_ids.txt and has a labels.txt file (a header-only file counts)."""
    listed = labeled_user_ids(raw.labeled_ids).withColumn("listed", F.lit(True))
    with_file = (
        raw.label_files.where(F.col("path").rlike(LABELS_PATH))
        .select(F.regexp_extract("path", LABELS_PATH, 1).alias("user_id"))
        .distinct()
        .withColumn("has_file", F.lit(True))
    )
    users = discover_users(raw.data_dirs)
    return (
        users.join(listed, "user_id", "left")
        .join(with_file, "user_id", "left")
        .select(
            "user_id",
            (F.coalesce("listed", F.lit(False)) & F.coalesce("has_file", F.lit(False))).alias("has_labels"),
        )
    )


INGEST_USERS_SQL = f"""
WITH u AS ({DISCOVER_USERS_SQL}), l AS ({LABELED_USER_IDS_SQL}),
f AS (SELECT DISTINCT regexp_extract(path, '^Data/([^/]+)/labels\\.txt$', 1) AS user_id FROM label_files
      WHERE regexp_matches(path, '^Data/[^/]+/labels\\.txt$'))
SELECT u.user_id, (l.user_id IS NOT NULL AND f.user_id IS NOT NULL) AS has_labels
FROM u LEFT JOIN l USING (user_id) LEFT JOIN f USING (user_id)
"""


def parse_label_files(files: DataFrame) -> DataFrame:
    """Labels of each given label file (one version per path), one row per
    (path, stem); the line latest in the file wins for a repeated start.
    Keeps ``path`` and ``modified_at`` so versions can be told apart."""
    files = files.where(F.col("path").rlike(LABELS_PATH))
    lines = files.select(
        "path",
        "modified_at",
        F.regexp_extract("path", LABELS_PATH, 1).alias("user_id"),
        F.posexplode(F.slice(split_lines("content"), LABEL_HEADER_LINES + 1, F.size(split_lines("content")))).alias("pos", "line"),
    )
    tokens = lines.select("path", "modified_at", "user_id", "pos", tokenize("line").alias("t")).where(
        F.size("t") >= 5
    )
    parsed = tokens.select(
        "path",
        "modified_at",
        "user_id",
        "pos",
        label_stem(F.get("t", 0), F.get("t", 1)).alias("stem"),
        parse_datetime(F.get("t", 0), F.get("t", 1)).alias("start_date_time"),
        parse_datetime(F.get("t", 2), F.get("t", 3)).alias("end_date_time"),
        F.lower(F.get("t", 4)).alias("transportation_mode"),
    )
    last = parsed.groupBy("path", "modified_at", "user_id", "stem").agg(
        F.max_by(F.struct("start_date_time", "end_date_time", "transportation_mode"), "pos").alias("l")
    )
    return last.select(
        "path", "modified_at", "user_id", "stem", "l.start_date_time", "l.end_date_time", "l.transportation_mode"
    )


def parse_labels(label_files: DataFrame) -> DataFrame:
    """Labels of every user (latest delivery of each labels.txt), one row per
    (user_id, stem); the line latest in the file wins for a repeated start.
    Modes are lower-cased; dates accept '/' or '-'."""
    return parse_label_files(latest_versions(label_files)).drop("path", "modified_at")


def _fields(t: Column) -> Column:
    """A point line's tokens as typed fields (null where a field does not
    parse), with the date and time still split into their parts."""
    d, tm = F.get(t, 5), F.get(t, 6)

    def number(i: int) -> Column:
        return F.when(F.get(t, i).rlike(NUMBER_PATTERN), F.get(t, i).try_cast("double"))

    return F.struct(
        F.size(t).alias("n_tokens"),
        number(0).alias("lat"),
        number(1).alias("lon"),
        F.rint(number(3)).try_cast("int").alias("altitude"),
        number(4).alias("date_days"),
        (d.rlike(DATE_PATTERN) & tm.rlike(TIME_PATTERN)).alias("dt_ok"),
        F.split(d, "[-/]").alias("dp"),
        F.split(tm, ":").alias("tp"),
    )


def _point(f: Column) -> Column:
    """Final parsed point; the timestamp is null for an impossible date."""
    dp, tp = f["dp"], f["tp"]
    ts = F.try_make_timestamp_ntz(*[F.get(dp, i).cast("int") for i in range(3)],
                                  *[F.get(tp, i).cast("int") for i in range(3)])
    return F.struct(
        f["n_tokens"].alias("n_tokens"), f["lat"].alias("lat"), f["lon"].alias("lon"),
        f["altitude"].alias("altitude"), f["date_days"].alias("date_days"),
        F.when(f["dt_ok"], ts).alias("date_time"),
    )


def _is_bad(p: Column) -> Column:
    fields = ("lat", "lon", "altitude", "date_days", "date_time")
    bad = p["n_tokens"] < MIN_POINT_TOKENS
    for f in fields:
        bad = bad | p[f].isNull()
    return bad


def checked_files(files: DataFrame, max_points: int = MAX_POINTS) -> DataFrame:
    """Adds to latest file versions: ``n_points`` (lines after the header),
    ``points`` (each line parsed once; null for files over the cap),
    ``reason`` and ``line_no`` of the first problem, all within the row.

    The reasons, in order: 'no_points' (nothing after the header),
    'short_line' (a line with fewer than seven tokens, blank lines included),
    'bad_value' (a number, date or time that does not parse, or an altitude
    outside the column's whole numbers)."""
    others = [c for c in files.columns if c != "content"]
    lined = files.select(*others, split_lines("content").alias("_lines"))
    sized = lined.select(
        "*", F.greatest(F.size("_lines") - TRAJECTORY_HEADER_LINES, F.lit(0)).cast("int").alias("n_points")
    )
    point_lines = F.slice("_lines", TRAJECTORY_HEADER_LINES + 1, F.col("n_points"))
    # each stage binds the previous one's result to a lambda variable, so every
    # line is split into tokens once and every field is converted once
    parsed = F.transform(F.transform(F.transform(point_lines, tokenize), _fields), _point)
    base = sized.select(
        *others, "n_points", F.when(F.col("n_points") <= max_points, parsed).alias("points")
    )
    short_at = F.array_position(F.transform("points", lambda p: p["n_tokens"] < MIN_POINT_TOKENS), True)
    bad_at = F.array_position(F.transform("points", _is_bad), True)
    capped = F.col("n_points") > max_points
    with_at = base.select("*", short_at.cast("int").alias("_short"), bad_at.cast("int").alias("_bad"))
    reason = (
        F.when(capped, F.lit(None))
        .when(F.col("n_points") == 0, F.lit("no_points"))
        .when(F.col("_short") > 0, F.lit("short_line"))
        .when(F.col("_bad") > 0, F.lit("bad_value"))
    )
    line_no = F.when(capped | (F.col("n_points") == 0), F.lit(None)).when(
        F.col("_short") > 0, F.col("_short")
    ).when(F.col("_bad") > 0, F.col("_bad"))
    return with_at.select(
        *[c for c in base.columns], reason.alias("reason"), line_no.cast("int").alias("line_no")
    )


def parse_trajectory_files(plt_files: DataFrame, max_points: int = MAX_POINTS, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per trajectory path (latest delivery) with its parse outcome.

    Columns: those of ``by`` (see :func:`latest_versions`), path, user_id, source_file, stem, modified_at, n_versions,
    n_points, status ('accepted', 'capped' or 'quarantined'), reason, line_no,
    points (parsed point lines, accepted files only), start_date_time and
    end_date_time (first and last line), activity_id.
    """
    files = latest_versions(plt_files, *by).where(F.col("path").rlike(TRAJECTORY_PATH)).select(
        "*",
        F.regexp_extract("path", TRAJECTORY_PATH, 1).alias("user_id"),
        F.regexp_extract("path", TRAJECTORY_PATH, 2).alias("source_file"),
    )
    checked = checked_files(files, max_points)
    status = (
        F.when(F.col("n_points") > max_points, F.lit("capped"))
        .when(F.col("reason").isNotNull(), F.lit("quarantined"))
        .otherwise(F.lit("accepted"))
    )
    accepted = F.col("status") == "accepted"
    return checked.select(
        *by, "path", "user_id", "source_file", file_stem(F.col("source_file")).alias("stem"), "modified_at",
        "n_versions", "n_points", status.alias("status"), "reason", "line_no", "points",
    ).select(
        "*",
        F.when(accepted, F.element_at("points", 1)["date_time"]).alias("start_date_time"),
        F.when(accepted, F.element_at("points", -1)["date_time"]).alias("end_date_time"),
        F.xxhash64("user_id", "source_file").alias("activity_id"),
    ).withColumn("points", F.when(accepted, F.col("points")))


def trajectory_size_cap(plt_files: DataFrame, max_points: int = MAX_POINTS) -> DataFrame:
    """Trajectory files (latest delivery) with more than ``max_points`` point
    lines; blank lines count and content is not checked."""
    files = latest_versions(plt_files)
    n_points = F.greatest(F.size(split_lines("content")) - TRAJECTORY_HEADER_LINES, F.lit(0))
    return files.select(
        "path",
        F.regexp_extract("path", r"([^/]+)/[^/]+/[^/]+$", 1).alias("user_id"),
        n_points.cast("int").alias("n_points"),
    ).where(F.col("n_points") > max_points)


TRAJECTORY_SIZE_CAP_SQL = r"""
WITH latest AS (SELECT path, arg_max(content, modified_at) AS content FROM plt_files GROUP BY path),
sized AS (
  SELECT path, greatest(len(string_split_regex(regexp_replace(content, '(
|
|
)$', ''), '
|
|
')) - 6, 0)
         AS n_points
  FROM latest)
SELECT path, regexp_extract(path, '([^/]+)/[^/]+/[^/]+$', 1) AS user_id, n_points::INT AS n_points
FROM sized WHERE n_points > 2500
"""


def quarantine_bad_files(plt_files: DataFrame, max_points: int = MAX_POINTS) -> DataFrame:
    """Trajectory files within the cap that cannot be parsed, with the first
    reason and the first offending point line."""
    checked = materialize(checked_files(latest_versions(plt_files), max_points).drop("points"))
    return checked.where(F.col("reason").isNotNull()).select("path", "reason", "line_no")


def points_of_files(files: DataFrame, *keep: str) -> DataFrame:
    """One trackpoint per point line of accepted files, numbered from 1 in
    file order; ``keep`` names further file columns to carry along."""
    exploded = files.where(F.col("status") == "accepted").select(
        *keep, "user_id", "source_file", "activity_id", F.posexplode("points").alias("pos", "p")
    )
    return exploded.select(
        *keep,
        "user_id",
        "source_file",
        "activity_id",
        (F.col("pos") + 1).cast("int").alias("seq"),
        F.col("p.lat").alias("lat"),
        F.col("p.lon").alias("lon"),
        F.col("p.altitude").alias("altitude"),
        F.col("p.date_days").alias("date_days"),
        F.col("p.date_time").alias("date_time"),
    )


def match_labels(files: DataFrame, users: DataFrame, labels: DataFrame) -> DataFrame:
    """Accepted files with their user's flag and the label sharing their stem."""
    acc = files.where(F.col("status") == "accepted").select(
        "path", "user_id", "source_file", "stem", "activity_id", "start_date_time", "end_date_time"
    )
    lab = labels.select(
        "user_id", "stem", F.col("end_date_time").alias("label_end"),
        F.col("transportation_mode").alias("label_mode"), F.lit(True).alias("has_label"),
    )
    return acc.join(users, "user_id").join(lab, ["user_id", "stem"], "left")


def activities_of(matched: DataFrame) -> DataFrame:
    mode = F.when(
        F.col("has_labels") & (F.col("label_end") == F.col("end_date_time")), F.col("label_mode")
    )
    return matched.select(
        "activity_id", "user_id", mode.alias("transportation_mode"), "start_date_time", "end_date_time",
        "source_file",
    )


@dataclass
class Ingest:
    """One load of a raw dataset, optionally restricted to a range of user ids.

    ``before_user`` keeps users whose id sorts before it (binary text order);
    ``from_user`` keeps users whose id is at least it. The parsed per-file
    table is checkpointed on first use so that users, activities, trackpoints
    and the quarantine report all follow from one reading of the input.
    """

    raw: RawDataset
    max_points: int = MAX_POINTS
    before_user: str | None = None
    from_user: str | None = None

    def _keep(self, df: DataFrame) -> DataFrame:
        if self.before_user:
            df = df.where(F.col("user_id") < F.lit(self.before_user))
        if self.from_user:
            df = df.where(F.col("user_id") >= F.lit(self.from_user))
        return df

    @cached_property
    def users(self) -> DataFrame:
        return self._keep(ingest_users(self.raw))

    @cached_property
    def labels(self) -> DataFrame:
        return parse_labels(self.raw.label_files)

    @cached_property
    def files(self) -> DataFrame:
        """Parsed trajectory files of the selected users, materialized once."""
        parsed = parse_trajectory_files(self.raw.plt_files, self.max_points)
        return materialize(self._keep(parsed).join(self.users.select("user_id"), "user_id", "left_semi"))


    @cached_property
    def file_facts(self) -> DataFrame:
        """The same files without their points, for what only reads file-level columns."""
        parsed = parse_trajectory_files(self.raw.plt_files, self.max_points).drop("points")
        return materialize(self._keep(parsed).join(self.users.select("user_id"), "user_id", "left_semi"))

    @property
    def matched(self) -> DataFrame:
        """Accepted files with their labels, from the whole load's files if these are there already."""
        files = self.files if "files" in self.__dict__ else self.file_facts
        return match_labels(files, self.users, self.labels)

    @property
    def activities(self) -> DataFrame:
        return activities_of(self.matched)

    @property
    def trackpoints(self) -> DataFrame:
        """Trackpoints with their source file name."""
        return points_of_files(self.files)

    @property
    def quarantine(self) -> DataFrame:
        return self.files.where(F.col("status") == "quarantined").select("path", "reason", "line_no")


def ingest_activities(raw: RawDataset, max_points: int = MAX_POINTS) -> DataFrame:
    return Ingest(raw, max_points).activities


def ingest_trackpoints(raw: RawDataset, max_points: int = MAX_POINTS) -> DataFrame:
    return Ingest(raw, max_points).trackpoints


def label_mode_match(raw: RawDataset, max_points: int = MAX_POINTS) -> DataFrame:
    """Per accepted file of a labeled user: matched, end_mismatch or no_label."""
    m = Ingest(raw, max_points).matched.where(F.col("has_labels"))
    outcome = (
        F.when(F.col("has_label") & (F.col("label_end") == F.col("end_date_time")), "matched")
        .when(F.col("has_label"), "end_mismatch")
        .otherwise("no_label")
    )
    return m.select(
        "user_id", "source_file", "stem", outcome.alias("outcome"),
        F.when(outcome == "matched", F.col("label_mode")).alias("transportation_mode"),
        F.col("label_end"),
    )


def unmatched_labels(raw: RawDataset, max_points: int = MAX_POINTS) -> DataFrame:
    """Labels of labeled users that gave no accepted trajectory its mode."""
    job = Ingest(raw, max_points)
    labeled = job.users.where("has_labels").select("user_id")
    labels = job.labels.join(labeled, "user_id", "left_semi")
    files = job.file_facts.where(F.col("status") == "accepted").select(
        "user_id", "stem", F.col("end_date_time").alias("file_end")
    )
    per_label = labels.join(files, ["user_id", "stem"], "left").groupBy(
        "user_id", "stem", "transportation_mode"
    ).agg(
        F.count("file_end").alias("n_files"),
        F.max(F.coalesce(F.col("file_end") == F.col("end_date_time"), F.lit(False))).alias("matched"),
    )
    return per_label.where(~F.col("matched")).select(
        "user_id", "stem", "transportation_mode",
        F.when(F.col("n_files") == 0, "no_trajectory").otherwise("end_mismatch").alias("reason"),
    )


def raw_file_inventory(raw: RawDataset, max_points: int = MAX_POINTS) -> DataFrame:
    """Per discovered user: trajectory files delivered, accepted, capped,
    quarantined and re-delivered, and points loaded."""
    job = Ingest(raw, max_points)
    per_user = job.file_facts.groupBy("user_id").agg(
        F.count("*").alias("n_files"),
        F.count(F.when(F.col("status") == "accepted", 1)).alias("n_accepted"),
        F.count(F.when(F.col("status") == "capped", 1)).alias("n_capped"),
        F.count(F.when(F.col("status") == "quarantined", 1)).alias("n_quarantined"),
        F.sum(F.when(F.col("status") == "accepted", F.col("n_points")).otherwise(0)).alias("n_points"),
        F.count(F.when(F.col("n_versions") > 1, 1)).alias("n_redelivered"),
    )
    counts = ["n_files", "n_accepted", "n_capped", "n_quarantined", "n_points", "n_redelivered"]
    return job.users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


class BadTrajectoryFile(ValueError):
    """A trajectory file that cannot be parsed, raised when loads are asked to fail."""


def _fail_on_bad_file(job: Ingest) -> None:
    first = job.quarantine.orderBy("path").limit(1).collect()
    if first:
        row = first[0]
        where = f" at point line {row['line_no']}" if row["line_no"] is not None else ""
        raise BadTrajectoryFile(f"{row['path']}: {row['reason']}{where}")


def _write_load(spark, job: Ingest, output_root: str, mode: str, on_bad_file: str = "quarantine") -> dict[str, int]:
    """Write users, activities, trackpoints and the quarantine report of one load.

    ``on_bad_file='fail'`` raises before anything is written when a file
    cannot be parsed; the default leaves such files out and reports them."""
    if on_bad_file not in ("quarantine", "fail"):
        raise ValueError("on_bad_file must be 'quarantine' or 'fail'")
    if on_bad_file == "fail":
        _fail_on_bad_file(job)
    job.files  # parse once for all tables
    write_table(job.users, output_root, "users", mode)
    write_table(job.activities, output_root, "activities", mode)
    write_table(job.trackpoints, output_root, "trackpoints", mode)
    job.quarantine.write.mode(mode).parquet(f"{output_root.rstrip('/')}/quarantine.parquet")
    sizes = job.files.agg(
        F.count(F.when(F.col("status") == "accepted", 1)).alias("activities"),
        F.sum(F.when(F.col("status") == "accepted", F.col("n_points")).otherwise(0)).alias("trackpoints"),
    ).first()
    n_users = job.users.count()
    return {"users": n_users, "activities": sizes["activities"], "trackpoints": sizes["trackpoints"] or 0}


def _utc(wall_clock: str) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' UTC time as an instant, whatever the session time zone."""
    return F.to_timestamp(F.concat(F.lit(wall_clock), F.lit("Z")), "yyyy-MM-dd HH:mm:ssX")


def _counts_frame(spark, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [(name, int(counts[name])) for name in ("users", "activities", "trackpoints")],
        "table_name string, n_rows bigint",
    )


def load_dataset(
    raw: RawDataset, output_root: str, mode: str = "errorifexists", max_points: int = MAX_POINTS,
    stop_at_user: str | None = None, before_cutoff: str | None = None, on_bad_file: str = "quarantine",
) -> DataFrame:
    """Load the raw dataset into the three tables under ``output_root``.

    Files over the cap are dropped; malformed files are left out of all three
    tables and written to ``quarantine.parquet`` with their reason. ``mode`` is
    Spark's save mode; the default refuses to replace existing tables, and
    ``"overwrite"`` replaces them. ``stop_at_user`` loads only users whose id sorts before
    it (empty or None loads everyone). ``on_bad_file='fail'`` stops the load
    before writing, naming the first malformed file. Returns the rows written
    per table.
    """
    spark = raw.data_dirs.sparkSession
    if before_cutoff:
        raw = raw.with_plt_files(raw.plt_files.where(F.col("modified_at") <= _utc(before_cutoff)))
    job = Ingest(raw, max_points, before_user=stop_at_user or None)
    return _counts_frame(spark, _write_load(spark, job, output_root, mode, on_bad_file))


def partial_load(raw: RawDataset, output_root: str, stop_at_user: str, mode: str = "errorifexists",
                 max_points: int = MAX_POINTS) -> DataFrame:
    """Load only the users whose id sorts before ``stop_at_user``."""
    return load_dataset(raw, output_root, mode, max_points, stop_at_user=stop_at_user)


def resume_ingest(raw: RawDataset, tables_root: str, resume_from_user: str, max_points: int = MAX_POINTS) -> DataFrame:
    """Finish, in place, a load that stopped before ``resume_from_user``.

    ``tables_root`` holds what the interrupted run wrote: every user before
    ``resume_from_user``, possibly plus some rows of later users. Ids are the
    same in every run, so rows that are there already are recognised by their
    keys and only the missing ones are appended; earlier users are not read.
    The tables then equal those of one uninterrupted load. Returns the final
    row count per table.
    """
    spark = raw.data_dirs.sparkSession
    job = Ingest(raw, max_points, from_user=resume_from_user)
    job.files  # parse once for all tables
    keys = {"users": ["user_id"], "activities": ["activity_id"], "trackpoints": ["activity_id", "seq"]}
    for name, key in keys.items():
        left = read_table(spark, tables_root, name).where(F.col("user_id") >= F.lit(resume_from_user)).select(key)
        # written down first: the table can't be read and appended to in one job
        missing = materialize(getattr(job, name).join(left, key, "left_anti"))
        write_table(missing, tables_root, name, "append")
    report = f"{tables_root.rstrip('/')}/quarantine.parquet"
    known = spark.read.schema("path string, reason string, line_no int").parquet(report).select("path")
    materialize(job.quarantine.join(known, "path", "left_anti")).write.mode("append").parquet(report)
    counts = [
        read_table(spark, tables_root, name).agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in keys
    ]
    return reduce(DataFrame.unionByName, counts)


def upsert_redelivered_files(
    raw: RawDataset, tables_root: str, output_root: str, cutoff: str = "2011-01-01 00:00:00",
    max_points: int = MAX_POINTS,
) -> DataFrame:
    """Merge trajectory files delivered after ``cutoff`` into tables loaded
    from the deliveries up to it, writing the merged tables to ``output_root``.

    A new path adds its activity and points; a path seen before is replaced by
    its newest version (activity and all points); identical content changes
    nothing. Only files delivered after the cutoff are parsed; earlier versions
    of these are compared by digest. Returns one row per path delivered after
    the cutoff with its action and the newest version's point count when accepted.
    """
    spark = raw.data_dirs.sparkSession
    late = F.col("modified_at") > _utc(cutoff)
    digests = raw.plt_files.select("path", "modified_at", F.sha2("content", 256).alias("digest"))

    def newest(when: Column, name: str) -> DataFrame:
        return digests.where(when).groupBy("path").agg(F.max_by("digest", "modified_at").alias(name))

    out = f"{output_root.rstrip('/')}/upsert_actions.parquet"
    delivered = materialize(parse_trajectory_files(raw.plt_files.where(late), max_points))
    newest(late, "new").join(newest(~late, "old"), "path", "left").join(
        delivered.where("status = 'accepted'").select("path", "n_points"), "path", "left"
    ).select(
        "path", F.when(F.col("old").isNull(), "insert").when(F.col("old") == F.col("new"), "unchanged").otherwise("replace").alias("action"),
        "n_points",
    ).write.parquet(out)
    actions = spark.read.parquet(out)

    job = Ingest(raw, max_points)
    changed = delivered.join(actions.where("action != 'unchanged'"), "path", "left_semi").join(job.users, "user_id", "left_semi")
    replaced = changed.select("activity_id")
    existing = read_tables(spark, tables_root)
    write_table(existing.users, output_root, "users")
    write_table(
        existing.activities.join(replaced, "activity_id", "left_anti").unionByName(activities_of(match_labels(changed, job.users, job.labels))),
        output_root, "activities",
    )
    write_table(
        existing.trackpoints.join(replaced, "activity_id", "left_anti").unionByName(points_of_files(changed).drop("source_file")),
        output_root, "trackpoints",
    )
    return actions


def mode_legs(raw: RawDataset, max_points: int = MAX_POINTS) -> DataFrame:
    """Runs of consecutive points of one file that labels give the same mode.

    A label covers its user's points from its start to its end, whatever the
    file. Of several labels, the latest start wins, then the earliest end, then
    the first mode. Points without a label are in no leg and end the one before.

    Files meet labels by user and day, and take along the labels found; the
    points themselves are dealt out once, by activity.
    """
    job = Ingest(raw, max_points)
    files = job.files.where("status = 'accepted'").join(job.users.where("has_labels"), "user_id", "left_semi")
    times = F.col("points.date_time")

    def days(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("day")

    label = F.struct(
        (-epoch_seconds("start_date_time")).alias("latest_first"), F.col("end_date_time").alias("end"),
        F.col("transportation_mode").alias("mode"), F.col("start_date_time").alias("start"),
    )
    labels = job.labels.where("start_date_time <= end_date_time").select("user_id", label.alias("label")).select(
        "user_id", "label", days(F.col("label.start"), F.col("label.end"))
    )
    found = (
        files.select("user_id", "activity_id", days(F.array_min(times), F.array_max(times)))
        .join(labels, ["user_id", "day"])
        .groupBy("activity_id").agg(F.sort_array(F.collect_set("label")).alias("labels"))
    )
    points = files.join(found, "activity_id").select(
        "activity_id", "user_id", "source_file", "labels", F.posexplode("points.date_time").alias("pos", "date_time")
    )
    covering = F.filter("labels", lambda x: F.col("date_time").between(x["start"], x["end"]))
    moded = points.select(
        "activity_id", "user_id", "source_file", (F.col("pos") + 1).cast("int").alias("seq"), "date_time",
        F.get(covering, F.lit(0))["mode"].alias("transportation_mode"),
    ).where("transportation_mode IS NOT NULL")
    # within a run of one mode, seq and the row number grow together
    row = F.row_number().over(Window.partitionBy("activity_id", "transportation_mode").orderBy("seq"))
    return moded.withColumn("run", F.col("seq") - row).groupBy(
        "activity_id", "user_id", "source_file", "transportation_mode", "run"
    ).agg(
        F.min("seq").alias("start_seq"), F.max("seq").alias("end_seq"), F.count("*").alias("n_points"),
        F.min_by("date_time", "seq").alias("start_time"), F.max_by("date_time", "seq").alias("end_time"),
    ).select("user_id", "source_file", "start_seq", "end_seq", "transportation_mode", "n_points", "start_time", "end_time")


# The same ingest rules in plain SQL (DuckDB dialect), for the queries whose
# output carries no hash id. Shared steps: latest delivery per path, point
# lines, tokens, typed fields and the first short and bad line of each file.
_PLT_STEPS_SQL = r"""
latest AS (
  SELECT path, arg_max(content, modified_at) AS content, count(DISTINCT modified_at) AS n_versions
  FROM plt_files GROUP BY path),
sized AS (
  SELECT path, n_versions, lines, greatest(len(lines) - 6, 0) AS n_points
  FROM (SELECT path, n_versions,
               string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
        FROM latest)),
pts AS (
  SELECT path, i - 6 AS seq, regexp_extract_all(lines[i], '[^,\s]+') AS t
  FROM (SELECT path, lines, unnest(range(7, len(lines) + 1)) AS i FROM sized WHERE n_points BETWEEN 1 AND 2500)),
parsed AS (
  SELECT path, seq, len(t) AS n_tokens, TRY_CAST(t[1] AS DOUBLE) AS lat, TRY_CAST(t[2] AS DOUBLE) AS lon,
         TRY_CAST(t[4] AS DOUBLE) AS alt, TRY_CAST(t[5] AS DOUBLE) AS date_days,
         CASE WHEN regexp_matches(t[6], '^\d{4}[-/]\d{1,2}[-/]\d{1,2}$') AND regexp_matches(t[7], '^\d{1,2}:\d{1,2}:\d{1,2}$')
              THEN try_strptime(replace(t[6], '/', '-') || ' ' || t[7], '%Y-%m-%d %H:%M:%S') END AS date_time
  FROM pts),
checks AS (
  SELECT path, min(CASE WHEN n_tokens < 7 THEN seq END) AS short_at,
         min(CASE WHEN n_tokens < 7 OR lat IS NULL OR lon IS NULL OR alt IS NULL OR date_days IS NULL
                   OR date_time IS NULL THEN seq END) AS bad_at,
         arg_max(date_time, seq) AS last_time
  FROM parsed GROUP BY path),
outcome AS (
  SELECT s.path, s.n_versions, s.n_points, c.short_at, c.bad_at, c.last_time,
         CASE WHEN s.n_points > 2500 THEN 'capped'
              WHEN s.n_points = 0 OR c.bad_at IS NOT NULL THEN 'quarantined' ELSE 'accepted' END AS status
  FROM sized s LEFT JOIN checks c USING (path))
"""

QUARANTINE_BAD_FILES_SQL = f"""
WITH {_PLT_STEPS_SQL}
SELECT path,
       CASE WHEN n_points = 0 THEN 'no_points' WHEN short_at IS NOT NULL THEN 'short_line' ELSE 'bad_value' END
         AS reason,
       (CASE WHEN n_points = 0 THEN NULL WHEN short_at IS NOT NULL THEN short_at ELSE bad_at END)::INT AS line_no
FROM outcome WHERE status = 'quarantined'
"""

_LABEL_STEPS_SQL = r"""
label_latest AS (
  SELECT path, arg_max(content, modified_at) AS content FROM label_files
  WHERE regexp_matches(path, '^Data/[^/]+/labels\.txt$') GROUP BY path),
label_lines AS (
  SELECT regexp_extract(path, '^Data/([^/]+)/labels\.txt$', 1) AS user_id, i AS pos,
         regexp_extract_all(ls[i], '[^,\s]+') AS t
  FROM (SELECT path, ls, unnest(range(2, len(ls) + 1)) AS i
        FROM (SELECT path, string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS ls
              FROM label_latest))),
label_rows AS (
  SELECT user_id, pos, replace(t[1], '/', '') || replace(t[2], ':', '') AS stem,
         {'s': CASE WHEN regexp_matches(t[1], '^\d{4}[-/]\d{1,2}[-/]\d{1,2}$') AND regexp_matches(t[2], '^\d{1,2}:\d{1,2}:\d{1,2}$')
                    THEN try_strptime(replace(t[1], '/', '-') || ' ' || t[2], '%Y-%m-%d %H:%M:%S') END,
          'e': CASE WHEN regexp_matches(t[3], '^\d{4}[-/]\d{1,2}[-/]\d{1,2}$') AND regexp_matches(t[4], '^\d{1,2}:\d{1,2}:\d{1,2}$')
                    THEN try_strptime(replace(t[3], '/', '-') || ' ' || t[4], '%Y-%m-%d %H:%M:%S') END,
          'm': lower(t[5])} AS v
  FROM label_lines WHERE len(t) >= 5),
parsed_labels AS (
  SELECT user_id, stem, arg_max(v, pos) AS v FROM label_rows GROUP BY user_id, stem)
"""

PARSE_LABELS_SQL = f"""
WITH {_LABEL_STEPS_SQL}
SELECT user_id, stem, v.s AS start_date_time, v.e AS end_date_time, v.m AS transportation_mode FROM parsed_labels
"""

_LABELED_FILES_SQL = f"""
WITH {_PLT_STEPS_SQL}, {_LABEL_STEPS_SQL},
flags AS ({INGEST_USERS_SQL}),
accepted AS (
  SELECT regexp_extract(o.path, '^Data/([^/]+)/Trajectory/([^/]+)$', 1) AS user_id,
         regexp_extract(o.path, '^Data/([^/]+)/Trajectory/([^/]+)$', 2) AS source_file, o.last_time
  FROM outcome o WHERE o.status = 'accepted' AND regexp_matches(o.path, '^Data/[^/]+/Trajectory/[^/]+$')),
files AS (
  SELECT a.*, CASE WHEN regexp_matches(a.source_file, '.\\.[^.]*$')
                   THEN regexp_replace(a.source_file, '\\.[^.]*$', '') ELSE a.source_file END AS stem
  FROM accepted a JOIN flags f USING (user_id) WHERE f.has_labels)
"""

LABEL_MODE_MATCH_SQL = f"""
{_LABELED_FILES_SQL}
SELECT f.user_id, f.source_file, f.stem,
       CASE WHEN l.stem IS NULL THEN 'no_label' WHEN l.v.e = f.last_time THEN 'matched' ELSE 'end_mismatch' END
         AS outcome,
       CASE WHEN l.v.e = f.last_time THEN l.v.m END AS transportation_mode,
       l.v.e AS label_end
FROM files f LEFT JOIN parsed_labels l ON l.user_id = f.user_id AND l.stem = f.stem
"""

UNMATCHED_LABELS_SQL = f"""
{_LABELED_FILES_SQL}
SELECT l.user_id, l.stem, l.v.m AS transportation_mode,
       CASE WHEN count(f.stem) = 0 THEN 'no_trajectory' ELSE 'end_mismatch' END AS reason
FROM parsed_labels l JOIN flags g ON g.user_id = l.user_id AND g.has_labels
LEFT JOIN files f ON f.user_id = l.user_id AND f.stem = l.stem
GROUP BY l.user_id, l.stem, l.v.m
HAVING NOT coalesce(bool_or(f.last_time = l.v.e), false)
"""

RAW_FILE_INVENTORY_SQL = f"""
WITH {_PLT_STEPS_SQL},
u AS ({DISCOVER_USERS_SQL}),
per AS (
  SELECT regexp_extract(path, '^Data/([^/]+)/Trajectory/[^/]+$', 1) AS user_id, count(*) AS n_files,
         count(*) FILTER (WHERE status = 'accepted') AS n_accepted,
         count(*) FILTER (WHERE status = 'capped') AS n_capped,
         count(*) FILTER (WHERE status = 'quarantined') AS n_quarantined,
         coalesce(sum(n_points) FILTER (WHERE status = 'accepted'), 0) AS n_points,
         count(*) FILTER (WHERE n_versions > 1) AS n_redelivered
  FROM outcome WHERE regexp_matches(path, '^Data/[^/]+/Trajectory/[^/]+$') GROUP BY 1)
SELECT u.user_id, coalesce(n_files, 0)::BIGINT AS n_files, coalesce(n_accepted, 0)::BIGINT AS n_accepted,
       coalesce(n_capped, 0)::BIGINT AS n_capped, coalesce(n_quarantined, 0)::BIGINT AS n_quarantined,
       coalesce(n_points, 0)::BIGINT AS n_points, coalesce(n_redelivered, 0)::BIGINT AS n_redelivered
FROM u LEFT JOIN per USING (user_id)
"""
