"""The raw dataset: directory listing, labeled ids, trajectory and label files.

A raw dataset is four DataFrames, each file held as one row with its whole
text, so that every later step is a column expression on executors:

* ``data_dirs(path)``: every directory under the dataset root, relative to it
  (``Data/<user>`` and ``Data/<user>/Trajectory``);
* ``labeled_ids(line)``: the lines of ``labeled_ids.txt``;
* ``plt_files(path, content, modified_at)``: ``Data/<user>/Trajectory/<file>``;
* ``label_files(path, content, modified_at)``: ``Data/<user>/labels.txt``.

They come either from Parquet tables holding exactly those rows
(:func:`read_raw_tables`) or from a directory tree (:func:`read_raw_tree`).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.schema import RAW_SCHEMAS


@dataclass(frozen=True)
class RawDataset:
    data_dirs: DataFrame
    labeled_ids: DataFrame
    plt_files: DataFrame
    label_files: DataFrame

    def with_plt_files(self, plt_files: DataFrame) -> "RawDataset":
        return replace(self, plt_files=plt_files)

    def with_label_files(self, label_files: DataFrame) -> "RawDataset":
        return replace(self, label_files=label_files)


def _conform(df: DataFrame, name: str) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name].fields])


def read_raw_tables(spark: SparkSession, root: str) -> RawDataset:
    """Read a raw dataset stored as Parquet tables ``<root>/<name>.parquet``."""
    def load(name: str) -> DataFrame:
        return _conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), name)

    return RawDataset(load("data_dirs"), load("labeled_ids"), load("plt_files"), load("label_files"))


def _relative(path_col, pattern: str):
    """The dataset-relative tail of an absolute path or URI, by its fixed
    shape (anchored at the end, so the root itself may contain anything)."""
    return F.regexp_extract(path_col, f"({pattern})$", 1)


def read_raw_tree(spark: SparkSession, root: str) -> RawDataset:
    """Read a raw dataset from a directory tree laid out as

    ``<root>/labeled_ids.txt``, ``<root>/Data/<user>/labels.txt`` and
    ``<root>/Data/<user>/Trajectory/<file>``.

    Files are read whole (one row per file) on executors, and each path is there
    once, which their ``n_versions`` column says. Only the directory names are
    listed by this function, through Hadoop's file system API, because
    file scans return no row for an empty directory and a user with an empty
    ``Trajectory`` folder still counts.
    """
    root = root.rstrip("/")
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    jroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = jroot.getFileSystem(hconf)

    def dirs(pattern: str) -> list[str]:
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/{pattern}")) or []
        return [s.getPath().toString() for s in found if s.isDirectory()]

    dir_paths = dirs("Data/*") + dirs("Data/*/Trajectory")
    data_dirs = spark.createDataFrame([(p,) for p in dir_paths], "path string").select(
        _relative(F.col("path"), r"Data/[^/]+(/Trajectory)?").alias("path")
    )

    labeled_path = f"{root}/labeled_ids.txt"
    if fs.exists(jvm.org.apache.hadoop.fs.Path(labeled_path)):
        labeled_ids = spark.read.text(labeled_path).select(F.col("value").alias("line"))
    else:
        labeled_ids = spark.createDataFrame([], "line string")

    def whole_files(names: str, shape: str) -> DataFrame:
        if not dir_paths:
            return spark.createDataFrame([], RAW_SCHEMAS["plt_files"]).withColumn("n_versions", F.lit(1).cast("bigint"))
        files = spark.read.text(f"{root}/Data", wholetext=True, recursiveFileLookup=True, pathGlobFilter=names)
        return files.where(F.col("_metadata.file_path").rlike(f"{shape}$")).select(
            _relative(F.col("_metadata.file_path"), shape).alias("path"),
            F.col("value").alias("content"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.lit(1).cast("bigint").alias("n_versions"),
        )

    return RawDataset(
        _conform(data_dirs, "data_dirs"),
        _conform(labeled_ids, "labeled_ids"),
        whole_files("*", r"Data/[^/]+/Trajectory/[^/]+"),
        whole_files("labels.txt", r"Data/[^/]+/labels\.txt"),
    )
