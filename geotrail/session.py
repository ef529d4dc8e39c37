"""Where jobs keep their outputs, checkpoints and streaming state.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
fresh temporary folder of its own; on a cluster the setting is required,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="geotrail-")
    ensure_checkpoint_dir(spark, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, root: str | None = None) -> None:
    """Make ``DataFrame.checkpoint()`` usable, keeping any directory already set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir((root or shared_root(spark)).rstrip("/") + "/rdd")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/geotrail/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one expensive result feeds several outputs: the checkpoint is a
    barrier the optimizer cannot push filters through (so costly expressions
    are not evaluated again inside pushed-down filters), and it survives the
    loss of executors, unlike a cache."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` to a folder of its own under the shared root and read it from there.

    For results of one round that feed the next: Spark takes the size of the
    files for the table's size. A checkpoint keeps the estimate of its plan,
    which multiplies with each join; carried on from round to round, that
    number alone outgrows the driver's memory."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
