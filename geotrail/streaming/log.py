"""Idempotent per-batch output and the read side that merges it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from geotrail.session import ensure_checkpoint_dir


def write_batch_log(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch to ``path/batch_id=<n>``.

    Overwriting that one folder makes a replayed batch replace its earlier
    attempt instead of adding to it."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return sink


def read_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batches of a log, with their ``batch_id``; empty if nothing was written."""
    try:
        return spark.read.option("basePath", path).parquet(f"{path.rstrip('/')}/batch_id=*")
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], f"{schema}, batch_id int")


def latest(log: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """Rows of the latest batch (or largest ``order`` value) per key.

    All rows a key received in that batch are kept, so a batch may replace a
    key's whole set of rows (for example an activity's per-day rows)."""
    newest = log.groupBy(*keys).agg(F.max(order).alias("_newest"))
    return log.join(newest, keys).where(F.col(order) == F.col("_newest")).drop("_newest")


def latest_per_path(log: DataFrame) -> DataFrame:
    """The newest (modified_at, batch_id) of every path."""
    newest = log.groupBy("path").agg(F.max(F.struct("modified_at", "batch_id")).alias("v"))
    return newest.select("path", F.col("v.modified_at").alias("modified_at"), F.col("v.batch_id").alias("batch_id"))


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed
    incrementally) unless the session already chose a state store: the
    de-duplication state of these streams grows with the data."""
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def run_available(query_builder, checkpoint: str, sink, output_mode: str = "update", name: str | None = None):
    """Start a stream over all data available now and wait for it to finish."""
    use_rocksdb_state(query_builder.sparkSession)
    writer = (
        query_builder.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    return q


__all__ = ["ensure_checkpoint_dir", "latest", "latest_per_path", "read_log", "run_available", "write_batch_log"]
