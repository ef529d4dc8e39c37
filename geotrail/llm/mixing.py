"""Mixing sources to target weights by repeating and thinning out documents, with DataFrame functions only.

The words of every source are added up once. A source's target comes from its
weight, and the rate is target over size: each document is taken floor(rate)
times, and once more with a chance equal to the rest. That chance is drawn by
hashing the document's id with a seed, so reruns agree. Of ``SEEDS`` seeds, each
source uses the one that brings its total nearest to the target, which matters
where a source has few documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.session import ensure_checkpoint_dir

SPACE = r"[\x20\x09-\x0D]+"
SEEDS = 16


def n_words(text: Column | str) -> Column:
    """The number of words between white space; a null text has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACE), "")), F.lit(0)).cast("long")


def chance(id: Column | str, seed: int | Column) -> Column:
    """A number from 0 to below 1 that depends on the id and the seed alone."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(seed.cast("int"), id), 11) / F.lit(float(2**53))


def rising_weights(totals: DataFrame, steps: int = 3) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in the order of their code points, null last.

    The window runs over one row for each source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return totals.withColumn("weight", ((place - 1) % steps + 1).cast("double"))


def source_targets(totals: DataFrame, most: int = 3) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: shares of all words by weight.

    A target stops at ``most`` times its source's size, and what is above goes
    to the others by weight. Sorted by the level at which they stop, the
    sources fill up one after another, so the level that all others share
    follows from running sums over this table of one row for each source.
    """
    cap = F.col("source_size") * most
    everything, so_far = Window.partitionBy(), Window.orderBy("stops_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("cap").over(so_far), F.lit(0))
    taken = F.coalesce(F.sum("weight").over(so_far), F.lit(0.0))
    return (
        totals.withColumn("cap", cap)
        .withColumn("stops_at", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - full) / (F.sum("weight").over(everything) - taken))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.when(F.col("stops_at") <= F.col("level"), F.col("cap").cast("double")).otherwise(F.col("weight") * F.col("level")))
        .drop("cap", "stops_at", "level")
    )


def mixing_rates(sizes: DataFrame, weights=rising_weights, most: int = 3) -> DataFrame:
    """For every source of ``id, source, size``: ``source, source_size, target, rate, seed``.

    ``weights`` adds a positive ``weight`` to ``source, source_size``. A source
    without words has the rate 1.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = source_targets(weights(totals), most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    ).checkpoint()
    part = F.col("rate") - F.floor("rate")
    drawn = [F.sum(F.when(chance("id", k) < part, F.col("size")).otherwise(0)).alias(f"drawn_{k}") for k in range(SEEDS)]
    trials = sizes.alias("s").join(rates.alias("r"), F.col("s.source").eqNullSafe(F.col("r.source"))).select("id", "size", "r.*").groupBy(
        "source", "source_size", "target", "rate"
    ).agg(*drawn)
    off = lambda k: F.abs(F.col(f"drawn_{k}") + F.floor("rate") * F.col("source_size") - F.col("target"))
    best = F.array_min(F.array(*[F.struct(off(k).alias("off"), F.lit(k).alias("seed")) for k in range(SEEDS)]))
    return trials.select("source", "source_size", "target", "rate", best["seed"].alias("seed"))


def taken_copies(docs: DataFrame, weights=rising_weights, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document: ``id, source, size, source_size, target, copies``.

    A null source is a source of its own. A text without words has size 0 and
    adds nothing to any total. Rows that share an id (or have none) share its
    chance. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(F.col(id).alias("id"), F.col(source).alias("source"), n_words(F.col(text)).alias("size")).checkpoint()
    rates = mixing_rates(sizes, weights)
    return (
        sizes.alias("s")
        .join(rates.alias("r"), F.col("s.source").eqNullSafe(F.col("r.source")))
        .select(F.col("id").alias(id), F.col("s.source").alias(source), "size", "source_size", "target", copies("id").alias("copies"))
    )


def copies(id: str) -> Column:
    """Whole repeats, and one more by chance."""
    return (F.floor("rate") + (chance(id, F.col("seed")) < F.col("rate") - F.floor("rate")).cast("long")).cast("long")


def mix_sources(docs: DataFrame, weights=rising_weights, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: every document as many times as it is taken, with its columns unchanged."""
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(F.col(id).alias("id"), F.col(source).alias("source"), n_words(F.col(text)).alias("size")).checkpoint()
    rates = mixing_rates(sizes, weights).select(F.struct("source", "rate", "seed").alias("mixing"))
    times = F.expr("floor(mixing.rate)") + (chance(F.col(f"doc.{id}"), F.col("mixing.seed")) < F.expr("mixing.rate - floor(mixing.rate)")).cast("long")
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(rates, F.col(f"doc.{source}").eqNullSafe(F.col("mixing.source")))
        .select("doc", F.explode(F.array_repeat(F.lit(True), times.cast("int"))))
        .select("doc.*")
    )
