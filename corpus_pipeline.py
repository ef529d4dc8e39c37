"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and pack a corpus.

Every stage takes (spark, docs, folder), where the folder holds the tables, and
returns a DataFrame that is written as Parquet and read again for the next one.
All stages but the last return the columns of ``docs``, whatever these are
besides ``doc_id``, ``text`` and ``source``. Null texts count as empty, and an
empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.llm import decontamination, mixing, near_duplicates, quality, token_files
from geotrail.llm.queries import GOOD, tokenizer_file
from geotrail.session import run_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out what a classifier, trained on the labelled documents, takes for low quality."""
    weights = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, weights, GOOD)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group that is alike in 0.8 of its five-word runs.

    Rows that repeat an id are one document, of which the row with the longest
    text stays. Rows without an id all stay.
    """
    groups = near_duplicates.near_duplicates(docs).where("doc_id IS NOT NULL")
    ids = groups.groupBy("doc_id").agg(F.min("kept").alias("kept"), F.count("*").alias("times")).where("NOT kept OR times > 1").checkpoint()
    once = docs.join(ids, "doc_id", "left_anti").select(docs.columns)
    repeated = ids.where("kept")
    if repeated.isEmpty():
        return once
    longest = F.max_by(F.struct(*docs.columns), F.struct(F.length("text"), "text"))
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(longest.alias("row")).select("row.*"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the passages of benchmark items out of the texts."""
    clean = decontamination.remove_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents until each source has its target share of all words."""
    return mixing.mix_sources(docs)


def packed_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files; return each document's place in them and a digest read from there."""
    out = run_dir(spark, "corpus")
    files = token_files.write_token_files(docs, out, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_digests(files, out)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("token files", packed_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns what the last one does."""
    out = run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
