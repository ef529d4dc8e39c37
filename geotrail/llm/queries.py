"""The operators applied to the tables of a folder, with production parameters.

Each function takes a Spark session and the folder, reads whole tables and
returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.llm import decontamination, fingerprints, language_model, languages, licenses, main_text, mixing, near_duplicates, quality, token_alignment, token_counts, token_files
from geotrail.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document by a unigram vocabulary of 32,000 pieces."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by three-word shingles with a similarity of 0.85 or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes when sources weigh 1, 2 and 3 in turn."""
    taken = mixing.taken_copies(_table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four in five of the documents that name theirs."""
    docs = _table(spark, folder, "documents")
    out = languages.held_out("doc_id")
    profiles = languages.learn_profiles(docs.where(~out))
    return languages.identify_languages(docs, profiles).select("doc_id", out.alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and digest each document from the files."""
    out = run_dir(spark, "tokens")
    files = token_files.write_token_files(_table(spark, folder, "documents"), out, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_digests(files, out)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of a copy whose second half is replaced."""
    return fingerprints.compare_neighbours(_table(spark, folder, "documents"))


#: Phrases whose every place counts, whatever stands around them.
PHRASES = [
    licenses.Notice("mit", "under the mit license", "under the mit license"),
    licenses.Notice("apache-2", "apache license version 2", "apache license version 2"),
    licenses.Notice("cc-by-nc", "cc by nc", "cc by nc"),
]


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    phrases = [n.key for n in PHRASES]
    notices = [n for n in licenses.NOTICES if n.key not in phrases]
    found = licenses.scan_licenses(_table(spark, folder, "documents"), PHRASES + notices)
    base = F.filter("places", lambda p: p["key"].isin(phrases))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform("base", lambda p: p["start"])).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


#: Documents that score less are of low quality.
GOOD = 0.3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learned from four in five of the labelled ones."""
    docs, out = _table(spark, folder, "documents"), languages.held_out("doc_id")
    weights = quality.train(docs, _table(spark, folder, "labels").where(~out))
    return quality.score_quality(docs, weights).select("doc_id", out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in each document."""
    pieces = tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    short = aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links")
    return token_alignment.count_links(short, pieces).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of each document, learned from six in seven of them."""
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = language_model.score_texts(_table(spark, folder, "documents"), ~out)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
