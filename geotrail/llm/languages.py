"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1 that follows from its code point.
A run of three letters is bound into one vector: the first letter's is rotated
twice, the second's once, and the three are multiplied. A text is the sum of
its runs' vectors, a language the sum of its training texts, and a text's
language is the one whose sum has the largest cosine with the text's.

A run's vector is the same in every text, so a few texts at a time are handled as
a table of counts times a matrix of vectors, of which only so many are made at
once. Memory thus depends on neither the texts' number nor their alphabet.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import mix, pieces

DIMENSIONS = 1024
PIECE = 1 << 17  # bytes of texts handled together
TEXTS = 128  # texts handled together
VECTORS = 1 << 13  # made at once
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """The lower-case letter of every code point; 0 for what is no letter."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(sys.maxunicode + 1)], np.int32)


@lru_cache(100_000)
def letter_vector(code: int) -> np.ndarray:
    """A letter's random vector; the gap between words has one too."""
    words = mix(np.arange(DIMENSIONS // 64, dtype=np.uint64) + np.uint64(code * 64 + 1))
    return np.unpackbits(words.view(np.uint8)).astype(np.int8) * np.int8(2) - np.int8(1)


def runs_of_letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of each text's runs of three (a row for each text), and the three letters of each run.

    What stands between two words counts as one gap, and so do both ends of a text.
    """
    joined = " \x00 ".join(["", *texts, ""]).encode("utf-32-le", "replace")
    raw = np.frombuffer(joined, np.uint32)
    letters = _letters()[raw]
    # the separators are the zero characters that this function put there
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + 3) + 1
    owner_start = ends - sizes - 1
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 0) | (letters[:-1] != 0)
    where = np.flatnonzero(keep)
    letters = letters[where]
    alphabet = np.flatnonzero(np.bincount(letters, minlength=1))
    if alphabet[0] != 0:
        alphabet = np.concatenate([[0], alphabet])
    lookup = np.zeros(int(alphabet[-1]) + 1, np.int64)
    lookup[alphabet] = np.arange(len(alphabet))
    a, size = lookup[letters], len(alphabet)
    middle = np.flatnonzero(a[1:-1] > 0) + 1 if len(a) > 2 else np.zeros(0, np.int64)
    run = (a[middle - 1] * size + a[middle]) * size + a[middle + 1]
    if size**3 <= 1 << 18:
        present = np.flatnonzero(np.bincount(run, minlength=1)) if len(run) else run
        index = np.zeros(size**3, np.int64)
        index[present] = np.arange(len(present))
        run = index[run]
    else:
        present, run = np.unique(run, return_inverse=True)
    owner = np.searchsorted(owner_start, where[middle], "right") - 1
    width = max(1, len(present))
    counts = np.bincount(owner * width + run, minlength=len(texts) * width).reshape(len(texts), width)
    return counts, np.stack([alphabet[present // size**2], alphabet[present // size % size], alphabet[present % size]])


def bundle(counts: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The sum of the runs' vectors for each row of counts."""
    total = np.zeros((len(counts), DIMENSIONS))
    for at in range(0, runs.shape[1], VECTORS):
        letters, where = np.unique(runs[:, at : at + VECTORS], return_inverse=True)
        base = np.stack([letter_vector(int(c)) for c in letters])
        a, b, c = where.reshape(3, -1)
        vectors = np.roll(base, 2, 1)[a] * np.roll(base, 1, 1)[b] * base[c]
        total += counts[:, at : at + VECTORS].astype(np.float32) @ vectors.astype(np.float32)
    return total


def text_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The vector of each text, and whether it has a letter."""
    counts, runs = runs_of_letters(texts)
    return bundle(counts, runs), counts.any(1)


def small_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of few and short texts, or one long one."""
    for batch in pieces(batches, "text", PIECE):
        for at in range(0, batch.num_rows, TEXTS):
            yield batch.slice(at, TEXTS)


def _strings(column: pa.Array) -> list[str]:
    return [x or "" for x in column.to_pylist()]


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: the sum of the texts' vectors for each language of the partition."""
    sums: dict[str, np.ndarray] = {}
    for batch in small_pieces(batches):
        counts, runs = runs_of_letters(_strings(batch["text"]))
        langs = batch["lang"].to_pylist()
        names = sorted(set(langs))
        of = np.stack([counts[[i for i, x in enumerate(langs) if x == name]].sum(0) for name in names])
        for name, total in zip(names, bundle(of, runs)):
            sums[name] = sums.get(name, 0) + total
    for name, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([name] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(total)], ["lang", "place", "value"])


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """A profile of length 1 for every language in ``lang``, from all rows that name one.

    The driver gets 1024 numbers for each language. Languages whose texts hold
    no letter have no profile.
    """
    rows = docs.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sums = rows.mapInArrow(_bundled, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    profiles: dict[str, np.ndarray] = {}
    for row in sums.collect():
        profiles.setdefault(row.lang, np.zeros(DIMENSIONS))[row.place] = row.value
    return {name: v / np.linalg.norm(v) for name, v in sorted(profiles.items()) if v.any()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, lang_pred, score`` of every whole text; the score is the cosine, 0 at least.

    A null text and one without letters are ``und`` with score 0, and so is
    every text if there is no profile. Of equal cosines the first name in
    alphabetical order wins. Other columns are not read.
    """
    names = [*sorted(profiles), UNKNOWN]
    matrix = np.stack([*(profiles[n] for n in names[:-1]), np.zeros(DIMENSIONS)]).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_pieces(batches):
            vectors, known = text_vectors(_strings(batch["text"]))
            cosine = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
            best = np.where(known & (len(names) > 1), cosine[:, : max(1, len(names) - 1)].argmax(1), len(names) - 1)
            score = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([names[i] for i in best.tolist()]), pa.array(score)], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id)


def held_out(id: Column | str) -> Column:
    """Whether a document stays out of training: one in five, by a checksum of its id."""
    id = F.col(id) if isinstance(id, str) else id
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
