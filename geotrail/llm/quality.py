"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

A text is seen as a sequence of word forms: letters become one sign for small,
one for capital and one for other letters, digits another, runs of a sign
shrink to one, and punctuation stays. N-grams of one to three forms and of one to
three words are hashed into ``SLOTS`` slots; a word that repeats the one before it
has a sign of its own instead of the n-gram of one word. The features of a text are their shares, so a long text
weighs as much as a short one, and a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import BASE, find_words, mix, pieces, utf8

SLOTS = 1 << 18
REPEATED = np.uint64(0x5EED)
SAMPLE = 20_000
SCALE = 8.0
PASSES = 3  # over each piece of the sample


def _form(b: int) -> int:
    if b in b" \t\n\x0b\x0c\r\x00":
        return 0x20
    for low, high, sign in ((0x30, 0x39, b"0"), (0x41, 0x5A, b"A"), (0x61, 0x7A, b"a"), (0x80, 0xFF, b"u")):
        if low <= b <= high:
            return sign[0]
    return b


_FORMS = bytes(map(_form, range(256)))


def word_forms(texts: list[bytes]) -> list[bytes]:
    """Each text as the forms of its words."""
    signs = np.frombuffer(b"\x00".join([t.translate(_FORMS) for t in texts]), np.uint8)
    keep = np.ones(len(signs), bool)
    keep[1:] = (signs[1:] != signs[:-1]) | (signs[1:] == 0)
    return signs[keep].tobytes().split(b"\x00") if texts else []


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all features in text order, and each text's first."""
    forms, words = find_words(word_forms(texts), fold_case=False), find_words(texts)
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(texts)), counts)
    n = len(owner)
    stop = np.repeat(words.first[1:], counts)
    at = np.arange(n)

    def runs(one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        follow = lambda j: np.where(at + j < stop, np.concatenate([one, np.zeros(j, np.uint64)])[at + j], np.uint64(j))
        two = mix(one * np.uint64(BASE) + follow(1))
        return two, mix(two * np.uint64(BASE) + follow(2))

    again = np.zeros(n, bool)
    again[1:] = (words.key[1:] == words.key[:-1]) & (owner[1:] == owner[:-1])
    own = np.where(again, REPEATED, words.key)
    slots = np.stack([forms.key, *runs(forms.key), own, *runs(~words.key)], 1) >> np.uint64(3) & np.uint64(SLOTS - 1)
    return slots.astype(np.int64).ravel(), words.first * slots.shape[1]


def scores(weights: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Chance of good quality; the last weight is the bias, which alone scores an empty text."""
    slots, first = features(texts)
    sums = np.concatenate([[0.0], np.cumsum(weights[slots], dtype=np.float64)])
    n = np.diff(first)
    return 1 / (1 + np.exp(-(weights[-1] + SCALE * (sums[first[1:]] - sums[first[:-1]]) / np.maximum(n, 1))))


class Leader:
    """Follow-the-regularised-leader with a learning rate of its own for each slot."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.001, l2: float = 0.01):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0, -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, slots: np.ndarray, label: int) -> None:
        """One step for a text with these slots."""
        at, count = np.unique(slots, return_counts=True)
        at, x = np.append(at, SLOTS), np.append(SCALE * count / max(1, len(slots)), 1.0)
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += g * g


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task over the whole sample: learns its texts one after another."""
    model = Leader()
    for batch in pieces(batches, "text"):
        slots, first = features(utf8(batch["text"]))
        for label, a, b in PASSES * list(zip(batch["label"].to_pylist(), first[:-1].tolist(), first[1:].tolist())):
            model.learn(slots[a:b], label)
    weights = model.weights()
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["slot", "weight"])


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", *, sample: int = SAMPLE) -> np.ndarray:
    """Weights learned from at most ``sample`` labelled rows, the first by a hash of their ids.

    Rows without a label or an id are not used. One task learns the sample, and
    only the ids and labels of these rows are broadcast. Without any labelled
    row all weights are 0 and every score is 0.5.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(sample)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    order = [F.xxhash64(F.lit(1), "id"), F.col("id"), F.col("text")]
    learned = rows.repartition(1).sortWithinPartitions(*order).select("text", "label").mapInArrow(_trained, "slot long, weight double")
    weights = np.zeros(SLOTS + 1)
    for row in learned.collect():
        weights[row.slot] = row.weight
    return weights.astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, score`` of every whole text, higher for better quality.

    A null text is empty, and all wordless texts have the same score. Every row
    is scored by itself; other columns are not read.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores(shared.value, utf8(batch["text"])))], ["id", "score"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id)


def keep_good(docs: DataFrame, weights: np.ndarray, at_least: float, text: str = "text") -> DataFrame:
    """The rows whose texts score ``at_least`` so much, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            yield batch.filter(pa.array(scores(shared.value, utf8(batch[text])) >= at_least))

    return docs.mapInArrow(run, docs.schema)
