"""Document fingerprints that are sensitive to edits: Order MinHash over runs of characters.

Every run of ``WIDTH`` characters of a text is numbered by its occurrence, so
that repeats count, and hashed. The hash deals it to one of 64 bins; of each bin
the two smallest are selected, put back into text order and hashed together. Two
texts agree in a bin when they share both runs in the same order, so moved and
replaced passages lower the likeness, as they raise the edit distance. Runs of
characters serve every script and length alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import BASE, mix, pieces

BINS = 64
WIDTH = 8
AT_ONCE = 1 << 16  # bytes of text; the arrays for more don't fit a processor's cache
SCHEMA = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def characters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character of all texts, from its UTF-8 bytes, and each text's first."""
    data = np.frombuffer(b"".join([*texts, b"\0\0\0"]), np.uint8)
    lead = data & 0xC0 != 0x80
    at = np.flatnonzero(lead)[:-3]
    code, more = data[at].astype(np.uint64), np.ones(len(at), bool)
    if len(at) + 3 < len(data):
        for j in (1, 2, 3):
            more &= ~lead[at + j]
            code = np.where(more, code << np.uint64(8) | data[at + j], code)
    return code, np.searchsorted(at, np.cumsum([0, *map(len, texts)]))


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """A row of 64 numbers for each text; 0 stands for a bin without a run of characters.

    A text of fewer characters than a run has, but not none, is one run."""
    ends, at, found = np.cumsum([0, *map(len, texts)]), 0, [np.zeros((0, BINS), np.uint16)]
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + AT_ONCE, "right")) - 1)
        found.append(_fingerprints(texts[at:stop]))
        at = stop
    return np.concatenate(found)


def _fingerprints(texts: list[bytes]) -> np.ndarray:
    """The same for few texts, all in one go."""
    code, first = characters(texts)
    counts = np.diff(first)
    n = np.maximum(counts - WIDTH + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(texts)), n)
    at = np.arange(n.sum()) + np.repeat(first[:-1] - np.cumsum(n) + n, n)
    padded = np.concatenate([code, np.zeros(WIDTH, np.uint64)])
    rolled = np.zeros(len(code), np.uint64)
    for j in range(WIDTH):
        rolled = rolled * np.uint64(BASE) + padded[j : j + len(code)]
    key = rolled[at]
    for i in np.flatnonzero((counts > 0) & (counts < WIDTH)):  # nothing of the next text
        own = 0
        for c in code[first[i] : first[i + 1]].tolist():
            own = (own * BASE + c) % (1 << 64)
        key[n[:i].sum()] = own
    key = mix(key)

    # number the occurrences of a run in its text
    whose = key ^ mix(owner.astype(np.uint64))
    order = np.argsort(whose, kind="stable")
    new = np.concatenate([[True], whose[order[1:]] != whose[order[:-1]]])[: len(order)]
    place = np.arange(len(order))
    nth = np.empty(len(order), np.uint64)
    nth[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    key = mix(key + nth * np.uint64(BASE))

    low = 40
    dealt = (owner.astype(np.uint64) * np.uint64(BINS) + (key >> np.uint64(58))) << np.uint64(low) | key & np.uint64((1 << low) - 1)
    order = np.argsort(dealt)
    bin_ = (dealt[order] >> np.uint64(low)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bin_[1:] != bin_[:-1]])[: len(bin_)])
    second = np.minimum(first + 1, max(len(bin_) - 1, 0))
    a, b = order[first], order[second]
    alone = (bin_[second] != bin_[first]) | (second == first)
    b = np.where(alone, a, b)
    pair = mix(key[np.minimum(a, b)] * np.uint64(BASE) + np.where(alone, np.uint64(0), key[np.maximum(a, b)]))
    out = np.zeros(len(texts) * BINS, np.uint16)
    out[bin_[first]] = pair % np.uint64(65535) + np.uint64(1)
    return out.reshape(-1, BINS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the bins filled in either fingerprint that agree; 1 for two empty texts."""
    filled = ((a != 0) | (b != 0)).sum(1)
    return np.where(filled == 0, 1.0, ((a == b) & (a != 0)).sum(1) / np.maximum(filled, 1))


def _compare(ids: list, texts: list[str], marks: np.ndarray, id_type: pa.DataType, edges: bool = True) -> pa.RecordBatch:
    """Rows for all texts but the last, each compared with the one after it."""
    edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:])]
    raw = [x.encode() for x in edited]
    other = fingerprints(raw)
    n = len(edited)
    columns = {
        "id": pa.array(ids[:n], id_type),
        "n_chars": pa.array([len(x) for x in texts[:n]], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in raw], pa.string()),
        "fingerprint": pa.array([x.tobytes().hex() for x in marks[:n]], pa.string()),
        "edited_fingerprint": pa.array([x.tobytes().hex() for x in other], pa.string()),
        "near_edited": pa.array(likeness(marks[:n], other)),
        "near_next": pa.array(likeness(marks[:n], marks[1:])),
        "part": pa.nulls(n, pa.int32()),
        "edge": pa.nulls(n, pa.int32()),
        "text": pa.nulls(n, pa.string()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task over sorted documents: compares neighbours and hands on the first and the last document."""
    part, last, kind = TaskContext.get().partitionId(), None, None

    def edge(which: int, id, text: str) -> pa.RecordBatch:
        row = _compare([None], [""], np.zeros((1, BINS), np.uint16), kind).to_pydict()
        row = {k: [None] for k in row} | {"id": [id], "part": [part], "edge": [which], "text": [text]}
        types = _compare([None], [""], np.zeros((1, BINS), np.uint16), kind).schema
        return pa.RecordBatch.from_pydict(row, types)

    for batch in pieces(batches, "text", 2 << 20):
        kind = batch["id"].type
        ids, texts = batch["id"].to_pylist(), [x or "" for x in batch["text"].to_pylist()]
        marks = fingerprints([x.encode() for x in texts])
        if last is None:
            yield edge(0, ids[0], texts[0])
        else:
            ids, texts, marks = [last[0], *ids], [last[1], *texts], np.concatenate([last[2], marks])
        if len(texts) > 1:
            yield _compare(ids, texts, marks, kind)
        last = ids[-1], texts[-1], marks[-1:]
    if last is not None:
        yield edge(1, *last[:2])


def _sewn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task over the parts' first and last documents: compares each last with the next part's first."""
    head = tail = None
    for batch in batches:
        kind = batch["id"].type
        for id, text, edge in zip(*(batch[c].to_pylist() for c in ("id", "text", "edge"))):
            if edge == 1:
                tail = id, text
                continue
            if tail is not None:
                yield _compare([tail[0], id], [tail[1], text], fingerprints([tail[1].encode(), text.encode()]), kind)
            head = head or (id, text)
    if tail is not None:
        yield _compare([tail[0], head[0]], [tail[1], head[1]], fingerprints([tail[1].encode(), head[1].encode()]), kind)


def compare_neighbours(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and an edited copy of it, and tell how alike they are.

    In the copy, the second half of the characters (the smaller half) gives way
    to as many characters from the start of the next document in descending id
    order, or to all of it if that is shorter; after the last comes the first.
    Returns ``id``, the number of characters, the copy's SHA-256, both
    fingerprints as text, and the likeness, from 0 to 1, of the document's
    fingerprint to the copy's and to the next document's.

    A null text is empty; two empty texts are alike. Rows without an id come
    last, and rows that repeat an id follow each other by their texts. Equal
    texts have equal fingerprints. Only two documents of each range of ids are
    handed to the task that compares over the ranges' borders.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {SCHEMA}, part int, edge int, text string"
    order = F.col("id").desc()
    found = rows.repartitionByRange(order).sortWithinPartitions(order, "text").mapInArrow(_in_order, schema).checkpoint()
    borders = found.where("edge IS NOT NULL").coalesce(1).sortWithinPartitions("part", "edge").mapInArrow(_sewn, schema)
    return found.where("edge IS NULL").unionByName(borders).drop("part", "edge", "text").withColumnRenamed("id", id)
