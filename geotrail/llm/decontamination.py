"""Benchmark passages in a corpus, found through an FM-index of every shard of documents.

A phrase is a run of ``width`` words of a benchmark item; an item of fewer words
is one phrase. Each task turns a shard of texts into word numbers and indexes
them: a suffix array gives the Burrows-Wheeler transform, a wavelet matrix
counts a word before any row of it, and backward search narrows all phrases at
once to the rows that begin with them. Occurrences are then located by stepping
back to the nearest sampled suffix position, and spans that touch are merged.

Words of no phrase can't be part of an occurrence. They end a run, and a run
shorter than the shortest phrase isn't indexed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import ALPHANUMERIC, find_words, pieces, utf8
from geotrail.session import ensure_checkpoint_dir

SHARD_BYTES = 16 << 20
#: Words of benchmark items that one pass over the corpus takes along; more items take more passes.
PASS_WORDS = 2_000_000
FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"

_SPLIT = bytes((b + 32 if 65 <= b <= 90 else b) if ALPHANUMERIC[b] or 65 <= b <= 90 else 32 for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    """The lower-cased runs of letters, digits and characters beyond ASCII."""
    return text.translate(_SPLIT).split()


class Phrases(NamedTuple):
    """Phrases as word numbers from 1, by length, and for each the items that hold it."""

    number: dict[bytes, int]
    by_length: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]


def phrases(rows: list[tuple[str | None, list[bytes]]], width: int) -> Phrases:
    number: dict[bytes, int] = {}
    found: dict[int, dict[tuple[int, ...], set[str]]] = {}
    for item, words in rows:
        ids = [number.setdefault(w, len(number) + 1) for w in words]
        n = min(width, len(ids))
        for i in range(len(ids) - n + 1 if n else 0):
            found.setdefault(n, {}).setdefault(tuple(ids[i : i + n]), set()).update([item] if item is not None else [])
    return Phrases(number, {n: np.array(list(p)) for n, p in found.items()}, {n: [sorted(x) for x in p.values()] for n, p in found.items()})


class Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, i: np.ndarray) -> np.ndarray:
        word, bit = i >> 6, (i & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)


class WaveletMatrix:
    """A sequence of numbers as one bit vector for each binary digit."""

    def __init__(self, values: np.ndarray, largest: int):
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in reversed(range(max(1, int(largest).bit_length()))):
            bits = (values >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(bits), int((~bits).sum())))
            values = np.concatenate([values[~bits], values[bits]])

    def rank(self, value: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often ``value`` stands before position ``i``."""
        start = np.zeros_like(i)
        for shift, bits, zeros in self.levels:
            one = (value >> shift & 1).astype(bool)
            a, b = bits.rank(start), bits.rank(i)
            start, i = np.where(one, a + zeros, start - a), np.where(one, b + zeros, i - b)
        return i - start

    def get(self, i: np.ndarray) -> np.ndarray:
        value = np.zeros_like(i)
        for shift, bits, zeros in self.levels:
            bit, ones = bits.get(i), bits.rank(i)
            value |= bit << shift
            i = np.where(bit == 1, ones + zeros, i - ones)
        return value


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of the suffixes, by prefix doubling. Each 0 is a symbol of its own, smaller than all others."""
    breaks = text == 0
    rank = text.astype(np.int64) + int(breaks.sum())
    rank[breaks] = np.arange(breaks.sum())
    length, step = len(text), 0
    while True:
        key = rank
        if step:
            key = rank * (length + 1)
            key[:-step] += rank[step:] + 1
        order = np.argsort(key)
        new = np.concatenate([[False], key[order[1:]] != key[order[:-1]]])
        rank = np.empty(length, np.int64)
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == length - 1:
            return order
        step = step * 2 or 1


class FMIndex:
    """Index of word numbers, in which 0 ends a run. The sequence ends with a 0."""

    def __init__(self, text: np.ndarray, largest: int, sample: int = 16):
        order = suffix_array(text)
        last = text[order - 1]
        self.last = WaveletMatrix(last.astype(np.int64), largest)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=largest + 1))])
        sampled = (order % sample == 0) | (last == 0)  # the beginning of a run ends each walk
        self.sampled, self.positions = Bits(sampled), order[sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row, and the row after the last, of the suffixes that begin with each pattern."""
        low, high = self.before[patterns[:, -1]], self.before[patterns[:, -1] + 1]
        open_ = np.flatnonzero(low < high)
        for j in reversed(range(patterns.shape[1] - 1)):
            word = patterns[open_, j]
            low[open_] = self.before[word] + self.last.rank(word, low[open_])
            high[open_] = self.before[word] + self.last.rank(word, high[open_])
            open_ = open_[low[open_] < high[open_]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows begin in the text."""
        out, going, steps = np.zeros_like(rows), np.arange(len(rows)), 0
        while len(going):
            there = self.sampled.get(rows) == 1
            out[going[there]] = self.positions[self.sampled.rank(rows[there])] + steps
            going, rows, steps = going[~there], rows[~there], steps + 1
            word = self.last.get(rows)
            rows = self.before[word] + self.last.rank(word, rows)
        return out


def word_numbers(texts: list[bytes], wanted: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as the phrases' numbers, 0 for others and after each text, and each text's first.

    Only one text's words are held at a time.
    """
    rows = [np.zeros(0, np.int32)]
    for text in texts:
        words = [*split_words(text), b""]
        rows.append(np.fromiter(map(wanted.number.get, words, repeat(0)), np.int32, len(words)))
    return np.concatenate(rows), np.cumsum([len(r) for r in rows])


def search_shard(ids: np.ndarray, starts: np.ndarray, wanted: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[set[str]]]:
    """For a shard of texts as word numbers: the text, first word and end of every merged span, and each text's items."""
    items: list[set[str]] = [set() for _ in starts[1:]]
    none = np.zeros(0, np.int64)
    if not wanted.by_length:
        return none, none, none, items
    edges = np.flatnonzero(np.diff((ids > 0).view(np.int8), prepend=0, append=0))
    begin, end = edges[::2], edges[1::2]
    long = end - begin >= min(wanted.by_length)
    begin, sizes = begin[long], (end - begin)[long] + 1
    if not len(begin):
        return none, none, none, items
    at = np.arange(sizes.sum()) + np.repeat(begin - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    index = FMIndex(ids[at], len(wanted.number))
    low_high = []
    for n, patterns in wanted.by_length.items():
        low, high = index.search(patterns)
        times = high - low
        which = np.repeat(np.arange(len(patterns)), times)
        rows = np.arange(times.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times)
        first = at[index.locate(rows)]
        owner = np.searchsorted(starts, first, "right") - 1
        for text, pattern in set(zip(owner.tolist(), which.tolist())):
            items[text].update(wanted.items[n][pattern])
        low_high.append((first, first + n))
    first, end = (np.concatenate(x) for x in zip(*low_high))
    if not len(first):
        return none, none, none, items
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], first[1:] > end[:-1]])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(first) - 1]])
    first, end = first[new], end[last]
    owner = np.searchsorted(starts, first, "right") - 1
    return owner, first - starts[owner], end - starts[owner], items


def _finder(wanted: Phrases):
    """Arrow task: adds one block of phrases' findings to those of earlier passes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SHARD_BYTES):
            ids, starts = word_numbers(utf8(batch["text"]), wanted)
            owner, first, end, items = search_shard(ids, starts, wanted)
            spans = [[(x["start"], x["end"]) for x in row or []] for row in batch["spans"].to_pylist()]
            for t, a, b in zip(owner.tolist(), first.tolist(), end.tolist()):
                spans[t].append((a, b))
            known = [sorted(new.union(old or [])) for new, old in zip(items, batch["items"].to_pylist())]
            columns = {name: batch[name] for name in batch.schema.names} | {
                "n_words": pa.array(np.diff(starts) - 1),
                "spans": pa.array([[{"start": a, "end": b} for a, b in merged(row)] for row in spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "items": pa.array(known, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in spans that don't touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def without_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """The text without the words of these spans, which are in order and don't touch."""
    words, kept, at = find_words([text], ALPHANUMERIC_ANY_CASE), [], 0
    for a, b in spans:
        kept.append(text[at : words.start[a]])
        at = int(words.end[b - 1])
    return b"".join([*kept, text[at:]])


def _cut_found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: takes the spans that all passes found out of the texts."""
    for batch in pieces(batches, "text", SHARD_BYTES):
        spans = [[(x["start"], x["end"]) for x in row] for row in batch["spans"].to_pylist()]
        texts = [without_spans(*x).decode() for x in zip(utf8(batch["text"]), spans)]
        yield batch.select([c for c in batch.schema.names if c in ("text", "rest")]).set_column(0, "text", pa.array(texts, batch["text"].type))


def _cutter(wanted: Phrases):
    """Arrow task: takes every occurrence out of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SHARD_BYTES):
            texts, open_ = utf8(batch["text"]), list(range(batch.num_rows))
            changed = set()
            while open_:  # what a cut brings together is searched again
                owner, first, end, _ = search_shard(*word_numbers([texts[i] for i in open_], wanted), wanted)
                for t in sorted(set(owner.tolist())):
                    texts[open_[t]] = without_spans(texts[open_[t]], zip(first[owner == t].tolist(), end[owner == t].tolist()))
                open_ = [open_[t] for t in sorted(set(owner.tolist()))]
                changed.update(open_)
            column = batch["text"]
            if changed:
                whole = column.to_pylist()
                for i in changed:
                    whole[i] = texts[i].decode()
                column = pa.array(whole, column.type)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", column)

    return run


ALPHANUMERIC_ANY_CASE = ALPHANUMERIC.copy()
ALPHANUMERIC_ANY_CASE[65:91] = True


def _passes(items: DataFrame, item: str, text: str, width: int) -> Iterator[Phrases]:
    """The phrases of all items, in blocks of at most ``PASS_WORDS`` words or one item."""
    block, size = [], 0
    for row in items.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        words = split_words((row[1] or "").encode())
        if block and size + len(words) > PASS_WORDS:
            yield phrases(block, width)
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield phrases(block, width)


def find_passages(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", *, width: int = 10) -> DataFrame:
    """Every document with the places where phrases of ``items`` occur.

    Returns ``id, n_words, spans, items``: the number of words, the merged
    spans as first word and the word after the last, and the ids (as sorted
    text) of the items with an occurring phrase. A null text has no words. An
    item without an id is searched for but not named; items that share an id
    count as one. Repeated rows are each searched. Other columns are not read.
    """
    out = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).selectExpr(
        "id", "text", "0L AS n_words", "CAST(NULL AS array<struct<start: long, end: long>>) AS spans", "CAST(NULL AS array<string>) AS items"
    )
    schema = f"id {out.schema['id'].dataType.simpleString()}, text string, {FOUND}"
    for wanted in _passes(items, item, text, width):
        out = out.mapInArrow(_finder(wanted), schema)
    return out.select(F.col("id").alias(id), "n_words", "spans", "items")


def _cut_by_all(rows: DataFrame, blocks: list[Phrases]) -> DataFrame:
    """Cut what any block finds at once, and search the changed texts again until no block finds anything."""
    ensure_checkpoint_dir(rows.sparkSession)
    clean = None
    while True:
        found = rows.selectExpr("*", "0L AS n_words", "CAST(NULL AS array<struct<start: long, end: long>>) AS spans", "CAST(NULL AS array<string>) AS items")
        schema = found.schema
        for wanted in blocks:
            found = found.mapInArrow(_finder(wanted), schema)
        found = found.checkpoint()
        done = found.where("size(spans) = 0").select(rows.columns)
        clean = done if clean is None else clean.unionByName(done)
        hit = found.where("size(spans) > 0")
        if hit.isEmpty():
            return clean
        rows = hit.mapInArrow(_cut_found, rows.schema)


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", *, width: int = 10) -> DataFrame:
    """The same rows and columns, without the passages of ``items`` in their texts.

    The text around a passage stays as it was, and what a cut brings together is
    searched again for all items. Other texts, null ones included, are unchanged.
    """
    names = docs.columns
    out = docs.select(F.col(text).alias("text"), F.struct(*[c for c in names if c != text]).alias("rest")) if len(names) > 1 else docs.select(F.col(text).alias("text"))
    blocks = list(_passes(items, item, text, width))
    if len(blocks) == 1:
        out = out.mapInArrow(_cutter(blocks[0]), out.schema)
    else:
        out = _cut_by_all(out, blocks)
    return out.select(*[F.col("text").alias(c) if c == text else F.col("rest").getField(c).alias(c) for c in names])
