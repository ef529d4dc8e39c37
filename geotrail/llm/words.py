"""Words of whole text columns, found and hashed with numpy over UTF-8 bytes.

The functions run inside Arrow tasks. They work in pieces of a few megabytes,
so memory follows the piece and not the partition; a longer text is a piece of
its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
STEP = 1 << 17  # bytes hashed at once, so that the arrays stay in the processor's cache
BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of several texts in order: byte offsets in the joined texts, hashes, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(breaks: Iterable[int]) -> np.ndarray:
    """Which of the 256 byte values belong to a word, given those that end one."""
    inside = np.ones(256, bool)
    inside[list(breaks)] = False
    return inside


NOT_SPACE = byte_class([0x20, *range(0x09, 0x0E)])
#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = byte_class([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@lru_cache(2)
def _byte_keys(fold_case: bool) -> np.ndarray:
    values = np.arange(256, dtype=np.uint64)
    if fold_case:
        values[65:91] += np.uint64(32)
    return mix(values + np.uint64(BASE))


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for base in (BASE, inverse):
        powers = np.full(n + 1, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``limit`` bytes at most, or one row."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64)
        ends = np.cumsum(sizes)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def utf8(column: pa.Array) -> list[bytes]:
    """Each text's UTF-8 bytes; a null text is empty."""
    return pc.fill_null(column, "").cast(pa.binary()).to_pylist()


def find_words(texts: list[bytes], inside: np.ndarray = NOT_SPACE, fold_case: bool = True) -> Words:
    """The maximal runs of ``inside`` bytes of every text, with a 64-bit hash of each.

    With ``fold_case``, A-Z count as a-z. Equal words have equal hashes in any
    process.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    keys, found = _byte_keys(fold_case), []
    at, step = 0, STEP
    while at < len(data):
        part = data[at : at + step]
        run = inside[part]
        if at + step < len(data) and run[-1]:  # don't cut a word
            gaps = np.flatnonzero(~run)
            if not len(gaps):
                step *= 2
                continue
            part, run = part[: gaps[-1] + 1], run[: gaps[-1] + 1]
        edges = np.flatnonzero(np.diff(run.view(np.int8), prepend=0, append=0))
        start, end = edges[::2], edges[1::2]
        power, inverse = _powers(max(STEP, step))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(keys[part] * power[: len(part)], out=sums[1:])
        found.append((start + at, end + at, mix((sums[end] - sums[start]) * inverse[start])))
        at, step = at + len(part), STEP
    start, end, key = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    first = np.searchsorted(start, np.concatenate([[0], np.cumsum(lengths)]))
    return Words(start, end, key, first)


def owners(first: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``width`` words of each text, sorted, and each text's first.

    A text of fewer words, but not none, has its whole sequence as the only run.
    """
    counts = np.diff(words.first)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(first[-1]) - np.repeat(first[:-1], n) + np.repeat(words.first[:-1], n)
    stop = np.repeat(words.first[1:], n)
    key = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.key, np.zeros(width, np.uint64)])
    for j in range(width):
        key = key * np.uint64(BASE) + np.where(at + j < stop, padded[at + j], np.uint64(0))
    key = mix(key)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        key[a:b].sort()
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    new[first[:-1][n > 0]] = True
    return key[new], np.concatenate([[0], np.cumsum(new)])[first]
