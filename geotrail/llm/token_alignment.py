"""Alignment of the tokens that two tokenizers make of the same texts.

Neither tokenizer has tokens that go on over a space from one word to the next.
So each text is cut there into windows of a word, and the same windows come back
all the time: they are encoded and aligned once and then looked up. A text
without spaces is one window.

Inside a window, every byte at which both tokenizers end a token closes a group,
and the last tokens of the group are linked.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import pieces
from geotrail.session import ensure_checkpoint_dir

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder's pattern runs out of stack on longer white space.
LONG_SPACE = re.compile(r"\s{10000}")
#: A space after a word; tokens begin there. A last space stays, as the second tokenizer has no tokens for an empty text.
CUT = re.compile(r"(?<=\S) (?!\Z)")
CACHED = 500_000  # windows
KEPT = 50  # characters; longer windows hardly come back


class NotSpelled(Exception):
    """The tokens of a text don't have its bytes."""


def byte_level_tokens(path: str) -> dict[bytes, int]:
    """The ids of a byte-level tokenizer file by the bytes that they stand for.

    Such files write printable bytes as the character of the same number and
    the others, in order, as the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    return {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items()}


class ByteTokens:
    """Ids by a byte-level BPE file; special tokens in a text are plain text."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        ranks = byte_level_tokens(path)
        self.path, self.slow = path, None
        self.encoding = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, text: str) -> list[int]:
        if not LONG_SPACE.search(text):
            return self.encoding.encode_ordinary(text)
        if self.slow is None:
            from tokenizers import Tokenizer

            self.slow = Tokenizer.from_file(self.path)
            self.slow.encode_special_tokens = True
        return self.slow.encode(text, add_special_tokens=False).ids


class PieceTokens:
    """Ids by a sentencepiece file, which puts a space before the text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        piece = self.model.id_to_piece
        self.bytes = [
            bytes([int(piece(i)[3:5], 16)]) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(self.model.get_piece_size())
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


class Aligner(dict):
    """Alignments of windows of text: tokens of each side, the groups as text, and the linked pairs.

    A pair is one number: the first tokenizer's id times the size of the
    second one's vocabulary, plus the second one's id.
    """

    def __init__(self, first: ByteTokens, second: PieceTokens):
        super().__init__()
        self.sides = first, second
        self.names = [str(i) for i in range(max(len(side.bytes) for side in self.sides))]
        self.whole = any(b" " in piece.lstrip(b" ") for piece in second.bytes)  # its tokens can span words

    def __missing__(self, window: str) -> tuple[int, int, bytes, bytes]:
        (bytes_a, bytes_b), name, groups, pairs = (side.bytes for side in self.sides), self.names, [], array("q")
        a, b = self.sides[0].encode(" " + window), self.sides[1].encode(window)
        spelled_a, spelled_b = [bytes_a[x] for x in a], [bytes_b[x] for x in b]
        if not b"".join(spelled_a) == b"".join(spelled_b) == b" " + window.encode():
            raise NotSpelled
        i = j = k = end = 0  # the open group's first tokens, and the second side's token at this byte
        end_b = len(spelled_b[0])
        for at, token in enumerate(a, 1):
            end += len(spelled_a[at - 1])
            while end_b < end:
                k += 1
                end_b += len(spelled_b[k])
            if end_b == end:
                groups.append(f"{','.join([name[x] for x in a[i:at]])}|{','.join([name[x] for x in b[j : k + 1]])}")
                pairs.append(token * len(bytes_b) + b[k])
                i, j = at, k + 1
        found = len(a), len(b), ";".join(groups).encode(), pairs.tobytes()
        if len(window) <= KEPT:
            if len(self) >= CACHED:
                self.clear()
            self[window] = found
        return found

    def align(self, text: str) -> tuple[int, int, bytes, bytes]:
        """Tokens of each side, groups and pairs; nothing if the tokens don't spell the text."""
        if not text:
            return 0, 0, b"", b""
        try:
            n_a, n_b, groups, pairs = zip(*map(self.__getitem__, [text] if self.whole else CUT.split(text)))
        except NotSpelled:
            return 0, 0, b"", b""
        return sum(n_a), sum(n_b), b";".join(groups), b"".join(pairs)


@lru_cache(1)
def aligner(first: str, second: str) -> Aligner:
    """This process's aligner, which keeps its windows from task to task."""
    return Aligner(ByteTokens(first), PieceTokens(second))


def align_tokens(docs: DataFrame, first: str, second: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_a, n_b, n_groups, groups, links`` of every whole text.

    ``first`` is a byte-level BPE file of the ``tokenizers`` library and
    ``second`` a sentencepiece file; every executor can open both. ``groups``
    lists the ids of each group, as ``a1,a2|b1;a3|b2,b3``. ``links`` holds the
    linked pairs in packed form, for :func:`count_links`.

    A text that is null or empty, or that the tokens don't spell byte by byte
    after a space, has no tokens and no groups. Each row is aligned by itself,
    whatever its id; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = aligner(first, second)
        for batch in pieces(batches, "text", 1 << 20):
            n_a, n_b, groups, links = zip(*(windows.align(x or "") for x in batch["text"].to_pylist()))
            packed = [pa.compress(x, "zstd", asbytes=True) if x else x for x in links]
            columns = [batch["id"], pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.binary()).cast(pa.string()), pa.array([len(x) // 8 for x in links], pa.int64()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "groups", "n", "pairs"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, n_a long, n_b long, groups string, n long, pairs binary")
    # a group has one link
    return found.select(F.col("id").alias(id), "n_a", "n_b", F.col("n").alias("n_groups"), "groups", F.struct("n", "pairs").alias("links"))


def _pairs(links: pa.StructArray) -> list[np.ndarray]:
    """The linked pairs of each row."""
    sizes, packed = links.field("n").to_pylist(), links.field("pairs").to_pylist()
    return [np.frombuffer(pa.decompress(x, 8 * n, "zstd", asbytes=True) if n else b"", np.int64) for n, x in zip(sizes, packed)]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: how often each pair is linked in the partition."""
    pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        new, times = np.unique(np.concatenate([pairs[:0], *_pairs(batch["links"])]), return_counts=True)
        both, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, times]), len(both)).astype(np.int64)
        pairs = both
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])


def count_links(aligned: DataFrame, second: str) -> DataFrame:
    """What :func:`align_tokens` returned, with ``n_links, n_best, count_sum`` instead of ``links``.

    A pair's count is the number of links in all rows that join it. ``n_links``
    are a row's links, ``n_best`` those whose pair has the highest count of all
    with the same id of the second tokenizer (the file ``second``), and
    ``count_sum`` adds up the counts.

    The counts are sent to all executors. Of two linked tokens one ends with
    the other, so there can't be more pairs than the vocabularies have bytes,
    twice over, however many texts there are.
    """
    spark = aligned.sparkSession
    ensure_checkpoint_dir(spark)
    aligned = aligned.checkpoint()
    total = aligned.select("links").mapInArrow(_counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair")
    pairs, counts = (total[c].to_numpy() for c in ("pair", "n"))
    b = pairs % len(PieceTokens(second).bytes)
    most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b, counts)
    table = spark.sparkContext.broadcast((pairs, counts, counts == most[b]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = table.value
        for batch in batches:
            at = [np.searchsorted(pairs, x) for x in _pairs(batch["links"])]
            added = [pa.array([f(x) for x in at], pa.int64()) for f in (len, lambda x: int(best[x].sum()), lambda x: int(counts[x].sum()))]
            yield pa.RecordBatch.from_arrays([batch["rest"], *added], ["rest", "n_links", "n_best", "count_sum"])

    others = [c for c in aligned.columns if c != "links"]
    rows = aligned.select(F.struct(*others).alias("rest"), "links")
    found = rows.mapInArrow(run, f"rest {rows.schema['rest'].dataType.simpleString()}, n_links long, n_best long, count_sum long")
    return found.select("rest.*", "n_links", "n_best", "count_sum")
