"""Token ids as Arrow files of equal-length sequences, and their digests read back from the files.

Documents are dealt by ranges of their ids, so files and the documents in them
follow one order. Each task encodes its documents, packs the ids one after
another into sequences of ``length`` ids and writes two Arrow IPC files: the
sequences with their masks as fixed-size lists, which a reader maps into memory
and slices without copying, and an index with each document's offset and
length. Only a file's last sequence is padded; the mask tells where. A file is
written under a name of its own attempt and then moved, so a repeated task
leaves one whole file.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import pieces, utf8

SEQUENCES = 256  # sequences in a record batch
END = b"\n"  # can't be a word
CACHED = 800_000
BATCH = 32  # words encoded at once; the library's results take much memory


class WordEncoder:
    """Token ids of texts by a tokenizer that ends a token at white space and drops the space.

    A text's ids are then those of its words in a row, so each word is encoded
    once and its ids are looked up afterwards. Where the tokenizer also folds
    case and parts letters from punctuation, a new word is put together from
    its letters and what follows them. At most ``CACHED`` words are kept.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        whole, letters, rest = (x.ids for x in self.tokenizer.encode_batch_fast(["Word.,", "word", ".,"], add_special_tokens=False))
        self.parts_of = self._letters_and_rest if whole == letters + rest else lambda word: (word, b"")
        self.clear()

    def clear(self) -> None:
        # a word or part that is looked up for the first time gets the next number
        self.number, self.part = defaultdict(count(1).__next__, {END: 0}), defaultdict(count(1).__next__, {b"": 0})
        self.ids, self.start = np.array([self.end_id], self.kind), np.array([0, 1])
        self.part_ids, self.part_start = np.zeros(0, self.kind), np.array([0, 0])

    @staticmethod
    def _letters_and_rest(word: bytes) -> tuple[bytes, bytes]:
        letters = word.rstrip(b".,")
        return (letters.lower(), word[len(letters) :]) if letters.isalpha() else (word, b"")

    def learn(self, words: list[bytes]) -> None:
        """Add the ids of these words, which follow the known ones in number."""
        known = len(self.part)
        at = np.fromiter((self.part[x] for w in words for x in self.parts_of(w)), np.int64, 2 * len(words))
        new, ids, sizes = list(islice(self.part, known, None)), [self.part_ids], []
        for i in range(0, len(new), BATCH):
            found = [x.ids for x in self.tokenizer.encode_batch_fast([x.decode() for x in new[i : i + BATCH]], add_special_tokens=False)]
            ids.append(np.array([i for x in found for i in x], self.kind))
            sizes += map(len, found)
        self.part_ids = np.concatenate(ids)
        self.part_start = np.concatenate([self.part_start, self.part_start[-1] + np.cumsum(sizes, dtype=np.int64)])
        ids, sizes = gather(self.part_ids, self.part_start, at)
        self.ids = np.concatenate([self.ids, ids])
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(sizes[::2] + sizes[1::2])])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text closed by the end id, and the number of each text's ids."""
        if len(self.number) > CACHED:
            self.clear()
        known, rows = len(self.number), []
        for text in texts:
            words = [*text.split(), END]
            rows.append(np.fromiter(map(self.number.__getitem__, words), np.int32, len(words)))
        if len(self.number) > known:
            self.learn(list(islice(self.number, known, None)))
        ids, sizes = gather(self.ids, self.start, np.concatenate(rows))
        return ids, np.diff(np.cumsum(sizes)[np.cumsum([len(r) for r in rows]) - 1], prepend=0)


def gather(values: np.ndarray, start: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``at`` of a table of runs, one after another, and their sizes."""
    sizes = start[at + 1] - start[at]
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1]) + np.repeat(start[at] - ends + sizes, sizes)], sizes


_encoders: dict[tuple[str, int], WordEncoder] = {}


def encoder(path: str, end_id: int) -> WordEncoder:
    """This process's encoder, which keeps its words from task to task."""
    if (path, end_id) not in _encoders:
        _encoders[path, end_id] = WordEncoder(path, end_id)
    return _encoders[path, end_id]


class SequenceWriter:
    """Packs ids into fixed-length sequences of an Arrow file."""

    def __init__(self, sink, length: int, kind):
        self.length, self.kind, self.left = length, kind, np.zeros(0, kind)
        self.types = pa.list_(pa.from_numpy_dtype(kind), length), pa.list_(pa.bool_(), length)
        self.file = pa.ipc.new_file(sink, pa.schema([("input_ids", self.types[0]), ("mask", self.types[1])]))

    def add(self, ids: np.ndarray) -> None:
        whole, block = np.concatenate([self.left, ids]), SEQUENCES * self.length
        full = len(whole) // block * block
        for i in range(0, full, block):
            self._write(whole[i : i + block], block)
        self.left = whole[full:].copy()

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        arrays = [pa.FixedSizeListArray.from_arrays(pa.array(x), type=t) for x, t in zip((ids, mask), self.types)]
        self.file.write_batch(pa.RecordBatch.from_arrays(arrays, ["input_ids", "mask"]))

    def close(self) -> None:
        if real := len(self.left):
            self._write(np.concatenate([self.left, np.zeros(-real % self.length, self.kind)]), real)
        self.file.close()


def _writer(folder: str, tokenizer: str, end_id: int, length: int):
    """Arrow task: writes one file of sequences and one index; returns their names and sizes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        part, mine = TaskContext.get().partitionId(), uuid.uuid4().hex[:8]
        names = [f"{root}/{what}-{part:05d}.arrow" for what in ("tokens", "index")]
        own = [f"{root}/.{mine}-{name.rpartition('/')[2]}" for name in names]
        writer = index = None
        at = rows = 0
        for batch in pieces(batches, "text", 1 << 20):
            encode = encoder(tokenizer, end_id)
            if writer is None:
                sinks = [store.open_output_stream(p) for p in own]
                writer = SequenceWriter(sinks[0], length, encode.kind)
                index = pa.ipc.new_file(sinks[1], pa.schema([("id", batch.schema.field("id").type), ("offset", pa.int64()), ("n_tokens", pa.int64())]))
            ids, counts = encode.encode(utf8(batch["text"]))
            writer.add(ids)
            index.write_batch(pa.RecordBatch.from_arrays([batch["id"], pa.array(at + np.cumsum(counts) - counts), pa.array(counts)], schema=index_schema(batch)))
            at, rows = at + len(ids), rows + batch.num_rows
        if writer is not None:
            writer.close()
            index.close()
            for sink, a, b in zip(sinks, own, names):
                sink.close()
                store.move(a, b)
            yield pa.RecordBatch.from_pydict({"part": [part], "n_docs": [rows], "n_tokens": [at]}, pa.schema([("part", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    return run


def index_schema(batch: pa.RecordBatch) -> pa.Schema:
    return pa.schema([("id", batch.schema.field("id").type), ("offset", pa.int64()), ("n_tokens", pa.int64())])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, id: str = "doc_id", text: str = "text", *, end_id: int, length: int = 2048
) -> DataFrame:
    """Write all documents' ids into ``folder``; returns the files: ``part, n_docs, n_tokens``.

    ``folder`` is a path or address that every executor reaches, ``tokenizer``
    a tokenizer file for the ``tokenizers`` library that drops white space.
    ``end_id`` closes each document. Files and documents follow the ids in
    ascending order, rows without an id first; rows that repeat an id follow
    each other by their texts. A null text is empty and has the end id only.
    An empty table gives no file.
    """
    ordered = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    return ordered.mapInArrow(_writer(folder, tokenizer, end_id, length), "part int, n_docs long, n_tokens long").checkpoint()


class TokenFile:
    """Random access to one file of sequences."""

    def __init__(self, store, path: str):
        source = pa.memory_map(path) if store.type_name == "local" else store.open_input_file(path)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("input_ids").type.list_size

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from one offset to another; a view of the file if they lie in one batch."""
        block, parts = SEQUENCES * self.length, []
        while start < stop:
            k, i = divmod(start, block)
            end = min(stop, (k + 1) * block)
            parts.append(self.file.get_batch(k).column("input_ids").flatten().to_numpy()[i : i + end - start])
            start = end
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _reader(folder: str):
    """Arrow task: reads files of sequences and digests every document in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        _encoders.clear()  # all files are written; later stages need the memory
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part, before in zip(batch["part"].to_pylist(), batch["before"].to_pylist()):
                tokens = TokenFile(store, f"{root}/tokens-{part:05d}.arrow")
                with store.open_input_file(f"{root}/index-{part:05d}.arrow") as source:
                    index = pa.ipc.open_file(source)
                    for rows in map(index.get_batch, range(index.num_record_batches)):
                        offset, count = rows["offset"].to_numpy(), rows["n_tokens"].to_numpy()
                        ids = tokens.ids(int(offset[0]), int(offset[-1] + count[-1])).astype("<u4")
                        ends = np.cumsum(count)
                        digests = [zlib.crc32(ids[a:b]) for a, b in zip((ends - count).tolist(), ends.tolist())]
                        yield pa.RecordBatch.from_arrays([rows["id"], pa.array(offset + before), rows["n_tokens"], pa.array(digests, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])

    return run


def read_token_digests(files: DataFrame, folder: str, id: str = "doc_id", kind: str = "long") -> DataFrame:
    """What the files hold for each document: ``id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids_crc32`` is the unsigned CRC-32 of the document's ids as little-endian
    32-bit integers. ``files`` is what :func:`write_token_files` returned; the
    driver adds up one number for each file.
    """
    spark = files.sparkSession
    rows = sorted((r.part, r.n_tokens) for r in files.collect())
    before = np.concatenate([[0], np.cumsum([n for _, n in rows])]).tolist()
    parts = spark.createDataFrame([(p, b) for (p, _), b in zip(rows, before)], "part int, before long")
    return parts.repartition(max(1, len(rows))).mapInArrow(_reader(folder), f"id {kind}, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id)
