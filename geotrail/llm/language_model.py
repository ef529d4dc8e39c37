"""Log probabilities of texts by a probabilistic suffix tree over words.

The tree's states are runs of words. A text's next word is predicted by the
longest run before it that is a state, with that run's counts smoothed by the
prediction of the longest shorter state; the root predicts by word frequency. A
run becomes a state if its next words diverge from that prediction: each of its
occurrences is predicted once with the run's other occurrences and once without
the run, and the former must be likelier over all of them.

The tree is as large as the corpus allows and is never in one place. Texts are
packed into blocks of a few megabytes. What a block needs to know are sums over
all blocks: how often a word or run occurs, and what speaks for a run. So a block
asks for the sums of its distinct runs, every run is added up in the task that
its hash names, and the answers go back. A very common run is one row for each
block, however often it occurs. Blocks are kept bucketed by their number, so that
only questions and answers move between tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Generator, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import BASE, find_words, mix, pieces, utf8
from geotrail.session import run_dir

BLOCK = 1 << 20  # tokens
SHARD = 1 << 20  # tokens for each task that adds up
LONGEST = 2  # words of a state
SEEN = 4  # times that a run must occur to be looked at
END = np.uint64(1)


class Block(NamedTuple):
    """Some texts' distinct words as hashes in order, their tokens as places among these, each text's end, and whether it is learned from."""

    words: np.ndarray
    tokens: np.ndarray
    ends: np.ndarray
    learn: np.ndarray


class Totals(NamedTuple):
    """Over all blocks: the sum of a question's first values, and the keys for which it isn't zero."""

    amount: float
    keys: int


Question = tuple[np.ndarray, np.ndarray]
Answer = tuple[np.ndarray, Totals]


def distinct(keys: np.ndarray, *values: np.ndarray) -> tuple[Question, np.ndarray]:
    """Each key once, in order, with the sums of its values; and where every key went."""
    keys, at = np.unique(keys, return_inverse=True)
    return (keys, np.stack([np.bincount(at, v, len(keys)) for v in values])), at


def different_next(sums: np.ndarray) -> np.ndarray:
    """For each run that is a state the number of different words that follow it, and 0 for any other run.

    ``sums`` are over the run's occurrences: how many there are, the different
    next words, those seen once, and what the others gain when each is predicted
    by the rest.
    """
    total, different, once, gain = sums
    different = np.maximum(np.rint(different), 1)
    return np.where(gain + once * np.log(different) > total * np.log(np.maximum(total - 1 + different, 1)), different, 0)[None]


def score_block(block: Block, longest: int = LONGEST, seen: int = SEEN) -> Generator[Question, Answer, tuple[np.ndarray, ...]]:
    """Asks for sums over all blocks, or with four values for what :func:`different_next` makes of them, and returns, for each text: tokens, known tokens, and the log10 probability by the root and by the tree."""
    n = len(block.tokens)
    first = np.concatenate([[0], block.ends[:-1]]) if len(block.ends) else block.ends
    learned = np.repeat(block.learn, np.diff(block.ends, prepend=0)).astype(float)
    place = np.arange(n) - np.repeat(first, np.diff(block.ends, prepend=0))

    keys, run = block.words, block.tokens  # the runs looked at last, and the one that ends at each token
    answer, (amount, words) = yield keys, np.bincount(run, learned, len(keys))[None]
    times = answer[0][run]
    known = times > 0
    root = (times + 1) / (amount + words + 1)
    chance = root.copy()
    for size in range(1, longest + 1):
        # tokens after a run of this size that occurs often enough
        here = np.flatnonzero((place >= size) & (np.concatenate([[0], times[:-1]]) >= seen))
        before, total, taught = run[here - 1], times[here - 1], learned[here]
        question, at = distinct(mix(keys[before] * np.uint64(BASE) + block.words[block.tokens[here]]), taught)
        longer = question[0]
        answer, _ = yield question
        count = answer[0][at]

        # what speaks for the run before: see different_next
        others = np.maximum(count - 1, 1)
        once = taught * (count <= 1)
        gain = (taught - once) * np.log(others / chance[here])
        used = np.bincount(before, minlength=len(keys)) > 0
        answer, _ = yield keys[used], np.stack([np.bincount(before, v, len(keys))[used] for v in (taught, taught / np.maximum(count, 1), once, gain)])
        different = np.zeros(len(keys))
        different[used] = answer[0]
        different = different[before]
        smoothed = (count + different * chance[here]) / (total + different)
        chance[here] = np.where(different > 0, smoothed, chance[here])
        keys, times, run = longer, np.zeros(n), np.zeros(n, np.int64)
        times[here], run[here] = count, at

    added = lambda values: np.add.reduceat(values, first) if n else np.zeros(0)
    return np.diff(block.ends, prepend=0), added(known.astype(np.int64)), added(np.log10(root)), added(np.log10(chance))


def _zip(values: np.ndarray) -> bytes:
    """An array's bytes, all first ones before all second ones, compressed."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), "zstd", asbytes=True) if values.size else b""


def _short(values: np.ndarray) -> np.ndarray:
    """The values in a row, fractions with 24 bits, so that half of their bytes are zero; counts stay exact."""
    return np.where(np.abs(values) < 1 << 24, values.astype(np.float32), values).ravel()


def _unzip(packed: bytes, n: int, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    if not n:
        return np.zeros(0, kind)
    return np.ascontiguousarray(np.frombuffer(pa.decompress(packed, n * size, "zstd", asbytes=True), np.uint8).reshape(size, n).T).view(kind).ravel()


def _blocks(kind: pa.DataType):
    """Arrow task: packs whole texts into blocks; a long text is a block of its own."""

    def block(part: int, rows: list) -> pa.RecordBatch:
        ids, learn, tokens, sizes = (pa.concat_arrays(x) if isinstance(x[0], pa.Array) else np.concatenate(x) for x in zip(*rows))
        words, at = np.unique(tokens, return_inverse=True)
        columns = {
            "block": pa.array([part], pa.int64()), "n": pa.array([len(tokens)], pa.int64()), "n_words": pa.array([len(words)], pa.int64()),
            "ids": pa.ListArray.from_arrays([0, len(ids)], ids.cast(kind)), "learn": pa.ListArray.from_arrays([0, len(ids)], learn),
            "sizes": pa.array([sizes.tolist()], pa.list_(pa.int64())),
            "words": pa.array([_zip(np.diff(words, prepend=np.uint64(0)))], pa.binary()), "tokens": pa.array([_zip(at.astype(np.int32))], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, rows, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in pieces(batches, "text"):
            words = find_words(utf8(batch["text"]))
            sizes = np.diff(words.first) + 1
            tokens = np.insert(words.key, words.first[1:], END)
            if rows and held + len(tokens) > BLOCK:
                yield block(number, rows)
                number, rows, held = number + 1, [], 0
            rows.append((batch["id"], batch["learn"], tokens, sizes))
            held += len(tokens)
        if rows:
            yield block(number, rows)

    return run


def _replay(row: dict, answers: int, totals: list[Totals]):
    """Run a block's algorithm up to the question after so many answers, or to its result."""
    words = np.cumsum(_unzip(row["words"], row["n_words"], np.uint64), dtype=np.uint64)
    tokens = _unzip(row["tokens"], row["n"], np.int32)
    steps = score_block(Block(words, tokens, np.cumsum(np.array(row["sizes"], np.int64)), np.array(row["learn"], bool)), LONGEST, SEEN)
    question = next(steps)
    try:
        for i in range(answers):
            found = [_unzip(a["sums"], a["n"], np.float64) for a in row[f"answer_{i}"] or []]
            question = steps.send((np.concatenate([np.zeros(0), *found])[None], totals[i]))
    except StopIteration as done:
        return done.value
    return question


def _questions(answers: int, totals: list[Totals], shards: int):
    """Arrow task: a block's next question, dealt by ranges of its keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                keys, values = _replay(row, answers, totals)
                shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(shard, prepend=-1)).tolist()
                ranges = list(zip(cuts, [*cuts[1:], len(keys)]))
                columns = {
                    "shard": pa.array(shard[cuts]), "block": pa.array([row["block"]] * len(cuts), pa.int64()), "n": pa.array([b - a for a, b in ranges], pa.int64()),
                    "width": pa.array([len(values)] * len(cuts), pa.int32()),
                    "keys": pa.array([_zip(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in ranges], pa.binary()),
                    "vals": pa.array([_zip(_short(values[:, a:b])) for a, b in ranges], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Answers all blocks' questions to one shard."""
    rows = table.sort_by("block").to_pylist()
    keys = [np.cumsum(_unzip(r["keys"], r["n"], np.uint64), dtype=np.uint64) for r in rows]
    values = [_unzip(r["vals"], r["n"] * r["width"], np.float64).reshape(r["width"], -1) for r in rows]
    (_, sums), at = distinct(np.concatenate(keys), *np.concatenate(values, axis=1))
    if len(sums) == 4:
        sums = different_next(sums)
    ends = np.cumsum([r["n"] for r in rows]).tolist()
    columns = {
        "shard": pa.array([r["shard"] for r in rows], pa.int64()), "block": pa.array([r["block"] for r in rows], pa.int64()), "n": pa.array([r["n"] for r in rows], pa.int64()),
        "sums": pa.array([_zip(_short(sums[:, at[b - r["n"] : b]])) for r, b in zip(rows, ends)], pa.binary()),
        "amount": pa.array([float(sums[0].sum())] * len(rows)), "keys": pa.array([int((sums[0] > 0).sum())] * len(rows), pa.int64()),
    }
    return pa.table(columns)


def _scores(totals: list[Totals]):
    """Arrow task: a block's texts with their scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                n_tokens, known, root, tree = _replay(row.to_pylist()[0], len(totals), totals)
                yield pa.RecordBatch.from_arrays(
                    [row["ids"].flatten(), row["learn"].flatten(), pa.array(n_tokens), pa.array(known), pa.array([int(totals[0].amount)] * len(known)), pa.array(root), pa.array(tree)],
                    ["id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return run


class _Tables:
    """Tables of one run, bucketed by block so that joins on it move no rows."""

    def __init__(self, spark):
        self.spark, self.folder, self.names = spark, run_dir(spark, "language_model"), []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(self, rows: DataFrame) -> DataFrame:
        self.names.append(f"suffix_tree_{uuid.uuid4().hex}")
        """Rows that are dealt by block already are not moved again."""
        rows.write.bucketBy(self.buckets, "block").sortBy("block").option(
            "path", f"{self.folder}/{len(self.names)}"
        ).saveAsTable(self.names[-1])
        return self.spark.table(self.names[-1])

    def forget(self) -> None:
        """Take the run's own tables out of the catalog."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE {name}")


def score_texts(docs: DataFrame, learn: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every whole text's log10 probability, by a tree learned from the rows where ``learn`` is true.

    A text's tokens are its words between white space, with A-Z as a-z, and one
    end. Returns ``id, learn, n_tokens, n_known, train_tokens, base_score,
    score``: known tokens are those that occur in texts learned from, which have
    ``train_tokens`` in all; ``base_score`` is the probability by word frequency
    alone, with one added to each word's count and to that of all unknown words
    together; ``score`` that by the tree.

    A null or empty text has its end only. Rows count each, whatever their id;
    a null in ``learn`` is false. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    kind, arrow = rows.schema["id"].dataType.simpleString(), rows.select("id").limit(0).toArrow().schema.field("id").type
    tables = _Tables(spark)
    blocks = tables.write(rows.mapInArrow(
        _blocks(arrow), f"block long, n long, n_words long, ids array<{kind}>, learn array<boolean>, sizes array<long>, words binary, tokens binary"
    ).repartition(tables.buckets, "block"))
    shards = max(1, (blocks.agg(F.sum("n")).first()[0] or 0) // SHARD)
    totals: list[Totals] = []
    for answers in range(1 + 2 * LONGEST):
        asked = blocks.mapInArrow(_questions(answers, totals, shards), "shard long, block long, n long, width int, keys binary, vals binary")
        answered = asked.groupBy("shard").applyInArrow(_add_up, "shard long, block long, n long, sums binary, amount double, keys long")
        by_block = answered.repartition(tables.buckets, "block").groupBy("block").agg(
            F.sort_array(F.collect_list(F.struct("shard", "n", "sums"))).alias(f"answer_{answers}"),
            F.collect_list(F.struct("shard", "amount", "keys")).alias("totals"),
        )
        written = tables.write(by_block)
        one_each = written.select(F.explode("totals").alias("t")).select("t.*").dropDuplicates(["shard"])
        amount, keys = one_each.agg(F.sum("amount"), F.sum("keys")).first()
        totals = [*totals, Totals(amount or 0.0, keys or 0)]
        blocks = blocks.join(written.drop("totals"), "block", "left")
    scored = blocks.mapInArrow(_scores(totals), f"id {kind}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double").checkpoint()
    tables.forget()
    return scored.withColumnRenamed("id", id)
