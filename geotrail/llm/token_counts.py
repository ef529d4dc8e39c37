"""Token counts by a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton of the vocabulary lists every piece that ends at each
character of a word, longest first. Dynamic programming keeps, for each
position, the best score of a way to get there and that way's number of pieces.
The rules are those of common unigram tokenizers: spaces become the marker
``▁``; of ways with equal scores the one whose last piece begins first stays; a
character outside the vocabulary scores ten below the worst piece. Such a
character is as many tokens as it has UTF-8 bytes if the vocabulary has pieces
for bytes; otherwise all of them in a row are one token. Pieces hold spaces only
at their start, so each word is counted once, together with the spaces before
it, and its count is looked up afterwards.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import pieces, utf8

MARK = "▁"
UNKNOWN = 10.0
CACHED = 1_000_000


def ranked_vocabulary(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece file with log probabilities that follow from their ranks by Zipf's law.

    A vocabulary of merges holds ranks and no probabilities. Control and byte
    pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    skip = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    found = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not skip(i)]
    total = math.log(sum(1 / (i + 1) for i in range(len(found))))
    return {piece: -math.log(i + 1) - total for i, piece in enumerate(found)}


def words_only(text: bytes) -> bytes:
    """Each word after one space."""
    return b"".join(b" " + word for word in text.split())


class PieceCounter(dict):
    """Number of tokens of each word with the spaces before it (as UTF-8), worked out when first asked for.

    ``normalize`` says which white space of a text counts. With ``byte_pieces``,
    characters outside the vocabulary are counted by their bytes.
    """

    def __init__(self, vocabulary: dict[str, float], normalize: Callable[[bytes], bytes] = words_only, byte_pieces: bool = False):
        super().__init__()
        self.normalize, self.byte_pieces = normalize, byte_pieces
        known = {" ", *"".join(vocabulary)}
        apart = re.escape(bytes(b for b in range(128) if byte_pieces and chr(b) not in known))  # no piece goes over these
        self.parts = re.compile(b" *[^ %b]+| +" % apart + (b"|[%b]+" % apart if apart else b""))
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.automaton.add_word(piece, (len(piece), score))
        if vocabulary:
            self.automaton.make_automaton()
        self.single = {p for p in vocabulary if len(p) == 1}
        self.unknown = min(vocabulary.values(), default=0.0) - UNKNOWN

    def __missing__(self, word: bytes) -> int:
        self[word] = count = self.count(word.decode().replace(" ", MARK))
        return count

    def count(self, text: str) -> int:
        """Tokens of the best way through a text whose spaces are markers."""
        n, unset = len(text), -math.inf
        best, number, strange = [0.0] + [unset] * n, [0] * (n + 1), [False] * (n + 1)
        matches = self.automaton.iter(text) if len(self.automaton) else iter(())
        match = next(matches, None)
        for end in range(1, n + 1):
            while match is not None and match[0] == end - 1:
                size, score = match[1]
                if score + best[end - size] > best[end]:
                    best[end], number[end] = score + best[end - size], number[end - size] + 1
                match = next(matches, None)
            if text[end - 1] not in self.single and self.unknown + best[end - 1] > best[end]:
                best[end], strange[end] = self.unknown + best[end - 1], True
                number[end] = number[end - 1] + (len(text[end - 1].encode()) if self.byte_pieces else not strange[end - 1])
        return number[n]

    def total(self, text: bytes) -> int:
        return sum(map(self.__getitem__, self.parts.findall(self.normalize(text))))


@lru_cache(1)
def file_counter(path: str) -> PieceCounter:
    """A counter with the vocabulary of a sentencepiece file and the file's own settings for white space and bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    byte_pieces = any(map(model.is_byte, range(model.get_piece_size())))
    return PieceCounter(ranked_vocabulary(path), lambda text: model.normalize(text).replace(MARK.encode(), b" "), byte_pieces)


def count_tokens(docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_tokens`` of every whole text.

    ``vocabulary`` is a sentencepiece file that every executor can open. White
    space counts as that file's settings have it. A null or empty text has no
    tokens. Every row is counted by itself, whatever
    its id; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = file_counter(vocabulary)
        for batch in pieces(batches, "text"):
            if len(counter) > CACHED:
                counter.clear()
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([counter.total(t) for t in utf8(batch["text"])], pa.int64())], ["id", "n_tokens"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long").withColumnRenamed("id", id)
