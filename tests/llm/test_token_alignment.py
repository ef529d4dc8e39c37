"""Token alignment against a plain comparison of byte ends on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from geotrail.llm import queries
from geotrail.llm.token_alignment import Aligner, ByteTokens, PieceTokens, byte_level_tokens

# made-up texts: special tokens as plain text, the space mark itself, no spaces, much white space, other scripts
TEXTS = [
    "The quick brown fox doesn't jump over 12,345 lazy dogs.", "The quick brown fox doesn't jump over 12,345 lazy dogs.", None, "", " ", "a ▁ b",
    "end <|endoftext|> here </s><s>", "tabs\tand\r\nlines\n\n  indented", "nospacesatall" * 300, "的一是不了人我在有他" * 40, "x" + " " * 12000 + "y", "é🙂 \x00 naïve",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, x, 7) for i, x in enumerate(TEXTS)] + [(0, TEXTS[0], 8)]
    spark.createDataFrame(rows, "doc_id long, text string, links int").write.parquet(f"{out}/documents.parquet")
    return out


def plain(rows):
    """Every row's result, from the byte ends of all tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = os.environ["TOKENIZER_DIR"]
    first, second = Tokenizer.from_file(f"{files}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{files}/piece_bpe_32k.model")
    first.encode_special_tokens = True
    bytes_a = {i: b for b, i in byte_level_tokens(f"{files}/byte_bpe_50k.json").items()}

    def bytes_b(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def ends(tokens):
        at, out = 0, {}
        for k, token in enumerate(tokens):
            at += len(token)
            out[at] = k + 1
        return out

    found, counts = [], Counter()
    for doc, text in rows:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        spelled = [bytes_a[i] for i in a], [bytes_b(i) for i in b]
        if any(b"".join(x) != (" " + (text or "")).encode() for x in spelled):
            a, b, spelled = [], [], ([], [])
        ends_a, ends_b = map(ends, spelled)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            groups.append(",".join(map(str, a[i : ends_a[end]])) + "|" + ",".join(map(str, b[j : ends_b[end]])))
            i, j = ends_a[end], ends_b[end]
            links.append((a[i - 1], b[j - 1]))
        counts.update(links)
        found.append((doc, len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return sorted(
        (doc, n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc, n_a, n_b, groups, links in found
    )


def test_links_equal_a_plain_comparison(spark, folder):
    got = sorted(tuple(r) for r in queries.token_links(spark, folder).collect())
    assert got == plain([(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()])
    zeros = {r[0] for r in got if not r[1]}
    assert zeros == {2, 3, 5}  # null, empty, and a text with the space mark


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.token_links(spark, str(tmp_path)).collect() == []


@pytest.fixture(scope="module")
def sides():
    files = os.environ["TOKENIZER_DIR"]
    return ByteTokens(f"{files}/byte_bpe_50k.json"), PieceTokens(f"{files}/piece_bpe_32k.model")


def test_known_words_are_not_encoded_again(sides, monkeypatch):
    windows = Aligner(*sides)
    one, two = windows.align("green apples and red pears"), windows.align("pears")
    for side in sides:
        monkeypatch.setattr(side, "encode", lambda text: pytest.fail(f"encodes {text!r} again"))
    again = windows.align("green apples and red pears pears")
    assert again == (one[0] + two[0], one[1] + two[1], one[2] + b";" + two[2], one[3] + two[3])


def test_words_have_the_tokens_of_the_whole_text(sides):
    # made-up texts of words, marks and all kinds of white space, in any order
    parts = ["The", "apple", "'s", "don't", "12", "3.5", "...", "é", "🙂", "的一是", "</s>", "\x00", " ", "  ", "   ", "\n", "\t", "\r\n", "\u00a0", "\u2003", "\u3000", "\x1c", "\x85"]
    draw, windows = random.Random(5), Aligner(*sides)
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        n_a, n_b, groups, _ = windows.align(text)
        a, b = zip(*(group.split("|") for group in groups.decode().split(";")))
        assert ",".join(a) == ",".join(map(str, sides[0].encode(" " + text))), text
        assert ",".join(b) == ",".join(map(str, sides[1].encode(text))), text
        assert (n_a, n_b) == (",".join(a).count(",") + 1, ",".join(b).count(",") + 1)
