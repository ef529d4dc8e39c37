"""The suffix tree's probabilities against one learned in plain Python, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geotrail.llm.language_model import LONGEST, SEEN, score_texts

DOCS = "doc_id long, text string, learn boolean, score string"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def plain(docs):
    """``n_tokens, n_known, train_tokens, base_score, score`` of each text, and each text's next-word distribution at its end."""
    runs, after = Counter(), defaultdict(Counter)
    for _, text, learn, _ in docs:
        if learn:
            t = tuple(tokens(text))
            for size in range(1, LONGEST + 2):
                runs.update(t[i : i + size] for i in range(len(t) - size + 1))
            for size in range(1, LONGEST + 1):
                for i in range(size, len(t)):
                    after[t[i - size : i]][t[i]] += 1
    words = {r[0]: n for r, n in runs.items() if len(r) == 1}
    total = sum(words.values())
    root = lambda word: (words.get(word, 0) + 1) / (total + len(words) + 1)
    states = {}

    def chance(history, word):
        p = root(word)
        for size in range(1, min(LONGEST, len(history)) + 1):
            context = history[-size:]
            if runs[context] < SEEN:
                break
            n, following = runs[context], after[context]
            if context not in states:
                gain = sum(c * math.log((c - 1) / chance(context[1:], w)) if c > 1 else math.log(len(following)) for w, c in following.items())
                states[context] = gain > n * math.log(n - 1 + len(following))
            if states[context]:
                p = (following[word] + len(following) * p) / (n + len(following))
        return p

    out = []
    for i, text, _, _ in docs:
        t = tuple(tokens(text))
        out.append((i, len(t), sum(w in words for w in t), total, sum(math.log10(root(w)) for w in t), sum(math.log10(chance(t[:k], w)) for k, w in enumerate(t))))
    some = [("the", "cat"), ("a",), ()]
    assert all(abs(sum(chance(h, w) for w in [*words, "unheard"]) - 1) < 1e-9 for h in some)  # a distribution for any history
    assert {len(c) for c, kept in states.items() if kept} == {1, 2} and not all(states.values())
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def docs():
    # made-up sentences; odd rows: null, empty and blank texts, a repeated row, no mark, one word many times, one long text
    draw = random.Random(3)
    nouns, verbs = ["cat", "dog", "bird", "The"], ["sees", "hears"]
    sentence = lambda: f"the {draw.choice(nouns)} {draw.choice(verbs)} a {draw.choice(nouns)} {draw.choice('abcdefghijklmnopqrstuvwxyz')}."
    rows = [(i, " ".join(sentence() for _ in range(draw.randint(1, 6))), i % 4 != 0, "x") for i in range(80)]
    return rows + [(100, None, True, "x"), (101, "", True, "x"), (102, " \n\t", False, "x"), (1, rows[1][1], True, "x"), (103, "the cat", None, "x"), (104, "é " * 3000, True, "x"), (105, "w" * 100_000, False, "x")]


def test_scores_equal_a_plain_tree(spark, docs):
    df = spark.createDataFrame(docs, DOCS).repartition(5)
    got = sorted((tuple(r) for r in score_texts(df, F.col("learn")).drop("learn").collect()), key=str)
    want = plain(docs)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    for g, w in zip(got, want):
        assert g[4:] == pytest.approx(w[4:], rel=1e-5)


def test_held_out_texts_are_likelier_by_the_tree(spark, sf001):
    from geotrail.llm.queries import text_probabilities

    rows = text_probabilities(spark, sf001).where("held_out").agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert rows[1] - rows[0] > 0.2 * rows[2]


def test_empty_table_and_nothing_to_learn_from(spark):
    assert score_texts(spark.createDataFrame([], DOCS), F.col("learn")).collect() == []
    (row,) = score_texts(spark.createDataFrame([(1, "a b", False, "x")], DOCS), F.col("learn")).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)
