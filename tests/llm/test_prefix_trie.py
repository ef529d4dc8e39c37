"""The trie of conversations against a plain listing of all beginnings, on made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from geotrail.llm.prefix_trie import gather_turns, prefix_trie

CHATS = "conv_id long, turns array<struct<role: string, text: string>>, parent_conv_id int"


def plain(chats):
    """The trie's rows, from the list of conversations that begin with each run of turns."""
    members, inner = defaultdict(list), defaultdict(set)
    for i, turns in chats:
        turns = tuple(turns or ())
        for d in range(len(turns) + 1):
            members[turns[:d]].append((i, d == len(turns)))
            if d:
                inner[turns[: d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in inner[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0) + sum(saved[x] for x in inner[node])
    return sorted(
        (min(m)[0], len(node), min(members[node[:-1]])[0] if node else -1, len(m), len(inner[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(i) for i, last in sorted(m) if last).encode()).hexdigest())
        for node, m in members.items()
    )


def rows_of(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


@pytest.mark.parametrize("limit", [10_000, 5, 1])
def test_trie_equals_a_plain_listing(spark, limit):
    # made-up chats of few different turns, so that many begin alike; some empty, one very common, one repeated id, one long
    draw = random.Random(5)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("", "héllo"), ("user", "x" * 70_000)]
    chats = [(i, [draw.choice(turns) for _ in range(draw.randint(0, 5))]) for i in range(60)]
    chats += [(i, turns[:3]) for i in range(1000, 1040)] + [(7, turns[:2]), (99, None), (100, [turns[0]] * 40)]
    df = spark.createDataFrame([(i, t, 1) for i, t in chats], CHATS).repartition(5)
    assert rows_of(prefix_trie(df, limit=limit)) == plain(chats)


def test_empty_table_and_missing_ids(spark):
    assert prefix_trie(spark.createDataFrame([], CHATS)).collect() == []
    assert prefix_trie(spark.createDataFrame([(None, [("user", "hi")], 1)], CHATS)).collect() == []


def test_gathered_turns_are_in_order(spark):
    rows = [(1, 2, "b", "later"), (1, None, None, "first"), (1, 1, "a", None), (1, 1, "a", None), (2, 5, "u", "only")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {1: [("", "first"), ("a", ""), ("a", ""), ("b", "later")], 2: [("u", "only")]}
