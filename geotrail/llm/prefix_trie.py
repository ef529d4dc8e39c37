"""A trie of conversations: which ones begin with the same turns, and how much text they share.

A turn is named by a hash of its role and text, and a conversation is the string
of its turns' names. The trie is built as a burst trie. At first all strings lie
in one container under the root. A container with more than ``limit`` strings is
burst: its head becomes a node of the upper trie, and its strings are dealt by
their next turn to containers of their own. What is left is small enough for one
task each, which sorts its strings and sweeps over them once to close node after
node. The nodes above are added up from the containers below them.

Equal conversations are one string with a list of ids, packed before the strings
are dealt, so that thousands of copies don't fill a container.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.session import ensure_checkpoint_dir

WIDTH = 20  # bytes of a turn's name: 16 of its hash and 4 of its text's size
LIMIT = 10_000
PACKED = 50_000  # ids in one row
SALTS = 32


def gather_turns(rows: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``id, turns`` from one row per turn: the roles and texts in the order of ``turn``, null first.

    A null role or text becomes empty. Turns with the same number follow each
    other by role and text; repeated rows are turns of their own.
    """
    words = (F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text")))
    ordered = F.sort_array(F.collect_list(F.struct(F.col(turn).isNotNull().alias("numbered"), F.col(turn).alias("turn"), *words)))
    return rows.groupBy(id).agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def turn_name(turn: Column) -> Column:
    """The bytes that stand for a turn; they end with the size of its text in UTF-8."""
    whole = F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"])
    return F.unhex(F.concat(F.md5(whole), F.lpad(F.hex(F.octet_length(turn["text"])), 8, "0")))


def prefix(path: Column | str, depth: Column | int) -> Column:
    return F.substring(path, F.lit(1), F.lit(WIDTH) * depth)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task over rows sorted by path and id: the ids of equal paths as text, in rows of at most ``PACKED`` ids."""
    for batch in batches:
        paths, ids = batch["path"].to_pylist(), batch["id"]
        names, at, out = ids.cast(pa.string()).to_pylist(), 0, []
        for path, same in groupby(paths):
            end = at + sum(1 for _ in same)
            out += [(path, i, min(PACKED, end - i), ",".join(names[i : min(end, i + PACKED)])) for i in range(at, end, PACKED)]
            at = end
        path, first, n, text = zip(*out) if out else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(path, pa.binary()), ids.take(pa.array(first, pa.int64())), pa.array(n, pa.int64()), pa.array(text, pa.string())], ["path", "first", "n", "ids"])


class Node:
    """A node whose subtree is still being read."""

    __slots__ = ("path", "first", "n", "children", "leaves", "saved", "ends", "parent")

    def __init__(self, path: bytes, parent: Node | None):
        self.path, self.parent, self.first, self.n = path, parent, None, 0
        self.children = self.leaves = self.saved = 0
        self.ends = hashlib.sha256()

    def add(self, first, n: int) -> None:
        self.first, self.n = first if self.first is None else min(self.first, first), self.n + n

    def close(self) -> None:
        """Settle the node's own figures and hand them to its parent."""
        self.leaves = self.leaves or 1
        self.saved += (self.n - 1) * int.from_bytes(self.path[-4:])
        if up := self.parent:
            up.add(self.first, self.n)
            up.children, up.leaves, up.saved = up.children + 1, up.leaves + self.leaves, up.saved + self.saved


def sweep(rows: Iterator[tuple], depth: int) -> list[Node]:
    """All nodes of a container whose head has this depth, from its rows ``path, first, n, ids`` in order."""
    nodes: list[Node] = []
    stack: list[Node] = []
    for path, same in groupby(rows, lambda r: r[0]):
        while stack and not path.startswith(stack[-1].path):
            stack.pop().close()
        for end in range(len(stack[-1].path) + WIDTH if stack else depth * WIDTH, len(path) + 1, WIDTH):
            stack.append(Node(path[:end], stack[-1] if stack else None))
            nodes.append(stack[-1])
        for k, (_, first, n, ids) in enumerate(same):
            stack[-1].add(first, n)
            stack[-1].ends.update((b"," if k else b"") + ids.encode())
    while stack:
        stack.pop().close()
    return nodes


def _sweeps(kind: pa.DataType):
    """Arrow task over rows sorted by container and path: the nodes of each container."""

    def rows(batches):
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("depth", "burst", "path", "first", "n", "ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (depth, burst, _), found in groupby(rows(batches), lambda r: (r[0], r[1], r[2][: r[0] * WIDTH])):
            nodes = sweep((r[2:] for r in found), depth)
            up = [n.parent and n.parent.first for n in nodes]
            columns = {
                "path": pa.array([n.path for n in nodes], pa.binary()), "first": pa.array([n.first for n in nodes], kind), "parent": pa.array(up, kind),
                "head": pa.array([n.parent is None for n in nodes]), "burst": pa.array([burst] * len(nodes)),
                **{c: pa.array([getattr(n, c) for n in nodes], pa.int64()) for c in ("n", "children", "leaves", "saved")},
                "ends": pa.array([n.ends.hexdigest() for n in nodes]),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _look_up(rows: DataFrame, heads: DataFrame, key: Column) -> DataFrame:
    """Left join of many rows with the few burst heads by ``head``; a head's rows are dealt over ``SALTS`` keys."""
    copies = heads.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("head", key).withColumn("salt", F.pmod(F.xxhash64("path", "first"), F.lit(SALTS)).cast("int"))
    return salted.join(copies, ["head", "salt"], "left").drop("salt")


def prefix_trie(conversations: DataFrame, id: str = "conv_id", turns: str = "turns", *, limit: int = LIMIT) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one at depth 0 on.

    ``conversations`` holds one row per conversation: its id, and its turns as
    an array of structs with ``role`` and ``text``, which are not null
    (:func:`gather_turns` makes such rows). The columns returned:

    - ``id``: the smallest id that begins so, and ``depth``, the number of turns; together they are unique
    - ``parent_<id>``: that of the beginning without its last turn; null for the root
    - ``n_convs``: conversations that begin so; ``n_children``: beginnings one turn longer
    - ``n_leaves``: beginnings in the subtree (this one included) that nothing continues
    - ``saved_bytes``: text that the subtree needn't hold again: for each node, its last text once for every conversation but one
    - ``ends_sha256``: SHA-256 of the ids that end here, in ascending order and joined by commas

    Null or empty turns make a conversation that ends at the root. Rows that
    repeat an id count each; rows without an id are left out. An empty table has
    no node. A conversation's names, 20 bytes for each turn, must fit one row.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    path = F.coalesce(F.aggregate(turns, F.lit(b""), lambda whole, t: F.concat(whole, turn_name(t))), F.lit(b""))
    named = conversations.where(F.col(id).isNotNull()).select(path.alias("path"), F.col(id).alias("id"))
    kind = named.schema["id"].dataType.simpleString()
    strings = named.repartitionByRange("path", "id").sortWithinPartitions("path", "id").mapInArrow(
        _packed, f"path binary, first {kind}, n long, ids string"
    )

    open_, depth = strings.checkpoint(), 0
    heads, settled = [], []
    while True:
        large = open_.groupBy(prefix("path", depth).alias("head")).agg(F.count("*").alias("strings")).where(F.col("strings") > limit).select("head").checkpoint()
        burst = not large.isEmpty()
        dealt = _look_up(open_, large.withColumn("burst", F.lit(True)), prefix("path", depth)).drop("head") if burst else open_.withColumn("burst", F.lit(None).cast("boolean"))
        dealt = dealt.withColumn("burst", F.coalesce("burst", F.lit(False))).checkpoint() if burst else dealt.withColumn("burst", F.lit(False))
        ends = F.octet_length("path") == depth * WIDTH
        settled.append(dealt.where(~F.col("burst") | ends).withColumn("depth", F.lit(depth)))
        if not burst:
            break
        heads.append(large.withColumn("depth", F.lit(depth)))
        open_, depth = dealt.where(F.col("burst") & ~ends).drop("burst"), depth + 1

    rows = settled[0]
    for more in settled[1:]:
        rows = rows.unionByName(more)
    rows = rows.withColumn("head", prefix("path", F.col("depth")))
    arrow = conversations.select(F.col(id).alias("id")).limit(0).toArrow().schema.field("id").type
    swept = rows.repartition("head").sortWithinPartitions("depth", "path", "first").select("depth", "burst", "path", "first", "n", "ids").mapInArrow(
        _sweeps(arrow), f"path binary, first {kind}, parent {kind}, head boolean, burst boolean, n long, children long, leaves long, saved long, ends string"
    )
    nodes = swept if not heads else _with_upper_nodes(swept.checkpoint(), heads, kind)
    return nodes.select(
        F.col("first").alias(id), (F.octet_length("path") / WIDTH).cast("long").alias("depth"), F.col("parent").alias(f"parent_{id}"), F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"), F.col("ends").alias("ends_sha256"),
    )


def _with_upper_nodes(swept: DataFrame, heads: list[DataFrame], kind: str) -> DataFrame:
    """The containers' nodes and those of the burst heads above them."""
    depth = (F.octet_length("path") / WIDTH).cast("int")
    lower = swept.where(~F.col("burst"))
    # a string that ends at a burst head counts for the head itself; a container for the heads above it
    below = swept.where("head").withColumn("depth", depth)
    above = below.withColumn("level", F.explode(F.sequence(F.lit(0), F.when(F.col("burst"), F.col("depth")).otherwise(F.col("depth") - 1))))
    counted = above.groupBy(prefix("path", F.col("level")).alias("path")).agg(
        F.min("first").alias("first"), F.sum("n").alias("n"),
        F.count_if(~F.col("burst") & (F.col("depth") == F.col("level") + 1)).alias("children"),
        F.sum(F.when(F.col("burst"), 0).otherwise(F.col("leaves"))).alias("leaves"),
        F.sum(F.when(F.col("burst"), 0).otherwise(F.col("saved"))).alias("saved"),
        F.max(F.when(F.col("burst") & (F.col("depth") == F.col("level")), F.col("ends"))).alias("ends"),
    ).checkpoint()
    # each head's own saving counts for all heads above it, and itself as a child of the one before
    own = counted.withColumn("own", (F.col("n") - 1) * F.coalesce(F.conv(F.hex(F.substring("path", -4, 4)), 16, 10).cast("long"), F.lit(0)))
    added = own.withColumn("depth", depth).withColumn("level", F.explode(F.sequence(F.lit(0), "depth"))).groupBy(prefix("path", F.col("level")).alias("path")).agg(
        F.sum("own").alias("own"), F.count_if(F.col("depth") == F.col("level") + 1).alias("more")
    )
    upper = counted.join(added, "path").select(
        "path", "first", "n", (F.col("children") + F.col("more")).alias("children"), "leaves", (F.col("saved") + F.col("own")).alias("saved"),
        F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends"),
    )
    named = counted.select(F.col("path").alias("head"), F.col("first").alias("up"))
    whole = lower.select("path", "first", "parent", "n", "children", "leaves", "saved", "ends").unionByName(upper.withColumn("parent", F.lit(None).cast(kind)))
    # only containers and heads have their parent elsewhere
    return _look_up(whole, named, F.when(F.col("parent").isNull() & (F.octet_length("path") > 0), prefix("path", depth - 1))).withColumn("parent", F.coalesce("parent", "up"))
