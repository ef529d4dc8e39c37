"""Groups of near-duplicate documents, by fast similarity sketches, banding and exact verification.

A document is the set of its runs of ``width`` words. The sketch follows the
"fast similarity sketching" scheme: in each round every element of a set is
hashed into one of ``t`` coordinates, where the smallest value of the earliest
round stays; as soon as all coordinates are filled a set is finished, and from
round ``t`` on each round fills one fixed coordinate, so 2t rounds always
suffice. Two sets agree in a coordinate with a chance equal to their Jaccard
similarity.

Six coordinates make a band, and there are as many bands as it takes to miss a
pair right at the threshold once in 100,000 times. Documents that share a band
are candidates, and every link is confirmed on the full sets. Pairs inside a
band are not all tried: first each member is held against the smallest id of
its band, which joins a group of copies in one step, then only members that are
still in different groups are held against each other. A sketch of 1024
coordinates settles most of these, so that a large group of texts just below the
threshold doesn't become a table of all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import BASE, find_words, mix, owners, pieces, shingles, utf8
from geotrail.operators.components import connected_components
from geotrail.session import ensure_checkpoint_dir

ROWS = 6
MISS = 1e-5
FINE = 1024  # coordinates of the sketch that members of a band are compared by
SIGNS = 128  # coordinates of which four bits are kept for comparison
UNSET = np.uint64(2**64 - 1)


def bands_for(percent: int) -> int:
    """Bands of six coordinates that miss a pair of this similarity once in 100,000 times."""
    return max(math.ceil(SIGNS / ROWS), math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** ROWS))))


def sketch(keys: np.ndarray, first: np.ndarray, t: int) -> np.ndarray:
    """The ``t`` coordinates of every set; those of an empty set stay unset."""
    n = len(first) - 1
    out, owner = np.full(n * t, UNSET), owners(first)
    for r in range(2 * t):
        if not len(keys):
            break
        h = mix(keys ^ mix(np.array([r + 1], np.uint64)))
        place = ((h >> np.uint64(32)) * np.uint64(t) >> np.uint64(32)).astype(np.int64) if r < t else r - t
        np.minimum.at(out, owner * t + place, np.uint64(r << 32) | (h & np.uint64(0xFFFFFFFF)))
        going = ~(out.reshape(n, t) != UNSET).all(1)[owner]
        keys, owner = keys[going], owner[going]
    return out.reshape(n, t)


def pack(coords: np.ndarray) -> np.ndarray:
    """Four bits of each coordinate, sixteen coordinates to a number."""
    signs = (mix(coords) & np.uint64(15)).astype(np.uint8)
    return (signs[:, ::2] << 4 | signs[:, 1::2]).view(np.int64)


def lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def differing(a: Column, b: Column) -> Column:
    """In how many of sixteen coordinates two packed numbers differ."""
    x = a.bitwiseXOR(b)
    x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
    x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
    return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))


def most_apart(coordinates: int, percent: int) -> int:
    """Coordinates in which two sets at the threshold may differ, with five standard deviations to spare."""
    same = percent / 100 + (1 - percent / 100) / 16
    return math.floor(coordinates * (1 - same) + 5 * math.sqrt(coordinates * same * (1 - same)))


def _fine_sketches(width: int):
    """Arrow task: a packed sketch of ``FINE`` coordinates for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            coords = sketch(*shingles(find_words(utf8(batch["text"])), width), FINE)
            yield pa.RecordBatch.from_arrays([batch["id"], lists(pack(coords))], ["id", "fine"])

    return run


def _sketches(width: int, bands: int):
    """Arrow task: per document the set's size and 128-bit sum, its bands and four bits of 128 coordinates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            keys, first = shingles(find_words(utf8(batch["text"])), width)
            sums = np.zeros((2, len(keys) + 1), np.uint64)
            np.cumsum(mix(keys + np.uint64(1)), out=sums[0, 1:])
            np.cumsum(mix(keys ^ np.uint64(BASE)), out=sums[1, 1:])
            whole = sums[:, first[1:]] - sums[:, first[:-1]]
            coords = sketch(keys, first, bands * ROWS)
            key = np.zeros((batch.num_rows, bands), np.uint64) + np.arange(bands, dtype=np.uint64)
            for j in range(ROWS):
                key = mix(key * np.uint64(BASE) + coords[:, j::ROWS])
            signs = pack(coords[:, :SIGNS])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array(np.diff(first)),
                    *(pa.array(x.view(np.int64)) for x in whole),
                    lists(key.view(np.int64)),
                    lists(signs),
                ],
                ["id", "n_shingles", "sum_a", "sum_b", "bands", "signs"],
            )

    return run


def _confirmed(width: int, percent: int):
    """Arrow task: the pairs whose full sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text_a"):
            (a, at_a), (b, at_b) = (shingles(find_words(utf8(batch[c])), width) for c in ("text_a", "text_b"))
            keep = []
            for i in range(batch.num_rows):
                x, y = a[at_a[i] : at_a[i + 1]], b[at_b[i] : at_b[i + 1]]
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int((y[at] == x).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", *, width: int = 5, percent: int = 80) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to.

    Words are what stands between white space, with A-Z as a-z. Two documents
    are linked when the intersection of their sets holds at least ``percent``
    hundredths of the union. Returns ``id, n_shingles, component_id, kept``:
    the set's size, the smallest id that links lead to (the document's own
    included), and whether that is the document itself.

    A null or wordless text is linked with nothing, and neither is a row
    without an id, which keeps a null component and is kept. Rows that repeat
    an id count as one document, and each of them is returned. An empty table
    gives an empty result; other columns are not read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    bands = bands_for(percent)
    sketches = rows.mapInArrow(
        _sketches(width, bands),
        f"id {kind}, n_shingles long, sum_a long, sum_b long, bands array<long>, signs array<long>",
    ).checkpoint()

    # equal sets are one vertex, named by the smallest id
    classes = (
        sketches.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("sum_a", "sum_b")
        .agg(F.min("id").alias("rep"))
    )
    reps = sketches.join(classes, (F.col("id") == F.col("rep")) & (sketches.sum_a == classes.sum_a) & (sketches.sum_b == classes.sum_b), "left_semi")
    members = reps.select(F.explode("bands").alias("band"), "id")
    hubs = members.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last").select("band", "hub")
    shared = members.join(hubs, "band").checkpoint()
    texts = rows.join(shared.select("id").distinct(), "id", "left_semi").checkpoint()

    facts = reps.select("id", F.col("n_shingles").alias("n"), "signs")

    def likely(a: str, b: str) -> Column:
        """Sizes that allow the similarity, and sketches that differ in few enough coordinates."""
        n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
        apart = sum((differing(F.get(f"{a}.signs", F.lit(i)), F.get(f"{b}.signs", F.lit(i))) for i in range(SIGNS // 16)), F.lit(0))
        return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & (apart <= most_apart(SIGNS, percent))

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda c, t: texts.select(F.col("id").alias(c), F.col("text").alias(t))
        return pairs.join(side("src", "text_a"), "src").join(side("dst", "text_b"), "dst").select(
            "src", "dst", "text_a", "text_b"
        ).mapInArrow(_confirmed(width, percent), f"src {kind}, dst {kind}")

    to_hub = shared.where("id != hub").select("id", "hub").distinct().join(facts, "id")
    near = to_hub.alias("a").join(facts.alias("b"), F.col("a.hub") == F.col("b.id")).where(likely("a", "b"))
    links = confirmed(near.select(F.col("a.hub").alias("src"), F.col("a.id").alias("dst"))).checkpoint()
    groups = connected_components(links)

    # members of a band that are still apart
    grouped = shared.join(groups, shared.id == groups.vertex, "left").select(
        "band", "id", "hub", F.coalesce("component", "id").alias("component")
    )
    mixed = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("band")
    open_ = grouped.join(mixed, "band", "left_semi").where("id != hub").select("band", "id", "component").checkpoint()
    fine = texts.join(open_.select("id").distinct(), "id", "left_semi").mapInArrow(_fine_sketches(width), f"id {kind}, fine array<long>")
    open_ = open_.join(reps.select("id", F.col("n_shingles").alias("n"), "signs", "bands").join(fine, "id"), "id")
    first_common = F.array_min(F.array_intersect("a.bands", "b.bands")) == F.col("a.band")
    finely = F.aggregate(F.zip_with("a.fine", "b.fine", differing), F.lit(0), lambda n, x: n + x) <= most_apart(FINE, percent)
    rest = (
        open_.alias("a")
        .join(open_.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component")) & likely("a", "b") & first_common & finely)
        .select(F.col("a.id").alias("src"), F.col("b.id").alias("dst"))
        .distinct()
    )
    more = confirmed(rest).checkpoint()
    joined = groups.select(F.col("component").alias("src"), F.col("vertex").alias("dst")).where("src != dst")
    final = connected_components(joined.unionByName(more)) if not more.isEmpty() else groups

    named = classes.join(final, classes.rep == final.vertex, "left").select("sum_a", "sum_b", F.coalesce("component", "rep").alias("component"))
    linked = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    out = sketches.select("id", "n_shingles", "sum_a", "sum_b").join(named, ["sum_a", "sum_b"], "left")
    component = F.when(linked, F.col("component")).otherwise(F.col("id"))
    return out.select(
        F.col("id").alias(id), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )
