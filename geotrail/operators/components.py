"""Connected components of an undirected graph given as an edge DataFrame.

Each vertex's label starts as the smallest vertex among itself and its
neighbours. The vertices that share a label form a tree. Every round, a vertex
takes the smallest label around it, a whole tree takes the smallest label that
any of its vertices has met, and labels that point to a smaller one are followed
(pointer jumping). Trees thus join whole, and a long winding chain takes few
rounds. When a round changes nothing, each vertex's label is the smallest vertex
of its component. Labels are written to files every round, so lineage stays short
and a lost executor only repeats the last round. The driver only asks whether a
label changed; no rows pass through it.

All vertices of a large component end with the same label, so a label is never
looked up by its value alone: the few labels that still point further are
copied to ``SALTS`` keys, and the vertices are dealt over these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.session import stored

SALTS = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph whose edges are ``edges(src, dst)``.

    Vertex values may be any orderable type (strings, numbers, structs).
    Returns ``(vertex, component)``, one row per vertex that appears in an
    edge with another vertex, where ``component`` is the smallest vertex of
    its component.
    """
    both = stored(
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct(),
        "edges",
    )
    labels = stored(
        both.groupBy(F.col("a").alias("vertex")).agg(F.min("b").alias("label")).select("vertex", F.least("vertex", "label").alias("label")), "labels"
    )
    while True:
        around = both.join(labels.withColumnRenamed("vertex", "b"), "b").groupBy(F.col("a").alias("vertex")).agg(F.min("label").alias("near"))
        stepped = stored(labels.join(around, "vertex").select("vertex", F.least("label", "near").alias("label"), F.col("label").alias("old")), "labels")
        # where a label leads: as a vertex to its own label, as a tree to the smallest label met
        leads = stepped.select(F.col("vertex").alias("label"), F.col("label").alias("next")).unionByName(
            stepped.select(F.col("old").alias("label"), F.col("label").alias("next"))
        )
        # labels in use that lead to a smaller one: none for the root of a finished component
        further = (
            leads.where("next != label")
            .groupBy("label").agg(F.min("next").alias("next"))
            .join(stepped.select("label").distinct(), "label", "left_semi")
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        )
        jumped = stored(
            stepped.withColumn("salt", F.pmod(F.hash("vertex"), F.lit(SALTS)))
            .join(further, ["label", "salt"], "left")
            .select("vertex", F.coalesce("next", "label").alias("label"), "old"),
            "labels",
        )
        labels = jumped.select("vertex", "label")
        if jumped.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")
