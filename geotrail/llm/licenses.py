"""Licence notices in texts, by a positional index of rare words, with DataFrame functions only.

A notice is a word sequence with a mandatory key phrase. The document frequency
of every notice word over the whole corpus tells how rare it is, and the two
rarest words of each key phrase are its anchors. A text is looked up by its
anchor words alone: where both anchors of a notice stand at the right distance,
the key phrase is verified word by word. The score of a place is the share of
the notice's words, weighted by rarity, that stand where the notice has them.
Texts are never joined or shuffled; all of this happens within a row.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words: ASCII characters other than letters and digits.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """A licence's label, the wording of its notice and the part that must stand whole."""

    label: str
    wording: str
    key: str


#: Customary notices of public licences.
NOTICES = [
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("gpl", "this work is licensed under the gnu general public license version", "gnu general public license"),
    Notice("lgpl", "licensed under the gnu lesser general public license version", "gnu lesser general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]


def words_of(text: Column) -> Column:
    """The lower-cased words of a text, in order; of a null text, none.

    Only A-Z change what matters here. The Kelvin sign is the one other letter
    that would become an ASCII letter, so it is replaced first.
    """
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("å")))
    return F.array_remove(F.split(plain, BREAK), "")


def rarity(docs: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, float]:
    """Inverse document frequency of each word over all texts; the driver gets one number for each word."""
    present = docs.select(F.array_intersect(words_of(F.col(text)), F.array(*map(F.lit, vocabulary))).alias("present"))
    counts = present.select(F.explode_outer("present").alias("word"), F.lit(1).alias("one")).groupBy("word").count().collect()
    total = docs.count()
    by_word = {r.word: r["count"] for r in counts}
    return {w: math.log((total + 1) / (by_word.get(w, 0) + 0.5)) for w in vocabulary}


def _places(words: Column, postings: Column, notice: Notice, idf: dict[str, float]) -> Column:
    """First words and scores of the places where a notice's key phrase stands."""
    wording, key = notice.wording.split(), notice.key.split()
    shift = next(i for i in range(len(wording)) if wording[i : i + len(key)] == key)
    first, *second = sorted(range(len(key)), key=lambda i: (-idf[key[i]], i))[:2]
    starts = F.transform(F.filter(postings, lambda p: p["word"] == key[first]), lambda p: p["place"] - first)
    if second:
        there = F.transform(F.filter(postings, lambda p: p["word"] == key[second[0]]), lambda p: p["place"] - second[0])
        starts = F.array_intersect(starts, there)
    phrase = F.array(*map(F.lit, key))
    starts = F.filter(starts, lambda s: (s >= 0) & (F.slice(words, F.greatest(s + 1, F.lit(1)), len(key)) == phrase))
    whole = sum(idf[w] for w in wording) or 1.0

    def score(s: Column) -> Column:
        right = [F.when(F.get(words, s + (j - shift)) == w, F.lit(idf[w])).otherwise(0.0) for j, w in enumerate(wording)]
        return F.least(sum(right[1:], right[0]) / whole, F.lit(1.0))

    return F.transform(starts, lambda s: F.struct(s.cast("long").alias("start"), F.lit(notice.label).alias("label"), F.lit(notice.key).alias("key"), score(s).alias("score")))


def scan_licenses(docs: DataFrame, notices: list[Notice] | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with the licence notices in it: ``id, n_words, places``.

    ``places`` is an array of ``start`` (the key phrase's first word, from 0),
    ``label``, ``key`` and ``score`` (0 to 1). A null or wordless text has
    none. Each row is scanned by itself, whatever its id, and other columns are
    not read.
    """
    notices = notices or NOTICES
    idf = rarity(docs, sorted({w for n in notices for w in n.wording.split()}), text)
    anchors = sorted({w for n in notices for w in sorted(n.key.split(), key=lambda w: -idf[w])[:2]})
    words = docs.select(F.col(id).alias(id), words_of(F.col(text)).alias("words"))
    found = words.withColumn(
        "postings",
        F.when(
            F.arrays_overlap("words", F.array(*map(F.lit, anchors))),
            F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("place"))), lambda p: p["word"].isin(anchors)),
        ).otherwise(F.expr("CAST(array() AS array<struct<word: string, place: int>>)")),
    )
    places = F.flatten(F.array(*[_places(F.col("words"), F.col("postings"), n, idf) for n in notices]))
    none = F.expr("CAST(array() AS array<struct<start: long, label: string, key: string, score: double>>)")
    return found.select(id, F.size("words").cast("long").alias("n_words"), F.when(F.size("postings") > 0, places).otherwise(none).alias("places"))
