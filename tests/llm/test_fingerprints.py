"""Weighted fingerprints estimate the generalised Jaccard similarity of word counts."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from shoplens.llm.fingerprints import fingerprints, likeness

SLOTS = 64


def similarity(one: str, other: str) -> float:
    a, b = Counter(one.split()), Counter(other.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_agreement_follows_the_weighted_similarity(spark):
    pick = random.Random(3)
    base = [f"w{int(pick.expovariate(0.03))}" for _ in range(500)]
    texts = [" ".join(base), " ".join(base * 3), " ".join(base[:250])]
    for share in (50, 150, 300, 500):
        texts.append(" ".join(base[share:] + [f"x{int(pick.expovariate(0.03))}" for _ in range(share)]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = fingerprints(table, ["doc_id"], samples=SLOTS)
    first = prints.where("doc_id = 0").select(F.col("fingerprint").alias("base"))
    found = prints.crossJoin(first).select("doc_id", likeness(F.col("fingerprint"), F.col("base"), SLOTS).alias("near"))
    errors = [row.near - similarity(texts[0], texts[row.doc_id]) for row in found.collect()]
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors)) < 0.06 * len(texts)


def test_odd_texts(spark):
    long = "again " * 300_000
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (4, "one two", "x"), (5, "\ttwo  one ", "y"), (None, "one two", "z"),
            (6, long, "x"), (7, "again", "x"), (8, "one", "x"), (8, "two", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r.fingerprint for r in fingerprints(table, ["doc_id"]).collect()}
    assert found[1] == found[2] == found[3] == ""
    assert found[4] == found[5] == found[None] == found[8] and len(found[4]) == 8 * 32
    assert len(found) == 9 and found[6] != found[4]
    assert fingerprints(table.limit(0), ["doc_id"]).count() == 0
    near = spark.createDataFrame([("", ""), ("", found[4]), (found[4], found[4])], "a string, b string")
    assert [r[0] for r in near.select(likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, 1.0]
