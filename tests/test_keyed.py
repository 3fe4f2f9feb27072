"""Tables by key: only partitions that change are written, and old results stay readable."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shoplens.sources.keyed import bucket_of, current_partitions, merge_keyed, read_keyed


def newest(present, incoming):
    both = incoming if present is None else present.unionByName(incoming)
    return both.groupBy("id").agg(F.max_by("value", "at").alias("value"), F.max("at").alias("at"))


def test_merges_write_only_what_changes(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    make = lambda rows: spark.createDataFrame(rows, "id string, value string, at int")
    first = make([(f"k{i}", "old", 1) for i in range(200)] + [(None, "none", 1)])
    before = merge_keyed(root, first, "id", newest, buckets=8)
    versions = current_partitions(spark, root)
    assert len(versions) == 8 and before.count() == 201

    assert merge_keyed(root, first, "id", newest, buckets=8).count() == 201
    assert merge_keyed(root, make([("k5", "older still", 0)]), "id", newest, buckets=8).count() == 201
    assert current_partitions(spark, root) == versions           # nothing new, nothing written

    after = merge_keyed(root, make([("k5", "new", 2), ("k5", "newer", 3)]), "id", newest, buckets=8)
    bucket = spark.range(1).select(bucket_of(F.lit("k5"), 8)).first()[0]
    assert {b for b, path in current_partitions(spark, root).items() if path != versions[b]} == {bucket}
    assert {r.id: r.value for r in after.collect()} == {r.id: r.value for r in first.collect()} | {"k5": "newer"}
    assert before.where("id = 'k5'").first().value == "old"      # an earlier result still reads its own version


def test_nothing_to_merge(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    rows = spark.createDataFrame([], "id string, value string, at int")
    assert merge_keyed(root, rows, "id", newest).count() == 0 and read_keyed(spark, root) is None
