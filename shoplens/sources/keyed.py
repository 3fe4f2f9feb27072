"""Tables kept by key, where a batch writes only the partitions it changes.

Rows lie in partitions by a hash of their key.  A merge reads the partitions that hold the
incoming keys, and writes those whose rows have changed to a new version folder.  The current
table is, for every partition, its newest complete version.  Nothing that was written is
changed, so results read earlier stay readable, a merge that fails leaves the table as it was,
and merging the same rows again writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import materialize, new_version

BUCKET = "key_bucket"
BUCKETS = 64


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    """The partition of a key; null keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def current_partitions(spark: SparkSession, root: str) -> dict[int, str]:
    """The newest complete version of every partition of the table at ``root``."""
    def found(pattern: str) -> list[str]:
        paths = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{pattern}")
        status = paths.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(paths) or []
        return sorted(str(s.getPath()) for s in status)

    complete = {path.rsplit("/", 1)[0] for path in found("v-*/_SUCCESS")}
    newest = {}
    for path in found(f"v-*/{BUCKET}=*"):                   # in the order of their versions
        version, name = path.rsplit("/", 1)
        if version in complete:
            newest[int(name.split("=")[1])] = path
    return newest


def read_keyed(spark: SparkSession, root: str, only: Iterable[int] | None = None) -> DataFrame | None:
    """The current rows of all partitions, or of ``only`` some; None where there are none."""
    newest = current_partitions(spark, root)
    paths = [newest[b] for b in (newest if only is None else only) if b in newest]
    return spark.read.parquet(*paths) if paths else None


def _marks(rows: DataFrame | None, key: str, buckets: int) -> dict[int, tuple]:
    """Row count and checksum of every partition."""
    if rows is None:
        return {}
    text = F.to_json(F.struct(*sorted(rows.columns)), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS XXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    found = rows.groupBy(bucket_of(key, buckets).alias(BUCKET)).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(text).cast("decimal(38,0)")).alias("mark"))
    return {r[BUCKET]: (r["n"], r["mark"]) for r in found.collect()}


def merge_keyed(root: str, incoming: DataFrame, key: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                buckets: int = BUCKETS) -> DataFrame:
    """Merge ``incoming`` into the table at ``root`` and return the current table.

    ``merge`` gets the present rows of all partitions concerned (None at first) and the
    incoming rows, and returns what shall take their place; it must treat every key on its
    own.  The number of ``buckets`` belongs to the table and can't change later.
    """
    spark = incoming.sparkSession
    incoming = materialize(incoming, "incoming")
    concerned = [r[0] for r in incoming.select(bucket_of(key, buckets)).distinct().collect()]
    present = read_keyed(spark, root, concerned)
    merged = materialize(merge(present, incoming), "merged")
    before, after = _marks(present, key, buckets), _marks(merged, key, buckets)
    changed = [b for b in after if after[b] != before.get(b)]
    if changed:
        rows = merged.withColumn(BUCKET, bucket_of(key, buckets)).where(F.col(BUCKET).isin(changed))
        rows.repartition(BUCKET).write.partitionBy(BUCKET).parquet(new_version(root))
    current = read_keyed(spark, root)
    return merged if current is None else current
