"""Session settings and the shared folders a job writes to.

Jobs never pick machine-local scratch space on their own.  Lineage is cut
through reliable checkpoints in the folder named by ``spark.checkpoint.dir``,
and tables are written under ``spark.shoplens.tables.dir`` (falling back to
``spark.sql.warehouse.dir``).  Both are read from the running session.
"""

from __future__ import annotations

import atexit
import hashlib
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

TABLES_DIR_CONF = "spark.shoplens.tables.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()   # folders of the tables that ``materialize`` made

# Settings every job relies on: UTC wall time for all parsed instants, and
# adaptive execution so joins and shuffles are re-planned on real sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shoplens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails loudly when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "can reach before running jobs that checkpoint")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan must be evaluated several times with identical results
    (for example range-partitioned data whose bounds are sampled), and to
    keep long plans restartable after an executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The table is removed when the program ends.  Used for intermediate tables that several later steps scan: the work
    before it runs once, later scans keep column pruning and predicate
    pushdown, and a lost executor never forces the upstream plan to rerun.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/tables/{unique_name(name)}"
    atexit.register(_remove, df.sparkSession, path)
    df.write.mode("errorifexists").parquet(path)
    table = df.sparkSession.read.parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Remove a table that ``materialize`` returned, once no later step reads it."""
    _remove(table.sparkSession, _written.pop(table))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark removes the shuffle files of each job when the job ends.

    Without it they stay until the driver happens to collect its garbage.  It suits steps that each keep their result
    as a table or checkpoint; a DataFrame that runs a second time shuffles again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this program made, if its session still runs."""
    if spark.sparkContext._jsc is not None:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def new_version(root: str) -> str:
    """A fresh folder for the next version of the table at ``root``; names sort by time."""
    return f"{root}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version of a table, or None.

    Spark marks a folder once all its files are in place, so a version that is being
    written, or whose job failed, is never read.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/v-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    names = sorted(str(f.getPath().getParent().getName()) for f in found)
    return f"{root}/{names[-1]}" if names else None


def tables_root(spark: SparkSession) -> str:
    """Folder under which jobs write their output tables."""
    root = spark.conf.get(TABLES_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Location of an output table.

    Tables maintained by merging (upserts, histories) belong to the input
    they are built from, so ``source`` (the input folder) scopes them: two
    landing tables never merge into one state.
    """
    if source is None:
        return f"{tables_root(spark)}/{name}"
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{tables_root(spark)}/{name}/source={digest}"


def unique_name(prefix: str) -> str:
    """A fresh folder name, so concurrent or repeated runs never collide."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
