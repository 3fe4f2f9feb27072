"""Continuous jobs over landing folders, with Structured Streaming.

Each job reads a landing folder as a file stream and handles every
micro-batch in ``foreachBatch``.  Orders and catalog are tables by key: a batch
writes only the partitions it changes, and merging it again changes nothing
(see ``shoplens.sources.keyed``).  For the other tables:

* the state the batch builds on is the newest state version written by an
  earlier batch (``batch < id``);
* the batch's result is written as version ``batch=id``.

A micro-batch that is replayed after a stop therefore reads the same inputs
and rewrites the same version, so restarting anywhere neither loses nor
doubles rows; the stream's own checkpoint records which files are done.
All merges are order-independent (the latest fetch wins), so any batching of
the landed rows gives the same final state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.plans import catalog, orders, pages
from shoplens.sources.keyed import merge_keyed
from shoplens.sources.tables import read_table_or_none

BATCH = "batch"
SUM = T.DecimalType(38, 4)


def read_version_before(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame | None:
    """Newest state version below ``batch_id`` (or the newest overall), without the version column."""
    versions = read_table_or_none(spark, root)
    if versions is None:
        return None
    older = versions if batch_id is None else versions.where(F.col(BATCH) < batch_id)
    newest = older.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return None
    return versions.where(F.col(BATCH) == newest).drop(BATCH)


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")


def run_stream(spark: SparkSession, landing_dir: str, file_glob: str, schema: T.StructType,
               handle: Callable[[DataFrame, int], None], checkpoint: str,
               files_per_batch: int | None = None, once: bool = True):
    """Start a file stream over ``landing_dir`` and hand each micro-batch to ``handle``.

    ``file_glob`` names files in it, or folders of part files.
    ``once=True`` processes what has landed and stops (``availableNow``);
    otherwise the query keeps running and is returned.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(f"{landing_dir.rstrip('/')}/{file_glob}").writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


# ---------------------------------------------------------------- orders

def order_batch_handler(state_root: str, quarantine_root: str,
                        daily_root: str | None = None) -> Callable[[DataFrame, int], None]:
    """Merge a batch of landed order pages into the current-orders state."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = pages.decode_pages(batch, pages.ORDERS)
        write_version(pages.bad_responses(decoded, pages.ORDERS), quarantine_root, batch_id)
        current = merge_keyed(state_root, orders.latest_orders_from_pages(decoded), "id", orders.merge_orders)
        if daily_root is not None:
            write_version(daily_revenue(current), daily_root, batch_id)

    return handle


def daily_revenue(current_orders: DataFrame) -> DataFrame:
    """Order count and value per UTC day of creation and currency, live orders only."""
    live = current_orders.where(F.col("cancelled_at").isNull())
    return live.groupBy(F.to_date("created_at").alias("day"), "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(SUM).alias("order_value"))


# ---------------------------------------------------------------- catalog

def product_batch_handler(state_root: str) -> Callable[[DataFrame, int], None]:
    """Upsert a batch of landed product pages into the current catalog by variant."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        snapshot = catalog.catalog_snapshot(pages.decode_pages(batch, pages.PRODUCTS))
        merge_keyed(state_root, snapshot, "variant_id", catalog.upsert_catalog)

    return handle
