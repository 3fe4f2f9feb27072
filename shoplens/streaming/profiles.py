"""Customer measures that grow with every batch of payment lines.

The profile leaves out payments above a cut, the 0.99 quantile of all amounts, and every batch
moves the cut.  Lines are therefore told apart at a fixed level below it.  Those up to the
level always count: they are added to sums kept for each customer and not read again.  The few
above it are kept as lines, and each batch decides anew which of them count.  Should the cut
ever fall below the level, a lower level is chosen and the sums are made anew from all lines.

Every table has a part or a version for each batch, built from earlier batches only, so a
batch that is repeated after a stop writes the same again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.ordering import exact_quantiles
from shoplens.plans import customers as cust
from shoplens.session import materialize
from shoplens.sources.tables import read_table_or_none

BATCH = "batch"
LEVEL_QUANTILE = 0.9
LINE_COLUMNS = ["email", "order_id", "purchased_at", "amount"]
PROFILE_COLUMNS = ["email", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score", "rfm_segment",
                   "churn_flag", "aov", "frequency_count", "expected_lifespan_years", "clv", "last_purchase_date"]


def _parts(spark: SparkSession, root: str, first: int, last: int) -> DataFrame | None:
    """The parts of batches ``first`` to ``last``, None where there are none."""
    rows = read_table_or_none(spark, root) if first <= last else None
    return None if rows is None else rows.where(F.col(BATCH).between(first, last)).drop(BATCH)


def _newest(spark: SparkSession, root: str, before: int) -> tuple[DataFrame | None, int]:
    """The newest version from an earlier batch, and that batch."""
    rows = read_table_or_none(spark, root)
    found = None if rows is None else rows.where(F.col(BATCH) < before).agg(F.max(BATCH)).first()[0]
    return (None, -1) if found is None else (rows.where(F.col(BATCH) == found).drop(BATCH), found)


def _save(rows: DataFrame, root: str, batch_id: int) -> DataFrame:
    path = f"{root}/{BATCH}={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _plus(*tables: DataFrame | None) -> DataFrame:
    """Add up customer measures that were taken from different lines."""
    known = [t for t in tables if t is not None]
    rows = known[0]
    for table in known[1:]:
        rows = rows.unionByName(table)
    return rows.groupBy("email").agg(
        F.max("last_purchase_date").alias("last_purchase_date"), F.sum("frequency").cast("long").alias("frequency"),
        F.sum("monetary").cast("decimal(29,4)").alias("monetary"), F.sum("rows").cast("long").alias("rows"))


def _measures(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Measures of ``lines``, with ``orders`` as the orders that they are the first to have."""
    nothing = F.lit(0).cast("long")
    return _plus(
        lines.select("email", F.col("purchased_at").alias("last_purchase_date"), nothing.alias("frequency"),
                     F.col("amount").cast("decimal(29,4)").alias("monetary"), F.lit(1).cast("long").alias("rows")),
        orders.select("email", F.lit(None).cast("timestamp_ntz").alias("last_purchase_date"), F.lit(1).cast("long").alias("frequency"),
                      F.lit(0).cast("decimal(29,4)").alias("monetary"), nothing.alias("rows")))


def _new_orders(lines: DataFrame, known: DataFrame | None) -> DataFrame:
    orders = lines.where("order_id is not null").select("email", "order_id").distinct()
    return orders if known is None else orders.join(known, ["email", "order_id"], "left_anti")


def add_payments(spark: SparkSession, root: str, lines: DataFrame, batch_id: int) -> DataFrame:
    """Add a batch of complete payment lines to the state at ``root``; returns all customers' measures."""
    lines = _save(lines.select(*LINE_COLUMNS), f"{root}/lines", batch_id)
    amounts, _ = _newest(spark, f"{root}/amounts", batch_id)
    counts = lines.groupBy("amount").agg(F.count(F.lit(1)).alias("n"))
    if amounts is not None:
        counts = amounts.unionByName(counts).groupBy("amount").agg(F.sum("n").alias("n"))
    counts = _save(counts, f"{root}/amounts", batch_id)
    (cut, lower), _ = exact_quantiles(counts, "amount", [cust.OUTLIER_QUANTILE, LEVEL_QUANTILE], weight="n")

    state, _ = _newest(spark, f"{root}/level", batch_id)
    level, since = (None, 0) if state is None else state.first()
    sums = None
    if level is None or cut is None or cut < level:               # begin anew, from all lines so far
        level, since, added = lower, batch_id, _parts(spark, f"{root}/lines", 0, batch_id)
    else:
        added, (sums, _) = lines, _newest(spark, f"{root}/sums", batch_id)
    _save(spark.createDataFrame([(level, since)], "level double, since long"), f"{root}/level", batch_id)

    low = added.where(F.col("amount").cast("double") <= F.lit(level))
    _save(added.where(F.col("amount").cast("double") > F.lit(level)), f"{root}/high", batch_id)
    fresh = _save(_new_orders(low, _parts(spark, f"{root}/orders", since, batch_id - 1)), f"{root}/orders", batch_id)
    sums = _save(_plus(sums, _measures(low, fresh)), f"{root}/sums", batch_id)

    high = cust.trim_outliers(_parts(spark, f"{root}/high", since, batch_id), cut)
    return _plus(sums, _measures(high, _new_orders(high, _parts(spark, f"{root}/orders", since, batch_id))))


def payment_batch_handler(state_root: str, quarantine_root: str, profile_root: str) -> Callable[[DataFrame, int], None]:
    """Keep profiles current: add a batch of payment lines, then score all customers anew.

    The snapshot date and the score edges are table-wide, so any profile can change; they are
    worked out from one row per customer.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        complete, rejects = cust.split_payments(batch)
        _save(rejects, quarantine_root, batch_id)
        measured = materialize(add_payments(batch.sparkSession, state_root, complete, batch_id), "customers")
        customers = cust.with_recency(measured, cust.snapshot_date(measured))
        _save(cust.with_value(cust.score_customers(customers)).select(*PROFILE_COLUMNS), profile_root, batch_id)

    return handle
