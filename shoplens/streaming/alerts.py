"""Alerts about customers who have stopped buying, kept current as payments arrive.

The state holds the first and last purchase of every customer and day.  That is all a silence
depends on, it stays small for customers with very many purchases, and adding the same lines
again does not change it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.plans.customers import complete_payments
from shoplens.sources.keyed import merge_keyed

SILENT_DAYS = 90
ALERT_SCHEMA = "email string, silent_since timestamp_ntz, alert_at timestamp_ntz, returned_at timestamp_ntz"


def merge_days(present: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """First and last purchase per customer and day over both tables."""
    both = incoming if present is None else present.unionByName(incoming)
    return both.groupBy("email", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def silences(days: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """One row per customer with their silences in order, an empty list where there are none.

    A silence starts with a purchase that no other of the customer follows within
    ``silent_days`` times 24 hours, once any customer has bought that long after it.
    """
    wait = F.expr(f"interval {silent_days} days")
    later = F.lead("first").over(Window.partitionBy("email").orderBy("day"))
    latest = F.lit(days.agg(F.max("last").cast("string")).first()[0]).cast("timestamp_ntz")
    silent = (F.col("last") + wait <= latest) & (F.col("returned_at").isNull() | (F.col("returned_at") > F.col("last") + wait))
    silence = F.struct(F.col("last").alias("silent_since"), (F.col("last") + wait).alias("alert_at"), "returned_at")
    return days.withColumn("returned_at", later).groupBy("email").agg(
        F.array_sort(F.collect_list(F.when(silent, silence))).alias("silences"))


def replace_customers(present: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The incoming row of every customer, and the present one of those who have none."""
    return incoming if present is None else present.join(incoming, "email", "left_anti").unionByName(incoming)


def alert_batch_handler(days_root: str, alerts_root: str) -> Callable[[DataFrame, int], None]:
    """Add a batch of payment lines, then bring the alerts table up to date.

    Time passes for everybody when anybody buys, so all customers are looked at; only
    partitions in which an alert appears, changes or is withdrawn are written.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        bought = complete_payments(batch).groupBy("email", F.to_date("purchased_at").alias("day")).agg(
            F.min("purchased_at").alias("first"), F.max("purchased_at").alias("last"))
        days = merge_keyed(days_root, bought, "email", merge_days)
        merge_keyed(alerts_root, silences(days), "email", replace_customers)

    return handle


def alerts(current: DataFrame) -> DataFrame:
    """One row per silence of an alerts table."""
    return current.select("email", F.inline("silences"))
