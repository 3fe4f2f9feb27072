"""Margins at the cost that was in force when a line was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import utc_time
from shoplens.plans.kpis import SUM, cost_of_goods_sold


def cost_versions(history: DataFrame) -> DataFrame:
    """One row per variant: its versions (start as UTC wall time, cost) in order.

    A variant has at most one version for each time the catalog was fetched.
    """
    version = F.struct(utc_time("valid_from").alias("since"), "cost_amount")
    return history.groupBy("variant_id").agg(F.array_sort(F.collect_list(version)).alias("costs"))


def with_cost_at_sale(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``unit_cost``, that of the variant's last version which started by ``created_at``.

    Lines older than the first version take the first.  A version without a cost gives none,
    whatever the others say, and neither does a variant without history.

    Sales meet one row per variant, so a variant with very many sales can be split over tasks.
    """
    started = F.filter("costs", lambda v: v["since"] <= F.col("created_at"))
    version = F.when(F.size(started) > 0, F.get(started, F.size(started) - 1)).otherwise(F.get("costs", F.lit(0)))
    return (sales.join(cost_versions(history), "variant_id", "left")
            .withColumn("unit_cost", version["cost_amount"]).drop("costs"))


def margin_at_sale(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Net revenue, cost at the time of sale and margin per product and currency, beside today's cost."""
    cost = F.coalesce((F.col("quantity").cast(SUM) * F.col("unit_cost")).cast(SUM), F.lit(0).cast(SUM))
    keys = ["product_id", "currency"]
    then = with_cost_at_sale(sales, history).groupBy(*keys).agg(
        F.coalesce(F.sum("net"), F.lit(0)).cast(SUM).alias("net_revenue"), F.sum(cost).cast(SUM).alias("cogs_at_sale"),
        F.count_if(F.col("unit_cost").isNull()).alias("lines_without_cost"))
    today = cost_of_goods_sold(sales).select("product_id", F.col("currency").alias("_currency"), F.col("cogs").alias("cogs_today"))
    return (then.join(today, (then["product_id"] == today["product_id"]) & then["currency"].eqNullSafe(today["_currency"]))
            .select(then["product_id"], "currency", "net_revenue", "cogs_at_sale", "lines_without_cost",
                    (F.col("net_revenue") - F.col("cogs_at_sale")).cast(SUM).alias("margin_at_sale"), "cogs_today"))
