"""Customers across the CRM and the shop: one view of each, keys safe to share, and offers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import normalize_email, wall_time

DEFAULT_CUTOFF = dt.datetime(2025, 1, 1)


def customer_360(profile: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per e-mail known to the CRM, the shop or both.

    ``shop_revenue`` totals live euro orders.  CRM and shop money stay apart, since one
    order may be in both.  Orders without an e-mail belong to nobody and are left out.
    """
    live = orders.where(~F.col("cancelled")).withColumn("email", normalize_email("customer_email"))
    euro = F.when(F.col("currency") == "EUR", F.col("total_amount"))
    shop = live.where("email is not null").groupBy("email").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(euro).alias("revenue"), F.max("created_at").alias("last_order"))
    crm = profile.select("email", "rfm_segment", "churn_flag", F.col("monetary").cast("decimal(29,4)").alias("crm_revenue"),
                         "clv", "last_purchase_date", F.lit(True).alias("in_crm"))
    return crm.join(shop, "email", "full").select(
        "email", F.coalesce("in_crm", F.lit(False)).alias("in_crm"), F.col("orders").isNotNull().alias("in_shop"),
        "rfm_segment", "churn_flag", "crm_revenue", "clv",
        F.coalesce("orders", F.lit(0).cast("long")).alias("shop_orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("shop_revenue"),
        F.greatest("last_purchase_date", "last_order").alias("last_activity"))


def _pads(secret: str) -> tuple[bytes, bytes]:
    """The inner and outer key blocks of HMAC-SHA-256."""
    key = secret.encode("utf-8").ljust(64, b"\0")
    if len(key) > 64:
        raise ValueError("the secret may have 64 bytes at most")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def anonymized(rows: DataFrame, secret: str, email: str = "email",
               names: tuple[str, ...] = ("last_name", "first_name")) -> DataFrame:
    """All rows with a ``customer_key`` in the place of the e-mail, and without names.

    The key is the HMAC-SHA-256 of the normalised e-mail in hex, which only holders of
    ``secret`` can compute.  The key blocks come from a table of one row: as literals they
    would stand in query plans and event logs.
    """
    pads = rows.sparkSession.createDataFrame([_pads(secret)], "_inner binary, _outer binary")
    text = F.encode(normalize_email(email), "UTF-8")
    key = F.sha2(F.concat("_outer", F.unhex(F.sha2(F.concat("_inner", text), 256))), 256)
    return rows.crossJoin(F.broadcast(pads)).select(*[key.alias("customer_key") if c == email else c
                                                      for c in rows.columns if c not in names])


def next_product_offer(clean: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF, offers: int = 3,
                       prior: int = 3000, days: int = 90) -> DataFrame:
    """The products each customer is most likely to buy next, learned from rows before ``cutoff``.

    A customer's products are put in the order of their first purchase.  How often one new
    product follows another gives the chance of each next product after the latest one;
    ``prior`` imagined customers who follow the best-seller list keep rare steps from
    deciding.  Lists are kept per product, so their size follows the assortment and not the
    number of customers.  ``bought`` tells whether the customer bought the offer within
    ``days`` days from ``cutoff``.
    """
    start, end = wall_time(cutoff), wall_time(cutoff + dt.timedelta(days=days))
    named = clean.where("product_name is not null").select("email", "product_name", "purchased_at")
    known = named.where(F.col("purchased_at") < start)
    owned = known.groupBy("email", "product_name").agg(F.min("purchased_at").alias("at"))
    steps = owned.withColumn("after", F.lag("product_name").over(
        Window.partitionBy("email").orderBy("at", "product_name"))).where("after is not null")
    follows = steps.groupBy("after", "product_name").agg(F.count(F.lit(1)).alias("n"))

    sellers = known.groupBy("product_name").agg(F.count(F.lit(1)).alias("rows"))
    total = sellers.agg(F.sum("rows").alias("all"))
    shares = sellers.crossJoin(total).select("product_name", (F.col("rows") / F.col("all")).alias("share"))
    pairs = sellers.select(F.col("product_name").alias("after")).crossJoin(shares)        # products by products
    chance = F.coalesce("n", F.lit(0)) + prior * F.col("share")
    ranked = pairs.join(follows, ["after", "product_name"], "left").groupBy("after").agg(F.transform(
        F.array_sort(F.collect_list(F.struct((-chance).alias("c"), "product_name"))), lambda x: x["product_name"]
    ).alias("ranked"))

    customers = owned.groupBy("email").agg(F.max(F.struct("at", "product_name"))["product_name"].alias("after"),
                                           F.collect_set("product_name").alias("has"))
    chosen = (customers.join(ranked, "after")
              .select("email", F.posexplode(F.slice(F.array_except("ranked", "has"), 1, offers)).alias("at", "product_name")))
    later = (named.where((F.col("purchased_at") >= start) & (F.col("purchased_at") < end))
             .select("email", "product_name", F.lit(1).alias("b")).distinct())
    return chosen.join(later, ["email", "product_name"], "left").select(
        "email", (F.col("at") + 1).cast("int").alias("offer_rank"), "product_name",
        F.coalesce("b", F.lit(0)).cast("int").alias("bought"))
