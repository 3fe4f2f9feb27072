"""Orders from landed order responses: current versions, discounts, lines, sales.

An order id can land several times (re-fetched pages, repeated landings,
later runs that carry a cancellation).  The current version of an order is
the one from its latest fetch; it is chosen with a grouped ``max_by`` on the
order id, which combines map-side and has a few rows per key.

Discount allocation happens on the order's arrays before they are exploded,
so the share of a fixed code is computed over all the order's lines, and no
measure is ever summed over the discount x line product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import (
    wall_time,
    normalize_email,
    order_tags,
    sku_pack_size,
    to_currency,
    to_whole_number,
    total_quantity,
)
from shoplens.plans.pages import order_header, order_nodes
from shoplens.sources.schemas import DISCOUNT_NODE, LINE_ITEM_NODE

DEFAULT_START = dt.datetime(2025, 1, 1)

HEADER_COLUMNS = ("id", "name", "created_at", "cancelled_at", "total_amount", "currency",
                  "customer_email", "n_discounts", "n_lines")

LATEST_ORDER_COLUMNS = ("id", "name", "created_at", "cancelled_at", "cancelled", "total_amount",
                        "currency", "customer_email", "n_discounts", "n_lines", "fetched_at",
                        "versions")

SUM = T.DecimalType(38, 4)
_DISCOUNT_EDGES = T.ArrayType(T.StructType([T.StructField("node", DISCOUNT_NODE)]))
_LINE_EDGES = T.ArrayType(T.StructType([T.StructField("node", LINE_ITEM_NODE)]))


def order_versions(nodes: DataFrame) -> DataFrame:
    """Typed header plus the raw node and fetch time, one row per landed order node."""
    return nodes.select(*order_header(), "fetched_at", "node")


def current_orders(versions: DataFrame) -> DataFrame:
    """One row per order id: the version with the latest fetch, and the fetches seen.

    ``seen_at`` keeps the distinct fetch times, so merging the same pages
    again leaves ``versions`` unchanged.
    """
    payload = F.struct(*[F.col(c) for c in HEADER_COLUMNS if c != "id"], F.col("node"))
    return (versions.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(payload, "fetched_at").alias("v"),
        F.max("fetched_at").alias("fetched_at"),
        F.array_sort(F.collect_set("fetched_at")).alias("seen_at"))
        .select("id", "v.*", "fetched_at", "seen_at")
        .withColumn("cancelled", F.col("cancelled_at").isNotNull())
        .withColumn("versions", F.size("seen_at").cast("long")))


def merge_orders(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert current orders: the later fetch wins, the fetch sets are united."""
    cols = [*HEADER_COLUMNS, "fetched_at", "seen_at", "node"]
    both = incoming.select(*cols)
    if existing is not None:
        both = existing.select(*cols).unionByName(both)
    payload = F.struct(*[F.col(c) for c in HEADER_COLUMNS if c != "id"], F.col("node"))
    return (both.groupBy("id").agg(
        F.max_by(payload, "fetched_at").alias("v"),
        F.max("fetched_at").alias("fetched_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_at")))).alias("seen_at"))
        .select("id", "v.*", "fetched_at", "seen_at")
        .withColumn("cancelled", F.col("cancelled_at").isNotNull())
        .withColumn("versions", F.size("seen_at").cast("long")))


def latest_orders_from_pages(decoded: DataFrame) -> DataFrame:
    """Current orders over every good response; a re-fetched page that lacks an order does not remove it."""
    return current_orders(order_versions(order_nodes(decoded.where("good"))))


def created_since(orders: DataFrame, start: dt.datetime = DEFAULT_START) -> DataFrame:
    return orders.where(F.col("created_at") >= wall_time(start))


def order_discounts(orders: DataFrame) -> DataFrame:
    """One row per discount application of each order, typed by kind."""
    d = F.col("d.node")
    value = d["value"]
    kind = (F.when(value["percentage"].isNotNull(), "percentage")
            .when(value["amount"].isNotNull(), "fixed")
            .otherwise("automatic"))
    return (orders.select(F.col("id").alias("order_id"),
                          F.posexplode("node.discountApplications.edges").alias("position", "d"))
            .select("order_id", F.col("position").cast("int"), kind.alias("kind"),
                    d["code"].alias("code"), to_currency(value["amount"]).alias("amount"),
                    value["currencyCode"].alias("currency"),
                    value["percentage"].try_cast("double").alias("percentage")))


def order_line_items(orders: DataFrame) -> DataFrame:
    """One row per line item of each order, with typed and pack-adjusted quantity."""
    li = F.col("l.node")
    return (orders.select(F.col("id").alias("order_id"),
                          F.posexplode("node.lineItems.edges").alias("pos", "l"))
            .select("order_id", (F.col("pos") + 1).cast("int").alias("line_no"),
                    li["sku"].alias("sku"), li["title"].alias("title"),
                    li["quantity"].alias("quantity_text"),
                    to_whole_number(li["quantity"]).alias("quantity"),
                    sku_pack_size(li["sku"]).alias("pack"),
                    total_quantity(li["quantity"], li["sku"]).alias("total_quantity"),
                    to_currency(li["originalUnitPriceSet"]["shopMoney"]["amount"]).alias("unit_price"),
                    li["originalUnitPriceSet"]["shopMoney"]["currencyCode"].alias("currency")))


def discount_rows_check(orders: DataFrame) -> DataFrame:
    """Expected order-line rows per order before the product join."""
    rows = (F.greatest(F.col("n_discounts"), F.lit(1)).cast("long")
            * F.greatest(F.col("n_lines"), F.lit(1)).cast("long"))
    return orders.select(F.col("id").alias("order_id"), F.col("n_discounts").alias("discounts"),
                         F.col("n_lines").alias("lines"), rows.alias("rows"))


PRODUCT_COLUMNS = ("product_title", "product_type", "created_at", "published_at", "variant_title",
                   "price", "cost_amount", "inventory_quantity")


def order_lines(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Order x discount x line rows joined to the catalog by exact SKU (26 columns).

    Missing or empty lists keep one row with null fields; lines whose SKU is
    not in the catalog drop, and a SKU held by two variants gives two rows.
    """
    d = F.col("d.node")
    li = F.col("l.node")
    exploded = (orders
                .select("*", F.posexplode_outer("node.discountApplications.edges").alias("dpos", "d"))
                .select("*", F.posexplode_outer("node.lineItems.edges").alias("lpos", "l")))
    flat = exploded.select(
        "id", "name", "created_at", "cancelled_at",
        order_tags(F.col("node.tags")).alias("tags"),
        "total_amount", F.col("currency").alias("total_currency_code"),
        d["code"].alias("discount_code"),
        to_currency(d["value"]["amount"]).alias("discount_amount"),
        d["value"]["currencyCode"].alias("discount_currency_code"),
        to_whole_number(d["value"]["percentage"]).alias("discount_percentage"),
        li["sku"].alias("sku"), li["title"].alias("title"),
        to_whole_number(li["quantity"]).alias("quantity"),
        to_currency(li["originalUnitPriceSet"]["shopMoney"]["amount"]).alias("line_item_amount"),
        li["originalUnitPriceSet"]["shopMoney"]["currencyCode"].alias("line_item_currency_code"),
        "customer_email",
        total_quantity(li["quantity"], li["sku"]).alias("total_quantity"))
    products = catalog.select("sku", *[F.col(c).alias(f"products_{c}") for c in PRODUCT_COLUMNS])
    return flat.join(products, "sku").select(
        "id", "name", "created_at", "cancelled_at", "tags", "total_amount", "total_currency_code",
        "discount_code", "discount_amount", "discount_currency_code", "discount_percentage", "sku",
        "title", "quantity", "line_item_amount", "line_item_currency_code", "customer_email",
        "total_quantity", *[f"products_{c}" for c in PRODUCT_COLUMNS])


def unmatched_order_skus(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """SKUs of order lines that match no catalog variant exactly (null SKU included)."""
    skus = catalog.select("sku").where(F.col("sku").isNotNull()).distinct()
    lower = skus.select(F.lower("sku").alias("lsku")).distinct()
    unmatched = lines.join(skus, "sku", "left_anti")
    per_sku = unmatched.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_quantity").cast("long").alias("quantity"))
    return (per_sku.join(lower, F.lower(per_sku["sku"]) == lower["lsku"], "left")
            .select("sku", "lines", "orders", "quantity",
                    F.col("lsku").isNotNull().alias("case_match")))


# ------------------------------------------------------------ sales base

def _money(x) -> Column:
    return F.lit(x).cast(SUM)


def _line_gross(line: Column) -> Column:
    qty = F.coalesce(to_whole_number(line["node"]["quantity"]), F.lit(0).cast("long"))
    price = to_currency(line["node"]["originalUnitPriceSet"]["shopMoney"]["amount"])
    return (qty.cast(SUM) * price).cast(SUM)


def catalog_by_sku(catalog: DataFrame) -> DataFrame:
    """One catalog variant per SKU: the lowest variant id wins a shared SKU."""
    fields = F.struct(F.col("variant_id"), F.col("product_id"), F.col("published_at"),
                      F.col("cost_amount"), F.col("product_type"), F.col("inventory_quantity"))
    return (catalog.where(F.col("sku").isNotNull()).groupBy("sku")
            .agg(F.min(fields).alias("c")).select("sku", "c.*"))


def net_order_lines(orders: DataFrame, catalog: DataFrame, start: dt.datetime = DEFAULT_START,
                    keep_product_type: bool = False) -> DataFrame:
    """One row per line of live orders with its discount-allocated net amount and cost.

    Percentage codes add up (capped at 100) and reduce each line's gross;
    fixed codes are shared over all the order's lines in proportion to gross,
    before lines are matched to the catalog; net is floored at 0.
    """
    live = created_since(orders, start).where(F.col("cancelled_at").isNull())
    discounts = F.coalesce(F.col("node.discountApplications.edges"), F.array().cast(_DISCOUNT_EDGES))
    share_type = "decimal(20,10)"
    pct = F.least(F.lit(100).cast(share_type), F.aggregate(
        discounts, F.lit(0).cast(share_type),
        lambda acc, d: (acc + F.coalesce(d["node"]["value"]["percentage"].try_cast(share_type),
                                         F.lit(0).cast(share_type))).cast(share_type)))
    fixed = F.aggregate(
        discounts, _money(0),
        lambda acc, d: (acc + F.when(d["node"]["value"]["percentage"].isNull(),
                                     F.coalesce(to_currency(d["node"]["value"]["amount"]).cast(SUM), _money(0)))
                        .otherwise(_money(0))).cast(SUM))
    lines = F.coalesce(F.col("node.lineItems.edges"), F.array().cast(_LINE_EDGES))
    order_gross = F.aggregate(lines, _money(0),
                              lambda acc, line: (acc + F.coalesce(_line_gross(line), _money(0))).cast(SUM))
    per_order = live.select(F.col("id").alias("order_id"), "created_at", "currency",
                            pct.alias("pct"), fixed.alias("fixed"), order_gross.alias("order_gross"),
                            F.posexplode(lines).alias("pos", "l"))
    li = F.col("l.node")
    rows = per_order.select(
        "order_id", (F.col("pos") + 1).cast("int").alias("line_no"), "created_at", "currency",
        li["sku"].alias("sku"),
        to_whole_number(li["quantity"]).alias("quantity"),
        total_quantity(li["quantity"], li["sku"]).alias("total_quantity"),
        _line_gross(F.col("l")).alias("gross"), "pct", "fixed", "order_gross")
    # Every term is typed explicitly: Spark widens mixed decimal scales by
    # keeping integral digits, which would round the share to 4 places before
    # the subtraction.  With 12 decimals throughout, net is rounded once.
    exact = "decimal(28,12)"
    share = F.when(F.col("order_gross") > 0,
                   ((F.col("fixed") * F.col("gross")).cast("decimal(30,8)")
                    / F.col("order_gross").cast("decimal(20,4)")).cast(exact)
                   ).otherwise(F.lit(0).cast(exact))
    pct_part = (F.col("gross").cast("decimal(18,4)") * F.col("pct").cast("decimal(13,10)")
                * F.lit(0.01).cast("decimal(3,2)")).cast(exact)
    remaining = (F.col("gross").cast(exact) - pct_part - share).cast(exact)
    net = F.greatest(F.lit(0).cast(exact), remaining).cast(SUM)
    matched = rows.join(catalog_by_sku(catalog), "sku")
    cols = ["order_id", "line_no", "created_at", "currency", "sku", "product_id", "variant_id",
            "published_at", "quantity", "total_quantity", "gross",
            net.alias("net"), (F.col("quantity").cast(SUM) * F.col("cost_amount")).cast(SUM).alias("cost")]
    if keep_product_type:
        cols += ["product_type"]
    return matched.select(*cols)


def shop_payments(orders: DataFrame) -> DataFrame:
    """Live euro orders of known customers, shaped like payment rows.

    There is no ``row_id``; the date is already a wall time, and the e-mail is
    normalised as in the payment cleaning.
    """
    live = orders.where(~F.col("cancelled") & (F.col("currency") == "EUR")
                        & F.col("customer_email").isNotNull())
    return live.select(
        F.lit(None).cast("long").alias("row_id"),
        normalize_email("customer_email").alias("email"),
        F.col("created_at").alias("purchased_at"),
        F.col("total_amount").alias("amount"),
        F.col("id").alias("order_id"),
        *[F.lit(None).cast("string").alias(c) for c in
          ("product_name", "product_type", "product_group", "last_name", "first_name", "country",
           "payment_status")])
