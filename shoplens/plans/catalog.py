"""The product catalog from landed product responses, and its history.

A catalog run is one extraction (``extract_id``).  Variant states are taken
per run from the latest good response of each page, so throttled pages that
were fetched again and pages that landed twice count once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import decimal_comma, to_currency, to_whole_number, wall_time
from shoplens.plans.periods import at_levels
from shoplens.plans.pages import latest_good_pages, product_header, product_nodes

CATALOG_COLUMNS = (
    "product_id", "product_title", "product_status", "product_type", "vendor", "tags",
    "created_at", "updated_at", "published_at", "variant_id", "variant_title", "sku", "barcode",
    "price", "compare_at_price", "cost_amount", "cost_currency", "inventory_quantity",
)

DEFAULT_AS_OF = dt.date(2025, 6, 30)


def variants(nodes: DataFrame) -> DataFrame:
    """One row per variant of each product node; products without variants give none.

    Keeps the response's money text in ``*_text`` columns for exports.
    """
    exploded = nodes.select("extract_id", "page_no", "fetched_at", *product_header(),
                            F.explode("node.variants.edges").alias("v"))
    v = F.col("v.node")
    cost = v["inventoryItem"]["unitCost"]
    return exploded.select(
        "extract_id", "page_no", "fetched_at",
        *[c for c in CATALOG_COLUMNS[:9]],
        v["id"].alias("variant_id"),
        v["title"].alias("variant_title"),
        v["sku"].alias("sku"),
        v["barcode"].alias("barcode"),
        to_currency(v["price"]).alias("price"),
        to_currency(v["compareAtPrice"]).alias("compare_at_price"),
        to_currency(cost["amount"]).alias("cost_amount"),
        cost["currencyCode"].alias("cost_currency"),
        to_whole_number(v["inventoryQuantity"]).alias("inventory_quantity"),
        v["price"].alias("price_text"),
        v["compareAtPrice"].alias("compare_at_price_text"),
        cost["amount"].alias("cost_amount_text"),
    )


def run_states(decoded: DataFrame) -> DataFrame:
    """Variant states of every run: per page the latest good response, per variant the latest."""
    per_run = variants(product_nodes(latest_good_pages(decoded)))
    w = Window.partitionBy("extract_id", "variant_id").orderBy(F.col("fetched_at").desc(),
                                                                F.col("page_no").desc())
    return per_run.withColumn("_k", F.row_number().over(w)).where("_k = 1").drop("_k")


def runs_by_recency(decoded: DataFrame) -> DataFrame:
    """Runs with their latest fetch time and rank (1 = newest).

    One row per run, so ordering it in one partition is cheap.
    """
    runs = decoded.groupBy("extract_id").agg(F.max("fetched_at").alias("run_fetched_at"))
    w = Window.orderBy(F.col("run_fetched_at").desc(), F.col("extract_id").desc())
    return runs.withColumn("run_rank", F.row_number().over(w))


def latest_run_variants(decoded: DataFrame) -> DataFrame:
    """All variants of the newest run, without the publication filter; older runs are dropped before variants are listed."""
    newest = runs_by_recency(decoded).where("run_rank = 1").select("extract_id")
    return run_states(decoded.join(F.broadcast(newest), "extract_id", "left_semi"))


def last_fetch(decoded: DataFrame) -> dt.datetime | None:
    """When the newest run's latest good response arrived, as UTC wall time."""
    newest = runs_by_recency(decoded).where("run_rank = 1").select("extract_id")
    at = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("fetched_at").cast("timestamp_ntz"))
    return decoded.where("good").join(F.broadcast(newest), "extract_id", "left_semi").agg(F.max(at)).first()[0]


def published_in_year(catalog: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Keep variants of products published in ``as_of``'s calendar year; null drops."""
    start = dt.datetime(as_of.year, 1, 1)
    end = dt.datetime(as_of.year + 1, 1, 1)
    ts = F.col("published_at")
    return catalog.where((ts >= wall_time(start)) & (ts < wall_time(end)))


def product_catalog(decoded: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                    keep_text: bool = False) -> DataFrame:
    """One row per variant of the newest run's products published in the as_of year."""
    rows = published_in_year(latest_run_variants(decoded), as_of)
    cols = list(CATALOG_COLUMNS)
    if keep_text:
        cols += ["price_text", "compare_at_price_text", "cost_amount_text"]
    return rows.select(*cols)


def catalog_export(catalog_with_text: DataFrame) -> DataFrame:
    """Catalog money as decimal-comma text, exactly as in the response."""
    return catalog_with_text.select(
        "variant_id", "sku",
        decimal_comma("price_text").alias("price"),
        decimal_comma("compare_at_price_text").alias("compare_at_price"),
        decimal_comma("cost_amount_text").alias("cost_amount"),
        "cost_currency", "inventory_quantity")


UPSERT_VALUES = ("product_id", "sku", "product_status", "published_at", "price", "cost_amount",
                 "inventory_quantity")


def catalog_snapshot(decoded: DataFrame) -> DataFrame:
    """Per variant over all good responses: values at the latest fetch, first and last seen."""
    rows = variants(product_nodes(decoded.where("good")))
    state = F.struct(*[F.col(c) for c in UPSERT_VALUES])
    return rows.groupBy("variant_id").agg(
        F.max_by(state, "fetched_at").alias("state"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"))


def upsert_catalog(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge per-variant snapshots: newest values win, seen range widens.

    Idempotent: merging the same snapshot again changes nothing.
    """
    cols = ["variant_id", *UPSERT_VALUES, "first_seen", "last_seen"]
    flat_in = incoming.select("variant_id", "state.*", "first_seen", "last_seen").select(*cols)
    both = flat_in if current is None else current.select(*cols).unionByName(flat_in)
    state = F.struct(*[F.col(c) for c in UPSERT_VALUES])
    merged = both.groupBy("variant_id").agg(
        F.max_by(state, "last_seen").alias("state"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))
    return merged.select("variant_id", "state.*", "first_seen", "last_seen").select(*cols)


def inventory_history(decoded: DataFrame) -> DataFrame:
    """Stock of every variant at each run, with the change since the run before.

    The change is null where the run before does not hold the variant.
    """
    runs = runs_by_recency(decoded).select("extract_id", "run_rank")          # one row per run
    states = run_states(decoded).select("extract_id", "variant_id", "fetched_at", "sku",
                                        "inventory_quantity").join(F.broadcast(runs), "extract_id")
    held = Window.partitionBy("variant_id").orderBy(F.desc("run_rank"))
    prev = F.when(F.lag("run_rank").over(held) == F.col("run_rank") + 1, F.lag("inventory_quantity").over(held))
    return states.withColumn("change", F.col("inventory_quantity") - prev).drop("run_rank")


PRICE_FIELDS = ("price", "compare_at_price", "cost_amount")


def price_versions(states: DataFrame) -> DataFrame:
    """Validity intervals of (price, compare_at_price, cost_amount) per variant.

    ``states`` has variant_id, fetched_at and the price fields; consecutive
    fetches with equal values (nulls equal) form one version.
    """
    w = Window.partitionBy("variant_id").orderBy("fetched_at")
    same = None
    for c in PRICE_FIELDS:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else (same & eq)
    starts = (states.withColumn("_first", F.lag("fetched_at").over(w).isNull())
              .withColumn("_same", same)
              .where(F.col("_first") | ~F.col("_same")))
    return (starts.withColumn("valid_to", F.lead("fetched_at").over(w))
            .select("variant_id", F.col("fetched_at").alias("valid_from"), "valid_to",
                    *PRICE_FIELDS, F.col("valid_to").isNull().alias("is_current")))


def price_states(decoded: DataFrame) -> DataFrame:
    """The prices and cost of every variant at every fetch."""
    return run_states(decoded).select("variant_id", "fetched_at", *PRICE_FIELDS)


def merge_price_history(current: DataFrame | None, states: DataFrame) -> DataFrame:
    """Merge ``price_states`` into a price history; re-merging the same fetches is a no-op."""
    if current is not None:
        known = current.select("variant_id", F.col("valid_from").alias("fetched_at"), *PRICE_FIELDS)
        states = states.unionByName(known).distinct()
    return price_versions(states)


def catalog_changes(decoded: DataFrame) -> DataFrame:
    """New, removed and changed variants between the two newest runs."""
    runs = runs_by_recency(decoded).where("run_rank <= 2").select("extract_id", "run_rank")
    states = run_states(decoded).join(F.broadcast(runs), "extract_id")
    keep = ["variant_id", "price", "cost_amount", "inventory_quantity", "product_status"]
    newer = states.where("run_rank = 1").select(*[F.col(c).alias(f"n_{c}") if c != "variant_id" else F.col(c)
                                                   for c in keep], F.lit(True).alias("in_new"))
    older = states.where("run_rank = 2").select(*[F.col(c).alias(f"o_{c}") if c != "variant_id" else F.col(c)
                                                   for c in keep], F.lit(True).alias("in_old"))
    both = newer.join(older, "variant_id", "full_outer")
    same = None
    for c in keep[1:]:
        eq = F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}"))
        same = eq if same is None else (same & eq)
    change = (F.when(F.col("in_old").isNull(), "added")
              .when(F.col("in_new").isNull(), "removed")
              .otherwise("changed"))
    return (both.withColumn("change", change)
            .where((F.col("change") != "changed") | ~same)
            .select("variant_id", "change",
                    F.col("o_price").alias("price_before"), F.col("n_price").alias("price_after"),
                    F.col("o_inventory_quantity").alias("stock_before"),
                    F.col("n_inventory_quantity").alias("stock_after")))


def duplicate_skus(all_variants: DataFrame) -> DataFrame:
    """SKUs carried by more than one variant of the newest run."""
    return (all_variants.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count_distinct("variant_id").alias("variants"),
        F.array_sort(F.collect_set("variant_id")).alias("variant_ids"),
        F.count_distinct("product_id").alias("products"))
        .where(F.col("variants") >= 2))


def inventory_by_product(catalog: DataFrame, by: Sequence[str] = ("product_id",)) -> DataFrame:
    """Stock on hand per group: each variant once, nulls ignored, negatives kept."""
    return catalog.groupBy(*by).agg(
        F.sum("inventory_quantity").cast("long").alias("inventory_quantity"),
        F.count(F.lit(1)).alias("variants"),
        F.count_if(F.col("inventory_quantity") < 0).alias("negative_variants"))


STOCK_LEVELS = {"shop": None, "vendor": "vendor", "type": "product_type", "product": "product_id"}


def inventory_value(catalog: DataFrame) -> DataFrame:
    """Stock on hand and its value at cost for the shop, each vendor, product type and product.

    Variants without a cost have no currency either and so rows of their own, worth 0.
    """
    rows = catalog.withColumn("at", F.explode(at_levels(STOCK_LEVELS)))
    value = (F.col("inventory_quantity").cast("decimal(18,0)") * F.col("cost_amount")).cast("decimal(38,4)")
    return rows.groupBy("at.level", "at.name", "cost_currency").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("inventory_quantity").cast("long").alias("inventory_quantity"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,4)").alias("stock_value"))
