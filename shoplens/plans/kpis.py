"""Product-launch measures over the discount-allocated sales table.

``sales`` is ``orders.net_order_lines``: one row per line of a live order,
matched to the catalog, with gross, net, cost and pack-adjusted quantity.
Every measure is a grouped aggregate over it (combined map-side); stock
always comes from the catalog, never from joined lines, so a variant's stock
counts once whether it sold or not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import normalize_email
from shoplens.session import materialize

SUM = T.DecimalType(38, 4)
HORIZONS = (30, 60, 90)
DEFAULT_TYPES = ("Tee", "Becher")


def _dsum(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM)


def _margin_pct(net: Column, margin: Column) -> Column:
    return F.when(net != 0, margin.cast("double") / net.cast("double"))


def net_revenue(sales: DataFrame, by: Sequence[str] = ("product_id", "currency")) -> DataFrame:
    return sales.groupBy(*by).agg(
        F.sum("net").cast(SUM).alias("net_revenue"),
        F.sum("gross").cast(SUM).alias("gross_revenue"),
        F.count(F.lit(1)).alias("lines"))


def cost_of_goods_sold(sales: DataFrame, by: Sequence[str] = ("product_id", "currency")) -> DataFrame:
    return sales.groupBy(*by).agg(
        _dsum("cost").alias("cogs"),
        F.count_if(F.col("cost").isNull()).alias("lines_without_cost"))


def gross_margin(sales: DataFrame, by: Sequence[str] = ("product_id", "currency")) -> DataFrame:
    agg = sales.groupBy(*by).agg(_dsum("net").alias("net_revenue"), _dsum("cost").alias("cogs"))
    margin = (F.col("net_revenue") - F.col("cogs")).cast(SUM)
    return (agg.withColumn("gross_margin", margin)
            .withColumn("gross_margin_pct", _margin_pct(F.col("net_revenue"), F.col("gross_margin"))))


def quantity_sold(sales: DataFrame, by: Sequence[str] = ("product_id", "currency")) -> DataFrame:
    return sales.groupBy(*by).agg(
        F.sum("total_quantity").cast("long").alias("quantity_sold"),
        F.sum("quantity").cast("long").alias("ordered_quantity"))


def _days_since_launch() -> Column:
    return F.datediff(F.to_date("created_at"), F.to_date("published_at"))


def _within(horizon: int) -> Column:
    days = _days_since_launch()
    return (days >= 0) & (days < horizon)


def launch_performance(sales: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Net revenue, cost, margin and units per product within N days of publication.

    All horizons are computed in one aggregation pass, then unpivoted.
    """
    aggs = []
    for h in horizons:
        inside = _within(h)
        aggs += [
            _dsum(F.when(inside, F.col("net"))).alias(f"net_{h}"),
            _dsum(F.when(inside, F.col("cost"))).alias(f"cogs_{h}"),
            F.coalesce(F.sum(F.when(inside, F.col("total_quantity"))), F.lit(0)).cast("long").alias(f"qty_{h}"),
        ]
    wide = sales.groupBy("product_id", "currency").agg(*aggs)
    per_h = F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"net_{h}").alias("net_revenue"),
                 F.col(f"cogs_{h}").alias("cogs"), F.col(f"qty_{h}").alias("quantity_sold"))
        for h in horizons]))
    return (wide.select("product_id", "currency", per_h.alias("h"))
            .select("product_id", "currency", "h.horizon", "h.net_revenue", "h.cogs",
                    (F.col("h.net_revenue") - F.col("h.cogs")).cast(SUM).alias("gross_margin"),
                    "h.quantity_sold"))


def kpis_by_product_type(sales_with_type: DataFrame,
                         types: Sequence[str] = DEFAULT_TYPES) -> DataFrame:
    """Launch measures for the chosen product types only (exact match)."""
    chosen = sales_with_type.where(F.col("product_type").isin(list(types)))
    return (chosen.groupBy("product_type", "currency").agg(
        _dsum("net").alias("net_revenue"),
        _dsum("cost").alias("cogs"),
        F.sum("total_quantity").cast("long").alias("quantity_sold"),
        F.count_distinct("product_id").alias("products"))
        .withColumn("gross_margin", (F.col("net_revenue") - F.col("cogs")).cast(SUM))
        .select("product_type", "currency", "net_revenue", "cogs", "gross_margin",
                "quantity_sold", "products"))


PERIOD_STEPS = {"week": "interval 7 days", "month": "interval 1 month", "quarter": "interval 3 months"}


def period_comparison(sales: DataFrame, by: Sequence[str] = ("product_id", "currency"), grain: str = "month") -> DataFrame:
    """Net, margin and units per group and calendar period beside the period just before.

    ``grain`` is ``week`` (from Monday), ``month`` or ``quarter`` and names the column of the
    period's first day.  The period before is joined on its calendar key, so one without
    lines counts as 0 instead of falling back to the last one with lines.
    """
    measures = ["net_revenue", "gross_margin", "quantity_sold"]
    period = F.date_trunc(grain, "created_at").cast("date")
    sums = sales.groupBy(*by, period.alias(grain)).agg(
        _dsum("net").alias("net_revenue"),
        (_dsum("net") - _dsum("cost")).cast(SUM).alias("gross_margin"),
        F.coalesce(F.sum("total_quantity"), F.lit(0)).cast("long").alias("quantity_sold"))
    before = sums.select(*by, (F.col(grain) + F.expr(PERIOD_STEPS[grain])).cast("date").alias(grain),
                         *[F.col(m).alias(f"prev_{m}") for m in measures])
    same = F.lit(True)
    for column in (*by, grain):
        same = same & F.col(f"m.{column}").eqNullSafe(F.col(f"p.{column}"))
    out = sums.alias("m").join(before.alias("p"), same, "left").select(
        *[f"m.{c}" for c in (*by, grain)], *measures,
        *[F.coalesce(f"prev_{m}", F.lit(0).cast(sums.schema[m].dataType)).alias(f"prev_{m}") for m in measures])
    change = (F.col("net_revenue") - F.col("prev_net_revenue")).cast("double") / F.col("prev_net_revenue").cast("double")
    return out.withColumn("net_change_pct", F.when(F.col("prev_net_revenue") != 0, change))


def discount_code_performance(orders: DataFrame, discounts: DataFrame) -> DataFrame:
    """Per discount code and order currency: orders, uses by kind, fixed amount given."""
    live = orders.where(~F.col("cancelled")).select(F.col("id").alias("order_id"), "currency")
    uses = discounts.select("order_id", "kind", "code", "amount").join(live, "order_id")
    return uses.groupBy("code", "currency").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_if(F.col("kind") == "percentage").alias("percentage_uses"),
        F.count_if(F.col("kind") == "fixed").alias("fixed_uses"),
        F.sum(F.when(F.col("kind") == "fixed", F.col("amount"))).cast(SUM).alias("fixed_amount"))


def top_selling_skus(sales: DataFrame, catalog_skus: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` SKUs with the most units sold (ties by SKU), with net revenue and stock.

    ``orderBy(...).limit(k)`` plans as a distributed top-k; only k rows are
    then ranked in one partition.
    """
    per_sku = sales.groupBy("sku").agg(
        F.sum("total_quantity").cast("long").alias("quantity_sold"),
        F.sum("net").cast(SUM).alias("net_revenue"))
    top = materialize(per_sku.orderBy(F.col("quantity_sold").desc_nulls_last(), F.col("sku").asc()).limit(k), "top-skus")
    w = Window.orderBy(F.col("quantity_sold").desc_nulls_last(), F.col("sku").asc())
    # Only the k chosen SKUs' stock is joined, so the small side is bounded by k.
    stock = (catalog_skus.select("sku", F.col("inventory_quantity").alias("stock"))
             .join(F.broadcast(top.select("sku")), "sku", "left_semi"))
    return (top.join(stock, "sku", "left")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "sku", "quantity_sold", "net_revenue", "stock"))


def product_stock(catalog: DataFrame) -> DataFrame:
    """Per catalog product: stock with null and negative counted as 0, and raw stock sum."""
    return catalog.groupBy("product_id").agg(
        F.sum(F.greatest(F.coalesce("inventory_quantity", F.lit(0)), F.lit(0))).cast("long").alias("stock"),
        F.coalesce(F.sum("inventory_quantity"), F.lit(0)).cast("long").alias("inventory_quantity"),
        F.min("published_at").alias("published_at"))


def sell_through(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of each catalog product's available units that has sold."""
    sold = sales.groupBy("product_id").agg(F.sum("total_quantity").cast("long").alias("q"))
    per_product = product_stock(catalog).join(sold, "product_id", "left")
    q = F.coalesce(F.col("q"), F.lit(0).cast("long"))
    both = q + F.col("stock")
    return per_product.select(
        "product_id", q.alias("quantity_sold"), "stock",
        F.when(both != 0, q.cast("double") / both.cast("double")).alias("sell_through"))


def launch_cohorts(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per launch month: products launched, products selling in 30 days, net in 90 days.

    Currency rows count the month's products that sold in that currency.  Every month
    has one row with a null currency: it counts all of the month's products, and its
    other measures cover lines without a currency.
    """
    products = product_stock(catalog).select(
        "product_id", F.trunc(F.to_date("published_at"), "month").alias("launch_month"))
    sold = (sales.join(products, "product_id")
            .groupBy("launch_month", "currency").agg(
                F.count_distinct("product_id").alias("launched"),
                F.count_distinct(F.when(_within(30), F.col("product_id"))).alias("selling_30"),
                _dsum(F.when(_within(90), F.col("net"))).alias("net_90")))
    launched = products.groupBy("launch_month").agg(
        F.lit(None).cast("string").alias("currency"), F.count(F.lit(1)).alias("launched"),
        F.lit(0).cast("long").alias("selling_30"), F.lit(0).cast(SUM).alias("net_90"))
    without = sold.where("currency is null").withColumn("launched", F.lit(0).cast("long"))
    whole = launched.unionByName(without).groupBy("launch_month", "currency").agg(
        F.sum("launched").alias("launched"), F.sum("selling_30").alias("selling_30"),
        F.sum("net_90").cast(SUM).alias("net_90"))
    return sold.where("currency is not null").unionByName(whole)


def launch_dashboard(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog product and sold currency: every launch measure and the stock.

    Products without sales get one row with a null currency and zero measures.
    """
    aggs = [
        _dsum("net").alias("net_revenue"),
        _dsum("cost").alias("cogs"),
        F.count_if(F.col("cost").isNull()).alias("lines_without_cost"),
        F.coalesce(F.sum("total_quantity"), F.lit(0)).cast("long").alias("quantity_sold"),
        *[_dsum(F.when(_within(h), F.col("net"))).alias(f"net_{h}") for h in HORIZONS],
    ]
    measures = sales.groupBy("product_id", "currency").agg(*aggs)
    stock = product_stock(catalog).select("product_id", "inventory_quantity")
    rows = stock.join(measures, "product_id", "left")
    zero = F.lit(0).cast(SUM)
    filled = rows.select(
        "product_id", "currency",
        F.coalesce("net_revenue", zero).alias("net_revenue"),
        F.coalesce("cogs", zero).alias("cogs"),
        F.coalesce("lines_without_cost", F.lit(0).cast("long")).alias("lines_without_cost"),
        F.coalesce("quantity_sold", F.lit(0).cast("long")).alias("quantity_sold"),
        "inventory_quantity",
        *[F.coalesce(f"net_{h}", zero).alias(f"net_{h}") for h in HORIZONS])
    margin = (F.col("net_revenue") - F.col("cogs")).cast(SUM)
    return (filled.withColumn("gross_margin", margin)
            .withColumn("gross_margin_pct", _margin_pct(F.col("net_revenue"), F.col("gross_margin")))
            .select("product_id", "currency", "net_revenue", "cogs", "lines_without_cost",
                    "gross_margin", "gross_margin_pct", "quantity_sold", "inventory_quantity",
                    *[f"net_{h}" for h in HORIZONS]))


def choose_variants(catalog: DataFrame, product_ids: Sequence[str] = (), product_types: Sequence[str] = (),
                    skus: Sequence[str] = ()) -> DataFrame:
    """Catalog variants that are in every list given; an empty list restricts nothing."""
    for column, chosen in (("product_id", product_ids), ("product_type", product_types), ("sku", skus)):
        if chosen:
            catalog = catalog.where(F.col(column).isin(list(chosen)))
    return catalog


def filtered_dashboard(sales: DataFrame, variants: DataFrame) -> DataFrame:
    """The launch dashboard over chosen variants and their lines only.

    Lines are dropped before anything is summed; their net and cost stay as they
    were computed on whole orders.
    """
    chosen = variants.select("variant_id").distinct()
    return launch_dashboard(sales.join(chosen, "variant_id", "left_semi"), variants)


def segment_order_revenue(orders: DataFrame, profile: DataFrame) -> DataFrame:
    """Live shop revenue per CRM segment; guests and unmatched e-mails form the null segment."""
    live = orders.where(~F.col("cancelled")).select(
        "id", "currency", "total_amount", normalize_email("customer_email").alias("email"))
    seg = profile.select("email", "rfm_segment")
    joined = live.join(seg, "email", "left")
    matched = F.when(F.col("rfm_segment").isNotNull(), F.col("email"))
    return joined.groupBy("rfm_segment", "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(matched).alias("customers"),
        F.sum("total_amount").cast(SUM).alias("revenue"))


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their lift over chance.

    Orders are reduced to their distinct products first; an order holds at most as many as
    it has lines, so pairs grow with the lines and not with the popularity of a product.
    """
    baskets = sales.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    each = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    first = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    later = F.expr("slice(products, at + 2, size(products))")
    pairs = (first.select("product_a", F.explode(later).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    total = baskets.agg(F.count(F.lit(1)).alias("_all"))
    lift = F.col("orders_together").cast("double") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(each.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(each.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .crossJoin(total)
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


def stock_cover(sales: DataFrame, catalog: DataFrame, now: Column, days: int = 30) -> DataFrame:
    """Days that each catalog variant's stock lasts at its pace of the last ``days`` days before ``now``.

    A variant published later than that is judged by its own days on sale, one at least.
    ``days_left`` is null where the stock is unknown or nothing sold.
    """
    age = F.timestamp_diff("DAY", F.col("published_at"), now)
    variants = catalog.select("variant_id", "product_id", "sku", F.col("inventory_quantity").alias("stock"),
                              F.greatest(F.lit(1), F.least(F.lit(days), age)).cast("int").alias("days_on_sale"))
    recent = sales.where((F.col("created_at") < now) & (F.col("created_at") >= now - F.expr(f"interval {days} days")))
    lines = recent.select("variant_id", "quantity", F.col("created_at").alias("sold_at"))
    since = now - F.make_dt_interval(F.col("days_on_sale"))
    sold = (lines.join(variants.select("variant_id", "days_on_sale"), "variant_id").where(F.col("sold_at") >= since)
            .groupBy("variant_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("long").alias("q")))
    units = F.coalesce("q", F.lit(0).cast("long"))
    left = F.greatest(F.col("stock"), F.lit(0)).cast("double") * F.col("days_on_sale") / F.col("units_sold")
    return (variants.join(sold, "variant_id", "left").withColumn("units_sold", units)
            .select("variant_id", "product_id", "sku", "stock", "days_on_sale", "units_sold",
                    F.when(F.col("stock").isNotNull() & (F.col("units_sold") != 0), left).alias("days_left")))
