"""Jobs over a folder of input tables.

Each job takes a session and the folder that holds ``payments.parquet``,
``order_pages.parquet`` and ``product_pages.parquet`` and returns its result
as a DataFrame.  Jobs whose result is a maintained table also write it under
the session's table folder (see ``shoplens.session.tables_root``).
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import approximate as approx
from shoplens.functions.columns import wall_time
from shoplens.plans import catalog, kpis, margins, models, orders, pages, people, periods, repeat_purchase
from shoplens.plans import customers as cust
from shoplens.plans import payment_reports as reports
from shoplens.session import materialize, table_path
from shoplens.sources.schemas import PAGES_SCHEMA, PAYMENTS_SCHEMA
from shoplens.streaming import ingest as stream
from shoplens.streaming.alerts import ALERT_SCHEMA, alert_batch_handler, alerts
from shoplens.streaming.profiles import payment_batch_handler
from shoplens.sources.keyed import merge_keyed, read_keyed
from shoplens.sources.tables import (
    read_pages,
    read_payments,
    save_and_read,
)


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payments(spark, f"{data_dir.rstrip('/')}/payments.parquet")


# ------------------------------------------------------------ customers

def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised, complete payment rows at or below the 0.99 amount quantile."""
    return cust.clean_payments(_payments(spark, data_dir))


def payment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the unusable payment rows with their reason, and return them."""
    return save_and_read(cust.payment_rejects(_payments(spark, data_dir)), table_path(spark, "payment_rejects", data_dir))


def payment_outlier_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact 0.99 quantile of payment amounts, rows it covers and rows above it."""
    return cust.outlier_threshold_report(_payments(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw recency, frequency and monetary value per customer against the data's snapshot date."""
    return cust.customer_rfm(clean_payments(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-4 per customer, the RFM code and the segment."""
    return cust.rfm_scores(clean_payments(spark, data_dir))


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct global rank of every customer by order count, ties by e-mail."""
    customers = cust.measured_customers(clean_payments(spark, data_dir))
    return cust.rank_by_frequency(customers.select("email", "frequency"))


def customer_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase, first product, ordered product-type journey and academy flag."""
    return cust.customer_journey(clean_payments(spark, data_dir))


def customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest known surname, given name, country and payment status per customer."""
    return cust.customer_attributes(clean_payments(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average payment, order count, churn flag, expected lifespan and simple CLV per customer."""
    return cust.customer_value(clean_payments(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable rows, build the profile and save it as the table's next version."""
    complete, rejects = cust.split_payments(_payments(spark, data_dir))
    save_and_read(rejects, table_path(spark, "payment_rejects", data_dir))
    threshold, _ = cust.payment_quantile(complete)
    clean = cust.trim_outliers(complete, threshold)
    return save_and_read(cust.customer_profile(clean), table_path(spark, "customer_profile", data_dir))


def crm_export_profile(spark: SparkSession, export_path: str) -> DataFrame:
    """Profile customers straight from the CRM's own CSV export and save the profile table."""
    clean = cust.clean_payments(read_payments(spark, export_path, "csv"))
    return save_and_read(cust.customer_profile(clean), table_path(spark, "crm_export_profile", export_path))


def next_product_offer(spark: SparkSession, data_dir: str, cutoff: dt.datetime = people.DEFAULT_CUTOFF) -> DataFrame:
    """Three products to offer each customer next, learned from purchases before ``cutoff``."""
    return people.next_product_offer(clean_payments(spark, data_dir), cutoff)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, revenue, mean CLV, churn rate and share per RFM segment."""
    return cust.segment_summary(cust.valued_customers(clean_payments(spark, data_dir)))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, revenue, mean CLV and churn rate per country as recorded."""
    return cust.country_summary(cust.valued_customers(clean_payments(spark, data_dir)))


def first_product_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, churn and loyalty of customers by the first product they bought."""
    return cust.first_product_value(cust.valued_customers(clean_payments(spark, data_dir)))


def monetary_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monetary bin edges behind the monetary score, with customers per bin."""
    return reports.monetary_bins(cust.measured_customers(clean_payments(spark, data_dir)))


def email_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw e-mail spellings that merge into one customer once normalised."""
    return reports.email_variants(_payments(spark, data_dir))


def payment_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines delivered more than once, and whether the copies agree."""
    return reports.payment_duplicates(_payments(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts and how many come back in later months."""
    return reports.cohort_retention(clean_payments(spark, data_dir))


def journey_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one product type follows another in customers' journeys."""
    return reports.journey_transitions(clean_payments(spark, data_dir))


def purchase_paths(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    """Purchase paths that at least ``min_share`` of all customers follow, of any length."""
    return reports.purchase_paths(clean_payments(spark, data_dir), min_share)


def segment_migration(spark: SparkSession, data_dir: str,
                      cutoff: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Segments at an earlier cut-off against segments on all payment rows."""
    return reports.segment_migration(_payments(spark, data_dir), cutoff)


# ------------------------------------------------------------ estimates

def approx_payment_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass estimate of the 0.99 payment quantile, with the exact row count."""
    return approx.approx_payment_threshold(cust.complete_payments(_payments(spark, data_dir)))


def approx_rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass estimates of the recency and monetary quartile edges."""
    return approx.approx_rfm_quartiles(customer_rfm(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct paying customers and exact rows per month."""
    return approx.approx_monthly_customers(clean_payments(spark, data_dir))


# ------------------------------------------------------------ landed pages

def _decoded(spark: SparkSession, data_dir: str, source: str, shop: str = "") -> DataFrame:
    """Decoded responses; ``shop`` is the prefix of a second shop's tables."""
    name = "order_pages" if source == pages.ORDERS else "product_pages"
    return pages.decode_pages(read_pages(spark, f"{data_dir.rstrip('/')}/{shop}{name}.parquet"), source)


def _decoded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded(spark, data_dir, pages.ORDERS)


def _decoded_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded(spark, data_dir, pages.PRODUCTS)


def bad_page_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses without usable data (both sources) and return them."""
    bad = pages.bad_responses(_decoded_orders(spark, data_dir), pages.ORDERS).unionByName(
        pages.bad_responses(_decoded_products(spark, data_dir), pages.PRODUCTS))
    return save_and_read(bad, table_path(spark, "bad_page_responses", data_dir))


def decode_order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad order responses, then decode every order of the good ones."""
    decoded = _decoded_orders(spark, data_dir)
    save_and_read(pages.bad_responses(decoded, pages.ORDERS), table_path(spark, "order_page_quarantine", data_dir))
    return pages.decode_order_pages(decoded)


def decode_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product of every good product response, with page provenance."""
    return pages.decode_product_pages(_decoded_products(spark, data_dir))


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extraction run: pages, bad responses, gaps, cursor-chain check, capped lists."""
    return pages.page_chain_audit(_decoded_orders(spark, data_dir), pages.ORDERS).unionByName(
        pages.page_chain_audit(_decoded_products(spark, data_dir), pages.PRODUCTS))


# ------------------------------------------------------------ catalog

def _catalog(spark: SparkSession, data_dir: str, as_of: dt.date = catalog.DEFAULT_AS_OF) -> DataFrame:
    return catalog.product_catalog(_decoded_products(spark, data_dir), as_of)


def product_catalog(spark: SparkSession, data_dir: str,
                    as_of: dt.date = catalog.DEFAULT_AS_OF) -> DataFrame:
    """Flatten the newest catalog run and save the catalog table."""
    return save_and_read(_catalog(spark, data_dir, as_of), table_path(spark, "product_catalog", data_dir))


def catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog with decimal-comma money text as CSV with a header row."""
    rows = catalog.catalog_export(catalog.product_catalog(
        _decoded_products(spark, data_dir), keep_text=True))
    return save_and_read(rows, table_path(spark, "catalog_export", data_dir), fmt="csv")


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every fetched variant into the current-catalog table by variant_id."""
    return merge_keyed(table_path(spark, "catalog_current", data_dir),
                       catalog.catalog_snapshot(_decoded_products(spark, data_dir)), "variant_id", catalog.upsert_catalog)


def inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock of every variant at each catalog run, with the change since the previous run."""
    return catalog.inventory_history(_decoded_products(spark, data_dir))


def variant_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fetched prices into the validity-interval history table."""
    return merge_keyed(table_path(spark, "variant_price_history", data_dir),
                       catalog.price_states(_decoded_products(spark, data_dir)), "variant_id", catalog.merge_price_history)


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants added, removed or changed between the two newest catalog runs."""
    return catalog.catalog_changes(_decoded_products(spark, data_dir))


def duplicate_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs carried by more than one variant of the newest catalog run."""
    return catalog.duplicate_skus(catalog.latest_run_variants(_decoded_products(spark, data_dir)))


def inventory_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock on hand per catalog product, each variant once, sold or not."""
    return catalog.inventory_by_product(_catalog(spark, data_dir))


# ------------------------------------------------------------ orders

def _current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.latest_orders_from_pages(_decoded_orders(spark, data_dir))


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the decoded orders into the orders table by id and return it."""
    current = merge_keyed(table_path(spark, "orders_current", data_dir), _current_orders(spark, data_dir), "id",
                          orders.merge_orders)
    return current.select(*orders.LATEST_ORDER_COLUMNS)


def order_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per discount application of each current order."""
    return orders.order_discounts(_current_orders(spark, data_dir))


def order_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line item of each current order, with pack-adjusted quantity."""
    return orders.order_line_items(_current_orders(spark, data_dir))


def order_discount_rows_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected order-line rows per order before the product join."""
    return orders.discount_rows_check(orders.created_since(_current_orders(spark, data_dir)))


def order_lines(spark: SparkSession, data_dir: str,
                start: dt.datetime = orders.DEFAULT_START) -> DataFrame:
    """Flatten current orders since ``start``, join the catalog, save the table."""
    current = orders.created_since(_current_orders(spark, data_dir), start)
    return save_and_read(orders.order_lines(current, _catalog(spark, data_dir)), table_path(spark, "order_lines", data_dir))


def unmatched_order_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line SKUs that match no published catalog variant."""
    lines = orders.order_line_items(orders.created_since(_current_orders(spark, data_dir)))
    return orders.unmatched_order_skus(lines, _catalog(spark, data_dir))


def _sales(spark: SparkSession, data_dir: str, keep_product_type: bool = False) -> DataFrame:
    current = _current_orders(spark, data_dir)
    return orders.net_order_lines(current, _catalog(spark, data_dir),
                                  keep_product_type=keep_product_type)


def net_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of live orders with discount-allocated net amount and cost."""
    return _sales(spark, data_dir)


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs on at least one percent of all order lines, in one pass."""
    return approx.heavy_skus(orders.order_line_items(_current_orders(spark, data_dir)))


# ------------------------------------------------------------ launch measures

def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net and gross revenue and line count per product and currency."""
    return kpis.net_revenue(_sales(spark, data_dir))


def cost_of_goods_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of goods sold per product and currency, with lines lacking a cost."""
    return kpis.cost_of_goods_sold(_sales(spark, data_dir))


def gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, cost, gross margin and margin share per product and currency."""
    return kpis.gross_margin(_sales(spark, data_dir))


def quantity_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold (pack sizes included) and ordered units per product and currency."""
    return kpis.quantity_sold(_sales(spark, data_dir))


def launch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, cost, margin and units within 30, 60 and 90 days of publication."""
    return kpis.launch_performance(_sales(spark, data_dir))


def kpis_by_product_type(spark: SparkSession, data_dir: str,
                         types: tuple[str, ...] = kpis.DEFAULT_TYPES) -> DataFrame:
    """Launch measures for the chosen product types only."""
    return kpis.kpis_by_product_type(_sales(spark, data_dir, keep_product_type=True), types)


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net, margin and units per product beside the previous calendar month."""
    return kpis.period_comparison(_sales(spark, data_dir))


def performance_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch measures by week, month and quarter for the shop, each product type and each product."""
    return periods.performance_over_time(materialize(_sales(spark, data_dir, keep_product_type=True), "sales"))


def inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the stock on hand is worth at cost, for the shop, each vendor, product type and product."""
    return catalog.inventory_value(_catalog(spark, data_dir))


def margin_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each launched product's margin with every sale at the unit cost of its time, beside today's cost."""
    fetched = _decoded(spark, data_dir, pages.PRODUCTS, "launch_")
    current = orders.latest_orders_from_pages(_decoded(spark, data_dir, pages.ORDERS, "launch_"))
    sales = materialize(orders.net_order_lines(current, catalog.product_catalog(fetched)), "launch-sales")
    return margins.margin_at_sale(sales, catalog.price_versions(catalog.price_states(fetched)))


def discount_code_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per discount code and currency: orders, uses by kind and fixed amount given."""
    current = orders.created_since(_current_orders(spark, data_dir))
    return kpis.discount_code_performance(current, orders.order_discounts(current))


def top_selling_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty SKUs with the most units sold, with net revenue and stock."""
    return kpis.top_selling_skus(_sales(spark, data_dir), orders.catalog_by_sku(_catalog(spark, data_dir)))


def sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each catalog product's available units that has sold."""
    return kpis.sell_through(_sales(spark, data_dir), _catalog(spark, data_dir))


def launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products launched per month and how they sold in their first 30 and 90 days."""
    return kpis.launch_cohorts(_sales(spark, data_dir), _catalog(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launched products bought in the same order, and how much more often than by chance."""
    return kpis.bought_together(materialize(_sales(spark, data_dir).select("order_id", "product_id"), "baskets"))


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that each new variant's stock will last at its recent pace of sales."""
    now = wall_time(catalog.last_fetch(_decoded_products(spark, data_dir)))
    return kpis.stock_cover(_sales(spark, data_dir), _catalog(spark, data_dir), now)


def launch_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the catalog and order-line tables, then save the dashboard table."""
    built = product_catalog(spark, data_dir)
    # Order pages are decoded once; order lines and the sales table read the result.
    current = materialize(_current_orders(spark, data_dir), "current-orders")
    save_and_read(orders.order_lines(orders.created_since(current), built), table_path(spark, "order_lines", data_dir))
    sales = orders.net_order_lines(current, built)
    return save_and_read(kpis.launch_dashboard(sales, built), table_path(spark, "launch_dashboard", data_dir))


def launch_dashboard_filter(spark: SparkSession, data_dir: str, product_ids: tuple[str, ...] = (),
                            product_types: tuple[str, ...] = ("Tee", "Becher"),
                            skus: tuple[str, ...] = ("KRT-ABEND-6", "BEC-MORGEN-6", "HON-WINTER3")) -> DataFrame:
    """The launch dashboard for a choice of products, product types and SKUs."""
    chosen = kpis.choose_variants(_catalog(spark, data_dir), product_ids, product_types, skus)
    return kpis.filtered_dashboard(_sales(spark, data_dir), chosen)


# ------------------------------------------------------------ shop x CRM

def shop_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores and segments of shop customers from their live euro orders."""
    stand_in = materialize(cust.drop_incomplete(orders.shop_payments(_current_orders(spark, data_dir))), "shop-payments")
    threshold, _ = cust.payment_quantile(stand_in)
    return cust.rfm_scores(cust.trim_outliers(stand_in, threshold))


def segment_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live shop revenue per CRM segment and currency, guests in the null segment."""
    profile = cust.rfm_scores(clean_payments(spark, data_dir))
    return kpis.segment_order_revenue(_current_orders(spark, data_dir), profile)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person across CRM and shop, those that only one side knows too."""
    return people.customer_360(cust.valued_customers(clean_payments(spark, data_dir)), _current_orders(spark, data_dir))


def anonymized_payments(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Save payments and current orders with keys in the place of people; returns the payments.

    The same ``secret`` gives the same keys in every run; without one, each run draws its own.
    """
    secret = secret or secrets.token_hex(32)
    shop = _current_orders(spark, data_dir).select(*orders.LATEST_ORDER_COLUMNS)
    save_and_read(people.anonymized(shop, secret, "customer_email"), table_path(spark, "anonymized_orders", data_dir))
    return save_and_read(people.anonymized(_payments(spark, data_dir), secret),
                         table_path(spark, "anonymized_payments", data_dir))


# ------------------------------------------------------------ continuous jobs

def _stream_root(spark: SparkSession, name: str, data_dir: str) -> str:
    return table_path(spark, name, data_dir)


def _current_or_empty(spark: SparkSession, root: str, columns: list[str], schema: str, keyed: bool = False) -> DataFrame:
    current = read_keyed(spark, root) if keyed else stream.read_version_before(spark, root)
    if current is None:
        return spark.createDataFrame([], schema)
    return current.select(*columns)


def order_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed order pages as a stream into the current-orders table."""
    root = _stream_root(spark, "orders_stream", data_dir)
    stream.run_stream(spark, data_dir, "order_pages.parquet*", PAGES_SCHEMA,
                      stream.order_batch_handler(f"{root}/state", f"{root}/quarantine"),
                      f"{root}/_checkpoint")
    cols = ["id", "created_at", "cancelled_at", "total_amount", "currency", "customer_email", "fetched_at"]
    return _current_or_empty(spark, f"{root}/state", cols,
                             "id string, created_at timestamp_ntz, cancelled_at timestamp_ntz, "
                             "total_amount decimal(19,4), currency string, customer_email string, "
                             "fetched_at timestamp", keyed=True)


def daily_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep daily order count and value per currency current as order pages land."""
    root = _stream_root(spark, "daily_revenue_stream", data_dir)
    stream.run_stream(spark, data_dir, "order_pages.parquet*", PAGES_SCHEMA,
                      stream.order_batch_handler(f"{root}/state", f"{root}/quarantine",
                                                 daily_root=f"{root}/daily"),
                      f"{root}/_checkpoint")
    return _current_or_empty(spark, f"{root}/daily", ["day", "currency", "orders", "order_value"],
                             "day date, currency string, orders bigint, order_value decimal(38,4)")


def product_stream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current catalog by variant as product pages land."""
    root = _stream_root(spark, "product_stream_catalog", data_dir)
    stream.run_stream(spark, data_dir, "product_pages.parquet*", PAGES_SCHEMA,
                      stream.product_batch_handler(f"{root}/state"), f"{root}/_checkpoint")
    return _current_or_empty(spark, f"{root}/state",
                             ["variant_id", "product_id", "sku", "price", "inventory_quantity", "last_seen"],
                             "variant_id string, product_id string, sku string, price decimal(19,4), "
                             "inventory_quantity bigint, last_seen timestamp", keyed=True)


def payment_stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep customer profiles current as payment lines arrive."""
    root = _stream_root(spark, "payment_stream_profile", data_dir)
    stream.run_stream(spark, data_dir, "payments.parquet*", PAYMENTS_SCHEMA,
                      payment_batch_handler(f"{root}/state", f"{root}/quarantine", f"{root}/profile"),
                      f"{root}/_checkpoint")
    return _current_or_empty(spark, f"{root}/profile",
                             ["email", "recency", "frequency", "monetary", "rfm_segment", "churn_flag", "clv"],
                             "email string, recency int, frequency bigint, monetary decimal(29,4), "
                             "rfm_segment string, churn_flag int, clv double")


def churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer once when they have bought nothing for 90 days, and when they return."""
    root = _stream_root(spark, "churn_alerts", data_dir)
    stream.run_stream(spark, data_dir, "payments.parquet*", PAYMENTS_SCHEMA,
                      alert_batch_handler(f"{root}/days", f"{root}/alerts"), f"{root}/_checkpoint")
    current = read_keyed(spark, f"{root}/alerts")
    return spark.createDataFrame([], ALERT_SCHEMA) if current is None else alerts(current)


# ------------------------------------------------------------ models

def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of no purchase in the 90 days after the cut-off, per customer."""
    return models.churn_model(clean_payments(spark, data_dir))


def clv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast spend in the 180 days after the cut-off, per customer."""
    return models.clv_forecast(clean_payments(spark, data_dir))


def rfm_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segments from k-means on standardised RFM values."""
    return models.rfm_kmeans_segments(customer_rfm(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue per product type for the quarter after the cut-off, beside what came in."""
    return models.revenue_forecast(clean_payments(spark, data_dir))


def launch_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 90-day units of each product from its first 30 days."""
    return models.launch_demand_forecast(_sales(spark, data_dir), _catalog(spark, data_dir))


def probabilistic_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """BG/NBD alive probability, expected orders and value per customer."""
    return repeat_purchase.probabilistic_clv(clean_payments(spark, data_dir))
