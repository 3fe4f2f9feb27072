"""Laws the jobs without a single stated answer must still obey."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import catalog, orders, pages
from shoplens.plans import customers as cust
from shoplens.sources.tables import read_pages, read_payments
from tests.conftest import data_root


def test_segment_migration_accounts_for_every_customer(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    moves = jobs.segment_migration(spark, data_dir).collect()
    later = jobs.customer_profile(spark, data_dir).count()
    assert sum(r.customers for r in moves if r.segment_after is not None) == later
    assert all(r.segment_before is not None or r.segment_after is not None for r in moves)


def test_launch_cohorts_count_every_catalog_product(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    rows = jobs.launch_cohorts(spark, data_dir).collect()
    products = jobs.product_catalog(spark, data_dir).select("product_id").distinct().count()
    assert sum(r.launched for r in rows if r.currency is None) == products
    assert all(r.selling_30 <= r.launched for r in rows)


def test_shop_rfm_scores_each_live_euro_customer_once(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    got = jobs.shop_customer_rfm(spark, data_dir)
    assert got.count() == got.select("email").distinct().count()
    assert got.where(~F.col("r_score").between(1, 4) | ~F.col("f_score").between(1, 4)
                     | ~F.col("m_score").between(1, 4)).count() == 0


def test_row_count_law_before_the_product_join(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    decoded = pages.decode_pages(read_pages(spark, os.path.join(data_dir, "order_pages.parquet")), pages.ORDERS)
    current = orders.created_since(orders.latest_orders_from_pages(decoded))
    expected = orders.discount_rows_check(current).agg(F.sum("rows")).first()[0]
    exploded = (current.select("id", F.posexplode_outer("node.discountApplications.edges"))
                .join(current.select("id", F.posexplode_outer("node.lineItems.edges").alias("lp", "lc")), "id"))
    assert exploded.count() == expected


def test_catalog_export_round_trips_money_text(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    exported = {r.variant_id: r for r in jobs.catalog_export(spark, data_dir).collect()}
    decoded = pages.decode_pages(read_pages(spark, os.path.join(data_dir, "product_pages.parquet")), pages.PRODUCTS)
    source = catalog.product_catalog(decoded, keep_text=True).collect()
    assert len(exported) == len(source)
    for r in source:
        e = exported[r.variant_id]
        assert e.price == (None if r.price_text is None else r.price_text.replace(".", ","))
        assert e.cost_amount == (None if r.cost_amount_text is None else r.cost_amount_text.replace(".", ","))


def test_profile_does_not_depend_on_input_split(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    tx = read_payments(spark, os.path.join(data_dir, "payments.parquet"))
    a = cust.customer_profile(cust.clean_payments(tx.repartition(7, "email")))
    b = cust.customer_profile(cust.clean_payments(tx.coalesce(1)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
