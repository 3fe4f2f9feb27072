"""Spark jobs against independent DuckDB statements over the same tables.

Runs on the smallest tables and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from shoplens import jobs
from shoplens.plans import customers_sql as CS
from shoplens.plans import kpis_sql as KS
from shoplens.plans import pages_sql as PS
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_rows

CASES = {
    "clean_payments": CS.CLEAN_PAYMENTS_SQL,
    "payment_rejects": CS.PAYMENT_REJECTS_SQL,
    "payment_outlier_threshold": CS.PAYMENT_OUTLIER_THRESHOLD_SQL,
    "customer_rfm": CS.CUSTOMER_RFM_SQL,
    "rfm_scores": CS.RFM_SCORES_SQL,
    "frequency_rank": CS.FREQUENCY_RANK_SQL,
    "monetary_bins": CS.MONETARY_BINS_SQL,
    "customer_journey": CS.CUSTOMER_JOURNEY_SQL,
    "customer_attributes": CS.CUSTOMER_ATTRIBUTES_SQL,
    "customer_profile": CS.CUSTOMER_PROFILE_SQL,
    "churn_alerts": CS.CHURN_ALERTS_SQL,
    "segment_summary": CS.SEGMENT_SUMMARY_SQL,
    "email_variants": CS.EMAIL_VARIANTS_SQL,
    "payment_duplicates": CS.PAYMENT_DUPLICATES_SQL,
    "cohort_retention": CS.COHORT_RETENTION_SQL,
    "journey_transitions": CS.JOURNEY_TRANSITIONS_SQL,
    "decode_order_pages": PS.DECODE_ORDER_PAGES_SQL,
    "decode_product_pages": PS.DECODE_PRODUCT_PAGES_SQL,
    "latest_orders": PS.LATEST_ORDERS_SQL,
    "order_line_items": PS.ORDER_LINE_ITEMS_SQL,
    "order_discounts": PS.ORDER_DISCOUNTS_SQL,
    "order_discount_rows_check": PS.ORDER_DISCOUNT_ROWS_CHECK_SQL,
    "product_catalog": PS.PRODUCT_CATALOG_SQL,
    "inventory_quantity": PS.INVENTORY_QUANTITY_SQL,
    "duplicate_skus": PS.DUPLICATE_SKUS_SQL,
    "net_order_lines": KS.NET_ORDER_LINES_SQL,
    "net_revenue": KS.NET_REVENUE_SQL,
    "cost_of_goods_sold": KS.COST_OF_GOODS_SOLD_SQL,
    "gross_margin": KS.GROSS_MARGIN_SQL,
    "quantity_sold": KS.QUANTITY_SOLD_SQL,
    "launch_performance": KS.LAUNCH_PERFORMANCE_SQL,
    "kpis_by_product_type": KS.KPIS_BY_PRODUCT_TYPE_SQL,
    "performance_over_time": KS.PERFORMANCE_OVER_TIME_SQL,
    "inventory_value": KS.INVENTORY_VALUE_SQL,
    "margin_at_sale": KS.MARGIN_AT_SALE_SQL,
    "order_lines": KS.ORDER_LINES_SQL,
    "period_comparison": KS.PERIOD_COMPARISON_SQL,
    "bad_page_responses": PS.BAD_PAGE_RESPONSES_SQL,
    "page_chain_audit": PS.PAGE_CHAIN_AUDIT_SQL,
    "order_stream_ingest": KS.ORDER_STREAM_INGEST_SQL,
    "daily_revenue_stream": KS.DAILY_REVENUE_STREAM_SQL,
    "discount_code_performance": KS.DISCOUNT_CODE_PERFORMANCE_SQL,
    "unmatched_order_skus": KS.UNMATCHED_ORDER_SKUS_SQL,
    "top_selling_skus": KS.TOP_SELLING_SKUS_SQL,
    "sell_through": KS.SELL_THROUGH_SQL,
    "launch_dashboard_refresh": KS.LAUNCH_DASHBOARD_REFRESH_SQL,
    "catalog_upsert": PS.CATALOG_UPSERT_SQL,
    "product_stream_catalog": PS.PRODUCT_STREAM_CATALOG_SQL,
    "inventory_history": PS.INVENTORY_HISTORY_SQL,
    "variant_price_history": PS.VARIANT_PRICE_HISTORY_SQL,
    "catalog_changes": PS.CATALOG_CHANGES_SQL,
    "segment_order_revenue": KS.SEGMENT_ORDER_REVENUE_SQL,
    "catalog_export": PS.CATALOG_EXPORT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, data_dir), CASES[name], data_dir)


def test_monthly_estimate_within_three_percent(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    _, exact = duckdb_rows(CS.APPROX_MONTHLY_CUSTOMERS_EXACT_SQL, data_dir)
    exact = {m: (c, r) for m, c, r in exact}
    got = {r.month: (r.customers, r.rows) for r in jobs.approx_monthly_customers(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for month, (c, r) in exact.items():
        assert got[month][1] == r
        assert abs(got[month][0] - c) <= 0.03 * c
