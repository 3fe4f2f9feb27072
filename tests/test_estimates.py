"""One-pass estimates stay within their promised error of the exact answers."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import customers as cust
from shoplens.plans import orders, pages
from shoplens.sources.tables import read_pages
from tests.conftest import data_root


def test_threshold_estimate_rank_error(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    est = jobs.approx_payment_threshold(spark, data_dir).first()
    amounts = np.array([float(r.amount) for r in
                        cust.complete_payments(jobs._payments(spark, data_dir)).select("amount").collect()])
    assert est.rows_in == len(amounts)
    assert (amounts < est.threshold).mean() <= 0.991
    assert (amounts <= est.threshold).mean() >= 0.989


def test_quartile_estimates_rank_error(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    est = jobs.approx_rfm_quartiles(spark, data_dir).collect()
    rfm = jobs.customer_rfm(spark, data_dir).select("recency", "monetary").toPandas()
    assert len(est) == 6
    for row in est:
        values = rfm[row.measure].astype(float).to_numpy()
        assert (values < row.edge).mean() <= row.p + 0.01
        assert (values <= row.edge).mean() >= row.p - 0.01


def test_heavy_skus_against_exact_counts(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    decoded = pages.decode_pages(read_pages(spark, os.path.join(data_dir, "order_pages.parquet")), pages.ORDERS)
    lines = orders.order_line_items(orders.latest_orders_from_pages(decoded)).where(F.col("sku").isNotNull())
    exact = {r.sku: r["count"] for r in lines.groupBy("sku").count().collect()}
    n = sum(exact.values())
    got = {r.sku: r.lines for r in jobs.approx_heavy_skus(spark, data_dir).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.005 * n and abs(c - exact[s]) <= 0.005 * n for s, c in got.items())
