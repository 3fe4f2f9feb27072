"""Continuous jobs: batching and restarts give the batch jobs' answers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.plans import catalog, orders, pages
from shoplens.plans import customers as cust
from shoplens.sources.keyed import read_keyed
from shoplens.sources.schemas import PAGES_SCHEMA, PAYMENTS_SCHEMA
from shoplens.sources.tables import read_pages, read_payments
from shoplens.streaming import ingest as stream
from shoplens.streaming.alerts import alert_batch_handler, alerts
from shoplens.streaming.profiles import add_payments, payment_batch_handler
from tests.conftest import data_root


def land(df, folder, parts, key):
    """Append ``df`` to ``folder`` as ``parts`` parquet files, one write per file."""
    rows = df.withColumn("_part", F.abs(F.hash(key)) % parts)
    for i in range(parts):
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_ingest_survives_a_restart(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(scratch, "landing")
    source = read_pages(spark, os.path.join(data_root(), "odd", "order_pages.parquet"))
    first = source.where(F.col("fetched_at") < "2025-03-15")
    rest = source.where(F.col("fetched_at") >= "2025-03-15")
    state, quarantine, ck = (os.path.join(scratch, p) for p in ("state", "quarantine", "ck"))
    handler = stream.order_batch_handler(state, quarantine)

    land(first, os.path.join(landing, "a"), 3, "page_no")
    stream.run_stream(spark, os.path.join(landing, "a"), "*.parquet", PAGES_SCHEMA, handler, ck,
                      files_per_batch=1)
    land(rest, os.path.join(landing, "a"), 2, "page_no")
    stream.run_stream(spark, os.path.join(landing, "a"), "*.parquet", PAGES_SCHEMA, handler, ck,
                      files_per_batch=1)
    # A second pass over the same landing changes nothing.
    stream.run_stream(spark, os.path.join(landing, "a"), "*.parquet", PAGES_SCHEMA, handler, ck)

    got = read_keyed(spark, state)
    expected = orders.latest_orders_from_pages(pages.decode_pages(source, pages.ORDERS))
    cols = list(orders.LATEST_ORDER_COLUMNS)
    assert rows_of(got.select(*cols)) == rows_of(expected.select(*cols))


def test_daily_revenue_retracts_cancellations(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = read_pages(spark, os.path.join(data_root(), "sf0.001", "order_pages.parquet"))
    land(source, os.path.join(scratch, "landing"), 4, "extract_id")
    handler = stream.order_batch_handler(os.path.join(scratch, "state"), os.path.join(scratch, "q"),
                                         daily_root=os.path.join(scratch, "daily"))
    stream.run_stream(spark, os.path.join(scratch, "landing"), "*.parquet", PAGES_SCHEMA, handler,
                      os.path.join(scratch, "ck"), files_per_batch=1)
    got = stream.read_version_before(spark, os.path.join(scratch, "daily"))
    current = orders.latest_orders_from_pages(pages.decode_pages(source, pages.ORDERS))
    assert rows_of(got) == rows_of(stream.daily_revenue(current))


def test_catalog_stream_matches_upsert(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = read_pages(spark, os.path.join(data_root(), "odd", "product_pages.parquet"))
    land(source, os.path.join(scratch, "landing"), 3, "page_no")
    stream.run_stream(spark, os.path.join(scratch, "landing"), "*.parquet", PAGES_SCHEMA,
                      stream.product_batch_handler(os.path.join(scratch, "state")),
                      os.path.join(scratch, "ck"), files_per_batch=1)
    got = read_keyed(spark, os.path.join(scratch, "state"))
    expected = catalog.upsert_catalog(None, catalog.catalog_snapshot(pages.decode_pages(source, pages.PRODUCTS)))
    assert rows_of(got) == rows_of(expected)


def test_payment_stream_equals_batch_profile(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = read_payments(spark, os.path.join(data_root(), "sf0.001", "payments.parquet"))
    land(source, os.path.join(scratch, "landing"), 3, "row_id")
    stream.run_stream(spark, os.path.join(scratch, "landing"), "*.parquet", PAYMENTS_SCHEMA,
                      payment_batch_handler(os.path.join(scratch, "rows"), os.path.join(scratch, "q"),
                                                   os.path.join(scratch, "profile")),
                      os.path.join(scratch, "ck"), files_per_batch=1)
    got = stream.read_version_before(spark, os.path.join(scratch, "profile"))
    expected = cust.customer_profile(cust.clean_payments(source))
    cols = ["email", "recency", "frequency", "monetary", "rfm_segment", "churn_flag", "clv"]
    assert rows_of(got.select(*cols)) == rows_of(expected.select(*cols))


def test_the_moving_cut_gains_and_loses_lines(spark):
    """Made-up lines: the cut first rises over large payments, then falls below the level that keeps sums."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    amounts = [[10 + i for i in range(60)] + [5000], [4000 + i for i in range(20)], [1] * 9000 + [20, 20], [7]]
    rows, seen = [], 0
    for batch_id, batch in enumerate(amounts):
        new = [(f"c{(seen + i) % 23}", f"o{(seen + i) // 2}", dt.datetime(2024, 1, 1) + dt.timedelta(hours=seen + i), Decimal(a))
               for i, a in enumerate(batch)]
        rows, seen = rows + new, seen + len(new)
        make = lambda part: spark.createDataFrame(part, "email string, order_id string, purchased_at timestamp_ntz, amount decimal(19,4)")
        for _ in range(2 if batch_id == 1 else 1):                   # a batch repeated after a stop counts once
            found = add_payments(spark, root, make(new), batch_id)
        lines = make(rows)
        clean = cust.trim_outliers(lines, cust.payment_quantile(lines)[0])
        known = cust.measured_customers(clean).select("email", "last_purchase_date", "frequency", "monetary", "rows")
        assert rows_of(found) == rows_of(known)
    levels = [r.since for r in spark.read.parquet(f"{root}/level").orderBy("batch").collect()]
    assert levels == [0, 0, 2, 2]


def test_late_lines_change_and_withdraw_alerts(spark):
    """Made-up buyers: one returns late, one turns out to have bought in between."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    handle = alert_batch_handler(f"{root}/days", f"{root}/alerts")

    def after(batch_id, *lines):
        rows = [(i, email, day, Decimal(5)) for i, (email, day) in enumerate(lines)]
        batch = spark.createDataFrame(rows, "row_id long, email string, purchased_at string, amount decimal(19,4)")
        for _ in range(2):                                           # repeated after a stop
            handle(batch.select(*[F.col(f.name) if f.name in batch.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                  for f in PAYMENTS_SCHEMA]), batch_id)
        return {(r.email, str(r.silent_since.date()), r.returned_at and str(r.returned_at.date()))
                for r in alerts(read_keyed(spark, f"{root}/alerts")).collect()}

    assert after(0, ("a", "01.01.2024"), ("b", "01.01.2024"), ("c", "30.03.2024")) == set()     # 89 days
    assert after(1, ("C ", "31.03.2024")) == {("a", "2024-01-01", None), ("b", "2024-01-01", None)}
    assert after(2, ("a", "01.05.2024")) == {("a", "2024-01-01", "2024-05-01"), ("b", "2024-01-01", None)}
    assert after(3, ("a", "15.02.2024"), ("b", "31.03.2024")) == set()
