"""Plan checks: the hot plans stay in the JVM and push work to the scan."""

from __future__ import annotations

import contextlib
import io
import os

from shoplens import jobs
from shoplens.plans import customers as cust
from shoplens.plans.payment_reports import payment_duplicates
from shoplens.sources.schemas import PAYMENTS_SCHEMA
from tests.conftest import data_root


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_profile_has_no_python_udf(spark):
    text = plan_text(jobs.customer_profile(spark, os.path.join(data_root(), "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_sales_plan_has_no_python_udf(spark):
    text = plan_text(jobs.net_order_lines(spark, os.path.join(data_root(), "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_order_header_scan_prunes_columns(spark):
    df = jobs._decoded_orders(spark, os.path.join(data_root(), "sf0.001")).select("extract_id", "good")
    text = plan_text(df)
    assert "ReadSchema: struct<extract_id:string,page_no:int,body:string>" in text or \
        "ReadSchema: struct<extract_id:string,body:string" in text


def simple_plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_copies_are_compared_without_shuffling_whole_lines(spark):
    rows = [(1, "ab", "c", 1), (1, "a", "bc", 1), (2, None, "x", 2), (2, None, "x", 2), (3, None, "", 3), (3, "", None, 3), (4, "a", "b", 4)]
    lines = spark.createDataFrame(rows, "row_id long, email string, country string, amount int")
    found = payment_duplicates(lines)
    assert {tuple(r) for r in found.collect()} == {(1, 2, False, 1), (2, 2, True, 2), (3, 2, False, 3)}
    assert "struct(" not in simple_plan(found)


def test_orders_are_counted_without_names_and_products(spark):
    steps = simple_plan(cust.customer_aggregates(cust.complete_payments(spark.createDataFrame([], PAYMENTS_SCHEMA)))).splitlines()
    counting = [line for line in steps if "distinct order_id" in line]
    assert counting and not any("product_name" in line for line in counting)
