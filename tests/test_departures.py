"""Small cases with stated answers: odd fields, rounding, missing runs, exports and table versions."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from shoplens import jobs
from shoplens.plans import catalog, kpis, orders, pages, repeat_purchase
from shoplens.plans import customers as cust
from shoplens.session import table_path
from shoplens.sources.schemas import PAGES_SCHEMA
from shoplens.sources.tables import read_current, read_payments, save_and_read
from tests.conftest import data_root

AT = dt.datetime(2025, 3, 1)


def order(percentage, oid="o1", line=("A", 1, "10000")):
    """A made-up order with one discount and one line."""
    sku, quantity, price = line
    return {"id": oid, "name": oid, "createdAt": "2025-02-01T00:00:00Z", "cancelledAt": None, "tags": [],
            "totalPriceSet": {"shopMoney": {"amount": price, "currencyCode": "EUR"}}, "customer": None,
            "discountApplications": {"edges": [{"node": {"code": "c", "value": {"percentage": percentage}}}]},
            "lineItems": {"edges": [{"node": {"sku": sku, "title": sku, "quantity": quantity, "originalUnitPriceSet": {
                "shopMoney": {"amount": price, "currencyCode": "EUR"}}}}]}}


def landed(spark, *bodies):
    rows = [("run", i + 1, None, AT, 200, b) for i, b in enumerate(bodies)]
    return pages.decode_pages(spark.createDataFrame(rows, PAGES_SCHEMA), pages.ORDERS)


def body(*nodes):
    return json.dumps({"data": {"orders": {"edges": [{"node": n} for n in nodes], "pageInfo": {}}}})


def test_an_oddly_typed_field_keeps_its_page(spark):
    odd = order("ten") | {"tags": "not a list"}
    decoded = landed(spark, body(odd, order(10.0, "o2")), body(order(5, "o3"))[:-20])
    assert [r.id for r in pages.decode_order_pages(decoded).orderBy("id").collect()] == ["o1", "o2"]
    assert [r.problem for r in pages.bad_responses(decoded, pages.ORDERS).collect()] == ["unparsable"]


def test_percentages_keep_their_digits(spark):
    products = spark.createDataFrame([("v", "p", AT, Decimal("1"), "t", 1, "A")],
                                     "variant_id string, product_id string, published_at timestamp_ntz, "
                                     "cost_amount decimal(19,4), product_type string, inventory_quantity long, sku string")
    current = orders.latest_orders_from_pages(landed(spark, body(order(33.333333))))
    assert orders.net_order_lines(current, products).first()["net"] == Decimal("6666.6667")


def test_months_without_a_currency_are_compared(spark):
    rows = [("p", None, dt.datetime(2025, m, 5), Decimal(10 * m), Decimal(0), 1) for m in (1, 2)]
    sales = spark.createDataFrame(rows, "product_id string, currency string, created_at timestamp_ntz, "
                                        "net decimal(38,4), cost decimal(38,4), total_quantity long")
    assert [float(r.prev_net_revenue) for r in kpis.period_comparison(sales).orderBy("month").collect()] == [0, 10]


def test_stock_change_needs_the_run_before(spark):
    def run(name, day, stock):
        variant = {"id": "v", "sku": "A", "inventoryQuantity": stock}
        node = {"id": "p", "variants": {"edges": [{"node": variant}] if stock is not None else []}}
        text = json.dumps({"data": {"products": {"edges": [{"node": node}], "pageInfo": {}}}})
        return name, 1, None, dt.datetime(2025, 1, day), 200, text

    rows = [run("a", 1, 5), run("b", 2, None), run("c", 3, 2), run("d", 4, 1)]
    decoded = pages.decode_pages(spark.createDataFrame(rows, PAGES_SCHEMA), pages.PRODUCTS)
    got = {r.extract_id: r.change for r in catalog.inventory_history(decoded).collect()}
    assert got == {"a": None, "c": None, "d": -1}


def test_csv_tables_keep_text(spark):
    rows = [(1, " edge "), (2, ""), (3, None), (4, 'a "quoted", line\nbreak'), (5, "back\\slash")]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    saved = save_and_read(spark.createDataFrame(rows, "id int, text string"), root, fmt="csv")
    assert sorted(map(tuple, saved.collect())) == rows


def test_crm_export_without_row_id(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export.csv")
    with open(path, "w", encoding="utf-8") as out:      # made-up payments
        out.write("E-Mail,Datum,Erste Zahlung,Bestell-ID,Produktname,Produkt-Gruppe,Land\n"
                  'A@x.de,03.04.2024,"12,50",2,Zweites,AKADEMIE,DE\n'
                  'a@x.de,03.04.2024,"1.012,50",1,Erstes,,DE\n'
                  'b@x.de,05.04.2024,"2.000,00",3,Buch,,AT\n')
    profile = {r.email: r for r in cust.customer_profile(cust.clean_payments(read_payments(spark, path, "csv"))).collect()}
    assert (float(profile["a@x.de"].monetary), profile["a@x.de"].first_product) == (1025.0, "Erstes")


@pytest.mark.parametrize("product, split", [("Buch", True), ('Buch "A"', True), ("Buch\nA", False), ("Buch\rA", False)])
def test_large_exports_are_read_by_several_tasks(spark, product, split):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:      # made-up payments
        rows = csv.writer(out, quoting=csv.QUOTE_ALL)
        rows.writerow(["E-Mail", "Datum", "Erste Zahlung", "Bestell-ID", "Produktname"])
        rows.writerows([f"k{i}@x.de", "03.04.2024", f"{i},50", i, product] for i in range(2000))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        payments = read_payments(spark, path, "csv")
        assert (payments.rdd.getNumPartitions() > 1) == split
        assert sorted((r.order_id, r.amount, r.product_name) for r in payments.collect()) == sorted(
            (str(i), Decimal(f"{i}.50"), product) for i in range(2000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_versions_do_not_disturb_results_or_each_other(spark):
    small, odd = (os.path.join(data_root(), d) for d in ("sf0.001", "odd"))
    profile = jobs.customer_profile(spark, small)
    with ThreadPoolExecutor(2) as pool:
        again, other = pool.map(lambda d: jobs.customer_profile(spark, d).count(), (small, odd))
    kept = read_current(spark, table_path(spark, "customer_profile", small)).count()
    summary = jobs.country_summary(spark, small).collect()
    assert profile.count() == again == kept == sum(r.customers for r in summary) and other > 0
    assert sum(r.customers for r in jobs.first_product_value(spark, small).collect()) == again


def test_streams_read_folders_of_parts(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(data_root(), "sf0.001")
    spark.read.parquet(f"{source}/order_pages.parquet").repartition(3).write.parquet(f"{folder}/order_pages.parquet")
    parts, single = (sorted(map(tuple, jobs.daily_revenue_stream(spark, d).collect()), key=str) for d in (folder, source))
    assert parts == single and parts


def test_forecast_with_dropout_parameter_below_one(spark):
    rows = [("a", 0.0, 0.0, 100.0), ("b", 3.0, 90.0, 100.0), ("c", 40.0, 300.0, 320.0)]
    summaries = spark.createDataFrame(rows, "email string, x double, t_x double, T double")
    below, above = ([r.expected_purchases for r in repeat_purchase.predict(summaries, (0.5, 20.0, a, 2.5)).orderBy(
        "email").collect()] for a in (0.99, 1.01))
    assert all(x > 0 and abs(x - y) < 0.02 * y for x, y in zip(below, above, strict=True))


def test_forecast_for_a_very_long_history(spark):
    summaries = spark.createDataFrame([("a", 33_000.0, 100.0, 100.5)], "email string, x double, t_x double, T double")
    found = repeat_purchase.predict(summaries, (0.5, 20.0, 0.8, 2.5)).first()
    assert 0 < found.p_alive <= 1 and 10_000 < found.expected_purchases / found.p_alive < 33_000 * 180 / 120


def test_dashboard_filter_without_lists_is_the_dashboard(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    everything = jobs.launch_dashboard_filter(spark, data_dir, (), (), ())
    assert sorted(map(str, everything.collect())) == sorted(map(str, jobs.launch_dashboard_refresh(spark, data_dir).collect()))
