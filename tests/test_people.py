"""People across CRM and shop, shareable keys, offers, baskets and stock cover: small cases with stated answers."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.plans import kpis, people

DAY = dt.datetime(2025, 3, 1)
SALES = ("order_id string, product_id string, variant_id string, currency string, created_at timestamp_ntz, "
         "published_at timestamp_ntz, quantity long, net decimal(38,4)")


def sale(order, product, days=0, quantity=1, currency="EUR"):
    return order, product, f"v-{product}", currency, DAY + dt.timedelta(days=days), DAY, quantity, Decimal(10)


def test_people_of_either_side_have_one_row(spark):
    profile = spark.createDataFrame([("a@x", "Loyal", 0, Decimal("5"), 9.0, DAY), ("", "Lost", 1, Decimal("1"), 1.0, DAY)],
                                    "email string, rfm_segment string, churn_flag int, monetary decimal(29,4), "
                                    "clv double, last_purchase_date timestamp_ntz")
    later = DAY + dt.timedelta(days=4)
    orders = spark.createDataFrame([(" A@x ", False, "EUR", Decimal("3"), later), ("a@x", False, "CHF", Decimal("8"), DAY),
                                    ("a@x", True, "EUR", Decimal("8"), later), ("b@x", False, "EUR", None, DAY),
                                    (None, False, "EUR", Decimal("8"), DAY)],
                                   "customer_email string, cancelled boolean, currency string, total_amount decimal(19,4), "
                                   "created_at timestamp_ntz")
    rows = people.customer_360(profile, orders).collect()
    assert {(r.email, r.in_crm, r.in_shop, r.shop_orders, r.shop_revenue, r.last_activity) for r in rows} == {
        ("a@x", True, True, 2, Decimal(3), later), ("", True, False, 0, Decimal(0), DAY), ("b@x", False, True, 1, Decimal(0), DAY)}


def test_keys_follow_the_normalised_address_and_the_secret(spark):
    rows = spark.createDataFrame([(1, " Ä@x\t", "n"), (2, "ä@X", "n"), (3, "", "n"), (4, None, "n")],
                                 "row_id long, email string, last_name string")
    secret = "made up for this test"
    found = people.anonymized(rows, secret)
    assert found.columns == ["row_id", "customer_key"]
    keys = dict(map(tuple, found.collect()))
    assert keys[1] == keys[2] == hmac.new(secret.encode(), "ä@x".encode(), hashlib.sha256).hexdigest()
    assert keys[4] is None and len({keys[1], keys[3], people.anonymized(rows, "other").first()[1]}) == 3
    with pytest.raises(ValueError):
        people.anonymized(rows, "x" * 65)
    plan, block = found._jdf.queryExecution().toString().lower(), bytes(b ^ 0x36 for b in secret.encode())
    assert secret not in plan and block.hex() not in plan and "customer_key" in plan


def test_offers_follow_what_others_bought_next(spark):
    before = [(f"c{i}", p, DAY + dt.timedelta(days=d)) for i in range(40) for p, d in (("tea", 0), ("pot", 1))]
    before += [(f"d{i}", "mug", DAY) for i in range(60)] + [("new", "tea", DAY), ("all", "tea", DAY), ("all", "pot", DAY), ("all", "mug", DAY)]
    cutoff = DAY + dt.timedelta(days=30)
    rows = spark.createDataFrame([*before, ("new", "pot", cutoff), ("new", "mug", cutoff + dt.timedelta(days=90))],
                                 "email string, product_name string, purchased_at timestamp_ntz")
    found = people.next_product_offer(rows, cutoff, prior=20).where("email in ('new', 'all')")
    assert {tuple(r) for r in found.collect()} == {("new", 1, "pot", 1), ("new", 2, "mug", 0)}


def test_baskets_count_a_product_once(spark):
    rows = [sale("o1", "b"), sale("o1", "a"), sale("o1", "a"), sale("o2", "a"), sale("o3", "c"), sale("o4", "b")]
    found = kpis.bought_together(spark.createDataFrame(rows, SALES)).collect()
    assert [tuple(r) for r in found] == [("a", "b", 1, 2, 2, 1.0)]


def test_stock_lasts_by_the_pace_since_publication(spark):
    catalog = spark.createDataFrame([("v-a", "a", "A", 20, DAY), ("v-b", "b", "B", None, DAY), ("v-c", "c", "C", -3, DAY),
                                     ("v-d", "d", "D", 5, DAY + dt.timedelta(days=10))],
                                    "variant_id string, product_id string, sku string, inventory_quantity long, "
                                    "published_at timestamp_ntz")
    rows = [sale("o1", "a", 9, 4), sale("o2", "a", -1, 50), sale("o3", "a", 10, 50), sale("o4", "b", 1), sale("o5", "c", 1, None),
            sale("o6", "c", 2, 2)]
    now = F.lit("2025-03-11 00:00:00").cast("timestamp_ntz")
    found = kpis.stock_cover(spark.createDataFrame(rows, SALES), catalog, now).collect()
    assert {(r.sku, r.days_on_sale, r.units_sold, r.days_left) for r in found} == {
        ("A", 10, 4, 50.0), ("B", 10, 1, None), ("C", 10, 2, 0.0), ("D", 1, 0, None)}


def test_a_launch_month_has_one_row_without_currency(spark):
    catalog = spark.createDataFrame([(p, 1, DAY) for p in "abc"], "product_id string, inventory_quantity long, published_at timestamp_ntz")
    sales = spark.createDataFrame([sale("o1", "a"), sale("o2", "b", 40), sale("o3", "b", 1, currency=None)], SALES)
    found = kpis.launch_cohorts(sales.drop("published_at").withColumn("published_at", F.lit(DAY).cast("timestamp_ntz")), catalog)
    assert {tuple(r)[1:] for r in found.collect()} == {("EUR", 2, 1, Decimal(20)), (None, 3, 1, Decimal(10))}
