"""Catalog, order lines and launch measures on small hand-built shop responses.

All responses, products and orders below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from shoplens.plans import catalog, kpis, orders, pages
from shoplens.sources.schemas import PAGES_SCHEMA

AS_OF = dt.date(2025, 6, 30)


def variant(vid, sku, price, cost, stock):
    unit = None if cost is None else {"amount": str(cost), "currencyCode": "EUR"}
    return {"node": {"id": vid, "title": sku, "sku": sku, "barcode": None, "price": str(price),
                     "compareAtPrice": None, "inventoryQuantity": stock,
                     "inventoryItem": {"id": "i" + vid, "unitCost": unit}}}


def product(pid, title, published, variants):
    return {"node": {"id": pid, "title": title, "status": "ACTIVE", "productType": title,
                     "vendor": "V", "tags": ["a", "b"], "createdAt": "2024-01-01T00:00:00Z",
                     "updatedAt": "2024-01-02T00:00:00Z", "publishedAt": published,
                     "variants": {"edges": variants}}}


PRODUCTS = [
    product("P1", "Tea", "2025-03-01T00:00:00Z", [variant("V1", "TEA", 5, 2, 100),
                                                   variant("V2", "TEA-6", 27, 12, 10)]),
    product("P2", "Mug", "2025-05-01T00:00:00Z", [variant("V3", "MUG", 10, None, 5)]),
    product("P3", "Old", "2024-12-01T00:00:00Z", [variant("V4", "OLD", 8, 3, 7)]),
    product("P4", "Draft", None, [variant("V5", "DRAFT", 9, 4, 1)]),
    product("P5", "Empty", "2025-02-01T00:00:00Z", []),
]


def line(sku, qty, price):
    return {"node": {"sku": sku, "title": sku, "quantity": qty,
                     "originalUnitPriceSet": {"shopMoney": {"amount": str(price), "currencyCode": "EUR"}}}}


def order(oid, created, discounts, lines, email="c@example.com", cancelled=None, total="1.00"):
    return {"node": {"id": oid, "name": "#" + oid, "createdAt": created, "cancelledAt": cancelled,
                     "tags": ["x", "y"], "totalPriceSet": {"shopMoney": {"amount": total, "currencyCode": "EUR"}},
                     "customer": None if email is None else {"email": email},
                     "discountApplications": discounts, "lineItems": {"edges": lines}}}


PCT = {"node": {"code": "PCT", "value": {"percentage": 12.5}}}
EMPTY = {"node": {}}
FIXED = {"node": {"code": "FIX", "value": {"amount": "4.00", "currencyCode": "EUR"}}}

ORDERS_P1 = [
    order("1", "2025-03-10T00:00:00Z", {"edges": [PCT, EMPTY]},
          [line("TEA", 2, 5), line("TEA-6", 1, 27)]),
    order("2", "2025-03-31T00:00:00Z", None, [line("TEA", 1, 5), line("OLD", 1, 8)], email=None),
    order("3", "2025-05-15T00:00:00Z", {"edges": []}, [line("MUG", 1, 10)],
          cancelled="2025-05-16T00:00:00Z"),
]
ORDERS_P2 = [order("4", "2025-06-01T00:00:00Z", {"edges": [FIXED]}, [line("MUG", 2, 10)])]


def body(kind, edges, has_next, cursor):
    return json.dumps({"data": {kind: {"edges": edges,
                                       "pageInfo": {"hasNextPage": has_next, "endCursor": cursor}}}})


def landed(spark, rows):
    return spark.createDataFrame(rows, PAGES_SCHEMA)


@pytest.fixture(scope="module")
def product_pages(spark):
    t = dt.datetime(2025, 6, 30, 2, 0)
    return pages.decode_pages(landed(spark, [
        ("run1", 1, None, t, 200, body("products", PRODUCTS, False, "c1")),
    ]), pages.PRODUCTS)


@pytest.fixture(scope="module")
def order_pages(spark):
    t = dt.datetime(2025, 6, 30, 3, 0)
    return pages.decode_pages(landed(spark, [
        ("o1", 1, None, t, 200, body("orders", ORDERS_P1, True, "c1")),
        ("o1", 2, "c1", t + dt.timedelta(seconds=5), 200, '{"errors":[{"message":"Throttled"}]}'),
        ("o1", 2, "c1", t + dt.timedelta(seconds=9), 200, body("orders", ORDERS_P2, False, "c2")),
        ("o1", 3, "c2", t + dt.timedelta(seconds=11), 502, None),
    ]), pages.ORDERS)


def test_catalog_keeps_published_this_year(product_pages):
    cat = catalog.product_catalog(product_pages, AS_OF)
    assert sorted(r.sku for r in cat.collect()) == ["MUG", "TEA", "TEA-6"]
    assert tuple(cat.columns) == catalog.CATALOG_COLUMNS


def test_order_lines_shape(order_pages, product_pages):
    current = orders.created_since(orders.latest_orders_from_pages(order_pages))
    before = orders.discount_rows_check(current).agg({"rows": "sum"}).first()[0]
    assert before == 8
    lines = orders.order_lines(current, catalog.product_catalog(product_pages, AS_OF))
    assert lines.count() == 7
    first = lines.where("id = '1' and sku = 'TEA'").collect()
    assert sorted(((r.discount_code or ""), r.discount_percentage or 0) for r in first) == [("", 0), ("PCT", 12)]
    assert {r.tags for r in first} == {"xy"}


def test_launch_measures(spark, order_pages, product_pages):
    cat = catalog.product_catalog(product_pages, AS_OF)
    sales = orders.net_order_lines(orders.latest_orders_from_pages(order_pages), cat)
    margin = {r.product_id: r for r in kpis.gross_margin(sales).collect()}
    assert margin["P1"].net_revenue == Decimal("37.3750")
    assert margin["P1"].cogs == Decimal("18.0000")
    assert margin["P1"].gross_margin == Decimal("19.3750")
    assert abs(margin["P1"].gross_margin_pct - 0.5184) < 1e-4
    assert margin["P2"].net_revenue == Decimal("16.0000")
    assert margin["P2"].gross_margin_pct == 1.0
    cogs = {r.product_id: r.lines_without_cost for r in kpis.cost_of_goods_sold(sales).collect()}
    assert cogs == {"P1": 0, "P2": 1}
    qty = {r.product_id: r.quantity_sold for r in kpis.quantity_sold(sales).collect()}
    assert qty == {"P1": 9, "P2": 2}
    stock = {r.product_id: r.inventory_quantity for r in catalog.inventory_by_product(cat).collect()}
    assert stock == {"P1": 110, "P2": 5}
    perf = {(r.product_id, r.horizon): r.net_revenue for r in kpis.launch_performance(sales).collect()}
    assert [perf[("P1", h)] for h in (30, 60, 90)] == [Decimal("32.3750"), Decimal("37.3750"), Decimal("37.3750")]
    assert [perf[("P2", h)] for h in (30, 60, 90)] == [Decimal("0.0000"), Decimal("16.0000"), Decimal("16.0000")]


def test_adding_a_discount_keeps_cost_and_units(spark, product_pages):
    t = dt.datetime(2025, 6, 30, 3, 0)
    cat = catalog.product_catalog(product_pages, AS_OF)

    def measures(discounts):
        o = [order("9", "2025-04-01T00:00:00Z", discounts, [line("TEA", 3, 5), line("MUG", 1, 10)])]
        dec = pages.decode_pages(landed(spark, [("x", 1, None, t, 200, body("orders", o, False, "c"))]),
                                 pages.ORDERS)
        sales = orders.net_order_lines(orders.latest_orders_from_pages(dec), cat)
        c = sorted(tuple(r) for r in kpis.cost_of_goods_sold(sales).collect())
        q = sorted(tuple(r) for r in kpis.quantity_sold(sales).collect())
        n = sales.agg({"net": "sum"}).first()[0]
        return c, q, n

    plain = measures(None)
    discounted = measures({"edges": [FIXED, PCT]})
    assert plain[0] == discounted[0] and plain[1] == discounted[1]
    assert discounted[2] < plain[2]


def test_bad_responses_and_chain(order_pages):
    bad = {(r.page_no, r.problem, r.refetched) for r in pages.bad_responses(order_pages, "orders").collect()}
    assert bad == {(2, "graphql_error", True), (3, "http_error", False)}
    audit = pages.page_chain_audit(order_pages, "orders").first()
    assert (audit.pages, audit.responses, audit.bad_responses, audit.missing_pages) == (3, 4, 2, 1)
    assert audit.chain_ok is False


def test_latest_version_wins_and_merge_is_idempotent(spark):
    t = dt.datetime(2025, 6, 1)
    early = [order("7", "2025-05-01T00:00:00Z", None, [line("TEA", 1, 5)], total="5.00")]
    late = [order("7", "2025-05-01T00:00:00Z", None, [line("TEA", 1, 5)], total="5.00",
                  cancelled="2025-05-03T00:00:00Z")]
    dec = pages.decode_pages(landed(spark, [
        ("r1", 1, None, t, 200, body("orders", early, False, "a")),
        ("r2", 1, None, t + dt.timedelta(days=3), 200, body("orders", late, False, "b")),
    ]), pages.ORDERS)
    current = orders.latest_orders_from_pages(dec)
    once = orders.merge_orders(None, current)
    twice = orders.merge_orders(once, current)
    row = twice.first()
    assert row.cancelled is True and row.versions == 2
    assert twice.count() == 1
