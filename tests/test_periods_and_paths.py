"""Periods, cost at the time of sale and purchase paths on rows made for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoplens.plans import catalog, kpis, margins
from shoplens.plans.payment_reports import needed_steps, purchase_paths
from shoplens.plans.periods import performance_over_time

SALES = ("product_id string, product_type string, variant_id string, currency string, created_at timestamp_ntz, quantity long, "
         "total_quantity long, net decimal(38,4), cost decimal(38,4)")


def sale(day, net, product="p1", quantity=1, cost=1, at=12):
    when = dt.datetime.fromisoformat(day) + dt.timedelta(hours=at)
    return product, "Tee", f"{product}-v", "EUR", when, quantity, quantity, Decimal(net), None if cost is None else Decimal(cost)


def test_cost_changes_between_two_sales(spark):
    day = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    history = spark.createDataFrame(
        [("p1-v", day("2025-02-01"), Decimal(3)), ("p1-v", day("2025-03-01"), Decimal(5)), ("p1-v", day("2025-04-01"), None)],
        "variant_id string, valid_from timestamp, cost_amount decimal(19,4)")
    sales = spark.createDataFrame(
        [sale("2025-01-05", 20), sale("2025-02-28", 20, at=23.99), sale("2025-03-01", 20, quantity=2, at=0), sale("2025-04-02", 20),
         sale("2025-03-05", 9, quantity=None), sale("2025-03-05", 7, product="p2")], SALES)
    costs = [r.unit_cost for r in margins.with_cost_at_sale(sales, history).where("product_id = 'p1'").orderBy("created_at", "net").collect()]
    assert costs == [3, 3, 5, 5, None]
    found = {r.product_id: r for r in margins.margin_at_sale(sales, history).collect()}
    assert (found["p1"].cogs_at_sale, found["p1"].lines_without_cost, found["p1"].margin_at_sale) == (16, 1, 73)
    assert (found["p2"].cogs_at_sale, found["p2"].lines_without_cost, found["p2"].cogs_today) == (0, 1, 1)


def test_quiet_periods_count_nothing(spark):
    sales = spark.createDataFrame([sale("2025-01-31", 10), sale("2025-04-01", 30, cost=None), sale("2025-05-02", 5, product="p2")], SALES)
    rows = performance_over_time(sales).where("grain = 'month' and name = 'p1'").orderBy("period").collect()
    assert [(r.period.month, r.net_revenue, r.prev_net_revenue, r.net_change_pct) for r in rows] == [
        (1, 10, 0, None), (2, 0, 10, -1.0), (3, 0, 0, None), (4, 30, 0, None), (5, 0, 30, -1.0)]
    totals = performance_over_time(sales).groupBy("level", "grain").agg(F.sum("net_revenue").alias("n")).collect()
    assert len(totals) == 9 and {r.n for r in totals} == {45}
    assert performance_over_time(sales.limit(0)).count() == 0


@pytest.mark.parametrize(("grain", "first", "second"), [("week", "2025-03-03", "2025-03-09"), ("week", "2025-03-03", "2025-03-10"),
                                                        ("quarter", "2025-03-31", "2025-04-01")])
def test_comparison_by_type_and_grain(spark, grain, first, second):
    sales = spark.createDataFrame([sale(first, 10), sale(second, 30, product="p2")], SALES)
    rows = kpis.period_comparison(sales, by=("product_type",), grain=grain).orderBy(grain).collect()
    together = second == "2025-03-09"
    assert [(r.net_revenue, r.prev_net_revenue) for r in rows] == ([(40, 0)] if together else [(10, 0), (30, 10)])


def test_stock_by_vendor(spark):
    rows = spark.createDataFrame([("a", 4), ("a", None), ("b", -2)], "vendor string, inventory_quantity long")
    found = catalog.inventory_by_product(rows, by=("vendor",)).collect()
    assert {tuple(r) for r in found} == {("a", 4, 2, 0), ("b", -2, 1, 1)}


def test_purchase_paths_match_all_subsequences(spark):
    pick = random.Random(8)
    journeys = {f"c{i}": [pick.choice(["book", "Book", "event", None]) for _ in range(pick.randrange(1, 7))] for i in range(40)}
    journeys |= {f"long{i}": ["book", "event"] * 7 for i in range(4)}                # paths of up to 14 types
    rows = [(c, dt.datetime(2024, 1, 1 + k // 3), k, kind) for c, kinds in journeys.items() for k, kind in enumerate(kinds)]
    pick.shuffle(rows)
    clean = spark.createDataFrame(rows, "email string, purchased_at timestamp_ntz, row_id long, product_type string")
    followed = {}
    for kinds in journeys.values():
        known = [k for k in kinds if k]
        for path in {p for n in range(2, len(known) + 1) for p in combinations(known, n)}:
            followed[path] = followed.get(path, 0) + 1
    found = {tuple(r.path): (r.customers, r.share) for r in purchase_paths(clean, min_share=4 / 44).collect()}
    assert found == {path: (n, n / 44) for path, n in followed.items() if n >= 4}
    assert max(map(len, found)) == 14
    assert purchase_paths(clean.limit(0)).count() == 0


def test_cut_journeys_keep_every_short_path():
    def followed(journey, longest):
        paths = {()}
        for step in journey:
            paths |= {(*path, step) for path in paths if len(path) < longest}
        return paths

    pick = random.Random(1)
    for _ in range(500):
        journey = pick.choices("abcde"[:pick.randrange(1, 6)], k=pick.randrange(15))
        longest = pick.randrange(5)
        assert followed(needed_steps(journey, longest), longest) == followed(journey, longest)
    assert len(needed_steps(pick.choices("abcde", k=20_000), 20)) < 200


def test_cut_and_whole_journeys_of_many_customers(spark):
    rows = [(f"c{i}", dt.datetime(2024, 1, 1), k, "ab"[k % 2]) for i in range(60) for k in range(50 if i == 30 else 3)]
    clean = spark.createDataFrame(rows, "email string, purchased_at timestamp_ntz, row_id long, product_type string")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2")
    try:
        found = {"".join(r.path): r.customers for r in purchase_paths(clean, min_share=0.5).collect()}
    finally:
        spark.conf.set(setting, before)
    assert found == {"ab": 60, "ba": 60, "aa": 60, "aba": 60}
