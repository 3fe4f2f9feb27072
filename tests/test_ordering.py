"""Distributed exact quantiles and global positions against plain Python."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.operators.ordering import exact_quantiles, exact_quantiles_by, rows_at, with_global_position


def reference_quantile(values, p):
    v = sorted(values)
    pos = (len(v) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_quantile_probe_values(spark):
    df = spark.createDataFrame([(x,) for x in (10.0, 20.0, 30.0, 40.0, 1000.0)], "v double")
    (q,), n = exact_quantiles(df, "v", [0.99])
    assert n == 5 and abs(q - 961.6) < 1e-9


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=7))
def test_quantiles_match_reference(spark, values, parts):
    df = spark.createDataFrame([(float(x),) for x in values] + [(None,)], "v double").repartition(parts)
    probs = [0.0, 0.25, 1 / 3, 0.5, 2 / 3, 0.75, 0.99, 1.0]
    got, n = exact_quantiles(df, "v", probs)
    assert n == len(values)
    for p, q in zip(probs, got):
        assert abs(q - reference_quantile(values, p)) < 1e-9


def test_heavy_value_is_one_pair(spark):
    # A third of all rows share one value.
    values = [7.0] * 300 + [float(i) for i in range(600)]
    df = spark.createDataFrame([(x,) for x in values], "v double").repartition(5)
    got, _ = exact_quantiles(df, "v", [0.1, 0.5, 0.9])
    for p, q in zip([0.1, 0.5, 0.9], got):
        assert abs(q - reference_quantile(values, p)) < 1e-9


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.text(alphabet="abcXYZé", min_size=1, max_size=4)),
                min_size=1, max_size=40, unique_by=lambda t: t[1]),
       st.integers(min_value=1, max_value=6))
def test_positions_are_a_total_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "f int, e string")
    got = {r.e: r.pos for r in with_global_position(df, ["f", "e"], "pos", parts).collect()}
    expected = sorted(rows, key=lambda t: (t[0], t[1].encode("utf-8")))
    assert [got[e] for _, e in expected] == list(range(len(rows)))


def test_positions_do_not_depend_on_input_split(spark):
    rows = [(random.Random(i).randint(0, 3), f"c{i:04d}") for i in range(500)]
    a = with_global_position(spark.createDataFrame(rows, "f int, e string").repartition(7),
                             ["f", "e"], "pos", 3)
    b = with_global_position(spark.createDataFrame(rows, "f int, e string").coalesce(1),
                             ["f", "e"], "pos", 5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_quantiles_of_far_apart_values(spark):
    # One outlier puts all other values in the first range of the first step.
    pick = random.Random(4)
    values = [pick.choice((1, 1, 0.25)) * round(pick.expovariate(0.1), 2) for _ in range(800)] + [-3e15, 1e18]
    df = spark.createDataFrame([(x, None) for x in values], "v double, w double")
    got, counts = exact_quantiles_by(df, {"v": ("v", [0.0, 0.3, 0.99, 1.0]), "w": ("w", [0.5])})
    assert got["v"] == [reference_quantile(values, p) for p in (0.0, 0.3, 0.99, 1.0)]
    assert got["w"] == [None] and counts == {"v": 802, "w": 0}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.text(alphabet="abXé\U0001f600", max_size=6)), min_size=1, max_size=40))
def test_rows_at_places_of_the_order(spark, rows):
    ordered = sorted(rows)
    places = {0, len(rows) // 3, len(rows) - 1}
    found = rows_at(spark.createDataFrame(rows, "f int, e string"), "f", "e", sorted(places))
    assert found == {p: ordered[p] for p in places}
