"""Scalar column functions on hand-made values, including the awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions import columns as C


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_sku_pack_size(spark):
    skus = ["A-6", "A-B-12", "A-007", "A-0", "A-2024", "A-", "12", "A-6X", "A-1.5", None, "A-6\n"]
    got = [r[0] for r in one_col(spark, skus).select(C.sku_pack_size("v")).collect()]
    assert got == [6, 12, 7, 0, 2024, 1, 1, 1, 1, 1, 1]


def test_total_quantity(spark):
    df = spark.createDataFrame([("2", "A-6"), ("x", "A-6"), (None, "A-6"), ("2.5", "B")],
                               "q string, sku string")
    got = [r[0] for r in df.select(C.total_quantity("q", "sku")).collect()]
    assert got == [12, 6, None, 2]


def test_whole_number_rounds_half_to_even(spark):
    got = [r[0] for r in one_col(spark, ["12.5", "13.5", "x", None, "-2.5"]).select(
        C.to_whole_number("v")).collect()]
    assert got == [12, 14, None, None, -2]


def test_currency_and_decimal_comma(spark):
    df = one_col(spark, ["19.99", "19,99", None, "19.9"])
    got = df.select(C.to_currency("v"), C.decimal_comma("v")).collect()
    assert [r[0] for r in got] == [Decimal("19.9900"), Decimal("19.9900"), None, Decimal("19.9000")]
    assert [r[1] for r in got] == ["19,99", "19,99", None, "19,9"]


def test_tags(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "v array<string>")
    got = df.select(C.order_tags("v"), C.product_tags("v")).collect()
    assert [tuple(r) for r in got] == [("ab", "a, b"), ("", ""), (None, None)]


def test_api_timestamp_honours_offsets(spark):
    df = one_col(spark, ["2024-12-31T23:30:00Z", "2025-01-04T09:14:58+01:00", None])
    utc = [r[0] for r in df.select(C.parse_api_timestamp("v")).collect()]
    berlin = [r[0] for r in df.select(C.parse_api_timestamp("v", "Europe/Berlin")).collect()]
    assert utc == [dt.datetime(2024, 12, 31, 23, 30), dt.datetime(2025, 1, 4, 8, 14, 58), None]
    assert berlin[0] == dt.datetime(2025, 1, 1, 0, 30)


def test_dayfirst_dates(spark):
    texts = [" 03.04.2024 ", "3/4/2024", "03.04.2024 7:05", "3.4.2024 07:05:09", "2024-04-03",
             "2024-04-03 10:11:12", "31.02.2024", "n/a", "2024-13-45", " 03.04.2024\t"]
    got = [r[0] for r in one_col(spark, texts).select(C.parse_dayfirst("v")).collect()]
    assert got[:6] == [dt.datetime(2024, 4, 3), dt.datetime(2024, 4, 3),
                       dt.datetime(2024, 4, 3, 7, 5), dt.datetime(2024, 4, 3, 7, 5, 9),
                       dt.datetime(2024, 4, 3), dt.datetime(2024, 4, 3, 10, 11, 12)]
    assert got[6:9] == [None, None, None]
    assert got[9] == dt.datetime(2024, 4, 3)


def test_normalize_email(spark):
    # Made-up addresses for the test.
    values = [" A@Example.com ", "\tb@x.de ", " ", "C@X.DE", None]
    got = [r[0] for r in one_col(spark, values).select(C.normalize_email("v")).collect()]
    assert got == ["a@example.com", "b@x.de", "", "c@x.de", None]


def test_academy_groups_are_exact(spark):
    values = ["Akademie1990", "AKADEMIE", "Akademie 3750", "akademie", "AKADEMIE ", None]
    got = [r[0] for r in one_col(spark, values).select(C.flag_product_group("v")).collect()]
    assert got == [True, True, True, False, False, False]


def test_segment_boundaries(spark):
    cases = [
        (71, 1, 4, 1, 1, "New Customers"),
        (72, 1, 4, 1, 1, "Others"),
        (5, 5, 4, 4, 3, "Champions"),
        (5, 4, 4, 4, 4, "Loyal Customers"),
        (100, 2, 2, 2, 2, "Potential Loyalist"),
        (300, 1, 1, 2, 2, "Needs Attention"),
        (300, 1, 1, 2, 1, "At Risk"),
        (300, 0, 1, 2, 2, "At Risk"),
    ]
    df = spark.createDataFrame([c[:5] for c in cases], "rec int, freq long, r int, f int, m int")
    got = [r[0] for r in df.select(C.rfm_segment("rec", "freq", "r", "f", "m")).collect()]
    assert got == [c[5] for c in cases]


def test_value_functions(spark):
    df = spark.createDataFrame([(90, 120.0, 3), (91, 50.0, 1)], "rec int, aov double, freq long")
    out = df.select(C.churn_flag("rec").alias("c")).withColumn(
        "life", C.expected_lifespan("c")).collect()
    assert [(r.c, r.life) for r in out] == [(0, 1.5), (1, 0.5)]
    clv = df.select(C.clv("aov", "freq", F.lit(1.5))).collect()
    assert [r[0] for r in clv] == [540.0, 75.0]


def test_wall_times_do_not_follow_the_session_zone(spark):
    dates = spark.createDataFrame([("31.03.2024 02:30", "2024-10-27T00:30:00Z"), ("27.10.2024 02:30", "2024-10-27T01:30:00Z")],
                                  "d string, i string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        rows = dates.select(C.parse_dayfirst("d").cast("string"), C.parse_api_timestamp("i").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in rows] == [("2024-03-31 02:30:00", "2024-10-27 00:30:00"),
                                        ("2024-10-27 02:30:00", "2024-10-27 01:30:00")]
