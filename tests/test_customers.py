"""The customer profile on a small hand-built export with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.plans import customers as cust
from shoplens.sources.schemas import PAYMENTS_SCHEMA

# Made-up payment lines for the test: (row_id, email, date, amount, order, product,
# type, group, country); names and payment status are null throughout.
ROWS = [
    (1, " A@Example.com ", "01.01.2024", "100", "101", None, "book", "Shop", None),
    (2, "a@example.com", "03.06.2024", "200", "102", "Course", "course", "AKADEMIE", "DE"),
    (3, "a@example.com", "03.06.2024", "60", "102", "Guide", None, "Shop", "AT"),
    (4, "b@example.com", "30.06.2024", "50", "103", "Guide", "book", "akademie", "CH"),
    (5, "c@example.com", "02.04.2024", "80", "104", "Guide", "book", "Shop", "DE"),
    (6, "d@example.com", "01.04.2024", "150", "105", "Course", "course", "Akademie1990", "DE"),
    (7, "e@example.com", "15.01.2024", "20", "106", "Guide", "book", None, "AT"),
    (8, "f@example.com", "15.07.2024", "9000", "107", "Course", "course", "AKADEMIE", "DE"),
    (9, None, "01.05.2024", "70", "108", "Guide", "book", "Shop", "DE"),
]

EXPECTED = {
    # email: recency, frequency, monetary, rfm_score, segment, churn, aov, clv,
    #        first_product, sequence, akademie, country
    "a@example.com": (28, 2, 360, "444", "Potential Loyalist", 0, 120, 360, "Course",
                      "book > course > ", 1, "DE"),
    "b@example.com": (1, 1, 50, "411", "New Customers", 0, 50, 75, "Guide", "book", 0, "CH"),
    "c@example.com": (90, 1, 80, "312", "Others", 0, 80, 120, "Guide", "book", 0, "DE"),
    "d@example.com": (91, 1, 150, "223", "Needs Attention", 1, 150, 75, "Course", "course", 1, "DE"),
    "e@example.com": (168, 1, 20, "131", "Others", 1, 20, 10, "Guide", "book", 0, "AT"),
}


def payments(spark, rows=ROWS):
    data = [(r[0], r[1], r[2], None if r[3] is None else Decimal(r[3]), r[4], r[5], r[6], r[7], None, None, r[8], None)
            for r in rows]
    return spark.createDataFrame(data, PAYMENTS_SCHEMA)


def test_threshold_and_snapshot(spark):
    complete = cust.complete_payments(payments(spark))
    threshold, n = cust.payment_quantile(complete)
    assert n == 8
    assert abs(threshold - 8384.0) < 1e-9
    customers = cust.customer_table(cust.clean_payments(payments(spark)))
    assert customers.first()["snapshot"] == dt.datetime(2024, 7, 1)


def test_profile_golden_case(spark):
    profile = cust.customer_profile(cust.clean_payments(payments(spark)))
    assert tuple(profile.columns) == cust.PROFILE_COLUMNS
    got = {r.email: r for r in profile.collect()}
    assert set(got) == set(EXPECTED)
    for email, exp in EXPECTED.items():
        r = got[email]
        actual = (r.recency, r.frequency, float(r.monetary), r.rfm_score, r.rfm_segment, r.churn_flag,
                  r.aov, r.clv, r.first_product, r.product_sequence, r.bought_akademie, r.country)
        assert actual == exp, (email, actual)


def test_rejects_reasons(spark):
    rows = ROWS + [(10, "x@example.com", "31.02.2024", "5", "109", None, None, None, None),
                   (11, "y@example.com", None, "5", "110", None, None, None, None),
                   (12, "z@example.com", "01.02.2024", None, "111", None, None, None, None)]
    got = {r.row_id: r.reason for r in cust.payment_rejects(payments(spark, rows)).collect()}
    assert got == {9: "missing_email", 10: "unreadable_date", 11: "missing_date",
                   12: "missing_amount"}


def test_repeated_rows_count_each_time(spark):
    rows = ROWS + [ROWS[4]]  # the line of customer c delivered twice
    profile = {r.email: r for r in cust.customer_profile(cust.clean_payments(payments(spark, rows))).collect()}
    c = profile["c@example.com"]
    assert float(c.monetary) == 160.0
    assert c.frequency == 1
    assert c.aov == 80.0
    assert c.product_sequence == "book > book"


def test_frequency_score_small_cases(spark):
    df = spark.range(6).selectExpr("concat('c', id) as email", "id + 1 as frequency", "1 as recency",
                                   "cast(id as decimal(29,4)) as monetary")
    assert [r.f_score for r in cust.score_customers(df).orderBy("email").collect()] == [1, 1, 2, 3, 4, 4]
    ties = df.withColumn("frequency", F.lit(1).cast("long"))
    assert [r.f_score for r in cust.score_customers(ties).orderBy("email").collect()] == [1, 1, 2, 3, 4, 4]
    assert [r.f_score for r in cust.score_customers(df.limit(1)).collect()] == [1]
