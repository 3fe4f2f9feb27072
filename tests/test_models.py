"""Learned models: out-of-sample quality on the mid-size tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from shoplens import jobs
from shoplens.plans import customers as cust
from tests.conftest import data_root


def auc(score, label) -> float:
    ranks = pd.Series(score).rank().to_numpy()
    y = np.asarray(label)
    pos, neg = y.sum(), len(y) - y.sum()
    return float((ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_revenue_forecast_beats_the_last_quarter(spark, size):
    data_dir = os.path.join(data_root(), size)
    found = jobs.revenue_forecast(spark, data_dir).toPandas()
    clean = jobs.clean_payments(spark, data_dir).select("product_type", "purchased_at", "amount").toPandas()
    quarter = clean[(clean.purchased_at >= "2024-10-02") & (clean.purchased_at < "2025-01-01")]
    plain = quarter.amount.astype(float).groupby(quarter.product_type.fillna("")).sum() / 13
    expected = found.product_type.fillna("").map(plain).fillna(0.0)
    actual = found.actual.astype(float)
    assert (found.forecast - actual).abs().mean() <= (expected - actual).abs().mean()


def test_lgamma_expression_matches_math(spark):
    import math

    from pyspark.sql import functions as F

    from shoplens.plans import repeat_purchase as rp
    values = [0.01, 0.5, 1.0, 2.5, 10.0, 1234.5]
    df = spark.createDataFrame([(v,) for v in values], "z double")
    got = [r.g for r in df.select(rp.lgamma(F.col("z")).alias("g")).collect()]
    assert all(abs(g - math.lgamma(v)) < 1e-8 for g, v in zip(got, values))


def test_repeat_purchase_model_forecasts_held_out_orders(spark):
    from pyspark.sql import functions as F

    from shoplens.plans import repeat_purchase as rp
    data_dir = os.path.join(data_root(), "sf0.01")
    clean = cust.clean_payments(jobs._payments(spark, data_dir))
    cut = F.lit("2025-01-01").cast("timestamp_ntz")
    before = clean.where(F.col("purchased_at") < cut)
    after = clean.where((F.col("purchased_at") >= cut)
                        & (F.col("purchased_at") < F.lit("2025-06-30").cast("timestamp_ntz")))
    summaries = rp.customer_summaries(before)
    pred = rp.predict(summaries, rp.fit_bgnbd(summaries), 180).toPandas()
    actual = (after.where(F.col("order_id").isNotNull()).groupBy("email")
              .agg(F.count_distinct("order_id").alias("actual")).toPandas())
    both = pred.merge(actual, on="email", how="left").fillna({"actual": 0})
    assert both.p_alive.between(0, 1).all()
    assert both.expected_purchases.rank().corr(both.actual.rank()) >= 0.3
    total_pred, total_actual = both.expected_purchases.sum(), both.actual.sum()
    assert abs(total_pred - total_actual) <= 0.25 * total_actual
