"""Repeat-purchase and dropout model (BG/NBD) for customer lifetime value.

The model of Fader, Hardie and Lee (2005, "Counting your customers the easy
way") treats each customer as buying at a Poisson rate (gamma-distributed
over customers, parameters r and alpha) until they drop out, which happens
after any purchase with a probability that is beta-distributed (a and b).

Fitting is distributed: customers are first reduced to the sufficient
statistics (x repeat purchases, t_x age at last purchase, T age at the end)
with a count of customers per distinct triple; every step of the search then
evaluates a batch of candidate parameter sets in one aggregation over that
table.  The gamma functions depend on x alone, so they are worked out once for each
distinct x.  Only the candidates' total log-likelihoods reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import wall_time
from shoplens.session import materialize

DAY_SECONDS = 86400.0
HORIZON_DAYS = 180
_HALF_LOG_TWO_PI = 0.5 * math.log(2 * math.pi)


def lgamma(z: Column) -> Column:
    """log Gamma(z) for z > 0 as a column expression.

    Shifts the argument by six (log Gamma(z) = log Gamma(z + 6) - log prod)
    and applies the Stirling series there, accurate to about 1e-10.
    """
    w = z + 6.0
    shift = F.log(z * (z + 1.0) * (z + 2.0) * (z + 3.0) * (z + 4.0) * (z + 5.0))
    stirling = ((w - 0.5) * F.log(w) - w + F.lit(_HALF_LOG_TWO_PI)
                + 1.0 / (12.0 * w) - 1.0 / (360.0 * F.pow(w, 3)) + 1.0 / (1260.0 * F.pow(w, 5)))
    return stirling - shift


def customer_summaries(clean: DataFrame) -> DataFrame:
    """Per customer with orders: repeat purchases x, age at last purchase t_x, age T (days) and ``avg_order_value``.

    A purchase is an order; ages count from the first purchase, and T ends at
    the latest purchase of all customers.  Amounts without an order count in the value.
    """
    orders = clean.groupBy("email", "order_id").agg(F.min("purchased_at").alias("at"), F.sum("amount").alias("amount"))
    at = F.when(F.col("order_id").isNotNull(), F.col("at"))
    per = materialize(orders.groupBy("email").agg(
        F.count("order_id").alias("n"), F.min(at).alias("first"), F.max(at).alias("last"),
        F.sum("amount").cast("double").alias("amount")).where("n > 0"), "bgnbd-orders")
    end = per.agg(F.max("last")).first()[0]
    return per.select(
        "email",
        (F.col("n") - 1).cast("double").alias("x"),
        _days(F.col("first"), F.col("last")).alias("t_x"),
        _days(F.col("first"), wall_time(end)).alias("T"),
        (F.col("amount") / F.col("n")).alias("avg_order_value"))


def _days(start: Column, end: Column) -> Column:
    return (F.unix_timestamp(end) - F.unix_timestamp(start)) / DAY_SECONDS


def _gamma_part(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    """The part of a customer's log-likelihood that only ``x`` decides."""
    x = F.col("x")
    return (lgamma(x + r) - lgamma(r) + r * F.log(alpha)
            + lgamma(a + b) + lgamma(x + b) - lgamma(b) - lgamma(x + a + b))


def _age_part(x: np.ndarray, t_x: np.ndarray, T: np.ndarray, params: tuple[float, ...]) -> np.ndarray:
    """The part of each customer's log-likelihood that ages decide too."""
    r, alpha, a, b = params
    active = -(x + r) * np.log(T + alpha)
    gone = math.log(a) - np.log(np.maximum(x + b - 1.0, 1e-12)) - (x + r) * np.log(t_x + alpha)
    return np.where(x > 0, np.logaddexp(active, gone), active)


PARAMS = ("r", "alpha", "a", "b")


def fit_bgnbd(summaries: DataFrame, max_steps: int = 100, tolerance: float = 1e-3,
              h: float = 0.05) -> tuple[float, float, float, float]:
    """Maximum-likelihood (r, alpha, a, b) by Newton steps on a fitted quadratic.

    Work is in log-parameters.  Each step scores fifteen points around the
    current centre in one aggregation: the centre, a move up and down along
    every axis, and one diagonal move per pair of axes.  These give the
    gradient and the full Hessian by finite differences; the step solves the
    Newton system (a 4 x 4 solve on the driver) inside a trust region that
    shrinks when a step does not raise the likelihood.
    """
    spark = summaries.sparkSession
    triples = materialize(summaries.groupBy("x", "t_x", "T").agg(F.count(F.lit(1)).alias("w")), "bgnbd-triples")
    repeats = materialize(triples.groupBy("x").agg(F.sum("w").alias("w")), "bgnbd-repeats")

    def total(cands):
        rows = [(i, *[math.exp(v) for v in c]) for i, c in enumerate(cands)]

        def by_age(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(rows))
            for batch in batches:
                x, t_x, T, w = (c.to_numpy() for c in batch.columns)
                sums += [w @ _age_part(x, t_x, T, params) for _, *params in rows]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(sums)], ["cid", "ll"])

        table = spark.createDataFrame(rows, "cid int, r double, alpha double, a double, b double")
        by_repeats = repeats.crossJoin(F.broadcast(table)).select(
            "cid", (F.col("w") * _gamma_part(*[F.col(p) for p in PARAMS])).alias("ll"))
        parts = by_repeats.union(triples.mapInArrow(by_age, "cid int, ll double"))
        sums = {r.cid: r.ll for r in parts.groupBy("cid").agg(F.sum("ll").alias("ll")).collect()}
        return [sums.get(i) if sums.get(i) is not None and not math.isnan(sums[i]) else -math.inf
                for i in range(len(cands))]

    dims = 4
    pairs = [(i, j) for i in range(dims) for j in range(i + 1, dims)]
    eye = np.eye(dims) * h

    def stencil(c):
        pts = [c] + [c + eye[i] for i in range(dims)] + [c - eye[i] for i in range(dims)]
        pts += [c + eye[i] + eye[j] for i, j in pairs]
        return total([list(p) for p in pts])

    center = np.log([1.0, 10.0, 1.0, 3.0])
    f = stencil(center)
    radius = 1.0
    for _ in range(max_steps):
        f0 = f[0]
        up, down = np.array(f[1:1 + dims]), np.array(f[1 + dims:1 + 2 * dims])
        grad = (up - down) / (2 * h)
        hess = np.diag((up + down - 2 * f0) / h ** 2)
        for k, (i, j) in enumerate(pairs):
            hess[i, j] = hess[j, i] = (f[1 + 2 * dims + k] - up[i] - up[j] + f0) / h ** 2
        if not (np.all(np.isfinite(grad)) and np.all(np.isfinite(hess))):
            break
        try:
            newton = np.all(np.linalg.eigvalsh(hess) < 0)
            step = -np.linalg.solve(hess, grad) if newton else grad / max(np.linalg.norm(grad), 1e-12)
        except np.linalg.LinAlgError:
            step = grad / max(np.linalg.norm(grad), 1e-12)
        while True:
            norm = np.linalg.norm(step)
            if norm > radius:
                step = step * (radius / norm)
            # The trial's stencil both tests the step and prepares the next one.
            trial_f = stencil(center + step)
            if trial_f[0] > f0 or radius < tolerance:
                break
            radius /= 2
        if trial_f[0] <= f0:
            break
        center, f = center + step, trial_f
        if np.linalg.norm(step) < tolerance:
            break
    else:
        raise RuntimeError(f"the fit has not converged after {max_steps} steps")
    return tuple(float(math.exp(v)) for v in center)


def _hyp2f1(a1: float, b1: float, c1: np.ndarray, z: np.ndarray, terms: int) -> np.ndarray:
    """Gauss hypergeometric 2F1(a1, b1; c1; z) for abs(z) < 1 by the first ``terms`` of its power series."""
    term = np.ones(len(z))
    total = term.copy()
    for k in range(terms - 1):
        term *= (a1 + k) * (b1 + k) / ((c1 + k) * (k + 1.0)) * z
        total += term
    return total


def predict(summaries: DataFrame, params: tuple[float, float, float, float],
            horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Probability of being alive and expected purchases in the next ``horizon_days``.

    The expectation needs (1 - z)^(x + r) 2F1(x + r, x + b; x + a + b - 1; z)
    with z = t / (T + alpha + t).  For long histories the power underflows and the series overflows, so it
    is rewritten with Euler's transformation as (1 - z)^(a - 1) 2F1(a + b - 1 - r, a - 1; x + a + b - 1; z),
    where only the divisor grows with x.
    """
    r, alpha, a, b = params
    a = a if abs(a - 1.0) > 1e-6 else 1.0 + 1e-6            # the formula has a limit at 1
    x, t_x, T = F.col("x"), F.col("t_x"), F.col("T")
    t = float(horizon_days)
    # Terms shrink at least like the largest z of any customer; this many leave less than 1e-15.
    terms = math.ceil(35.0 / -math.log(max(t / (alpha + t), 0.9))) + 50
    ratio = F.when(x > 0, F.lit(a) / F.greatest(x + b - 1.0, F.lit(1e-12))
                   * F.pow((T + alpha) / (t_x + alpha), x + r)).otherwise(F.lit(0.0))
    p_alive = 1.0 / (1.0 + ratio)

    @F.pandas_udf("double")
    def damped(x: pd.Series, T: pd.Series) -> pd.Series:
        z = t / (T.to_numpy() + alpha + t)
        series = _hyp2f1(a + b - 1.0 - r, a - 1.0, x.to_numpy() + a + b - 1.0, z, terms)
        return pd.Series(np.power(1.0 - z, a - 1.0) * series)

    expected = (x + a + b - 1.0) / (a - 1.0) * (1.0 - damped("x", "T")) / (1.0 + ratio)
    return summaries.withColumns({"p_alive": p_alive, "expected_purchases": expected})


def probabilistic_clv(clean: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per customer: BG/NBD alive probability, expected purchases and value in the horizon."""
    summaries = customer_summaries(clean)
    params = fit_bgnbd(summaries)
    scored = predict(summaries, params, horizon_days)
    r, alpha, a, b = params
    return scored.select(
        "email", F.col("x").cast("long").alias("repeat_purchases"),
        F.col("t_x").alias("last_purchase_age_days"), F.col("T").alias("age_days"),
        "p_alive", "expected_purchases", "avg_order_value",
        (F.col("expected_purchases") * F.col("avg_order_value")).alias("clv"),
        F.lit(r).alias("r"), F.lit(alpha).alias("alpha"), F.lit(a).alias("a"), F.lit(b).alias("b"))
