"""Whitening against a dense eigensolver, and the bidiagonal solver on awkward matrices."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import whitening
from shoplens.llm.bidiagonal import right_singular
from shoplens.llm.whitening import covariance, fit_whitening, usable

PICK = np.random.default_rng(5)
TURN = np.linalg.qr(PICK.normal(size=(40, 40)))[0]
MATRICES = {
    "random": PICK.normal(size=(40, 40)),
    "equal values": np.diag(np.repeat([5.0, 3.0, 1.0, 0.5], 10)) @ TURN,
    "nearly equal values": np.diag(1 + 1e-9 * np.arange(40)) @ TURN,
    "very unequal values": np.diag(10.0 ** -np.arange(40)) @ TURN,
    "few directions": np.diag(np.r_[np.arange(6, 0, -1.0), np.zeros(34)]) @ TURN,
    "already diagonal": np.eye(40) * 3,
    "nothing": np.zeros((4, 4)),
    "single": np.array([[2.0]]),
}


@pytest.mark.parametrize("name", list(MATRICES))
def test_singular_values_and_directions(name):
    r = np.linalg.qr(MATRICES[name], mode="r")
    values, directions = right_singular(r)
    known = np.linalg.svd(r, compute_uv=False) ** 2
    scale = max(known[0], 1e-300)
    assert np.allclose(values, known, rtol=1e-9, atol=1e-13 * scale)
    assert np.abs(directions.T @ directions - np.eye(len(values))).max() < 1e-9
    assert np.abs(r.T @ (r @ directions) - directions * values).max() < 1e-9 * scale


def test_whitening_matches_a_dense_solver(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MATRICES", 2)            # so that triangles are stacked more than once
    data = PICK.normal(size=(900, 6)) * [9, 7, 5, 3, 2, 1] + 50
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(data)]
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows += [(-1 - i, v, None) for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "id long, v array<double>, whitened string").repartition(9)
    good = usable(table, "v")
    assert good.count() == len(data)
    model = fit_whitening(good, "v", components=4)
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    known = (data - data.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    done = good.select("id", model.apply(F.col("v")).alias("w"))
    found = np.array([r.w for r in done.orderBy("id").collect()])
    assert np.abs(np.abs(found) - np.abs(known)).max() < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert np.abs(covariance(done, "w") - np.eye(4)).max() < 1e-9


def test_nothing_to_whiten(spark):
    table = spark.createDataFrame([(1, None), (2, [])], "id long, v array<double>")
    assert fit_whitening(usable(table, "v"), "v") is None
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "id long, v array<double>")
    assert len(fit_whitening(usable(same, "v"), "v").variances) == 0
