"""Whitening of embeddings: leading directions of their covariance, each scaled to unit variance.

The covariance itself is never formed.  Every task reduces its centred rows to a triangular
matrix by QR, block after block; these matrices are stacked and reduced again until a few
are left, and the last one goes to the solver in ``bidiagonal``.  Tasks and the program that
runs the job hold a few matrices of dimension by dimension at a time, however many rows
there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.bidiagonal import right_singular
from shoplens.session import materialize

MATRICES = 32                    # triangular matrices that one task stacks


def usable(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there, is not empty and has only finite entries; others go.

    Vectors can only be compared at one length: the most frequent one stays (of equally
    frequent ones the longest).
    """
    good = rows.where(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf"))))
    length = good.groupBy(F.size(column).alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), F.desc("length")).first()
    return good if length is None else good.where(F.size(column) == length["length"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    vectors = batch.column(0)
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def sums(rows: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Number of vectors and their sum in every dimension; exact for whole numbers."""
    kind = "bigint" if rows.schema[column].dataType.elementType.typeName() in ("long", "integer") else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, None
        for batch in batches:
            if len(batch):
                part = _matrix(batch).sum(axis=0)
                count, total = count + len(batch), part if total is None else total + part
        if count:
            yield pa.RecordBatch.from_pydict({"n": [count], "total": [total.tolist()]})

    parts = rows.select(column).mapInArrow(add, f"n bigint, total array<{kind}>")
    found = parts.select("n", F.posexplode("total").alias("at", "x")).groupBy("at").agg(
        F.sum("n").alias("n"), F.sum("x").alias("x")).orderBy("at").collect()
    return (found[0]["n"] if found else 0), np.array([r["x"] for r in found])


def _triangle(rows: np.ndarray, above: np.ndarray | None) -> np.ndarray:
    """The square triangular factor of ``rows`` below an earlier one."""
    r = np.linalg.qr(rows if above is None else np.vstack([above, rows]), mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def triangular(rows: DataFrame, column: str, mean: np.ndarray) -> np.ndarray:
    """The triangular factor of all vectors less ``mean``, reduced block by block."""
    size = len(mean)

    def factor(batches: Iterator[pa.RecordBatch], centre: np.ndarray | float) -> Iterator[pa.RecordBatch]:
        r = None
        for batch in batches:
            if len(batch):
                r = _triangle(_matrix(batch).reshape(-1, size) - centre, r)
        if r is not None:
            yield pa.RecordBatch.from_pydict({"r": [r.ravel().tolist()]})

    found = materialize(rows.select(column).mapInArrow(lambda b: factor(b, mean), "r array<double>"), "triangles")
    while (left := found.count()) > MATRICES:
        dealt = found.repartition(-(-left // MATRICES))
        found = materialize(dealt.mapInArrow(lambda b: factor(b, 0.0), "r array<double>"), "triangles")
    return _triangle(np.array([r["r"] for r in found.collect()]).reshape(-1, size), None)


def covariance(rows: DataFrame, column: str) -> np.ndarray:
    """Covariance of the vectors (divided by their number), centred before anything is multiplied."""
    n, total = sums(rows, column)
    r = triangular(rows, column, total / n)
    return r.T @ r / n


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learned: directions are rows, in falling order of their variance."""

    n: int
    total: np.ndarray            # sum of all vectors
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray        # share of the whole variance

    def apply(self, vector: Column) -> Column:
        """The whitened vector, one entry for each direction."""
        mean, scaled = self.total / self.n, (self.directions / np.sqrt(self.variances)[:, None]).T

        @F.pandas_udf("array<double>")
        def project(vectors: pd.Series) -> pd.Series:
            if vectors.empty:
                return vectors
            return pd.Series(list((np.stack(vectors.to_numpy()) - mean) @ scaled))

        return project(vector)


def fit_whitening(rows: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """Learn the leading ``components`` directions from all vectors, which must be ``usable``.

    Directions without variance can't be scaled and are left out: fewer come back where the
    vectors span fewer.  None without any vector.  Repeated rows count each time.
    """
    n, total = sums(rows, column)
    if not n:
        return None
    values, directions = right_singular(triangular(rows, column, total / n))
    kept = np.flatnonzero(values > values[0] * len(values) * np.finfo(float).eps)[:components]
    return Whitening(n, total, directions[:, kept].T, values[kept] / n, values[kept] / max(values.sum(), 1e-300))
