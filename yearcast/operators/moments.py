"""Sufficient statistics for least squares, computed by one Spark aggregate.

Linear least squares -- with or without intercept, with an elastic-net
penalty, or by gradient descent -- depends on the data only through the row
count, the mean vector and the covariance matrix of ``z = (x_1..x_d, y)``.
A first aggregate takes each group's means, a second one the products of the
distances from them, so a group's covariance keeps its digits whatever values
other groups hold.  The driver receives O(d^2) numbers whatever the row count.

Grouping the aggregate by cross-validation fold gives every fold's
statistics in the same single pass; the training set of any fold split is the
merge of the other folds (Chan et al.'s parallel update), done on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Count, mean and population covariance of ``z = (x, y)``."""

    n: float
    mean: np.ndarray
    cov: np.ndarray

    @staticmethod
    def empty(d: int) -> Moments:
        p = d + 1
        return Moments(0.0, np.zeros(p), np.zeros((p, p)))

    @property
    def d(self) -> int:
        return len(self.mean) - 1

    @property
    def x_mean(self) -> np.ndarray:
        return self.mean[:-1]

    @property
    def y_mean(self) -> float:
        return float(self.mean[-1])

    @property
    def cxx(self) -> np.ndarray:
        return self.cov[:-1, :-1]

    @property
    def cxy(self) -> np.ndarray:
        return self.cov[:-1, -1]

    @property
    def var_y(self) -> float:
        return float(self.cov[-1, -1])

    def merge(self, other: Moments) -> Moments:
        """Statistics of the union of two disjoint row sets."""
        if other.n == 0:
            return self
        if self.n == 0:
            return other
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        m2 = self.cov * self.n + other.cov * other.n + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(n, mean, m2 / n)

    def of_features(self, positions: Sequence[int]) -> Moments:
        """Statistics of the label and only the features at ``positions``."""
        keep = [*positions, self.d]
        return Moments(self.n, self.mean[keep], self.cov[np.ix_(keep, keep)])

    def shift_label(self, offset: float) -> Moments:
        """Statistics after replacing ``y`` by ``y - offset``."""
        mean = self.mean.copy()
        mean[-1] -= offset
        return Moments(self.n, mean, self.cov)

    def mse(self, w: np.ndarray, b: float = 0.0) -> float:
        """Mean of ``(y - w.x - b)^2`` over the rows, from the statistics."""
        if self.n == 0:
            return float("nan")
        w = np.asarray(w, dtype=float)
        bias = self.y_mean - float(w @ self.x_mean) - b
        spread = self.var_y - 2.0 * float(w @ self.cxy) + float(w @ self.cxx @ w)
        return max(bias * bias + spread, 0.0)

    def rmse(self, w: np.ndarray, b: float = 0.0) -> float | None:
        return None if self.n == 0 else float(np.sqrt(self.mse(w, b)))

    def gram(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Uncentred ``E[x x^T]``, ``E[x y]`` and ``E[y^2]``."""
        xm = self.x_mean
        return (
            self.cxx + np.outer(xm, xm),
            self.cxy + xm * self.y_mean,
            self.var_y + self.y_mean**2,
        )


def merge_all(parts: Iterable[Moments], d: int) -> Moments:
    total = Moments.empty(d)
    for m in parts:
        total = total.merge(m)
    return total


def moments_from_row(row, d: int) -> Moments:
    p = d + 1
    n = float(row["m_n"] or 0)
    if n == 0:
        return Moments.empty(d)
    shift = np.array([float(row[f"m_s_{i}"]) for i in range(p)]) / n
    prod = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            prod[i, j] = prod[j, i] = float(row[f"m_p_{i}_{j}"])
    center = np.array([float(row[f"m_c_{i}"]) for i in range(p)])
    return Moments(n, center + shift, prod / n - np.outer(shift, shift))


def collect_moments(
    df: DataFrame, xs: Sequence[Column], y: Column, by: Column | None = None, extra: Sequence[Column] = ()
) -> tuple[dict, list]:
    """Moments of all rows with a label, optionally grouped by a low-cardinality key.

    Reads ``df`` twice, so callers pass a written table where rows are costly
    to make.  Returns ``({group: Moments}, rows)``; ``rows`` keeps any
    ``extra`` aggregate columns.  One row per group reaches the driver, and
    the broadcast means are as many.
    """
    d = len(xs)
    z = [f"m_z_{i}" for i in range(d + 1)]
    rows = df.withColumns(
        {"m_group": F.lit(0) if by is None else by}
        | {name: F.when(y.isNotNull(), e.cast("double")) for name, e in zip(z, [*xs, y])}
    )
    means = rows.groupBy(F.col("m_group").alias("m_of")).agg(*[F.avg(c).alias(f"m_c_{i}") for i, c in enumerate(z)])
    apart = [F.col(c) - F.col(f"m_c_{i}") for i, c in enumerate(z)]
    aggs = [F.count(z[-1]).alias("m_n")]
    aggs += [F.max(f"m_c_{i}").alias(f"m_c_{i}") for i in range(d + 1)]
    aggs += [F.sum(apart[i]).alias(f"m_s_{i}") for i in range(d + 1)]
    aggs += [F.sum(apart[i] * apart[j]).alias(f"m_p_{i}_{j}") for i in range(d + 1) for j in range(i, d + 1)]
    joined = rows.join(F.broadcast(means), F.col("m_group").eqNullSafe(F.col("m_of")))
    found = joined.groupBy("m_group").agg(*aggs, *extra).collect()
    if by is None:
        return {None: moments_from_row(found[0], d) if found else Moments.empty(d)}, found
    return {r["m_group"]: moments_from_row(r, d) for r in found}, found
