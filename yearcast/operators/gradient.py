"""Least-squares gradient operators and full-batch gradient descent.

The descent recurrence, from zero weights and without intercept, penalty,
scaling or early stop:

    error[i] = sqrt(mean((y - w_i.x)^2))                measured before update i
    w_{i+1}  = w_i - alpha / (n sqrt(i + 1)) * sum((w_i.x - y) x)

Both the error and the summed gradient are linear in the uncentred moments
``E[x x^T]``, ``E[x y]`` and ``E[y^2]``, so the whole run needs one
distributed aggregate (:func:`descend_from_moments`).  A second path,
:func:`descend_per_iteration`, runs one fused error-and-gradient aggregate per
step over a checkpointed table; it computes residuals row by row, which suits
very wide vectors and is used to cross-check the first.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.functions.vectors import dot_fixed
from yearcast.operators.moments import Moments


class DivergedError(ArithmeticError):
    """Raised when descent produces a NaN or infinite weight."""


def descend_from_moments(
    m: Moments, iters: int = 100, alpha: float = 1.0
) -> tuple[np.ndarray, list[float]]:
    """Weights after ``iters`` steps and the error measured before each step."""
    if m.n == 0:
        raise ValueError("gradient descent needs at least one training row")
    g, b, yy = m.gram()
    w = np.zeros(m.d)
    errors: list[float] = []
    # Overflow is reported by the finiteness check below, not as a warning.
    with np.errstate(over="ignore", invalid="ignore"):
        for i in range(iters):
            mse = float(w @ g @ w) - 2.0 * float(w @ b) + yy
            errors.append(float(np.sqrt(max(mse, 0.0))))
            w = w - (alpha / np.sqrt(i + 1.0)) * (g @ w - b)
            if not np.all(np.isfinite(w)):
                raise DivergedError(f"weights became non-finite at step {i + 1}")
    return w, errors


def residual(features: Column, label: Column, w: Sequence[float]) -> Column:
    """``w.x - y`` for a fixed-width feature vector."""
    return dot_fixed(features, w) - label


def gradient_terms(df: DataFrame, w: Sequence[float], features="features", label="label") -> Column:
    """Each row's gradient contribution ``(w.x - y) x`` as an array column."""
    f = F.col(features)
    r = residual(f, F.col(label), w)
    return F.array(*[r * f[j] for j in range(len(w))])


def gradient_sum_aggs(w: Sequence[float], features="features", label="label") -> list[Column]:
    """Aggregates giving the summed gradient, one column per component."""
    f = F.col(features)
    r = residual(f, F.col(label), w)
    return [F.sum(r * f[j]).alias(f"g_{j}") for j in range(len(w))]


def descend_per_iteration(
    df: DataFrame,
    d: int,
    iters: int = 100,
    alpha: float = 1.0,
    features: str = "features",
    label: str = "label",
) -> tuple[np.ndarray, list[float]]:
    """The same recurrence with one fused aggregate over the rows per step.

    ``df`` should be checkpointed or cached by the caller: it is scanned once
    per step.
    """
    n = df.count()
    if n == 0:
        raise ValueError("gradient descent needs at least one training row")
    w = np.zeros(d)
    errors: list[float] = []
    f, y = F.col(features), F.col(label)
    for i in range(iters):
        r = residual(f, y, list(w))
        aggs = [F.sum(r * r).alias("sse")] + [F.sum(r * f[j]).alias(f"g_{j}") for j in range(d)]
        row = df.agg(*aggs).first()
        errors.append(float(np.sqrt(row["sse"] / n)))
        grad = np.array([row[f"g_{j}"] for j in range(d)], dtype=float)
        w = w - (alpha / (n * np.sqrt(i + 1.0))) * grad
        if not np.all(np.isfinite(w)):
            raise DivergedError(f"weights became non-finite at step {i + 1}")
    return w, errors
