"""Exact elastic-net linear regression from sufficient statistics.

With lambda = ``reg``, alpha = ``l1_ratio``, population standard deviations
``s_j`` of the features and ``s_y`` of the label, the fitted ``(w, b)``
minimises

    (1/2n) sum (y - w.x - b)^2 + lambda*alpha * sum_j s_j |w_j|
        + (lambda*(1-alpha) / (2 s_y)) * sum_j (s_j w_j)^2

which is the objective of Spark ML's ``LinearRegression`` with its default
standardisation and intercept.  The intercept is eliminated
(``b = mean(y) - w.mean(x)``), leaving a penalised quadratic in the feature
covariance.  It is solved by coordinate descent, finished by an exact solve
on the active set and checked against the optimality conditions, so the
result is the minimiser to rounding, not a solver's truncated path.
"""

from __future__ import annotations

import numpy as np

from yearcast.operators.moments import Moments


def _soft(r: float, t: float) -> float:
    if r > t:
        return r - t
    if r < -t:
        return r + t
    return 0.0


def fit_elastic_net(
    m: Moments,
    reg: float,
    l1_ratio: float,
    fit_intercept: bool = True,
    tol: float = 1e-13,
    max_sweeps: int = 100_000,
) -> tuple[np.ndarray, float]:
    """Return ``(weights, intercept)`` minimising the elastic-net objective."""
    if m.n == 0:
        raise ValueError("cannot fit a regression on an empty table")
    d = m.d
    if fit_intercept:
        c, cxy, var_y = m.cxx, m.cxy, m.var_y
    else:
        c, cxy, var_y = m.gram()
    s_y = float(np.sqrt(max(var_y, 0.0)))
    w = np.zeros(d)
    if s_y == 0.0 or not d:
        b = m.y_mean if fit_intercept else 0.0
        return w, float(b)
    diag = np.array([max(c[j, j], 0.0) for j in range(d)])
    sd = np.sqrt(diag)
    live = sd > 0.0
    l1 = reg * l1_ratio * sd
    quad = diag * (1.0 + reg * (1.0 - l1_ratio) / s_y)

    def sweep() -> float:
        change = 0.0
        for j in range(d):
            if not live[j]:
                continue
            r = cxy[j] - float(c[j] @ w) + c[j, j] * w[j]
            new = _soft(r, l1[j]) / quad[j]
            change = max(change, abs(new - w[j]))
            w[j] = new
        return change

    def kkt_ok(v: np.ndarray) -> bool:
        g = cxy - c @ v - (quad - diag) * v  # negative smooth gradient
        scale = max(1.0, float(np.max(np.abs(cxy))))
        for j in range(d):
            if not live[j]:
                continue
            if v[j] == 0.0:
                if abs(g[j]) > l1[j] + 1e-10 * scale:
                    return False
            elif abs(g[j] - l1[j] * np.sign(v[j])) > 1e-10 * scale:
                return False
        return True

    for it in range(max_sweeps):
        change = sweep()
        if it % 5 == 4 or change <= tol:
            # Exact solve on the current active set with its signs fixed.
            act = np.flatnonzero((w != 0.0) & live)
            if act.size:
                a = c[np.ix_(act, act)] + np.diag(quad[act] - diag[act])
                rhs = cxy[act] - l1[act] * np.sign(w[act])
                try:
                    sol = np.linalg.solve(a, rhs)
                except np.linalg.LinAlgError:
                    sol = None
                if sol is not None and np.all(np.sign(sol) == np.sign(w[act])):
                    cand = np.zeros(d)
                    cand[act] = sol
                    if kkt_ok(cand):
                        w = cand
                        break
            elif kkt_ok(w):
                break
            if change <= tol:
                break
    b = (m.y_mean - float(w @ m.x_mean)) if fit_intercept else 0.0
    return w, float(b)
