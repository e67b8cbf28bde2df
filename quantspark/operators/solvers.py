"""Small dense portfolio solvers run once per group inside ``applyInPandas``.

Each problem has a few to a few dozen assets, so plain NumPy is the right
tool; Spark supplies the parallelism by solving many groups (portfolios,
rebalance dates) at once.  No SciPy is needed:

* a primal active-set method for convex quadratic programs with linear
  equality and inequality constraints (minimum variance with bounds, and
  maximum diversification in its homogenised form);
* Newton's method for the risk-budgeting problem
  ``min y'Cy / 2 - sum(b * ln y)``, whose solution normalised to sum 1
  has risk contributions equal to the budgets.
"""

from __future__ import annotations

import numpy as np


def active_set_qp(Q, c, A_eq, b_eq, G, h, x0, max_iter: int = 500):
    """Minimise x'Qx/2 + c'x subject to A_eq x = b_eq and G x <= h.

    ``x0`` must be feasible.  Q should be positive definite; callers add a
    tiny ridge to a singular covariance.  A point is optimal when the best
    step from it lowers the objective by next to nothing, and no constraint
    it rests on pulls inward; both are measured against the size of the
    problem.  Returns (x, converged).
    """
    unit = max(float(np.max(np.diag(Q))), 1e-300)
    Q, c = np.asarray(Q, float) / unit, np.asarray(c, float) / unit
    n = len(x0)
    x = np.asarray(x0, float).copy()
    A_eq = np.asarray(A_eq, float).reshape(-1, n)
    G = np.asarray(G, float).reshape(-1, n)
    h = np.asarray(h, float)
    work: list[int] = []
    for _ in range(max_iter):
        A = np.vstack([A_eq, G[work]]) if work else A_eq
        k = A.shape[0]
        grad = Q @ x + c
        kkt = np.block([[Q, A.T], [A, np.zeros((k, k))]])
        rhs = np.concatenate([-grad, np.zeros(k)])
        sol = np.linalg.lstsq(kkt, rhs, rcond=None)[0]
        p, lam = sol[:n], sol[n:]
        if p @ Q @ p <= 1e-18 * max(x @ Q @ x, 1e-2):
            mu = lam[A_eq.shape[0]:]
            if not work or mu.min() >= -1e-9 * np.abs(grad).max():
                return x, True
            work.pop(int(np.argmin(mu)))
            continue
        alpha, block = 1.0, None
        gp = G @ p
        slack = h - G @ x
        for i in range(G.shape[0]):
            if i in work or gp[i] <= 1e-15:
                continue
            step = max(slack[i], 0.0) / gp[i]
            if step < alpha:
                alpha, block = step, i
        x = x + alpha * p
        if block is not None:
            work.append(block)
    return x, False


def _ridge(C):
    C = np.asarray(C, float)
    eps = 1e-12 * max(float(np.max(np.diag(C))), 1e-300)
    return C + eps * np.eye(len(C))


def box_start(lower, upper):
    """A point with sum 1 inside [lower, upper]: fill from the lower bounds upward."""
    w = np.asarray(lower, float).copy()
    room = 1.0 - w.sum()
    for i in range(len(w)):
        add = min(room, upper[i] - w[i])
        w[i] += add
        room -= add
    return w


def box_feasible(lower, upper, tol: float = 1e-12) -> bool:
    lower, upper = np.asarray(lower, float), np.asarray(upper, float)
    return bool(np.all(lower <= upper + tol) and lower.sum() <= 1 + tol and upper.sum() >= 1 - tol)


def min_variance(C, lower=None, upper=None):
    """Minimum variance weights with sum 1 and lower <= w <= upper. Returns (w, ok)."""
    C = np.asarray(C, float)
    n = len(C)
    lower = np.zeros(n) if lower is None else np.asarray(lower, float)
    upper = np.ones(n) if upper is None else np.asarray(upper, float)
    G = np.vstack([-np.eye(n), np.eye(n)])
    h = np.concatenate([-lower, upper])
    w, ok = active_set_qp(_ridge(C), np.zeros(n), np.ones((1, n)), [1.0], G, h,
                          box_start(lower, upper))
    return _tidy_box(w, lower, upper), ok


def _tidy_box(w, lower, upper):
    """Remove round-off outside the bounds and restore sum 1 on free names."""
    w = np.clip(w, lower, upper)
    gap = 1.0 - w.sum()
    free = (w > lower + 1e-15) & (w < upper - 1e-15)
    if abs(gap) > 0 and free.any():
        w[free] += gap / free.sum()
        w = np.clip(w, lower, upper)
    return w


def max_diversification(C, lower=None, upper=None):
    """Weights maximising (w'sigma) / sqrt(w'Cw) with sum 1 and bounds.

    Solved as ``min y'Cy`` with ``sigma'y = 1`` and homogenised bounds
    ``lower * sum(y) <= y <= upper * sum(y)``, then ``w = y / sum(y)``.
    Assets are measured in units of their volatility, so that Q is the
    correlation matrix. An asset without variance changes no ratio. A
    portfolio without variance has no ratio: it is None then.
    Returns (w, ratio, ok).
    """
    C = np.asarray(C, float)
    n = len(C)
    lower = np.zeros(n) if lower is None else np.asarray(lower, float)
    upper = np.ones(n) if upper is None else np.asarray(upper, float)
    sigma = np.sqrt(np.diag(C))
    ones = np.ones(n)
    G = np.vstack([np.eye(n) - np.outer(upper, ones), np.outer(lower, ones) - np.eye(n), -np.eye(n)])
    h = np.zeros(3 * n)
    volatile = np.argsort(-sigma, kind="stable")
    w0 = np.empty(n)
    w0[volatile] = box_start(lower[volatile], upper[volatile])
    if sigma @ w0 <= 0:
        return w0, None, True
    units = np.where(sigma > 0, sigma, sigma.max())
    y0 = w0 * units / float(sigma @ w0)
    y, ok = active_set_qp(_ridge(C / np.outer(units, units)), np.zeros(n), (sigma / units).reshape(1, n), [1.0],
                          G / units * units.min(), h, y0)
    y = np.maximum(y / units, 0.0)
    w = _tidy_box(y / y.sum(), lower, upper)
    variance, volatility = float(w @ C @ w), float(w @ sigma)
    ratio = volatility / np.sqrt(variance) if variance > 1e-11 * volatility ** 2 else None
    return w, ratio, ok


def risk_budget(C, budgets, tol: float = 1e-14, max_iter: int = 200):
    """Long-only weights whose risk contributions equal ``budgets`` (normalised).

    Newton's method on ``y'Cy / 2 - sum(b ln y)`` with a step that keeps y
    positive and lowers the objective.  Returns (w, ok).
    """
    C = np.asarray(C, float)
    b = np.asarray(budgets, float)
    b = b / b.sum()
    y = 1.0 / np.sqrt(np.diag(C))
    y = y * np.sqrt(1.0 / float(y @ C @ y))

    def f(v):
        return 0.5 * v @ C @ v - b @ np.log(v)

    for _ in range(max_iter):
        grad = C @ y - b / y
        if np.abs(grad * y).max() < tol:
            break
        hess = C + np.diag(b / (y * y))
        step = np.linalg.solve(hess, -grad)
        t = 1.0
        while np.any(y + t * step <= 0):
            t *= 0.5
        f0 = f(y)
        while f(y + t * step) > f0 + 1e-4 * t * (grad @ step) and t > 1e-12:
            t *= 0.5
        y = y + t * step
    w = y / y.sum()
    contrib = w * (C @ w) / (w @ C @ w)
    return w, bool(np.abs(contrib - b).max() < 1e-8)


def risk_contributions(C, w):
    C = np.asarray(C, float)
    w = np.asarray(w, float)
    total = float(w @ C @ w)
    return w * (C @ w) / total if total != 0 else np.full(len(w), np.nan)
