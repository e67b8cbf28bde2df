"""Portfolio solvers against brute-force optima on the sample and on built groups.

The brute force enumerates every active set (each asset at its lower bound,
at its upper bound or free), solves the equality-constrained problem of each
and keeps the best feasible point, which is exact for these small groups.
"""

import itertools
import os

import numpy as np
import pandas as pd
import pytest

from quantspark.operators import allocation as AL
from quantspark.operators import solvers
from quantspark.plans import funds

TOL = 1e-9


def _kkt_solve(H, A, b):
    n, m = H.shape[0], A.shape[0]
    K = np.block([[H, A.T], [A, np.zeros((m, m))]])
    sol = np.linalg.lstsq(K, np.concatenate([np.zeros(n), b]), rcond=None)[0]
    return sol[:n]


def brute_min_variance(C, lower, upper):
    k = len(C)
    best = (np.inf, None)
    for states in itertools.product("LUF", repeat=k):
        w = np.zeros(k)
        free = [i for i, s in enumerate(states) if s == "F"]
        for i, s in enumerate(states):
            if s == "L":
                w[i] = lower[i]
            elif s == "U":
                w[i] = upper[i]
        rest = 1.0 - w.sum()
        if free:
            M = np.zeros((k, len(free)))
            for j, i in enumerate(free):
                M[i, j] = 1.0
            # minimise (Mz + w)' C (Mz + w) with 1'Mz = rest
            H = 2 * M.T @ C @ M
            n = len(free)
            K = np.block([[H, np.ones((n, 1))], [np.ones((1, n)), np.zeros((1, 1))]])
            rhs = np.concatenate([-2 * M.T @ C @ w, [rest]])
            z = np.linalg.lstsq(K, rhs, rcond=None)[0][:n]
            w = w + M @ z
        if abs(w.sum() - 1) > 1e-9 or (w < lower - TOL).any() or (w > upper + TOL).any():
            continue
        v = w @ C @ w
        if v < best[0]:
            best = (v, w)
    return best


def brute_max_diversification(C, lower, upper):
    """max (w's)/sqrt(w'Cw) via y = w/(w's): min y'Cy, s'y = 1, 1'y = t, lower t <= y <= upper t."""
    k = len(C)
    sig = np.sqrt(np.diag(C))
    best = (-np.inf, None)
    for states in itertools.product("LUF", repeat=k):
        free = [i for i, s in enumerate(states) if s == "F"]
        M = np.zeros((k, len(free) + 1))
        for j, i in enumerate(free):
            M[i, j] = 1.0
        for i, s in enumerate(states):
            if s == "L":
                M[i, -1] = lower[i]
            elif s == "U":
                M[i, -1] = upper[i]
        et = np.zeros(len(free) + 1)
        et[-1] = 1.0
        A = np.vstack([sig @ M, np.ones(k) @ M - et])
        z = _kkt_solve(2 * M.T @ C @ M, A, np.array([1.0, 0.0]))
        y, t = M @ z, z[-1]
        if t <= 1e-12 or np.abs(A @ z - [1.0, 0.0]).max() > 1e-9:
            continue
        w = y / t
        if (w < lower - TOL).any() or (w > upper + TOL).any():
            continue
        ratio = (w @ sig) / np.sqrt(w @ C @ w)
        if ratio > best[0]:
            best = (ratio, w)
    return best


def _groups(df, value):
    for pid, g in df.groupby("portfolio_id"):
        yield pid, g.sort_values("symbol"), g[value].iloc[0]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def alloc_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def problems(spark, alloc_dir):
    cov = funds.asset_covariance(spark, alloc_dir).toPandas()
    bounds = funds._members(spark, alloc_dir).toPandas()
    out = {}
    for pid, g in cov.groupby("portfolio_id"):
        syms = sorted(g["symbol_i"].unique())
        C = (g.pivot(index="symbol_i", columns="symbol_j", values="cov")
             .loc[syms, syms].to_numpy(float))
        b = bounds[bounds.portfolio_id == pid].set_index("symbol").loc[syms]
        out[pid] = (syms, C, b["lower"].to_numpy(float),
                    b["upper"].fillna(1.0).to_numpy(float), b["budget"].to_numpy(float))
    return out


def _weights(df, pid, syms):
    return df[df.portfolio_id == pid].set_index("symbol").loc[syms]


@pytest.mark.parametrize("bounded", [False, True])
def test_min_variance_is_optimal(spark, alloc_dir, problems, bounded):
    job = funds.min_variance_bounded if bounded else funds.min_variance
    res = job(spark, alloc_dir).toPandas()
    for pid, (syms, C, lo, hi, _) in problems.items():
        got = _weights(res, pid, syms)
        if not bounded:
            lo, hi = np.zeros(len(syms)), np.ones(len(syms))
        if lo.sum() > 1 or hi.sum() < 1 or (lo > hi).any():
            assert (got["status"] == "infeasible").all()
            continue
        if np.isnan(C).any():
            assert (got["status"] == "insufficient").all()
            continue
        assert (got["status"] == "ok").all()
        w = got["weight"].to_numpy(float)
        assert abs(w.sum() - 1) <= 1e-8
        assert (w >= lo - 1e-8).all() and (w <= hi + 1e-8).all()
        best, wb = brute_min_variance(C, lo, hi)
        assert got["variance"].iloc[0] == pytest.approx(best, rel=1e-6)
        if np.linalg.eigvalsh(C).min() > 1e-12 * np.abs(C).max():
            assert np.abs(w - wb).max() <= 1e-4


@pytest.mark.parametrize("bounded", [False, True])
def test_max_diversification_is_optimal(spark, alloc_dir, problems, bounded):
    job = funds.max_diversification_bounded if bounded else funds.max_diversification
    res = job(spark, alloc_dir).toPandas()
    for pid, (syms, C, lo, hi, _) in problems.items():
        got = _weights(res, pid, syms)
        if not bounded:
            lo, hi = np.zeros(len(syms)), np.ones(len(syms))
        if lo.sum() > 1 or hi.sum() < 1 or (lo > hi).any():
            assert (got["status"] == "infeasible").all()
            continue
        assert (got["status"] == "ok").all()
        w = got["weight"].to_numpy(float)
        assert abs(w.sum() - 1) <= 1e-8
        assert (w >= lo - 1e-8).all() and (w <= hi + 1e-8).all()
        best, wb = brute_max_diversification(C, lo, hi)
        assert got["ratio"].iloc[0] == pytest.approx(best, rel=1e-6)


@pytest.mark.parametrize("budgeted", [False, True])
def test_risk_contributions_hit_targets(spark, alloc_dir, problems, budgeted):
    job = funds.risk_budget if budgeted else funds.risk_parity
    res = job(spark, alloc_dir).toPandas()
    for pid, (syms, C, _, _, budget) in problems.items():
        got = _weights(res, pid, syms)
        assert (got["status"] == "ok").all()
        w = got["weight"].to_numpy(float)
        target = budget / budget.sum() if budgeted else np.full(len(w), 1 / len(w))
        assert abs(w.sum() - 1) <= 1e-8 and (w > 0).all()
        rc = w * (C @ w) / (w @ C @ w)
        assert np.abs(rc - target).max() <= 1e-6
        assert np.abs(got["contribution"].to_numpy(float) - target).max() <= 1e-6


def test_built_groups_report_status(spark):
    # made-up covariance rows: group 1 is well posed, group 2 misses an entry,
    # group 3 has lower bounds summing above one.
    rows = []
    C = np.array([[0.04, 0.006, 0.0], [0.006, 0.09, -0.01], [0.0, -0.01, 0.01]])
    syms = ["A", "B", "C"]
    for g in (1, 2, 3):
        for i, a in enumerate(syms):
            for j, b in enumerate(syms):
                v = None if (g == 2 and (a, b) in {("A", "C"), ("C", "A")}) else float(C[i, j])
                rows.append((g, a, b, 10, v))
    cov = spark.createDataFrame(rows, "g bigint, symbol_i string, symbol_j string, n bigint, cov double")
    assets = spark.createDataFrame(
        [(g, s, 0.5 if g == 3 else 0.0, None, 1.0) for g in (1, 2, 3) for s in syms],
        "g bigint, symbol string, lower double, upper double, budget double")
    res = AL.solve_groups(cov, assets, ["g"], "min_variance_bounded").toPandas()
    status = res.groupby("g")["status"].first().to_dict()
    assert status == {1: "ok", 2: "insufficient", 3: "infeasible"}
    w = res[res.g == 1].sort_values("symbol")["weight"].to_numpy(float)
    best, wb = brute_min_variance(C, np.zeros(3), np.ones(3))
    assert np.abs(w - wb).max() <= 1e-6
    assert res[res.g == 2]["weight"].isna().all()


def test_dynamic_allocation_weights_are_valid(spark, sf_dir):
    res = funds.dynamic_allocation(spark, sf_dir).toPandas()
    for reb, g in res.groupby("rebalance_date"):
        sel = g[g.selected]
        assert (g.loc[~g.selected, "weight"] == 0).all()
        if len(sel) == 0:
            continue
        s = len(sel)
        lo = 0.0 if 0.1 * s > 1 else 0.1
        hi = 1.0 if 0.3 * s < 1 else 0.3
        w = sel["weight"].to_numpy(float)
        assert abs(w.sum() - 1) <= 1e-8
        assert (w >= lo - 1e-8).all() and (w <= hi + 1e-8).all()
        assert (sel["score"].notna()).all()


def test_dynamic_allocation_is_bounded_minimum_variance(spark, sf_dir):
    from tests.oracle import duck_frame

    rets = duck_frame(funds.INGEST_FUND_BARS_SQL, sf_dir)
    rets["date"] = pd.to_datetime(rets["date"])
    calendar = pd.Series(sorted(rets["date"].unique()))
    ends = calendar.groupby(calendar.dt.to_period("M")).max().sort_values().reset_index(drop=True)
    wide = rets.pivot(index="date", columns="symbol", values="ret").reindex(calendar)
    res = funds.dynamic_allocation(spark, sf_dir).toPandas()
    res["rebalance_date"] = pd.to_datetime(res["rebalance_date"])
    checked = 0
    for i in range(funds.LOOKBACK_MONTHS - 1, len(ends)):
        reb = ends[i]
        lo_date = ends[i - funds.LOOKBACK_MONTHS] if i >= funds.LOOKBACK_MONTHS else calendar[0]
        window = wide[(wide.index >= lo_date) & (wide.index <= reb)]
        sel = res[(res.rebalance_date == reb) & res.selected].sort_values("symbol")
        if sel.empty:
            continue
        syms = list(sel.symbol)
        C = np.cov(window[syms].to_numpy(float), rowvar=False, ddof=1).reshape(len(syms), len(syms))
        s = len(syms)
        lo = np.full(s, 0.0 if funds.LOWER * s > 1 else funds.LOWER)
        hi = np.full(s, 1.0 if funds.UPPER * s < 1 else funds.UPPER)
        best, _ = brute_min_variance(C, lo, hi)
        w = sel.weight.to_numpy(float)
        assert w @ C @ w == pytest.approx(best, rel=1e-6)
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("returns", ["identical", "constant", "few dates", "all constant"])
def test_max_diversification_of_singular_covariances(returns):
    rng = np.random.default_rng(5)
    for _ in range(40):
        X = rng.normal(size=(4 if returns == "few dates" else 60, 5)) * rng.uniform(0.001, 0.03, 5)
        if returns == "identical":
            X[:, 1] = X[:, 0]
        if returns == "constant":
            X[:, 0] = 0
        if returns == "all constant":
            X[:] = 0
        C = np.cov(X.T)
        w, ratio, ok = solvers.max_diversification(C)
        assert ok and w.min() >= 0 and abs(w.sum() - 1) < 1e-8
        if returns == "all constant":
            assert ratio is None
        elif returns == "few dates":
            assert ratio is None or ratio > 1
        else:
            best = brute_max_diversification(C, np.zeros(5), np.ones(5))[0]
            assert ratio == pytest.approx(best, rel=1e-6)
