"""Monthly renewed allocations against a plain day-by-day version on small made-up price histories."""

import os
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from quantspark.operators.rebalancing import allocations
from quantspark.plans import funds

MEMBERS = {1: ["A", "B", "C"], 2: ["D"], 3: ["A", "SAME"], 4: ["B", "LATE"]}


def best_of_supports(covariance, direction, value):
    """The best long-only solution among those that each subset of members determines."""
    found = []
    for size in range(1, len(covariance) + 1):
        for chosen in map(list, combinations(range(len(covariance)), size)):
            part = np.linalg.solve(covariance[np.ix_(chosen, chosen)], direction[chosen])
            if (part > 0).all():
                weights = np.zeros(len(covariance))
                weights[chosen] = part / part.sum()
                found.append(weights)
    return min(found, key=value)


def plain_allocations(returns):
    covariance = np.atleast_2d(np.cov(returns.T))
    sigma, k = np.sqrt(np.diag(covariance)), len(covariance)
    parity = 1 / sigma
    for _ in range(2000):
        parity = np.sqrt(parity / (covariance @ parity))
    return {"equal": np.full(k, 1 / k),
            "min_variance": best_of_supports(covariance, np.ones(k), lambda w: w @ covariance @ w),
            "max_diversification": best_of_supports(
                covariance, sigma, lambda w: -(w @ sigma) / np.sqrt(w @ covariance @ w)),
            "risk_parity": parity / parity.sum()}


@pytest.fixture(scope="module")
def bars():
    rng = np.random.default_rng(3)
    days = [day for month in pd.date_range("2018-01-01", periods=16, freq="MS")
            for day in pd.bdate_range(month, periods=7)]
    market = rng.normal(0, 0.01, len(days))
    rows = []
    for symbol, share, noise in (("A", 1.5, 0.004), ("B", 0.7, 0.006), ("C", 0.1, 0.009), ("D", 1, 0.01)):
        prices = 100 * np.cumprod(1 + share * market + rng.normal(0, noise, len(days)))
        rows += [(symbol, day.date(), price) for day, price in zip(days, prices)]
    rows += [("LATE", day, price + 1) for symbol, day, price in rows if symbol == "C" and day.year == 2019]
    rows = [row for k, row in enumerate(rows) if k not in (30, 90, 130)]
    rows += [("SAME", day, 2 * price) for symbol, day, price in rows if symbol == "A"]
    rows[240] = (*rows[240][:2], None)
    return pd.DataFrame(rows + rows[50:60], columns=["symbol", "date", "adjusted"])


def expected(bars, symbols):
    prices = bars.drop_duplicates().sort_values(["symbol", "date"])
    prices["ret"] = prices["adjusted"] / prices.groupby("symbol")["adjusted"].shift() - 1
    panel = prices[prices["symbol"].isin(symbols)].pivot(index="date", columns="symbol", values="ret")
    complete = panel.dropna()
    ends = complete.index.to_series().groupby([pd.to_datetime(complete.index).to_period("M")]).max().tolist()
    targets = {end: plain_allocations(complete.loc[(ends[k - 12] if k >= 12 else complete.index[0]):end].to_numpy())
               for k, end in enumerate(ends) if k >= 11}
    out = {}
    for method in ("equal", "min_variance", "max_diversification", "risk_parity"):
        held, returns, turned = None, [], 0.0
        for day in panel.index[panel.index > ends[11]]:
            latest = max(end for end in ends[11:] if end < day)
            begin = targets[latest][method] if held is None or latest != since else held
            turned_today = 0.0 if held is None else np.abs(begin - held).sum()
            since, ret = latest, panel.loc[day].fillna(0).to_numpy()
            total = begin @ ret
            held = begin * (1 + ret) / (1 + total)
            turned += turned_today
            returns.append(total - turned_today * 0.003)
        wealth = np.cumprod(1 + np.array(returns))
        growth, spread = wealth[-1] ** (252 / len(wealth)) - 1, np.std(returns, ddof=1) * 252 ** 0.5
        falls = 1 - wealth / np.maximum(np.maximum.accumulate(wealth), 1)
        out[method] = (len(wealth), growth, spread, growth / spread, max(falls.max(), 0), turned)
    return out


def test_methods_compared_after_costs(spark, scratch_dir, bars):
    table = spark.createDataFrame(bars.astype(object).where(bars.notna(), None),
                                  "symbol string, date date, adjusted double").selectExpr("*", "adjusted as close")
    table.write.parquet(os.path.join(scratch_dir, "fund_bars.parquet"))
    spark.createDataFrame([(k, symbol, 0.0, None, 0.5) for k, symbols in MEMBERS.items() for symbol in symbols],
                          "portfolio_id long, symbol string, lower double, upper double, budget double") \
        .write.parquet(os.path.join(scratch_dir, "asset_bounds.parquet"))
    rows = {(r.portfolio_id, r.method): r[2:] for r in funds.compare_allocations(spark, scratch_dir).collect()}
    # Equal funds have no definite weights, and the late one has too short a history.
    wanted = {(k, method): values for k in (1, 2) for method, values in expected(bars, MEMBERS[k]).items()}
    assert rows.keys() == wanted.keys()
    for key, values in wanted.items():
        assert rows[key] == pytest.approx(values, rel=1e-5, abs=1e-9)


def test_no_weights_without_variance_or_history():
    moving = np.array([0.01, -0.02, 0.005, 0.0])
    assert allocations(np.column_stack([moving, np.zeros(4)])) == {}
    assert allocations(np.column_stack([moving, moving])) == {}
    assert allocations(moving[:1].reshape(1, 1)) == {}
