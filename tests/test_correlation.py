"""Pairwise correlations and regressions on small made-up series."""

import datetime as dt
import random
import re

import numpy as np
import pandas as pd
import pytest

from quantspark.operators import correlation
from quantspark.operators.regression import ols


@pytest.mark.parametrize("block", [3, 256])
def test_pairs_with_gaps_equal_pandas(spark, monkeypatch, block):
    monkeypatch.setattr(correlation, "BLOCK", block)
    rng = random.Random(1)
    days = [d.date() for d in pd.bdate_range("2018-11-01", periods=90)]
    table = {s: {d: rng.gauss(0, 0.01) for d in days if rng.random() < 0.7} for s in ("a", "B", "c", "d", "é")}
    table["flat"] = dict.fromkeys(days, 0.1)
    # Constant where it meets the others, not elsewhere.
    table["part"] = {days[0]: 0.5} | {d: 0.3 for d in days[1:]}
    table["a"].pop(days[0], None)
    table["early"], table["none"] = {dt.date(2001, 1, 1): 0.1}, {}
    table["twice"] = {days[5]: 0.1, days[6]: 0.2}
    rows = [(s, d, r) for s, values in table.items() for d, r in values.items()] + [("none", days[0], None)]
    returns = spark.createDataFrame(rows, "symbol string, date date, ret double")
    found = {(r.symbol_i, r.symbol_j): (r.n, r["corr"])
             for r in correlation.pairwise_correlations(returns, returns).collect()}
    assert len(found) == len(table) * (len(table) - 1) // 2
    for (a, b), (n, corr) in found.items():
        assert a < b
        both = pd.DataFrame({"x": table[a], "y": table[b]}).dropna()
        assert n == len(both)
        if n < 2 or both.x.nunique() < 2 or both.y.nunique() < 2:
            assert corr is None
        else:
            assert corr == pytest.approx(np.corrcoef(both.x, both.y)[0, 1], abs=1e-9)


def test_tasks_follow_the_number_of_block_pairs(spark, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK", 1)
    returns = spark.createDataFrame([(s, dt.date(2019, 1, 2), 0.1) for s in "abc"], "symbol string, date date, ret double")
    plan = correlation.pairwise_correlations(returns, returns)._jdf.queryExecution().toString()
    assert re.search(r"hashpartitioning\(low#\w+, high#\w+, 24\)", plan)


def test_dependent_regressors_have_no_estimates(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 2)) * 1e-9
    groups = {"plain": np.c_[x, rng.normal(size=40)], "sum": np.c_[x, x.sum(axis=1) * 3],
              "constant": np.c_[x, np.full(40, 0.1)], "few": np.c_[x, rng.normal(size=40)][:4]}
    rows = [(name, float(r @ [1e9, 2e9, 3.0] + rng.normal()), *map(float, r)) for name, table in groups.items() for r in table]
    fit = ols(spark.createDataFrame(rows, "g string, y double, a double, b double, c double"), ["g"], "y", ["a", "b", "c"])
    found = fit.toPandas()
    assert found[found.g != "plain"][["estimate", "std_error", "t_value", "p_value"]].isna().all(axis=None)
    assert found.groupby("g").n.first().to_dict() == {"plain": 40, "sum": 40, "constant": 40, "few": 4}
    plain = found[found.g == "plain"].set_index("term").estimate
    y = np.array([r[1] for r in rows if r[0] == "plain"])
    exact = np.linalg.lstsq(np.c_[np.ones(40), groups["plain"] / [1e-9, 1e-9, 1]], y, rcond=None)[0] / [1, 1e-9, 1e-9, 1]
    assert plain[["(Intercept)", "a", "b", "c"]].tolist() == pytest.approx(exact.tolist())
