"""Portfolio construction as grouped solves.

Spark aggregates each group's covariance (``covariance.grouped_covariance``),
attaches the per-asset bounds and budgets, and ``applyInPandas`` solves
every group at once with :mod:`quantspark.operators.solvers`.  A group holds
k^2 covariance rows for k assets, so it stays small however long the return
history is.  Every group reports a ``status`` instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantspark.operators import solvers

METHODS = ("min_variance", "min_variance_bounded", "max_diversification",
           "max_diversification_bounded", "risk_parity", "risk_budget")


def _matrix(pdf: pd.DataFrame, syms: list[str]):
    idx = {s: i for i, s in enumerate(syms)}
    C = np.full((len(syms), len(syms)), np.nan)
    for a, b, v in zip(pdf["symbol_i"], pdf["symbol_j"], pdf["cov"]):
        if a in idx and b in idx and v is not None and not pd.isna(v):
            C[idx[a], idx[b]] = v
    return C


def _solve_one(pdf: pd.DataFrame, method: str) -> dict:
    per = pdf.drop_duplicates("symbol").sort_values("symbol")
    syms = list(per["symbol"])
    k = len(syms)
    lower = per["lower"].fillna(0.0).to_numpy(float)
    upper = per["upper"].fillna(1.0).to_numpy(float)
    budget = per["budget"].to_numpy(float)
    out = {"symbol": syms, "weight": [None] * k, "variance": None, "ratio": None,
           "contribution": [None] * k, "status": "ok"}
    bounded = method.endswith("_bounded")
    if bounded and not solvers.box_feasible(lower, upper):
        out["status"] = "infeasible"
        return out
    if method == "risk_budget" and (np.isnan(budget).any() or (budget <= 0).any()):
        out["status"] = "invalid"
        return out
    C = _matrix(pdf, syms)
    if np.isnan(C).any():
        out["status"] = "insufficient"
        return out
    if method in ("risk_parity", "risk_budget") and (np.diag(C) <= 0).any():
        out["status"] = "insufficient"
        return out
    if not bounded:
        lower, upper = np.zeros(k), np.ones(k)
    if method.startswith("min_variance"):
        w, ok = solvers.min_variance(C, lower, upper)
    elif method.startswith("max_diversification"):
        w, ratio, ok = solvers.max_diversification(C, lower, upper)
        out["ratio"] = ratio
    else:
        b = np.full(k, 1.0 / k) if method == "risk_parity" else budget
        w, ok = solvers.risk_budget(C, b)
    out["weight"] = list(w)
    out["variance"] = float(w @ C @ w)
    out["contribution"] = list(solvers.risk_contributions(C, w))
    if not ok:
        out["status"] = "not_converged"
    return out


SOLVE_COLUMNS = ["symbol", "budget", "weight", "variance", "ratio", "contribution", "status"]


def solve_groups(cov: DataFrame, assets: DataFrame, keys: Sequence[str], method: str) -> DataFrame:
    """Solve ``method`` for every group.

    ``cov`` is (*keys, symbol_i, symbol_j, n, cov); ``assets`` is
    (*keys, symbol[, lower, upper, budget]).  Output: keys, symbol, budget,
    weight, variance, ratio, contribution, status.
    """
    if method not in METHODS:
        raise ValueError(f"unknown method {method}")
    keys = list(keys)
    for c in ("lower", "upper", "budget"):
        if c not in assets.columns:
            assets = assets.withColumn(c, F.lit(None).cast("double"))
    a = assets.select(*keys, "symbol", "lower", "upper", "budget")
    rows = a.join(cov.withColumnRenamed("symbol_i", "symbol"), keys + ["symbol"], "left") \
        .withColumn("symbol_i", F.col("symbol"))
    rows = rows.select(*keys, "symbol", "symbol_i", "symbol_j", "cov", "lower", "upper", "budget")
    types = dict(rows.dtypes)
    schema = ", ".join([f"{k} {types[k]}" for k in keys] + [
        "symbol string", "budget double", "weight double", "variance double", "ratio double",
        "contribution double", "status string"])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        res = _solve_one(pdf, method)
        per = pdf.drop_duplicates("symbol").sort_values("symbol")
        frame = pd.DataFrame({
            "symbol": res["symbol"],
            "budget": per["budget"].to_numpy(float),
            "weight": pd.array(res["weight"], dtype="Float64").astype(float),
            "variance": res["variance"], "ratio": res["ratio"],
            "contribution": pd.array(res["contribution"], dtype="Float64").astype(float),
            "status": res["status"]})
        for k in keys:
            frame.insert(0, k, pdf[k].iloc[0])
        return frame[keys + SOLVE_COLUMNS]

    return rows.groupBy(*keys).applyInPandas(solve, schema)


def risk_contribution(weights: DataFrame, cov: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each asset's share of portfolio variance, w_i (Cw)_i / w'Cw, in Spark.

    ``weights`` is (*keys, symbol, weight).  NULL for the whole group when
    the covariance is incomplete or w'Cw is 0.
    """
    keys = list(keys)
    wj = weights.select(*keys, F.col("symbol").alias("symbol_j"), F.col("weight").alias("wj"))
    cw = (cov.join(wj, keys + ["symbol_j"])
          .groupBy(*keys, "symbol_i")
          .agg(F.sum(F.col("cov") * F.col("wj")).alias("cw"),
               F.count(F.when(F.col("cov").isNull(), 1)).alias("missing")))
    j = weights.join(cw.withColumnRenamed("symbol_i", "symbol"), keys + ["symbol"], "left")
    g = Window.partitionBy(*keys)
    part = F.col("weight") * F.col("cw")
    total = F.sum(part).over(g)
    bad = (F.sum(F.coalesce(F.col("missing"), F.lit(1))).over(g) > 0) | (F.count(F.col("cw")).over(g)
                                                                         < F.count(F.lit(1)).over(g))
    contrib = F.when(~bad, F.try_divide(part, total))
    return j.select(*keys, "symbol", "weight", contrib.alias("contribution"))
