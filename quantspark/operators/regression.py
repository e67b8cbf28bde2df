"""Ordinary least squares per group from aggregated sufficient statistics.

Spark sums X'X, X'y and y'y per group in one aggregation (partial sums per
partition, so any number of rows); a tiny ``applyInPandas`` step then solves
each group's normal equations and forms standard errors, t values and
two-sided p values from the Student t distribution.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERCEPT = "(Intercept)"


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    if not np.isfinite(t):
        return 0.0
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


#: Columns whose variation is smaller than this share of what it was, once the others are taken out, are dependent.
#: Rounding leaves about 1e-15.
DEPENDENT = 1e-12


def independent(products: np.ndarray, levels: np.ndarray) -> bool:
    """Whether centred columns are linearly independent, given their cross-products.

    Each column is scaled to its own size, so small units do not look like
    dependence. Then the column with most variation left is taken out of the
    others, again and again, until one has nothing left or all are used.
    ``levels`` holds the size of the columns before centring: a constant column
    varies by its rounding only.
    """
    sizes = np.diag(products)
    if (sizes <= (1e-13 * levels) ** 2).any():
        return False
    rest = products / np.sqrt(np.outer(sizes, sizes))
    for _ in range(len(rest)):
        k = int(np.argmax(np.diag(rest)))
        if rest[k, k] <= DEPENDENT:
            return False
        rest = np.delete(np.delete(rest - np.outer(rest[:, k], rest[k]) / rest[k, k], k, 0), k, 1)
    return True


def ols(df: DataFrame, keys: Sequence[str], y: str, xs: Sequence[str]) -> DataFrame:
    """Tidy OLS fit with an intercept per group over rows complete in y and xs.

    Two aggregate passes: the group means first (one small row per group,
    joined back by key), then sums of centred cross-products, so large
    regressor levels do not swamp their variation in the normal equations.
    Only those sums reach Python, one row per group. A group with no more rows
    than terms, or with linearly dependent regressors, has no estimates.

    Output: keys, term, n, estimate, std_error, t_value, p_value.
    """
    keys = list(keys)
    xs = list(xs)
    group = keys or ["_g"]
    rows = df.select(*keys, y, *xs).dropna(subset=[y] + xs)
    if not keys:
        rows = rows.withColumn("_g", F.lit(0))
    cols = [y] + xs
    means = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"),
                                     *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)])
    centred = rows.join(means, group).select(
        *group, "n", *[F.col(f"m_{i}") for i in range(len(cols))],
        *[(F.col(c) - F.col(f"m_{i}")).alias(f"c_{i}") for i, c in enumerate(cols)])
    k = len(cols)
    sums = []
    for i in range(k):
        for j in range(i, k):
            sums.append(F.sum(F.col(f"c_{i}") * F.col(f"c_{j}")).alias(f"s_{i}_{j}"))
    firsts = [F.first("n").alias("n")] + [F.first(f"m_{i}").alias(f"m_{i}") for i in range(k)]
    stats = centred.groupBy(*group).agg(*firsts, *sums)
    terms = [INTERCEPT] + xs
    types = dict(stats.dtypes)
    schema = ", ".join([f"{g} {types[g]}" for g in keys] + [
        "term string", "n bigint", "estimate double", "std_error double",
        "t_value double", "p_value double"])
    p = len(xs) + 1

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            n = int(row["n"])
            s = np.zeros((k, k))
            for i in range(k):
                for j in range(i, k):
                    s[i, j] = s[j, i] = row[f"s_{i}_{j}"]
            sxx, sxy, syy = s[1:, 1:], s[1:, 0], s[0, 0]
            mx, my = np.array([row[f"m_{i}"] for i in range(1, k)]), row["m_0"]
            dof = n - p
            if dof > 0 and independent(sxx, np.sqrt(n) * np.abs(mx)):
                slopes = np.linalg.solve(sxx, sxy)
                inv = np.linalg.inv(sxx)
                beta = np.concatenate([[my - mx @ slopes], slopes])
                sse = max(float(syy - 2 * slopes @ sxy + slopes @ sxx @ slopes), 0.0)
                s2 = sse / dof
                var = np.concatenate([[s2 * (1.0 / n + mx @ inv @ mx)], s2 * np.diag(inv)])
            else:
                beta, var = np.full(p, np.nan), np.full(p, np.nan)
            for i, term in enumerate(terms):
                se = math.sqrt(var[i]) if np.isfinite(var[i]) and var[i] >= 0 else np.nan
                tv = beta[i] / se if np.isfinite(se) and se > 0 else np.nan
                pv = t_two_sided_p(tv, dof) if np.isfinite(tv) else np.nan
                out.append([row[g] for g in keys] + [term, n, beta[i], se, tv, pv])
        return pd.DataFrame(out, columns=keys + ["term", "n", "estimate", "std_error",
                                                 "t_value", "p_value"])

    if keys:
        return stats.groupBy(*keys).applyInPandas(solve, schema)
    return stats.groupBy("_g").applyInPandas(lambda pdf: solve(pdf.drop(columns=["_g"])), schema)
