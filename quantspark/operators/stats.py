"""Descriptive statistics as tables: regression fits, histograms, densities,
box-plot summaries, exact quantiles and correlation matrices.

All are Spark aggregates.  Exact quantiles (``percentile``) hold one group's
values in memory, which suits cross sections of a listing; per-date return
distributions use the mergeable ``percentile_approx`` sketch instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantspark.functions.ranking import average_rank


def simple_regression(df: DataFrame, keys: Sequence[str], y: str, x: str,
                      present: str | None = None) -> DataFrame:
    """OLS of y on x with an intercept per group, from ``regr_*`` aggregates.

    Rows where y or x is NULL are skipped.  Returns keys, n, slope,
    intercept, slope_se, intercept_se, r2 (plus ``present``, the count of
    non-NULL values of that column, when given).  Slope and intercept are
    NULL when x has no variance; standard errors need n >= 3.
    """
    yc, xc = F.col(y), F.col(x)
    extra = [F.count(F.col(present)).alias("present")] if present else []
    stats = df.groupBy(*keys).agg(
        *extra,
        F.regr_count(yc, xc).alias("n"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_syy(yc, xc).alias("syy"),
        F.regr_sxy(yc, xc).alias("sxy"),
        F.regr_avgx(yc, xc).alias("avgx"),
        F.regr_avgy(yc, xc).alias("avgy"))
    has_var = F.col("sxx") > 0
    slope = F.when(has_var, F.col("sxy") / F.col("sxx"))
    out = stats.withColumn("slope", slope).withColumn(
        "intercept", F.when(has_var, F.col("avgy") - F.col("slope") * F.col("avgx")))
    sse = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    s2 = F.when((F.col("n") >= 3) & has_var, sse / (F.col("n") - 2))
    out = out.withColumn("s2", s2)
    return out.select(
        *keys, *(["present"] if present else []),
        F.col("n").cast("bigint").alias("n"), "slope", "intercept",
        F.sqrt(F.col("s2") / F.col("sxx")).alias("slope_se"),
        F.sqrt(F.col("s2") * (1.0 / F.col("n") + F.col("avgx") * F.col("avgx") / F.col("sxx")))
        .alias("intercept_se"),
        F.when(has_var & (F.col("syy") > 0),
               F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"))


def histogram(df: DataFrame, value: str, width: float) -> DataFrame:
    """Counts and densities in right-closed bins centred on multiples of ``width``."""
    vals = df.select(F.col(value).alias("x")).where(F.col("x").isNotNull())
    total = vals.agg(F.count("x")).scalar()
    k = F.ceil(F.col("x") / width - 0.5)
    bins = vals.groupBy(k.alias("k")).agg(F.count("x").alias("count"))
    center = F.col("k") * width
    return bins.select(center.alias("center"), (center - width / 2).alias("lower"),
                       (center + width / 2).alias("upper"), "count",
                       (F.col("count") / (total * width)).alias("density"))


def kernel_density(df: DataFrame, value: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid from min to max.

    Bandwidth is Silverman's rule, 0.9 * min(sd, IQR / 1.34) * n^(-1/5),
    falling back to sd when the IQR is 0.  Each value adds its kernel to
    every grid point; the sums are partially aggregated per partition, so
    the shuffle carries ``points`` rows per partition whatever the input size.
    """
    vals = df.select(F.col(value).alias("x")).where(F.col("x").isNotNull())
    stats = vals.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("sd"),
                     F.min("x").alias("lo"), F.max("x").alias("hi"),
                     F.percentile("x", 0.25).alias("q1"), F.percentile("x", 0.75).alias("q3"))
    spread = F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / 1.34)
    spread = F.when(spread > 0, spread).otherwise(F.col("sd"))
    params = stats.select(F.struct("n", "lo", "hi",
                                   (0.9 * spread * F.pow(F.col("n"), -0.2)).alias("h"))).scalar()
    n, lo, hi, h = (params.getField(c) for c in ("n", "lo", "hi", "h"))
    step = (hi - lo) / (points - 1)
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i0")
    spread_rows = vals.select("x", grid)
    g = lo + F.col("i0") * step
    u = F.try_divide(g - F.col("x"), h)  # no spread, no density: equal values give nulls
    kern = F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi)
    sums = spread_rows.groupBy("i0").agg(F.sum(kern).alias("s"))
    return sums.select((F.col("i0") + 1).cast("int").alias("i"),
                       (lo + F.col("i0") * step).alias("x"),
                       F.try_divide(F.col("s"), n * h).alias("density"))


def box_summary(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group (NULL group included).

    Quartiles are attached to every row with a window per group, then one
    aggregate per group finds the whiskers and counts the outliers, so the
    values shuffle once and are never joined back to themselves.
    """
    vals = df.select(F.col(group).alias("g"), F.col(value).alias("v")).where(F.col("v").isNotNull())
    w = Window.partitionBy("g")
    q = F.percentile("v", [0.25, 0.5, 0.75]).over(w)
    rows = vals.withColumn("q", q)
    q1, q3 = F.col("q")[0], F.col("q")[2]
    lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    v = F.col("v")
    rows = rows.withColumn("inside", (v >= lo_f) & (v <= hi_f))
    out = rows.groupBy("g").agg(
        F.count("v").alias("n"), F.first("q").alias("q"),
        F.min(F.when(v >= lo_f, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_f, v)).alias("upper_whisker"),
        F.count(F.when(~F.col("inside"), 1)).alias("n_outliers"))
    return out.select(F.col("g").alias(group), "n", F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
                      "lower_whisker", "upper_whisker", "n_outliers")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles (position (N - 1) p + 1), one row per p."""
    q = df.agg(F.percentile(F.col(value), list(probs)).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]), F.col("q"))
    return q.select(F.inline(pairs)).toDF("p", "value")


def pearson_matrix(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows complete in all columns.

    ``covar_samp / (sd * sd)`` with ``try_divide``, so a constant column
    gives NULL instead of an error.
    """
    names = list(names or cols)
    complete = df.select(*cols).dropna()
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            corr = F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))
            aggs.append(corr.alias(f"c_{i}_{j}"))
    wide = complete.agg(*aggs)
    cells = []
    for i in range(len(cols)):
        for j in range(len(cols)):
            lo, hi = min(i, j), max(i, j)
            cells.append(F.struct(F.lit(names[i]).alias("x"), F.lit(names[j]).alias("y"),
                                  F.col(f"c_{lo}_{hi}").alias("corr")))
    return wide.select(F.inline(F.array(*cells)))


def spearman(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rank correlation: average ranks over rows complete in both, then Pearson."""
    both = df.select(a, b).dropna()
    ranked = both.select(average_rank(F.col(a)).alias("ra"), average_rank(F.col(b)).alias("rb"))
    return ranked.agg(F.count(F.lit(1)).alias("n"),
                      F.try_divide(F.covar_samp("ra", "rb"),
                                   F.stddev_samp("ra") * F.stddev_samp("rb")).alias("rho"))
