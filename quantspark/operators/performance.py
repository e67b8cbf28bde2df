"""Return, risk and drawdown statistics of return series.

Input is a long table (key columns, date, r).  Running quantities (wealth,
drawdown, rolling returns) are ordered windows per series; summaries are one
``groupBy`` per series.  ``scale`` is the number of periods per year.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)


def performance_curve(returns: DataFrame, keys: Sequence[str], r: str = "r") -> DataFrame:
    """Wealth W = running prod(1 + r), cumulative = W - 1 and drawdown.

    drawdown = W / max(1, running max of W) - 1, so a loss in the first
    period already counts as a drawdown.
    """
    w = _running(keys)
    wealth = F.product(1.0 + F.col(r)).over(w)
    out = returns.withColumn("wealth", wealth)
    peak = F.greatest(F.lit(1.0), F.max("wealth").over(w))
    return (out.withColumn("cumulative", F.col("wealth") - 1.0)
            .withColumn("drawdown", F.col("wealth") / peak - 1.0))


def summary(returns: DataFrame, keys: Sequence[str], scale: int, r: str = "r",
            rf: str | None = None) -> DataFrame:
    """Cumulative, annualised arithmetic and geometric return, volatility,
    Sharpe, maximum drawdown and Calmar per series.

    Sharpe is the annualised geometric return of r - rf over the annualised
    volatility of r.  Ratios with a zero or NULL denominator are NULL.
    """
    keys = list(keys)
    curve = performance_curve(returns, keys, r)
    excess = F.col(r) - (F.col(rf) if rf else F.lit(0.0))
    agg = curve.groupBy(*keys).agg(
        F.count(F.col(r)).alias("n"),
        F.product(1.0 + F.col(r)).alias("g"),
        F.product(1.0 + excess).alias("g_ex"),
        F.avg(F.col(r)).alias("mean"),
        F.stddev_samp(F.col(r)).alias("sd"),
        F.min("drawdown").alias("min_dd"))
    n = F.col("n")
    ann_geo = F.pow(F.col("g"), F.lit(float(scale)) / n) - 1.0
    ann_geo_ex = F.pow(F.col("g_ex"), F.lit(float(scale)) / n) - 1.0
    ann_vol = F.col("sd") * math.sqrt(scale)
    out = agg.select(
        *keys, n.cast("bigint").alias("n"), (F.col("g") - 1.0).alias("cumulative"),
        (F.col("mean") * scale).alias("ann_arith"), ann_geo.alias("ann_geo"),
        ann_vol.alias("ann_vol"), ann_geo_ex.alias("ann_geo_ex"),
        (-F.least(F.col("min_dd"), F.lit(0.0))).alias("max_drawdown"))
    return out.select(
        *keys, "n", "cumulative", "ann_arith", "ann_geo", "ann_vol",
        F.try_divide(F.col("ann_geo_ex"), F.col("ann_vol")).alias("sharpe"),
        "max_drawdown",
        F.try_divide(F.col("ann_geo"), F.col("max_drawdown")).alias("calmar"))


def period_returns(returns: DataFrame, keys: Sequence[str], unit: str, r: str = "r") -> DataFrame:
    """Compound returns by calendar ``unit`` ('week', 'month', 'year'), dated at
    the period's last observation; NULL returns are skipped."""
    period = F.date_trunc(unit, F.col("date")).alias("period")
    return (returns.where(F.col(r).isNotNull()).groupBy(*keys, period)
            .agg(F.max("date").alias("date"), F.count(F.col(r)).alias("n"),
                 (F.product(1.0 + F.col(r)) - 1.0).alias("ret")))


def win_rate(returns: DataFrame, keys: Sequence[str], r: str = "r", mar: float = 0.0) -> DataFrame:
    """Share of periods with a return strictly above ``mar``."""
    return returns.groupBy(*keys).agg(
        F.count(F.col(r)).alias("n"),
        F.avg((F.col(r) > mar).cast("double")).alias("win_rate"))


def rolling_returns(returns: DataFrame, keys: Sequence[str], windows: Sequence[int],
                    scale: int = 12, r: str = "r") -> DataFrame:
    """Trailing annualised return over the last n periods, full windows only."""
    out = None
    for n in windows:
        w = Window.partitionBy(*keys).orderBy("date").rowsBetween(1 - n, 0)
        rolled = (returns.select(*keys, "date",
                                 F.product(1.0 + F.col(r)).over(w).alias("g"),
                                 F.count(F.lit(1)).over(w).alias("c"))
                  .where(F.col("c") == n)
                  .select(*keys, F.lit(n).alias("months"), "date",
                          (F.pow(F.col("g"), F.lit(scale / n)) - 1.0).alias("ret")))
        out = rolled if out is None else out.unionByName(rolled)
    return out


def _months(start: str, end: Column) -> Column:
    """Calendar months from ``start`` to ``end``, both included."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start) + 1).cast("int")


def drawdown_episodes(curve: DataFrame, keys: Sequence[str], top: int = 5) -> DataFrame:
    """Drawdown episodes: maximal runs of negative drawdown (gaps and islands).

    start is the first negative date, trough the date of the deepest point
    (earliest if tied), end the first date after the run (NULL while open).
    length counts the calendar months from start to end inclusive (to the last
    date when open), to_trough those from start to trough; a month without a
    row counts too.  The ``top`` deepest episodes
    per series are kept, ties by earlier start.
    """
    keys = list(keys)
    ordered = Window.partitionBy(*keys).orderBy("date")
    neg = F.col("drawdown") < 0
    c = (curve.withColumn("neg", neg)
         .withColumn("next_date", F.lead("date").over(ordered))
         .withColumn("starts", (F.col("neg") & ~F.coalesce(F.lag("neg").over(ordered), F.lit(False)))
                     .cast("int")))
    c = c.withColumn("episode", F.sum("starts").over(_running(keys))).where("neg")
    low = F.min(F.struct("drawdown", "date")).over(Window.partitionBy(*keys, "episode"))
    c = c.withColumn("low", low)
    eps = c.groupBy(*keys, "episode").agg(
        F.min("date").alias("start"),
        F.first("low").alias("low"),
        F.max_by("next_date", "date").alias("end"),
        F.max("date").alias("last"))
    eps = eps.select(*keys, "start", F.col("low.date").alias("trough"), "end",
                     F.col("low.drawdown").alias("depth"),
                     _months("start", F.coalesce("end", "last")).alias("length"),
                     _months("start", F.col("low.date")).alias("to_trough"))
    eps = eps.withColumn("recovery", F.when(F.col("end").isNotNull(),
                                            F.col("length") - F.col("to_trough")).cast("int"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("depth", "start"))
    return eps.withColumn("rank", rank).where(F.col("rank") <= top)
