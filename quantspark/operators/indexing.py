"""Cap-weighted indices and index tilts.

An index holds a bounded number of names (n largest by market cap), so its
windows run on at most n rows; the selection itself is a distributed top-n
(``orderBy().limit()``), not a global sort.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantspark.functions.columns import normal_cdf
from quantspark.functions.ranking import average_rank_nulls_trailing


def cap_weighted_index(securities: DataFrame, market: str = "MAIN", n: int = 200) -> DataFrame:
    """The n largest stocks of a market weighted by market cap (ties by ticker)."""
    order = [F.col("market_cap").desc(), F.col("ticker").asc()]
    chosen = (securities.where((F.col("market") == market) & F.col("market_cap").isNotNull())
              .select("ticker", "market_cap").orderBy(*order).limit(n))
    everything = Window.partitionBy()
    return chosen.select(
        "ticker", F.row_number().over(Window.orderBy(*order)).alias("position"), "market_cap",
        (F.col("market_cap") / F.sum("market_cap").over(everything)).alias("weight"))


def replicate(index: DataFrame, closes: DataFrame, capital: float = 1e8) -> DataFrame:
    """Whole-share orders for a fixed capital: floor(weight * capital / close)."""
    j = index.select("ticker", "weight").join(closes.select("ticker", "close"), "ticker", "left")
    amount = F.col("weight") * capital
    ok = F.col("close") > 0
    shares = F.when(ok, F.floor(amount / F.col("close"))).cast("bigint")
    return j.select("ticker", "weight", "close", amount.alias("amount"), shares.alias("shares"),
                    (shares * F.col("close")).alias("invested"))


def _with_pbr_rank(index: DataFrame, pbr: DataFrame) -> DataFrame:
    j = index.select("ticker", "weight").join(pbr.select("ticker", "pbr"), "ticker", "left")
    return j.withColumn("pbr_rank", average_rank_nulls_trailing(F.col("pbr"), "ticker"))


def enhanced_index(index: DataFrame, pbr: DataFrame, top: int = 100,
                   step: float = 0.0005) -> DataFrame:
    """Add ``step`` to the weight of the ``top`` cheapest names, take it from the rest."""
    j = _with_pbr_rank(index, pbr)
    raw = F.when(F.col("pbr_rank") <= top, F.col("weight") + step).otherwise(F.col("weight") - step)
    raw = F.greatest(raw, F.lit(0.0))
    j = j.withColumn("raw", raw)
    new = F.col("raw") / F.sum("raw").over(Window.partitionBy())
    return j.select("ticker", "weight", "pbr_rank", new.alias("new_weight")).withColumn(
        "active", F.col("new_weight") - F.col("weight"))


def factor_tilt(index: DataFrame, pbr: DataFrame) -> DataFrame:
    """Weight proportional to cap weight times Phi(-z) of the PBR rank."""
    j = _with_pbr_rank(index, pbr)
    everything = Window.partitionBy()
    distance = F.avg("pbr_rank").over(everything) - F.col("pbr_rank")
    spread = F.stddev_samp("pbr_rank").over(everything)
    z = F.when(spread == 0, 0.0).otherwise(F.try_divide(distance, spread))  # tied ranks tilt nothing
    j = j.withColumn("z", z).withColumn("raw", F.col("weight") * normal_cdf(F.col("z")))
    tilt = F.col("raw") / F.sum("raw").over(everything)
    return j.select("ticker", "weight", "pbr_rank", "z", tilt.alias("tilt_weight")).withColumn(
        "active", F.col("tilt_weight") - F.col("weight"))


def cap_active(weights: np.ndarray, bench: np.ndarray, cap: float, tol: float,
               max_iter: int) -> tuple[np.ndarray, int]:
    """Clip to bench +/- cap and renormalise until every deviation is within cap + tol."""
    w = weights.astype(float).copy()
    passes = 0
    while True:
        w = np.clip(w, bench - cap, bench + cap)
        w = w / w.sum()
        passes += 1
        if passes >= max_iter or np.max(np.abs(w - bench)) <= cap + tol:
            return w, passes


def cap_active_weights(tilt: DataFrame, cap: float = 0.005, tol: float = 1e-5,
                       max_iter: int = 100, group_col: str | None = None) -> DataFrame:
    """Limit each name's active weight; one grouped solve per portfolio.

    The loop runs inside ``applyInPandas`` so its iterations do not grow the
    query plan.  ``group_col`` names the portfolio key (a single index when
    omitted).
    """
    key = group_col or "_index"
    df = tilt if group_col else tilt.withColumn(key, F.lit(0))
    df = df.select(key, "ticker", F.col("weight").alias("bench"), F.col("tilt_weight").alias("w"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        w, passes = cap_active(pdf["w"].to_numpy(), pdf["bench"].to_numpy(), cap, tol, max_iter)
        return pd.DataFrame({key: pdf[key], "ticker": pdf["ticker"], "bench": pdf["bench"],
                             "weight": w, "active": w - pdf["bench"].to_numpy(),
                             "iterations": passes})

    schema = (f"{key} {dict(df.dtypes)[key]}, ticker string, bench double, weight double, "
              "active double, iterations int")
    out = df.groupBy(key).applyInPandas(solve, schema)
    return out if group_col else out.drop(key)
