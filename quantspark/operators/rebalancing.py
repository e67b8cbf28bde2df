"""Weights renewed every month from the trailing year's returns, by several methods at once.

A month's returns are gathered once per portfolio, as one array of days times
members. The window of a month-end is the arrays of its last months, so no
return is joined to the windows that it belongs to. Windows are solved where
they are made: they overlap, so moving them would move each return many times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantspark.operators import solvers
from quantspark.operators.covariance import complete_dates

#: Below this smallest eigenvalue of the correlations the weights are not determined.
LEAST_EIGENVALUE = 1e-8


def allocations(returns: np.ndarray) -> dict[str, np.ndarray]:
    """Weights by method for returns of (days, members); none if the members do not determine them."""
    k = returns.shape[1]
    if len(returns) < 2 or (returns.min(axis=0) == returns.max(axis=0)).any():
        return {}
    covariance = np.cov(returns, rowvar=False).reshape(k, k)
    volatility = np.sqrt(np.diag(covariance))
    if not np.linalg.eigvalsh(covariance / np.outer(volatility, volatility))[0] >= LEAST_EIGENVALUE:
        return {}
    return {"equal": np.full(k, 1 / k), "min_variance": solvers.min_variance(covariance)[0],
            "max_diversification": solvers.max_diversification(covariance)[0],
            "risk_parity": solvers.risk_budget(covariance, np.ones(k))[0]}


def renewed_allocations(returns: DataFrame, members: DataFrame, months: int = 12) -> DataFrame:
    """(portfolio_id, method, rebalance_date, symbol, weight) at each month-end with ``months`` months of history.

    ``returns`` is (symbol, date, ret), ``members`` (portfolio_id, symbol). Only
    dates on which all members have a return count; a month ends on its last
    such date. The window also holds the month-end before its first month.
    """
    tasks = int(returns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    monthly = (complete_dates(returns, members, ["portfolio_id"]).repartition(tasks, "portfolio_id")
               .groupBy("portfolio_id", F.trunc("date", "month").alias("month"))
               .agg(F.max("date").alias("rebalance_date"), F.array_sort(F.collect_set("symbol")).alias("symbols"),
                    F.array_sort(F.collect_list(F.struct("date", "symbol", "ret")))["ret"].alias("rets")))
    by = Window.partitionBy("portfolio_id").orderBy("month")
    size = F.size("symbols")
    last_day = F.slice(F.lag("rets", months).over(by), -size, size)
    windows = monthly.select(
        "portfolio_id", "rebalance_date", "symbols", F.row_number().over(by).alias("number"),
        F.concat(F.coalesce(last_day, F.array().cast("array<double>")),
                 F.flatten(F.collect_list("rets").over(by.rowsBetween(1 - months, 0)))).alias("rets")
    ).where(F.col("number") >= months).drop("number")

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(row.portfolio_id, method, row.rebalance_date, symbol, weight)
                    for row in batch.itertuples()
                    for method, weights in allocations(np.reshape(row.rets, (-1, len(row.symbols)))).items()
                    for symbol, weight in zip(row.symbols, weights, strict=True)]
            yield pd.DataFrame(rows, columns=["portfolio_id", "method", "rebalance_date", "symbol", "weight"])

    return windows.mapInPandas(
        solve, f"portfolio_id {members.schema['portfolio_id'].dataType.simpleString()}, method string, "
               "rebalance_date date, symbol string, weight double")
