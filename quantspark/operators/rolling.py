"""Price statistics for every month-end at once.

Neighbouring windows of a year share most of their days. The days are cut where
a week ends and where any window begins or ends, so each window consists of
whole pieces. A piece is aggregated once per ticker, and every window that holds
it reuses the result: no return is copied per month-end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantspark.functions.columns import safe_div
from quantspark.operators.screens import nonzero


def month_end_windows(calendar: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """The windows of ``n`` dates up to each month-end, numbered from 1.

    Returns (window, as_of), and (date, week, since, until): the first and last
    window that hold the date. Only month-ends with an earlier date before their
    window count, since the first date of all has no return. Both tables are as
    small as the calendar.
    """
    by = Window.orderBy("date")
    before = Window.unboundedPreceding
    dates = calendar.select(
        "date", (F.row_number().over(by) > n).alias("full"),
        (F.trunc("date", "month") != F.coalesce(F.trunc(F.lead("date").over(by), "month"), F.lit("9999-01-01").cast("date")))
        .alias("is_end"))
    ends = F.count(F.when(F.col("full") & F.col("is_end"), 1))
    dates = dates.select(
        "date", F.date_trunc("week", "date").alias("week"), (F.col("full") & F.col("is_end")).alias("is_end"),
        (ends.over(by.rowsBetween(before, -1)) + 1).alias("since"),
        ends.over(by.rowsBetween(before, n - 1)).alias("until"))
    return (dates.where("is_end").select(F.col("since").alias("window"), F.col("date").alias("as_of")),
            dates.where("since <= until").select("date", "week", "since", "until"))


def month_end_statistics(returns: DataFrame, calendar: DataFrame, n: int) -> DataFrame:
    """Momentum and volatility over the last ``n`` dates at each month-end, per ticker.

    ``returns`` has a row for each ticker and calendar date. Output: as_of,
    ticker, momentum, volatility (daily, per year) and weekly_volatility; tickers
    with a missing return in the window are left out. A volatility of zero, that
    of a halted stock, is null.
    """
    windows, dates = month_end_windows(calendar, n)
    growth = 1.0 + F.col("ret")
    pieces = returns.join(F.broadcast(dates), "date").groupBy("ticker", "week", "since", "until").agg(
        F.count("ret").alias("n"), F.product(growth).alias("growth"), F.sum("ret").alias("total"),
        F.sum(F.col("ret") * F.col("ret")).alias("squares"), F.min("ret").alias("low"), F.max("ret").alias("high"))
    # Both groupings keep the tickers where they are, so nothing is shuffled again.
    sums = [F.sum(c).alias(c) for c in ("n", "total", "squares")] + [F.min("low").alias("low"), F.max("high").alias("high")]
    weeks = (pieces.withColumn("window", F.explode(F.sequence("since", "until")))
             .groupBy("ticker", "window", "week").agg(*sums, F.product("growth").alias("growth")))
    whole = (weeks.groupBy("ticker", "window")
             .agg(*sums, F.product("growth").alias("growth"), F.stddev_samp(F.col("growth") - 1.0).alias("weekly"))
             .where(F.col("n") == n))
    variance = F.greatest(F.col("squares") - F.col("total") * F.col("total") / n, F.lit(0.0)) / (n - 1)
    daily = F.when(F.col("low") < F.col("high"), F.sqrt(variance) * math.sqrt(252))
    return whole.join(F.broadcast(windows), "window").select(
        "as_of", "ticker", (F.col("growth") - 1.0).alias("momentum"), nonzero(daily).alias("volatility"),
        nonzero(F.col("weekly") * math.sqrt(52)).alias("weekly_volatility"))


def risk_adjusted(statistics: DataFrame) -> DataFrame:
    """Momentum per unit of volatility beside the other statistics."""
    return statistics.withColumn("risk_adjusted", safe_div("momentum", "volatility"))


def month_end_prices(panel: DataFrame, calendar: DataFrame, horizons: Sequence[int] = (60, 120, 252)) -> DataFrame:
    """Each stock's close at the last date of every month, and its return over the last dates up to it.

    ``panel`` carries closes forward over the whole calendar, so a stock that has
    a close ``n`` dates earlier has all returns in between, and their product is
    the ratio of the two closes. Months before a stock's first close are left out.
    """
    ends = calendar.groupBy(F.trunc("date", "month").alias("month")).agg(F.max("date").alias("date")).select("date")
    by = Window.partitionBy("ticker").orderBy("date")
    moved = [(F.try_divide(F.col("close"), F.lag("close", n).over(by)) - 1.0).alias(f"ret_{n}") for n in horizons]
    return (panel.select("ticker", "date", "close", *moved).join(F.broadcast(ends), "date")
            .where("close is not null").withColumnRenamed("date", "as_of"))
