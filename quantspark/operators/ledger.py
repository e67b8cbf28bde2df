"""Backtests of selections that change from one rebalance to the next.

Only what is held has rows: a symbol enters the ledger when its portfolio buys
it and leaves it at the next rebalance. Between rebalances positions drift, which
has a closed form: running products per holding, sums per date. Trading happens
on the first date of a segment, where what was held flows out and the targets
flow in, so turnover needs one row per holding, not per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantspark.operators.backtest import FEE
from quantspark.session import checkpoint_root


def segments(rebalances: DataFrame, calendar: DataFrame) -> DataFrame:
    """The dates on which each rebalance (portfolio_id, rebalance_date) is in force.

    Targets apply from the calendar date after the rebalance until the next ones
    do. Of several rebalances before one date, the last applies. Output:
    portfolio_id, rebalance_date, previous (the rebalance before) and dates.
    """
    dates = calendar.agg(F.sort_array(F.collect_list("date"))).scalar()
    by = Window.partitionBy("portfolio_id").orderBy("rebalance_date")
    later = rebalances.withColumn("dates", dates).withColumn(
        "dates", F.filter("dates", lambda d: d > F.col("rebalance_date")))
    # A rebalance that another one follows before any date never applies.
    due = (later.where("size(dates) > 0")
           .withColumn("replaced", F.lead(F.array_min("dates")).over(by) == F.array_min("dates"))
           .where("replaced is null or not replaced")
           .withColumns({"next": F.lead(F.array_min("dates")).over(by), "previous": F.lag("rebalance_date").over(by)}))
    inside = F.filter("dates", lambda d: F.col("next").isNull() | (d < F.col("next")))
    return due.select("portfolio_id", "rebalance_date", "previous", inside.alias("dates"))


def held_returns(targets: DataFrame, returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily return and two-sided turnover of portfolios that hold dated targets and let them drift.

    ``targets`` is (portfolio_id, rebalance_date, symbol, weight); what weights
    leave of 1 is cash. ``returns`` is (symbol, date, ret), a missing one counts as
    0. Output: portfolio_id, date, ret, turnover. Turnover is 0 on the first date.
    """
    spans = segments(targets.select("portfolio_id", "rebalance_date").distinct(), calendar)
    key = ["portfolio_id", "rebalance_date"]
    days = (targets.join(spans, key)
            .select(*key, "symbol", "weight", F.array_max("dates").alias("end"), F.explode("dates").alias("date"))
            .join(returns.select("symbol", "date", "ret"), ["symbol", "date"], "left"))
    grown = F.product(1.0 + F.coalesce("ret", F.lit(0.0))).over(
        Window.partitionBy(*key, "symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    # The holdings are few rows from a large table of returns, and are read three times below.
    checkpoint_root(targets.sparkSession)
    days = days.withColumn("value", F.col("weight") * grown).drop("ret").checkpoint(eager=True)
    wealth = days.groupBy(*key, "date").agg((1.0 - F.sum("weight") + F.sum("value")).alias("wealth"))
    before = F.lag("wealth", 1, 1.0).over(Window.partitionBy(*key).orderBy("date"))
    daily = wealth.withColumn("ret", F.try_divide("wealth", before) - 1.0)

    sold = (days.where("date = end").join(wealth, [*key, "date"])
            .select("portfolio_id", F.col("rebalance_date").alias("previous"), "symbol",
                    (-F.try_divide("value", "wealth")).alias("weight"))
            .join(spans.select(*key, "previous"), ["portfolio_id", "previous"]))
    traded = (targets.select(*key, "symbol", "weight").unionByName(sold.select(*key, "symbol", "weight"))
              .groupBy(*key, "symbol").agg(F.abs(F.sum("weight")).alias("traded"))
              .groupBy(*key).agg(F.sum("traded").alias("traded")))
    first = (spans.where("previous is not null").select(*key, F.array_min("dates").alias("date"))
             .join(traded, key).select("portfolio_id", "date", "traded"))
    return daily.join(first, ["portfolio_id", "date"], "left").select(
        "portfolio_id", "date", "ret", F.coalesce("traded", F.lit(0.0)).alias("turnover"))


def after_costs(daily: DataFrame, fee: float = FEE) -> DataFrame:
    """Adds net_ret, the return less turnover times fee, and its running wealth."""
    run = Window.partitionBy("portfolio_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumn("net_ret", F.col("ret") - F.col("turnover") * fee)
            .withColumn("net_wealth", F.product(1.0 + F.col("net_ret")).over(run)))
