"""Backtests of dated target weights with drift between rebalances.

Weights dated d take effect from the portfolio's first date after d and
hold until the next effect date: a *segment*.  Within a segment the daily
recursion of a buy-and-hold portfolio has a closed form,

    G_i(t) = prod (1 + r_i) from the segment start to t
    V(t)   = (1 - sum w) + sum w_i G_i(t)          (V = 1 just before the start)
    ret(t) = V(t) / V(t-1) - 1
    bop_i  = w_i G_i(t-1) / V(t-1),   eop_i = w_i G_i(t) / V(t)

so the whole backtest is running products over windows keyed by
(portfolio, segment, symbol) and sums per (portfolio, date): no loop over
days and no Python.  Many portfolios run in one job, dealt out by segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEE = 0.003

#: Daily positions that one task works on.
POSITION_ROWS = 1 << 18


def clean_targets(targets: DataFrame) -> DataFrame:
    """Targets with exact repeats collapsed and a NULL weight read as 0."""
    return (targets.select("portfolio_id", "rebalance_date", "symbol",
                           F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"))
            .groupBy("portfolio_id", "rebalance_date", "symbol").agg(F.max("weight").alias("weight")))


def full_schedule(targets: DataFrame) -> DataFrame:
    """Every rebalance with every symbol the portfolio ever holds (absent = 0).

    Output (portfolio_id, segment, after, until, symbol, w): the weights hold on
    the dates after ``after`` up to ``until``, the next rebalance (NULL: no end).
    """
    syms = targets.select("portfolio_id", "symbol").distinct()
    following = F.lead("rebalance_date").over(Window.partitionBy("portfolio_id").orderBy("rebalance_date"))
    dates = targets.select("portfolio_id", "rebalance_date").distinct().withColumn("until", following)
    grid = dates.join(syms, "portfolio_id")
    return grid.join(targets, ["portfolio_id", "rebalance_date", "symbol"], "left").select(
        "portfolio_id", F.col("rebalance_date").alias("segment"), F.col("rebalance_date").alias("after"), "until",
        "symbol", F.coalesce(F.col("weight"), F.lit(0.0)).alias("w"))


def simulate(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run the closed-form recursion.

    ``positions`` is (portfolio_id, segment, date, symbol, w, r) with r
    already 0 where missing.  Returns (daily, by_asset): daily is
    (portfolio_id, date, ret, wealth); by_asset is (portfolio_id, segment, date,
    symbol, bop, eop, contribution).  A segment needs no other one, so positions
    that are dealt out by segment are not shuffled again.
    """
    by_date = Window.partitionBy("portfolio_id", "segment", "symbol").orderBy("date")
    p = positions.withColumn("G", F.product(1.0 + F.col("r")).over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    p = p.withColumn("G_prev", F.coalesce(F.lag("G").over(by_date), F.lit(1.0)))
    per_date = p.groupBy("portfolio_id", "segment", "date").agg(
        (1.0 - F.sum("w") + F.sum(F.col("w") * F.col("G"))).alias("V"),
        (1.0 - F.sum("w") + F.sum(F.col("w") * F.col("G_prev"))).alias("V_prev"))
    per_date = per_date.withColumn("ret", F.try_divide("V", "V_prev") - 1.0)
    run = (Window.partitionBy("portfolio_id").orderBy("date")
           .rowsBetween(Window.unboundedPreceding, 0))
    daily = per_date.withColumn("wealth", F.product(1.0 + F.col("ret")).over(run))
    on_date = Window.partitionBy("portfolio_id", "segment", "date")
    cash = 1.0 - F.sum("w").over(on_date)
    j = p.withColumns({"V": cash + F.sum(F.col("w") * F.col("G")).over(on_date),
                       "V_prev": cash + F.sum(F.col("w") * F.col("G_prev")).over(on_date)})
    # After a total loss there are no weights and no returns.
    bop = F.try_divide(F.col("w") * F.col("G_prev"), F.col("V_prev"))
    eop = F.try_divide(F.col("w") * F.col("G"), F.col("V"))
    by_asset = j.select("portfolio_id", "segment", "date", "symbol", bop.alias("bop"), eop.alias("eop"),
                        (bop * F.col("r")).alias("contribution"))
    return daily.select("portfolio_id", "date", "ret", "wealth"), by_asset


def asset_values(daily: DataFrame, by_asset: DataFrame) -> DataFrame:
    """Adds each asset's value at the end of the day, its share of the portfolio's wealth."""
    return by_asset.join(daily.select("portfolio_id", "date", "wealth"), ["portfolio_id", "date"]).select(
        "portfolio_id", "date", "symbol", "bop", "eop", "contribution", (F.col("eop") * F.col("wealth")).alias("value"))


def scheduled_positions(targets: DataFrame, returns: DataFrame, bar_dates: DataFrame) -> DataFrame:
    """Positions for a dated weight schedule (weights drift between rebalances)."""
    t = clean_targets(targets)
    return _attach_returns(full_schedule(t), returns, bar_dates, _tasks(t, bar_dates))


def fixed_mix_positions(targets: DataFrame, returns: DataFrame, bar_dates: DataFrame) -> DataFrame:
    """Positions holding the first target mix, restored at the start of each calendar year."""
    t = clean_targets(targets)
    first = t.groupBy("portfolio_id").agg(F.min("rebalance_date").alias("rebalance_date"))
    last = bar_dates.agg(F.max("date")).scalar()
    mix = t.join(first, ["portfolio_id", "rebalance_date"]).where(F.col("rebalance_date") < last)
    years = mix.withColumn("segment", F.explode(F.sequence(F.year("rebalance_date"), F.year(last))))
    start = F.make_date("segment", F.lit(1), F.lit(1))
    return _attach_returns(years.select(
        "portfolio_id", "segment", F.greatest("rebalance_date", F.date_sub(start, 1)).alias("after"),
        F.make_date("segment", F.lit(12), F.lit(31)).alias("until"), "symbol", F.col("weight").alias("w")),
        returns, bar_dates, _tasks(t, bar_dates))


def _tasks(targets: DataFrame, bar_dates: DataFrame) -> int:
    """How many tasks share the positions: returns take little room when shuffled, but make a row a day and symbol."""
    last = bar_dates.agg(F.max("date")).scalar()
    spans = targets.groupBy("portfolio_id").agg(F.approx_count_distinct("symbol").alias("symbols"),
                                                F.min("rebalance_date").alias("first"))
    rows = spans.select((F.col("symbols") * F.greatest(F.date_diff(last, "first"), F.lit(0))).alias("rows")).agg(
        F.sum("rows")).first()[0]
    return max(-(-(rows or 0) // POSITION_ROWS), targets.sparkSession.sparkContext.defaultParallelism)


def _attach_returns(schedule: DataFrame, returns: DataFrame, bar_dates: DataFrame, tasks: int) -> DataFrame:
    """A row per symbol of the schedule and date on which any of its portfolio's symbols has a bar.

    Returns travel as one array per symbol and month, and each segment is
    gathered in one place before it gets a row for each day.
    """
    last = bar_dates.agg(F.max("date")).scalar()
    months = (bar_dates.select("symbol", "date", F.lit(None).cast("double").alias("ret"))
              .unionByName(returns.select("symbol", "date", "ret"))
              .groupBy("symbol", "date").agg(F.coalesce(F.max("ret"), F.lit(0.0)).alias("r"))
              .groupBy("symbol", F.trunc("date", "month").alias("month"))
              .agg(F.array_sort(F.collect_list(F.struct("date", "r"))).alias("days")))
    span = F.sequence(F.trunc(F.date_add("after", 1), "month"), F.trunc(F.least("until", last), "month"),
                      F.expr("interval 1 month"))
    held = F.filter("days", lambda d: (d["date"] > F.col("after")) & (F.col("until").isNull() | (d["date"] <= F.col("until"))))
    parts = (schedule.withColumn("month", F.explode(F.when(F.date_add("after", 1) <= F.least("until", last), span)))
             .join(months, ["symbol", "month"], "left")
             .select("portfolio_id", "segment", "month", "symbol", "w", held.alias("days"))
             .select("portfolio_id", "segment", "month", "symbol", "w", F.col("days.date").alias("dates"),
                     F.col("days.r").alias("r")))
    segments = (parts.repartition(tasks, "portfolio_id", "segment").groupBy("portfolio_id", "segment", "month")
                .agg(F.collect_list(F.struct("symbol", "w", "dates", "r")).alias("held"))
                .withColumn("all_dates", F.array_distinct(F.flatten(F.filter("held.dates", lambda d: d.isNotNull())))))
    none = F.array().cast("array<date>")
    rows = segments.select("portfolio_id", "segment", "all_dates", F.inline("held")).withColumn(
        "missing", F.array_except("all_dates", F.coalesce("dates", none)))
    return rows.select("portfolio_id", "segment", "symbol", "w", F.inline(F.arrays_zip(
        F.concat(F.coalesce("dates", none), "missing").alias("date"),
        F.concat(F.coalesce("r", F.array().cast("array<double>")),
                 F.transform("missing", lambda d: F.lit(0.0))).alias("r"))))


def turnover(by_asset: DataFrame) -> DataFrame:
    """Two-sided turnover sum |bop(t) - eop(t-1)|; 0 on a portfolio's first date.

    Only the ends of segments are compared across segments.
    """
    segment = Window.partitionBy("portfolio_id", "segment", "symbol").orderBy("date")
    drift = (by_asset.withColumn("step", F.abs(F.col("bop") - F.lag("eop").over(segment)))
             .groupBy("portfolio_id", "segment", "date").agg(F.sum("step").alias("step")))
    ends = by_asset.groupBy("portfolio_id", "segment", "symbol").agg(
        F.min("date").alias("date"), F.min_by("bop", "date").alias("bop"), F.max_by("eop", "date").alias("eop"))
    before = F.lag("eop").over(Window.partitionBy("portfolio_id", "symbol").orderBy("date"))
    trades = ends.select("portfolio_id", "date", F.abs(F.col("bop") - before).alias("step"))
    return (drift.select("portfolio_id", "date", "step").unionByName(trades)
            .groupBy("portfolio_id", "date").agg(F.coalesce(F.sum("step"), F.lit(0.0)).alias("turnover")))


def net_returns(daily: DataFrame, turns: DataFrame, fee: float = FEE) -> DataFrame:
    """Returns after costs: ret - turnover * fee, with the running net wealth."""
    j = daily.select("portfolio_id", "date", "ret").join(turns, ["portfolio_id", "date"])
    j = j.withColumn("net_ret", F.col("ret") - F.col("turnover") * fee)
    run = (Window.partitionBy("portfolio_id").orderBy("date")
           .rowsBetween(Window.unboundedPreceding, 0))
    return j.withColumn("net_wealth", F.product(1.0 + F.col("net_ret")).over(run))
