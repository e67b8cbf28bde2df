"""Research over the whole history: what screens selected at each month-end, and what that earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantspark.functions.columns import fiscal_year_asof
from quantspark.functions.ranking import average_rank, ntile_rank, rounded_score, zscore
from quantspark.operators import factors as FA
from quantspark.operators import fundamentals as FU
from quantspark.operators import ledger as L
from quantspark.operators import quotes as Q
from quantspark.operators import rolling as R
from quantspark.operators.sectors import join_sectors, sector_assignments
from quantspark.plans import market
from quantspark.plans.explore import JOIN_SECTORS_SQL
from quantspark.plans.fundamentals import CONSOLIDATE_STATEMENTS_SQL, FUNDAMENTAL_RATIOS_SQL, statements_frame
from quantspark.session import checkpoint_root
from quantspark.sources.tables import read_table

#: Rows of the price panel that one task works on.
PANEL_ROWS = 1 << 18


def shared_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The dates with a clean quote, computed once: one row per trading day.

    A date counts when it has a usable row, so copies need not be sorted out.
    """
    good = (market.clean_quotes_frame(spark, root) if market.reads_landed_quotes(spark)
            else Q.good_quotes(read_table(spark, root, "quotes")))
    checkpoint_root(spark)
    return Q.calendar_dates(good).checkpoint(eager=True)


def price_panel(spark: SparkSession, root: str, calendar: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """The filled closes of every stock, or of the few tickers in ``only``.

    Closes take little room when shuffled, but statistics of a year's window are
    made of many rows per stock. So the number of tasks follows from the panel's rows.
    """
    clean = market.clean_quotes_frame(spark, root)
    if only is not None:
        return Q.price_panel(clean.join(F.broadcast(only), "ticker", "left_semi"), calendar)
    tickers = read_table(spark, root, "quotes").agg(F.approx_count_distinct("ticker")).first()[0]
    tasks = -(-tickers * calendar.count() // PANEL_ROWS)
    return Q.price_panel(clean, calendar, max(tasks, spark.sparkContext.defaultParallelism))


def panel_returns(spark: SparkSession, root: str, calendar: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Daily returns on every calendar date of every stock, or of the few tickers in ``only``."""
    return Q.simple_returns(price_panel(spark, root, calendar, only)).select("ticker", "date", "ret")


def select_by_screens(returns: DataFrame, calendar: DataFrame, sectors: DataFrame, n: int = market.SCREEN_DAYS,
                      k: int = market.SCREEN_SIZE) -> DataFrame:
    """The stocks of rank ``k`` or better by each price screen at each month-end."""
    scores = R.risk_adjusted(R.month_end_statistics(returns, calendar, n)).join(
        sectors.select("ticker", "sector"), "ticker", "left")
    neutral = F.when(F.col("sector").isNotNull(), zscore("momentum", ["as_of", "sector"]))
    # Low volatility and high momentum are good: the sign makes small values the best ones.
    screens = {"low_vol_daily": (1, F.col("volatility")), "low_vol_weekly": (1, F.col("weekly_volatility")),
               "momentum_12m": (-1, F.col("momentum")), "momentum_risk_adjusted": (-1, F.col("risk_adjusted")),
               "momentum_sector_neutral": (-1, F.col("neutral"))}
    each = F.array(*(F.struct(F.lit(name).alias("screen"), F.lit(sign).alias("sign"), score.alias("score"))
                     for name, (sign, score) in screens.items()))
    long = (scores.withColumn("neutral", neutral).select("as_of", "ticker", F.inline(each))
            .where("score is not null"))
    rank = average_rank(F.col("sign") * rounded_score("score"), ["as_of", "screen"])
    return long.withColumn("rank", rank).where(F.col("rank") <= k).select("as_of", "screen", "ticker", "score", "rank")


def screen_history(spark: SparkSession, root: str, calendar: DataFrame | None = None) -> DataFrame:
    """The stocks that each of the five price screens selects at every month-end."""
    calendar = calendar or shared_calendar(spark, root)
    sectors = join_sectors(read_table(spark, root, "securities"),
                           sector_assignments(read_table(spark, root, "sector_docs")))
    return select_by_screens(panel_returns(spark, root, calendar), calendar, sectors)


def equal_weights(chosen: DataFrame, portfolio: str) -> DataFrame:
    """Equally weighted targets for what was selected on each as_of by each ``portfolio``."""
    size = F.count("*").over(Window.partitionBy("as_of", portfolio))
    return chosen.select(F.col(portfolio).alias("portfolio_id"), F.col("as_of").alias("rebalance_date"),
                         F.col("ticker").alias("symbol"), (1.0 / size).alias("weight"))


def held_stocks(chosen: DataFrame) -> DataFrame:
    """The tickers that targets name: few, however many stocks there are."""
    return chosen.select(F.col("symbol").alias("ticker")).distinct()


def screen_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns after costs of holding each price screen's selection, renewed every month."""
    calendar = shared_calendar(spark, root)
    # Selections are few rows from much work, and the backtest reads them several times.
    chosen = equal_weights(screen_history(spark, root, calendar), "screen").checkpoint(eager=True)
    returns = panel_returns(spark, root, calendar, held_stocks(chosen)).withColumnRenamed("ticker", "symbol")
    return L.after_costs(L.held_returns(chosen, returns, calendar)).withColumnRenamed("portfolio_id", "screen")


def month_end_valuations(prices: DataFrame, securities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Price ratios from month-end closes and the accounts of the fiscal year published by then.

    ``accounts`` has a row per ticker and fiscal year with the accounts as columns.
    """
    dated = prices.withColumn("fiscal_year", fiscal_year_asof("as_of"))
    return (dated.join(securities.select("ticker", "shares"), "ticker", "left")
            .join(accounts.select("ticker", "fiscal_year", *FA.PRICE_RATIOS.values()), ["ticker", "fiscal_year"], "left")
            .select(*dated.columns, *FA.price_ratios("close")))


def _valuations(spark: SparkSession, root: str, calendar: DataFrame, accounts: DataFrame) -> DataFrame:
    prices = R.month_end_prices(price_panel(spark, root, calendar), calendar)
    return month_end_valuations(prices, read_table(spark, root, "securities"), accounts)


def valuation_history(spark: SparkSession, root: str) -> DataFrame:
    """PER, PBR, PCR and PSR of every stock at each month-end."""
    accounts = FU.consolidate(statements_frame(spark, root))
    return _valuations(spark, root, shared_calendar(spark, root), accounts).select(
        "as_of", "ticker", "close", "fiscal_year", *FA.PRICE_RATIOS)


def qvm_history(spark: SparkSession, root: str, calendar: DataFrame | None = None) -> DataFrame:
    """The stocks that the quality, value and momentum blend selects at every month-end."""
    calendar = calendar or shared_calendar(spark, root)
    accounts = FU.consolidate(statements_frame(spark, root))
    valued = _valuations(spark, root, calendar, accounts)
    # Listed stocks take part with their accounts even before their first price.
    dates = calendar.groupBy(F.trunc("date", "month").alias("month")).agg(F.max("date").alias("as_of"))
    listed = read_table(spark, root, "securities").select("ticker").distinct().select(
        "ticker", F.explode(dates.agg(F.collect_list("as_of")).scalar()).alias("as_of"))
    indicators = (listed.withColumn("fiscal_year", fiscal_year_asof("as_of"))
                  .join(FU.ratios(accounts).select("ticker", "fiscal_year", *FA.QUALITY), ["ticker", "fiscal_year"], "left")
                  .join(valued.select("as_of", "ticker", *FA.VALUE, *FA.MOMENTUM), ["as_of", "ticker"], "left")
                  # Twenty windows follow, each with its own copy of the rows: a task should hold few dates.
                  .repartition(max(dates.count(), 1), "as_of"))
    return FA.best_blend(FA.indicator_factors(indicators)).select(
        "as_of", "ticker", "quality", "value", "momentum", "score", "rank")


def qvm_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns after costs of the quality-value-momentum selection, renewed every month, and the market's."""
    calendar = shared_calendar(spark, root)
    chosen = equal_weights(qvm_history(spark, root, calendar).withColumn("name", F.lit("qvm")), "name").checkpoint(eager=True)
    whole_market = panel_returns(spark, root, calendar).groupBy("date").agg(F.avg("ret").alias("market_ret"))
    returns = panel_returns(spark, root, calendar, held_stocks(chosen)).withColumnRenamed("ticker", "symbol")
    held = L.after_costs(L.held_returns(chosen, returns, calendar))
    return held.join(whole_market, "date").select("date", "ret", "turnover", "net_ret", "net_wealth", "market_ret")


def factor_quintile_returns(spark: SparkSession, root: str, buckets: int = 5) -> DataFrame:
    """What the stocks in each fifth of four factors, best first, earned in the month after."""
    calendar = shared_calendar(spark, root)
    panel = price_panel(spark, root, calendar)
    accounts = FU.consolidate(statements_frame(spark, root))
    months = month_end_valuations(R.month_end_prices(panel, calendar), read_table(spark, root, "securities"), accounts)
    following = F.lead("close").over(Window.partitionBy("ticker").orderBy("as_of"))
    returns = Q.simple_returns(panel).select("ticker", "date", "ret")
    calm = R.month_end_statistics(returns, calendar, market.SCREEN_DAYS).select("as_of", "ticker", "volatility")
    # Small figures are the best ones: high quality and momentum change their sign.
    factors = {"value": F.col("pbr"), "quality": -F.col("gpa"), "momentum": -F.col("ret_252"), "volatility": F.col("volatility")}
    long = (months.withColumn("next_ret", F.try_divide(following, F.col("close")) - 1.0).where("next_ret is not null")
            .join(FU.ratios(accounts).select("ticker", "fiscal_year", "gpa"), ["ticker", "fiscal_year"], "left")
            .join(calm, ["as_of", "ticker"], "left")
            .select("as_of", "ticker", "next_ret", F.inline(F.array(*(
                F.struct(F.lit(name).alias("factor"), rounded_score(figure).alias("figure")) for name, figure in factors.items()))))
            .where("figure is not null"))
    bucket = ntile_rank("figure", buckets, "ticker", ["as_of", "factor"])
    return long.withColumn("bucket", bucket).groupBy("as_of", "factor", "bucket").agg(
        F.count("*").alias("n"), F.avg("next_ret").alias("ret"))


# ---------------------------------------------------------------- result SQL
#
# DuckDB statements of what the jobs above return, over the raw tables
# registered as views under their own names.

SCREEN_HISTORY_SQL = f"""
WITH r AS MATERIALIZED ({market.DAILY_RETURNS_SQL}),
cal AS (SELECT date, row_number() OVER (ORDER BY date) AS p FROM (SELECT DISTINCT date FROM r)),
ends AS (SELECT max(date) AS as_of, max(p) AS p FROM cal GROUP BY date_trunc('month', date)),
w AS (SELECT e.as_of, r.ticker, r.date, r.ret
      FROM ends e JOIN cal c ON c.p > e.p - {market.SCREEN_DAYS} AND c.p <= e.p JOIN r ON r.date = c.date
      WHERE e.p >= {market.SCREEN_DAYS}),
full_ones AS (SELECT as_of, ticker, product(1 + ret) - 1 AS m, nullif(stddev_samp(ret), 0) * sqrt(252) AS v
              FROM w GROUP BY as_of, ticker HAVING count(ret) = count(*)),
weeks AS (SELECT as_of, ticker, product(1 + ret) - 1 AS wr FROM w SEMI JOIN full_ones USING (as_of, ticker)
          GROUP BY as_of, ticker, date_trunc('week', date)),
sectored AS (SELECT as_of, ticker, m, sector FROM full_ones LEFT JOIN ({JOIN_SECTORS_SQL}) s USING (ticker)),
scores AS (
  SELECT as_of, 'low_vol_daily' AS screen, ticker, v AS score, 1 AS sign FROM full_ones
  UNION ALL
  SELECT as_of, 'low_vol_weekly', ticker, nullif(stddev_samp(wr), 0) * sqrt(52), 1 FROM weeks GROUP BY as_of, ticker
  UNION ALL
  SELECT as_of, 'momentum_12m', ticker, m, -1 FROM full_ones
  UNION ALL
  SELECT as_of, 'momentum_risk_adjusted', ticker, m / v, -1 FROM full_ones
  UNION ALL
  SELECT as_of, 'momentum_sector_neutral', ticker,
         (m - avg(m) OVER s) / nullif(stddev_samp(m) OVER s, 0), -1
  FROM sectored WHERE sector IS NOT NULL WINDOW s AS (PARTITION BY as_of, sector)),
ranked AS (
  SELECT as_of, screen, ticker, score,
         rank() OVER (PARTITION BY as_of, screen ORDER BY sign * round(score, 12))
         + (count(*) OVER (PARTITION BY as_of, screen, round(score, 12)) - 1) / 2.0 AS rank
  FROM scores WHERE score IS NOT NULL)
SELECT * FROM ranked WHERE rank <= {market.SCREEN_SIZE}
"""


def _price_ratio_sql(name: str, account: str) -> str:
    value = f"close / ({account} * 1e8 / shares)"
    return f"CASE WHEN {account} <> 0 AND shares <> 0 AND {value} >= 0 THEN {value} END AS {name}"


_MONTH_ENDS_SQL = f"""
    SELECT date AS as_of, ticker, close,
           CAST(year(date) - CASE WHEN month(date) <= 4 THEN 2 ELSE 1 END AS INTEGER) AS fiscal_year,
           {", ".join(f"close / lag(close, {n}) OVER t - 1 AS ret_{n}" for n in (60, 120, 252))}
    FROM ({market.BUILD_PRICE_PANEL_SQL}) WINDOW t AS (PARTITION BY ticker ORDER BY date)
    QUALIFY close IS NOT NULL AND date = max(date) OVER (PARTITION BY date_trunc('month', date))"""

VALUATION_HISTORY_SQL = f"""
SELECT e.as_of, ticker, e.close, fiscal_year,
       {", ".join(_price_ratio_sql(*item) for item in FA.PRICE_RATIOS.items())}
FROM ({_MONTH_ENDS_SQL}) e LEFT JOIN (SELECT ticker, shares FROM securities) s USING (ticker)
LEFT JOIN ({CONSOLIDATE_STATEMENTS_SQL}) a USING (ticker, fiscal_year)
"""

FACTOR_QUINTILE_RETURNS_SQL = f"""
WITH v AS MATERIALIZED ({VALUATION_HISTORY_SQL}),
e AS MATERIALIZED ({_MONTH_ENDS_SQL}),
r AS MATERIALIZED ({market.DAILY_RETURNS_SQL}),
cal AS (SELECT date, row_number() OVER (ORDER BY date) AS p FROM (SELECT DISTINCT date FROM r)),
vol AS (SELECT m.date AS as_of, r.ticker, nullif(stddev_samp(ret), 0) * sqrt(252) AS vol
        FROM cal m JOIN cal c ON c.p > m.p - 252 AND c.p <= m.p JOIN r ON r.date = c.date
        WHERE m.date IN (SELECT as_of FROM e) GROUP BY m.date, r.ticker HAVING count(ret) = 252),
j AS (SELECT v.as_of, v.ticker, v.pbr, -q.gpa AS gpa, -e.ret_252 AS mom, vol.vol,
             lead(v.close) OVER (PARTITION BY v.ticker ORDER BY v.as_of) / v.close - 1 AS nxt
      FROM v JOIN (SELECT as_of, ticker, ret_252 FROM e) e USING (as_of, ticker)
      LEFT JOIN ({FUNDAMENTAL_RATIOS_SQL}) q USING (ticker, fiscal_year) LEFT JOIN vol USING (as_of, ticker)),
l AS (SELECT as_of, ticker, nxt, unnest(['value', 'quality', 'momentum', 'volatility']) AS factor,
             unnest([pbr, gpa, mom, vol]) AS figure FROM j WHERE nxt IS NOT NULL),
b AS (SELECT *, ntile(5) OVER (PARTITION BY as_of, factor ORDER BY round(figure, 12), ticker) AS bucket
      FROM l WHERE figure IS NOT NULL)
SELECT as_of, factor, CAST(bucket AS INTEGER) AS bucket, count(*) AS n, avg(nxt) AS ret
FROM b GROUP BY as_of, factor, bucket
"""
