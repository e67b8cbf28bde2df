"""Performance evaluation: factor series from the factor workbook and model
portfolio returns from the backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantspark.functions.columns import parse_number
from quantspark.operators import performance as PF
from quantspark.operators.regression import ols
from quantspark.plans import funds
from quantspark.sources.tables import read_table

FACTORS = ["mkt", "smb", "hml", "umd", "qmj"]
SHEETS = ["MKT", "SMB", "HML", "UMD", "QMJ", "RF"]
PREAMBLE_ROWS = 18
ROLLING_MONTHS = (12, 24, 36)


def factor_table(sheets: DataFrame) -> DataFrame:
    """One row per month with all six factor series (dates present and complete in all)."""
    region = F.when(F.col("sheet") == "RF", F.lit("Risk Free Rate")).otherwise(F.lit("Global"))
    rows = sheets.where((F.col("row_no") > PREAMBLE_ROWS) & (F.col("region") == region))
    rows = rows.select("sheet", F.try_to_date(F.col("date_text"), "M/d/yyyy").alias("date"), "value")
    wide = rows.where(F.col("date").isNotNull()).groupBy("date").pivot("sheet", SHEETS).agg(
        F.first("value"))
    out = wide.select("date", *[F.col(s).cast("double").alias(s.lower()) for s in SHEETS])
    return out.dropna()


def ingest_factor_workbook(spark: SparkSession, root: str) -> DataFrame:
    """Monthly factor returns: date, mkt, smb, hml, umd, qmj, rf."""
    return factor_table(read_table(spark, root, "factor_sheets"))


def factor_long(spark: SparkSession, root: str) -> DataFrame:
    wide = ingest_factor_workbook(spark, root)
    return wide.unpivot(["date", "rf"], FACTORS, "factor", "r")


def factor_performance(spark: SparkSession, root: str) -> DataFrame:
    """Return, risk and risk-adjusted statistics of each factor (monthly)."""
    return PF.summary(factor_long(spark, root), ["factor"], 12, "r", rf="rf")


def factor_yearly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-year returns of each factor."""
    yearly = PF.period_returns(factor_long(spark, root), ["factor"], "year")
    return yearly.select("factor", F.year("date").alias("year"), "date", "ret")


def factor_drawdown_episodes(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The deepest drawdown episodes of each factor."""
    curve = PF.performance_curve(factor_long(spark, root), ["factor"])
    eps = PF.drawdown_episodes(curve, ["factor"], top)
    return eps.select("factor", F.col("rank").cast("int"), "start", "trough", "end", "depth",
                      "length", "to_trough", "recovery")


def factor_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of months each factor beat zero."""
    return PF.win_rate(factor_long(spark, root), ["factor"]).select(
        "factor", F.col("n").cast("bigint"), "win_rate")


def factor_rolling_returns(spark: SparkSession, root: str) -> DataFrame:
    """Trailing annualised factor returns over 12, 24 and 36 months."""
    return PF.rolling_returns(factor_long(spark, root), ["factor"], ROLLING_MONTHS).select(
        "factor", F.col("months").cast("int"), "date", "ret")


def factor_rolling_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of full rolling windows with a positive annualised return."""
    rolled = factor_rolling_returns(spark, root)
    return rolled.groupBy("factor", "months").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("ret") > 0).cast("double")).alias("win_rate"))


def factor_regression(spark: SparkSession, root: str) -> DataFrame:
    """Four-factor regression of the quality factor's excess return."""
    wide = ingest_factor_workbook(spark, root)
    df = wide.select((F.col("qmj") - F.col("rf")).alias("y"),
                     (F.col("mkt") - F.col("rf")).alias("mkt_excess"), "smb", "hml", "umd")
    return ols(df, [], "y", ["mkt_excess", "smb", "hml", "umd"])


def ingest_macro_series(spark: SparkSession, root: str) -> DataFrame:
    """Macro observations as typed daily series; '.' and junk become NULL."""
    raw = read_table(spark, root, "macro_series")
    return raw.select("series_id", "date", parse_number("value").alias("value"))


# ---------------------------------------------------------------- model portfolios


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return funds.backtest_scheduled(spark, root).select("portfolio_id", "date", F.col("ret").alias("r"))


def portfolio_performance_curve(spark: SparkSession, root: str) -> DataFrame:
    """Running cumulative return and drawdown of every model portfolio."""
    curve = PF.performance_curve(_daily(spark, root), ["portfolio_id"])
    return curve.select("portfolio_id", "date", F.col("r").alias("ret"), "cumulative", "drawdown")


def portfolio_performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Return, risk and risk-adjusted statistics of every model portfolio (daily)."""
    return PF.summary(_daily(spark, root), ["portfolio_id"], 252, "r")


def portfolio_monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Monthly compounded returns of every model portfolio."""
    monthly = PF.period_returns(_daily(spark, root), ["portfolio_id"], "month")
    return monthly.select("portfolio_id", "date", F.col("n").cast("bigint"), "ret")


def portfolio_attribution(spark: SparkSession, root: str) -> DataFrame:
    """How much of each model portfolio's monthly excess return four market factors explain.

    Months are matched by calendar month, since portfolios and the workbook may
    end theirs on different days.
    """
    month = F.trunc("date", "month").alias("month")
    factors = ingest_factor_workbook(spark, root).select(month, "rf", (F.col("mkt") - F.col("rf")).alias("mkt_excess"),
                                                         "smb", "hml", "umd")
    monthly = portfolio_monthly_returns(spark, root).select("portfolio_id", month, "ret")
    joined = monthly.join(factors, "month").withColumn("y", F.col("ret") - F.col("rf"))
    return ols(joined, ["portfolio_id"], "y", ["mkt_excess", "smb", "hml", "umd"])


# ---------------------------------------------------------------- result SQL
#
# DuckDB statements of what the jobs above return, over the raw tables
# registered as views under their own names.  The factor regression has no
# SQL statement; its test solves the least-squares problem directly.

INGEST_MACRO_SERIES_SQL = """
SELECT series_id, date, TRY_CAST(trim(value) AS DOUBLE) AS value FROM macro_series
"""

INGEST_FACTOR_WORKBOOK_SQL = f"""
WITH r AS (SELECT sheet, try_strptime(date_text, '%m/%d/%Y')::DATE AS date, value
           FROM factor_sheets
           WHERE row_no > {PREAMBLE_ROWS}
             AND region = CASE WHEN sheet = 'RF' THEN 'Risk Free Rate' ELSE 'Global' END),
w AS (SELECT date, {", ".join(f"max(value) FILTER (WHERE sheet = '{s}') AS {s.lower()}"
                              for s in SHEETS)}
      FROM r WHERE date IS NOT NULL GROUP BY date)
SELECT * FROM w WHERE {" AND ".join(f"{s.lower()} IS NOT NULL" for s in SHEETS)}
"""

_FACTOR_LONG_SQL = f"""
    WITH wb AS ({INGEST_FACTOR_WORKBOOK_SQL})
    """ + " UNION ALL ".join(
    f"SELECT date, rf, '{f}' AS factor, {f} AS r FROM wb" for f in FACTORS)


def _curve_sql(series_sql: str, key: str) -> str:
    """Wealth, cumulative return and drawdown per series (key, date, r)."""
    run = f"PARTITION BY {key} ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    return f"""
    SELECT *, wealth - 1 AS cumulative,
           wealth / greatest(1.0, max(wealth) OVER ({run})) - 1 AS drawdown
    FROM (SELECT *, product(1 + r) OVER ({run}) AS wealth FROM ({series_sql}))"""


def _summary_sql(series_sql: str, key: str, scale: int, excess: str) -> str:
    return f"""
    WITH a AS (SELECT {key}, count(r) AS n, product(1 + r) AS g, product(1 + {excess}) AS gx,
                      avg(r) AS m, stddev_samp(r) * sqrt({scale}) AS vol,
                      -min(drawdown) AS mdd
               FROM ({_curve_sql(series_sql, key)}) GROUP BY {key})
    SELECT {key}, n, g - 1 AS cumulative, m * {scale} AS ann_arith,
           pow(g, {scale}.0 / n) - 1 AS ann_geo, vol AS ann_vol,
           CASE WHEN vol <> 0 THEN (pow(gx, {scale}.0 / n) - 1) / vol END AS sharpe,
           mdd AS max_drawdown,
           CASE WHEN mdd <> 0 THEN (pow(g, {scale}.0 / n) - 1) / mdd END AS calmar
    FROM a"""


FACTOR_PERFORMANCE_SQL = _summary_sql(_FACTOR_LONG_SQL, "factor", 12, "r - rf")

FACTOR_YEARLY_RETURNS_SQL = f"""
SELECT factor, CAST(year(date) AS INTEGER) AS year, max(date) AS date, product(1 + r) - 1 AS ret
FROM ({_FACTOR_LONG_SQL}) GROUP BY factor, year(date)
"""

FACTOR_WIN_RATE_SQL = f"""
SELECT factor, count(*) AS n, avg(CASE WHEN r > 0 THEN 1.0 ELSE 0.0 END) AS win_rate
FROM ({_FACTOR_LONG_SQL}) GROUP BY factor
"""

FACTOR_ROLLING_RETURNS_SQL = " UNION ALL ".join(f"""
SELECT factor, {n} AS months, date, pow(g, 12.0 / {n}) - 1 AS ret FROM (
  SELECT factor, date,
         product(1 + r) OVER (PARTITION BY factor ORDER BY date
                              ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS g,
         row_number() OVER (PARTITION BY factor ORDER BY date) AS i
  FROM ({_FACTOR_LONG_SQL})) WHERE i >= {n}""" for n in ROLLING_MONTHS)

FACTOR_ROLLING_WIN_RATE_SQL = f"""
SELECT factor, months, count(*) AS n, avg(CASE WHEN ret > 0 THEN 1.0 ELSE 0.0 END) AS win_rate
FROM ({FACTOR_ROLLING_RETURNS_SQL}) GROUP BY factor, months
"""

FACTOR_DRAWDOWN_EPISODES_SQL = f"""
WITH d AS ({_curve_sql(_FACTOR_LONG_SQL, "factor")}),
e AS (SELECT factor, date, drawdown, drawdown < 0 AS neg,
             lead(date) OVER (PARTITION BY factor ORDER BY date) AS next_date,
             row_number() OVER (PARTITION BY factor ORDER BY date) AS i
      FROM d),
g AS (SELECT *, i - row_number() OVER (PARTITION BY factor, neg ORDER BY date) AS grp
      FROM e WHERE neg),
t AS (SELECT factor, grp, min(date) AS start, first(date ORDER BY drawdown, date) AS trough,
             min(drawdown) AS depth, first(next_date ORDER BY date DESC) AS "end",
             max(date) AS last
      FROM g GROUP BY factor, grp),
ep AS (SELECT t.*, date_diff('month', start, trough) + 1 AS to_trough FROM t),
r AS (SELECT *, date_diff('month', start, coalesce("end", last)) + 1 AS length,
             row_number() OVER (PARTITION BY factor ORDER BY depth, start) AS rank
      FROM ep)
SELECT factor, CAST(rank AS INTEGER) AS rank, start, trough, "end", depth,
       CAST(length AS INTEGER) AS length, CAST(to_trough AS INTEGER) AS to_trough,
       CAST(CASE WHEN "end" IS NOT NULL THEN length - to_trough END AS INTEGER) AS recovery
FROM r WHERE rank <= 5
"""

_PORTFOLIO_DAILY_SQL = f"SELECT portfolio_id, date, ret AS r FROM ({funds.BACKTEST_SCHEDULED_SQL})"

PORTFOLIO_PERFORMANCE_CURVE_SQL = f"""
SELECT portfolio_id, date, r AS ret, cumulative, drawdown
FROM ({_curve_sql(_PORTFOLIO_DAILY_SQL, "portfolio_id")})
"""

PORTFOLIO_PERFORMANCE_SUMMARY_SQL = _summary_sql(_PORTFOLIO_DAILY_SQL, "portfolio_id", 252, "r")

PORTFOLIO_MONTHLY_RETURNS_SQL = f"""
SELECT portfolio_id, max(date) AS date, count(*) AS n, product(1 + r) - 1 AS ret
FROM ({_PORTFOLIO_DAILY_SQL}) GROUP BY portfolio_id, date_trunc('month', date)
"""
