"""Fundamental factors: valuation ratios, value, quality, magic formula,
the quality-value-momentum blend and outlier treatment.

Scores are built per ticker with joins on ticker and cross-sectional
windows over ``as_of``; each cross-section is one row per ticker, so the
windows stay small whatever the size of the statement history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantspark.functions.columns import fiscal_year_asof, safe_div, strict_sum
from quantspark.functions.ranking import (average_rank, average_rank_nulls_trailing,
                                          min_rank, percent_rank, zscore)

STATEMENT_UNIT = 1e8
QVM_WEIGHT = 0.33


def _non_negative_finite(c: Column) -> Column:
    return F.when((c >= 0) & ~F.isnan(c) & (F.abs(c) != float("inf")), c)


# The account that each price ratio divides the price by.
PRICE_RATIOS = {"per": "net_income", "pbr": "equity", "pcr": "cfo", "psr": "revenue"}


def price_ratios(price: str, unit: float = STATEMENT_UNIT) -> list[Column]:
    """The four price ratios of rows that hold a price, a share count and the accounts."""
    return [_non_negative_finite(safe_div(F.col(price), safe_div(F.col(account) * unit, F.col("shares")))).alias(name)
            for name, account in PRICE_RATIOS.items()]


def latest_accounts(statements: DataFrame, accounts) -> DataFrame:
    """Each ticker's accounts from its greatest fiscal year, one wide row."""
    latest = statements.groupBy("ticker").agg(F.max("fiscal_year").alias("fiscal_year"))
    rows = statements.join(latest, ["ticker", "fiscal_year"])
    return (rows.groupBy("ticker", "fiscal_year").pivot("account", list(accounts))
            .agg(F.first("value")))


def valuation_ratios(snapshot: DataFrame, statements: DataFrame,
                     unit: float = STATEMENT_UNIT) -> DataFrame:
    """PER, PBR, PCR and PSR: price / (account * unit / shares).

    Accounts come from the ticker's latest fiscal year.  Missing accounts,
    zero denominators and negative or infinite ratios give NULL.
    """
    accts = latest_accounts(statements, list(PRICE_RATIOS.values()))
    j = snapshot.select("ticker", "price", "shares").join(accts, "ticker", "left")
    return j.select("ticker", F.col("fiscal_year").cast("int").alias("fiscal_year"), *price_ratios("price", unit))


def _as_of(df: DataFrame, as_of) -> DataFrame:
    return df.withColumn("as_of", F.lit(as_of).cast("date"))


def rank_sum(df: DataFrame, cols, descending: bool) -> Column:
    """Sum of minimum ranks of ``cols`` within ``as_of``; NULL if any rank is NULL."""
    return strict_sum([min_rank(F.col(c), ["as_of"], descending) for c in cols])


def select_by_rank(scored: DataFrame, k: int, score: str = "score") -> DataFrame:
    """Average rank ascending of non-NULL scores; keep rank <= k."""
    ranked = scored.where(F.col(score).isNotNull()).withColumn(
        "rank", average_rank(F.round(F.col(score), 12), ["as_of"]))
    return ranked.where(F.col("rank") <= k)


def value_composite(valuation: DataFrame, as_of, k: int = 30) -> DataFrame:
    """Cheapest stocks on the sum of their PER, PBR, PCR and PSR ranks."""
    v = _as_of(valuation, as_of)
    scored = v.withColumn("score", rank_sum(v, ["per", "pbr", "pcr", "psr"], False).cast("double"))
    return select_by_rank(scored, k)


def quality_composite(ratios: DataFrame, as_of, k: int = 30) -> DataFrame:
    """Highest quality on the sum of descending ROE, GPA and CFO ranks."""
    fy = _as_of(ratios, as_of).where(F.col("fiscal_year") == fiscal_year_asof(F.col("as_of")))
    scored = fy.withColumn("score", rank_sum(fy, ["roe", "gpa", "cfo"], True).cast("double"))
    return select_by_rank(scored, k)


def quality_ranks(ratios: DataFrame, as_of) -> DataFrame:
    """Descending ROE, GPA and CFO ranks of the fiscal year that applies at a date."""
    fy = _as_of(ratios, as_of).where(F.col("fiscal_year") == fiscal_year_asof(F.col("as_of")))
    return fy.select("ticker", *(min_rank(F.col(c), descending=True).alias(c) for c in ("roe", "gpa", "cfo")))


def magic_formula(wide: DataFrame, valuation: DataFrame, as_of, k: int = 30) -> DataFrame:
    """Greenblatt's earnings yield and return on capital, ranked and summed (S5)."""
    fy = _as_of(wide, as_of).where(F.col("fiscal_year") == fiscal_year_asof(F.col("as_of")))
    j = fy.join(valuation.select("ticker", "per"), "ticker", "left")
    c = F.col
    ebit = c("net_income") + c("income_tax") + c("interest_expense")
    market_cap = c("per") * c("net_income")
    shortfall = c("current_liabilities") - c("current_assets") + c("cash")
    excess_cash = c("cash") - F.when(shortfall.isNotNull(), F.greatest(F.lit(0.0), shortfall))
    ey = safe_div(ebit, market_cap + c("liabilities") - excess_cash)
    capital = (c("current_assets") - c("current_liabilities")) + (c("non_current_assets") - c("depreciation"))
    roc = safe_div(ebit, capital)
    base = j.select("as_of", "ticker", ey.alias("ey"), roc.alias("roc"))
    ranks = base.select(
        "as_of", "ticker", "ey", "roc",
        (average_rank_nulls_trailing(F.round("ey", 12), "ticker", ["as_of"], descending=True)
         + average_rank_nulls_trailing(F.round("roc", 12), "ticker", ["as_of"], descending=True))
        .alias("score"))
    return select_by_rank(ranks, k)


def standardized_rank_sum(df: DataFrame, cols, descending: bool) -> Column:
    """Min-rank each column, z-score the ranks, sum them (NULL if any part is NULL)."""
    parts = [zscore(min_rank(F.col(c), ["as_of"], descending), ["as_of"]) for c in cols]
    return strict_sum(parts)


def qvm_factors(universe: DataFrame, ratios: DataFrame, valuation: DataFrame,
                momentum: DataFrame, as_of) -> DataFrame:
    """The quality, value and momentum factor of each stock, low when good.

    ``universe`` is (ticker); ``ratios`` are fundamental ratios (any years),
    ``valuation`` per/pbr/pcr/psr and ``momentum`` ret_60/ret_120/ret_252.
    """
    u = _as_of(universe.select("ticker").distinct(), as_of)
    fy = ratios.where(F.col("fiscal_year") == fiscal_year_asof(F.lit(as_of).cast("date")))
    j = (u.join(fy.select("ticker", "roe", "gpa", "cfo"), "ticker", "left")
         .join(valuation.select("ticker", "per", "pbr", "pcr", "psr"), "ticker", "left")
         .join(momentum.select("ticker", "ret_60", "ret_120", "ret_252"), "ticker", "left"))
    return indicator_factors(j)


# The ten indicators behind the three factors; high quality and momentum and low ratios are good.
QUALITY, VALUE, MOMENTUM = ["roe", "gpa", "cfo"], ["per", "pbr", "pcr", "psr"], ["ret_60", "ret_120", "ret_252"]


def indicator_factors(indicators: DataFrame) -> DataFrame:
    """The three factors, for each ``as_of`` by itself, from rows with all ten indicators."""
    return indicators.select(
        "as_of", "ticker",
        standardized_rank_sum(indicators, QUALITY, True).alias("quality"),
        standardized_rank_sum(indicators, VALUE, False).alias("value"),
        standardized_rank_sum(indicators, MOMENTUM, True).alias("momentum"))


def qvm(universe: DataFrame, ratios: DataFrame, valuation: DataFrame,
        momentum: DataFrame, as_of, k: int = 30, weight: float = QVM_WEIGHT) -> DataFrame:
    """Quality, value and momentum blended with equal weights; lowest score wins."""
    return best_blend(qvm_factors(universe, ratios, valuation, momentum, as_of), k, weight)


def best_blend(f: DataFrame, k: int = 30, weight: float = QVM_WEIGHT) -> DataFrame:
    """The ``k`` lowest blends of the three factors on each ``as_of``."""
    blend = reduce(lambda a, b: a + b,
                   [zscore(F.col(x), ["as_of"]) * weight for x in ("quality", "value", "momentum")])
    scored = f.withColumn("score", blend)
    return select_by_rank(scored, k)


def trim_outliers(df: DataFrame, col: str, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """NULL the top tail by percent rank, re-rank what is left, NULL the bottom tail."""
    one = df.withColumn("_pr", percent_rank(F.col(col)))
    one = one.withColumn("_t", F.when(F.col("_pr") <= hi, F.col(col)))
    two = one.withColumn("_pr2", percent_rank(F.col("_t")))
    return two.withColumn(f"{col}_trimmed", F.when(F.col("_pr2") >= lo, F.col("_t"))) \
        .drop("_pr", "_t", "_pr2")


def winsorize(df: DataFrame, col: str, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Clip to the column's own lo and hi quantiles; NULL stays NULL."""
    q = df.agg(F.percentile(F.col(col), [lo, hi]).alias("q")).scalar()
    c = F.col(col)
    clipped = F.when(c < q[0], q[0]).when(c > q[1], q[1]).otherwise(c)
    return df.withColumn(f"{col}_winsorized", clipped)
