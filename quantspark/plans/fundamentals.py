"""Statement, valuation and fundamental-factor jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantspark.functions.columns import fiscal_year_asof
from quantspark.functions.ranking import min_rank, ntile_rank
from quantspark.operators import factors as FA
from quantspark.operators import fundamentals as FU
from quantspark.operators import screens as S
from quantspark.operators import stats as ST
from quantspark.plans.market import DEFAULT_AS_OF, screen_window_returns
from quantspark.session import join_path
from quantspark.sources import payloads as P
from quantspark.sources import text_files as TF
from quantspark.sources.sinks import dataset_root, read_if_exists, upsert_partitions
from quantspark.sources.tables import read_table

STATEMENT_SCHEMA = "ticker string, fiscal_year int, account string, value double, fetched_at timestamp_ntz"


def _latest_fetches(spark: SparkSession, cells: DataFrame, path: str) -> DataFrame:
    """(ticker, fetched_at) of each ticker's latest fetch, whether or not it gave any statement.

    New fetches are added to the log at ``path``, so earlier ones stay known
    when their raw cells are gone.
    """
    seen = cells.groupBy("ticker").agg(F.max("fetched_at").alias("fetched_at")).where("fetched_at is not null")
    log = read_if_exists(spark, path, seen.schema)
    new = seen if log is None else seen.join(log, ["ticker", "fetched_at"], "left_anti")
    if log is None or not new.isEmpty():
        new.write.mode("append").parquet(path)
    return (spark.read.schema(seen.schema).parquet(path)
            .groupBy("ticker").agg(F.max("fetched_at").alias("fetched_at")))


def statements_frame(spark: SparkSession, root: str) -> DataFrame:
    """Clean annual statements computed from the raw cells (no writes)."""
    return FU.annual_statements(read_table(spark, root, "statement_cells"))


def ingest_statements(spark: SparkSession, root: str) -> DataFrame:
    """Clean annual account values per ticker, fiscal year and account.

    Written partitioned by fiscal_year; a ticker's rows are replaced when a
    newer fetch lands, and tickers whose latest fetch yields nothing go to a
    quarantine table. A fiscal year that only superseded fetches report keeps
    its folder, but the result holds rows of latest fetches alone.
    """
    cells = read_table(spark, root, "statement_cells")
    stmts = FU.annual_statements(cells)
    out = dataset_root(spark, root)
    path = join_path(out, "statements")
    latest = _latest_fetches(spark, cells, join_path(out, "statement_fetches"))

    def current(rows: DataFrame) -> DataFrame:
        return rows.join(latest, ["ticker", "fetched_at"], "left_semi")

    upsert_partitions(spark, stmts, path, ["fiscal_year"], lambda rows: current(rows).distinct(),
                      entity_cols=["ticker"])
    failed = FU.failed_statement_tickers(cells, stmts)
    failed.write.mode("overwrite").parquet(join_path(out, "quarantine_statements"))
    return (current(spark.read.schema(STATEMENT_SCHEMA).parquet(path))
            .select("ticker", "fiscal_year", "account", "value"))


def consolidate_statements(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per ticker and fiscal year with the sixteen accounts."""
    return FU.consolidate(statements_frame(spark, root))


def fundamental_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Profitability, leverage, liquidity and efficiency ratios per ticker and year."""
    return FU.ratios(FU.consolidate(statements_frame(spark, root))).drop("equity_issued")


def f_score(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
            min_score: int = 9) -> DataFrame:
    """Nine-signal F-score for the fiscal year that applies at ``as_of``."""
    scores = FU.f_score(FU.consolidate(statements_frame(spark, root)), as_of)
    return scores.withColumn("selected", F.col("f_score") >= min_score)


def f_score_distribution(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of stocks at each F-score value."""
    return FU.f_score_distribution(f_score(spark, root, as_of))


# ---------------------------------------------------------------- snapshots and valuation


def snapshots_frame(spark: SparkSession, root: str) -> DataFrame:
    return P.snapshots(read_table(spark, root, "payloads"))


def ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Current price and share count per ticker; failed payloads quarantined."""
    payloads = read_table(spark, root, "payloads")
    out = dataset_root(spark, root)
    P.snapshot_failures(payloads).write.mode("overwrite").parquet(
        join_path(out, "quarantine_snapshots"))
    return P.snapshots(payloads)


def valuation_frame(spark: SparkSession, root: str) -> DataFrame:
    return FA.valuation_ratios(snapshots_frame(spark, root), statements_frame(spark, root))


def build_valuation(spark: SparkSession, root: str) -> DataFrame:
    """PER, PBR, PCR and PSR per stock; written as the valuation table."""
    val = valuation_frame(spark, root)
    path = join_path(dataset_root(spark, root), "valuation")
    val.write.mode("overwrite").parquet(path)
    return spark.read.schema(
        "ticker string, fiscal_year int, per double, pbr double, pcr double, psr double").parquet(path)


def consolidate_ticker_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes each stock's annual statement and price ratios to text files, and reads all of them back.

    A statement file has a line for every account and a column for each of its
    stock's fiscal years. Stocks without annual cells, or without a snapshot, lack
    the file in question. Each run writes a folder of its own.
    """
    folder = join_path(dataset_root(spark, root), "statement_files", uuid.uuid4().hex)
    annual = FU.annual_cells(read_table(spark, root, "statement_cells")).where("fiscal_year is not null")
    names = {"per": "PER", "pbr": "PBR", "pcr": "PCR", "psr": "PSR"}
    ratios = valuation_frame(spark, root).withColumnsRenamed(names).unpivot("ticker", list(names.values()), "item", "value")
    TF.write_ticker_files(annual.groupBy("ticker", F.col("label").alias("item"), F.col("fiscal_year").cast("string").alias("column"))
                          .agg(F.max("value").alias("value")), join_path(folder, "statement"))
    TF.write_ticker_files(ratios.withColumn("column", F.lit("value")), join_path(folder, "ratio"))
    read = [TF.read_ticker_files(spark, join_path(folder, kind)).select(
        "ticker", F.lit(kind).alias("kind"), "item", F.col("column").try_cast("int").alias("fiscal_year"), "value")
        for kind in ("statement", "ratio")]
    return read[0].unionByName(read[1])


# ---------------------------------------------------------------- value and quality screens


def _names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "securities").select("ticker", "name")


def value_pbr(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """The k cheapest stocks by price to book."""
    val = valuation_frame(spark, root).select("ticker", F.col("pbr").alias("score"))
    chosen = S.screen(val, DEFAULT_AS_OF, k, descending=False)
    return chosen.join(_names(spark, root), "ticker", "left").select("ticker", "name", "score", "rank")


def value_composite(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """Cheapest on the sum of PER, PBR, PCR and PSR ranks."""
    chosen = FA.value_composite(valuation_frame(spark, root), DEFAULT_AS_OF, k)
    return chosen.join(_names(spark, root), "ticker", "left").select("ticker", "name", "score", "rank")


def quality_composite(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                      k: int = 30) -> DataFrame:
    """Highest quality on ROE, gross profitability and cash-flow ranks."""
    ratios = FU.ratios(FU.consolidate(statements_frame(spark, root)))
    chosen = FA.quality_composite(ratios, as_of, k)
    return chosen.join(_names(spark, root), "ticker", "left").select(
        "as_of", "ticker", "name", "score", "rank")


def magic_formula(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                  k: int = 30) -> DataFrame:
    """Best combined earnings yield and return on capital."""
    wide = FU.consolidate(statements_frame(spark, root))
    chosen = FA.magic_formula(wide, valuation_frame(spark, root), as_of, k)
    return chosen.select("as_of", "ticker", "ey", "roc", "score", "rank")


def _qvm_inputs(spark: SparkSession, root: str, as_of: str) -> tuple[DataFrame, ...]:
    # One statement plan feeds both the ratios and the valuation, so Spark
    # can reuse its shuffles instead of cleaning the cells twice.
    stmts = statements_frame(spark, root)
    wret = screen_window_returns(spark, root, as_of, 252)
    return (read_table(spark, root, "securities").select("ticker"), FU.ratios(FU.consolidate(stmts)),
            FA.valuation_ratios(snapshots_frame(spark, root), stmts), S.momentum_horizons(wret, (60, 120, 252)))


def qvm_portfolio(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                  k: int = 30) -> DataFrame:
    """Equal blend of quality, value and momentum; the k best."""
    chosen = FA.qvm(*_qvm_inputs(spark, root, as_of), as_of, k)
    return chosen.select("as_of", "ticker", "quality", "value", "momentum", "score", "rank")


def qvm_profile(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The ten indicators of each stock in the quality-value-momentum portfolio, and their means over it.

    A mean is null when a selected stock lacks the indicator.
    """
    universe, ratios, valuation, momentum = _qvm_inputs(spark, root, as_of)
    current = ratios.where(F.col("fiscal_year") == fiscal_year_asof(F.lit(as_of).cast("date")))
    chosen = FA.qvm(universe, ratios, valuation, momentum, as_of).select("as_of", "ticker")
    indicators = FA.QUALITY + FA.VALUE + FA.MOMENTUM
    wide = (chosen.join(current.select("ticker", *FA.QUALITY), "ticker", "left")
            .join(valuation.select("ticker", *FA.VALUE), "ticker", "left")
            .join(momentum.select("ticker", *FA.MOMENTUM), "ticker", "left")
            .join(_names(spark, root), "ticker", "left"))
    long = wide.unpivot(["as_of", "ticker", "name"], indicators, "indicator", "value")
    every = Window.partitionBy("indicator")
    mean = F.when(F.count("value").over(every) == F.count("*").over(every), F.avg("value").over(every))
    return long.withColumn("portfolio_mean", mean)


def factor_correlations(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Correlation of the quality, value and momentum factors across all listed stocks."""
    return ST.pearson_matrix(FA.qvm_factors(*_qvm_inputs(spark, root, as_of), as_of), ["quality", "value", "momentum"])


def quality_rank_correlations(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Correlation of the return-on-equity, gross-profitability and cash-flow ranks."""
    ratios = FU.ratios(FU.consolidate(statements_frame(spark, root)))
    return ST.pearson_matrix(FA.quality_ranks(ratios, as_of), ["roe", "gpa", "cfo"])


def trim_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Price to book with its extreme 1% tails removed by percent rank."""
    val = valuation_frame(spark, root).select("ticker", "pbr")
    return FA.trim_outliers(val, "pbr").select("ticker", "pbr", "pbr_trimmed")


def winsorize(spark: SparkSession, root: str) -> DataFrame:
    """Price to book clipped at its 1st and 99th percentiles."""
    val = valuation_frame(spark, root).select("ticker", "pbr")
    return FA.winsorize(val, "pbr").select("ticker", "pbr", "pbr_winsorized")


# ---------------------------------------------------------------- valuation statistics


def _pbr_with_gpa(spark: SparkSession, root: str) -> DataFrame:
    val = valuation_frame(spark, root).where(F.col("pbr").isNotNull())
    ratios = FU.ratios(FU.consolidate(statements_frame(spark, root))).select("ticker", "fiscal_year", "gpa")
    return val.join(ratios, ["ticker", "fiscal_year"], "left").select("ticker", "pbr", "gpa")


def gpa_by_pbr_quintile(spark: SparkSession, root: str) -> DataFrame:
    """Mean gross profitability per price-to-book quintile (1 = cheapest)."""
    df = _pbr_with_gpa(spark, root)
    bucketed = df.withColumn("bucket", ntile_rank(F.col("pbr"), 5, "ticker"))
    return bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"),
                                         F.avg("gpa").alias("gpa_mean"))


def pbr_gpa_spearman(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of price to book with minus gross profitability."""
    df = _pbr_with_gpa(spark, root).select("pbr", (-F.col("gpa")).alias("neg_gpa"))
    return ST.spearman(df, "pbr", "neg_gpa").select(F.col("n").cast("bigint"), "rho")


def value_rank_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlations among the ascending minimum ranks of PER, PBR, PCR and PSR."""
    names = ["per", "pbr", "pcr", "psr"]
    val = valuation_frame(spark, root)
    ranks = val.select(*[min_rank(F.col(c)).alias(c) for c in names])
    return ST.pearson_matrix(ranks, names)



# ---------------------------------------------------------------- result SQL
#
# DuckDB statements of what the jobs above return, over the raw tables
# registered as views under their own names.  Snapshot pages are read with
# regular expressions here, an independent route to the same two values.

INGEST_SNAPSHOTS_SQL = """
WITH s AS (SELECT payload_id, ticker, fetched_at, http_status, try(decode(body)) AS html
           FROM payloads WHERE kind = 'snapshot'),
p AS (SELECT *,
             regexp_extract(html, 'id=[''"]quote-price[''"][^>]*>([^<]*)<', 1) AS price_text,
             list_extract(regexp_extract_all(
                 regexp_extract(html, '(?s)id=[''"]share-grid[''"].*?<table[^>]*>(.*?)</table>', 1),
                 '(?s)<tr[^>]*>(.*?)</tr>', 1), -1) AS last_row
      FROM s),
v AS (SELECT payload_id, ticker, fetched_at, http_status,
             TRY_CAST(trim(replace(price_text, ',', '')) AS DOUBLE) AS price,
             TRY_CAST(trim(replace(split_part(regexp_extract(last_row, '<td[^>]*>([^<]*)', 1),
                                              '/', 1), ',', '')) AS BIGINT) AS shares
      FROM p),
good AS (SELECT *, row_number() OVER (PARTITION BY ticker
                                      ORDER BY fetched_at DESC, payload_id DESC) AS r
         FROM v WHERE http_status = 200 AND price IS NOT NULL AND NOT isnan(price)
                  AND shares IS NOT NULL)
SELECT ticker, price, shares, fetched_at FROM good WHERE r = 1
"""

_LABELS_SQL = "VALUES " + ", ".join(
    f"('{label}', '{name}')" for label, name in FU.ACCOUNT_LABELS.items())

INGEST_STATEMENTS_SQL = f"""
WITH latest AS (SELECT DISTINCT c.* FROM statement_cells c
                WHERE c.fetched_at = (SELECT max(fetched_at) FROM statement_cells d
                                      WHERE d.ticker = c.ticker)),
annual AS (SELECT ticker, table_no, row_no, period, value_text,
                  replace(account, '{FU.EXPANDABLE_SUFFIX}', '') AS label
           FROM latest WHERE table_no IN (1, 3, 5) AND substr(period, 6, 2) = '12'),
first_pos AS (SELECT ticker, label, table_no, row_no FROM (
                SELECT *, row_number() OVER (PARTITION BY ticker, label
                                             ORDER BY table_no, row_no) AS r
                FROM (SELECT DISTINCT ticker, label, table_no, row_no FROM annual)) WHERE r = 1),
names AS (SELECT * FROM ({_LABELS_SQL}) t(label, account)),
mapped AS (SELECT a.ticker, TRY_CAST(substr(a.period, 1, 4) AS INTEGER) AS fiscal_year,
                  n.account, TRY_CAST(trim(replace(a.value_text, ',', '')) AS DOUBLE) AS value,
                  a.table_no, a.row_no
           FROM annual a JOIN first_pos f USING (ticker, label, table_no, row_no)
           JOIN names n USING (label))
SELECT ticker, fiscal_year, account, value FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, fiscal_year, account
                               ORDER BY table_no, row_no) AS r FROM mapped) WHERE r = 1
"""

CONSOLIDATE_STATEMENTS_SQL = f"""
SELECT ticker, fiscal_year,
       {", ".join(f"max(value) FILTER (WHERE account = '{a}') AS {a}" for a in FU.ACCOUNTS)}
FROM ({INGEST_STATEMENTS_SQL}) GROUP BY ticker, fiscal_year
"""


def _div(a: str, b: str) -> str:
    return f"CASE WHEN {b} <> 0 THEN {a} / {b} END"


FUNDAMENTAL_RATIOS_SQL = f"""
SELECT ticker, fiscal_year,
       {_div('net_income', 'assets')} AS roa, {_div('cfo', 'assets')} AS cfo,
       {_div('cfo', 'assets')} - {_div('net_income', 'assets')} AS accrual,
       {_div('long_term_debt', 'assets')} AS leverage,
       {_div('current_assets', 'current_liabilities')} AS liquidity,
       {_div('gross_profit', 'revenue')} AS margin, {_div('revenue', 'assets')} AS turnover,
       {_div('net_income', 'equity')} AS roe, {_div('gross_profit', 'assets')} AS gpa
FROM ({CONSOLIDATE_STATEMENTS_SQL})
"""

# Fiscal year that applies at the default as_of date (2019-12-30): 2018.
_FY = 2018

F_SCORE_SQL = f"""
WITH r AS ({FUNDAMENTAL_RATIOS_SQL}),
w AS ({CONSOLIDATE_STATEMENTS_SQL}),
j AS (SELECT c.*, p.roa AS p_roa, p.leverage AS p_leverage, p.liquidity AS p_liquidity,
             p.margin AS p_margin, p.turnover AS p_turnover, w.equity_issued
      FROM r c LEFT JOIN r p ON p.ticker = c.ticker AND p.fiscal_year = c.fiscal_year - 1
      JOIN w ON w.ticker = c.ticker AND w.fiscal_year = c.fiscal_year
      WHERE c.fiscal_year = {_FY}),
s AS (SELECT ticker,
             CAST(coalesce(roa > 0, false) AS INTEGER) AS s1,
             CAST(coalesce(cfo > 0, false) AS INTEGER) AS s2,
             CAST(coalesce(roa - p_roa > 0, false) AS INTEGER) AS s3,
             CAST(coalesce(accrual > 0, false) AS INTEGER) AS s4,
             CAST(coalesce(leverage - p_leverage <= 0, false) AS INTEGER) AS s5,
             CAST(coalesce(liquidity - p_liquidity > 0, false) AS INTEGER) AS s6,
             CAST(coalesce(equity_issued <= 0, true) AS INTEGER) AS s7,
             CAST(coalesce(margin - p_margin > 0, false) AS INTEGER) AS s8,
             CAST(coalesce(turnover - p_turnover > 0, false) AS INTEGER) AS s9
      FROM j)
SELECT DATE '{DEFAULT_AS_OF}' AS as_of, ticker, s1, s2, s3, s4, s5, s6, s7, s8, s9,
       CAST(s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 AS INTEGER) AS f_score,
       s1 + s2 + s3 + s4 + s5 + s6 + s7 + s8 + s9 >= 9 AS selected
FROM s
"""

F_SCORE_DISTRIBUTION_SQL = f"""
SELECT as_of, f_score, count(*) AS n,
       round(count(*) / sum(count(*)) OVER (), 3) AS share
FROM ({F_SCORE_SQL}) GROUP BY as_of, f_score
"""


def _ratio_sql(account: str) -> str:
    per_share = f"({account} * 1e8 / shares)"
    value = f"price / {per_share}"
    return (f"CASE WHEN {account} IS NOT NULL AND {account} <> 0 AND shares <> 0 "
            f"AND {value} >= 0 AND isfinite({value}) THEN {value} END")


BUILD_VALUATION_SQL = f"""
WITH snaps AS ({INGEST_SNAPSHOTS_SQL}),
st AS ({INGEST_STATEMENTS_SQL}),
latest AS (SELECT ticker, max(fiscal_year) AS fiscal_year FROM st GROUP BY ticker),
acc AS (SELECT l.ticker, l.fiscal_year,
               max(value) FILTER (WHERE account = 'net_income') AS net_income,
               max(value) FILTER (WHERE account = 'equity') AS equity,
               max(value) FILTER (WHERE account = 'cfo') AS cfo,
               max(value) FILTER (WHERE account = 'revenue') AS revenue
        FROM latest l JOIN st USING (ticker, fiscal_year) GROUP BY l.ticker, l.fiscal_year),
j AS (SELECT s.ticker, s.price, s.shares, a.* EXCLUDE (ticker)
      FROM snaps s LEFT JOIN acc a USING (ticker))
SELECT ticker, fiscal_year, {_ratio_sql('net_income')} AS per, {_ratio_sql('equity')} AS pbr,
       {_ratio_sql('cfo')} AS pcr, {_ratio_sql('revenue')} AS psr
FROM j
"""


def _avg_rank_sql(expr: str, order: str = "ASC") -> str:
    """1 + strictly better + (ties - 1) / 2 over non-null values, compared at 12 decimals."""
    r = f"round({expr}, 12)"
    return (f"CASE WHEN {expr} IS NOT NULL THEN rank() OVER (ORDER BY {r} {order} NULLS LAST)"
            f" + (count(*) OVER (PARTITION BY {r}) - 1) / 2.0 END")


def _min_rank_sql(expr: str, order: str = "ASC") -> str:
    return f"CASE WHEN {expr} IS NOT NULL THEN rank() OVER (ORDER BY {expr} {order} NULLS LAST) END"


VALUE_PBR_SQL = f"""
WITH v AS (SELECT ticker, pbr AS score FROM ({BUILD_VALUATION_SQL}) WHERE pbr IS NOT NULL),
r AS (SELECT *, {_avg_rank_sql('score')} AS rank FROM v)
SELECT r.ticker, s.name, r.score, r.rank FROM r LEFT JOIN securities s USING (ticker)
WHERE r.rank <= 30
"""

VALUE_COMPOSITE_SQL = f"""
WITH v AS ({BUILD_VALUATION_SQL}),
sc AS (SELECT ticker, CAST({_min_rank_sql('per')} + {_min_rank_sql('pbr')}
                      + {_min_rank_sql('pcr')} + {_min_rank_sql('psr')} AS DOUBLE) AS score FROM v),
r AS (SELECT *, {_avg_rank_sql('score')} AS rank FROM sc WHERE score IS NOT NULL)
SELECT r.ticker, s.name, r.score, r.rank FROM r LEFT JOIN securities s USING (ticker)
WHERE r.rank <= 30
"""

QUALITY_COMPOSITE_SQL = f"""
WITH q AS (SELECT * FROM ({FUNDAMENTAL_RATIOS_SQL}) WHERE fiscal_year = {_FY}),
sc AS (SELECT ticker, CAST({_min_rank_sql('roe', 'DESC')} + {_min_rank_sql('gpa', 'DESC')}
                      + {_min_rank_sql('cfo', 'DESC')} AS DOUBLE) AS score FROM q),
r AS (SELECT *, {_avg_rank_sql('score')} AS rank FROM sc WHERE score IS NOT NULL)
SELECT DATE '{DEFAULT_AS_OF}' AS as_of, r.ticker, s.name, r.score, r.rank
FROM r LEFT JOIN securities s USING (ticker) WHERE r.rank <= 30
"""


def _trailing_avg_rank_sql(expr: str) -> str:
    """Average rank descending; nulls take the trailing ranks one each in ticker order."""
    return (f"CASE WHEN {expr} IS NOT NULL THEN {_avg_rank_sql(expr, 'DESC')}"
            f" ELSE count({expr}) OVER () + row_number() OVER (PARTITION BY {expr} IS NULL"
            f" ORDER BY ticker) END")


MAGIC_FORMULA_SQL = f"""
WITH w AS (SELECT * FROM ({CONSOLIDATE_STATEMENTS_SQL}) WHERE fiscal_year = {_FY}),
j AS (SELECT w.*, v.per FROM w LEFT JOIN ({BUILD_VALUATION_SQL}) v USING (ticker)),
b AS (SELECT ticker, net_income + income_tax + interest_expense AS ebit,
             per * net_income AS market_cap, liabilities,
             cash - CASE WHEN current_liabilities - current_assets + cash IS NOT NULL
                         THEN greatest(0.0, current_liabilities - current_assets + cash) END
               AS excess_cash,
             (current_assets - current_liabilities) + (non_current_assets - depreciation) AS capital
      FROM j),
f AS (SELECT ticker, {_div('ebit', '(market_cap + liabilities - excess_cash)')} AS ey,
             {_div('ebit', 'capital')} AS roc FROM b),
sc AS (SELECT *, {_trailing_avg_rank_sql('ey')} + {_trailing_avg_rank_sql('roc')} AS score FROM f),
r AS (SELECT *, {_avg_rank_sql('score')} AS rank FROM sc)
SELECT DATE '{DEFAULT_AS_OF}' AS as_of, ticker, ey, roc, score, rank FROM r WHERE rank <= 30
"""


def _z_sql(expr: str) -> str:
    sd = f"stddev_samp({expr}) OVER ()"
    return f"CASE WHEN {sd} <> 0 THEN ({expr} - avg({expr}) OVER ()) / {sd} END"


def _qvm_sql() -> str:
    from quantspark.plans.market import MOMENTUM_HORIZONS_SQL
    ranks = {
        "roe": "DESC", "gpa": "DESC", "cfo": "DESC",
        "per": "ASC", "pbr": "ASC", "pcr": "ASC", "psr": "ASC",
        "ret_60": "DESC", "ret_120": "DESC", "ret_252": "DESC"}
    rank_cols = ", ".join(f"{_min_rank_sql(c, o)} AS r_{c}" for c, o in ranks.items())
    z_cols = ", ".join(f"{_z_sql('r_' + c)} AS z_{c}" for c in ranks)
    return f"""
    WITH u AS (SELECT DISTINCT ticker FROM securities),
    q AS (SELECT ticker, roe, gpa, cfo FROM ({FUNDAMENTAL_RATIOS_SQL}) WHERE fiscal_year = {_FY}),
    v AS (SELECT ticker, per, pbr, pcr, psr FROM ({BUILD_VALUATION_SQL})),
    m AS (SELECT ticker, ret_60, ret_120, ret_252 FROM ({MOMENTUM_HORIZONS_SQL})),
    j AS (SELECT * FROM u LEFT JOIN q USING (ticker) LEFT JOIN v USING (ticker)
          LEFT JOIN m USING (ticker)),
    rk AS (SELECT ticker, {rank_cols} FROM j),
    zz AS (SELECT ticker, {z_cols} FROM rk),
    f AS (SELECT ticker, z_roe + z_gpa + z_cfo AS quality,
                 z_per + z_pbr + z_pcr + z_psr AS value,
                 z_ret_60 + z_ret_120 + z_ret_252 AS momentum FROM zz),
    sc AS (SELECT *, {_z_sql('quality')} * {FA.QVM_WEIGHT} + {_z_sql('value')} * {FA.QVM_WEIGHT}
                     + {_z_sql('momentum')} * {FA.QVM_WEIGHT} AS score FROM f),
    r AS (SELECT *, {_avg_rank_sql('score')} AS rank FROM sc WHERE score IS NOT NULL)
    SELECT DATE '{DEFAULT_AS_OF}' AS as_of, ticker, quality, value, momentum, score, rank
    FROM r WHERE rank <= 30
    """


QVM_PORTFOLIO_SQL = _qvm_sql()


def _qvm_profile_sql() -> str:
    from quantspark.plans.market import MOMENTUM_HORIZONS_SQL
    return f"""
    WITH wide AS (
      SELECT p.as_of, p.ticker, s.name, {", ".join(FA.QUALITY + FA.VALUE + FA.MOMENTUM)}
      FROM ({QVM_PORTFOLIO_SQL}) p JOIN (SELECT ticker, name FROM securities) s USING (ticker)
      LEFT JOIN (SELECT * FROM ({FUNDAMENTAL_RATIOS_SQL}) WHERE fiscal_year = {_FY}) q USING (ticker)
      LEFT JOIN ({BUILD_VALUATION_SQL}) v USING (ticker)
      LEFT JOIN ({MOMENTUM_HORIZONS_SQL}) m USING (ticker)),
    long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (
               value FOR indicator IN ({", ".join(FA.QUALITY + FA.VALUE + FA.MOMENTUM)})))
    SELECT *, CASE WHEN count(value) OVER i = count(*) OVER i THEN avg(value) OVER i END AS portfolio_mean
    FROM long WINDOW i AS (PARTITION BY indicator)
    """


QVM_PROFILE_SQL = _qvm_profile_sql()


def _pct_rank_sql(expr: str) -> str:
    n = f"count({expr}) OVER ()"
    return (f"CASE WHEN {expr} IS NOT NULL THEN CASE WHEN {n} > 1 THEN "
            f"(rank() OVER (ORDER BY {expr} NULLS LAST) - 1) / ({n} - 1) ELSE 0.0 END END")


TRIM_OUTLIERS_SQL = f"""
WITH a AS (SELECT ticker, pbr, {_pct_rank_sql('pbr')} AS pr FROM ({BUILD_VALUATION_SQL})),
b AS (SELECT ticker, pbr, CASE WHEN pr <= 0.99 THEN pbr END AS t FROM a),
c AS (SELECT ticker, pbr, t, {_pct_rank_sql('t')} AS pr2 FROM b)
SELECT ticker, pbr, CASE WHEN pr2 >= 0.01 THEN t END AS pbr_trimmed FROM c
"""

WINSORIZE_SQL = f"""
WITH v AS ({BUILD_VALUATION_SQL}),
q AS (SELECT quantile_cont(pbr, 0.01) AS lo, quantile_cont(pbr, 0.99) AS hi FROM v)
SELECT ticker, pbr, CASE WHEN pbr < lo THEN lo WHEN pbr > hi THEN hi ELSE pbr END AS pbr_winsorized
FROM v, q
"""

_PBR_GPA_SQL = f"""
    SELECT v.ticker, v.pbr, r.gpa
    FROM ({BUILD_VALUATION_SQL}) v
    LEFT JOIN ({FUNDAMENTAL_RATIOS_SQL}) r
      ON r.ticker = v.ticker AND r.fiscal_year = v.fiscal_year
    WHERE v.pbr IS NOT NULL"""

GPA_BY_PBR_QUINTILE_SQL = f"""
SELECT CAST(bucket AS INTEGER) AS bucket, count(*) AS n, avg(gpa) AS gpa_mean
FROM (SELECT *, ntile(5) OVER (ORDER BY pbr, ticker) AS bucket FROM ({_PBR_GPA_SQL}))
GROUP BY bucket
"""

PBR_GPA_SPEARMAN_SQL = f"""
WITH j AS (SELECT * FROM ({_PBR_GPA_SQL}) WHERE gpa IS NOT NULL),
r AS (SELECT rank() OVER (ORDER BY pbr) + (count(*) OVER (PARTITION BY pbr) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY -gpa) + (count(*) OVER (PARTITION BY gpa) - 1) / 2.0 AS rb
      FROM j)
SELECT count(*) AS n, corr(ra, rb) AS rho FROM r
"""

_VALUE_NAMES = ["per", "pbr", "pcr", "psr"]

VALUE_RANK_CORRELATIONS_SQL = f"""
WITH r AS (SELECT {", ".join(f"{_min_rank_sql(c)} AS {c}" for c in _VALUE_NAMES)}
           FROM ({BUILD_VALUATION_SQL})),
c AS (SELECT * FROM r WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _VALUE_NAMES)})
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, corr({a}, {b}) AS corr FROM c"
    for a in _VALUE_NAMES for b in _VALUE_NAMES)
