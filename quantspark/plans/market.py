"""Market-data jobs: landing quotes, the price panel, returns and price screens.

Every job takes the session and the folder holding the raw tables and
returns a DataFrame; landing jobs also write their tables under the
session's output folder (see ``quantspark.session.output_root``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantspark.operators import quotes as Q
from quantspark.operators import screens as S
from quantspark.operators.sectors import join_sectors, sector_assignments
from quantspark.sources.sinks import dataset_root, replace_partitions, upsert_partitions
from quantspark.sources.tables import read_table
from quantspark.sources.text_files import read_wide, write_wide
from quantspark.session import join_path

DEFAULT_AS_OF = "2019-12-30"
SCREEN_DAYS = 252
SCREEN_SIZE = 30

CLEAN_SCHEMA = "ticker string, date date, close double, volume bigint, fetched_at timestamp_ntz"
# The clean and quarantine quote tables are partitioned by year, then month.
CLEAN_PARTITIONS = ["year", "month"]


# ---------------------------------------------------------------- landing


def land_quotes(spark: SparkSession, raw: DataFrame, out_root: str) -> tuple[str, str]:
    """Upsert cleaned quotes and their rejects under ``out_root``.

    clean_quotes is partitioned by year, then month, of date and merged on (ticker, date)
    with the latest-fetch rule; quarantine_quotes keeps every distinct
    rejected row with its reason.  Both writes are idempotent.
    """
    clean_path = join_path(out_root, "clean_quotes")
    reject_path = join_path(out_root, "quarantine_quotes")
    tagged = Q.tag_quotes(raw)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    # The good rows go in as they are: the merge rule is the only aggregate,
    # and the touched months come from a cheap scan of the same rows.  Month
    # folders under each year keep an upsert of recent quotes from
    # rewriting the whole year.
    upsert_partitions(spark, with_month_partitions(good), clean_path, CLEAN_PARTITIONS,
                      lambda df: with_month_partitions(Q.latest_fetch(df)))
    upsert_partitions(spark, with_month_partitions(bad), reject_path, CLEAN_PARTITIONS,
                      lambda df: df.distinct())
    return clean_path, reject_path


def with_month_partitions(df: DataFrame) -> DataFrame:
    """Add the (year, month) partition columns of the landed quote tables."""
    return df.withColumn("year", F.year("date")).withColumn("month", F.month("date"))


def read_clean_quotes(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(CLEAN_SCHEMA + ", year int, month int").parquet(path)
            .drop("year", "month"))


def clean_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Land raw quotes as one trusted close per ticker and trading day."""
    clean_path, _ = land_quotes(spark, read_table(spark, root, "quotes"),
                                dataset_root(spark, root))
    return read_clean_quotes(spark, clean_path)


# Where research jobs take clean quotes from: "raw" (default) computes them
# from the raw rows on every run; "landed" reads the clean table that
# clean_quotes, stream_clean_quotes or refresh_research_tables keep current.
QUOTES_SOURCE_CONF = "spark.quantspark.quotes.source"


def reads_landed_quotes(spark: SparkSession) -> bool:
    return spark.conf.get(QUOTES_SOURCE_CONF, "raw") == "landed"


def clean_quotes_frame(spark: SparkSession, root: str) -> DataFrame:
    """The clean quote table, from the raw rows or from the landed table.

    Reading the landed table skips the de-duplication of every raw copy; its
    files each hold one year, so date filters that reach the scan skip whole
    files by their statistics.
    """
    if reads_landed_quotes(spark):
        # The year partition column stays, so jobs that know their date range
        # can prune whole year folders (see quotes.window_returns).
        return (spark.read.schema(CLEAN_SCHEMA + ", year int, month int")
                .parquet(join_path(dataset_root(spark, root), "clean_quotes")).drop("month"))
    return Q.clean_quotes(read_table(spark, root, "quotes"))


def screen_window_returns(spark: SparkSession, root: str, as_of: str, n: int) -> DataFrame:
    """Daily returns on the last n calendar dates up to as_of, for the screens."""
    if reads_landed_quotes(spark):
        return Q.window_returns(clean_quotes_frame(spark, root), as_of, n)
    raw = read_table(spark, root, "quotes")
    return Q.window_returns(Q.clean_quotes(raw), as_of, n, good=Q.good_quotes(raw))


def build_price_panel(spark: SparkSession, root: str) -> DataFrame:
    """Clean closes on the shared calendar, last close carried forward.

    Written as the panel table partitioned by year of date.
    """
    panel = Q.price_panel(clean_quotes_frame(spark, root))
    path = join_path(dataset_root(spark, root), "price_panel")
    replace_partitions(spark, panel.withColumn("year", F.year("date")), path, ["year"])
    return spark.read.schema("ticker string, date date, close double, filled boolean, year int") \
        .parquet(path).drop("year")


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily simple returns of every stock on the shared calendar."""
    return Q.daily_returns(clean_quotes_frame(spark, root))


def export_ticker_files(spark: SparkSession, root: str) -> DataFrame:
    """One folder per ticker with its clean (date, close) history.

    Dynamic partition overwrite replaces the folders of the tickers written
    and leaves the others alone.  Reading back with an explicit schema keeps
    the ticker a six-character string (partition inference would make it an
    integer and drop leading zeros).
    """
    # The write rebalances by ticker, so every folder gets its own few files
    # instead of one file per task.  A ticker holds at most one clean row per
    # trading day, so no folder grows with the raw copies.
    clean = clean_quotes_frame(spark, root).select("ticker", "date", "close")
    path = join_path(dataset_root(spark, root), "ticker_files")
    replace_partitions(spark, clean, path, ["ticker"])
    return (spark.read.schema("date date, close double, ticker string").parquet(path)
            .join(clean.select("ticker").distinct(), "ticker", "left_semi")
            .select("ticker", "date", "close"))


def export_wide_panel(spark: SparkSession, root: str) -> DataFrame:
    """Writes the price panel as a text table with a column per stock, and reads it back into long rows.

    Each run writes a folder of its own.
    """
    folder = join_path(dataset_root(spark, root), "wide_panel", uuid.uuid4().hex)
    write_wide(Q.price_panel(clean_quotes_frame(spark, root)).select("ticker", "date", "close"), folder)
    return read_wide(spark, folder)


def yearly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-year compounded returns per ticker (NULL returns skipped)."""
    clean = clean_quotes_frame(spark, root)
    rets = Q.daily_returns(clean)
    cal = Q.calendar_dates(clean)
    year_end = cal.groupBy(F.year("date").alias("year")).agg(F.max("date").alias("date"))
    per_year = (rets.where(F.col("ret").isNotNull())
                .groupBy("ticker", F.year("date").alias("year"))
                .agg((F.product(1.0 + F.col("ret")) - 1.0).alias("ret"),
                     F.count("ret").alias("n")))
    return per_year.join(F.broadcast(year_end), "year").select(
        "ticker", F.col("year").cast("int").alias("year"), "date", "ret", "n")


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate cross-sectional return quantiles for every trading day.

    ``percentile_approx`` with accuracy 10000 keeps the rank error below
    1/10000 of the day's count, and merges partial sketches per date.
    """
    rets = Q.daily_returns(clean_quotes_frame(spark, root)).where(F.col("ret").isNotNull())
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    q = F.percentile_approx("ret", probs, 10000)
    agg = rets.groupBy("date").agg(F.count("ret").alias("n"), q.alias("q"))
    names = ["q01", "q05", "q25", "q50", "q75", "q95", "q99"]
    return agg.select("date", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def market_beta(spark: SparkSession, root: str, start: str = "2016-01-01",
                end: str = "2018-12-31") -> DataFrame:
    """Per-ticker regression of daily return on the equal-weighted market return.

    The market return is a mean window per date (one row per ticker and
    date), so the returns are read once: no join of the returns with an
    aggregate of themselves. Fewer than three dates give no statistics.
    """
    from quantspark.operators.stats import simple_regression
    first, last = (F.lit(day).cast("date") for day in (start, end))
    # Closes are carried forward only, so later quotes change no return of the range.
    rets = Q.daily_returns(clean_quotes_frame(spark, root).where(F.col("date") <= last)).where(F.col("date") >= first)
    with_market = rets.withColumn("mkt", F.avg("ret").over(Window.partitionBy("date")))
    fit = simple_regression(with_market, ["ticker"], y="ret", x="mkt", present="ret")
    statistics = {"alpha": F.col("intercept"), "beta": F.col("slope"),
                  "t_beta": F.try_divide(F.col("slope"), F.col("slope_se")), "r2": F.col("r2")}
    return fit.where(F.col("present") > 0).select(
        "ticker", *(F.when(F.col("n") >= 3, value).alias(name) for name, value in statistics.items()),
        F.col("n").cast("bigint").alias("n"))


# ---------------------------------------------------------------- screens


def _window_returns(spark: SparkSession, root: str, as_of: str, n: int) -> DataFrame:
    return screen_window_returns(spark, root, as_of, n)


def _named_screen(spark, root, scores, as_of, k, descending) -> DataFrame:
    chosen = S.screen(scores, as_of, k, descending)
    named = S.with_names(chosen, read_table(spark, root, "securities"))
    return named.select("as_of", "ticker", "name", "score", "rank")


def low_vol_daily(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                  n: int = SCREEN_DAYS, k: int = SCREEN_SIZE) -> DataFrame:
    """Lowest annualised daily volatility over the last n trading days."""
    scores = S.low_vol_daily_scores(_window_returns(spark, root, as_of, n), n)
    return _named_screen(spark, root, scores, as_of, k, descending=False)


def low_vol_weekly(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                   n: int = SCREEN_DAYS, k: int = SCREEN_SIZE) -> DataFrame:
    """Lowest annualised weekly volatility over the last n trading days."""
    scores = S.low_vol_weekly_scores(_window_returns(spark, root, as_of, n), n)
    return _named_screen(spark, root, scores, as_of, k, descending=False)


def momentum_12m(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 n: int = SCREEN_DAYS, k: int = SCREEN_SIZE) -> DataFrame:
    """Highest cumulative return over the last n trading days."""
    scores = S.momentum_scores(_window_returns(spark, root, as_of, n), n)
    return _named_screen(spark, root, scores, as_of, k, descending=True)


def momentum_risk_adjusted(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                           n: int = SCREEN_DAYS, k: int = SCREEN_SIZE) -> DataFrame:
    """Highest cumulative return per unit of annualised volatility."""
    scores = S.risk_adjusted_momentum_scores(_window_returns(spark, root, as_of, n), n)
    return _named_screen(spark, root, scores, as_of, k, descending=True)


def momentum_sector_neutral(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                            n: int = SCREEN_DAYS, k: int = SCREEN_SIZE) -> DataFrame:
    """Best momentum relative to the stock's own sector, ranked across sectors."""
    momentum = S.momentum_scores(_window_returns(spark, root, as_of, n), n)
    sectors = join_sectors(read_table(spark, root, "securities"),
                           sector_assignments(read_table(spark, root, "sector_docs")))
    scores = S.sector_neutral_scores(momentum, sectors)
    chosen = S.screen(scores, as_of, k, descending=True)
    return chosen.select("as_of", "ticker", "sector", "score", "rank")


def momentum_horizons(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                      horizons=(60, 120, 252)) -> DataFrame:
    """3, 6 and 12-month cumulative returns of every ticker at one date."""
    wret = _window_returns(spark, root, as_of, max(horizons))
    return S.momentum_horizons(wret, horizons).select(
        F.lit(as_of).cast("date").alias("as_of"), "ticker", *[f"ret_{h}" for h in horizons])


def screen_overlap(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tickers picked by both the low-volatility and the momentum screens."""
    low = low_vol_daily(spark, root, as_of).select("as_of", "ticker")
    mom = momentum_12m(spark, root, as_of).select("as_of", "ticker")
    return low.intersect(mom)


def screen_sectors(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, n: int = SCREEN_DAYS,
                   k: int = SCREEN_SIZE) -> DataFrame:
    """How many stocks of each sector the momentum screen selects, plain and relative to sectors."""
    momentum = S.momentum_scores(_window_returns(spark, root, as_of, n), n)
    sectors = join_sectors(read_table(spark, root, "securities"),
                           sector_assignments(read_table(spark, root, "sector_docs"))).select("ticker", "sector")
    plain = S.screen(momentum, as_of, k, descending=True).join(sectors, "ticker", "left")
    neutral = S.screen(S.sector_neutral_scores(momentum, sectors), as_of, k, descending=True)
    chosen = [rows.select("as_of", F.lit(name).alias("screen"), "sector")
              for name, rows in (("momentum_12m", plain), ("momentum_sector_neutral", neutral))]
    return chosen[0].unionByName(chosen[1]).groupBy("as_of", "screen", "sector").agg(F.count("*").alias("stocks"))


# ---------------------------------------------------------------- result SQL
#
# DuckDB statements of what the jobs above return, over the raw tables
# registered as views under their own names.  The tests run them beside the
# Spark jobs and compare the results.

CLEAN_QUOTES_SQL = """
SELECT ticker, date, close, volume, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY fetched_at DESC, close DESC, volume DESC) AS rn
  FROM quotes
  WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
    AND dayofweek(date) NOT IN (0, 6)
) WHERE rn = 1
"""

BUILD_PRICE_PANEL_SQL = f"""
WITH clean AS ({CLEAN_QUOTES_SQL}),
calendar AS (SELECT DISTINCT date FROM clean),
tickers AS (SELECT DISTINCT ticker FROM clean),
grid AS (SELECT ticker, date FROM tickers CROSS JOIN calendar)
SELECT g.ticker, g.date,
       last_value(c.close IGNORE NULLS) OVER (
         PARTITION BY g.ticker ORDER BY g.date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
       c.close IS NULL AS filled
FROM grid g LEFT JOIN clean c ON c.ticker = g.ticker AND c.date = g.date
"""

DAILY_RETURNS_SQL = f"""
WITH panel AS ({BUILD_PRICE_PANEL_SQL})
SELECT ticker, date,
       close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret
FROM panel
"""

EXPORT_WIDE_PANEL_SQL = f"SELECT ticker, date, close FROM ({BUILD_PRICE_PANEL_SQL})"

EXPORT_TICKER_FILES_SQL = f"""
SELECT ticker, date, close FROM ({CLEAN_QUOTES_SQL})
"""

YEARLY_RETURNS_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL}),
year_end AS (SELECT year(date) AS year, max(date) AS date FROM r GROUP BY year(date))
SELECT r.ticker, CAST(year(r.date) AS INTEGER) AS year, y.date,
       product(1 + r.ret) - 1 AS ret, count(r.ret) AS n
FROM r JOIN year_end y ON y.year = year(r.date)
WHERE r.ret IS NOT NULL
GROUP BY r.ticker, year(r.date), y.date
"""

MARKET_BETA_SQL = f"""
WITH r AS (SELECT * FROM ({DAILY_RETURNS_SQL})
           WHERE date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'),
market AS (SELECT date, avg(ret) AS mkt FROM r GROUP BY date),
pairs AS (SELECT r.ticker, r.ret AS y, m.mkt AS x FROM r JOIN market m USING (date)
          WHERE r.ret IS NOT NULL AND m.mkt IS NOT NULL),
fit AS (
  SELECT ticker, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy,
         covar_pop(x, y) AS cxy, avg(x) AS mx, avg(y) AS my
  FROM pairs GROUP BY ticker),
coef AS (
  SELECT *, CASE WHEN n >= 3 AND vx > 0 THEN cxy / vx END AS beta FROM fit),
resid AS (
  SELECT c.ticker, sum(power(p.y - (c.my - c.beta * c.mx) - c.beta * p.x, 2)) AS sse
  FROM pairs p JOIN coef c USING (ticker) GROUP BY c.ticker),
tickers AS (SELECT DISTINCT ticker FROM r WHERE ret IS NOT NULL)
SELECT t.ticker,
       c.my - c.beta * c.mx AS alpha,
       c.beta,
       CASE WHEN c.n >= 3 AND c.vx > 0 AND e.sse > 1e-30
            THEN c.beta / sqrt(e.sse / (c.n - 2) / (c.vx * c.n)) END AS t_beta,
       CASE WHEN c.n >= 3 AND c.vx > 0 AND c.vy > 0 THEN c.cxy * c.cxy / (c.vx * c.vy) END AS r2,
       coalesce(c.n, 0) AS n
FROM tickers t LEFT JOIN coef c USING (ticker) LEFT JOIN resid e USING (ticker)
"""


def _window_sql(n: int, as_of: str = DEFAULT_AS_OF) -> str:
    return f"""
    r AS ({DAILY_RETURNS_SQL}),
    win AS (SELECT DISTINCT date FROM r WHERE date <= DATE '{as_of}'
            ORDER BY date DESC LIMIT {n}),
    w AS (SELECT r.* FROM r JOIN win USING (date))"""


def _ranked_screen_sql(scores_cte: str, n: int, descending: bool, extra: str = "name",
                       k: int = SCREEN_SIZE, as_of: str = DEFAULT_AS_OF) -> str:
    order = "DESC" if descending else "ASC"
    name_join = ("LEFT JOIN securities s USING (ticker)" if extra == "name" else "")
    return f"""
    WITH {_window_sql(n, as_of)},
    scores AS ({scores_cte}),
    ranked AS (
      SELECT *, rank() OVER (ORDER BY round(score, 12) {order})
                + (count(*) OVER (PARTITION BY round(score, 12)) - 1) / 2.0 AS rank
      FROM scores WHERE score IS NOT NULL)
    SELECT DATE '{as_of}' AS as_of, ranked.ticker, {extra}, score, rank
    FROM ranked {name_join}
    WHERE rank <= {k}
    """


LOW_VOL_DAILY_SQL = _ranked_screen_sql("""
    SELECT ticker, CASE WHEN count(ret) = count(*) AND stddev_samp(ret) <> 0
                        THEN stddev_samp(ret) * sqrt(252) END AS score
    FROM w GROUP BY ticker""", SCREEN_DAYS, descending=False)

LOW_VOL_WEEKLY_SQL = _ranked_screen_sql("""
    SELECT ticker, CASE WHEN stddev_samp(wr) <> 0 THEN stddev_samp(wr) * sqrt(52) END AS score
    FROM (SELECT ticker, date_trunc('week', date) AS wk, product(1 + ret) - 1 AS wr
          FROM w WHERE ticker IN (SELECT ticker FROM w GROUP BY ticker
                                  HAVING count(ret) = count(*))
          GROUP BY ticker, date_trunc('week', date))
    GROUP BY ticker""", SCREEN_DAYS, descending=False)

MOMENTUM_12M_SQL = _ranked_screen_sql("""
    SELECT ticker, CASE WHEN count(ret) = count(*) THEN product(1 + ret) - 1 END AS score
    FROM w GROUP BY ticker""", SCREEN_DAYS, descending=True)

MOMENTUM_RISK_ADJUSTED_SQL = _ranked_screen_sql("""
    SELECT ticker, CASE WHEN count(ret) = count(*) AND stddev_samp(ret) <> 0
                        THEN (product(1 + ret) - 1) / (stddev_samp(ret) * sqrt(252)) END AS score
    FROM w GROUP BY ticker""", SCREEN_DAYS, descending=True)

MOMENTUM_HORIZONS_SQL = f"""
WITH {_window_sql(SCREEN_DAYS)},
pos AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS p FROM win)
SELECT DATE '{DEFAULT_AS_OF}' AS as_of, ticker,
       CASE WHEN count(CASE WHEN p <= 60 THEN ret END) = count(CASE WHEN p <= 60 THEN 1 END)
            THEN product(CASE WHEN p <= 60 THEN 1 + ret END) - 1 END AS ret_60,
       CASE WHEN count(CASE WHEN p <= 120 THEN ret END) = count(CASE WHEN p <= 120 THEN 1 END)
            THEN product(CASE WHEN p <= 120 THEN 1 + ret END) - 1 END AS ret_120,
       CASE WHEN count(ret) = count(*) THEN product(1 + ret) - 1 END AS ret_252
FROM w JOIN pos USING (date)
GROUP BY ticker
"""

SCREEN_OVERLAP_SQL = f"""
SELECT as_of, ticker FROM ({LOW_VOL_DAILY_SQL})
INTERSECT
SELECT as_of, ticker FROM ({MOMENTUM_12M_SQL})
"""


def _sector_neutral_sql() -> str:
    from quantspark.plans.explore import JOIN_SECTORS_SQL
    return _ranked_screen_sql(f"""
    SELECT ticker, sector,
           CASE WHEN sector IS NOT NULL AND stddev_samp(m) OVER (PARTITION BY sector) <> 0
                THEN (m - avg(m) OVER (PARTITION BY sector))
                     / stddev_samp(m) OVER (PARTITION BY sector) END AS score
    FROM (SELECT mom.ticker, s.sector, mom.m
          FROM (SELECT ticker, CASE WHEN count(ret) = count(*) THEN product(1 + ret) - 1 END AS m
                FROM w GROUP BY ticker) mom
          LEFT JOIN ({JOIN_SECTORS_SQL}) s USING (ticker))""",
                             SCREEN_DAYS, descending=True, extra="sector")


MOMENTUM_SECTOR_NEUTRAL_SQL = _sector_neutral_sql()


def _screen_sectors_sql() -> str:
    from quantspark.plans.explore import JOIN_SECTORS_SQL
    return f"""
    SELECT as_of, 'momentum_12m' AS screen, s.sector, count(*) AS stocks
    FROM ({MOMENTUM_12M_SQL}) m LEFT JOIN ({JOIN_SECTORS_SQL}) s USING (ticker) GROUP BY as_of, s.sector
    UNION ALL
    SELECT as_of, 'momentum_sector_neutral', sector, count(*)
    FROM ({MOMENTUM_SECTOR_NEUTRAL_SQL}) GROUP BY as_of, sector"""


SCREEN_SECTORS_SQL = _screen_sectors_sql()
