"""Fund jobs: bar cleaning, covariance, allocation solves, backtests and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantspark.functions.ranking import average_rank
from quantspark.operators import allocation as AL
from quantspark.operators import backtest as BT
from quantspark.operators import covariance as CV
from quantspark.operators import performance as PF
from quantspark.operators import timeseries as TS
from quantspark.operators.correlation import pairwise_correlations
from quantspark.operators.rebalancing import renewed_allocations
from quantspark.session import checkpoint_root, join_path
from quantspark.sources.sinks import dataset_root, replace_partitions
from quantspark.sources.tables import read_table

RISKY, SAFE, TIMING_MONTHS = "ZAAAA", "ZCAAA", 10
LOOKBACK_MONTHS, TOP_FUNDS, LOWER, UPPER = 12, 5, 0.1, 0.3
FEE = 0.003


# ---------------------------------------------------------------- fund bars


def fund_returns(bars: DataFrame) -> DataFrame:
    """One row per (symbol, date) with the total return from adjusted prices.

    ret = adjusted / previous row's adjusted - 1 over the fund's own rows; a
    NULL adjusted gives NULL on its row and the next (it is not skipped).
    """
    one = bars.groupBy("symbol", "date").agg(F.first("close", ignorenulls=True).alias("close"),
                                             F.first("adjusted", ignorenulls=True).alias("adjusted"))
    w = Window.partitionBy("symbol").orderBy("date")
    return one.withColumn("ret", F.try_divide(F.col("adjusted"), F.lag("adjusted").over(w)) - 1.0)


def fund_returns_frame(spark: SparkSession, root: str) -> DataFrame:
    return fund_returns(read_table(spark, root, "fund_bars"))


def ingest_fund_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean fund bars with daily total returns; written partitioned by year."""
    rets = fund_returns_frame(spark, root)
    path = join_path(dataset_root(spark, root), "fund_returns")
    replace_partitions(spark, rets.withColumn("year", F.year("date")), path, ["year"])
    return (spark.read.schema("symbol string, date date, close double, adjusted double, "
                              "ret double, year int").parquet(path)
            .select("symbol", "date", "close", "adjusted", "ret"))


def fund_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily returns between all pairs of funds, each over the dates both traded."""
    return pairwise_correlations(fund_returns_frame(spark, root), read_table(spark, root, "fund_bars"))


# ---------------------------------------------------------------- covariance and solves


def _members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "asset_bounds").select(
        "portfolio_id", "symbol", "lower", "upper", "budget").distinct()


def _portfolio_cov(spark: SparkSession, root: str) -> DataFrame:
    members = _members(spark, root).select("portfolio_id", "symbol")
    return CV.grouped_covariance(fund_returns_frame(spark, root), members, ["portfolio_id"])


def asset_covariance(spark: SparkSession, root: str) -> DataFrame:
    """Sample covariance of daily fund returns among each portfolio's members."""
    return _portfolio_cov(spark, root)


def _solve(spark: SparkSession, root: str, method: str) -> DataFrame:
    return AL.solve_groups(_portfolio_cov(spark, root), _members(spark, root),
                           ["portfolio_id"], method)


def min_variance(spark: SparkSession, root: str) -> DataFrame:
    """Long-only, fully invested minimum-variance weights per portfolio."""
    return _solve(spark, root, "min_variance").select(
        "portfolio_id", "symbol", "weight", "variance", "status")


def min_variance_bounded(spark: SparkSession, root: str) -> DataFrame:
    """Minimum-variance weights within each asset's bounds."""
    return _solve(spark, root, "min_variance_bounded").select(
        "portfolio_id", "symbol", "weight", "variance", "status")


def max_diversification(spark: SparkSession, root: str) -> DataFrame:
    """Weights maximising the diversification ratio."""
    return _solve(spark, root, "max_diversification").select(
        "portfolio_id", "symbol", "weight", "ratio", "status")


def max_diversification_bounded(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-diversification weights within each asset's bounds."""
    return _solve(spark, root, "max_diversification_bounded").select(
        "portfolio_id", "symbol", "weight", "ratio", "status")


def risk_parity(spark: SparkSession, root: str) -> DataFrame:
    """Weights with equal risk contributions."""
    return _solve(spark, root, "risk_parity").select(
        "portfolio_id", "symbol", "weight", "contribution", "status")


def risk_budget(spark: SparkSession, root: str) -> DataFrame:
    """Weights whose risk contributions match each asset's budget."""
    return _solve(spark, root, "risk_budget").select(
        "portfolio_id", "symbol", "budget", "weight", "contribution", "status")


def risk_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's share of variance under the portfolio's latest target weights."""
    t = BT.clean_targets(read_table(spark, root, "target_weights"))
    latest = t.groupBy("portfolio_id").agg(F.max("rebalance_date").alias("rebalance_date"))
    w = t.join(latest, ["portfolio_id", "rebalance_date"])
    cov = CV.grouped_covariance(fund_returns_frame(spark, root),
                                w.select("portfolio_id", "symbol"), ["portfolio_id"])
    rc = AL.risk_contribution(w.select("portfolio_id", "symbol", "weight"), cov, ["portfolio_id"])
    return rc.join(latest, "portfolio_id").select(
        "portfolio_id", "rebalance_date", "symbol", "weight", "contribution")


# ---------------------------------------------------------------- backtests


def _bar_dates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fund_bars").select("symbol", "date")


def _scheduled(spark: SparkSession, root: str):
    pos = BT.scheduled_positions(read_table(spark, root, "target_weights"),
                                 fund_returns_frame(spark, root), _bar_dates(spark, root))
    return BT.simulate(pos)


def backtest_scheduled(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns and wealth of every model portfolio on its dated targets."""
    daily, _ = _scheduled(spark, root)
    return daily


def backtest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Per-asset beginning and end-of-day weights, contributions and values."""
    return BT.asset_values(*_scheduled(spark, root))


def turnover(spark: SparkSession, root: str) -> DataFrame:
    """Daily two-sided turnover of every model portfolio."""
    _, by_asset = _scheduled(spark, root)
    return BT.turnover(by_asset)


def net_returns(spark: SparkSession, root: str, fee: float = FEE) -> DataFrame:
    """Daily returns after trading costs charged on turnover."""
    daily, by_asset = _scheduled(spark, root)
    return BT.net_returns(daily, BT.turnover(by_asset), fee).select(
        "portfolio_id", "date", "ret", "turnover", "net_ret", "net_wealth")


def backtest_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Each portfolio's first mix, restored at the start of every calendar year."""
    pos = BT.fixed_mix_positions(read_table(spark, root, "target_weights"),
                                 fund_returns_frame(spark, root), _bar_dates(spark, root))
    daily, _ = BT.simulate(pos)
    return daily.select("portfolio_id", "date", "ret")


# ---------------------------------------------------------------- timing and dynamic allocation


def sma_timing(spark: SparkSession, root: str, risky: str = RISKY, safe: str = SAFE,
               months: int = TIMING_MONTHS) -> DataFrame:
    """Hold the risky fund while its month-end price is above its trailing mean."""
    rets = fund_returns_frame(spark, root)
    prices = rets.where((F.col("symbol") == risky) & F.col("adjusted").isNotNull()).select(
        "date", "adjusted")
    windows = TS.lookback_map(prices.select("date"), months)
    means = (windows.join(prices, "date").groupBy("rebalance_date")
             .agg(F.avg("adjusted").alias("mean")))
    signal = means.join(prices.withColumnRenamed("date", "rebalance_date"), "rebalance_date").select(
        "rebalance_date",
        F.when(F.col("adjusted") > F.col("mean"), F.lit(risky)).otherwise(F.lit(safe)).alias("holding"))
    dates = prices.select(F.lit(0).alias("k"), "date")
    held = TS.asof_before(dates, signal.withColumn("k", F.lit(0)), ["k"], "rebalance_date",
                          ["holding"]).where(F.col("holding").isNotNull())
    day_ret = rets.select(F.col("symbol").alias("holding"), "date", "ret")
    out = held.join(day_ret, ["holding", "date"], "left")
    return out.select("date", "holding", F.coalesce(F.col("ret"), F.lit(0.0)).alias("ret"))


def dynamic_weights(rets: DataFrame, months: int = LOOKBACK_MONTHS, k: int = TOP_FUNDS,
                    lower: float = LOWER, upper: float = UPPER) -> DataFrame:
    """Monthly top-k momentum funds with bounded minimum-variance weights.

    Every month end from the ``months``-th on is scored over its trailing
    window; all rebalances are solved in parallel, one group each.
    """
    calendar = rets.select("date").distinct()
    windows = TS.lookback_map(calendar, months)
    length = windows.groupBy("rebalance_date").agg(F.count(F.lit(1)).alias("L"))
    rows = windows.join(rets.select("symbol", "date", "ret"), "date")
    scores = (rows.groupBy("rebalance_date", "symbol")
              .agg(F.count("ret").alias("c"), F.product(1.0 + F.col("ret")).alias("g"))
              .join(length, "rebalance_date")
              .select("rebalance_date", "symbol",
                      F.when(F.col("c") == F.col("L"), F.col("g") - 1.0).alias("score")))
    ends = TS.month_ends(calendar)
    n_ends = ends.agg(F.max("j")).scalar()
    universe = rets.select("symbol").distinct()
    pairs = (universe.select("symbol", F.explode(F.sequence(F.lit(months), n_ends)).alias("j"))
             .join(ends.select("j", F.col("month_end").alias("rebalance_date")), "j")
             .drop("j"))
    scored = pairs.join(scores, ["rebalance_date", "symbol"], "left")
    rank = average_rank(F.round("score", 12), ["rebalance_date"], descending=True)
    scored = scored.withColumn("selected", F.coalesce(rank <= k, F.lit(False)))
    chosen = scored.where("selected").select("rebalance_date", "symbol")
    s = F.count(F.lit(1)).over(Window.partitionBy("rebalance_date"))
    bounds = chosen.select(
        "rebalance_date", "symbol",
        F.when(lower * s > 1, F.lit(0.0)).otherwise(F.lit(lower)).alias("lower"),
        F.when(upper * s < 1, F.lit(1.0)).otherwise(F.lit(upper)).alias("upper"))
    x = rows.join(chosen, ["rebalance_date", "symbol"], "left_semi").select(
        "rebalance_date", "symbol", "date", "ret")
    cov = CV.covariance_long(x, ["rebalance_date"])
    solved = AL.solve_groups(cov, bounds, ["rebalance_date"], "min_variance_bounded").select(
        "rebalance_date", "symbol", F.col("weight").alias("w"))
    out = scored.join(solved, ["rebalance_date", "symbol"], "left")
    return out.select("rebalance_date", "symbol", "score", "selected",
                      F.when(F.col("selected"), F.coalesce(F.col("w"), F.lit(0.0)))
                      .otherwise(F.lit(0.0)).alias("weight"))


def dynamic_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly top-five momentum funds weighted by bounded minimum variance."""
    return dynamic_weights(fund_returns_frame(spark, root))


def dynamic_allocation_returns(spark: SparkSession, root: str, fee: float = FEE) -> DataFrame:
    """Net daily returns of the dynamic allocation after turnover costs."""
    rets = fund_returns_frame(spark, root)
    # The weights come from one grouped solve per month end and are read
    # several times by the backtest; a reliable checkpoint solves them once.
    checkpoint_root(spark)
    weights = dynamic_weights(rets).select(F.lit(0).cast("bigint").alias("portfolio_id"),
                                           "rebalance_date", "symbol", "weight").checkpoint(eager=True)
    pos = BT.scheduled_positions(weights, rets, _bar_dates(spark, root))
    daily, by_asset = BT.simulate(pos)
    net = BT.net_returns(daily, BT.turnover(by_asset), fee)
    return net.select("date", "ret", "turnover", "net_ret")


def compare_allocations(spark: SparkSession, root: str, fee: float = FEE) -> DataFrame:
    """What each way to weight a portfolio's funds, renewed monthly, would have earned after costs.

    Equal weights, minimum variance, maximum diversification and risk parity
    are held side by side, each as a portfolio of its own. ``turnover`` is the
    sum over all days.
    """
    rets = fund_returns_frame(spark, root)
    members = read_table(spark, root, "asset_bounds").select("portfolio_id", "symbol").distinct()
    # The backtest reads the weights several times, and the statistics read the
    # daily returns twice; reliable checkpoints compute both once.
    checkpoint_root(spark)
    weights = renewed_allocations(rets, members).select(
        F.struct("portfolio_id", "method").alias("portfolio_id"), "rebalance_date", "symbol", "weight").checkpoint()
    daily, by_asset = BT.simulate(BT.scheduled_positions(weights, rets, _bar_dates(spark, root)))
    net = BT.net_returns(daily, BT.turnover(by_asset), fee).checkpoint()
    turned = net.groupBy("portfolio_id").agg(F.sum("turnover").alias("turnover"))
    return PF.summary(net, ["portfolio_id"], 252, "net_ret").join(turned, "portfolio_id").select(
        "portfolio_id.portfolio_id", "portfolio_id.method", "n", "ann_geo", "ann_vol", "sharpe", "max_drawdown",
        "turnover")


# ---------------------------------------------------------------- result SQL
#
# DuckDB statements of what the jobs above return, over the raw tables
# registered as views under their own names.  The solver jobs have no SQL
# statement; their tests check optimality conditions instead.

INGEST_FUND_BARS_SQL = """
WITH bars AS (SELECT DISTINCT symbol, date, close, adjusted FROM fund_bars)
SELECT symbol, date, close, adjusted,
       adjusted / lag(adjusted) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret
FROM bars
"""


FUND_CORRELATIONS_SQL = f"""
WITH r AS (SELECT symbol, date, ret FROM ({INGEST_FUND_BARS_SQL}) WHERE ret IS NOT NULL),
s AS (SELECT DISTINCT symbol FROM fund_bars),
p AS (SELECT a.symbol AS i, b.symbol AS j, a.ret AS x, b.ret AS y FROM r a JOIN r b USING (date) WHERE a.symbol < b.symbol)
SELECT a.symbol AS symbol_i, b.symbol AS symbol_j, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
FROM s a JOIN s b ON a.symbol < b.symbol LEFT JOIN p ON p.i = a.symbol AND p.j = b.symbol
GROUP BY a.symbol, b.symbol
"""


def _covariance_sql(members_sql: str) -> str:
    """Sample covariance over the dates where every member of a group has a return."""
    return f"""
    WITH rets AS ({INGEST_FUND_BARS_SQL}),
    members AS ({members_sql}),
    sizes AS (SELECT grp, count(*) AS k FROM members GROUP BY grp),
    x AS (SELECT m.grp, m.symbol, r.date, r.ret FROM members m JOIN rets r USING (symbol)
          WHERE r.ret IS NOT NULL),
    full_dates AS (SELECT x.grp, x.date FROM x JOIN sizes USING (grp)
                   GROUP BY x.grp, x.date, sizes.k HAVING count(*) = sizes.k),
    xf AS (SELECT x.* FROM x JOIN full_dates USING (grp, date)),
    stats AS (SELECT a.grp, a.symbol AS symbol_i, b.symbol AS symbol_j, count(*) AS n,
                     covar_samp(a.ret, b.ret) AS cov
              FROM xf a JOIN xf b ON a.grp = b.grp AND a.date = b.date
              GROUP BY a.grp, a.symbol, b.symbol)
    SELECT a.grp, a.symbol AS symbol_i, b.symbol AS symbol_j, coalesce(s.n, 0) AS n,
           CASE WHEN s.n >= 2 THEN s.cov END AS cov
    FROM members a JOIN members b ON a.grp = b.grp
    LEFT JOIN stats s ON s.grp = a.grp AND s.symbol_i = a.symbol AND s.symbol_j = b.symbol
    """


ASSET_COVARIANCE_SQL = f"""
SELECT grp AS portfolio_id, symbol_i, symbol_j, n, cov
FROM ({_covariance_sql("SELECT DISTINCT portfolio_id AS grp, symbol FROM asset_bounds")})
"""

RISK_CONTRIBUTION_SQL = f"""
WITH targets AS (SELECT DISTINCT portfolio_id, rebalance_date, symbol,
                        coalesce(weight, 0.0) AS weight FROM target_weights),
latest AS (SELECT t.* FROM targets t
           WHERE t.rebalance_date = (SELECT max(rebalance_date) FROM targets u
                                     WHERE u.portfolio_id = t.portfolio_id)),
cov AS ({_covariance_sql("SELECT DISTINCT portfolio_id AS grp, symbol FROM latest")}),
cw AS (SELECT c.grp, c.symbol_i, sum(c.cov * w.weight) AS cw,
              count(*) - count(c.cov) AS missing
       FROM cov c JOIN latest w ON w.portfolio_id = c.grp AND w.symbol = c.symbol_j
       GROUP BY c.grp, c.symbol_i),
parts AS (SELECT l.portfolio_id, l.rebalance_date, l.symbol, l.weight, l.weight * cw.cw AS part,
                 sum(l.weight * cw.cw) OVER (PARTITION BY l.portfolio_id) AS total,
                 sum(cw.missing) OVER (PARTITION BY l.portfolio_id) AS missing
          FROM latest l JOIN cw ON cw.grp = l.portfolio_id AND cw.symbol_i = l.symbol)
SELECT portfolio_id, rebalance_date, symbol, weight,
       CASE WHEN missing = 0 AND total <> 0 THEN part / total END AS contribution
FROM parts
"""


def _schedule_ctes(weights_sql: str, segments_sql: str) -> str:
    """Buy-and-hold segments: growth per symbol, value per date, daily return, wealth.

    ``weights_sql`` gives (portfolio_id, rebalance_date, symbol, weight) and
    ``segments_sql`` gives (portfolio_id, date, seg, reb): the segment a date
    belongs to and the rebalance date whose weights apply in it.
    """
    return f"""
    rets AS ({INGEST_FUND_BARS_SQL}),
    targets AS ({weights_sql}),
    syms AS (SELECT DISTINCT portfolio_id, symbol FROM targets),
    firsts AS (SELECT portfolio_id, min(rebalance_date) AS first_reb FROM targets
               GROUP BY portfolio_id),
    pdates AS (SELECT DISTINCT s.portfolio_id, b.date
               FROM fund_bars b JOIN syms s ON s.symbol = b.symbol
               JOIN firsts f ON f.portfolio_id = s.portfolio_id
               WHERE b.date > f.first_reb),
    segs AS ({segments_sql}),
    grid AS (SELECT g.portfolio_id, g.date, g.seg, s.symbol,
                    coalesce(t.weight, 0.0) AS w, coalesce(r.ret, 0.0) AS r
             FROM segs g JOIN syms s ON s.portfolio_id = g.portfolio_id
             LEFT JOIN targets t ON t.portfolio_id = g.portfolio_id
                                AND t.rebalance_date = g.reb AND t.symbol = s.symbol
             LEFT JOIN rets r ON r.symbol = s.symbol AND r.date = g.date),
    grow AS (SELECT *, product(1 + r) OVER (
                 PARTITION BY portfolio_id, seg, symbol ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g_now
             FROM grid),
    grow2 AS (SELECT *, coalesce(lag(g_now) OVER (
                  PARTITION BY portfolio_id, seg, symbol ORDER BY date), 1.0) AS g_prev
              FROM grow),
    val AS (SELECT portfolio_id, date, seg, 1 - sum(w) + sum(w * g_now) AS v
            FROM grow2 GROUP BY portfolio_id, date, seg),
    val2 AS (SELECT *, coalesce(lag(v) OVER (PARTITION BY portfolio_id, seg ORDER BY date),
                                1.0) AS v_prev
             FROM val),
    daily AS (SELECT portfolio_id, date, seg, v, v_prev, v / v_prev - 1 AS ret FROM val2),
    wealth AS (SELECT *, product(1 + ret) OVER (
                   PARTITION BY portfolio_id ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
               FROM daily),
    positions AS (SELECT g.portfolio_id, g.date, g.symbol,
                         g.w * g.g_prev / d.v_prev AS bop,
                         g.w * g.g_now / d.v AS eop,
                         g.w * g.g_prev / d.v_prev * g.r AS contribution,
                         g.w * g.g_now / d.v * d.wealth AS value
                  FROM grow2 g JOIN wealth d USING (portfolio_id, date))"""


_TARGETS_SQL = """SELECT DISTINCT portfolio_id, rebalance_date, symbol,
                         coalesce(weight, 0.0) AS weight FROM target_weights"""

_SCHEDULED_SEGMENTS_SQL = """
    SELECT d.portfolio_id, d.date, max(r.rebalance_date) AS seg, max(r.rebalance_date) AS reb
    FROM pdates d JOIN (SELECT DISTINCT portfolio_id, rebalance_date FROM targets) r
      ON r.portfolio_id = d.portfolio_id AND r.rebalance_date < d.date
    GROUP BY d.portfolio_id, d.date"""

_SCHEDULED = _schedule_ctes(_TARGETS_SQL, _SCHEDULED_SEGMENTS_SQL)

BACKTEST_SCHEDULED_SQL = f"""
WITH {_SCHEDULED}
SELECT portfolio_id, date, ret, wealth FROM wealth
"""

BACKTEST_POSITIONS_SQL = f"""
WITH {_SCHEDULED}
SELECT portfolio_id, date, symbol, bop, eop, contribution, value FROM positions
"""

_TURNOVER_SELECT = """
    SELECT x.portfolio_id, x.date,
           CASE WHEN x.prev_date IS NULL THEN 0.0 ELSE sum(abs(a.bop - b.eop)) END AS turnover
    FROM (SELECT portfolio_id, date,
                 lag(date) OVER (PARTITION BY portfolio_id ORDER BY date) AS prev_date
          FROM (SELECT DISTINCT portfolio_id, date FROM positions)) x
    JOIN positions a ON a.portfolio_id = x.portfolio_id AND a.date = x.date
    LEFT JOIN positions b ON b.portfolio_id = x.portfolio_id AND b.date = x.prev_date
                         AND b.symbol = a.symbol
    GROUP BY x.portfolio_id, x.date, x.prev_date"""

TURNOVER_SQL = f"""
WITH {_SCHEDULED}
{_TURNOVER_SELECT}
"""

NET_RETURNS_SQL = f"""
WITH {_SCHEDULED},
turn AS ({_TURNOVER_SELECT}),
net AS (SELECT w.portfolio_id, w.date, w.ret, t.turnover, w.ret - t.turnover * {FEE} AS net_ret
        FROM wealth w JOIN turn t USING (portfolio_id, date))
SELECT *, product(1 + net_ret) OVER (PARTITION BY portfolio_id ORDER BY date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net_wealth
FROM net
"""

BACKTEST_FIXED_SQL = f"""
WITH {_schedule_ctes(
    '''SELECT t.* FROM (SELECT DISTINCT portfolio_id, rebalance_date, symbol,
                                  coalesce(weight, 0.0) AS weight FROM target_weights) t
       WHERE t.rebalance_date = (SELECT min(rebalance_date) FROM target_weights u
                                 WHERE u.portfolio_id = t.portfolio_id)''',
    '''SELECT d.portfolio_id, d.date, year(d.date) AS seg, f.first_reb AS reb
       FROM pdates d JOIN firsts f USING (portfolio_id)''')}
SELECT portfolio_id, date, ret FROM wealth
"""

SMA_TIMING_SQL = f"""
WITH rets AS ({INGEST_FUND_BARS_SQL}),
prices AS (SELECT date, adjusted FROM rets WHERE symbol = '{RISKY}' AND adjusted IS NOT NULL),
ends AS (SELECT max(date) AS month_end,
                row_number() OVER (ORDER BY max(date)) AS j
         FROM prices GROUP BY date_trunc('month', date)),
signals AS (
  SELECT e.month_end AS signal_date,
         (SELECT p.adjusted FROM prices p WHERE p.date = e.month_end) AS px,
         (SELECT avg(p.adjusted) FROM prices p
          WHERE p.date <= e.month_end
            AND p.date >= coalesce((SELECT s.month_end FROM ends s
                                    WHERE s.j = e.j - {TIMING_MONTHS}), DATE '0001-01-01')) AS mean
  FROM ends e WHERE e.j >= {TIMING_MONTHS}),
holds AS (SELECT signal_date, CASE WHEN px > mean THEN '{RISKY}' ELSE '{SAFE}' END AS holding
          FROM signals),
days AS (SELECT p.date, (SELECT arg_max(h.holding, h.signal_date) FROM holds h
                         WHERE h.signal_date < p.date) AS holding
         FROM prices p)
SELECT d.date, d.holding, coalesce(r.ret, 0.0) AS ret
FROM days d LEFT JOIN rets r ON r.symbol = d.holding AND r.date = d.date
WHERE d.holding IS NOT NULL
"""
