"""Listing exploration, sector jobs and index construction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantspark.functions.columns import safe_div
from quantspark.functions.ranking import (average_rank, min_rank, ntile_rank, percent_rank,
                                          row_number_rank)
from quantspark.operators import indexing as IX
from quantspark.operators import stats as ST
from quantspark.operators.sectors import join_sectors as _join_sectors
from quantspark.operators.sectors import sector_assignments
from quantspark.session import join_path
from quantspark.sources.sinks import dataset_root
from quantspark.sources.tables import read_table

PBR_BIN_WIDTH = 0.1
QUANTILE_PROBS = (0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0)


def with_roe(securities: DataFrame) -> DataFrame:
    """Implied ROE = PBR / PER, rounded half to even at 4 decimals."""
    return securities.withColumn("roe", F.bround(safe_div("pbr", "per"), 4))


def derive_roe(spark: SparkSession, root: str) -> DataFrame:
    """Listing with implied ROE and a big/small size bucket at the median cap."""
    sec = with_roe(read_table(spark, root, "securities"))
    median_cap = sec.agg(F.median("market_cap")).scalar()
    size = (F.when(F.col("market_cap").isNull(), F.lit(None))
            .when(F.col("market_cap") >= median_cap, F.lit("big")).otherwise(F.lit("small")))
    return sec.select("ticker", "market", "per", "pbr", "roe", "market_cap", size.alias("size"))


def ingest_sector_docs(spark: SparkSession, root: str) -> DataFrame:
    """One sector assignment per stock code and name; written as the sector table."""
    sectors = sector_assignments(read_table(spark, root, "sector_docs"))
    path = join_path(dataset_root(spark, root), "sectors")
    sectors.write.mode("overwrite").parquet(path)
    return spark.read.schema("ticker string, name string, sector string, sector_code string").parquet(path)


def sectors_frame(spark: SparkSession, root: str) -> DataFrame:
    return _join_sectors(read_table(spark, root, "securities"),
                         sector_assignments(read_table(spark, root, "sector_docs")))


def join_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Each listed stock with the sector matching its code and exact name."""
    return sectors_frame(spark, root)


def sector_medians(spark: SparkSession, root: str) -> DataFrame:
    """Median implied ROE and PBR per sector."""
    df = with_roe(sectors_frame(spark, root)).where(F.col("sector").isNotNull())
    return df.groupBy("sector").agg(F.count(F.lit(1)).alias("n"),
                                    F.median("roe").alias("roe_median"),
                                    F.median("pbr").alias("pbr_median"))


def sector_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listed stocks per (market, sector); a missing sector is its own group."""
    return sectors_frame(spark, root).groupBy("market", "sector").agg(F.count(F.lit(1)).alias("n"))


def pbr_histogram(spark: SparkSession, root: str, width: float = PBR_BIN_WIDTH) -> DataFrame:
    """Histogram counts and densities of listed price-to-book values."""
    return ST.histogram(read_table(spark, root, "securities"), "pbr", width)


def pbr_density(spark: SparkSession, root: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density of listed price-to-book values."""
    return ST.kernel_density(read_table(spark, root, "securities"), "pbr", points)


def per_box_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of PER per sector."""
    return ST.box_summary(sectors_frame(spark, root), "sector", "per")


def pbr_roe_trend(spark: SparkSession, root: str) -> DataFrame:
    """Linear fit of PBR on implied ROE per market."""
    df = derive_roe(spark, root).where(F.col("pbr").isNotNull() & F.col("roe").isNotNull())
    fit = ST.simple_regression(df, ["market"], y="pbr", x="roe")
    return fit.select("market", "n", "slope", "intercept", "slope_se", "intercept_se")


def roe_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Every ranking flavour of implied ROE (best first), side by side."""
    df = derive_roe(spark, root)
    roe = F.col("roe")
    return df.select(
        "ticker", "roe",
        row_number_rank(roe, "ticker", descending=True).cast("int").alias("row_number"),
        min_rank(roe, descending=True).cast("int").alias("min_rank"),
        average_rank(roe, descending=True).alias("avg_rank"),
        ntile_rank(roe, 5, "ticker", descending=True).alias("ntile5"),
        percent_rank(roe, descending=True).alias("pct_rank"))


def pbr_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated percentiles of listed price to book."""
    return ST.exact_quantiles(read_table(spark, root, "securities"), "pbr", QUANTILE_PROBS)


# ---------------------------------------------------------------- indices


def index_weights(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    """Cap-weighted index of the n largest main-market stocks."""
    return IX.cap_weighted_index(read_table(spark, root, "securities"), "MAIN", n)


def index_replication(spark: SparkSession, root: str, capital: float = 1e8) -> DataFrame:
    """Whole-share orders replicating the index with a fixed capital."""
    sec = read_table(spark, root, "securities")
    return IX.replicate(IX.cap_weighted_index(sec), sec, capital)


def enhanced_index(spark: SparkSession, root: str, top: int = 100, step: float = 0.0005) -> DataFrame:
    """Index weights nudged toward cheap (low PBR) stocks by a fixed step."""
    sec = read_table(spark, root, "securities")
    return IX.enhanced_index(IX.cap_weighted_index(sec), sec, top, step)


def factor_tilt(spark: SparkSession, root: str) -> DataFrame:
    """Index weights tilted continuously toward low price-to-book stocks."""
    sec = read_table(spark, root, "securities")
    return IX.factor_tilt(IX.cap_weighted_index(sec), sec)


def tilt_positions(spark: SparkSession, root: str) -> DataFrame:
    """How many index stocks the step and the factor tilt overweight and underweight.

    The step moves every stock, so its unchanged weights count as overweight;
    the tilt's count as underweight.
    """
    active = F.round("active", 12)
    step = enhanced_index(spark, root).agg(F.count_if(active >= 0).alias("overweight"),
                                           F.count_if(active < 0).alias("underweight"))
    tilt = factor_tilt(spark, root).agg(F.count_if(active > 0).alias("overweight"),
                                        F.count_if(active <= 0).alias("underweight"))
    return (step.select(F.lit("enhanced_index").alias("method"), "*")
            .union(tilt.select(F.lit("factor_tilt").alias("method"), "*")))


def cap_active_weights(spark: SparkSession, root: str, cap: float = 0.005,
                       tol: float = 1e-5, max_iter: int = 100) -> DataFrame:
    """The factor tilt with each active weight limited to +/- cap."""
    sec = read_table(spark, root, "securities")
    tilt = IX.factor_tilt(IX.cap_weighted_index(sec), sec)
    return IX.cap_active_weights(tilt, cap, tol, max_iter)


# ---------------------------------------------------------------- result SQL
#
# DuckDB statements of what the jobs above return, over the raw tables
# registered as views under their own names.

_ROE = "CASE WHEN per <> 0 THEN round_even(pbr / per, 4) END"

DERIVE_ROE_SQL = f"""
SELECT ticker, market, per, pbr, {_ROE} AS roe, market_cap,
       CASE WHEN market_cap IS NULL THEN NULL
            WHEN market_cap >= (SELECT median(market_cap) FROM securities) THEN 'big'
            ELSE 'small' END AS size
FROM securities
"""

INGEST_SECTOR_DOCS_SQL = """
WITH m AS (SELECT sector_code, unnest(members) AS mem FROM sector_docs)
SELECT DISTINCT
       CASE WHEN length(mem.code) >= 6 THEN mem.code ELSE lpad(mem.code, 6, '0') END AS ticker,
       mem.name AS name, mem.sector_name AS sector, sector_code
FROM m
"""

JOIN_SECTORS_SQL = f"""
WITH sd AS ({INGEST_SECTOR_DOCS_SQL}),
best AS (SELECT ticker, name, arg_min(sector, sector_code) AS sector,
                min(sector_code) AS sector_code
         FROM sd GROUP BY ticker, name)
SELECT s.ticker, s.name, s.market, s.market_cap, s.per, s.pbr, b.sector, b.sector_code
FROM securities s LEFT JOIN best b ON b.ticker = s.ticker AND b.name = s.name
"""

SECTOR_MEDIANS_SQL = f"""
SELECT sector, count(*) AS n, median({_ROE}) AS roe_median, median(pbr) AS pbr_median
FROM ({JOIN_SECTORS_SQL}) WHERE sector IS NOT NULL GROUP BY sector
"""

SECTOR_COUNTS_SQL = f"""
SELECT market, sector, count(*) AS n FROM ({JOIN_SECTORS_SQL}) GROUP BY market, sector
"""

PBR_HISTOGRAM_SQL = f"""
WITH v AS (SELECT pbr AS x FROM securities WHERE pbr IS NOT NULL),
bins AS (SELECT ceil(x / {PBR_BIN_WIDTH} - 0.5) AS k, count(*) AS cnt FROM v GROUP BY 1)
SELECT k * {PBR_BIN_WIDTH} AS center, k * {PBR_BIN_WIDTH} - {PBR_BIN_WIDTH} / 2 AS lower,
       k * {PBR_BIN_WIDTH} + {PBR_BIN_WIDTH} / 2 AS upper, cnt AS count,
       cnt / ((SELECT count(*) FROM v) * {PBR_BIN_WIDTH}) AS density
FROM bins
"""

PBR_DENSITY_SQL = """
WITH v AS (SELECT pbr AS x FROM securities WHERE pbr IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
bw AS (SELECT *, 0.9 * CASE WHEN least(sd, (q3 - q1) / 1.34) > 0
                            THEN least(sd, (q3 - q1) / 1.34) ELSE sd END
                 * pow(n, -0.2) AS h FROM st),
grid AS (SELECT i, lo + (i - 1) * (hi - lo) / 511 AS gx, h FROM bw, range(1, 513) t(i))
SELECT CAST(i AS INTEGER) AS i, gx AS x,
       avg(exp(-0.5 * pow((gx - v.x) / h, 2)) / sqrt(2 * pi())) / h AS density
FROM grid, v GROUP BY i, gx, h
"""

PER_BOX_BY_SECTOR_SQL = f"""
WITH v AS (SELECT sector, per FROM ({JOIN_SECTORS_SQL}) WHERE per IS NOT NULL),
q AS (SELECT sector, count(*) AS n, quantile_cont(per, 0.25) AS q1,
             quantile_cont(per, 0.5) AS median, quantile_cont(per, 0.75) AS q3
      FROM v GROUP BY sector)
SELECT q.sector, q.n, q.q1, q.median, q.q3,
       min(v.per) FILTER (WHERE v.per >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.per) FILTER (WHERE v.per <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.per < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR v.per > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v ON v.sector IS NOT DISTINCT FROM q.sector
GROUP BY q.sector, q.n, q.q1, q.median, q.q3
"""

PBR_ROE_TREND_SQL = f"""
WITH d AS (SELECT market, pbr AS y, roe AS x FROM ({DERIVE_ROE_SQL})
           WHERE pbr IS NOT NULL AND roe IS NOT NULL),
f AS (SELECT market, count(*) AS n, avg(x) AS mx, avg(y) AS my,
             sum(x * x) - count(*) * avg(x) * avg(x) AS sxx_raw,
             regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy
      FROM d GROUP BY market),
c AS (SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope FROM f),
e AS (SELECT *, CASE WHEN n >= 3 AND sxx > 0
                     THEN greatest(syy - slope * sxy, 0) / (n - 2) END AS s2 FROM c)
SELECT market, n, slope, my - slope * mx AS intercept,
       sqrt(s2 / sxx) AS slope_se, sqrt(s2 * (1.0 / n + mx * mx / sxx)) AS intercept_se
FROM e
"""

ROE_RANKS_SQL = f"""
WITH d AS ({DERIVE_ROE_SQL}),
r AS (SELECT ticker,
             row_number() OVER (ORDER BY roe DESC, ticker) AS rn,
             rank() OVER (ORDER BY roe DESC) AS mr,
             count(*) OVER (PARTITION BY roe) AS eq,
             ntile(5) OVER (ORDER BY roe DESC, ticker) AS nt,
             count(*) OVER () AS m
      FROM d WHERE roe IS NOT NULL)
SELECT d.ticker, d.roe, CAST(r.rn AS INTEGER) AS row_number, CAST(r.mr AS INTEGER) AS min_rank,
       r.mr + (r.eq - 1) / 2.0 AS avg_rank, CAST(r.nt AS INTEGER) AS ntile5,
       CASE WHEN r.m > 1 THEN (r.mr - 1) / (r.m - 1) WHEN r.m = 1 THEN 0.0 END AS pct_rank
FROM d LEFT JOIN r USING (ticker)
"""

PBR_QUANTILES_SQL = f"""
WITH v AS (SELECT pbr AS x, row_number() OVER (ORDER BY pbr) AS i
           FROM securities WHERE pbr IS NOT NULL),
ps AS (SELECT unnest({list(QUANTILE_PROBS)}) AS p),
h AS (SELECT p, ((SELECT count(*) FROM v) - 1) * p + 1 AS h FROM ps)
SELECT h.p, lo.x + (h.h - floor(h.h)) * (coalesce(hi.x, lo.x) - lo.x) AS value
FROM h LEFT JOIN v lo ON lo.i = floor(h.h) LEFT JOIN v hi ON hi.i = floor(h.h) + 1
"""

INDEX_WEIGHTS_SQL = """
WITH c AS (SELECT ticker, market_cap,
                  row_number() OVER (ORDER BY market_cap DESC, ticker) AS position
           FROM securities WHERE market = 'MAIN' AND market_cap IS NOT NULL)
SELECT ticker, CAST(position AS INTEGER) AS position, market_cap,
       market_cap / sum(market_cap) OVER () AS weight
FROM c WHERE position <= 200
"""

INDEX_REPLICATION_SQL = f"""
WITH j AS (SELECT i.ticker, i.weight, s.close
           FROM ({INDEX_WEIGHTS_SQL}) i LEFT JOIN securities s USING (ticker))
SELECT ticker, weight, close, weight * 1e8 AS amount,
       CASE WHEN close > 0 THEN CAST(floor(weight * 1e8 / close) AS BIGINT) END AS shares,
       CASE WHEN close > 0 THEN floor(weight * 1e8 / close) * close END AS invested
FROM j
"""

_PBR_RANKED_INDEX_SQL = f"""
    SELECT *, CASE WHEN pbr IS NOT NULL
                   THEN rank() OVER (ORDER BY pbr) + (count(*) OVER (PARTITION BY pbr) - 1) / 2.0
                   ELSE count(pbr) OVER () + row_number() OVER (PARTITION BY pbr IS NULL
                                                                 ORDER BY ticker) END AS pbr_rank
    FROM (SELECT i.ticker, i.weight, s.pbr
          FROM ({INDEX_WEIGHTS_SQL}) i LEFT JOIN securities s USING (ticker))"""

ENHANCED_INDEX_SQL = f"""
WITH r AS ({_PBR_RANKED_INDEX_SQL}),
raw AS (SELECT *, greatest(CASE WHEN pbr_rank <= 100 THEN weight + 0.0005
                                ELSE weight - 0.0005 END, 0.0) AS raw FROM r)
SELECT ticker, weight, pbr_rank, raw / sum(raw) OVER () AS new_weight,
       raw / sum(raw) OVER () - weight AS active
FROM raw
"""

PBR_RANKED_INDEX_SQL = f"SELECT ticker, weight, pbr_rank FROM ({_PBR_RANKED_INDEX_SQL})"
