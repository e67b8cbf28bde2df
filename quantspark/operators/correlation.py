"""Correlations of many return series that do not share all their dates.

Each pair of series uses the dates that both have. Joining the returns with
themselves would make a row per pair and date. Here a task turns the series of
two blocks over one year into matrices of values and of marks where a value
exists; their products hold the sums of all pairs at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Series per block. A task holds two blocks, and each series is sent once per block.
BLOCK = 256

_SUMS = "n bigint, x double, y double, xx double, yy double, xy double, i bigint, ii bigint, j bigint, jj bigint"
_NAMES = [part.split()[0] for part in _SUMS.split(", ")]


def _pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over common dates for each pair of the two blocks' symbols, smaller symbol first."""
    symbols = rows[["symbol", "block"]].drop_duplicates().sort_values("symbol").reset_index(drop=True)
    at = np.repeat(np.searchsorted(symbols["symbol"].to_numpy(str), rows["symbol"].to_numpy(str)), rows["dates"].map(len))
    dates, values, places = (np.concatenate(rows[name].to_numpy()) for name in ("dates", "values", "places"))
    days, day = np.unique(dates, return_inverse=True)
    has, value, place = (np.zeros((len(days), len(symbols)), kind) for kind in (np.int64, float, np.int64))
    has[day, at], value[day, at], place[day, at] = 1, values, places
    some = has.astype(float)
    one, two, whole, squares = value.T @ some, (value * value).T @ some, place.T @ has, (place * place).T @ has
    a, b = np.triu_indices(len(symbols), 1)
    if rows["low"].iat[0] != rows["high"].iat[0]:
        across = symbols["block"].to_numpy()[a] != symbols["block"].to_numpy()[b]
        a, b = a[across], b[across]
    sums = [(has.T @ has)[a, b], one[a, b], one[b, a], two[a, b], two[b, a], (value.T @ value)[a, b],
            whole[a, b], squares[a, b], whole[b, a], squares[b, a]]
    names = symbols["symbol"].to_numpy()
    return pd.DataFrame({"symbol_i": names[a], "symbol_j": names[b]} | dict(zip(_NAMES, sums, strict=True)))


def pairwise_correlations(returns: DataFrame, symbols: DataFrame) -> DataFrame:
    """Pearson correlation of each pair of ``symbols`` over the dates on which both have a return.

    ``returns`` is (symbol, date, ret). ``symbol_i`` sorts before ``symbol_j``, and
    ``n`` counts the common dates. Without two of them, or if either series is
    constant there, the correlation is null. Each return also carries its rank
    among the values of its series: sums of whole numbers tell a constant
    series exactly, where sums of returns leave rounding errors.
    """
    symbols = symbols.select("symbol").distinct()
    blocks = max(-(-symbols.count() // BLOCK), 1)
    own = Window.partitionBy("symbol")
    rows = returns.where("ret is not null").select(
        "symbol", "date", (F.col("ret") - F.avg("ret").over(own)).alias("value"),
        F.dense_rank().over(own.orderBy("ret")).cast("bigint").alias("place"))
    # A symbol's year is one row with arrays: it is sent once per block, and takes a quarter of the room of rows by date.
    rows = rows.where("date is not null").groupBy("symbol", F.year("date").alias("year")).agg(
        F.collect_list(F.unix_date("date")).alias("dates"), F.collect_list("value").alias("values"),
        F.collect_list("place").alias("places"))
    # A row without dates makes sure that pairs without common dates appear too.
    rows = rows.unionByName(symbols.select(
        "symbol", F.lit(0).alias("year"), F.array().cast("array<int>").alias("dates"),
        F.array().cast("array<double>").alias("values"), F.array().cast("array<bigint>").alias("places"))).withColumn(
        "block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)))
    # The number of tasks follows that of block pairs, so what one holds does not grow with the number of series.
    # A pair's years meet in one task and are added up before they are shuffled.
    spread = rows.withColumn("other", F.explode(F.lit(list(range(blocks))).cast("array<bigint>"))).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).drop("other").repartition(
        2 * blocks * (blocks + 1), "low", "high")
    sums = (spread.groupBy("low", "high", "year").applyInPandas(_pair_sums, f"symbol_i string, symbol_j string, {_SUMS}")
            .groupBy("symbol_i", "symbol_j").agg(*(F.sum(name).alias(name) for name in _NAMES)))
    n = F.col("n")
    varied = (n > 1) & (n * F.col("ii") > F.col("i") * F.col("i")) & (n * F.col("jj") > F.col("j") * F.col("j"))
    spread_of = lambda total, squares: F.col(squares) - F.col(total) * F.col(total) / n
    corr = F.try_divide(F.col("xy") - F.col("x") * F.col("y") / n, F.sqrt(spread_of("x", "xx") * spread_of("y", "yy")))
    return sums.select("symbol_i", "symbol_j", "n", F.when(varied, corr).alias("corr"))
