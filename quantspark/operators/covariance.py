"""Grouped sample covariance of asset returns without a pairwise self-join.

A self-join on (group, date) would emit k^2 rows per date.  Instead each
date of a group becomes one vector of centred returns (k values, sorted by
symbol), every partition sums the outer products of its vectors with NumPy,
and Spark adds the per-partition k x k partial sums: the classic
distributed Gram-matrix aggregation.  The shuffle carries k^2 numbers per
group and partition, whatever the length of the history.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def complete_dates(returns: DataFrame, members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Member returns on the dates where every member of the group has a return.

    ``returns`` is (symbol, date, ret); ``members`` is (*keys, symbol).
    Output (*keys, symbol, date, ret).
    """
    keys = list(keys)
    size = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("k"))
    x = members.join(size, keys).join(returns.where(F.col("ret").isNotNull()), "symbol")
    there = F.count(F.lit(1)).over(Window.partitionBy(*keys, "date"))
    return x.withColumn("c", there).where(F.col("c") == F.col("k")).select(*keys, "symbol", "date", "ret")


def _gram_schema(df: DataFrame, keys: Sequence[str]) -> str:
    types = dict(df.dtypes)
    cols = [f"{k} {types[k]}" for k in keys]
    return ", ".join(cols + ["symbol_i string", "symbol_j string", "s double", "n bigint"])


def covariance_long(x: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample covariance per group from complete-date rows (*keys, symbol, date, ret).

    Output (*keys, symbol_i, symbol_j, n, cov) for every ordered pair that
    has at least one date; cov is NULL when n < 2.
    """
    keys = list(keys)
    means = x.groupBy(*keys, "symbol").agg(F.avg("ret").alias("mu"))
    centred = x.join(means, keys + ["symbol"]).select(
        *keys, "date", "symbol", (F.col("ret") - F.col("mu")).alias("xc"))
    ordered = F.array_sort(F.collect_list(F.struct("symbol", "xc")))
    vectors = centred.groupBy(*keys, "date").agg(ordered.alias("v")).select(
        *keys, F.transform("v", lambda e: e["symbol"]).alias("syms"),
        F.transform("v", lambda e: e["xc"]).alias("vals"))
    names = list(keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            for key, part in pdf.groupby(names, sort=False):
                vals = np.stack(part["vals"])
                entry = acc.setdefault(key, [list(part["syms"].iloc[0]), 0.0, 0])
                entry[1] = entry[1] + vals.T @ vals
                entry[2] += len(vals)
        out = []
        for key, (syms, s, n) in acc.items():
            for i, a in enumerate(syms):
                for j, b in enumerate(syms):
                    out.append(list(key) + [a, b, float(s[i, j]), n])
        yield pd.DataFrame(out, columns=names + ["symbol_i", "symbol_j", "s", "n"])

    parts = vectors.mapInPandas(partial, _gram_schema(vectors, keys))
    total = parts.groupBy(*keys, "symbol_i", "symbol_j").agg(F.sum("s").alias("s"),
                                                            F.sum("n").alias("n"))
    return total.select(*keys, "symbol_i", "symbol_j", F.col("n").cast("bigint").alias("n"),
                        F.when(F.col("n") >= 2, F.col("s") / (F.col("n") - 1)).alias("cov"))


def grouped_covariance(returns: DataFrame, members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Covariance of every ordered member pair over the group's complete dates.

    Pairs of a group without any complete date get n = 0 and a NULL cov.
    """
    keys = list(keys)
    cov = covariance_long(complete_dates(returns, members, keys), keys)
    a = members.select(*keys, F.col("symbol").alias("symbol_i"))
    b = members.select(*keys, F.col("symbol").alias("symbol_j"))
    pairs = a.join(b, keys)
    out = pairs.join(cov, keys + ["symbol_i", "symbol_j"], "left")
    return out.select(*keys, "symbol_i", "symbol_j",
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "cov")
