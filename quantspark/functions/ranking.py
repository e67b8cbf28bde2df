"""Cross-sectional ranks with explicit tie and NULL rules.

All ranks are window functions over ``partition_by`` (usually ``as_of``), so a
screen for many dates runs as one job.  NULL values never take part in the
ranking unless a function says otherwise; every window orders NULLs last so
the ranks of valid values do not depend on how many NULLs there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantspark.functions.columns import col

SCORE_DECIMALS = 12


def _order(c: Column, descending: bool) -> Column:
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def _window(partition_by, order_cols):
    return Window.partitionBy(*[col(p) for p in partition_by]).orderBy(*order_cols)


def min_rank(c, partition_by=(), descending=False) -> Column:
    """1 + number of strictly better non-NULL values; NULL stays NULL."""
    c = col(c)
    w = _window(partition_by, [_order(c, descending)])
    return F.when(c.isNotNull(), F.rank().over(w))


def average_rank(c, partition_by=(), descending=False) -> Column:
    """Ties share the mean of their positions; NULL stays NULL.

    The mean of the first and last tied position is ``(rank + count of values
    up to and including the ties) / 2``; both come from one ordered window
    whose default RANGE frame covers the peers.
    """
    c = col(c)
    w = _window(partition_by, [_order(c, descending)])
    through_ties = F.count(c).over(w)
    return F.when(c.isNotNull(), (F.rank().over(w) + through_ties) / 2.0)


def average_rank_nulls_trailing(c, tie_break, partition_by=(), descending=False) -> Column:
    """Average rank where NULL values take the trailing ranks, one each.

    NULLs are ordered by ``tie_break`` (normally the ticker), which makes the
    result independent of input order.
    """
    c = col(c)
    w_rows = _window(partition_by, [_order(c, descending), col(tie_break).asc()])
    return F.coalesce(average_rank(c, partition_by, descending),
                      F.row_number().over(w_rows).cast("double"))


def row_number_rank(c, tie_break, partition_by=(), descending=False) -> Column:
    """1..M over non-NULL values, ties broken by ``tie_break``; NULL stays NULL."""
    c = col(c)
    w = _window(partition_by, [_order(c, descending), col(tie_break).asc()])
    return F.when(c.isNotNull(), F.row_number().over(w))


def ntile_rank(c, n, tie_break, partition_by=(), descending=False) -> Column:
    """``ntile(n)`` over the non-NULL values only (Spark's own counts NULLs).

    Buckets differ in size by at most one, larger buckets first.
    """
    c = col(c)
    m = F.count(c).over(Window.partitionBy(*[col(p) for p in partition_by]))
    r = row_number_rank(c, tie_break, partition_by, descending)
    q = F.floor(m / n)
    rem = m - q * n
    big = rem * (q + 1)
    bucket = F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((r - big - 1) / q) + 1)
    return F.when(c.isNotNull(), bucket.cast("int"))


def percent_rank(c, partition_by=(), descending=False) -> Column:
    """(min rank - 1) / (non-NULL count - 1), 0 for a single value; NULL stays NULL."""
    c = col(c)
    m = F.count(c).over(Window.partitionBy(*[col(p) for p in partition_by]))
    r = min_rank(c, partition_by, descending)
    return F.when(c.isNotNull(), F.when(m > 1, (r - 1) / (m - 1)).otherwise(F.lit(0.0)))


def zscore(c, partition_by=()) -> Column:
    """(x - mean) / sample standard deviation over the non-NULL values."""
    c = col(c)
    w = Window.partitionBy(*[col(p) for p in partition_by])
    return F.try_divide(c - F.avg(c).over(w), F.stddev_samp(c).over(w))


def rounded_score(c) -> Column:
    """Scores compared at 12 decimals, so summation order cannot flip a tie."""
    return F.round(col(c), SCORE_DECIMALS)


def top_k(df: DataFrame, score: str, k: int, partition_by=("as_of",),
          descending=False) -> DataFrame:
    """Rows whose average rank of ``score`` is at most ``k``.

    Ranks are computed on the score rounded to 12 decimals; NULL scores are
    never selected.  Ties can return more or fewer than ``k`` rows, which is
    the intended rule (unlike ``limit``).
    """
    ranked = df.where(F.col(score).isNotNull()).withColumn(
        "rank", average_rank(rounded_score(score), partition_by, descending))
    return ranked.where(F.col("rank") <= k)
