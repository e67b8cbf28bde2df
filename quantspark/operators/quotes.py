"""Daily quotes: cleaning, the filled price panel and simple returns.

Layout is long: one row per (ticker, date).  The expensive steps are
organised so that a hot ticker (one refetched all day long, holding a large
share of the raw rows) never lands in one task:

* de-duplication groups by (ticker, date) with a max-of-struct aggregate, so
  repeated copies collapse in the map-side partial aggregate before any
  shuffle;
* per-ticker windows run only on cleaned data, where a ticker has at most one
  row per calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantspark.session import checkpoint_root

QUOTE_COLUMNS = ["ticker", "date", "close", "volume", "fetched_at"]


def quote_reject_reason(close="close", date="date") -> Column:
    """Why a raw quote cannot be used, or NULL when it is good."""
    c, d = F.col(close), F.col(date)
    return (F.when(c.isNull(), F.lit("null_close"))
            .when(F.isnan(c), F.lit("nan_close"))
            .when(c <= 0, F.lit("non_positive_close"))
            .when(d.isNull(), F.lit("null_date"))
            .when(F.dayofweek(d).isin(1, 7), F.lit("weekend_date")))


def tag_quotes(raw: DataFrame) -> DataFrame:
    """Raw quote columns plus ``reason`` (NULL for usable rows)."""
    return raw.select(*QUOTE_COLUMNS).withColumn("reason", quote_reject_reason())


def rejected_quotes(raw: DataFrame) -> DataFrame:
    """Quarantine rows: unusable quotes with the reason they were rejected."""
    return tag_quotes(raw).where(F.col("reason").isNotNull())


def latest_fetch(good: DataFrame) -> DataFrame:
    """One row per (ticker, date): latest fetch wins, then larger close, then volume.

    ``max(struct(...))`` compares field by field, so the whole rule is one
    hash aggregate with partial aggregation.  Applying it again to its own
    output (plus newer rows) gives the same answer, which makes it a merge.
    """
    best = F.max(F.struct("fetched_at", "close", "volume")).alias("best")
    return (good.groupBy("ticker", "date").agg(best)
            .select("ticker", "date", "best.close", "best.volume", "best.fetched_at"))


def clean_quotes(raw: DataFrame) -> DataFrame:
    """One trusted close per ticker and trading day."""
    return latest_fetch(good_quotes(raw))


def calendar_dates(clean: DataFrame) -> DataFrame:
    """The shared calendar: distinct dates that have at least one clean quote."""
    return clean.select("date").distinct()


def _calendar_array(calendar: DataFrame) -> Column:
    """Sorted calendar as a scalar subquery.

    The calendar holds one row per trading day (about 250 a year), so it is
    bounded by the span of the data rather than by its volume.
    """
    return calendar.agg(F.sort_array(F.collect_list("date"))).scalar()


def price_panel(clean: DataFrame, calendar: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Every ticker on every calendar date with the last close carried forward.

    ``filled`` is true where the ticker has no clean row on that exact date;
    close is NULL before the ticker's first clean date. Each clean row is repeated
    over the dates up to the ticker's next one, so closes are shuffled once and no
    join with all tickers and dates is needed. ``tasks`` sets how many tasks share
    the tickers; by default it follows from the size of the closes.
    """
    if calendar is None:
        calendar = calendar_dates(clean)
    places = calendar.select("date", F.row_number().over(Window.orderBy("date")).alias("place"))
    closes = clean.select("ticker", "date", "close").join(F.broadcast(places), "date")
    if tasks:
        closes = closes.repartition(tasks, "ticker")
    days = _calendar_array(calendar)
    w = Window.partitionBy("ticker").orderBy("place")
    # A ticker's first row also stands for the dates before it.
    start = F.when(F.lag("place").over(w).isNull(), 1).otherwise(F.col("place"))
    # After its last one come all later dates; a slice ends with the calendar.
    until = F.coalesce(F.lead("place").over(w), F.lit(1 << 30))
    spans = closes.select("ticker", "close", F.col("date").alias("quoted"), start.alias("start"), until.alias("until"))
    return (spans.select("ticker", "close", "quoted", F.explode(F.slice(days, F.col("start"), F.col("until") - F.col("start"))).alias("date"))
            .select("ticker", "date", F.when(F.col("date") >= F.col("quoted"), F.col("close")).alias("close"),
                    (F.col("date") != F.col("quoted")).alias("filled")))


def simple_returns(panel: DataFrame, key: str = "ticker", price: str = "close") -> DataFrame:
    """ret = price / previous row's price - 1 per key; NULL on the first row."""
    w = Window.partitionBy(key).orderBy("date")
    prev = F.lag(price).over(w)
    return panel.withColumn("ret", F.try_divide(F.col(price), prev) - 1.0)


def daily_returns(clean: DataFrame) -> DataFrame:
    """Daily simple returns of every ticker on the shared calendar."""
    return simple_returns(price_panel(clean)).select("ticker", "date", "ret")


def last_dates(calendar: DataFrame, as_of, n: int) -> DataFrame:
    """The last ``n`` calendar dates on or before ``as_of`` plus the one before.

    Returns (date, pos) with pos 1 for the latest date and n + 1 for the date
    just before the window, which seeds the first return.  A top-n sort keeps
    the work bounded by n.
    """
    last = (calendar.where(F.col("date") <= F.lit(as_of).cast("date"))
            .orderBy(F.col("date").desc()).limit(n + 1))
    return last.withColumn("pos", F.row_number().over(Window.orderBy(F.col("date").desc())))


def good_quotes(raw: DataFrame) -> DataFrame:
    """Usable raw quote rows (before de-duplication)."""
    return tag_quotes(raw).where(F.col("reason").isNull()).drop("reason")


def last_close_before(good: DataFrame, first) -> DataFrame:
    """Each ticker's clean close on its last clean date before ``first``.

    The clean row of a date is the good row with the latest fetch (then the
    larger close, then volume), so the whole rule is one ``max`` over
    (date, fetched_at, close, volume) per ticker: the shuffle carries one
    partial row per ticker and partition instead of the whole history.
    """
    best = F.max(F.struct("date", "fetched_at", "close", "volume")).alias("b")
    return (good.where(F.col("date") < first).groupBy("ticker").agg(best)
            .select("ticker", F.col("b.close").alias("seed")))


def window_returns(clean: DataFrame, as_of, n: int, calendar: DataFrame | None = None,
                   good: DataFrame | None = None) -> DataFrame:
    """Daily returns of every ticker on the last ``n`` calendar dates up to ``as_of``.

    Equal to ``daily_returns`` restricted to those dates, without filling
    the whole history: closes before the window collapse into one seed close
    per ticker (an aggregate, no sort), and only the n + 1 window dates are
    filled and differenced.  Given the good raw rows (``good``), the seed
    comes from them in one aggregate instead of de-duplicating the history.
    Output (ticker, date, pos, ret) with pos 1 for the latest date.
    """
    if calendar is None:
        calendar = calendar_dates(clean)
    # The n + 1 window dates feed three scalar subqueries and a join; a
    # reliable checkpoint computes them once instead of rescanning the quotes
    # for each use.
    checkpoint_root(clean.sparkSession)
    dates = last_dates(calendar, as_of, n).checkpoint(eager=True)
    # The window's two end dates become literals, so the date filters reach
    # the Parquet scan and skip row groups (and partitions) outside it.
    bounds = dates.agg(F.min("date").alias("first"), F.max("date").alias("latest")).first()
    first, latest = F.lit(bounds["first"]), F.lit(bounds["latest"])
    closes = clean.select("ticker", "date", "close")
    before, inside_rows = closes, closes
    if "year" in clean.columns:
        # A year-partitioned clean table: year bounds prune whole folders.
        years = clean.select("ticker", "date", "close", "year")
        first_year, latest_year = bounds["first"].year, bounds["latest"].year
        before = years.where(F.col("year") <= first_year).drop("year")
        inside_rows = years.where(F.col("year").between(first_year, latest_year)).drop("year")
    if good is not None:
        seed = last_close_before(good, first)
    else:
        seed = (before.where(F.col("date") < first).groupBy("ticker")
                .agg(F.max_by("close", "date").alias("seed")))
    tickers = closes.select("ticker").distinct()
    grid = tickers.select("ticker", F.explode(
        dates.agg(F.sort_array(F.collect_list("date"))).scalar()).alias("date"))
    inside = inside_rows.where((F.col("date") >= first) & (F.col("date") <= latest))
    joined = (grid.join(inside, ["ticker", "date"], "left")
              .join(seed, "ticker", "left")
              .join(F.broadcast(dates), "date"))
    w = Window.partitionBy("ticker").orderBy("date")
    filled = F.coalesce(
        F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        F.col("seed"))
    stepped = joined.select("ticker", "date", "pos", filled.alias("close"))
    rets = stepped.withColumn("ret", F.try_divide(F.col("close"), F.lag("close").over(w)) - 1.0)
    return rets.where(F.col("pos") <= n).select("ticker", "date", "pos", "ret")
