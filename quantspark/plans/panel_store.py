"""The stored price panel, kept current as quotes land.

A late quote changes its own day and every day that its close is carried into,
up to the stock's next quote. So a batch is first compared with the clean quotes
stored so far, the months that it can change are noted in a log, and only those
are computed and written again. Each month starts from the close that every
stock had before it.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantspark.operators import quotes as Q
from quantspark.plans.market import CLEAN_PARTITIONS, CLEAN_SCHEMA, with_month_partitions
from quantspark.session import checkpoint_root, join_path
from quantspark.sources.sinks import (dataset_root, finish_replacement, read_if_exists, replace_partitions,
                                      upsert_partitions)
from quantspark.sources.tables import read_table

PANEL_SCHEMA = "ticker string, date date, close double, filled boolean, year int, month int"
LOG_SCHEMA = "batch string, month date, done boolean"


def changed_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The batch's clean rows that are new or newer than the stored ones.

    ``moves`` marks those that the panel shows: a newer fetch of the same close
    only matters when later rows are compared with it.
    """
    values = F.struct("fetched_at", "close", "volume")
    known = batch.join(stored.select("ticker", "date", values.alias("old")), ["ticker", "date"], "left")
    return (known.where(F.col("old").isNull() | (values > F.col("old")))
            .withColumn("moves", F.col("old").isNull() | (F.col("close") != F.col("old")["close"])).drop("old"))


def months_to_change(changed: DataFrame, stored: DataFrame) -> list:
    """First days of the months whose panel rows the changed quotes can alter.

    A new stock has a row on every date, so it changes all months.
    """
    dates = stored.select("date").union(changed.select("date")).distinct()
    calendar = dates.agg(F.array_sort(F.collect_list("date"))).first()[0]
    if not calendar:
        return []
    if not changed.select("ticker").distinct().join(stored, "ticker", "left_anti").isEmpty():
        return sorted({day.replace(day=1) for day in calendar})
    touched = changed.select("ticker").distinct()
    quoted = (stored.join(touched, "ticker", "left_semi").select("ticker", "date", F.lit(False).alias("changed"))
              .union(changed.select("ticker", "date", F.lit(True)))
              .groupBy("ticker", "date").agg(F.max("changed").alias("changed")))
    following = F.lead("date").over(Window.partitionBy("ticker").orderBy("date"))
    spans = (quoted.withColumn("next", following).where("changed")
             .select(F.trunc("date", "month").alias("first"), "next").distinct().collect())
    # At most one span per month and date: as small as the calendar.
    months = set()
    for first, following in spans:
        months |= {day.replace(day=1) for day in calendar if day >= first and (following is None or day < following)}
    return sorted(months)


def _in_months(days: list) -> Column:
    """Whether a row's year and month folders are those of one of the days; prunes all other folders."""
    return reduce(or_, ((F.col("year") == y) & (F.col("month") == m) for y, m in sorted({(d.year, d.month) for d in days})))


def rewrite_months(spark: SparkSession, clean: DataFrame, panel_path: str, months: list) -> None:
    """Computes and replaces the panel's rows of the given months."""
    calendar = clean.select("date").distinct()
    days = calendar.agg(F.array_sort(F.collect_list("date"))).first()[0]
    inside = [day for day in days if day.replace(day=1) in set(months)]
    # The last date before each run of changed months: its stored closes start the run.
    before = [a for a, b in zip(days, days[1:]) if b in set(inside) and a not in set(inside)]
    rows = clean.where(_in_months(months)).select("ticker", "date", "close")
    grid = clean.select("ticker").distinct().select("ticker", F.explode(F.lit(inside)).alias("date"))
    rows = grid.join(rows, ["ticker", "date"], "left").withColumn("start", F.lit(False))
    if before:
        starts = spark.read.schema(PANEL_SCHEMA).parquet(panel_path).where(
            _in_months(before) & F.col("date").isin(before))
        # The table is about to be written, so what is read from it must be kept first.
        checkpoint_root(spark)
        rows = rows.unionByName(starts.select("ticker", "date", "close", F.lit(True).alias("start")).checkpoint(eager=True))
    by = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    panel = rows.select("ticker", "date", F.last("close", ignorenulls=True).over(by).alias("close"),
                        F.col("close").isNull().alias("filled"), "start").where("not start").drop("start")
    replace_partitions(spark, with_month_partitions(panel), panel_path, CLEAN_PARTITIONS)


def land_batch(spark: SparkSession, raw: DataFrame, folder: str) -> list:
    """Brings the panel under ``folder`` up to date with a batch of raw quotes; returns the months rewritten.

    The months are logged before anything is written, and marked as done at the
    end. A batch after a stop also rewrites what the stopped one had logged, so
    landing the same batch again completes it.
    """
    clean_path, panel_path, log_path = (join_path(folder, name) for name in ("clean", "panel", "log"))
    finish_replacement(spark, clean_path, CLEAN_PARTITIONS)
    schema = CLEAN_SCHEMA + ", year int, month int"
    stored = read_if_exists(spark, clean_path, schema)
    if stored is None:
        stored = spark.createDataFrame([], schema)
    checkpoint_root(spark)
    changed = changed_rows(Q.clean_quotes(raw), stored).checkpoint(eager=True)
    log = read_if_exists(spark, log_path, LOG_SCHEMA)
    open_months = [] if log is None else log.groupBy("batch").agg(
        F.max("done").alias("done"), F.collect_set("month").alias("months")).where("not done").collect()
    months = sorted(set(months_to_change(changed.where("moves"), stored)).union(*(row.months for row in open_months)))
    batch = uuid.uuid4().hex
    if months:
        spark.createDataFrame([(batch, month, False) for month in months], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
    if not changed.isEmpty():
        upsert_partitions(spark, with_month_partitions(changed.drop("moves")), clean_path, CLEAN_PARTITIONS,
                          lambda rows: with_month_partitions(Q.latest_fetch(rows)))
    if not months:
        return []
    rewrite_months(spark, spark.read.schema(schema).parquet(clean_path), panel_path, months)
    finished = [(name, None, True) for name in [batch, *(row.batch for row in open_months)]]
    spark.createDataFrame(finished, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
    return months


def update_price_panel(spark: SparkSession, root: str) -> DataFrame:
    """Lands the quotes year by year of their fetch, as they came, and returns the stored panel."""
    quotes = read_table(spark, root, "quotes")
    folder = join_path(dataset_root(spark, root), "panel_store")
    for (year,) in sorted(quotes.select(F.year("fetched_at")).distinct().collect()):
        land_batch(spark, quotes.where(F.year("fetched_at") == year), folder)
    return (spark.read.schema(PANEL_SCHEMA).parquet(join_path(folder, "panel"))
            .select("ticker", "date", "close", "filled"))
