"""The stored panel after each batch against a full rebuild, and which files a batch leaves alone."""

import datetime as dt
import glob
import os
import random

import pandas as pd
import pytest

from quantspark.operators import quotes as Q
from quantspark.plans import market, panel_store
from tests.oracle import duck_frame, mismatches

SCHEMA = "ticker string, date date, close double, volume bigint, fetched_at timestamp_ntz"


def stored(spark, folder):
    rows = spark.read.schema(panel_store.PANEL_SCHEMA).parquet(f"{folder}/panel").drop("year", "month")
    return sorted(map(tuple, rows.collect()), key=str)


def files(folder):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/panel/*/*/*.parquet")}


def quote(ticker, month, nth, close, fetched=1):
    """A quote on the ``nth`` weekday of a month."""
    day = pd.bdate_range(f"2019-{month:02}-01", periods=nth)[-1].date()
    return ticker, day, close, 1, dt.datetime(2020, 1, fetched)


def test_late_quotes_change_only_the_months_they_reach(spark, scratch_dir):
    # Made-up quotes: a is quoted on all dates, the first three weekdays of each month, b on the second.
    first = [quote("a", m, d, 10.0 * m + d) for m in range(1, 7) for d in (1, 2, 3)] + [
        quote("b", m, 2, float(m)) for m in range(1, 7)]
    everything = [1, 2, 3, 4, 5, 6]
    batches = [
        (first, everything),
        ([quote("b", 2, 3, 9.0, 2)], [2, 3]),       # carried to the date before its next quote
        ([quote("a", 3, 3, 7.0, 2)], [3]),          # quoted again on the next date
        ([quote("a", 3, 3, 7.0, 4), quote("a", 1, 2, -1.0, 3), quote("a", 4, 2, 1.0)], []),  # same, unusable, no newer
        ([quote("a", 3, 3, 8.0, 3)], []),           # fetched before the row that repeated the old close
        ([quote("b", 5, 2, 8.0, 3)], [5, 6]),       # a restated close
        ([quote("a", 4, 9, 5.0, 3)], [4]),          # a date that the calendar lacked
        ([quote("c", 6, 3, 5.0, 3)], everything),   # a new stock has a row on every date
    ]
    landed, before = [], {}
    for rows, months in batches:
        landed += rows
        found = panel_store.land_batch(spark, spark.createDataFrame(rows, SCHEMA), scratch_dir)
        assert [month.month for month in found] == months
        full = Q.price_panel(Q.clean_quotes(spark.createDataFrame(landed, SCHEMA)))
        assert stored(spark, scratch_dir) == sorted(map(tuple, full.collect()), key=str)
        after = files(scratch_dir)
        rewritten = {int(path.split("month=")[1].split("/")[0]) for path in after if before.get(path) != after[path]}
        assert rewritten == set(months)
        before = after


@pytest.mark.parametrize("stop_at", ["upsert_partitions", "rewrite_months"])
def test_a_stopped_batch_is_completed(spark, scratch_dir, monkeypatch, stop_at):
    rng = random.Random(3)
    rows = [quote(t, m, d, rng.random(), f) for t in "ab" for m in range(1, 5) for d in (1, 2, 3) for f in (1, 2)]
    panel_store.land_batch(spark, spark.createDataFrame([r for r in rows if r[4].day == 1], SCHEMA), scratch_dir)
    late = spark.createDataFrame([r for r in rows if r[4].day == 2], SCHEMA)
    whole = getattr(panel_store, stop_at)

    def stopped(*args):
        if stop_at == "upsert_partitions":
            whole(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(panel_store, stop_at, stopped)
    with pytest.raises(RuntimeError):
        panel_store.land_batch(spark, late, scratch_dir)
    monkeypatch.setattr(panel_store, stop_at, whole)
    assert panel_store.land_batch(spark, late, scratch_dir)
    assert stored(spark, scratch_dir) == sorted(map(tuple, Q.price_panel(Q.clean_quotes(spark.createDataFrame(rows, SCHEMA))).collect()), key=str)
    assert panel_store.land_batch(spark, late, scratch_dir) == []


def test_panel_of_the_sample(spark, sf_dir):
    found = panel_store.update_price_panel(spark, sf_dir).toPandas()
    assert mismatches(found, duck_frame(market.BUILD_PRICE_PANEL_SQL, sf_dir), ["ticker", "date"]) == []
