"""Text files come back exactly, with names made up to be awkward."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from quantspark.operators.fundamentals import annual_cells
from quantspark.plans import fundamentals
from quantspark.sources import text_files as TF

NAMES = ["000020", " 7", 'a "b", c', "A", "a", "x/y=z%", "é ", "'"]


def test_ticker_files_with_their_own_headers(spark, scratch_dir):
    rng = random.Random(1)
    cells = {(t, item, str(year)): rng.choice([rng.random() * 1e12, -0.1, None])
             for k, t in enumerate(NAMES) for item in ("sales, net", 'the "rest"\nof it ', "") for year in range(2010 + k, 2013 + k)}
    gap = next(iter(cells))
    rows = [(*key, value) for key, value in cells.items() if key != gap]
    path = f"{scratch_dir}/files"
    TF.write_ticker_files(spark.createDataFrame(rows, "ticker string, item string, column string, value double"), path)
    assert len([f for _, _, files in os.walk(path) for f in files if f.endswith(".txt")]) == len(NAMES)
    found = {(r.ticker, r.item, r["column"]): r.value for r in TF.read_ticker_files(spark, path).collect()}
    assert found == cells | {gap: None}


def test_wide_table_of_many_columns(spark, scratch_dir):
    names = NAMES + [f"{k:06d}" for k in range(3000)]
    days = [dt.date(2020, 1, k) for k in range(1, 8)]
    rows = [(t, d, None if (k + d.day) % 7 == 0 else k / 7 + d.day) for k, t in enumerate(names) for d in days]
    path = f"{scratch_dir}/wide"
    TF.write_wide(spark.createDataFrame(rows, "ticker string, date date, close double"), path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".txt"))
    lines = text.splitlines()
    assert lines[0].startswith("date,") and [line[:10] for line in lines[1:]] == [str(d) for d in days]
    assert sorted(map(tuple, TF.read_wide(spark, path).collect()), key=str) == sorted(rows, key=str)


def test_consolidated_files_hold_every_account(spark, sf_dir):
    found = fundamentals.consolidate_ticker_files(spark, sf_dir)
    annual = annual_cells(spark.read.parquet(f"{sf_dir}/statement_cells.parquet"))
    years, labels = (annual.select("ticker", c).distinct() for c in ("fiscal_year", "label"))
    expected = years.join(labels, "ticker").join(annual, ["ticker", "fiscal_year", "label"], "left").select(
        "ticker", F.lit("statement"), "label", "fiscal_year", "value")
    ratios = fundamentals.valuation_frame(spark, sf_dir)
    for name in ("per", "pbr", "pcr", "psr"):
        expected = expected.union(ratios.select("ticker", F.lit("ratio"), F.lit(name.upper()), F.lit(None).cast("int"), name))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
