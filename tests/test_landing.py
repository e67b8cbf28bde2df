"""Landing behaviour: upserts, streaming with restarts, per-ticker export,
resumable refresh and the approximate quantile bound."""

import os
import shutil
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quantspark.operators import quotes as Q
from quantspark.plans import fundamentals, market
from quantspark.sources import sinks
from quantspark.sources.tables import read_table
from quantspark.streaming.quotes import start_quote_stream


def _rows(df):
    return sorted(map(tuple, df.select("ticker", "date", "close", "volume", "fetched_at")
                      .toPandas().itertuples(index=False)))


def test_upsert_in_two_halves_equals_one_batch(spark, sf_dir, scratch_dir):
    raw = read_table(spark, sf_dir, "quotes")
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    market.land_quotes(spark, second, scratch_dir)
    market.land_quotes(spark, first, scratch_dir)
    market.land_quotes(spark, first, scratch_dir)
    landed = market.read_clean_quotes(spark, os.path.join(scratch_dir, "clean_quotes"))
    assert _rows(landed) == _rows(Q.clean_quotes(raw))
    rejects = spark.read.parquet(os.path.join(scratch_dir, "quarantine_quotes"))
    assert rejects.count() == Q.rejected_quotes(raw).distinct().count()
    assert rejects.where(F.col("reason").isNull()).count() == 0


def test_stream_in_chunks_with_restart(spark, sf_dir, scratch_dir):
    raw = read_table(spark, sf_dir, "quotes")
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=11)
    source = os.path.join(scratch_dir, "incoming")
    out = os.path.join(scratch_dir, "landed")
    progress = os.path.join(scratch_dir, "progress")
    parts[0].write.parquet(os.path.join(source, "part0"))
    start_quote_stream(spark, source + "/*", out, progress, files_per_batch=1).awaitTermination()
    # the stream stops; more files land; a restarted stream continues from its progress
    parts[1].write.parquet(os.path.join(source, "part1"))
    parts[2].write.parquet(os.path.join(source, "part2"))
    start_quote_stream(spark, source + "/*", out, progress, files_per_batch=2).awaitTermination()
    start_quote_stream(spark, source + "/*", out, progress).awaitTermination()
    landed = market.read_clean_quotes(spark, os.path.join(out, "clean_quotes"))
    assert _rows(landed) == _rows(Q.clean_quotes(raw))


def test_replayed_batch_changes_nothing(spark, sf_dir, scratch_dir):
    raw = read_table(spark, sf_dir, "quotes")
    market.land_quotes(spark, raw, scratch_dir)
    before = _rows(market.read_clean_quotes(spark, os.path.join(scratch_dir, "clean_quotes")))
    market.land_quotes(spark, raw, scratch_dir)
    after = _rows(market.read_clean_quotes(spark, os.path.join(scratch_dir, "clean_quotes")))
    assert before == after


def test_upsert_survives_a_stop_while_partitions_are_replaced(spark, sf_dir, scratch_dir, monkeypatch):
    raw = read_table(spark, sf_dir, "quotes").where("date >= '2018-01-01'")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    path = os.path.join(scratch_dir, "clean_quotes")
    market.land_quotes(spark, first, scratch_dir)
    replace = sinks.replace_partitions

    def stopped(spark, df, target, partition_cols):
        shutil.rmtree(os.path.join(path, "year=2018"))
        raise RuntimeError("simulated stop after the old folders are gone")

    monkeypatch.setattr(sinks, "replace_partitions", stopped)
    with pytest.raises(RuntimeError):
        market.land_quotes(spark, second, scratch_dir)
    monkeypatch.setattr(sinks, "replace_partitions", replace)
    market.land_quotes(spark, second, scratch_dir)
    assert _rows(market.read_clean_quotes(spark, path)) == _rows(Q.clean_quotes(raw))
    # only what the stopped job left behind is still there, and it is never applied again
    assert len(os.listdir(path + "_merged")) == 1
    market.land_quotes(spark, first, scratch_dir)
    assert _rows(market.read_clean_quotes(spark, path)) == _rows(Q.clean_quotes(raw))


def test_superseded_statements_disappear(spark, scratch_dir, own_output_dir):
    schema = ("ticker string, table_no int, row_no int, account string, period string, value_text string, "
              "fetched_at timestamp_ntz")
    old, new = datetime(2020, 4, 1), datetime(2021, 4, 1)
    source = os.path.join(scratch_dir, "raw")

    def ingest(*cells):
        spark.createDataFrame(list(cells), schema).write.mode("overwrite").parquet(
            os.path.join(source, "statement_cells.parquet"))
        return sorted(map(tuple, fundamentals.ingest_statements(spark, source).collect()))

    before = [("000010", 3, 0, "자산", "2018/12", "1,000", old), ("000020", 3, 0, "자산", "2018/12", "5", old)]
    assert ingest(*before) == [("000010", 2018, "assets", 1000.0), ("000020", 2018, "assets", 5.0)]
    # one ticker's newest fetch fails, the other's no longer reports 2018
    after = [("000010", 3, 0, None, None, None, new), ("000020", 3, 0, "자산", "2020/12", "7", new)]
    assert ingest(*before, *after) == [("000020", 2020, "assets", 7.0)]
    assert ingest(*after) == [("000020", 2020, "assets", 7.0)]


@pytest.fixture()
def own_output_dir(spark, scratch_dir):
    """A private output folder, so folders this test adds stay out of other tests."""
    before = spark.conf.get("spark.quantspark.output.dir")
    spark.conf.set("spark.quantspark.output.dir", scratch_dir)
    yield scratch_dir
    spark.conf.set("spark.quantspark.output.dir", before)


def test_export_ticker_files_replaces_only_its_folders(spark, sf_dir, own_output_dir):
    first_count = market.export_ticker_files(spark, sf_dir).count()
    root = os.path.join(spark.conf.get("spark.quantspark.output.dir"))
    folders = [os.path.join(dp, d) for dp, dn, _ in os.walk(root) for d in dn
               if d.startswith("ticker=") and dp.endswith("ticker_files")]
    assert folders and all(len(os.path.basename(f)) == len("ticker=") + 6 for f in folders)
    base = os.path.dirname(folders[0])
    # a folder written by someone else must survive a rerun
    spark.createDataFrame([(pd.Timestamp("2020-01-02").date(), 1.0)], "date date, close double") \
        .write.parquet(os.path.join(base, "ticker=999999"))
    again = market.export_ticker_files(spark, sf_dir)
    assert os.path.isdir(os.path.join(base, "ticker=999999"))
    tickers = {r.ticker for r in again.select("ticker").distinct().collect()}
    assert "999999" not in tickers and all(len(t) == 6 for t in tickers)
    assert again.count() == first_count


def test_approx_quantiles_within_rank_error(spark, sf_dir):
    got = market.approx_return_quantiles(spark, sf_dir).toPandas().set_index("date")
    rets = market.daily_returns(spark, sf_dir).where("ret IS NOT NULL").toPandas()
    probs = {"q01": 0.01, "q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95,
             "q99": 0.99}
    assert len(got) == rets.date.nunique()
    for date, g in rets.groupby("date"):
        x = np.sort(g.ret.to_numpy())
        n = len(x)
        row = got.loc[date]
        assert row.n == n
        for col, p in probs.items():
            v = row[col]
            lo = np.searchsorted(x, v, "left") + 1
            hi = np.searchsorted(x, v, "right")
            assert hi >= lo, f"{date} {col} is not one of the returns"
            target = p * n
            assert min(abs(r - target) for r in (lo, hi)) <= 0.01 * n + 1 or lo <= target <= hi


def test_landed_source_gives_the_same_results(spark, sf_dir, own_output_dir):
    market.clean_quotes(spark, sf_dir)
    jobs = [market.daily_returns, market.momentum_12m, market.low_vol_weekly, market.market_beta,
            fundamentals.qvm_portfolio]
    raw = [sorted(map(tuple, job(spark, sf_dir).toPandas().round(9).itertuples(index=False)))
           for job in jobs]
    spark.conf.set(market.QUOTES_SOURCE_CONF, "landed")
    try:
        landed = [sorted(map(tuple, job(spark, sf_dir).toPandas().round(9).itertuples(index=False)))
                  for job in jobs]
    finally:
        spark.conf.unset(market.QUOTES_SOURCE_CONF)
    assert [len(r) for r in raw] == [len(r) for r in landed]
    assert all(len(r) > 0 for r in raw)
    for a, b in zip(raw, landed):
        assert str(a) == str(b)
