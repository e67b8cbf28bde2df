"""Physical plan shapes that keep the jobs scalable.

These pin properties a refactor could silently lose: map-side combining of
repeated quote copies, no self-join of returns, window bounds reaching the
Parquet scan, and no window over all of a ticker's statement cells.
"""

import re

from quantspark.operators import fundamentals as FU
from quantspark.operators import quotes as Q
from quantspark.plans import market
from quantspark.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quote_copies_combine_before_the_shuffle(spark, sf_dir):
    plan = _plan(Q.clean_quotes(read_table(spark, sf_dir, "quotes")))
    # the partial max sits below the exchange on (ticker, date)
    assert re.search(r"Exchange hashpartitioning\(ticker#\d+, date#\d+.*\n.*partial_max", plan)


def test_market_beta_reads_returns_once(spark, sf_dir):
    plan = _plan(market.market_beta(spark, sf_dir))
    assert "SortMergeJoin" not in plan
    assert plan.count("FileScan parquet") <= 3


def test_screen_window_bounds_reach_the_scan(spark, sf_dir):
    plan = _plan(market.momentum_12m(spark, sf_dir))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(date,", plan)


def test_latest_statement_fetch_has_no_ticker_window(spark, sf_dir):
    plan = _plan(FU.latest_fetch_cells(read_table(spark, sf_dir, "statement_cells")))
    assert "Window" not in plan
