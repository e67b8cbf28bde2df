"""Key jobs on the odd sample: NULLs, repeated rows and repeated keys."""

import os

import pytest

from quantspark.plans import evaluation, explore, fundamentals, funds, market
from tests.oracle import duck_frame, mismatches

CASES = [
    ("clean_quotes", market.clean_quotes, market.CLEAN_QUOTES_SQL, ["ticker", "date"]),
    ("daily_returns", market.daily_returns, market.DAILY_RETURNS_SQL, ["ticker", "date"]),
    ("ingest_statements", fundamentals.ingest_statements, fundamentals.INGEST_STATEMENTS_SQL,
     ["ticker", "fiscal_year", "account"]),
    ("build_valuation", fundamentals.build_valuation, fundamentals.BUILD_VALUATION_SQL, ["ticker"]),
    ("join_sectors", explore.join_sectors, explore.JOIN_SECTORS_SQL, ["ticker"]),
    ("asset_covariance", funds.asset_covariance, funds.ASSET_COVARIANCE_SQL,
     ["portfolio_id", "symbol_i", "symbol_j"]),
    ("backtest_positions", funds.backtest_positions, funds.BACKTEST_POSITIONS_SQL,
     ["portfolio_id", "date", "symbol"]),
    ("ingest_factor_workbook", evaluation.ingest_factor_workbook,
     evaluation.INGEST_FACTOR_WORKBOOK_SQL, ["date"]),
    ("ingest_macro_series", evaluation.ingest_macro_series, evaluation.INGEST_MACRO_SERIES_SQL,
     ["series_id", "date"]),
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_result_sql(spark, odd_dir, name, job, sql, key):
    actual = job(spark, odd_dir).toPandas()
    expected = duck_frame(sql, odd_dir)
    assert mismatches(actual, expected, key, rel=1e-6, abs_=1e-9) == []
