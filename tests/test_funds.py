"""Fund jobs against their result SQL on the sf0.01 sample."""

import pytest

from quantspark.plans import funds
from tests.oracle import duck_frame, mismatches

CASES = [
    ("ingest_fund_bars", funds.ingest_fund_bars, funds.INGEST_FUND_BARS_SQL, ["symbol", "date"]),
    ("fund_correlations", funds.fund_correlations, funds.FUND_CORRELATIONS_SQL, ["symbol_i", "symbol_j"]),
    ("asset_covariance", funds.asset_covariance, funds.ASSET_COVARIANCE_SQL,
     ["portfolio_id", "symbol_i", "symbol_j"]),
    ("risk_contribution", funds.risk_contribution, funds.RISK_CONTRIBUTION_SQL,
     ["portfolio_id", "symbol"]),
    ("backtest_scheduled", funds.backtest_scheduled, funds.BACKTEST_SCHEDULED_SQL,
     ["portfolio_id", "date"]),
    ("backtest_positions", funds.backtest_positions, funds.BACKTEST_POSITIONS_SQL,
     ["portfolio_id", "date", "symbol"]),
    ("turnover", funds.turnover, funds.TURNOVER_SQL, ["portfolio_id", "date"]),
    ("net_returns", funds.net_returns, funds.NET_RETURNS_SQL, ["portfolio_id", "date"]),
    ("backtest_fixed", funds.backtest_fixed, funds.BACKTEST_FIXED_SQL, ["portfolio_id", "date"]),
    ("sma_timing", funds.sma_timing, funds.SMA_TIMING_SQL, ["date"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf_dir, name, job, sql, key):
    actual = job(spark, sf_dir).toPandas()
    expected = duck_frame(sql, sf_dir)
    assert mismatches(actual, expected, key, rel=1e-6, abs_=1e-9) == []
