"""Market-data jobs against their result SQL on the sf0.01 sample."""

import pytest

from quantspark.plans import market
from tests.oracle import duck_frame, mismatches

CASES = [
    ("clean_quotes", market.clean_quotes, market.CLEAN_QUOTES_SQL, ["ticker", "date"]),
    ("build_price_panel", market.build_price_panel, market.BUILD_PRICE_PANEL_SQL, ["ticker", "date"]),
    ("daily_returns", market.daily_returns, market.DAILY_RETURNS_SQL, ["ticker", "date"]),
    ("export_ticker_files", market.export_ticker_files, market.EXPORT_TICKER_FILES_SQL,
     ["ticker", "date"]),
    ("export_wide_panel", market.export_wide_panel, market.EXPORT_WIDE_PANEL_SQL, ["ticker", "date"]),
    ("yearly_returns", market.yearly_returns, market.YEARLY_RETURNS_SQL, ["ticker", "year"]),
    ("market_beta", market.market_beta, market.MARKET_BETA_SQL, ["ticker"]),
    ("low_vol_daily", market.low_vol_daily, market.LOW_VOL_DAILY_SQL, ["as_of", "ticker"]),
    ("low_vol_weekly", market.low_vol_weekly, market.LOW_VOL_WEEKLY_SQL, ["as_of", "ticker"]),
    ("momentum_12m", market.momentum_12m, market.MOMENTUM_12M_SQL, ["as_of", "ticker"]),
    ("momentum_risk_adjusted", market.momentum_risk_adjusted,
     market.MOMENTUM_RISK_ADJUSTED_SQL, ["as_of", "ticker"]),
    ("momentum_sector_neutral", market.momentum_sector_neutral,
     market.MOMENTUM_SECTOR_NEUTRAL_SQL, ["as_of", "ticker"]),
    ("momentum_horizons", market.momentum_horizons, market.MOMENTUM_HORIZONS_SQL,
     ["as_of", "ticker"]),
    ("screen_sectors", market.screen_sectors, market.SCREEN_SECTORS_SQL, ["screen", "sector"]),
    ("screen_overlap", market.screen_overlap, market.SCREEN_OVERLAP_SQL, ["as_of", "ticker"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf_dir, name, job, sql, key):
    actual = job(spark, sf_dir).toPandas()
    expected = duck_frame(sql, sf_dir)
    assert mismatches(actual, expected, key, rel=1e-6, abs_=1e-9) == []
