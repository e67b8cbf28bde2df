"""Evaluation jobs against result SQL, and the factor regression against a direct solve."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quantspark.operators import performance as P
from quantspark.plans import evaluation as EV
from tests.oracle import duck_frame, mismatches

CASES = [
    ("ingest_macro_series", EV.ingest_macro_series, EV.INGEST_MACRO_SERIES_SQL,
     ["series_id", "date"]),
    ("ingest_factor_workbook", EV.ingest_factor_workbook, EV.INGEST_FACTOR_WORKBOOK_SQL, ["date"]),
    ("factor_performance", EV.factor_performance, EV.FACTOR_PERFORMANCE_SQL, ["factor"]),
    ("factor_yearly_returns", EV.factor_yearly_returns, EV.FACTOR_YEARLY_RETURNS_SQL,
     ["factor", "year"]),
    ("factor_win_rate", EV.factor_win_rate, EV.FACTOR_WIN_RATE_SQL, ["factor"]),
    ("factor_rolling_returns", EV.factor_rolling_returns, EV.FACTOR_ROLLING_RETURNS_SQL,
     ["factor", "months", "date"]),
    ("factor_rolling_win_rate", EV.factor_rolling_win_rate, EV.FACTOR_ROLLING_WIN_RATE_SQL,
     ["factor", "months"]),
    ("factor_drawdown_episodes", EV.factor_drawdown_episodes, EV.FACTOR_DRAWDOWN_EPISODES_SQL,
     ["factor", "rank"]),
    ("portfolio_performance_curve", EV.portfolio_performance_curve,
     EV.PORTFOLIO_PERFORMANCE_CURVE_SQL, ["portfolio_id", "date"]),
    ("portfolio_performance_summary", EV.portfolio_performance_summary,
     EV.PORTFOLIO_PERFORMANCE_SUMMARY_SQL, ["portfolio_id"]),
    ("portfolio_monthly_returns", EV.portfolio_monthly_returns,
     EV.PORTFOLIO_MONTHLY_RETURNS_SQL, ["portfolio_id", "date"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf_dir, name, job, sql, key):
    actual = job(spark, sf_dir).toPandas()
    expected = duck_frame(sql, sf_dir)
    assert mismatches(actual, expected, key, rel=1e-6, abs_=1e-9) == []


def _t_two_sided(t, df):
    """Two-sided Student t tail by numerical integration of the density."""
    x = np.linspace(abs(t), abs(t) + 200.0, 2_000_001)
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    pdf = c * (1 + x * x / df) ** (-(df + 1) / 2)
    return 2 * float(np.sum((pdf[1:] + pdf[:-1]) / 2 * np.diff(x)))


def test_factor_regression(spark, sf_dir):
    wb = duck_frame(EV.INGEST_FACTOR_WORKBOOK_SQL, sf_dir)
    y = (wb.qmj - wb.rf).to_numpy()
    X = np.column_stack([np.ones(len(wb)), wb.mkt - wb.rf, wb.smb, wb.hml, wb.umd])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    n, p = X.shape
    resid = y - X @ beta
    s2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    got = EV.factor_regression(spark, sf_dir).toPandas().set_index("term")
    terms = ["(Intercept)", "mkt_excess", "smb", "hml", "umd"]
    assert list(got.index) == terms or sorted(got.index) == sorted(terms)
    for i, term in enumerate(terms):
        row = got.loc[term]
        assert row.n == n
        assert row.estimate == pytest.approx(beta[i], rel=1e-7, abs=1e-12)
        assert row.std_error == pytest.approx(se[i], rel=1e-6)
        assert row.t_value == pytest.approx(beta[i] / se[i], rel=1e-6)
        assert row.p_value == pytest.approx(_t_two_sided(beta[i] / se[i], n - p), rel=1e-5,
                                            abs=1e-9)


def test_drawdown_lengths_count_calendar_months(spark):
    # March has no row
    rows = [("a", "2020-01-31", 0.0), ("a", "2020-02-29", -0.1), ("a", "2020-04-30", -0.2), ("a", "2020-05-31", 0.0),
            ("a", "2020-11-30", -0.3)]
    curve = spark.createDataFrame(rows, "k string, date string, drawdown double").withColumn(
        "date", F.to_date("date"))
    got = P.drawdown_episodes(curve, ["k"]).orderBy("rank").select("length", "to_trough", "recovery").collect()
    assert [tuple(r) for r in got] == [(1, 1, None), (4, 3, 1)]


def test_portfolio_attribution_of_each_portfolio(spark, sf_dir):
    got = EV.portfolio_attribution(spark, sf_dir).toPandas()
    book = duck_frame(EV.INGEST_FACTOR_WORKBOOK_SQL, sf_dir)
    monthly = EV.portfolio_monthly_returns(spark, sf_dir).toPandas()
    book["month"], monthly["month"] = (pd.to_datetime(t.date).dt.to_period("M") for t in (book, monthly))
    joined = monthly.merge(book, on="month")
    assert set(got.portfolio_id) == set(joined.portfolio_id) and len(got) == 5 * got.portfolio_id.nunique()
    for portfolio, rows in joined.groupby("portfolio_id"):
        mine = got[got.portfolio_id == portfolio].set_index("term")
        assert (mine.n == len(rows)).all()
        if len(rows) < 6:
            assert mine.drop(columns=["portfolio_id", "n"]).isna().all(axis=None)
            continue
        x = np.column_stack([np.ones(len(rows)), rows.mkt - rows.rf, rows.smb, rows.hml, rows.umd])
        beta = np.linalg.lstsq(x, rows.ret - rows.rf, rcond=None)[0]
        assert mine.loc[["(Intercept)", "mkt_excess", "smb", "hml", "umd"], "estimate"].tolist() == pytest.approx(beta.tolist())
