"""Properties: order and partitioning never matter, the future never leaks into a
signal, contributions add up, one group alone equals that group in a batch, and
small closed forms and hand-computed values hold."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quantspark.operators import allocation as AL
from quantspark.operators import backtest as BT
from quantspark.operators import performance as PF
from quantspark.operators import quotes as Q
from quantspark.plans import funds
from quantspark.sources.tables import read_table

QUOTE_SCHEMA = "ticker string, date date, close double, volume bigint, fetched_at timestamp_ntz"


def _sorted_rows(df):
    return sorted(map(tuple, df.toPandas().itertuples(index=False)), key=str)


def test_clean_quotes_ignores_order_and_partitioning(spark, sf_dir):
    raw = read_table(spark, sf_dir, "quotes")
    shuffled = raw.orderBy(F.rand(3)).repartition(13, "close")
    assert _sorted_rows(Q.clean_quotes(raw)) == _sorted_rows(Q.clean_quotes(shuffled))


def test_position_contributions_add_up_to_the_return(spark, sf_dir):
    daily = funds.backtest_scheduled(spark, sf_dir)
    parts = (funds.backtest_positions(spark, sf_dir).groupBy("portfolio_id", "date")
             .agg(F.sum("contribution").alias("c")))
    worst = (daily.join(parts, ["portfolio_id", "date"])
             .agg(F.max(F.abs(F.col("c") - F.col("ret"))).alias("d")).first().d)
    assert worst < 1e-12


def test_one_portfolio_alone_equals_it_in_the_batch(spark, sf_dir):
    targets = read_table(spark, sf_dir, "target_weights")
    rets = funds.fund_returns_frame(spark, sf_dir)
    bars = read_table(spark, sf_dir, "fund_bars").select("symbol", "date")
    pid = targets.select(F.min("portfolio_id")).first()[0]
    batch, _ = BT.simulate(BT.scheduled_positions(targets, rets, bars))
    alone, _ = BT.simulate(BT.scheduled_positions(targets.where(F.col("portfolio_id") == pid),
                                                  rets, bars))
    assert _sorted_rows(batch.where(F.col("portfolio_id") == pid)) == _sorted_rows(alone)


def test_two_asset_minimum_variance_closed_form(spark):
    # made-up two-asset covariances, one interior optimum and one at a corner
    cases = {1: (0.04, 0.09, 0.006), 2: (0.01, 0.09, 0.02)}
    rows, assets = [], []
    for g, (a, b, c) in cases.items():
        rows += [(g, "A", "A", 5, a), (g, "A", "B", 5, c), (g, "B", "A", 5, c), (g, "B", "B", 5, b)]
        assets += [(g, "A"), (g, "B")]
    cov = spark.createDataFrame(rows, "g int, symbol_i string, symbol_j string, n bigint, cov double")
    members = spark.createDataFrame(assets, "g int, symbol string")
    got = AL.solve_groups(cov, members, ["g"], "min_variance").toPandas()
    for g, (a, b, c) in cases.items():
        w_a = min(max((b - c) / (a + b - 2 * c), 0.0), 1.0)
        row = got[(got.g == g) & (got.symbol == "A")].iloc[0]
        assert row.weight == pytest.approx(w_a, abs=1e-9)
        assert row.variance == pytest.approx(w_a ** 2 * a + (1 - w_a) ** 2 * b
                                             + 2 * w_a * (1 - w_a) * c, rel=1e-9)


def test_performance_summary_golden_values(spark):
    # made-up monthly returns of one series
    r = [0.10, -0.20, 0.05, 0.0]
    rows = [(1, dt.date(2020, m + 1, 28), x) for m, x in enumerate(r)]
    df = spark.createDataFrame(rows, "k int, date date, r double")
    got = PF.summary(df, ["k"], 12).first()
    g = 1.1 * 0.8 * 1.05 * 1.0
    sd = float(np.std(r, ddof=1))
    assert got.cumulative == pytest.approx(g - 1)
    assert got.ann_arith == pytest.approx(np.mean(r) * 12)
    assert got.ann_geo == pytest.approx(g ** 3 - 1)
    assert got.ann_vol == pytest.approx(sd * math.sqrt(12))
    # wealth 1.1, 0.88, 0.924, 0.924: the deepest point is 0.88 / 1.1 - 1 = -0.2
    assert got.max_drawdown == pytest.approx(0.2)
    assert got.sharpe == pytest.approx((g ** 3 - 1) / (sd * math.sqrt(12)))
    assert got.calmar == pytest.approx((g ** 3 - 1) / 0.2)


def _brute_clean(rows):
    good = [r for r in rows if r[2] is not None and not math.isnan(r[2]) and r[2] > 0
            and r[1].weekday() < 5]
    best = {}
    for r in good:
        key = (r[0], r[1])
        rank = (r[4], r[2], r[3])
        if key not in best or rank > (best[key][4], best[key][2], best[key][3]):
            best[key] = r
    return sorted(best.values(), key=str)


quote_rows = st.lists(st.tuples(
    st.sampled_from(["000001", "000002", "990010"]),
    st.dates(min_value=dt.date(2019, 1, 1), max_value=dt.date(2019, 1, 14)),
    st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.0, 0.0, 10.0, 10.5, 11.0])),
    st.sampled_from([0, 5, 7]),
    st.sampled_from([dt.datetime(2019, 2, 1), dt.datetime(2019, 2, 2), dt.datetime(2019, 3, 1)])),
    min_size=0, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=quote_rows)
def test_clean_quotes_matches_brute_force(spark, rows):
    # made-up quote rows with repeats, restatements, bad closes and weekend dates
    raw = spark.createDataFrame(rows, QUOTE_SCHEMA) if rows else spark.createDataFrame([], QUOTE_SCHEMA)
    got = sorted(map(tuple, Q.clean_quotes(raw).select(
        "ticker", "date", "close", "volume", "fetched_at").collect()), key=str)
    want = _brute_clean(rows)
    assert [tuple(pd.Timestamp(v).to_pydatetime() if isinstance(v, dt.datetime) else v for v in r)
            for r in got] == want


def _daily_loop(weights, returns, dates):
    """Day-by-day holdings: reset to the latest targets after each rebalance, then grow."""
    out, holdings, cash, value, applied = [], None, 0.0, 1.0, None
    for d in dates:
        due = [r for r in weights if r < d]
        if not due:
            continue
        latest = max(due)
        if latest != applied:
            applied = latest
            holdings = dict(weights[latest])
            cash = 1.0 - sum(holdings.values())
            value = 1.0
        for s in holdings:
            holdings[s] *= 1.0 + (returns.get((s, d)) or 0.0)
        new_value = cash + sum(holdings.values())
        out.append((d, new_value / value - 1.0))
        value = new_value
    return out


schedules = st.tuples(
    st.lists(st.tuples(st.integers(0, 9),
                       st.lists(st.sampled_from([0.0, 0.1, 0.25, 0.4]), min_size=3, max_size=3)),
             min_size=1, max_size=4, unique_by=lambda x: x[0]),
    st.lists(st.one_of(st.none(), st.floats(-0.2, 0.2)), min_size=30, max_size=30))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(schedule=schedules)
def test_closed_form_backtest_equals_daily_loop(spark, schedule):
    # made-up targets and returns: three funds, ten days, null returns, cash left over
    rebalances, rets = schedule
    start = dt.date(2020, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(10)]
    symbols = ["A", "B", "C"]
    weights = {start + dt.timedelta(days=k) - dt.timedelta(days=1): dict(zip(symbols, w))
               for k, w in rebalances}
    returns = {(s, d): rets[i * 10 + j] for i, s in enumerate(symbols) for j, d in enumerate(days)}
    targets = spark.createDataFrame(
        [(1, r, s, w) for r, ws in weights.items() for s, w in ws.items()],
        "portfolio_id bigint, rebalance_date date, symbol string, weight double")
    ret_df = spark.createDataFrame([(s, d, v) for (s, d), v in returns.items()],
                                   "symbol string, date date, ret double")
    daily, _ = BT.simulate(BT.scheduled_positions(targets, ret_df, ret_df.select("symbol", "date")))
    got = [(r.date, r.ret) for r in daily.orderBy("date").collect()]
    want = _daily_loop(weights, returns, days)
    assert [d for d, _ in got] == [d for d, _ in want]
    assert [r for _, r in got] == pytest.approx([r for _, r in want], abs=1e-12)


def test_ols_keeps_precision_at_large_levels(spark):
    from quantspark.operators.regression import ols

    # made-up rows: a regressor around one million that varies by about one
    rng = np.random.default_rng(5)
    x = 1e6 + rng.normal(size=300)
    y = 3.0 + 0.5 * x + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = {r.term: r for r in ols(df, [], "y", ["x"]).collect()}
    xc = x - x.mean()
    slope = (xc @ (y - y.mean())) / (xc @ xc)
    assert got["x"].estimate == pytest.approx(slope, rel=1e-9)
    assert got["(Intercept)"].estimate == pytest.approx(y.mean() - slope * x.mean(), rel=1e-6)
