"""Small golden cases that pin the intended meaning of ties, NULLs and timing.

Every input here is made up for the test; expected values were worked out by
hand or with NumPy from the definitions.
"""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantspark.functions import columns as C
from quantspark.functions import ranking as R
from quantspark.operators import allocation as AL
from quantspark.operators import backtest as BT
from quantspark.operators import factors as FA
from quantspark.operators import fundamentals as FU
from quantspark.operators import indexing as IX
from quantspark.operators import performance as PF
from quantspark.operators import stats as ST
from quantspark.operators.regression import ols

D = [dt.date(2020, 1, d) for d in (6, 7, 8, 9, 10)]


def _col(df, name, order="k"):
    return [r[name] for r in df.orderBy(order).collect()]


@pytest.fixture(scope="module")
def ranked(spark):
    rows = [(1, "a", 10.0), (2, "b", 20.0), (3, "c", 20.0), (4, "d", None), (5, "e", 30.0)]
    return spark.createDataFrame(rows, "k int, ticker string, x double")


def test_average_min_and_percent_ranks(ranked):
    x = F.col("x")
    out = ranked.select("k", R.average_rank_nulls_trailing(x, "ticker").alias("avg"),
                        R.min_rank(x).alias("mn"), R.percent_rank(x).alias("pr"))
    assert _col(out, "avg") == [1.0, 2.5, 2.5, 5.0, 4.0]
    assert _col(out, "mn") == [1, 2, 2, None, 4]
    pr = _col(out, "pr")
    assert pr[3] is None
    assert [pr[i] for i in (0, 1, 2, 4)] == pytest.approx([0, 1 / 3, 1 / 3, 1])
    chosen = R.top_k(ranked.withColumn("as_of", F.lit(D[0])).withColumnRenamed("x", "score"),
                     "score", 2)
    assert [r.ticker for r in chosen.collect()] == ["a"]


def test_trim_and_winsorize_one_to_102(spark):
    df = spark.createDataFrame([(str(i), float(i)) for i in range(1, 103)], "ticker string, pbr double")
    trimmed = {float(r.ticker): r.pbr_trimmed for r in FA.trim_outliers(df, "pbr").collect()}
    assert sorted(k for k, v in trimmed.items() if v is None) == [1.0, 101.0, 102.0]
    w = FA.winsorize(df, "pbr").agg(F.min("pbr_winsorized"), F.max("pbr_winsorized")).first()
    assert (w[0], w[1]) == (pytest.approx(2.01), pytest.approx(100.99))


def test_fiscal_year_and_valuation(spark):
    days = spark.createDataFrame([(dt.date(2021, 4, 30),), (dt.date(2021, 5, 1),)], "d date")
    assert [r.fy for r in days.select(C.fiscal_year_asof("d").alias("fy")).collect()] == [2019, 2020]
    snap = spark.createDataFrame([(t, 50000.0, 1000000) for t in "xyz"],
                                 "ticker string, price double, shares bigint")
    stmts = spark.createDataFrame(
        [("x", 2020, "net_income", 50.0), ("y", 2020, "net_income", -50.0),
         ("z", 2020, "net_income", 0.0)],
        "ticker string, fiscal_year int, account string, value double")
    per = {r.ticker: r.per for r in FA.valuation_ratios(snap, stmts).collect()}
    assert per == {"x": pytest.approx(10.0), "y": None, "z": None}


def test_f_score_with_every_account_null(spark):
    cols = ", ".join(f"{a} double" for a in FU.ACCOUNTS)
    wide = spark.createDataFrame([("t", 2018) + (None,) * len(FU.ACCOUNTS)],
                                 f"ticker string, fiscal_year int, {cols}")
    row = FU.f_score(wide, "2019-12-30").first()
    assert row.f_score == 1 and row.s7 == 1


def _backtest(spark, weights, rets):
    targets = spark.createDataFrame(
        [(1, d, s, w) for d, ws in weights for s, w in ws],
        "portfolio_id bigint, rebalance_date date, symbol string, weight double")
    r = spark.createDataFrame([(s, D[i + 1], v) for i, day in enumerate(rets)
                               for s, v in zip("AB", day)], "symbol string, date date, ret double")
    pos = BT.scheduled_positions(targets, r, r.select("symbol", "date"))
    daily, by_asset = BT.simulate(pos)
    return daily, by_asset, BT.turnover(by_asset)


def test_sixty_forty_backtest(spark):
    mix = [("A", 0.6), ("B", 0.4)]
    daily, by_asset, turns = _backtest(
        spark, [(D[0], mix), (D[2], mix)], [(0.10, 0.0), (-0.10, 0.05), (0.02, 0.01)])
    assert _col(daily, "ret", "date") == pytest.approx([0.06, -0.043396, 0.016], abs=1e-6)
    eop = by_asset.where("symbol = 'A'")
    assert _col(eop, "eop", "date") == pytest.approx([0.622642, 0.585799, 0.602362], abs=1e-6)
    assert _col(turns, "turnover", "date") == pytest.approx([0, 0, 0.028402], abs=1e-6)


def test_full_switch_costs(spark):
    daily, _, turns = _backtest(spark, [(D[0], [("A", 1.0), ("B", 0.0)]),
                                        (D[1], [("A", 0.0), ("B", 1.0)])],
                                [(0.0, 0.0), (0.0, 0.0)])
    net = BT.net_returns(daily, turns)
    assert _col(turns, "turnover", "date") == pytest.approx([0.0, 2.0])
    assert _col(net, "net_ret", "date") == pytest.approx([0.0, -0.006])


def test_positions_are_shuffled_once(spark):
    """Dealt out by segment, a portfolio's daily positions need no other shuffle, however many there are."""
    positions = spark.createDataFrame(
        [(1, D[0], D[1], "A", 1.0, 0.1)],
        "portfolio_id bigint, segment date, date date, symbol string, w double, r double")
    _, by_asset = BT.simulate(positions.repartition("portfolio_id", "segment"))
    assert by_asset._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_tasks_of_a_backtest_grow_with_its_positions(spark, monkeypatch):
    monkeypatch.setattr(BT, "POSITION_ROWS", 1)
    bars = spark.createDataFrame([(s, D[0] + dt.timedelta(days=i), 0.01) for s in "AB" for i in range(11)],
                                 "symbol string, date date, ret double")
    targets = spark.createDataFrame([(1, D[0], s, 0.5) for s in "AB"],
                                    "portfolio_id bigint, rebalance_date date, symbol string, weight double")
    positions = BT.scheduled_positions(targets, bars, bars.select("symbol", "date"))
    assert positions.rdd.getNumPartitions() == 20
    assert positions.count() == 20


@pytest.fixture(scope="module")
def monthly(spark):
    r = [-0.10, 0.05, 0.10, -0.20, 0.10, 0.05]
    return spark.createDataFrame([("f", dt.date(2020, m + 1, 28), x, 0.001) for m, x in enumerate(r)],
                                 "factor string, date date, r double, rf double")


def test_performance_summary(monthly):
    s = PF.summary(monthly, ["factor"], 12).first()
    assert s.cumulative == pytest.approx(-0.039502, abs=1e-6)
    assert s.ann_geo == pytest.approx(-0.077444, abs=1e-6)
    assert s.ann_vol == pytest.approx(0.424264, abs=1e-6)
    assert s.calmar == pytest.approx(-0.387218, abs=1e-6)
    assert PF.win_rate(monthly, ["factor"]).first().win_rate == pytest.approx(2 / 3)
    assert PF.summary(monthly, ["factor"], 12, rf="rf").first().sharpe == pytest.approx(
        -0.208849, abs=1e-6)


def test_drawdown_curve_and_episodes(monthly):
    curve = PF.performance_curve(monthly, ["factor"])
    assert _col(curve, "drawdown", "date") == pytest.approx(
        [-0.1, -0.055, 0, -0.2, -0.12, -0.076], abs=1e-9)
    eps = PF.drawdown_episodes(curve, ["factor"]).orderBy("start").collect()
    assert len(eps) == 2
    assert eps[0].end == dt.date(2020, 3, 28) and eps[1].end is None


@pytest.fixture(scope="module")
def two_assets(spark):
    C2 = [[0.04, 0.002], [0.002, 0.01]]
    rows = [(1, a, b, 10, C2[i][j]) for i, a in enumerate("AB") for j, b in enumerate("AB")]
    cov = spark.createDataFrame(rows, "g int, symbol_i string, symbol_j string, n bigint, cov double")
    assets = spark.createDataFrame([(1, "A", 0.0, None, 1.0), (1, "B", 0.0, None, 1.0)],
                                   "g int, symbol string, lower double, upper double, budget double")
    return cov, assets


@pytest.mark.parametrize("method,weights", [
    ("min_variance", [0.173913, 0.826087]),
    ("risk_parity", [1 / 3, 2 / 3]),
    ("max_diversification", [1 / 3, 2 / 3]),
])
def test_two_asset_solves(two_assets, method, weights):
    cov, assets = two_assets
    got = AL.solve_groups(cov, assets, ["g"], method).orderBy("symbol").collect()
    assert [r.weight for r in got] == pytest.approx(weights, abs=1e-6)
    if method == "min_variance":
        assert got[0].variance == pytest.approx(0.008609, abs=1e-6)


def test_risk_contribution(spark, two_assets):
    cov, _ = two_assets
    w = spark.createDataFrame([(1, "A", 0.6), (1, "B", 0.4)], "g int, symbol string, weight double")
    got = AL.risk_contribution(w, cov, ["g"]).orderBy("symbol").collect()
    assert [r.contribution for r in got] == pytest.approx([0.877358, 0.122642], abs=1e-6)


def test_factor_tilt_and_active_cap(spark):
    index = spark.createDataFrame([("a", 0.4), ("b", 0.3), ("c", 0.2), ("d", 0.1)],
                                  "ticker string, weight double")
    pbr = spark.createDataFrame([("a", 3.0), ("b", 1.0), ("c", 4.0), ("d", 2.0)],
                                "ticker string, pbr double")
    tilt = IX.factor_tilt(index, pbr)
    assert _col(tilt, "tilt_weight", "ticker") == pytest.approx(
        [0.283660, 0.534415, 0.049801, 0.132124], abs=1e-6)
    capped = IX.cap_active_weights(tilt, cap=0.005)
    assert _col(capped, "weight", "ticker") == pytest.approx([0.395, 0.305, 0.195, 0.105], abs=1e-6)


def test_simple_regression(spark):
    df = spark.createDataFrame([(1, float(x), float(y)) for x, y in zip(range(1, 6), [2, 4, 5, 4, 5])],
                               "g int, x double, y double")
    fit = ST.simple_regression(df, ["g"], "y", "x").first()
    assert fit.slope == pytest.approx(0.6) and fit.intercept == pytest.approx(2.2)
    assert fit.slope_se == pytest.approx(0.282843, abs=1e-6)
    assert fit.r2 == pytest.approx(0.6)
    terms = {r.term: r for r in ols(df, [], "y", ["x"]).collect()}
    assert terms["x"].t_value == pytest.approx(2.121320, abs=1e-6)
    assert terms["x"].p_value == pytest.approx(0.124027, abs=1e-6)
    assert np.isclose(terms["x"].estimate, 0.6)
