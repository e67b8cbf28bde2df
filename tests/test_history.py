"""Jobs over the whole history against result SQL, single-date jobs and plain loops."""

import datetime as dt
import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quantspark.operators import ledger as L
from quantspark.operators import quotes as Q
from quantspark.operators import rolling as R
from quantspark.plans import fundamentals, history, market
from tests.oracle import duck_frame, mismatches

CASES = [
    ("screen_history", history.screen_history, history.SCREEN_HISTORY_SQL, ["as_of", "screen", "ticker"]),
    ("valuation_history", history.valuation_history, history.VALUATION_HISTORY_SQL, ["as_of", "ticker"]),
    ("factor_quintile_returns", history.factor_quintile_returns, history.FACTOR_QUINTILE_RETURNS_SQL,
     ["as_of", "factor", "bucket"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf_dir, name, job, sql, key):
    actual = job(spark, sf_dir).toPandas()
    assert len(actual)
    assert mismatches(actual, duck_frame(sql, sf_dir), key, rel=1e-6, abs_=1e-9) == []


def test_history_equals_single_date_screens(spark, sf_dir):
    found = history.screen_history(spark, sf_dir).toPandas()
    days = sorted(found.as_of.unique())
    for as_of in (days[0], days[len(days) // 2], days[-1]):
        for name in ("low_vol_weekly", "momentum_sector_neutral"):
            one = getattr(market, name)(spark, sf_dir, str(as_of)).select("ticker", "score", "rank").toPandas()
            part = found[(found.as_of == as_of) & (found.screen == name)][["ticker", "score", "rank"]]
            assert mismatches(part, one, ["ticker"], rel=1e-9) == []


def test_statistics_of_made_up_returns(spark):
    dates = [d.date() for d in pd.bdate_range("2020-01-06", periods=60)]
    rng = random.Random(1)
    rets = {"a": [None] + [rng.gauss(0, 0.01) for _ in dates[1:]], "halted": [0.0] * 60,
            "steady": [0.1] * 60, "late": [None] * 30 + [0.01, -0.01] * 15}
    rows = [(t, d, r) for t, values in rets.items() for d, r in zip(dates, values, strict=True)]
    calendar = spark.createDataFrame([(d,) for d in dates], "date date")
    found = {(r.as_of, r.ticker): r for r in R.month_end_statistics(
        spark.createDataFrame(rows, "ticker string, date date, ret double"), calendar, 22).collect()}
    series = pd.DataFrame(rets, index=pd.to_datetime(dates), dtype=float)
    ends = [d for d, after in zip(dates, [*dates[1:], dt.date(2100, 1, 1)], strict=True)
            if d.month != after.month and dates.index(d) >= 22]
    assert {as_of for as_of, _ in found} == set(ends) and len(ends) == 2
    for as_of in ends:
        window = series[:str(as_of)].tail(22)
        for ticker in rets:
            if window[ticker].isna().any():
                assert (as_of, ticker) not in found
                continue
            row = found[as_of, ticker]
            weekly = (1 + window[ticker]).groupby(window.index.to_period("W")).prod() - 1
            assert row.momentum == pytest.approx((1 + window[ticker]).prod() - 1)
            if ticker in ("halted", "steady"):
                assert row.volatility is None
            else:
                assert row.volatility == pytest.approx(window[ticker].std() * 252 ** 0.5)
                assert row.weekly_volatility == pytest.approx(weekly.std() * 52 ** 0.5)


def plain_backtest(targets, rets, dates):
    """Day by day: trade on the first date after a rebalance, then drift."""
    out, weights, done = [], defaultdict(float), None
    for day in dates:
        due = [d for d in targets if d < day]
        if not due:
            continue
        turnover = 0.0
        if max(due) != done:
            new = targets[max(due)]
            if done:
                turnover = sum(abs(new.get(s, 0) - weights[s]) for s in {*new, *weights})
            weights, done = defaultdict(float, new), max(due)
        ret = sum(w * rets.get((s, day), 0.0) for s, w in weights.items())
        weights = defaultdict(float, {s: w * (1 + rets.get((s, day), 0.0)) / (1 + ret) for s, w in weights.items()})
        out.append((day, ret, turnover))
    return out


def test_changing_holdings_equal_a_daily_loop(spark):
    rng = random.Random(4)
    dates = [d.date() for d in pd.bdate_range("2021-01-04", periods=70)]
    rets = {(s, d): rng.gauss(0, 0.03) for s in "abcdef" for d in dates if rng.random() < 0.9}
    # Saturday targets replace Friday's before either applies; the last ones come too late.
    days = [dates[3], dates[20], dt.date(2021, 2, 12), dt.date(2021, 2, 13), dates[50], dates[-1]]
    plans = {name: {d: dict.fromkeys(rng.sample("abcdef", k), 0.9 / k) for k, d in enumerate(days, 1) if k != skip}
             for name, skip in (("p", 2), ("q", 9))}
    targets = spark.createDataFrame([(name, d, s, w) for name, plan in plans.items() for d, held in plan.items()
                                     for s, w in held.items()],
                                    "portfolio_id string, rebalance_date date, symbol string, weight double")
    returns = spark.createDataFrame([(*key, r) for key, r in rets.items()], "symbol string, date date, ret double")
    calendar = spark.createDataFrame([(d,) for d in dates], "date date")
    found = L.after_costs(L.held_returns(targets, returns, calendar)).orderBy("date").collect()
    for name, plan in plans.items():
        expected, wealth = plain_backtest(plan, rets, dates), 1.0
        mine = [row for row in found if row.portfolio_id == name]
        assert [row.date for row in mine] == [day for day, *_ in expected]
        for row, (_, ret, turnover) in zip(mine, expected, strict=True):
            wealth *= 1 + ret - 0.003 * turnover
            assert (row.ret, row.turnover, row.net_wealth) == pytest.approx((ret, turnover, wealth), abs=1e-12)


def test_screen_backtest_covers_every_date(spark, sf_dir):
    found = history.screen_backtest(spark, sf_dir)
    assert found.columns == ["screen", "date", "ret", "turnover", "net_ret", "net_wealth"]
    calendar = history.shared_calendar(spark, sf_dir)
    first = history.screen_history(spark, sf_dir).groupBy("screen").agg(F.min("as_of").alias("first"))
    expected = {row.screen: calendar.where(F.col("date") > F.lit(row.first)).count() for row in first.collect()}
    assert dict(found.groupBy("screen").count().collect()) == expected
    assert found.where("ret is null or turnover < 0 or turnover > 2.000001").count() == 0


def test_qvm_history_on_hand_made_months(spark, sf_dir):
    found = history.qvm_history(spark, sf_dir).toPandas()
    assert not found.duplicated(["as_of", "ticker"]).any()
    # One month again, from its own indicators, with pandas.
    as_of = sorted(found.as_of.unique())[-3]
    valued = history.valuation_history(spark, sf_dir).where(F.col("as_of") == F.lit(as_of)).toPandas().set_index("ticker")
    ratios = fundamentals.fundamental_ratios(spark, sf_dir).toPandas()
    ratios = ratios[ratios.fiscal_year == as_of.year - (2 if as_of.month <= 4 else 1)].set_index("ticker")
    moved = market.momentum_horizons(spark, sf_dir, str(as_of)).toPandas().set_index("ticker")
    every = spark.read.parquet(f"{sf_dir}/securities.parquet").select("ticker").toPandas().set_index("ticker")
    table = every.join(valued[["per", "pbr", "pcr", "psr"]]).join(ratios[["roe", "gpa", "cfo"]]).join(
        moved[["ret_60", "ret_120", "ret_252"]]).astype(float)
    z = lambda x: (x - x.mean()) / x.std()
    total = 0
    for names, rising in ((["roe", "gpa", "cfo"], False), (["per", "pbr", "pcr", "psr"], True),
                          (["ret_60", "ret_120", "ret_252"], False)):
        total += 0.33 * z(table[names].rank(ascending=rising, method="min").apply(z).sum(axis=1, skipna=False))
    rank = total.round(12).rank()
    mine = found[found.as_of == as_of].set_index("ticker")
    assert mine["rank"].to_dict() == rank[rank <= 30].to_dict()
    assert mine.score.to_dict() == pytest.approx(total[rank <= 30].to_dict())


def test_qvm_backtest_has_market_returns(spark, sf_dir):
    found = history.qvm_backtest(spark, sf_dir).toPandas()
    market_ret = market.daily_returns(spark, sf_dir).groupBy("date").agg(F.avg("ret").alias("m")).toPandas().set_index("date").m
    assert len(found) and found.set_index("date").market_ret.to_dict() == pytest.approx(market_ret[found.date].to_dict())
    assert found.sort_values("date").net_wealth.iloc[-1] == pytest.approx((1 + found.net_ret).prod())


def test_a_given_number_of_tasks_shares_the_panel(spark):
    clean = spark.createDataFrame([("a", dt.date(2019, 1, 2), 5.0), ("a", dt.date(2019, 1, 4), 6.0), ("b", dt.date(2019, 1, 3), 7.0)],
                                  "ticker string, date date, close double")
    panel = Q.price_panel(clean, tasks=5)
    assert panel.rdd.getNumPartitions() == 5
    assert sorted(map(tuple, panel.collect()), key=str) == sorted([
        ("a", dt.date(2019, 1, 2), 5.0, False), ("a", dt.date(2019, 1, 3), 5.0, True), ("a", dt.date(2019, 1, 4), 6.0, False),
        ("b", dt.date(2019, 1, 2), None, True), ("b", dt.date(2019, 1, 3), 7.0, False), ("b", dt.date(2019, 1, 4), 7.0, True)], key=str)


def test_weights_do_not_compute_the_selection_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    chosen = spark.createDataFrame([("2019-01-31", "s", "a"), ("2019-01-31", "s", "b"), ("2019-02-28", "s", "a")],
                                   "as_of string, screen string, ticker string").mapInPandas(
        counted, "as_of string, screen string, ticker string")
    rows = history.equal_weights(chosen, "screen").collect()
    assert sorted((r.rebalance_date, r.symbol, r.weight) for r in rows) == [
        ("2019-01-31", "a", 0.5), ("2019-01-31", "b", 0.5), ("2019-02-28", "a", 1.0)]
    assert read.value == 3


def test_tasks_of_the_panel_grow_with_its_rows(spark, scratch_dir, monkeypatch):
    days = [dt.date(2019, 1, 7) + dt.timedelta(weeks=i) for i in range(40)]
    spark.createDataFrame([(t, day, 5.0, 1, dt.datetime(2020, 1, 1)) for t in "abc" for day in days],
                          "ticker string, date date, close double, volume bigint, fetched_at timestamp_ntz"
                          ).write.parquet(f"{scratch_dir}/quotes.parquet")
    monkeypatch.setattr(history, "PANEL_ROWS", 4)
    returns = history.panel_returns(spark, scratch_dir, history.shared_calendar(spark, scratch_dir))
    assert returns.rdd.getNumPartitions() == 30
    assert returns.count() == 120
