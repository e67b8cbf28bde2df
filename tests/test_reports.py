"""Small reports over the screens' own inputs, recomputed with pandas."""

import numpy as np

from quantspark.operators import factors
from quantspark.operators import stats
from quantspark.plans import explore, fundamentals


def test_quality_rank_correlations_on_hand_made_rows(spark):
    rows = [("a", 2018, 3.0, 1.0, 2.0), ("b", 2018, 2.0, 2.0, 2.0), ("c", 2018, 1.0, 3.0, 1.0),
            ("d", 2018, None, 9.0, 9.0), ("e", 2017, 8.0, 8.0, 8.0)]
    ratios = spark.createDataFrame(rows, "ticker string, fiscal_year int, roe double, gpa double, cfo double")
    ranks = factors.quality_ranks(ratios, "2019-12-30")
    got = {(r.x, r.y): r["corr"] for r in stats.pearson_matrix(ranks, ["roe", "gpa", "cfo"]).collect()}
    assert len(got) == 9
    assert np.isclose(got["roe", "gpa"], -1) and np.isclose(got["roe", "roe"], 1)
    # cash-flow ranks of a, b, c behind d: 2, 2, 4
    assert np.isclose(got["cfo", "roe"], np.corrcoef([2, 2, 4], [1, 2, 3])[0, 1])


def test_factor_correlations_are_symmetric(spark, sf_dir):
    got = {(r.x, r.y): r["corr"] for r in fundamentals.factor_correlations(spark, sf_dir).collect()}
    assert len(got) == 9
    assert all(got[x, y] == got[y, x] for x, y in got)


def test_tilt_positions_count_every_weighted_stock(spark, sf_dir):
    got = explore.tilt_positions(spark, sf_dir).toPandas().set_index("method")
    tilt = explore.factor_tilt(spark, sf_dir).toPandas()["active"].dropna().round(12)
    step = explore.enhanced_index(spark, sf_dir).toPandas()["active"].dropna().round(12)
    assert got.loc["factor_tilt"].tolist() == [(tilt > 0).sum(), (tilt <= 0).sum()]
    assert got.loc["enhanced_index"].tolist() == [(step >= 0).sum(), (step < 0).sum()]
