"""Column helpers on small built rows with ties, NULLs and junk text."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quantspark.functions import columns as C
from quantspark.functions import ranking as R


@pytest.fixture(scope="module")
def scores(spark):
    rows = [("a", 3.0), ("b", 1.0), ("c", 3.0), ("d", None), ("e", 2.0), ("f", 3.0), ("g", None)]
    return spark.createDataFrame(rows, "ticker string, x double")


def _by_ticker(df, col):
    return {r.ticker: r[col] for r in df.collect()}


def test_rank_flavours_with_ties_and_nulls(scores):
    x = F.col("x")
    out = scores.select(
        "ticker",
        R.min_rank(x, descending=True).alias("min_rank"),
        R.average_rank(x).alias("avg_rank"),
        R.row_number_rank(x, "ticker", descending=True).alias("rn"),
        R.ntile_rank(x, 2, "ticker").alias("nt"),
        R.percent_rank(x).alias("pr"),
        R.average_rank_nulls_trailing(x, "ticker").alias("trail"))
    assert _by_ticker(out, "min_rank") == {"a": 1, "c": 1, "f": 1, "e": 4, "b": 5, "d": None, "g": None}
    assert _by_ticker(out, "avg_rank") == {"b": 1.0, "e": 2.0, "a": 4.0, "c": 4.0, "f": 4.0,
                                           "d": None, "g": None}
    assert _by_ticker(out, "rn") == {"a": 1, "c": 2, "f": 3, "e": 4, "b": 5, "d": None, "g": None}
    # five values in two buckets: the first bucket takes the extra one
    assert _by_ticker(out, "nt") == {"b": 1, "e": 1, "a": 1, "c": 2, "f": 2, "d": None, "g": None}
    assert _by_ticker(out, "pr") == {"b": 0.0, "e": 0.25, "a": 0.5, "c": 0.5, "f": 0.5,
                                     "d": None, "g": None}
    assert _by_ticker(out, "trail") == {"b": 1.0, "e": 2.0, "a": 4.0, "c": 4.0, "f": 4.0,
                                        "d": 6.0, "g": 7.0}


def test_top_k_keeps_all_ties(spark):
    rows = [(dt.date(2020, 1, 1), t, s) for t, s in
            [("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 3.0), ("e", None)]]
    df = spark.createDataFrame(rows, "as_of date, ticker string, score double")
    # ranks 1, 2.5, 2.5, 4: a cut at 2 keeps only the unique best, a cut at 3 keeps the tie
    assert sorted(r.ticker for r in R.top_k(df, "score", 2).collect()) == ["a"]
    assert sorted(r.ticker for r in R.top_k(df, "score", 3).collect()) == ["a", "b", "c"]


def test_zscore_of_constant_group_is_null(spark):
    df = spark.createDataFrame([("s", 1.0), ("s", 1.0), ("t", 1.0), ("t", 3.0)], "g string, x double")
    out = df.select("g", R.zscore(F.col("x"), ["g"]).alias("z")).collect()
    assert [r.z for r in out if r.g == "s"] == [None, None]
    assert sorted(r.z for r in out if r.g == "t") == pytest.approx([-math.sqrt(0.5), math.sqrt(0.5)])


def test_normal_cdf_matches_erf(spark):
    zs = [-40.0, -8.0, -7.5, -3.2, -1.0, -1e-9, 0.0, 0.3, 1.96, 7.0, 9.0, 40.0]
    df = spark.createDataFrame([(z,) for z in zs] + [(None,)], "z double")
    got = [r.p for r in df.select(C.normal_cdf("z").alias("p")).collect()]
    assert got[-1] is None
    for z, p in zip(zs, got[:-1]):
        assert p == pytest.approx(0.5 * math.erfc(-z / math.sqrt(2)), rel=1e-7, abs=1e-14)


def test_text_parsing_and_tickers(spark):
    # made-up cell texts: thousands commas, negatives, junk and blanks
    rows = [("1,234.5", "20"), ("-7", "123456"), ("N/A", "5930"), ("", "0123456"), (None, None),
            (" 42 ", "7")]
    df = spark.createDataFrame(rows, "v string, code string")
    out = df.select(C.parse_number("v").alias("n"), C.pad_ticker("code").alias("t")).collect()
    assert [r.n for r in out] == [1234.5, -7.0, None, None, None, 42.0]
    assert [r.t for r in out] == ["000020", "123456", "005930", "0123456", None, "000007"]


def test_fiscal_year_applies_after_april(spark):
    days = [dt.date(2019, 1, 2), dt.date(2019, 4, 30), dt.date(2019, 5, 1), dt.date(2019, 12, 30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r.fy for r in df.select(C.fiscal_year_asof("d").alias("fy")).collect()] == \
        [2017, 2017, 2018, 2018]


def test_safe_division_never_fails(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (3.0, 2.0)], "a double, b double")
    assert [r.q for r in df.select(C.safe_div("a", "b").alias("q")).collect()] == [None, None, 1.5]
