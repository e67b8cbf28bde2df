"""Text that is not a decimal number never becomes one, in every job that reads numbers from text."""

import datetime as dt

import pytest

from quantspark.functions.columns import parse_number
from quantspark.operators.fundamentals import annual_statements
from quantspark.plans.evaluation import ingest_macro_series
from quantspark.sources import payloads as P
from tests.test_payloads import SCHEMA, _row

BAD = ["NaN", "Infinity", "-inf", "1d", "1f", "0x1", "1e999", "1 2", ""]


def test_parse_number(spark):
    good = {"1,234.5": 1234.5, " -7 ": -7.0, "+.5": 0.5, "3.": 3.0, "2e3": 2000.0}
    rows = spark.createDataFrame([(t,) for t in [*good, *BAD]], "t string")
    found = {row.t: row.v for row in rows.select("t", parse_number("t").alias("v")).collect()}
    assert found == good | dict.fromkeys(BAD)


@pytest.mark.parametrize("bad", ["NaN", "Infinity", "1d"])
def test_jobs_drop_or_null_them(spark, scratch_dir, bad):
    # All pages and cells here are made up for the test.
    day = dt.date(2019, 1, 2)
    spark.createDataFrame([("X", day, bad, day), ("X", day, "1.5", day)], "series_id string, date date, value string, "
                          "realtime_start date").write.parquet(f"{scratch_dir}/macro_series.parquet")
    assert sorted(row.value or 0 for row in ingest_macro_series(spark, scratch_dir).collect()) == [0, 1.5]

    cells = spark.createDataFrame([("000001", 1, 1, "매출액", "2018/12", bad, dt.datetime(2019, 5, 1))],
                                  "ticker string, table_no int, row_no int, account string, period string, "
                                  "value_text string, fetched_at timestamp_ntz")
    assert [row.value for row in annual_statements(cells).collect()] == [None]

    listing = ("<table class='type_2'><tr><td>1<td><a href='?code=000010'>Alpha</a><td>{}<td>{}<td></tr></table>")
    feed = f'head\n<item data="20190902|1|1|1|{bad}|5" />'
    snapshot = (f"<span id='quote-price'>{bad}</span><div id='share-grid'><table><tr><td>5/1</td></tr></table></div>")
    pages = spark.createDataFrame([_row(1, "listing", None, "u", listing.format(bad, 1)),
                                   _row(2, "listing", None, "u", listing.format(1, bad)),
                                   _row(3, "price_feed", "000001", "u", feed),
                                   _row(4, "snapshot", "000001", "u", snapshot)], SCHEMA)
    assert P.listing(pages).collect() == P.price_feeds(pages).collect() == P.snapshots(pages).collect() == []
    assert [row.reason for row in P.snapshot_failures(pages).collect()] == ["bad_price"]
