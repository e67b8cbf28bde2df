"""Payload extraction jobs: result SQL on sf0.01 and built pages with odd cases."""

import datetime as dt
import html
import re

import pytest

from quantspark.plans import payloads as PJ
from quantspark.sources import payloads as P
from tests.oracle import duck_frame, mismatches

CASES = [
    ("ingest_price_feeds", PJ.ingest_price_feeds, PJ.INGEST_PRICE_FEEDS_SQL, ["ticker", "date"]),
    ("ingest_listing_pages", PJ.ingest_listing_pages, PJ.INGEST_LISTING_PAGES_SQL, ["ticker"]),
    ("extract_last_page", PJ.extract_last_page, PJ.EXTRACT_LAST_PAGE_SQL, ["payload_id"]),
    ("extract_business_day", PJ.extract_business_day, PJ.EXTRACT_BUSINESS_DAY_SQL,
     ["payload_id"]),
]

SCHEMA = ("payload_id bigint, kind string, ticker string, url string, fetched_at timestamp_ntz, "
          "http_status int, charset string, body binary")


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf_dir, name, job, sql, key):
    actual = job(spark, sf_dir).toPandas()
    expected = duck_frame(sql, sf_dir)
    assert mismatches(actual, expected, key) == []


def test_headlines_decode_declared_charset(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/payloads.parquet")
    got = PJ.extract_headlines(spark, sf_dir).toPandas()
    expected = []
    for r in raw.where("kind = 'news' AND http_status = 200").collect():
        text = bytes(r.body).decode(r.charset, errors="replace")
        titles = []
        for dd in re.findall(r"(?s)<dd[^>]*class=['\"]headline['\"][^>]*>(.*?)</dd>", text):
            titles += [html.unescape(t) for t in re.findall(r'<a[^>]*title="([^"]*)"', dd)]
        expected += [(r.payload_id, r.ticker, i + 1, t) for i, t in enumerate(titles)]
    assert sorted(map(tuple, got.itertuples(index=False))) == sorted(expected)
    assert any(re.search("[가-힣]", t) for *_, t in expected)


def _row(pid, kind, ticker, url, text, status=200, charset="utf-8", day=1):
    return (pid, kind, ticker, url, dt.datetime(2020, 1, day), status, charset,
            bytearray(text.encode(charset)))


def test_built_snapshots_quarantine_failures(spark):
    # made-up snapshot pages: good, renamed node, '-' shares, status 500, truncated,
    # and a refetch of the good page that must win by fetched_at.
    grid = "<div id='share-grid'><table><tr><td>1</td></tr><tr><th>s</th><td>{}</td></tr></table></div>"
    page = "<html><body><span id='quote-price'>{}</span>" + grid + "</body></html>"
    rows = [
        _row(1, "snapshot", "000001", "u", page.format("1,000", "5,000/10")),
        _row(2, "snapshot", "000001", "u", page.format("1,100", "5,000/10"), day=2),
        _row(3, "snapshot", "000002", "u", page.replace("quote-price", "quote-px").format("9", "1/1")),
        _row(4, "snapshot", "000003", "u", page.format("10", "-")),
        _row(5, "snapshot", "000004", "u", "server error", status=500),
        _row(6, "snapshot", "000005", "u", page.format("7", "3/1")[:60]),
    ]
    payloads = spark.createDataFrame(rows, SCHEMA)
    good = P.snapshots(payloads).toPandas().set_index("ticker")
    assert list(good.index) == ["000001"]
    assert good.loc["000001", "price"] == 1100.0 and good.loc["000001", "shares"] == 5000
    bad = P.snapshot_failures(payloads).toPandas().set_index("payload_id")
    assert set(bad.index) == {3, 4, 5, 6}
    assert bad.loc[5, "reason"] == "http_500"


def test_built_price_feed_drops_bad_lines(spark):
    # made-up feed: a good line, a truncated line, a bad date and a non-numeric close.
    feed = "\n".join([
        "date|open|high|low|close|volume",
        '<item data="20190902|1|1|1|100|5" />',
        '<item data="20190903|1|1|1|1',
        '<item data="2019x0904|1|1|1|200|5" />',
        '<item data="20191399|1|1|1|300|5" />',
        '<item data="20190905|1|1|1|abc|5" />'])
    payloads = spark.createDataFrame([_row(1, "price_feed", "000001", "u", feed)], SCHEMA)
    got = P.price_feeds(payloads).toPandas()
    assert sorted(zip(got.date.astype(str), got.close)) == [("2019-09-02", 100.0),
                                                           ("2019-09-04", 200.0)]
    rejects = P.price_feed_rejects(payloads).toPandas()
    assert rejects.dropped_lines.tolist() == [3] and rejects.lines.tolist() == [5]


def test_built_listing_trims_and_skips(spark):
    # made-up listing page: padded name, a row without a link, an empty name and a bad close.
    rows = ("<tr><th>N</th></tr>"
            "<tr><td>1</td><td><a href='/item?code=000010'>\n Alpha \t</a></td><td>1,000</td><td>20</td><td></td></tr>"
            "<tr><td>2</td><td>no link</td><td>5</td><td>6</td><td></td></tr>"
            "<tr><td>3</td><td><a href='/item?code=000011'> </a></td><td>5</td><td>6</td><td></td></tr>"
            "<tr><td>4</td><td><a href='/item?code=000012'>Beta</a></td><td>n/a</td><td>6</td><td></td></tr>"
            "<tr><td colspan='5'></td></tr>")
    page = f"<html><body><table class='type_2'>{rows}</table></body></html>"
    payloads = spark.createDataFrame(
        [_row(1, "listing", None, "https://x.test/sum?market=GROWTH&page=1", page)], SCHEMA)
    got = P.listing(payloads).toPandas()
    assert got.to_dict("records") == [{"ticker": "000010", "name": "Alpha", "market": "GROWTH",
                                       "close": 1000.0, "market_cap": 20.0}]


def test_cells_and_entries_without_end_tags():
    from quantspark.sources.html import parse_html

    page = parse_html("<table><tr><td>a<td>1,000<td>2,000<table><tr><td>in</table><tr><td>b</table>"
                      "<dl><dd class=h><a>x</a><dd class=h><a>y</a></dl>")
    assert [c.text() for c in page.find_all("tr")[0].find_all("td")][:2] == ["a", "1,000"]
    assert page.find_all("tr")[-1].text() == "b"
    assert [len(d.find_all("a")) for d in page.find_all("dd")] == [1, 1]


def test_euc_kr_pages_may_hold_all_of_cp949():
    import pandas as pd

    from quantspark.sources.payloads import decode_text

    text = "\ub620\ud3b2"
    assert decode_text(pd.Series([text.encode("cp949")]), pd.Series(["euc-kr"])).tolist() == [text]
