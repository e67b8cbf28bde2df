"""Tables, selectors and filings on pages made up for the tests."""

import datetime as dt
import re

import pytest

from quantspark.plans import payloads as PJ
from quantspark.sources import page_tables as PT
from quantspark.sources.html import parse_html, select, table_rows


def grid(text, number=0):
    table = parse_html(text).find_all("table")[number]
    return [[cell and cell.text().strip() for cell in row] for row in table_rows(table)]


def test_spans_stand_at_each_place():
    page = ("<table><tr><th rowspan=2>a<th colspan=2>b<tr><td>c<td rowspan='3'>d<tr></tr><tr><td>e<td>f<td>g"
            "<tr><td colspan=0>h<td rowspan=x>i</table>")
    # d reaches through the row without cells into the next one, and ends there.
    assert grid(page) == [["a", "b", "b"], ["a", "c", "d"], ["e", "f", "d", "g"], ["h", "i"]]


def test_missing_end_tags_nested_tables_and_breaks():
    page = "<table><tr><td>a &amp; b<td>x<table><tr><td>in<td></table>y<tr><td> <td>c  d<td class='unfini"
    assert grid(page) == [["a & b", "xiny"], ["", "c  d"]]
    assert grid(page, 1) == [["in", ""]]
    assert grid("<table><td>1<td>2<tr><td>3</tr><td>4</table>") == [["1", "2"], ["3"], ["4"]]
    assert grid("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>") == [["a", "b"], ["a", "c"], ["a", "d"]]
    assert grid("<table></table>") == [] and grid("<table><tr><td>" + "<div>" * 5000 + "deep") == [["deep"]]


def test_selectors():
    page = parse_html("<div id=top class='a b'><p><a href=1 title='x'>one</a></p><a href=2>two</a></div><a href=3>three</a>")
    assert list(select(page, "a@href")) == ["1", "2", "3"]
    assert list(select(page, "#top a")) == ["one", "two"]
    assert list(select(page, "div.b.a p a@title")) == ["x"]
    assert list(select(page, ".a a@title")) == ["x", None]
    assert list(select(page, "p p")) == list(select(page, "div.c a")) == []
    for wrong in ("", "@href", "a > b", "a[href]"):
        with pytest.raises(ValueError):
            list(select(page, wrong))


PAGES = "page_id long, url string, fetched_at timestamp_ntz, http_status int, charset string, body binary"


def listing(*rows):
    return "<h1>Filings</h1><table><tr><th>time<th>company<th>title<th>by<th></tr>" + "".join(rows) + "</table>"


def filing(no, title, by="desk"):
    return f"<tr><td>09:01<td><img src=m> <a href='/c?no=9'>Acme  Co</a> <td><a href='/view?x=1&amp;no={no}'>{title}</a><td>{by}<td>"


def test_filings_come_from_their_latest_page(spark):
    def page(id_, day, text, status=200):
        return id_, "https://x.test/l?selDate=2019-12-30&pageIndex=1", dt.datetime(2020, 1, day), status, "utf-8", text.encode()

    rows = [page(1, 1, listing(filing(11, "old"), filing(12, "kept &lt;b&gt;", " "))),
            page(2, 2, listing(filing(11, "new"), filing("x7", "no number"), "<tr><td colspan=5>No filings")),
            page(3, 2, listing(filing(11, "newest"))), page(4, 9, listing(filing(11, "failed")), 500),
            page(5, 3, listing(filing(13, "cut"))[:-10]), page(6, 3, "")]
    frame = spark.createDataFrame([*rows, rows[0]], PAGES).repartition(3)
    found = sorted(map(tuple, PT.disclosures(frame).collect()))
    day = dt.date(2019, 12, 30)
    assert found == [(11, day, "09:01", "Acme  Co", "newest", "desk"), (12, day, "09:01", "Acme  Co", "kept <b>", ""),
                     (13, day, "09:01", "Acme  Co", "cut", "desk")]


def test_sample_filings_and_tables(spark, sf_dir):
    filings = PJ.extract_disclosures(spark, sf_dir).toPandas()
    raw = spark.read.parquet(f"{sf_dir}/disclosure_pages.parquet").where("http_status = 200").collect()
    assert set(filings.filing_no) == {int(no) for row in raw for no in re.findall(r"[?&;]no=(\d+)", bytes(row.body).decode())
                                      if f"no={no}" in "".join(re.findall(r"<td[^>]*>\s*<a[^>]*no=\d+[^>]*>", bytes(row.body).decode()))}
    cells = PJ.extract_tables(spark, sf_dir)
    assert cells.columns == ["source", "page_id", "table_no", "row_no", "col_no", "text"]
    assert cells.count() == cells.select("source", "page_id", "table_no", "row_no", "col_no").distinct().count() > 0
