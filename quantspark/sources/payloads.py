"""Extraction jobs over landed web payloads.

``payloads`` rows carry the raw body bytes and their declared charset.  Text
formats (price feeds) are parsed with native string functions after a
vectorised decode; HTML pages are parsed per payload inside ``mapInPandas``
with :mod:`quantspark.sources.html`, emitting only the few text values each
job needs, and all typing, validation and de-duplication happens afterwards
in Spark.  A payload that fails to parse yields an ``error`` instead of
failing the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quantspark.functions.columns import parse_integer, parse_number, try_cast
from quantspark.sources.html import parse_html, select

PAYLOAD_KEYS = ["payload_id", "kind", "ticker", "url", "fetched_at", "http_status"]


def decode_text(body: pd.Series, charset: pd.Series) -> pd.Series:
    """Bytes to text in each row's declared charset.

    Pages labelled EUC-KR use its superset CP949, as browsers read them.
    """
    out = []
    for b, cs in zip(body, charset):
        if b is None:
            out.append(None)
            continue
        try:
            out.append(bytes(b).decode("cp949" if (cs or "").lower() == "euc-kr" else cs or "utf-8", errors="replace"))
        except LookupError:
            out.append(bytes(b).decode("utf-8", errors="replace"))
    return pd.Series(out, dtype=object)


decode_body = F.pandas_udf(decode_text, StringType())


def of_kind(payloads: DataFrame, kind: str, ok_only: bool = True) -> DataFrame:
    df = payloads.where(F.col("kind") == kind)
    if ok_only:
        df = df.where(F.col("http_status") == 200)
    return df


def url_param(name: str) -> Column:
    return F.parse_url(F.col("url"), F.lit("QUERY"), F.lit(name))


def _extract(payloads: DataFrame, parse: Callable[[str], list[tuple]], fields: str) -> DataFrame:
    """Run ``parse`` on every decoded body; it returns rows of ``fields``.

    Output: the payload keys, ``error`` (NULL on success) and the parsed
    fields.  One payload may produce many rows.
    """
    keys = payloads.select(*PAYLOAD_KEYS, "charset", "body")
    names = [f.strip().split(" ")[0] for f in fields.split(",")]
    schema = ("payload_id bigint, kind string, ticker string, url string, "
              "fetched_at timestamp_ntz, http_status int, error string, " + fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            texts = decode_text(pdf["body"], pdf["charset"])
            for i, text in enumerate(texts):
                base = [pdf["payload_id"].iat[i], pdf["kind"].iat[i], pdf["ticker"].iat[i],
                        pdf["url"].iat[i], pdf["fetched_at"].iat[i], pdf["http_status"].iat[i]]
                try:
                    found = parse(text or "")
                except Exception as exc:  # a malformed page must not stop the batch
                    rows.append(base + [f"parse_error: {type(exc).__name__}"] + [None] * len(names))
                    continue
                if not found:
                    rows.append(base + ["not_found"] + [None] * len(names))
                for r in found:
                    rows.append(base + [None] + list(r))
            yield pd.DataFrame(rows, columns=PAYLOAD_KEYS + ["error"] + names)

    return keys.mapInPandas(run, schema)


# ---------------------------------------------------------------- parsers


def _parse_snapshot(text: str) -> list[tuple]:
    doc = parse_html(text)
    price = doc.find(id="quote-price")
    grid = doc.find(id="share-grid")
    table = grid.find("table") if grid is not None else None
    rows = table.find_all("tr") if table is not None else []
    cell = rows[-1].find("td") if rows else None
    if price is None or cell is None:
        return []
    return [(price.text(), cell.text())]


def _parse_listing(text: str) -> list[tuple]:
    doc = parse_html(text)
    table = doc.find("table", cls="type_2")
    if table is None:
        return []
    out = []
    for tr in table.find_all("tr"):
        link = tr.find("a")
        if link is None or "href" not in link.attrs:
            continue
        cells = tr.find_all("td")
        close = cells[2].text() if len(cells) > 2 else None
        cap = cells[3].text() if len(cells) > 3 else None
        out.append((link.attrs["href"], link.text(), close, cap))
    return out


def _first(selector: str) -> Callable[[str], list[tuple]]:
    """A parser that gives one row: the first value that ``selector`` finds, or None."""
    return lambda text: [(next(select(parse_html(text), selector), None),)]


def _numbered(selector: str) -> Callable[[str], list[tuple]]:
    """A parser that gives a row for each value, numbered from 1 in document order."""
    return lambda text: list(enumerate(select(parse_html(text), selector), 1))


# Where pages show what the jobs below read.
LAST_PAGE_LINK = ".last-page a@href"
BUSINESS_DAY_TEXT = "#biz-date span"
HEADLINE_TITLES = "dd.headline a@title"


# ---------------------------------------------------------------- jobs


def latest_per(df: DataFrame, key: str | list[str], value_cols: list[str]) -> DataFrame:
    """One row per key from the latest fetch, ties to the larger payload_id."""
    keys = [key] if isinstance(key, str) else list(key)
    best = F.max(F.struct("fetched_at", "payload_id", *value_cols)).alias("b")
    return df.groupBy(*keys).agg(best).select(*keys, *[f"b.{c}" for c in ["fetched_at"] + value_cols])


def snapshot_attempts(payloads: DataFrame) -> DataFrame:
    """Every snapshot payload with its parsed price and shares, or a failure reason."""
    snaps = of_kind(payloads, "snapshot", ok_only=False)
    parsed = _extract(snaps.where(F.col("http_status") == 200), _parse_snapshot,
                      "price_text string, shares_text string")
    price = parse_number("price_text")
    shares = parse_integer(F.split_part(F.col("shares_text"), F.lit("/"), F.lit(1)))
    parsed = parsed.withColumn("price", price).withColumn("shares", shares)
    reason = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(F.col("price").isNull(), F.lit("bad_price"))
              .when(F.col("shares").isNull(), F.lit("bad_shares")))
    parsed = parsed.withColumn("reason", reason)
    failed_http = (snaps.where(F.col("http_status") != 200)
                   .select(*PAYLOAD_KEYS, F.lit(None).cast("double").alias("price"),
                           F.lit(None).cast("bigint").alias("shares"),
                           F.concat(F.lit("http_"), F.col("http_status").cast("string")).alias("reason")))
    return parsed.select(*PAYLOAD_KEYS, "price", "shares", "reason").unionByName(failed_http)


def snapshots(payloads: DataFrame) -> DataFrame:
    """Price and share count per ticker from its latest good snapshot page."""
    good = snapshot_attempts(payloads).where(F.col("reason").isNull())
    return latest_per(good, "ticker", ["price", "shares"]).select(
        "ticker", "price", "shares", "fetched_at")


def snapshot_failures(payloads: DataFrame) -> DataFrame:
    """Quarantine: failed snapshot payloads with the reason."""
    return (snapshot_attempts(payloads).where(F.col("reason").isNotNull())
            .select("payload_id", "ticker", "url", "fetched_at", "http_status", "reason"))


def price_feed_lines(payloads: DataFrame) -> DataFrame:
    """Every line after the header of each price feed, with its parsed fields."""
    feeds = of_kind(payloads, "price_feed").withColumn("text", decode_body("body", "charset"))
    lines = feeds.select("payload_id", "ticker", "fetched_at",
                         F.posexplode(F.split(F.col("text"), "\n")).alias("line_no", "line"))
    lines = lines.where((F.col("line_no") > 0) & (F.length(F.trim("line")) > 0))
    data = F.regexp_extract("line", r'data="([^"]*)"', 1)
    fields = F.split(data, r"\|")
    date_digits = F.regexp_replace(F.try_element_at(fields, F.lit(1)), r"[^0-9]", "")
    parsed = lines.select(
        "payload_id", "ticker", "fetched_at", "line_no",
        (F.size(fields) >= 6).alias("complete"),
        F.try_to_date(date_digits, "yyyyMMdd").alias("date"),
        parse_number(F.try_element_at(fields, F.lit(5))).alias("close"))
    ok = F.col("complete") & F.col("date").isNotNull() & F.col("close").isNotNull()
    return parsed.withColumn("ok", ok)


def price_feeds(payloads: DataFrame) -> DataFrame:
    """(ticker, date, close) from price feeds; the latest payload wins per pair."""
    good = price_feed_lines(payloads).where("ok")
    return latest_per(good, ["ticker", "date"], ["close"]).select("ticker", "date", "close")


def price_feed_rejects(payloads: DataFrame) -> DataFrame:
    """Quarantine: number of dropped lines per price-feed payload."""
    lines = price_feed_lines(payloads)
    return (lines.groupBy("payload_id", "ticker")
            .agg(F.count(F.when(~F.col("ok"), 1)).alias("dropped_lines"),
                 F.count(F.lit(1)).alias("lines")))


def listing(payloads: DataFrame) -> DataFrame:
    """Stock listing rows from the market listing pages, latest page wins per ticker."""
    pages = of_kind(payloads, "listing")
    rows = _extract(pages, _parse_listing,
                    "href string, link_text string, close_text string, cap_text string")
    rows = rows.where(F.col("error").isNull()).select(
        "payload_id", "fetched_at",
        F.right(F.col("href"), F.lit(6)).alias("ticker"),
        F.regexp_replace(F.col("link_text"), r"(?U)^\s+|\s+$", "").alias("name"),
        url_param("market").alias("market"),
        parse_number("close_text").alias("close"),
        parse_number("cap_text").alias("market_cap"))
    rows = rows.where((F.length("name") > 0) & F.col("close").isNotNull()
                      & F.col("market_cap").isNotNull() & F.col("ticker").isNotNull())
    return latest_per(rows, "ticker", ["name", "market", "close", "market_cap"]).select(
        "ticker", "name", "market", "close", "market_cap")


def last_pages(payloads: DataFrame) -> DataFrame:
    """Number of listing pages per payload, read from the last-page link."""
    pages = of_kind(payloads, "listing")
    rows = _extract(pages, _first(LAST_PAGE_LINK), "href string")
    count = try_cast(F.substring_index(F.col("href"), "=", -1), "int")
    return rows.select("payload_id", url_param("market").alias("market"),
                       count.alias("page_count"))


def business_days(payloads: DataFrame) -> DataFrame:
    """Latest business day (yyyyMMdd) shown on each market page."""
    pages = of_kind(payloads, "business_day")
    rows = _extract(pages, _first(BUSINESS_DAY_TEXT), "span_text string")
    found = F.regexp_extract(F.col("span_text"), r"(\d{4})\.(\d{2})\.(\d{2})", 0)
    day = F.when(F.length(found) > 0, F.regexp_replace(found, r"\.", ""))
    return rows.select("payload_id", "fetched_at", day.alias("business_day"))


def headlines(payloads: DataFrame) -> DataFrame:
    """Headline titles of news list pages in document order."""
    pages = of_kind(payloads, "news")
    rows = _extract(pages, _numbered(HEADLINE_TITLES), "pos int, title string")
    return rows.where(F.col("error").isNull()).select("payload_id", "ticker", "pos", "title")
