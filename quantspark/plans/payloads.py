"""Landing jobs over fetched web payloads: price feeds, listings and page facts.

Each job reads the ``payloads`` table from the raw folder, keeps the kind it
parses, and returns a typed DataFrame.  Failures never stop a batch: pages
that do not parse give no row (and, where the job keeps one, a quarantine
row with the reason).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantspark.session import join_path
from quantspark.sources import page_tables as PT
from quantspark.sources import payloads as P
from quantspark.sources.sinks import dataset_root
from quantspark.sources.tables import read_table


def ingest_price_feeds(spark: SparkSession, root: str) -> DataFrame:
    """(ticker, date, close) from price-feed payloads; latest fetch wins per pair.

    The count of dropped lines per payload is written to the
    ``quarantine_price_feeds`` table so bad feeds can be refetched.
    """
    payloads = read_table(spark, root, "payloads")
    P.price_feed_rejects(payloads).write.mode("overwrite").parquet(
        join_path(dataset_root(spark, root), "quarantine_price_feeds"))
    return P.price_feeds(payloads)


def ingest_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """One listing row per ticker from the market listing pages."""
    return P.listing(read_table(spark, root, "payloads"))


def extract_last_page(spark: SparkSession, root: str) -> DataFrame:
    """Number of listing pages per market, one row per listing payload."""
    return P.last_pages(read_table(spark, root, "payloads"))


def extract_business_day(spark: SparkSession, root: str) -> DataFrame:
    """The latest business day (yyyyMMdd) shown on each market page."""
    return P.business_days(read_table(spark, root, "payloads"))


def extract_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Headline titles of news list pages, one row per headline link."""
    return P.headlines(read_table(spark, root, "payloads"))


def extract_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every place of every table on all landed pages, with its text.

    Places that a short row leaves open have null text.
    """
    sources = {"payloads": "payload_id", "disclosure_pages": "page_id"}
    pages = [read_table(spark, root, name).select(F.lit(name).alias("source"), F.col(key).alias("page_id"), "http_status",
                                                  "charset", "body") for name, key in sources.items()]
    return PT.table_cells(PT.page_rows(pages[0].unionByName(pages[1]), ["source", "page_id"]), ["source", "page_id"])


def extract_disclosures(spark: SparkSession, root: str) -> DataFrame:
    """One row per corporate filing from the landed list pages, as its latest page shows it."""
    return PT.disclosures(read_table(spark, root, "disclosure_pages"))


# ---------------------------------------------------------------- result SQL
#
# DuckDB statements of what the jobs above return, over the raw tables
# registered as views under their own names.  Pages are read with regular
# expressions here, an independent route to the same values; news pages in
# EUC-KR cannot be decoded by DuckDB, so headlines have no statement.

INGEST_PRICE_FEEDS_SQL = """
WITH f AS (SELECT payload_id, ticker, fetched_at, string_split(decode(body), chr(10)) AS lines
           FROM payloads WHERE kind = 'price_feed' AND http_status = 200),
l AS (SELECT payload_id, ticker, fetched_at, unnest(range(1, len(lines) + 1)) AS n,
             unnest(lines) AS line FROM f),
p AS (SELECT payload_id, ticker, fetched_at,
             string_split(regexp_extract(line, 'data="([^"]*)"', 1), '|') AS fields
      FROM l WHERE n > 1),
v AS (SELECT payload_id, ticker, fetched_at,
             try_strptime(regexp_replace(fields[1], '[^0-9]', '', 'g'), '%Y%m%d')::DATE AS date,
             TRY_CAST(fields[5] AS DOUBLE) AS close
      FROM p WHERE len(fields) >= 6)
SELECT ticker, date, close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY fetched_at DESC, payload_id DESC) AS r
  FROM v WHERE date IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)) WHERE r = 1
"""

INGEST_LISTING_PAGES_SQL = """
WITH pg AS (SELECT payload_id, fetched_at, url,
                   regexp_extract(decode(body),
                                  '(?s)<table[^>]*class=[''"]type_2[''"][^>]*>(.*?)</table>', 1) AS tbl
            FROM payloads WHERE kind = 'listing' AND http_status = 200),
rw AS (SELECT payload_id, fetched_at, url,
              unnest(regexp_extract_all(tbl, '(?s)<tr[^>]*>(.*?)</tr>', 1)) AS row FROM pg),
c AS (SELECT payload_id, fetched_at, url,
             regexp_extract(row, '<a[^>]*href=[''"]([^''"]*)[''"]', 1) AS href,
             regexp_extract(row, '(?s)<a[^>]*>(.*?)</a>', 1) AS link_text,
             regexp_extract_all(row, '(?s)<td[^>]*>(.*?)</td>', 1) AS cells
      FROM rw WHERE row LIKE '%<a %'),
v AS (SELECT payload_id, fetched_at, right(href, 6) AS ticker,
             regexp_replace(link_text, '^\\s+|\\s+$', '', 'g') AS name,
             regexp_extract(url, '[?&]market=([^&#]*)', 1) AS market,
             TRY_CAST(trim(replace(cells[3], ',', '')) AS DOUBLE) AS close,
             TRY_CAST(trim(replace(cells[4], ',', '')) AS DOUBLE) AS market_cap
      FROM c)
SELECT ticker, name, market, close, market_cap FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, payload_id DESC) AS r
  FROM v WHERE length(name) > 0 AND close IS NOT NULL AND market_cap IS NOT NULL
               AND length(ticker) > 0) WHERE r = 1
"""

EXTRACT_LAST_PAGE_SQL = """
SELECT payload_id, regexp_extract(url, '[?&]market=([^&#]*)', 1) AS market,
       TRY_CAST(regexp_extract(
         regexp_extract(decode(body),
                        '(?s)class=[''"]last-page[''"][^>]*>\\s*<a[^>]*href=[''"]([^''"]*)[''"]', 1),
         '([^=]*)$', 1) AS INTEGER) AS page_count
FROM payloads WHERE kind = 'listing' AND http_status = 200
"""

EXTRACT_BUSINESS_DAY_SQL = """
SELECT payload_id, fetched_at,
       nullif(replace(regexp_extract(
         regexp_extract(decode(body), '(?s)id=[''"]biz-date[''"][^>]*>.*?<span[^>]*>([^<]*)', 1),
         '\\d{4}\\.\\d{2}\\.\\d{2}', 0), '.', ''), '') AS business_day
FROM payloads WHERE kind = 'business_day' AND http_status = 200
"""
