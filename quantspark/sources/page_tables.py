"""Tables on landed web pages as rows of cells, and the filings listed in such tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantspark.sources.html import Node, parse_html, table_rows
from quantspark.sources.payloads import decode_text, url_param

#: A batch of table rows goes back to Spark when it holds so many cells.
BATCH_CELLS = 50_000


def _cells(row: list[Node | None]) -> list[dict]:
    return [{"text": None, "links": []} if cell is None else
            {"text": cell.text().strip(), "links": [a.attrs["href"] for a in cell.find_all("a") if "href" in a.attrs]}
            for cell in row]


def page_rows(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per table row of each page that was fetched with status 200.

    ``pages`` has ``http_status``, ``charset``, ``body`` and the ``keys``. Output:
    keys, table_no and row_no from 1, width (the table's widest row) and cells,
    an array of the text and the link targets at each place.
    """
    keys = list(keys)
    types = dict(pages.dtypes)
    schema = ", ".join(f"{k} {types[k]}" for k in keys) + (
        ", table_no int, row_no int, width int, cells array<struct<text string, links array<string>>>")
    columns = [*keys, "table_no", "row_no", "width", "cells"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, held = [], 0
            for at, text in enumerate(decode_text(batch["body"], batch["charset"])):
                page = tuple(batch[k].iat[at] for k in keys)
                for number, table in enumerate(parse_html(text or "").find_all("table"), 1):
                    rows = list(table_rows(table))
                    width = max(map(len, rows), default=0)
                    for line, row in enumerate(rows, 1):
                        out.append((*page, number, line, width, _cells(row)))
                        held += len(row)
                        if held >= BATCH_CELLS:
                            yield pd.DataFrame(out, columns=columns)
                            out, held = [], 0
            yield pd.DataFrame(out, columns=columns)

    return pages.where("http_status = 200").select(*keys, "charset", "body").mapInPandas(read, schema)


def table_cells(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per place of each table; places beyond a short row's end have null text."""
    places = F.explode(F.sequence(F.lit(1), F.col("width"))).alias("col_no")
    return rows.select(*keys, "table_no", "row_no", "cells", places).select(
        *keys, "table_no", "row_no", "col_no", F.get(F.col("cells"), F.col("col_no") - 1)["text"].alias("text"))


def disclosures(pages: DataFrame) -> DataFrame:
    """Filings from the first table of list pages, one row per filing number.

    A row is a filing if its third cell links to a page with a whole ``no``. The
    latest fetch wins, then the larger page id, then the upper row.
    """
    days = pages.withColumn("filed_on", F.try_to_date(url_param("selDate"), "yyyy-MM-dd"))
    rows = page_rows(days, ["page_id", "fetched_at", "filed_on"]).where("table_no = 1")
    numbers = F.transform(F.get("cells", 2)["links"],
                          lambda link: F.regexp_extract(link, r"[?&]no=(\d+)(?=$|[&#])", 1).try_cast("bigint"))
    fields = ["time", "company", "title", "submitter"]
    found = rows.select(
        F.get(F.array_compact(numbers), 0).alias("filing_no"), "fetched_at", "page_id", (-F.col("row_no")).alias("place"),
        "filed_on", *(F.coalesce(F.get("cells", k)["text"], F.lit("")).alias(name) for k, name in enumerate(fields)))
    best = F.max(F.struct("fetched_at", "page_id", "place", "filed_on", *fields)).alias("best")
    return found.where("filing_no is not null").groupBy("filing_no").agg(best).select(
        "filing_no", "best.filed_on", *(f"best.{name}" for name in fields))
