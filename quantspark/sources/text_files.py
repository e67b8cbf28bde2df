"""Comma-separated text files for use outside Spark: one per ticker, or one wide table for all.

Names stand in quotes, with inner quotes doubled, so blanks, commas, leading
zeros and line breaks come back as they were. Numbers are written with all their
digits. The files are written to a new folder each time.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Header of the first column: what a ticker's file lists, and the dates of the wide table.
ITEM, DATE = "item", "date"


def quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def write_ticker_files(cells: DataFrame, path: str) -> None:
    """Writes one file per ticker, in the folder ``ticker=...``, from (ticker, item, column, value).

    A file has a line per item and a column for each value of ``column`` that its
    own ticker has, so headers differ between files. Missing cells are empty.
    """
    items = cells.groupBy("ticker", "item").agg(
        F.map_from_entries(F.collect_list(F.struct("column", F.col("value").cast("string")))).alias("values"))
    columns = cells.groupBy("ticker").agg(F.array_sort(F.collect_set("column")).alias("columns"))
    line = F.concat_ws(",", quoted(F.col("item")), F.array_join(F.transform(
        "columns", lambda name: F.coalesce(F.col("values")[name], F.lit(""))), ","))
    header = F.concat_ws(",", F.lit(ITEM), F.array_join(F.transform(F.first("columns"), quoted), ","))
    files = (items.join(columns, "ticker").withColumn("line", line).groupBy("ticker")
             .agg(F.concat_ws("\n", header, F.array_sort(F.collect_list("line"))).alias("value")))
    files.write.partitionBy("ticker").text(path)


def read_ticker_files(spark: SparkSession, path: str) -> DataFrame:
    """The cells of all files under ``path``, each named by its own file's header: ticker, item, column, value.

    The ticker comes from the file's path. A file is one ticker's table, so it
    is read whole.
    """
    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for ticker, text in zip(batch["ticker"], batch["value"], strict=True):
                lines = csv.reader(io.StringIO(text, newline=""))
                _, *header = next(lines)
                rows += [(ticker, item, name, value) for item, *values in lines for name, value in zip(header, values, strict=True)]
            yield pd.DataFrame(rows, columns=["ticker", "item", "column", "value"])

    files = spark.read.schema("value string, ticker string").text(path, wholetext=True)
    return files.mapInPandas(cells, "ticker string, item string, column string, value string").withColumn(
        "value", F.when(F.col("value") != "", F.col("value").cast("double")))


def write_wide(panel: DataFrame, path: str) -> None:
    """Writes (ticker, date, close) as one table with a column per ticker and a line per date.

    Every ticker must have a row on every date. The header and the dates are sorted over
    the part files, whose texts follow one another in the order of their names.
    """
    row = F.array_sort(F.collect_list(F.struct("ticker", F.col("close").cast("string").alias("close"))))
    lines = panel.groupBy("date").agg(row.alias("row"))
    values = F.transform("row", lambda cell: F.coalesce(cell["close"], F.lit("")))
    names = F.transform("row", lambda cell: quoted(cell["ticker"]))
    # The first date's line also gives the header, which sorts before all dates.
    first = panel.agg(F.min("date")).scalar()
    places = F.when(F.col("date") == first, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))
    text = F.when(F.col("place") == 0, F.concat_ws(",", F.lit(DATE), names)).otherwise(
        F.concat_ws(",", F.col("date").cast("string"), values))
    ranges = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (lines.withColumn("place", F.explode(places)).select("date", "place", text.alias("value"))
     .repartitionByRange(ranges, "date").sortWithinPartitions("date", "place").select("value").write.text(path))


def read_wide(spark: SparkSession, path: str) -> DataFrame:
    """(ticker, date, close) from a wide text table, a row per cell.

    Each line is cut into cells beside the header's names, so thousands of
    columns never become a schema. Names must not contain line breaks.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    is_header = F.col("value").startswith(DATE + ",")
    names = F.transform(F.regexp_extract_all("value", F.lit(r'"([^"]*+(?:""[^"]*+)*+)"'), F.lit(1)),
                        lambda name: F.replace(name, F.lit('""'), F.lit('"')))
    header = lines.where(is_header).select(names.alias("names")).scalar()
    cells = F.split("value", ",")
    rows = lines.where(~is_header).select(
        F.get(cells, 0).cast("date").alias("date"), F.slice(cells, F.lit(2), F.size(cells)).alias("close"), header.alias("ticker"))
    return rows.select("date", F.inline(F.arrays_zip("ticker", "close"))).select(
        "ticker", "date", F.when(F.col("close") != "", F.col("close").cast("double")).alias("close"))
