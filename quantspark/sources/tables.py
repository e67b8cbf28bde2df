"""Readers for the landed raw tables.

Each table is one Parquet dataset named after the table under a root
folder.  Reading through ``spark.read.parquet`` keeps column pruning and
predicate pushdown: later ``select``/``where`` calls reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantspark.session import join_path

RAW_TABLES = (
    "securities", "quotes", "statement_cells", "sector_docs", "funds",
    "fund_bars", "target_weights", "asset_bounds", "macro_series",
    "factor_sheets", "payloads", "disclosure_pages",
)


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``root``."""
    return spark.read.parquet(table_path(root, name))
