"""Sector membership: flattening sector documents and attaching sectors to stocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantspark.functions.columns import pad_ticker


def sector_assignments(docs: DataFrame) -> DataFrame:
    """One row per distinct (ticker, name, sector_code) from the members arrays.

    Codes that lost their leading zeros are padded back to six characters;
    names and sector names are kept exactly as landed.  Pages landed twice
    give identical members, which collapse in the aggregate.
    """
    members = docs.select("sector_code", F.inline("members"))
    rows = members.select(pad_ticker("code").alias("ticker"), "name",
                          F.col("sector_name").alias("sector"), "sector_code")
    return (rows.groupBy("ticker", "name", "sector_code")
            .agg(F.min("sector").alias("sector"))
            .select("ticker", "name", "sector", "sector_code"))


def join_sectors(securities: DataFrame, sectors: DataFrame) -> DataFrame:
    """Every listed stock with the sector matching both its code and exact name.

    A name that differs in any way (blanks, case, Unicode form) leaves the
    sector NULL.  When several assignments match, the smallest sector code
    wins.  The sector side is reduced to one row per (ticker, name) before the
    join, so the join never multiplies listing rows.
    """
    best = (sectors.groupBy("ticker", "name")
            .agg(F.min(F.struct("sector_code", "sector")).alias("s"))
            .select("ticker", "name", "s.sector", "s.sector_code"))
    listing = securities.select("ticker", "name", "market", "market_cap", "per", "pbr")
    return listing.join(best, ["ticker", "name"], "left").select(
        "ticker", "name", "market", "market_cap", "per", "pbr", "sector", "sector_code")
