"""Consecutive numbers for sorted rows, though no task sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantspark.llm.scratch import Scratch


def numbered(rows: DataFrame, scratch: Scratch, order: list[Column], name: str, within: str | None = None) -> DataFrame:
    """``rows`` with a long column ``name`` that counts from 0 in the given order, anew for each value of ``within``.

    Rows are dealt out by ranges of the order and numbered inside each range.
    A small table, with one row per range and value of ``within``, then says
    where each range starts. Rows that tie keep the order they came in, so many
    equal rows spread over several ranges.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ([F.col(within)] if within else []) + order + [F.col("_tie")]
    placed = scratch.keep(rows.withColumn("_tie", F.monotonically_increasing_id())
                          .repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
                          .drop("_tie").withColumn("_place", F.monotonically_increasing_id()))
    group = F.col(within) if within else F.lit(0)
    # The upper bits of a place number its range, the lower 33 the row inside it.
    placed = placed.withColumns({"_group": group, "_range": F.shiftrightunsigned("_place", 33)})
    runs = placed.groupBy("_group", "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_size"))
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("_group", "_range",
                         (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (placed.join(F.broadcast(starts), ["_group", "_range"])
            .withColumn(name, F.col("_place") + F.col("_shift")).select(*rows.columns, name))
