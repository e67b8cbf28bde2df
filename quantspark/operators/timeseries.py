"""Calendar helpers: month ends, trailing lookback windows and as-of lookups.

Windows are expressed on the *calendar* (one row per date, bounded by the
span of the data), producing a small (rebalance_date, date) map that is then
equi-joined to the fact rows.  Each fact row is copied once per window that
contains it, which is the data those overlapping windows need anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_ends(calendar: DataFrame) -> DataFrame:
    """Last calendar date of each month, numbered 1, 2, ... in date order.

    Output (month, j, month_end).  One row per month of the calendar.
    """
    months = calendar.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.max("date").alias("month_end"))
    return months.withColumn("j", F.row_number().over(Window.orderBy("month")))


def lookback_map(calendar: DataFrame, months: int) -> DataFrame:
    """(rebalance_date, date) pairs of trailing windows ending at month ends.

    Month end i >= ``months`` is a rebalance date; its window holds the
    calendar dates from month end i - months to month end i, both included,
    and the first window starts at the first calendar date.  A date in month
    j belongs to windows j .. j + months - 1, and a month-end date also to
    window j + months, so every date is exploded to its window numbers and
    equi-joined to the month ends: no range join.
    """
    ends = month_ends(calendar)
    dated = calendar.select("date").join(
        ends, F.trunc(calendar["date"], "month") == ends["month"]).select(
        "date", "j", (F.col("date") == F.col("month_end")).alias("is_end"))
    last = F.when(F.col("is_end"), F.col("j") + months).otherwise(F.col("j") + months - 1)
    exploded = dated.select("date", F.explode(F.sequence(F.col("j"), last)).alias("i"))
    signals = ends.where(F.col("j") >= months).select(
        F.col("j").alias("i"), F.col("month_end").alias("rebalance_date"))
    return exploded.join(signals, "i").select("rebalance_date", "date")


def asof_before(dates: DataFrame, events: DataFrame, keys, event_date: str,
                values) -> DataFrame:
    """For each row of ``dates`` (keys, date) attach ``values`` of the latest
    event strictly before that date (NULL when there is none).

    Events and dates are interleaved in one ordered window per key; on equal
    dates the event sorts after the date, so it applies only afterwards.
    """
    keys = list(keys)
    values = list(values)
    ev_rows = events.select(*keys, F.col(event_date).alias("date"), F.lit(1).alias("_kind"),
                            F.struct(*values).alias("_v"))
    d_rows = dates.select(*keys, "date", F.lit(0).alias("_kind"),
                          F.lit(None).cast(ev_rows.schema["_v"].dataType).alias("_v"))
    w = (Window.partitionBy(*keys).orderBy("date", "_kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    tagged = d_rows.unionByName(ev_rows).withColumn("_last", F.last("_v", ignorenulls=True).over(w))
    out = tagged.where(F.col("_kind") == 0)
    return out.select(*keys, "date", *[F.col("_last")[v].alias(v) for v in values])
