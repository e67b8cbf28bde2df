"""Column expressions over words, for jobs that stay inside Spark's own operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of ASCII characters that are neither letters nor digits part words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A table with at most so many rows is sent whole to every task.
SMALL_ROWS = 1 << 21


def word_array(text: str) -> Column:
    """The lower-cased words of a text column; null counts as empty."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN_WORDS), "")


def run_hash(words: str, at: str, places: tuple[int, ...]) -> Column:
    """A hash of the words at ``places`` after position ``at``; null where the array ends before."""
    picked = [F.get(F.col(words), F.col(at) + place) for place in places]
    return F.when(picked[-1].isNotNull(), F.xxhash64(F.lit(str(places)), *picked))


def small(table: DataFrame) -> DataFrame:
    """The table, marked for broadcast if a count shows that it is small."""
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table
