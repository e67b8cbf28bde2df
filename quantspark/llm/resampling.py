"""Draws documents that resemble a target collection, by importance weights.

Words and runs of words fall into buckets. A bucket's gain says how much more
often the target uses it than the corpus does, and a document's weight is the
mean gain of its features. A random part, fixed by the document's id, makes the
highest scores a sample without replacement in proportion to the weights. The
lowest score that is still drawn is found by bisection over counting jobs, so
no task sorts the whole corpus.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import islice
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantspark.llm.numbering import numbered
from quantspark.llm.scratch import Scratch

#: A word in lower-cased UTF-8 text: ASCII letters and digits, and all characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Each counting job tests so many values at once, which is four halvings.
CUTS = 15


def feature_buckets(text: bytes, longest: int, buckets: int) -> Iterator[np.ndarray]:
    """The buckets of all runs of one word, then of two, up to ``longest``; words stream, so long texts fit."""
    text = text.lower()
    sums = np.fromiter(map(crc32, map(itemgetter(0), WORD.finditer(text))), np.uint32)
    yield sums % buckets
    for first in range(1, longest):
        following = (b" " + word[0] for word in islice(WORD.finditer(text), first, None))
        sums = np.fromiter(map(crc32, following, memoryview(sums)), np.uint32)
        yield sums % buckets


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in column.cast(pa.large_binary()))


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; the driver gets one number per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in _texts(batch["text"]):
                for found in feature_buckets(value, longest, buckets):
                    np.add.at(total, found, 1)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": full, "n": total[full]})

    out = np.zeros(buckets, np.int64)
    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share of the target over that of the corpus, one added to counts."""
    corpus, target, size = corpus.astype(float), target.astype(float), float(len(corpus))
    ratios = (target + 1) * (corpus.sum() + size) / ((corpus + 1) * (target.sum() + size))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def chance(seed: int, key: object) -> int:
    """A thousand times a Gumbel-distributed number that the seed and the key decide."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: np.ndarray, key: str, text: str, longest: int, seed: int) -> DataFrame:
    """Key, number of words and features, weight and score of each document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, value in zip(batch["id"].to_pylist(), _texts(batch["text"]), strict=True):
                sizes, total = [], 0
                for found in feature_buckets(value, longest, len(gains)):
                    sizes.append(len(found))
                    total += int(gains[found].sum())
                weight = total // sum(sizes) if sizes[0] else 0
                rows.append((sizes[0], sum(sizes), weight, weight + chance(seed, id_)))
            numbers = np.array(rows, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, numbers.T.copy())],
                                             ["id", "n_words", "n_features", "weight", "score"])

    found = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return found.mapInArrow(score, "id long, n_words long, n_features long, weight long, score long")


def nth_value(rows: DataFrame, value: Column, n: int) -> tuple[int, int, int]:
    """The ``n``-th smallest value, how many rows lie below it and how many hold it.

    Each job counts the rows up to some values between the bounds, and keeps the
    part where the count passes ``n``.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = max((high - low) // (CUTS + 1), 1)
        cuts = [cut for k in range(CUTS) if (cut := low + k * step) < high]
        counts = rows.agg(*(F.count_if(value <= cut) for cut in cuts)).first()
        high = min([cut for cut, count in zip(cuts, counts, strict=True) if count >= n], default=high)
        low = max([cut + 1 for cut, count in zip(cuts, counts, strict=True) if count < n], default=low)
    return low, *rows.agg(F.count_if(value < low), F.count_if(value == low)).first()


def highest(rows: DataFrame, among: Column, n: int) -> Column:
    """True for the ``n`` rows of ``among`` with the highest score, ties to the smaller id, then the earlier row."""
    drawn = F.lit(False)
    for value in (-F.col("score"), F.col("id"), F.col("row")):
        if n <= 0:
            break
        cut, below, equal = nth_value(rows.where(among), value, n)
        drawn, among, n = drawn | (among & (value < cut)), among & (value == cut), n - below
        if equal == n:
            return drawn | among
    return drawn


def resampled(docs: DataFrame, target: DataFrame, scratch: Scratch, percent: int = 10, least_words: int = 20,
              longest: int = 1, buckets: int = 10000, seed: int = 2024, key: str = "doc_id",
              text: str = "text") -> DataFrame:
    """Weight and score of each document, and its rank if it is drawn to resemble the texts of ``target``.

    ``percent`` of the documents with ``least_words`` words are drawn. Keys are
    whole numbers. A document without key gets a score but is never drawn. Null
    texts count as empty and weigh 0. Each copy of a repeated row counts. Other
    columns are left out, whatever their names; to get the drawn texts, join the
    ranked keys to them.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    rows = scratch.keep(scored(docs, gains, key, text, longest, seed).withColumn("row", F.monotonically_increasing_id()))
    able = F.col("id").isNotNull() & (F.col("n_words") >= least_words)
    drawn = F.coalesce(highest(rows, able, percent * rows.where(able).count() // 100), F.lit(False))
    ranked = numbered(rows.where(drawn), scratch, [F.desc("score"), F.asc("id"), F.asc("row")], "rank")
    return (ranked.withColumn("rank", F.col("rank") + 1)
            .unionByName(rows.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
            .select(F.col("id").alias(key), "n_words", "n_features", "weight", "score", "rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, and the scores of all."""
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    with Scratch(spark) as scratch:
        return scratch.result(resampled(docs, target, scratch)
                              .select("doc_id", "n_features", "weight", "score", "rank"))
