"""Turns raw documents into tokens for training: STAGES in order, each over all that the one before kept.

A stage takes (spark, docs, folder of raw tables) and returns documents with
the same columns; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantspark.llm.byte_bpe import decode_tokens, encode_texts
from quantspark.llm.decontamination import without_tests
from quantspark.llm.ngram_join import one_per_group
from quantspark.llm.quality import with_quality
from quantspark.llm.scratch import Scratch
from quantspark.llm.tokens import shared_ranks
from quantspark.llm.toxicity import with_toxicity


def in_small_batches(spark: SparkSession) -> None:
    """Sends texts to Python 2,000 rows at a time, not 10,000: whole documents are long, and memory is not."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; unscored ones stay."""
    in_small_batches(spark)
    scored = with_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.where("quality_score is null or quality_score >= 0.3").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the toxicity classifier rejects; unscored ones stay."""
    in_small_batches(spark)
    scored = with_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.where("toxicity_score is null or toxicity_score < 0.7").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    in_small_batches(spark)
    return one_per_group(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat a benchmark passage."""
    return without_tests(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, their number, and the text they decode to."""
    in_small_batches(spark)
    ranks = shared_ranks(spark).value
    # Kept in between: encoding and decoding in one task would need twice the Python memory.
    encoded = Scratch(spark).result(encode_texts(docs, ranks))
    return decode_tokens(encoded, ranks).select(
        "doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmarks", drop_benchmarks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each one's result kept as Parquet for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.keep(stage(spark, docs, folder))
        return scratch.result(STAGES[-1][1](spark, docs, folder))
