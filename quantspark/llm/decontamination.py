"""Finds passages of a test set in documents, also where single words were replaced.

Each mask picks some words of a run and ignores those between them, so a hash
of the picked words survives a replacement at an ignored place. Hashes at every
position of every document are joined with those of the test items. The two
masks together find every run of 13 words that has at most two replacements.
Around each hit, document and item are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantspark.llm.native import run_hash, small, word_array
from quantspark.llm.scratch import Scratch

MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 5, 7, 8, 9))
WINDOW = 13
REPLACED = 2


def _hashes(rows: DataFrame, masks: list[tuple[int, ...]]) -> DataFrame:
    """``rows`` with a row for each position ``at`` of ``words`` and each mask's ``seed`` there."""
    places = rows.where(F.size("words") > 0).select(*rows.columns, F.posexplode("words").alias("at", "word"))
    return (places.select(*rows.columns, "at", F.explode(F.array(*(run_hash("words", "at", m) for m in masks)))
                          .alias("seed")).where("seed is not null"))


def test_passages(docs: DataFrame, tests: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Where ``docs`` repeat a passage of ``tests``: (``id_column``, ``item_column``, first_word, matched, n_words).

    A document repeats an item when some 13 neighbouring words of the item
    stand in it with at most two of them replaced. An item of fewer words must
    stand there whole, with at most one replacement from ten words on.
    ``first_word`` is where the item starts, or would start, in the document,
    ``matched`` counts the item's words found in their places. Null and empty
    texts match nothing; repeated rows and items count once.
    """
    with Scratch(docs.sparkSession) as scratch:
        items = (tests.select(F.col(item_column).alias("item"), word_array(item_text).alias("item_words"))
                 .where(F.size("item_words") > 0).distinct().withColumn("n_words", F.size("item_words")))
        items = scratch.keep(items)
        longest = max(mask[-1] for mask in MASKS) + 1
        lengths = items.where(F.col("n_words") < longest).select("n_words").distinct().collect()
        masks = [*MASKS, *(tuple(range(row["n_words"])) for row in lengths)]
        seeds = scratch.keep(_hashes(items.select("item", "n_words", F.col("item_words").alias("words")), masks)
                             .select("seed", "item", "n_words", F.col("at").alias("item_at")).distinct())
        places = _hashes(docs.select(F.col(id_column).alias("id"), word_array(text_column).alias("words")), masks)
        start = F.col("at") - F.col("item_at")
        hits = (places.join(small(seeds), "seed")
                .select("id", "item", start.alias("start"),
                        F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n_words") + F.least(start, F.lit(0)))
                        .alias("seen"))
                .groupBy("id", "item", "start").agg(F.first("seen").alias("seen")))
        same = F.expr("transform(item_words, (w, k) -> if(w <=> get(seen, k + least(start, 0)), 1, 0))")
        width = F.least("n_words", F.lit(WINDOW))
        best = F.expr("array_max(transform(sequence(0, n_words - width), "
                      "s -> aggregate(slice(same, s + 1, width), 0, (a, b) -> a + b)))")
        spare = F.when(F.col("width") == WINDOW, REPLACED).when(F.col("width") >= longest, 1).otherwise(0)
        found = (hits.join(items, "item").withColumn("same", same).withColumn("width", width)
                 .withColumn("best", best).where(F.col("best") >= F.col("width") - spare)
                 .select(F.col("id").alias(id_column), F.col("item").alias(item_column),
                         F.col("start").alias("first_word"),
                         F.aggregate("same", F.lit(0), lambda a, b: a + b).alias("matched"), "n_words"))
        return scratch.result(found)


def without_tests(docs: DataFrame, tests: DataFrame, id_column: str = "doc_id", **options: str) -> DataFrame:
    """``docs`` without documents that repeat a passage of ``tests``; rows without an id and all columns stay."""
    found = test_passages(docs, tests, id_column, **options).select(id_column).distinct()
    return docs.join(found, id_column, "left_anti").select(*docs.columns)


def leaked_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return test_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))
