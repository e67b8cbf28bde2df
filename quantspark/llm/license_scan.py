"""Finds licence notices in texts by votes along diagonals.

All runs of two or three words of every text are hashed and joined with the
places of the same runs in the templates. A notice that stands in a text gives
hits with one distance between the place in the text and that in the template:
a diagonal. Inserted or left-out words shift it a little, so neighbouring
diagonals are merged. A few votes make a candidate; then its words are compared
with the template's, each near its place, and most must be there. Where notices
of several licences overlap, the one with the best match counts. For the short
phrases all runs must vote, which makes these exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantspark.llm.native import run_hash, small, word_array

#: Phrases that name a licence; each place counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences from public licences and the usual references to them, found also with small changes.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
    "on an as is basis": "apache",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this program and the accompanying materials are made available under the terms of the eclipse public license":
        "epl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "licensed under a creative commons attribution noderivatives 4 0 international license": "cc-by-nd",
    "licensed under a creative commons attribution noncommercial sharealike 4 0 international license": "cc-by-nc-sa",
    "licensed under a creative commons attribution noncommercial noderivatives 4 0 international license":
        "cc-by-nc-nd",
}
#: Diagonals that lie this close belong together, and a word may stand so far from its place.
NEAR = 3
#: Part of a notice's runs that must vote, and part of its words that must be there.
LEAST_VOTES = 0.2
LEAST_SHARE = 0.8


def _templates(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """The place and hash of each run of each template, with the template's words."""
    rows = [(text, label, run, exact) for texts, run, exact in ((phrases, 2, True), (notices, 3, False))
            for text, label in texts.items()]
    table = docs.sparkSession.createDataFrame(rows, "template string, label string, run int, exact boolean")
    placed = table.withColumn("wanted", word_array("template")).select(
        "*", F.posexplode("wanted").alias("template_at", "word"))
    gram = F.when(F.col("run") == 2, run_hash("wanted", "template_at", (0, 1))).otherwise(
        run_hash("wanted", "template_at", (0, 1, 2)))
    return placed.withColumn("gram", gram).where("gram is not null").drop("word")


def _words_found() -> Column:
    """How many of the ``wanted`` words stand in the text within ``NEAR`` words of their place."""
    def there(word: Column, at: Column) -> Column:
        place = F.col("best.diagonal") + at
        first = F.greatest(place - NEAR, F.col("best.start"))
        return F.array_contains(F.slice("best.passage", first - F.col("best.start") + 1,
                                        F.greatest(place + NEAR + 1 - first, F.lit(0))), word)

    return F.size(F.filter("wanted", there))


def _best_of_overlapping(spans: DataFrame, longest: int) -> DataFrame:
    """Leaves out a span where another of the same text overlaps it and has more words found than missing."""
    value = F.struct((2 * F.col("found") - F.size("wanted")).alias("value"), "template")
    spans = spans.withColumn("rank", value)
    around = Window.partitionBy("id").orderBy("first_word").rangeBetween(-longest, longest)
    others = F.collect_list(F.struct("first_word", "last_word", "rank")).over(around)
    return spans.withColumn("others", others).where(~F.exists("others", lambda other: (
        (other["first_word"] <= F.col("last_word")) & (other["last_word"] >= F.col("first_word"))
        & (other["rank"] > F.col("rank"))))).drop("others", "rank")


def license_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """Each licence phrase or notice found: (``id_column``, template, label, exact, first_word, last_word, share).

    Phrases have two words or more, notices four or more. ``share`` is the
    part of the template's words found. Of overlapping notices the one with
    the most words found, less those missing, stays; on a tie the last by
    name. Null and empty texts give no rows, and neither do texts without a
    licence. Rows that repeat an id count as one text only if their texts are
    equal.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    templates = _templates(docs, phrases, notices)
    words = docs.select(F.col(id_column).alias("id"), word_array(text_column).alias("words"))
    grams = (words.where(F.size("words") > 1).select("id", "words", F.posexplode("words").alias("at", "word"))
             .select("id", "words", "at", F.explode(F.array(run_hash("words", "at", (0, 1)),
                                                            run_hash("words", "at", (0, 1, 2)))).alias("gram"))
             .where("gram is not null"))
    key = ["id", "template", "label", "exact", "wanted", "run"]
    diagonal = F.col("at") - F.col("template_at")
    start = F.greatest(diagonal - NEAR, F.lit(0))
    votes = (grams.join(small(templates), "gram")
             .select(*key, "at", "template_at", diagonal.alias("diagonal"), start.alias("start"),
                     F.slice("words", start + 1, F.size("wanted") + 2 * NEAR).alias("passage"))
             .groupBy(*key, "diagonal", "start", "passage")
             .agg(F.countDistinct("template_at").alias("votes"), F.min("at").alias("first_word"),
                  (F.max("at") + F.first("run") - 1).alias("last_word")))
    order = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > NEAR)
    merged = (votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("span", F.sum("apart").over(order))
              .groupBy(*key, "span").agg(F.sum("votes").alias("votes"), F.min("first_word").alias("first_word"),
                                         F.max("last_word").alias("last_word"),
                                         F.max(F.struct("votes", "diagonal", "start", "passage")).alias("best")))
    runs = F.size("wanted") - F.col("run") + 1
    exact = merged.where(F.col("exact") & (F.col("votes") == runs)).withColumn("found", F.size("wanted"))
    close = (merged.where(~F.col("exact") & (F.col("votes") >= LEAST_VOTES * runs)).withColumn("found", _words_found())
             .where(F.col("found") >= LEAST_SHARE * F.size("wanted")))
    longest = max(len(text.split()) for text in notices) + 2 * NEAR
    return exact.unionByName(_best_of_overlapping(close, longest)).select(
        F.col("id").alias(id_column), "template", "label", "exact", "first_word", "last_word",
        (F.col("found") / F.size("wanted")).alias("share"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its number of words, the places of licence phrases, and all licences found."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    base = F.when(F.col("exact"), F.col("label"))
    found = license_spans(docs).groupBy("doc_id").agg(
        F.count_if("exact").alias("n_base"), F.min(F.when(F.col("exact"), F.col("first_word"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).alias("last_word"),
        F.concat_ws(",", F.array_sort(F.collect_set(base))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.collect_set("label"))).alias("labels"), F.max("share").alias("score"))
    return (docs.select("doc_id", F.size(word_array("text")).cast("long").alias("n_words"))
            .join(found, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                    F.col("first_word").cast("long"), F.col("last_word").cast("long"),
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))
