"""Importance resampling against a plain version of each step. All texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from quantspark.llm import resampling
from quantspark.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, score string, id string, row string"


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def expected(docs, target, percent, least, longest, buckets, seed=2024):
    def counts(texts):
        out = [0] * buckets
        for text in texts:
            for run in features(text, longest)[1]:
                out[zlib.crc32(run.encode()) % buckets] += 1
        return out

    s, t = counts(text for _, text in docs), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets))))
             for a, b in zip(s, t, strict=True)]
    rows = []
    for id_, text in docs:
        words, runs = features(text, longest)
        weight = sum(gains[zlib.crc32(run.encode()) % buckets] for run in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"{seed}:{'' if id_ is None else id_}".encode()).hexdigest()[:8], 16)
        rows.append([id_, len(words), len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    able = sorted((row for row in rows if row[0] is not None and row[1] >= least), key=lambda row: (-row[4], row[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row.append(rank)
    return sorted((tuple(row) if len(row) == 6 else (*row, None) for row in rows), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_the_plain_version(spark, longest):
    rng = random.Random(2)
    words = ["Apple", "pear", "ÜBER", "plum9", "fig", "漢字", "a-b"]
    docs = [(k, " ".join(rng.choices(words, k=rng.randrange(12)))) for k in range(500)]
    docs += [(None, "apple " * 9), (900, None), (901, ""), (902, "pear " * 60000), (7, docs[7][1]), (7, docs[7][1])]
    target = ["apple pear fig", None, "plum9 apple"]
    frame = spark.createDataFrame([(*doc, "x", "y", "z") for doc in docs], SCHEMA).repartition(4)
    with Scratch(spark) as scratch:
        found = resampling.resampled(frame, spark.createDataFrame([(t,) for t in target], "text string"), scratch,
                                                 percent=30, least_words=5, longest=longest, buckets=50)
        assert sorted(map(tuple, found.collect()), key=str) == expected(docs, target, 30, 5, longest, 50)
        assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]


def test_ties_go_to_smaller_ids_and_copies_count(spark):
    rows = spark.createDataFrame([(k % 40, 5 - k // 100, k) for k in range(300)], "id long, score long, row long")
    for wanted in (0, 1, 99, 100, 117, 299, 300):
        got = rows.where(resampling.highest(rows, F.lit(True), wanted)).collect()
        best = sorted(rows.collect(), key=lambda row: (-row.score, row.id, row.row))[:wanted]
        assert sorted(got) == sorted(best)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "one two", "x", "y", "z")], SCHEMA)
    with Scratch(spark) as scratch:
        assert resampling.resampled(empty, some, scratch).collect() == []
        assert [row.doc_id for row in resampling.resampled(some, empty, scratch, percent=100, least_words=0).collect()] == [1]
