"""Shards of made-up records: few moves, fair shares, gapless slots."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quantspark.llm import sharding
from quantspark.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, shard string, slot string, size string"


def placed(spark, rows, weights):
    with Scratch(spark) as scratch:
        docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
        return sharding.shard_places(docs, scratch, weights).collect()


def test_weights_decide_the_shares(spark):
    counts = dict(spark.range(40000).groupBy(sharding.shard_of("id", [1, 2, 5]).alias("shard")).count().collect())
    assert counts[0] == pytest.approx(5000, rel=0.06)
    assert counts[1] == pytest.approx(10000, rel=0.06)
    assert counts[2] == pytest.approx(25000, rel=0.06)


def test_another_shard_only_takes(spark):
    moved = spark.range(20000).select(sharding.shard_of("id", [1.0] * 9).alias("before"),
                                      sharding.shard_of("id", [1.0] * 10).alias("after")).where("before != after")
    assert [row[0] for row in moved.select("after").distinct().collect()] == [9]
    assert moved.count() == pytest.approx(2000, rel=0.1)


def test_slots_sizes_and_odd_rows(spark):
    texts = [None, "", "x", "Ünï \U0001F600", "long " * 50000]
    rows = [(k if k % 50 else None, texts[k % 5], "x", "y", None) for k in range(400)] + [(7, "copy", "x", "y", "z")] * 300
    found = placed(spark, rows, [1.0, 1.0, 2.0])
    assert len(found) == 700
    slots = Counter()
    for row in sorted(found, key=lambda row: (row.shard, row.slot)):
        assert row.slot == slots[row.shard]
        slots[row.shard] += 1
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in found) == Counter(
        (k, len((text or "").encode()) + 16, zlib.crc32((text or "").encode())) for k, text, *_ in rows)
    assert len({row.shard for row in found if row.doc_id is None}) == 1
    assert all(row.grown_shard in (row.shard, 3) for row in found)
    assert placed(spark, [], [1.0]) == []


def test_written_shards_read_back(spark, scratch_dir):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    sharding.write_shards(docs, f"{scratch_dir}/shards", [1.0] * 4)
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert back.where(F.col("shard") == sharding.shard_of("doc_id", [1.0] * 4)).count() == 1000
