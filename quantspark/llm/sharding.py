"""Rendezvous hashing: records choose their shard by themselves, and few move when shards are added.

A record draws a number for each shard from a hash of its key and the shard's
place, scaled by the shard's weight, and goes where the number is lowest. A new
shard changes no other shard's number, so it only takes records into itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantspark.llm.numbering import numbered
from quantspark.llm.scratch import Scratch

#: Bytes that a record takes beside its text.
RECORD_BYTES = 16


def shard_of(key: str, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a key column; a shard of twice the weight gets twice the keys.

    The number of a shard is exponentially distributed with its weight as rate,
    which makes its chance to be the lowest proportional to the weight. The key's
    text and the weights decide alone; equal keys share a shard, and so do null keys.
    """
    text = F.coalesce(F.col(key).cast("string"), F.lit(""))
    drawn = F.transform(F.lit([float(w) for w in weights]), lambda weight, shard: F.struct(
        (-F.log((F.shiftrightunsigned(F.xxhash64(text, shard), 11) + 0.5) / float(1 << 53)) / weight).alias("number"),
        shard.alias("shard")))
    return F.array_min(drawn)["shard"]


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id") -> None:
    """Writes ``docs`` to one folder per shard, ``shard=0`` and so on, under ``path``.

    Ranges of keys are dealt to tasks within each shard, so a shard of any size is
    written by many tasks. ``docs`` must not have a column named ``shard``.
    """
    placed = docs.withColumn("shard", shard_of(key, weights))
    ranges = max(len(weights), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed.repartitionByRange(ranges, "shard", key).write.partitionBy("shard").parquet(path)


def shard_places(docs: DataFrame, scratch: Scratch, weights: Sequence[float], key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Each record's key, size in bytes, text checksum, shard and slot, its place in the shard by rising key.

    ``grown_shard`` is the shard it would have beside one more of weight 1. A null
    text has no bytes, and its checksum is that of the empty text. Repeated keys
    get slots of their own. Other columns are left out, whatever their names.
    """
    rows = docs.select(
        F.col(key), (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"),
        shard_of(key, weights).alias("shard"), shard_of(key, [*weights, 1.0]).alias("grown_shard"))
    return numbered(rows, scratch, [F.col(key)], "slot", within="shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 40 equal shards; their key alone decides, which is the law ``key``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    with Scratch(spark) as scratch:
        return scratch.result(shard_places(docs, scratch, [1.0] * 40).select(
            "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))
