"""Writers for landed tables: idempotent partition upserts.

Parquet has no MERGE, so an upsert reads only the partitions that receive
new rows, resolves key collisions with a caller-supplied rule, writes the
merged partitions to a folder of their own and then replaces exactly those
partitions with dynamic partition overwrite.  The merged copy goes only after
the replacement is complete: a job that stops in between leaves it behind, and
the next upsert finishes that replacement first.  So no row's only copy is ever
deleted, and running the same batch twice gives the same table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantspark.session import join_path, output_root


def dataset_root(spark: SparkSession, source_root: str) -> str:
    """Output folder for the tables derived from one raw source folder.

    Keeping each source's tables apart stops an upsert from mixing rows of
    two unrelated inputs.
    """
    tag = re.sub(r"[^A-Za-z0-9._-]+", "_", source_root.strip("/")) or "default"
    return join_path(output_root(spark), tag)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def upsert_partitions(spark: SparkSession, updates: DataFrame, path: str,
                      partition_cols: Sequence[str],
                      merge: Callable[[DataFrame], DataFrame],
                      entity_cols: Sequence[str] = ()) -> None:
    """Merge ``updates`` into the partitioned Parquet dataset at ``path``.

    ``merge`` receives existing and new rows together and must return one
    row per key; it has to be deterministic and idempotent.  When
    ``entity_cols`` is given, every partition that already holds rows of an
    updated entity (say, a ticker whose statements were refetched) is merged
    too, so the entity's stale rows in other partitions are replaced as well.
    One job at a time may write to a table.
    """
    finish_replacement(spark, path, partition_cols)
    existing = read_if_exists(spark, path, updates.schema)
    if existing is None:
        combined = updates
    else:
        touched = updates.select(*partition_cols)
        if entity_cols:
            entities = updates.select(*entity_cols).distinct()
            touched = touched.unionByName(
                existing.join(entities, list(entity_cols), "left_semi").select(*partition_cols))
        touched = touched.distinct()
        # The touched partitions (years, months, fiscal years) are few; as
        # literal predicates they prune the existing table's folders at
        # planning time.
        values = [tuple(r) for r in touched.collect()]
        if len(partition_cols) == 1:
            old_rows = existing.where(F.col(partition_cols[0]).isin([v[0] for v in values]))
        else:
            match = F.lit(False)
            for v in values:
                one = F.lit(True)
                for c, x in zip(partition_cols, v):
                    one = one & (F.col(c) == F.lit(x))
                match = match | one
            old_rows = existing.where(match)
        combined = updates.unionByName(old_rows)
    merged = merge(combined)
    if existing is None:
        replace_partitions(spark, merged, path, partition_cols)
        return
    # The merge reads the partitions it is about to replace, so it is written elsewhere first.
    folder = join_path(merged_root(path), uuid.uuid4().hex)
    merged.write.parquet(folder)
    files, at = _files(spark, folder)
    ready = at(join_path(folder, READY))
    files.create(ready).close()
    replace_partitions(spark, spark.read.schema(merged.schema).parquet(folder), path, partition_cols)
    # The mark goes first: a folder that is only partly deleted must not count as complete.
    files.delete(ready, False)
    files.delete(at(folder), True)


#: Marks in a folder of merged partitions: it is complete; it has replaced the table's partitions.
READY, APPLIED = "_ready", "_applied"


def merged_root(path: str) -> str:
    """Where upserts into the table at ``path`` keep merged partitions until they are in place."""
    return path.rstrip("/") + "_merged"


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path``, and its type of path."""
    at = spark._jvm.org.apache.hadoop.fs.Path
    return at(path).getFileSystem(spark._jsc.hadoopConfiguration()), at


def finish_replacement(spark: SparkSession, path: str, partition_cols: Sequence[str]) -> None:
    """Complete the replacement of partitions during which an earlier job stopped, if there is one."""
    files, at = _files(spark, path)
    root = at(merged_root(path))
    if not files.exists(root):
        return
    for entry in files.listStatus(root):
        folder = entry.getPath().toString()
        applied = at(join_path(folder, APPLIED))
        if files.exists(at(join_path(folder, READY))) and not files.exists(applied):
            replace_partitions(spark, spark.read.parquet(folder), path, partition_cols)
            files.create(applied).close()


def replace_partitions(spark: SparkSession, df: DataFrame, path: str,
                       partition_cols: Sequence[str]) -> None:
    """Write ``df``, replacing only the partitions it contains.

    A ``rebalance`` on the partition columns gathers each folder's rows
    before the write, and adaptive execution splits a large folder over
    several tasks of the advisory size: each folder gets a few well-sized
    files instead of one small file from every task.
    """
    (df.hint("rebalance", *partition_cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
