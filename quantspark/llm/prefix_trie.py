"""The tree of shared beginnings of conversations, for training on each shared turn once.

A conversation's first turns are a prefix, and prefixes with the same roles and
texts are one node. Most prefixes occur once. A count-min sketch of prefix
digests finds them: it never counts too low, so an estimate of one proves that a
prefix belongs to one conversation, and so do all longer ones. Those nodes are
written where they are read. Only the other prefixes are shuffled and grouped.

Each node belongs to its smallest conversation, so a conversation owns the last
part of its own path. That turns sums over subtrees into sums over members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantspark.llm.scratch import Scratch

#: The sketch has two rows of cells that count 0, 1 or more. It travels in slices of this size.
SKETCH_ROWS = 2
SLICE = 1 << 16
#: A node with more than this share of all prefixes is joined by broadcast; there are at most so many of them.
LARGE_NODES = 500
#: What a prefix is: shared by chance or truth, the first of one conversation alone, or one after that.
SHARED, ALONE, TAIL = 0, 1, 2


def prefixes(turns: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    """Each turn's depth from 1, the digest of all turns up to it, its code points, and whether it is the last.

    Only digests are shuffled, not texts. A prefix's digest is 128 bits: the sum
    without carry of its turns' digests, which include their depths.
    """
    said = [F.coalesce(F.col(column), F.lit("")) for column in (role, text)]
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(order).alias("place"), F.char_length(said[1]).cast("long").alias("size"),
        *(F.xxhash64(F.lit(k), *said).alias(name) for k, name in enumerate(("a", "b"))))
    by = Window.partitionBy("id").orderBy(F.asc_nulls_first("place"), "a", "b")
    rows = rows.withColumns({"depth": F.row_number().over(by).cast("long"), "last": F.lead("id").over(by).isNull()})
    by = Window.partitionBy("id").orderBy("depth")
    return rows.select("id", "depth", "size", "last", *(
        F.bit_xor(F.xxhash64("depth", name)).over(by.rowsBetween(Window.unboundedPreceding, 0)).alias(name)
        for name in ("a", "b")))


def _cells(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    a, b = (batch[name].to_numpy().view(np.uint64) for name in ("a", "b"))
    return [((a if row == 0 else b) % np.uint64(width)).astype(np.int64) for row in range(SKETCH_ROWS)]


def sketch(rows: DataFrame, width: int) -> np.ndarray:
    """Counts 0, 1 or 2 for more, in ``width`` cells per row, of the digests of all prefixes.

    Tasks count on their own. Their slices are added on executors, and the driver
    gets one sketch, whose size does not depend on the data.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((SKETCH_ROWS, width), np.uint8)
        for batch in batches:
            for row, cells in zip(seen, _cells(batch, width), strict=True):
                cells, n = np.unique(cells, return_counts=True)
                row[cells] = np.minimum(row[cells] + n, 2)
        slices = seen.reshape(-1, SLICE)
        for k in np.flatnonzero(slices.any(axis=1)):
            yield pa.RecordBatch.from_pydict({"slice": [int(k)], "counts": [slices[k].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["slice"].to_pylist(), batch["counts"], strict=True):
                counts = np.frombuffer(counts.as_buffer(), np.uint8)
                total[k] = np.minimum(total[k] + counts, 2) if k in total else counts.copy()
        for k, counts in total.items():
            yield pa.RecordBatch.from_pydict({"slice": [k], "counts": [counts.tobytes()]})

    schema = "slice long, counts binary"
    out = np.zeros((SKETCH_ROWS * width // SLICE, SLICE), np.uint8)
    for k, counts in rows.select("a", "b").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect():
        out[k] = np.frombuffer(counts, np.uint8)
    return out.reshape(SKETCH_ROWS, width)


def screened(rows: DataFrame, counts: np.ndarray) -> DataFrame:
    """``rows`` of prefixes, by conversation and depth, with their ``kind``."""
    sent = rows.sparkSession.sparkContext.broadcast(counts)
    width = counts.shape[1]

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            estimate = np.minimum.reduce([row[cells] for row, cells in zip(sent.value, _cells(batch, width), strict=True)])
            at = np.arange(batch.num_rows)
            ids = batch["id"].to_numpy()
            start = np.maximum.accumulate(np.where(np.append(True, ids[1:] != ids[:-1]), at, 0))
            alone = np.maximum.accumulate(np.where(estimate == 1, at, -1))
            after = np.append(-1, alone[:-1]) >= start
            kind = np.where(after, TAIL, np.where(estimate == 1, ALONE, SHARED))
            yield batch.append_column("kind", pa.array(kind, pa.int32()))

    return rows.mapInArrow(screen, "id long, depth long, size long, last boolean, a long, b long, kind int")


def _with_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Joins each prefix to its node, if more than one conversation shares it.

    A node with a large share of all prefixes would gather them in one task. There
    can be only a few such nodes, so they are sent to the prefixes instead.
    """
    large = F.col("n_convs") > rows.count() / LARGE_NODES
    sent = F.broadcast(nodes.where(large))
    rest = rows.join(sent, ["a", "b"], "left_anti").join(nodes.where(~large), ["a", "b"], "left")
    return rows.join(sent, ["a", "b"]).unionByName(rest)


def _ends(members: DataFrame) -> DataFrame:
    """The SHA-256 of the ids, ascending and joined by commas, of the conversations that end at each node.

    Sorted ranges of ids are joined to long strings first, so the task that
    hashes a large node reads few rows, one after another.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (batch[name].to_numpy() for name in ("a", "b", "id"))
            starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[:len(a)])
            runs = np.split(ids, starts[1:]) if len(ids) else []
            yield pa.RecordBatch.from_pydict({
                "a": a[starts], "b": b[starts], "first": ids[starts], "ids": [",".join(map(str, run)) for run in runs]},
                schema=pa.schema({"a": pa.int64(), "b": pa.int64(), "first": pa.int64(), "ids": pa.string()}))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        done = lambda: pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "ends_sha256": [digest.hexdigest()]})
        for batch in batches:
            for *key, ids in zip(*(batch[name].to_pylist() for name in ("a", "b", "ids")), strict=True):
                if key != node:
                    if node:
                        yield done()
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
        if node:
            yield done()

    ranges = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (members.select("a", "b", "id").repartitionByRange(ranges, "a", "b", "id").sortWithinPartitions("a", "b", "id")
            .mapInArrow(joined, "a long, b long, first long, ids string")
            .repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(hashed, "a long, b long, ends_sha256 string"))


def _owned(column: Column) -> Column:
    return F.max(F.when(F.col("own"), column))


def prefix_nodes(turns: DataFrame, scratch: Scratch, silent: DataFrame | None = None, key: str = "conv_id",
                 order: str = "turn", role: str = "role", text: str = "text", most_cells: int = 1 << 24) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number
    of turns, so the node's own turn is that conversation's turn number ``depth``.
    ``n_convs`` counts the conversations, ``n_children`` the next turns,
    ``n_leaves`` the nodes below, or the node itself, that nothing follows.
    ``saved`` sums up, over the node and all below it, the code points of its turn
    times the conversations that need not repeat it. ``ends_sha256`` digests the
    ids of those that end there.

    Ids are whole numbers; turns without id are left out. Turns are ordered by
    ``order``, null first; equal places are ordered by a digest of role and text.
    Null roles and texts count as empty. ``silent`` holds ids of conversations
    that may lack turns. Without conversations there are no nodes. The sketch has
    at most ``most_cells`` cells per row; in a fuller one fewer prefixes are proved
    to be alone, and more are shuffled, with the same result.
    """
    found = scratch.keep(prefixes(turns, key, order, role, text))
    width = 1 << min(max((8 * found.count()).bit_length(), SLICE.bit_length() - 1), most_cells.bit_length() - 1)
    rows = scratch.keep(screened(found, sketch(found, width)))

    # Every conversation begins with nothing.
    roots = rows.where("depth = 1").select("id", F.lit(False).alias("last"))
    if silent is not None:
        ids = silent.select(F.col(key).cast("long").alias("id")).where("id is not null").distinct()
        roots = roots.unionByName(ids.join(roots, "id", "left_anti").withColumn("last", F.lit(True)))
    zero = F.lit(0).cast("long")
    roots = roots.withColumns({"depth": zero, "size": zero, "a": zero, "b": zero, "kind": F.lit(SHARED)})
    shared = scratch.keep(rows.where(F.col("kind") == SHARED).unionByName(roots))

    nodes = scratch.keep(shared.groupBy("a", "b").agg(
        F.min("id").alias("first"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"))
        .where("n_convs > 1"))
    single = {"first": F.col("id"), "n_convs": F.lit(1).cast("long"), "n_ends": F.col("last").cast("long")}
    paths = _with_nodes(shared, nodes).withColumns({k: F.coalesce(F.col(k), v) for k, v in single.items()}).unionByName(
        rows.where(F.col("kind") == ALONE).withColumns(single))

    # What each conversation adds to the nodes on its path, through the nodes it owns.
    whole = Window.partitionBy("id")
    by = whole.orderBy("depth")
    own = F.col("first") == F.col("id")
    members = scratch.keep(
        paths.withColumns({"own": own, "parent": F.lag("first").over(by), "own_next": F.lead(own, 1, False).over(by),
                           "saving": F.when(own, (F.col("n_convs") - 1) * F.col("size")).otherwise(0),
                           "leaf": F.lead("id").over(by).isNull() & own & ((F.col("n_convs") == F.col("n_ends"))
                                                                         | (F.col("n_convs") == 1))})
        .withColumns({"leaf": F.max("leaf").over(whole),
                      "saved": F.sum("saving").over(whole) + F.col("saving")
                      - F.sum("saving").over(by.rowsBetween(Window.unboundedPreceding, 0))}))
    joint = members.where("n_convs > 1").groupBy("a", "b").agg(
        F.min("id").alias("conv_id"), F.max("depth").alias("depth"), _owned(F.col("parent")).alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"), F.count_if("own_next").alias("n_children"),
        F.count_if("leaf").alias("n_leaves"), F.sum("saved").alias("saved"))
    ends = _ends(members.where("n_convs > 1 and last"))
    joint = joint.join(ends, ["a", "b"], "left").drop("a", "b").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))

    alone = members.where("n_convs = 1").select("id", "depth", "parent", "last").unionByName(
        rows.where(F.col("kind") == TAIL).select("id", "depth", F.col("id").alias("parent"), "last"))
    one = F.lit(1).cast("long")
    return joint.unionByName(alone.select(
        F.col("id").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), one.alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"), one.alias("n_leaves"), zero.alias("saved"),
        F.sha2(F.when(F.col("last"), F.col("id").cast("string")).otherwise(""), 256).alias("ends_sha256")))
