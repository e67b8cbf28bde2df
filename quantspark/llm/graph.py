"""Connected components of a link table: first within tasks, then across them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantspark.llm.scratch import Scratch


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links (a, b), sorted, and the smallest node that each one reaches."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while (label[left] != label[right]).any():
        ends = label[left], label[right]
        for end in ends:
            np.minimum.at(label, end, np.minimum(*ends))
        while (label != label[label]).any():
            label = label[label]
    return nodes, nodes[label]


def _within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [(batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches]
    if links:
        found = smallest_reachable(*map(np.concatenate, zip(*links, strict=True)))
        yield pa.record_batch([pa.array(x) for x in found], ["node", "component"])


def components(links: DataFrame, scratch: Scratch, links_per_task: int = 500_000) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component the smallest node reachable.

    Each task joins the links it holds, about ``links_per_task``, and leaves one
    link for each of its nodes. What several tasks hold parts of is joined by
    label propagation with pointer jumping, in steps that grow with the
    logarithm of the longest path. Labels and links stay distributed. Links
    from a node to itself and repeated links change nothing; no links give an
    empty table.
    """
    links = scratch.keep(links.select("a", "b").where("a != b"))
    tasks = 1 + links.count() // links_per_task
    joined = scratch.keep(links.coalesce(tasks).mapInArrow(_within_task, "node long, component long"))
    return joined if tasks == 1 else _across_tasks(joined, scratch, tasks)


def _across_tasks(joined: DataFrame, scratch: Scratch, tasks: int) -> DataFrame:
    links = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
    # A node's link to itself keeps its own label in the minimum.
    both = scratch.keep(links.union(links.select("b", "a")).union(links.select("a", "a")).distinct())
    labels = scratch.keep(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
                          .withColumn("changed", F.lit(True)).coalesce(tasks))
    while not labels.where("changed").isEmpty():
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("mid")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), "mid")
        roots = labels.select(F.col("node").alias("mid"), F.col("component").alias("top"))
        labels = scratch.keep(lower.join(roots, "mid").select(
            "node", F.least("mid", "top").alias("component"),
            (F.least("mid", "top") != F.col("old")).alias("changed")).coalesce(tasks))
    return labels.select("node", "component")
