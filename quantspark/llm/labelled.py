"""Training rows for classifiers: a bounded, repeatable sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quantspark.llm.text import pieces


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row, from its id written as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def examples(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label: str,
             most: int) -> DataFrame:
    """At most ``most`` labelled documents as (id, text, label), chosen by a hash of their id.

    Rows without a label or an id are no examples; an id labelled twice
    counts once. The chosen ids are few, so they are joined by broadcast.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), "id").dropDuplicates(["id"])


def term_counts(docs: DataFrame, counter: Callable, terms: int) -> tuple[int, np.ndarray]:
    """Over all rows of ``docs``: their number, and how many of them hold each of ``terms`` terms.

    ``counter`` maps Arrow batches to (term, documents) rows, term -1 standing for all documents.
    The counts come as Arrow columns, since a vocabulary of Python rows would take many times the room.
    """
    found = (docs.mapInArrow(counter, "term int, documents long").groupBy("term")
             .agg(F.sum("documents").alias("documents")).toArrow())
    # The number of all documents comes first.
    out = np.zeros(terms + 1, np.int64)
    out[found["term"].to_numpy() + 1] = found["documents"].to_numpy()
    return int(out[0]), out[1:]


def example_vectors(counts: pa.ChunkedArray, terms: int, weighted: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """A row for each example's packed counts of ``terms`` terms, weighted in blocks to spare memory."""
    out = np.empty((len(counts), terms), np.float32)
    for at, packed in enumerate(counts):
        out[at] = np.frombuffer(packed.as_buffer(), np.float32)
    for at in range(0, len(out), 512):
        out[at:at + 512] = weighted(out[at:at + 512])
    return out


def with_columns(docs: DataFrame, text_column: str, made: Callable[[pa.Array], list[pa.Array]],
                 fields: str) -> DataFrame:
    """``docs`` with the columns ``fields`` (as DDL), which ``made`` derives from a column of texts."""
    added = StructType.fromDDL(fields)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text_column):
                yield pa.record_batch([*piece.columns, *made(piece[text_column])],
                                      [*piece.schema.names, *added.names])

    return docs.mapInArrow(rows, StructType([*docs.schema.fields, *added.fields]))
