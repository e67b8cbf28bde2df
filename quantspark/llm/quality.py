"""Text quality by votes of the nearest labelled documents in a latent-semantic space.

A document's terms are pairs of neighbouring characters, by class of character,
and repetitions of words. TF-IDF weights of these terms are projected on the
leading singular vectors of the labelled examples. The examples' vectors are
few and go to every task, where blocks of documents are multiplied with all of
them: the cosines are exact. The nearest examples vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantspark.llm.labelled import example_vectors, examples, fold, term_counts, with_columns
from quantspark.llm.text import LOWER, NOT_SPACE, batch_bytes, pieces, word_hashes, word_spans

_KINDS = 32
#: Terms: pairs of character classes, then the same word again after 1, 2 and up to 8 words.
TERMS = _KINDS * _KINDS + 3


def _character_classes() -> np.ndarray:
    """Letters in eight groups, capitals, digits, white space, the common signs, and the rest."""
    table = np.full(256, 31, np.uint8)
    table[97:123] = np.arange(26) % 8
    table[65:91] = 8
    table[48:58] = 9
    table[[32, 9, 13]] = 10
    table[10] = 11
    for k, sign in enumerate(b".,!?#$%&*|-_:;'\"/=@"):
        table[sign] = 12 + k
    return table


_CLASSES = _character_classes()


def term_matrix(column: pa.Array) -> np.ndarray:
    """Each row's number of occurrences of each term."""
    data, offsets = batch_bytes(column)
    rows = len(offsets) - 1
    out = np.zeros((rows, TERMS), np.float32)
    if len(data) < 2:
        return out
    kinds = _CLASSES[data].astype(np.int32)
    pair = kinds[:-1] * _KINDS + kinds[1:]
    owner = np.repeat(np.arange(rows, dtype=np.int32), np.diff(offsets))
    same = owner[:-1] == owner[1:]
    codes = owner[:-1][same] * np.int64(_KINDS * _KINDS) + pair[same]
    out[:, :_KINDS * _KINDS] = np.bincount(codes, minlength=rows * _KINDS * _KINDS).reshape(rows, -1)
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    words = word_hashes(LOWER[data], starts, ends)
    of = np.repeat(np.arange(rows), np.diff(first))
    for column_at, distances in enumerate(((1,), (2,), range(3, 9))):
        again = np.zeros(len(words), bool)
        for far in distances:
            again[far:] |= (words[far:] == words[:-far]) & (of[far:] == of[:-far])
        out[:, _KINDS * _KINDS + column_at] = np.bincount(of[again], minlength=rows)
    return out


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros(TERMS, np.int64), 0
    for batch in batches:
        for piece in pieces(batch, "text"):
            total += (term_matrix(piece["text"]) > 0).sum(axis=0)
            rows += piece.num_rows
    yield pa.record_batch([pa.array(np.arange(-1, TERMS), pa.int32()), pa.array(np.append(rows, total))],
                          ["term", "documents"])


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    share = counts / np.maximum(counts[:, :_KINDS * _KINDS].sum(axis=1, keepdims=True), 1)
    return _unit(np.sqrt(share) * idf)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def neighbour_votes(vectors: np.ndarray, known: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """For each vector the mean label of its ``k`` nearest known vectors, weighted by similarity."""
    out = np.empty(len(vectors))
    k = min(k, len(known))
    for at in range(0, len(vectors), 512):
        cosines = vectors[at:at + 512] @ known.T
        nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6).astype(float) ** 8
        out[at:at + 512] = (weight * labels[nearest]).sum(axis=1) / weight.sum(axis=1)
    return out


def with_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label: str = "quality", neighbours: int = 15, dimensions: int = 48,
                 most_examples: int = 6000) -> DataFrame:
    """``docs`` with a column ``quality_score``: how likely the text has label 1.

    At most ``most_examples`` labelled documents are learned from; term
    statistics cover all documents. Null and empty texts have no terms; they
    get the examples' share of label 1. Without any example every score is
    null. Repeated rows get equal scores. A column of the new one's name is
    replaced; the others stay as they are.
    """
    docs = docs.drop("quality_score")
    learned = examples(docs, labels, id_column, text_column, label, most_examples)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                counts = [x.tobytes() for x in term_matrix(piece["text"])]
                yield pa.record_batch([piece["label"], pa.array(counts, pa.binary())], ["label", "counts"])

    known = learned.select("text", "label").mapInArrow(counted, "label int, counts binary").toArrow()
    if not known.num_rows:
        return docs.withColumn("quality_score", F.lit(None).cast("double"))
    rows, holding = term_counts(docs.select(F.col(text_column).alias("text")), _documents_with, TERMS)
    idf = np.log((1 + rows) / (1 + holding)).astype(np.float32) + np.float32(0.1)
    matrix = example_vectors(known["counts"], TERMS, lambda counts: _weighted(counts, idf))
    _, axes = np.linalg.eigh(matrix.T @ matrix)
    axes = axes[:, ::-1][:, :dimensions].astype(np.float32)
    values = known["label"].to_numpy().astype(float)
    model = docs.sparkSession.sparkContext.broadcast((idf, axes, _unit(matrix @ axes), values))

    def scored(column: pa.Array) -> list[pa.Array]:
        idf, axes, known, values = model.value
        counts = term_matrix(column)
        score = neighbour_votes(_unit(_weighted(counts, idf) @ axes), known, values, neighbours)
        score[counts.sum(axis=1) == 0] = values.mean()
        return [pa.array(np.clip(score, 0, 1))]

    return with_columns(docs, text_column, scored, "quality_score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 5) != 0)
    return with_quality(docs, labels).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
