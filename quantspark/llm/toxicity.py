"""Toxicity by votes of the nearest labelled documents under TF-IDF cosine.

Every word of the examples is a term; document frequencies come from all
documents. Words whose presence depends on the label, by the chi-squared
statistic, weigh more, since one insult among hundreds of plain words must
decide which examples are near.

The examples are dealt into shards, and executors build an inverted index of
each. Its lists are cut into blocks of examples that know their largest weight.
So the best cosine that a block can reach is known beforehand, and blocks that
cannot change a text's nearest examples are skipped. The neighbours are exact.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quantspark.llm.labelled import examples, fold, term_counts, with_columns
from quantspark.llm.scratch import Scratch
from quantspark.llm.text import LOWER, WORD_CHARS, batch_bytes, pieces, word_hashes, word_spans


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and the row it stands in."""
    data, offsets = batch_bytes(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, WORD_CHARS)
    return word_hashes(data, starts, ends), np.repeat(np.arange(len(column)), np.diff(first))


def _word_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, hash and number of each distinct word of each row, ordered by row and hash."""
    words, rows = _words(column)
    order = np.lexsort((words, rows))
    words, rows = words[order], rows[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    return rows[first], words[first], np.diff(np.append(first, len(words)))


def _known_words(column: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, place in the sorted ``words`` and number of each distinct word that stands there."""
    rows, found, counts = _word_counts(column)
    at = np.minimum(np.searchsorted(words, found), len(words) - 1)
    hit = words[at] == found if len(words) else np.zeros(len(found), bool)
    return rows[hit], at[hit], counts[hit]


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The numbers that each row of a binary column holds."""
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The whole numbers from each start on, as many as its size says."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _unit(rows: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """The weights, scaled so that each row's vector has length 1."""
    lengths = np.sqrt(np.bincount(rows, weights=weights ** 2, minlength=count))
    return weights / np.maximum(lengths, 1e-9).astype(np.float32)[rows]


def _dependence(a: np.ndarray, b: np.ndarray, n1: float, n0: float) -> np.ndarray:
    """The chi-squared statistic of each term's presence and the label.

    ``a`` and ``b`` count the examples of label 1 and 0 that hold the term, ``n1`` and ``n0`` all of them.
    """
    return (n1 + n0) * (a * (n0 - b) - b * (n1 - a)) ** 2 / np.maximum(n1 * n0 * (a + b) * (n1 + n0 - a - b), 1.0)


class BlockMaxIndex:
    """Inverted lists over one shard of example vectors, in blocks with their largest weights.

    ``numbers`` are the examples' numbers among all examples. Examples with the
    same heaviest term stand together, so that few blocks hold the heavy weights of
    a term. The commonest terms are in nearly all vectors: they lie in a matrix.
    """

    def __init__(self, numbers: np.ndarray, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, vocabulary: int,
                 common: int = 512, block: int = 256):
        heaviest = np.full(len(numbers), -1)
        by_weight = np.argsort(weights, kind="stable")
        heaviest[rows[by_weight]] = terms[by_weight]
        order = np.argsort(heaviest, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.numbers, self.width, self.blocks = numbers[order], block, -(-len(numbers) // block)
        rows = place[rows]
        order = np.lexsort((rows, terms))
        rows, terms, at = rows[order], terms[order], rows[order] // block
        # Sent to every task, so only what the rest follows from: for each posting its place in the block and its
        # weight, for each entry (a term in a block) the block and the number of postings, for each term its entries.
        self.weights, self.places = weights[order].astype(np.float32), (rows % block).astype(np.min_scalar_type(block))
        first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (at[1:] != at[:-1]))[:len(terms)])
        self.block = at[first].astype(np.min_scalar_type(self.blocks))
        self.sizes = np.diff(np.append(first, len(terms))).astype(np.min_scalar_type(block))
        self.terms, counts = np.unique(terms[first].astype(np.int32), return_counts=True)
        self.counts = counts.astype(np.min_scalar_type(self.blocks))
        self.vocabulary = vocabulary
        self.common = np.argsort(-np.bincount(terms, minlength=vocabulary), kind="stable")[:common]

    def packed(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def unpacked(cls, packed: bytes) -> BlockMaxIndex:
        index = cls.__new__(cls)
        vars(index).update(pickle.loads(packed))
        return index

    @functools.cached_property
    def entries(self) -> np.ndarray:
        """The number of blocks that hold each term of the vocabulary."""
        out = np.zeros(self.vocabulary, np.int32)
        out[self.terms] = self.counts
        return out

    @functools.cached_property
    def first(self) -> np.ndarray:
        """Each term's first entry."""
        return np.cumsum(self.entries, dtype=np.int64) - self.entries

    @functools.cached_property
    def held(self) -> np.ndarray:
        """The number of examples that hold each term."""
        return np.bincount(np.repeat(self.terms, self.counts), self.sizes, self.vocabulary).astype(np.int32)

    @functools.cached_property
    def starts(self) -> np.ndarray:
        """Each entry's first posting."""
        return (np.cumsum(self.sizes, dtype=np.int64) - self.sizes).astype(np.int32)

    @functools.cached_property
    def rows(self) -> np.ndarray:
        """The example of each posting, by its place in the shard."""
        return np.repeat(self.block.astype(np.int32) * self.width, self.sizes) + self.places

    @functools.cached_property
    def most(self) -> np.ndarray:
        """The largest weight of each entry."""
        return np.maximum.reduceat(self.weights, self.starts) if len(self.starts) else self.weights

    @functools.cached_property
    def column(self) -> np.ndarray:
        """The place of each term in the matrix, -1 for those in lists."""
        out = np.full(self.vocabulary, -1, np.int32)
        out[self.common] = np.arange(len(self.common))
        return out

    @functools.cached_property
    def matrix(self) -> np.ndarray:
        """The commonest terms' weights; made where it is used, since it takes more room than the lists."""
        out = np.zeros((len(self.common), self.blocks * self.width), np.float32)
        entries = self.entries[self.common]
        found = _runs(self.first[self.common], entries)
        postings = _runs(self.starts[found], self.sizes[found])
        out[np.repeat(np.arange(len(self.common)), self.held[self.common]), self.rows[postings]] = self.weights[postings]
        return out

    @functools.cached_property
    def ceilings(self) -> np.ndarray:
        """The largest weight of each of the commonest terms in each block."""
        return self.matrix.reshape(len(self.common), self.blocks, self.width).max(axis=2)

    def improve(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
        """Puts this shard's examples among the nearest so far, of which each row of ``best`` holds the cosines, falling.

        Cosines are compared at six decimals; ties go to the smaller number.
        """
        queries, k = best.shape
        column = self.column[terms]
        listed = column < 0
        dense = np.zeros((queries, len(self.common)), np.float32)
        dense[rows[~listed], column[~listed]] = weights[~listed]
        rows, terms, weights = rows[listed], terms[listed], weights[listed]
        entries = self.entries[terms]
        entry, query, weight = _runs(self.first[terms], entries), np.repeat(rows, entries), np.repeat(weights, entries)
        reach = dense @ self.ceilings + np.bincount(query * self.blocks + self.block[entry], weight * self.most[entry],
                                                    queries * self.blocks).reshape(queries, self.blocks)
        alive = (reach > 0) & (reach > best[:, -1:] - 1e-5)
        if not alive.all():
            kept = alive[query, self.block[entry]]
            entry, query, weight = entry[kept], query[kept], weight[kept]
        sizes = self.sizes[entry]
        posting = _runs(self.starts[entry], sizes)
        width = self.blocks * self.width
        cosines = np.bincount(np.repeat(query, sizes) * width + self.rows[posting],
                              np.repeat(weight, sizes) * self.weights[posting], queries * width).reshape(queries, self.blocks, self.width)
        used = np.flatnonzero(alive.any(axis=0))
        part = self.matrix.reshape(-1, self.blocks, self.width)[:, used].reshape(len(self.common), len(used) * self.width)
        cosines = np.round(cosines[:, used] + (dense @ part).reshape(queries, len(used), self.width), 6)
        cosines = (cosines * alive[:, used, None]).reshape(queries, len(used) * self.width)
        least = np.maximum(best[:, -1], 1e-6)
        if cosines.shape[1] > k:
            least = np.maximum(least, -np.partition(-cosines, k - 1, axis=1)[:, k - 1])
        query, at = np.nonzero(cosines >= least[:, None])
        numbers = self.numbers[(used[:, None] * self.width + np.arange(self.width)).ravel()[at]]
        every = np.append(np.repeat(np.arange(queries), k), query)
        cosine, number = np.append(best, cosines[query, at]), np.append(found, numbers)
        order = np.lexsort((number, -cosine, every))
        top = order[np.searchsorted(every[order], np.arange(queries))[:, None] + np.arange(k)]
        best[:], found[:] = cosine[top], number[top]


def nearest(shards: list[BlockMaxIndex], rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, queries: int, k: int,
            together: int = 64, most: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest cosines per query, falling, and the numbers of their examples, -1 where too few share a term.

    ``rows`` must ascend. Up to ``together`` queries are scored at once, fewer if
    they could meet over ``most`` postings of a shard.
    """
    best, found = np.zeros((queries, k)), np.full((queries, k), -1)
    first = np.searchsorted(rows, np.arange(queries + 1))
    for shard in shards:
        met = np.append(0, np.cumsum(np.where(shard.column[terms] < 0, shard.held[terms], 0)))[first]
        at = 0
        while at < queries:
            stop = min(at + together, max(at + 1, int(np.searchsorted(met, met[at] + most, side="right")) - 1), queries)
            part = slice(first[at], first[stop])
            shard.improve(rows[part] - at, terms[part], weights[part], best[at:stop], found[at:stop])
            at = stop
    return best, found


def _votes(cosines: np.ndarray, ones: np.ndarray, prior: float) -> np.ndarray:
    """The log odds of label 1 from the neighbours' squared cosines; few or far neighbours leave it near ``prior``."""
    votes = cosines ** 2
    share = ((votes * ones).sum(axis=1) + 0.5 * prior) / (votes.sum(axis=1) + 0.5)
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def calibration(odds: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> tuple[float, float]:
    """Offset and slope that turn log odds of votes into those of the label, by logistic regression.

    A slight penalty draws them to 0 and 1, so they stay finite where votes part the labels cleanly.
    """
    known = np.column_stack([np.ones(len(odds)), odds])
    start = fit = np.array([0.0, 1.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(known @ fit, -30, 30)))
        slope = known.T @ (labels - chance) - penalty * (fit - start)
        step = np.linalg.solve((known.T * (chance * (1 - chance))) @ known + penalty * np.eye(2), slope)
        fit = fit + np.clip(step, -1, 1)
    return float(fit[0]), max(float(fit[1]), 0.0)


def with_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label: str = "toxic", neighbours: int = 15, most_examples: int = 12000,
                  shard_examples: int = 4096) -> DataFrame:
    """``docs`` with ``toxicity_score``, how likely the text has label 1, and ``toxicity_evidence``.

    At most ``most_examples`` labelled documents are learned from; document
    frequencies cover all documents. The votes are calibrated on a quarter of the
    examples, each scored without itself. The evidence lists the ids of all voting
    neighbours with label 1, nearest first; of equally near examples those with
    the smaller ids vote. A text that shares no word with any example (null
    and empty ones too) gets the share of label 1 among examples without words,
    or among all if each has some, and no evidence; without examples every
    score is null. Repeated rows get equal scores. Columns with the new ones'
    names are replaced; the others stay as they are.
    """
    with Scratch(docs.sparkSession) as scratch:
        return _scored(docs.drop("toxicity_score", "toxicity_evidence"), labels, scratch, id_column, text_column, label,
                       neighbours, most_examples, shard_examples)


def _scored(docs: DataFrame, labels: DataFrame, scratch: Scratch, id_column: str, text_column: str, label: str,
            neighbours: int, most_examples: int, shard_examples: int) -> DataFrame:
    """Learns from the examples at once; what it returns needs only what was sent to the tasks, not the scratch tables."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    context = docs.sparkSession.sparkContext

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                rows, words, counts = _word_counts(piece["text"])
                cuts = np.searchsorted(rows, np.arange(1, piece.num_rows))
                packed = [pa.array([x.tobytes() for x in np.split(values, cuts)], pa.binary())
                          for values in (words, counts.astype(np.int32))]
                yield pa.record_batch([piece["id"], piece["label"], *packed], ["id", "label", "words", "counts"])

    # Kept in the shared folder: four jobs read it, and only small results of theirs reach the driver.
    known = scratch.keep(examples(docs, labels, id_column, text_column, label, most_examples)
                         .mapInArrow(counted, f"id {kind}, label int, words binary, counts binary"))
    listed = known.select("id", "label", F.octet_length("words").alias("size")).orderBy("id").toArrow()
    if not listed.num_rows:
        return docs.withColumns({"toxicity_score": F.lit(None).cast("double"),
                                 "toxicity_evidence": F.array().cast(f"array<{kind}>")})
    ids, values = np.array(listed["id"].to_pylist()), listed["label"].to_numpy().astype(float)
    blank = listed["size"].to_numpy() == 0
    prior = float(values[blank].mean()) if blank.any() else float(values.mean())

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _unpacked(batch["words"], np.int64)
            ones = np.repeat(batch["label"].to_numpy(), [len(x) for x in words])
            words, place = np.unique(np.concatenate([*words, np.zeros(0, np.int64)]), return_inverse=True)
            yield pa.record_batch([pa.array(words), pa.array(np.bincount(place, minlength=len(words))),
                                   pa.array(np.bincount(place, ones, len(words)))], ["word", "n", "ones"])

    terms = (known.select("label", "words").mapInArrow(held, "word long, n long, ones double")
             .groupBy("word").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones")).toArrow())
    words = terms["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, n, ones = words[order], terms["n"].to_numpy()[order], terms["ones"].to_numpy()[order]
    vocabulary = context.broadcast(words)

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts_read = np.zeros(len(vocabulary.value), np.int64), 0
        for batch in batches:
            for piece in pieces(batch, "text"):
                total += np.bincount(_known_words(piece["text"], vocabulary.value)[1], minlength=len(total))
                texts_read += piece.num_rows
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(np.append(-1, found), pa.int32()), pa.array(np.append(texts_read, total[found]))],
                              ["term", "documents"])

    documents, frequency = term_counts(texts.select("text"), holding, len(words))
    dependence = _dependence(ones, n - ones, values.sum(), len(values) - values.sum())
    weight = ((np.log((1 + documents) / (1 + frequency)) + 0.1) * (1 + dependence)).astype(np.float32)
    model = context.broadcast((weight, values, ids))

    def vectors(rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
        return _unit(rows, np.log1p(counts, dtype=np.float32) * model.value[0][terms], size)

    def example_terms(examples: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row, place in the vocabulary and number of each distinct word of packed examples."""
        found = _unpacked(examples["words"], np.uint64)
        return (np.repeat(np.arange(len(found)), [len(x) for x in found]),
                np.searchsorted(vocabulary.value, np.concatenate([*found, np.zeros(0, np.uint64)])),
                np.concatenate([*_unpacked(examples["counts"], np.int32), np.zeros(0, np.int32)]))

    def built(examples: pa.Table) -> pa.Table:
        rows, terms, counts = example_terms(examples)
        numbers = np.searchsorted(model.value[2], np.array(examples["id"].to_pylist()))
        index = BlockMaxIndex(numbers, rows, terms, vectors(rows, terms, counts, len(numbers)), len(vocabulary.value))
        return pa.table({"packed": [index.packed()]})

    shard = F.pmod(F.xxhash64("id"), F.lit(-(-len(ids) // shard_examples)))
    indexes = known.withColumn("shard", shard).groupBy("shard").applyInArrow(built, "packed binary")
    # The driver passes on one shard after another.
    shards = [context.broadcast(BlockMaxIndex.unpacked(packed)) for (packed,) in indexes.toLocalIterator()]

    def voted(rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        return nearest([shard.value for shard in shards], rows, terms, vectors(rows, terms, counts, size), size, k)

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines, found = voted(*example_terms(batch), batch.num_rows, neighbours + 1)
            own = np.searchsorted(model.value[2], np.array(batch["id"].to_pylist()))
            # Without itself; if equally near examples kept it off the list, the last one goes.
            drop = np.where((found == own[:, None]).any(axis=1), (found == own[:, None]).argmax(axis=1), neighbours)
            others = np.arange(neighbours + 1) != drop[:, None]
            cosines, found = (x[others].reshape(-1, neighbours) for x in (cosines, found))
            odds = _votes(cosines, model.value[1][found] * (found >= 0), prior)
            yield pa.record_batch([pa.array(odds), pa.array(model.value[1][own])], ["odds", "label"])

    tried = known.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0).mapInArrow(left_out, "odds double, label double").toArrow()
    offset, slope = calibration(tried["odds"].to_numpy(), tried["label"].to_numpy())
    id_type = to_arrow_type(texts.schema["id"].dataType)

    def scored(column: pa.Array) -> list[pa.Array]:
        _, values, ids = model.value
        cosines, found = voted(*_known_words(column, vocabulary.value), len(column), neighbours)
        ones = values[found] * (found >= 0)
        score = 1 / (1 + np.exp(-(offset + slope * _votes(cosines, ones, prior))))
        score = np.where(found[:, 0] < 0, prior, score)
        evidence = [ids[n[o == 1]].tolist() for n, o in zip(found, ones, strict=True)]
        return [pa.array(score), pa.array(evidence, pa.list_(id_type))]

    return with_columns(docs, text_column, scored, f"toxicity_score double, toxicity_evidence array<{kind}>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 3) != 1)
    return with_toxicity(docs, labels).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= 0.7).cast("int").alias("predicted"), F.col("toxicity_evidence").alias("evidence"))
