"""Packs documents into rows of equal length for training, as token ids in binary form.

Documents are packed in batches of some megabytes by best fit decreasing: the longest piece
first, into the row with the least room that still holds it. A segment tree
over the possible room sizes finds that row. Documents longer than a row are
cut into pieces; all tokens are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantspark.llm.text import pieces
from quantspark.llm.tokens import Encoder, shared_ranks

#: Bytes of text that are packed together, which bounds the memory of a task.
BATCH_BYTES = 16 << 20


class Rooms:
    """Open rows by the room they have left, in a segment tree over room sizes."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """The row with the least room of at least ``needed``, and that room."""
        node = needed + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1


def best_fit(lengths: np.ndarray, length: int) -> list[list[int]]:
    """The pieces of each row, longest piece first."""
    rooms, rows = Rooms(length), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        found = rooms.take(size)
        if found is None:
            found = len(rows), length
            rows.append([])
        rows[found[0]].append(piece)
        if found[1] > size:
            rooms.add(found[1] - size, found[0])
    return rows


def packed_rows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 2048,
                padding: int = 50256, tokenizer_dir: str | None = None) -> DataFrame:
    """Rows of ``length`` token ids with the documents that fill them.

    - ``token_ids``: little-endian unsigned integers, of 16 bits if all ids fit, else 32; padded at the end
    - ``cumulative_lengths``: 0 and the end of each piece in the row
    - ``position_resets``: where positions start again from 0, the start of each piece and of the padding
    - ``doc_ids``, ``doc_offsets``: each piece's document and its first token there

    Null and empty texts have no tokens and appear in no row. Repeated rows
    are packed as often as they come; other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ranks = shared_ranks(docs.sparkSession, tokenizer_dir)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        kind = "<u2" if max(len(encoder.lengths) - 1, padding) < 1 << 16 else "<u4"
        for batch in (part for whole in batches for part in pieces(whole, "text", BATCH_BYTES)):
            tokens = [encoder(text.as_py()) for text in batch["text"]]
            parts = [(row, at) for row, ids in enumerate(tokens) for at in range(0, len(ids), length)]
            if not parts:
                continue
            sizes = np.array([min(length, len(tokens[row]) - at) for row, at in parts])
            rows = best_fit(sizes, length)
            matrix = np.full((len(rows), length), padding, kind)
            ends = []
            for line, held in zip(matrix, rows, strict=True):
                bounds = np.concatenate(([0], np.cumsum(sizes[held])))
                for piece, start, end in zip(held, bounds[:-1], bounds[1:], strict=True):
                    row, at = parts[piece]
                    line[start:end] = tokens[row][at:at + length]
                ends.append(bounds)
            order = np.concatenate(rows)
            starts = pa.array(np.concatenate(([0], np.cumsum([len(x) for x in rows]))), pa.int32())
            owners = batch["id"].take(pa.array([parts[k][0] for k in order]))
            offsets = pa.array([parts[k][1] for k in order], pa.int32())
            resets = [x if x[-1] < length else x[:-1] for x in ends]
            yield pa.record_batch(
                [pa.array([x.tobytes() for x in matrix], pa.binary()), pa.array(ends, pa.list_(pa.int32())),
                 pa.array(resets, pa.list_(pa.int32())), pa.ListArray.from_arrays(starts, owners),
                 pa.ListArray.from_arrays(starts, offsets)],
                ["token_ids", "cumulative_lengths", "position_resets", "doc_ids", "doc_offsets"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(packed, "token_ids binary, cumulative_lengths array<int>, position_resets array<int>, "
                                    f"doc_ids array<{kind}>, doc_offsets array<int>")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2,048 tokens."""
    return packed_rows(spark.read.parquet(f"{folder}/documents.parquet"))
