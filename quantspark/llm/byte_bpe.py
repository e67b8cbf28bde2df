"""Byte-level BPE encoding and decoding with one encoding per distinct word.

Texts are split into pre-tokens. Within a piece of the input each distinct
pre-token gets a code, and a document becomes the sequence of its codes, which
holds every position. The distinct pre-tokens of all pieces are shuffled by
word, so each word meets all its copies in one place and is encoded once. The
token ids go back to the pieces they came from, where the documents are put
together by position. Decoding joins token ids with the bytes of each token.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantspark.llm.text import gathered, pieces

#: How texts fall into pre-tokens: contractions, letters, digits, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text whose pre-tokens share one set of codes, and encoded words a task remembers.
PIECE_BYTES = 12 << 20
REMEMBERED = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _coded(piece: pa.RecordBatch, split: regex.Pattern) -> tuple[int, list[str], list[np.ndarray]]:
    """The piece's key, its distinct pre-tokens in order of appearance, and each row's codes.

    The key depends on the pre-tokens alone, so both passes over the input agree on it.
    """
    codes: dict[str, int] = defaultdict(itertools.count().__next__)
    rows = [np.fromiter(map(codes.__getitem__, split.findall(text.as_py() or "")), np.uint32)
            for text in piece["text"]]
    digest = hashlib.blake2b(digest_size=8)
    for word in codes:
        digest.update(word.encode() + b"\xff")
    return int.from_bytes(digest.digest(), "little", signed=True), list(codes), rows


def _packed(codes: np.ndarray) -> bytes:
    """Codes by byte plane, compressed: most high bytes are zero."""
    return zlib.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel()


def _compressed(**columns: pa.Array) -> bytes:
    """Columns of equal length as one compressed value: shuffles carry words and ids in this form."""
    batch = pa.record_batch(columns)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def _columns(value: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(value).read_next_batch()


def _sequences(batches: Iterator[pa.RecordBatch], pattern: str) -> Iterator[pa.RecordBatch]:
    split = regex.compile(pattern)
    for batch in batches:
        for piece in pieces(batch, "text", PIECE_BYTES):
            key, _, rows = _coded(piece, split)
            yield pa.record_batch([pa.array([key] * len(rows), pa.int64()), piece["id"],
                                   pa.array(map(_packed, rows), pa.binary())], ["piece", "id", "codes"])


def _distinct_words(batches: Iterator[pa.RecordBatch], pattern: str, buckets: int) -> Iterator[pa.RecordBatch]:
    split = regex.compile(pattern)
    for batch in batches:
        for piece in pieces(batch, "text", PIECE_BYTES):
            key, words, _ = _coded(piece, split)
            bucket = np.fromiter((zlib.crc32(w.encode()) % buckets for w in words), np.int32, len(words))
            order = np.argsort(bucket, kind="stable")
            used, starts = np.unique(bucket[order], return_index=True)
            rows = [_compressed(words=pa.array([words[k] for k in part], pa.string()), codes=pa.array(part, pa.int32()))
                    for part in np.split(order, starts[1:]) if len(part)]
            yield pa.record_batch([pa.array([key] * len(rows), pa.int64()), pa.array(used, pa.int32()),
                                   pa.array(rows, pa.binary())], ["piece", "bucket", "words"])


def _encoded_words(batches: Iterator[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    # A pre-token is encoded as a whole, whatever the split pattern would do to it alone.
    encoding = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks.value, special_tokens={})
    known: dict[str, list[int]] = {}
    for batch in batches:
        out = []
        for value in batch["words"]:
            words = _columns(value.as_py())
            tokens = []
            for word in words["words"].to_pylist():
                ids = known.get(word)
                if ids is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    ids = known[word] = tuple(encoding.encode_ordinary(word))
                tokens.append(ids)
            out.append(_compressed(codes=words["codes"], tokens=pa.array(tokens, pa.list_(pa.int32()))))
        yield pa.record_batch([batch["piece"], pa.array(out, pa.binary())], ["piece", "words"])


def _joined(documents: pa.Table, words: pa.Table) -> pa.Table:
    """The token ids of one piece's documents, from its codes and its words' token ids."""
    parts = [_columns(value.as_py()) for value in words["words"]]
    codes, flat, runs = (np.concatenate([np.zeros(0, np.int64), *found]) for found in (
        [part["codes"].to_numpy() for part in parts], [part["tokens"].flatten().to_numpy() for part in parts],
        [part["tokens"].value_lengths().to_numpy() for part in parts]))
    size = int(codes.max(initial=-1)) + 1
    lengths, starts = np.zeros(size, np.int64), np.zeros(size, np.int64)
    lengths[codes] = runs
    starts[codes] = np.cumsum(runs) - runs
    out = []
    for packed in documents["codes"]:
        codes = _unpacked(packed.as_py())
        if len(codes) and (codes.max() >= size or not lengths[codes].all()):
            raise RuntimeError("the documents changed between two reads: keep them in a table before encoding")
        out.append(gathered(flat, starts, lengths, codes).astype("<u4").tobytes())
    return pa.table([documents["id"], pa.array(out, pa.binary())], ["id", "token_ids"])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(``id_column``, token_ids) for each row of ``docs``: ids as little-endian unsigned 32-bit integers.

    Null and empty texts get no ids. Repeated rows are encoded alike; other
    columns are not read. ``docs`` is read twice and must give the same rows
    both times; the job stops if it does not.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    shared = spark.sparkContext.broadcast(ranks)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sequences = texts.mapInArrow(lambda rows: _sequences(rows, pattern), f"piece long, id {kind}, codes binary")
    words = (texts.mapInArrow(lambda rows: _distinct_words(rows, pattern, buckets),
                              "piece long, bucket int, words binary")
             .repartition("bucket")
             .mapInArrow(lambda rows: _encoded_words(rows, shared), "piece long, words binary"))
    return (sequences.groupBy("piece").cogroup(words.groupBy("piece"))
            .applyInArrow(_joined, f"id {kind}, token_ids binary").withColumnRenamed("id", id_column))


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids",
                  decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its token ids stand for; null ids decode to null."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    table = encoded.sparkSession.sparkContext.broadcast(
        (np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [None if x.as_py() is None else gathered(*table.value, np.frombuffer(x.as_py(), "<u4")).tobytes()
                   for x in batch[ids]]
            yield pa.record_batch([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, decoded])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema]
    return encoded.mapInArrow(joined, ", ".join([*fields, f"`{decoded}` binary"]))


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return decode_tokens(encode_texts(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of what they decode to."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"))
