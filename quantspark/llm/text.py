"""Vectorised text helpers for Arrow batches: word spans, word hashes, shingle sets.

The functions work on the UTF-8 bytes of a whole Arrow batch at once, so no
Python string is made per word. Hashes are 64 bits and depend on nothing but
the bytes of a word, so they agree between tasks and runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK = 1 << 18
_LONG_WORD = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        steps = np.full(count, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_POWERS = _powers(_BASE, _CHUNK + _LONG_WORD + 1)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), _CHUNK + _LONG_WORD + 1)

#: Byte tables: ASCII upper case to lower case; bytes that belong to a word.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
WORD_CHARS = np.zeros(256, dtype=bool)
WORD_CHARS[48:58] = WORD_CHARS[65:91] = WORD_CHARS[97:123] = WORD_CHARS[128:] = True


def batch_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def pieces(batch: pa.RecordBatch, text: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most`` bytes of text each, so working memory stays small."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray,
               word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each row's first word.

    A word is a longest run of ``word_bytes`` inside one row.
    """
    inside = word_bytes[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, in steps of bounded memory."""
    out = np.empty(len(starts), np.uint64)
    long_words = np.flatnonzero(ends - starts > _LONG_WORD)
    cuts = np.concatenate(([0], long_words, [len(starts)]))
    with np.errstate(over="ignore"):
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            at = first + (first in long_words)
            while at < last:
                stop = int(np.searchsorted(starts[:last], starts[at] + _CHUNK))
                base = starts[at]
                piece = data[base:ends[stop - 1]]
                sums = np.zeros(len(piece) + 1, np.uint64)
                np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(piece)], out=sums[1:])
                begin, end = starts[at:stop] - base, ends[at:stop] - base
                out[at:stop] = (sums[end] - sums[begin]) * _INVERSES[begin]
                at = stop
        for k in long_words:
            digest = hashlib.blake2b(data[starts[k]:ends[k]].tobytes(), digest_size=8).digest()
            out[k] = int.from_bytes(digest, "little")
    return mix(out)


def gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that ``wanted`` numbers, one after another."""
    runs = lengths[wanted]
    ends = np.cumsum(runs)
    return flat[np.repeat(starts[wanted] - ends + runs, runs) + np.arange(ends[-1] if len(ends) else 0)]


def shingle_sets(column: pa.Array, size: int, word_bytes: np.ndarray = NOT_SPACE) -> list[np.ndarray]:
    """The sorted distinct hashes of each row's runs of ``size`` lower-cased words.

    A row with fewer words has one shingle, its whole sequence; a row without
    words has none.
    """
    data, offsets = batch_bytes(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, word_bytes)
    words = word_hashes(data, starts, ends)
    with np.errstate(over="ignore"):
        runs = words.copy()
        for k in range(1, size):
            if len(words) > k:
                runs[:-k] = runs[:-k] * _STEP + words[k:]
        runs = mix(runs)
        out = []
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= size:
                found = np.sort(runs[a:b - size + 1])
                out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
            elif b > a:
                whole = np.uint64(b - a)
                for word in words[a:b]:
                    whole = whole * _STEP + word
                out.append(mix(np.array([whole], np.uint64)))
            else:
                out.append(words[:0])
    return out
