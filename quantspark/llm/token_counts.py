"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one would miscount: tokens reach across their
borders. Here each token's span in the whole text is joined with the spans of
the sections. A token that lies in several sections goes to one of them by a
fixed rule, so the counts of all sections add up to the document's.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantspark.llm.tokens import Encoder, shared_ranks

#: Rules for a token across a border: the section with its first character, or with most of its bytes.
FIRST, MOST = "first", "most"


def lead_and_lines(text: str) -> list[tuple[str, int, int]]:
    """Sections (name, start, end): the first sentence of the first line as lead, then line by line."""
    first = re.search(r"[.!?][ \t]+|\n|$", text).end()
    out, start = [("lead", 0, first)] if text else [], first
    while start < len(text):
        end = text.find("\n", start) + 1 or len(text)
        out.append(("line", start, end))
        start = end
    return out


def attributed(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               rule: str) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, -1 outside of all, and whether the token crosses a border.

    Spans count bytes; sections are sorted and don't overlap. Under ``MOST``
    a tie goes to the earlier section.
    """
    begins = np.concatenate(([0], token_ends[:-1])).astype(np.int64)
    if not len(starts):
        return np.full(len(token_ends), -1), np.zeros(len(token_ends), bool)
    first = np.maximum(np.searchsorted(ends, begins, side="right"), 0)
    last = np.searchsorted(starts, token_ends, side="left") - 1
    at = np.minimum(first, len(starts) - 1)
    inside = (first < len(starts)) & (starts[at] < token_ends)
    crossing = inside & ((starts[at] > begins) | (ends[at] < token_ends))
    section = np.where(inside, at, -1)
    if rule == FIRST:
        section = np.where(inside & (starts[at] > begins), -1, section)
    else:
        for k in np.flatnonzero(inside & (last > first)):
            spans = np.arange(first[k], last[k] + 1)
            shared = np.minimum(ends[spans], token_ends[k]) - np.maximum(starts[spans], begins[k])
            section[k] = spans[shared.argmax()]
    return section, crossing


def section_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   sections: Callable[[str], list[tuple[str, int, int]]] = lead_and_lines, rule: str = MOST,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """(``id_column``, section, name, start, end, n_tokens, n_crossing) for every section of every text.

    ``sections`` gives a text's sections as (name, start, end) in characters,
    sorted and without overlap. Tokens outside of all sections are counted in
    a row with section -1. A null or empty text has one such row with no
    tokens. Repeated rows give repeated results; other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ranks = shared_ranks(docs.sparkSession, tokenizer_dir)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            owners, names, numbers = [], [], []
            for row, value in enumerate(batch["text"]):
                text = value.as_py() or ""
                found = sections(text)
                data = np.frombuffer(text.encode(), np.uint8)
                at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
                bounds = np.array([x[1:] for x in found], np.int64).reshape(-1, 2)
                ends = np.cumsum(encoder.lengths[encoder(text)])
                section, crossing = attributed(ends, at[bounds[:, 0]], at[bounds[:, 1]], rule)
                tokens = np.bincount(section + 1, minlength=len(found) + 1)
                crossed = np.bincount(section[crossing] + 1, minlength=len(found) + 1)
                outside = 0 if tokens[0] or not found else 1
                owners.append(np.full(len(found) + 1 - outside, row))
                names += [None, *(x[0] for x in found)][outside:]
                table = np.column_stack((np.arange(-1, len(found)), np.vstack(([-1, -1], bounds)), tokens, crossed))
                numbers.append(table[outside:])
            if owners:
                columns = np.concatenate(numbers).T
                yield pa.record_batch([batch["id"].take(pa.array(np.concatenate(owners))), pa.array(names, pa.string()),
                                       *(pa.array(np.ascontiguousarray(x)) for x in columns)],
                                      [id_column, "name", "section", "start", "end", "n_tokens", "n_crossing"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(counted, f"`{id_column}` {kind}, name string, section long, start long, end long, "
                                     "n_tokens long, n_crossing long")


def document_sections(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of the first sentence and of each following line of every document."""
    return section_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
