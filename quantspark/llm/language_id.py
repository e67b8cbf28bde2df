"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over the four-character
runs of its words. The runs of all languages lie in sorted arrays of hashes,
beside one row of log probabilities each with a column per language, so one
search serves all languages. A text gets the language with the least
cross-entropy per character. Texts that fit no language well are marked.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantspark.llm.labelled import fold, with_columns
from quantspark.llm.text import batch_bytes, gathered, mix, pieces, word_hashes, word_spans

ORDER = 4
DISCOUNT = 0.75
#: Stand before the first and after the last letter of a word.
_BEFORE, _AFTER = 2, 3


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point whether it is a letter, and its lower case."""
    every = [chr(k) for k in range(0x110000)]
    lower = np.array([ord(c.lower()[0]) for c in every], np.uint32)
    return np.array([c.isalpha() for c in every]), lower


def _word_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a column and where they stand.

    Returns each word's number among the distinct ones and its row, then the
    four-character runs of the distinct words and the word of each run.
    """
    is_letter, lower = _letters()
    data, offsets = batch_bytes(column)
    points = lower[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    starts, ends, first = word_spans(points, begins[offsets], is_letter)
    rows = np.repeat(np.arange(len(column)), np.diff(first))
    _, chosen, number = np.unique(word_hashes(points, starts, ends), return_index=True, return_inverse=True)
    sizes = ends[chosen] - starts[chosen]
    padded = np.full(int((sizes + ORDER).sum()), _BEFORE, np.uint32)
    at = np.cumsum(sizes + ORDER) - sizes - ORDER
    letters = gathered(points, starts, ends - starts, chosen)
    within = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    padded[np.repeat(at + ORDER - 1, sizes) + within] = letters
    padded[at + ORDER - 1 + sizes] = _AFTER
    of = np.repeat(np.arange(len(chosen)), sizes + 1)
    places = np.repeat(at, sizes + 1) + np.arange(len(of)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    return number, rows, padded[places[:, None] + np.arange(ORDER)], of


def _keys(runs: np.ndarray) -> np.ndarray:
    """A hash of each row of characters."""
    out = np.full(len(runs), runs.shape[1], np.uint64)
    with np.errstate(over="ignore"):
        for column in runs.T:
            out = out * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64) + np.uint64(1)
    return mix(out)


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)


@dataclass
class LanguageModels:
    """Probabilities by order of run, and the weight that each context leaves to shorter runs."""

    languages: list[str]
    keys: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    left: list[np.ndarray]
    unseen: float

    def chance(self, runs: np.ndarray) -> np.ndarray:
        """The interpolated probability of each run's last character after the others, per language."""
        n = runs.shape[1]
        if not n:
            return np.full((len(runs), len(self.languages)), self.unseen)
        at, known = _found(self.keys[n - 1], _keys(runs))
        out = np.empty((len(runs), len(self.languages)))
        out[known] = self.chances[n - 1][at[known]]
        other = runs[~known]
        if len(other):
            at, seen = _found(self.contexts[n - 1], _keys(other[:, :-1]))
            left = np.ones((len(other), len(self.languages)))
            left[seen] = self.left[n - 1][at[seen]]
            out[~known] = left * self.chance(other[:, 1:])
        return out


def kneser_ney(table: pd.DataFrame) -> LanguageModels:
    """The models of all languages from their runs of four characters (lang, run, seen)."""
    languages = sorted(table["lang"].unique())
    number = table["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy()
    runs = np.array(table["run"].tolist(), f"<U{ORDER}").view(np.uint32).reshape(-1, ORDER)
    counts = table["seen"].to_numpy(float)
    levels = []
    for _ in range(ORDER):
        levels.append((runs, number, counts))
        # Shorter runs count once for each character seen before them.
        keep = np.unique(np.column_stack((_keys(runs[:, 1:]), number.astype(np.uint64))), axis=0,
                         return_index=True, return_inverse=True)
        runs, number, counts = runs[keep[1], 1:], number[keep[1]], np.bincount(keep[2].ravel()).astype(float)
    alphabet = len(np.unique(levels[-1][0]))
    models = LanguageModels(languages, [], [], [], [], 1 / (alphabet + 1))
    for runs, number, counts in reversed(levels):
        keys, first, of = np.unique(_keys(runs), return_index=True, return_inverse=True)
        contexts, within = np.unique(_keys(runs[:, :-1]), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, (within, number), counts)
        np.add.at(kinds, (within, number), 1)
        left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        own = np.zeros((len(keys), len(languages)))
        own[of, number] = counts - DISCOUNT
        context = within[first]
        shorter = models.chance(runs[first, 1:])
        models.chances.append(own / np.maximum(total[context], 1) + left[context] * shorter)
        models.keys.append(keys)
        models.contexts.append(contexts)
        models.left.append(left)
    return models


def _run_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language's words hold each run, summed up before the shuffle."""
    counts: dict[str, pd.Series] = {}
    for batch in batches:
        for piece in pieces(batch, "text"):
            number, rows, runs, of = _word_runs(piece["text"])
            codes = piece["lang"].dictionary_encode()
            lang = codes.indices.to_numpy()
            text = np.ascontiguousarray(runs).view(f"<U{ORDER}").ravel()
            _, first, same = np.unique(_keys(runs), return_index=True, return_inverse=True)
            for k, name in enumerate(codes.dictionary.to_pylist()):
                seen = np.bincount(number[lang[rows] == k], minlength=int(number.max(initial=-1)) + 1)
                found = np.bincount(same, weights=seen[of], minlength=len(first))
                new = pd.Series(found[found > 0], text[first[found > 0]])
                counts[name] = counts[name].add(new, fill_value=0) if name in counts else new
    for name, seen in counts.items():
        yield pa.record_batch([pa.array([name] * len(seen), pa.string()), pa.array(seen.index.tolist(), pa.string()),
                               pa.array(seen.to_numpy().astype(np.int64))], ["lang", "run", "seen"])


def _entropies(column: pa.Array, models: LanguageModels) -> np.ndarray:
    """The cross-entropy per character of each text under each language; NaN for texts without letters."""
    number, rows, runs, of = _word_runs(column)
    keys, first, same = np.unique(_keys(runs), return_index=True, return_inverse=True)
    costs = -np.log(models.chance(runs[first]))[same] if len(runs) else np.zeros((0, len(models.languages)))
    sizes = np.bincount(of)
    characters = np.bincount(rows, weights=sizes[number], minlength=len(column))
    out = np.full((len(column), len(models.languages)), np.nan)
    for k in range(len(models.languages)):
        by_word = np.bincount(of, weights=costs[:, k])
        total = np.bincount(rows, weights=by_word[number], minlength=len(column))
        np.divide(total, characters, out=out[:, k], where=characters > 0)
    return out


def with_language(docs: DataFrame, known: DataFrame, text_column: str = "text", language: str = "lang",
                  accepted: float = 0.999) -> DataFrame:
    """``docs`` with ``language_found``, ``language_score`` and ``language_fits``.

    ``known`` holds the texts to learn from and their languages; all of them
    count, with every run they hold, so the models must fit into memory; rows
    without a language are left out. The score, from 0 to 1, is
    the language's share if each is weighed by its likelihood over ten
    characters. ``language_fits`` is false where the cross-entropy exceeds
    that of the best ``accepted`` part of all known texts.

    Null texts and texts without letters get ``und``, score 0 and no fit; so
    do all texts if nothing is known. Repeated rows get equal results. Columns
    with the new ones' names are replaced; the others stay as they are.
    """
    new = ("language_found", "language_score", "language_fits")
    docs = docs.drop(*new)
    known = known.where(F.col(language).isNotNull())
    counts = (known.select(F.col(text_column).alias("text"), F.col(language).alias("lang"))
              .mapInArrow(_run_counts, "lang string, run string, seen long")
              .groupBy("lang", "run").agg(F.sum("seen").alias("seen")).toArrow())
    if not counts.num_rows:
        return docs.withColumns({new[0]: F.lit("und"), new[1]: F.lit(0.0), new[2]: F.lit(False)})
    models = kneser_ney(counts.sort_by([("lang", "ascending"), ("run", "ascending")]).to_pandas())
    shared = docs.sparkSession.sparkContext.broadcast(models)
    fit = with_columns(known.select(text_column), text_column, lambda x: [pa.array(_entropies(x, shared.value).min(axis=1))], "entropy double")
    limit = fit.where("not isnan(entropy)").agg(F.percentile_approx("entropy", accepted)).first()[0]

    def identified(column: pa.Array) -> list[pa.Array]:
        entropies = _entropies(column, shared.value)
        lettered = ~np.isnan(entropies[:, 0])
        entropies = np.where(lettered[:, None], entropies, 0)
        best = entropies.argmin(axis=1)
        least = entropies.min(axis=1)
        share = 1 / np.exp(-10 * (entropies - least[:, None])).sum(axis=1)
        names = np.where(lettered, np.array(shared.value.languages, object)[best], "und")
        return [pa.array(names, pa.string()), pa.array(np.where(lettered, share, 0.0)),
                pa.array(lettered & (least <= limit))]

    return with_columns(docs, text_column, identified,
                        "language_found string, language_score double, language_fits boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    return with_language(docs.drop("lang"), docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), F.col("language_found").alias("lang_pred"),
        F.col("language_score").alias("score"), F.col("language_fits").alias("fits"))
