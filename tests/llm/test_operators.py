"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy.

All texts are made up for the tests. The odd rows hold nulls, blank, very long
and repeated texts, and a column whose name the operators use themselves.
"""

import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from quantspark.llm import (byte_bpe, decontamination, fingerprints, language_id, license_scan, ngram_join, packing,
                            quality, token_counts, toxicity)
from quantspark.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from quantspark.llm.graph import components
from quantspark.llm.labelled import term_counts
from quantspark.llm.scratch import Scratch
from quantspark.llm.text import pieces

SCHEMA = "doc_id long, text string, score string, id string, token string"
WORDS = "the sun over river stone walks under bright old trees while birds sing loud songs of summer rain".split()


def table(spark, texts):
    rows = [(k, text, "x", "y", None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, size=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(size))


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


ODD = [None, "", " \n\t", "x", "one two", "one two", "Ünïcode “quotes” 漢字 \U0001F600 don't", "a" * 70000,
       "again " * 30000, "A b\x00c  d\n\n e"]


def changed(text, places):
    words = text.split()
    for place in places:
        words[place] = f"new{place}"
    return " ".join(words)


def expected_groups(texts, size, percent):
    sets = []
    for text in texts:
        words = [w for w in re.split("[ \t\n\x0b\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        runs = {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))}
        sets.append(runs if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    return [(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_similar_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    bases = [prose(k, 120) for k in range(4)]
    texts = ODD + [changed(rng.choice(bases), rng.sample(range(120), rng.randrange(6))) for _ in range(70)]
    got = ngram_join.similar_groups(table(spark, texts), words=4, percent=85)
    assert sorted(map(tuple, got.collect())) == expected_groups(texts, 4, 85)


@pytest.mark.parametrize("links_per_task", [3, 1000])
def test_components_within_and_across_tasks(spark, links_per_task):
    rng = random.Random(5)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(k, k + 1) for k in range(100, 130)] + [(7, 7)]
    lowest = {node: node for link in links if link[0] != link[1] for node in link}
    for _ in lowest:
        for a, b in links:
            if a != b:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    with Scratch(spark) as scratch:
        table = spark.createDataFrame(links, "a long, b long").repartition(8)
        assert dict(map(tuple, components(table, scratch, links_per_task).collect())) == lowest
        assert components(table.limit(0), scratch).isEmpty()


def test_one_per_group_keeps_the_first_and_odd_rows(spark):
    text = prose(1)
    docs = table(spark, [None, text, text + " end", "", prose(2)])
    docs = docs.union(docs.where("doc_id = 4")).union(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None)))
    kept = ngram_join.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect() if r.doc_id is not None) == [
        (False, 0), (False, 1), (False, 3), (False, 4)]
    assert kept.where("doc_id is null").count() == 1


def test_bpe_equals_the_reference_encoder_and_round_trips(spark, ranks, encoding):
    texts = ODD + [prose(3)]
    encoded = byte_bpe.encode_texts(table(spark, texts), ranks)
    for row in byte_bpe.decode_tokens(encoded, ranks).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_section_tokens_add_up(spark, encoding):
    texts = ODD + ["First words. Then more\nlast line"]
    rows = token_counts.section_tokens(table(spark, texts)).toPandas()
    totals = rows.groupby("doc_id")["n_tokens"].sum()
    assert totals.tolist() == [len(encoding.encode_ordinary(t or "")) for t in texts]
    assert rows[rows["doc_id"] == len(texts) - 1]["n_crossing"].tolist() == [0, 1, 0]


def test_crossing_tokens_follow_the_rule():
    ends, starts, stops = np.array([4, 10]), np.array([0, 5]), np.array([5, 10])
    assert token_counts.attributed(ends, starts, stops, token_counts.FIRST)[0].tolist() == [0, 0]
    assert token_counts.attributed(ends, starts, stops, token_counts.MOST)[0].tolist() == [0, 1]
    assert token_counts.attributed(ends, starts, stops, token_counts.MOST)[1].tolist() == [False, True]


def test_packing_loses_no_token(spark, encoding):
    texts = ODD + [prose(k) for k in range(20)]
    parts = {}
    for row in packing.packed_rows(table(spark, texts), length=128).collect():
        ids = np.frombuffer(row.token_ids, "<u2")
        assert len(ids) == 128
        bounds = row.cumulative_lengths
        assert row.position_resets == [x for x in bounds if x < 128]
        for doc, offset, start, end in zip(row.doc_ids, row.doc_offsets, bounds, bounds[1:]):
            parts[doc, offset] = ids[start:end].tolist()
    for doc, text in enumerate(texts):
        found = [x for key in sorted(parts) if key[0] == doc for x in parts[key]]
        assert found == encoding.encode_ordinary(text or "")


def test_best_fit_takes_the_tightest_row():
    rows = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert rows == [[0, 2], [1, 3, 4]]


def test_license_phrases_and_notices(spark):
    notice = ("Permission is hereby granted, free of charge, to any kind person obtaining a copy of this software")
    texts = ODD + ["Under the MIT License, or the mit-license; GENERAL public license", notice, "mit. apache licenses"]
    rows = {(r.doc_id, r.template, r.first_word, r.exact)
            for r in license_scan.license_spans(table(spark, texts)).collect()}
    at = len(ODD)
    assert {r for r in rows if r[3]} == {(at, "mit license", 2, True), (at, "mit license", 6, True),
                                         (at, "general public license", 8, True)}
    assert [r[0] for r in rows if not r[3]] == [at + 1]


@pytest.mark.parametrize(("text", "label"), [
    ("Licensed under the Apache 2.0 license", "apache"),
    ("All of it is licensed under CC BY-SA 4.0.", "cc-by-sa"),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("Permission is hereby given, free of charge, to any person obtaining a copy of these software", "mit"),
    ("redistribute it and/or modify it under the terms of the GNU Lesser General Public License", "lgpl"),
    ("The terms of the deal were subject to the law, and this software is free to use under the terms of sale", None),
    ("She was licensed under the old rules to run the shop of this town, free of charge to any person", None)])
def test_license_notices_with_changed_words(spark, text, label):
    found = license_scan.license_spans(table(spark, [text])).where("not exact").collect()
    assert [r.label for r in found] == ([label] if label else [])


def test_license_notices_equal_a_search_at_every_place(spark):
    rng, texts = random.Random(5), []
    notices = {text: label for text, label in license_scan.NOTICES.items() if len(text.split()) > 9}
    for text in list(notices) * 4:
        words = text.split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"other{rng.randrange(9)}"
        texts.append(" ".join([prose(len(texts), rng.randrange(5)), *words, prose(0, 4)]))
    near = license_scan.NEAR

    def share(words, wanted, place):
        there = [word in words[max(place + k - near, 0):max(place + k + near + 1, 0)] for k, word in enumerate(wanted)]
        return sum(there) / len(there)

    one = next(iter(notices))
    expected = {k for k, text in enumerate(texts)
                if max(share(text.split(), one.split(), place) for place in range(-5, len(text.split()))) >= 0.8}
    found = license_scan.license_spans(table(spark, texts), notices={one: "mit"}).where("not exact").collect()
    assert {r.doc_id for r in found} == expected and len(expected) > 1


def test_benchmark_passages_with_replaced_words(spark):
    item = prose(9, 30)
    tests = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "tiny item")], "item_id int, text string")
    texts = ODD + [prose(10) + " " + item + " end", changed(item, [4, 9, 15, 20, 26]), changed(item, range(0, 30, 4)),
                   "a tiny item here", " ".join(item.split()[10:24])]
    found = decontamination.test_passages(table(spark, texts), tests)
    at = len(ODD)
    assert {(r.doc_id, r.item_id, r.first_word, r.matched) for r in found.collect()} == {
        (at, 1, 60, 30), (at + 1, 1, 0, 25), (at + 3, 4, 1, 2), (at + 4, 1, -10, 14)}
    assert decontamination.without_tests(table(spark, texts), tests).count() == len(texts) - 4


def test_benchmark_passages_by_another_id_column(spark):
    docs = spark.createDataFrame([("a", prose(9, 30)), ("b", prose(8, 30))], "name string, text string")
    tests = spark.createDataFrame([(1, prose(9, 30))], "item_id int, text string")
    assert [r.name for r in decontamination.without_tests(docs, tests, "name").collect()] == ["b"]


def test_fingerprints_react_to_edits_and_order(spark):
    text = prose(11, 400)
    halves = " ".join(text.split()[200:] + text.split()[:200])
    texts = ODD + [text, text, halves, prose(12, 400)]
    rows = {r.doc_id: r for r in fingerprints.edit_sensitivity(table(spark, texts)).collect()}
    at = len(ODD)
    assert len(rows) == len(texts)
    assert rows[at].fingerprint == rows[at + 1].fingerprint != rows[at + 2].fingerprint
    assert rows[at + 1].near_next == 1 and rows[at + 3].near_next == 0
    assert 0.5 < rows[at + 2].near_next < 1
    assert 0.1 < rows[at + 3].near_edited < 0.8
    assert rows[0].n_chars == 0 and rows[5].fingerprint == rows[4].fingerprint


def labelled(spark):
    texts, rows = list(ODD), []
    for k in range(200):
        bad = k % 2
        rows.append((len(texts), bad, 1 - bad))
        texts.append(prose(k).upper().replace(" ", "!! ") + " fool" if bad else prose(k))
    return table(spark, texts), spark.createDataFrame(rows, "doc_id long, toxic int, quality int")


@pytest.mark.parametrize(("scorer", "column", "label"), [(quality.with_quality, "quality_score", "quality"),
                                                         (toxicity.with_toxicity, "toxicity_score", "toxic")])
def test_classifiers_on_unseen_documents(spark, scorer, column, label):
    docs, labels = labelled(spark)
    scored = scorer(docs, labels.where("doc_id % 3 != 0"))
    assert scored.columns[:len(docs.columns)] == docs.columns
    assert scored.count() == docs.count() and scored.where(f"{column} is null").count() == 0
    held_out = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert ((held_out[column] > 0.5) == (held_out[label] == 1)).mean() > 0.95
    assert scorer(docs, labels.limit(0)).where(f"{column} is not null").count() == 0


@pytest.mark.parametrize("shards", [1, 4])
def test_nearest_examples_equal_a_full_search(shards):
    rng = np.random.default_rng(3)
    vectors = np.where(rng.random((300, 40)) < 0.1, rng.random((300, 40)), 0).astype(np.float32)
    vectors[100:110] = vectors[90]  # ties
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    indexes = []
    for k in range(shards):
        rows, terms = np.nonzero(vectors[k::shards])
        indexes.append(toxicity.BlockMaxIndex(np.arange(k, 300, shards), rows, terms, vectors[k::shards][rows, terms], 40,
                                              common=7, block=8))
    rows, terms = np.nonzero(vectors[60:110])
    best, found = toxicity.nearest(indexes, rows, terms, vectors[60:110][rows, terms], 50, 5, together=16, most=900)
    every = np.round(vectors[60:110].astype(float) @ vectors.T.astype(float), 6)
    order = np.argsort(-every, axis=1, kind="stable")[:, :5]
    expected = np.take_along_axis(every, order, axis=1)
    assert np.allclose(best, expected, atol=2e-6)
    clear = np.abs(np.diff(-np.sort(-every, axis=1)[:, :6], axis=1)).min(axis=1) > 1e-5
    assert clear.sum() > 20 and (found[clear] == np.where(expected > 0, order, -1)[clear]).all()
    assert found[40].tolist() == [90, 100, 101, 102, 103]


def test_words_and_terms_of_a_batch_take_little_memory():
    batch = pa.record_batch([pa.array([prose(k, 400) for k in range(2000)])], ["text"])
    known = np.sort(toxicity._words(pa.array([prose(0, 400)]))[0])
    for count in (lambda column: toxicity._known_words(column, known), quality.term_matrix):
        tracemalloc.start()
        for piece in pieces(batch, "text"):
            count(piece["text"])
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert 1 << 20 < most < 8 * batch.nbytes


def test_blocks_out_of_reach_are_skipped(monkeypatch):
    weights = np.r_[np.full(8, 1.0), np.full(800, 0.1)].astype(np.float32)
    index = toxicity.BlockMaxIndex(np.arange(808), np.arange(808), np.zeros(808, int), weights, 1, common=0, block=8)
    read = []
    runs = toxicity._runs
    monkeypatch.setattr(toxicity, "_runs", lambda starts, sizes: read.append(int(sizes.sum())) or runs(starts, sizes))
    best, found = np.full((1, 3), 0.5), np.full((1, 3), 900)
    index.improve(np.array([0]), np.array([0]), np.ones(1, np.float32), best, found)
    assert found.tolist() == [[0, 1, 2]] and [n for n in read if n] == [101, 8]


def test_votes_are_calibrated():
    rng = np.random.default_rng(1)
    odds = rng.normal(0, 2, 4000)
    labels = (rng.random(4000) < 1 / (1 + np.exp(-(1 + 2 * odds)))).astype(float)
    assert np.allclose(toxicity.calibration(odds, labels), (1, 2), atol=0.25)
    assert np.allclose(toxicity.calibration(odds[:0], labels[:0]), (0, 1))


def test_words_of_few_examples_find_neighbours(spark):
    docs, labels = labelled(spark)
    # Made up for the test: an insult that only three examples hold.
    rare = [(1000 + k, prose(500 + k) + " zorbak zorbak") for k in range(4)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(rare, "doc_id long, text string"))
    labels = labels.select("doc_id", "toxic").union(
        spark.createDataFrame([(1000 + k, 1) for k in range(3)], "doc_id long, toxic int"))
    found = toxicity.with_toxicity(docs, labels).where("doc_id = 1003").first()
    assert {1000, 1001, 1002} <= set(found.toxicity_evidence)
    assert found.toxicity_score > 0.5


def test_evidence_lists_all_toxic_neighbours_nearest_first(spark):
    # Made up for the test: five toxic examples, each with fewer words of the text than the one before.
    words = "vile awful rotten nasty foul grim".split()
    texts = [" ".join(words[:6 - k] + [f"other{k}{j}" for j in range(k)]) for k in range(5)]
    docs = spark.createDataFrame([*enumerate(texts), (5, "calm sea"), (6, " ".join(words))], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 5)) for k in range(6)], "doc_id long, toxic int")
    found = toxicity.with_toxicity(docs, labels).where("doc_id = 6").first()
    assert found.toxicity_evidence == [0, 1, 2, 3, 4]


def test_languages(spark):
    known = {"a": "kala mika tuno sala mino", "b": "strub grend blosk trand frusk"}
    rows = [(k, " ".join(random.Random(k).choices(known[lang].split(), k=8)), lang)
            for k, lang in enumerate("ab" * 30)]
    learned = spark.createDataFrame([*rows, (98, None, "a"), (99, "kala", None)], "doc_id long, text string, lang string")
    found = language_id.with_language(table(spark, [*ODD, "12 34", "sala mika kala", "grend frusk"]), learned)
    names = {r.doc_id: r.language_found for r in found.collect()}
    at = len(ODD)
    assert [names[k] for k in (0, 1, 2, at, at + 1, at + 2)] == ["und", "und", "und", "und", "a", "b"]


def test_languages_are_learned_from_texts_without_ids(spark):
    learned = spark.createDataFrame([(None, "kala mika tuno", "a"), (None, "12", "a"), (None, "strub grend", "b")],
                                    "doc_id long, text string, lang string")
    row = language_id.with_language(table(spark, ["kala mika tuno"]), learned).first()
    assert (row.language_found, row.language_fits) == ("a", True)


def test_rare_runs_of_a_language_with_many_runs_count(spark):
    rng = random.Random(5)
    many = " ".join("".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(100)) for _ in range(2800))
    rare = "".join(map(chr, range(0xAC00, 0xAC14)))
    learned = spark.createDataFrame([(0, many, "a"), (1, many, "a"), (2, rare, "a"), (3, rare[::-1], "b")],
                                    "doc_id long, text string, lang string")
    assert language_id.with_language(table(spark, [rare]), learned).first().language_found == "a"


def test_kneser_ney_chances_sum_to_one():
    import pandas as pd
    models = language_id.kneser_ney(pd.DataFrame(
        {"lang": ["a"] * 3, "run": ["\2\2\2x", "\2\2xy", "\2\2xz"], "seen": [5, 3, 2]}))
    runs = np.array([[2, 2, ord("x"), ord(c)] for c in "xyz"], np.uint32)
    total = models.chance(runs).sum()
    assert 0.8 < total <= 1 + 1e-9


def test_empty_tables(spark, ranks):
    empty = table(spark, ["x"]).limit(0)
    tests = spark.createDataFrame([], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    results = [ngram_join.similar_groups(empty), byte_bpe.encode_texts(empty, ranks), token_counts.section_tokens(empty),
               packing.packed_rows(empty), license_scan.license_spans(empty), fingerprints.edit_sensitivity(empty),
               decontamination.test_passages(empty, tests), quality.with_quality(empty, labels),
               toxicity.with_toxicity(empty, labels), language_id.with_language(empty, empty.withColumn("lang", F.lit("a")))]
    assert [r.count() for r in results] == [0] * len(results)


def test_term_counts_of_a_large_vocabulary_take_little_room(spark):
    terms = 300_000

    def counter(batches):
        for batch in batches:
            yield pa.record_batch([pa.array(np.arange(-1, terms, 2), pa.int32()),
                                   pa.array(np.full(terms // 2 + 1, batch.num_rows))], ["term", "documents"])

    docs = spark.range(3, numPartitions=1)
    term_counts(docs, counter, terms)  # what is loaded once does not count
    tracemalloc.start()
    try:
        documents, holding = term_counts(docs, counter, terms)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert documents == 3 and len(holding) == terms
    assert list(holding[:4]) == [0, 3, 0, 3]
    assert most < 12e6
