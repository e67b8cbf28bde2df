"""The tree of conversation beginnings against a plain one built from lists. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from quantspark.llm import prefix_trie
from quantspark.llm.scratch import Scratch

SCHEMA = "conv_id long, turn long, role string, text string, a string, size string"


def expected_nodes(talks):
    """``talks`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for id_, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(id_)
    children, below = defaultdict(int), defaultdict(lambda: [0, 0])
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            below[node[:depth]][0] += not children[node]
            below[node[:depth]][1] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    out = []
    for node, ids in members.items():
        ends = ",".join(str(id_) for id_ in ids if len(talks[id_]) == len(node))
        out.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node],
                    *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def rows_of(talks):
    return [(id_, place, *turn, "x", "y") for id_, turns in talks.items() for place, turn in enumerate(turns)]


def found_nodes(spark, rows, silent=None, **options):
    with Scratch(spark) as scratch:
        turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
        ids = None if silent is None else spark.createDataFrame([(k,) for k in silent], "conv_id long")
        return sorted(map(tuple, prefix_trie.prefix_nodes(turns, scratch, ids, **options).collect()))


@pytest.mark.parametrize("cells", [1 << 16, 1 << 24])
def test_equals_a_plain_tree(spark, cells):
    rng = random.Random(3)
    said = [("user", "hi"), ("assistant", "hi"), ("user", "\U0001F600 漢字"), ("", ""), ("user", "long " * 5000)]
    talks = {k: [rng.choice(said) for _ in range(rng.choice([1, 1, 2, 4, 9]))] for k in range(10, 300)}
    talks |= {k: [("user", "hi"), ("assistant", f"answer {k}"), *[("user", "more")] * 40] for k in range(300, 400)}
    talks |= {k: [("user", "hi"), ("assistant", "hi")] for k in range(400, 600)}
    silent = {5: [], 601: []}
    assert found_nodes(spark, rows_of(talks), [*silent, 5, 10, None], most_cells=cells) == expected_nodes(talks | silent)


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    talks = {k: [("user", str(k % 7)), ("user", str(k)), ("user", "end")] for k in range(200)}
    usual = found_nodes(spark, rows_of(talks))
    monkeypatch.setattr(prefix_trie, "sketch", lambda rows, width: prefix_trie.np.full((2, width), 2, "uint8"))
    assert found_nodes(spark, rows_of(talks)) == usual == expected_nodes(talks)


def test_estimates_never_count_too_low(spark):
    rows = spark.range(50000).selectExpr("xxhash64(id % 40000) a", "xxhash64(id % 40000, 1) b")
    counts = prefix_trie.sketch(rows, 1 << 16)
    batch = rows.toArrow().combine_chunks().to_batches()[0]
    estimate = prefix_trie.np.minimum(*(row[at] for row, at in zip(counts, prefix_trie._cells(batch, 1 << 16), strict=True)))
    assert estimate.min() == 1 and (estimate[:10000] == 2).all() and (estimate == 1).sum() > 5000


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, None, "b", "x", "y"), (1, 0, "user", None, "x", "y"), (None, 0, "user", "gone", "x", "y"),
            (2, 0, "", "b", None, None), (3, 1, "user", "same", "x", "y"), (3, 1, "user", "same", "x", "y")]
    talks = {1: [("", "b"), ("user", "")], 2: [("", "b")], 3: [("user", "same")] * 2}
    assert found_nodes(spark, rows) == expected_nodes(talks)
    assert found_nodes(spark, []) == []
    assert found_nodes(spark, [], [7]) == expected_nodes({7: []})
