"""N-gram Jaccard join: which documents share nearly all their word shingles.

Documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Two sets that similar must share a token among the first few of
each (the prefix) under any common order of all tokens. Candidates have to
pass that test under several orders before their whole sets are compared. All
orders put the corpus's frequent shingles last, so passages that many
documents share hardly ever make candidates; they differ in how they arrange
the rest.

Documents with equal sets are handled as one. Large groups of near copies are
not expanded into all pairs: four sparse rounds of comparisons join most of a
group into one component first, and the exhaustive last round compares only
documents that are still in different components. The components equal those
of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantspark.llm.graph import components
from quantspark.llm.scratch import Scratch
from quantspark.llm.text import batch_bytes, mix, pieces, shingle_sets

#: The order of tokens puts at most so many frequent shingles last; it is a size, not a filter.
FREQUENT_TOKENS = 1 << 18
#: Prefixes are longer than needed by this share of a set, in percent. Linked sets then have that
#: many more tokens in common there, and a document with fewer shared tokens links to nothing.
SPARE = 5
#: A task counts frequent shingles over so many at a time.
COUNTED_TOGETHER = 2_000_000
#: With a prefix token go so many before it; two sets that share one of those meet there already.
EARLIER_TOKENS = 8
#: Bits of the fixed-size filter that spares most uninvolved documents a shuffle.
FILTER_BITS = 1 << 24


def least_shared(size: int, percent: int) -> int:
    """The fewest tokens that a set of ``size`` shares with any set it links to."""
    return -(-size * percent // 100)


def linked(shared: int, size: int, other: int, percent: int) -> bool:
    return 100 * shared >= percent * (size + other - shared)


def _sets(piece: pa.RecordBatch, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each row's shingle set and the key that equal sets have in common."""
    found = shingle_sets(piece["text"], size)
    bounds = np.cumsum([0, *map(len, found)])
    with np.errstate(over="ignore"):
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(np.concatenate(found)), dtype=np.uint64)))
        keys = mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
    return found, keys.view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and key; besides, shingles that several documents of a task share."""
    names = ["id", "n_shingles", "key", "token", "seen"]
    every, held, id_type = [], 0, None
    for batch in batches:
        id_type = batch["id"].type
        for piece in pieces(batch, "text"):
            found, keys = _sets(piece, size)
            every += found
            held += sum(map(len, found))
            none = pa.nulls(len(keys), pa.int64())
            yield pa.record_batch([piece["id"], pa.array([len(x) for x in found], pa.int64()),
                                   pa.array(keys), none, none], names)
            if held > COUNTED_TOGETHER:
                yield _shared_tokens(every, id_type, names)
                every, held = [], 0
    if every:
        yield _shared_tokens(every, id_type, names)


def _shared_tokens(sets: list[np.ndarray], id_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    tokens = np.concatenate(sets)
    tokens.sort()
    starts = np.flatnonzero(np.concatenate((np.ones(min(len(tokens), 1), bool), tokens[1:] != tokens[:-1])))
    seen = np.diff(np.append(starts, len(tokens)))
    often = seen >= 3
    none = pa.nulls(int(often.sum()), pa.int64())
    return pa.record_batch([pa.nulls(len(none), id_type), none, none,
                            pa.array(tokens[starts[often]].view(np.int64)), pa.array(seen[often])], names)


def _ordered(tokens: np.ndarray, frequent: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, int]:
    """A set in the first global order, and how many of its tokens aren't frequent.

    Infrequent tokens come by hash, frequent ones after them by their rank.
    """
    if not len(frequent):
        return tokens, len(tokens)
    at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
    often = frequent[at] == tokens
    late = tokens[often][np.argsort(ranks[at[often]])]
    return np.concatenate((tokens[~often], late)), len(tokens) - len(late)


def _other_orders(tokens: np.ndarray, rare: int, prefix: int) -> Iterator[np.ndarray]:
    """The prefixes of a set in two further global orders: hashes falling, and from the middle on."""
    yield np.concatenate((tokens[:rare][::-1], tokens[rare:]))[:prefix]
    middle = np.searchsorted(tokens[:rare], np.uint64(1 << 63))
    yield np.concatenate((tokens[middle:rare], tokens[:middle], tokens[rare:]))[:prefix]


def _prefixes(batches: Iterator[pa.RecordBatch], size: int, percent: int,
              frequent: np.ndarray, ranks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each prefix token and its place in the order; equal sets in a piece count once."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            found, keys = _sets(piece, size)
            out, owners, sizes = [], [], []
            for k in np.unique(keys, return_index=True)[1]:
                n = len(found[k])
                if n:
                    tokens, _ = _ordered(found[k], frequent, ranks)
                    out.append(tokens[:n - least_shared(n, percent) + 1 + n * SPARE // 100])
                    owners.append(keys[k])
                    sizes.append(n)
            if out:
                times = [len(x) for x in out]
                yield pa.record_batch([pa.array(np.concatenate(out).view(np.int64)),
                                       pa.array(np.repeat(np.array(owners, np.int64), times)),
                                       pa.array(np.repeat(np.array(sizes, np.int64), times)),
                                       pa.array(np.concatenate([np.arange(t) for t in times]))],
                                      ["token", "key", "n", "place"])


def _involved_sets(batches: Iterator[pa.RecordBatch], size: int, bits: np.ndarray,
                   frequent: np.ndarray, ranks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The ordered sets of documents whose key may have a candidate."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            _, offsets = batch_bytes(piece["text"])
            found, keys = _sets(piece, size)
            at = keys.view(np.uint64) % np.uint64(FILTER_BITS)
            wanted = (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
            first = np.zeros(len(keys), bool)
            first[np.unique(keys, return_index=True)[1]] = True
            rows = [k for k in np.flatnonzero(first & (wanted == 1)) if len(found[k])]
            sets = [_ordered(found[k], frequent, ranks) for k in rows]
            yield pa.record_batch([pa.array(keys[rows]), pa.array([x.tobytes() for x, _ in sets], pa.binary()),
                                   pa.array([rare for _, rare in sets], pa.int64())], ["key", "tokens", "rare"])


def _verified(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs that pass every order's prefix test and then link by their whole sets."""
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        columns = (batch[c].to_pylist() for c in ("tokens_a", "rare_a", "tokens_b", "rare_b"))
        for row, (left, rare, right, other_rare) in enumerate(zip(*columns, strict=True)):
            a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            lengths = [len(x) - least_shared(len(x), percent) + 1 for x in (a, b)]
            orders = zip(_other_orders(a, rare, lengths[0]), _other_orders(b, other_rare, lengths[1]), strict=True)
            if all(_shared(x, y) for x, y in orders):
                keep[row] = linked(_shared(a, b), len(a), len(b), percent)
        yield pa.record_batch([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep))


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    both = np.sort(np.concatenate((a, b)))
    return int((both[1:] == both[:-1]).sum())


def _filter_bits(keys: DataFrame) -> np.ndarray:
    """A bit for each key present, in a filter of fixed size."""
    words = (keys.groupBy(F.expr(f"shiftright(key & {FILTER_BITS - 1}L, 5)").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(key & 31 as int)))").alias("bits")).toArrow())
    out = np.zeros(FILTER_BITS // 32, np.uint32)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return out.view(np.uint8)


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` its number of distinct shingles and its group of linked documents.

    A shingle is a run of ``words`` words (runs of non-space characters, ASCII
    letters lower-cased); a shorter text is one shingle as a whole. Documents
    link at ``100 * shared >= percent * union``. Returns ``id_column``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Null and blank texts have no shingles and form no links. Repeated rows
    stay as they are and fall into one group. Columns of ``docs`` other than
    the two named are not read. An empty table gives an empty result.
    """
    with Scratch(docs.sparkSession) as scratch:
        return scratch.result(_groups(docs, id_column, text_column, words, percent, scratch))


def _groups(docs: DataFrame, id_column: str, text_column: str, words: int, percent: int,
            scratch: Scratch) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    profiles = scratch.keep(texts.mapInArrow(lambda rows: _profiles(rows, words),
                                      f"id {id_type}, n_shingles long, key long, token long, seen long"))
    # Kept before it is fetched, so that executors, not the driver, merge the tasks' lists.
    top = scratch.keep(profiles.where("token is not null").groupBy("token").agg(F.sum("seen").alias("seen"))
                       .orderBy(F.desc("seen"), "token").limit(FREQUENT_TOKENS)).toArrow()
    tokens = top["token"].to_numpy()
    frequent = tokens[np.lexsort((-tokens, top["seen"].to_numpy()))].view(np.uint64)
    ranks = np.argsort(frequent)
    order = spark.sparkContext.broadcast((frequent[ranks], ranks))

    found = texts.mapInArrow(lambda rows: _prefixes(rows, words, percent, *order.value),
                             "token long, key long, n long, place long")
    token = Window.partitionBy("token")
    shared = scratch.keep(found.withColumn("low", F.min("key").over(token)).withColumn("high", F.max("key").over(token))
                   .where("low < high").select("token", "key", "n", "place").distinct())
    least = F.floor(F.ceil(F.col("n") * percent / 100) * SPARE / 100) + 1
    involved = scratch.keep(shared.groupBy("key", "n").count().where(F.col("count") >= least).select("key"))
    shared = scratch.keep(shared.join(involved, "key", "left_semi"))
    bits = spark.sparkContext.broadcast(_filter_bits(involved))
    sets = scratch.keep(texts.mapInArrow(lambda rows: _involved_sets(rows, words, bits.value, *order.value),
                                  "key long, tokens binary, rare long")
                 .join(involved, "key", "left_semi").dropDuplicates(["key"]))

    def links(pairs: DataFrame) -> DataFrame:
        """Of the pairs (a, b), those that link."""
        sides = [sets.select(*(F.col(c).alias(n) for c, n in zip(sets.columns, (s, f"tokens_{s}", f"rare_{s}"),
                                                                 strict=True))) for s in "ab"]
        pairs = scratch.keep(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        return (pairs.join(sides[1], "b").join(sides[0], "a")
                .mapInArrow(lambda rows: _verified(rows, percent), "a long, b long"))

    def grouped(rows: DataFrame, known: DataFrame | None) -> DataFrame:
        if known is None:
            return rows.withColumn("component", F.col("key"))
        return (rows.join(known.withColumnRenamed("node", "key"), "key", "left")
                .withColumn("component", F.coalesce("component", "key")))

    def extended(known: DataFrame | None, new: DataFrame) -> DataFrame:
        """The components after further links. Only components are linked anew, not all their documents."""
        if known is None:
            return components(new, scratch)
        for side in "ab":
            new = (grouped(new.withColumnRenamed(side, "key"), known).drop("key")
                   .withColumnRenamed("component", side))
        merged = components(new, scratch)
        tops = merged.select(F.col("node").alias("component"), F.col("component").alias("top"))
        return scratch.keep(known.join(tops, "component", "left")
                            .select("node", F.coalesce("top", "component").alias("component"))
                            .union(merged).distinct())

    # The first token that two linked sets share leaves enough tokens after it in both.
    near = f"{100 + percent} * least(n - place, n_b - place_b) >= {percent} * (n + n_b)"
    early = shared.where(f"{100 + percent} * (n - place) >= {2 * percent} * n")
    few = (early.groupBy("key", "n").agg(*(F.min_by(F.struct("token", "place"), F.xxhash64("token", F.lit(k))).alias(f"t{k}")
                                            for k in range(4)))
           .select("key", "n", F.explode(F.array_distinct(F.array(*(f"t{k}" for k in range(4))))).alias("t"))
           .select("key", "n", "t.*"))
    known = None
    for turn, rows in enumerate((few, early, early, early)):
        chain = Window.partitionBy("token").orderBy(F.xxhash64("key", "token", F.lit(turn)), "key")
        pairs = (grouped(rows, known)
                 .select("component", "n", F.col("key").alias("a"), F.lead("key").over(chain).alias("b"),
                         F.lead("n").over(chain).alias("n_b"),
                         "place", F.lead("place").over(chain).alias("place_b"),
                         F.lead("component").over(chain).alias("component_b"))
                 .where(f"component != component_b and {near}"))
        known = extended(known, links(pairs))

    # Only tokens that several components share can join them.
    inside = Window.partitionBy("token", "component")
    before = Window.partitionBy("key").orderBy("place").rowsBetween(-EARLIER_TOKENS, -1)
    rows = scratch.keep(grouped(shared, known).withColumn("size", F.count("*").over(inside))
                 .withColumn("largest", F.max(F.struct("size", "component")).over(token)["component"])
                 .withColumn("several", F.min("component").over(token) < F.max("component").over(token))
                 .where("several").withColumn("minor", F.col("component") != F.col("largest"))
                 .withColumn("before", F.collect_list("token").over(before))
                 .select("token", "key", "n", "place", "component", "minor", "before"))
    others = rows.select("token", F.col("key").alias("b"),
                         *(F.col(c).alias(f"{c}_b") for c in ("n", "place", "component", "minor", "before")))
    rest = (rows.where("minor").withColumnRenamed("key", "a").join(others, "token")
            .where(f"component != component_b and (not minor_b or a < b) and {near}"
                   " and not arrays_overlap(before, before_b)"))
    known = extended(known, links(rest))

    labelled = (profiles.where("token is null").join(known.withColumnRenamed("node", "key"), "key", "left")
                .withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "key"))))
    lowest = labelled.where("component is not null").groupBy("component").agg(F.min("id").alias("lowest"))
    return labelled.join(lowest, "component", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("lowest", "id").alias("component_id"))


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    An id stands for one text; rows that repeat both stay once. Rows without
    text stay, and so do rows without an id. Columns are unchanged.
    """
    groups = similar_groups(docs, id_column, text_column, words, percent)
    others = groups.where(F.col("component_id") != F.col(id_column)).select(id_column).distinct()
    return (docs.join(others, id_column, "left_anti").dropDuplicates([id_column, text_column])
            .select(*docs.columns))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=4, percent=85)
