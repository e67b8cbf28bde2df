"""Order MinHash fingerprints: which runs of words a text has, and in what order.

Runs of three words are numbered by occurrence, so repetitions count. Their
hashes fall into 64 bins. Of each bin the two smallest are taken in the order
they stand in the text, and the pair is hashed. Moving passages changes the
fingerprint as well as replacing them does, unlike a plain MinHash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A hash keeps its upper 40 bits; the lower 24 hold the place in the text.
_PLACE = (1 << 24) - 1


def _steps(name: str) -> list[dict[str, Column]]:
    """Columns that turn a text column ``name`` into its fingerprint ``name``, one step after another."""
    high = f"(~{_PLACE}L)"
    return [
        {name: F.array_remove(F.split(F.coalesce(F.col(name), F.lit("")), r"[ \t\n\x0B\f\r]+"), "")},
        # Each run's hash and place, sorted; a shorter text is one run.
        {name: F.expr(f"sort_array(if(size({name}) = 0, array(), transform(sequence(0, greatest(size({name}) - 3, 0)),"
                      f" i -> xxhash64({name}[i], get({name}, i + 1), get({name}, i + 2)) & {high} | (i & {_PLACE}L))))")},
        # Equal hashes are neighbours now: the first of them stays, the others wait for their number.
        {f"{name}_more": F.expr(f"filter({name}, (x, j) -> j > 0 and ((x ^ get({name}, j - 1)) & {high}) = 0)"),
         name: F.expr(f"filter({name}, (x, j) -> j = 0 or ((x ^ get({name}, j - 1)) & {high}) != 0)")},
        {f"{name}_runs": F.expr(f"filter(transform({name}_more, (x, j) -> if(j = 0 or ((x ^ get({name}_more, j - 1)) & "
                                f"{high}) != 0, j, -1)), j -> j >= 0)")},
        {name: F.expr(f"if(size({name}_more) = 0, {name}, sort_array(concat({name}, flatten(transform({name}_runs, "
                      f"(j, r) -> transform(slice({name}_more, j + 1, coalesce(get({name}_runs, r + 1), "
                      f"size({name}_more)) - j), (x, o) -> xxhash64(x & {high}, o) & {high} | (x & {_PLACE}L)))))))")},
        # The two smallest of each bin.
        {name: F.expr(f"filter({name}, (x, j) -> j < 2 or shiftrightunsigned(x ^ get({name}, j - 2), 58) != 0)")},
        # Both in text order, hashed; the bin stays in the upper bits.
        {name: F.expr(f"""filter(transform({name}, (x, j) -> case
            when j > 0 and shiftrightunsigned(x ^ get({name}, j - 1), 58) = 0 then null
            when j + 1 = size({name}) or shiftrightunsigned(x ^ get({name}, j + 1), 58) != 0
                then shiftleft(shiftrightunsigned(x, 58), 32) | (xxhash64(x & {high}) & 4294967295L)
            when (x & {_PLACE}L) < (get({name}, j + 1) & {_PLACE}L)
                then shiftleft(shiftrightunsigned(x, 58), 32)
                    | (xxhash64(x & {high}, get({name}, j + 1) & {high}) & 4294967295L)
            else shiftleft(shiftrightunsigned(x, 58), 32)
                    | (xxhash64(get({name}, j + 1) & {high}, x & {high}) & 4294967295L) end), x -> x is not null)""")},
    ]


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with an array column for each text column: ``columns`` maps new names to text columns.

    An element holds a bin's number and the hash of its pair. Null, empty and
    blank texts have an empty fingerprint. Equal texts have equal ones. Places
    are counted modulo 2^24, so the order of runs further apart is not told.
    """
    out = docs.withColumns({name: F.col(text) for name, text in columns.items()})
    for step in zip(*(_steps(name) for name in columns), strict=True):
        out = out.withColumns({k: v for columns_of in step for k, v in columns_of.items()})
    return out.drop(*(f"{name}_{part}" for name in columns for part in ("more", "runs")))


def likeness(a: str, b: str) -> Column:
    """From 0 to 1: the root of the share of bins whose pairs agree, 1 for two empty fingerprints."""
    agreeing = F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b), F.lit(1))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.sqrt(agreeing))


def as_text(fingerprint: str) -> Column:
    return F.concat_ws("", F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 10, "0")))


def with_following(docs: DataFrame, id_column: str, ranges: int) -> tuple[DataFrame, Window]:
    """``docs`` by falling id in ``ranges`` ranges, each followed by the row that comes after it.

    That row, marked ``guard``, is the next range's first one, and the very
    first one after the last. So ``lead`` over the returned window finds each
    row's successor though no task sees more than one range.
    """
    cuts = (docs.agg(F.percentile_approx(id_column, [k / ranges for k in range(1, ranges + 1)], 100 * ranges)
                     .alias("cuts")).first()["cuts"]) or []
    cuts = F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<bigint>")
    key = F.col(id_column)
    below = F.size(F.filter(cuts, lambda cut: cut < key))
    repeated = F.when(F.array_contains(cuts, key),
                      F.struct(((F.col("range") + 1) % F.greatest(F.size(cuts), F.lit(1))).alias("range"),
                               F.lit(True).alias("guard")))
    places = F.array_compact(F.array(F.struct(F.col("range"), F.lit(False).alias("guard")), repeated))
    rows = docs.withColumn("range", below).withColumn("place", F.explode(places)).drop("range").select("*", "place.*")
    return rows.drop("place"), Window.partitionBy("range").orderBy("guard", F.desc_nulls_last(id_column))


def edit_sensitivity(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How alike each text is to itself with its second half overwritten, and to the next text.

    The last half of the code points gives way to the start of the next text
    by falling id. Null texts count as empty. Ids are whole numbers; rows that
    repeat one follow each other in any order.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, order = with_following(docs.select(id_column, F.coalesce(text_column, F.lit("")).alias("text")),
                                 id_column, ranges)
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    texts = (rows.withColumn("next_text", F.lead("text").over(order))
             .withColumn("edited_text", edited).drop("next_text"))
    found = with_fingerprints(texts, {"own": "text", "edited": "edited_text"}).select(
        id_column, "range", "guard", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"), "own", "edited")
    return (found.withColumn("next", F.coalesce(F.lead("own").over(order), F.array().cast("array<bigint>")))
            .where("not guard")
            .select(id_column, "n_chars", "edited_sha256", as_text("own").alias("fingerprint"),
                    as_text("edited").alias("edited_fingerprint"), likeness("own", "edited").alias("near_edited"),
                    likeness("own", "next").alias("near_next")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they react to an overwritten half."""
    return edit_sensitivity(spark.read.parquet(f"{folder}/documents.parquet"))
