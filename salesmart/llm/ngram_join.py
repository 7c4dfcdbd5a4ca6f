"""N-gram Jaccard join: every pair of texts whose shingle sets are similar enough, found over rare shingles.

Prefixes.  With shingles in one order for all texts, rare ones first, two
similar sets share one among the first few of each.  Only these are joined.
Shingle frequencies are counted over all texts in a table of fixed size.

Filters.  A shared shingle makes a pair only if both sets are near enough in
length and enough of each is left from that shingle on (positional filter).
Then the shingles are compared by how many fall in each of ``PARTS`` ranges of
hash values, which bounds what the sets can share (suffix filter).  What is left
is verified once, on the full sets.

Groups.  Equal sets are merged first.  Each text then meets one text, the first
that has most of its shingles, which joins nearly every group of copies without all its pairs.
After that only texts of different groups meet, and for each shingle only
those outside its largest group look for partners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.joins import FREQUENT, join_by_key, rows_with
from salesmart.llm.shingles import scramble, shingle_set, similar_pairs
from salesmart.sources.scratch import materialize, temporary_results

FREQUENCY_BITS = 18
PARTS = 32
#: Sizes up to this are joined one by one, larger ones in steps of five percent.
SINGLE_SIZES = 20
_SET = ["n_shingles", "total", "check"]


def set_identity(shingles: np.ndarray) -> tuple[int, int]:
    """Two 64-bit numbers that tell sets of equal size apart."""
    if not len(shingles):
        return 0, 0
    return int(shingles.sum(dtype=np.uint64).astype(np.int64)), int(np.bitwise_xor.reduce(scramble(shingles)).astype(np.int64))


def _measured(words: int):
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], batch["text"]):
                shingles = shingle_set(text, words)
                parts = np.bincount((shingles >> np.uint64(59)).astype(np.int64), minlength=PARTS).astype(np.int32)
                rows.append((doc, len(shingles), *set_identity(shingles), parts))
            yield pd.DataFrame(rows, columns=["doc", *_SET, "parts"]).astype({"doc": "Int64"})

    return measure


def shingle_frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """How many texts have a shingle of each hash range, over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(found, _range(shingle_set(text, words)), 1)
        used = np.flatnonzero(found)
        yield pd.DataFrame({"range": used, "n": found[used]})

    counts = texts.select("text").mapInPandas(count, "range int, n bigint").groupBy("range").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    table[counts["range"].to_numpy()] = counts["n"].to_numpy()
    return table


def _range(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def shingle_prefixes(texts: DataFrame, words: int, percent: int, merged: dict[tuple[int, int], int]) -> DataFrame:
    """The rarest shingles of each text, as many as a similar one may lack, and one more.

    ``left`` counts the shingles from that one on.  Of the texts whose set is in
    ``merged`` only the one named there takes part.
    """
    shared = texts.sparkSession.sparkContext.broadcast((shingle_frequencies(texts, words), merged))

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequency, leaders = shared.value
        for batch in batches:
            found = []
            for doc, text in zip(batch["doc"], batch["text"]):
                shingles = shingle_set(text, words)
                n, identity = len(shingles), set_identity(shingles)
                if not n or leaders.get(identity, doc) != doc:
                    continue
                first = np.lexsort((shingles, frequency[_range(shingles)]))[: n + percent * n // -100 + 1]
                left = n - np.arange(len(first))
                found.append((shingles[first].astype(np.int64), left, *(np.full(len(first), x) for x in (doc, n, identity[1]))))
            if found:
                yield pd.DataFrame(dict(zip(["shingle", "left", "doc", "size", "check"], map(np.concatenate, zip(*found)))))

    rows = texts.where("doc is not null")
    return rows.mapInPandas(prefixes, "shingle bigint, left int, doc bigint, size int, check bigint")


def shared_prefixes(prefixes: DataFrame, single: DataFrame) -> DataFrame:
    """Of the texts in ``single``, the prefix shingles that more than one set has; others link nothing."""
    with temporary_results(prefixes.sparkSession):
        prefixes = materialize(prefixes, "prefixes")
        shared = prefixes.groupBy("shingle").agg(F.min("check").alias("low"), F.max("check").alias("high")).where("low < high")
        found = prefixes.drop("check").join(shared.select("shingle"), "shingle").join(single, "doc", "left_semi")
        return materialize(found, "shared-prefixes", lasting=True)


def _fits(percent: int, *sides: tuple[str, str]) -> Column:
    """Length and positional filter: what is left of both sets can still reach the similarity."""
    left, size = zip(*sides)
    return F.least(*left).cast("long") * (100 + percent) >= percent * (F.col(size[0]) + F.col(size[1])).cast("long")


def _size_step(size: Column) -> Column:
    steps = SINGLE_SIZES + F.floor(F.log(size / SINGLE_SIZES) / F.log(F.lit(1.05)))
    return F.when(size <= SINGLE_SIZES, size).otherwise(steps).cast("int")


def pairs_between_groups(prefixes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a`` > ``b``) of texts in different groups that pass the length and positional filters.

    The sizes that a partner may have are part of the join key, so texts that
    share a frequent shingle but can never be similar do not meet.
    """
    placed = prefixes.join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    held = placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    held = held.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("groups"))
    open_ = materialize(placed.join(held.where("groups > 1").drop("groups"), "shingle"), "open-prefixes")
    side = lambda x, rows: rows.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in ("doc", "size", "left", "component")))
    least = F.ceil(F.col("size_a") * percent / 100)
    most = F.floor(F.col("left_a").cast("long") * (100 + percent) / percent) - F.col("size_a")
    a = side("a", open_.where("component != main")).where(least <= most)
    a = a.withColumn("step", F.explode(F.sequence(_size_step(least), _size_step(most))))
    b = side("b", open_).withColumn("step", _size_step(F.col("size_b")))
    met = a.join(b, ["shingle", "step"]).where("component_a != component_b")
    met = met.where(_fits(percent, ("left_a", "size_a"), ("left_b", "size_b")))
    return met.select(F.greatest("doc_a", "doc_b").alias("a"), F.least("doc_a", "doc_b").alias("b")).distinct()


def _suffix_filter(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that share enough even if all their shingles in equal hash ranges are equal."""
    side = lambda x: sets.select(F.col("doc").alias(x), F.col("n_shingles").alias(f"size_{x}"), F.col("parts").alias(f"parts_{x}"))
    both = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
    possible = both.cast("long") * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(possible).select("a", "b").distinct()


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The similar ones of stored pairs; only texts that occur in them are moved."""
    named = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "candidates")
    return similar_pairs(pairs, materialize(rows_with(texts, named, "doc"), "candidate-texts"), words, percent)


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` of every document with ``n_shingles`` and ``component_id``.

    Documents are linked when their shingle sets share at least ``percent``
    percent of their union; ``component_id`` is the smallest key reachable over
    links.  A null or blank text has no shingles and is linked with nothing.
    ``key`` is a 64-bit integer; rows that repeat it are one document, which has
    the links of all its texts.  Rows without a key are linked with nothing.
    """
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    with temporary_results(docs.sparkSession):
        sets = "doc bigint, n_shingles bigint, total bigint, check bigint, parts array<int>"
        sets = materialize(texts.mapInPandas(_measured(words), sets), "shingle-sets")
        filled = sets.where("n_shingles > 0 and doc is not null")
        leaders = materialize(filled.groupBy(*_SET).agg(F.min("doc").alias("leader"), F.count(F.lit(1)).alias("n")), "leaders")
        total = filled.count()
        members = materialize(join_by_key(filled.drop("parts"), leaders, _SET, total), "members")
        merged = {(r["total"], r["check"]): r["leader"] for r in leaders.where(F.col("n") * FREQUENT > total).collect()}

        single = members.where("doc = leader").select("doc").distinct()
        prefixes = shared_prefixes(shingle_prefixes(texts, words, percent, merged), single)

        first = prefixes.groupBy("shingle").agg(F.min(F.struct("doc", "size", "left")).alias("first"))
        first = first.select("shingle", F.col("first.doc").alias("b"), F.col("first.size").alias("size_b"), F.col("first.left").alias("left_b"))
        nearest = (
            prefixes.join(first, "shingle")
            .where((F.col("doc") > F.col("b")) & _fits(percent, ("left", "size"), ("left_b", "size_b")))
            .groupBy(F.col("doc").alias("a"), "b")
            .agg(F.count(F.lit(1)).alias("agreed"))
            .groupBy("a")
            .agg(F.max_by("b", F.struct("agreed", -F.col("b"))).alias("b"))
        )
        nearest = materialize(_suffix_filter(nearest, filled, percent), "first-pairs")
        links = materialize(_verified(nearest, texts, words, percent), "first-links")
        groups = materialize(connected_components(links, "a", "b").withColumnRenamed("node", "doc"), "groups")

        rest = pairs_between_groups(prefixes, groups, percent).join(nearest, ["a", "b"], "left_anti")
        rest = materialize(_suffix_filter(rest, filled, percent), "other-pairs")
        links = links.union(_verified(rest, texts, words, percent))
        repeated = members.groupBy("doc").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("doc")
        links = links.union(members.join(repeated, "doc").select(F.col("doc").alias("a"), F.col("leader").alias("b")))
        groups = connected_components(links, "a", "b").select(F.col("node").alias("leader"), "component")

        found = members.join(groups, "leader", "left").select("doc", "n_shingles", F.coalesce("component", "leader").alias("component"))
        alone = sets.where("n_shingles = 0 or doc is null").select("doc", "n_shingles", F.col("doc").alias("component"))
        found = found.union(alone).select(F.col("doc").alias(key), "n_shingles", F.col("component").alias("component_id"))
        return materialize(found, "jaccard-groups", lasting=True)
