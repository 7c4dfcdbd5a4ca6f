"""Near-duplicate groups by fast similarity sketching, banding and exact verification.

Sketch.  Each shingle of a text is thrown into one of ``COORDINATES`` bins,
round after round with a new hash, and a bin keeps its first and then smallest
arrival.  After as many rounds as bins every still empty bin takes the smallest
hash of all shingles, so each coordinate is filled.  Two texts agree in a
coordinate with the probability of their similarity, and the number of
agreements is concentrated as with independent hashes, at far fewer hashes.

Bands.  Texts that agree in all ``BAND_ROWS`` coordinates of one of the bands
are candidates.  At similarity 0.8 a pair is missed by every band with
probability (1 - 0.8^6)^40, about 5 in a million.

Verification.  Links are confirmed on the full shingle sets.  Equal sets are
merged first.  Then each text is compared with the few band leaders it agrees
with most, which joins nearly every group without comparing all its pairs.
Texts whose bands still hold several groups are compared pair by pair where
they share one of their rarest shingles, which no sufficiently similar pair lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.joins import join_by_key, rows_with
from salesmart.llm.ngram_join import pairs_between_groups
from salesmart.llm.shingles import scramble, shingle_set, similar_pairs
from salesmart.sources.scratch import materialize, temporary_results

BANDS = 40
BAND_ROWS = 6
COORDINATES = BANDS * BAND_ROWS
#: Band leaders each text is compared with before single pairs.
LEADERS = 3
_LOW = np.uint64(0xFFFFFFFF)


def sketch(shingles: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """One 64-bit value per coordinate: the round of arrival above the hash of the shingle."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(size, empty, dtype=np.uint64)
    n = len(shingles)
    if not n:
        return out
    step = max(1, size // n)
    done = 0
    while done < size and (out == empty).any():
        rounds = np.arange(done, min(done + step, size), dtype=np.uint64)[:, None]
        thrown = scramble(shingles[None, :] + scramble(rounds + np.uint64(1))).ravel()
        bins = ((thrown >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        value = (np.broadcast_to(rounds, (len(rounds), n)).ravel() << np.uint64(32)) | (thrown & _LOW)
        np.minimum.at(out, bins.astype(np.int64), value)
        done += len(rounds)
    for bin_ in np.flatnonzero(out == empty):
        last = scramble(shingles + scramble(np.uint64(size + 1 + bin_)[None]))
        out[bin_] = (np.uint64(size + bin_) << np.uint64(32)) | (last.min() & _LOW)
    return out


def _band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One key per band, different between bands."""
    rows = coordinates.reshape(BANDS, BAND_ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(BAND_ROWS):
        key = scramble(key ^ rows[:, row]) + np.uint64(row)
    return key.astype(np.int64)


def _sketched(words: int):
    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], batch["text"]):
                shingles = shingle_set(text, words)
                total = int(shingles.sum(dtype=np.uint64).astype(np.int64))
                check = int(np.bitwise_xor.reduce(scramble(shingles)).astype(np.int64)) if len(shingles) else 0
                rows.append((doc, len(shingles), total, check, _band_keys(sketch(shingles)) if len(shingles) else None))
            yield pd.DataFrame(rows, columns=["doc", "n_shingles", "total", "check", "bands"])

    return sketches


def _rarest_shingles(open_texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The rarest shingles of each text, as many as a similar one may lack, and one more.

    ``left`` counts the shingles from that one on; those of a single text are left out.
    """

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shingles = [shingle_set(t, words).astype(np.int64) for t in batch["text"]]
            yield batch.drop(columns="text").assign(shingles=shingles)

    found = open_texts.select("doc", "n_shingles", "text").mapInPandas(sets, "doc bigint, n_shingles bigint, shingles array<bigint>")
    found = materialize(found, "open-sets").select("doc", "n_shingles", F.explode("shingles").alias("shingle"))
    frequency = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    rarest = Window.partitionBy("doc").orderBy(F.coalesce("texts", F.lit(1)), "shingle")
    needed = F.ceil(F.col("n_shingles") * F.lit(percent) / 100)
    return (
        found.join(frequency, "shingle", "left")
        .withColumn("place", F.row_number().over(rarest))
        .where((F.col("place") <= F.col("n_shingles") - needed + 1) & F.col("texts").isNotNull())
        .select("shingle", "doc", F.col("n_shingles").alias("size"), (F.col("n_shingles") - F.col("place") + 1).alias("left"))
    )


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``key`` of every document with ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the intersection of their shingle sets is at
    least ``percent`` percent of the union; ``component_id`` is the smallest
    key reachable over links, and ``kept`` marks that document.  A null or
    blank text has no shingles and is linked with nothing.  ``key`` is a
    64-bit integer that identifies a document; rows that repeat it are taken
    as copies of one document.
    """
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    with temporary_results(docs.sparkSession):
        found = materialize(_grouped(texts, words, percent), "near-duplicate-groups", lasting=True)
    component = F.coalesce("component", "leader", "doc")
    return found.select(
        F.col("doc").alias(key), "n_shingles", component.alias("component_id"), (F.col("doc") == component).alias("kept")
    )


def _grouped(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc``, ``n_shingles``, ``leader`` of equal sets and ``component`` of linked ones."""
    sketches = materialize(
        texts.mapInPandas(
            _sketched(words), "doc bigint, n_shingles bigint, total bigint, check bigint, bands array<bigint>"
        ),
        "sketches",
    )
    same_set = ["n_shingles", "total", "check"]
    sets = sketches.drop("bands")
    filled = sets.where("n_shingles > 0")
    leaders = materialize(filled.groupBy(*same_set).agg(F.min("doc").alias("leader"), F.count(F.lit(1)).alias("n")), "leaders")
    blank = sets.where("n_shingles = 0").withColumn("leader", F.lit(None).cast("long"))
    members = join_by_key(filled, leaders, same_set, filled.count()).unionByName(blank)
    members = materialize(members, "set-leaders")

    # Band keys of one text per distinct set; keys that only one text has are dropped.
    single = members.where("doc = leader").select("doc").distinct()
    banded = sketches.join(single, "doc", "left_semi").select("doc", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    banded = materialize(banded.join(shared.drop("last"), "band"), "bands")
    texts = materialize(rows_with(texts, materialize(banded.select("doc").distinct(), "candidates"), "doc"), "candidate-texts")

    most = Window.partitionBy("a").orderBy(F.desc("agreed"), "b")
    best = (
        banded.where("doc > first")
        .groupBy(F.col("doc").alias("a"), F.col("first").alias("b"))
        .agg(F.count(F.lit(1)).alias("agreed"))
        .withColumn("place", F.row_number().over(most))
        .where(F.col("place") <= LEADERS)
        .select("a", "b")
    )
    best = materialize(best, "leader-pairs")
    links = materialize(similar_pairs(best, texts, words, percent), "leader-links")

    groups = materialize(connected_components(links, "a", "b"), "groups").withColumnRenamed("node", "doc")
    placed = banded.join(groups, "doc", "left").select(
        "band", "doc", "n_shingles", F.coalesce("component", "doc").alias("component")
    )
    divided = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_docs = placed.join(divided.where("low < high").select("band"), "band").select("doc", "n_shingles").distinct()
    prefixes = materialize(_rarest_shingles(texts.join(open_docs, "doc"), words, percent), "rare-shingles")
    rest = pairs_between_groups(prefixes, groups, percent).join(best, ["a", "b"], "left_anti")
    more = materialize(similar_pairs(materialize(rest, "rest-pairs"), texts, words, percent), "rest-links")
    groups = connected_components(links.union(more), "a", "b")

    return members.join(groups.select(F.col("node").alias("leader"), "component"), "leader", "left")
