"""Mix sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

1. Every source gets a target: its share of all words by weight, at most
   ``MAX_REPEATS`` times what it has; what a full source cannot take is shared
   among the others by weight.
2. All words are cut into blocks of equal size.  Blocks go to sources one by
   one to the highest quotient ``target / (2 * blocks so far + 1)``.
3. A source is spread over shards of bounded size and its blocks over these
   shards, again by highest quotients.
4. In each shard the documents lie one after the other in a seeded order.  The
   shard's blocks are taken from the start of that line, round and round, so
   repeats are spread evenly.

Everything runs on DataFrame functions.  Global orders exist only over the
sources and shards, never over documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.scratch import materialize

WORD_GAPS = r"[\x20\x09-\x0D]+"
MAX_REPEATS = 3
BLOCK_WORDS = 64
#: Documents of a source that one shard holds, about.
SHARD_DOCS = 20_000
_ADDED = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for a null text."""
    words = F.size(F.array_remove(F.split(text, WORD_GAPS), ""))
    return F.when(text.isNull(), F.lit(0)).otherwise(words).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """One row per source (``_source``, ``source_size``, ``_docs``) with its ``target`` in words.

    Sources in code point order, null last, take the weights in turn.  The
    level at which full sources stop is found with running sums over the
    sources, ordered by how soon they fill up.
    """
    per_source = sizes.groupBy("_source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    ordered = Window.orderBy(F.col("_source").isNull(), F.col("_source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("_rank"), F.lit(len(weights))) + 1)
    ranked = per_source.withColumn("_rank", (F.row_number().over(ordered) - 1).cast("int")).withColumn("_w", weight)
    cap = F.lit(float(MAX_REPEATS)) * F.col("source_size")
    soonest = Window.orderBy("_full_at", "_rank")
    everything = Window.partitionBy(F.lit(0))
    levels = (
        ranked.withColumn("_full_at", cap / F.col("_w"))
        .withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_capped", F.coalesce(F.sum(cap).over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_open", F.sum("_w").over(soonest.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", (F.col("_total") - F.col("_capped")) / F.col("_open"))
        .withColumn("_common", F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everything))
    )
    open_target = F.col("_common")["_level"] * F.col("_w")
    is_open = F.col("_full_at") >= F.col("_common")["_full_at"]
    return levels.select(
        "_source", "source_size", "_docs", F.when(is_open, F.least(open_target, cap)).otherwise(cap).alias("target")
    )


def sainte_lague(parties: DataFrame, votes: str, seats: Column, within: list[str], out: str) -> DataFrame:
    """Add ``out``: how many of ``seats`` each party gets by highest quotients.

    ``within`` names the columns of separate elections.  Seat ``j`` of a party
    goes at the divisor ``(j + 1/2) / fair share``.  With ``n`` parties and
    ``N`` seats the last seat goes within ``n / N`` of 1, so only the seats in
    that range, about three per party, are ranked; the earlier ones are certain.
    """
    election = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    quotas = (
        parties.withColumn("_seats", seats.cast("double"))
        .withColumn("_all_votes", F.sum(F.col(votes).cast("double")).over(election))
        .withColumn("_fair", F.when(F.col("_all_votes") > 0, F.col(votes) * F.col("_seats") / F.col("_all_votes")).otherwise(0.0))
        .withColumn("_slack", F.count(F.lit(1)).over(election) / F.greatest(F.col("_seats"), F.lit(1.0)))
        .withColumn("_certain", F.greatest(F.ceil(F.col("_fair") * (1 - F.col("_slack")) - 0.5), F.lit(0)).cast("long"))
        .withColumn("_possible", F.greatest(F.ceil(F.col("_fair") * (1 + F.col("_slack")) + 0.5), F.col("_certain")).cast("long"))
        .withColumn("_left", F.col("_seats") - F.sum("_certain").over(election))
        .withColumn("_party", F.xxhash64(*[F.col(f"`{c}`") for c in parties.columns]))
    )
    open_seats = quotas.where((F.col("_fair") > 0) & (F.col("_possible") > F.col("_certain"))).select(
        "*", F.explode(F.sequence(F.col("_certain"), F.col("_possible") - 1)).alias("_seat")
    )
    first = (Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))).orderBy(
        (F.col("_seat") + 0.5) / F.col("_fair"), "_party", "_seat"
    )
    won = (
        open_seats.withColumn("_place", F.row_number().over(first))
        .where(F.col("_place") <= F.col("_left"))
        .groupBy("_party")
        .agg(F.count(F.lit(1)).alias("_won"))
    )
    return quotas.join(won, "_party", "left").select(
        *[F.col(f"`{c}`") for c in parties.columns], (F.col("_certain") + F.coalesce(F.col("_won"), F.lit(0))).alias(out)
    )


def _taken(size: Column, start: Column, line: Column, words: Column) -> Column:
    """Words of a document that lies at ``start`` of a shard's line when ``words`` are taken round and round."""
    rounds = F.floor(words / line)
    rest = words - rounds * line
    return rounds * size + F.greatest(F.lit(0), F.least(size, rest - start))


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    seed: int = 42,
) -> DataFrame:
    """``key`` of every document with ``size``, ``source_size``, ``target`` and ``taken`` (words).

    ``taken`` counts repeats and is at most ``MAX_REPEATS`` times ``size``.
    Empty and null texts have size 0 and are never taken.  A null source is a
    source of its own.  Repeated rows count once each.  The result depends on
    the rows and ``seed`` alone.
    """
    sizes = materialize(
        docs.select(F.col(f"`{key}`").alias("_key"), F.col(f"`{source}`").alias("_source"), word_count(F.col(f"`{text}`")).alias("size")),
        "mix-sizes",
    )
    targets = materialize(source_targets(sizes, weights), "mix-targets")
    blocks = F.ceil(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK_WORDS)
    quotas = sainte_lague(targets.where("target > 0"), "target", blocks, [], "_blocks")
    # The hash of a document decides its shard; a source has as many as its size asks for.
    shards = F.greatest(F.ceil(F.col("_docs") / SHARD_DOCS), F.lit(1))
    known = materialize(quotas.withColumn("_shards", shards), "mix-quotas")
    other = known.select(F.col("_source").alias("_s"), "source_size", "target", "_blocks", "_shards")
    place = F.xxhash64(F.lit(seed), "_key", "size")
    lined = sizes.join(other, F.col("_source").eqNullSafe(F.col("_s")), "left").select(
        "_key", "_source", "size", "source_size", "target", "_blocks", place.alias("_place"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "_key", "size"), F.col("_shards")).alias("_shard"),
    )
    per_shard = lined.where("size > 0").groupBy("_source", "_shard").agg(F.sum("size").alias("_line"), F.first("_blocks").alias("_blocks"))
    shard_quotas = materialize(sainte_lague(per_shard, "_line", F.col("_blocks"), ["_source"], "_shard_blocks"), "mix-shards")
    shard_quotas = shard_quotas.select(
        F.col("_source").alias("_s"), F.col("_shard").alias("_h"), "_line",
        F.least(F.col("_shard_blocks") * BLOCK_WORDS, F.col("_line") * MAX_REPEATS).alias("_words"),
    )
    line = Window.partitionBy("_source", "_shard").orderBy("_place", "_key", "size")
    before = F.coalesce(F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    joined = lined.withColumn("_start", before).join(
        shard_quotas, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_h")), "left"
    )
    taken = F.when(F.col("_line") > 0, _taken(F.col("size"), F.col("_start"), F.col("_line"), F.col("_words")))
    return joined.select(
        F.col("_key").alias(key),
        "size",
        F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.coalesce(taken, F.lit(0)).cast("long").alias("taken"),
    )
