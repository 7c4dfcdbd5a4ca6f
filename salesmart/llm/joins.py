"""Joins in which a few keys hold most rows, and joins that pick a few large rows out of many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sources.scratch import materialize

#: Keys with more than one in so many rows count as frequent, so there are fewer of them than this.
FREQUENT = 1000
#: Bits of a key filter: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26


def join_by_key(rows: DataFrame, lookup: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Each of the ``total`` rows with the single ``lookup`` row of its ``keys``; rows without one go.

    ``lookup`` says in ``n`` how many rows have the key.  Frequent keys, fewer
    than ``FREQUENT`` whatever the size, are broadcast, so no task gathers
    their rows; the others meet by a shuffle.  ``rows`` is read twice.
    """
    is_frequent = F.col("n") * FREQUENT > total
    frequent = F.broadcast(lookup.where(is_frequent).drop("n"))
    others = rows.join(frequent.select(*keys), keys, "left_anti")
    return rows.join(frequent, keys).unionByName(others.join(lookup.where(~is_frequent).drop("n"), keys))


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1


def _flagged(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_maybe``: false only if ``keys`` surely lacks the row's key."""
    slots = keys.select(_slot(key).alias("slot"))
    bits = slots.groupBy(F.bitmap_bucket_number("slot").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))
    bits = F.broadcast(materialize(bits, "key-filter"))
    place = F.bitmap_bit_position(_slot(key))
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(_byte, cast(_place % 8 AS int)) & 1") == 1
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(_slot(key))).join(bits, "_bucket", "left")
    found = found.withColumn("_byte", byte).withColumn("_place", place).withColumn("_maybe", F.coalesce(is_set, F.lit(False)))
    return found.select(*[F.col(f"`{c}`") for c in rows.columns], "_maybe")


def rows_with(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``.

    A filter of fixed size leaves most others behind before anything is moved.
    """
    return _flagged(rows, keys, key).where("_maybe").drop("_maybe").join(keys.select(key), key, "left_semi").select(*rows.columns)


def rows_without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is null or not in ``keys``; only those that may be in it are moved."""
    flagged = _flagged(rows, keys, key)
    checked = flagged.where("_maybe").join(keys.select(key), key, "left_anti")
    return flagged.where("not _maybe").unionByName(checked).select(*rows.columns)


def with_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``rows`` with the other columns of ``lookup``, null where it lacks the ``key``; only rows that may find one are moved."""
    flagged = _flagged(rows, lookup, key)
    found = flagged.where("_maybe").drop("_maybe").join(lookup, key, "left")
    return flagged.where("not _maybe").drop("_maybe").unionByName(found, allowMissingColumns=True)
