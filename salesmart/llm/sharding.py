"""Reproducible shuffle of a corpus into shards by a Feistel permutation.

Rows are numbered 0 to N-1 in key order.  A keyed Feistel network permutes the
numbers below the next power of four; cycle walking (applying it again while
the result is N or more) restricts it to a permutation of 0 to N-1.  The place
``p`` of a row then gives shard ``p mod shards`` and slot ``p div shards``:
shard sizes differ by one row at most, slots have no gap, and the place of any
row can be computed, or traced back, from its number and the seed alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import assign_surrogate_keys

ROUNDS = 6
#: Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 16


def _half_bits(n: int) -> int:
    """Bits of one half: the network permutes ``4 ** bits`` numbers, at least ``n``."""
    return max(1, (max(n - 1, 1).bit_length() + 1) // 2)


def _round_keys(seed: int) -> list[int]:
    return [int(k) for k in np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)]


def _scramble(half: np.ndarray, key: int, mask: np.uint64) -> np.ndarray:
    x = (half + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(32))) & mask


def permute(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Place of each number of ``[0, n)`` in the shuffled order, or back with ``inverse``."""
    bits = np.uint64(_half_bits(n))
    mask = np.uint64((1 << int(bits)) - 1)
    keys = _round_keys(seed)
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> bits, out[walking] & mask
        if inverse:
            for key in reversed(keys):
                left, right = right ^ _scramble(left, key, mask), left
        else:
            for key in keys:
                left, right = right, left ^ _scramble(right, key, mask)
        out[walking] = (left << bits) | right
        walking &= out >= np.uint64(n)
    return out.astype(np.int64)


def shard_documents(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id", seed: int = 42) -> DataFrame:
    """``key`` of every row with ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes (0 for null) plus ``ROW_OVERHEAD``;
    ``text_crc32`` is null for a null text.  The law is ``rows``: shard sizes
    differ by one row at most, so another number of shards moves rows freely
    and ``grown_shard`` is null.  Rows with equal keys are ordered by text;
    fully equal rows are interchangeable.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    body = F.col(f"`{text}`")
    rows = docs.select(
        F.col(f"`{key}`").alias(key),
        (F.coalesce(F.octet_length(body), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
    )
    numbered = assign_surrogate_keys(rows, [key, "text_crc32", "size"], "_number", start_after=-1)
    n = numbered.count()

    @F.pandas_udf("bigint")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    placed = numbered.withColumn("_place", place("_number"))
    return placed.select(
        key,
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
