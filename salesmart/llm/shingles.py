"""Word shingles of whole texts as 64-bit hashes, computed with numpy inside Spark tasks.

Words are runs of bytes other than ASCII white space (space and 0x09 to 0x0D);
only A to Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes hashed at a time; longer texts are cut at white space.
SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LETTERS = scramble((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)
_LETTERS[_BLANK] = 0


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as many as texts have needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << max(12, (n - 1).bit_length())
            self.up, self.down = _powers(int(_ODD), size), _powers(pow(int(_ODD), -1, 1 << 64), size)
        return self.up[:n], self.down


_POWERS = _Powers()


def _slices(data: bytes) -> list[bytes]:
    out, start = [], 0
    while len(data) - start > SLICE_BYTES:
        end = start + SLICE_BYTES
        while end < len(data) and not _BLANK[data[end]]:
            end += 1
        out.append(data[start:end])
        start = end
    out.append(data[start:])
    return out


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    found = []
    for data in _slices(text.encode("utf-8", "surrogatepass").lower()):
        codes = np.frombuffer(data, dtype=np.uint8)
        inside = ~_BLANK[codes]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        starts = np.flatnonzero(begins)
        if len(starts):
            up, down = _POWERS.upto(len(codes))
            found.append(scramble(np.add.reduceat(_LETTERS[codes] * up, starts) * down[starts]))
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    hashed = word_hashes(text) if text else np.empty(0, dtype=np.uint64)
    if not len(hashed):
        return hashed
    width = min(words, len(hashed))
    n = len(hashed) - width + 1
    mixed = np.full(n, width, dtype=np.uint64)
    for offset in range(width):
        mixed = (mixed + hashed[offset : offset + n]) * _ODD
        mixed ^= mixed >> np.uint64(32)
    return np.unique(scramble(mixed))


def similar_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of ``doc`` whose full shingle sets share ``percent`` percent of their union."""

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, last_set = None, None
        for batch in batches:
            keep = np.zeros(len(batch), dtype=bool)
            for i, (b, text_a, text_b) in enumerate(zip(batch["b"], batch["text_a"], batch["text_b"])):
                if b != last:
                    last, last_set = b, shingle_set(text_b, words)
                own = shingle_set(text_a, words)
                both = len(np.intersect1d(own, last_set, assume_unique=True))
                keep[i] = 100 * both >= percent * (len(own) + len(last_set) - both)
            yield batch.loc[keep, ["a", "b"]]

    first = texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").mapInPandas(similar, "a bigint, b bigint")
