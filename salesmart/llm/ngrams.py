"""Hashed character n-grams of whole texts, computed with numpy inside Spark tasks.

Letters are lower-cased and every run of other characters counts as one space,
so a text without a letter has no n-grams at all.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

SPACE = 32
#: Characters handled at a time, so that memory stays bounded on very long texts.
SLICE_CHARS = 1 << 20
_MULTIPLIER = np.uint32(0x9E3779B1)


@functools.cache
def _folded() -> np.ndarray:
    """Lower-case code point of each letter, and ``SPACE`` for every other character."""
    table = np.full(0x110000, SPACE, dtype=np.uint32)
    for code in range(0x32000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def letters(text: str) -> Iterator[np.ndarray]:
    """Folded code points of ``text`` in slices, each with one space at either end."""
    table = _folded()
    for start in range(0, len(text), SLICE_CHARS):
        piece = text[start : start + SLICE_CHARS].encode("utf-32-le", "surrogatepass")
        codes = table[np.frombuffer(piece, dtype=np.uint32)]
        codes = np.concatenate(([np.uint32(SPACE)], codes, [np.uint32(SPACE)]))
        keep = codes != SPACE
        keep[1:] |= codes[:-1] != SPACE
        keep[0] = True
        codes = codes[keep]
        if len(codes) > 1:
            yield codes


def gram_buckets(codes: np.ndarray, order: int, bits: int) -> np.ndarray:
    """Bucket in ``[0, 2**bits)`` of every n-gram of ``order`` characters."""
    n = len(codes) - order + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint32)
    mixed = np.full(n, order, dtype=np.uint32)
    for offset in range(order):
        mixed = (mixed ^ codes[offset : offset + n]) * _MULTIPLIER
        mixed ^= mixed >> np.uint32(15)
    return mixed >> np.uint32(32 - bits)
