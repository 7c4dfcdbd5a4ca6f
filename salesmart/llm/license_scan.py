"""Find license notices, file headers and license texts in documents, whole or slightly changed.

Short word sequences of the notices are thinned by winnowing: of every few in a
row the smallest hash stays.  Their length and thinning follow from how many
words of a notice may differ, so the longest run of words that must then be
unchanged always keeps one.  They form an inverted index.  Where a document hits
it, the notice is aligned with the words around the hit, which allows for words
that were added, left out or replaced, and gives the covered part and the span.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import permutations, repeat
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short notices by which works name their license.  Those without a version also stand for versions not listed.
NOTICES = {
    "agpl": "This work is licensed under the GNU Affero General Public License.",
    "agpl-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "all-rights-reserved": "All rights reserved.",
    "apache": "Licensed under the Apache License.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "cc-by": "Licensed under CC BY.",
    "cc-by-4.0": "Licensed under CC BY 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-nc-nd": "Licensed under CC BY-NC-ND.",
    "cc-by-nc-nd-4.0": "Licensed under CC BY-NC-ND 4.0.",
    "cc-by-nc-sa": "Licensed under CC BY-NC-SA.",
    "cc-by-nc-sa-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "cc-by-nd": "Licensed under CC BY-ND.",
    "cc-by-nd-4.0": "Licensed under CC BY-ND 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "gpl": "This work is licensed under the GNU General Public License.",
    "gpl-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "lgpl": "This work is licensed under the GNU Lesser General Public License.",
    "lgpl-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "mit": "Released under the MIT License.",
    "mpl": "This work is licensed under the Mozilla Public License.",
    "mpl-2.0": "This work is licensed under the Mozilla Public License, version 2.0.",
}
#: Words that tell a license from others where its short name does not spell them out.
SPELLED = {"agpl": "affero", "gpl": "general", "lgpl": "lesser", "mpl": "mozilla"}
#: Texts and standard file headers of common licenses, ``<license>.txt`` and ``<license>.header.txt``.
LICENSE_TEXTS = Path(__file__).with_name("licenses")
#: Longest word sequence of the index.
GRAM = 3
#: Words that may be added to a notice, if more than the words that may be missing.
ADDED = 3
_WORD = re.compile(r"\w+")
_VERSION = re.compile(r"-(\d+)\.(\d+)$")


def read_notices(folder: str | Path = LICENSE_TEXTS) -> list[tuple[str, str]]:
    """License and text of every short notice, and of every file in ``folder``."""
    files = sorted(Path(folder).glob("*.txt"))
    return [*NOTICES.items(), *((f.name.removesuffix(".txt").removesuffix(".header"), f.read_text("utf-8")) for f in files)]


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _family(license: str) -> str:
    return _VERSION.sub("", license)


def _holds(words: list, run: list) -> bool:
    """Whether ``run`` stands in ``words`` without a gap."""
    return any(words[i : i + len(run)] == run for i in range(len(words) - len(run) + 1))


def naming_words(license: str, words: list[str]) -> tuple[set[str], list[str]]:
    """Words and version number of a license that its notice contains, and that every match must therefore have."""
    family = _family(license)
    named = {w for w in (*_words(family), SPELLED.get(family, "")) if w.isalpha() and w in words}
    version = _VERSION.search(license)
    spellings = [list(version.groups()), [version[1]]] if version else []
    return named, next((v for v in spellings if _holds(words, v)), [])


def winnow(hashes: list[int], window: int) -> set[int]:
    """Positions of the smallest hash (the last of equal ones) in every run of ``window``."""
    kept = set()
    for start in range(max(1, len(hashes) - window + 1)):
        stretch = hashes[start : start + window]
        if stretch:
            low = min(stretch)
            kept.add(start + max(i for i, h in enumerate(stretch) if h == low))
    return kept


class Notice:
    """A notice as word numbers, and how far a passage may differ from it."""

    def __init__(self, license: str, codes: list[int], named: set[int], version: list[int], least: float):
        self.license, self.codes, self.named, self.version = license, codes, named, version
        #: Words that would make it the notice of another license.
        self.foreign: set[int] = set()
        n = len(codes)
        self.needed = max(1, math.ceil(least * n - 1e-9))
        missing = n - self.needed
        #: A notice too short to miss a word must stand as it is.
        self.added = max(ADDED, missing) if missing else 0
        unchanged = math.ceil(self.needed / (missing + 1))
        self.gram = min(GRAM, unchanged)
        self.window = unchanged - self.gram + 1
        self.forward, self.backward = defaultdict(int), defaultdict(int)
        for i, code in enumerate(codes):
            self.forward[code] |= 1 << i
            self.backward[code] |= 1 << (n - 1 - i)

    def names(self, words: list[int]) -> bool:
        """Whether a matched passage names this license and version, and no other license."""
        return self.named.issubset(words) and self.foreign.isdisjoint(words) and _holds(words, self.version)

    def align(self, words: list[int]) -> tuple[int, int, int]:
        """Notice words found in order in ``words``, and the first and last of them (the earliest end, then the tightest span)."""
        n, end = longest_common(self.forward, len(self.codes), words)
        _, back = longest_common(self.backward, len(self.codes), words[end::-1])
        return n, end - back, end


def longest_common(places: Mapping[int, int], size: int, words: Iterable[int]) -> tuple[int, int]:
    """Length of the longest common subsequence, and the first word at which it is reached.

    ``places`` has the positions of each word among ``size`` as bits, so one
    addition of whole numbers stands for a row of the usual table.
    """
    full = left = (1 << size) - 1
    best, end = 0, -1
    for i, word in enumerate(words):
        if word in places:
            hit = left & places[word]
            left = ((left + hit) | (left - hit)) & full
            if size - left.bit_count() > best:
                best, end = best + 1, i
    return best, end


class NoticeIndex:
    """Inverted index from winnowed word sequences to notices and positions."""

    def __init__(self, notices: Iterable[tuple[str, str]], least: float):
        split = [(name, _words(text)) for name, text in notices]
        if empty := [name for name, words in split if not words]:
            raise ValueError(f"notices without words: {empty}")
        self.ids = {w: i for i, w in enumerate(sorted({w for _, words in split for w in words}), start=1)}
        self.notices = []
        #: By length of the sequences: their places, and all of them in order.
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for name, words in split:
            # What a notice calls its license must be there: "the MIT License" with another name is another license.
            named, version = naming_words(name, words)
            notice = Notice(name, [self.ids[w] for w in words], {self.ids[w] for w in named}, [self.ids[w] for w in version], least)
            grams = self.grams(np.array(notice.codes), notice.gram)
            scrambled = [(int(g) * 2654435761) % (1 << 32) for g in grams]
            for position in winnow(scrambled, notice.window):
                self.places[notice.gram][int(grams[position])].append((len(self.notices), position))
            self.notices.append(notice)
        spelled = [{self.ids[w] for w in words if w.isalpha()} for _, words in split]
        for (one, words), (other, more) in permutations(zip(self.notices, spelled), 2):
            if words < more and len(more) == len(words) + 1 and _family(one.license) != _family(other.license):
                one.foreign |= more - words
        self.places = {size: dict(places) for size, places in self.places.items()}
        self.keys = {size: np.array(sorted(places), dtype=np.int64) for size, places in self.places.items()}
        self.member = np.zeros((len(self.notices), len(self.ids) + 1), dtype=bool)
        for i, notice in enumerate(self.notices):
            self.member[i, notice.codes] = True

    def grams(self, codes: np.ndarray, length: int) -> np.ndarray:
        n, size = len(codes) - length + 1, len(self.ids) + 1
        out = np.zeros(max(n, 0), dtype=np.int64)
        for offset in range(length if n > 0 else 0):
            out = out * size + codes[offset : offset + n]
        return out

    def starts(self, codes: np.ndarray) -> dict[int, set[int]]:
        """Where each notice would start, going by the hits of the index."""
        found = defaultdict(set)
        for length, places in self.places.items():
            grams = self.grams(codes, length)
            keys = self.keys[length]
            for at in np.flatnonzero(keys[np.minimum(np.searchsorted(keys, grams), len(keys) - 1)] == grams):
                for notice, position in places[int(grams[at])]:
                    if self.notices[notice].needed <= len(codes):
                        found[notice].add(int(at) - position)
        return found

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """Notices in ``text``: license, covered part, first and last matched word (from 0), in order."""
        codes = np.fromiter(map(self.ids.get, _words(text), repeat(0)), dtype=np.int64)
        found = set()
        for i, starts in self.starts(codes).items():
            notice, done = self.notices[i], None
            for start in sorted(starts):
                # Hits of one passage differ by the words added or left out before them.
                if done is not None and start <= done:
                    continue
                done = start + notice.added
                low = max(0, start - notice.added)
                part = codes[low : max(0, done + len(notice.codes) + notice.added)]
                if np.count_nonzero(self.member[i, part]) < notice.needed:
                    continue
                n, first, last = notice.align(part.tolist())
                if n >= notice.needed and notice.names(part[first : last + 1].tolist()):
                    found.add((n, notice.license, n / len(notice.codes), low + first, low + last))
        return self._distinct(found)

    @staticmethod
    def _distinct(found: Iterable[tuple[int, str, float, int, int]]) -> list[tuple[str, float, int, int]]:
        """Where matches overlap, the one with most matched words stays, then the best covered."""
        kept: list[tuple[str, float, int, int]] = []
        for _, *match in sorted(found, key=lambda m: (-m[0], -m[2], m[1], m[3])):
            if all(match[3] < other[2] or match[2] > other[3] for other in kept):
                kept.append(tuple(match))
        return sorted(kept, key=lambda m: m[2])


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] | Iterable[tuple[str, str]] | None = None,
    least: float = 0.8,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """One row per notice found: ``key``, ``license``, ``coverage``, ``first_word`` and ``last_word``.

    ``notices`` are pairs of license and text, any number per license; without
    them, those of ``read_notices``.  ``coverage`` is the part of the notice's
    words found in order, at least ``least``; positions count the words of the
    text from 0.  The license's name and version must stand in the passage as far
    as the notice has them, and no word that makes it another license ("Lesser").
    A version without a notice of its own is reported without a version.  Case
    and punctuation do not matter.  Null and empty texts have no rows.
    """
    pairs = read_notices() if notices is None else notices.items() if isinstance(notices, Mapping) else notices
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(pairs, least))

    @F.pandas_udf("array<struct<license:string,coverage:double,first_word:int,last_word:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        names = ("license", "coverage", "first_word", "last_word")
        return pd.Series([[dict(zip(names, m)) for m in index.value.find(t)] if t else [] for t in texts])

    found = docs.select(F.col(f"`{key}`").alias(key), scan(F.col(f"`{text}`")).alias("_found"))
    return found.select(key, F.inline("_found"))
