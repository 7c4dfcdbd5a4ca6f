"""Toxicity scores that see through disguised spelling.

A disguised word is treated as a clean one sent over a noisy channel that swaps
letters for look-alikes, repeats them or puts spaces and marks between them.
Every character opens its possible readings, which form a lattice; the Viterbi
path that is likeliest under a character model of the whole corpus restores the
word.  Ordinary words have a single path and pass unchanged.  Where more than
one cleaning makes sense (marks at the end, double letters), all of them count.

The restored words are scored by how much more often they, or their beginnings,
occur in toxic texts than in others.  Evidence is learned from a bounded sample
of labelled texts.  Only words whose counts chance cannot explain carry any, so
a word that happens to be in a few toxic texts convicts nobody.
"""

from __future__ import annotations

import functools
import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.ngrams import gram_buckets, letters
from salesmart.sources.scratch import materialize

#: Letters that a mark or digit may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou", "#": "aeiou",
}
#: Marks that may stand between the letters of a word without meaning.
FILLERS = " .-_*~"
MODEL_BITS = 18
PREFIXES = (4, 5, 6)
#: Least discounted log ratio of a word between toxic and other texts.
LEAST_EVIDENCE = 3.0
#: Least log-likelihood ratio statistic of a word: what chance gives to about one word in five million.
LEAST_SIGNIFICANCE = 27.0
#: Words whose evidence a worker remembers at a time.
REMEMBERED_WORDS = 500_000
_EDGES = " \t.,;:!?\"'()[]{}<>|*#%&$-_~/\\"
_SPACED = re.compile(r"(?<!\S)(?:\w[ .\-_*~]){2,}\w(?![^\s.,;:!?])")
#: Marks at the ends that never stand for a letter, and brackets, which rarely do there.
_PLAIN_EDGES = "".join(c for c in _EDGES if c not in LOOKALIKES or c == "(")
_DOUBLED = re.compile(r"(.)\1", re.DOTALL)
#: Numbers, amounts and dates: without a letter or further marks they are what they seem.
_NUMBER = re.compile(r"[$€#+]?\d[\d.,:/\-]*[$€%+!*]?")
#: Letters of a spelled-out word from which words are learned; any length is found.
LEARNED_LETTERS = 24
#: Runs of equal characters decoded at a time, and those that the next part repeats.
PART_RUNS = 240
SHARED_RUNS = 40
_SAMPLE_STEPS = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Counts of hashed character pairs and triples, word evidence, and the score of a text without any."""

    pairs: np.ndarray
    triples: np.ndarray
    evidence: dict[str, float]
    base: float


def _count_characters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals = {order: np.zeros(1 << MODEL_BITS, dtype=np.int64) for order in (2, 3)}
    for batch in batches:
        for text in batch["text"]:
            for codes in letters(text or ""):
                for order, counts in totals.items():
                    np.add.at(counts, gram_buckets(codes, order, MODEL_BITS), 1)
    for order, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"size": order, "bucket": used, "n": counts[used]})


def character_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Character pairs and triples of every text of the corpus, in tables of fixed size."""
    found = texts.mapInPandas(_count_characters, "size int, bucket int, n bigint")
    found = found.groupBy("size", "bucket").agg(F.sum("n").alias("n")).toPandas()
    tables = []
    for order in (2, 3):
        own = found[found["size"] == order]
        table = np.zeros(1 << MODEL_BITS, dtype=np.float32)
        table[own["bucket"].to_numpy()] = own["n"].to_numpy()
        tables.append(table)
    return tables[0], tables[1]


class Restorer:
    """Restores disguised words by the likeliest path through their lattice."""

    def __init__(self, pairs: np.ndarray, triples: np.ndarray):
        self.pairs, self.triples = pairs, triples
        self.known: dict[str, float] = {}
        self.cleaned: dict[str, set[str]] = {}

    def cost(self, triple: str) -> float:
        """Negative log probability of the third character after the first two."""
        found = self.known.get(triple)
        if found is None:
            codes = np.array([ord(c) for c in triple], dtype=np.uint32)
            both = float(self.triples[gram_buckets(codes, 3, MODEL_BITS)[0]])
            before = float(self.pairs[gram_buckets(codes[:2], 2, MODEL_BITS)[0]])
            found = self.known[triple] = -math.log((both + 0.1) / (before + 5.0))
        return found

    @staticmethod
    def readings(word: str, doubled: bool) -> list[tuple[str, ...]]:
        """The lattice: for every character, or run of equal ones, what it may stand for.

        A run stands for one letter or two, with ``doubled`` always for two.
        """
        lattice = []
        for run in re.finditer(r"(.)\1*", word, re.DOTALL):
            char, n = run.group(1), run.end() - run.start()
            choices = tuple(LOOKALIKES.get(char, char if char.isalpha() else ""))
            found = [c * k for c in choices for k in ((1,) if n == 1 else (2,) if doubled else (1, 2))]
            if char in FILLERS or not choices:
                found.append("")
            lattice.append(tuple(found))
        return lattice

    def restore(self, word: str, doubled: bool = False) -> list[str]:
        """The likeliest clean word, in parts if it is very long; of equally likely ones, the first in order."""
        lattice = self.readings(word, doubled)
        if all(len(choices) == 1 for choices in lattice):
            return ["".join(choices[0] for choices in lattice)]
        starts = range(0, max(1, len(lattice) - SHARED_RUNS), PART_RUNS - SHARED_RUNS)
        return [self._likeliest(lattice[start : start + PART_RUNS]).strip() for start in starts]

    def clean(self, word: str) -> set[str]:
        """What a word reads as with doubled letters taken as one or as two; remembered."""
        if word.isalpha() and not _DOUBLED.search(word):
            return {word}
        found = self.cleaned.get(word)
        if found is None:
            if len(self.cleaned) >= REMEMBERED_WORDS:
                self.cleaned.clear()
            found = self.cleaned[word] = {*self.restore(word), *self.restore(word, doubled=True)}
        return found

    def _likeliest(self, lattice: list[tuple[str, ...]]) -> str:
        paths = {"  ": (0.0, "")}
        for choices in [*lattice, (" ",)]:
            reached: dict[str, tuple[float, str]] = {}
            for context, (cost, text) in paths.items():
                for choice in choices:
                    # A character that is dropped must still pay, or everything would be.
                    total, last = cost + (0.0 if choice else 3.0), context
                    for char in choice:
                        total += self.cost(last + char)
                        last = last[1] + char
                    option = (total, text + choice)
                    if last not in reached or option < reached[last]:
                        reached[last] = option
            paths = reached
        return min(paths.values())[1]


class Evidence(dict):
    """Evidence of each word of a text as written, found on first use and remembered."""

    def __init__(self, restorer: Restorer, evidence: dict[str, float]):
        super().__init__()
        self.restorer, self.evidence = restorer, evidence
        # A longer stretch of letters only repeats what its beginnings give.
        self.longest = max([PREFIXES[-1] + 1, *map(len, evidence)])

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        known = self.evidence
        features = clean_features(word, self.restorer, self.longest)
        found = self[word] = max((known.get(f, 0.0) for f in features), default=0.0)
        return found


#: What a Python worker remembers between tasks, by the model that it belongs to.
_workers: dict[str, object] = {}


def _remembered(model: str, make: Callable[[], object]) -> object:
    if model not in _workers:
        _workers.clear()
        _workers[model] = make()
    return _workers[model]


def spelled_words(letters: str, longest: int) -> Iterator[str]:
    """Every stretch of letters spelled out one by one that may be a word, as any gap may be a word break.

    Repeated letters count once and stay together.
    """
    runs = [m.span() for m in re.finditer(r"(.)\1*", letters)]
    for i, (start, _) in enumerate(runs):
        for _, end in runs[i : i + longest]:
            if end - start > 1:
                yield letters[start:end]


def clean_words(word: str, restorer: Restorer, longest: int = LEARNED_LETTERS) -> set[str]:
    """The word without marks at its ends, and what it reads as when restored, with those marks and without."""
    if _SPACED.fullmatch(word):
        stretches = (w for w in spelled_words(word[::2], longest) if not _NUMBER.fullmatch(w))
        return {clean for w in stretches for clean in restorer.restore(w)}
    core = word.strip(_EDGES)
    found = {core}
    if not _NUMBER.fullmatch(word.strip(_PLAIN_EDGES)):
        for part in {core, word.strip(_PLAIN_EDGES)}:
            found |= restorer.clean(part)
    return found


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings (marked by a hyphen)."""
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) > n)] if word else []


def clean_features(word: str, restorer: Restorer, longest: int = LEARNED_LETTERS) -> set[str]:
    """Features of all clean readings of a word."""
    return {f for clean in clean_words(word, restorer, longest) for f in word_features(clean)}


def split_words(text: str) -> set[str]:
    """Distinct lower-case words of a text; letters spelled out one by one stay together."""
    lower = text.lower()
    words = set(lower.split())
    words.update(m.group(0) for m in _SPACED.finditer(lower))
    return words


def total_evidence(found: Iterable[float]) -> float:
    """Evidence of a text: its strongest word in full, each further one at a third of the last.

    Many words of weak evidence, as long texts have them, do not add up to a strong one.
    """
    total = 0.0
    for e in sorted(e for e in found if e):
        total = e + total / 3
    return total


def _feature_counts(tables: tuple[np.ndarray, np.ndarray], wanted: set[str] | None, model: str):
    def remember() -> Callable[[str], set[str]]:
        restorer = Restorer(*tables)
        return functools.lru_cache(REMEMBERED_WORDS // 5)(lambda word: clean_features(word, restorer))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features, totals = _remembered(model, remember), Counter()
        for batch in batches:
            for text in batch["text"]:
                found = {f for word in split_words(text) for f in features(word)}
                totals.update(found if wanted is None else found & wanted)
        if totals:
            yield pd.DataFrame({"feature": list(totals), "n": list(totals.values())})

    return count


def _significance(p: int, q: int, n_toxic: int, n_clean: int) -> float:
    """Log-likelihood ratio statistic of finding a word in ``p`` toxic and ``q`` other texts."""
    expected = (p + q) / (n_toxic + n_clean)
    return 2 * sum(n * math.log(n / (expected * whole)) for n, whole in ((p, n_toxic), (q, n_clean)) if n)


def _labelled_texts(corpus: DataFrame, labels: DataFrame, shares: dict[bool, float]) -> DataFrame:
    """``text`` and ``toxic`` of a part of each class, chosen by a hash of ``key``.

    Labels are drawn before they meet any text, so what is broadcast is as
    bounded as the sample, and texts are never shuffled.
    """
    drawn = F.pmod(F.xxhash64(F.lit("toxicity sample"), "key"), F.lit(_SAMPLE_STEPS))
    limit = {label: F.lit(int(_SAMPLE_STEPS * min(1.0, share))) for label, share in shares.items()}
    chosen = labels.where(drawn < F.when(F.col("toxic"), limit[True]).otherwise(limit[False]))
    return corpus.where(F.col("text").isNotNull()).join(F.broadcast(chosen), "key").select("text", "toxic")


def fit_toxicity(
    corpus: DataFrame, labelled: DataFrame, toxic: Column, rows_per_class: int = 6000, text: str = "text", key: str = "doc_id"
) -> ToxicityModel:
    """Learn characters from every text of ``corpus`` and words from about ``rows_per_class`` labelled ones a class.

    ``labelled`` names texts of ``corpus`` by ``key``; ``toxic`` is its label.
    Rows with a null text or label are ignored, repeated labels count once.
    Without both classes no word carries evidence, and every text gets the same
    low score.
    """
    texts = corpus.select(F.col(f"`{text}`").alias("text"), F.col(f"`{key}`").alias("key"))
    tables = character_counts(texts.select("text"))
    labels = labelled.select(F.col(f"`{key}`").alias("key"), toxic.alias("toxic")).dropna().distinct()
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(*tables, {}, -4.0)
    shares = {label: rows_per_class / total for label, total in totals.items()}
    sample = materialize(_labelled_texts(texts, labels, shares), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel(*tables, {}, -4.0)

    model = uuid.uuid4().hex

    def counted(label: bool, wanted: set[str] | None) -> DataFrame:
        chosen = sample.where(F.col("toxic") == label).select("text")
        found = chosen.mapInPandas(_feature_counts(tables, wanted, model), "feature string, n bigint")
        return found.groupBy("feature").agg(F.sum("n").alias("n"))

    in_toxic = {r["feature"]: r["n"] for r in counted(True, None).where("n > 2").collect()}
    in_clean = {r["feature"]: r["n"] for r in counted(False, set(in_toxic)).collect()}
    evidence = {}
    for feature, p in in_toxic.items():
        q = in_clean.get(feature, 0)
        ratio = math.log((p + 0.5) / (n_toxic + 1)) - math.log((q + 0.5) / (n_clean + 1))
        sure = ratio - math.sqrt(1 / (p + 0.5) + 1 / (q + 0.5))
        if sure >= LEAST_EVIDENCE and _significance(p, q, n_toxic, n_clean) >= LEAST_SIGNIFICANCE:
            evidence[feature] = sure
    share = totals[True] / (totals[True] + totals[False])
    return ToxicityModel(*tables, evidence, math.log((share + 0.001) / (1.001 - share)) - 1.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row of ``docs``.

    The score depends on the text alone; null, empty and blank texts get the
    score of a text without evidence.  Existing columns of those names are replaced.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        evidence = _remembered(name, lambda: Evidence(Restorer(known.pairs, known.triples), known.evidence))
        for texts in batches:
            totals = [total_evidence(map(evidence.__getitem__, split_words(t))) if t else 0.0 for t in texts]
            yield pd.Series([1 / (1 + math.exp(-min(known.base + total, 30.0))) for total in totals], dtype="float64")

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("score", "predicted")]
    scored = docs.withColumn("_score", score(F.col(f"`{text}`")))
    return scored.select(*kept, F.col("_score").alias("score"), (F.col("_score") >= threshold).cast("int").alias("predicted"))
