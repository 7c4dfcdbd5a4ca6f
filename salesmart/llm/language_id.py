"""Language identification with error-correcting output codes.

Every language owns a codeword of bits.  For each bit a binary n-gram
classifier weighs the languages whose bit is 1 against the others; a text's
language is the one whose codeword has the smallest total logistic loss over
the predicted bits.  Wrong single bits are corrected by the distance between
codewords, and two codewords at nearly equal loss mark the text as ambiguous.

Classifiers are naive Bayes log ratios of hashed character n-grams.  They are
fitted on a bounded sample of labelled texts (``rows_per_language``); counting
happens in Spark and only one number per language and bucket reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.ngrams import gram_buckets, letters

UNDETERMINED = "und"
ORDERS = (2, 3, 4)
BITS = 15
#: Overlapping n-grams repeat evidence; each counts for this part of its log ratio.
EVIDENCE = 0.25
#: Smallest lead of the best language over the second, as a share of probability.
AMBIGUITY_LEAD = 0.5
_SAMPLE_STEPS = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, their codewords (+1/-1) and one weight per bucket and bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray


def codewords(n_languages: int, seed: int = 7) -> np.ndarray:
    """Codewords of +1/-1, one row per language.

    Up to six languages get every way to split them in two (an exhaustive
    code).  More get random balanced splits, the best of 50 draws by smallest
    distance between two codewords.
    """
    if n_languages <= 6:
        splits = range(1, 2 ** max(n_languages - 1, 0))
        rows = [[1 if (split >> k) & 1 else -1 for split in splits] for k in range(n_languages)]
        return np.array(rows, dtype=np.float32).reshape(n_languages, len(splits))
    rng = np.random.default_rng(seed)
    length = int(np.ceil(10 * np.log2(n_languages)))
    half = np.arange(n_languages) < n_languages // 2

    def draw() -> np.ndarray:
        return np.stack([np.where(rng.permutation(half), 1, -1) for _ in range(length)], axis=1)

    def closest(code: np.ndarray) -> int:
        agreement = code @ code.T
        np.fill_diagonal(agreement, -length)
        return -int(agreement.max())

    return max((draw() for _ in range(50)), key=closest).astype(np.float32)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            counts = totals.setdefault(lang, np.zeros(1 << BITS, dtype=np.int64))
            for codes in letters(text):
                for order in ORDERS:
                    counts += np.bincount(gram_buckets(codes, order, BITS), minlength=1 << BITS)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})


def fit_languages(
    labelled: DataFrame, rows_per_language: int = 3000, text: str = "text", lang: str = "lang", key: str = "doc_id"
) -> LanguageModel:
    """Learn every language of ``labelled`` from about ``rows_per_language`` rows each.

    Rows are chosen by a hash of ``key``, so reruns take the same ones.  Rows
    with a null text or language are ignored; without labelled rows the model
    knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key"))
    rows = rows.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = rows.groupBy("lang").count()
    share = F.lit(float(rows_per_language * _SAMPLE_STEPS)) / F.col("count")
    shares = {r["lang"]: float(r["share"]) for r in counts.select("lang", share.alias("share")).collect()}
    if not shares:
        return LanguageModel((), np.zeros((0, 0), np.float32), np.zeros((1 << BITS, 0), np.float32))
    drawn = F.pmod(F.xxhash64(F.lit("language sample"), "key"), F.lit(_SAMPLE_STEPS))
    limit = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    grams = (
        rows.where(drawn < limit)
        .select("text", "lang")
        .mapInPandas(_count_grams, "lang string, bucket int, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(grams["lang"].unique()))
    table = np.zeros((len(languages), 1 << BITS))
    for k, language in enumerate(languages):
        own = grams[grams["lang"] == language]
        table[k, own["bucket"].to_numpy()] = own["n"].to_numpy()
    background = (table.sum(axis=0) + 1) / (table.sum() + (1 << BITS))
    smoothing = 200.0
    likely = (table + smoothing * background) / (table.sum(axis=1, keepdims=True) + smoothing)
    code = codewords(len(languages))
    weights = np.zeros((1 << BITS, code.shape[1]), dtype=np.float32)
    for bit in range(code.shape[1]):
        ones = code[:, bit] > 0
        weights[:, bit] = np.log(likely[ones].mean(axis=0) / likely[~ones].mean(axis=0))
    return LanguageModel(languages, code, weights * np.float32(EVIDENCE))


def _decode(model: LanguageModel, text: str | None) -> tuple[str, float, bool]:
    """Language, its probability among the learned ones, and whether it is ambiguous."""
    bits = np.zeros(model.weights.shape[1])
    seen = False
    for codes in letters(text or ""):
        seen = True
        for order in ORDERS:
            bits += model.weights[gram_buckets(codes, order, BITS)].sum(axis=0)
    if not seen or not model.languages:
        return UNDETERMINED, 0.0, False
    loss = np.logaddexp(0, -model.codewords * bits).sum(axis=1)
    likelihood = np.exp((loss.min() - loss) * 2 / max(1, (len(bits) + 1)))
    likelihood /= likelihood.sum()
    order = np.argsort(-likelihood, kind="stable")
    best = float(likelihood[order[0]])
    second = float(likelihood[order[1]]) if len(order) > 1 else 0.0
    return model.languages[order[0]], min(best, 1.0), best - second < AMBIGUITY_LEAD


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every row of ``docs``.

    The prediction depends on the text alone.  A null text, or one without a
    letter, is ``und`` with score 0.  Ties go to the language first in order.
    Columns of those names that ``docs`` already has are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [_decode(shared.value, t) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score", "ambiguous"])

    # Else Spark would predict once more for a filter on the result, in a second Python process per task.
    predict = predict.asNondeterministic()
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    found = docs.withColumn("_language", predict(F.col(text)))
    return found.select(*[F.col(f"`{c}`") for c in kept], "_language.*")
