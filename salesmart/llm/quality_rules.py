"""Quality rules whose limits adapt to each language and source.

A text is measured once (words, symbols, repeated lines, repeated passages,
characters that are not lower-case letters).  The measures of every language
and source are summarised in KLL quantile sketches.  A text is rejected when a
measure lies far above what is usual for its own group, so a source of short
notes or of code is not judged by the standards of prose.

Sketches merge: a group with too few texts for a limit of its own takes the
merged sketch of its language, and a rare language that of the whole corpus.
Only sketches, one row per group, are shuffled between measuring and judging.
Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sources.scratch import materialize

WHITESPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS = 50
#: Largest share of words, in percent, that may lie in repeated three-word passages.
MAX_REPEAT_PERCENT = 50

#: Judged measures, and the share that a single occurrence makes up in a text: shares of short texts are that coarse.
#: A passage of three words that occurs twice covers six.
MEASURES = {
    "symbol_share": "try_divide(1, word_chars)",
    "odd_char_share": "try_divide(1, word_chars)",
    "repeat_share": "try_divide(6, n_words)",
    "dup_line_share": "try_divide(dup_line_share, n_dup_lines)",
}
#: Part of a group's texts whose measures are usual.
USUAL = 0.9
#: A limit lies this many times the distance between the median and the upper end of the usual above that end.
SPREAD_FACTOR = 8.0
#: Size of the sketches: quantiles are off by about a thousandth of the texts, so few unusual ones do not shift them.
SKETCH_SIZE = 4000
#: Groups with fewer texts take the limits of the next wider group.
MIN_GROUP_TEXTS = 200

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_ADDED = (*COUNTS, "base_failed", "kept", *MEASURES)


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts, ``base_failed`` and the judged measures of every whole text.

    A null or blank text has no words, so it fails the base rules.  Columns of
    the added names that ``docs`` already has are replaced.
    """
    given = [F.col(f"`{c}`") for c in docs.columns if c not in _ADDED]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = docs.select(
        *given,
        body.alias("_body"),
        F.array_remove(F.split(body, WHITESPACE), "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    n = F.size("_words")
    hashed = split.select("*", F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    windows = hashed.select(
        "*",
        F.transform(
            F.slice("_hashes", 1, F.greatest(n - 2, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)),
        ).alias("_windows"),
    )
    # Positions are sorted by window only where some window repeats.
    placed = windows.select(
        "*",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))),
        ).alias("_sorted"),
    )
    repeats = F.filter(
        "_sorted",
        lambda x, j: F.coalesce(x["w"] == F.get("_sorted", j - 1)["w"], F.lit(False))
        | F.coalesce(x["w"] == F.get("_sorted", j + 1)["w"], F.lit(False)),
    )
    covered = F.flatten(F.transform(repeats, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    counted = placed.select(
        *given,
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_body") - F.length(F.regexp_replace("_body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace("_body", r"[\p{Ll}\p{Lo}\p{Lm}\p{M}\s]+", "")).alias("_odd_chars"),
        F.size("_lines").alias("_n_lines"),
    )
    return counted.select(
        *given,
        *COUNTS,
        (
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
        ).alias("base_failed"),
        _share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        _share(F.col("_odd_chars"), F.col("word_chars")).alias("odd_char_share"),
        _share(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_share"),
        _share(F.col("n_dup_lines"), F.col("_n_lines")).alias("dup_line_share"),
    )


def group_limits(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Upper limit of each measure per language and source: one row per group.

    Texts that already failed the base rules do not shape the limits.
    """
    group = measured.where(~F.col("base_failed")).groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source"))
    own = group.agg(F.count(F.lit(1)).alias("_n"), *[F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES])
    own = materialize(own, "quality-sketches")
    merged = [F.sum("_n").alias("_n"), *[F.kll_merge_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES]]

    def limits(sketches: DataFrame, prefix: str) -> list[Column]:
        out = []
        for m in MEASURES:
            median = F.kll_sketch_get_quantile_double(m, F.lit(0.5))
            upper = F.kll_sketch_get_quantile_double(m, F.lit(USUAL))
            limit = upper + F.lit(SPREAD_FACTOR) * (upper - median)
            out.append(F.when(F.col("_n") > 0, limit).alias(f"{prefix}{m}"))
        return out

    by_lang = own.groupBy("_lang").agg(*merged)
    by_lang = by_lang.select(F.col("_lang").alias("_l"), F.col("_n").alias("_n_lang"), *limits(by_lang, "lang_"))
    overall = own.groupBy().agg(*merged)
    overall = overall.select(*limits(overall, "all_"))
    wide = (
        own.select("_lang", "_source", F.col("_n"), *limits(own, "own_"))
        .join(by_lang, F.col("_lang").eqNullSafe(F.col("_l")))
        .join(overall)
    )
    enough = F.lit(MIN_GROUP_TEXTS)
    return wide.select(
        "_lang",
        "_source",
        *[
            F.when(F.col("_n") >= enough, F.col(f"own_{m}"))
            .when(F.col("_n_lang") >= enough, F.col(f"lang_{m}"))
            .otherwise(F.col(f"all_{m}"))
            .alias(f"_max_{m}")
            for m in MEASURES
        ],
    )


def judge_texts(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``kept``: the base rules hold and no measure exceeds the limit of the text's group by more than a single occurrence.

    A null language or source is a group of its own.  ``limits`` is stored
    first, so Spark knows its size and broadcasts it only when it is small.
    """
    stored = materialize(limits, "quality-limits")
    same_group = F.col(f"`{lang}`").eqNullSafe(F.col("_lang")) & F.col(f"`{source}`").eqNullSafe(F.col("_source"))
    within = F.lit(True)
    for m, single in MEASURES.items():
        limit = F.col(f"_max_{m}") + F.coalesce(F.expr(single), F.lit(0.0))
        within = within & F.coalesce(F.col(m) <= limit, F.lit(True))
    joined = measured.join(stored, same_group, "left")
    return joined.select(*[F.col(f"`{c}`") for c in measured.columns], (~F.col("base_failed") & within).alias("kept"))


def apply_quality_rules(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", keep_text: bool = True
) -> DataFrame:
    """Every row of ``docs`` with its measures and the verdict ``kept``.

    Texts are measured once and the measures stored; ``keep_text=False`` leaves
    the text itself out of that table and of the result.
    """
    measured = measure_texts(docs, text)
    measured = materialize(measured if keep_text else measured.drop(text), "quality-measures")
    return judge_texts(measured, group_limits(measured, lang, source), lang, source)
