"""From raw documents to token ids: five stages, each stored as Parquet before the next one reads it.

Every stage takes (spark, docs, folder of the tables).  All but the last return
the columns of ``documents``.  Null, empty and repeated texts are allowed
everywhere: texts without letters go in the first stage, and of repeated ones a
single document leaves the third.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.joins import rows_with, rows_without, with_lookup
from salesmart.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from salesmart.llm.mixing import mix_sources
from salesmart.llm.near_duplicates import near_duplicate_groups
from salesmart.llm.pieces import encode_texts, read_vocabulary
from salesmart.llm.quality_rules import apply_quality_rules
from salesmart.sources.scratch import materialize, short_lived_shuffles, temporary_results

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts whose language cannot be told; fill in a missing ``lang``."""
    found = identify_languages(docs.select(*DOCUMENT), fit_languages(docs))
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous"))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*DOCUMENT)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that fail the base rules or the limits of their language and source.

    Verdicts are stored without the texts.  A hash of the document and all that its verdict
    depends on brings them together again, so rows may repeat an id with another text.
    """
    told_apart = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("doc_id", "lang", "source")]
    nulls = [F.col(c).isNull() for c in ("doc_id", "text", "lang", "source")]
    rows = docs.select(*DOCUMENT, F.xxhash64(*told_apart, *nulls, "text").alias("_row"))
    low = apply_quality_rules(rows, keep_text=False).where("not kept").select("_row")
    return rows_without(rows, materialize(low, "low-quality"), "_row").select(*DOCUMENT)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates; of rows that repeat its id, one stays.

    Only texts that may have to go are compared by id.  Rows without an id are left out.
    """
    groups = near_duplicate_groups(docs).where("doc_id is not null")
    rows = docs.select(*DOCUMENT).where("doc_id is not null")
    ids = groups.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    ids = materialize(ids.where("not kept or rows > 1"), "copies")
    repeated = rows_with(rows, materialize(ids.where("kept").select("doc_id"), "repeated-ids"), "doc_id").dropDuplicates(["doc_id"])
    return rows_without(rows, ids.select("doc_id"), "doc_id").unionByName(repeated)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix asks for, rounded to whole documents.

    Expects each id once.  Documents taken once stay where they are; the others are moved once to meet their number.
    """
    times = F.when(F.col("size") > 0, F.round(F.try_divide("taken", "size"))).otherwise(F.lit(0)).cast("int")
    changed = materialize(mix_sources(docs).select("doc_id", times.alias("times")).where("times != 1"), "mix-copies")
    counted = with_lookup(docs.select(*DOCUMENT), changed, "doc_id").withColumn("times", F.coalesce("times", F.lit(1)))
    return counted.where("times > 0").select(*DOCUMENT, F.explode(F.sequence(F.lit(1), "times"))).select(*DOCUMENT)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn texts into the ids of their SentencePiece pieces."""
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), read_vocabulary()).drop("text")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("source mix", weighted_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``.

    The result of each stage stays; its intermediate tables and shuffle files go as soon as that is stored.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        with short_lived_shuffles(spark), temporary_results(spark):
            docs = materialize(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}", lasting=True)
    return docs
