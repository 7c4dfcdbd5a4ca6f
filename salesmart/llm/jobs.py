"""Corpus jobs with production parameters.  Each takes (spark, folder of the tables) and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.language_id import fit_languages, identify_languages
from salesmart.llm.license_scan import read_notices, scan_licenses
from salesmart.llm.mixing import mix_sources
from salesmart.llm.near_duplicates import near_duplicate_groups
from salesmart.llm.ngram_join import jaccard_groups
from salesmart.llm.neighbour_graph import nearest_neighbours
from salesmart.llm.pieces import decode_pieces, encode_texts, read_vocabulary
from salesmart.llm.quality_rules import COUNTS, apply_quality_rules
from salesmart.llm.sharding import shard_documents
from salesmart.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """The third of all documents that no classifier may learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = fit_languages(docs.where(~F.col("held_out")))
    found = identify_languages(docs.drop("lang"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return apply_quality_rules(docs, keep_text=False).select("doc_id", *COUNTS, "base_failed", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from every document so that sources meet their weights."""
    return mix_sources(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 40 shards."""
    return shard_documents(_table(spark, folder, "documents"), 40)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to exactly its text."""
    vocabulary = read_vocabulary()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    decoded = decode_pieces(encode_texts(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", "n_pieces", "piece_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, over shingles of four words."""
    return near_duplicate_groups(_table(spark, folder, "documents"), words=4, percent=80)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by exact similarity of 85 percent, over shingles of four words."""
    return jaccard_groups(_table(spark, folder, "documents"), words=4, percent=85)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled ones that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out().alias("held_out"))
    labels = _table(spark, folder, "labels").where(~held_out())
    model = fit_toxicity(docs, labels, F.col("toxic") == 1)
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices, file headers and license texts in all documents, with coverage and position."""
    return scan_licenses(_table(spark, folder, "documents"), read_notices())
