"""The operators of this package applied to the text tables of a folder.

Every function takes a session and a folder with one Parquet dataset per table, reads whole tables
and returns one row per document, page, turn or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldchain.llm import byte_pairs, contamination, line_dedup, repeated_spans, set_join, site_quality, spelling, subword, toxicity, vector_links, web_archive, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def subword_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ids, digest of the ids and digest of the decoded text of every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return subword.token_digests(documents, subword.load_model())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: payload size and digest, and which page holds it."""
    return web_archive.archived_pages(_table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages within every document."""
    return contamination.contamination_summary(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of every embedding."""
    return vector_links.vector_links(_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return set_join.near_duplicates(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of any document."""
    return line_dedup.repeated_line_counts(_table(spark, folder, "documents"))


def site_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document given its text, its source and its language within the source.

    Labels of the held-out third aren't learnt from.
    """
    labels = _table(spark, folder, "labels").where(~toxicity.held_out())
    return site_quality.quality_scores(_table(spark, folder, "documents"), labels, host="source", section="lang")


def repeated_spans_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that a string of 100 bytes found earlier covers."""
    return repeated_spans.repeated_span_summary(_table(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number of byte-level ids, digest of the ids and digest of the decoded bytes of every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return byte_pairs.token_digests(documents, byte_pairs.load_ranks())


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the documents, and the more frequent spelling that each is a variant of."""
    return spelling.spelling_variants(spelling.count_words(_table(spark, folder, "documents")))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the leading principal components; a deviation beyond a long is NULL."""
    found = whitening.whiten(_table(spark, folder, "embeddings"), "vec_id")
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
