"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode it.

Each stage takes the session, the documents that the stage before it kept, and the folder with the
tables, and returns a DataFrame that is written as Parquet before the next one reads it. All but the
last return the columns of ``documents``. Stages judge each row by itself, also if its doc_id is NULL
or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldchain.llm import contamination, line_dedup, set_join, subword, toxicity
from coldchain.llm.staging import staged


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _keyed(docs: DataFrame, in_order: bool = True) -> DataFrame:
    """The texts with a unique doc_id; ``row`` has the other columns.

    Ids follow the order of the given ones, NULL last, if ``in_order``; otherwise no row is moved.
    """
    if in_order:
        docs = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    return staged(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", rest), "keyed-rows", "zstd")


def _given(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``_keyed`` with the columns of ``docs``."""
    return rows.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    model = toxicity.fit(docs, _table(spark, folder, "labels"))
    return toxicity.score(docs, model, docs.columns).where(F.col("score") < toxicity.TOXIC_FROM).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat earlier ones out of the texts; every document stays.

    Of rows with the same doc_id one counts as earlier; rows without a doc_id come last.
    """
    return _given(line_dedup.drop_repeated_lines(_keyed(docs)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each near-duplicate group.

    Of rows with the same doc_id one stays at most if they are near duplicates; one without a doc_id
    stays only if none in its group has any.
    """
    rows = _keyed(docs)
    surplus = set_join.near_duplicates(rows).where("component_id != doc_id").select("doc_id")
    return _given(rows.join(surplus, "doc_id", "left_anti"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents with ten consecutive words of a benchmark item, or the whole of a shorter one.

    Rows with the same doc_id, or none, stay or go each by its own text.
    """
    rows = _keyed(docs, in_order=False)
    found = contamination.find_contamination(rows, _table(spark, folder, "benchmark"))
    return _given(rows.join(found.where("size(spans) > 0").select("doc_id"), "doc_id", "left_anti"), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts to subword ids, and decode these to tell whether they restore the text."""
    model = subword.load_model()
    coded = subword.encode_texts(docs.select("doc_id", "lang", "source", "text"), model, decoded="decoded")
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("subword encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = _table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
