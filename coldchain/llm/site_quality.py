"""Document quality from its own text and from the site it comes from, by hierarchical empirical Bayes.

A classifier on the form of a text (repetition, tables, capitals, ...) gives each document evidence of
its own. How good the documents of a host, and of a section within it, usually are serves as the
prior: a section's share of good documents is drawn towards its host's, and a host's towards that of
the whole corpus, the more so the fewer documents it has. How strongly is read off the data, from how
much hosts and sections differ (method of moments). Shares come from grouped sums, so a host with a
third of all documents is no more than one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldchain.llm import logistic
from coldchain.llm.staging import staged
from coldchain.llm.words import SPACED, find_words, text_blocks

FEATURES = ["log_words", "distinct_words", "repeats_last", "without_letters", "capitals", "exclamations", "digits", "word_bytes", "line_words"]
_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
#: Documents count as good from this probability.
KEEP_FROM = 0.5


def text_form(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text; all 0 for texts without words."""
    words = find_words(data, offsets, SPACED)
    n = np.diff(words.bounds)
    text = np.repeat(np.arange(len(n)), n)
    some = np.maximum(n, 1)
    sums = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
    order = np.lexsort((words.hashes, text))
    again = np.zeros(len(text), dtype=bool)
    again[1:] = (words.hashes[order][1:] == words.hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    last = np.zeros(len(text), dtype=bool)
    last[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
    without = letters[words.ends] == letters[words.starts]
    count = lambda flags: np.bincount(text, weights=flags, minlength=len(n)) / some
    size = np.maximum(sums(_LETTER[data]), 1)
    rows = [np.log1p(n), 1 - count(again), count(last), count(without), sums(_CAPITAL[data]) / size, sums(data == 33) / some, sums(_DIGIT[data]) / size, count(words.ends - words.starts) / 10, np.log1p(n / (sums(data == 10) + 1))]
    return np.where(n[:, None] > 0, np.stack(rows, axis=1), 0.0)


def _design(x: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Standardised features with their squares, as both extremes can be bad."""
    z = np.clip((x - centre) / spread, -6, 6)
    return np.concatenate([z, z * z / 6], axis=1)


def quality_scores(documents: DataFrame, labels: DataFrame, host: str, section: str) -> DataFrame:
    """Per document: text_score, host_share, section_share, score (0 to 1, higher: better) and keep.

    ``documents`` has doc_id, text and the columns named by ``host`` and ``section``; NULL counts as a
    host or section of its own. ``labels`` has doc_id and quality; a bounded sample of them is learnt
    from. Empty texts are scored like any other. The shares of a document's host and section come from
    their other documents; one that is alone takes the share above.
    """

    def forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(0)):
                x = pa.FixedSizeListArray.from_arrays(pa.array(text_form(data, offsets).ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns[1:], x], [*batch.schema.names[1:], "form"])

    sample = logistic.labelled_sample(documents, labels, "quality").select("text", "label")
    table = sample.mapInArrow(forms, "label int, form array<double>").toArrow()
    x = table["form"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    centre, spread = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(len(FEATURES)), np.ones(len(FEATURES)))
    weights = logistic.fit(_design(x, centre, spread), table["label"].to_numpy().astype(np.float64), ridge=0.1)

    fields = [documents.schema["doc_id"], T.StructField("host", T.StringType()), T.StructField("section", T.StringType()), T.StructField("text_score", T.DoubleType())]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in forms(batches):
            x = batch.column("form").flatten().to_numpy().reshape(-1, len(FEATURES))
            p = logistic.sigmoid(_design(x, centre, spread) @ weights[:-1] + weights[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(p)], ["doc_id", "host", "section", "text_score"])

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((host, "host"), (section, "section"))]
    scored = staged(documents.select("text", "doc_id", *named).mapInArrow(rate, T.StructType(fields)), "text-quality")

    good = F.col("text_score")
    sections = scored.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum(good).alias("good"))
    hosts = sections.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_good").alias("good")).first()
    overall = (total["good"] or 0.0) / max(total["n"] or 0, 1)
    host_weight = _strength(hosts, "host_good", "host_n", F.lit(overall))
    hosts = hosts.withColumn("host_share", _drawn(F.col("host_good"), F.col("host_n"), F.lit(overall), host_weight))
    sections = sections.join(hosts, "host")
    section_weight = _strength(sections, "good", "n", F.col("host_share"))
    # A document's own score counts once, as evidence of its text, so its site's shares leave it out.
    others = scored.join(sections.drop("host_share"), ["host", "section"])
    others = others.withColumn("host_share", _drawn(F.col("host_good") - good, F.col("host_n") - 1, F.lit(overall), host_weight))
    others = others.withColumn("section_share", _drawn(F.col("good") - good, F.col("n") - 1, F.col("host_share"), section_weight))
    odds = lambda p: F.log(p / (1 - p))
    bounded = lambda p: F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    joint = odds(bounded(good)) + odds(bounded(F.col("section_share")))
    score = 1 / (1 + F.exp(-joint))
    return others.select("doc_id", "text_score", "host_share", "section_share", score.alias("score"), (score >= KEEP_FROM).alias("keep"))


def _drawn(good: Column, n: Column, towards: Column, strength: float) -> Column:
    """Share of good documents, as if ``strength`` more had been seen at the share above."""
    return (good + strength * towards) / (n + strength)


def _strength(groups: DataFrame, good: str, n: str, towards: Column) -> float:
    """Documents that the share above counts for: few if groups differ much beyond chance."""
    share = F.col(good) / F.col(n)
    row = groups.agg(F.sum(F.col(n) * (share - towards) ** 2).alias("apart"), F.sum(towards * (1 - towards)).alias("chance"), F.sum(n).alias("n"), F.avg(towards * (1 - towards)).alias("spread")).first()
    if not row["n"]:
        return 1.0
    between = max((row["apart"] - row["chance"]) / row["n"], 1e-6)
    return float(np.clip(row["spread"] / between - 1, 1.0, 1e5))
