"""Removing lines that repeat, exactly or but for one word, by a deletion-neighbourhood join.

Two lines are within one edit (a word replaced, inserted or left out) if both give the same words
when at most one word is left out of each, at the same place where both lose one. The edit must be
small: the word left out holds at most an eighth of its line's letters, so the lines differ in no more
characters than that. One bound holds for lines of every length. So each line emits
the hash of every such variant, equal hashes meet, and a line goes if an earlier one is among them.
Minima per variant are all that is needed; no pairs are formed, however many lines share one.

Most lines have no close relative, and sending out all their variants would multiply the corpus.
Lines within one edit agree in their first half or their last half, so only lines that share a half
with a different line emit variants. That loses nothing.

Hashes are pairs of independent 64-bit values, built from prefix sums over the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldchain.llm.staging import staged
from coldchain.llm.words import SPACED, find_words, mix, powers, text_blocks

#: A word may differ if it has at most one part in so many of its line's bytes, white space left aside.
EDIT_PARTS = 8


class _Lines:
    """The lines of a block of texts, with hashes of any run of their words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        breaks = np.flatnonzero(data == 10) + 1
        starts = np.unique(np.concatenate((offsets[:-1], breaks)))
        self.starts = starts[starts < len(data)]
        self.text = np.searchsorted(offsets, self.starts, side="right") - 1
        # the empty line after a break that ends a text is left out; it has no words
        self.number = np.arange(len(self.starts)) - np.searchsorted(self.starts, offsets[:-1])[self.text]
        words = find_words(data, np.append(self.starts, len(data)), SPACED)
        self.first, self.size = words.bounds[:-1], np.diff(words.bounds)
        self.letters = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
        self.power, self.inverse = powers(len(words.hashes) + 2)
        self.sums = []
        for salt in (0, 0x5851F42D4C957F2D):
            sums = np.zeros(len(words.hashes) + 1, dtype=np.uint64)
            np.cumsum(mix(words.hashes ^ np.uint64(salt)) * self.power[: len(words.hashes)], out=sums[1:])
            self.sums.append(sums)

    def runs(self, begin: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
        """Hash pairs of the word runs begin:end."""
        return [mix((s[end] - s[begin]) * self.inverse[begin] + (end - begin).astype(np.uint64)) for s in self.sums]

    def small(self, line: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Whether words are small enough a part of their lines to differ."""
        total = self.letters[self.first[line] + self.size[line]] - self.letters[self.first[line]]
        return EDIT_PARTS * (self.letters[word + 1] - self.letters[word]) <= total

    def without(self, line: np.ndarray, word: np.ndarray) -> list[np.ndarray]:
        """Hash pairs of lines with one word left out, equal to ``runs`` of the same words."""
        begin, end = self.first[line], self.first[line] + self.size[line]
        n = (self.size[line] - 1).astype(np.uint64)
        return [mix(((s[word] - s[begin]) + (s[end] - s[word + 1]) * self.inverse[1]) * self.inverse[begin] + n) for s in self.sums]


def _signed(values: list[np.ndarray]) -> list[pa.Array]:
    return [pa.array(v.view(np.int64)) for v in values]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, data, offsets in text_blocks(batch.column(1)):
            lines = _Lines(data, offsets)
            filled = np.flatnonzero(lines.size)
            begin, size = lines.first[filled], lines.size[filled]
            halves = []
            for half in (np.maximum((size - 1) // 2, 1), np.maximum(size // 2, 1)):
                halves.append(lines.runs(begin, begin + half)[0])
                halves.append(lines.runs(begin + size - half, begin + size)[0] ^ np.uint64(1))
            ends = np.arange(0, 4 * len(filled) + 1, 4, dtype=np.int32)
            half = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.stack(halves, axis=1).ravel().view(np.int64)))
            ids = batch.column(0).take(pa.array(first + lines.text[filled]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(lines.number[filled].astype(np.int32)), *_signed(lines.runs(begin, begin + size)), half], ["doc_id", "line", "h1", "h2", "halves"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wanted = batch.column(2)
        for first, last, data, offsets in text_blocks(batch.column(1)):
            lines = _Lines(data, offsets)
            begin = np.searchsorted(lines.text, np.arange(last - first))
            line = np.concatenate([begin[i] + np.asarray(wanted[first + i].as_py(), dtype=np.int64) for i in range(last - first)])
            size = lines.size[line]
            rows = np.repeat(np.arange(len(line)), size)
            place = np.arange(len(rows)) - np.repeat(np.cumsum(size) - size, size)
            small = lines.small(line[rows], lines.first[line[rows]] + place)
            rows, place = rows[small], place[small]
            left_out = lines.without(line[rows], lines.first[line[rows]] + place)
            whole = lines.runs(lines.first[line], lines.first[line] + size)
            line, place = np.concatenate((line[rows], line)), np.concatenate((place, np.full(len(line), -1)))
            ids = batch.column(0).take(pa.array(first + lines.text[line]))
            hashes = _signed([np.concatenate(x) for x in zip(left_out, whole, strict=True)])
            yield pa.RecordBatch.from_arrays([*hashes, pa.array(place.astype(np.int32)), ids, pa.array(lines.number[line].astype(np.int32))], ["v1", "v2", "place", "doc_id", "line"])


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line) of every line for which an equal or nearly equal line comes earlier.

    Lines are cut at line feeds and numbered from 0; they compare by their words, A-Z read as a-z.
    Nearly equal lines differ in one word that is at most one part in ``EDIT_PARTS`` of either line;
    text written without spaces counts as one word. Blank lines, which have no words, never match.
    Earlier means a smaller doc_id, or the same document and a smaller number. Whether the earlier
    line goes itself doesn't matter. Documents without an id or text have no lines; doc_id is unique.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    lines = staged(documents.mapInArrow(_describe, "doc_id long, line int, h1 long, h2 long, halves array<long>"), "lines")
    at = F.struct("doc_id", "line")
    distinct = staged(lines.groupBy("h1", "h2").agg(F.min(at).alias("at"), F.first("halves").alias("halves"), F.count("*").alias("n")), "distinct-lines")

    halves = distinct.select("h1", F.col("at.doc_id"), F.col("at.line"), F.explode(F.array_distinct("halves")).alias("half"))
    crowded = halves.groupBy("half").agg(F.min("h1").alias("a"), F.max("h1").alias("b")).where("a < b").select("half")
    close = halves.join(crowded, "half").groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    variants = documents.join(close, "doc_id").mapInArrow(_variants, "v1 long, v2 long, place int, doc_id long, line int")
    variants = staged(variants, "line-variants")

    by_place = variants.groupBy("v1", "v2", "place").agg(F.min(at).alias("first"), F.count("*").alias("n"))
    by_words = by_place.groupBy("v1", "v2").agg(F.min("first").alias("any"), F.min(F.when(F.col("place") < 0, F.col("first"))).alias("whole"), F.sum("n").alias("n")).where("n > 1").drop("n")
    met = variants.join(by_words, ["v1", "v2"]).join(by_place.where("n > 1 or place < 0").drop("n"), ["v1", "v2", "place"], "left")
    earlier = F.when(F.col("place") < 0, F.col("any")).otherwise(F.least("first", "whole"))
    near = met.where(earlier < at).select("doc_id", "line").distinct()

    # a line with a close earlier one goes everywhere, others stay where they come first
    gone = distinct.select("h1", "h2", "at", "n").join(near.select(F.struct("doc_id", "line").alias("at"), F.lit(True).alias("near")), "at", "left").where("near or n > 1")
    return lines.drop("halves").join(gone, ["h1", "h2"]).where(F.coalesce("near", F.lit(False)) | (at != F.col("at"))).select("doc_id", "line")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without their repeated lines; all rows and columns stay, a text may become empty.

    The column n_chars, where there is one, follows the text.
    """
    gone = repeated_lines(documents).groupBy("doc_id").agg(F.collect_list("line").alias("_gone"))
    fields = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, lines in zip(batch.column("text").to_pylist(), batch.column("_gone").to_pylist(), strict=True):
                if lines:
                    drop = set(lines)
                    text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop)
                texts.append(text)
            columns = {f: batch.column(f) for f in fields} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), fields)

    out = documents.join(gone, "doc_id", "left").select(*fields, "_gone").mapInArrow(cut, documents.schema)
    return out.withColumn("n_chars", F.length("text").cast(out.schema["n_chars"].dataType)) if "n_chars" in fields else out


def repeated_line_counts(documents: DataFrame) -> DataFrame:
    """Per document: its number of lines, and how many and which ones repeat earlier lines."""
    gone = repeated_lines(documents).groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("repeated"))
    counts = documents.select("doc_id", F.coalesce(F.length("text") - F.length(F.translate("text", "\n", "")) + 1, F.lit(0)).cast("long").alias("n_lines"))
    none = F.array().cast("array<int>")
    return counts.join(gone, "doc_id", "left").select("doc_id", "n_lines", F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_repeated"), F.coalesce("repeated", none).alias("repeated_lines"))
