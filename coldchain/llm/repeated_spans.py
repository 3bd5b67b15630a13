"""Removing long byte strings that occur earlier in the corpus, exactly.

Every string of 100 bytes is assigned to an anchor within it: the run of 24 bytes whose hash is the
smallest. Equal strings have equal anchors, so only strings at anchors that occur more than once can
repeat, and those are compared where their anchors meet. A string that isn't the first of its kind (in
the order of doc_id and place) covers its bytes, and covered bytes go.

Whole copies of a document are found by their digest first. They need no further look, and don't weigh
on the anchors that they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from coldchain.llm.staging import staged
from coldchain.llm.words import EXACT, mix, powers, text_blocks

LENGTH = 100
ANCHOR = 24
_POSITION = np.uint64(0xFFFFFFFF)


def run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes that begin at each place."""
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(EXACT[data] * power[: len(data)], out=sums[1:])
    n = max(len(data) - length + 1, 0)
    return mix((sums[length : length + n] - sums[:n]) * inverse[:n])


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, anchor hash, first and last string start) for runs of string starts with one anchor."""
    starts = len(data) - LENGTH + 1
    if starts <= 0:
        none = np.zeros(0, dtype=np.int64)
        return none, none.astype(np.uint64), none, none
    hashes = run_hashes(data, ANCHOR)
    least, width = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64), 1
    span = LENGTH - ANCHOR + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    anchor = (np.minimum(least[:starts], least[span - width : span - width + starts]) & _POSITION).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(starts), side="right") - 1
    fits = np.flatnonzero(np.arange(starts) + LENGTH <= offsets[text + 1])
    text, anchor = text[fits], anchor[fits]
    new = np.flatnonzero(np.concatenate((np.ones(min(len(fits), 1), bool), (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))))
    last = np.append(new[1:], len(fits)) - 1 if len(new) else new
    return text[new], hashes[anchor[new]], fits[new], fits[last]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column(1)):
            ids = batch.column(0).slice(first, last - first).to_numpy()
            text, hashes, begin, end = find_anchors(data, offsets)
            # the strings' place: where they start in the text, and how many there are
            place = (begin - offsets[text]) << 8 | (end - begin)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids[text]), pa.array(place)], ["anchor", "doc_id", "place"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each anchor that holds all strings assigned to it."""
    for batch in batches:
        for doc, text, anchors in zip(*(batch.column(c) for c in ("doc_id", "text", "anchors")), strict=True):
            data = text.as_py().encode()
            hashes, place = (anchors.values.field(k).to_numpy() for k in (0, 1))
            begin, end = place >> 8, (place >> 8) + (place & 255) + LENGTH
            parts = [data[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(place), doc.as_py())), pa.array(begin), pa.array(parts, pa.binary())], ["anchor", "doc_id", "begin", "part"])


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of strings that came before, from rows in the order of anchor, doc_id and begin."""
    current, seen = None, np.zeros(0, dtype=np.uint64)
    for whole in batches:
        for start in range(0, whole.num_rows, 8192):
            batch = whole.slice(start, 8192)
            anchor, doc, begin = (batch.column(i).to_numpy() for i in range(3))
            parts = batch.column(3).to_pylist()
            size = np.array([len(p) for p in parts])
            offset = np.cumsum(size) - size
            count = size - LENGTH + 1
            row = np.repeat(np.arange(len(parts)), count)
            within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            strings = run_hashes(np.frombuffer(b"".join(parts), dtype=np.uint8), LENGTH)[offset[row] + within]
            again = np.ones(len(strings), dtype=bool)
            again[np.unique(strings, return_index=True)[1]] = False
            if current == anchor[0]:
                again |= (anchor[row] == current) & np.isin(strings, seen)
            else:
                seen = seen[:0]
            here = strings[anchor[row] == anchor[-1]]
            seen = np.union1d(seen, here) if current == anchor[-1] or anchor[0] == anchor[-1] else np.unique(here)
            current = anchor[-1]
            hit = np.flatnonzero(again)
            new = np.concatenate((np.ones(min(len(hit), 1), bool), (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)))
            first = hit[new]
            last = hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1] if len(hit) else hit
            yield pa.RecordBatch.from_arrays([pa.array(doc[row[first]]), pa.array(begin[row[first]] + within[first]), pa.array(begin[row[last]] + within[last] + LENGTH)], ["doc_id", "start", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joined spans and the rest of each text."""
    for batch in batches:
        rows = []
        for doc, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
            data, joined, kept, upto = text.encode(), [], [], 0
            for a, b in sorted((s["start"], s["end"]) for s in spans):
                if joined and a <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], b)
                else:
                    joined.append({"start": a, "end": b})
            for s in joined:
                kept.append(data[upto : s["start"]])
                upto = s["end"]
            rows.append({"doc_id": doc, "spans": joined, "kept": b"".join([*kept, data[upto:]])})
        schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
        yield pa.RecordBatch.from_pylist(rows, schema)


def cut_repeated_spans(documents: DataFrame) -> DataFrame:
    """doc_id, spans (byte ranges that occurred earlier) and kept (the other bytes) of documents that lose any.

    Earlier means a smaller doc_id, or the same document and an earlier start; strings are judged on
    the texts as they came. Texts shorter than 100 bytes, NULL and rows without an id never lose
    any. doc_id is unique.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null and octet_length(text) >= 100")
    digests = documents.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), F.octet_length("text").cast("long").alias("size"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = staged(digests.join(first, "digest").where("doc_id > first").select("doc_id", "size"), "copied-texts")

    same = Window.partitionBy("anchor")
    repeated = documents.mapInArrow(_anchors, "anchor long, doc_id long, place long").withColumn("n", F.count("*").over(same)).where("n > 1")
    repeated = repeated.join(copies.select("doc_id"), "doc_id", "left_anti").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place")).alias("anchors"))
    texts = staged(documents.join(repeated, "doc_id"), "texts-with-repeats")
    contexts = texts.mapInArrow(_contexts, "anchor long, doc_id long, begin long, part binary")
    spans = contexts.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "begin").mapInArrow(_covered, "doc_id long, start long, end long")
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = texts.select("doc_id", "text").join(spans, "doc_id").mapInArrow(_cut, "doc_id long, spans array<struct<start:long,end:long>>, kept binary")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
    return cut.union(copies.select("doc_id", whole, F.lit(b"")))


def repeated_span_summary(documents: DataFrame) -> DataFrame:
    """Per document: its bytes, how many go and in how many runs, and the digest of the rest."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    whole = documents.select("doc_id", F.octet_length(data).cast("long").alias("n_bytes"), F.sha2(data, 256).alias("digest"))
    cut = cut_repeated_spans(documents).select("doc_id", F.octet_length("kept").alias("n_kept"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce(F.col("n_bytes") - F.col("n_kept"), F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "digest").alias("kept_sha256"),
    )
