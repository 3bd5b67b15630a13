"""Finding benchmark passages in documents by a prefix-filtered set join with exact checks.

A benchmark item is cut into windows of consecutive words. A document contains a window only if it
has every shingle (run of three words) of it, so one shingle is enough to look for: all shingles
are ordered by rarity, and each window is indexed under its rarest. Documents look their shingles up
in that index; a hit must leave room for the whole window within the document, and then all its
words are compared.

The index of a benchmark is sent to all tasks. Benchmarks beyond ``INDEX_BYTES`` are taken in parts
of that size, each with its own pass over the documents, so the size that tasks hold is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldchain.llm.staging import staged
from coldchain.llm.words import ALPHANUMERIC, Words, find_words, text_blocks, windows

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Benchmark text per pass over the documents.
INDEX_BYTES = 16 << 20
_FILTER_BITS = 20
#: Candidates that are compared at once.
_CANDIDATES = 1 << 20


class Index(NamedTuple):
    """Distinct windows of one length in words, ordered by their rarest shingle.

    Window ``i`` belongs to the items ``items[bounds[i]:bounds[i + 1]]``.
    """

    width: int
    shingles: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    items: np.ndarray
    bounds: np.ndarray
    seen: np.ndarray


def _hash_words(texts: list[str | None]) -> Words:
    data = [(t or "").encode() for t in texts]
    return find_words(np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([0, *map(len, data)]), ALPHANUMERIC)


def build_index(texts: list[str | None], window: int = WINDOW_WORDS) -> list[Index]:
    """Index the windows of the items; an item of fewer words, but not none, is one window."""
    words = _hash_words(texts)
    counts = np.diff(words.bounds)
    out = []
    for width in sorted({int(min(c, window)) for c in counts if c}):
        items = np.flatnonzero(np.minimum(counts, window) == width)
        starts = np.concatenate([np.arange(words.bounds[i], words.bounds[i + 1] - width + 1) for i in items])
        owner = np.repeat(items, counts[items] - width + 1)
        content = words.hashes[starts[:, None] + np.arange(width)]
        order = np.argsort(_rolled(content), kind="stable")
        content, owner = content[order], owner[order]
        new = np.concatenate(([True], (content[1:] != content[:-1]).any(axis=1)))
        content, number = content[new], np.cumsum(new) - 1
        size = min(SHINGLE_WORDS, width)
        shingles = np.stack([_rolled(content[:, i : i + size]) for i in range(width - size + 1)], axis=1)
        values, inverse, frequency = np.unique(shingles, return_inverse=True, return_counts=True)
        rarity = np.argsort(np.argsort(frequency, kind="stable"))[inverse].reshape(shingles.shape)
        offset = rarity.argmin(axis=1)
        key = shingles[np.arange(len(offset)), offset]
        order = np.argsort(key, kind="stable")
        seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        seen[key >> np.uint64(64 - _FILTER_BITS)] = True
        belongs = np.unique(np.argsort(order)[number] * len(texts) + owner)
        bounds = np.searchsorted(belongs, np.arange(len(order) + 1) * len(texts))
        out.append(Index(width, key[order], offset[order], content[order], belongs % len(texts), bounds, seen))
    return out


def _rolled(content: np.ndarray) -> np.ndarray:
    """Hashes of rows of words, equal to those that ``windows`` gives for the same words."""
    n, width = content.shape
    return windows(Words(content.ravel(), None, None, np.arange(n + 1) * width), width)[0]


def find_windows(words: Words, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """(first word, window) of every occurrence of the index's windows in the documents' words."""
    size = min(SHINGLE_WORDS, index.width)
    shingles, bounds = windows(words, size)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    near = np.flatnonzero(index.seen[shingles >> np.uint64(64 - _FILTER_BITS)])
    begin, end = (np.searchsorted(index.shingles, shingles[near], side=side) for side in ("left", "right"))
    found = []
    for part in np.split(np.arange(len(near)), np.flatnonzero(np.diff(np.cumsum(end - begin) // _CANDIDATES)) + 1):
        many = end[part] - begin[part]
        hit = np.repeat(part, many)
        entry = begin[hit] + np.arange(len(hit)) - np.repeat(np.cumsum(many) - many, many)
        text = doc[near[hit]]
        start = words.bounds[text] + near[hit] - bounds[text] - index.offsets[entry]
        fits = (start >= words.bounds[text]) & (start + index.width <= words.bounds[text + 1])
        start, entry = start[fits], entry[fits]
        for i in range(index.width):
            same = words.hashes[start + i] == index.words[entry, i]
            start, entry = start[same], entry[same]
        found.append((start, entry))
    return np.concatenate([s for s, _ in found]), np.concatenate([e for _, e in found])


def _items_of(index: Index, entries: np.ndarray) -> np.ndarray:
    """The distinct items that windows belong to."""
    return np.unique(np.concatenate([index.items[index.bounds[e] : index.bounds[e + 1]] for e in np.unique(entries)]))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, least_words: int = 1) -> DataFrame:
    """Per document (doc_id, text): n_words, spans and items of benchmark text within it.

    ``benchmark`` has item_id and text. ``spans`` are runs of words, as first and one past the last,
    that occurrences of windows cover; ``items`` the sorted distinct ids (as strings) of the items
    they belong to. NULL and empty texts have no words. Items of fewer than ``least_words`` words are
    left out. Every row of ``documents`` is reported by itself, also if its id is NULL or repeats.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("length(text) > 0").distinct()
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // INDEX_BYTES) or 1
    if parts > 1:  # passes are merged by a stored key of the row, as ids may be NULL or repeat
        key = F.struct(F.monotonically_increasing_id().alias("row"), "doc_id")
        documents = staged(documents.select(key.alias("doc_id"), "text"), "keyed-documents")
    found = None
    for part in range(parts):
        rows = (benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else benchmark).collect()
        if least_words > 1:
            enough = np.diff(_hash_words([r["text"] for r in rows]).bounds) >= least_words
            rows = [r for r, keep in zip(rows, enough, strict=True) if keep]
        one = _one_pass(documents, [r["item_id"] for r in rows], build_index([r["text"] for r in rows], window))
        found = one if found is None else found.union(one)
    if parts > 1:
        together = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items")]
        found = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), *together).withColumn("doc_id", F.col("doc_id.doc_id"))
    return found.select("doc_id", "n_words", F.array_sort("spans").alias("spans"), F.array_sort(F.array_distinct("items")).alias("items"))


def _one_pass(documents: DataFrame, ids: list[str | None], indexes: list[Index]) -> DataFrame:
    sent = documents.sparkSession.sparkContext.broadcast((np.array(ids, dtype=object), indexes))
    key = documents.schema["doc_id"]
    schema = f"doc_id {key.dataType.simpleString()}, n_words long, spans array<struct<start:long,end:long>>, items array<string>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, indexes = sent.value
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                words = find_words(data, offsets, ALPHANUMERIC)
                found = [(index, *find_windows(words, index)) for index in indexes]
                change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                for index, start, _ in found:
                    np.add.at(change, start, 1)
                    np.add.at(change, start + index.width, -1)
                covered = np.cumsum(change[:-1]) > 0
                doc_of = lambda at: np.searchsorted(words.bounds, at, side="right") - 1
                before = np.concatenate(([False], covered[:-1]))
                before[words.bounds[:-1][words.bounds[:-1] < len(before)]] = False
                after = np.concatenate((covered[1:], [False])) if len(covered) else covered
                after[words.bounds[1:][words.bounds[1:] > 0] - 1] = False
                starts, ends = np.flatnonzero(covered & ~before), np.flatnonzero(covered & ~after) + 1
                spans: list[list] = [[] for _ in range(last - first)]
                for d, a, b in zip(doc_of(starts).tolist(), starts.tolist(), ends.tolist(), strict=True):
                    spans[d].append({"start": a - int(words.bounds[d]), "end": b - int(words.bounds[d])})
                items: list[list] = [[] for _ in range(last - first)]
                for index, start, entry in found:
                    doc = doc_of(start)
                    for d in np.unique(doc).tolist():
                        items[d] += [names[i] for i in _items_of(index, entry[doc == d]).tolist() if names[i] is not None]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), pa.array(np.diff(words.bounds)),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(items, pa.list_(pa.string())),
                ], ["doc_id", "n_words", "spans", "items"])

    return documents.select("doc_id", "text").mapInArrow(scan, schema)


#: Words within sorted spans that may overlap.
COVERED_WORDS = """aggregate(spans, struct(0L as n, 0L as upto), (a, s) -> struct(
    a.n + greatest(0L, s.end - greatest(a.upto, s.start)) as n, greatest(a.upto, s.end) as upto), a -> a.n)"""


def contamination_summary(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words within benchmark passages, and number and digest of the items found."""
    found = find_contamination(documents, benchmark)
    return found.select(
        "doc_id", "n_words", F.expr(COVERED_WORDS).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
