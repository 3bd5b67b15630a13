"""Near-duplicate documents: an exact Jaccard join on word shingles by partitioning their universe.

The hash range of shingles is cut into segments, so each document's set falls into parts. Two sets
that are similar enough differ in at most H elements, hence in at most H segments: a document with
more than H non-empty parts shares a whole part with every partner. Parts are hashed to keys, and
documents that share a key are candidates.

*Size bands.* The number of segments follows the size of the sets; a document also enters the band
below its own where partners may lie.

*Allocation by cost.* H + 1 parts are enough. All documents order parts alike, first those without
any frequent shingle, then larger ones, so that boilerplate shared by many texts rarely serves as a
key. Documents with too few non-empty parts add one-deletion neighbourhoods (each part without each
one of its shingles), which count twice towards H + 1, and, if even that is too little, also all
shingles. Only pairs of two such documents need them, so they meet apart from the others.

Candidates are verified on the full sets, in two steps that need few comparisons in large groups of
copies but lose no link: first each document against the most central one that it shares a key with;
then, within each key, those pairs that are not connected yet and whose bitmaps leave it possible.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldchain.llm.staging import connected, staged
from coldchain.llm.words import SPACED, find_words, mix, text_blocks, windows

SHINGLE_WORDS = 5
#: Sets link when 100 * intersection >= 80 * union.
PERCENT = 80
#: Share of the documents from which a shingle counts as frequent.
FREQUENT = 0.002
#: Documents that meet under one key in one group; more frequent keys are dealt to several groups.
GROUP_DOCUMENTS = 2000

#: First set size of each band; the last one also takes everything above.
BANDS = [ceil(4 * 2.6**k) for k in range(24)]
#: Segments of each band: about 3.3 shingles in each for the largest sets that enter it.
SEGMENTS = [ceil(1.25 * 4 * 2.6 ** (k + 1) / 3.3) for k in range(24)]


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, sorted distinct shingle hashes of each text), a few megabytes of text at a time."""
    for first, last, data, offsets in text_blocks(column):
        hashes, bounds = windows(find_words(data, offsets, SPACED), SHINGLE_WORDS)
        sets = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            s = np.sort(hashes[a:b])
            sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))] if len(s) > 1 else s)
        yield first, sets


def set_keys(s: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set, and for each the number of documents expected to have it (0: few).

    ``frequency`` has the number of documents with each shingle, 0 for those not frequent.
    """
    n = len(s)
    if n < BANDS[0]:  # smaller sets link only with equal ones
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    own = int(np.searchsorted(BANDS, n, side="right")) - 1
    differ = n * (100 - PERCENT) // PERCENT  # at most, from any partner
    mixed = mix(s)
    keys, costs = [], []
    for band in {own, own - 1} if own and PERCENT * n < 100 * BANDS[own] else {own}:
        segment = ((s >> np.uint64(32)) * np.uint64(SEGMENTS[band])) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        sizes = np.diff(np.append(starts, n))
        space = (segment[starts] << np.uint64(8)) + np.uint64(band)
        content = np.add.reduceat(mixed, starts)
        key, cost = mix(content + mix(space)), np.minimum.reduceat(frequency, starts)
        if len(key) > differ:
            chosen = np.lexsort((key, -sizes, cost))[: differ + 1]
            keys.append(key[chosen])
            costs.append(cost[chosen])
            continue
        keys.append(key)
        costs.append(cost)
        part = np.repeat(np.arange(len(starts)), sizes)
        shorter = sizes[part] > 1
        apart = mix(space + np.uint64(1 << 60))
        keys += [mix(content + apart), mix(content[part] - mixed + apart[part])[shorter]]
        costs += [np.zeros(len(key), np.int64), np.zeros(int(shorter.sum()), np.int64)]  # equal for equal keys
        if np.minimum(sizes, 2).sum() <= differ:  # two such sets may differ in all of these
            keys.append(mix(mixed + np.uint64(band)))
            costs.append(frequency)
    return np.concatenate(keys), np.concatenate(costs)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each document's set, and the shingles that several documents nearby share."""
    names = ["doc_id", "n_shingles", "digest", "shared", "times"]

    def shared(held: list[np.ndarray]) -> tuple[list[int], list[int]]:
        values, times = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.uint64), np.zeros(0, int))
        often = times >= max(3, FREQUENT * len(held))
        return values[often].view(np.int64).tolist(), times[often].tolist()

    held, seen = [], set()
    for batch in batches:
        for first, sets in shingle_sets(batch.column(1)):
            digests = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            for s, d in zip(sets, digests, strict=True):
                if d not in seen:
                    seen.add(d)
                    held.append(s)
            tokens: list = [[] for _ in sets]
            times: list = [[] for _ in sets]
            if sum(map(len, held)) >= 1_000_000:
                tokens[0], times[0] = shared(held)
                held, seen = [], set()
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(tokens, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))], names)
    tokens, times = shared(held)
    yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([-1], pa.int64()), pa.array([None], pa.binary()), pa.array([tokens], pa.list_(pa.int64())), pa.array([times], pa.list_(pa.int64()))], names)


def _frequent(described: DataFrame, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in a share of at least ``FREQUENT`` / 2 of the documents, with their counts.

    Their number is at most the mean set size times 2 / ``FREQUENT``, whatever the number of documents.
    """
    pairs = described.where("size(shared) > 0").select(F.explode(F.arrays_zip("shared", "times")).alias("x"))
    rows = pairs.groupBy("x.shared").agg(F.sum("x.times").alias("n")).where(F.col("n") >= max(3, FREQUENT / 2 * documents)).toArrow()
    tokens = rows["shared"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], rows["n"].to_numpy()[order]


def _keys(documents: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Rows (key, doc, n, groups, same) of all documents; ``same`` is equal for equal sets.

    Copies within a task give one set of rows.
    """
    sent = documents.sparkSession.sparkContext.broadcast(frequent)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts = sent.value
        seen = set()
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1)):
                ids = batch.column(0).slice(first, len(sets)).to_pylist()
                made = []
                for doc, s in zip(ids, sets, strict=True):
                    digest = blake2b(s.tobytes(), digest_size=16).digest()
                    if doc is None or digest in seen:
                        continue
                    seen.add(digest)
                    frequency = np.zeros(len(s), np.int64)
                    if len(tokens):
                        at = np.minimum(np.searchsorted(tokens, s), len(tokens) - 1)
                        frequency = np.where(tokens[at] == s, counts[at], 0)
                    key, cost = set_keys(s, frequency)
                    same = np.full(len(key), int.from_bytes(digest[:8], "little", signed=True))
                    made.append((key, np.full(len(key), doc), np.full(len(key), len(s)), cost // GROUP_DOCUMENTS + 1, same))
                if made:
                    key, doc, n, groups, same = map(np.concatenate, zip(*made, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(doc), pa.array(n.astype(np.int32)), pa.array(groups.astype(np.int32)), pa.array(same)], ["key", "doc", "n", "groups", "same"])

    return documents.mapInArrow(emit, "key long, doc long, n int, groups int, same long")


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parity bitmaps: each shingle of the set flips one bit, at least four times as many as shingles.

    Two bitmaps differ in no more bits than the sets do in shingles. Halves can be folded together,
    which keeps that true, so bitmaps of different length compare.
    """
    for batch in batches:
        made = []
        for _, sets in shingle_sets(batch.column(batch.schema.get_field_index("text"))):
            for s in sets:
                bits = 1 << max(6, (4 * len(s) - 1).bit_length())
                flips = np.bincount((mix(s) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                made.append(np.packbits(flips.astype(bool)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index("doc_id")), pa.array(made, pa.binary())], ["doc", "sketch"])


def _open_pairs(table: pa.Table) -> pa.Table:
    """Pairs of documents under one key that aren't connected yet and may still be similar enough."""
    doc, n, component, part = (table[c].to_numpy().astype(np.int64) for c in ("doc", "n", "component", "part"))
    sketches = table["sketch"].to_pylist()
    size = min(map(len, sketches))
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(x, dtype=np.uint64).reshape(-1, size // 8), axis=0) for x in sketches])
    apart = table["i"][0] != table["j"][0]
    a, b = [], []
    for i in range(len(doc) - 1):
        rest = slice(i + 1, None)
        may = (component[rest] != component[i]) & (np.minimum(n[rest], n[i]) * 100 >= np.maximum(n[rest], n[i]) * PERCENT)
        near = np.flatnonzero(may & (part[rest] != part[i]) if apart else may) + i + 1
        differ = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64)
        near = near[differ * (100 + PERCENT) <= (n[near] + n[i]) * (100 - PERCENT)]
        a.append(np.minimum(doc[near], doc[i]))
        b.append(np.maximum(doc[near], doc[i]))
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)} if a else {"a": doc[:0], "b": doc[:0]})


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: dict[int, np.ndarray] = {}
            for name in ("a", "b"):
                ids, first = np.unique(batch.column(name).to_numpy(), return_index=True)
                new = np.array([i not in sets for i in ids.tolist()])
                found = [s for _, part in shingle_sets(batch.column(f"text_{name}").take(pa.array(first[new]))) for s in part]
                sets.update(zip(ids[new].tolist(), found, strict=True))
            linked = []
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
                both = np.sort(np.concatenate((sets[a], sets[b])))
                common = np.count_nonzero(both[1:] == both[:-1])
                linked.append(100 * common >= PERCENT * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked))

    for name in ("b", "a"):  # the shared partner last, so that its text comes once in a batch
        pairs = pairs.join(texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}")), name)
    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): n_shingles and component_id, the smallest doc_id reachable by links.

    Words are runs between ASCII white space, A-Z read as a-z; a set holds the distinct runs of five
    words, or the whole text if it has fewer. NULL and empty texts have empty sets and link with
    nothing. doc_id is a unique long; rows without one are left out.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    described = staged(documents.mapInArrow(_describe, "doc_id long, n_shingles long, digest binary, shared array<long>, times array<long>"), "shingle-sets")
    sets = described.where("n_shingles >= 0").select("doc_id", "n_shingles", "digest")
    first = sets.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    copies = sets.join(first, "digest").select(F.col("doc_id").alias("a"), "b").where("a > b")

    # documents with equal sets are linked already and have equal keys, so one of them stands for all
    keys = _keys(documents, _frequent(described, sets.count())).withColumn("part", F.expr("cast(pmod(same, groups) as int)")).repartition("key", "part")
    alike = Window.partitionBy("key", "part", "same").orderBy("doc")
    members = keys.withColumn("copy", F.row_number().over(alike)).where("copy = 1")
    members = members.withColumn("size", F.count("*").over(Window.partitionBy("key", "part"))).where("size > 1 or groups > 1")
    members = staged(members.select("key", "part", "groups", "doc", "n", "size"), "shared-keys")
    texts = staged(documents.join(members.select(F.col("doc").alias("doc_id")).distinct(), "doc_id"), "candidate-texts")

    # an original shares more keys with its copies than they do with each other, so it makes the best hub
    weight = members.groupBy("doc").agg(F.sum(F.log2("size")).alias("weight"))
    ranked = members.join(weight, "doc").select("key", "part", "doc", F.struct("weight", (-F.col("doc")).alias("minus"), "n").alias("rank"))
    hubs = ranked.groupBy("key", "part").agg(F.max("rank").alias("hub"))
    best = hubs.groupBy("key").agg(F.max("hub").alias("best"))
    alike_in_size = F.least("n", "hub.n") * 100 >= F.greatest("n", "hub.n") * PERCENT
    near = members.select("key", "part", "doc", "n").join(hubs, ["key", "part"]).where(alike_in_size).groupBy("doc").agg(F.max("hub").alias("hub"))
    pairs = near.select("doc", (-F.col("hub.minus")).alias("hub")).union(hubs.join(best, "key").where("hub != best").select(-F.col("hub.minus"), -F.col("best.minus")))
    pairs = pairs.where("doc != hub").select(F.col("hub").alias("a"), F.col("doc").alias("b")).distinct()
    links = staged(_verified(pairs, texts).union(copies), "near-links")
    groups = connected(links)

    placed = members.join(groups.withColumnRenamed("id", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    open_ = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"), F.sum(F.xxhash64("doc").cast("decimal(20,0)")).alias("who"))
    open_ = open_.where("low < high").groupBy("size", "who").agg(F.min("key").alias("key"))  # keys of the same documents need one look
    # dealt anew by the documents counted under each key, as many may share one whose shingles aren't frequent
    open_ = open_.select("key", F.ceil(F.col("size") / GROUP_DOCUMENTS).cast("int").alias("groups"))
    placed = placed.drop("groups", "part").join(open_, "key").withColumn("part", F.expr("cast(pmod(xxhash64(doc), groups) as int)"))
    placed = staged(placed.select("key", "part", "groups", "doc", "n", "component"), "open-keys")
    sketches = texts.join(placed.select(F.col("doc").alias("doc_id")).distinct(), "doc_id").mapInArrow(_sketch, "doc long, sketch binary")
    dealt = placed.join(sketches, "doc").withColumn("other", F.explode(F.expr("sequence(0, groups - 1)")))
    dealt = dealt.withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")})
    rest = dealt.groupBy("key", "i", "j").applyInArrow(_open_pairs, "a long, b long").distinct()
    more = staged(_verified(rest, texts), "more-links")
    if not more.isEmpty():
        groups = connected(links.union(more))
    return sets.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
