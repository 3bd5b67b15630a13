"""Encoding texts to the ids of a byte-level BPE vocabulary, and decoding them.

A text is split into pre-tokens, and the bytes of each are merged on their own, the pair of lowest rank
first. Long texts are cut into chunks that overlap, which tasks split and encode side by side. The
first pre-tokens of a chunk may be wrong, as it begins anywhere, but where one ends depends only on
where it starts: from the first boundary that both chunks find in their overlap, they agree, and there
their ids are joined. Only ids travel to the task that joins them.

A chunk ends only where the overlap holds a letter followed by another character: a pre-token ends
there from wherever one started, so the chunks always meet, however long a run of letters may be.

Letters and digits are those of the installed ``regex`` package; a library built on another version of
Unicode may split texts with characters that one of the two doesn't know otherwise.
"""

from __future__ import annotations

import os
from array import array
from base64 import b64decode
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldchain.llm.words import EXACT, run_hashes

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: What pre-tokens are; ``Vocabulary.starts`` finds the same ones for many texts at once.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of a chunk, and how many of the next one it sees.
CHUNK, OVERLAP = 100_000, 1_000
#: Bytes of text that a task encodes at once.
BATCH_BYTES = 500_000
#: Pre-tokens that a task remembers; when they are this many, those not used since it last had as many go.
REMEMBERED = 200_000

_NONE = 1 << 31  # above every rank
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_LETTER_ENDS = regex.compile(r"\p{L}(?=\P{L})")


class Vocabulary:
    """Tokens, their ranks and remembered pre-tokens of one vocabulary; made once in each Python worker."""

    _made: dict[int, Vocabulary] = {}

    def __init__(self, ranks: bytes):
        self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.known: dict[int, bytes] = {}
        self.earlier: dict[int, bytes] = {}
        every = "".join(map(chr, [*range(0xD800), *[0] * 0x800, *range(0xE000, 0x110000)]))
        self.kinds = np.full(len(every), _OTHER, dtype=np.uint8)
        for kind, characters in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
            for run in regex.finditer(characters, every):
                self.kinds[run.start() : run.end()] = kind

    @classmethod
    def of(cls, ranks: bytes) -> Vocabulary:
        key = hash(ranks)
        if key not in cls._made:
            cls._made[key] = cls(ranks)
        return cls._made[key]

    def merge(self, data: bytes) -> list[int]:
        """Ids of one pre-token: neighbours whose joint rank is lowest are merged first, then the leftmost."""
        rank = self.ranks.get
        if data in self.ranks:
            return [self.ranks[data]]
        if len(data) > 100:
            return self.merge_long(data)
        parts = [data[i : i + 1] for i in range(len(data))]
        joint = [rank(data[i : i + 2], _NONE) for i in range(len(data) - 1)]
        while joint and (lowest := min(joint)) < _NONE:
            i = joint.index(lowest)
            parts[i] += parts.pop(i + 1)
            del joint[i]
            if i:
                joint[i - 1] = rank(parts[i - 1] + parts[i], _NONE)
            if i < len(joint):
                joint[i] = rank(parts[i] + parts[i + 1], _NONE)
        return [self.ranks[p] for p in parts]

    def merge_long(self, data: bytes) -> list[int]:
        """``merge`` with the neighbours in a queue, so the time grows hardly faster than the text."""
        rank = self.ranks.get
        n = len(data)
        end = list(range(1, n + 1))  # of the part that starts here; 0: no part does
        before = list(range(-1, n))  # start of the part on the left
        queue = [(r, i) for i in range(n - 1) if (r := rank(data[i : i + 2])) is not None]
        heapify(queue)
        while queue:
            r, i = heappop(queue)
            middle = end[i]
            if not middle or middle == n or rank(data[i : end[middle]]) != r:
                continue  # one of the two was merged since
            end[i], end[middle] = end[middle], 0
            if end[i] < n:
                before[end[i]] = i
                if (r := rank(data[i : end[end[i]]])) is not None:
                    heappush(queue, (r, i))
            if i and (r := rank(data[before[i] : end[i]])) is not None:
                heappush(queue, (r, before[i]))
        return [self.ranks[data[i : end[i]]] for i in range(n) if end[i]]

    def starts(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where the pre-tokens of joined texts start; ``first`` marks the first character of each text."""
        kind = self.kinds[codes]
        begins = first.copy()
        begins[1:] |= kind[1:] != kind[:-1]
        # Of white space before other characters the last one stands alone, or with them if it is a space.
        last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~first[1:])
        begins[last] = True
        begins[last[codes[last] == ord(" ")] + 1] = False
        padded = np.concatenate((np.where(first, codes | 1 << 31, codes), [1 << 31] * 3))  # no ending crosses texts
        quotes = np.flatnonzero(begins & (codes == ord("'")))
        a, b = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(a, [ord(c) for c in "stmd"])
        long = np.zeros(len(a), dtype=bool)
        for x, y in ("re", "ve", "ll"):
            long |= (a == ord(x)) & (b == ord(y))
        begins[quotes[short | long] + 1] = False
        ends = np.concatenate((quotes[short] + 2, quotes[long] + 3))
        begins[ends[ends < len(codes)]] = True
        return np.flatnonzero(begins)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids of several texts, each text's bounds among them, where pre-tokens start, and how many ids each has."""
        whole = "".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        if not whole:
            none = np.zeros(0, dtype=np.int32)
            return none, bounds, none, none
        codes = np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32)
        first = np.zeros(len(codes) + 1, dtype=bool)
        first[bounds] = True
        starts = self.starts(codes, first[:-1])
        data = whole.encode()
        if len(data) == len(codes):
            at = np.append(starts, len(codes))
        else:
            at = np.concatenate(([0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))))[np.append(starts, len(codes))]
        hashes, example, piece = np.unique(run_hashes(np.frombuffer(data, dtype=np.uint8), at[:-1], at[1:], EXACT), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.earlier, self.known = self.known, {}
        found = list(map(self.known.get, hashes.tolist()))
        for i, ids in enumerate(found):
            if ids is None:
                ids = self.earlier.get(int(hashes[i]))
                found[i] = ids or array("i", self.merge(data[at[example[i]] : at[example[i] + 1]])).tobytes()
                if len(found[i]) < 400:
                    self.known[int(hashes[i])] = found[i]
        sizes = np.array(list(map(len, found))) >> 2
        counts = sizes[piece]
        before = np.concatenate(([0], np.cumsum(counts)))
        flat = np.frombuffer(b"".join(found), dtype=np.int32)
        ids = flat[np.repeat((np.cumsum(sizes) - sizes)[piece] - before[:-1], counts) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, bounds)], starts, counts

    def encode_chunk(self, text: str, next_at: int, overlap: int) -> tuple[list[int], ...]:
        """Ids of a chunk, and where pre-tokens start in its first ``overlap`` characters and in those from ``next_at`` on.

        Each start comes with the number of ids before it.
        """
        ids, _, at, counts = self.encode([text])
        before = np.cumsum(counts) - counts
        head, tail = at < overlap, at >= next_at
        return ids.tolist(), at[head].tolist(), before[head].tolist(), (at[tail] - next_at).tolist(), before[tail].tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def load_ranks(path: str | None = None) -> bytes:
    """The file of ranks; by default the one of 50,000 tokens in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def cut(text: str, chunk: int, overlap: int) -> Iterator[tuple[int, int]]:
    """Where chunks start, and where the next one does (the end of the text for the last)."""
    start, end = 0, chunk
    while end < len(text):
        if _LETTER_ENDS.search(text, end, end + overlap):
            yield start, end
            start = end
        end += chunk
    yield start, len(text)


def join_chunks(chunks: list[dict]) -> list[int]:
    """Ids of a text from those of its chunks in order, joined at the first boundary that neighbours share."""
    out, begin = [], 0
    for left, right in zip(chunks, chunks[1:], strict=False):
        ends, starts = dict(zip(left["tail"], left["tail_ids"], strict=True)), dict(zip(right["head"], right["head_ids"], strict=True))
        meet = min(ends.keys() & starts.keys())
        out += left["ids"][begin : ends[meet]]
        begin = starts[meet]
    return out + chunks[-1]["ids"][begin:]


def encode_texts(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", decoded: str = "decoded", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Replace the column ``text`` by ``ids`` (array<int>), the ids of the whole text, and ``decoded``, their bytes.

    NULL and empty texts have no ids and no bytes. Strings of special tokens are ordinary text. Other
    columns pass unchanged; those named like new ones are replaced.
    """
    rest = [c for c in df.columns if c not in (text, ids, decoded)]
    rows = df.select(F.struct(*rest).alias("rest") if rest else F.lit(None).cast("string").alias("rest"), F.col(text).alias("text"))
    kind = rows.schema["rest"]
    out = T.StructType([kind, *T._parse_datatype_string("ids array<int>, decoded binary").fields])
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.of(ranks)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(batch):
                end = max(int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + BATCH_BYTES, "right")), start + 1)
                part = batch.slice(start, end - start)
                made, bounds, _, _ = vocabulary.encode([t or "" for t in part.column(1).to_pylist()])
                texts = [vocabulary.decode(made[a:b].tolist()) for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(bounds.astype(np.int32), made), pa.array(texts, pa.binary())], out.names)
                start = end

    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                whole = batch.column(2)[i].as_py()
                for number, (start, end) in enumerate(cut(whole, chunk, overlap)):
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(i, 1), batch.column(1).slice(i, 1), pa.array([number]), pa.array([whole[start : end + overlap]]), pa.array([end - start]),
                    ], pieces.names)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.of(ranks)
        kinds = [pa.list_(pa.int32()), *[pa.list_(pa.int64())] * 4]
        for batch in batches:
            for i in range(len(batch)):
                made = vocabulary.encode_chunk(batch.column(3)[i].as_py(), batch.column(4)[i].as_py(), overlap)
                columns = [pa.array([m], k) for m, k in zip(made, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(i, 1) for c in range(3)), *columns], coded.names)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = Vocabulary.of(ranks).decode
        for batch in batches:
            for i in range(len(batch)):
                made = join_chunks(batch.column(1)[i].as_py())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), pa.array([made], pa.list_(pa.int32())), pa.array([decode(made)])], out.names)

    row = T.StructField("row", T.LongType())
    pieces = T.StructType([row, kind, *T._parse_datatype_string("number long, text string, next_at long").fields])
    coded = T.StructType([row, kind, *T._parse_datatype_string(
        "number long, ids array<int>, head array<long>, head_ids array<long>, tail array<long>, tail_ids array<long>").fields])
    chunks = rows.where(is_long).select(F.monotonically_increasing_id().alias("row"), "rest", "text").mapInArrow(cut_texts, pieces)
    chunks = chunks.repartition("row", "number").mapInArrow(encode_chunks, coded)
    in_order = F.sort_array(F.collect_list(F.struct("number", "ids", "head", "head_ids", "tail", "tail_ids")))
    joined = chunks.groupBy("row").agg(F.first("rest").alias("rest"), in_order.alias("chunks")).select("rest", "chunks").mapInArrow(join, out)
    both = rows.where(~is_long).mapInArrow(encode, out).union(joined)
    return both.select(*(F.col("rest")[c].alias(c) for c in rest), F.col("ids").alias(ids), F.col("decoded").alias(decoded))


def decode_ids(df: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the column ``decoded`` (binary) with the joined bytes of the ids; NULL reads as no ids.

    A column named like ``decoded`` is replaced.
    """
    kept = [f for f in df.schema.fields if f.name != decoded]
    schema = T.StructType([*kept, T.StructField(decoded, T.BinaryType())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = Vocabulary.of(ranks).decode
        for batch in batches:
            texts = [decode(x or []) for x in batch.column(batch.schema.get_field_index(ids)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(f.name)) for f in kept), pa.array(texts, pa.binary())], schema.names)

    return df.mapInArrow(task, schema)


def token_digests(df: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Encode and decode every text: number of ids, digest of the ids, digest of the decoded bytes."""
    coded = encode_texts(df, ranks, text)
    return coded.select(
        *(c for c in df.columns if c not in (text, "ids", "decoded")),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
