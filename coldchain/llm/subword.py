"""Encoding texts to subword ids and back, as a trained merge-type (BPE) piece model does.

A prefix table gives the ids in one pass over a word instead of repeated merging. In a merge-type
model every prefix of a word has exactly one last piece: the piece ending there whose predecessor,
the last piece of the shorter prefix, is compatible with it, meaning that the two side by side
encode to just those two. An Aho-Corasick automaton yields the pieces that end at each character,
compatibility of a pair is tested once and remembered, and the ids follow by walking the table
backwards from the end of the word. The new words of a batch fill their tables side by side.

The model must leave text as it is before splitting (identity normalisation, white space kept, one
space put in front), which ``PieceTable`` checks.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldchain.llm.words import EXACT, release_memory, run_hashes

SPACE = "▁"  # stands for a space within pieces
MODEL_FILE = "piece_bpe_32k.model"
#: Encoded words that a task remembers; it starts afresh when they are this many.
REMEMBERED_WORDS = 100_000
#: Remembered pair tests; a later pair takes the slot of an earlier one.
PAIR_SLOTS = 1 << 20
#: Bytes of text that a task encodes at once; a longer text is encoded alone.
BATCH_BYTES = 500_000


class PieceTable:
    """Pieces, scores and remembered results of one model; made once in each Python worker."""

    _made: dict[int, PieceTable] = {}

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        probe = "  Ａ ﬁ  x "
        if processor.normalize(probe) != (" " + probe).replace(" ", SPACE):
            raise ValueError("the model changes texts before it splits them; only identity normalisation is supported")
        size = processor.vocab_size()
        self.names = [processor.id_to_piece(i) for i in range(size)]
        self.id, self.score = {}, {}
        self.byte_id = [0] * 256
        self.bytes = [b""] * size
        for i, name in enumerate(self.names):
            if processor.is_byte(i):
                self.byte_id[int(name[3:5], 16)] = i
                self.bytes[i] = bytes([int(name[3:5], 16)])
            elif processor.is_unknown(i):
                self.bytes[i] = " ⁇ ".encode()
            elif not processor.is_control(i) and not processor.is_unused(i):
                self.id[name], self.score[name] = i, processor.get_score(i)
                self.bytes[i] = name.replace(SPACE, " ").encode()
        self.cuts = self._cuts().ravel()
        self.unknown = re.compile("([^" + "".join(map(re.escape, sorted({c for name in self.id for c in name}))) + "])").split
        self.edges: dict[int, tuple[list, list]] = {}
        self.pairs = np.full(PAIR_SLOTS, -1, dtype=np.int64)
        self.words: dict[int, bytes] = {}
        self._build_automaton()

    @classmethod
    def of(cls, model: bytes) -> PieceTable:
        key = hash(model)
        if key not in cls._made:
            cls._made[key] = cls(model)
        return cls._made[key]

    def _cuts(self) -> np.ndarray:
        """Which neighbouring bytes no piece has side by side, so that texts can be cut between them.

        Bytes of characters beyond ASCII count as one kind and are never cut from each other.
        """
        kind = lambda c: ord(" " if c == SPACE else c) if c == SPACE or c < "\x80" else 128
        cuts = np.ones((256, 256), dtype=bool)
        cuts[128:, 128:] = False
        for a, b in {(kind(a), kind(b)) for name in self.id for a, b in zip(name, name[1:], strict=False)}:
            cuts[a if a < 128 else slice(128, None), b if b < 128 else slice(128, None)] = False
        return cuts

    def _build_automaton(self) -> None:
        """Aho-Corasick automaton over the most used characters, as arrays that many words walk at once.

        ``step[state, character]`` is the next state; ``piece[state]`` the piece that ends there, and
        ``link[state]`` the state of the next shorter piece that ends there too.
        """
        used = Counter(c for name in self.id for c in name)
        self.classes = np.full(0x110000, 0, dtype=np.uint8)  # 0: a character left to encode_slowly
        for k, (c, _) in enumerate(used.most_common(255)):
            self.classes[ord(c)] = k + 1
        children: list[dict[int, int]] = [{}]
        piece, depth = [-1], [0]
        for name, i in self.id.items():
            codes = self.classes[[ord(c) for c in name]].tolist()
            if 0 in codes:
                continue
            state = 0
            for c in codes:
                if c not in children[state]:
                    children[state][c] = len(children)
                    children.append({})
                    piece.append(-1)
                    depth.append(depth[state] + 1)
                state = children[state][c]
            piece[state] = i
        self.step = np.zeros((len(children), 256), dtype=np.min_scalar_type(len(children)))
        self.piece = np.array(piece, dtype=np.int32)
        self.link = np.zeros(len(children), dtype=np.int32)
        shorter = np.zeros(len(children), dtype=np.int32)
        for state in np.argsort(depth, kind="stable").tolist():
            fail = shorter[state]
            row = self.step[fail].copy()
            self.link[state] = fail if self.piece[fail] >= 0 else self.link[fail]
            for c, child in children[state].items():
                shorter[child] = row[c] if state else 0
                row[c] = child
            self.step[state] = row
        self.length = np.array([len(name) for name in self.names], dtype=np.int32)

    def merged(self, text: str) -> tuple[list[str], list[str]]:
        """Pieces of a short text by plain merging, and what they were before the last merge.

        The neighbours whose joint piece has the best score are merged first, then the leftmost.
        """
        parts, before = list(text), []
        while True:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.score), default=None)
            if best is None:
                return parts, before
            i, before = -best[1], list(parts)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _edges(self, piece: int) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """What stands at the left and right edge while the piece is merged, each with the score of the merge that ends it."""
        if piece not in self.edges:
            name = self.names[piece]
            left, right = [(name, -np.inf)], [(name, -np.inf)]
            parts, before = self.merged(name)
            if len(parts) == 1 and before:
                score = self.score[name]
                a, b = self._edges(self.id[before[0]])[0], self._edges(self.id[before[1]])[1]
                left = [*a[:-1], (a[-1][0], score), *left]
                right = [*b[:-1], (b[-1][0], score), *right]
            self.edges[piece] = left, right
        return self.edges[piece]

    def compatible(self, left: int, right: int) -> bool:
        """Whether two pieces side by side encode to just these two: no merge across them comes first."""
        a, b = self._edges(left)[1], self._edges(right)[0]
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self.score.get(x + y)
            if across is not None and across > x_ends and across >= y_ends:
                return False
            if x_ends == y_ends == -np.inf:
                return True
            if x_ends >= y_ends:
                i += 1
            else:
                j += 1

    def _all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``compatible`` for many pairs; left -1 (a word begins) goes with any piece. Results are kept by slot."""
        key = (left.astype(np.int64) << 20) | right
        slot = ((key * 0x9E3779B97F4A7C1) >> 20) & (PAIR_SLOTS - 1)
        found = self.pairs[slot]
        unknown = np.flatnonzero(((found >> 1) != key) & (left >= 0))
        if len(unknown):
            keys, first, back = np.unique(key[unknown], return_index=True, return_inverse=True)
            values = np.array([k << 1 | self.compatible(k >> 20, k & 0xFFFFF) for k in keys.tolist()])
            self.pairs[slot[unknown[first]]] = values
            found[unknown] = values[back]
        return ((found & 1) == 1) | (left < 0)

    def encode_slowly(self, word: str) -> bytes:
        """Ids of one word by plain merging; characters that are no piece become their UTF-8 bytes."""
        parts = [p for known in self.unknown(word) for p in (self.merged(known)[0] if known else [])]
        return array("i", [i for p in parts for i in ([self.id[p]] if p in self.id else [self.byte_id[b] for b in p.encode()])]).tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of many words, each as 32-bit integers."""
        size = np.array([len(w) for w in words])
        codes = self.classes[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]
        begin = np.cumsum(size) - size
        order = np.argsort(-size, kind="stable")
        size, begin = size[order], begin[order]
        n, longest = len(words), int(size[0])
        last = np.full((longest + 1, n), -1, dtype=np.int32)
        state = np.zeros(n, dtype=np.int32)
        known = np.ones(n, dtype=bool)
        for at in range(longest):
            open_ = int(np.searchsorted(-size, -at, side="left"))  # words longer than at
            code = codes[begin[:open_] + at]
            known[:open_] &= code > 0
            state = self.step[state[:open_], code]
            left = np.flatnonzero(known[:open_])
            match = state[left]
            match = np.where(self.piece[match] >= 0, match, self.link[match])
            while len(left):
                piece = self.piece[match]
                fits = self._all_compatible(last[at + 1 - self.length[piece], left], piece)
                last[at + 1, left[fits]] = piece[fits]
                left, match = left[~fits], self.link[match[~fits]]
                more = match > 0
                left, match = left[more], match[more]
        ids = np.zeros((n, longest), dtype=np.int32)
        end, column = np.where(known, size, 0), np.full(n, longest)
        while len(left := np.flatnonzero(end > 0)):
            piece = last[end[left], left]
            column[left] -= 1
            ids[left, column[left]] = piece
            end[left] -= self.length[piece]
        out: list[bytes] = [b""] * n
        data, width = ids.tobytes(), 4 * longest
        for row, (i, c, fine) in enumerate(zip(order.tolist(), column.tolist(), known.tolist(), strict=True)):
            out[i] = data[row * width + 4 * c : (row + 1) * width] if fine else self.encode_slowly(words[i])
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts: all ids as 32-bit integers, and each text's bounds among them."""
        coded = [(" " + t.replace(SPACE, " ")).encode() if t else b"" for t in texts]
        data = np.frombuffer(b"".join(coded), dtype=np.uint8)
        texts_at = np.cumsum([0, *map(len, coded)])
        if not len(data):
            return np.zeros(0, dtype=np.int32), texts_at
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = self.cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        cut[texts_at] = True
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        hashes, first, word = np.unique(run_hashes(data, starts, ends, EXACT), return_index=True, return_inverse=True)
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        known = list(map(self.words.get, hashes.tolist()))
        new = [i for i, ids in enumerate(known) if ids is None]
        if new:
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            whole = data.tobytes()
            for i, ids in zip(new, self.encode_words([whole[a:b].decode().replace(" ", SPACE) for a, b in spans]), strict=True):
                known[i] = ids
            self.words.update((h, known[i]) for h, i in zip(hashes[new].tolist(), new, strict=True))
        sizes = np.array(list(map(len, known))) >> 2
        flat = np.frombuffer(b"".join(known), dtype=np.int32)
        counts = sizes[word]
        made = np.concatenate(([0], np.cumsum(counts)))
        ids = flat[np.repeat((np.cumsum(sizes) - sizes)[word] - made[:-1], counts) + np.arange(made[-1])]
        return ids, made[np.searchsorted(starts, texts_at)]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding put in front."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def load_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default the 32,000-piece model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_texts(df: DataFrame, model: bytes, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the column ``ids`` (array<int>) with the whole text's ids, without begin or end marks.

    With ``decoded``, also add a column of that name with the text that the ids stand for; doing both
    at once takes one Python worker, and its tables, for each task instead of two. NULL and empty
    texts have no ids, and an empty decoded text. Other columns pass unchanged; those named like new
    ones are replaced.
    """
    new = [T.StructField(ids, T.ArrayType(T.IntegerType())), *([T.StructField(decoded, T.StringType())] if decoded else [])]
    kept = [f for f in df.schema.fields if f.name not in (ids, decoded)]
    schema = T.StructType([*kept, *new])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable.of(model)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(batch):
                end = max(int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + BATCH_BYTES, "right")), start + 1)
                made, bounds = table.encode([t or "" for t in column.slice(start, end - start).to_pylist()])
                columns = [pa.ListArray.from_arrays(bounds.astype(np.int32), made)]
                if decoded:
                    columns.append(pa.array([table.decode(made[a:b].tolist()) for a, b in zip(bounds, bounds[1:], strict=False)], pa.string()))
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*(rows.column(batch.schema.get_field_index(f.name)) for f in kept), *columns], schema.names)
                start = end
            release_memory()

    return df.mapInArrow(task, schema)


def decode_ids(df: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the text of the ids. NULL reads as no ids, which give an empty text."""
    kept = [f for f in df.schema.fields if f.name != text]
    schema = T.StructType([*kept, T.StructField(text, T.StringType())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = PieceTable.of(model).decode
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                texts = [decode(x or []) for x in rows.column(batch.schema.get_field_index(ids)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(rows.column(batch.schema.get_field_index(f.name)) for f in kept), pa.array(texts, pa.string())], schema.names)

    return df.mapInArrow(task, schema)


def token_digests(df: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Encode and decode every text: number of ids, digest of the ids, digest of the decoded text."""
    coded = encode_texts(df, model, text, "ids", "decoded")
    return coded.select(
        *(c for c in df.columns if c != text and c not in ("ids", "decoded")),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
