"""Spelling variants: words of a corpus that differ from another, much more frequent one by one edit.

Words with at most one edit between them still have at most one when their letters are replaced by a
few symbols. So every word is looked up among the others by such reduced spellings: its own, those
with one symbol replaced, and those with one left out. A pair is looked up from one side only, that of
the longer word or of the smaller symbol, which together finds all pairs once. The lookups are
joined by their hashes; the true words decide whether a pair is one edit apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldchain.llm.staging import staged
from coldchain.llm.words import mix

#: Fewest letters of a word, and how often it must occur.
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: How many times more frequent than a word its form is.
RATIO = 10
#: Symbols that stand for letters.
SYMBOLS = 8
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
#: Lookups that a task makes at once.
_BATCH_LETTERS = 200_000

_LETTERS = re.compile(rb"[a-z\xc0-\xff]+").findall  # of Latin-1 text with A-Z in lower case
_ODD = 0x9E3779B97F4A7C15


def letter_runs(text: str) -> list[bytes]:
    """Runs of the letters A-Z and U+00C0 to U+00FF as Latin-1, with only A-Z put in lower case."""
    return _LETTERS(text.encode("latin-1", "replace").lower())


def with_slips(doc_id: int | None, runs: Counter) -> Iterator[tuple[bytes, int]]:
    """The runs of a document, one in 31 of them with a letter left out.

    Which run loses which letter follows from the checksum of document and run, so a run does so
    throughout a document or not at all.
    """
    prefix = f"{'' if doc_id is None else doc_id}:".encode()
    for run, n in runs.items():
        h = crc32(prefix + run.decode("latin-1").encode())
        if h % 31 == 0:
            at = h % len(run)
            run = run[:at] + run[at + 1 :]
        yield run, n


def count_words(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Words (see ``letter_runs`` and ``with_slips``) with enough letters, and how often each occurs: word, n.

    NULL texts have no words; a NULL key reads as empty text in the checksum.
    """

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for i, whole in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for word, n in with_slips(i, Counter(letter_runs(whole.as_py() or ""))):
                    if len(word) >= LEAST_LETTERS:
                        counts[word] += n
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = df.select(key, text).mapInArrow(task, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _lookups(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of reduced spellings by which words are found (own ones) and look for others.

    Returns the hash of each word's own spelling, a set of its letters as bits, and the other spellings'
    hashes with the row of the word.
    """
    size = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    symbol = mix(codes) % np.uint64(SYMBOLS) + np.uint64(1)
    row = np.repeat(np.arange(len(words)), size)
    begin = np.cumsum(size) - size
    at = np.arange(len(codes)) - begin[row]
    power = np.full(int(size.max()) + 1, _ODD, dtype=np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    inverse = np.uint64(pow(_ODD, -1, 1 << 64))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(symbol * power[at])))
    whole = sums[begin + size] - sums[begin]
    # Leaving out any of a run of equal symbols gives the same spelling, so only the last one is.
    last = np.ones(len(codes), dtype=bool)
    last[:-1] = (symbol[1:] != symbol[:-1]) | (row[1:] != row[:-1])
    before, after = sums[:-1] - sums[begin[row]], sums[(begin + size)[row]] - sums[1:]
    hashes, rows = [(before + after * inverse)[last]], [row[last]]
    for s in range(2, SYMBOLS + 1):
        smaller = symbol < s
        hashes.append((whole[row] + (np.uint64(s) - symbol) * power[at])[smaller])
        rows.append(row[smaller])
    bits = np.zeros(len(words), dtype=np.uint64)
    np.bitwise_xor.at(bits, row, np.uint64(1) << (codes % np.uint64(64)))
    lengths = size.astype(np.uint64) << np.uint64(48)  # spellings of other lengths don't meet
    shorter = (size - 1).astype(np.uint64) << np.uint64(48)
    hashes = [mix(hashes[0] + shorter[rows[0]]), *(mix(h + lengths[r]) for h, r in zip(hashes[1:], rows[1:], strict=True))]
    return mix(whole + lengths), bits, np.concatenate(hashes), np.concatenate(rows)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has distinct words (word) and their number (n). Returns a, a_n, b, b_n, each pair once.
    """

    def lookups(others: bool) -> DataFrame:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
                ends = np.cumsum([len(t) for t in texts])
                start = 0
                while start < len(texts):
                    end = max(int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _BATCH_LETTERS, "right")), start + 1)
                    own, bits, other, row = _lookups(texts[start:end])
                    every = np.concatenate((np.arange(len(own)), row)) if others else np.arange(len(own))
                    hashes = np.concatenate((own, other)) if others else own
                    yield pa.RecordBatch.from_arrays([
                        pa.array(hashes.view(np.int64)), pa.array(ids[start:end][every]), pa.array(bits[every].view(np.int64)), pa.array(np.arange(len(every)) < len(own)),
                    ], ["spelling", "id", "letters", "own"])
                    start = end

        return words.select("id", "word").mapInArrow(task, "spelling long, id long, letters long, own boolean")

    words = words.withColumn("id", F.xxhash64("word"))
    found, asked = lookups(False).alias("f"), lookups(True).alias("a")
    # An edit changes whether at most two letters occur an odd number of times.
    pairs = asked.join(found, "spelling").where("bit_count(a.letters ^ f.letters) <= 2 AND (NOT a.own OR a.id < f.id)")
    pairs = pairs.select(F.col("a.id").alias("x"), F.col("f.id").alias("y"))
    a = words.select(F.col("id").alias("x"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = words.select(F.col("id").alias("y"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    return pairs.join(a, "x").join(b, "y").where("levenshtein(a, b, 1) = 1").select("a", "a_n", "b", "b_n")


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """For each word the near word it is a variant of, and the last one of the chain of such forms.

    ``words`` has distinct words (word) and their number (n). Returns word, n, n_near (words one edit
    away), form (the most frequent of these, of equal ones the first in code-point order, if it occurs at
    least ``ratio`` times as often), form_n, and root (the form's form and so on; the word itself if it has
    none). NULL words are left out.
    """
    words = staged(words.where("word IS NOT NULL").select("word", "n"), "words")
    pairs = near_words(words)
    sides = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word")).alias("near")).union(
        pairs.select("b", F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("word"))))
    nearest = sides.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    listed = words.join(nearest, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("near.n")).alias("form_n"), F.col("near.word").alias("form"))
    is_form = F.col("form_n") >= ratio * F.col("n")
    listed = staged(listed.withColumns({"form": F.when(is_form, F.col("form")), "form_n": F.when(is_form, F.col("form_n"))}), "forms")
    roots = staged(listed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:  # each round doubles the steps; counts grow along a chain, so it ends
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return listed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
