"""Byte-level encoding against the tiktoken library, whole and in small overlapping chunks."""

from __future__ import annotations

import hashlib
import random
from base64 import b64decode

import pytest
import tiktoken

from coldchain.llm import byte_pairs

PARTS = ["a", "the", "don't", "we'll", "'", "'s", " ", "  ", "\n\n", "\t ", "12", "3", "é", "Straße", "日本", "語", "!", "...", " ", "🙂", "x" * 40, "-", "_", "ab" * 30, "'", "'re", "'ver", "'l", "S", "\u00a0", "²"]


@pytest.fixture(scope="module")
def library():
    ranks = {b64decode(a): int(b) for a, b in map(bytes.split, byte_pairs.load_ranks().splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(spark, library):
    r = random.Random(4)
    texts = [None, "", " ", "\n", "a", "<|endoftext|>", "a" * 3000, "aab" * 2000, " " * 3000, "1" * 2500 + "a", "no spaces" * 900]
    texts += ["".join(r.choices(PARTS, k=r.choice([3, 30, 900]))) for _ in range(80)]
    texts += texts[-3:]  # repeated rows
    rows = spark.createDataFrame([(i, "mine", t) for i, t in enumerate(texts)], "doc_id long, row string, text string")
    for chunk, overlap in ((byte_pairs.CHUNK, byte_pairs.OVERLAP), (200, 60), (37, 37)):
        coded = byte_pairs.encode_texts(rows, byte_pairs.load_ranks(), chunk=chunk, overlap=overlap)
        assert coded.columns == ["doc_id", "row", "ids", "decoded"]
        found = {x.doc_id: x for x in coded.collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            assert found[i].ids == library.encode_ordinary(text or ""), (chunk, text)
            assert bytes(found[i].decoded) == (text or "").encode() and found[i].row == "mine"


def test_decoding(spark):
    rows = spark.createDataFrame([(1, [64, 65]), (2, []), (3, None)], "doc_id long, ids array<int>")
    found = {x.doc_id: bytes(x.decoded) for x in byte_pairs.decode_ids(rows, byte_pairs.load_ranks()).collect()}
    assert found == {1: b"ab", 2: b"", 3: b""}


def test_documents_equal_the_library(spark, library, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    found = {x.doc_id: x for x in byte_pairs.token_digests(docs, byte_pairs.load_ranks()).collect()}
    for row in docs.collect():
        ids = library.encode_ordinary(row.text or "")
        x = found[row.doc_id]
        assert x.n_tokens == len(ids) and x.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert x.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_no_rows(spark):
    assert byte_pairs.token_digests(spark.createDataFrame([], "doc_id long, text string"), byte_pairs.load_ranks()).count() == 0
