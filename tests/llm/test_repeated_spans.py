"""Removal of repeated byte strings against brute force, on texts made up for the test and on documents."""

from __future__ import annotations

import hashlib
import random

import pyarrow.parquet as pq
import pytest

from coldchain.llm import repeated_spans


def brute_force(docs):
    seen, out = set(), {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        data, covered = (text or "").encode(), bytearray(len((text or "").encode()))
        for k in range(len(data) - 99):
            part = data[k : k + 100]
            if part in seen:
                covered[k : k + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(b for b, c in zip(data, covered, strict=True) if not c)
        spans = sum(c and (k == 0 or not covered[k - 1]) for k, c in enumerate(covered))
        out[i] = (len(data), sum(covered), spans, hashlib.sha256(kept).hexdigest())
    return out


def check(spark, docs):
    got = {r.doc_id: tuple(r)[1:] for r in repeated_spans.repeated_span_summary(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    want = brute_force(docs)
    assert {i: (got[i], want[i]) for i in want if got[i] != want[i]} == {} and len(got) == len(want)


def test_made_up_texts(spark):
    r = random.Random(6)
    fill = lambda n: "".join(r.choice("abcdé \n") for _ in range(n))
    passages = [fill(n) for n in (80, 99, 100, 101, 150, 400)]
    docs = [(r.randrange(10**6) * 1000 + i, fill(r.choice([0, 1, 50, 300])) + r.choice(passages) + fill(r.choice([0, 30])) + r.choice(passages)) for i in range(200)]
    docs += [(1, None), (2, ""), (3, "a" * 99), (4, "a" * 100), (5, "a" * 450), (6, "ab" * 300), (7, docs[0][1]), (8, docs[0][1])]
    check(spark, docs)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_documents(spark, data_dir, folder):
    check(spark, [(r["doc_id"], r["text"]) for r in pq.read_table(f"{data_dir}/{folder}/documents.parquet").to_pylist()])
