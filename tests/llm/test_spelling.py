"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from coldchain.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio=10):
    out = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        out[w] = (n, len(near), best if best is not None and counts[best] >= ratio * n else None)
    return out


def check(rows, counts):
    want = expected(counts)
    assert {x.word: (x.n, x.n_near, x.form) for x in rows} == want and len(rows) == len(want)
    for x in rows:
        root = x.word
        while want[root][2]:
            root = want[root][2]
        assert x.root == root and x.form_n == (counts[x.form] if x.form else None)


def test_variants_match_brute_force(spark):
    r = random.Random(2)
    counts = {}
    for _ in range(60):
        word = "".join(r.choices("aabcdeéÿxyz", k=r.choice([1, 2, 7, 9, 30])))
        n = r.choice([3000, 200000])
        counts[word] = n
        for _ in range(8):
            at, new = r.randrange(len(word) + 1), r.choice("abé")
            word = r.choice([word[:at] + new + word[at:], word[:at] + word[at + 1 :], word[:at] + new + word[at + 1 :]]) or "a"
            n = max(n // r.choice([1, 5, 10, 11]), 1)
            counts.setdefault(word, n)
    counts["q" * 50_000] = 70  # a very long word
    counts["q" * 49_999] = 7
    rows = spark.createDataFrame([(*c, 1) for c in [*counts.items(), (None, 4)]], "word string, n long, id int")
    check(spelling.spelling_variants(rows).collect(), counts)


def test_words_of_documents(spark):
    r = random.Random(3)
    vocabulary = ["Frühstück", "frühstück", "kitchen", "KITCHEN", "kitchens", "Kitchen", "Ärztlich", "short", "ŁATWOŚĆ", "naïveté×s", "laboratory"]
    docs = [(i, " ".join(r.choices(vocabulary, k=r.choice([0, 1, 40, 400])))) for i in range(200)] + [(900, None), (901, ""), (902, "kitchen,kitchen\nkitchen1kitchen")]
    counts = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{i}:{run}".encode())
            counts[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    words = spelling.count_words(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {x.word: x.n for x in words.collect()} == counts
    check(spelling.spelling_variants(words).collect(), counts)


def test_no_words(spark):
    assert spelling.spelling_variants(spelling.count_words(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
