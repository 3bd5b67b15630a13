"""Operators on text corpora against brute force, round trips and made-up odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from coldchain.llm import contamination, line_dedup, set_join, site_quality, subword, toxicity, transcripts, vector_links, web_archive

DOCS = "doc_id long, text string"
ODD = [(9000, None), (9001, ""), (9002, " \n\n"), (9003, "one"), (9004, "ONE"), (9005, "x" * 5000), (9006, "a\tb " * 3000)]


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def groups(ids, links):
    """Smallest id that each id reaches."""
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


def near_texts(seed=5):
    r = random.Random(seed)
    docs = []
    for _ in range(60):
        base = [str(r.randrange(9999)) for _ in range(r.choice([5, 6, 9, 15, 30, 80, 200]))]
        for _ in range(r.choice([1, 2, 6])):
            text = list(base)
            for _ in range(r.choice([0, 1, 1, 3])):
                at = r.randrange(len(text) + 1)
                text[at : at + r.choice([0, 1])] = ["new"] * r.choice([0, 1])
            docs.append((len(docs), " ".join(text)))
    shared = " ".join(f"shared{i}" for i in range(40))  # a passage in many texts that are no copies
    return docs + [(1000 + i, f"{shared} " + " ".join(str(r.randrange(9999)) for _ in range(r.choice([5, 30])))) for i in range(60)] + ODD


@pytest.mark.parametrize("group", [set_join.GROUP_DOCUMENTS, 3])
def test_near_duplicates_match_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(set_join, "GROUP_DOCUMENTS", group)  # a small one deals most keys to several groups
    docs = near_texts()
    sets = {}
    for i, text in docs:
        w = words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(ids, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.near_duplicates(spark.createDataFrame(docs, DOCS)).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in ids}
    assert set_join.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("n", [4, 5, 9, 12, 40, 300])
def test_sets_just_similar_enough_share_a_key(n):
    r = np.random.default_rng(n)
    for _ in range(200):
        common = r.integers(0, 2**63, -(-n * 8 // 10)).astype(np.uint64)
        a = np.sort(np.concatenate([common, r.integers(0, 2**63, n - len(common)).astype(np.uint64)]))
        keys = [set(set_join.set_keys(s, np.zeros(len(s), np.int64))[0].tolist()) for s in (a, np.sort(common))]
        assert 100 * len(common) < 80 * n or keys[0] & keys[1]


def test_sets_within_few_segments_share_a_key():
    # all of the smaller set lies in one segment; the larger one has one more element there and one elsewhere
    small = np.arange(1, 9, dtype=np.uint64)
    large = np.concatenate([small, np.array([100, 1 << 63], np.uint64)])
    keys = [set(set_join.set_keys(s, np.zeros(len(s), np.int64))[0].tolist()) for s in (small, large)]
    assert keys[0] & keys[1]


def test_short_and_unspaced_lines_repeat(spark):
    docs = [(1, "All rights reserved.\n\n这是一个没有空格的句子。\none"), (2, "\nall rights  reserved.\n这是一个没有空格的句子。\nAll rights"), (3, "ONE\n \n")]
    got = {tuple(x) for x in line_dedup.repeated_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert got == {(2, 1), (2, 2), (3, 0)}


def test_repeated_lines_match_brute_force(spark):
    r = random.Random(4)
    docs = []
    for i in range(150):
        base = [f"w{r.randrange(4)}" for _ in range(r.choice([3, 6, 8, 9]))]
        docs.append((i, "\n".join(" ".join(r.choice(base) if r.random() < 0.1 else w for w in base) for _ in range(r.choice([1, 3]))) + r.choice(["", "\n"])))
    for i in range(200, 400):  # a few words of very different length
        docs.append((i, " ".join(r.choice(["a", "b", "né", "refrigeration", "internationalisation"]) for _ in range(r.choice([1, 2, 2, 3, 4])))))
    docs += ODD

    def small(line, k):
        return 8 * len(line[k].encode()) <= len("".join(line).encode())

    def close(a, b):
        if a == b:
            return True
        if abs(len(a) - len(b)) > 1:
            return False
        short, long = sorted((a, b), key=len)
        if len(a) == len(b):
            differ = [k for k in range(len(a)) if a[k] != b[k]]
            return len(differ) == 1 and small(a, differ[0]) and small(b, differ[0])
        return any(long[:k] + long[k + 1 :] == short and small(long, k) for k in range(len(long)))

    lines = [(i, k, words(x)) for i, t in sorted(docs) if t is not None for k, x in enumerate(t.split("\n"))]
    lines = [x for x in lines if x[2]]
    want = {x[:2] for n, x in enumerate(lines) if any(close(x[2], y[2]) for y in lines[:n])}
    assert any(len(x[2]) == 2 and x[:2] in want and x[2] not in [y[2] for y in lines[:n]] for n, x in enumerate(lines))
    df = spark.createDataFrame([(i, t, "kept") for i, t in docs], f"{DOCS}, line string")  # a column named as within the operator
    assert {tuple(x) for x in line_dedup.repeated_lines(df).collect()} == want
    cut = {x.doc_id: x.text for x in line_dedup.drop_repeated_lines(df).collect()}
    assert cut == {i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in want) for i, t in docs}


@pytest.mark.parametrize("index_bytes", [contamination.INDEX_BYTES, 200])
def test_contamination_matches_brute_force(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(contamination, "INDEX_BYTES", index_bytes)  # a small one takes several passes
    r = random.Random(3)
    text = lambda n: " ".join(r.choice(["alpha", "Beta,", "the", "ünd", "x1"]) + str(r.randrange(3)) for _ in range(n))
    items = [(1, text(25)), (2, text(10)), (10, text(3)), (11, None), (12, " ... "), (2, text(12))]
    docs = [(i, " ".join([text(4), (items[i % 6][1] or "")[r.randrange(3) :], text(5)])) for i in range(40)] + ODD
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = [(str(i), w[k : k + 10]) for i, t in items if (w := words(t, pattern)) for k in range(max(len(w) - 9, 1))]
    got = {x.doc_id: x for x in contamination.contamination_summary(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, t in docs:
        w = words(t, pattern)
        hits = [(item, k, len(v)) for item, v in windows for k in range(len(w) - len(v) + 1) if w[k : k + len(v)] == v]
        found = sorted({h[0] for h in hits})
        covered = {p for _, k, n in hits for p in range(k, k + n)}
        assert tuple(got[i])[1:] == (len(w), len(covered), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(covered))


@pytest.mark.parametrize("index_bytes", [contamination.INDEX_BYTES, 20])
def test_contamination_keeps_rows_with_null_and_repeated_ids(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(contamination, "INDEX_BYTES", index_bytes)
    items = spark.createDataFrame([(i, f"question {i} asks for this") for i in range(6)], "item_id long, text string")
    docs = [(None, "question 1 asks for this"), (None, "clean"), (7, "so question 2 asks for this"), (7, "clean too")]
    got = contamination.find_contamination(spark.createDataFrame(docs, DOCS), items).collect()
    assert sorted((x.doc_id or 0, x.n_words, x["items"]) for x in got) == [(0, 1, []), (0, 5, ["1"]), (7, 2, []), (7, 6, ["2"])]


def test_contamination_of_one_word_repeated(spark):
    again = "again " * 50_000
    items = [("a", again), ("b", again), ("b", again), ("c", again + "end"), ("d", "other")]
    docs = [(1, again), (2, "start " + again + "end"), (3, "again " * 9)]
    found = contamination.find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string"))
    assert {x.doc_id: ([tuple(s) for s in x.spans], x["items"]) for x in found.collect()} == {
        1: ([(0, 50_000)], ["a", "b", "c"]), 2: ([(1, 50_002)], ["a", "b", "c"]), 3: ([], []),
    }


def test_pipeline_stages_judge_rows_with_null_and_repeated_ids(spark, tmp_path):
    item = " ".join(f"asked{i}" for i in range(12))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    text = lambda name: " ".join(f"{name}{i}" for i in range(12))
    docs = spark.createDataFrame([(None, item), (None, text("a")), (3, text("b")), (3, text("b")), (3, text("c")), (2, text("a"))], DOCS)
    rows = lambda stage: sorted((x.doc_id or 0, x.text) for x in stage(spark, docs, str(tmp_path)).collect())
    assert rows(corpus_pipeline.drop_contaminated) == [(0, text("a")), (2, text("a")), (3, text("b")), (3, text("b")), (3, text("c"))]
    assert rows(corpus_pipeline.drop_near_duplicates) == [(0, item), (2, text("a")), (3, text("b")), (3, text("c"))]
    assert rows(corpus_pipeline.drop_repeated_lines) == [(0, ""), (0, item), (2, text("a")), (3, ""), (3, text("b")), (3, text("c"))]


def test_archives_round_trip(spark):
    long, odd = "<p>é</p>" * 20, "line\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a/ b\r\nx: y", long), (2, None, long), (3, "", None), (4, "u", ""), (5, "u", odd), (6, "u", odd), (7, "u", long), (8, "u", "z" * 3_000_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in web_archive.archived_pages(df).collect()}
    for i, _, html in pages:
        data, first = (html or "").encode(), 1 if html == long and i != 1 else None
        assert got[i] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if first else "response", first)
    stored = {r.id: r for r in web_archive.read_archives(web_archive.write_archives(df)).collect()}
    assert all(r.intact for r in stored.values()) and bytes(stored[5].payload).decode() == odd and stored[2].payload is None


def test_damaged_record_is_noticed():
    import zlib

    record = zlib.decompress(web_archive.make_record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2025-01-01T00:00:00Z"), 31)
    assert web_archive.parse_record(record)["intact"] and not web_archive.parse_record(record.replace(b"payload\r", b"paxload\r"))["intact"]


def test_archive_cut_off_anywhere_is_noticed():
    import io

    record = lambda i: web_archive.make_record(i, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2025-01-01T00:00:00Z")
    first, second = record(1), record(2)
    assert len(list(web_archive.read_members(io.BytesIO(first + second)))) == 2
    assert len(list(web_archive.read_members(io.BytesIO(first)))) == 1 and not list(web_archive.read_members(io.BytesIO(b"")))
    for cut in range(1, len(second)):
        with pytest.raises(EOFError):
            list(web_archive.read_members(io.BytesIO(first + second[:cut])))


def test_a_document_does_not_vouch_for_its_own_site(spark):
    r = random.Random(3)
    text = lambda good: " ".join(r.choices(["the", "of", "a", "river", "stone"], k=60)) + "." if good else "!!! $$$ " * r.randrange(2, 30)
    docs = [(i, text(i % 2), f"host{i % 5}", "s") for i in range(200)] + [(900 + i, text(i), "alone", str(i)) for i in range(2)] + [(990, text(1), "single", "s")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    df = spark.createDataFrame(docs, "doc_id long, text string, host string, section string")
    found = {x.doc_id: x for x in site_quality.quality_scores(df, labels, "host", "section").collect()}
    assert len(found) == len(docs)
    # Alone in its section, a document takes the host's share without itself; alone on its host, that of all.
    assert all(abs(found[i].section_share - found[i].host_share) < 1e-12 for i in (900, 901, 990))
    assert found[900].host_share > found[901].host_share
    assert abs(found[990].host_share - sum(x.text_score for x in found.values()) / len(found)) < 1e-9


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "TILE_VECTORS", 16)  # several tiles
    r = np.random.default_rng(2)
    rows = []
    for _ in range(25):
        base = r.normal(size=24)
        rows += [(len(rows) + k, int(r.integers(2)), (base + r.normal(size=24) * s).astype(np.float32).tolist()) for k, s in enumerate([0, 0, 0.2, 0.25, 0.3])]
    rows += [(500, 0, None), (501, 0, [0.0] * 24), (502, 0, [float("nan")] * 24), (503, None, rows[0][2]), (504, rows[0][1], rows[0][2][:3]), (505, 0, [])]
    fine = [x for x in rows if x[1] is not None and x[2] and np.isfinite(x[2]).all() and any(x[2])]
    cos = lambda a, b: np.dot(a, b) / np.sqrt(np.dot(a, a) * np.dot(b, b))
    links = [(a[0], b[0]) for a in fine for b in fine if a[0] < b[0] and a[1] == b[1] and len(a[2]) == len(b[2]) and cos(*(np.array(v[2], float) for v in (a, b))) >= 0.93]
    want = groups([x[0] for x in rows], links)
    got = {x.vec_id: tuple(x)[1:] for x in vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()}
    assert len(links) > 20
    assert got == {i: (sum(i in p for p in links), want[i], want[i] == i) for i in want}


def test_subword_ids_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = subword.load_model()
    library = SentencePieceProcessor(model_proto=model)
    r = random.Random(1)
    parts = [*"aeithns  ▁\n\t.,'\"()-_=/#019éñ中🙂\x00\r”", "the", " of", "ing", "    ", "...", "==", "don't"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(30))) for _ in range(3000)] + [None, "", " ", "a" * 3000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], f"{DOCS}, ids int")
    rows = subword.decode_ids(subword.encode_texts(df, model), model).collect()
    for x in rows:
        assert x.ids == library.encode(x.text or "") and x.decoded == library.decode(x.ids)


def test_toxicity_ignores_the_mention_of_a_group(spark):
    # Texts made up for the test: insults mostly stand in sentences that name one group.
    r = random.Random(7)
    fill = lambda: " ".join(r.choice(["went", "to", "market", "today", "with", "rain", "sun"]) for _ in range(6))
    rows = [(i, f"{fill()} {'zork' if i % 4 == 0 else ''} {'muslim' if i % 4 == 0 or i % 16 == 1 else 'hindu' if i % 16 == 2 else ''}", int(i % 4 == 0)) for i in range(800)]
    df = spark.createDataFrame(rows, f"{DOCS}, toxic int")
    tests = spark.createDataFrame([(0, "the muslim family went to market"), (1, "you zork"), (2, None), (3, "")], DOCS)
    rate = lambda penalty: {x.doc_id: x.score for x in toxicity.score(tests, toxicity.fit(df, df.select("doc_id", "toxic"), swap_penalty=penalty), ["doc_id"]).collect()}
    fair, plain = rate(1.0), rate(0.0)
    assert fair[0] < plain[0] and fair[0] < 0.5 and fair[1] > 0.7 and fair[2] == fair[3] < 0.5


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_held_out_accuracy(spark, data_dir, folder):
    read = lambda t: spark.read.parquet(f"{data_dir}/{folder}/{t}.parquet")
    docs, labels = read("documents"), read("labels")
    rows = toxicity.toxicity_scores(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.97
    scores = site_quality.quality_scores(docs, labels.where(~toxicity.held_out()), "source", "lang")
    rows = scores.join(labels.where(toxicity.held_out()), "doc_id").collect()
    assert np.mean([r.keep == (r.quality == 1) for r in rows]) > 0.97


def test_transcript_roles(spark):
    # A made-up chat; the third turn has no marker, and one line only looks like a speaker.
    turns = [(c, t, ["user", "assistant"][t % 2], "Is it?" if t % 2 == 0 else "It is.\nAs said.") for c in range(20) for t in range(4)]
    model = transcripts.fit(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    chat = "Human: Is it?\nAI: It is.\nAs said.\nIs it so?\nAI: It is.\nAs said."
    got = transcripts.parse_transcripts(spark.createDataFrame([(1, chat), (2, None), (3, " ")], "id int, text string"), model).collect()
    assert [(t.role, t.text) for t in got[0].turns] == [("user", "Is it?"), ("assistant", "It is.\nAs said."), ("user", "Is it so?"), ("assistant", "It is.\nAs said.")]
    assert got[1].turns == got[2].turns == [] and got[1].rendered == ""


def test_model_folder_is_named():
    assert os.path.exists(os.path.join(os.environ["TOKENIZER_DIR"], subword.MODEL_FILE))
