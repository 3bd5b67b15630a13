"""Whitened embeddings against numpy's eigenvectors and exact whole-number arithmetic."""

from __future__ import annotations

import math

import numpy as np

from coldchain.llm import whitening


def test_components_match_numpy():
    r = np.random.default_rng(1)
    for d in (1, 2, 3, 40):
        for repeat in (False, True):
            x = r.standard_normal((200, d)) * (1 if repeat else np.arange(1, d + 1))
            v = x.T @ x / 200
            if repeat:  # equal eigenvalues, in any direction
                q = np.linalg.qr(r.standard_normal((d, d)))[0]
                v = q @ np.diag([5.0] * min(d, 3) + [1.0] * max(d - 3, 0)) @ q.T
                v = (v + v.T) / 2
            values, axes = whitening.components(v)
            assert np.allclose(values, np.linalg.eigvalsh(v)[::-1][:8], rtol=1e-12)
            assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-12
            assert np.abs(v @ axes - axes * values).max() < 1e-11 * values[0]


def test_whitened_vectors(spark):
    r = np.random.default_rng(5)
    x = (r.standard_normal((300, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32)
    rows = [(i, v.tolist(), "c") for i, v in enumerate(x)]
    rows += [rows[0], (0, rows[1][1], "c")]  # a repeated row and a repeated key
    fine = [[math.floor(1024 * c) + 100_000 for c in v] for _, v, _ in rows]
    odd = [(900, None), (901, []), (902, [1.0] * 11 + [None]), (903, [math.nan] * 12), (904, [math.inf] * 12), (905, [1.0] * 5)]
    df = spark.createDataFrame(rows + [(*o, "c") for o in odd], "vec_id long, embedding array<float>, component string")
    found = whitening.whiten(df, "vec_id").collect()
    n = len(fine)
    assert len(found) == 8 * n and {f.vec_id for f in found} == set(range(300)) and {f.n for f in found} == {n}
    total = [sum(c) for c in zip(*fine)]
    mean = np.array([s / n for s in total])
    v = np.cov(np.array(fine, dtype=float), rowvar=False, bias=True)
    values, axes = np.linalg.eigh(v)
    by = {(f.vec_id, f.component): f for f in found if f.vec_id > 0}
    for i in range(1, 300):
        f = by[i, 1]
        assert int(f.deviation) == sum((n * c - s) ** 2 for c, s in zip(fine[i], total))
    for k in range(1, 9):
        want = (np.array(fine[1:300]) - mean) @ axes[:, -k] / np.sqrt(values[-k])
        got = np.array([by[i, k].whitened for i in range(1, 300)])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-9
        assert abs(by[1, k].explained - values[-k] / np.trace(v)) < 1e-12
    assert {f.identity_error for f in found}.pop() < 1e-9


def test_nothing_to_whiten(spark):
    kind = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]):
        out = whitening.whiten(spark.createDataFrame(rows, kind), "vec_id")
        assert out.count() == 0 and out.columns[0] == "vec_id"
