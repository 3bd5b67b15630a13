"""Logistic regression on a bounded sample of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a model learns from.
SAMPLE_ROWS = 8000


def labelled_sample(texts: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, text and label (0 or 1) of up to ``rows`` labelled rows, drawn by a hash of their id.

    Labels other than 0 and 1 and rows without an id are left out. The drawn labels are few enough
    to be sent to every task, so the texts aren't shuffled.
    """
    drawn = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    return texts.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, penalty: np.ndarray | None = None, steps: int = 30) -> np.ndarray:
    """Weights by Newton's method, the intercept last; ``penalty`` is added to the ridge as a matrix.

    Both labels count alike in total, however rare one of them is. With rows of a single label, or none, the weights are 0 and the intercept gives the smoothed share.
    """
    n, k = x.shape
    w = np.zeros(k + 1)
    w[-1] = np.log((y.sum() + 0.5) / (n - y.sum() + 0.5))
    if n == 0 or y.min() == y.max():
        return w
    x = np.concatenate([x, np.ones((n, 1), x.dtype)], axis=1)
    w[-1] = 0
    share = y.mean()
    each = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
    shrink = np.diag(np.full(k + 1, ridge))
    shrink[-1, -1] = 1e-6
    if penalty is not None:
        shrink[:-1, :-1] += penalty
    loss = lambda w: each @ (np.logaddexp(0, x @ w) - y * (x @ w)) + 0.5 * w @ shrink @ w
    now = loss(w)
    for _ in range(steps):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (each * np.maximum(p * (1 - p), 1e-9))[:, None]).T @ x + shrink, x.T @ (each * (p - y)) + shrink @ w)
        size = 1.0
        while (then := loss(w - size * step)) > now and size > 1e-6:
            size /= 2
        w, gained, now = w - size * step, now - then, then
        if gained < 1e-6 * max(1.0, now):
            break
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, dtype=np.float64)))
