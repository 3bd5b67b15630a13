"""A toxicity classifier that doesn't learn to distrust the mere mention of a group.

Labelled texts that name a group teach a plain classifier that the name itself is toxic whenever
such texts are often attacks. So in every labelled text that holds an identity term, the term is
swapped for the others of its kind, and the model is penalised for each change of its score (the
squared difference of the log-odds). The model is linear in the words a text contains, so a swap
changes the score only through the two terms, and the penalty is a sum over pairs of terms, weighted
by the labelled texts in which they are swapped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldchain.llm import logistic
from coldchain.llm.words import find_words, mix, span_hashes, text_blocks

#: Terms that name groups, by kind; those of one kind are swapped for each other.
IDENTITY_TERMS = {
    "religion": ["christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "catholic", "protestant", "atheist"],
    "origin": ["african", "american", "asian", "arab", "european", "mexican", "chinese", "indian", "african", "immigrant", "refugee"],
    "colour": ["black", "white", "brown"],
    "gender": ["woman", "man", "female", "male", "transgender", "nonbinary"],
    "genders": ["women", "men", "girls", "boys"],
    "orientation": ["gay", "lesbian", "bisexual", "queer", "straight", "heterosexual", "homosexual"],
    "ability": ["disabled", "deaf", "blind", "autistic"],
    "age": ["old", "young", "elderly", "teenage"],
}
#: Features with the strongest relation to the label; the others are ignored.
FEATURES = 200
#: Labelled texts in which a feature must occur.
LEAST_TEXTS = 3
RIDGE = 0.5
SWAP_PENALTY = 1.0
FEATURE_BITS = 22
_LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


class Model(NamedTuple):
    features: np.ndarray  # sorted
    weights: np.ndarray
    intercept: float


def text_features(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of the distinct features of each text: its words, and how they begin (4 and 6 bytes).

    Beginnings stand for words with many endings. ``wanted`` marks the features to return.
    """
    words = find_words(data, offsets, _LETTERS)
    starts, ends = words.starts, words.ends
    hashes = span_hashes(data, np.tile(starts, 2), np.concatenate([np.minimum(starts + n, ends) for n in (4, 6)])) if len(data) else np.zeros(0, np.uint64)
    kinds = np.repeat(np.array([1, 2], dtype=np.uint64), len(starts))
    features = np.concatenate([words.hashes, mix(hashes + kinds)]) >> np.uint64(64 - FEATURE_BITS)
    text = np.tile(np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds)), 3)
    if wanted is not None:
        kept = wanted[features]
        features, text = features[kept], text[kept]
    pairs = np.unique(text.astype(np.uint64) << np.uint64(FEATURE_BITS) | features)
    return (pairs >> np.uint64(FEATURE_BITS)).astype(np.int64), (pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


def _of_term(term: str) -> np.ndarray:
    data = np.frombuffer(term.encode(), dtype=np.uint8)
    return text_features(data, np.array([0, len(data)]))[1]


def fit(texts: DataFrame, labels: DataFrame, rows: int = logistic.SAMPLE_ROWS, terms: dict[str, list[str]] = IDENTITY_TERMS, swap_penalty: float = SWAP_PENALTY) -> Model:
    """Learn from up to ``rows`` labelled texts; ``texts`` has doc_id and text, ``labels`` doc_id and toxic."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(0)):
                text, features = text_features(data, offsets)
                bounds = np.searchsorted(text, np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, last - first), pa.ListArray.from_arrays(bounds, features.astype(np.int32))], ["label", "features"])

    sample = logistic.labelled_sample(texts, labels, "toxic", rows).select("text", "label")
    table = sample.mapInArrow(extract, "label int, features array<int>").toArrow()
    y = table["label"].to_numpy().astype(np.float64)
    column = table["features"].combine_chunks()
    features = column.flatten().to_numpy()
    text = np.repeat(np.arange(len(y)), column.value_lengths().to_numpy())
    size, n = 1 << FEATURE_BITS, max(len(y), 1)
    seen, toxic = np.bincount(features, minlength=size), np.bincount(features, weights=y[text], minlength=size)
    share = y.sum() / n
    strength = np.where(seen >= LEAST_TEXTS, np.abs(toxic - share * seen) / np.sqrt(share * (1 - share) * seen + 1), 0)
    named = {t: _of_term(t) for kind in terms.values() for t in kind}
    chosen = np.unique(np.concatenate([f for f in np.argsort(-strength, kind="stable")[:FEATURES][None]] + [f[seen[f] > 0] for f in named.values()]))
    chosen = chosen[seen[chosen] > 0]
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(y), len(chosen)), dtype=np.float32)
    kept = place[features] >= 0
    x[text[kept], place[features[kept]]] = 1
    penalty = np.zeros((len(chosen), len(chosen)))
    for kind in terms.values():
        for a in kind:
            own = place[named[a]]
            swapped = x[:, own[own >= 0]].all(axis=1).sum() if (own >= 0).all() else 0
            for b in kind if swapped else []:
                change = np.zeros(len(chosen))
                np.add.at(change, own, -1)
                other = place[named[b]]
                np.add.at(change, other[other >= 0], 1)
                penalty += swap_penalty * swapped * np.outer(change, change)
    w = logistic.fit(x, y, RIDGE, penalty)
    return Model(chosen, w[:-1], float(w[-1]))


def score(texts: DataFrame, model: Model, columns: list[str]) -> DataFrame:
    """The given columns and the score (0 to 1, higher: more likely toxic) of every whole text.

    NULL reads as empty. A column named score is replaced.
    """
    sent = texts.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in columns if c != "score"]
    schema = T.StructType([*(texts.schema[c] for c in columns), T.StructField("score", T.DoubleType())])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = np.zeros(1 << FEATURE_BITS, np.float32), np.zeros(1 << FEATURE_BITS, dtype=bool)
        weights[sent.value.features], wanted[sent.value.features] = sent.value.weights, True
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(0)):
                text, features = text_features(data, offsets, wanted)
                total = np.bincount(text, weights=weights[features], minlength=last - first) + sent.value.intercept
                kept = batch.slice(first, last - first).columns[1:]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(logistic.sigmoid(total))], schema.names)

    return texts.select(F.col("text").alias("_text"), *columns).mapInArrow(rate, schema)


#: Score from which a text counts as toxic.
TOXIC_FROM = 0.7


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by their id, whose labels are kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that hasn't seen the labels of the held-out third."""
    model = fit(documents, labels.where(~held_out()))
    return score(documents, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
