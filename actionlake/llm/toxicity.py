"""Toxicity by a chain of linear classifiers.

Categories are learned in a given order.  The model of each category sees the words
of a document and the probabilities of all earlier categories.  While training, these
come from models that have not seen the document (out-of-fold predictions), so later
models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actionlake.llm.words import PUNCTUATION, hash_spans, slices, text_bytes, word_spans

FEATURES = 1 << 17
FOLDS = 3
#: Bytes of a word's beginning.
BEGINNING = 4
#: How many standard errors a word's frequency inside and outside a category must differ for its model to use it.
LEAST_Z = 4


def word_features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct words and word beginnings of each text as feature numbers.

    Beginnings let a model know the inflected forms of a word that it has seen in others.
    Feature 0 is the constant that every text has.
    """
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets, PUNCTUATION)
    hashes = [hash_spans(data, starts, ends), hash_spans(data, starts, np.minimum(ends, starts + BEGINNING)) + np.uint64(1)]
    words, stems = ((h % np.uint64(FEATURES - 1)).astype(np.int64) + 1 for h in hashes)
    cuts = np.searchsorted(starts, offsets)
    return [np.unique(np.concatenate([[0], words[a:b], stems[a:b]])) for a, b in zip(cuts, cuts[1:])]


def _sums(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    ends = np.cumsum([len(r) for r in rows])
    return np.add.reduceat(weights[np.concatenate(rows)], ends - [len(r) for r in rows])


def _probability(weights: np.ndarray, rows: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
    """The last weights belong to the earlier categories' probabilities."""
    scores = _sums(weights[:FEATURES], rows) + earlier @ weights[FEATURES:]
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def _telling(places: np.ndarray, sizes: list[int], labels: np.ndarray) -> np.ndarray:
    """Whether each feature is clearly more frequent on one side of a category (two-proportion z-test)."""
    inside, outside = max(labels.sum(), 1), max((1 - labels).sum(), 1)
    with_it = np.bincount(places, np.repeat(labels, sizes), FEATURES)
    without = np.bincount(places, np.repeat(1 - labels, sizes), FEATURES)
    shared = (with_it + without) / (inside + outside)
    spread = np.sqrt(shared * (1 - shared) * (1 / inside + 1 / outside))
    found = np.abs(with_it / inside - without / outside) >= LEAST_Z * spread
    found &= with_it + without > 0
    found[0] = True
    return found


def _fit(rows: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray, steps: int = 300, ridge: float = 1e-4) -> np.ndarray:
    """Logistic regression on the telling features, by full-batch gradient steps scaled for each feature (Adagrad)."""
    telling = _telling(np.concatenate(rows), [len(r) for r in rows], labels)
    rows = [r[telling[r]] for r in rows]
    weights = np.zeros(FEATURES + earlier.shape[1])
    used = np.append(np.flatnonzero(telling), np.arange(FEATURES, len(weights)))
    seen = np.full(len(used), 1e-8)
    places, sizes = np.concatenate(rows), [len(r) for r in rows]
    for _ in range(steps):
        error = (_probability(weights, rows, earlier) - labels) / len(labels)
        slope = np.append(np.bincount(places, np.repeat(error, sizes), FEATURES), earlier.T @ error)[used] + ridge * weights[used]
        seen += slope**2
        weights[used] -= 0.5 * slope / np.sqrt(seen)
    return weights


def fit_chain(rows: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """One weight vector for each column of ``labels`` (0 or 1), in order.  No rows give models that say one half."""
    fold = np.arange(len(rows)) % FOLDS
    earlier, models = np.zeros((len(rows), 0)), []
    for wanted in labels.T:
        if len(rows) < FOLDS:
            models.append(np.zeros(FEATURES + len(models)))
            continue
        models.append(_fit(rows, earlier, wanted))
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            inside, outside = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            part = _fit([rows[i] for i in inside], earlier[inside], wanted[inside])
            unseen[outside] = _probability(part, [rows[i] for i in outside], earlier[outside])
        earlier = np.column_stack([earlier, unseen])
    return models


def predict_chain(models: list[np.ndarray], rows: list[np.ndarray]) -> np.ndarray:
    """Probabilities, one column for each category."""
    found = np.zeros((len(rows), 0))
    for weights in models:
        found = np.column_stack([found, _probability(weights, rows, found)])
    return found


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], most_labelled: int = 12_000) -> list[np.ndarray]:
    """Fit the chain on ``docs`` (doc_id, text) and ``labels`` (doc_id and a column of 0 or 1 for each category).

    At most ``most_labelled`` labelled documents are used, chosen by a hash of their
    id.  Rows with a null label are left out.
    """
    known = labels.select(F.col("doc_id").cast("long"), *[F.col(c).cast("double") for c in categories]).dropna()
    sample = known.orderBy(F.xxhash64("doc_id"), *known.columns).limit(most_labelled)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                rows = pa.array(word_features(texts), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(first, len(texts)) for c in categories), rows], names=[*categories, "words"])

    # the sample's size is bounded by most_labelled
    labelled = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
    fields = ", ".join(f"`{c}` double" for c in categories)
    found = labelled.select("text", *categories).mapInArrow(features, f"{fields}, words array<long>").toArrow()
    words = found["words"].combine_chunks()
    rows = [np.asarray(r.values) for r in words]
    return fit_chain(rows, np.column_stack([found[c].to_numpy() for c in categories]))


def score_toxicity(docs: DataFrame, models: list[np.ndarray], categories: list[str]) -> DataFrame:
    """``doc_id`` and the probability ``p_<category>`` of each category for every row of ``docs`` (doc_id, text).

    A null or empty text has no words; it gets what the models say of such a text.
    """
    packed = [m.astype(np.float32) for m in models]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"], 1 << 20):
                found = predict_chain(packed, word_features(texts)).astype(float)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), *found.T], names=["doc_id", *(f"p_{c}" for c in categories)])

    schema = ", ".join(["doc_id long", *(f"`p_{c}` double" for c in categories)])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)
