"""Languages of documents that may mix several.

Every word is scored for every language by its letters.  The script a word is written in
decides which languages are possible.  A Viterbi pass then labels the words so that the
scores, less a penalty for each change of language, are best for the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actionlake.llm.words import PUNCTUATION, slices, text_bytes, word_spans

GRAMS = 1 << 16
SWITCH_PENALTY = 12.0
#: First byte, in UTF-8, from which each script's letters begin: Latin, Greek, Cyrillic, Armenian and Hebrew,
#: Arabic, scripts of South and South-East Asia, other symbols, kana, Han, Hangul, the rest.
SCRIPT_STARTS = [0x00, 0xCD, 0xD0, 0xD4, 0xD8, 0xE0, 0xE2, 0xE3, 0xE4, 0xEA, 0xEE]
_SCRIPT = np.searchsorted(SCRIPT_STARTS, np.arange(256), side="right").astype(np.uint8) - 1
_SCRIPT[0x80:0xC0] = 0
_PLAIN = np.arange(256, dtype=np.int64)
_PLAIN[65:91] += 32
_PLAIN[PUNCTUATION] = 32


@dataclass
class LanguageModel:
    """Log probabilities of letter groups, and whether a language uses a script; a row for each language."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _letter_groups(data: np.ndarray) -> np.ndarray:
    """Number of the three bytes around each byte, without case and with all punctuation alike."""
    plain = np.concatenate([[32], _PLAIN[data], [32]])
    return ((plain[:-2] << 16 | plain[1:-1] << 8 | plain[2:]) * 0x9E3779B1 >> 12) & (GRAMS - 1)


def train_languages(docs: DataFrame, most_documents: int = 10_000) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows with a null are left out.

    At most ``most_documents`` are used, chosen by a hash of their id.
    """
    known = docs.dropna(subset=["doc_id", "text", "lang"])
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                found = np.zeros(GRAMS + len(SCRIPT_STARTS), dtype=np.int64)
                for _, texts in slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                    data, _ = text_bytes(texts)
                    inside = ~PUNCTUATION[data]
                    found[:GRAMS] += np.bincount(_letter_groups(data)[inside], minlength=GRAMS)
                    found[GRAMS:] += np.bincount(_SCRIPT[data[inside]], minlength=len(SCRIPT_STARTS))
                places = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(places)), pa.array(places), pa.array(found[places])], names=["lang", "place", "n"])

    # the sample's size is bounded by most_documents
    sample = known.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
    counts = sample.mapInArrow(count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), GRAMS + len(SCRIPT_STARTS)))
    table[np.searchsorted(languages, counts["lang"]) if languages else [], counts["place"]] = counts["n"]
    grams, scripts = table[:, :GRAMS] + 0.5, table[:, GRAMS:]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)), scripts > 0.001 * scripts.sum(axis=1, keepdims=True))


def word_scores(data: np.ndarray, starts: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Score of every word for every language; languages that don't use the word's script are as good as out."""
    inside = np.where(PUNCTUATION[data], 0, 1)
    groups = _letter_groups(data)
    found = np.stack([np.add.reduceat(row[groups] * inside, starts) for row in model.scores], axis=1)
    possible = model.scripts[:, np.maximum.reduceat(_SCRIPT[data] * inside, starts)].T
    return np.where(possible | ~possible.any(axis=1, keepdims=True), found, found - 1000)


def best_labels(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Viterbi labels of the words of many texts, taken one word further in all texts at a time."""
    order = np.argsort(-lengths, kind="stable")
    firsts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
    stays = np.zeros(scores.shape, dtype=bool)
    leaders = np.zeros(len(scores), dtype=np.int16)
    total = np.zeros((len(lengths), scores.shape[1]))
    for step, n in enumerate(active):
        now = total[:n]
        leader = now.argmax(axis=1)
        switched = now[np.arange(n), leader][:, None] - SWITCH_PENALTY
        at = firsts[:n] + step
        stays[at], leaders[at] = now >= switched, leader
        total[:n] = np.maximum(now, switched) + scores[at]
    labels = np.zeros(len(scores), dtype=np.int16)
    label = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = firsts[:n] + step
        labels[at] = label[:n]
        label[:n] = np.where(stays[at, label[:n]], label[:n], leaders[at])
    return labels


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang``, ``score`` and ``spans`` for every row of ``docs`` (doc_id, text).

    ``lang`` is the language of most of the text, ``score`` its share, and ``spans`` lists
    stretches of one language: ``start`` and ``end`` in bytes, and ``lang``.  A null text,
    one without letters, and any text if nothing was learned is ``und``, with score 0.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"], 6 << 20):
                data, offsets = text_bytes(texts)
                starts, ends = word_spans(data, offsets, PUNCTUATION)
                cuts = np.searchsorted(starts, offsets)
                langs, shares, spans = [], [], []
                if len(starts) and model.languages:
                    labels = best_labels(word_scores(data, starts, model), np.diff(cuts))
                letters = np.concatenate([[0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122) & (data < 128))])
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    plain = letters[offsets[k + 1]] > letters[offsets[k]]
                    if a == b or not model.languages or not (plain or any(c.isalpha() for c in texts[k].as_py())):
                        langs.append("und"), shares.append(0.0), spans.append([])
                        continue
                    own = labels[a:b]
                    held = np.bincount(own, ends[a:b] - starts[a:b], len(model.languages))
                    langs.append(model.languages[int(held.argmax())])
                    shares.append(float(held.max() / held.sum()))
                    turns = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1, [b - a]])
                    spans.append([
                        {"start": int(starts[a + i] - offsets[k]), "end": int(ends[a + j - 1] - offsets[k]), "lang": model.languages[own[i]]}
                        for i, j in zip(turns, turns[1:])
                    ])
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), pa.array(langs, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, kind)],
                    names=["doc_id", "lang", "score", "spans"],
                )

    schema = "doc_id long, lang string, score double, spans array<struct<start: long, end: long, lang: string>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, schema)
