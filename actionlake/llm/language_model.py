"""Stupid-backoff scores of documents, from n-gram counts of the corpus that holds them.

Documents are gathered into chunks.  Each chunk sends its distinct n-grams, cut by hash,
to the partitions of the count table; there they are summed over all chunks, and each
chunk gets the totals of its own n-grams back.  So a frequent n-gram costs a row's share
per chunk, not per occurrence.  N-grams travel sorted, as compressed differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actionlake.llm.planes import pack, pack_sorted, unpack, unpack_sorted
from actionlake.llm.words import PUNCTUATION, mix, slices, word_hashes
from actionlake.session import work_dir

CHUNK_WORDS = 1_000_000
BACKOFF = 0.4
_STEP = np.uint64(0x9E3779B97F4A7C15)


def n_grams(words: np.ndarray, places: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, the hash of the n-gram that ends at each word; 0 where the document has too few before."""
    found = [words]
    for k in range(1, order):
        longer = np.zeros_like(words)
        longer[1:] = mix(found[-1][:-1] * _STEP + words[1:])
        found.append(np.where(places >= k, longer, np.uint64(0)))
    return found


def backoff_scores(grams: list[np.ndarray], counts: list[np.ndarray], n_words: np.ndarray) -> np.ndarray:
    """Natural log of each word's score; an unseen word counts as half an occurrence."""
    score = np.log(np.maximum(counts[0], 0.5) / np.maximum(n_words, 1))
    for k in range(1, len(grams)):
        context = np.concatenate([[0], counts[k - 1][:-1]])
        seen = (grams[k] != 0) & (counts[k] > 0) & (context > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            score = np.where(seen, np.log(counts[k] / context), score + np.where(grams[k] != 0, np.log(BACKOFF), 0))
    return score


def _places(lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def score_documents(docs: DataFrame, order: int = 2, parts: int | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score`` (mean log score of a word) of every row of ``docs`` (doc_id, text).

    Counts cover the whole corpus but for the document that is scored, so no document
    vouches for itself; other copies of it do.  ``score`` is null without words.
    ``parts`` is the number of partitions of the count table, the session's number of
    shuffle partitions by default.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = work_dir(spark, "language-model")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, turn = TaskContext.get().partitionId() << 32, 0
        ids, held, lengths = [], [], []

        def close() -> pa.RecordBatch:
            vocabulary, places = np.unique(np.concatenate(held), return_inverse=True)
            row = [task + turn, ids, lengths, pack_sorted(vocabulary), pack(places.astype(np.uint32))]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names=names)

        for batch in batches:
            for first, texts in slices(batch["text"], 1 << 20):
                words, offsets = word_hashes(texts, PUNCTUATION)
                held.append(words)
                lengths += np.diff(offsets).tolist()
                ids += batch["doc_id"].slice(first, len(texts)).to_pylist()
                if sum(map(len, held)) >= CHUNK_WORDS:
                    yield close()
                    turn, ids, held, lengths = turn + 1, [], [], []
        if ids:
            yield close()

    names = ["chunk", "doc_ids", "lengths", "vocabulary", "places"]
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    chunks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(gather, "chunk long, doc_ids array<long>, lengths array<long>, vocabulary binary, places binary")
    chunks.write.option("compression", "none").parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")

    def restore(row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        lengths = np.array(row["lengths"], dtype=np.int64)
        return lengths, n_grams(unpack_sorted(row["vocabulary"])[unpack(row["places"], np.uint32)], _places(lengths), order)

    def distinct(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate([g[g != 0] for g in grams]), return_counts=True)

    edges = np.array([(k << 64) // parts for k in range(1, parts)], dtype=np.uint64)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, times = distinct(restore(row)[1])
                cuts = [0, *np.searchsorted(found, edges).tolist(), len(found)]
                held = [(part, a, b) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p for p, _, _ in held], pa.int32()), pa.array([row["chunk"]] * len(held), pa.int64()),
                     pa.array([pack_sorted(found[a:b]) for _, a, b in held], pa.binary()), pa.array([pack(times[a:b]) for _, a, b in held], pa.binary())],
                    names=["part", "chunk", "grams", "times"],
                )

    def count(group: pa.Table) -> pa.Table:
        sent = [unpack_sorted(g) for g in group["grams"].to_pylist()]
        table, places = np.unique(np.concatenate(sent), return_inverse=True)
        times = np.concatenate([unpack(t, np.int64) for t in group["times"].to_pylist()])
        totals = np.bincount(places, times).astype(np.int64)[places]
        answers = [pack(t) for t in np.split(totals, np.cumsum([len(s) for s in sent])[:-1])]
        return pa.table({"chunk": group["chunk"], "part": group["part"], "totals": pa.array(answers, pa.binary())})

    n_words = chunks.select(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    asked = chunks.select("chunk", "lengths", "vocabulary", "places").mapInArrow(explode, "part int, chunk long, grams binary, times binary")
    answers = asked.groupBy("part").applyInArrow(count, "chunk long, part int, totals binary")
    answers = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "totals"))).alias("answers"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths, grams = restore(row)
                means: list = [None] * len(lengths)
                if lengths.sum():
                    found, _ = distinct(grams)
                    totals = np.concatenate([unpack(a["totals"], np.int64) for a in row["answers"]])
                    owner = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
                    counts = []
                    for g in grams:
                        _, places, own = np.unique(mix(g + owner * _STEP), return_inverse=True, return_counts=True)
                        known = totals[np.minimum(np.searchsorted(found, g), len(found) - 1)]
                        counts.append(np.where(g != 0, known - own[places], 0))
                    scores = backoff_scores(grams, counts, n_words - np.repeat(lengths, lengths))
                    sums = np.bincount(owner.astype(np.int64), scores, len(lengths))
                    means = [s / n if n else None for s, n in zip(sums.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(lengths), pa.array(means, pa.float64())], names=["doc_id", "n_words", "score"])

    return chunks.join(answers, "chunk", "left").mapInArrow(score, "doc_id long, n_words long, score double")
