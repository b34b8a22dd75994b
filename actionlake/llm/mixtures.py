"""Packing of documents into training sequences with a steady mixture of sources.

Every source is a queue of documents.  Deficit round-robin fills one sequence after the
other: in each round a queue is credited with its share of a sequence, and gives what its
credit covers; what is left over, or was taken too much, is carried on to the next round.
The queues are spread over many partitions by the same shares.  A partition starts with
the deficits at which the one before it ends, so all of them are packed at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actionlake.llm.encoder import encode_texts
from actionlake.session import work_dir

#: Tokens that one task packs, on average, and the longest stretch of a document that stays in one task.
PARTITION_TOKENS, STRETCH_TOKENS = 1 << 22, 1 << 16


def encode_documents(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``row`` (a number of its own), ``doc_id``, ``source``, ``n_tokens`` and ``ids`` of every document, closed by ``end_id``.

    ``task`` names the task that encoded it, and ``before`` counts the tokens of the same source in that task's earlier documents.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, row, totals = TaskContext.get().partitionId(), 0, {}
        for batch in batches:
            for first, ids, counts in encode_texts(batch["text"], definition):
                ends = np.cumsum(counts + 1)
                closed = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                sources, sizes, before = batch["source"].slice(first, len(counts)), (counts + 1).tolist(), []
                for source, size in zip(sources.to_pylist(), sizes):
                    before.append(totals.get(source, 0))
                    totals[source] = before[-1] + size
                columns = [
                    np.arange(row, row + len(sizes)) + (task << 33), batch["doc_id"].slice(first, len(sizes)), sources, pa.array([task] * len(sizes), pa.int32()),
                    pa.array(before, pa.int64()), pa.array(sizes, pa.int64()), pa.array([closed[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "doc_id", "source", "task", "before", "n_tokens", "ids"])
                row += len(sizes)

    columns = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
    return columns.mapInArrow(encode, "row long, doc_id long, source string, task int, before long, n_tokens long, ids binary")


def round_robin(lengths: list[list[int]], shares: np.ndarray, deficits: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int]]:
    """The order in which queues give their documents: (queue, document, first token, tokens).

    ``lengths`` has the documents of each queue.  A round credits every queue with its share of
    ``window`` tokens.  A queue then gives its next documents, or ``window`` tokens of a longer
    one, while its credit covers them.  An empty queue leaves its share to the others.
    """
    at, start = [0] * len(lengths), [0] * len(lengths)
    heads = np.array([min(window, q[0]) if q else np.inf for q in lengths], dtype=float)
    deficits, turn = deficits.astype(float), None
    while np.isfinite(heads).any():
        if turn is None:
            turn = np.where(np.isfinite(heads), shares, 0)
            turn *= window / turn.sum()
        # rounds in which no queue could give anything are taken at once
        rounds = max(1.0, np.ceil(np.min((heads - deficits)[turn > 0] / turn[turn > 0]) - 1e-9))
        deficits += rounds * turn
        for k in np.flatnonzero(deficits >= heads - 1e-6).tolist():
            while deficits[k] >= heads[k] - 1e-6:
                size = int(heads[k])
                yield k, at[k], start[k], size
                deficits[k] -= size
                start[k] += size
                if start[k] == lengths[k][at[k]]:
                    at[k], start[k] = at[k] + 1, 0
                if at[k] == len(lengths[k]):
                    heads[k], turn = np.inf, None
                else:
                    heads[k] = min(window, lengths[k][at[k]] - start[k])


def sequence_ends(tokens: int, capacity: int) -> np.ndarray:
    """Where sequences end: each is full but for the last ones, whose lengths are powers of two, so that none is padded."""
    rest = tokens % capacity
    sizes = [capacity] * (tokens // capacity) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    return np.cumsum(sizes)


class Mixture:
    """What each source gives over time: ``targets`` for named ones, and the rest by size for all others.

    A source gives its share of every token until it is empty; from then on the others share what it gave.
    """

    def __init__(self, totals: dict[str | None, int], targets: dict[str, float]):
        self.totals, self.weights = totals, {**targets, None: 1 - sum(targets.values())}
        if min((self.weights[s] for s in totals), default=1) <= 0:
            raise ValueError("every source needs a share above 0")
        self.times = np.array([0.0, *sorted(n / self.weights[s] for s, n in totals.items())])
        self.taken = np.array([sum(min(n, self.weights[s] * t) for s, n in totals.items()) for t in self.times])

    def weight(self, source: Column, total: Column) -> Column:
        """The share of a source, of which there are ``total`` tokens."""
        others = F.lit(float(self.weights[None])) * total / F.lit(float(max(1, self.totals.get(None, 1))))
        named = [F.when(source == s, F.lit(float(w))) for s, w in self.weights.items() if s is not None]
        return F.coalesce(*named, others)

    def taken_by(self, time: Column) -> Column:
        """Tokens that all sources have given by a time."""
        given = [F.least(F.lit(float(n)), time * float(self.weights[s])) for s, n in self.totals.items()]
        return sum(given, F.lit(0.0))

    def time_of(self, taken: float) -> float:
        return float(np.interp(taken, self.taken, self.times))


def pack_mixture(docs: DataFrame, definition: str, end_id: int = 0, capacity: int = 1024, targets: dict[str, float] | None = None) -> DataFrame:
    """Pack all rows of ``docs`` (doc_id, source, text) into sequences of ``capacity`` tokens, without padding.

    ``targets`` has the share of some sources in every sequence; the others share the rest by their
    sizes, as all do by default.  Documents stay whole where they can, so single sequences are off
    their shares by up to a document's tokens, which later ones make up for.

    Returns a row for each piece of a document: ``doc_id``, ``start`` and ``length`` within it,
    ``ids_crc32`` of the piece's ids (little-endian, 32 bits each), ``doc_tokens`` of the whole document
    (end token included), ``sequence_id``, ``offset`` within the sequence, and ``source``.  Null texts
    count as empty, and null sources as one source, "".  Repeated rows and rows without an id are packed like others.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "mixture")
    encode_documents(docs, definition, end_id).write.option("compression", "zstd").parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")

    # where each task's documents begin in the queue of their source
    held = tokens.groupBy("source", "task").agg(F.sum("n_tokens").alias("held"))
    earlier, whole = Window.partitionBy("source").orderBy("task"), Window.partitionBy("source")
    bases = held.select("source", "task", (F.sum("held").over(earlier) - F.col("held")).alias("base"), F.sum("held").over(whole).alias("total"))
    named = F.when(F.col("source").isin(list(targets or {})), F.col("source"))
    mixture = Mixture({r.s: r.n for r in held.groupBy(named.alias("s")).agg(F.sum("held").alias("n")).collect()}, targets or {})

    queued = tokens.select("row", "source", "task", "before", "n_tokens").join(bases, ["source", "task"])
    cut = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(STRETCH_TOKENS).cast("long")))
    queued = queued.withColumn("first", cut).withColumn("weight", mixture.weight(F.col("source"), F.col("total")))
    place = F.col("base") + F.col("before") + F.col("first")
    part = F.floor(mixture.taken_by(place / F.col("weight")) / PARTITION_TOKENS)
    dealt = queued.select(part.alias("part"), "source", place.alias("place"), "weight", "row", "first", F.least(F.col("n_tokens") - F.col("first"), F.lit(STRETCH_TOKENS)).alias("size"))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("source", "ascending"), ("place", "ascending")])
        number = group["part"][0].as_py()
        sources = group["source"].combine_chunks().dictionary_encode().indices.to_numpy()
        begins = np.flatnonzero(np.diff(sources, prepend=-1))
        places, weights, rows, firsts, sizes = (group[c].to_numpy() for c in ("place", "weight", "row", "first", "size"))
        # the partition before has taken what lies between a queue's due place and its first document here
        deficits = np.minimum(0, weights[begins] * mixture.time_of(number * PARTITION_TOKENS) - places[begins])
        queues = [q.tolist() for q in np.split(sizes, begins[1:])]
        ends, pieces, taken, sequence = sequence_ends(int(sizes.sum()), capacity), [], 0, 0
        for queue, doc, start, size in round_robin(queues, weights[begins], deficits, capacity):
            at = int(begins[queue]) + doc
            while size:
                fits = min(size, int(ends[sequence]) - taken)
                offset = taken - (int(ends[sequence - 1]) if sequence else 0)
                pieces.append((rows[at], firsts[at] + start, fits, (number << 32) + sequence, offset))
                taken, start, size = taken + fits, start + fits, size - fits
                sequence += taken == ends[sequence]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*pieces)], names=["row", "start", "length", "sequence_id", "offset"])

    pieces = dealt.groupBy("part").applyInArrow(pack, "row long, start long, length long, sequence_id long, offset long")
    of_row = pieces.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "sequence_id", "offset"))).alias("pieces"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["pieces"]
            owner, held = pc.list_parent_indices(lists), lists.flatten()
            starts, sizes = held.field("start"), held.field("length")
            ids = [memoryview(b.as_buffer()) for b in batch["ids"]]
            found = [crc32(ids[k][4 * a : 4 * (a + n)]) for k, a, n in zip(owner.to_pylist(), starts.to_pylist(), sizes.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(owner), starts, sizes, pa.array(found, pa.int64()), batch["n_tokens"].take(owner), held.field("sequence_id"), held.field("offset"), batch["source"].take(owner)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"],
            )

    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"
    return tokens.select("row", "doc_id", "source", "n_tokens", "ids").join(of_row, "row").select("doc_id", "source", "n_tokens", "ids", "pieces").mapInArrow(sums, columns)
