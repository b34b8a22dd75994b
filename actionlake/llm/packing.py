"""Best-fit packing of documents into training sequences, with conflicts."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actionlake.llm.encoder import encode_texts
from actionlake.llm.near_duplicates import near_duplicates
from actionlake.session import work_dir

#: Documents packed together on average.  More of them fill sequences hardly better.
GROUP_DOCS = 4000


def measure(docs: DataFrame, definition: str, clusters: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` (end token included) and ``cluster`` of every document.

    Documents that share 80 % of their five-word runs, or are linked by a chain of such
    documents, have one cluster, unless ``clusters`` (doc_id, cluster) names them already.  It
    is null for a row without an id.
    """

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [n for _, _, part in encode_texts(batch["text"], definition) for n in (part + 1).tolist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], pa.array(counts, pa.int64())], names=["doc_id", "source", "n_tokens"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    if clusters is None:
        clusters = near_duplicates(docs, percent=80).select("doc_id", F.col("component_id").alias("cluster"))
    clusters = clusters.groupBy("doc_id").agg(F.min("cluster").alias("cluster"))
    return columns.mapInArrow(sizes, "doc_id long, source string, n_tokens long").join(clusters, "doc_id", "left")


def best_fit(lengths: list[int], marks: list[tuple[int, int]], capacity: int) -> list[tuple[int, int]]:
    """Bin and place within it for each item; items come longest first.

    ``marks`` has each item's bits: its source, and its cluster of copies.  Open bins are
    ordered by the room they have left.  The search starts at the first bin with enough
    room and goes on to the next until no bit of the item is set in the bin's bitmaps, so
    the item gets the tightest bin that it is compatible with.
    """
    room: list[tuple[int, int]] = []
    bitmaps: list[list[int]] = []
    placed = []
    for length, (source, cluster) in zip(lengths, marks):
        at = bisect_left(room, (length, 0))
        while at < len(room) and (bitmaps[room[at][1]][0] & source or bitmaps[room[at][1]][1] & cluster):
            at += 1
        left, number = room.pop(at) if at < len(room) else (capacity, len(bitmaps))
        if number == len(bitmaps):
            bitmaps.append([0, 0])
        bitmaps[number][0] |= source
        bitmaps[number][1] |= cluster
        placed.append((number, capacity - left))
        if left > length:
            insort(room, (left - length, number))
    return placed


def _bits(values: list) -> list[int]:
    """One bit for each value that occurs again; other values, and nulls, can't conflict."""
    numbers = {v: k for k, v in enumerate(v for v, n in Counter(values).items() if n > 1 and v is not None)}
    return [1 << numbers[v] if v in numbers else 0 for v in values]


def pack_documents(measured: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place every document of :func:`measure` into sequences of ``capacity`` tokens.

    No sequence holds two documents of one source, nor two of one cluster.  A document
    longer than a sequence is cut; all its pieces but the last fill sequences of their
    own.  Documents are dealt by a hash into groups of about the same size, which are
    packed apart, so neither a large source nor a large corpus meets in one task.

    Returns a row for each piece: ``pack`` (group) and ``sequence`` name the sequence,
    ``position`` is the piece's place in it, ``doc_id``, ``start`` and ``n_tokens`` say
    which tokens it holds.  Rows without an id are packed like others.
    """

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("n_tokens", "descending"), ("doc_id", "ascending")])
        docs, sizes = group["doc_id"].to_pylist(), group["n_tokens"].to_pylist()
        rows, number = [], 0
        for doc, size in zip(docs, sizes):
            for start in range(0, size - size % capacity, capacity):
                rows.append((number, 0, doc, start, capacity))
                number += 1
        rest = sorted((k for k, size in enumerate(sizes) if size % capacity), key=lambda k: -(sizes[k] % capacity))
        sources, clusters = _bits(group["source"].to_pylist()), _bits(group["cluster"].to_pylist())
        lengths = [sizes[k] % capacity for k in rest]
        for k, length, (bin_, position) in zip(rest, lengths, best_fit(lengths, [(sources[k], clusters[k]) for k in rest], capacity)):
            rows.append((number + bin_, position, docs[k], sizes[k] - length, length))
        name = group["pack"][0].as_py()
        return pa.Table.from_arrays(
            [pa.array([name] * len(rows), pa.int64()), *(pa.array(c, pa.int64()) for c in zip(*rows))],
            names=["pack", "sequence", "position", "doc_id", "start", "n_tokens"],
        )

    # Written first, so that counting the documents doesn't encode them a second time.
    path = work_dir(measured.sparkSession, "packing")
    measured.write.parquet(path)
    measured = measured.sparkSession.read.parquet(path)
    groups = max(1, measured.count() // GROUP_DOCS)
    dealt = measured.withColumn("pack", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(groups)))
    return dealt.groupBy("pack").applyInArrow(pack, "pack long, sequence long, position long, doc_id long, start long, n_tokens long")
