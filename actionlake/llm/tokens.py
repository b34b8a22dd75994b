"""Token ids on disk as compressed bit or byte planes.

Documents are encoded in ascending order of id and written as chunks of whole
documents.  A chunk holds its ids in blocks of fixed size.  Every block is
transposed, so that byte (or bit) k of all its ids lie together, and each such
plane is compressed on its own.  The chunk's index gives the end of every plane,
so one block can be read without the others.  Chunks are rows of a Parquet
table: Spark commits them as one, and any file system that it knows can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actionlake.llm.encoder import encode_texts

CHUNK_SCHEMA = (
    "shard int, before long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "block_ids int, planes int, plane_ends array<long>, payload binary"
)


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """Transpose one block of 32-bit ids into 4 byte planes or 32 bit planes."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        rows = np.unpackbits(rows, axis=1, bitorder="little")
        return [np.packbits(plane).tobytes() for plane in rows.T]
    return [plane.tobytes() for plane in rows.T]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of a block from its 4 or 32 planes."""
    rows = np.stack([np.frombuffer(plane, dtype=np.uint8) for plane in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n_ids), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def _chunk(shard: int, before: int, docs: list, lengths: list, ids: np.ndarray, block_ids: int, bits: bool) -> dict:
    pack = zstandard.ZstdCompressor(level=3).compress
    planes = [pack(p) for k in range(0, len(ids), block_ids) for p in to_planes(ids[k : k + block_ids], bits)]
    return {
        "shard": shard, "before": before, "n_ids": len(ids), "doc_ids": docs, "lengths": lengths,
        "block_ids": block_ids, "planes": 32 if bits else 4,
        "plane_ends": np.cumsum([len(p) for p in planes]).tolist(), "payload": b"".join(planes),
    }


def write_tokens(
    docs: DataFrame, path: str, definition: str, end_id: int,
    chunk_ids: int = 1 << 20, block_ids: int = 1 << 16, bits: bool = False,
) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids, each document closed by ``end_id``.

    ``definition`` is the tokenizer's JSON text.  A chunk is closed by the document
    with which it reaches ``chunk_ids``.  A null text has the end id only; documents
    without an id come first, and rows that share an id are ordered by text.  An empty
    table gives an empty file set.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        names, lengths, held, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            row = _chunk(shard, before, names, lengths, np.concatenate(held), block_ids, bits)
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            ids_of = batch["doc_id"].to_pylist()
            for first, ids, counts in encode_texts(batch["text"], definition):
                for k, part in enumerate(np.split(ids, np.cumsum(counts)[:-1])):
                    names.append(ids_of[first + k])
                    lengths.append(len(part) + 1)
                    held += [part, np.array([end_id], dtype=np.uint32)]
                    size += len(part) + 1
                    if size >= chunk_ids:
                        yield close()
                        before, names, lengths, held, size = before + size, [], [], [], 0
        if names:
            yield close()

    schema = pa.schema([
        ("shard", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())), ("block_ids", pa.int32()), ("planes", pa.int32()),
        ("plane_ends", pa.list_(pa.int64())), ("payload", pa.binary()),
    ])
    order = ["doc_id", F.xxhash64("text"), "text"]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, CHUNK_SCHEMA).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in batch.to_pylist():
                ends, step = [0, *row["plane_ends"]], row["planes"]
                planes = [unpack(row["payload"][a:b]) for a, b in zip(ends, ends[1:])]
                ids = np.concatenate([
                    from_planes(planes[k : k + step], min(row["block_ids"], row["n_ids"] - k // step * row["block_ids"]))
                    for k in range(0, len(planes), step)
                ])
                stops = np.cumsum(row["lengths"])
                starts = stops - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                        pa.array(row["lengths"], pa.int64()), pa.array([ids[a:b].tobytes() for a, b in zip(starts, stops)]),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    totals = chunks.groupBy("shard").agg(F.sum("n_ids").alias("held"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("shard", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("shard_start"))
    # one row for each partition that was written
    placed = chunks.join(F.broadcast(totals), "shard").withColumn("start", F.col("shard_start") + F.col("before"))
    columns = ["start", "n_ids", "doc_ids", "lengths", "block_ids", "planes", "plane_ends", "payload"]
    return placed.select(columns).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
