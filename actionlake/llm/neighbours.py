"""Nearest vectors by multi-index hashing of learned binary codes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors whose codes one task indexes, and queries that it answers, on average.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000
_ONES = np.array([bin(k).count("1") for k in range(256)], dtype=np.uint8)
_BYTES = np.arange(256, dtype=np.uint8)


@dataclass
class Codes:
    """A rotation after which the signs of a vector are its code, and the radius within which neighbours are looked for."""

    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, nearest: int, rounds: int = 30, wanted: float = 0.97) -> Codes:
    """Turn the axes until signs lose least (iterative quantization), and measure the radius.

    The radius is the smallest that holds ``wanted`` of the pairs of a sample vector and one of its ``nearest`` in the sample.
    """
    size = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))[0]
    for _ in range(rounds):
        turned = sample @ rotation
        left, _, right = np.linalg.svd(sample.T @ np.where(turned > 0, 1.0, -1.0))
        rotation = left @ right
    codes = Codes(rotation, 8 * len(np.packbits(np.zeros(size, dtype=bool))))
    packed, distances = codes.of(sample), []
    for k in range(min(len(sample), 1000)):
        near = sample @ sample[k]
        near[k] = -np.inf
        best = np.argsort(-near)[: min(nearest, len(sample) - 1)]
        distances.append(_ONES[packed[best] ^ packed[k]].sum(axis=1))
    if len(sample) > nearest:
        codes.radius = int(np.quantile(np.concatenate(distances), wanted, method="higher"))
    return codes


def _words(codes: np.ndarray) -> np.ndarray:
    """Codes as 64-bit words, the last one filled up with zeros."""
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


class MultiIndex:
    """Codes listed by the value of each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.words = _words(codes)
        self.rows = [np.argsort(column, kind="stable").astype(np.int32) for column in codes.T]
        self.sizes = [np.bincount(column, minlength=256) for column in codes.T]
        self.probed: dict[tuple[int, int, int], np.ndarray] = {}

    def probe(self, place: int, byte: int, most: int) -> np.ndarray:
        """A bit for every row, set if its byte at ``place`` differs from ``byte`` in at most ``most`` bits; kept for other codes with that byte."""
        key = place, byte, most
        if key not in self.probed:
            found = np.empty(len(self.words), dtype=bool)
            found[self.rows[place]] = np.repeat(_ONES[_BYTES ^ np.uint8(byte)] <= most, self.sizes[place])
            self.probed[key] = np.packbits(found)
        return self.probed[key]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs in at most ``radius`` bits: of their n bytes, one differs in at most radius / n."""
        found = np.bitwise_or.reduce([self.probe(place, byte, radius // len(code)) for place, byte in enumerate(code.tolist())])
        near = np.flatnonzero(np.unpackbits(found, count=len(self.words)))
        return near[np.bitwise_count(self.words[near] ^ _words(code[None])).sum(axis=1) <= radius]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 20, most_sampled: int = 5_000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``nearest`` rows of ``vectors`` by inner product.

    Both tables have ``vec_id`` and ``embedding``.  A query isn't its own neighbour; ties
    go to the smaller id.  Rows take no part if the id or the vector is null, if the vector
    is zero, holds a null or a number that isn't finite, or has another length than most.
    Codes are learned from at most ``most_sampled`` vectors; all are indexed.  Queries meet
    the index block by block, so neither side is held whole anywhere.  If fewer than
    ``nearest`` codes lie within the radius in a block, the block is searched whole.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = ~bad & F.exists("embedding", lambda x: x != 0)
    vectors, queries = (t.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id is not null").where(usable) for t in (vectors, queries))
    size, n_vectors = vectors.agg(F.mode(F.size("embedding")), F.count("*")).first()
    vectors, queries = (t.where(F.size("embedding") == F.lit(size)) for t in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most_sampled).toArrow()["embedding"].to_pylist()
    codes = learn_codes(np.array(sample), max(1, -(-nearest * len(sample) // max(n_vectors, 1)))) if sample else None
    blocks, turns = -(-n_vectors // BLOCK_VECTORS), -(-queries.count() // BLOCK_QUERIES)

    def deal(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        dealt = table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(m, 1) - 1)))).select("block", "turn", "vec_id", "embedding")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if asked.num_rows and held.num_rows:
            ids = held["vec_id"].to_numpy()
            values, wanted = (np.asarray(t["embedding"].combine_chunks().flatten()).reshape(-1, size) for t in (held, asked))
            index = MultiIndex(codes.of(values))
            for query, vector, code in zip(asked["vec_id"].to_pylist(), wanted, codes.of(wanted)):
                near = index.within(code, codes.radius)
                near = near[ids[near] != query]
                if len(near) < nearest:
                    near = np.flatnonzero(ids != query)
                products = values.take(near, axis=0)
                products *= vector  # in place: a block that is searched whole isn't copied twice
                scores = products.sum(axis=1)
                del products
                if len(near) > nearest:
                    least = np.partition(scores, len(scores) - nearest)[len(scores) - nearest]
                    near, scores = near[scores >= least], scores[scores >= least]
                best = np.lexsort((ids[near], -scores))[:nearest]
                rows += zip([query] * len(best), ids[near[best]].tolist(), scores[best].tolist())
        columns = zip(*rows) if rows else ([], [], [])
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    asked = deal(queries, "turn", turns, "block", blocks).groupBy("block", "turn")
    held = deal(vectors, "block", blocks, "turn", turns).groupBy("block", "turn")
    found = asked.cogroup(held).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
