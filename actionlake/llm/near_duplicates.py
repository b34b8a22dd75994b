"""Near-duplicate documents by circulant MinHash and exact verification.

Signatures only propose which documents to compare.  Documents that share a band
form families; the documents of a family are compared by their full shingle sets,
which finds every link that joins two parts of a component, without listing pairs.
A family too large for one task is cut into blocks.  Some of its documents join every
block, which mostly shows all copies to be one component in a single pass; only those
left outside it are then compared with the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actionlake.llm.words import SPACE, mix, shingle_hashes, slices, word_hashes
from actionlake.operators.graph import connected_components
from actionlake.session import work_dir

BANDS, ROWS = 28, 4
#: Shingles of a family that one task compares with as many others at most; larger families are cut into blocks.
BLOCK_SHINGLES = 500_000
#: Documents of a large family that are compared with all its blocks, on average.
LEADERS = 16


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a null or a text without words has none."""
    words, offsets = word_hashes(texts, SPACE)
    return [np.unique(shingle_hashes(words[a:b], size)) for a, b in zip(offsets, offsets[1:])]


def circulant_signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """MinHash coordinates of non-empty sets from two permutations of the 32-bit integers.

    The first permutation scatters the shingles.  The second gives coordinate k
    after the scattered values have been shifted by k around the circle.
    """
    starts = np.cumsum([0, *map(len, sets[:-1])])
    scattered = (mix(np.concatenate(sets) ^ np.uint64(0x2545F4914F6CDD1D)) >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(sets), coordinates), dtype=np.uint32)
    moved, high = np.empty_like(scattered), np.empty_like(scattered)
    for k in range(coordinates):
        np.add(scattered, np.uint32(k), out=moved)
        for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            np.right_shift(moved, np.uint32(shift), out=high)
            np.bitwise_xor(moved, high, out=moved)
            np.multiply(moved, np.uint32(factor), out=moved)
        found[:, k] = np.minimum.reduceat(moved, starts)
    return found


def _sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document: size and digest of its shingle set, and the hashes of its bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"], 256 << 10):
                sets = shingle_sets(texts, shingle)
                full = [k for k, s in enumerate(sets) if len(s)]
                bands: list = [None] * len(sets)
                if full:
                    values = circulant_signatures([sets[k] for k in full], BANDS * ROWS).astype(np.uint64)
                    hashed = np.zeros((len(full), BANDS), dtype=np.uint64)
                    for k in range(ROWS):
                        hashed = mix(hashed + values[:, k::ROWS] + np.uint64(1))
                    for k, row in zip(full, hashed.view(np.int64)):
                        bands[k] = row
                digest = [[int(mix(s ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for s in sets] for salt in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()), *digest, pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "d1", "d2", "bands"],
                )

    schema = "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links from the least to every other of the sets that a chain of similar sets connects.

    Every set reached is compared with all sets not reached yet, by full intersection.
    """
    sizes = np.array([len(s) for s in sets])
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(int(places.max()) + 1, dtype=np.int64)
    left = np.ones(len(sets), dtype=bool)
    links = []
    for seed in range(len(sets)):
        if not left[seed]:
            continue
        left[seed] = False
        reached, queue = [seed], [seed]
        while queue and left.any():
            at = queue.pop()
            own = places[starts[at] : starts[at] + sizes[at]]
            marked[own] = 1
            shared = np.add.reduceat(marked[places], starts)
            marked[own] = 0
            near = np.flatnonzero(left & (100 * shared >= percent * (sizes + sizes[at] - shared)))
            left[near] = False
            reached += near.tolist()
            queue += near.tolist()
        least = int(ids[reached].min())
        links += [(least, int(k)) for k in ids[reached] if k != least]
    return links


def _dealt(parts: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")


def _all(parts: str) -> Column:
    return F.sequence(F.lit(0), F.col(parts) - 1)


def _outside(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of families with several blocks that are not in their family's largest component so far."""
    found = members.where("blocks > 1").join(roots.withColumnRenamed("root", "component"), "node", "left")
    counted = found.where("component is not null").groupBy("root", "component").agg(F.count("*").alias("n"))
    largest = counted.groupBy("root").agg(F.max(F.struct("n", "component")).alias("largest"))
    return found.join(largest, "root", "left").where(~F.col("component").eqNullSafe(F.col("largest.component")) | F.col("component").isNull()).select(members.columns)


def near_duplicates(docs: DataFrame, percent: int = 85, shingle: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of ``shingle``-word runs share at least
    ``percent`` per cent of their union.  The component is named by its smallest
    document, which is the one to keep.  A text without words is linked with nothing,
    nor is a row without an id, which is kept and has no component.  At the default
    settings a link of exactly 85 % is missed by all bands once in 80 million.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    _sketches(docs, shingle).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    digest = ["n_shingles", "d1", "d2"]
    copies = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(digest).agg(F.min("doc_id").alias("first"))
    copies.write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    firsts = sketches.join(copies.select(F.col("first").alias("doc_id"), *digest), ["doc_id", *digest], "left_semi")

    banded = firsts.select("doc_id", F.posexplode("bands").alias("band", "value"))
    shared = banded.groupBy("band", "value").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    families = connected_components(banded.join(shared, ["band", "value"]).select(F.col("doc_id").alias("a"), "b"))

    members = families.join(firsts.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    sizes = members.groupBy("root").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.ceil(F.count("*") / LEADERS).alias("apart")
    )
    members.join(sizes, "root").withColumn("block", _dealt("blocks")).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    def compare(group: pa.Table) -> pa.Table:
        texts = group["text"].combine_chunks()
        sets = [found for _, part in slices(texts, 256 << 10) for found in shingle_sets(part, shingle)]
        links = link_sets(group["doc_id"].to_numpy(), sets, percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    def linked(tasks: DataFrame) -> DataFrame:
        """Links among the documents of each task (node, root, i, j)."""
        texts = docs.select(F.col("doc_id").cast("long"), "text").join(tasks.withColumnRenamed("node", "doc_id"), "doc_id")
        return texts.groupBy("root", "i", "j").applyInArrow(compare, "a long, b long")

    leads = F.pmod(F.xxhash64("node", F.lit("leader")), F.col("apart")) == 0
    within = F.explode(F.when(leads, _all("blocks")).otherwise(F.array("block")))
    linked(members.select("node", "root", within.alias("i"), F.lit(0).alias("j"))).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    roots = connected_components(links)

    _outside(members, roots).write.parquet(f"{folder}/outside")
    outside = spark.read.parquet(f"{folder}/outside")
    if not outside.isEmpty():
        parts = outside.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
        left = outside.join(parts, "root").select("node", "root", _dealt("parts").alias("i"), F.explode(_all("blocks")).alias("j"))
        others = members.join(parts, "root").select("node", "root", F.explode(_all("parts")).alias("i"), F.col("block").alias("j"))
        roots = connected_components(links.unionByName(linked(left.unionByName(others).distinct())))

    named = sketches.select("doc_id", *digest).join(copies, digest, "left").join(roots, F.col("first") == F.col("node"), "left")
    component = F.coalesce("root", "first", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))
    )
