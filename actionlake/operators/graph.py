"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actionlake.session import work_dir


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Hang every neighbour above a node (or every one below it) on the least node next to it.

    The least neighbour is found by a partial aggregate and joined back, so a node
    with very many neighbours is never gathered in one task.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = both.join(least, "a")
    if upward:
        hung = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        hung = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return hung.where("a > b").distinct()


def _unsettled(edges: DataFrame) -> int:
    """How many nodes hang on several others, or on one while others hang on them."""
    ends = edges.select("a", F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("a"), F.lit(0).alias("up")))
    nodes = ends.groupBy("a").agg(F.sum("up").alias("up"), F.count("*").alias("ends"))
    return nodes.where("up > 0 and ends > 1").count()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for every node of ``edges`` (a, b).

    Alternates the two star operations until every node hangs on the least of its
    component.  Each round is written to the shared work folder, so a lost executor
    costs one round at most.  Edges with a null end, and loops, link nothing.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    turn = 0
    while True:
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        if not _unsettled(edges):
            break
        turn += 1
        edges = _star(_star(edges, True), False)
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
