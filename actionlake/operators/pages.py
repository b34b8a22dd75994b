"""Importance of a site's pages, from how visitors move between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actionlake.operators.clickstream import page_jumps
from actionlake.session import work_dir


def page_importance(df: DataFrame, follow: float = 0.85, settled: float = 1e-12) -> DataFrame:
    """``page_id`` and ``importance`` of every page; all of them add up to 1.

    A visitor follows a jump from their page with probability ``follow``, as often as
    others took it, and goes to any page at all otherwise, or if no jump leads away.
    Importance is the share of time spent on a page.  Jumps from a page to itself don't
    count.

    The log is read once, for a table of page pairs.  Each step then joins that table with
    the importance of the step before, and is written to the shared work folder.  Steps end
    when all changes together are at most ``settled``.
    """
    spark, folder = df.sparkSession, work_dir(df.sparkSession, "page_importance")
    jumps = page_jumps(df).where("from_page <> to_page").groupBy("from_page", "to_page").agg(F.count("*").alias("n"))
    jumps.write.parquet(f"{folder}/jumps")
    jumps = spark.read.parquet(f"{folder}/jumps")
    leaving = jumps.groupBy("from_page").agg(F.sum("n").alias("leaving"))
    jumps.join(leaving, "from_page").select("from_page", "to_page", (F.col("n") / F.col("leaving")).alias("share")).write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")

    pages = df.select("page_id").distinct().join(leaving.withColumnRenamed("from_page", "page_id"), "page_id", "left")
    pages.select("page_id", F.col("leaving").isNull().alias("last")).write.parquet(f"{folder}/pages")
    pages = spark.read.parquet(f"{folder}/pages")
    n = pages.count()
    ranked = pages.withColumn("importance", F.lit(1 / max(n, 1)))
    stuck, change, step = pages.where("last").count() / max(n, 1), 1.0, 0
    while n and change > settled:
        moved = ranked.join(shares, F.col("page_id") == F.col("from_page")).groupBy(F.col("to_page").alias("page_id")).agg(F.sum(F.col("importance") * F.col("share")).alias("moved"))
        anywhere = (1 - follow + follow * stuck) / n
        following = ranked.withColumnRenamed("importance", "before").join(moved, "page_id", "left")
        following = following.select("page_id", "last", "before", (anywhere + follow * F.coalesce("moved", F.lit(0.0))).alias("importance"))
        following.write.parquet(f"{folder}/{step}")
        following = spark.read.parquet(f"{folder}/{step}")
        change, stuck = following.agg(F.sum(F.abs(F.col("importance") - F.col("before"))), F.sum(F.when(F.col("last"), F.col("importance")).otherwise(0.0))).first()
        ranked, step = following.drop("before"), step + 1
    return ranked.select("page_id", "importance")
