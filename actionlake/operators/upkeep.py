"""A stored funnel per day of action that follows the loads of the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actionlake.operators.clickstream import category_funnel

COUNTS = ("click_count", "order_count", "pay_count")
_FUNNEL = T.StructType([T.StructField("day", T.StringType()), T.StructField("category_id", T.StringType()), *(T.StructField(c, T.LongType()) for c in COUNTS)])


def apply_load(spark: SparkSession, rows: DataFrame, load: str, root: str) -> None:
    """Bring the funnel under ``root`` up to date with ``rows``, all actions of one load.

    What each load adds is kept by itself, so loading it again replaces it and changes
    nothing.  Only the days that the load touches are added up again and rewritten: late rows
    correct the days they belong to.  Loads may come in any order.
    """
    added = category_funnel(rows.withColumn("day", F.substring("action_time", 1, 10)), ("day",))
    added.coalesce(1).write.mode("overwrite").parquet(f"{root}/loads/load={load}")
    days = spark.read.schema(_FUNNEL).parquet(f"{root}/loads/load={load}").select("day").distinct()
    touched = spark.read.schema(_FUNNEL).parquet(f"{root}/loads").join(days, "day", "left_semi")
    totals = touched.groupBy("day", "category_id").agg(*(F.sum(c).alias(c) for c in COUNTS))
    totals.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/funnel")


def read_funnel(spark: SparkSession, root: str) -> DataFrame:
    """``day``, ``category_id`` and the three counts as they stand after the loads so far."""
    return spark.read.schema(_FUNNEL).parquet(f"{root}/funnel").select(_FUNNEL.names)
