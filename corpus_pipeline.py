"""A corpus made ready for training: toxic documents, copies, repeated passages and benchmark leaks go, the rest is packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actionlake.llm import contamination, jobs, near_duplicates, packing, repeated_lines, toxicity
from actionlake.session import work_dir


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``gone``; rows without an id stay."""
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier chain, trained on the labelled ones, calls toxic."""
    labels = jobs.toxicity_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    models = toxicity.train_toxicity(docs, labels, jobs.CATEGORIES)
    return _without(docs, toxicity.score_toxicity(docs, models, jobs.CATEGORIES).where("p_toxic >= 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word runs."""
    return _without(docs, near_duplicates.near_duplicates(docs, percent=80).where("not kept"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages out of a document's text that an earlier one holds; the document stays."""
    cleaned = repeated_lines.drop_repeated_passages(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of the benchmark."""
    return _without(docs, contamination.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences; near copies have gone, so each document is a cluster of its own."""
    clusters = docs.select("doc_id", F.col("doc_id").alias("cluster"))
    return packing.pack_documents(packing.measure(docs, jobs.vocabulary(), clusters))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each to the written result of the one before."""
    docs, written = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs
