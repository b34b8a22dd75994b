"""Ready-made jobs over a folder of tables; each takes a session and the folder, and covers whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actionlake.llm import contamination, language_model, languages, licences, mixtures, near_duplicates, neighbours, packing, phrases, repeated_lines, tokens, toxicity
from actionlake.session import work_dir

END_ID = 2
#: Label columns of the toxicity chain, in the order in which they are predicted.
CATEGORIES = ["low_quality", "toxic"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """The definition of a tokenizer in the folder that TOKENIZER_DIR names; tasks get its text, not its path."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, read them back, and return each one's place, length and checksum."""
    path = work_dir(spark, "tokens")
    tokens.write_tokens(_table(spark, folder, "documents"), path, vocabulary(), END_ID)
    return tokens.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of the benchmark, and the items they come from."""
    found = contamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "near_items",
    )


def toxicity_labels(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, from a chain trained on the labelled ones."""
    docs = _table(spark, folder, "documents")
    models = toxicity.train_toxicity(docs, toxicity_labels(_table(spark, folder, "labels")), CATEGORIES)
    return toxicity.score_toxicity(docs, models, CATEGORIES).withColumn("toxic", F.col("p_toxic") >= 0.5)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word runs, and the one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(packing.measure(_table(spark, folder, "documents"), vocabulary()))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with the passages that earlier ones hold taken out, and where those were."""
    return repeated_lines.drop_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"), removed="removed")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document, word by word."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in all documents, with their family or as unknown."""
    docs = _table(spark, folder, "documents")
    return licences.find_licences(docs, licences.train_licences(docs))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = languages.label_languages(docs, languages.train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def mixed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with every source spread evenly over them."""
    return mixtures.pack_mixture(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
