"""Benchmark passages in a corpus, found with a positional inverted index.

The index lists where in the corpus each word of the benchmark occurs.  A passage is
looked up by its rarest words: their lists, each moved back by the word's place in the
passage, must agree on where the passage would begin.  There, the lists of all its
words are compared, which gives the exact occurrences.  Lists that agree roughly give
proximity matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actionlake.session import work_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lists compared first for each window of a passage, from its rarest word on.
LISTS = 2


def _parts(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.

    The last part is always empty, and so is the first if the text begins otherwise.
    """
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.split(F.concat(F.coalesce(lowered, F.lit("")), F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_places(rows: DataFrame, key: str) -> DataFrame:
    """``key``, ``at`` and ``term`` (hash) of every word of ``text``; the empty word stands at the end of each text."""
    parts = rows.select(key, _parts(F.col("text")).alias("parts"))
    placed = parts.select(key, (F.get("parts", F.lit(0)) == "").cast("int").alias("lead"), F.posexplode("parts").alias("part", "word"))
    return placed.select(key, (F.col("part") - F.col("lead")).alias("at"), F.xxhash64("word").alias("term")).where("at >= 0")


def _rare_words(words: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """``item``, ``offset`` and ``term`` of the words that are among the rarest of any window of their item."""
    firsts = F.sequence(F.greatest(F.lit(0), F.col("at") - window + 1), F.least("at", F.greatest(F.lit(0), F.col("n") - window)))
    placed = words.join(counts, "term", "left").fillna(0, ["count"]).withColumn("first", F.explode(firsts))
    rank = F.row_number().over(Window.partitionBy("item", "first").orderBy("count", "term", "at"))
    return placed.withColumn("rank", rank).where(F.col("rank") <= LISTS).select("item", F.col("at").alias("offset"), "term", "n").distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 20) -> DataFrame:
    """What each row of ``docs`` (doc_id, text) holds of ``items`` (item_id, text).

    An item's windows are its runs of ``window`` words; a shorter item is one window.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``items`` (ids with such an occurrence, sorted as strings) and ``near_items`` (ids of
    which two rare words stand at most ``slack`` words from their distance in the item).
    A null or empty text has no words.  Rows without an id match nothing.  Copies of a
    row give equal rows; apart from those, ids should be unique.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "contamination")

    passages = items.where("item_id is not null").select(F.col("item_id").cast("string").alias("id"), "text").distinct()
    passages = passages.withColumn("item", F.xxhash64("id", "text"))
    places = word_places(passages, "item")
    ends = places.where(F.col("term") == F.xxhash64(F.lit(""))).select("item", F.col("at").alias("n"))
    places.join(ends, "item").write.parquet(f"{folder}/items")
    words = spark.read.parquet(f"{folder}/items")
    words.select("term").distinct().write.parquet(f"{folder}/terms")
    words = words.where("at < n")

    indexed = word_places(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id")
    indexed.join(spark.read.parquet(f"{folder}/terms"), "term", "left_semi").write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")
    end = F.col("term") == F.xxhash64(F.lit(""))
    lengths = postings.where(end).select("doc_id", F.col("at").alias("n_words"))
    postings = postings.where(~end)

    _rare_words(words, postings.groupBy("term").count(), window).write.parquet(f"{folder}/rare")
    found = postings.join(spark.read.parquet(f"{folder}/rare"), "term").select("doc_id", "item", "offset", "n", (F.col("at") - F.col("offset")).alias("begin"))
    around = Window.partitionBy("doc_id", "item").orderBy("begin").rangeBetween(0, slack)
    met = found.withColumn("low", F.min("offset").over(around)).withColumn("high", F.max("offset").over(around)).where("low < high or n = 1")
    met.write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    agreed = met.groupBy("doc_id", "item", "begin").agg(F.min("offset").alias("low"), F.max("offset").alias("high"), F.max("n").alias("n"))
    agreed.where("low < high or n = 1").select("doc_id", "item", "begin").write.parquet(f"{folder}/agreed")
    agreed = spark.read.parquet(f"{folder}/agreed")

    wanted = agreed.join(words, "item").withColumn("offset", F.col("at")).withColumn("at", F.col("begin") + F.col("at"))
    present = postings.join(agreed.select("doc_id").distinct(), "doc_id", "left_semi").join(wanted, ["doc_id", "at", "term"])
    runs = present.groupBy("doc_id", "item", "begin", "n").agg(F.sort_array(F.collect_set("offset")).alias("offsets"))
    size = F.least(F.col("n"), F.lit(window))
    whole = F.filter("offsets", lambda o, k: F.get("offsets", k + size - 1) == o + size - 1)
    hits = F.array_distinct(F.flatten(F.transform(whole, lambda o: F.sequence(F.col("begin") + o, F.col("begin") + o + size - 1))))
    exact = runs.withColumn("hits", hits).where("size(hits) > 0").join(passages.select("item", "id"), "item")
    exact = exact.groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"), F.sort_array(F.collect_set("id")).alias("items")
    )
    near = met.select("doc_id", "item").distinct().join(passages.select("item", "id"), "item").groupBy("doc_id").agg(F.sort_array(F.collect_set("id")).alias("near_items"))

    none = F.array().cast("array<string>")
    return lengths.join(exact, "doc_id", "left").join(near, "doc_id", "left").select(
        "doc_id", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
    )
