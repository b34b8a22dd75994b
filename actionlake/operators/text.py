"""Tokenising and word counting over text lines and documents.

Tokens follow :func:`actionlake.functions.text.line_tokens`: split on single
spaces with Java ``String.split`` rules; nothing is lower-cased, trimmed of
punctuation or Unicode-normalised.  Counting is a partial-then-final aggregate,
so the heavy head of a word distribution is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actionlake.functions.text import line_tokens, text_lines

#: Text whose words one task counts at a time; the counts take about 25 times as much memory.
COUNTED_BYTES = 16 << 20


def tokenize(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token with its 1-based position in the line: ``(*keep, pos, token)``."""
    return lines.select(*keep, F.posexplode(line_tokens(F.col(line_col))).alias("pos", "token")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("pos"), "token"
    )


def documents_to_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One ``line`` row per newline-separated line of each document; null texts give none."""
    return docs.select(F.explode(text_lines(F.col(text_col))).alias("line"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, count)`` for every distinct token, the empty token included."""
    words = lines.select(F.explode(line_tokens(F.col(line_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def format_word_count(counts: DataFrame) -> DataFrame:
    """Render counts as ``(word,count)`` text lines in a ``value`` column."""
    return counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("value"))


def parse_word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Read ``(word,count)`` lines back; the word may itself hold commas."""
    pattern = "(?s)^\\((.*),(-?[0-9]+)\\)\\z"
    return lines.select(
        F.regexp_extract(value_col, pattern, 1).alias("word"),
        F.regexp_extract(value_col, pattern, 2).cast("bigint").alias("count"),
    )


def search_index(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` (doc_id, text) with the documents that hold it and its weight there.

    Words are runs of characters other than space and newline.  The weight is the
    number of occurrences times ln(documents with a text / documents with the word).
    Texts are brought together by doc_id before they are cut into words, since a text is
    smaller than the rows of its words, in parts small enough to count in memory.
    Columns: word, doc_id, count, weight.
    """
    texts = docs.where("text is not null").select("doc_id", "text")
    total, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    words = texts.repartition(size // COUNTED_BYTES + 1, "doc_id").select("doc_id", F.explode(F.split("text", "[ \n]+")).alias("word")).where("word <> ''")
    counts = words.groupBy("word", "doc_id").agg(F.count("*").alias("count"))
    holders = counts.groupBy("word").agg(F.count("*").alias("holders"))
    weight = F.col("count") * F.ln(F.lit(total) / F.col("holders"))
    return counts.join(holders, "word").select("word", "doc_id", "count", weight.alias("weight"))
